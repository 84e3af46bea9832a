"""Command line: run one named query over a data folder and write its result.

    python -m reelstats windows.sliding_click_counts /data/tables /out/sliding
    python -m reelstats --list

The query is ``<module>.<function>`` of :mod:`reelstats.plans`; the result
is written as Parquet (or shown with ``--show N``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import reelstats.plans as plans_pkg


def available() -> list[str]:
    names = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"reelstats.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            required = [p for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "data_dir"] and "DataFrame" in str(sig.return_annotation):
                names.append(f"{info.name}.{name}")
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelstats", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the queries")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--show", type=int, default=0, help="print N rows instead of writing")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not args.query or not args.data_dir or not (args.out or args.show):
        parser.error("query, data_dir and out (or --show) are required")
    module_name, _, fn_name = args.query.rpartition(".")
    fn = getattr(importlib.import_module(f"reelstats.plans.{module_name}"), fn_name)

    from pyspark.sql import SparkSession

    from reelstats.session import prepare

    builder = SparkSession.builder.appName(f"reelstats {args.query}")
    if args.master:
        builder = builder.master(args.master)
    spark = prepare(builder.getOrCreate())
    result = fn(spark, args.data_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
