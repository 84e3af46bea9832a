"""Import CSV exports into typed tables and report what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas, session
from reelstats.operators.profile import column_profile
from reelstats.sources.files import read_export
from reelstats.tables import table_path

# The click log stays text: its ids and times are validated later, unreadable ones included.
EXPORT_SCHEMAS = {
    "movie_catalog": schemas.TABLES["movie_catalog"],
    "movie_ratings": schemas.TABLES["movie_ratings"],
    "click_log": schemas.CLICK_LOG_TEXT,
}

ROW_GROUP = 8 << 20  # bytes; a large file is read by as many tasks as it has row groups


def import_exports(spark: SparkSession, exports: dict[str, str], target: str) -> DataFrame:
    """Write each table's CSV files as Parquet under ``target``; one row per table and column.

    ``exports`` maps table names to folders or files. The figures are read from
    the written tables, so they tell what later jobs will see.
    """
    session.prepare(spark)
    reports = []
    for name, path in exports.items():
        table = table_path(target, name)
        rows = read_export(spark, path, EXPORT_SCHEMAS[name])
        rows.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP).parquet(table)
        written = spark.read.schema(EXPORT_SCHEMAS[name]).parquet(table)
        reports.append(column_profile(written).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.union, reports)
