"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstats.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in a new work folder and read it back.

    Lost executors cannot take it with them, and Spark knows its size: a join
    broadcasts it only where it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
