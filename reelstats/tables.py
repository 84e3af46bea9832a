"""Locating and reading the stored tables of a data folder.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Tables are read with their declared schema so no inference scan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
