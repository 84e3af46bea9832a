"""Relational tables over JDBC: the served leaderboard tables.

Large tables are read in parallel by splitting a numeric column into
ranges; writes go through Spark's batched JDBC writer. An additive merge of
totals is done by writing a staging table and running the database's own
merge statement, which needs a driver on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def replace_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, **options: str) -> None:
    """Replace a table's rows: truncate (keeping its definition), then insert."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .mode("overwrite")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, **options: str) -> None:
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_size)
    ).mode("append")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
