"""What arrived in each column of a table, counted in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name, data_type, row_count, filled, distinct_values`` for every column.

    ``filled`` counts values that are neither null nor empty text. Equal values
    are counted together before the shuffle, so a value that fills a column
    does not burden one task.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
                 F.col(f"`{field.name}`").cast("string").alias("value"))
        for field in df.schema.fields
    ]))
    values = df.select(cells.alias("cell")).select("cell.*").groupBy("column_name", "data_type", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    filled = F.coalesce(F.col("value") != "", F.lit(False))
    return values.groupBy("column_name", "data_type").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.count_if(filled).alias("distinct_values"),
    )
