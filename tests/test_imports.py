"""Imported tables."""

import glob

import pyarrow.parquet as pq

from reelstats.plans.imports import import_exports


def test_a_large_export_becomes_a_table_that_many_tasks_can_read(spark, scratch):
    rows = spark.range(600_000).selectExpr("id AS movie_id", "sha2(string(id), 256) AS title", "'Drama' AS category")
    rows.coalesce(1).write.option("header", True).option("lineSep", "\r\n").csv(f"{scratch}/catalog")
    report = import_exports(spark, {"movie_catalog": f"{scratch}/catalog"}, f"{scratch}/tables").collect()
    assert {row.distinct_values for row in report} == {600_000, 1}
    (file,) = glob.glob(f"{scratch}/tables/movie_catalog.parquet/*.parquet")
    assert pq.ParquetFile(file).num_row_groups >= 3
