"""Catalogue queries and the exploration job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelstats import schemas, session
from reelstats.operators import catalog as cat
from reelstats.operators.metrics import counted
from reelstats.sinks.console import preview
from reelstats.sources.files import read_optional_catalog as _read_titles
from reelstats.tables import read_table, table_path

log = logging.getLogger(__name__)

CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS movie_count
FROM (SELECT DISTINCT movie_id, category FROM movie_catalog)
GROUP BY category"""

MOVIES_IN_CATEGORY_SQL = """
SELECT DISTINCT CAST(movie_id AS INTEGER) AS movie_id, title, category
FROM movie_catalog WHERE category = 'Sci-Fi'"""

TITLES_SQL = """
SELECT DISTINCT CAST(movie_id AS INTEGER) AS movie_id, title
FROM movie_catalog WHERE title IS NOT NULL"""

DUPLICATE_IDS_SQL = """
SELECT CAST(movie_id AS INTEGER) AS movie_id, count(*) AS line_count
FROM movie_catalog GROUP BY movie_id HAVING count(*) > 1"""

PREVIEW_SQL = """
SELECT DISTINCT CAST(movie_id AS INTEGER) AS movie_id, title, category
FROM movie_catalog ORDER BY movie_id LIMIT 10"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per exact category value."""
    session.prepare(spark)
    return cat.category_counts(read_table(spark, data_dir, "movie_catalog"))


def movies_in_category(spark: SparkSession, data_dir: str, category: str = cat.DEFAULT_CATEGORY) -> DataFrame:
    """Movies of one category, matched exactly."""
    session.prepare(spark)
    return cat.movies_in_category(read_table(spark, data_dir, "movie_catalog"), category)


def read_optional_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title lookup table; empty (not an error) when the catalogue is absent."""
    session.prepare(spark)
    return _read_titles(spark, table_path(data_dir, "movie_catalog"))


def duplicate_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids on more than one catalogue line."""
    session.prepare(spark)
    return cat.duplicate_ids(read_table(spark, data_dir, "movie_catalog"))


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten distinct catalogue lines by movie id."""
    session.prepare(spark)
    return cat.preview(read_table(spark, data_dir, "movie_catalog"))


def explore_catalog(spark: SparkSession, catalog_path: str, out_dir: str,
                    category: str = cat.DEFAULT_CATEGORY) -> DataFrame:
    """The exploration job: read with a declared schema, print the schema and
    the first ten lines untruncated, write the category counts and the
    listing of one category. Returns the category counts as written."""
    session.prepare(spark)
    catalog = spark.read.schema(schemas.MOVIE_CATALOG).parquet(catalog_path)
    # Ten rows reach the driver: a bounded preview, as printed by the job.
    preview(cat.catalog_lines(catalog), 10, ["movie_id"])
    counts_path = f"{out_dir}/category_counts"
    listing_path = f"{out_dir}/movies_in_category"
    counts, counts_obs = counted(cat.category_counts(catalog))
    counts.write.mode("errorifexists").parquet(counts_path)
    listing, listing_obs = counted(cat.movies_in_category(catalog, category))
    listing.write.mode("errorifexists").parquet(listing_path)
    log.info("wrote %d categories and %d %s movies", counts_obs.get["rows"], listing_obs.get["rows"], category)
    return spark.read.parquet(counts_path)


def catalog_explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on the stored catalogue."""
    return explore_catalog(spark, table_path(data_dir, "movie_catalog"),
                           session.work_dir(spark, "catalog-explore"))


def clean_catalog(catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write the tidy catalogue and the number of movies per genre under ``out_dir``; returns the tidy catalogue."""
    table = f"{out_dir}/catalog"
    cat.tidy_catalog(catalog).write.mode("errorifexists").parquet(table)
    tidy = catalog.sparkSession.read.parquet(table)
    cat.genre_counts(tidy).write.mode("errorifexists").parquet(f"{out_dir}/genre_counts")
    return tidy


def catalog_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's tidy title, second name and genres."""
    session.prepare(spark)
    return clean_catalog(read_table(spark, data_dir, "movie_catalog"), session.work_dir(spark, "catalog-cleaning"))
