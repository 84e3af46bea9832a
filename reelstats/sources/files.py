"""Batch sources: headered CSV, click logs, the optional title catalogue, SQL."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats import schemas

log = logging.getLogger(__name__)

# Error conditions that mean "the catalogue is not there" rather than "broken".
_MISSING_CONDITIONS = ("PATH_NOT_FOUND", "UNRESOLVED_COLUMN")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A headered CSV; types from ``schema`` or, without one, inferred."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType, line_end: str = "\r\n") -> DataFrame:
    """CSV exports whose text must arrive unchanged: quotes, commas and line breaks inside fields.

    Quotes in a field are doubled; an empty field is null, a quoted empty one is
    empty text. A value that does not fit its column's type fails the import.
    A file is read by one task, because a line break may lie inside a field.
    """
    return spark.read.schema(schema).csv(
        path, header=True, multiLine=True, mode="FAILFAST", quote='"', escape='"',
        lineSep=line_end,  # a detected line end would also replace those inside fields
        nullValue="\0null",  # no field's text; with the default, quoted empty text would be null too
    )


def read_click_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A click log. A text log (CSV) is read with every column as a string and
    its sequence number and ingest time cast, so a bad id or time stays raw."""
    if fmt == "csv":
        raw = spark.read.option("header", True).schema(schemas.CLICK_LOG_TEXT).csv(path)
        return typed_log(raw)
    return spark.read.schema(schemas.CLICK_LOG).format(fmt).load(path)


def typed_log(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.expr("try_cast(seq_no AS BIGINT)").alias("seq_no"),
        F.expr("try_cast(ingest_time AS TIMESTAMP)").alias("ingest_time"),
        "movie_id",
        "click_time",
    )


def _is_missing(exc: AnalysisException) -> bool:
    condition = exc.getCondition() or ""
    return any(condition.startswith(c) for c in _MISSING_CONDITIONS)


def read_optional_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``(movie_id, title)`` per catalogued movie with a title.

    A catalogue that does not exist, or lacks the id or title column, gives
    an empty table (and a log line) so the calling job goes on with
    ``unknown`` titles; any other read error propagates.
    """
    try:
        reader = spark.read
        if fmt == "csv":
            reader = reader.option("header", True)
        catalog = reader.format(fmt).load(path)
        titles = catalog.select(F.col("movie_id").cast("int").alias("movie_id"), F.col("title").cast("string"))
        titles.schema  # resolve now so a missing column surfaces here
    except AnalysisException as exc:
        if not _is_missing(exc):
            raise
        log.warning("catalogue %s unavailable (%s); titles fall back to 'unknown'", path, exc.getCondition())
        return spark.createDataFrame([], schemas.TITLES)
    # Repeated catalogue lines are exact copies, so whole-row distinct keeps one per id.
    return titles.where(F.col("title").isNotNull()).distinct()


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temporary views and run ``text`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
