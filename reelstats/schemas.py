"""Declared schemas of the stored tables and of the main outputs."""

from pyspark.sql import types as T

MOVIE_CATALOG = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
])

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

# The click log as the message log delivers it: id and time stay raw text.
CLICK_LOG = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("click_time", T.StringType()),
])

# The same records from a text log (CSV): every column arrives as a string.
CLICK_LOG_TEXT = T.StructType([
    T.StructField(f.name, T.StringType()) for f in CLICK_LOG.fields
])

CLICK_TOTALS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("total_click", T.LongType()),
    T.StructField("update_time", T.TimestampType()),
])

TOTAL_INCREMENTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("increment", T.LongType()),
])

LOG_INCREMENTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("increment", T.LongType()),
])

LOG_TOTALS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("total_click", T.LongType()),
    T.StructField("update_time", T.TimestampType()),
])

RECO_STORE = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("predict_rating", T.StringType()),
])

# Typed outputs.
CLICKS = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
])

STORED_TOTALS = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("total_click", T.LongType()),
    T.StructField("update_time", T.TimestampType()),
])

APPLIED_BATCHES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# The last micro-batch applied by a streaming run.
RUN_MARKS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("last_batch", T.LongType()),
])

WINDOW_SNAPSHOT = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
])

TITLES = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
])

TABLES = {
    "movie_catalog": MOVIE_CATALOG,
    "movie_ratings": MOVIE_RATINGS,
    "click_log": CLICK_LOG,
    "click_totals": CLICK_TOTALS,
    "total_increments": TOTAL_INCREMENTS,
    "log_increments": LOG_INCREMENTS,
    "log_totals": LOG_TOTALS,
    "reco_store": RECO_STORE,
}
