"""Prepare a text corpus for training: filter, de-duplicate, mask secrets, pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm.language_id import keep_identified
from reelstats.llm.ngram_jaccard import drop_near_duplicates
from reelstats.llm.packing import TOKENIZER_FILE, pack_documents
from reelstats.llm.quality_rules import keep_quality
from reelstats.llm.queries import tokenizer_path
from reelstats.llm.secret_scan import mask_secrets
from reelstats.llm.staging import staged
from reelstats.session import prepare
from reelstats.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules of their language and source reject."""
    return keep_quality(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised with enough certainty."""
    return keep_identified(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (5-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and random strings in the texts."""
    return mask_secrets(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training windows."""
    return pack_documents(docs, tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = prepare(spark).read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
