"""The operators applied to the stored tables ``documents``, ``pages``, ``labels`` and ``embeddings``.

Each query is a function of ``(spark, data_dir)``. Tokenizer files come from
the folder that the environment variable ``TOKENIZER_DIR`` names.

Queries that learn leave out a fold of the documents, chosen by the CRC-32 of
``doc_id``, so their results can be judged on rows that they have not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.byte_bpe import RANK_FILE, byte_bpe_digests
from reelstats.llm.collocations import mine_collocations
from reelstats.llm.language_id import identify_languages
from reelstats.llm.main_text import extract_main_text
from reelstats.llm.nearest import nearest_vectors
from reelstats.llm.ngram_jaccard import ngram_jaccard_join
from reelstats.llm.packing import TOKENIZER_FILE, pack_documents
from reelstats.llm.quality_classifier import score_quality
from reelstats.llm.quality_rules import quality_verdicts
from reelstats.llm.secret_scan import scan_secrets
from reelstats.llm.sharding import balanced_shards
from reelstats.llm.spelling_variants import group_spelling_variants
from reelstats.session import prepare
from reelstats.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _outside_fold(folds: int, held: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds != held


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a 3-word shingle similarity of 0.9 or more."""
    return ngram_jaccard_join(_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether its source's rules keep it."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of even row counts, copies of a text together."""
    placed = balanced_shards(_table(spark, data_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out."""
    return identify_languages(_table(spark, data_dir, "documents"), _outside_fold(4, 2))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of full training windows."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER_FILE))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe_digests(_table(spark, data_dir, "documents"), tokenizer_path(RANK_FILE))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document's text is good; a fifth of the labels is held out."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return score_quality(documents, labels, _outside_fold(5, 0))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of passwords, keys and random strings in every document."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return mine_collocations(_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of six letters or more with the frequent word that it may be a misspelling of."""
    return group_spelling_variants(_table(spark, data_dir, "documents"))
