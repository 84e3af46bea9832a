"""All stages in a row on odd documents, and links that must not be lost."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from reelstats.llm.language_id import keep_identified, mean_embeddings
from reelstats.llm.ngram_jaccard import ngram_jaccard_join
from reelstats.llm.quality_rules import keep_quality
from reelstats.llm.secret_scan import mask_secrets
from reelstats.tables import table_path
from tests.conftest import data_dir

CLASHING = ["_m", "_p", "_all", "_known", "_kept", "_lang", "_source", "_fence", "_row"]


def test_stages_keep_columns_that_clash_with_their_own(spark):
    docs = spark.read.parquet(table_path(data_dir("sf0.001"), "documents"))
    clashing = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in CLASHING})
    for stage in (keep_quality, keep_identified, mask_secrets):
        plain = {row.doc_id: tuple(row) for row in stage(docs).collect()}
        found = stage(clashing)
        assert found.columns == clashing.columns
        rows = found.collect()
        assert {row.doc_id: tuple(row)[: len(docs.columns)] for row in rows} == plain
        assert all(row[name] == f"{name}{row.doc_id}" for row in rows for name in CLASHING)


def test_all_stages_on_odd_documents(spark, scratch):
    docs = spark.read.parquet(table_path(data_dir("sf0.001"), "documents"))
    odd = [(9_000_001, None, None, None, None), (9_000_002, "", "en", "src0", 0), (9_000_003, "½ ² 7", "en", "src0", 5)]
    again = docs.limit(5).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    docs.union(spark.createDataFrame(odd, docs.schema)).union(again).write.parquet(table_path(scratch, "documents"))
    packed = corpus_pipeline.run(spark, scratch)
    kept = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    stored = {row.doc_id for row in docs.select("doc_id").collect()}
    assert kept <= stored and len(kept) > len(stored) / 2


def test_isolated_pairs_at_the_limit_are_linked(spark):
    # Made-up words; each pair shares all but one of its shingles with no other text.
    rows = []
    for i, size in enumerate(np.resize([10, 20, 30], 3000).tolist()):
        words = [f"w{i}x{k}" for k in range(size + 2)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent in ((3, 90), (4, 80)):
        found = ngram_jaccard_join(docs, size, percent).where("component_id != doc_id - doc_id % 2").count()
        assert found == 0


def test_mean_embeddings_do_not_depend_on_neighbours_or_pieces():
    import pyarrow as pa

    table = np.random.default_rng(2).normal(size=(1 << 15, 9)).astype(np.float32)
    texts = ["abc", None, "", "é", "some words " * 9000, "x", "abc"]
    together = mean_embeddings(pa.array(texts, pa.string()), table)
    alone = np.concatenate([mean_embeddings(pa.array([text], pa.string()), table) for text in texts])
    assert np.allclose(together, alone, atol=1e-5) and not together[1].any() and together[0].any()
