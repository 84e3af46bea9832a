"""Vector search against brute force, and learned operators on held-out texts (all invented for the tests)."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm.language_id import identify_languages, keep_identified
from reelstats.llm.nearest import VantageTree, distances, nearest_vectors
from reelstats.llm.quality_classifier import score_quality


def test_tree_search_is_exact_without_relaxation():
    draw = np.random.default_rng(4)
    points = np.concatenate((draw.normal(size=(900, 6)), np.ones((200, 6))))  # with many equal vectors
    ids = draw.permutation(len(points))
    near, score = VantageTree(ids, points).search(ids[:80], points[:80], 10)
    away = distances(points[:80], points)
    away[np.arange(80), np.arange(80)] = np.inf
    for i in range(80):
        assert near[i].tolist() == ids[np.lexsort((ids, away[i]))[:10]].tolist()


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [1.0, 3.0]), (6, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [tuple(row) for row in found.collect()] == [(0, 1, 5, 3.0)]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    parts = {"aa": ["ther", "ing", "oun"], "bb": ["sch", "keit", "ung"]}
    rows = []
    for i in range(300):
        lang = "ab"[i % 2] * 2
        words = ["".join(draw.choices(parts[lang], k=draw.randint(1, 3))) for _ in range(40)]
        bad = i % 3 == 0
        rows.append((i, " ".join(w + "###" * bad for w in words), lang, int(not bad)))
    rows += [(300, None, "aa", None), (301, "123 !", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_held_out_languages(docs):
    rows = identify_languages(docs, F.col("doc_id") % 5 != 0).join(docs, "doc_id").collect()
    assert all(row.lang_pred == row.lang for row in rows if row.held_out and row.doc_id < 300)
    assert {row.lang_pred for row in rows if row.doc_id >= 300} == {"und"}


def test_texts_in_unlearned_languages_are_dropped(spark, docs):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices(["lla", "mpo", "quí"], k=draw.randint(1, 3)))
    other = [(400 + i, " ".join(word() for _ in range(40)), None, None) for i in range(50)]
    kept = {row.doc_id for row in keep_identified(docs.union(spark.createDataFrame(other, docs.schema))).collect()}
    assert max(kept) < 300 and len(kept) > 285


def test_few_labelled_texts_do_not_reject_the_rest(docs):
    labelled = F.when(F.col("doc_id") < 6, F.col("lang"))
    assert keep_identified(docs.withColumn("lang", labelled)).count() > 200


def test_held_out_quality(docs):
    rows = score_quality(docs, docs.select("doc_id", "quality"), F.col("doc_id") % 5 != 0).join(docs, "doc_id").collect()
    assert all(row.predicted == row.quality for row in rows if row.held_out and row.doc_id < 300)
    assert all(0 <= row.score <= 1 for row in rows)


def test_quality_is_learned_from_whole_texts(spark):
    # Made-up long texts; bad ones differ from good ones in their second half only.
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefgh", k=9)) for _ in range(2000)]
    junk = ["".join(draw.choices("#$%&XYZ", k=9)) for _ in range(2000)]
    rows = [
        (i, " ".join(draw.choices(words, k=800) + draw.choices(junk if i % 2 else words, k=800)), 1 - i % 2) for i in range(120)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = score_quality(docs.drop("quality"), docs.drop("text"), F.col("doc_id") % 5 != 0).where("held_out").collect()
    assert len(found) == 24 and all(row.predicted == 1 - row.doc_id % 2 for row in found)


def test_quality_without_labels_or_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert len({row.score for row in score_quality(docs, none, F.lit(True)).collect()}) == 1
    assert score_quality(docs.limit(0), none, F.lit(True)).count() == 0
