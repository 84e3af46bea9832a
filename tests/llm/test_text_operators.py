"""Text operators against plain Python on small, odd documents (all invented for the tests)."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from reelstats.llm import byte_bpe, packing
from reelstats.llm.ngram_jaccard import drop_near_duplicates, ngram_jaccard_join
from reelstats.llm.quality_rules import keep_quality, quality_verdicts
from reelstats.llm.queries import tokenizer_path
from reelstats.llm.secret_scan import mask_secrets, scan_secrets
from reelstats.llm.sharding import balanced_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: An invented key in the form of real ones.
KEY = "AKIA" + "Q7ZX2M4N6B8V1C3L"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, key string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeé日", k=draw.randint(1, 7))) for _ in range(400)]
    base = [" ".join(draw.choices(words, k=draw.randint(12, 300))) for _ in range(40)]
    made = [None, "", " \n\t", "one", "One two", "one TWO", "🙂 x\x1cy  \n z", "a " * 3000, f"key {KEY} end", "password = hunter2x!"]
    made += base + base[:10] + [base[3]] * 30
    for text in base[:20]:  # near copies
        parts = text.split(" ")
        for _ in range(3):
            copy = list(parts)
            copy[draw.randrange(len(copy))] = "changed"
            made.append(" ".join(copy))
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, ["en", None][i % 2], "s", None, 5, "k") for i, x in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_jaccard_components(docs, empty, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = _words(text)
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    lowest = {i: i for i in sets}
    linked = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in linked:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = {row[0]: (row[1], row[2]) for row in ngram_jaccard_join(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), lowest[i]) for i in sets}
    kept = drop_near_duplicates(docs, size, percent)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {i for i in sets if lowest[i] == i}
    assert ngram_jaccard_join(empty, size, percent).count() == 0


def test_quality_measures(docs, empty, texts):
    got = {row.doc_id: row for row in quality_verdicts(docs).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].base_failed) == (
            len(words), sum(map(len, words)), len(repeated), failed
        )
        assert not (failed and got[i].kept)
    assert keep_quality(docs).count() == sum(row.kept for row in got.values())
    assert quality_verdicts(empty).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, empty, texts):
    rows = balanced_shards(docs, shards=4).collect()
    by_shard, groups = defaultdict(list), defaultdict(set)
    for row in rows:
        by_shard[row.shard].append(row.slot)
        groups[texts[row.doc_id] or ""].add(row.shard)
        assert row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode())
    assert len(rows) == len(texts) and {len(x) for x in by_shard.values()} <= {len(rows) // 4, len(rows) // 4 + 1}
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert max(len(x) for x in groups.values()) <= 2  # the group of 32 copies may fill a shard
    assert balanced_shards(empty).count() == 0


@pytest.mark.parametrize("large", [0, 400])
def test_full_shards_hold_whole_groups(spark, large):
    texts = ["large"] * large + [f"pair {i // 2}" for i in range(1200 - large)]  # no text is single
    rows = balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=40).collect()
    groups = defaultdict(set)
    for row in rows:
        groups[texts[row.doc_id]].add(row.shard)
    assert set(Counter(row.shard for row in rows).values()) == {30}
    assert len(groups.pop("large", range(14))) == 14  # 400 rows need 14 shards of 30
    assert {len(x) for x in groups.values()} == {1}


def test_packed_pieces_hold_every_id_once(docs, empty, texts):
    path = tokenizer_path(packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces, windows = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, path).collect():
        pieces[row.doc_id].append(row)
        windows[row.sequence_id].append(row)
    for i, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for row in sorted(pieces[i], key=lambda x: x.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : at].tobytes())
        assert at == len(ids)
    for rows in windows.values():
        rows.sort(key=lambda x: x.offset)
        ends = list(itertools.accumulate(x.length for x in rows))
        assert [x.offset for x in rows] == [0, *ends[:-1]] and ends[-1] in [1 << k for k in range(13)]
    assert packing.pack_documents(empty, path).count() == 0


def test_byte_bpe_equals_the_reference_encoder(docs, texts):
    path = tokenizer_path(byte_bpe.RANK_FILE)
    words = byte_bpe.Vocabulary.from_file(path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=words.ranks, special_tokens={})
    for row in byte_bpe.byte_bpe_digests(docs, path).collect():
        text = texts[row.doc_id] or ""
        ids = plain.encode_ordinary(text)
        digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    encoder = byte_bpe.TextEncoder(words)
    encoder.known_parts.size = encoder.known_runs.size = words.apart.size = 3  # full all the time
    for text in filter(None, texts.values()):
        assert encoder.encode(text) == ",".join(map(str, plain.encode_ordinary(text)))
    draw = random.Random(2)
    for _ in range(50):  # appends and edits give the encoding of the whole
        data = bytes(draw.choices(b"the antion s", k=200))
        start, stop = sorted(draw.choices(range(201), k=2))
        changed = byte_bpe.PrefixEncoding(words, data[:120])
        changed.append(data[120:])
        changed.replace(start, stop, b"other")
        assert changed.last == byte_bpe.PrefixEncoding(words, data[:start] + b"other" + data[stop:]).last


def test_secret_spans(docs, empty, texts):
    got = {row.doc_id: row for row in scan_secrets(docs).collect()}
    key, password = (next(i for i, x in texts.items() if x and part in x) for part in (KEY, "hunter2x"))
    assert (got[key].n_access, got[key].spans) == (1, "access:4:24")
    assert (got[password].n_assign, got[password].spans) == (1, "assign:0:19")
    assert all(not got[i].spans for i in texts if i not in (key, password))
    masked = {row.doc_id: row.text for row in mask_secrets(docs).collect()}
    assert masked[key] == "key [secret] end" and masked[password] == "[secret]!"
    assert all(masked[i] == text for i, text in texts.items() if i not in (key, password))
    assert scan_secrets(empty).count() == 0


def test_random_strings_are_secrets(spark):
    made = "x9Kq" + "7fTzB2mWvR4pLs8JdYhN"  # an invented random string
    found = scan_secrets(spark.createDataFrame([(1, f"see {made} ok"), (2, "antidisestablishmentarianism2")], "doc_id long, text string"))
    assert {row.doc_id: row.spans for row in found.collect()} == {1: "random_text:4:28", 2: ""}


def test_random_strings_of_every_class_are_secrets(spark):
    made = {  # invented random strings
        "key-" + "q7x2m9v4k1z8" + "w3n6b5t0r2y7p4s1h8d3": "random_small:4:36",
        "qXvRTbNzKw" + "LmPcYdHsGfJaUeBk": "random_letters:0:26",
        "x9Kq7fwwwB2m" + "WvR4pLs8JdYhN": "random_text:0:25",
        "www/x9Kq7fTzB2m" + "WvR4pLs8JdYhN": "",
        "getElementsByTagNameFromDocument": "",
        "AbstractSingletonProxyFactory2": "",
    }
    found = scan_secrets(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert {list(made)[row.doc_id]: row.spans for row in found.collect()} == made


def test_near_copies_move_into_one_shard(spark):
    # Made-up texts: 60 families of three near copies among 600 unrelated ones.
    texts = [" ".join(f"f{i % 60}w{k}" for k in range(40 + i // 60)) for i in range(180)]
    texts += [" ".join(f"s{i}w{k}" for k in range(20)) for i in range(600)]
    rows = balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), shards=20).collect()
    assert set(Counter(row.shard for row in rows).values()) == {39}
    shard = {row.doc_id: row.shard for row in rows}
    cut = sum(shard[i] != shard[i % 60] for i in range(60, 180))
    assert len(shard) == len(texts) and cut <= 12  # 114 of 120 if placed at random
