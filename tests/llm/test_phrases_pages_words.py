"""Collocations and spelling variants against plain Python, main texts against written pages."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelstats.llm.collocations import mine_collocations
from reelstats.llm.counting_filter import FilterBuilder, add_up, merge, permuted, restored, unpack
from reelstats.llm.main_text import extract_main_text, main_text
from reelstats.llm.spelling_variants import group_spelling_variants

FOLD = {i: i + 32 for i in range(65, 91)}
WORDS = ("the river runs past old mill towns and Große Straßen über éclair naïve ÿ× words wordy wards sword swords "
         "letter letters lettre better bettor").split()  # fmt: skip


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: frequent phrases, near words, nulls, repeated and long ones."""
    random = np.random.default_rng(3)
    weights = 1 / np.arange(1, len(WORDS) + 1)
    texts = []
    for i in range(300):
        words = random.choice(WORDS, int(random.integers(1, 120)), p=weights / weights.sum()).tolist()
        if i % 3 == 0:
            words[5:5] = ["old", "mill", "towns", "and", "better", "letters"]
        gaps = random.choice([" ", "  ", "\t", ". ", ",", "\n"], len(words), p=[0.8, 0.04, 0.04, 0.04, 0.04, 0.04])
        texts.append("".join(w + g for w, g in zip(words, gaps, strict=True)))
    texts += ["", None, " .,", "letters letters letters " * 60_000, "x" * 1_500_000 + " letters", texts[0], texts[0]]
    return [(i, text, ["en", "de", None][i % 3], "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, word string").repartition(3)


def brute_collocations(rows: list[tuple], least: int, top: int) -> set[tuple]:
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                found[lang].update(zip(*(words[i:] for i in range(k)), strict=False))
    out = set()
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= phrases[p[i:j]]
        }
        ranked = []
        for p in phrases.keys() - inside:
            cuts = [(1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, i, p.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("top", [2000, 5])
def test_collocations_equal_brute_force(docs, rows, top):
    got = [tuple(row) for row in mine_collocations(docs, min_count=20, top=top).collect()]
    assert len(got) == len(set(got)) > 10
    assert set(got) == brute_collocations(rows, 20, top)


def test_filters_are_lossless_and_merge():
    random = np.random.default_rng(1)
    words = random.integers(0, 2**64, 40, dtype=np.uint64)
    batches = [words[random.integers(0, 40, (5000, 3))] for _ in range(3)]
    keys = [np.column_stack([permuted(list(batch.T)), batch[:, 1:]]) for batch in batches]
    parts = defaultdict(list)
    for batch in keys:
        builder = FilterBuilder(part_bits=2)
        for part, packed in [*builder.add(batch), *builder.finish()]:
            parts[part].append(unpack(packed, part, 2))
    merged = [merge(filters) for filters in parts.values()]
    got = {tuple(k): n for found, counts in merged for k, n in zip(restored(found).tolist(), counts.tolist(), strict=True)}
    assert got == Counter(map(tuple, np.concatenate(batches).tolist()))


def test_equal_first_codes_do_not_share_a_counter():
    keys = np.array([[5, 1], [5, 2], [5, 1], [4, 9]], np.uint64)
    found, counts = add_up(keys, np.ones(4, np.int64))
    assert dict(zip(map(tuple, found.tolist()), counts.tolist(), strict=True)) == {(4, 9): 1, (5, 1): 2, (5, 2): 1}


def brute_variants(rows: list[tuple]) -> set[tuple]:
    counts = Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(FOLD)
            code = zlib.crc32(f"{doc_id}:{word}".encode())
            at = code % len(word)
            counts[word[:at] + word[at + 1 :] if code % 199 == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a: str, b: str) -> bool:
        if len(a) > len(b):
            a, b = b, a
        start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a != b and len(b) - len(a) < 2 and a[start + (len(a) == len(b)) :] == b[start + 1 :]

    around = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in around.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= 5 * counts[w]}
    out = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n, len(around[word]), counts.get(form.get(word))))
    return out


def test_spelling_variants_equal_brute_force(spark, docs, rows):
    # Chains of forms, and letters at both ends of the alphabet.
    extra = [(10_000 + i, " ".join([word] * n), None, "") for i, (word, n) in enumerate(
        [("colour", 400), ("colours", 70), ("coloursÿ", 9), ("xcolour", 5), ("àcolour", 6), ("coluor", 8), ("aaaaaa", 90), ("aaaaaaa", 9)]
    )]
    both = docs.union(spark.createDataFrame(extra, docs.schema))
    got = [tuple(row) for row in group_spelling_variants(both).collect()]
    want = brute_variants(rows + extra)
    assert len(got) == len(want) and set(got) == want
    assert ("coloursÿ", "colours", "colour") in {row[:3] for row in got}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert mine_collocations(none).count() == 0
    assert group_spelling_variants(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages).count() == 0


PAGE = """<!doctype html><html><head><title>Not this</title><style>p > b {}</style></head><body class="has-sidebar">
<header><h1>The Daily Site</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
<div id="cookieNotice">We use cookies on this site and you have to live with it, as all of us have to.</div>
<article><header><h1>Mills &amp; towns</h1></header><p>The river runs past the&nbsp;old <b>mill</b>towns,<br>and it is
slow here.<p>Short one.<div class="ad">Buy the best mill in town, it is on sale for you and for your family.</div>
<ul><li>One thing that is <a href=/c>linked</a> in part<li>a &lt; b</ul><script>if (a < b) document.write("</p>")</script>
<aside>Related: more of the same, as it was written by the same people who wrote this.</aside></article>
<section class="comments"><p>I have read this and it is the best text that I have ever read on this site.</section>
<form><label>Name</label><input></form><footer>&copy; 2024 The Daily Site</footer></body></html>"""  # made up


def test_article_of_a_marked_page():
    want = ["Mills & towns", "The river runs past the old milltowns, and it is slow here.", "Short one.",
            "One thing that is linked in part", "a < b"]
    assert main_text(PAGE) == "\n\n".join(want)
    assert main_text(PAGE.replace("article", "main")) == "\n\n".join(want)


def test_blocks_decide_without_marks():
    long = "The mill was built by the people of the town, and it has been in use for more than a hundred years."
    links = "".join(f"<div><a href=/{i}>Section {i}</a></div>" for i in range(5))
    page = f"<div>Menu</div>{links}<div>Title</div><div>{long}</div><div>Then it fell.</div><p>{long}</p>{links}<div>Contact</div>"
    assert main_text(page) == "\n\n".join(["Title", long, "Then it fell.", long])


@pytest.mark.parametrize("html", [None, "", "   ", "<", "<p", "<!-- open", "<script>never closed <p>text", "</p></div>", "<nav>Menu</nav>"])
def test_pages_without_text(html):
    assert main_text(html) == ""


def test_odd_pages_keep_their_rows(spark):
    deep = "<article>" + "<div>" * 20_000 + "The end of it is here, as it was for all of the others who came to this place."
    quotes = "<article><p>It is a text that was left with " + '<a "' * 50_000
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None), (3, "u", deep, "x"), (4, "u", quotes, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((row.page_id or 0, row.n_chars) for row in extract_main_text(pages).collect())
    assert got[0] == (0, 0) and got[1] == got[2] == (1, len(main_text(PAGE))) and got[3] == (3, 78) and got[4][0] == 4
