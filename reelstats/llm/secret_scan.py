"""Secret scan: known patterns, and strings that are too random to be words.

Every step is a Spark SQL expression. A text is split at the matches of a
pattern, so the lengths of the parts give the place of each match in code
points.

Strings of one character class (hexadecimal digits; letters, digits and signs
of encoded data; small letters with digits; letters of both cases) are
candidates. A window slides over a candidate. The counts
of its characters change by one character in and one out, and with them the
sum of ``c * log2(c)`` that gives the window's Shannon entropy. A candidate
whose highest entropy reaches its class's limit is reported, unless it is on
the allow-list or overlaps a known pattern's match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 20


@dataclass(frozen=True)
class Pattern:
    """A secret's form: its regular expression, and the group whose length counts."""

    kind: str
    regex: str
    least: int
    group: int = 0


@dataclass(frozen=True)
class RandomStrings:
    """A character class and the lowest entropy (bits a character) that no ordinary string reaches."""

    kind: str
    regex: str
    entropy: float


PATTERNS = (
    Pattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        6,
        2,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 20),
    Pattern("hex", r"[0-9a-f]{24,}", 24),
)
CLASSES = (
    RandomStrings(
        "random_hex",
        r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{20,}(?![A-Za-z0-9])",
        3.0,
    ),
    RandomStrings(
        "random_text",
        r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}",
        3.7,
    ),
    RandomStrings(
        "random_small",
        r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}(?![A-Za-z0-9])",
        3.5,
    ),
    # Joined words have as high an entropy, but hardly ever both adjoining capitals and a small letter between capitals.
    RandomStrings(
        "random_letters",
        r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[A-Z]{2})(?=[A-Za-z+/_=-]*[A-Z][a-z][A-Z])[A-Za-z+/_=-]{20,}(?![A-Za-z0-9+/_=-])",
        3.7,
    ),
)
#: Strings that may look random and are no secrets: those with a stated example or a part of an address as a whole
#: part between signs, and names with a number.
ALLOWED = (
    r"(?<![A-Za-z0-9])(?i:example|placeholder|dummy|https?|www)(?![A-Za-z0-9])"
    r"|^[a-z]*(?:[A-Z][a-z]+)*+[0-9]{1,4}$|^[A-Z]+[0-9]{1,4}$"
)

_SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def _matches(text: Column, regex: str) -> Column:
    """The matches of ``regex`` as structs of start, end (exclusive) and the matched text."""
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    steps = F.zip_with(F.split(text, regex, -1), found, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>").alias("out"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.length(item["hit"])
        here = F.struct(begin.alias("start"), end.alias("end"), item["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(here)).alias("out"))

    whole = F.filter(steps, lambda item: item["hit"].isNotNull())
    return F.aggregate(whole, start, step, lambda state: state["out"])


def _spans(text: Column, order: int, kind: str, regex: str, keep: Callable[[Column], Column]) -> Column:
    """The kept matches of one kind; texts without a match are only scanned once."""
    hits = F.transform(
        F.filter(_matches(text, regex), lambda x: keep(x["hit"])),
        lambda x: F.struct(x["start"], F.lit(order).alias("order"), x["end"], F.lit(kind).alias("kind")),
    )
    return F.when(text.rlike(regex), hits).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>"))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters of a string."""
    letters = F.split(value, "")
    known = F.array_distinct(letters)
    share = lambda count: F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))
    start = F.struct(
        F.transform(known, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least")
    )

    def step(state: Column, i: Column) -> Column:
        entering = F.array_position(known, F.get(letters, i)).cast("int") - 1
        leaving = F.when(i >= window, F.array_position(known, F.get(letters, i - window)).cast("int") - 1).otherwise(-1)
        grown = F.get(state["counts"], entering)
        added = state["sum"] + share(grown + 1) - share(grown)
        counts = F.transform(state["counts"], lambda c, k: c + (k == entering).cast("int"))
        shrunk = F.get(counts, leaving)
        total = F.when(leaving >= 0, added + share(shrunk - 1) - share(shrunk)).otherwise(added)
        least = F.when(i >= window - 1, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(
            F.transform(counts, lambda c, k: c - (k == leaving).cast("int")).alias("counts"),
            total.alias("sum"),
            least.alias("least"),
        )

    bits = F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, step, lambda state: state["least"])
    return F.log2(F.lit(float(window))) - bits / window


def known_spans(text: Column) -> Column:
    """Matches of the known patterns: structs of start, order of the kind, end (exclusive) and kind, in order."""

    def long_enough(p: Pattern) -> Callable[[Column], Column]:
        return lambda hit: F.length(F.regexp_extract(hit, p.regex, p.group)) >= p.least

    return F.array_sort(F.concat(*(_spans(text, i, p.kind, p.regex, long_enough(p)) for i, p in enumerate(PATTERNS))))


def random_spans(text: Column, window: int = WINDOW) -> Column:
    """Strings of high entropy that the allow-list does not name, as :func:`known_spans` gives them."""

    def random_enough(c: RandomStrings) -> Callable[[Column], Column]:
        return lambda hit: ~F.rlike(hit, F.lit(ALLOWED)) & (highest_entropy(hit, window) >= c.entropy)

    kinds = enumerate(CLASSES, len(PATTERNS))
    return F.concat(*(_spans(text, i, c.kind, c.regex, random_enough(c)) for i, c in kinds))


def _scanned(docs: DataFrame, window: int) -> DataFrame:
    """Add ``_known`` and ``_all``, the spans of each text; no random string overlaps a span of an earlier kind."""
    text = F.coalesce("text", F.lit(""))
    scanned = docs.withColumns({"_known": known_spans(text), "_random": random_spans(text, window)})
    apart = lambda x, others: ~F.exists(others, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    scanned = scanned.withColumn("_random", F.filter("_random", lambda x: apart(x, F.col("_known"))))
    earlier = lambda x: F.filter("_random", lambda y: y["order"] < x["order"])
    fresh = F.filter("_random", lambda x: apart(x, earlier(x)))
    return scanned.withColumn("_all", F.array_sort(F.concat("_known", fresh)))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scan_secrets(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the secrets of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_assign``, ``n_access`` and ``n_hex``
    (matches of the known patterns), ``base_sha256`` (digest of those spans as
    text) and ``spans`` (all spans as ``kind:start:end``, joined by commas;
    places are code points and ends exclusive). A null text counts as empty.
    """
    scanned = _scanned(docs.select("doc_id", "text"), window)
    kinds = F.transform("_known", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, p.kind))).cast("long").alias(f"n_{p.kind}") for p in PATTERNS
    ]
    return scanned.select(
        "doc_id", *counts, F.sha2(_written("_known"), 256).alias("base_sha256"), _written("_all").alias("spans")
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]", window: int = WINDOW) -> DataFrame:
    """Put ``mask`` in place of every secret in ``text``; rows and other columns stay, ``n_chars`` follows the text."""

    def step(state: Column, span: Column) -> Column:
        plain = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        part = F.when(span["start"] >= state["at"], F.concat(plain, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], part).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    masked = F.when(F.size("_all") > 0, F.aggregate("_all", start, step, rest)).otherwise(F.col("text"))
    # Within a struct, no column can clash with those that the scan adds.
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row"), "text")
    out = _scanned(rows, window).withColumn("text", masked)
    row = F.col("_row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(F.size("_all") > 0, length).otherwise(F.col("_row.n_chars")))
    return out.select(row.alias("_row")).select("_row.*")
