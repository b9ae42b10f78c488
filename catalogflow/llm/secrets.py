"""Secrets in documents: known forms, and strings that look random.

Known forms are found by pattern.  Other long runs of letters and digits are
judged by how random they are: the alphabet is inferred from the characters,
then three tests ask whether uniform random characters could look like this:
chi-squared (each character equally often), runs (changes between the lower
and upper half of the alphabet) and serial correlation (each character against
the next).  Their p-values are combined by Fisher's method.

Random strings spread evenly over the p-values and others crowd near zero.  So
for each alphabet and length band the share of others above a p-value can be
estimated from the whole corpus, and the band's cut is the lowest one that
keeps this share within FALSE_SHARE, give or take the estimate's own error:
where strings are few, the lowest cut stands.  A string counts once, however
often it is copied.  Short strings are harder to tell apart and get a higher
cut by themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the group that must have the least number of characters.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: A candidate with characters of both pairs, such as a URL path, is no single string; its parts in either alphabet are judged.
PAIRS = (("[+/]", r"[A-Za-z0-9+/]{20,}"), ("[_-]", r"[A-Za-z0-9_-]{20,}"))
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Pattern of the whole string, and the alphabet in order; the first that fits counts.
ALPHABETS = (
    ("^[0-9a-f]+$", DIGITS + LOWER[:6]),
    ("^[0-9A-F]+$", DIGITS + UPPER[:6]),
    ("^[A-Z2-7]+$", UPPER + DIGITS[2:8]),
    ("^[a-z0-9]+$", DIGITS + LOWER),
    ("^[A-Za-z0-9]+$", DIGITS + UPPER + LOWER),
    ("^[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"),
    ("^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"),
)
CUTS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3)
FALSE_SHARE = 0.05
ERRORS = 2  # standard errors by which the estimated share may exceed it
BLOCK = 256  # spans of a text that are handled at once, so that work doesn't grow with the square of their number


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def blocks_of(spans: Column) -> Column:
    """An array cut into arrays of BLOCK elements."""
    last = F.greatest(F.size(spans) - 1, F.lit(0)) / BLOCK
    return F.transform(F.sequence(F.lit(0), F.floor(last).cast("int")), lambda b: F.slice(spans, b * BLOCK + 1, F.lit(BLOCK)))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from the left as an array of (start, end, part): code
    points, end exclusive, and the text of a group."""
    found = F.struct(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    kind = "array<struct<start:int,end:int,part:string>>"
    none, end_of = F.array().cast(kind), lambda spans: F.try_element_at(spans, F.lit(-1))["end"]

    def place(done: Column, hit: Column, before: Column) -> Column:
        start = F.coalesce(end_of(done), before) + F.length(hit["between"])
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + F.length(hit["whole"])).alias("end"), hit["part"].alias("part"))))

    def place_block(done: Column, block: Column) -> Column:
        before = F.coalesce(end_of(F.try_element_at(done, F.lit(-1))), F.lit(0))
        return F.concat(done, F.array(F.aggregate(block, none, lambda spans, hit: place(spans, hit, before))))

    def placed(f: Column) -> Column:
        hits = F.slice(F.arrays_zip(f["between"], f["whole"], f["part"]), 1, F.size(f["whole"]))
        return F.flatten(let(hits, lambda h: F.aggregate(blocks_of(h), F.array().cast(f"array<{kind}>"), place_block)))

    return F.when(text.rlike(pattern), let(found, placed)).otherwise(none)


def upper_tail(z: Column) -> Column:
    """About the chance that a standard normal value exceeds z."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070565 * z * z * z))


def randomness(text: Column, alphabet: Column) -> Column:
    """The combined p-value of the three tests for one string."""
    values = F.transform(F.split(text, ""), lambda c: F.instr(alphabet, c).cast("double"))

    def tests(v: Column) -> Column:
        n, k = F.size(v).cast("double"), F.length(alphabet).cast("double")
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)  # a sum of doubles
        pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v)).alias("b"))
        squares = total(F.transform(F.array_distinct(v), lambda d: F.pow(F.size(F.filter(v, lambda x: x == d)), F.lit(2.0))))
        spread = 2 / (9 * (k - 1))
        uniform = (F.cbrt((squares * k / n - n) / (k - 1)) - 1 + spread) / F.sqrt(spread)

        high = F.size(F.filter(v, lambda x: x > k / 2)).cast("double")
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > k / 2) != (p["b"] > k / 2))).cast("double")
        expected = 2 * high * (n - high) / n
        runs = F.abs(changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.01)))

        mean = (k + 1) / 2
        around = total(F.transform(v, lambda x: (x - mean) * (x - mean)))
        together = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)))
        serial = F.abs(together / F.greatest(around, F.lit(1.0))) * F.sqrt(n)

        chances = (upper_tail(uniform), 2 * upper_tail(runs), 2 * upper_tail(serial))
        half = sum((-F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-300))) for p in chances), F.lit(0.0))
        return let(half, lambda x: F.exp(-x) * (1 + x + x * x / 2))  # chi-squared tail with six degrees of freedom

    return let(values, tests)


def candidates_in(text: Column) -> Column:
    """Strings (start, end, part) to judge: they have a letter and a digit.

    The two readings of a run with characters of both PAIRS may overlap, since
    either can hold a secret that the other cuts in two.
    """

    def strings(hit: Column) -> Column:
        parts = F.concat(*(matches(hit["part"], pattern) for _, pattern in PAIRS))
        placed = F.transform(parts, lambda m: F.struct((hit["start"] + m["start"]).alias("start"), (hit["start"] + m["end"]).alias("end"), m["part"].alias("part")))
        return F.when(hit["part"].rlike(PAIRS[0][0]) & hit["part"].rlike(PAIRS[1][0]), placed).otherwise(F.array(hit))

    return F.filter(F.flatten(F.transform(matches(text, CANDIDATE), strings)), lambda m: m["part"].rlike("[0-9]") & m["part"].rlike("[A-Za-z]"))


def judged(hit: Column) -> Column:
    """A candidate's place, band (alphabet and length doubling), hash and p-value."""
    alphabet = F.coalesce(*(F.when(hit["part"].rlike(p), F.lit(a)) for p, a in ALPHABETS))
    band = F.concat_ws(":", F.instr(F.lit("|".join(a for _, a in ALPHABETS)), alphabet), F.floor(F.log2(F.length(hit["part"]))))
    return F.struct(hit["start"].alias("start"), hit["end"].alias("end"), band.alias("band"), F.xxhash64(hit["part"]).alias("code"), randomness(hit["part"], alphabet).alias("p"))


def lowest_cut(half: int, above: list[int]) -> float:
    """The first of CUTS that leaves few enough others, given how many strings
    have a p-value above 0.5 and above each cut."""
    for cut, n in zip(CUTS, above, strict=True):
        others = n - 2 * half * (1 - cut)
        if others <= FALSE_SHARE * n + ERRORS * math.sqrt(n * (1 - 2 * cut)):
            return cut
    return 0.5


def band_cuts(candidates: DataFrame) -> dict[str, float]:
    """The cut of each band: one small row for each alphabet and doubling of length."""
    p = F.col("p")
    above = [F.count(F.when(p > c, 1)).alias(str(i)) for i, c in enumerate(CUTS)]
    strings = candidates.select("band", "code", "p").distinct()
    rows = strings.groupBy("band").agg(F.count(F.when(p > 0.5, 1)).alias("half"), *above).collect()
    return {row["band"]: lowest_cut(row["half"], [row[str(i)] for i in range(len(CUTS))]) for row in rows}


def free_strings(strings: Column, known: Column) -> Column:
    """The strings that overlap none of the known spans, which are ordered by start."""

    def extent(block: Column) -> Column:
        return F.struct(block[0]["start"].alias("start"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end"), block.alias("spans"))

    def free(blocks: Column) -> Column:
        meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])  # whether two spans overlap
        return F.filter(strings, lambda m: ~F.exists(blocks, lambda b: meets(b, m) & F.exists(b["spans"], lambda s: meets(s, m))))

    return F.when(F.size(known) == 0, strings).otherwise(let(F.transform(blocks_of(known), extent), free))


def known_spans(text: Column, place: int) -> Column:
    """Spans (start, kind, end) of one of the KNOWN forms; kind is its place there."""
    _, pattern, group, least = KNOWN[place]
    long_enough = F.filter(matches(text, pattern, group), lambda m: F.length(m["part"]) >= least)
    return F.transform(long_enough, lambda m: F.struct(m["start"].alias("start"), F.lit(place).alias("kind"), m["end"].alias("end")))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's secrets: the id, and spans, an array of (start, kind, end).

    Spans are in code points with an exclusive end, ordered by start, then by
    kind as in KNOWN with random strings last.  Random strings must have a
    letter and a digit and overlap no span of a known form.  A null text is
    empty.  Rows that repeat an id are judged one by one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = [known_spans(text, place) for place in range(len(KNOWN))]
    found = docs.select(F.col(id_column), F.array_sort(F.concat(*known)).alias("known"), candidates_in(text).alias("strings")).checkpoint()
    free = free_strings(F.col("strings"), F.col("known"))
    found = found.select(id_column, "known", F.transform(free, judged).alias("candidates"))
    cuts = band_cuts(found.select(F.explode("candidates").alias("c")).select("c.*"))
    cut = F.create_map(*(F.lit(x) for pair in cuts.items() for x in pair)) if cuts else F.lit(None).cast("map<string,double>")
    random = F.transform(F.filter("candidates", lambda c: c["p"] > cut[c["band"]]), lambda c: F.struct(c["start"].alias("start"), F.lit(len(KNOWN)).alias("kind"), c["end"].alias("end")))
    names = F.array(*(F.lit(k[0]) for k in KNOWN), F.lit(RANDOM))
    spans = F.transform(F.array_sort(F.concat("known", random)), lambda s: F.struct(s["start"].alias("start"), names[s["kind"]].alias("kind"), s["end"].alias("end")))
    return found.select(id_column, spans.alias("spans"))
