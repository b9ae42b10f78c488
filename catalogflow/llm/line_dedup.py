"""Removal of lines that nearly repeat an earlier line of the corpus.

Two lines match when the Jaccard similarity of their word sets is at least
SIMILARITY.  The search is an exact set-similarity join, in DataFrame operations
throughout:

- words are ordered by rarity, so that the first ones of a line (its prefix)
  are shared with few others; matching lines share a prefix word
- line lengths, the places of the shared word in both prefixes and a parity of
  each set, longer for long sets, rule out pairs that cannot reach the similarity
- what is left is verified on the words themselves

Lines with equal word sets are one set from the start.  A semi-join keeps the few
sets that may match an earlier one at all.  Each of these is compared with the
likeliest of the first sets in the lists of its prefix words, which settles most
members of a group of near copies.  Those still open are then compared with every
candidate.
"""

from __future__ import annotations

import os
from functools import reduce
from math import log2
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.session import broadcast_if_small, shuffles_freed, temporary_folder

SIMILARITY = 80  # percent
LEAST_WORDS = 4  # smaller sets reach the similarity only if they are equal
PLACE_BITS = 16  # word counts are kept for so many bits of the words' hashes
STEPS = 4  # counts are told apart by so many steps for each doubling
LANES = ("lane0", "lane1", "lane2", "lane3")  # 64 bits each of a set's parity
TWO_LANES, FOUR_LANES = 64, 192  # sets of so many words use more lanes than one: 64 bits are soon alike for all long sets

SPACES = r"[ \t\x0B\f\r]+"


def words_of(line: str) -> Column:
    """The words of a line; most lines have no white space but spaces, which are quicker to split at."""
    words = F.when(F.col(line).rlike(r"[\t\x0B\f\r]"), F.split(line, SPACES)).otherwise(F.split(line, " "))
    return F.array_remove(words, "")


def word_ranks(docs: DataFrame) -> Column:
    """An array with the rank of each hash value's words, by how often they occur in the corpus.

    Words are split at spaces only here, so those next to other white space
    count as rare.  Any order of words finds all matches.
    """
    place = F.shiftrightunsigned(F.xxhash64("word"), 64 - PLACE_BITS).cast("int").alias("place")
    ranks = ["0"] * (1 << PLACE_BITS)
    for row in docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy(place).count().collect():
        ranks[row.place] = str(int(STEPS * log2(row["count"])))
    return F.split(F.lit(",".join(ranks)), ",").cast("array<int>")


def flipped(bits: Column, code: Column) -> Column:
    """bits with the one changed that the last six bits of the code name."""
    return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)).cast("int")))


def lanes(n: Column) -> list[Column]:
    """The parities of the words in `codes`: 64 bits for each share of them that the next two bits of a code name.

    Short sets have one share and long ones up to four; unused lanes are 0.
    """

    def lane(i: int, shares: int) -> Column:
        def add(bits: Column, code: Column) -> Column:
            return F.when(code.bitwiseAND(F.lit(64 * (shares - 1))) == 64 * i, flipped(bits, code)).otherwise(bits)

        return F.aggregate("codes", F.lit(0).cast("long"), flipped if shares == 1 else add)

    none = F.lit(0).cast("long")
    one, two, four = ([lane(i, shares) if i < shares else none for i in range(4)] for shares in (1, 2, 4))
    return [F.when(n < TWO_LANES, one[i]).when(n < FOUR_LANES, two[i]).otherwise(four[i]).alias(name) for i, name in enumerate(LANES)]


def line_sets(docs: DataFrame, ranks: Column) -> DataFrame:
    """id, version, line, key (of the word set), n, lanes and prefix for each line with words.

    While sorted, a word is its rank in the highest byte and its hash below, so
    that these numbers are in the order of rarity.  The prefix keeps 31 bits of
    the hash: words that share them only make more candidates.
    """

    def ranked(code: Column) -> Column:
        rank = F.coalesce(F.get(ranks, F.shiftrightunsigned(code, 64 - PLACE_BITS).cast("int")), F.lit(0))
        return F.shiftleft(rank.cast("long"), 56) + F.shiftrightunsigned(code, 8)

    lines = docs.select("id", "version", F.posexplode(F.split("text", "\n")).alias("line", "words")).where(F.col("words").rlike(r"[^ \t\x0B\f\r]"))
    codes = F.transform(F.transform(words_of("words"), lambda w: F.xxhash64(w)), ranked)
    sets = lines.select("id", "version", "line", F.sort_array(F.array_distinct(codes)).alias("codes"))
    n = F.size("codes")
    first = F.when(n >= LEAST_WORDS, n - F.ceil(n * SIMILARITY / 100).cast("int") + 1).otherwise(0)
    return sets.select("id", "version", "line", F.xxhash64("codes").alias("key"), n.alias("n"), *lanes(n), F.transform(F.slice("codes", F.lit(1), first), lambda c: c.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")).alias("prefix"))


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, written as a compressed table in the folder and read from there."""
    path = os.path.join(folder, uuid4().hex)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def least_apart(a: str, b: str) -> Column:
    """How many words only one of two sets has, at least; lanes are joined to as many as both sets use."""
    lane = [F.col(f"{a}{name}").bitwiseXOR(F.col(f"{b}{name}")) for name in LANES]
    shorter = F.least(F.col(f"{a}n"), F.col(f"{b}n"))
    two = [lane[0].bitwiseXOR(lane[2]), lane[1].bitwiseXOR(lane[3])]
    one = F.bit_count(two[0].bitwiseXOR(two[1]))
    return F.when(shorter < TWO_LANES, one).when(shorter < FOUR_LANES, F.bit_count(two[0]) + F.bit_count(two[1])).otherwise(reduce(Column.__add__, map(F.bit_count, lane)))


def could_match(a: str, b: str) -> Column:
    """Whether two sets can match if the word at these places is the first they share; a and b hold n, at and lanes."""
    n, at, other_n, other_at = (F.col(f"{side}{c}") for side in (a, b) for c in ("n", "at"))
    both = n + other_n
    sizes = 100 * F.least(n, other_n) >= SIMILARITY * F.greatest(n, other_n)
    places = (100 + SIMILARITY) * F.least(n - at, other_n - other_at) >= SIMILARITY * both
    return sizes & places & ((100 + SIMILARITY) * least_apart(a, b) <= (100 - SIMILARITY) * both)


def entries(sets: DataFrame) -> DataFrame:
    """A row for each prefix word of each set: n, lanes, number, at and word.

    In the order of the stored columns, so that a join of these rows with themselves shuffles them once.
    """
    return sets.where("size(prefix) > 0").select("n", *LANES, "number", F.posexplode("prefix").alias("at", "word"))


def pairs_of(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    """Entries a with earlier ones b that they may match."""
    return a.alias("a").join(b.alias("b"), (F.col("a.word") == F.col("b.word")) & (F.col("b.number") < F.col("a.number")) & could_match("a.", "b."), how)


def likeliest(pairs: DataFrame) -> DataFrame:
    """The pair of each set that differs in the fewest words, as far as parities tell."""
    return pairs.groupBy("a.number").agg(F.min(F.struct(least_apart("a.", "b."), F.col("b.number").alias("other"))).alias("best")).select("number", "best.other")


def all_of(pairs: DataFrame) -> DataFrame:
    return pairs.select("a.number", F.col("b.number").alias("other")).distinct()


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The numbers of sets that match the one numbered `other`, compared by the words in the texts."""
    pairs = stored(pairs, folder)
    numbers = stored(pairs.select("number").union(pairs.select("other")).distinct(), folder)
    places = sets.join(broadcast_if_small(numbers), "number", "left_semi").groupBy(F.col("id").alias("of"), F.col("version").alias("of_version"))
    wanted = stored(places.agg(F.collect_list(F.struct("number", "line")).alias("wanted")), folder)
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    lines = docs.join(broadcast_if_small(wanted), same).select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("at"))
    found = lines.select("at.number", F.get("lines", "at.line").alias("line")).select("number", F.array_distinct(words_of("line")).alias("words"))
    found = stored(found, folder)
    both = pairs.join(found, "number").join(found.toDF("other", "other_words"), "other")
    shared = F.size(F.array_intersect("words", "other_words"))
    return stored(both.where((100 + SIMILARITY) * shared >= SIMILARITY * (F.size("words") + F.size("other_words"))).select("number").distinct(), folder)


def repeating_sets(sets: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """number of each set that matches a different set with an earlier first line."""
    left = stored(pairs_of(entries(sets), entries(sets), "left_semi"), folder)
    words = stored(left.select("word").distinct(), folder)
    lists = stored(entries(sets).join(broadcast_if_small(words), "word", "left_semi"), folder)
    firsts = lists.groupBy("word").agg(F.min(F.struct("number", "n", "at", *LANES)).alias("first")).select("word", "first.*")
    settled = []
    for others, choose in ((firsts, likeliest), (lists, all_of)):
        settled.append(verified(choose(pairs_of(left, others)), sets, docs, folder))
        left = left.join(broadcast_if_small(settled[-1]), "number", "left_anti")
    return reduce(DataFrame.union, settled)


def repeated_lines(texts: DataFrame, folder: str) -> DataFrame:
    """removed_id, removed_version and removed_lines: the places of lines that match an earlier one.

    Sets are numbered in the order of their first lines.
    """
    lines = stored(line_sets(texts, word_ranks(texts)), folder)
    same_set = [F.first(c).alias(c) for c in ("n", *LANES, "prefix")]
    firsts = lines.groupBy("key").agg(F.min(F.struct("id", "line", "version")).alias("first"), F.count(F.lit(1)).alias("copies"), *same_set)
    ordered = firsts.select("key", "first.*", "copies", "n", *LANES, "prefix").orderBy("id", "line", "key")
    sets = stored(ordered.withColumn("number", F.monotonically_increasing_id()), folder)
    near = repeating_sets(sets, texts, folder).withColumn("near", F.lit(True))
    repeated = sets.join(broadcast_if_small(near), "number", "left").where("near or copies > 1").select("key", F.struct("id", "line", "version").alias("first"), "near")
    judged = lines.select("id", "version", "line", "key").join(broadcast_if_small(stored(repeated, folder)), "key")
    gone = judged.where(F.col("near") | ~F.struct("id", "line", "version").eqNullSafe(F.col("first")))
    return gone.groupBy(F.col("id").alias("removed_id"), F.col("version").alias("removed_version")).agg(F.collect_set("line").alias("removed_lines")).checkpoint()


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the lines that match an earlier line.

    Lines are judged on the input: a line goes if any line with a smaller id,
    or before it in the same text, has a word set of at least SIMILARITY
    percent.  Words are runs of characters other than ASCII white space; blank
    lines stay.  Keeps all columns and adds n_lines and n_removed, replacing
    columns of these names; the text column has the lines left.

    A null text stays null and has no lines.  A null id sorts first; rows that
    repeat an id and its text are copies of one document.
    """
    docs = docs.drop("n_lines", "n_removed")
    texts = docs.select(F.col(id_column).alias("id"), F.hash(text_column).alias("version"), F.col(text_column).alias("text"))
    with shuffles_freed(docs.sparkSession), temporary_folder(docs.sparkSession) as folder:
        removed = repeated_lines(texts, folder)
    same = F.col(id_column).eqNullSafe(F.col("removed_id")) & (F.hash(text_column) == F.col("removed_version"))
    marked = docs.join(broadcast_if_small(removed), same, "left")
    numbers = F.coalesce("removed_lines", F.array().cast("array<int>"))
    kept = F.filter(F.split(text_column, "\n"), lambda _, i: ~F.array_contains(numbers, i))
    text = F.when(F.size(numbers) > 0, F.array_join(kept, "\n")).otherwise(F.col(text_column))
    n_lines = F.coalesce(F.size(F.split(text_column, "\n")), F.lit(0))
    counted = marked.withColumns({"n_lines": F.greatest(n_lines, F.lit(0)).cast("long"), "n_removed": F.size(numbers).cast("long"), text_column: text})
    return counted.drop("removed_id", "removed_version", "removed_lines")
