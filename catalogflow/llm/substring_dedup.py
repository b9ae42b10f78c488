"""Removal of long word sequences that already occur earlier in a corpus.

Texts are recompressed: in each round every symbol (at first a word) falls on
the left or right side by its hash, and a left symbol followed by a right one
becomes a new symbol.  Names are hashes of what they stand for, so all tasks
give equal substrings the same names without exchanging a dictionary, and a
run of one symbol keeps one name however long it is.  After ROUNDS rounds a
symbol depends only on REACH words to either side, so two equal windows have
the same symbols inside.  Each window is represented by one of these, named
together with its surroundings.

1. Documents whose words are all those of an earlier one are set aside.
2. Count the representatives; those that occur once cannot lie in a repeat.
3. Only windows whose representative repeats are compared, by their hash: the
   earliest place of each is kept, every other place is a repeat.
4. Words covered by repeats are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.filters import key_filter, may_contain
from catalogflow.llm.words import STEP, find_words, mix, run_mask, runs_of
from catalogflow.session import broadcast_if_small

WINDOW = 20
ROUNDS = 2
WHOLE = (1 << 31) - 1  # a range end beyond any text
REACH = 4  # words on either side that decide a symbol after two rounds


def recompress(code: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Symbol names and the first word of each symbol; symbols never cross texts."""
    opens = np.zeros(len(code) + 1, bool)
    opens[bounds] = True
    name, at = code, np.arange(len(code))
    for turn in range(rounds):
        left = mix(name + np.uint64(turn)) & np.uint64(1) == 1
        pair = left[:-1] & ~left[1:] & ~opens[at[1:]]
        joined = name.copy()
        joined[:-1][pair] = mix(name[:-1] * STEP + name[1:])[pair]
        keep = np.concatenate([np.ones(min(1, len(name)), bool), ~pair])
        name, at = joined[keep], at[keep]
    return name, at


def slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """best (np.minimum or np.maximum) of each run of width values."""
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def representatives(code: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the name that represents it (0: the window crosses
    texts), and the names at all places that represent a window."""
    if len(code) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    name, at = recompress(code, bounds)
    symbol = np.repeat(name, np.diff(np.append(at, len(code))))
    inner = mix(symbol[REACH : len(code) - REACH] + runs_of(code, 2 * REACH + 1)) | np.uint64(1)
    width = window - 2 * REACH
    chosen = slide(inner, width, np.minimum)
    chosen[~run_mask(bounds, len(code), window)] = 0
    edge = np.zeros(width - 1, np.uint64)
    used = slide(np.concatenate([edge, chosen, edge]), width, np.maximum) == inner
    return chosen, inner[used]


def repeated_names(docs: DataFrame, window: int) -> DataFrame:
    """Names that represent windows at two places or more."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in find_words(batch.column(0)):
                names, n = np.unique(representatives(words.code, words.bounds, window)[1], return_counts=True)
                yield pa.record_batch({"name": names.view(np.int64), "n": np.minimum(n, 2)})

    counted = docs.select("text").mapInArrow(scan, "name long, n long")
    return counted.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1").select("name")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """id, start: the places of windows that also start earlier."""
    spark = docs.sparkSession
    names = repeated_names(docs, window)
    known = key_filter(names.checkpoint(), "name")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in find_words(batch.column("text")):
                chosen = representatives(words.code, words.bounds, window)[0]
                at = np.flatnonzero(chosen)
                at = at[may_contain(known.value, chosen[at])]
                text = np.searchsorted(words.bounds, at, "right") - 1
                ids = batch.column("id").take(pa.array(text + words.first))
                yield pa.record_batch(
                    {"code": runs_of(words.code, window)[at].view(np.int64), "id": ids, "start": (at - words.bounds[text]).astype(np.int32)}
                )

    id_type = docs.schema["id"].dataType.simpleString()
    places = docs.select("id", "text").mapInArrow(scan, f"code long, id {id_type}, start int")
    place = F.struct("id", "start")
    firsts = places.groupBy("code").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return places.join(firsts.select("code", "first"), "code").where(~place.eqNullSafe(F.col("first"))).select("id", "start")


def later_copies(docs: DataFrame) -> DataFrame:
    """id of each document whose words are all those of one with a smaller id."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in find_words(batch.column("text")):
                place = np.arange(len(words.code)) - np.repeat(words.bounds[:-1], words.counts())
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.code + mix(place.astype(np.uint64))))])
                code = mix(total[words.bounds[1:]] - total[words.bounds[:-1]])
                ids = batch.column("id").slice(words.first, len(words))
                yield pa.record_batch({"id": ids, "code": code.view(np.int64), "n": words.counts()}).filter(pa.array(words.counts() > 0))

    id_type = docs.schema["id"].dataType.simpleString()
    texts = docs.select("id", "text").mapInArrow(scan, f"id {id_type}, code long, n long").checkpoint()
    firsts = texts.groupBy("code", "n").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return texts.join(firsts, ["code", "n"]).where("id > first").select("id").distinct().checkpoint()


def covered_ranges(places: DataFrame, window: int) -> DataFrame:
    """id, begins and ends of the word ranges that windows cover, merged where they touch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = [], []
            for starts in batch.column("starts"):
                starts = np.sort(starts.values.to_numpy())
                gaps = np.flatnonzero(np.diff(starts) > window)
                begins.append(starts[np.append(0, gaps + 1)])
                ends.append(starts[np.append(gaps, len(starts) - 1)] + window)
            kind = pa.list_(pa.int32())
            yield pa.record_batch({"id": batch.column("id"), "begins": pa.array(begins, kind), "ends": pa.array(ends, kind)})

    grouped = places.groupBy("id").agg(F.collect_list("start").alias("starts"))
    return grouped.mapInArrow(scan, f"id {places.schema['id'].dataType.simpleString()}, begins array<int>, ends array<int>")


def remove_repeated_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Each document's words left after removing repeated windows.

    A window is `window` consecutive words of one document.  Every word
    covered by a window whose words also start earlier (smaller id, or earlier
    in the same document) is removed; windows are judged on the input.
    Returns id, n_words, n_removed, kept (the words left, joined by one space).

    A null or blank text has no words; a null id sorts first.  Rows that
    repeat an id are taken as copies of one document.  Windows are compared
    by 64-bit hashes.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    copies = later_copies(docs)
    distinct = docs.join(broadcast_if_small(copies), "id", "left_anti")
    whole = copies.select("id", F.array(F.lit(0)).alias("begins"), F.array(F.lit(WHOLE)).alias("ends"))
    ranges = covered_ranges(repeated_windows(distinct, window), window).union(whole).withColumnRenamed("id", "marked_id").checkpoint()
    marked = docs.join(broadcast_if_small(ranges), F.col("id").eqNullSafe(F.col("marked_id")), "left").select("id", "text", "begins", "ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
            for text, begins, ends in zip(texts, batch.column("begins"), batch.column("ends"), strict=True):
                words = left = text.as_py().split()
                if begins.is_valid and len(words) >= window:
                    edges = [0, *(e for pair in zip(begins.as_py(), ends.as_py(), strict=True) for e in pair), len(words)]
                    left = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.record_batch({"id": batch.column("id"), "n_words": n_words, "n_removed": n_removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return marked.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)
