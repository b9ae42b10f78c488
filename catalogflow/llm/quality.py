"""Quality rules: plain text counts, and likeness to trusted documents.

Likeness is a log-likelihood ratio.  Words and word pairs are hashed into
BUCKETS places; one multinomial is counted over trusted documents, one over
the whole corpus.  A document's score is the mean, over its words and pairs,
of the log of the two probabilities' ratio, so long and short texts compare.
Junk is made of words that trusted documents hardly use and scores far below
zero.  The cut is set once, from all trusted documents that pass the base rules:
the score of a text of a few words can be anything.  There each is scored by the
others' counts alone, as its own words would flatter it.  The same comparison
decides every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.llm.words import Words, find_words, mix, run_mask, runs_of, span_codes
from catalogflow.session import broadcast_if_small

BUCKETS = 1 << 16
CORPUS_SHARE = 50_000  # words and pairs of evidence that trusted documents use words as the corpus does
LOST_TRUSTED = 0.002  # share of trusted documents that may score below the cut
MARGIN = 0.05  # by which the cut lies below that score
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5


@dataclass
class QualityModel:
    log_ratio: Broadcast  # of each bucket
    cut: float


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each values[bounds[k]:bounds[k+1]]."""
    total = np.concatenate([np.zeros(1, np.result_type(values.dtype, np.int64)), np.cumsum(values)])
    return np.diff(total[bounds])


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """The COUNTS of each text."""
    data, bounds, n = words.data, words.bounds, len(words.code)
    leading = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # characters before each byte
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(words.offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.searchsorted(breaks, starts)
    text = np.searchsorted(words.offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[ends], words.offsets[text + 1])
    filled = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    line = mix(span_codes(data, starts, ends) + text.astype(np.uint64))
    distinct = np.bincount(text[np.unique(line, return_index=True)[1]], minlength=len(words))

    repeated = np.zeros(n + 1, np.int32)
    inside = np.flatnonzero(run_mask(bounds, n, REPEAT_WINDOW))
    run = mix(runs_of(words.code, REPEAT_WINDOW)[inside] + words.text_of_word()[inside].astype(np.uint64))
    order = np.argsort(run)
    same = run[order][1:] == run[order][:-1]
    twice = inside[order[np.append(same, False) | np.insert(same, 0, False)]] if len(run) else inside
    np.add.at(repeated, twice, 1)
    np.add.at(repeated, twice + REPEAT_WINDOW, -1)
    return {
        "n_words": words.counts(),
        "word_chars": sums(leading[words.end] - leading[words.start], bounds),
        "n_symbols": sums(SYMBOLS[data], words.offsets),
        "n_dup_lines": np.bincount(text, minlength=len(words)) - distinct,
        "n_repeat_words": sums(np.cumsum(repeated)[:-1] > 0, bounds),
    }


def base_failed(n_words, n_repeat_words):
    """Fewer than 10 words, or over a fifth of them lie in repeated sequences; works on columns and on arrays."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def buckets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word, that of each word pair, and whether a pair lies in one text."""
    pairs = runs_of(words.code, 2)
    return (words.code % np.uint64(BUCKETS)).astype(np.int64), (pairs % np.uint64(BUCKETS)).astype(np.int64), run_mask(words.bounds, len(words.code), 2)


def scores(words: Words, log_ratio: np.ndarray) -> np.ndarray:
    """Mean log ratio over the words and pairs of each text; 0 without words."""
    word, pair, inside = buckets(words)
    total = sums(log_ratio[word], words.bounds)
    pair_ratio = np.append(np.where(inside, log_ratio[pair], 0.0), np.zeros(len(word) - len(pair)))
    n = 2 * words.counts() - 1
    return (total + sums(pair_ratio, words.bounds)) / np.maximum(n, 1)


def scores_by_others(words: Words, corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The score of each trusted text if it had not been counted as trusted itself."""
    word, pair, inside = buckets(words)
    text = words.text_of_word()
    places = np.concatenate([text * BUCKETS + word, (text[: len(pair)] * BUCKETS + pair)[inside]])
    place, own = np.unique(places, return_counts=True)
    text, bucket = place // BUCKETS, place % BUCKETS
    n = np.bincount(text, own, minlength=len(words))
    ratio = np.log((target[bucket] - own + CORPUS_SHARE * corpus[bucket]) / (target.sum() - n[text] + CORPUS_SHARE)) - np.log(corpus[bucket])
    return np.bincount(text, own * ratio, minlength=len(words)) / np.maximum(n, 1)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in find_words(batch.column("text")):
                word, pair, inside = buckets(words)
                n += np.bincount(word, minlength=BUCKETS) + np.bincount(pair[inside], minlength=BUCKETS)
        used = np.flatnonzero(n)
        yield pa.record_batch({"bucket": used.astype(np.int32), "n": n[used]})

    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def value_at(found: DataFrame, share: float) -> float | None:
    """The score that this share of all scores lies below: its step of 1/1000 first, then the value within."""
    steps = found.groupBy(F.floor(F.col("score") * 1000).alias("step")).count().orderBy("step").collect()
    left = int(sum(r["count"] for r in steps) * share)
    for step, n in steps:
        if left < n:
            return found.where(F.floor(F.col("score") * 1000) == step).orderBy("score").offset(left).first().score
        left -= n
    return None


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Count both multinomials and set the cut.

    docs has doc_id and text; labels has doc_id, quality and toxic.  Trusted
    are documents of quality 1 that aren't toxic; all of them are counted and
    set the cut.  The corpus counts cover every document.  Without trusted documents all ratios
    are even and every score is 0.
    """
    spark = docs.sparkSession
    trusted = labels.where("quality = 1 and not coalesce(toxic = 1, false) and doc_id is not null").select("doc_id").distinct()
    chosen = docs.select("doc_id", "text").join(broadcast_if_small(trusted), "doc_id", "left_semi").select("text")
    corpus, target = bucket_counts(docs) + 1.0, bucket_counts(chosen)
    corpus /= corpus.sum()
    counts = spark.sparkContext.broadcast((corpus, target))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in find_words(batch.column("text")):
                plain = text_counts(words)
                yield pa.record_batch({"score": scores_by_others(words, *counts.value)[~base_failed(plain["n_words"], plain["n_repeat_words"])]})

    cut = value_at(chosen.mapInArrow(score, "score double").checkpoint(), LOST_TRUSTED)
    ratio = np.log((target + CORPUS_SHARE * corpus) / (target.sum() + CORPUS_SHARE)) - np.log(corpus)
    return QualityModel(spark.sparkContext.broadcast(ratio), 0.0 if cut is None else cut - MARGIN)


def assess(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds the COUNTS, base_failed, score and kept to every document.

    base_failed: fewer than 10 words, or over a fifth of the words lie in
    5-word sequences that the text repeats.  kept: not base_failed, and a
    score of at least the model's cut.  A null text has no words and fails.
    Columns of these names are replaced.
    """
    added = {**dict.fromkeys(COUNTS, "long"), "score": "double"}
    docs = docs.drop(*added, "base_failed", "kept")
    text_at, log_ratio, cut = docs.columns.index("text"), model.log_ratio, model.cut

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in find_words(batch.column(text_at)):
                new = {**text_counts(words), "score": scores(words, log_ratio.value)}
                rows = batch.slice(words.first, len(words))
                yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(x) for x in new.values())], [*rows.schema.names, *new])

    out = docs.mapInArrow(scan, docs.withColumns({c: F.lit(None).cast(t) for c, t in added.items()}).schema)
    out = out.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= cut))
