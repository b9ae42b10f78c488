"""Language identification by words, backing off to their letters.

A known word counts by its log frequency in each language.  An unseen word is
judged by its letter sequences instead: at each of its places the longest known
sequence, of NGRAM letters down to one, counts by its log frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.llm.words import Numbers

TEXTS = 1_500  # labelled texts used for each language, those whose ids have the lowest hashes
PARTS = 64  # in which a language's texts are ranked before the best of all parts are
NGRAM = 4
KEPT_WORDS = 400_000  # judged words that a worker remembers before it starts anew
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies by language, of words and of letter sequences ('<' and '>' are a word's ends)."""

    languages: list[str]
    words: dict[str, np.ndarray]
    ngrams: dict[str, np.ndarray]

    def judge(self, word: str) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return known
        marked, total = f"<{word}>", np.zeros(len(self.languages))
        for at in range(len(marked)):
            for n in range(min(NGRAM, len(marked) - at), 0, -1):
                if (known := self.ngrams.get(marked[at : at + n])) is not None:
                    total += known
                    break
        return total / len(marked)


def _with_totals(counts: DataFrame, *group: str) -> DataFrame:
    """Each term of each language with its count and the total of its language (and group)."""
    totals = counts.groupBy("lang", *group).agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(totals), ["lang", *group]).select("lang", "term", "n", "total")


def _lowest(rows: DataFrame, *group: str) -> DataFrame:
    """The TEXTS rows of each group whose ids have the lowest hashes."""
    turn = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
    return rows.withColumn("turn", turn).where(F.col("turn") <= TEXTS).drop("turn")


def _log_frequencies(rows: pa.Table, languages: list[str]) -> dict[str, np.ndarray]:
    place = {name: i for i, name in enumerate(languages)}
    found: dict[str, np.ndarray] = {}
    for lang, term, n, total in zip(*(rows.column(c).to_pylist() for c in ("lang", "term", "n", "total")), strict=True):
        found.setdefault(term, np.zeros(len(languages)))[place[lang]] = n / total
    least = 0.5 / max(rows.column("total").to_pylist(), default=1)  # the same for all languages, however much text each has
    return {term: np.log(share + least) for term, share in found.items()}


def fit(docs: DataFrame, learnable: Column) -> LanguageModel:
    """Learn from the rows (doc_id, text, lang) that are learnable and have a language.

    TEXTS of each language are used at most, and all of their words and letter
    sequences are kept, so the model doesn't grow with the corpus.
    """
    labelled = docs.where(learnable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    parts = labelled.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).alias("part"))
    chosen = _lowest(_lowest(parts, "lang", "part"), "lang").select("doc_id")
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    words = texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("term"))
    words = words.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    marked = words.withColumn("term", F.concat(F.lit("<"), "term", F.lit(">")))
    sizes = marked.withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(NGRAM)))).where(F.length("term") >= F.col("size"))
    places = sizes.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("term") - F.col("size") + 1)))
    ngrams = places.groupBy("lang", "size", F.substring(F.col("term"), F.col("at"), F.col("size")).alias("term")).agg(F.sum("n").alias("n"))
    known = _with_totals(words).toArrow()
    languages = sorted(set(known.column("lang").to_pylist()))
    return LanguageModel(languages, _log_frequencies(known, languages), _log_frequencies(_with_totals(ngrams, "size").toArrow(), languages))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred and score to every document, from its whole text alone.

    score is the probability of the predicted language among those learned.
    A text that is null or has no letter gets 'und' and 0, as does every text
    if no language was learned; equal scores go to the first name.  Columns of
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    text_at, shared = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        numbers, table = Numbers(), np.zeros((0, len(model.languages)))
        for batch in batches:
            if len(numbers) > KEPT_WORDS:
                numbers, table = Numbers(), table[:0]
            texts = (t.as_py() or "" for t in batch.column(text_at))
            split = [np.fromiter(map(numbers.__getitem__, LETTERS.findall(t.lower())), np.int64) for t in texts]
            if numbers.new:
                table = np.concatenate([table, [model.judge(w) for w in numbers.new]])
                numbers.new = []
            names, chances = [], []
            for words in split:
                if len(words) and model.languages:
                    total = table[words].sum(axis=0)
                    chance = np.exp(total - total.max())
                    names.append(model.languages[int(total.argmax())])
                    chances.append(float(1 / chance.sum()))
                else:
                    names.append(UNKNOWN)
                    chances.append(0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(chances, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(scan, docs.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema)
