import os
import random
import re

from pyspark.sql import functions as F

from catalogflow.llm.line_dedup import entries, line_sets, pairs_of, remove_repeated_lines, word_ranks
from catalogflow.session import checkpoint_root


def plain(docs):
    """Every line against every earlier line."""
    seen, out = [], {}
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if not words or not any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out[i] = (len(text.split("\n")), len(text.split("\n")) - len(kept), "\n".join(kept))
    return out


def test_matches_plain_version(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(25)] + ["é", "日本", "the", "the", "of"]

    def edited(words):
        return " ".join(w if rng.random() > 0.07 else rng.choice(vocabulary) for w in words)

    seeds = [[rng.choice(vocabulary) for _ in range(n)] for n in (3, 6, 9, 14, 25, 40)]
    docs = [(i, "\n".join(rng.choice([edited(rng.choice(seeds)), " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 12))), "", " "]) for _ in range(6))) for i in range(70)]
    docs += [(100, ""), (101, "a\ta b"), (102, " ".join(f"x{i}" for i in range(20_000)))]
    rows = spark.createDataFrame([(i, t, "k") for i, t in docs], "doc_id long, text string, key string").repartition(5)
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_repeated_lines(rows).collect()}
    assert got == plain(docs)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b\nc", 1), (2, "b a", 1), (2, "b a", 1), (3, None, 1)], "doc_id long, text string, line int")
    got = [(r.doc_id, r.n_lines, r.n_removed, r.text, r.line) for r in remove_repeated_lines(rows).orderBy("doc_id").collect()]
    assert got == [(None, 2, 0, "a b\nc", 1), (2, 1, 1, "", 1), (2, 1, 1, "", 1), (3, 0, 0, None, 1)]
    assert remove_repeated_lines(rows.limit(0)).count() == 0


def test_many_words_and_repeated_rows(spark):
    rng = random.Random(3)
    lines = [[f"w{rng.randrange(20_000)}" for _ in range(rng.randint(4, 25))] for _ in range(2500)]
    for words in lines[:300]:
        lines.append([w if rng.random() > 0.1 else f"w{rng.randrange(20_000)}" for w in words])
    docs = [(i, "\n".join(" ".join(words) for words in lines[i * 10 : i * 10 + 10])) for i in range(len(lines) // 10)]
    rows = spark.createDataFrame(docs + docs[:1], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_repeated_lines(rows).collect()}
    assert got == plain(docs)
    assert sum(removed for _, removed, _ in got.values()) > 100


def long_lines(rng, n):
    return [[f"w{rng.randrange(2000)}" for _ in range(rng.choice((60, 70, 150, 190, 200, 240)))] for _ in range(n)]


def test_long_lines_match_plain_version(spark):
    rng = random.Random(5)
    lines = long_lines(rng, 60)
    for words in lines[:60]:
        lines.append([w for w in words if rng.random() > 0.17] + [f"x{rng.randrange(50)}" for _ in range(rng.randrange(8))])
    docs = [(i, " ".join(words)) for i, words in enumerate(lines)]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == plain(docs)
    assert 10 < sum(removed for _, removed, _ in got.values()) < 60


def test_unrelated_long_lines_are_not_compared(spark):
    docs = spark.createDataFrame([(i, 0, " ".join(words)) for i, words in enumerate(long_lines(random.Random(6), 400))], "id long, version int, text string")
    sets = line_sets(docs, word_ranks(docs)).withColumn("number", F.col("id")).checkpoint()
    assert pairs_of(entries(sets), entries(sets)).count() < 40  # of 80,000 pairs


def test_intermediate_tables_are_deleted(spark):
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "work", "temporary")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert remove_repeated_lines(spark.createDataFrame([(1, "a b c d e\na b c d e f")], "doc_id long, text string")).count() == 1
    assert set(os.listdir(folder)) == before
