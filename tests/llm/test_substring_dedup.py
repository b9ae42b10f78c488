import random

import numpy as np
import pyarrow as pa

from catalogflow.llm.substring_dedup import REACH, remove_repeated_substrings, representatives
from catalogflow.llm.words import find_words

SCHEMA = "doc_id long, text string, code string"


def plain(docs, window):
    """Every window in reading order against a set of those seen."""
    seen, out = set(), {}
    for i, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - window + 1):
            w = tuple(words[s : s + window])
            if w in seen:
                gone.update(range(s, s + window))
            seen.add(w)
        out[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    return out


def test_equal_windows_have_equal_representatives():
    rng = random.Random(3)
    passage = [rng.choice("abcde") for _ in range(20)]
    names = set()
    for _ in range(200):
        text = [rng.choice("abcde") for _ in range(15)] + passage + [rng.choice("abcde") for _ in range(15)]
        words = next(find_words(pa.array([" ".join(text)])))
        names.add(int(representatives(words.code, words.bounds, 20)[0][15]))
    assert len(names) == 1 and REACH == 4


def test_matches_plain_version(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)] + ["é x", "日本"]
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    docs = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 90)))) for i in range(60)]
    docs += [(100 + i, f"start{i} {passage}\n\tend{i}") for i in range(9)]
    docs += [(200, "For " * 70), (201, "x " + "For " * 30 + "y"), (202, "a b " * 40), (203, None), (204, ""), (205, " \n"), (206, passage), (207, passage)]
    docs += [(300, " ".join(f"u{i}" for i in range(30_000)) + " " + passage)]
    rows = spark.createDataFrame([(i, t, "same name as an inner column") for i, t in docs], SCHEMA).repartition(5)
    for window in (20, 12):
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_substrings(rows, window=window).collect()}
        assert found == plain(sorted(docs), window)


def test_odd_rows(spark):
    text = " ".join(map(str, range(25)))
    rows = spark.createDataFrame([(None, text, None), (1, text, None), (1, text, None), (None, None, None)], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_substrings(rows).collect())
    assert got == [(0, 0, 0), (0, 25, 0), (1, 25, 25), (1, 25, 25)]
    assert remove_repeated_substrings(rows.limit(0)).count() == 0
    assert np.all([r.n_removed == 0 for r in remove_repeated_substrings(rows.where("text is null")).collect()])
