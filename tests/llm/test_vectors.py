import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogflow.llm import hard_negatives
from catalogflow.llm.bisector_clusters import Bisectors, cluster_vectors
from catalogflow.llm.hard_negatives import Residues, exact_products, mine

COLUMNS = "vec_id long, label int, embedding array<float>, x string"


def usable(v):
    return v is not None and all(c is not None and math.isfinite(c) for c in v)


def odd_vectors(rng, n, width):
    """Made up: few different values, so that ties are common, and rows that can't take part."""
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, -0.1, 0.0, 0.3, 0.9]) for _ in range(width)], "x") for i in range(n)]
    rows += [(rows[k][0] + n, *rows[k][1:]) for k in range(0, n, 5)]
    for label, vector in ((None, [0.5] * width), (1, None), (1, [None] + [0.5] * (width - 1)), (2, [math.nan] * width), (2, [math.inf] * width), (2, [1e30] * width)):
        rows.append((len(rows) * 10, label, vector, None))
    return rows


def plain_negatives(rows):
    kept = {i: (label, [math.floor(256 * float(np.float32(c))) for c in v]) for i, label, v, _ in rows if label is not None and usable(v) and max(map(abs, v)) < 1e20}
    out = []
    for a, (label, v) in kept.items():
        if a % 10:
            continue
        scores = sorted((-sum(p * q for p, q in zip(v, w)), i) for i, (_, w) in kept.items())
        positives = [(-s, i) for s, i in scores if kept[i][0] == label and i != a][:5]
        for s, p in positives:
            band = [(-t, i) for t, i in scores if kept[i][0] != label and 50 * s <= -100 * t <= 95 * s][:3]
            out += [(a, p, k, i, s, t) for k, (t, i) in enumerate(band, 1)]
    return sorted(out)


@pytest.mark.parametrize("cell", [1 << 22, 100])
def test_hard_negatives_match_plain_version(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "CELL_VALUES", cell)
    rows = odd_vectors(random.Random(cell), 90, 6)
    got = mine(spark.createDataFrame(rows + rows[:4], COLUMNS).repartition(3), F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows)
    assert len(expected) > 20 and sorted(map(tuple, got.collect())) == expected


def test_hard_negatives_of_nothing(spark):
    assert mine(spark.createDataFrame([], COLUMNS), F.col("vec_id") % 10 == 0).count() == 0


def test_products_are_exact_at_any_size():
    rng = random.Random(5)
    for width, size in ((3, 1 << 29), (64, 300), (2500, 255), (1, 1)):
        a, b = ([[rng.randint(-size, size) for _ in range(width)] for _ in range(n)] for n in (4, 7))
        expected = [[sum(p * q for p, q in zip(v, w)) for w in b] for v in a]
        assert exact_products(Residues(np.array(a)), Residues(np.array(b))).tolist() == expected


def plain_clusters(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(np.float32(c))) for c in v]) for i, _, v, _ in rows if usable(v) and len(v) == 64 and max(map(abs, v)) < 1e20]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        of = assign()
        for j in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, of) if c == j]
            centroids[j] = [sum(column) // len(own) for column in zip(*own)] if own else centroids[j]
    of = assign()
    sums = [sum(d for d, c in of if c == j) for j in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sums[c], sum(sums), names[c]) for (i, _), (d, c) in zip(kept, of))


@pytest.mark.parametrize("n", [5, 150])
def test_clusters_match_plain_version(spark, n):
    rows = odd_vectors(random.Random(n), n, 64) + [(7777, 1, [0.5] * 63, None)]
    got = cluster_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3))
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows)
    assert cluster_vectors(spark.createDataFrame(rows, COLUMNS).limit(0)).count() == 0


def test_a_tie_goes_to_the_smaller_number():
    bisectors = Bisectors(np.array([[0, 0], [4, 0], [0, 4], [4, 4], [0, 0]]))
    number, distance = bisectors.nearest(np.array([[2, 2], [3, 2], [0, 2], [9, 9], [0, 0]]))
    assert number.tolist() == [0, 1, 0, 3, 0] and distance.tolist() == [8, 5, 4, 50, 0]
