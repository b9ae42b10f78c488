"""Hard negatives for contrastive training, from exact integer inner products.

Anchors are scored against all rows in blocks.  A block's products run as
float32 matrix products in a residue number system: both matrices are taken
modulo several small primes, each product is exact in float32, and the signed
scores are put together again by Chinese remaindering.  As many primes are used
as the block's largest possible score needs.

Rows and anchors are dealt over a grid of cells of bounded size.  A cell returns
its best few rows for each anchor, and a window over these picks the best of all
cells: first the positives, then, within a band below each positive's score, the
negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.llm.vectors import matrix, scaled
from catalogflow.session import checkpoint_root

# Sums of 1,024 products of two numbers of up to 128 in size stay within 2^24,
# so float32 holds them exactly.
PRIMES = (257, 251, 241, 239, 233, 229, 227, 223)
PLACES = 1024
LARGEST_NORM = 1 << 61  # squared; twice such a score is below the product of all primes
CELL_VALUES = 1 << 22  # components of all rows in a cell
LEAST_ROWS = 1024  # smaller cells aren't worth a task
SCORES = 1 << 21  # scores that a task holds at a time
UNUSED = np.iinfo(np.int64).min


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    return (x + prime // 2) % prime - prime // 2


class Residues:
    """The rows of an integer matrix modulo each of PRIMES, made as they are needed."""

    def __init__(self, x: np.ndarray):
        self.x, self.parts = x, []
        self.norm = int((x.astype(float) ** 2).sum(axis=1).max(initial=0) * 1.001) + 1

    def part(self, i: int) -> np.ndarray:
        while len(self.parts) <= i:
            self.parts.append(centred(self.x, PRIMES[len(self.parts)]).astype(np.float32))
        return self.parts[i]


def exact_products(a: Residues, b: Residues) -> np.ndarray:
    """The inner products of every row of a with every row of b, as int64."""
    bound = 2 * isqrt(a.norm * b.norm) + 2
    total, product = np.zeros((len(a.x), len(b.x)), np.int64), 1
    for i, prime in enumerate(PRIMES):
        if product > bound:
            break
        left = -total
        for at in range(0, a.x.shape[1], PLACES):
            left += (a.part(i)[:, at : at + PLACES] @ b.part(i)[:, at : at + PLACES].T).astype(np.int64)
        total += centred(left % prime * pow(product, -1, prime), prime) * product
        product *= prime
    return total


def best(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's highest score, then of its second, up to n; the first column of a tie.

    Scores that were taken are marked UNUSED; scores so marked are never taken.
    """
    rows = np.arange(len(scores))
    for _ in range(n if scores.shape[1] else 0):
        column = scores.argmax(axis=1)
        some = scores[rows, column] != UNUSED
        yield rows[some], column[some]
        scores[rows, column] = UNUSED


@dataclass
class Rows:
    """One side of a cell, in order of id."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    positives: list[list[dict]]

    @classmethod
    def of(cls, table: pa.Table) -> Rows:
        table = table.sort_by("id")
        known = table.column("positives").to_pylist() if "positives" in table.column_names else []
        return cls(table.column("id").to_numpy(), table.column("label").to_numpy(), matrix(table.column("x")), known)

    def take(self, chosen: np.ndarray) -> Rows:
        return Rows(self.ids[chosen], self.labels[chosen], self.x[chosen], [])


def scored(anchors: Rows, rows: Rows) -> Iterator[tuple[slice, np.ndarray]]:
    """The scores of some anchors at a time with all rows."""
    width = max(anchors.x.shape[1], rows.x.shape[1])
    x, y = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors.x, rows.x))
    y, step = Residues(y), max(1, SCORES // max(1, len(y)))
    for at in range(0, len(x), step):
        yield slice(at, at + step), exact_products(Residues(x[at : at + step]), y)


def nearest_of_label(rows: Rows, anchors: Rows, n: int) -> Iterator[tuple[np.ndarray, ...]]:
    """anchor, id and score of the first n other rows with each anchor's label."""
    for label in np.unique(anchors.labels):
        own, near = anchors.take(anchors.labels == label), rows.take(rows.labels == label)
        for part, scores in scored(own, near):
            ids = own.ids[part]
            scores[ids[:, None] == near.ids] = UNUSED
            left = scores.copy()
            for a, b in best(left, n):
                yield ids[a], near.ids[b], scores[a, b]


def nearest_in_band(rows: Rows, anchors: Rows, n: int, lower: int, upper: int) -> Iterator[tuple[np.ndarray, ...]]:
    """anchor, positive, its score, id and score of the first n rows of other labels in each positive's band."""
    for part, scores in scored(anchors, rows):
        ids, known = anchors.ids[part], anchors.positives[part]
        scores[anchors.labels[part][:, None] == rows.labels] = UNUSED
        for k in range(max(map(len, known), default=0)):
            some = np.flatnonzero([len(p) > k for p in known])
            positive = np.array([known[i][k]["id"] for i in some])
            score = [known[i][k]["score"] for i in some]
            low, high = (np.array(b, np.int64)[:, None] for b in ([-(-lower * s // 100) for s in score], [upper * s // 100 for s in score]))
            inside = scores[some]
            inside[(inside < low) | (inside > high)] = UNUSED
            left = inside.copy()
            for a, b in best(left, n):
                yield ids[some[a]], positive[a], np.array(score, np.int64)[a], rows.ids[b], inside[a, b]


def in_cells(rows: DataFrame, anchors: DataFrame, parts: tuple[int, int], search: Callable[[Rows, Rows], Iterator[tuple]], schema: str) -> DataFrame:
    """What search finds for each part of the rows with each part of the anchors."""

    def part(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    def scan(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = list(search(Rows.of(rows), Rows.of(anchors))) if len(rows) and len(anchors) else []
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[] for _ in kinds]
        return pa.Table.from_arrays([pa.array(c, kind.type) for c, kind in zip(columns, kinds, strict=True)], schema=kinds)

    kinds = rows.sparkSession.createDataFrame([], schema).toArrow().schema
    cell = ["row_part", "anchor_part"]
    dealt = rows.select("*", part(parts[0]).alias("row_part"), every(parts[1]).alias("anchor_part")).groupBy(*cell)
    own = [F.col(c).alias(c) for c in anchors.columns]  # anchors come from the same table, so their columns need an identity of their own
    dealt_anchors = anchors.select(*own, every(parts[0]).alias("row_part"), part(parts[1]).alias("anchor_part")).groupBy(*cell)
    return dealt.cogroup(dealt_anchors).applyInArrow(scan, schema)


def mine(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding", positives: int = 5, negatives: int = 3, lower: int = 50, upper: int = 95, factor: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A score is the inner product of two vectors, each rounded down to multiples
    of 1/factor and counted in these.  Higher scores come first, then smaller
    ids.  An anchor's positives are the first `positives` other rows with its
    label.  For each of them come the first `negatives` rows with other labels
    whose score lies between `lower` and `upper` percent of the positive's.

    Rows without an id, label or vector take no part, nor do those with a
    missing or non-finite component or one too large for 64-bit scores.  Of rows
    that repeat an id, the one with the smallest label and vector counts.  A
    shorter vector is taken to end in zeros.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    columns = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), scaled(F.col(vector_column), factor, (1 << 31) - 1).alias("x"), is_anchor.alias("is_anchor"))
    norm = F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = columns.where("id is not null and label is not null and x is not null").where(norm < LARGEST_NORM)
    rows = usable.groupBy("id").agg(F.min(F.struct("label", "x", "is_anchor")).alias("row")).select("id", "row.*").checkpoint()
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.size("x")), F.lit(1)).alias("width")).first()
    most = max(1, CELL_VALUES // max(1, size.width))
    parts = max(1, ceil(size.n / most), min(2 * spark.sparkContext.defaultParallelism, size.n // LEAST_ROWS)), max(1, ceil(anchors.count() / most))

    id_type = rows.schema["id"].dataType.simpleString()
    order = [F.col("score").desc(), "id"]
    near = in_cells(rows, anchors, parts, lambda r, a: nearest_of_label(r, a, positives), f"anchor {id_type}, id {id_type}, score long")
    first = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(*order))).where(F.col("place") <= positives)
    known = first.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = in_cells(rows, anchors.join(known, "id"), parts, lambda r, a: nearest_in_band(r, a, negatives, lower, upper), f"anchor {id_type}, positive {id_type}, positive_score long, id {id_type}, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(*order))).where(F.col("rank") <= negatives)
    return ranked.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
