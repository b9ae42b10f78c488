"""Learning requisite structure from curated text-tree pairs.

The model is a table of text shapes: a requisite text with its course codes
replaced by positional slots ({0}, {1}, ...) maps to the tree most often
curated for that shape, with the same slots in place of codes.  Learning is
one keyed aggregation over the curated pairs; applying it is a join on the
shape and a slot fill, so both grow with the data and stay native.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.functions import text as T

CODE = r"[A-Z]{2,}\*\d{4}"


def _slot(i: Column) -> Column:
    return F.concat(F.lit("{"), i.cast("string"), F.lit("}"))


def shape(text: Column) -> Column:
    """struct(shape, codes): the text with its k-th code as {k}."""
    codes = F.regexp_extract_all(text, F.lit(CODE), 0)
    pieces = F.split(text, CODE, -1)
    last = F.size(pieces) - 1
    joined = F.array_join(
        F.transform(pieces, lambda p, i: F.when(i < last, F.concat(p, _slot(i))).otherwise(p)), ""
    )
    return F.struct(joined.alias("shape"), codes.alias("codes"))


def tree_template(tree_json: Column, codes: Column) -> Column:
    """Replace each quoted code of the text in the tree by its slot (first
    occurrence wins for repeated codes)."""
    return F.aggregate(
        F.reverse(F.sequence(F.lit(0), F.greatest(F.size(codes) - 1, F.lit(0)))),
        tree_json,
        lambda acc, i: F.when(
            F.size(codes) > 0,
            F.replace(acc, F.concat(F.lit('"'), F.get(codes, i), F.lit('"')), F.concat(F.lit('"'), _slot(i), F.lit('"'))),
        ).otherwise(acc),
    )


def fill(template: Column, codes: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(0), F.greatest(F.size(codes) - 1, F.lit(0))),
        template,
        lambda acc, i: F.when(
            F.size(codes) > 0,
            F.replace(acc, F.concat(F.lit('"'), _slot(i), F.lit('"')), F.concat(F.lit('"'), F.get(codes, i), F.lit('"'))),
        ).otherwise(acc),
    )


def training_pairs(golden: DataFrame) -> DataFrame:
    """(record_no, text, tree_json) from curated rows with both parts."""
    rows = golden.filter(F.col("raw_requisite").isNotNull() & F.col("prerequisites").isNotNull())
    rows = rows.filter(F.try_parse_json(F.col("prerequisites")).isNotNull())
    return rows.select(
        "record_no",
        T.strip_suffix(F.col("raw_requisite")).alias("text"),
        T.compact_json(F.col("prerequisites")).alias("tree_json"),
    ).filter(F.col("text") != "")


def learn(pairs: DataFrame) -> DataFrame:
    """The shape table: per shape, its most frequent tree template (ties by
    the smaller template text) and the support count."""
    s = pairs.select(shape(F.col("text")).alias("s"), "tree_json")
    t = s.select(F.col("s.shape").alias("shape"), tree_template(F.col("tree_json"), F.col("s.codes")).alias("template"))
    counts = t.groupBy("shape", "template").agg(F.count("*").alias("n"))
    return counts.groupBy("shape").agg(
        F.max_by(F.col("template"), F.struct(F.col("n"), F.lit(0) - F.length("template"))).alias("template"),
        F.sum("n").alias("support"),
    )


def apply_model(model: DataFrame, texts: DataFrame) -> DataFrame:
    """(text, tree_json) for texts whose shape the model knows; null tree
    otherwise."""
    s = texts.select("*", shape(F.col("text")).alias("_s"))
    j = s.join(model, F.col("_s.shape") == model["shape"], "left")
    return j.select(*texts.columns, F.when(F.col("template").isNotNull(), fill(F.col("template"), F.col("_s.codes"))).alias("predicted"))


def held_out_evaluation(golden: DataFrame, test_share: int = 5, seed: int = 7) -> DataFrame:
    """Learn on about (1 - 1/test_share) of the curated pairs (split by a
    seeded hash of the text, so equal texts fall on one side) and predict the rest.  One row per held-out
    record: predicted and actual trees, covered and exact-match flags."""
    pairs = training_pairs(golden)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("text")), F.lit(test_share))
    train, test = pairs.filter(bucket != 0), pairs.filter(bucket == 0)
    pred = apply_model(learn(train), test)
    same = F.try_parse_json(F.col("predicted")).cast("string") == F.try_parse_json(F.col("tree_json")).cast("string")
    return pred.select(
        "record_no",
        "text",
        "predicted",
        F.col("tree_json").alias("actual"),
        F.col("predicted").isNotNull().alias("covered"),
        F.coalesce(same, F.lit(False)).alias("correct"),
    )
