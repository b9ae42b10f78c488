"""Comparing rule trees: between prompt versions, with curated trees, and with
what the written grammar gives.

Trees are compared as compact JSON written from their nodes, with fields in one
order and numbers in one form, so that equal trees are equal texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions import text as T
from catalogflow.functions import trees as TR
from catalogflow.functions.grammar import parse_requisite
from catalogflow.operators import rules as R
from catalogflow.operators import structure as S

VERSION = ["model", "prompt_no", "text"]


def trial_trees(trials: DataFrame) -> DataFrame:
    """model, prompt_no, text and tree: from the latest usable trial under each prompt version."""
    replies = trials.select("input_text", "model", F.col("prompt_no").alias("prompt_version"), "replied_at", F.col("trial_id").alias("reply_id"), "reply", "error", F.lit("requisite").alias("task"))
    simplified = R.usable_replies(replies).withColumn("s", TR.simplify("nodes")).where("s.ok")
    latest = simplified.groupBy("model", F.col("prompt_version").alias("prompt_no"), F.col("input_text").alias("text")).agg(F.max_by("s.nodes", F.struct("replied_at", "reply_id")).alias("nodes"))
    return latest.select(*VERSION, TR.nodes_to_json("nodes").alias("tree"))


def requisite_text_drift(trials: DataFrame) -> DataFrame:
    """The prompt versions under which a text's tree differs from the one before."""
    w = Window.partitionBy("model", "text").orderBy("prompt_no")
    steps = trial_trees(trials).select("model", "text", F.lag("prompt_no").over(w).alias("from_prompt"), F.col("prompt_no").alias("to_prompt"), F.lag("tree").over(w).alias("from_tree"), F.col("tree").alias("to_tree"))
    return steps.where("from_tree != to_tree")


def curated_trees(golden: DataFrame) -> DataFrame:
    """text (as in raw_requisite), record_no and tree of valid curated base records."""
    base = R.with_parsed(golden.where("dataset = 'base' and raw_requisite is not null and prerequisites is not null"), "prerequisites")
    valid = base.where(TR.is_valid_tree(F.col("parsed"))).withColumn("s", TR.simplify(TR.plain_nodes(F.col("parsed.nodes"))))
    return valid.where("s.ok").select(F.col("raw_requisite").alias("text"), "record_no", TR.nodes_to_json("s.nodes").alias("tree"))


def prompt_scorecard(trials: DataFrame, golden: DataFrame) -> DataFrame:
    """Per model and prompt version: how many curated texts it was tried on and got right."""
    cleaned = curated_trees(golden).withColumn("text", S.requisite_text(F.col("text"))).where("text is not null")
    curated = cleaned.groupBy("text").agg(F.max_by("tree", "record_no").alias("curated"))
    tried = trials.select("model", "prompt_no", F.col("input_text").alias("text")).distinct().join(curated, "text")
    scored = tried.join(trial_trees(trials), VERSION, "left")
    counts = scored.groupBy("model", "prompt_no").agg(
        F.count(F.lit(1)).alias("texts"),
        F.count_if(F.col("tree") == F.col("curated")).alias("correct"),
        F.count_if(F.col("tree") != F.col("curated")).alias("wrong"),
        F.count_if(F.col("tree").isNull()).alias("failed"),
    )
    return counts.withColumn("accuracy", F.col("correct") / F.col("texts"))


def parse_requisites(texts: DataFrame) -> DataFrame:
    """text and the nodes of its tree, for distinct texts; no model is asked."""
    return texts.select("text").distinct().withColumn("tree", parse_requisite("text"))


def grammar_share(golden: DataFrame) -> DataFrame:
    """How many curated trees the grammar reproduces exactly."""
    cleaned = curated_trees(golden).withColumn("text", T.strip_boilerplate_text("text")).where("text != ''")
    parsed = cleaned.withColumn("parsed", TR.nodes_to_json(parse_requisite("text")))
    counts = parsed.agg(F.count(F.lit(1)).alias("trees"), F.count_if(F.col("parsed") == F.col("tree")).alias("equal"))
    return counts.withColumn("share", F.try_divide("equal", "trees"))
