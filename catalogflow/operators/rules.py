"""Rule-tree jobs over tables of JSON trees or node arrays.

Trees arrive as JSON text (curated records, model replies).  They are
decoded once into node arrays; everything after that is native array work
inside each row, so these jobs are narrow (no shuffle) except where they
join trees to the texts that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.functions import trees as TR


def with_parsed(df: DataFrame, json_col: str, out: str = "parsed") -> DataFrame:
    return df.withColumn(out, TR.parse_tree(F.col(json_col)))


def explode_nodes(df: DataFrame, keys: list[str], nodes_col: str, fields: tuple[str, ...] = TR.NODE_COLUMNS) -> DataFrame:
    """One row per node, in the node-row format."""
    return df.select(*keys, F.explode(nodes_col).alias("n")).select(*keys, *[F.col("n." + f).alias(f) for f in fields])


def rule_nodes(trees: DataFrame, key: str, json_col: str) -> DataFrame:
    """Decode JSON trees into node rows.  Records that are not objects, have
    a non-object child or are deeper than 16 levels give no rows."""
    parsed = with_parsed(trees.filter(F.col(json_col).isNotNull()), json_col)
    ok = parsed.filter(F.col("parsed.error").isNull())
    return explode_nodes(ok.select(key, TR.plain_nodes(F.col("parsed.nodes")).alias("nodes")), [key], "nodes")


def rejected_trees(trees: DataFrame, key: str, json_col: str, simplified: bool = False) -> DataFrame:
    """The records that rule_nodes leaves out, with the reason; with `simplified`
    also those that simplify_rules rejects."""
    parsed = with_parsed(trees.filter(F.col(json_col).isNotNull()), json_col)
    reason = F.col("parsed.error")
    if simplified:
        parsed = parsed.withColumn("s", TR.simplify(TR.plain_nodes(F.col("parsed.nodes"))))
        reason = F.coalesce(reason, F.when(~F.col("s.ok"), "no_count"))
    return parsed.select(key, reason.alias("reason")).filter(F.col("reason").isNotNull())


def tree_from_nodes(nodes: DataFrame, key: str) -> DataFrame:
    """Node rows back to one JSON tree per key (the inverse of rule_nodes)."""
    grouped = nodes.groupBy(key).agg(F.collect_list(F.struct(*TR.NODE_COLUMNS)).alias("nodes"))
    return grouped.select(key, TR.nodes_to_json(F.col("nodes")).alias("tree_json"))


def violations(trees: DataFrame, key: str, json_col: str, strict: bool = False) -> DataFrame:
    """(key, path, rule) per violation.  Text that is not a JSON object gives
    one 'invalid_json' row at the root."""
    parsed = with_parsed(trees.filter(F.col(json_col).isNotNull()), json_col)
    invalid = F.array(F.struct(F.array().cast("array<int>").alias("path"), F.lit("invalid_json").alias("rule")))
    v = F.when(F.col("parsed.error") == "invalid_json", invalid).otherwise(
        TR.tree_violations(F.col("parsed.nodes"), strict=strict)
    )
    return parsed.select(key, F.explode(v).alias("v")).select(key, "v.path", "v.rule").distinct()


def quarantine(trees: DataFrame, key: str, json_col: str) -> DataFrame:
    """status 'ok' or 'quarantined' with the first violation (pre-order path,
    then rule) as "ValidationError at '<loc>': <rule>", cut to 150 chars."""
    parsed = with_parsed(trees.filter(F.col(json_col).isNotNull()), json_col)
    invalid = F.array(F.struct(F.array().cast("array<int>").alias("path"), F.lit("invalid_json").alias("rule")))
    v = F.when(F.col("parsed.error") == "invalid_json", invalid).otherwise(TR.tree_violations(F.col("parsed.nodes")))
    first = F.array_min(v)
    reason = F.format_string("ValidationError at '%s': %s", TR.loc_of(first["path"]), first["rule"])
    reason = F.when(F.length(reason) > 150, F.concat(F.substring(reason, 1, 147), F.lit("..."))).otherwise(reason)
    bad = F.size(v) > 0
    return parsed.select(
        key,
        F.when(bad, "quarantined").otherwise("ok").alias("status"),
        F.when(bad, reason).alias("reason"),
    )


def split_quarantine(trees: DataFrame, key: str, json_col: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, reject rows with reason): the run continues with the
    valid rows while the rejects are written aside."""
    q = quarantine(trees, key, json_col)
    tagged = trees.join(q, key, "left")
    return (
        tagged.filter(F.col("status") == "ok").drop("status", "reason"),
        tagged.filter(F.col("status") == "quarantined").select(key, "reason"),
    )


def simplify_rules(trees: DataFrame, key: str, json_col: str) -> DataFrame:
    """Simplified node rows of every decodable tree; an N_OF without count
    that would collapse rejects its record."""
    parsed = with_parsed(trees.filter(F.col(json_col).isNotNull()), json_col)
    ok = parsed.filter(F.col("parsed.error").isNull())
    s = ok.select(key, TR.simplify(TR.plain_nodes(F.col("parsed.nodes"))).alias("s"))
    return explode_nodes(s.filter("s.ok").select(key, F.col("s.nodes").alias("nodes")), [key], "nodes")


def decode_replies(replies: DataFrame) -> DataFrame:
    """Strip code fences, decode and classify each non-null reply."""
    body = TR.strip_fence(F.col("reply"))
    df = replies.filter(F.col("reply").isNotNull()).select("reply_id", "task", body.alias("body"))
    df = df.withColumn("parsed", TR.parse_tree(F.col("body")))
    is_object = F.col("parsed.error").isNull() | (F.col("parsed.error") != "invalid_json")
    empty_object = F.col("body").rlike(r"^\{\s*\}$")
    status = (
        F.when((F.col("body") == "") & (F.col("task") == "requisite"), "empty")
        .when((F.col("task") == "restriction") & ((F.col("body") == "") | (is_object & empty_object)), "no_rule")
        .when(~is_object, "invalid_json")
        .otherwise("ok")
    )
    return df.select(
        "reply_id", "task", status.alias("status"), F.when(status == "ok", F.col("body")).alias("tree_json")
    )


def usable_replies(replies: DataFrame, task: str = "requisite", allow_empty: bool = False) -> DataFrame:
    """Replies that can stand as a tree: no error, fence-stripped body is a
    JSON object other than {} (unless allow_empty) and passes the lenient
    checks.  Columns: input_text, model, prompt_version, replied_at,
    reply_id, reply, body, nodes (null for {})."""
    df = replies.filter((F.col("task") == task) & F.col("error").isNull() & F.col("reply").isNotNull())
    df = df.withColumn("body", TR.strip_fence(F.col("reply")))
    df = df.withColumn("parsed", TR.parse_tree(F.col("body")))
    empty_object = F.col("body").rlike(r"^\{\s*\}$")
    valid = TR.is_valid_tree(F.col("parsed"))
    cond = (valid & ~empty_object) | (F.lit(allow_empty) & empty_object)
    return df.filter(cond).select(
        "input_text",
        "model",
        "prompt_version",
        "replied_at",
        "reply_id",
        "reply",
        "body",
        F.when(~empty_object, TR.plain_nodes(F.col("parsed.nodes"))).alias("nodes"),
    )


def latest_reply(usable: DataFrame) -> DataFrame:
    """Latest usable reply per input text (replied_at, then reply_id): a
    map-side-combined max_by, safe when one text holds many calls."""
    return (
        usable.groupBy("input_text")
        .agg(F.max_by(F.struct("reply", "body", "nodes"), F.struct("replied_at", "reply_id")).alias("r"))
        .select("input_text", "r.reply", "r.body", "r.nodes")
    )
