"""Structuring free-text requisites and restrictions into rule trees.

The unit of work is the distinct text, not the course row: texts are
de-duplicated by a shuffle on the text, structured once, and joined back to
the courses that use them.  Recorded model replies stand as the model; a
text without a usable reply gets a failure node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.functions import text as T
from catalogflow.functions import trees as TR
from catalogflow.operators import courses as C
from catalogflow.operators import rules as R

FAILED_PREFIX = "PARSING_FAILED: "
RESTRICTION_FAILED_PREFIX = "RESTRICTION_PARSING_FAILED: "
# Stated price of one call to the fine-tuned requisite model, in USD.
PRICE_PER_CALL_USD = 0.00886
CONTEXT_WINDOW = 8192
FLAG_SHARE = 75.0
DEFAULT_TEMPLATE = "Parse into a rule tree:\n{text}\n"


def requisite_text(requisites: Column) -> Column:
    """Requisite text as structured: SUFFIX removed, stripped; null when it
    is '', 'N/A' or 'none' in any case."""
    t = T.strip_suffix(requisites)
    return F.when(~F.lower(t).isin("", "n/a", "none"), t)


def requisite_texts(clean: DataFrame, by_source: bool = False) -> DataFrame:
    keys = ["source"] if by_source else []
    return (
        clean.select(*keys, requisite_text(F.col("requisites")).alias("text"))
        .filter(F.col("text").isNotNull())
        .distinct()
    )


def structure_texts(texts: DataFrame, replies: DataFrame) -> DataFrame:
    """(text, tree, failed): the latest usable reply simplified, or a
    failure node.  texts must be distinct on text."""
    latest = R.latest_reply(R.usable_replies(replies, "requisite"))
    joined = texts.join(latest, texts["text"] == latest["input_text"], "left")
    simplified = joined.withColumn("s", TR.simplify(F.col("nodes")))
    ok = F.col("nodes").isNotNull() & F.coalesce(F.col("s.ok"), F.lit(False))
    tree = F.when(ok, F.col("s.nodes")).otherwise(TR.failure_tree(FAILED_PREFIX, F.col("text")))
    return simplified.select("text", tree.alias("tree"), (~ok).alias("failed"))


def structure_requisites(clean: DataFrame, replies: DataFrame) -> DataFrame:
    return structure_texts(requisite_texts(clean), replies)


# ---- restrictions ----------------------------------------------------------

_RESTRICTED = r"^Restricted to students in (.+?)\.?$"


def _node(path: Column, node_type: str, n_children: Column | None = None, **fields: Column) -> Column:
    return F.struct(
        path.alias("path"),
        (n_children if n_children is not None else F.lit(None).cast("int")).alias("n_children"),
        F.lit(node_type).alias("type"),
        *[
            (fields[f] if f in fields else F.lit(None).cast(TR._SPARK_KIND[k])).alias(f)
            for f, k in TR.FIELD_KINDS
        ],
    )


def _empty_path() -> Column:
    return F.array().cast("array<int>")


def _sentence_tree(s: Column) -> Column:
    """Nodes (paths relative to the sentence) for one kept sentence."""
    programs = F.filter(
        F.transform(
            F.split(F.regexp_extract(s, _RESTRICTED, 1), ","),
            lambda x: F.regexp_replace(T.strip(x), r"^and ", ""),
        ),
        lambda x: x != "",
    )
    one = F.array(_node(_empty_path(), "PROGRAM_REGISTRATION", program=F.get(programs, 0)))
    many = F.concat(
        F.array(_node(_empty_path(), "OR", n_children=F.size(programs))),
        F.transform(programs, lambda p, i: _node(F.array(i), "PROGRAM_REGISTRATION", program=p)),
    )
    raw = F.array(_node(_empty_path(), "RAW_UNPARSED", value=s))
    return (
        F.when(s.rlike(_RESTRICTED) & (F.size(programs) == 1), one)
        .when(s.rlike(_RESTRICTED) & (F.size(programs) > 1), many)
        .otherwise(raw)
    )


def restriction_tree(text: Column) -> Column:
    """Restriction text to a node array; null when nothing remains."""
    sentences = F.filter(
        F.transform(F.split(text, r"(?<=\.)\s+"), lambda x: T.strip(x)),
        lambda x: (x != "") & ~x.contains("Priority Access Course") & ~x.startswith("Enrolment may be restricted"),
    )
    subtrees = F.transform(sentences, _sentence_tree)
    n = F.size(subtrees)
    combined = F.concat(
        F.array(_node(_empty_path(), "AND", n_children=n)),
        F.flatten(
            F.transform(
                subtrees,
                lambda st, i: F.transform(st, lambda nd: TR.node_struct(nd, path=F.concat(F.array(i), nd["path"]))),
            )
        ),
    )
    return F.when(n == 1, F.get(subtrees, 0)).when(n > 1, combined)


def restriction_texts(clean: DataFrame) -> DataFrame:
    rem = C.strip_codes(F.col("restrictions"), C.antirequisite_codes(F.col("restrictions"), F.col("code")))
    return (
        clean.select(rem.alias("text"))
        .filter((F.col("text") != "") & (F.col("text") != "N/A"))
        .distinct()
    )


def structure_restrictions(clean: DataFrame) -> DataFrame:
    """(text, tree) for each distinct restriction remainder with a tree."""
    texts = restriction_texts(clean)
    return texts.select("text", restriction_tree(F.col("text")).alias("tree")).filter(F.col("tree").isNotNull())


# ---- courses: combined prerequisites and edges -----------------------------


def course_trees(latest: DataFrame, replies: DataFrame) -> DataFrame:
    """Per latest course row: its requisite tree (req), restriction tree
    (res) and their combination (tree)."""
    courses = latest.select(
        "*",
        requisite_text(F.col("requisites")).alias("req_text"),
        C.strip_codes(F.col("restrictions"), C.antirequisite_codes(F.col("restrictions"), F.col("code"))).alias(
            "remainder"
        ),
    )
    req_texts = courses.select(F.col("req_text").alias("text")).filter(F.col("text").isNotNull()).distinct()
    req = structure_texts(req_texts, replies).select(F.col("text").alias("req_text"), F.col("tree").alias("req"))
    res = courses.select(F.col("remainder").alias("text")).filter((F.col("text") != "") & (F.col("text") != "N/A"))
    res = res.distinct().select(F.col("text").alias("remainder"), restriction_tree(F.col("text")).alias("res"))
    joined = courses.join(req, "req_text", "left").join(res, "remainder", "left")
    return joined.withColumn("tree", TR.combine(F.col("req"), F.col("res")))


def combine_rules(clean: DataFrame, replies: DataFrame) -> DataFrame:
    trees = course_trees(C.latest_courses(clean, columns=("requisites", "restrictions")), replies).filter(F.col("tree").isNotNull())
    return R.explode_nodes(trees, ["source", "code"], "tree")


def requisite_edges(latest: DataFrame, replies: DataFrame) -> DataFrame:
    """(source, course, required, kind) from each course's requisite tree."""
    courses = latest.select(
        "source",
        "code",
        requisite_text(F.col("requisites")).alias("text"),
        F.lower(F.col("requisites")).contains("at the same time as").alias("co"),
    ).filter(F.col("text").isNotNull())
    trees = structure_texts(courses.select("text").distinct(), replies).filter(~F.col("failed"))
    joined = courses.join(trees, "text")
    edges = joined.select(
        "source",
        F.col("code").alias("course"),
        F.explode(TR.named_codes(F.col("tree"))).alias("required"),
        F.when(F.col("co"), "corequisite").otherwise("prerequisite").alias("kind"),
    )
    return edges.filter(F.col("required") != F.col("course")).distinct()


def prerequisite_edges(clean: DataFrame, replies: DataFrame) -> DataFrame:
    return requisite_edges(C.latest_courses(clean, columns=("requisites",)), replies)


def dangling_prerequisites(clean: DataFrame, replies: DataFrame) -> DataFrame:
    edges = prerequisite_edges(clean, replies)
    catalog = clean.select("source", F.col("code").alias("required")).distinct()
    missing = edges.join(catalog, ["source", "required"], "left_anti")
    citing = missing.groupBy("source", "required").agg(F.countDistinct("course").alias("n_citing"))
    return missing.select("source", "course", "required").join(citing, ["source", "required"]).select(
        "source", "course", "required", "n_citing"
    )


def prerequisite_closure(
    edges: DataFrame, checkpoint: callable | None = None, stride: int = 4
) -> DataFrame:
    """Shortest path length from each course to every course it reaches.

    Semi-naive breadth-first expansion in strides: a table of walks holds the
    pairs joined by at most `stride` edges, with the least number of them.
    Each round joins only the pairs first found in the previous round (the
    frontier) to it on (source, node), keeps the smallest depth per pair, and
    drops pairs found before.  Every pair whose shortest depth falls in the
    round's window is found in that round (its predecessor on a shortest
    path is in the frontier), so depths are exact; the loop ends when a round
    finds nothing new, however many rounds that takes.  Each round's new
    pairs are cut from their lineage with a reliable checkpoint; the reached
    set is the union of those pieces, never rewritten.  The walks are needed in
    every round, so they are joined by a shuffle: a broadcast would send them
    through the driver each time.
    """
    cut = checkpoint or (lambda df: df)
    e = cut(edges.select("source", F.col("course").alias("mid"), F.col("required").alias("to")).distinct())
    w = e
    walks = e.withColumn("k", F.lit(1))
    for k in range(2, stride + 1):
        w = cut(
            w.select("source", F.col("mid").alias("a"), F.col("to").alias("mid"))
            .join(e, ["source", "mid"])
            .select("source", F.col("a").alias("mid"), "to")
            .distinct()
        )
        walks = walks.unionByName(w.withColumn("k", F.lit(k)))
    walks = cut(walks.groupBy("source", "mid", "to").agg(F.min("k").alias("k"))).hint("merge")

    def expand(frontier: DataFrame) -> DataFrame:
        steps = (
            frontier.select("source", "course", F.col("required").alias("mid"), "depth")
            .join(walks, ["source", "mid"])
            .select("source", "course", F.col("to").alias("required"), (F.col("depth") + F.col("k")).alias("depth"))
        )
        return steps.groupBy("source", "course", "required").agg(F.min("depth").alias("depth"))

    # Round 1 starts from every course standing at itself with depth 0.
    first = e.select("source", F.col("mid").alias("course")).distinct().select(
        "source", "course", F.col("course").alias("required"), F.lit(0).alias("depth")
    )
    pieces: list[DataFrame] = []
    seen = None
    frontier = first
    while True:
        found = expand(frontier)
        if seen is not None:
            found = found.join(seen, ["source", "course", "required"], "left_anti")
        new = cut(found.withColumn("depth", F.col("depth").cast("int")))
        if new.isEmpty():
            break
        pieces.append(new)
        piece = new.select("source", "course", "required")
        seen = piece if seen is None else seen.unionByName(piece)
        frontier = new
    out = pieces[0] if pieces else edges.sparkSession.createDataFrame([], "source string, course string, required string, depth int")
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def prerequisite_maps(programs_seq: DataFrame, latest: DataFrame, replies: DataFrame) -> DataFrame:
    """programs_seq: (source, program_url, course_code).  One row per
    program course whose tree names other courses."""
    edges = requisite_edges(latest, replies)
    pre = edges.groupBy("source", F.col("course").alias("course_code")).agg(
        F.array_sort(F.collect_set("required")).alias("prereqs")
    )
    return programs_seq.join(pre, ["source", "course_code"]).select("source", "program_url", "course_code", "prereqs")


# ---- pre-extracted groups, prompts, tokens ---------------------------------

_CODE2 = r"[A-Z]{2,}\*\d{4}"
_LIST = _CODE2 + r"(?:\s*,\s*" + _CODE2 + r")*"
N_OF_GROUP = r"\(\s*(\d+)\s+[oO][fF]\s+(" + _LIST + r")\s*\)|\b(\d+)\s+[oO][fF]\s+(" + _LIST + r")"
OR_PAIR = r"(?i)\(\s*([A-Z]{2,}\*\d{4})\s+or\s+([A-Z]{2,}\*\d{4})\s*\)"


def _placeholder(k: Column) -> Column:
    return F.concat(F.lit("__NODE_"), k.cast("string"), F.lit("__"))


def _replace_numbered(text: Column, pattern: str, offset: Column) -> Column:
    """Replace the k-th match of pattern with __NODE_(offset+k)__."""
    pieces = F.split(text, pattern, -1)
    last = F.size(pieces) - 1
    return F.array_join(
        F.transform(
            pieces, lambda p, i: F.when(i < last, F.concat(p, _placeholder(offset + i))).otherwise(p)
        ),
        "",
    )


def extract_groups(texts: DataFrame) -> DataFrame:
    """(text, rewritten, groups) for texts holding 'n of' lists or bracketed
    course pairs; groups is array<struct<placeholder,type,count,courses>>."""
    t = F.col("text")
    nof = F.regexp_extract_all(t, F.lit(N_OF_GROUP), 0)
    step1 = _replace_numbered(t, N_OF_GROUP, F.lit(0))
    pairs1 = F.regexp_extract_all(F.col("step1"), F.lit(OR_PAIR), 1)
    pairs2 = F.regexp_extract_all(F.col("step1"), F.lit(OR_PAIR), 2)
    df = texts.select("text", step1.alias("step1"), nof.alias("nof"))
    nof_groups = F.transform(
        F.col("nof"),
        lambda m, i: F.struct(
            _placeholder(i).alias("placeholder"),
            F.lit("N_OF").alias("type"),
            F.regexp_extract(m, r"(\d+)", 1).try_cast("int").alias("count"),
            F.regexp_extract_all(m, F.lit(_CODE2), 0).alias("courses"),
        ),
    )
    or_groups = F.transform(
        pairs1,
        lambda a, i: F.struct(
            _placeholder(F.size(F.col("nof")) + i).alias("placeholder"),
            F.lit("OR").alias("type"),
            F.lit(None).cast("int").alias("count"),
            F.array(a, F.get(pairs2, i)).alias("courses"),
        ),
    )
    out = df.select(
        "text",
        _replace_numbered(F.col("step1"), OR_PAIR, F.size(F.col("nof"))).alias("rewritten"),
        F.concat(nof_groups, or_groups).alias("groups"),
    )
    return out.filter(F.size("groups") > 0)


def group_json(g: Column) -> Column:
    return F.to_json(F.struct(g["type"].alias("type"), g["count"].alias("count"), g["courses"].alias("courses")))


def graft_groups(trees: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace every JSON string exactly equal to a placeholder, at any
    depth, by its group node.  trees: (text, tree_json); groups: the
    extract_groups rows.  Returns (text, tree_json)."""
    joined = trees.join(groups.select("text", "groups"), "text", "left")
    grafted = F.aggregate(
        F.coalesce(F.col("groups"), F.array().cast(groups.schema["groups"].dataType)),
        F.col("tree_json"),
        lambda acc, g: F.replace(acc, F.concat(F.lit('"'), g["placeholder"], F.lit('"')), group_json(g)),
    )
    return joined.select("text", grafted.alias("tree_json"))


def render_prompts(texts: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One prompt per text: the template slot filled with the text (or its
    rewritten form when groups were pre-extracted), stripped, followed by
    the placeholder map when there is one."""
    g = extract_groups(texts)
    joined = texts.join(g, "text", "left")
    body = F.coalesce(F.col("rewritten"), F.col("text"))
    head, _, tail = template.partition("{text}")
    prompt = T.strip(F.concat(F.lit(head), body, F.lit(tail)))
    mapping = F.to_json(
        F.map_from_entries(
            F.transform(
                F.col("groups"),
                lambda x: F.struct(
                    x["placeholder"],
                    F.struct(x["type"].alias("type"), x["count"].alias("count"), x["courses"].alias("courses")),
                ),
            )
        )
    )
    full = F.when(
        F.col("groups").isNotNull(), F.concat(prompt, F.lit("\nPlaceholders: "), mapping)
    ).otherwise(prompt)
    return joined.select("text", full.alias("prompt"))


def token_budget(prompts: DataFrame, window: int = CONTEXT_WINDOW, flag_share: float = FLAG_SHARE) -> DataFrame:
    tokens = T.word_tokens(F.col("prompt"))
    pct = tokens / F.lit(window) * 100.0
    return prompts.select(
        "text", tokens.cast("int").alias("tokens"), pct.alias("percentage"), (pct > flag_share).alias("flagged")
    )


def token_budget_report(budget: DataFrame) -> DataFrame:
    """Count of flagged prompts and the largest share of the window."""
    return budget.agg(
        F.count_if("flagged").alias("flagged"), F.max("percentage").alias("max_percentage"), F.count("*").alias("prompts")
    )


def prompt_token_quantiles(clean: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Per source, approximate p50/p95 of prompt tokens (rank error at most
    1/1000 of n), exact max and count."""
    texts = requisite_texts(clean, by_source=True)
    prompts = render_prompts(texts.select("text").distinct(), template)
    budget = token_budget(prompts)
    per_source = texts.join(budget, "text")
    q = F.percentile_approx("tokens", [0.5, 0.95], 10000)
    return per_source.groupBy("source").agg(
        F.count("*").alias("prompts"),
        q[0].cast("double").alias("p50"),
        q[1].cast("double").alias("p95"),
        F.max("tokens").cast("int").alias("max_tokens"),
    )


def cached_results(texts: DataFrame, replies: DataFrame, model: str, prompt_version: str) -> DataFrame:
    """(text, hit, reply): the latest usable cached reply for the model and
    prompt version, joined on the exact text."""
    usable = R.usable_replies(replies, "requisite").filter(
        (F.col("model") == model) & (F.col("prompt_version") == prompt_version)
    )
    latest = R.latest_reply(usable).select("input_text", "reply")
    joined = texts.join(latest, texts["text"] == latest["input_text"], "left")
    return joined.select("text", F.col("input_text").isNotNull().alias("hit"), "reply")


def inference_cost_estimate(clean: DataFrame, replies: DataFrame, price: float = PRICE_PER_CALL_USD) -> DataFrame:
    texts = requisite_texts(clean, by_source=True)
    cached = R.usable_replies(replies, "requisite").select(F.col("input_text").alias("text")).distinct()
    tagged = texts.join(cached.withColumn("cached", F.lit(True)), "text", "left")
    agg = tagged.groupBy("source").agg(
        F.count("*").alias("texts"), F.count_if(F.coalesce("cached", F.lit(False))).alias("cached")
    )
    calls = F.col("texts") - F.col("cached")
    return agg.select(
        "source", "texts", "cached", calls.alias("calls"), (calls * F.lit(price)).alias("cost_usd")
    )


def structuring_coverage(clean: DataFrame, replies: DataFrame) -> DataFrame:
    texts = requisite_texts(clean, by_source=True)
    trees = structure_texts(texts.select("text").distinct(), replies).select("text", "failed")
    agg = texts.join(trees, "text").groupBy("source").agg(
        F.count("*").alias("texts"), F.count_if("failed").alias("failed")
    )
    resolved = F.col("texts") - F.col("failed")
    return agg.select("source", "texts", resolved.alias("resolved"), "failed", (resolved / F.col("texts")).alias("share"))


def approx_distinct_texts(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct stripped requisites per source and run, with a
    DataSketches HLL sketch (2^lg_k slots): one aggregation of fixed-size,
    mergeable sketches, so no distinct texts are shuffled.  Small groups are
    counted exactly (the sketch keeps exact coupon lists until they fill).
    Values are prefixed because the sketch skips empty strings, and '' is a
    value here; null requisites are not counted."""
    value = F.concat(F.lit("v:"), T.strip("requisites"))
    return records.groupBy("source", "run_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias("distinct_texts"),
        F.count("*").alias("rows"),
    )


# ---- universal course record and curated attachments ----------------------


def universal_course_rows(clean: DataFrame, replies: DataFrame) -> DataFrame:
    """Each course's latest clean listing conformed to the universal course
    record, with `violation`: null for a valid row, else its first failed
    rule (null credits, empty title, level outside 0..9000)."""
    latest = C.latest_courses(
        clean, columns=("name", "description", "credits", "offerings", "restrictions", "departments", "requisites")
    )
    trees = course_trees(latest, replies)
    credits = C.credits_value(F.col("credits"))
    level = C.course_level(F.col("code"))
    dept = T.strip(F.col("departments"))
    out = trees.select(
        "source",
        F.col("code").alias("courseId"),
        F.col("code").alias("courseCode"),
        F.col("name").alias("title"),
        "description",
        credits.alias("credits"),
        level.alias("level"),
        F.when(dept != "", T.dept_id(dept)).alias("dept_id"),
        C.antirequisite_codes(F.col("restrictions"), F.col("code")).alias("antirequisites"),
        TR.nodes_to_json(F.col("tree")).alias("prerequisites_json"),
        F.coalesce(C.offering_pattern(F.col("offerings"))["terms"], F.array().cast("array<string>")).alias("terms"),
        F.lit("Active").alias("courseStatus"),
    )
    violation = (
        F.when(F.col("credits").isNull(), "required:credits")
        .when(F.col("title") == "", "required:title")
        .when(F.col("level").isNotNull() & ((F.col("level") < 0) | (F.col("level") > 9000)), "range:level")
    )
    return out.withColumn("violation", violation)


def universal_courses(clean: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(courses, quarantine) from universal_course_rows."""
    tagged = universal_course_rows(clean, replies)
    return (
        tagged.filter(F.col("violation").isNull()).drop("violation"),
        tagged.filter(F.col("violation").isNotNull()).select("source", F.col("courseId").alias("code"), "violation"),
    )


def attach_restrictions(clean: DataFrame, replies: DataFrame) -> DataFrame:
    """Per latest course: its restriction remainder matched exactly against
    curated restriction replies ({} means no rule)."""
    latest = C.latest_courses(clean, columns=("restrictions",))
    courses = latest.select(
        "source",
        "code",
        C.strip_codes(F.col("restrictions"), C.antirequisite_codes(F.col("restrictions"), F.col("code"))).alias("remainder"),
    )
    curated = R.latest_reply(R.usable_replies(replies, "restriction", allow_empty=True)).select(
        F.col("input_text").alias("remainder"), F.lit(True).alias("matched"), F.when(F.col("nodes").isNotNull(), F.col("body")).alias("tree_json")
    )
    j = courses.join(curated, "remainder", "left")
    return j.select("source", "code", "remainder", F.coalesce("matched", F.lit(False)).alias("matched"), "tree_json")


def golden_batch_rows(rows: DataFrame, ledger: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(structured, failed, skipped) for pending requisite rows.

    Pending: rows with requisite text whose stripped code is non-empty and
    not processed for the same source.  text drops the SUFFIX clause; rows
    left empty are skipped.  A row gets the simplified latest usable reply
    for its text; rows without one fail.
    """
    from catalogflow.operators import selection as SEL

    pending = SEL.pending_rows(SEL.has_requisites(rows), ledger).filter(T.strip_or_empty("course_code") != "")
    texts = pending.withColumn("text", T.strip_suffix(F.col("requisites")))
    skipped = texts.filter(F.col("text") == "").select("row_no", "source", "course_code")
    live = texts.filter(F.col("text") != "")
    latest = R.latest_reply(R.usable_replies(replies, "requisite")).withColumnRenamed("input_text", "text")
    j = live.join(latest.select("text", "nodes"), "text", "left").withColumn("s", TR.simplify(F.col("nodes")))
    ok = F.col("nodes").isNotNull() & F.col("s.ok")
    structured = j.filter(ok).select(
        "row_no",
        "source",
        "course_code",
        F.col("requisites").alias("raw_requisite"),
        TR.nodes_to_json(F.col("s.nodes")).alias("prerequisites_json"),
    )
    failed = j.filter(~ok).select("row_no", "source", "course_code")
    return structured, failed, skipped


def program_prerequisite_gaps(program_courses: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Per program: its sequence courses, how many have prerequisites, the
    deepest shortest prerequisite chain below any of them, and how many
    distinct directly required courses are not in the program's sequence.

    program_courses: (source, program_url, course_code); edges and closure
    as from prerequisite_edges and prerequisite_closure.  All joins are on
    (source, course) keys; nothing is collected per institution.
    """
    pc = program_courses.select("source", "program_url", F.col("course_code").alias("course"))
    direct = pc.join(edges.select("source", "course", "required").distinct(), ["source", "course"])
    inside = pc.select("source", "program_url", F.col("course").alias("required"), F.lit(True).alias("_in"))
    outside = direct.join(inside, ["source", "program_url", "required"], "left").filter(F.col("_in").isNull())
    depth = pc.join(closure.groupBy("source", "course").agg(F.max("depth").alias("chain")), ["source", "course"], "left")
    per_program = depth.groupBy("source", "program_url").agg(
        F.count("*").alias("courses"),
        F.count_if(F.col("chain").isNotNull()).alias("with_prerequisites"),
        F.coalesce(F.max("chain"), F.lit(0)).alias("deepest_chain"),
    )
    gaps = outside.groupBy("source", "program_url").agg(F.countDistinct("required").alias("required_outside"))
    return per_program.join(gaps, ["source", "program_url"], "left").select(
        "source", "program_url", "courses", "with_prerequisites", "deepest_chain",
        F.coalesce("required_outside", F.lit(0)).cast("long").alias("required_outside"),
    )


def prerequisite_cycles(closure: DataFrame) -> DataFrame:
    """Courses that require themselves through their prerequisite chain,
    with the length of the shortest such cycle."""
    return closure.filter(F.col("course") == F.col("required")).select(
        "source", "course", F.col("depth").alias("cycle_length")
    )
