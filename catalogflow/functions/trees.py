"""Rule trees as node arrays.

A Spark struct cannot recurse, so a rule tree is stored as an array of
nodes in pre-order.  Each node carries its `path` (child indexes inside
`expressions` from the root, [] for the root) and `n_children` (size of
`expressions`, null when absent).  Sorting by path gives pre-order again.

Only the two boundaries touch Python: decoding JSON text into nodes and
encoding nodes back to JSON.  Both are Arrow-batched pandas UDFs over a
small per-row helper.  Everything between (validation, simplification,
combination, edge extraction) is native higher-order array functions on
the node array, evaluated inside the row that holds the tree, so none of it
shuffles.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from catalogflow.functions.text import strip

# The 17 node types, in schema order.
NODE_TYPES = (
    "AND",
    "OR",
    "COURSE",
    "N_OF",
    "CREDITS",
    "MIN_AVERAGE",
    "MIN_GRADE",
    "SUBJECT_CREDITS_AT_LEVEL",
    "PROGRAM_REGISTRATION",
    "HIGHSCHOOL_REQUIREMENT",
    "MIN_EXPERIENCE",
    "PROGRESSION_STATUS",
    "PHASE_REQUIREMENT",
    "RAW_UNPARSED",
    "EXCLUDE_COURSE",
    "SUBJECT_CREDITS",
    "EQUIVALENT",
)

# Tree fields and their JSON kind: 'strings' (array of strings), 'int',
# 'number' or 'string'.  `expressions` is handled structurally.
FIELD_KINDS = (
    ("courses", "strings"),
    ("course", "string"),
    ("count", "int"),
    ("credits", "number"),
    ("subject", "string"),
    ("level", "int"),
    ("percentage", "number"),
    ("program", "string"),
    ("phase", "int"),
    ("description", "string"),
    ("value", "string"),
)
FIELDS = tuple(f for f, _ in FIELD_KINDS)

_SPARK_KIND = {
    "strings": ST.ArrayType(ST.StringType()),
    "string": ST.StringType(),
    "int": ST.IntegerType(),
    "number": ST.DoubleType(),
}

NODE_STRUCT = ST.StructType(
    [
        ST.StructField("path", ST.ArrayType(ST.IntegerType())),
        ST.StructField("n_children", ST.IntegerType()),
        ST.StructField("type", ST.StringType()),
        *[ST.StructField(f, _SPARK_KIND[k]) for f, k in FIELD_KINDS],
    ]
)
NODE_COLUMNS = tuple(f.name for f in NODE_STRUCT.fields)

# Parsed form: the nodes plus, per node, the fields whose JSON type was wrong.
PARSED_NODE = ST.StructType(list(NODE_STRUCT.fields) + [ST.StructField("bad", ST.ArrayType(ST.StringType()))])
PARSED = ST.StructType(
    [
        ST.StructField("error", ST.StringType()),
        ST.StructField("nodes", ST.ArrayType(PARSED_NODE)),
    ]
)

MAX_DEPTH = 16
_INT32 = 2**31


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -_INT32 <= v < _INT32


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _typed(kind: str, v):
    if kind == "strings":
        ok = isinstance(v, list) and all(isinstance(x, str) for x in v)
        return (list(v) if ok else None), ok
    if kind == "int":
        return (v if _is_int(v) else None), _is_int(v)
    if kind == "number":
        return (float(v) if _is_number(v) else None), _is_number(v)
    return (v if isinstance(v, str) else None), isinstance(v, str)


def parse_tree_text(text: str | None, max_depth: int = MAX_DEPTH) -> dict:
    """JSON text to {'error', 'nodes'} in pre-order.

    error is 'invalid_json' when the text is not a JSON object, 'bad_child'
    when an element of expressions is not an object, 'too_deep' when the
    tree has more than max_depth levels; nodes are still listed where the
    text decodes, so validation can report every node.
    """
    if text is None:
        return {"error": None, "nodes": None}
    try:
        root = json.loads(text)
    except (ValueError, RecursionError):
        return {"error": "invalid_json", "nodes": []}
    if not isinstance(root, dict):
        return {"error": "invalid_json", "nodes": []}
    error = None
    nodes = []
    stack = [(root, [])]
    while stack:
        node, path = stack.pop()
        if len(path) >= max_depth and error is None:
            error = "too_deep"
        bad = []
        row = {"path": path, "n_children": None, "bad": bad}
        t = node.get("type")
        row["type"] = t if isinstance(t, str) else None
        for field, kind in FIELD_KINDS:
            v = node.get(field)
            if v is None:
                row[field] = None
                continue
            row[field], ok = _typed(kind, v)
            if not ok:
                bad.append(field)
        children = node.get("expressions")
        if children is not None:
            if isinstance(children, list):
                row["n_children"] = len(children)
                kids = []
                for i, child in enumerate(children):
                    if isinstance(child, dict):
                        kids.append((child, path + [i]))
                    else:
                        if "expressions" not in bad:
                            bad.append("expressions")
                        error = error or "bad_child"
                stack.extend(reversed(kids))
            else:
                bad.append("expressions")
        nodes.append(row)
    return {"error": error, "nodes": nodes}


@F.pandas_udf(PARSED)
def parse_tree(texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched decoding of JSON rule trees into node arrays."""
    out = [parse_tree_text(t) for t in texts]
    return pd.DataFrame({"error": [o["error"] for o in out], "nodes": [o["nodes"] for o in out]})


def encode_nodes(nodes) -> str | None:
    """Node rows (pre-order, any order accepted) back to compact JSON, with
    null fields omitted."""
    if nodes is None:
        return None
    rows = sorted((dict(n) for n in nodes), key=lambda n: list(n["path"]))
    if not rows:
        return None
    built = {}
    for n in rows:
        obj = {"type": n["type"]} if n.get("type") is not None else {}
        for field, kind in FIELD_KINDS:
            v = n.get(field)
            if v is None:
                continue
            if kind == "strings":
                v = list(v)
            elif kind == "int":
                v = int(v)
            elif kind == "number":
                v = float(v)
            obj[field] = v
        if n.get("n_children") is not None:
            obj["expressions"] = []
        path = tuple(int(p) for p in n["path"])
        built[path] = obj
        if path:
            parent = built.get(path[:-1])
            if parent is not None:
                parent.setdefault("expressions", []).append(obj)
    return json.dumps(built[()], separators=(",", ":"), ensure_ascii=False)


@F.pandas_udf(ST.StringType())
def nodes_to_json(nodes: pd.Series) -> pd.Series:
    """Arrow-batched encoding of node arrays to JSON text."""
    return pd.Series([encode_nodes(n) for n in nodes])


# Each helper is pinned to one evaluation per row: marked non-deterministic,
# Catalyst neither copies it into pushed-down filters nor inlines it twice.
parse_tree = parse_tree.asNondeterministic()
nodes_to_json = nodes_to_json.asNondeterministic()


# ---- native node-array expressions -----------------------------------------


def strip_fence(reply: Column) -> Column:
    """Trim; drop a first line starting with ``` (optionally a word) and a
    last line equal to ```; trim again."""
    body = strip(reply)
    body = F.regexp_replace(body, r"^```[A-Za-z0-9_-]*[ \t]*(\r?\n|\z)", "")
    body = F.regexp_replace(body, r"(^|\r?\n)```\z", "")
    return strip(body)


def lenient_rules(n: Column) -> Column:
    """Lenient violations of one parsed node, as an array of rule names."""
    wrong_types = F.transform(F.coalesce(n["bad"], F.array().cast("array<string>")), lambda f: F.concat(F.lit("type:"), f))
    checks = F.array(
        F.when(n["type"].isNull() | ~n["type"].isin(*NODE_TYPES), F.lit("unknown_type")),
        F.when(n["count"] < 1, F.lit("min:count")),
        F.when(n["credits"] < 0, F.lit("min:credits")),
        F.when(n["level"] < 1000, F.lit("min:level")),
        F.when((n["percentage"] < 0) | (n["percentage"] > 100), F.lit("range:percentage")),
        F.when(n["phase"] < 1, F.lit("min:phase")),
    )
    return F.concat(wrong_types, F.array_compact(checks))


# Required fields per node type, from the universal course schema.
REQUIRED = {
    "AND": ("expressions",),
    "COURSE": ("courses",),
    "N_OF": ("count",),
    "CREDITS": ("credits",),
    "MIN_AVERAGE": ("percentage",),
    "MIN_GRADE": ("course", "percentage"),
    "SUBJECT_CREDITS_AT_LEVEL": ("credits", "subject"),
    "SUBJECT_CREDITS": ("credits", "subject"),
    "PROGRAM_REGISTRATION": ("program",),
    "HIGHSCHOOL_REQUIREMENT": ("description",),
    "MIN_EXPERIENCE": ("description",),
    "PROGRESSION_STATUS": ("description",),
    "PHASE_REQUIREMENT": ("phase",),
    "RAW_UNPARSED": ("value",),
    "EXCLUDE_COURSE": ("courses",),
}


def _present(n: Column, field: str) -> Column:
    if field == "expressions":
        return n["n_children"].isNotNull()
    return n[field].isNotNull()


def _given(n: Column, field: str) -> Column:
    """Whether the field is there, be it of the wrong type."""
    return _present(n, field) | F.array_contains(F.coalesce(n["bad"], F.array().cast("array<string>")), field)


def strict_rules(n: Column) -> Column:
    """Per-type schema violations of one node, on top of lenient_rules."""
    t = n["type"]
    checks = []
    for node_type, fields in REQUIRED.items():
        for f in fields:
            checks.append(F.when((t == node_type) & ~_given(n, f), F.lit("required:" + f)))
    has_courses = _present(n, "courses")
    checks.append(F.when(t.isin("OR", "N_OF") & (_given(n, "expressions") == _given(n, "courses")), F.lit("one_of")))
    n_courses = F.size(n["courses"])
    checks.append(
        F.when(
            ((t == "COURSE") & has_courses & (n_courses != 1))
            | ((t == "OR") & has_courses & (n_courses < 2))
            | ((t == "EXCLUDE_COURSE") & has_courses & (n_courses == 0)),
            F.lit("size:courses"),
        )
    )
    for f in ("expressions",) + FIELDS:
        checks.append(F.when((t == "EQUIVALENT") & _given(n, f), F.lit("forbidden:" + f)))
    return F.concat(lenient_rules(n), F.array_compact(F.array(*checks)))


def tree_violations(nodes: Column, strict: bool = False) -> Column:
    """array<struct<path, rule>> over all nodes of a parsed tree."""
    rules = strict_rules if strict else lenient_rules
    per_node = F.transform(
        nodes, lambda n: F.transform(rules(n), lambda r: F.struct(n["path"].alias("path"), r.alias("rule")))
    )
    return F.flatten(per_node)


def is_valid_tree(parsed: Column) -> Column:
    """True when the parsed text is an object tree with no lenient violation."""
    return (
        parsed["error"].isNull()
        & parsed["nodes"].isNotNull()
        & F.forall(parsed["nodes"], lambda n: F.size(lenient_rules(n)) == 0)
    )


def node_struct(n: Column, path: Column | None = None, n_children: Column | None = None) -> Column:
    """Project a parsed node to the plain node struct."""
    return F.struct(
        (n["path"] if path is None else path).alias("path"),
        (n["n_children"] if n_children is None else n_children).alias("n_children"),
        n["type"].alias("type"),
        *[n[f].alias(f) for f in FIELDS],
    )


def plain_nodes(nodes: Column) -> Column:
    return F.transform(nodes, lambda n: node_struct(n))


def _course_list(node: dict, below: list) -> dict | None:
    """The node as a plain course list, if all its alternatives are single courses."""
    tops = [rows[0][1] for rows in below]
    if node["type"] not in ("OR", "N_OF") or any(t["type"] != "COURSE" or t["courses"] is None or len(t["courses"]) != 1 for t in tops):
        return None
    kept = {"type": node["type"], "courses": [t["courses"][0] for t in tops]}
    return kept | ({"count": node["count"]} if node["type"] == "N_OF" else {})


def simplify_nodes(nodes) -> dict:
    """Simplify a node array from its deepest paths upwards.

    An AND or OR with one child becomes that child; an OR or N_OF of
    single-course COURSE nodes becomes a course list and keeps nothing else
    but the count of N_OF, without which the tree is rejected.  AND in AND
    stays, and nothing is de-duplicated.
    """
    if nodes is None:
        return {"ok": None, "nodes": None}
    by_path = {tuple(map(int, n["path"])): n for n in nodes}
    done: dict[tuple, list] = {}  # simplified subtrees as (path below the node, fields)
    for path in sorted(by_path, key=len, reverse=True):
        node = {f: by_path[path][f] for f in ("type", *FIELDS)}
        if by_path[path]["n_children"] is None:
            done[path] = [((), node | {"n_children": None})]
            continue
        below = [done.pop((*path, i)) for i in range(int(by_path[path]["n_children"])) if (*path, i) in done]
        if node["type"] in ("AND", "OR") and len(below) == 1:
            done[path] = below[0]
        elif (courses := _course_list(node, below)) is not None:
            if node["type"] == "N_OF" and node["count"] is None:
                return {"ok": False, "nodes": None}
            done[path] = [((), dict.fromkeys(FIELDS) | courses | {"n_children": None})]
        else:
            done[path] = [((), node | {"n_children": len(below)})] + [((i, *p), n) for i, rows in enumerate(below) for p, n in rows]
    if () not in done:
        return {"ok": False, "nodes": None}
    return {"ok": True, "nodes": [{"path": list(p), **n} for p, n in done[()]]}


def tree_truth(nodes, taken: set[str], credits: float) -> bool | None:
    """Whether a student who has taken these courses and credits meets a rule;
    None if that depends on nodes that courses and credits can't answer.

    Every node counts how many of its members are true and how many may be.
    """
    truth: dict[tuple, bool | None] = {}
    for node in sorted(nodes, key=lambda n: len(n["path"]), reverse=True):
        path = tuple(map(int, node["path"]))
        members = [c in taken for c in (node["courses"] if node["courses"] is not None else ())]
        members += [truth[(*path, i)] for i in range(int(node["n_children"] or 0)) if (*path, i) in truth]
        sure, possible = members.count(True), len(members) - members.count(False)
        least = {"COURSE": len(members), "AND": len(members), "OR": 1, "N_OF": node["count"], "EXCLUDE_COURSE": 1}.get(node["type"])
        met = None
        if node["type"] == "CREDITS" and node["credits"] is not None:
            met = credits >= node["credits"]
        elif members and least is not None:
            met = True if sure >= least else False if possible < least else None
            if node["type"] == "EXCLUDE_COURSE" and met is not None:
                met = not met
        truth[path] = met
    return truth.get(())


@F.pandas_udf(ST.StringType())
def plan_status(nodes: pd.Series, taken: pd.Series, credits: pd.Series) -> pd.Series:
    """'met', 'unmet' or 'unknown' for each rule tree."""
    names = {True: "met", False: "unmet", None: "unknown"}
    return pd.Series([names[tree_truth(n, set(t), c)] for n, t, c in zip(nodes, taken, credits, strict=True)], dtype=object)


SIMPLIFIED = ST.StructType([ST.StructField("ok", ST.BooleanType()), ST.StructField("nodes", ST.ArrayType(NODE_STRUCT))])


@F.pandas_udf(SIMPLIFIED)
def simplify(nodes: pd.Series) -> pd.DataFrame:
    """Arrow-batched simplification of node arrays: struct(ok, nodes)."""
    out = [simplify_nodes(n) for n in nodes]
    return pd.DataFrame({"ok": [o["ok"] for o in out], "nodes": [o["nodes"] for o in out]})


simplify = simplify.asNondeterministic()


def reroot(nodes: Column, index: int) -> Column:
    """Prefix every path with `index` (used to put a tree under a new root)."""
    return F.transform(
        nodes,
        lambda n: node_struct(n, path=F.concat(F.array(F.lit(index)), n["path"])),
    )


def combine(req: Column, res: Column) -> Column:
    """AND[req, res] when both exist, whichever exists otherwise, else null."""
    root = F.struct(
        F.array().cast("array<int>").alias("path"),
        F.lit(2).alias("n_children"),
        F.lit("AND").alias("type"),
        *[F.lit(None).cast(_SPARK_KIND[k]).alias(f) for f, k in FIELD_KINDS],
    )
    both = F.concat(F.array(root), reroot(req, 0), reroot(res, 1))
    has_r = req.isNotNull() & (F.size(req) > 0)
    has_s = res.isNotNull() & (F.size(res) > 0)
    return F.when(has_r & has_s, both).when(has_r, req).when(has_s, res)


def named_codes(nodes: Column) -> Column:
    """Course codes named in 'courses' lists and 'course' fields, outside any
    EXCLUDE_COURSE node, in pre-order (duplicates kept)."""
    excluded = F.transform(F.filter(nodes, lambda n: n["type"] == "EXCLUDE_COURSE"), lambda n: n["path"])
    live = F.filter(
        nodes,
        lambda n: ~F.exists(
            excluded,
            lambda p: (F.size(n["path"]) >= F.size(p)) & (F.slice(n["path"], 1, F.greatest(F.size(p), F.lit(0))) == p),
        ),
    )
    return F.flatten(
        F.transform(
            live,
            lambda n: F.concat(
                F.coalesce(n["courses"], F.array().cast("array<string>")),
                F.array_compact(F.array(n["course"])),
            ),
        )
    )


def failure_tree(prefix: str, text: Column) -> Column:
    """A one-node RAW_UNPARSED tree whose value is prefix + text."""
    return F.array(
        F.struct(
            F.array().cast("array<int>").alias("path"),
            F.lit(None).cast("int").alias("n_children"),
            F.lit("RAW_UNPARSED").alias("type"),
            *[
                (F.concat(F.lit(prefix), text) if f == "value" else F.lit(None).cast(_SPARK_KIND[k])).alias(f)
                for f, k in FIELD_KINDS
            ],
        )
    )


def loc_of(path: Column) -> Column:
    """Dotted location of a node: 'expressions.i' steps joined by '.'."""
    return F.array_join(F.transform(path, lambda i: F.concat(F.lit("expressions."), i.cast("string"))), ".")
