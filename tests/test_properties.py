"""Properties of the rule-tree helpers on generated trees, and independence
of results from partitioning."""

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from catalogflow.functions import trees as TR

codes = st.sampled_from(["AA*1000", "BB*2000", "CC*3000", "DD*4000"])
leaf = st.one_of(
    st.builds(lambda c: {"type": "COURSE", "courses": [c]}, codes),
    st.builds(lambda c: {"type": "CREDITS", "credits": c}, st.sampled_from([0.5, 1.0, 2.25])),
    st.just({"type": "EQUIVALENT"}),
    st.builds(lambda v: {"type": "RAW_UNPARSED", "value": v}, st.text(max_size=5)),
)


def _node(children):
    return st.one_of(
        st.builds(lambda kids: {"type": "AND", "expressions": kids}, st.lists(children, min_size=1, max_size=3)),
        st.builds(lambda kids: {"type": "OR", "expressions": kids}, st.lists(children, min_size=0, max_size=3)),
        st.builds(lambda kids, n: {"type": "N_OF", "count": n, "expressions": kids}, st.lists(children, min_size=1, max_size=3), st.integers(1, 3)),
    )


trees = st.recursive(leaf, _node, max_leaves=12)


@settings(max_examples=200, deadline=None)
@given(trees)
def test_round_trip(tree):
    parsed = TR.parse_tree_text(json.dumps(tree))
    assert parsed["error"] is None
    assert json.loads(TR.encode_nodes(parsed["nodes"])) == tree


@settings(max_examples=200, deadline=None)
@given(trees)
def test_simplify_is_idempotent(tree):
    once = TR.simplify_nodes(TR.parse_tree_text(json.dumps(tree))["nodes"])
    assert once["ok"]
    twice = TR.simplify_nodes(once["nodes"])
    assert twice["ok"]
    assert json.loads(TR.encode_nodes(twice["nodes"])) == json.loads(TR.encode_nodes(once["nodes"]))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from catalogflow.plans import catalog_jobs as jobs

    sf = os.path.join(data_root, "sf0.01")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        for name in ("offering_summary", "merge_insert", "assign_batches"):
            rows = sorted(tuple(r) for r in getattr(jobs, name)(spark, sf).collect())
            results.append((name, rows))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    first, second = results[:3], results[3:]
    assert first == second


def test_distinct_text_estimate_within_tolerance(spark, data_root):
    from pyspark.sql import functions as F

    from catalogflow.functions import text as T
    from catalogflow.operators.structure import approx_distinct_texts

    # Made-up rows: '', padded copies, null and case variants.
    odd = spark.createDataFrame(
        [("s", 1, ""), ("s", 1, " A "), ("s", 1, "A"), ("s", 1, None), ("s", 1, "a"), ("s", 2, None)],
        "source string, run_id long, requisites string",
    )
    got = {(r["source"], r["run_id"]): (r["distinct_texts"], r["rows"]) for r in approx_distinct_texts(odd).collect()}
    assert got == {("s", 1): (3.0, 5), ("s", 2): (0.0, 1)}
    records = spark.read.parquet(os.path.join(data_root, "sf0.01", "course_records.parquet"))
    est = approx_distinct_texts(records)
    exact = records.groupBy("source", "run_id").agg(F.countDistinct(T.strip("requisites")).alias("x"))
    for r in est.join(exact, ["source", "run_id"]).collect():
        x = r["x"]
        tol = 0 if x < 100 else max(5, 0.05 * x)
        assert abs(r["distinct_texts"] - x) <= tol
