"""The requisite grammar, and trees compared between prompt versions.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from catalogflow.functions.grammar import read_requisite
from catalogflow.functions.trees import encode_nodes
from catalogflow.operators.prompt_review import grammar_share, prompt_scorecard, requisite_text_drift
from catalogflow.operators.rules import violations

A, B, C = "AA*1000", "BB*1000", "CC*1000"


def course(code):
    return {"type": "COURSE", "courses": [code]}


@pytest.mark.parametrize(("text", "tree"), [
    (A, course(A)),
    (f"{A}, {B} or {C}", {"type": "AND", "expressions": [course(A), {"type": "OR", "courses": [B, C]}]}),
    (f"{A}, {B}, or {C}", {"type": "AND", "expressions": [course(A), course(B), course(C)]}),
    (f"({A}, {B}) OR [{C}]", {"type": "OR", "expressions": [{"type": "AND", "expressions": [course(A), course(B)]}, course(C)]}),
    (f"2 of {A}, {B}, {C}", {"type": "N_OF", "courses": [A, B, C], "count": 2}),
    (f"1.25 credits from ({A}, {B}), {C}", {"type": "AND", "expressions": [{"type": "N_OF", "courses": [A, B], "count": 3}, course(C)]}),
    (f"4.00 Credits including {A}", {"type": "AND", "expressions": [{"type": "CREDITS", "credits": 4.0}, course(A)]}),
    (f"Minimum grade of 70% in {A} or equivalent", {"type": "OR", "expressions": [{"type": "MIN_GRADE", "course": A, "percentage": 70.0}, {"type": "EQUIVALENT"}]}),
    ("registration in the Food Science program", {"type": "PROGRAM_REGISTRATION", "program": "Food Science"}),
    (f"see ({A}, {B}) first,, ", {"type": "RAW_UNPARSED", "value": f"see ({A}, {B}) first"}),
    (f" ({A}, {B}", {"type": "RAW_UNPARSED", "value": f"({A}, {B}"}),
    (f"({A}]", {"type": "RAW_UNPARSED", "value": f"({A}]"}),
    (",", {"type": "RAW_UNPARSED", "value": ","}),
])
def test_grammar(text, tree):
    assert json.loads(encode_nodes(read_requisite(text))) == tree


def trial(i, prompt, reply, text=A, error=None):
    return (i, "m", prompt, text, reply, error, dt.datetime(2025, 1, 1 + i))


TRIALS = "trial_id long, model string, prompt_no long, input_text string, reply string, error string, replied_at timestamp_ntz"
ONE, TWO = '{"type":"CREDITS","credits":2}', '{"type":"COURSE","courses":["AA*1000"]}'


def test_drift_passes_over_versions_without_a_tree(spark):
    rows = [trial(0, 1, ONE), trial(1, 2, '{"credits": 2.0, "type": "CREDITS"}'), trial(2, 3, "{}"), trial(3, 4, TWO), trial(4, 5, None, error="quota"), trial(5, 6, ONE), trial(6, 4, "{not json")]
    got = requisite_text_drift(spark.createDataFrame(rows, TRIALS)).collect()
    assert sorted((r.from_prompt, r.to_prompt) for r in got) == [(2, 4), (4, 6)]


def test_scorecard_and_grammar_share(spark):
    golden = spark.createDataFrame([(1, "base", A, ONE), (2, "base", f"{A} - Must be completed prior to taking this course.", TWO), (3, "batch", B, ONE), (4, "base", "none", ONE)], "record_no long, dataset string, raw_requisite string, prerequisites string")
    rows = [trial(0, 1, TWO), trial(1, 1, TWO), trial(2, 2, ONE), trial(3, 3, None), trial(4, 1, ONE, text=B)]
    got = prompt_scorecard(spark.createDataFrame(rows, TRIALS), golden).collect()
    assert sorted(map(tuple, got)) == [("m", 1, 1, 1, 0, 0, 1.0), ("m", 2, 1, 0, 1, 0, 0.0), ("m", 3, 1, 0, 0, 1, 0.0)]
    assert grammar_share(golden).first().equal == 1


def test_fields_of_the_wrong_type_are_there(spark):
    trees = spark.createDataFrame([(1, '{"type":"OR","courses":5}'), (2, '{"type":"EQUIVALENT","course":5}')], "id long, tree string")
    assert {(r.id, r.rule) for r in violations(trees, "id", "tree", strict=True).collect()} == {(1, "type:courses"), (2, "type:course"), (2, "forbidden:course")}
