import json

from pyspark.sql import functions as F

from catalogflow.operators import rules as R
from catalogflow.operators import structure as S


def _texts(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def test_extract_groups(spark):
    df = _texts(spark, "(BB*2000 or CC*2000), DD*2000", "(2 of AA*1000, BB*2000, CC*3000) and 1 of DD*4000, EE*5000 or equivalent",
                "no groups here", "(1 OF AA*1000)")
    got = {r["text"]: (r["rewritten"], [(g["placeholder"], g["type"], g["count"], list(g["courses"])) for g in r["groups"]])
           for r in S.extract_groups(df).collect()}
    assert got["(BB*2000 or CC*2000), DD*2000"] == ("__NODE_0__, DD*2000", [("__NODE_0__", "OR", None, ["BB*2000", "CC*2000"])])
    rewritten, groups = got["(2 of AA*1000, BB*2000, CC*3000) and 1 of DD*4000, EE*5000 or equivalent"]
    assert rewritten == "__NODE_0__ and __NODE_1__ or equivalent"
    assert groups == [("__NODE_0__", "N_OF", 2, ["AA*1000", "BB*2000", "CC*3000"]), ("__NODE_1__", "N_OF", 1, ["DD*4000", "EE*5000"])]
    assert got["(1 OF AA*1000)"][0] == "__NODE_0__"
    assert "no groups here" not in got


def test_render_prompts_and_tokens(spark):
    df = _texts(spark, "(BB*2000 or CC*2000), DD*2000", "AA*1000")
    got = {r["text"]: r["prompt"] for r in S.render_prompts(df).collect()}
    assert got["AA*1000"] == "Parse into a rule tree:\nAA*1000"
    head, _, mapping = got["(BB*2000 or CC*2000), DD*2000"].partition("\nPlaceholders: ")
    assert head == "Parse into a rule tree:\n__NODE_0__, DD*2000"
    assert json.loads(mapping) == {"__NODE_0__": {"type": "OR", "courses": ["BB*2000", "CC*2000"]}}
    tokens = {r["text"]: (r["tokens"], r["flagged"]) for r in S.token_budget(S.render_prompts(df)).collect()}
    # Parse, into, a, rule, tree, ':' and AA, '*', 1000.
    assert tokens["AA*1000"] == (9, False)


def test_restriction_trees(spark):
    df = _texts(
        spark,
        "Restricted to students in BSCH.ABIO, BBRM.EQM, and BSAG majors/minor.",
        "This is a Priority Access Course. Enrolment may be restricted to particular programs.",
        "Restricted to students in BCOMM.ACCT. Instructor consent required.",
    )
    rows = df.select("text", S.restriction_tree(F.col("text")).alias("t")).collect()
    got = {r["text"]: [(list(n["path"]), n["type"], n["program"], n["value"]) for n in r["t"]] if r["t"] else None for r in rows}
    assert got["Restricted to students in BSCH.ABIO, BBRM.EQM, and BSAG majors/minor."] == [
        ([], "OR", None, None), ([0], "PROGRAM_REGISTRATION", "BSCH.ABIO", None),
        ([1], "PROGRAM_REGISTRATION", "BBRM.EQM", None), ([2], "PROGRAM_REGISTRATION", "BSAG majors/minor", None),
    ]
    assert got["This is a Priority Access Course. Enrolment may be restricted to particular programs."] is None
    assert got["Restricted to students in BCOMM.ACCT. Instructor consent required."] == [
        ([], "AND", None, None), ([0], "PROGRAM_REGISTRATION", "BCOMM.ACCT", None),
        ([1], "RAW_UNPARSED", None, "Instructor consent required."),
    ]


def test_decode_replies(spark):
    # Made-up replies covering each status.
    rows = [
        (1, "requisite", '```json\n{"type": "COURSE", "courses": ["A"]}\n```'),
        (2, "requisite", "  "),
        (3, "restriction", "{}"),
        (4, "restriction", "```\n{ }\n```"),
        (5, "requisite", '{"type": "AND", "expressions": [{"type"'),
        (6, "requisite", "[1, 2]"),
        (7, "requisite", None),
    ]
    df = spark.createDataFrame(rows, "reply_id long, task string, reply string")
    got = {r["reply_id"]: (r["status"], r["tree_json"]) for r in R.decode_replies(df).collect()}
    assert got[1] == ("ok", '{"type": "COURSE", "courses": ["A"]}')
    assert got[2] == ("empty", None) and got[3] == ("no_rule", None) and got[4] == ("no_rule", None)
    assert got[5] == ("invalid_json", None) and got[6] == ("invalid_json", None) and 7 not in got
