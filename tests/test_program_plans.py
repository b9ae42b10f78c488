"""Programs against listings, and the stored program history.  All rows are made up for the tests."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from catalogflow.functions.trees import FIELDS, tree_truth
from catalogflow.operators import history_table
from catalogflow.operators.history import load_programs_history
from catalogflow.operators.program_plans import program_courses_as_of, program_plan_check, program_version_changes
from catalogflow.operators.programs import program_documents, universal_programs

CALENDARS = ("source string, run_id long, fetched_at timestamp_ntz, name string, degree string, calendar_url string, "
             "calendar_error string, tabs array<struct<tab:string,lines:array<string>,paragraphs:array<string>,"
             "collapsibles:array<struct<header:string,content:string>>,error:string>>")
COURSES = "source string, run_id long, scraped_at timestamp_ntz, ingested_at timestamp_ntz, code string, name string, credits string, requisites string"
REPLIES = "reply_id long, model string, task string, prompt_version string, input_text string, attempt int, reply string, error string, replied_at timestamp_ntz"
HEAD = ["Major Requirements", "All of these.", "Credit Summary", "(2.00 Total Credits)", "Core 2.00", "Course List"]


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def fetch(n, *lines, url="https://x/p", run=None):
    overview = ("Overview", None, ["Welcome"], [("Careers", "One\n\nTwo"), ("", "x")], None)
    return ("s", run if run is not None else n, day(n), "P", "BSc", url, None, [overview, ("Major", [*HEAD, *lines], None, None, None)])


def random_tree(rng, path=()):
    kind = rng.choice(["COURSE", "OR", "AND", "N_OF", "EXCLUDE_COURSE", "CREDITS", "PHASE_REQUIREMENT"])
    node = dict.fromkeys(FIELDS) | {"path": list(path), "type": kind, "n_children": None}
    if kind == "CREDITS":
        return [node | {"credits": rng.choice([None, 1.0, 2.0])}]
    if kind == "PHASE_REQUIREMENT":
        return [node]
    node["courses"] = rng.choice([None, ["A"], ["B"], ["A", "B"]])
    node["count"] = rng.choice([None, 1, 2]) if kind == "N_OF" else None
    below = [random_tree(rng, (*path, i)) for i in range(rng.choice([0, 1, 2, 2]))] if len(path) < 3 else []
    return [node | {"n_children": len(below) or None}, *itertools.chain.from_iterable(below)]


def all_outcomes(nodes, taken, credits):
    """The root under every choice for the nodes that can't be answered."""
    by_path = {tuple(n["path"]): n for n in nodes}

    def value(path, chosen):
        n = by_path[path]
        members = [c in taken for c in n["courses"] or []] + [value((*path, i), chosen) for i in range(n["n_children"] or 0)]
        if n["type"] == "CREDITS" and n["credits"] is not None:
            return credits >= n["credits"]
        if not members or n["type"] in ("CREDITS", "PHASE_REQUIREMENT") or (n["type"] == "N_OF" and n["count"] is None):
            return chosen[path]
        return {"AND": all(members), "COURSE": all(members), "OR": any(members), "N_OF": sum(members) >= (n["count"] or 0), "EXCLUDE_COURSE": not any(members)}[n["type"]]

    return {value((), dict(zip(by_path, choice))) for choice in itertools.product([True, False], repeat=len(by_path))}


def test_truth_equals_all_choices_for_unknown_nodes():
    rng = random.Random(2)
    seen = set()
    for _ in range(3000):
        nodes = random_tree(rng)
        if len(nodes) > 9:
            continue
        outcomes = all_outcomes(nodes, {"A"}, 1.5)
        expected = outcomes.pop() if len(outcomes) == 1 else None
        seen.add(expected)
        assert tree_truth(nodes, {"A"}, 1.5) is expected, nodes
    assert seen == {True, False, None}


def test_plan_check(spark):
    calendars = [fetch(1, "Semester 1", "AA*1000 First 0.50", "0.50 electives 0.50", "Semester 2", "BB*1000 Second 0.50", "CC*1000 Third 0.50", "DD*1000 Fourth 0.50", "EE*1000 Fifth 0.50", "FF*1000 Sixth 0.50")]
    texts = {"BB*1000": "AA*1000", "CC*1000": "BB*1000", "DD*1000": "BB*1000 at the same time as this", "EE*1000": "1.00 credits", "AA*1000": None, "FF*1000": "approval"}
    courses = [("s", 1, day(0), day(0), c, c, "0.50", t) for c, t in texts.items()]
    trees = {"AA*1000": '{"type":"COURSE","courses":["AA*1000"]}', "BB*1000": '{"type":"COURSE","courses":["BB*1000"]}', "BB*1000 at the same time as this": '{"type":"COURSE","courses":["BB*1000"]}', "1.00 credits": '{"type":"CREDITS","credits":1}'}
    replies = [(i, "m", "requisite", "p", t, 1, r, None, day(i)) for i, (t, r) in enumerate(trees.items())]
    got = program_plan_check(spark.createDataFrame(calendars, CALENDARS), spark.createDataFrame(courses, COURSES), spark.createDataFrame(replies, REPLIES))
    assert {r.course_code: (r.term_pos, r.status) for r in got.collect()} == {
        "AA*1000": (0, "no_rule"), "BB*1000": (1, "met"), "CC*1000": (1, "unmet"), "DD*1000": (1, "met"), "EE*1000": (1, "met"), "FF*1000": (1, "unknown")}


def test_courses_as_of(spark):
    calendars = [fetch(5, "Year 1", "AA*1000 A 0.50", "BB*1000 B 0.50"), fetch(9, "Year 1", "AA*1000 A 0.50")]
    courses = [("s", run, day(at), day(came), "AA*1000", f"A{run}", "0.50", "x") for run, at, came in ((1, 1, 1), (2, 5, 30), (3, 5, 20), (4, 6, 6), (7, 10, 10))]
    got = program_courses_as_of(spark.createDataFrame(calendars * 2, CALENDARS), spark.createDataFrame(courses * 2, COURSES))
    assert sorted((r.version, r.course_code, r.listed_run, r.title, r.credits) for r in got.collect()) == [
        (1, "AA*1000", 2, "A2", 0.5), (1, "BB*1000", None, None, None), (2, "AA*1000", 4, "A4", 0.5)]


def test_version_changes(spark):
    def tabs_of(n, *tabs):
        return ("s", n, day(n), "P", "BSc", "https://x/p", None, [(name, lines and [*HEAD, *lines], None, None, error) for name, lines, error in tabs])

    calendars = [
        tabs_of(1, ("Major", ["Year 1", "AA*1000 A 0.50", "BB*1000 B 0.50", "Year 2", "AA*1000 A 0.50"], None)),
        tabs_of(2, ("Major", None, "fetch failed"), ("Minor", ["Year 1", "AA*1000 A 0.50"], None)),
        tabs_of(3, ("Major", ["Year 1", "BB*1000 New title 0.5", "AA*1000 A 0.50", "CC*1000 C 0.50", "0.50 electives 0.50"], None)),
    ]
    got = program_version_changes(spark.createDataFrame(calendars * 2, CALENDARS)).collect()
    plain = {(r.version, r.from_version, r.tab, r.course_code): ([tuple(p) for p in r.before], [tuple(p) for p in r.after]) for r in got}
    one = [("Year 1", 0.5)]
    assert len(got) == 4 and plain == {
        (2, 1, "Minor", "AA*1000"): ([], one), (3, 2, "Minor", "AA*1000"): (one, []),
        (3, 1, "Major", "AA*1000"): ([*one, ("Year 2", 0.5)], one), (3, 1, "Major", "CC*1000"): ([], one)}


def test_runs_loaded_one_by_one(spark, tmp_path):
    rng = random.Random(4)
    rows = [fetch(n, rng.choice("xyz"), url=f"https://x/{u}#f", run=n // 3) for n in range(12) for u in range(3) if rng.random() < 0.8]
    calendars, path = spark.createDataFrame(rows, CALENDARS), str(tmp_path / "history")
    for run in range(4):
        history_table.load_run(spark, path, calendars.where(F.col("run_id") == run))
    stored = history_table.read_history(spark, path)
    assert sorted(map(str, stored.drop("action").collect())) == sorted(map(str, load_programs_history(calendars).collect()))
    assert {r.action for r in stored.collect()} == {"opened", "closed", "kept"}

    again = [tuple(r) for r in stored.drop("action").collect()]
    with pytest.raises(Exception, match="lost"):
        history_table.load_run(spark, path, calendars.withColumn("name", F.raise_error(F.lit("lost")).cast("string")))
    assert [tuple(r) for r in history_table.read_history(spark, path).drop("action").collect()] == again
    history_table.load_run(spark, path, calendars.where("run_id = 3"))
    reloaded = history_table.read_history(spark, path)
    assert sorted(map(str, reloaded.drop("action").collect())) == sorted(map(str, stored.drop("action").collect()))
    assert {r.action for r in reloaded.collect()} == {"kept"}


def test_program_documents(spark):
    calendars = spark.createDataFrame([fetch(1, "A note", "Year 1", "AA*1000 A 0.50", "0.50 electives 0.50", "AA*1000 A 0.50", "Year 2")] * 2, CALENDARS)
    tiles = spark.createDataFrame([("s", day(1), "https://x/p", ["Major"])], "source string, listed_at timestamp_ntz, page_url string, types array<string>")
    maps = spark.createDataFrame([("s", "https://x/p", "AA*1000", ["BB*1000"])], "source string, program_url string, course_code string, prereqs array<string>")
    (r,) = program_documents(universal_programs(calendars, tiles)[0], calendars, maps).collect()
    assert (r.name, r.degreeType, r.totalCredits, r.overview, r.notes) == ("P", "BSc", 2.0, ["Welcome"], ["A note"])
    assert [(p.title, p.paragraphs) for p in r.panels] == [("Careers", ["One", "Two"])]
    assert [(g.groupId, g.name, [c.code for c in g.courses]) for g in r.requirementGroups] == [("Major|Year 1", "Year 1", ["AA*1000", "AA*1000"]), ("Major|Year 2", "Year 2", [])]
    assert r.prerequisiteMap == {"AA*1000": ["BB*1000"]}
