from catalogflow.operators import courses as C
from catalogflow.operators import reports as RP


def test_stale_subjects(spark):
    # Made-up catalog: runs 1..4; History has courses until run 2, Art
    # until run 4 (current), Math never; a padded and a blank link text.
    links = spark.createDataFrame(
        [(1, "s", " History "), (2, "s", "Art"), (3, "s", "Math"), (4, "s", "  ")],
        "link_id long, source string, text string",
    )
    rows = [("s", r, "History", "HI*1000", "H") for r in (1, 2)] + [("s", r, "Art", "AR*1000", "A") for r in (1, 2, 3, 4)]
    records = spark.createDataFrame(rows, "source string, run_id long, subject_text string, code string, name string")
    for c in C.COURSE_TEXT_FIELDS:
        if c not in records.columns:
            records = records.withColumn(c, records["code"].substr(0, 0))
    got = {r["subject_text"]: (r["last_run_with_courses"], r["latest_run"], r["runs_without_courses"])
           for r in RP.stale_subjects(links, C.clean_courses(records)).collect()}
    assert got == {"History": (2, 4, 2), "Math": (None, 4, 4)}


def test_catalog_growth(spark):
    # Made-up presence: A in runs 1,2,3; B in 1 and 3; C in 3 only.
    rows = [("s", r, c) for c, rs in {"A": (1, 2, 3), "B": (1, 3), "C": (3,)}.items() for r in rs]
    df = spark.createDataFrame(rows, "source string, run_id long, code string")
    got = {r["run_id"]: (r["courses"], r["added"], r["removed"]) for r in RP.catalog_growth(df).collect()}
    assert got == {1: (2, 2, 0), 2: (1, 0, 1), 3: (3, 2, 0)}


def test_prerequisite_cycles(spark):
    from catalogflow.operators.structure import prerequisite_closure, prerequisite_cycles

    # Made-up graph: A -> B -> C -> A is a cycle of three; D -> D a self-loop; E -> A enters the cycle.
    edges = spark.createDataFrame(
        [("s", "A", "B"), ("s", "B", "C"), ("s", "C", "A"), ("s", "D", "D"), ("s", "E", "A")],
        "source string, course string, required string",
    )
    got = {r["course"]: r["cycle_length"] for r in prerequisite_cycles(prerequisite_closure(edges)).collect()}
    assert got == {"A": 3, "B": 3, "C": 3, "D": 1}


def test_program_credit_check(spark):
    from catalogflow.operators.programs import program_credit_check

    lines = ["Minor Requirements", "Intro", "Credit Summary", "(2.00 Total Credits)", "Core 1.50", "Course List",
             "Year 1", "AA*1000 Intro 0.50", "0.75 electives 0.75", "Year 2", "BB*2000 Next 0.50"]
    schema = ("source string, run_id long, fetched_at timestamp_ntz, name string, degree string, calendar_url string, "
              "calendar_error string, tabs array<struct<tab:string,lines:array<string>,paragraphs:array<string>,"
              "collapsibles:array<struct<header:string,content:string>>,error:string>>")
    df = spark.createDataFrame([("s", 1, None, "P", "BSc", "u", None, [("Minor", lines, None, None, None)])], schema)
    r = program_credit_check(df).first()
    assert (r["total_credits"], r["listed_credits"], r["difference"]) == (2.0, 1.75, -0.25)
