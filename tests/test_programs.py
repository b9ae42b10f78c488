from catalogflow.functions.tabs import read_tab


def test_read_tab_full_reading():
    lines = [
        "Major Requirements (Co-op)", "A minimum of 20.00 credits is required.", "Credit Summary",
        "(20.00 Total Credits)", "Core Courses 2.50", "Core Courses 3.00", "Free Electives 4.00", "Course List",
        "Code Title Credits", "Note before terms", "Year 1", "AA*1000 Intro 0.50", "0.50 Arts elective 0.50",
        "Select one of the following:", "Year 2", "BB*2000 Next 1.00", "Year 1", "CC*3000 Redo 0.25", "Semester 3",
    ]
    r = read_tab(lines)
    assert (r["title"], r["type"], r["description"]) == ("Major", "Co-op", "A minimum of 20.00 credits is required.")
    assert r["total_credits"] == 20.0 and r["warnings"] == []
    assert {b["label"]: b["value"] for b in r["breakdown"]} == {"Core Courses": 3.0, "Free Electives": 4.0}
    terms = [(t["term"], [e["course_code"] for e in t["entries"]]) for t in r["terms"]]
    assert terms == [("Year 1", ["CC*3000"]), ("Year 2", ["BB*2000"]), ("Semester 3", [])]
    assert r["elective_options"] == ["Select one of the following:"] and r["notes"] == ["Note before terms"]


def test_read_tab_missing_markers():
    r = read_tab(["Minor Requirements", "desc", "Year 1", "AA*1000 X 0.50"])
    assert r["warnings"] == ["no_credit_summary"] and r["terms"] == [] and r["total_credits"] is None
    r = read_tab(["Credit Summary", "(5 Total Credits)", "Core 5"])
    assert r["warnings"] == ["no_course_list"] and r["total_credits"] == 5.0 and r["header"] is False


LINES = [
    "Major Requirements (Honours)", "Complete all of the following.", "Ask an adviser.", "Credit Summary",
    "(20.00 Total Credits)", "Core Courses 12.50", "Free Electives 7.50", "Course List", "Code Title Credits",
    "AA*0900 Orientation 0.00", "Semester 1", "AA*1000 Intro 0.50", "1.00 electives 1.00", "1.0 electives 1.00",
    "Select one of the following", "Semester 2",
]


def test_program_lines_worked_example():
    r = read_tab(LINES)
    assert (r["title"], r["type"], r["description"]) == ("Major", "Honours", "Complete all of the following.")
    assert r["total_credits"] == 20.0
    assert {b["label"]: b["value"] for b in r["breakdown"]} == {"Core Courses": 12.5, "Free Electives": 7.5}
    assert r["terms"] == [
        {"term": "Semester 1", "entries": [
            {"course_code": "AA*1000", "title": "Intro", "credits": 0.5},
            {"course_code": None, "title": "electives", "credits": 1.0},
        ]},
        {"term": "Semester 2", "entries": []},
    ]
    assert r["notes"] == ["AA*0900 Orientation 0.00", "1.0 electives 1.00"]
    assert r["elective_options"] == ["Select one of the following"]
    without_summary = read_tab(LINES[:3] + LINES[4:])
    assert without_summary["warnings"] == ["no_credit_summary"] and without_summary["terms"] == []
    repeated = read_tab(LINES[:15] + ["Semester 1"])
    assert repeated["terms"] == [{"term": "Semester 1", "entries": []}]


def test_program_history_versions(spark):
    import datetime as dt

    from catalogflow.operators.history import load_programs_history

    t1, t2, t3 = (dt.datetime(2025, 1, d) for d in (1, 8, 15))

    def tab(text):
        return [("Major", [text], None, None, None)]

    rows = [("s", 1, t1, "P", "BSc", "https://x/p#major", None, tab("x")),
            ("s", 2, t2, "P", "BSc", "https://x/p", None, tab("x")),
            ("s", 2, t2, "P", "BSc", "https://x/p", None, tab("x")),
            ("s", 3, t3, "P", "BSc", "https://x/p", None, tab("y"))]
    schema = ("source string, run_id long, fetched_at timestamp_ntz, name string, degree string, calendar_url string, "
              "calendar_error string, tabs array<struct<tab:string,lines:array<string>,paragraphs:array<string>,"
              "collapsibles:array<struct<header:string,content:string>>,error:string>>")
    got = [(r["program_url"], r["version"], r["effective_date"], r["end_date"])
           for r in load_programs_history(spark.createDataFrame(rows, schema)).orderBy("version").collect()]
    assert got == [("https://x/p", 1, t1, t3), ("https://x/p", 2, t3, None)]
