from pyspark.sql import functions as F

from catalogflow.operators import courses as C


def _one(spark, col, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_clean_courses_trims_and_drops(spark):
    rows = [
        ("s", 1, " \tAA*1000 ", " Intro ", None, "N/A"),
        ("s", 1, "BB*2000", "​", "0.5", ""),  # zero-width space is not trimmed: kept
        ("s", 1, "  ", "Name", "1", ""),  # blank code: dropped
        ("s", 1, "CC*3000", None, "1", ""),  # null name: dropped
    ]
    df = spark.createDataFrame(rows, "source string, run_id long, code string, name string, credits string, requisites string")
    for c in C.COURSE_TEXT_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    out = {r["code"]: r for r in C.clean_courses(df).collect()}
    assert set(out) == {"AA*1000", "BB*2000"}
    assert out["AA*1000"]["name"] == "Intro" and out["AA*1000"]["credits"] == ""
    assert out["AA*1000"]["requisites"] == "N/A" and out["AA*1000"]["description"] == ""


def test_credits_and_level(spark):
    cases = {"0.50 Credits": 0.5, "1 to 2": 1.0, ".5": 5.0, "N/A": None}
    for text, want in cases.items():
        assert _one(spark, C.credits_value(F.col("x")), text) == want
    for code, want in {"AA*3750": 3000, "AA*0100": 0, "AA 101": None}.items():
        assert _one(spark, C.course_level(F.col("x")), code) == want


def test_terms_offered_examples(spark):
    p = _one(spark, C.offering_pattern(F.col("x")), "Fall and Winter, All Years")
    assert p["has_pattern"] and p["terms"] == ["Winter", "Fall"] and p["years"] == ["All"] and p["note"] is None
    p = _one(spark, C.offering_pattern(F.col("x")), "Fall Only, Even Years")
    assert p["terms"] == ["Fall"] and p["years"] == ["Even"] and p["note"] == "Only  Years"
    for missing in (None, "", "n/A", "  "):
        assert _one(spark, C.offering_pattern(F.col("x")), missing)["has_pattern"] is False


def test_antirequisites_and_remainder(spark):
    df = spark.createDataFrame(
        [
            ("AA*1000", "Credit may be obtained for only one of AA*1000 or BB*2000."),
            ("AA*1000", "See BB*2000."),
            ("AA*1000", "BB*2000, CC*2000. Instructor consent required."),
            ("AA*1000", ""),
            ("AA*1000", "BB*2000 excluding BB*2000"),
        ],
        "code string, restrictions string",
    )
    out = C.strip_antirequisites(C.antirequisites(df)).join(C.antirequisites(df), ["code", "restrictions"])
    got = {r["restrictions"]: (r["antirequisites"], r["remainder"]) for r in out.collect()}
    assert got["Credit may be obtained for only one of AA*1000 or BB*2000."][0] == ["BB*2000"]
    assert got["See BB*2000."] == ([], "See BB*2000.")
    assert got["BB*2000, CC*2000. Instructor consent required."] == (["BB*2000", "CC*2000"], "Instructor consent required.")
    assert got[""][0] == []
    assert got["BB*2000 excluding BB*2000"][0] == ["BB*2000", "BB*2000"]


def test_split_heading_and_subjects(spark):
    h = _one(spark, C.split_heading(F.col("x")), " AA*1000 Intro (Lab) (0.5 Credits)\n")
    assert (h["code"], h["name"], h["credits"]) == ("AA*1000", "Intro (Lab)", "0.5 Credits")
    h = _one(spark, C.split_heading(F.col("x")), "No credits here")
    assert (h["code"], h["name"], h["credits"]) == ("", "No credits here", "")
    links = spark.createDataFrame(
        [
            (1, "s", "Agriculture (Diploma)", "https://x/S?subjects=AGR"),
            (2, "s", "History", "https://x/S?subjects=&subjects=HIST"),
            (3, "s", "", ""),
            (4, "s", "Food", "https://x/S?subjects=FO%20OD+X"),
        ],
        "link_id long, source string, text string, href string",
    )
    got = {r["link_id"]: r for r in C.subject_catalog(links).collect()}
    assert (got[1]["name"], got[1]["specialization"], got[1]["code"]) == ("Agriculture", "Diploma", "AGR")
    assert got[2]["code"] == "HIST"
    assert (got[3]["name"], got[3]["code"]) == ("", "")
    assert got[4]["code"] == "FO OD X"


def test_enrich_departments(spark):
    recs = spark.createDataFrame([(" Art & Design ",), ("Chemistry",), (None,), ("  ",)], "departments string")
    dims = spark.createDataFrame([("Chemistry", "CHEM", "College of Science")], "name string, code string, parent_name string")
    got = {r["departments"]: r for r in C.enrich_departments(recs, dims).collect()}
    assert got[" Art & Design "]["dept_id"] == "dept_art_and_design" and got[" Art & Design "]["code"] is None
    assert got["Chemistry"]["parent_id"] == "dept_college_of_science"
    assert got[None]["dept_id"] is None and got["  "]["name"] is None


def test_typed_sections(spark):
    meeting = ("LEC Mon, Wed\n02:30 PM - 03:20 PM", "2024/05/06 - 2024/08/18", "Room", "A; TBA; B")
    df = spark.createDataFrame(
        [("s", 1, "AA*1000", 0, "AA*1000*01", "", "10 / 40", [meeting])],
        "source string, run_id long, code string, section_pos int, section_code string, section_name string, seats string, "
        "meetings array<struct<day_time:string,dates:string,location:string,instructor:string>>",
    )
    r = C.typed_sections(df).first()
    assert (r["sectionId"], r["capacity"], r["enrolled"]) == ("AA*1000|AA*1000*01", 40, 30)
    m = r["meetings"][0]
    assert m["type"] == "Lecture" and m["dayOfWeek"] == ["Mon", "Wed"]
    assert (m["startTime"], m["endTime"]) == ("14:30", "15:20")
    assert str(m["startDate"]) == "2024-05-06" and r["instructors"] == ["A", "B"]
    meetings = [("LAB", "", "", who) for who in ("B;A", None, "N/A", "A")]
    again = C.typed_sections(spark.createDataFrame([("s", 1, "AA*1000", 0, "AA*1000*01", "", "10 / 40", meetings)], df.schema)).first()
    assert again["instructors"] == ["B", "A", "A"]
