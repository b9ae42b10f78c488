"""Program calendars: text normalisation, overview panels and the reading of
requirement tabs (header, credit summary, term sequence, options, notes).

A requirement tab is a short ordered list of lines held inside one row, so
the line cursor of the reading rules is evaluated with array functions
inside that row: no window and no shuffle, whatever the number of programs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.functions import text as T
from catalogflow.functions.tabs import read_tab_udf
from catalogflow.operators.history import program_key
from catalogflow.operators.reports import PROGRAM_TYPES

# Requirement tabs in the order used to pick a program's credit total.
REQUIREMENT_TABS = ("Major", "Area of Concentration", "Co-op", "Minor", "Certificate")
NUM = T.NUM


def calendar_tabs(calendars: DataFrame) -> DataFrame:
    """One row per (calendar row, tab) with the tab's position."""
    return calendars.filter(F.col("tabs").isNotNull()).select(
        "source",
        "run_id",
        "fetched_at",
        "calendar_url",
        T.normalize(F.col("name")).alias("name"),
        "degree",
        F.posexplode("tabs").alias("tab_pos", "t"),
    )


def normalized_lines(lines: Column) -> Column:
    return F.filter(F.transform(lines, lambda x: T.normalize(x)), lambda x: x != "")


def tab_lines(calendars: DataFrame) -> DataFrame:
    """Tabs with non-null lines and their normalized, non-blank lines."""
    tabs = calendar_tabs(calendars).filter(F.col("t.lines").isNotNull())
    return tabs.select(
        "source", "run_id", "fetched_at", "calendar_url", "name", "tab_pos",
        F.col("t.tab").alias("tab"), normalized_lines(F.col("t.lines")).alias("lines"),
    )


def normalize_text(calendars: DataFrame) -> DataFrame:
    t = tab_lines(calendars)
    return t.select(
        "source", "run_id", "calendar_url", "name", "tab", F.posexplode("lines").alias("pos", "line")
    ).withColumn("pos", F.col("pos").cast("int"))


def clean_panels(collapsibles: Column) -> Column:
    """header and content of complete collapsibles, normalized."""
    panels = F.transform(
        F.coalesce(collapsibles, F.array()),
        lambda c: F.struct(
            T.normalize(c["header"]).alias("header"),
            F.array_join(normalized_lines(F.split(F.coalesce(c["content"], F.lit("")), r"\r\n|\r|\n")), "\n").alias("content"),
        ),
    )
    return F.filter(panels, lambda c: (c["header"] != "") & (c["content"] != ""))


def clean_overviews(calendars: DataFrame) -> DataFrame:
    tabs = calendar_tabs(calendars).filter(F.col("t.tab") == "Overview")
    paragraphs = normalized_lines(F.coalesce(F.col("t.paragraphs"), F.array().cast("array<string>")))
    out = tabs.select("source", "run_id", "calendar_url", paragraphs.alias("paragraphs"), clean_panels(F.col("t.collapsibles")).alias("collapsibles"))
    return out.filter((F.size("paragraphs") > 0) | (F.size("collapsibles") > 0))


def read_requirement_tabs(df: DataFrame, lines_col: str = "lines") -> DataFrame:
    """Add struct column `r`: the reading of each tab's lines."""
    return df.withColumn("r", read_tab_udf(F.col(lines_col)))


def requirement_tabs(calendars: DataFrame) -> DataFrame:
    return read_requirement_tabs(tab_lines(calendars).filter(F.size("lines") > 0))


def requirement_headers(calendars: DataFrame) -> DataFrame:
    r = requirement_tabs(calendars).filter(F.col("r.header"))
    return r.select("source", "run_id", "calendar_url", "tab", "r.title", "r.type", "r.description")


def credit_summaries(calendars: DataFrame) -> DataFrame:
    r = requirement_tabs(calendars)
    return r.select(
        "source",
        "run_id",
        "calendar_url",
        "tab",
        F.col("r.total_credits").alias("total_credits"),
        F.map_from_entries(F.col("r.breakdown")).cast("map<string,double>").alias("breakdown"),
        F.col("r.warnings").alias("warnings"),
    )


def program_sequence(calendars: DataFrame) -> DataFrame:
    r = requirement_tabs(calendars)
    seq = r.select("source", "run_id", "calendar_url", "tab", F.posexplode("r.terms").alias("term_pos", "s"))
    return seq.select(
        "source", "run_id", "calendar_url", "tab", F.col("term_pos").cast("int").alias("term_pos"), "s.term", "s.entries"
    )


def electives_and_notes(calendars: DataFrame) -> DataFrame:
    r = requirement_tabs(calendars)
    return r.select("source", "run_id", "calendar_url", "tab", "r.elective_options", "r.notes")


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def latest_calendars(calendars: DataFrame) -> DataFrame:
    """Latest fetch (fetched_at) per (source, calendar URL without fragment)
    among fetches with tabs and a URL."""
    rows = calendars.filter(F.col("tabs").isNotNull() & F.col("calendar_url").isNotNull()).withColumn(
        "program_url", program_key(F.col("calendar_url"))
    )
    cols = [c for c in rows.columns if c not in ("source", "program_url")]
    return (
        rows.groupBy("source", "program_url")
        .agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("r"))
        .select("source", "program_url", "r.*")
    )


def universal_programs(calendars: DataFrame, tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(programs, quarantine) in the universal program shape."""
    latest = latest_calendars(calendars)
    tile = (
        tiles.withColumn("path", url_path(F.col("page_url")))
        .groupBy("source", "path")
        .agg(F.max_by(F.col("types"), F.col("listed_at")).alias("types"))
    )
    trimmed = F.transform(F.coalesce(F.col("types"), F.array().cast("array<string>")), lambda x: T.strip(x))
    program_types = F.filter(F.array(*[F.lit(t) for t in PROGRAM_TYPES]), lambda t: F.array_contains(trimmed, t))
    tabs = latest.select(
        "source", "program_url", F.posexplode("tabs").alias("tab_pos", "t")
    ).filter(F.col("t.lines").isNotNull())
    read = read_requirement_tabs(
        tabs.select("source", "program_url", F.col("t.tab").alias("tab"), normalized_lines(F.col("t.lines")).alias("lines"))
    ).filter(F.col("r.total_credits").isNotNull() & F.col("tab").isin(*REQUIREMENT_TABS))
    rank = F.array_position(F.array(*[F.lit(t) for t in REQUIREMENT_TABS]), F.col("tab"))
    credit = read.groupBy("source", "program_url").agg(
        F.min_by(F.struct(F.col("r.total_credits").alias("totalCredits"), F.col("r.breakdown").alias("bd")), rank).alias("c")
    )
    overview = latest.select(
        "source", "program_url",
        F.filter(F.col("tabs"), lambda t: t["tab"] == "Overview").alias("ov"),
    ).select(
        "source", "program_url",
        normalized_lines(F.coalesce(F.get(F.col("ov"), 0)["paragraphs"], F.array().cast("array<string>"))).alias("overview"),
    )
    j = (
        latest.withColumn("path", url_path(F.col("program_url")))
        .join(tile, ["source", "path"], "left")
        .join(credit, ["source", "program_url"], "left")
        .join(overview, ["source", "program_url"], "left")
    )
    out = j.select(
        "source",
        "program_url",
        F.sha2(F.concat_ws("|", "source", "program_url"), 256).substr(1, 16).alias("programId"),
        "name",
        "degree",
        program_types.alias("programTypes"),
        F.col("c.totalCredits").alias("totalCredits"),
        F.map_from_entries(F.coalesce(F.col("c.bd"), F.array())).cast("map<string,double>").alias("creditBreakdown"),
        F.coalesce("overview", F.array().cast("array<string>")).alias("overview"),
    )
    violation = F.when(F.size("programTypes") == 0, "required:programTypes").when(
        F.col("totalCredits").isNull(), "required:totalCredits"
    )
    tagged = out.withColumn("violation", violation)
    return tagged.filter(F.col("violation").isNull()).drop("violation"), tagged.filter(F.col("violation").isNotNull()).select(
        "source", "program_url", "violation"
    )


def term_sequences(programs: DataFrame, *keys: str) -> DataFrame:
    """keys, tab_pos, tab, terms and notes of each requirement tab of rows that hold tabs."""
    tabs = programs.select(*keys, F.posexplode("tabs").alias("tab_pos", "t")).filter(F.col("t.lines").isNotNull())
    read = read_requirement_tabs(tabs.select(*keys, "tab_pos", F.col("t.tab").alias("tab"), normalized_lines(F.col("t.lines")).alias("lines")))
    return read.select(*keys, "tab_pos", "tab", "r.terms", "r.notes")


def listed_courses(programs: DataFrame, *keys: str) -> DataFrame:
    """keys and course_code: distinct course codes in the term sequences of rows that hold tabs."""
    terms = term_sequences(programs, *keys).select(*keys, F.explode("terms").alias("s"))
    entries = terms.select(*keys, F.explode("s.entries").alias("e"))
    return entries.select(*keys, F.col("e.course_code").alias("course_code")).filter(F.col("course_code").isNotNull()).distinct()


def program_courses(calendars: DataFrame) -> DataFrame:
    """(source, program_url, course_code): distinct course codes in the term
    sequences of each program's latest fetch."""
    return listed_courses(latest_calendars(calendars), "source", "program_url")


def program_credit_check(calendars: DataFrame) -> DataFrame:
    """Per requirement tab with a stated total: the credits its term
    sequence lists (course entries and elective slots) against that total.
    Sums are exact to two decimals."""
    r = requirement_tabs(calendars).filter(F.col("r.total_credits").isNotNull())
    listed = F.aggregate(
        F.flatten(F.transform(F.col("r.terms"), lambda t: F.transform(t["entries"], lambda e: e["credits"]))),
        F.lit(0).cast("decimal(20,2)"),
        lambda acc, c: (acc + F.coalesce(c, F.lit(0.0)).cast("decimal(20,2)")).cast("decimal(20,2)"),
    )
    out = r.select(
        "source", "run_id", "calendar_url", "tab",
        F.col("r.total_credits").alias("total_credits"),
        listed.cast("double").alias("listed_credits"),
    )
    return out.withColumn("difference", F.round(F.col("listed_credits") - F.col("total_credits"), 2))


def program_documents(programs: DataFrame, calendars: DataFrame, maps: DataFrame) -> DataFrame:
    """The complete record of each program, nested in one row.

    programs are those of universal_programs, maps the prerequisite maps of
    their courses.  Parts that a program lacks are empty.
    """
    key = ["source", "program_url"]
    latest = latest_calendars(calendars).select(*key, "tabs")
    overviews = F.filter("tabs", lambda t: t["tab"] == "Overview")
    panels = F.transform(
        F.flatten(F.transform(overviews, lambda t: clean_panels(t["collapsibles"]))),
        lambda c: F.struct(c["header"].alias("title"), F.split(c["content"], "\n").alias("paragraphs")),
    )

    def group(tab: Column, term: Column) -> Column:
        courses = F.filter(term["entries"], lambda e: e["course_code"].isNotNull())
        courses = F.transform(courses, lambda e: F.struct(e["course_code"].alias("courseId"), e["course_code"].alias("code"), e["title"], e["credits"]))
        return F.struct(F.concat(tab, F.lit("|"), term["term"]).alias("groupId"), term["term"].alias("name"), courses.alias("courses"))

    groups = F.transform("terms", lambda term: group(F.col("tab"), term))
    tabs = term_sequences(latest, *key).select(*key, F.struct("tab_pos", groups.alias("groups"), "notes").alias("tab"))
    in_order = tabs.groupBy(*key).agg(F.array_sort(F.collect_list("tab")).alias("read"))
    required = maps.groupBy(*key).agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("course_code", "prereqs")))).alias("map"))
    joined = programs.join(latest, key).join(in_order, key, "left").join(required, key, "left")
    group_type = "array<struct<groupId:string,name:string,courses:array<struct<courseId:string,code:string,title:string,credits:double>>>>"
    return joined.select(
        *key,
        "programId",
        "name",
        F.col("degree").alias("degreeType"),
        "programTypes",
        "totalCredits",
        "creditBreakdown",
        "overview",
        panels.alias("panels"),
        F.coalesce(F.flatten("read.groups"), F.array().cast(group_type)).alias("requirementGroups"),
        F.coalesce("map", F.create_map().cast("map<string,array<string>>")).alias("prerequisiteMap"),
        F.coalesce(F.flatten("read.notes"), F.array().cast("array<string>")).alias("notes"),
    )
