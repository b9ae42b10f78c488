"""Programs against the course listings: can a student follow the published
term sequence, and how were a version's courses listed when it took effect?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.trees import plan_status
from catalogflow.operators import courses as C
from catalogflow.operators import programs as P
from catalogflow.operators import structure as S
from catalogflow.operators.history import PROGRAM, program_versions


def program_courses_as_of(calendars: DataFrame, clean: DataFrame) -> DataFrame:
    """Each program version's courses with the listing in force when it took effect.

    An as-of join by one sort: listings and versions of a course are put into
    one list in order of time, and each version takes the last listing before it.
    """
    listed = ["run_id", "name", "credits", "requisites"]
    versions = P.listed_courses(program_versions(calendars, "tabs"), "source", "program_url", "version", "effective_date")
    wanted = versions.select("source", F.col("course_code").alias("code"), F.col("effective_date").alias("at"), F.struct("program_url", "version").alias("program"))
    listings = clean.select("source", "code", F.col("scraped_at").alias("at"), "ingested_at", F.struct(*listed).alias("listing")).where("at is not null")
    both = listings.unionByName(wanted, allowMissingColumns=True)
    # At one instant, listings come before versions, and the last one to arrive comes last.
    so_far = Window.partitionBy("source", "code").orderBy("at", F.col("program").isNotNull(), "ingested_at", "listing").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("listing", F.last("listing", ignorenulls=True).over(so_far)).where("program is not null")
    return found.select(
        "source",
        "program.program_url",
        "program.version",
        F.col("at").alias("effective_date"),
        F.col("code").alias("course_code"),
        F.col("listing.run_id").alias("listed_run"),
        F.col("listing.name").alias("title"),
        C.credits_value(F.col("listing.credits")).alias("credits"),
        "listing.requisites",
    )


def _codes(entries: Column) -> Column:
    return F.array_distinct(F.array_compact(F.transform(entries, lambda e: e["course_code"])))


def _credits(entries: Column) -> Column:
    """The exact sum of the entries' credits."""
    exact = "decimal(38,6)"
    return F.aggregate(entries, F.lit(0).cast(exact), lambda total, e: (total + F.coalesce(e["credits"], F.lit(0.0)).cast(exact)).cast(exact))


def planned_courses(calendars: DataFrame) -> DataFrame:
    """A row for each course of each term, with the entries of earlier terms and of its own term."""
    keys = ["source", "program_url"]
    terms = P.term_sequences(P.latest_calendars(calendars), *keys).select(*keys, "tab", "terms", F.posexplode("terms").alias("term_pos", "term"))
    earlier = F.flatten(F.transform(F.slice("terms", F.lit(1), F.col("term_pos")), lambda t: t["entries"]))
    own = F.col("term.entries")
    return terms.select(*keys, "tab", "term_pos", earlier.alias("earlier"), own.alias("own"), F.explode(_codes(own)).alias("course_code"))


def program_plan_check(calendars: DataFrame, clean: DataFrame, replies: DataFrame) -> DataFrame:
    """Whether each listed course's prerequisites are met by the terms before it:
    met, unmet, unknown (it depends on what a plan doesn't tell) or no_rule."""
    key = ["source", "program_url", "tab", "term_pos", "course_code"]
    requisites = F.col("requisites")
    rules = C.latest_courses(clean, columns=("requisites",)).select(
        "source", F.col("code").alias("course_code"), S.requisite_text(requisites).alias("text"), F.lower(requisites).contains("at the same time as").alias("together")
    )
    planned = planned_courses(calendars).join(rules.where("text is not null"), ["source", "course_code"], "left")
    others = F.filter("own", lambda e: ~e["course_code"].eqNullSafe(F.col("course_code")))
    taken = F.when(F.col("together"), F.concat("earlier", others)).otherwise(F.col("earlier"))
    ruled = planned.where("text is not null").select(*key, "text", taken.alias("taken"))
    trees = S.structure_texts(ruled.select("text").distinct(), replies)
    status = plan_status(F.col("tree"), _codes(F.col("taken")), _credits(F.col("taken")).cast("double"))
    checked = ruled.join(trees, "text").select(*key, status.alias("status"))
    return checked.union(planned.where("text is null").select(*key, F.lit("no_rule")))


def tab_versions(calendars: DataFrame) -> DataFrame:
    """Every requirement tab of every program version, in versions without that
    tab too (with no lines); a version in which the tab has an error is left out."""
    versions = program_versions(calendars, "tabs")
    named = F.filter(F.transform("tabs", lambda t: F.when(t["lines"].isNotNull() | t["error"].isNotNull(), t["tab"])), lambda name: name.isNotNull())
    of_program = F.array_distinct(F.flatten(F.collect_set(named).over(Window.partitionBy(*PROGRAM))))
    tabs = versions.withColumn("names", of_program).withColumn("tab", F.explode("names")).withColumn("found", F.expr("filter(tabs, t -> t.tab = tab)"))
    lines = F.flatten(F.transform("found", lambda t: F.coalesce(t["lines"], F.array().cast("array<string>"))))
    return tabs.filter(~F.exists("found", lambda t: t["error"].isNotNull())).select(*PROGRAM, "version", "tab", P.normalized_lines(lines).alias("lines"))


def program_version_changes(calendars: DataFrame) -> DataFrame:
    """Courses that a program version added to a tab's term sequence, dropped,
    moved to another term or gave other credits, against the latest earlier
    version in which the tab could be read.  before and after list the course's
    places (term, credits) in order."""
    read = P.read_requirement_tabs(tab_versions(calendars))
    entries = F.flatten(F.transform("r.terms", lambda t: F.transform(t["entries"], lambda e: F.struct(e["course_code"].alias("course_code"), t["term"].alias("term"), e["credits"].alias("credits")))))
    placed = read.select(*PROGRAM, "version", "tab", F.filter(entries, lambda e: e["course_code"].isNotNull()).alias("now"))
    before = F.lag(F.struct("version", "now")).over(Window.partitionBy(*PROGRAM, "tab").orderBy("version"))
    pairs = placed.withColumn("earlier", before).filter(F.col("earlier").isNotNull() & ~F.col("now").eqNullSafe(F.col("earlier.now")))
    courses = pairs.withColumn("course_code", F.explode(F.array_union(_codes(F.col("now")), _codes(F.col("earlier.now")))))

    def places(listed: str) -> Column:
        own = F.filter(listed, lambda e: e["course_code"] == F.col("course_code"))
        return F.transform(own, lambda e: F.struct(e["term"].alias("term"), e["credits"].alias("credits")))

    changed = courses.select(
        *PROGRAM, "version", "tab", "course_code", F.col("earlier.version").alias("from_version"), places("earlier.now").alias("before"), places("now").alias("after")
    )
    return changed.filter(~F.col("before").eqNullSafe(F.col("after")))
