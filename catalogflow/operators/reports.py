"""Per-institution reports and course-record checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions import text as T
from catalogflow.functions.ranking import ranked
from catalogflow.operators import courses as C

SEATS_FORMAT = r"^\d+ / \d+$"
DATES_FORMAT = r"^\d{4}/\d{2}/\d{2} - \d{4}/\d{2}/\d{2}$"
URL_FORMAT = r"^https?://[^/\s]+(/\S*)?$"
# Allowed program types (the last uses U+2019 as its apostrophe).
PROGRAM_TYPES = ("Major", "Minor", "Cooperative", "Concentration", "Certificate", "Diploma", "Doctoral", "Master’s")


def run_counts(records: DataFrame) -> DataFrame:
    code = T.strip_or_empty("code")
    kept = (code != "") & (T.strip_or_empty("name") != "")
    late = F.col("ingested_at") > F.col("scraped_at") + F.expr("INTERVAL 1 DAY")
    agg = records.groupBy("source", "run_id", "subject_text").agg(
        F.count("*").alias("rows_in"),
        F.count_if(kept).alias("kept"),
        F.count_if(late).alias("late"),
        F.countDistinct(F.when(kept, code)).alias("distinct_codes"),
    )
    return agg.select(
        "source", "run_id", "subject_text", "rows_in", "kept", (F.col("rows_in") - F.col("kept")).alias("dropped"),
        "late", "distinct_codes",
    )


def nest_by_subject(records: DataFrame) -> DataFrame:
    code = T.strip_or_empty("code")
    kept = (code != "") & (T.strip_or_empty("name") != "")
    entry = F.when(kept, F.struct(F.col("ordinal"), F.col("ingested_at"), code.alias("code")))
    agg = records.groupBy("source", "run_id", "subject_text").agg(F.collect_list(entry).alias("e"))
    courses = F.transform(F.array_sort("e"), lambda x: x["code"])
    return agg.select("source", "run_id", "subject_text", courses.alias("courses")).withColumn(
        "n_courses", F.size("courses")
    )


def subject_courses(links: DataFrame, clean_latest_run: DataFrame) -> DataFrame:
    subjects = (
        links.select("source", T.strip("text").alias("subject_text"))
        .filter(F.col("subject_text") != "")
        .distinct()
    )
    courses = clean_latest_run.groupBy("source", "subject_text").agg(
        F.count("*").alias("n_rows"), F.array_sort(F.collect_set("code")).alias("codes")
    )
    j = subjects.join(courses, ["source", "subject_text"], "left")
    return j.select(
        "source",
        "subject_text",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("codes", F.array().cast("array<string>")).alias("codes"),
    )


def section_seat_summary(clean: DataFrame) -> DataFrame:
    rows = clean.dropDuplicates()
    typed = C.typed_sections(C.clean_sections(rows, extra=("subject_text",)), extra=("subject_text",))
    has = F.col("capacity").isNotNull()
    return typed.groupBy("source", "run_id", "subject_text").agg(
        F.count("*").alias("sections"),
        F.count_if(has).alias("with_seats"),
        F.sum(F.when(has, F.col("capacity"))).cast("long").alias("capacity"),
        F.sum(F.when(has, F.col("enrolled"))).cast("long").alias("enrolled"),
        F.count_if(has & (F.col("enrolled") == F.col("capacity"))).alias("full"),
    )


def validate_courses(latest: DataFrame) -> DataFrame:
    sections = F.coalesce(F.col("sections"), F.array())
    meetings = F.flatten(F.transform(sections, lambda s: F.coalesce(s["meetings"], F.array())))
    has_section = F.size(sections) > 0
    bad_seats = F.exists(
        sections, lambda s: (T.strip_or_empty(s["seats"]) != "") & ~T.strip_or_empty(s["seats"]).rlike(SEATS_FORMAT)
    )
    bad_dates = F.exists(
        meetings,
        lambda m: (T.strip_or_empty(m["dates"]) != "N/A") & ~T.strip_or_empty(m["dates"]).rlike(DATES_FORMAT),
    )
    rules = F.array_compact(
        F.array(
            F.when(F.col("name") == "", F.lit("required:title")),
            F.when(C.credits_value(F.col("credits")).isNull(), F.lit("required:credits")),
            F.when(has_section, F.lit("required:section.courseCode")),
            F.when(has_section, F.lit("required:section.termId")),
            F.when(bad_seats, F.lit("format:section.seats")),
            F.when(bad_dates, F.lit("format:meeting.dates")),
        )
    )
    return latest.select("source", "code", F.explode(rules).alias("rule"))


def validate_programs(tiles: DataFrame) -> DataFrame:
    types = F.coalesce(F.col("types"), F.array().cast("array<string>"))
    rules = F.array_compact(
        F.array(
            F.when(T.strip_or_empty("name") == "", F.lit("required:name")),
            F.when(F.size(types) == 0, F.lit("required:programTypes")),
            F.when(F.exists(types, lambda t: ~t.isin(*PROGRAM_TYPES)), F.lit("enum:programTypes")),
            F.when(~F.coalesce(F.col("page_url").rlike(URL_FORMAT), F.lit(False)), F.lit("format:url")),
            F.when(
                F.col("calendar_url").isNotNull() & ~F.col("calendar_url").rlike(URL_FORMAT), F.lit("format:calendar_url")
            ),
        )
    )
    return tiles.select("tile_id", "source", F.explode(rules).alias("rule"))


def stale_subjects(links: DataFrame, clean: DataFrame) -> DataFrame:
    """Subjects still listed on an institution's subject index whose courses
    are missing from its latest run: the last run that had courses for the
    subject and how many runs have passed since.  Listed subjects never seen
    with courses are included with a null last run.  Run counts come from
    each run's rank within its source, so no subject is paired with runs."""
    listed = links.select("source", T.strip("text").alias("subject_text")).filter(F.col("subject_text") != "").distinct()
    per_subject = clean.groupBy("source", "subject_text").agg(F.max("run_id").alias("last_run_with_courses"))
    runs = ranked(clean.select("source", "run_id").distinct(), ["source"], ["run_id"], out="run_rank")
    latest = runs.groupBy("source").agg(F.max("run_id").alias("latest_run"), F.max("run_rank").alias("latest_rank"))
    j = (
        listed.join(latest, "source")
        .join(per_subject, ["source", "subject_text"], "left")
        .join(runs.select("source", F.col("run_id").alias("last_run_with_courses"), "run_rank"), ["source", "last_run_with_courses"], "left")
    )
    stale = j.filter(F.col("last_run_with_courses").isNull() | (F.col("last_run_with_courses") < F.col("latest_run")))
    return stale.select(
        "source",
        "subject_text",
        "last_run_with_courses",
        "latest_run",
        (F.col("latest_rank") - F.coalesce(F.col("run_rank"), F.lit(-1))).alias("runs_without_courses"),
    )


def catalog_growth(clean: DataFrame) -> DataFrame:
    """Per institution and run: courses listed, and courses added and removed
    against the previous run.  A course's appearances are ranked by run
    (a window per course, bounded by the number of runs); a gap before an
    appearance is an addition, a gap after one is a removal in the next run."""
    present = clean.select("source", "code", "run_id").distinct()
    runs = ranked(present.select("source", "run_id").distinct(), ["source"], ["run_id"], out="run_rank")
    p = present.join(runs, ["source", "run_id"])
    w = Window.partitionBy("source", "code").orderBy("run_rank")
    p = p.withColumn("prev_rank", F.lag("run_rank").over(w)).withColumn("next_rank", F.lead("run_rank").over(w))
    added = p.filter(F.col("prev_rank").isNull() | (F.col("prev_rank") < F.col("run_rank") - 1)).groupBy(
        "source", "run_rank"
    ).agg(F.count("*").alias("added"))
    removed = (
        p.filter(F.col("next_rank").isNull() | (F.col("next_rank") > F.col("run_rank") + 1))
        .select("source", (F.col("run_rank") + 1).alias("run_rank"))
        .groupBy("source", "run_rank")
        .agg(F.count("*").alias("removed"))
    )
    listed = p.groupBy("source", "run_rank").agg(F.count("*").alias("courses"))
    out = runs.join(listed, ["source", "run_rank"], "left").join(added, ["source", "run_rank"], "left").join(
        removed, ["source", "run_rank"], "left"
    )
    return out.select(
        "source", "run_id", F.coalesce("courses", F.lit(0)).alias("courses"),
        F.coalesce("added", F.lit(0)).alias("added"), F.coalesce("removed", F.lit(0)).alias("removed"),
    )
