"""Change tracking across scrape runs: change log, snapshot diff, keyed
upsert of the current course table, and type-2 history of programs.

Per-key windows here are partitioned by the course or program key, so a
window task holds one key's appearances (bounded by the number of runs),
never a whole institution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions import text as T
from catalogflow.session import broadcast_if_small, is_small

# Fields whose change between runs counts as a content change, in order.
CONTENT_FIELDS = (
    "name",
    "credits",
    "description",
    "offerings",
    "restrictions",
    "departments",
    "requisites",
    "location",
    "offered",
    "sections",
)
CURRENT_FIELDS = ("name", "credits", "description", "offerings", "restrictions", "departments", "requisites", "location", "offered")


def per_run(clean: DataFrame) -> DataFrame:
    """One row per (source, code, run_id): the one with greatest ingested_at."""
    return (
        clean.groupBy("source", "code", "run_id")
        .agg(F.max_by(F.struct(*CONTENT_FIELDS), F.col("ingested_at")).alias("c"))
        .select("source", "code", "run_id", "c")
    )


def _diff_fields(cur: Column, prev: Column) -> Column:
    return F.array_compact(
        F.array(*[F.when(~cur[f].eqNullSafe(prev[f]), F.lit(f)) for f in CONTENT_FIELDS])
    )


def course_change_log(clean: DataFrame) -> DataFrame:
    runs = per_run(clean)
    w = Window.partitionBy("source", "code").orderBy("run_id")
    lagged = runs.withColumn("prev", F.lag("c").over(w)).withColumn("prev_run_id", F.lag("run_id").over(w))
    changed = _diff_fields(F.col("c"), F.col("prev"))
    out = lagged.select(
        "source",
        "code",
        "run_id",
        "prev_run_id",
        F.when(F.col("prev_run_id").isNull(), "added").otherwise("changed").alias("change"),
        F.when(F.col("prev_run_id").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_fields"),
    )
    return out.filter((F.col("change") == "added") | (F.size("changed_fields") > 0))


def last_two_runs(records: DataFrame) -> DataFrame:
    """(source, r2, r1): the greatest and next smaller run_id per source."""
    runs = records.select("source", "run_id").distinct()
    r2 = runs.groupBy("source").agg(F.max("run_id").alias("r2"))
    r1 = runs.join(r2, "source").filter(F.col("run_id") < F.col("r2")).groupBy("source").agg(F.max("run_id").alias("r1"))
    return r2.join(r1, "source", "left")


def snapshot_diff(clean: DataFrame) -> DataFrame:
    """Courses added, removed, changed and unchanged between each source's
    last two runs.  Rows are cut to those two runs (a broadcast semi-join on
    the per-source bounds), then one keyed aggregation takes, per course,
    the newest row of each run (max_by ignores rows whose ordering is null)."""
    bounds = last_two_runs(clean)
    small = is_small(bounds)
    two = bounds.select("source", F.explode(F.array_compact(F.array("r2", "r1"))).alias("run_id"))
    if small:
        # two has at most twice the rows of bounds, so the same bound holds.
        bounds, two = F.broadcast(bounds), F.broadcast(two)
    recent = clean.join(two, ["source", "run_id"], "left_semi").join(bounds, "source")
    content = F.struct(*CONTENT_FIELDS)

    def newest_of(run: str) -> Column:
        return F.max_by(content, F.when(F.col("run_id") == F.col(run), F.col("ingested_at")))

    j = recent.groupBy("source", "code").agg(newest_of("r2").alias("n"), newest_of("r1").alias("o"))
    status = (
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .when(F.size(_diff_fields(F.col("n"), F.col("o"))) > 0, "changed")
        .otherwise("unchanged")
    )
    return j.select("source", "code", status.alias("status"))


def load_courses_upsert(clean: DataFrame) -> DataFrame:
    """The current course table after applying every run as a keyed upsert in
    run_id order: per key the row of its greatest run_id (then ingested_at).
    Folding the runs one by one and this single keyed aggregation give the
    same table, and reloading the same runs changes nothing."""
    return (
        clean.groupBy("source", "code")
        .agg(
            F.max_by(F.struct(*CURRENT_FIELDS), F.struct("run_id", "ingested_at")).alias("r"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
        .select("source", "code", "r.*", "first_run_id", "last_run_id")
    )


def upsert_courses(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one batch of clean rows to the current table by (source, code):
    new keys are inserted, a key's row is replaced only by a newer
    (run_id, ingested_at); nothing is deleted.  current has the columns of
    load_courses_upsert plus last_ingested_at."""
    incoming = (
        batch.groupBy("source", "code")
        .agg(
            F.max_by(F.struct(*CURRENT_FIELDS), F.struct("run_id", "ingested_at")).alias("r"),
            F.max_by(F.struct("run_id", "ingested_at"), F.struct("run_id", "ingested_at")).alias("v"),
            F.min("run_id").alias("first_run_id"),
        )
    )
    cur = current.select(
        "source",
        "code",
        F.struct(*CURRENT_FIELDS).alias("cr"),
        F.struct(F.col("last_run_id").alias("run_id"), F.col("last_ingested_at").alias("ingested_at")).alias("cv"),
        F.col("first_run_id").alias("cfirst"),
    )
    j = cur.join(incoming, ["source", "code"], "full")
    take_new = F.col("cv").isNull() | (F.col("v").isNotNull() & (F.col("v") > F.col("cv")))
    row = F.when(take_new, F.col("r")).otherwise(F.col("cr"))
    ver = F.when(take_new, F.col("v")).otherwise(F.col("cv"))
    return j.select(
        "source",
        "code",
        *[row[f].alias(f) for f in CURRENT_FIELDS],
        F.least("cfirst", "first_run_id").alias("first_run_id"),
        ver["run_id"].alias("last_run_id"),
        ver["ingested_at"].alias("last_ingested_at"),
    )


def program_key(url: Column) -> Column:
    """A calendar URL without its '#fragment'."""
    return F.substring_index(url, "#", 1)


def content_hash(*cols: Column) -> Column:
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


PROGRAM = ["source", "program_url"]


def program_fetches(calendars: DataFrame, *carried: str) -> DataFrame:
    """Usable fetches of each program, repeated ones once: source, program_url,
    fetched_at, name, degree, n_tabs, content (a hash) and carried columns."""
    rows = calendars.filter(F.col("tabs").isNotNull() & F.col("calendar_url").isNotNull())
    return rows.select(
        "source",
        program_key(F.col("calendar_url")).alias("program_url"),
        "fetched_at",
        "name",
        "degree",
        F.size("tabs").alias("n_tabs"),
        content_hash(F.col("tabs"), F.col("name"), F.col("degree")).alias("content"),
        *carried,
    ).dropDuplicates([*PROGRAM, "fetched_at", "content"])


def program_versions(calendars: DataFrame, *carried: str) -> DataFrame:
    """Type-2 history: a fetch whose content differs from the open version
    closes it and opens the next; equal content changes nothing."""
    w = Window.partitionBy(*PROGRAM).orderBy("fetched_at", "content")
    fetches = program_fetches(calendars, *carried).withColumn("before", F.lag("content").over(w))
    starts = fetches.filter(F.col("before").isNull() | (F.col("before") != F.col("content")))
    return starts.select(
        *PROGRAM,
        F.row_number().over(w).cast("int").alias("version"),
        "name",
        "degree",
        F.col("fetched_at").alias("effective_date"),
        F.lead("fetched_at").over(w).alias("end_date"),
        "n_tabs",
        *carried,
    )


def load_programs_history(calendars: DataFrame) -> DataFrame:
    return program_versions(calendars)


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of a timestamp: seconds, plus microseconds only when
    they are not zero (2024-01-22T07:45:00, 2024-01-22T07:45:00.250000)."""
    micros = F.date_format(ts, "SSSSSS")
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def raw_audit(records: DataFrame) -> DataFrame:
    """Every row as received, as a JSON payload (nulls kept, timestamps as
    ISO text) with its hash."""
    cols = [
        iso_text(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("timestamp", "timestamp_ntz") else F.col(f.name)
        for f in records.schema.fields
    ]
    payload = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return records.select(
        "source", "run_id", T.strip("code").alias("course_key"), payload.alias("payload")
    ).withColumn("payload_hash", F.sha2("payload", 256))


def write_audit(audit: DataFrame, path: str) -> None:
    """Audit rows are only ever appended."""
    audit.write.mode("append").partitionBy("source").parquet(path)


def latest_run_rows(records: DataFrame) -> DataFrame:
    """Rows of each source's greatest run_id."""
    latest = records.groupBy("source").agg(F.max("run_id").alias("run_id"))
    return records.join(broadcast_if_small(latest), ["source", "run_id"], "left_semi")


def write_snapshot(rows: DataFrame, path: str) -> None:
    """Write snapshot rows partitioned by source, replacing only the source
    partitions present in `rows` (dynamic partition overwrite)."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source")
        .parquet(path)
    )
