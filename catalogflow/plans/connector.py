"""The connector run: extraction, conforming and loading for all or the
named institutions as one multi-source job.

Every stage is a lazy plan over all selected sources at once; tables are
written once per run, partitioned by source, under the output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.operators import courses as C
from catalogflow.operators import history as H
from catalogflow.operators import programs as P
from catalogflow.operators import structure as S
from catalogflow.sources import pages as PG
from catalogflow.sources.tables import read_table


def program_catalog(pages: DataFrame) -> DataFrame:
    """One nested program document per program and calendar fetch: the
    tile (name, degree, types, page), the resolved calendar link, and the
    calendar's tabs with requirement tabs read."""
    tiles = PG.extract_program_tiles(pages).join(
        pages.select("page_id", "source", "fetched_at"), "page_id"
    )
    tiles = tiles.groupBy("source", "page_url").agg(
        F.max_by(F.struct("name", "degree", "types"), F.col("fetched_at")).alias("t")
    )
    links = PG.resolve_calendar_links(pages).join(pages.select("page_id", "fetched_at"), "page_id")
    links = links.groupBy("source", F.col("url").alias("page_url")).agg(
        F.max_by(F.col("calendar_url"), F.col("fetched_at")).alias("calendar_url")
    )
    cal_pages = pages.filter(F.col("page_kind") == "program_calendar").select(
        "page_id", "source", "run_id", "fetched_at", F.col("url").alias("calendar_page")
    )
    tabs = PG.extract_program_tabs(pages)
    lines = tabs.withColumn("lines", F.coalesce("lines", F.array().cast("array<string>")))
    read = P.read_requirement_tabs(lines, "lines")
    per_tab = read.select(
        "page_id",
        F.struct(
            "tab", "present", "paragraphs", "collapsibles", "lines",
            F.when(F.col("tab") != "Overview", F.col("r")).alias("reading"),
        ).alias("tab_doc"),
        "error",
    )
    docs = per_tab.groupBy("page_id").agg(
        F.collect_list(F.when(F.col("tab_doc.present"), F.col("tab_doc"))).alias("tabs"), F.max("error").alias("calendar_error")
    )
    programs = tiles.join(links, ["source", "page_url"], "left").withColumn(
        "calendar_page", F.substring_index(F.coalesce("calendar_url", "page_url"), "#", 1)
    )
    fetched = programs.join(cal_pages, ["source", "calendar_page"], "left").join(docs, "page_id", "left")
    return fetched.select(
        "source",
        F.col("t.name").alias("name"),
        F.col("t.degree").alias("degree"),
        F.col("t.types").alias("types"),
        "page_url",
        "calendar_url",
        F.col("page_id").alias("calendar_page_id"),
        "run_id",
        "fetched_at",
        F.when(F.col("page_id").isNull(), F.lit("no calendar fetched")).otherwise(F.col("calendar_error")).alias("calendar_error"),
        "tabs",
    )


def etl_run(spark: SparkSession, data_dir: str, out_dir: str, sources: list[str] | None = None) -> DataFrame:
    """Run every stage for the selected sources, write the loaded tables and
    return per-source counts.  Universal course rows are computed once and
    written with their violation, then split into the course table and
    its quarantine."""

    def pick(df: DataFrame) -> DataFrame:
        return df if sources is None else df.filter(F.col("source").isin(sources))

    PG.limit_arrow_batches(spark)
    pages = pick(read_table(spark, data_dir, "catalog_pages"))
    records = pick(read_table(spark, data_dir, "course_records"))
    calendars = pick(read_table(spark, data_dir, "program_calendars"))
    tiles = pick(read_table(spark, data_dir, "program_tiles"))
    replies = read_table(spark, data_dir, "model_replies")

    extracted = PG.extract_course_catalog(pages)
    clean = C.clean_courses(records)
    tagged_path = os.path.join(out_dir, "_universal_course_rows")
    tagged = S.universal_course_rows(clean, replies)
    tagged.write.mode("overwrite").partitionBy("source").parquet(tagged_path)
    tagged = spark.read.schema(tagged.schema).parquet(tagged_path)
    courses = tagged.filter(F.col("violation").isNull()).drop("violation")
    course_rejects = tagged.filter(F.col("violation").isNotNull()).select(
        "source", F.col("courseId").alias("code"), "violation"
    )
    programs, program_rejects = P.universal_programs(calendars, tiles)
    current = H.load_courses_upsert(clean)
    history = H.load_programs_history(calendars)

    outputs = {
        "extracted_courses": extracted,
        "universal_courses": courses,
        "course_quarantine": course_rejects,
        "universal_programs": programs,
        "program_quarantine": program_rejects,
        "current_courses": current,
        "program_history": history,
    }
    counts = []
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(path)
        written = spark.read.schema(df.schema).parquet(path)
        counts.append(written.groupBy("source").agg(F.count("*").alias("rows")).withColumn("table", F.lit(name)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("source", "table", "rows")
