"""A stored history of program calendars that takes one scrape run at a time.

A load reads the open versions and the run's fetches, never earlier calendars.
It writes the versions it closed and those open after it under a name of its
own, and then one row that makes them part of the table.  A load that fails
before that row leaves the table as it was.  Closed versions are never written
again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.operators.history import PROGRAM, program_fetches
from catalogflow.sources.files import path_exists

COLUMNS = "source string, program_url string, version int, name string, degree string, effective_date timestamp_ntz, end_date timestamp_ntz, n_tabs int"
STORED = f"{COLUMNS}, content string, last_fetched_at timestamp_ntz, action string"


def _loads(spark: SparkSession, path: str) -> list[str]:
    """The names of finished loads, in order."""
    done = os.path.join(path, "loads")
    if not path_exists(spark, done):
        return []
    return [r.load for r in spark.read.schema("number int, load string").parquet(done).orderBy("number").collect()]


def _versions(spark: SparkSession, path: str, loads: list[str], part: str) -> DataFrame:
    """What these loads closed, or had open at their end."""
    if not loads:
        return spark.createDataFrame([], STORED)
    stored = spark.read.schema(f"{STORED}, load string, part string").parquet(os.path.join(path, "versions"))
    return stored.where(F.col("load").isin(loads) & (F.col("part") == part)).drop("load", "part")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version, with what the last load did to it: opened, closed or kept."""
    loads = _loads(spark, path)
    before = _versions(spark, path, loads[:-1], "closed").withColumn("action", F.lit("kept"))
    last = _versions(spark, path, loads[-1:], "closed").unionByName(_versions(spark, path, loads[-1:], "open"))
    return before.unionByName(last).drop("content", "last_fetched_at")


def merge_fetches(opened: DataFrame, fetches: DataFrame) -> DataFrame:
    """The open versions and those that the fetches add, after the load.

    Fetches that aren't later than all that were loaded of their program are
    ignored.  Programs without a fetch keep their open version.
    """
    known = opened.select(*PROGRAM, F.col("version").alias("open_version"), F.col("content").alias("open_content"), F.col("last_fetched_at").alias("seen"))
    new = fetches.join(known, PROGRAM, "left").where("seen is null or fetched_at > seen")
    w = Window.partitionBy(*PROGRAM).orderBy("fetched_at", "content")
    before = F.coalesce(F.lag("content").over(w), "open_content")
    marked = new.select("*", before.alias("before"), F.max("fetched_at").over(Window.partitionBy(*PROGRAM)).alias("last_fetched_at"))
    starts = marked.where("before is null or before != content")
    added = starts.select(
        *PROGRAM,
        (F.coalesce("open_version", F.lit(0)) + F.row_number().over(w)).cast("int").alias("version"),
        "name",
        "degree",
        F.col("fetched_at").alias("effective_date"),
        F.lead("fetched_at").over(w).alias("end_date"),
        "n_tabs",
        "content",
        "last_fetched_at",
        F.lit("opened").alias("action"),
    )
    changes = marked.groupBy(*PROGRAM).agg(F.min(F.when(F.col("before").isNull() | (F.col("before") != F.col("content")), F.col("fetched_at"))).alias("ends"), F.max("fetched_at").alias("latest"))
    after = opened.join(changes, PROGRAM, "left").withColumns({
        "end_date": F.col("ends"),
        "last_fetched_at": F.greatest("last_fetched_at", "latest"),
        "action": F.when(F.col("ends").isNull(), "kept").otherwise("closed"),
    })
    return after.select(added.columns).unionByName(added)


def load_run(spark: SparkSession, path: str, calendars: DataFrame) -> None:
    """Load the calendars of one run into the table at path, which may be new."""
    loads, name = _loads(spark, path), uuid.uuid4().hex
    merged = merge_fetches(_versions(spark, path, loads[-1:], "open"), program_fetches(calendars))
    part = F.when(F.col("end_date").isNull(), "open").otherwise("closed")
    named = merged.withColumns({"load": F.lit(name), "part": part})
    named.write.mode("append").partitionBy("load", "part").parquet(os.path.join(path, "versions"))
    done = spark.createDataFrame([(len(loads), name)], "number int, load string")
    done.coalesce(1).write.mode("append").parquet(os.path.join(path, "loads"))
