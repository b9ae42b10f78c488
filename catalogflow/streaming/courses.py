"""The current course table maintained from the course feed as a stream.

The stream keeps, per (source, code), the newest scrape in Spark's state
store (a streaming max_by on (scraped_at, ingested_at)), so a late arrival
only changes a key when it is newer.  Each micro-batch writes the changed
keys into its own batch partition; the current table is the row of the
latest batch per key.  State and progress live in the checkpoint, so a
restart resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from catalogflow.operators import courses as C
from catalogflow.streaming.feeds import BATCH_BYTES, committed, drain, read_feed, write_batch

CURRENT_FIELDS = ("scraped_at", "ingested_at", "run_id", "name", "credits", "description", "requisites", "restrictions", "offerings")


def newest_per_course(records: DataFrame) -> DataFrame:
    clean = C.clean_courses(records)
    return clean.groupBy("source", "code").agg(
        F.max_by(F.struct(*CURRENT_FIELDS), F.struct("scraped_at", "ingested_at")).alias("r")
    )


def start_course_upsert(
    spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str, schema: ST.StructType, bytes_per_batch: int = BATCH_BYTES
):
    stream = read_feed(spark, feed_path, schema, bytes_per_batch)
    updates = newest_per_course(stream)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("source", "code", "r.*"), table_path, batch_id)

    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )


def run_course_upsert(spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str, schema: ST.StructType) -> None:
    drain(start_course_upsert(spark, feed_path, table_path, checkpoint_path, schema))


CURRENT_SCHEMA = (
    "source string, code string, scraped_at timestamp_ntz, ingested_at timestamp_ntz, run_id long, name string, "
    "credits string, description string, requisites string, restrictions string, offerings string, batch_id long"
)


def current_courses(spark: SparkSession, table_path: str) -> DataFrame:
    rows = committed(spark, table_path, schema=CURRENT_SCHEMA)
    cols = [c for c in rows.columns if c not in ("source", "code", "batch_id")]
    return (
        rows.groupBy("source", "code")
        .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
        .select("source", "code", "r.*")
    )
