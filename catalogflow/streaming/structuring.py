"""Restartable structuring of requisite rows as a stream.

Each micro-batch skips keys that are already done (the starting ledger plus
results committed by earlier batches), structures the rest with the golden
batch rules, and commits, per key, its first row that gets a tree.  Files may
arrive in any order: a row with a smaller number than the committed one is
structured too and takes its place when the results are read.  Results
and failures are written into the batch's own partition, so a replayed batch
rewrites the same rows; the processed ledger is derived from the committed
results, never written separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from catalogflow.functions import text as T
from catalogflow.operators import selection as SEL
from catalogflow.operators import structure as S
from catalogflow.streaming.feeds import BATCH_BYTES, committed, drain, read_feed, write_batch


RESULTS_SCHEMA = "source string, course_code string, row_no long, raw_requisite string, prerequisites_json string, batch_id long"


def start_structuring(
    spark: SparkSession,
    feed_path: str,
    results_path: str,
    failures_path: str,
    checkpoint_path: str,
    schema: ST.StructType,
    ledger: DataFrame,
    replies: DataFrame,
    bytes_per_batch: int = BATCH_BYTES,
):
    stream = read_feed(spark, feed_path, schema, bytes_per_batch)
    start_done = SEL.done_keys(ledger)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("key", T.strip_or_empty("course_code")).filter(F.col("key") != "")
        rows = rows.join(start_done.withColumnRenamed("course_code", "key"), ["source", "key"], "left_anti")
        earlier = committed(spark, results_path, before=batch_id, schema=RESULTS_SCHEMA)
        if earlier is not None:
            done = earlier.groupBy("source", F.col("course_code").alias("key")).agg(F.min("row_no").alias("done_row"))
            rows = rows.join(done, ["source", "key"], "left").filter("done_row is null or row_no < done_row").drop("done_row")
        empty_ledger = spark.createDataFrame([], "source string, ledger string, course_code string")
        structured, failed, _skipped = S.golden_batch_rows(rows.drop("key"), empty_ledger, replies)
        keyed = structured.withColumn("course_code", T.strip("course_code"))
        first = keyed.groupBy("source", "course_code").agg(
            F.min_by(F.struct("row_no", "raw_requisite", "prerequisites_json"), F.col("row_no")).alias("r")
        )
        write_batch(first.select("source", "course_code", "r.*"), results_path, batch_id)
        write_batch(failed.withColumn("course_code", T.strip("course_code")), failures_path, batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(process).trigger(availableNow=True).start()


def run_structuring(spark: SparkSession, *args, **kwargs) -> None:
    drain(start_structuring(spark, *args, **kwargs))


def structured_results(spark: SparkSession, results_path: str) -> DataFrame:
    """One row per key: the committed one with the smallest row number."""
    rows = committed(spark, results_path, schema=RESULTS_SCHEMA).groupBy("source", "course_code")
    first = rows.agg(F.min_by(F.struct("row_no", "raw_requisite", "prerequisites_json"), F.col("row_no")).alias("r"))
    return first.select("source", "course_code", "r.*")


def failed_keys(spark: SparkSession, results_path: str, failures_path: str) -> DataFrame:
    """Keys that failed and have no committed result."""
    failures = committed(spark, failures_path, schema="row_no long, source string, course_code string, batch_id long")
    done = committed(spark, results_path, schema=RESULTS_SCHEMA)
    keys = failures.select("source", "course_code").distinct()
    return keys.join(done.select("source", "course_code"), ["source", "course_code"], "left_anti")
