"""Course extraction from stored pages as they arrive.

Each micro-batch of new pages is extracted and written into its own batch
partition (a replay overwrites the same partition), so every page's
courses are appended exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as ST

from catalogflow.sources import pages as PG
from catalogflow.streaming.feeds import BATCH_BYTES, committed, drain, read_feed, write_batch


def start_page_extraction(
    spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str, schema: ST.StructType, bytes_per_batch: int = BATCH_BYTES
):
    PG.limit_arrow_batches(spark)
    stream = read_feed(spark, feed_path, schema, bytes_per_batch)

    def extract(batch: DataFrame, batch_id: int) -> None:
        write_batch(PG.extract_course_catalog(batch), table_path, batch_id)

    return stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(extract).trigger(availableNow=True).start()


def run_page_extraction(spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str, schema: ST.StructType) -> None:
    drain(start_page_extraction(spark, feed_path, table_path, checkpoint_path, schema))


EXTRACTED_SCHEMA = (
    "page_id long, source string, run_id long, subject_code string, ordinal int, code string, name string, "
    "credits string, description string, offerings string, restrictions string, departments string, "
    "requisites string, location string, offered string, n_sections int, batch_id long"
)


def extracted_courses(spark: SparkSession, table_path: str) -> DataFrame:
    return committed(spark, table_path, schema=EXTRACTED_SCHEMA)
