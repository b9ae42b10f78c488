"""Shared pieces of the streaming jobs: batch-keyed writes and reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST
from pyspark.errors import AnalysisException

from catalogflow.sources.files import path_exists


BATCH_BYTES = 1 << 30  # of files that a micro-batch takes together


def read_feed(spark: SparkSession, path: str, schema: ST.StructType, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The files landing in a folder, as a stream.  Micro-batches are bounded
    by size, not by files: many small files are read in parallel, and what a
    batch costs by itself is not paid for each of them."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into the batch_id partition, replacing
    only that partition: replaying a batch after a restart rewrites the same
    rows instead of adding them twice."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def committed(spark: SparkSession, path: str, before: int | None = None, schema: str | None = None) -> DataFrame | None:
    """Rows of earlier batches (all when before is None), or None if nothing
    has been committed yet.  With `schema` (the batch_id column included),
    an empty table reads as empty rows instead of None."""
    if not path_exists(spark, path):
        return None if schema is None else spark.createDataFrame([], schema)
    try:
        df = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    except AnalysisException:
        return None
    return df if before is None else df.filter(F.col("batch_id") < before)


def drain(query) -> None:
    """Wait for an availableNow query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
