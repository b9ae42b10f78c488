"""Session helpers: the shared work folder, size-checked broadcasts and early release of disk."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows and about
# this many bytes (measured as the text length of its values); otherwise the
# join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "catalogflow", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, UI off)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh private
    folder, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="catalogflow-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "work", *parts, uuid.uuid4().hex)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder under the shared checkpoint root for tables of intermediate
    steps, deleted with them at the end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(work_path(spark, "temporary"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    try:
        yield path.toString()
    finally:
        files.delete(path, True)


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """One aggregation counts the rows and the text length of the values."""
    size = sum((F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return stats["n"] <= limit and stats["bytes"] <= byte_limit


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Hint a broadcast only when the side is proven small: one aggregation
    counts its rows and the text length of its values.  Above either bound
    the join is left to a shuffle (sort-merge or shuffled hash)."""
    return F.broadcast(df) if is_small(df, limit, byte_limit) else df


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside delete their shuffle files when they end.

    Otherwise the files stay until the driver happens to collect garbage, so a
    job of many steps needs disk for all of them together.  DataFrames that are
    handed on to be run later, perhaps twice, are better made outside.
    """
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def checkpointer(spark: SparkSession):
    """A function that cuts a DataFrame's lineage with a reliable checkpoint
    under spark.checkpoint.dir (shared storage on a cluster), so iterative
    jobs keep short plans and survive lost executors."""
    checkpoint_root(spark)

    def cut(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)

    return cut
