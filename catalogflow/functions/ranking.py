"""Ranks within a group without a single-task window.

A window partitioned only by a coarse key (one institution) sends the whole
group to one task.  Here the rows are range-partitioned on the full order
key, numbered inside each Spark partition, and shifted by the row counts of
the earlier partitions of the same group, which form a table of at most
(partitions x groups) rows.  Range bounds come from a sample that may differ
between two runs of one plan, so the numbered rows are written once and both
the counts and the result read the same copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.session import broadcast_if_small, checkpointer


def ranked(df: DataFrame, group: list[str], order: list[str], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add `out`: the 0-based position of each row within its group by
    `order` (ties broken arbitrarily but consistently within one run)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *[F.col(c) for c in group + order]).withColumn("_part", F.spark_partition_id())
    local = spread.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order)) - 1
    )
    local = checkpointer(df.sparkSession)(local)
    counts = local.groupBy("_part", *group).agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    joined = local.join(broadcast_if_small(offsets), ["_part", *group])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop("_part", "_local", "_offset")
