"""Fixed-size summaries of 64-bit keys, small enough to send to every task.

A key filter is a bit table that answers "may this key be in the set?": never
no for a member, rarely yes for others.  Spark builds it; its size follows the
number of keys up to MAX_BITS, so what reaches the driver and the tasks is
bounded at any input size.  Callers use it only to skip work early and decide
exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BITS, MAX_BITS = 16, 29  # as powers of two: 8 KB to 64 MB


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """The filter of a bigint column; needs two passes over the keys, so cheap or stored keys are best."""
    spark = keys.sparkSession
    n = keys.count()
    bits = min(MAX_BITS, max(MIN_BITS, (16 * n).bit_length()))
    rows = (
        keys.select(F.shiftrightunsigned(column, 64 - bits).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("word"))
        .where("place is not null")
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[rows.column("place").to_numpy()] = rows.column("word").to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(table)


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each uint64 key, whether it may be in the set."""
    top = keys >> np.uint64(64 - (len(table) * 64).bit_length() + 1)
    return (table[top >> np.uint64(6)] >> (top & np.uint64(63))) & np.uint64(1) == 1
