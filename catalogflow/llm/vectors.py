"""Vectors of a table as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled(vector: Column, factor: int, largest: int) -> Column:
    """floor(factor * x) of every component x, as array<int>.

    Null unless every component is there, finite and at most `largest` in size
    after scaling.
    """
    values = F.transform(vector, lambda x: F.floor(factor * x.cast("double")))
    usable = F.forall(vector, lambda x: F.abs(factor * x.cast("double")) <= largest)  # NaN is larger than any number
    return F.when(F.coalesce(usable, F.lit(False)), values.cast("array<int>"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row for each array, as int64; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out
