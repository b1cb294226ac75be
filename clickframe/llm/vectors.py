"""Vectors of whole numbers: how the vector operators read them and pass them to numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of products of up to 1024 components stay within 64 bits.
LARGEST = 1 << 26
# Whole numbers below this are exact as doubles, which numpy multiplies much faster.
EXACT = 1 << 53


def whole_numbers(vector: Column, scale: float) -> Column:
    """Every component times ``scale``, rounded down; null for a vector that is null or has a null or non-finite one.

    Results beyond ``LARGEST`` either way are set to it.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    most = F.lit(float(LARGEST))
    return F.when(finite, F.transform(
        vector, lambda x: F.floor(F.greatest(-most, F.least(most, x.cast("double") * scale))).cast("bigint")))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros to ``width``."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(column), width)
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows
