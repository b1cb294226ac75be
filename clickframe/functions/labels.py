"""Labels and deterministic fold numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_label(col: Column | str, positive: int = 1) -> Column:
    """1.0 when the outcome equals ``positive``, else 0.0; null stays null.

    Unlike a frequency-ordered string indexer, the positive class does not depend on
    which outcome is rarer.
    """
    if isinstance(col, str):
        col = F.col(col)
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise((col == positive).cast("double"))


def hash_fold(col: Column | str, k: int) -> Column:
    """Fold number from the first 8 hex digits of the MD5 of the key's UTF-8 bytes, mod k.

    The same in any engine and run, and all rows of a key share a fold.
    """
    if isinstance(col, str):
        col = F.col(col)
    return (F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint") % F.lit(k)).cast("int")
