"""Words, word hashes and stored intermediate tables shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.session import run_dir

# A-Z becomes a-z, digits, letters and every byte of a non-ASCII character stay, all else separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


class Memo(dict):
    """``memo[word]`` computes ``function(word)`` once.

    Words of over 64 bytes are computed each time, and ``trim()`` empties a memo that has grown
    past its limit, so memory stays bounded whatever the texts hold.
    """

    def __init__(self, function, limit: int = 500_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= 64:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def hashed(text_words: list[bytes], memo: Memo) -> np.ndarray:
    """64-bit hashes of words, in order."""
    return np.fromiter(map(memo.__getitem__, text_words), np.uint64, len(text_words))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; position i covers words i to i + width - 1."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n] + np.uint64(width)
    for i in range(1, width):
        total = total * MIX + hashes[i:n + i]
    total ^= total >> np.uint64(31)
    total *= MIX
    return total ^ (total >> np.uint64(29))


def text_digest(column="text"):
    """SHA-256 of a text as lower-case hex; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(column).cast("string"), F.lit("")), 256)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so later stages never recompute it."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """A column name starting with ``name`` that ``df`` doesn't have, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
