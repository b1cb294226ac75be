"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to one row per
distinct text, anti-joined with the index by sort-merge join (the index side needs no
shuffle), and what is new is appended.  Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.llm.text import shuffle_partitions, stored, text_digest, unused
from clickframe.session import run_dir

# What every row of the index holds: the digest, the row that stays, the size of its group and the batch it came with.
INDEX_COLUMNS = "digest STRING, keep_id BIGINT, group_size BIGINT, batch STRING"


class DigestIndex:
    """Digests of all texts admitted so far, kept at ``path``.

    Opening the same path again, in this or another session, continues the same index with the number of buckets that
    it was made with; ``buckets`` only counts for a new one.  ``close`` takes the index out of the session's catalog and
    leaves its files alone.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.location = spark, f"{path.rstrip('/')}/digests"
        settings = f"{path.rstrip('/')}/settings"
        try:
            self.buckets = spark.read.schema("buckets INT").parquet(settings).first()["buckets"]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            self.buckets = buckets
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(settings)
        self.table = f"digest_index_{hashlib.md5(self.location.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.location}'")
        spark.catalog.refreshTable(self.table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame, batch: str) -> None:
        """Add the ``(digest, keep_id, group_size)`` rows whose digest the index lacks, as part of ``batch``."""
        fresh = (groups.join(self.rows().hint("merge"), "digest", "left_anti")
                 .select("digest", "keep_id", "group_size", F.lit(batch).alias("batch")))
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def close(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def copy_groups(digests: DataFrame) -> DataFrame:
    """One row per digest of ``(doc_id, digest)`` rows: the largest id and the number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def label_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, which row of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal when identical
    byte for byte; a null text counts as empty.  The largest ``doc_id`` of a group stays; a null
    id stays only if the group has no other, and rows that repeat both id and text are all
    marked as kept.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), "digests")
    index = DigestIndex(spark, run_dir(spark, "digest_index"), shuffle_partitions(spark))
    index.append(copy_groups(digests), "all")
    # Texts that occur once need no partner, and an ordinary shuffled join lets Spark split a hot digest.
    groups = spark.read.schema(index.rows().schema).parquet(index.location)
    index.close()
    repeated = (groups.filter("group_size > 1").select("digest", "keep_id", "group_size"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(repeated, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def admit(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Whole rows of ``docs`` whose text no other batch brought, one per distinct text, and add them to the index.

    ``batch`` names this delivery of documents.  If the job fails before its rows are stored, run it again
    with the same documents and name: what a batch itself put in the index never keeps its rows out.

    Of equal texts the row with the largest ``doc_id`` stays (a null id only if there is no
    other); of rows that repeat both id and text, any one.  Columns are those of ``docs``.
    """
    digest = unused(docs, "digest")
    keyed = docs.withColumn(digest, text_digest())
    index.append(copy_groups(keyed.select("doc_id", F.col(digest).alias("digest"))), batch)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # Map-side aggregation keeps one row per digest and task, so a huge group of copies is never shuffled whole.
    newest = keyed.groupBy(digest).agg(F.max_by(row, F.struct("doc_id")).alias("row"))
    # An outer join with a filter: an anti-join would be moved below the aggregation, before the copies are reduced.
    earlier = (index.rows().filter(F.col("batch") != batch)
               .select(F.col("digest").alias(digest), F.lit(True).alias("seen")))
    return newest.join(earlier.hint("merge"), digest, "left").filter(F.col("seen").isNull()).select("row.*")
