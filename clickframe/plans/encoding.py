"""Encoding jobs: category vocabularies, their inverse, one-hot layout and feature entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.operators.profile import fill_values, learn_modes, melt
from clickframe.operators.vocab import (
    index_rows, level_counts, number, one_hot_entries, one_hot_offsets, one_hot_slots, ordinal_entries, rank_levels,
    stored_vocabulary)
from clickframe.plans.common import CODED_CTE, coded
from clickframe.schema import MODE_FILL_COLUMNS, ONE_HOT_BLOCKS, ONE_HOT_ORDER, ORDINAL_FEATURES, TRAIN
from clickframe.session import stored_rows

# Columns numbered by index_categories: raw country and device text, merged browser code.
INDEXED_COLUMNS = ["category", "merchant", "countrycode", "devid", "browser_code"]


def filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded stacked rows with site, browser and device filled by their modes over both sides."""
    c = coded(spark, data_dir)
    return fill_values(c, learn_modes(c, MODE_FILL_COLUMNS))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of each indexed column over both sides, plus the extra index null takes."""
    counts = stored_rows(level_counts(coded(spark, data_dir), INDEXED_COLUMNS), "level_counts")
    vocab = rank_levels(counts).select("column_name", "level", "level_index", "rows")
    # Nulls aren't counted as levels, so a column without values gets its extra index too.
    extra = counts.groupBy("column_name").agg(F.count("level").cast("int").alias("level_index")).select(
        "column_name", F.lit(None).cast("string").alias("level"), "level_index", F.lit(0).cast("bigint").alias("rows"))
    return vocab.unionByName(extra)


def _sql_vocab(source: str, columns: list[str]) -> str:
    long = "\n    UNION ALL\n".join(
        f"    SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM {source}" for c in columns)
    return f"""
counts AS (
  SELECT column_name, level, count(*) AS rows FROM (
{long}
  ) GROUP BY column_name, level
),
vocab AS (
  SELECT column_name, level,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, level ASC) - 1 AS INTEGER) AS level_index, rows
  FROM counts WHERE level IS NOT NULL
),
sizes AS (SELECT column_name, CAST(count(level) AS INTEGER) AS k FROM counts GROUP BY column_name)"""


INDEX_CATEGORIES_SQL = "WITH" + CODED_CTE + "," + _sql_vocab("coded", INDEXED_COLUMNS) + """
SELECT column_name, level, level_index, rows FROM vocab
UNION ALL
SELECT column_name, NULL, k, 0 FROM sizes
"""


def reindex_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the first indices again by the same rule, exposing how tied levels get reordered."""
    counts = stored_rows(level_counts(coded(spark, data_dir), INDEXED_COLUMNS), "level_counts")
    first = rank_levels(counts)
    sizes = counts.groupBy("column_name").agg(F.count("level").cast("int").alias("k"))
    nulls = counts.where(F.col("level").isNull()).join(sizes, "column_name").select(
        "column_name", F.col("k").alias("first_index"), "rows")
    firsts = first.select("column_name", F.col("level_index").alias("first_index"), "rows").unionByName(nulls)
    return number(firsts, [F.col("rows").desc(), F.col("first_index").cast("string").asc()], "second_index").select(
        "column_name", "first_index", "second_index", "rows")


REINDEX_CATEGORIES_SQL = "WITH" + CODED_CTE + "," + _sql_vocab("coded", INDEXED_COLUMNS) + """,
firsts AS (
  SELECT column_name, level_index AS first_index, rows FROM vocab
  UNION ALL
  SELECT c.column_name, s.k, c.rows FROM counts c JOIN sizes s USING (column_name) WHERE c.level IS NULL
)
SELECT column_name, first_index,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, CAST(first_index AS VARCHAR) ASC) - 1 AS INTEGER)
         AS second_index, rows
FROM firsts
"""


def index_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's index of each indexed column, and the level that index maps back to."""
    c = coded(spark, data_dir)
    # Every level is in the vocabulary, so an index maps back to the row's own level, and the extra index to null.
    return index_rows(c, ["split", "id"], INDEXED_COLUMNS, *stored_vocabulary(c, INDEXED_COLUMNS)).withColumnRenamed(
        "level", "level_text").select("split", "id", "column_name", "level_index", "level_text")


INDEX_TO_STRING_SQL = "WITH" + CODED_CTE + "," + _sql_vocab("coded", INDEXED_COLUMNS) + ",\nrows_long AS (\n" + \
    "\n  UNION ALL\n".join(f"  SELECT split, id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM coded"
                           for c in INDEXED_COLUMNS) + """
)
SELECT r.split, r.id, r.column_name, coalesce(v.level_index, s.k) AS level_index, v.level AS level_text
FROM rows_long r
JOIN sizes s USING (column_name)
LEFT JOIN vocab v ON v.column_name = r.column_name AND v.level = r.level
"""


def one_hot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source column and level each one-hot slot stands for."""
    vocab, sizes = stored_vocabulary(filled(spark, data_dir), ONE_HOT_BLOCKS)
    offsets = one_hot_offsets(ONE_HOT_ORDER, sizes)
    numeric = spark.createDataFrame([(offsets[c], c, None) for c in ONE_HOT_ORDER if c not in sizes],
                                    "slot int, source string, level string")
    return numeric.unionByName(one_hot_slots(vocab, offsets, sizes).select("slot", F.col("column_name").alias("source"), "level"))


def _sql_filled_cte() -> str:
    return CODED_CTE + """,
modes AS (
  SELECT (SELECT siteid FROM coded WHERE siteid IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_site,
         (SELECT browser_code FROM coded WHERE browser_code IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_browser,
         (SELECT device_code FROM coded WHERE device_code IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_device
),
filled AS (
  SELECT split, id, coalesce(siteid, m_site) AS siteid, offerid, category, merchant,
         coalesce(browser_code, m_browser) AS browser_code, hour_of_day, minute_of_hour, hour_min, country_code,
         coalesce(device_code, m_device) AS device_code
  FROM coded, modes
)"""


def _sql_layout() -> str:
    order_cases = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(ONE_HOT_ORDER))
    numeric = " UNION ALL ".join(f"SELECT '{c}', NULL, 0, 1" for c in ONE_HOT_ORDER if c not in ONE_HOT_BLOCKS)
    return f"""
parts AS (
  SELECT column_name AS source, level, level_index, k - 1 AS width FROM vocab JOIN sizes USING (column_name)
  WHERE level_index < k - 1
  UNION ALL
  SELECT column_name, NULL, 0, 0 FROM sizes WHERE k <= 1
  UNION ALL {numeric}
),
widths AS (SELECT source, max(width) AS width FROM parts GROUP BY source),
offsets AS (
  SELECT source, sum(width) OVER (ORDER BY CASE source {order_cases} END) - width AS off FROM widths
),
layout AS (
  SELECT CAST(o.off + p.level_index AS INTEGER) AS slot, p.source, p.level
  FROM parts p JOIN offsets o USING (source) WHERE p.width > 0
)"""


ONE_HOT_LAYOUT_SQL = "WITH" + _sql_filled_cte() + "," + _sql_vocab("filled", ONE_HOT_BLOCKS) + "," + _sql_layout() + """
SELECT slot, source, level FROM layout
"""


def assemble_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-slot ordinal features of every row after the mode fill, as (row, slot, value) entries."""
    return ordinal_entries(filled(spark, data_dir), ["split", "id"], ORDINAL_FEATURES)


ASSEMBLE_ORDINAL_SQL = "WITH" + _sql_filled_cte() + "\n" + "UNION ALL\n".join(
    f"SELECT split, id, {i} AS slot, CAST({c} AS DOUBLE) AS value FROM filled WHERE {c} IS NOT NULL\n"
    for i, c in enumerate(ORDINAL_FEATURES))


def assemble_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero one-hot feature entries of every row after the mode fill."""
    f = filled(spark, data_dir)
    return one_hot_entries(f, ["split", "id"], ONE_HOT_ORDER, *stored_vocabulary(f, ONE_HOT_BLOCKS))


ASSEMBLE_ONE_HOT_SQL = "WITH" + _sql_filled_cte() + "," + _sql_vocab("filled", ONE_HOT_BLOCKS) + "," + _sql_layout() + \
    ",\nentries AS (\n" + "\n  UNION ALL\n".join(
        (f"  SELECT split, id, '{c}' AS source, CAST({c} AS VARCHAR) AS level, 1.0 AS value FROM filled"
         if c in ONE_HOT_BLOCKS else
         f"  SELECT split, id, '{c}' AS source, NULL AS level, CAST({c} AS DOUBLE) AS value FROM filled")
        for c in ONE_HOT_ORDER) + """
)
SELECT e.split, e.id, l.slot, CAST(e.value AS DOUBLE) AS value
FROM entries e JOIN layout l ON l.source = e.source AND l.level IS NOT DISTINCT FROM e.level
WHERE e.value IS NOT NULL AND e.value <> 0
"""

# A slot with at most this many distinct values is treated as categorical.
MAX_CATEGORIES = 10


def detect_categorical_slots(spark: SparkSession, data_dir: str, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Distinct non-null values of each ordinal slot over labelled rows, and whether it is categorical."""
    values = melt(filled(spark, data_dir).where(F.col("split") == TRAIN), [], ORDINAL_FEATURES, value_type="double")
    slot = F.array_position(F.array(*map(F.lit, ORDINAL_FEATURES)), F.col("column_name")) - 1
    per_slot = values.groupBy("column_name").agg(F.count_distinct("value").alias("distinct_values"))
    return per_slot.select(slot.cast("int").alias("slot"), "distinct_values",
                           (F.col("distinct_values") <= max_categories).alias("categorical"))


DETECT_CATEGORICAL_SLOTS_SQL = "WITH" + _sql_filled_cte() + "\n" + "UNION ALL\n".join(
    f"SELECT {i} AS slot, count(DISTINCT {c}) AS distinct_values, count(DISTINCT {c}) <= 10 AS categorical "
    f"FROM filled WHERE split = 'train'\n" for i, c in enumerate(ORDINAL_FEATURES))
