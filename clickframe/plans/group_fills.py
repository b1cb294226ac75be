"""Fill missing codes from rows of the same site or merchant, and measure how well that works."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickframe.functions import hash_fold
from clickframe.operators.group_modes import group_counts, group_modes, modes_without_fold
from clickframe.plans.common import CODED_CTE, coded
from clickframe.schema import CODE_COLUMNS, FILL_CONSTANTS, MODE_FILL_COLUMNS
from clickframe.session import run_dir, stored_rows

CODES = list(CODE_COLUMNS.values())
FOLDS = 3


def missing_fills(counts: DataFrame) -> DataFrame:
    """``siteid, merchant, column_name, rows, level, code`` for every kind of row with a missing code."""
    missing = counts.where(F.col("value").isNull()).drop("value")
    found = (missing.join(group_modes(counts, ["siteid"], "site"), ["column_name", "siteid"], "left")
             .join(group_modes(counts, ["merchant"], "by_merchant"), ["column_name", "merchant"], "left")
             .join(group_modes(counts, [], "overall"), "column_name", "left"))
    level = (F.when(F.col("site").isNotNull(), "site").when(F.col("by_merchant").isNotNull(), "merchant")
             .when(F.col("overall").isNotNull(), "overall").otherwise("none"))
    return found.select("siteid", "merchant", "column_name", "rows", level.alias("level"),
                        F.coalesce("site", "by_merchant", "overall").cast("int").alias("code"))


def fill_codes(rows: DataFrame, fills: DataFrame) -> DataFrame:
    """Rows with their missing codes filled; known codes stay.

    Rows are joined on site and merchant together, so neither a busy site nor the rows without one meet in one task.
    """
    per_kind = fills.groupBy(F.col("siteid").alias("_site"), F.col("merchant").alias("_merchant")).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("code"))).alias(f"_{c}") for c in CODES])
    same = F.col("siteid").eqNullSafe(F.col("_site")) & F.col("merchant").eqNullSafe(F.col("_merchant"))
    joined = rows.join(per_kind, same, "left")
    return joined.select(*[F.coalesce(c, f"_{c}").alias(c) if c in CODES else F.col(c) for c in rows.columns])


def impute_by_group_rollup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """How many missing codes the commonest value of the site, the merchant and all rows fill, by code.

    The impressions of both sides with their codes filled are written to ``target``.
    """
    rows = coded(spark, data_dir)
    fills = stored_rows(missing_fills(stored_rows(group_counts(rows, CODES, ["siteid", "merchant"]), "group_counts")), "group_fills")
    fill_codes(rows, fills).write.partitionBy("split").parquet(target or f"{run_dir(spark, 'impute_by_group_rollup')}/filled")
    per_code = fills.groupBy("column_name", "level", "code").agg(F.sum("rows").alias("rows"))
    return per_code.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("column_name")))


def _long_sql(columns: list[str], extra: str = "") -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS BIGINT) AS value, siteid, merchant{extra} FROM coded" for c in columns)


def _mode_sql(keys: str) -> str:
    known = " AND ".join(f"{k} IS NOT NULL" for k in ["value", *filter(None, keys.split(", "))])
    columns = ", ".join(filter(None, ["column_name", keys]))
    return f"""(SELECT {columns}, value AS mode FROM (
    SELECT {columns}, value, row_number() OVER (PARTITION BY {columns} ORDER BY count(*) DESC, value) AS place
    FROM long WHERE {known} GROUP BY {columns}, value) WHERE place = 1)"""


IMPUTE_BY_GROUP_ROLLUP_SQL = "WITH" + CODED_CTE + f""",
long AS ({_long_sql(CODES)}),
filled AS (
  SELECT l.column_name, coalesce(s.mode, m.mode, o.mode) AS code,
         CASE WHEN s.mode IS NOT NULL THEN 'site' WHEN m.mode IS NOT NULL THEN 'merchant'
              WHEN o.mode IS NOT NULL THEN 'overall' ELSE 'none' END AS level
  FROM long l LEFT JOIN {_mode_sql("siteid")} s ON s.column_name = l.column_name AND s.siteid = l.siteid
  LEFT JOIN {_mode_sql("merchant")} m ON m.column_name = l.column_name AND m.merchant = l.merchant
  LEFT JOIN {_mode_sql("")} o ON o.column_name = l.column_name
  WHERE l.value IS NULL
)
SELECT column_name, level, CAST(code AS INTEGER) AS code, count(*) AS rows,
       CAST(count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS DOUBLE) AS share
FROM filled GROUP BY column_name, level, code
"""


def fill_method_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often four ways of filling restore a known site, browser or device that is hidden from them.

    A row's guess comes from the rows of other folds, so its own id never takes part in it.
    """
    rows = coded(spark, data_dir).withColumn("fold", F.coalesce(hash_fold("id", FOLDS), F.lit(0)))
    counts = stored_rows(group_counts(rows, MODE_FILL_COLUMNS, ["siteid", "merchant", "fold"]).dropna(subset=["value"]), "fold_counts")
    guessed = (counts.join(modes_without_fold(counts, [], FOLDS, "mode"), ["column_name", "fold"], "left")
               .join(modes_without_fold(counts, ["merchant"], FOLDS, "by_merchant"), ["column_name", "merchant", "fold"], "left")
               .join(modes_without_fold(counts, ["siteid"], FOLDS, "by_site"), ["column_name", "siteid", "fold"], "left"))
    constant = reduce(lambda other, c: F.when(F.col("column_name") == c, F.lit(FILL_CONSTANTS[c])).otherwise(other),
                      MODE_FILL_COLUMNS, F.lit(None))
    guesses = {"constant": constant, "mode": F.col("mode"), "merchant": F.coalesce("by_merchant", "mode"),
               "site": F.coalesce("by_site", "mode")}
    per_method = guessed.select("column_name", "rows", F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), F.coalesce(g == F.col("value"), F.lit(False)).alias("right")) for m, g in guesses.items()])))
    found = per_method.select("column_name", "method", F.col("rows").alias("known"), F.when(F.col("right"), F.col("rows")).otherwise(0).alias("restored"))
    # Columns without any known value have their rows too.
    every = spark.createDataFrame([(c, m, 0, 0) for c in MODE_FILL_COLUMNS for m in guesses], found.schema)
    return (found.unionByName(every).where("NOT (column_name = 'siteid' AND method = 'site')").groupBy("column_name", "method")
            .agg(F.sum("known").alias("known"), F.sum("restored").alias("restored"))
            .withColumn("accuracy", F.when(F.col("known") > 0, F.col("restored") / F.col("known"))))


def _fold_mode_sql(keys: str) -> str:
    """Modes of the rows outside each fold, by comparing every fold with all rows."""
    known = "".join(f" AND {k} IS NOT NULL" for k in filter(None, [keys]))
    columns = ", ".join(filter(None, ["column_name", "f.fold", keys]))
    return f"""(SELECT * FROM (
    SELECT {columns}, value AS mode, row_number() OVER (PARTITION BY {columns} ORDER BY count(*) DESC, value) AS place
    FROM long l JOIN (VALUES (0), (1), (2)) f(fold) ON l.fold <> f.fold WHERE value IS NOT NULL{known}
    GROUP BY {columns}, value) WHERE place = 1)"""


FILL_METHOD_ACCURACY_SQL = "WITH" + CODED_CTE + f""",
long AS ({_long_sql(MODE_FILL_COLUMNS, ", CAST(concat('0x', substr(md5(id), 1, 8)) AS BIGINT) % 3 AS fold")}),
guessed AS (
  SELECT l.column_name, l.value, c.guess AS constant, o.mode, coalesce(m.mode, o.mode) AS merchant, coalesce(s.mode, o.mode) AS site
  FROM long l JOIN (VALUES ('siteid', 3696590), ('browser_code', 2), ('device_code', 1)) c(column_name, guess) USING (column_name)
  LEFT JOIN {_fold_mode_sql("")} o ON o.column_name = l.column_name AND o.fold = l.fold
  LEFT JOIN {_fold_mode_sql("merchant")} m ON m.column_name = l.column_name AND m.fold = l.fold AND m.merchant = l.merchant
  LEFT JOIN {_fold_mode_sql("siteid")} s ON s.column_name = l.column_name AND s.fold = l.fold AND s.siteid = l.siteid
),
methods AS (
""" + " UNION ALL ".join(f"""
  SELECT column_name, '{m}' AS method, count(value) AS known, count(*) FILTER (WHERE {m} = value) AS restored
  FROM guessed GROUP BY column_name""" for m in ("constant", "mode", "merchant", "site")) + """
)
SELECT *, CASE WHEN known > 0 THEN CAST(restored / known AS DOUBLE) END AS accuracy
FROM methods WHERE NOT (column_name = 'siteid' AND method = 'site')
"""
