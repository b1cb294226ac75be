"""Missing-value jobs: constant fills, learned modes, per-site modes and completeness audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.operators.profile import column_modes, fill_values, learn_modes
from clickframe.plans.common import CODED_CTE, coded
from clickframe.schema import FILL_CONSTANTS, MODE_FILL_COLUMNS, ORDINAL_FEATURES
from clickframe.session import stored_rows


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing site, browser code and device code with the fixed constants."""
    filled = fill_values(coded(spark, data_dir), FILL_CONSTANTS)
    return filled.select("split", "id", "siteid", "browser_code", "device_code")


FILL_CONSTANTS_SQL = "WITH" + CODED_CTE + """
SELECT split, id, coalesce(siteid, 3696590) AS siteid, coalesce(browser_code, 2) AS browser_code,
       coalesce(device_code, 1) AS device_code
FROM coded
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest non-null value of site, browser code and device code over both sides."""
    return column_modes(coded(spark, data_dir), MODE_FILL_COLUMNS)


def _mode_sql(column: str) -> str:
    return (f"SELECT '{column}' AS column_name, CAST(v AS BIGINT) AS mode, n AS rows FROM "
            f"(SELECT {column} AS v, count(*) AS n FROM coded WHERE {column} IS NOT NULL GROUP BY 1 "
            f"ORDER BY n DESC, v ASC LIMIT 1)")


IMPUTE_MODE_SQL = "WITH" + CODED_CTE + "\n" + "\nUNION ALL\n".join(_mode_sql(c) for c in MODE_FILL_COLUMNS) + "\n"


def impute_device_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a missing device code with its site's commonest code, else the overall commonest.

    Only rows that lack a code and have a site are joined with the modes, one row per site.  These are stored
    first, so Spark knows their size: it broadcasts them when small, and otherwise splits a hot site.
    """
    c = coded(spark, data_dir)
    known = c.where(F.col("siteid").isNotNull() & F.col("device_code").isNotNull())
    site_modes = (known.groupBy("siteid", "device_code").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("siteid").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("device_code").alias("code")))
                                         .alias("_best"))
                  .select("siteid", F.col("_best.code").alias("site_mode")))
    site_modes = stored_rows(site_modes, "site_modes")
    overall = column_modes(c, ["device_code"]).select("mode").scalar()
    lacking = F.col("device_code").isNull() & F.col("siteid").isNotNull()
    out = c.where(lacking).join(site_modes, on="siteid", how="left").unionByName(
        c.where(~lacking).withColumn("site_mode", F.lit(None).cast("int")))
    device = F.coalesce(F.col("device_code"), F.col("site_mode"), overall.cast("int"))
    return out.select("split", "id", "siteid", device.alias("device_code"))


IMPUTE_DEVICE_BY_SITE_SQL = "WITH" + CODED_CTE + """,
site_counts AS (
  SELECT siteid, device_code, count(*) AS n FROM coded
  WHERE siteid IS NOT NULL AND device_code IS NOT NULL GROUP BY siteid, device_code
),
site_modes AS (
  SELECT siteid, device_code AS site_mode FROM (
    SELECT *, row_number() OVER (PARTITION BY siteid ORDER BY n DESC, device_code ASC) AS r FROM site_counts
  ) WHERE r = 1
),
overall AS (
  SELECT device_code AS mode FROM coded WHERE device_code IS NOT NULL
  GROUP BY device_code ORDER BY count(*) DESC, device_code ASC LIMIT 1
)
SELECT c.split, c.id, c.siteid, coalesce(c.device_code, m.site_mode, (SELECT mode FROM overall)) AS device_code
FROM coded c LEFT JOIN site_modes m ON m.siteid = c.siteid
"""


def _all_present(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose ten ordinal features are all present, before any filling."""
    return coded(spark, data_dir).where(_all_present(ORDINAL_FEATURES)).select("split", "id")


_ALL_PRESENT_SQL = " AND ".join(f"{c} IS NOT NULL" for c in ORDINAL_FEATURES)
COMPLETE_ROWS_SQL = "WITH" + CODED_CTE + f"\nSELECT split, id FROM coded WHERE {_ALL_PRESENT_SQL}\n"


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows per side before ('raw') and after ('filled') the mode fill, and the share lost."""
    c = coded(spark, data_dir)
    modes = learn_modes(c, MODE_FILL_COLUMNS)
    flagged = c.withColumn("_raw", _all_present(ORDINAL_FEATURES))
    flagged = fill_values(flagged, modes).withColumn("_filled", _all_present(ORDINAL_FEATURES))
    per_side = flagged.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_raw").alias("raw"),
                                            F.count_if("_filled").alias("filled"))
    long = per_side.unpivot(["split", "rows"], ["raw", "filled"], "stage", "complete_rows")
    return long.select("split", "stage", "rows", "complete_rows",
                       (1 - F.col("complete_rows") / F.col("rows")).alias("lost_share"))


COMPLETENESS_AUDIT_SQL = "WITH" + CODED_CTE + """,
modes AS (
  SELECT (SELECT siteid FROM coded WHERE siteid IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_site,
         (SELECT browser_code FROM coded WHERE browser_code IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_browser,
         (SELECT device_code FROM coded WHERE device_code IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_device
),
filled AS (
  SELECT split, """ + _ALL_PRESENT_SQL + """ AS raw_ok,
         coalesce(siteid, m_site) IS NOT NULL AND offerid IS NOT NULL AND category IS NOT NULL AND merchant IS NOT NULL
         AND coalesce(browser_code, m_browser) IS NOT NULL AND hour_of_day IS NOT NULL AND minute_of_hour IS NOT NULL
         AND hour_min IS NOT NULL AND country_code IS NOT NULL AND coalesce(device_code, m_device) IS NOT NULL AS filled_ok
  FROM coded, modes
)
SELECT split, 'raw' AS stage, count(*) AS rows, count(*) FILTER (WHERE raw_ok) AS complete_rows,
       1 - (count(*) FILTER (WHERE raw_ok)) / count(*) AS lost_share
FROM filled GROUP BY split
UNION ALL
SELECT split, 'filled', count(*), count(*) FILTER (WHERE filled_ok), 1 - (count(*) FILTER (WHERE filled_ok)) / count(*)
FROM filled GROUP BY split
"""
