"""Inputs shared by the jobs: the stacked table, with codes and time parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.functions import add_time_parts, with_codes
from clickframe.operators.stacking import stack_sides
from clickframe.sources import tables


def stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_sides(tables.labeled(spark, data_dir), tables.unlabeled(spark, data_dir))


def coded(spark: SparkSession, data_dir: str, df: DataFrame | None = None) -> DataFrame:
    """Stacked rows (or ``df``) with browser/country/device codes and time parts added."""
    base = stacked(spark, data_dir) if df is None else df
    return add_time_parts(with_codes(base, tables.recode_rules(spark, data_dir)))


# The stacked table as SQL: both sides with a side tag, the test side with a null click.
STACKED_CTE = """
stacked AS (
  SELECT 'train' AS split, id, datetime, siteid, offerid, category, merchant, countrycode, browserid, devid, click
  FROM labeled_impressions
  UNION ALL
  SELECT 'test' AS split, id, datetime, siteid, offerid, category, merchant, countrycode, browserid, devid,
         CAST(NULL AS INTEGER) AS click
  FROM unlabeled_impressions
)"""

# Stacked rows with exact-match codes from recode_rules and the three time parts.
CODED_CTE = STACKED_CTE + """,
coded AS (
  SELECT s.*, b.code AS browser_code, c.code AS country_code, d.code AS device_code,
         CAST(hour(s.datetime) AS INTEGER) AS hour_of_day,
         CAST(minute(s.datetime) AS INTEGER) AS minute_of_hour,
         CAST(hour(s.datetime) * 60 + minute(s.datetime) AS INTEGER) AS hour_min
  FROM stacked s
  LEFT JOIN (SELECT DISTINCT raw_value, code FROM recode_rules WHERE field = 'browserid') b ON b.raw_value = s.browserid
  LEFT JOIN (SELECT DISTINCT raw_value, code FROM recode_rules WHERE field = 'countrycode') c ON c.raw_value = s.countrycode
  LEFT JOIN (SELECT DISTINCT raw_value, code FROM recode_rules WHERE field = 'devid') d ON d.raw_value = s.devid
)"""
