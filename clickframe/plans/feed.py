"""Feed jobs: load landed CSV lines into typed impressions and report rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.schema import IMPRESSION_COLUMNS, LABELED_COLUMNS
from clickframe.session import run_dir, stored_rows
from clickframe.sources import tables
from clickframe.sources.feed import HEADERS, PREFIXES, header_verdicts, parse_feed, rejected_rows


def load_feed(spark: SparkSession, data_dir: str, kind: str, target: str | None = None) -> DataFrame:
    """Validate one kind of landed file and store every checked line in one pass.

    The output table is partitioned by ``status``: 'good' holds the typed rows, and
    'rejected' the quarantined lines with their reason.  Returns the good rows.
    """
    feed = tables.impression_feed(spark, data_dir)
    parsed = parse_feed(feed, kind, stored_rows(header_verdicts(feed), "feed_headers"))
    status = F.when(F.col("reason").isNull(), "good").otherwise("rejected")
    path = target or f"{run_dir(spark, f'load_{kind}_feed')}/checked"
    checked = parsed.withColumn("status", status)
    checked.write.mode("errorifexists").partitionBy("status").parquet(path)
    columns = LABELED_COLUMNS if kind == "labeled" else IMPRESSION_COLUMNS
    return spark.read.schema(checked.schema).parquet(path).where(F.col("status") == "good").select("file_name", "line_no", *columns)


def load_labeled_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed labelled impressions from the good lines of landed labelled files."""
    return load_feed(spark, data_dir, "labeled")


def load_unlabeled_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed unlabelled impressions from the good lines of landed unlabelled files."""
    return load_feed(spark, data_dir, "unlabeled")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed data line that fails validation, with the first reason it fails."""
    feed = tables.impression_feed(spark, data_dir)
    headers = stored_rows(header_verdicts(feed), "feed_headers")
    return rejected_rows(parse_feed(feed, "labeled", headers)).unionByName(rejected_rows(parse_feed(feed, "unlabeled", headers)))


def _feed_sql(kind: str) -> str:
    cols = LABELED_COLUMNS if kind == "labeled" else IMPRESSION_COLUMNS
    n = len(cols)
    fields = ",\n".join(
        f"    CASE WHEN f[{i + 1}] LIKE '\"%\"' AND length(f[{i + 1}]) >= 2 THEN f[{i + 1}][2:-2] ELSE f[{i + 1}] END AS r_{c}"
        for i, c in enumerate(cols))
    number_ok = " AND ".join(
        f"(r_{c} = '' OR (regexp_full_match(r_{c}, '[+-]?[0-9]+') AND try_cast(r_{c} AS BIGINT) IS NOT NULL))"
        for c in ["siteid", "offerid", "category", "merchant"])
    label = "WHEN r_click NOT IN ('0', '1') THEN 'bad_label'" if kind == "labeled" else ""
    typed = ", ".join(
        {"datetime": "try_cast(r_datetime AS TIMESTAMP) AS datetime",
         "siteid": "try_cast(r_siteid AS BIGINT) AS siteid", "offerid": "try_cast(r_offerid AS BIGINT) AS offerid",
         "category": "try_cast(r_category AS BIGINT) AS category",
         "merchant": "try_cast(r_merchant AS BIGINT) AS merchant",
         "click": "CAST(r_click AS INTEGER) AS click"}.get(c, f"nullif(r_{c}, '') AS {c}") for c in cols)
    return f"""
WITH lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 AND starts_with(nocr, chr(65279)) THEN nocr[2:] ELSE nocr END AS clean
  FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS nocr FROM impression_feed
        WHERE starts_with(file_name, '{PREFIXES[kind]}'))
),
headers AS (SELECT file_name, lower(clean) = lower('{HEADERS[kind]}') AS header_ok FROM lines WHERE line_no = 1),
data AS (
  SELECT l.file_name, l.line_no, l.line, h.header_ok, string_split(l.clean, ',') AS f
  FROM lines l LEFT JOIN headers h USING (file_name)
  WHERE l.line_no > 1 AND l.clean <> ''
),
fields AS (
  SELECT file_name, line_no, line, header_ok, len(f) AS n,
{fields}
  FROM data
),
checked AS (
  SELECT *,
    CASE WHEN NOT coalesce(header_ok, false) THEN 'header'
         WHEN n <> {n} THEN 'field_count'
         WHEN r_id = '' THEN 'missing_id'
         WHEN NOT (r_datetime = '' OR (regexp_full_match(r_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                                      AND try_cast(r_datetime AS TIMESTAMP) IS NOT NULL)) THEN 'bad_timestamp'
         WHEN NOT ({number_ok}) THEN 'bad_number'
         {label}
    END AS reason
  FROM fields
)"""


LOAD_LABELED_FEED_SQL = _feed_sql("labeled") + "\nSELECT file_name, line_no, " + ", ".join(
    {"datetime": "try_cast(r_datetime AS TIMESTAMP) AS datetime", "click": "CAST(r_click AS INTEGER) AS click"}.get(
        c, f"try_cast(r_{c} AS BIGINT) AS {c}" if c in ("siteid", "offerid", "category", "merchant")
        else f"nullif(r_{c}, '') AS {c}") for c in LABELED_COLUMNS) + "\nFROM checked WHERE reason IS NULL\n"

LOAD_UNLABELED_FEED_SQL = _feed_sql("unlabeled") + "\nSELECT file_name, line_no, " + ", ".join(
    {"datetime": "try_cast(r_datetime AS TIMESTAMP) AS datetime"}.get(
        c, f"try_cast(r_{c} AS BIGINT) AS {c}" if c in ("siteid", "offerid", "category", "merchant")
        else f"nullif(r_{c}, '') AS {c}") for c in IMPRESSION_COLUMNS) + "\nFROM checked WHERE reason IS NULL\n"

FEED_REJECTS_SQL = "SELECT * FROM (" + _feed_sql("labeled") + \
    "\nSELECT file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL\n) UNION ALL SELECT * FROM (" + \
    _feed_sql("unlabeled") + "\nSELECT file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL\n)"
