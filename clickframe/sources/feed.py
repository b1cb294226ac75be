"""Landed CSV lines to typed impressions, with a reason for every rejected line.

The feed holds one row per text line of each landed file (file name, line number,
text).  Validation is expressed with native column functions, so it runs inside
whole-stage codegen; the only shuffle is the join of each data line to its file's
header verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.schema import IMPRESSION_COLUMNS, LABELED_COLUMNS

LABELED_PREFIX = "landing/labeled/"
UNLABELED_PREFIX = "landing/unlabeled/"
# Header names of the landed files, compared case-insensitively.
HEADERS = {
    "labeled": "ID,datetime,siteid,offerid,category,merchant,countrycode,browserid,devid,click",
    "unlabeled": "ID,datetime,siteid,offerid,category,merchant,countrycode,browserid,devid",
}
PREFIXES = {"labeled": LABELED_PREFIX, "unlabeled": UNLABELED_PREFIX}
# Reasons a data line is rejected, in the order they are checked.
REASONS = ["header", "field_count", "missing_id", "bad_timestamp", "bad_number", "bad_label"]

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_COLUMNS = ["siteid", "offerid", "category", "merchant"]
BOM = "﻿"


def _strip(lines: DataFrame) -> DataFrame:
    """Add ``_clean``: the line without one trailing carriage return, and on line 1 without a BOM."""
    no_cr = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    first_bom = (F.col("line_no") == 1) & F.col("_no_cr").startswith(BOM)
    return (lines.withColumn("_no_cr", no_cr)
            .withColumn("_clean", F.when(first_bom, F.expr("substring(_no_cr, 2)")).otherwise(F.col("_no_cr")))
            .drop("_no_cr"))


def _field(i: int) -> Column:
    """Field ``i`` of the split line (null past the end); a field wrapped in double quotes loses them."""
    f = F.get(F.col("_fields"), i)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.when(quoted, F.expr(f"substring(get(_fields, {i}), 2, length(get(_fields, {i})) - 2)")).otherwise(f)


def header_verdicts(feed: DataFrame) -> DataFrame:
    """``(file_name, header_ok)`` for the header line of every landed file of either kind."""
    first = _strip(feed.where(F.col("line_no") == 1))
    ok = F.lit(None).cast("boolean")
    for kind, prefix in PREFIXES.items():
        ok = F.when(F.col("file_name").startswith(prefix), F.lower("_clean") == HEADERS[kind].lower()).otherwise(ok)
    return first.select("file_name", ok.alias("header_ok")).where(F.col("header_ok").isNotNull())


def data_lines(feed: DataFrame) -> DataFrame:
    """Raw data lines (after line 1) of landed files of either kind that are not empty after stripping."""
    known = F.lit(False)
    for prefix in PREFIXES.values():
        known = known | F.col("file_name").startswith(prefix)
    lines = _strip(feed.where((F.col("line_no") > 1) & known))
    return lines.where(F.col("_clean") != "").select("file_name", "line_no", "line")


def parse_feed(feed: DataFrame, kind: str, headers: DataFrame | None = None) -> DataFrame:
    """Validate the data lines of one kind of landed file ('labeled' or 'unlabeled').

    ``headers`` gives each file's header verdict (by default, from the line-1 rows of
    ``feed`` itself).  Returns one row per data line that is not empty after stripping:
    ``file_name``, ``line_no``, the original ``line``, ``reason`` (null when good) and
    the typed columns.
    """
    columns = LABELED_COLUMNS if kind == "labeled" else IMPRESSION_COLUMNS
    if headers is None:
        headers = header_verdicts(feed)
    headers = headers.select(F.col("file_name").alias("_hfile"), F.col("header_ok").alias("_header_ok"))
    data = _strip(data_lines(feed).where(F.col("file_name").startswith(PREFIXES[kind])))
    data = data.join(headers, data["file_name"] == headers["_hfile"], "left").drop("_hfile")
    data = data.withColumn("_fields", F.split("_clean", ",", -1))
    raw = {name: _field(i) for i, name in enumerate(columns)}
    data = data.withColumns({f"_r_{k}": v for k, v in raw.items()})

    return typed_records(data, columns, F.size("_fields") == len(columns), ["file_name", "line_no", "line"])


def typed_records(data: DataFrame, columns: Sequence[str], right_count: Column, kept: Sequence[str]) -> DataFrame:
    """The ``kept`` columns, ``reason`` (null when good) and the typed ``columns`` of every record.

    ``data`` has the text of each field in ``_r_<column>`` and its file's header verdict in ``_header_ok``.
    """
    def present(name: str) -> Column:
        return F.col(f"_r_{name}") != ""

    ts = F.col("_r_datetime")
    good_ts = ~present("datetime") | (ts.rlike(TIMESTAMP_PATTERN) & F.expr("try_cast(_r_datetime AS TIMESTAMP_NTZ)").isNotNull())
    good_numbers = reduce(lambda a, b: a & b, [
        ~present(c) | (F.col(f"_r_{c}").rlike(INTEGER_PATTERN) & F.expr(f"try_cast(_r_{c} AS BIGINT)").isNotNull())
        for c in NUMBER_COLUMNS])
    reason = (F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), "header")
              .when(~right_count, "field_count")
              .when(~present("id"), "missing_id")
              .when(~good_ts, "bad_timestamp")
              .when(~good_numbers, "bad_number"))
    if "click" in columns:
        reason = reason.when(~F.col("_r_click").isin("0", "1"), "bad_label")

    def typed(name: str) -> Column:
        value = F.when(present(name), F.col(f"_r_{name}"))
        if name == "datetime":
            return F.expr("try_cast(_r_datetime AS TIMESTAMP_NTZ)").alias(name)
        if name in NUMBER_COLUMNS:
            return F.expr(f"try_cast(_r_{name} AS BIGINT)").alias(name)
        if name == "click":
            return F.expr("try_cast(_r_click AS INT)").alias(name)
        return value.alias(name)

    return data.select(*kept, reason.alias("reason"), *[typed(c) for c in columns])


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
