"""Schemas, codes and feature layouts of ad-impression tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns shared by labelled and unlabelled impressions, in table order.
IMPRESSION_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("siteid", T.LongType()),
    T.StructField("offerid", T.LongType()),
    T.StructField("category", T.LongType()),
    T.StructField("merchant", T.LongType()),
    T.StructField("countrycode", T.StringType()),
    T.StructField("browserid", T.StringType()),
    T.StructField("devid", T.StringType()),
]
UNLABELED_SCHEMA = T.StructType(IMPRESSION_FIELDS)
LABELED_SCHEMA = T.StructType(IMPRESSION_FIELDS + [T.StructField("click", T.IntegerType())])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])
RECODE_RULES_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("code", T.IntegerType()),
])
FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "labeled_impressions": LABELED_SCHEMA,
    "unlabeled_impressions": UNLABELED_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "recode_rules": RECODE_RULES_SCHEMA,
    "impression_feed": FEED_SCHEMA,
}

IMPRESSION_COLUMNS = [f.name for f in IMPRESSION_FIELDS]
LABELED_COLUMNS = IMPRESSION_COLUMNS + ["click"]
# Stacked table: a side tag first, then the labelled columns (click null on the test side).
STACKED_COLUMNS = ["split"] + LABELED_COLUMNS

TRAIN, TEST = "train", "test"

# Raw text columns that recode to integer codes, and the code column each one yields.
CODE_COLUMNS = {"browserid": "browser_code", "countrycode": "country_code", "devid": "device_code"}

# Categorical input columns profiled by frequency tables.
CATEGORICAL_COLUMNS = ["siteid", "offerid", "category", "merchant", "countrycode", "browserid", "devid"]

# Fixed fill values: site 3696590, browser code 2 (Firefox) and device code 1 (Mobile).
FILL_CONSTANTS = {"siteid": 3696590, "browser_code": 2, "device_code": 1}

# Columns whose missing values are imputed with a learned mode.
MODE_FILL_COLUMNS = ["siteid", "browser_code", "device_code"]

# Ten ordinal features, in vector slot order.
ORDINAL_FEATURES = [
    "siteid", "offerid", "category", "merchant", "browser_code",
    "hour_of_day", "minute_of_hour", "hour_min", "country_code", "device_code",
]

# One-hot layout: numeric columns keep one slot, block columns become one-hot blocks.
ONE_HOT_ORDER = [
    "siteid", "offerid", "category", "merchant", "country_code", "browser_code",
    "hour_of_day", "minute_of_hour", "hour_min", "device_code",
]
ONE_HOT_BLOCKS = ["category", "merchant", "country_code", "browser_code", "device_code"]

# Default submission run of the stored model scores.
SUBMISSION_RUN = 2026051601

STACKED_SCHEMA = T.StructType([T.StructField("split", T.StringType())] + list(LABELED_SCHEMA.fields))
