"""Per-site history features: what each site showed and earned before an impression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickframe.operators.history import site_history
from clickframe.plans.common import STACKED_CTE, stacked


def site_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides stacked, each row with its site's earlier impressions, clicks and time gap."""
    out = site_history(stacked(spark, data_dir))
    return out.select("split", "id", "siteid", "datetime", "prior_impressions", "prior_clicks", "seconds_since_prev")


SITE_HISTORY_FEATURES_SQL = "WITH" + STACKED_CTE + """,
instants AS (
  SELECT siteid, datetime, count(*) AS n, sum(coalesce(click, 0)) AS clicks FROM stacked
  WHERE siteid IS NOT NULL AND datetime IS NOT NULL GROUP BY siteid, datetime
),
history AS (
  SELECT siteid, datetime,
         CAST(coalesce(sum(n) OVER w, 0) AS BIGINT) AS prior_impressions,
         CAST(coalesce(sum(clicks) OVER w, 0) AS BIGINT) AS prior_clicks,
         CAST(epoch_us(datetime) - epoch_us(lag(datetime) OVER (PARTITION BY siteid ORDER BY datetime)) AS DOUBLE) / 1000000
           AS seconds_since_prev
  FROM instants
  WINDOW w AS (PARTITION BY siteid ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT s.split, s.id, s.siteid, s.datetime, h.prior_impressions, h.prior_clicks, h.seconds_since_prev
FROM stacked s LEFT JOIN history h ON h.siteid = s.siteid AND h.datetime = s.datetime
"""
