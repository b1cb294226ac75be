"""Approximate profiles stay within their stated error; feed validation handles odd lines."""

from pyspark.sql import functions as F

from clickframe.plans import sketches
from clickframe.plans.common import stacked
from clickframe.schema import FEED_SCHEMA
from clickframe.sources.feed import parse_feed


def test_approx_cardinality_within_five_percent(spark, medium):
    est = sketches.approx_cardinality(spark, medium)
    s = stacked(spark, medium).withColumn("day", F.to_date("datetime"))
    exact = s.groupBy("split", "day").agg(*[F.count_distinct(c).alias(c) for c in ["siteid", "offerid", "id"]]) \
        .unpivot(["split", "day"], ["siteid", "offerid", "id"], "column_name", "exact")
    got = {(r.split, r.day, r.column_name): r.approx_distinct for r in est.collect()}
    want = {(r.split, r.day, r.column_name): r.exact for r in exact.collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n and (got[key] == 0) == (n == 0)


def test_heavy_sites_have_the_promised_bounds(spark, medium):
    sites = stacked(spark, medium).where(F.col("siteid").isNotNull())
    n = sites.count()
    exact = {r.siteid: r[1] for r in sites.groupBy("siteid").count().collect()}
    got = {r.siteid: r.est_rows for r in sketches.approx_heavy_sites(spark, medium).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.005 * n and abs(exact[s] - e) <= 0.001 * n for s, e in got.items())


def test_site_volume_quantiles_within_rank_error(spark, medium):
    per_site = stacked(spark, medium).where(F.col("siteid").isNotNull()).groupBy("split", "siteid").count()
    counts = {}
    for r in per_site.collect():
        counts.setdefault(r.split, []).append(r[2])
    for r in sketches.approx_site_volume_quantiles(spark, medium).collect():
        c = sorted(counts[r.split])
        n = len(c)
        if r.q == 1.0:
            assert r.value == c[-1]
        else:
            ranks = [i + 1 for i, v in enumerate(c) if v == r.value]
            assert ranks and min(abs(k - r.q * n) for k in ranks) <= max(0.01 * n, 1)


def test_feed_rules_on_odd_lines(spark):
    header = "ID,datetime,siteid,offerid,category,merchant,countrycode,browserid,devid,click"
    f = "landing/labeled/2026-05-04/a.csv"
    g = "landing/labeled/2026-05-04/b.csv"
    # Made-up landed lines covering each rejection reason.
    lines = [
        (f, 1, "﻿" + header.upper() + "\r"),
        (f, 2, 'X1,2026-05-04 10:00:00.5,1,2,3,4,a,"Edge",Mobile,1\r'),
        (f, 3, "\r"),
        (f, 4, "X2,2026-05-04 10:00:00,1,2,3,4,a,Edge,Mobile"),
        (f, 5, ",2026-05-04 10:00:00,1,2,3,4,a,Edge,Mobile,0"),
        (f, 6, "X3,2026-02-30 10:00:00,1,2,3,4,a,Edge,Mobile,0"),
        (f, 7, "X4,2026-05-04 10:00:00,1x,2,3,4,a,Edge,Mobile,0"),
        (f, 8, "X5,2026-05-04 10:00:00,1,2,3,4,a,Edge,Mobile,2"),
        (f, 9, "X6,,,+2,-3,4,,,,0"),
        (g, 1, "ID,siteid,datetime,offerid,category,merchant,countrycode,browserid,devid,click"),
        (g, 2, "X7,2026-05-04 10:00:00,1,2,3,4,a,Edge,Mobile,0"),
    ]
    parsed = parse_feed(spark.createDataFrame(lines, FEED_SCHEMA), "labeled")
    got = {(r.file_name, r.line_no): r for r in parsed.collect()}
    assert (f, 3) not in got
    assert got[(f, 2)].reason is None and got[(f, 2)].browserid == "Edge"
    assert got[(f, 2)].datetime.microsecond == 500000
    assert [got[(f, i)].reason for i in (4, 5, 6, 7, 8)] == [
        "field_count", "missing_id", "bad_timestamp", "bad_number", "bad_label"]
    ok = got[(f, 9)]
    assert ok.reason is None and ok.datetime is None and ok.siteid is None and ok.offerid == 2 and ok.category == -3
    assert got[(g, 2)].reason == "header"
