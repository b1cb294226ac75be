"""Streaming jobs stopped and restarted on growing input equal the batch answers."""

import tempfile

from pyspark.sql import functions as F

from clickframe.plans import feed as feed_jobs
from clickframe.plans.models import ordinal_model
from clickframe.sources import tables
from clickframe.streaming import dedupe, feed_ingest, hourly_counts, scoring
from clickframe.streaming.common import run_until_caught_up, table_stream


def land_in_parts(df, folder, parts, by=None):
    """Yield steps that each land one more Parquet file of ``df``'s rows.

    Rows are cut by their position in the source file (arrival order), or with ``by`` by
    a hash of that column, so that all rows sharing its value land together.
    """
    if by is not None:
        tagged = df.withColumn("_k", F.abs(F.hash(by)) % parts)
    else:
        n = df.count()
        tagged = df.withColumn("_k", F.floor(F.col("_metadata.row_index") * parts / n))
    for k in range(parts):
        part = tagged.where(F.col("_k") == k).drop("_k")
        yield lambda part=part, k=k: part.coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


def test_feed_ingest_survives_restarts(spark, small):
    root = tempfile.mkdtemp(prefix="ingest-")
    feed = tables.impression_feed(spark, small)
    landing = f"{root}/landing/"
    # Cut by row position, so a file's header and lines may land in different feed files.
    for land in land_in_parts(feed, landing, 4):
        land()
        run_until_caught_up(feed_ingest.start_feed_ingest(spark, landing + "*/*.parquet", f"{root}/out", f"{root}/cp"))
    run_until_caught_up(feed_ingest.start_feed_ingest(spark, landing + "*/*.parquet", f"{root}/out", f"{root}/cp"))
    got = feed_ingest.ingested(spark, f"{root}/out")
    labeled = feed_jobs.load_labeled_feed(spark, small).withColumn("split", F.lit("train"))
    unlabeled = feed_jobs.load_unlabeled_feed(spark, small).withColumn("split", F.lit("test")) \
        .withColumn("click", F.lit(None).cast("int"))
    want = labeled.unionByName(unlabeled).select(*feed_ingest.INGESTED_COLUMNS)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    rejected = feed_ingest.quarantined(spark, f"{root}/out")
    assert sorted(rejected.collect(), key=repr) == sorted(feed_jobs.feed_rejects(spark, small).collect(), key=repr)


def test_hourly_counts_survive_restarts(spark, small):
    root = tempfile.mkdtemp(prefix="hourly-")
    rows = tables.labeled(spark, small)
    for land in land_in_parts(rows, f"{root}/landing", 3):
        land()
        run_until_caught_up(hourly_counts.start_hourly_counts(spark, f"{root}/landing/*/*.parquet",
                                                              f"{root}/out", f"{root}/cp"))
    got = hourly_counts.latest_counts(spark, f"{root}/out")
    want = hourly_counts.hourly_counts(rows)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_dedupe_emits_each_id_once_across_restarts(spark, small):
    root = tempfile.mkdtemp(prefix="dedupe-")
    rows = tables.labeled(spark, small)
    for land in land_in_parts(rows, f"{root}/landing", 3):
        land()
        run_until_caught_up(dedupe.start_dedupe(spark, f"{root}/landing/*/*.parquet", f"{root}/out", f"{root}/cp"))
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == got.select("id").distinct().count() == rows.select("id").distinct().count()
    # Every kept row is one of the id's input rows.
    assert got.subtract(rows.select(*dedupe.DEDUPED_COLUMNS)).count() == 0


def test_stream_scores_equal_batch_scores_of_first_arrival(spark, small):
    root = tempfile.mkdtemp(prefix="score-")
    model = ordinal_model(spark, small)
    model.write().save(f"{root}/model")
    rows = tables.unlabeled(spark, small)
    for land in land_in_parts(rows, f"{root}/landing", 2):
        land()
        run_until_caught_up(scoring.start_scoring(spark, f"{root}/model", f"{root}/landing/*/*.parquet",
                                                  f"{root}/out", f"{root}/cp"))
    got = scoring.scores_written(spark, f"{root}/out")
    assert got.count() == got.select("id").distinct().count() == rows.select("id").distinct().count()
    from clickframe.operators.models import score_column
    from clickframe.schema import IMPRESSION_COLUMNS
    # Parts were cut by row position, so the first arrival of an id is its first row in the table.
    first = (rows.withColumn("_pos", F.col("_metadata.row_index")).groupBy("id")
             .agg(F.min_by(F.struct(*IMPRESSION_COLUMNS), "_pos").alias("r")).select("r.*"))
    scored = model.transform(first)
    batch = scored.select("id", score_column(scored).alias("batch_score"))
    joined = got.join(batch, "id")
    assert joined.count() == got.count()
    assert joined.where(~F.col("score").eqNullSafe(F.col("batch_score"))).count() == 0


def test_first_scores_are_found_without_python(spark):
    # Scores made up for the test: id a comes three times in two batches, its first one has no score.
    root = tempfile.mkdtemp(prefix="first-")
    schema, got = "id string, arrival int, score double", []
    for i, rows in enumerate([[("a", 2, 0.9), ("a", 1, None), ("b", 3, 0.5)], [("a", 4, 0.1), ("c", 5, 0.2)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/landing/{i}")
        scores = scoring.first_scores(table_stream(spark, f"{root}/landing/*/*.parquet", schema))
        run_until_caught_up(scores.writeStream.outputMode("update").option("checkpointLocation", f"{root}/cp").foreachBatch(
            lambda batch, _: got.extend((r.id, r.score, r.new) for r in batch.collect())).trigger(availableNow=True).start())
    assert {x[:2] for x in got if x[2]} == {("a", None), ("b", 0.5), ("c", 0.2)} and len([x for x in got if x[2]]) == 3


def test_replayed_batches_are_read_once_and_unfinished_attempts_ignored(spark):
    from clickframe.streaming.common import read_batches, write_batch

    root = tempfile.mkdtemp(prefix="attempts-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(rows, root, 0)
    write_batch(rows, root, 0)  # a replay of batch 0 after a failure
    write_batch(rows.where("k = 2"), root, 1)
    # An attempt whose write never finished carries no success marker.
    rows.write.parquet(f"{root}/batch_id=2/attempt=unfinished")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    marker = hadoop(f"{root}/batch_id=2/attempt=unfinished/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    got = read_batches(spark, root, "k int, v string, batch_id int")
    assert sorted(map(tuple, got.collect())) == [(1, "a", 0), (2, "b", 0), (2, "b", 1)]
    assert read_batches(spark, root, "k int", before=1).count() == 2


def test_feed_lines_wait_for_a_header_that_lands_later(spark, small):
    root = tempfile.mkdtemp(prefix="ingest-late-")
    feed = tables.impression_feed(spark, small)
    landing = f"{root}/landing/"
    # Data lines land first, every header line only afterwards.
    feed.where("line_no > 1").coalesce(1).write.parquet(f"{landing}part-000")
    run_until_caught_up(feed_ingest.start_feed_ingest(spark, landing + "*/*.parquet", f"{root}/out", f"{root}/cp"))
    assert feed_ingest.ingested(spark, f"{root}/out").count() == 0
    feed.where("line_no = 1").coalesce(1).write.parquet(f"{landing}part-001")
    run_until_caught_up(feed_ingest.start_feed_ingest(spark, landing + "*/*.parquet", f"{root}/out", f"{root}/cp"))
    got = feed_ingest.ingested(spark, f"{root}/out")
    labeled = feed_jobs.load_labeled_feed(spark, small).withColumn("split", F.lit("train"))
    unlabeled = feed_jobs.load_unlabeled_feed(spark, small).withColumn("split", F.lit("test")) \
        .withColumn("click", F.lit(None).cast("int"))
    want = labeled.unionByName(unlabeled).select(*feed_ingest.INGESTED_COLUMNS)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_lines_whose_header_lands_two_batches_late_come_once(spark):
    root = tempfile.mkdtemp(prefix="ingest-later-")
    # Feed lines made up for the test.
    one, other = "landing/unlabeled/one.csv", "landing/unlabeled/other.csv"
    header = "ID,datetime,siteid,offerid,category,merchant,countrycode,browserid,devid"
    for i, row in enumerate([(one, 2, "a,,1,1,1,1,a,IE,Mobile"), (other, 2, "b,,1,1,1,1,a,IE,Mobile"), (one, 1, header)]):
        spark.createDataFrame([row], "file_name string, line_no bigint, line string").write.parquet(f"{root}/landing/{i}")
        run_until_caught_up(feed_ingest.start_feed_ingest(spark, f"{root}/landing/*/*.parquet", f"{root}/out", f"{root}/cp"))
    assert [r.id for r in feed_ingest.ingested(spark, f"{root}/out").collect()] == ["a"]
