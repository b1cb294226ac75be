import hashlib

from clickframe.llm import digest_index
from clickframe.session import run_dir

SCHEMA = "doc_id long, text string, digest string, seen boolean"
# Made up for the test: copies, texts that differ in case or white space only, null and empty texts, repeated and null ids.
ROWS = [(1, "a"), (2, "a"), (3, "A"), (4, "a "), (5, None), (6, ""), (7, "é"), (8, "é"), (2, "a"), (None, "a"), (None, "only"),
        (9, "long " * 50_000), (10, "long " * 50_000)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


def test_largest_id_of_equal_texts_stays(spark):
    groups = {}
    for i, t in ROWS:
        groups.setdefault(t or "", []).append(i)
    expected = []
    for i, t in ROWS:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    found = digest_index.label_copies(frame(spark, ROWS)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert digest_index.label_copies(frame(spark, [])).count() == 0


def test_later_batches_lose_what_the_index_holds(spark):
    path = run_dir(spark, "index_test")
    first = digest_index.admit(frame(spark, ROWS), digest_index.DigestIndex(spark, path, 4), "monday")
    assert first.columns == frame(spark, []).columns
    assert sorted(r.doc_id or 0 for r in first.collect()) == [0, 2, 3, 4, 6, 7, 8, 10]
    # The same folder opened again continues the index, whatever number of buckets is asked for.
    later = digest_index.DigestIndex(spark, path, 9)
    assert later.buckets == 4
    assert [r.text for r in digest_index.admit(frame(spark, [(20, "a"), (21, "new"), (22, None)]), later, "tuesday").collect()] == ["new"]
    assert digest_index.admit(frame(spark, ROWS), later, "wednesday").count() == 0
    assert later.rows().count() == later.rows().select("digest").distinct().count() == 9


def test_a_batch_that_was_lost_is_admitted_again(spark):
    path = run_dir(spark, "index_test")
    digest_index.admit(frame(spark, ROWS), digest_index.DigestIndex(spark, path, 4), "monday")  # its rows are never stored
    again = digest_index.admit(frame(spark, ROWS), digest_index.DigestIndex(spark, path, 4), "monday")
    assert sorted(r.doc_id or 0 for r in again.collect()) == [0, 2, 3, 4, 6, 7, 8, 10]


def test_closed_indexes_leave_the_catalog_and_keep_their_rows(spark):
    before, path = {t.name for t in spark.catalog.listTables()}, run_dir(spark, "index_test")
    index = digest_index.DigestIndex(spark, path, 4)
    digest_index.admit(frame(spark, ROWS), index, "monday").count()
    index.close()
    digest_index.label_copies(frame(spark, ROWS)).count()
    assert {t.name for t in spark.catalog.listTables()} == before
    assert digest_index.DigestIndex(spark, path, 4).rows().count() == 8


def test_only_native_functions_run(spark):
    plan = digest_index.label_copies(frame(spark, ROWS))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
