from pyspark.sql import functions as F

import corpus_pipeline
from clickframe.llm.text import stored
from clickframe.sources.tables import read_table


def test_each_stage_keeps_the_columns_and_only_drops_rows(spark, small):
    docs = read_table(spark, small, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    texts = docs.filter("text RLIKE '[a-zA-Z]'").select("text").distinct().count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, small), name)
        assert kept.columns == docs.columns
        now = {r.doc_id for r in kept.select("doc_id").collect()}
        assert now <= ids and len(now) > 0.7 * len(ids)
        if name == "distinct_texts":
            assert kept.count() == texts
        docs, ids = kept, now
    packed = corpus_pipeline.packed_sequences(spark, docs, small).select("doc_id", "sequence_id", "length").collect()
    assert {r.doc_id for r in packed} == ids
    used = {}
    for r in packed:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 4096


def test_documents_without_any_language_label_are_kept(spark):
    # Texts made up for the test.
    rows = [(1, "The cat sat down.", None), (2, "Ça", None), (3, "12 !?", None), (4, "", None), (5, None, None), (6, "猫", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 6]


def test_missing_languages_are_filled_and_known_ones_stay(spark, small):
    docs = read_table(spark, small, "documents").withColumn("label", F.col("lang")).withColumn(
        "lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 4 > 0, F.col("lang")))
    kept = corpus_pipeline.known_language(spark, docs, small)
    assert kept.columns == docs.columns and kept.filter("lang IS NULL").count() == 0
    assert kept.join(docs.select("doc_id", F.col("lang").alias("given")), "doc_id").filter("given <> lang").count() == 0
    assert kept.filter("label <> lang").count() < 0.02 * kept.count()


def test_empty_table(spark, small, tmp_path):
    read_table(spark, small, "documents").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, small, "benchmark").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
