"""The operators applied to the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` of a folder.

Every job takes ``(spark, data_dir)`` and reads whole tables.  Jobs that learn keep some
documents out of training, chosen by a checksum of the id, so that their quality can be measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.llm import (
    centroids, decontaminate, digest_index, host_reputation, katz, language_id, license_scan, near_copies, packing,
    top_products, toxicity,
)
from clickframe.llm.vectors import whole_numbers
from clickframe.sources.tables import read_table

# Rules for whole hosts and their subdomains, by the start of the path; the longest that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# What a reader of a page doesn't see: scripts, styles, comments and tags.
MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
# Two or more equal symbols in a row: the text of junk pages is strewn with them.
JUNK_RUN = r"#{2,}|\${2,}|%{2,}|\*{2,}|(?:&(?:amp;)?){2,}"
# A page is bad if it has more junk runs than this for each of its words.
MOST_JUNK = 0.05
# Words in the host or path of a url that mark a page as one nobody wants to train on.
BAD_URL_WORDS = ("ads adult bet bets betting casino escort escorts gambling malware pharmacy phishing pills poker porn sex "
                 "slots spam viagra warez xxx").split()
# Components of embeddings are compared as whole numbers of 1/256.
EMBEDDING_SCALE = 256
EMBEDDING_WIDTH = 64


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def junk_page(html: Column) -> Column:
    """Whether the whole text of a page, title and body, is strewn with junk symbols; null without html."""
    text = F.regexp_replace(html, MARKUP, " ")
    return F.regexp_count(text, F.lit(JUNK_RUN)) > MOST_JUNK * F.regexp_count(text, F.lit(r"\S+"))


def bad_url(url: Column) -> Column:
    """Whether the host or path of a url has one of the bad words, as a word of its own."""
    host_path = F.lower(F.concat(*host_reputation.host_and_path(url)))
    return host_path.rlike(rf"(?<![a-z0-9])(?:{'|'.join(BAD_URL_WORDS)})(?![a-z0-9])")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how well it matches."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, by rule or by its host's share of bad pages: junk text or a bad word in the url.

    One such page doesn't condemn a host, and a host that is known to be bad takes its clean pages with it.
    """
    pages = read_table(spark, data_dir, "pages")
    host, _ = host_reputation.host_and_path(F.col("url"))
    outcomes = pages.select(host.alias("host"), (bad_url(F.col("url")) | junk_page(F.col("html"))).alias("bad"))
    return host_reputation.judge(pages, outcomes, URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from labels of four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _held_out(5, 0)
    model = toxicity.fit(*toxicity.training_documents(docs.filter(~held_out), read_table(spark, data_dir, "labels")))
    return toxicity.score_documents(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of word pairs learned from six sevenths of the ids."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(7, 2))
    return katz.KatzModel(docs, ~F.col("held_out"), ("doc_id", "held_out")).scores()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, with its number of partners."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "links")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones of four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _held_out(5, 0)
    model = language_id.fit(docs.filter(~held_out), language_id.read_pieces())
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of all documents with the same text stays."""
    return digest_index.label_copies(read_table(spark, data_dir, "documents"))


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), EMBEDDING_SCALE).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product with every 50th one."""
    vectors = _embeddings(spark, data_dir).withColumn("query", F.pmod("id", F.lit(50)) == 0)
    return top_products.top_products(vectors).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, and how far from the centroids the embeddings lie."""
    return centroids.cluster(_embeddings(spark, data_dir), EMBEDDING_WIDTH).withColumnRenamed("id", "vec_id")
