"""Read landed CSV files straight from their folder, with a verdict on the header of each file.

Spark's own CSV reader either trusts the header of a file or stops at a wrong one.  Here the files are read as lines,
which large files are split into like any other text; the first line of each decides whether the file counts, and
every other line is parsed as a CSV record by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.schema import IMPRESSION_COLUMNS, LABELED_COLUMNS
from clickframe.session import run_dir
from clickframe.sources.feed import BOM, HEADERS, typed_records

# A quote inside a quoted field is doubled; a backslash is text like any other.
CSV = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": "", "ignoreLeadingWhiteSpace": "false",
       "ignoreTrailingWhiteSpace": "false", "columnNameOfCorruptRecord": "_malformed", "mode": "PERMISSIVE"}


def file_lines(spark: SparkSession, folder: str, file_name: Column | str | None = None) -> DataFrame:
    """``file_name, line, place`` of all files below ``folder``; within a file, ``place`` rises from line to line.

    ``file_name`` is the path of each file, or what is given: a folder column such as ``name=...`` for one.  A carriage
    return at the end of a line is dropped.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    name = F.col("_metadata.file_path") if file_name is None else F.col(file_name) if isinstance(file_name, str) else file_name
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return lines.select(name.alias("file_name"), F.regexp_replace("value", r"\r\z", "").alias("line"), place.alias("place"))


def header_report(lines: DataFrame, header: str) -> DataFrame:
    """``file_name, header, header_ok`` of every file; names match in any case, after a byte-order mark."""
    first = lines.groupBy("file_name").agg(F.min_by("line", "place").alias("header"))
    return first.withColumn("header_ok", F.lower(F.regexp_replace("header", f"^{BOM}", "")) == header.lower())


def read_records(lines: DataFrame, headers: DataFrame, kind: str) -> DataFrame:
    """Every record as ``file_name, line, reason`` (null when good) and the typed columns of the kind.

    Empty lines and lines that repeat the header are no records.  A field in double quotes loses them and may hold commas.
    """
    columns = LABELED_COLUMNS if kind == "labeled" else IMPRESSION_COLUMNS
    records = lines.where((F.col("line") != "") & (F.lower(F.regexp_replace("line", f"^{BOM}", "")) != HEADERS[kind].lower()))
    schema = ", ".join(f"{c} string" for c in [*columns, "_malformed"])
    parsed = records.withColumn("_csv", F.from_csv("line", schema, CSV)).join(
        headers.select("file_name", F.col("header_ok").alias("_header_ok")), "file_name", "left")
    fields = parsed.withColumns({f"_r_{c}": F.coalesce(f"_csv.{c}", F.lit("")) for c in columns})
    return typed_records(fields, columns, F.col("_csv._malformed").isNull(), ["file_name", "line"])


def load_files(spark: SparkSession, folder: str, kind: str = "labeled", file_name: Column | str | None = None,
               target: str | None = None) -> DataFrame:
    """Typed impressions of the good records below ``folder``: ``file_name`` and the columns of the kind.

    Below ``target``, ``headers`` reports the verdict on each file and ``records`` keeps all records by status, the
    rejected ones with their reason.  The report is stored first, so that Spark knows its size when joining it.
    """
    lines, target = file_lines(spark, folder, file_name), target or run_dir(spark, f"load_{kind}_files")
    headers = header_report(lines, HEADERS[kind])
    headers.write.parquet(f"{target}/headers")
    records = read_records(lines, spark.read.schema(headers.schema).parquet(f"{target}/headers"), kind)
    records = records.withColumn("status", F.when(F.col("reason").isNull(), "good").otherwise("rejected"))
    records.write.partitionBy("status").parquet(f"{target}/records")
    good = spark.read.schema(records.schema).parquet(f"{target}/records").where("status = 'good'")
    return good.drop("line", "reason", "status")
