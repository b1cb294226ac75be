import datetime as dt

import pytest

from clickframe.sources.csv_files import file_lines, header_report, load_files
from clickframe.sources.feed import HEADERS

HEADER = HEADERS["labeled"]
GOOD = "IM1,2026-05-04 10:00:00,1,2,3,4,a,Chrome,Mobile,0"
# File contents made up for the test.
FILES = {
    "plain.csv": f"{HEADER}\n{GOOD}\n{GOOD}\n\n",
    "upper_mark_returns.csv": f"﻿{HEADER.upper()}\r\nIM2,,,,,,,,,1\r\n\r\n",
    "quotes.csv": f'{HEADER}\nIM3,,,,,,b ,"Mozilla, Firefox"," ",1\nIM4,,,,,,"","x\\","a",0\n',
    "swapped.csv": f"datetime,ID,{HEADER.split(',', 2)[2]}\n{GOOD}\n",
    "headless.csv": f"{GOOD}\n{GOOD}\n",
    "bad.csv": f"{HEADER}\nIM5,,,,,,,,0\nIM5,,,,,,,,,0,\n,,,,,,,,,0\nIM5,now,,,,,,,,0\nIM5,,x,,,,,,,0\nIM5,,,,,,,,,2\nIM6,,-7,,,,,,,0",
    "empty.csv": "",
}


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "landed").mkdir()
    for name, text in FILES.items():
        (tmp_path / "landed" / name).write_text(text, newline="")
    return tmp_path


def test_good_records_reports_and_rejects(spark, folder):
    found = load_files(spark, str(folder / "landed"), target=str(folder / "out"))
    rows = {(r.file_name.rsplit("/", 1)[1], r.id): r for r in found.collect()}
    assert found.count() == 6 and set(rows) == {
        ("plain.csv", "IM1"), ("upper_mark_returns.csv", "IM2"), ("quotes.csv", "IM3"), ("quotes.csv", "IM4"), ("bad.csv", "IM6")}
    first = rows["plain.csv", "IM1"]
    assert (first.datetime, first.merchant, first.browserid, first.click) == (dt.datetime(2026, 5, 4, 10), 4, "Chrome", 0)
    quoted, escaped = rows["quotes.csv", "IM3"], rows["quotes.csv", "IM4"]
    assert (quoted.countrycode, quoted.browserid, quoted.devid) == ("b ", "Mozilla, Firefox", " ")
    assert (escaped.countrycode, escaped.browserid, escaped.devid) == (None, "x\\", "a")
    headers = {r.file_name.rsplit("/", 1)[1]: r.header_ok for r in spark.read.parquet(str(folder / "out/headers")).collect()}
    assert headers == {name: name not in ("swapped.csv", "headless.csv") for name in FILES if name != "empty.csv"}
    rejected = spark.read.parquet(str(folder / "out/records")).where("status = 'rejected'")
    assert sorted(r.reason for r in rejected.where("file_name LIKE '%bad.csv'").collect()) == [
        "bad_label", "bad_number", "bad_timestamp", "field_count", "field_count", "missing_id"]
    assert {r.reason for r in rejected.where("file_name NOT LIKE '%bad.csv'").collect()} == {"header"}


def test_header_of_a_file_that_is_read_in_several_parts(spark, folder):
    (folder / "large").mkdir()
    (folder / "large" / "large.csv").write_text(HEADER + "\n" + (GOOD + "\n") * 20_000, newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = file_lines(spark, str(folder / "large"))
        assert lines.rdd.getNumPartitions() > 5
        assert [(r.header, r.header_ok) for r in header_report(lines, HEADER).collect()] == [(HEADER, True)]
        assert load_files(spark, str(folder / "large")).count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
