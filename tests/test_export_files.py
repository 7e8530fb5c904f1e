"""From CSV export files to the jobs; the files are made up for these tests."""

import os
import tempfile
from collections import Counter

import pytest

from plover.plans import basket_tables, ingest_tables, tweet_tables
from plover.sources.exports import BASKET_EXPORT_HEADER, TWEET_EXPORT_HEADER
from plover.sources.files import read_lines


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_lines_are_numbered_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="plover-text-")
    texts = {"a.csv": "".join(f"line {i} é\r\n" for i in range(3_000)), "b.csv": "one\n\nthree", "c.csv": ""}
    for name, text in texts.items():
        _write(folder, name, text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines(spark, folder).drop("path")
        assert lines.rdd.getNumPartitions() > 1
        got = Counter(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == Counter(
        (name, i, value) for name, text in texts.items()
        for i, value in enumerate(text.removesuffix("\n").split("\n") if text else [], 1))


def test_jobs_run_on_export_files(spark):
    source, folder = tempfile.mkdtemp(prefix="plover-csv-"), tempfile.mkdtemp(prefix="plover-tables-")
    tweet = '{},{},1.0,,,{},,ann,,0,"Well, two\nlines",,2026-02-04 15:50:50 -0800,,'
    _write(source, "tweets.csv", "\n".join([
        TWEET_EXPORT_HEADER, tweet.format(1, "positive", "A"), tweet.format(2, "negative", "B"),
        "cut,short", tweet.format(3, "neutral", "C")]))
    baskets = tempfile.mkdtemp(prefix="plover-csv-")
    _write(baskets, "baskets.csv", "\n".join(
        [BASKET_EXPORT_HEADER, *(f"b{b},{i},1,2026-02-07T02:46:41Z" for b in range(4) for i in "xy")]))
    ingest_tables.load_export_files(spark, folder, source, baskets)
    assert {r["airline"] for r in tweet_tables.best_worst_airlines(spark, folder).collect()} == {"A", "B"}
    found = {tuple(r["items"]): r["freq"] for r in basket_tables.frequent_itemsets(spark, folder).collect()}
    assert found == {("x",): 4, ("y",): 4, ("x", "y"): 4}


TWEET = '{},{},1.0,,,{},,ann,,0,"Well, two\nlines",,2026-02-04 15:50:50 -0800,,'


def test_text_folder_keeps_files_of_one_name(spark, tmp_path):
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        _write(tmp_path / folder, "t 1+2%20é.csv", f"{folder}\r\n\n,\"{folder}")
    rows = ingest_tables.load_text_folder(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, rows)) == sorted(
        ("t 1+2%20é.csv", i, v) for f in "ab" for i, v in enumerate((f"{f}\r", "", f',"{f}'), 1))


def test_tweet_folder_by_header_names(spark, tmp_path):
    columns = TWEET_EXPORT_HEADER.split(",")
    order = [(7 * i + 3) % 15 for i in range(15)]
    fields = TWEET.format(2, "negative", "B").replace('"Well, two\nlines"', "Well").split(",")
    for folder in ("a", "b", "c", "d"):
        (tmp_path / folder).mkdir()
    _write(tmp_path / "a", "t.csv", f"{TWEET_EXPORT_HEADER}\n{TWEET.format(1, 'positive', 'A')}\nbad\n")
    moved = [",".join(line[i] for i in order) for line in (columns, fields)]
    _write(tmp_path / "b", "t.csv", "\r\n".join([*moved, *moved]))
    _write(tmp_path / "c", "t.csv", TWEET.format(3, "neutral", "C"))
    _write(tmp_path / "d", "t.csv", "")
    out = tmp_path / "out"
    rows = ingest_tables.load_tweet_csv_folder(spark, str(tmp_path), str(out)).collect()
    assert sorted((r["tweet_id"], r["airline"], r["text"]) for r in rows) == [
        (1, "A", "Well, two\nlines"), (2, "B", "Well"), (2, "B", "Well"), (3, "C", "Well, two\nlines")]
    assert len({r["received_at"] for r in rows}) == 1
    bad = spark.read.parquet(str(out / "quarantine")).collect()
    assert [(r["file_name"].rsplit("/", 2)[1:], r["line_no"], r["record"]) for r in bad] == [(["a", "t.csv"], 4, "bad")]


def test_equal_names_are_refused_where_lines_know_only_names(spark, tmp_path):
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        _write(tmp_path / folder, "t.csv", TWEET_EXPORT_HEADER)
    with pytest.raises(ValueError, match="t.csv"):
        ingest_tables.load_export_files(spark, str(tmp_path / "tables"), str(tmp_path))
