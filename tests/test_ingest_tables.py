import csv
import glob
import io
import math
import os
import random
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from plover.plans import ingest_tables as it
from plover.sources import exports
from plover.sources.tables import TWEETS_SCHEMA
from tests.oracle import assert_same, duck, rows_of

CASES = [
    (it.ingest_basket_files, it.INGEST_BASKET_FILES_SQL),
    (it.line_row_ids, it.LINE_ROW_IDS_SQL),
    (it.legacy_tweet_line_pairs, it.LEGACY_TWEET_LINE_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    source = os.path.join(data_root, scale)
    assert_same(job(spark, source), source, sql)


def _python_records(source):
    """Brute force: each file joined with line feeds and read by Python's csv module."""
    _, lines = duck(source, "SELECT file_name, line_no, value FROM tweet_lines ORDER BY 1, 2")
    files = {}
    for f, n, v in lines:
        files.setdefault(f, []).append(v)
    header = exports.TWEET_EXPORT_HEADER.split(",")
    out = {}
    for f, values in files.items():
        reader = csv.reader(io.StringIO("\n".join(values), newline=""))
        prev = 0
        for row in reader:
            start, prev = prev + 1, reader.line_num
            if row and row != header:
                out[(f, start)] = row
    return out


def test_tweet_records_match_python_csv(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(source, "tweet_lines.parquet"))
    got = {(r.file_name, r.line_no): r for r in exports.tweet_export_records(lines).collect()}
    want = _python_records(source)
    assert set(got) == set(want)
    for key, row in want.items():
        g = got[key]
        if len(row) == 15 and g.valid:
            assert g.tweet_id == int(row[0])
            assert (g.text or "") == row[10]
            assert (g.airline or "") == row[5]
    assert sum(1 for r in got.values() if r.valid) > 0.9 * len(got)


def test_quote_state_scan(spark):
    cases = [
        ("a,b,c", False, False),
        ('a,"b', False, True),
        ('a,"b""', False, True),
        ('a,"b"""', False, False),
        ('a,b"c,d', False, False),
        ('x",y', True, False),
        ('x"",y', True, True),
        ("x", True, True),
        ('"[-1.0', False, True),
        (' -1.7]",2026', False, False),
        ('a,"b" c"d,"e', False, True),
        ("x," * 100_000 + '"', False, True),
        ('""' * 100_000 + '",' + '"a",' * 100_000 + '"b', True, True),
    ]
    found = spark.createDataFrame(cases, "line string, inside boolean, want boolean").select(
        "line", "want", F.when(F.col("inside"), exports.ends_inside(F.col("line"), True))
        .otherwise(exports.ends_inside(F.col("line"), False)).alias("got"))
    assert [r["line"][:30] for r in found.collect() if r["got"] is not r["want"]] == []


@pytest.mark.parametrize("range_lines", [1, 2, 7])
def test_records_do_not_depend_on_ranges(spark, range_lines):
    # Made-up lines in which quotes open, close and stay open.
    rng = random.Random(range_lines)
    parts = ['a,"b', 'c",d', "x", '"', "", 'e,"f"', '""', 'g"h', "\r"]
    files = {f"f{i}": [rng.choice(parts) for _ in range(60)] for i in range(6)}
    lines = spark.createDataFrame(
        [(name, i + 1, v) for name, values in files.items() for i, v in enumerate(values)],
        "file_name string, line_no long, value string")
    want = {tuple(r) for r in exports.csv_records(lines).collect()}
    assert {tuple(r) for r in exports.csv_records(lines, range_lines=range_lines).collect()} == want
    starts = {}
    for name, values in files.items():
        reader, before = csv.reader(io.StringIO("\n".join(values).replace("\r", ""), newline="")), 0
        for row in reader:
            starts.setdefault(name, []).extend([before + 1] if row else [])
            before = reader.line_num
    assert {(name, n) for name, numbers in starts.items() for n in numbers} <= {r[:2] for r in want}


def test_made_up_export_lines(spark):
    # Made-up export lines: a record over three lines, a header repeated mid-file,
    # a blank line and a record cut short inside quotes.
    header = exports.TWEET_EXPORT_HEADER
    good = '1,negative,0.9,Delay,NaN,Air A,,ann,,3,"hello, ""world""",,2026-02-04 15:50:50 -0800,here,UTC'
    lines = [
        header,
        good,
        '2,neutral,,,,Air B,,bob,,0,"line one',
        "line two",
        'end",,,,\r',
        header,
        "",
        '3,positive,1,,,Air C,,cy,,0,"cut short',
        "4,neutral,1",
    ]
    df = spark.createDataFrame(
        [("f.csv", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string"
    )
    rows = {r.line_no: r for r in exports.tweet_export_records(df).collect()}
    # The quote opened on line 8 is never closed, so line 9 belongs to that record.
    assert sorted(rows) == [2, 3, 8]
    assert rows[2].valid and rows[2].text == 'hello, "world"'
    assert str(rows[2].tweet_created) == "2026-02-04 23:50:50"
    assert rows[2].negativereason_confidence != rows[2].negativereason_confidence
    assert rows[3].valid and rows[3].text == "line one\nline two\nend"
    assert not rows[8].valid


def test_incremental_runs_equal_one_ingest(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(os.path.join(source, "basket_text.parquet"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    target = tempfile.mkdtemp(prefix="runs-") + "/target"
    first = lines.filter(lines.file_name.isin(files[: len(files) // 2]))
    it.ingest_basket_runs(first, target)
    # A stopped run: one new file's rows written but the file never logged.
    stopped = lines.filter(lines.file_name == files[-1])
    rows, _ = it._basket_parse(stopped)
    rows.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(
        "file_name"
    ).parquet(f"{target}/rows")
    result = it.ingest_basket_runs(lines, target)
    again = it.ingest_basket_runs(lines, target)
    whole = it.ingest_basket_files(spark, source, tempfile.mkdtemp(prefix="whole-") + "/out")
    cols = ["file_name", "line_no", "basket_id", "item_id", "quantity", "added_at"]
    assert Counter(rows_of(result)) == Counter(rows_of(whole.select(*cols)))
    assert Counter(rows_of(again)) == Counter(rows_of(whole.select(*cols)))


@pytest.mark.parametrize("incremental,whole", [
    (it.incremental_ingest_tweet_files, it.ingest_tweet_files),
    (it.incremental_ingest_basket_files, it.ingest_basket_files)])
def test_incremental_jobs_take_each_file_once(spark, data_root, incremental, whole):
    source, target = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="runs-") + "/target"
    first = incremental(spark, source, target)
    want = Counter(rows_of(whole(spark, source).select(*first.columns)))
    assert want and Counter(rows_of(first)) == want == Counter(rows_of(incremental(spark, source, target)))


def test_csv_export_round_trip(spark, data_root):
    source = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="csv-") + "/tweets"
    back = it.export_tweets_csv(spark, source, out)
    _, want = duck(source, "SELECT count(*) FROM tweets")
    assert back.count() == want[0][0]
    with pytest.raises(Exception):
        it.export_tweets_csv(spark, source, out)


@pytest.mark.parametrize("partitions", [1, 5])
def test_csv_export_quotes_fields_that_need_it(spark, partitions):
    # Made-up texts at the edges of what a plain field can hold.
    texts = ["plain", " lead", "trail ", "tab\t", "\u00a0wide", "a,b", 'say "hi"', "two\nlines", "cr\rin", "", None, '"', "#x"]
    at = datetime(2026, 3, 1, 12, 0, 0, 5, tzinfo=timezone.utc)
    rows = [(i, "neutral", [0.1, math.nan, None][i % 3], None, None, "", None, None, None, i, text, None, at, None, None, at)
            for i, text in enumerate(texts)]
    tweets = spark.createDataFrame(rows, TWEETS_SCHEMA).repartition(partitions)
    out = tempfile.mkdtemp(prefix="csv-") + "/tweets"
    assert it.write_tweets_csv(tweets, out).count() == len(rows)
    found = {}
    for name in glob.glob(f"{out}/part-*"):
        with open(name, newline="", encoding="utf-8") as file:
            whole = file.read()
        assert whole.split("\n")[0] == ",".join(TWEETS_SCHEMA.names)
        found |= {int(r[0]): r for r in list(csv.reader(io.StringIO(whole, newline="")))[1:]}
        for i, text in enumerate(texts):
            line = f"\n{i},neutral,"
            if line in whole:
                field = "" if text is None else text
                plain = text in ("plain", None, "#x")
                written = field if plain else '"' + field.replace('"', '""') + '"'
                assert f',"",,,,{i},{written},,2026-03-01T12:00:00.000005Z,' in whole
    assert {i: r[10] for i, r in found.items()} == {i: text or "" for i, text in enumerate(texts)}
    assert {r[2] for r in found.values()} == {"0.1", "NaN", ""}


def test_csv_export_of_no_rows_has_a_header(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/tweets"
    assert it.write_tweets_csv(spark.createDataFrame([], TWEETS_SCHEMA), out).count() == 0
    written = [open(name, encoding="utf-8").read() for name in glob.glob(f"{out}/part-*")]
    assert written == [",".join(TWEETS_SCHEMA.names) + "\n"]
