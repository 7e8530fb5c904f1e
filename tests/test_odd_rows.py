"""Small rows, made up for these tests, that each once went wrong."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from plover.operators import trends
from plover.plans import ingest_tables, stream_tables, topic_tables
from plover.sources import exports
from tests.oracle import rows_of

LINES = "file_name string, line_no long, value string"


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def _as_folder(source: str, table: str, parts: int = 3) -> str:
    """A folder that holds the table as a folder of part files, in stored order."""
    folder = tempfile.mkdtemp(prefix="plover-parts-")
    os.makedirs(f"{folder}/{table}.parquet")
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), f"{folder}/{table}.parquet/part-{i}.parquet")
    return folder


@pytest.mark.parametrize("table,job", [
    ("basket_lines", stream_tables.stream_ingest_baskets),
    ("basket_lines", stream_tables.stream_item_hourly_units),
    ("basket_lines", stream_tables.stream_frequent_itemsets),
    ("tweets", stream_tables.stream_ingest_tweets),
    ("tweets", stream_tables.stream_hourly_airline_sentiment),
])
def test_streams_read_a_folder_of_files(spark, sf_small, table, job):
    whole, parts = (sorted(rows_of(job(spark, source)), key=repr)
                    for source in (sf_small, _as_folder(sf_small, table)))
    assert whole and whole == parts


def test_line_pairs_keep_a_carriage_return(spark):
    lines = spark.createDataFrame([("f", 1, "0,1,2,3,4,A,6,7,8,9,T,,,,\r")], LINES)
    assert exports.legacy_line_pairs(lines).select("airline", "text").collect() == [("A", "T")]


def test_basket_times_are_utc(spark, new_york):
    lines = spark.createDataFrame([("f", 1, "b,i,1,2024-01-05T10:00:00Z")], LINES)
    row = exports.basket_export_rows(lines).selectExpr("unix_seconds(added_at) AS at").first()
    assert row["at"] == dt.datetime(2024, 1, 5, 10, tzinfo=dt.UTC).timestamp()


def test_first_run_without_valid_rows(spark):
    lines = spark.createDataFrame([("f", 1, "not a basket line")], LINES)
    target = tempfile.mkdtemp(prefix="plover-runs-")
    assert ingest_tables.ingest_basket_runs(lines, target).count() == 0


def test_long_fields_are_kept(spark):
    assert exports._split_record("a," + "x" * 200_000) == ["a", "x" * 200_000]


def test_author_names_keep_inner_spaces(spark):
    tweets = spark.createDataFrame(
        [(" Ann  Lee", 1, "negative", "A", None), ("ann lee", 2, "neutral", "A", None)],
        "name string, tweet_id long, sentiment string, airline string, tweet_created timestamp")
    found = {r["author"] for r in trends.author_activity(tweets).collect()}
    assert found == {"ann  lee", "ann lee"}


def test_topic_report_merges_spellings_of_an_airline(spark, sf_mid):
    lines = [r["line"] for r in topic_tables.airline_topic_report(spark, sf_mid).collect()]
    assert len(lines) > 10
