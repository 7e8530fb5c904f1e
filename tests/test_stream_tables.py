import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from plover.plans import stream_tables as st
from plover.plans.tweet_tables import CLEAN_TWEETS_SQL, CURRENT_TWEETS_SQL
from plover.streaming import batches
from tests.oracle import assert_same, duck

CASES = [
    (st.stream_ingest_tweets, CURRENT_TWEETS_SQL),
    (st.stream_ingest_baskets, st.DISTINCT_BASKET_LINES_SQL),
    (st.stream_hourly_airline_sentiment, st.HOURLY_AIRLINE_SENTIMENT_SQL),
    (st.stream_late_tweets, st.LATE_TWEETS_SQL),
    (st.stream_item_hourly_units, st.ITEM_HOURLY_UNITS_SQL),
    (st.stream_frequent_itemsets, st.STREAM_FREQUENT_ITEMSETS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    source = os.path.join(data_root, scale)
    assert_same(job(spark, source), source, sql)


def _split(source: str, table: str, parts: int, out: str, sort_by: str | None = None) -> list[str]:
    """Cut a table into ``parts`` files in stream order, named so that they sort."""
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    if sort_by:
        data = data.sort_by(sort_by)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def _staged(source: str, table: str, parts: int, sort_by: str | None):
    work = tempfile.mkdtemp(prefix="plover-stream-test-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    return work, landing, _split(source, table, parts, staging, sort_by)


def _land(paths, landing):
    for p in paths:
        shutil.copy(p, landing)


def test_counts_are_added_up_and_totalled(spark, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_TOTAL", 3)
    base = tempfile.mkdtemp(prefix="plover-counts-")
    for b in range(8):
        counts = spark.createDataFrame([("a", b), (f"k{b}", 1)], "key string, n long")
        for _ in range(2):  # a replayed batch changes nothing
            batches.add_counts(counts, base, b, ["key"])
    found = dict(map(tuple, batches.totals(spark, base, "key string, n long", ["key"]).collect()))
    assert found == {"a": 28} | {f"k{b}": 1 for b in range(8)}
    assert batches.committed_batches(spark, f"{base}/totals") == [2, 5]


def test_replayed_batch_is_written_once(spark):
    base = tempfile.mkdtemp(prefix="plover-batches-")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert batches.write_once(df, base, 0)
    assert not batches.write_once(df.union(df), base, 0)
    assert batches.latest_snapshot(spark, base, "k int, v string").count() == 1


def test_scores_every_tweet_with_text_once(spark, data_root):
    source = os.path.join(data_root, "odd")
    scores = st.stream_score_tweets(spark, source)
    _, want = duck(source, "SELECT count(*) FROM tweets WHERE text IS NOT NULL AND trim(text) <> ''")
    rows = scores.collect()
    assert len(rows) == want[0][0]
    assert {r["sentiment"] for r in rows} <= {"negative", "neutral", "positive"}
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
