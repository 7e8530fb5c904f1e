import glob
import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from plover.operators.trends import complaint_episodes
from plover.operators.tweets import column_profile
from plover.plans import tweet_tables as tt
from plover.sources.tables import TWEETS_SCHEMA
from tests.oracle import assert_same, duck, rows_of

CASES = [
    (tt.scored_tweets, tt.SCORED_TWEETS_SQL),
    (tt.airline_mean_sentiment, tt.AIRLINE_MEAN_SENTIMENT_SQL),
    (tt.normalised_airline_mean_sentiment, tt.NORMALISED_AIRLINE_MEAN_SENTIMENT_SQL),
    (tt.best_worst_airlines, tt.BEST_WORST_AIRLINES_SQL),
    (tt.extreme_airline_tweets, tt.EXTREME_AIRLINE_TWEETS_SQL),
    (tt.validate_tweets, tt.VALIDATE_TWEETS_SQL),
    (tt.clean_tweets, tt.CLEAN_TWEETS_SQL),
    (tt.sentiment_value_counts, tt.SENTIMENT_VALUE_COUNTS_SQL),
    (tt.tweet_arrival_lag, tt.TWEET_ARRIVAL_LAG_SQL),
    (tt.gold_label_confusion, tt.GOLD_LABEL_CONFUSION_SQL),
    (tt.tweet_versions, tt.TWEET_VERSIONS_SQL),
    (tt.complaint_episodes, tt.COMPLAINT_EPISODES_SQL),
    (tt.parse_tweet_coordinates, tt.PARSE_TWEET_COORDINATES_SQL),
    (tt.tweet_tags, tt.TWEET_TAGS_SQL),
    (tt.airline_sentiment_distribution, tt.AIRLINE_SENTIMENT_DISTRIBUTION_SQL),
    (tt.negative_reason_breakdown, tt.NEGATIVE_REASON_BREAKDOWN_SQL),
    (tt.daily_airline_sentiment, tt.DAILY_AIRLINE_SENTIMENT_SQL),
    (tt.rolling_airline_sentiment, tt.ROLLING_AIRLINE_SENTIMENT_SQL),
    (tt.top_retweeted_tweets, tt.TOP_RETWEETED_TWEETS_SQL),
    (tt.author_activity, tt.AUTHOR_ACTIVITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    source = os.path.join(data_root, scale)
    assert_same(job(spark, source), source, sql)


def test_best_worst_has_two_rows(spark, sf_mid):
    rows = tt.best_worst_airlines(spark, sf_mid).collect()
    assert [r["rank"] for r in rows] == ["best", "worst"]
    assert rows[0]["mean_score"] >= rows[1]["mean_score"]


def test_preview_is_ordered(spark, sf_mid):
    rows = tt.tweet_preview(spark, sf_mid, n=20).collect()
    assert [r["position"] for r in rows] == list(range(1, 21))
    ids = [r["tweet_id"] for r in rows]
    assert ids == sorted(ids)
    _, first = duck(sf_mid, "SELECT min(tweet_id) FROM tweets")
    assert ids[0] == first[0][0]


def test_column_profile_laws(spark, data_root):
    source = os.path.join(data_root, "odd")
    rows = tt.tweet_column_profile(spark, source).collect()
    assert len(rows) == 32
    for r in rows:
        assert r["nulls"] <= r["rows"]
        if r["rows"]:
            assert 1 <= r["distinct_values"] <= r["rows"]
    _, want = duck(source, "SELECT count(DISTINCT airline_sentiment) + max(CASE WHEN airline_sentiment IS NULL THEN 1 ELSE 0 END) FROM tweets")
    got = [r for r in rows if r["scope"] == "all" and r["column_name"] == "airline_sentiment"][0]
    assert got["distinct_values"] == want[0][0]


def test_gold_metrics_match_confusion(spark, sf_mid):
    metrics = {r["metric"]: r["value"] for r in tt.gold_label_agreement_metrics(spark, sf_mid).collect()}
    assert set(metrics) == {"accuracy", "weighted_precision", "weighted_recall", "weighted_f1"}
    assert abs(metrics["accuracy"] - metrics["weighted_recall"]) < 1e-12
    for v in metrics.values():
        assert 0 <= v <= 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_into_an_earlier_result(spark, data_root, scale):
    source, target = os.path.join(data_root, scale), tempfile.mkdtemp(prefix="upsert-")
    assert_same(tt.upsert_tweets(spark, source, target, parts=2), source, tt.CURRENT_TWEETS_SQL)
    files = {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{target}/*/*.parquet")}
    assert_same(tt.upsert_tweets(spark, source, target), source, tt.CURRENT_TWEETS_SQL)
    # A merge leaves the files of earlier ones alone.
    assert files and {name: os.stat(name).st_mtime_ns for name in files} == files


def test_normalised_means_merge_name_variants(spark):
    from plover.operators import ranking
    rows = [
        (1, "United", 1.0), (2, "united ", 0.0), (3, " UNITED", None),
        (4, "Virgin  America", 0.5), (5, "virgin america", 1.0),
        (6, "   ", 1.0), (7, None, 1.0),
    ]
    scored = spark.createDataFrame(rows, "tweet_id long, airline string, score double")
    got = {r["airline"]: r for r in ranking.normalised_group_means(scored).collect()}
    assert set(got) == {"united", "virgin america"}
    assert got["united"]["mean_score"] == 0.5
    assert (got["united"]["scored_rows"], got["united"]["tweet_rows"], got["united"]["name_variants"]) == (2, 3, 3)
    assert got["virgin america"]["mean_score"] == 0.75
    assert got["virgin america"]["name_variants"] == 2


@pytest.mark.parametrize("gap_hours", [0, 1, 24])
def test_episodes_equal_a_plain_loop(spark, gap_hours):
    # Made-up tweets, many of them exactly as far apart as an episode allows.
    rng, start = random.Random(gap_hours), datetime(2026, 2, 1, tzinfo=timezone.utc)
    steps = [timedelta(0), timedelta(hours=gap_hours), timedelta(hours=gap_hours, microseconds=1), timedelta(minutes=7)]
    rows, want = [], []
    for author in ("ann", "bob", "cy"):
        at, episode = start, []
        for i in range(60):
            step = rng.choice(steps)
            if episode and step > timedelta(hours=gap_hours):
                want.append((author, episode))
                episode = []
            at += step
            episode.append((at, i, rng.choice(["negative", "neutral", "positive"])))
            rows.append((f" {author.upper()}", i, episode[-1][2], "air a", at))
        want.append((author, episode))
    tweets = spark.createDataFrame(
        rows, "name string, tweet_id long, sentiment string, airline string, tweet_created timestamp")
    found = complaint_episodes(tweets, gap_hours).select(
        "author", "tweets", "negative", "last_sentiment", "recovered").collect()
    assert sorted(map(tuple, found)) == sorted(
        (author, len(e), bad, e[-1][2], e[-1][2] != "negative")
        for author, e in want if (bad := sum(s == "negative" for _, _, s in e)))


def test_column_profile_of_an_empty_table(spark):
    rows = column_profile(spark.createDataFrame([], TWEETS_SCHEMA)).collect()
    assert {(r["scope"], r["column_name"]) for r in rows} == {
        (scope, name) for scope in ("all", "with_text") for name in TWEETS_SCHEMA.names}
    assert {tuple(r)[2:] for r in rows} == {(0, 0, 0)}
