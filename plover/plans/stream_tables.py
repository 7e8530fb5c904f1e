"""Streaming jobs run over the tables as streams, until they have caught up.

Each job streams ``<source_dir>/<table>.parquet`` with an ``availableNow``
trigger, keeps its progress under a checkpoint folder and returns its result
table. Run again with the same ``target`` and ``checkpoint`` after new files
have landed, a job takes only the new files; a run stopped half way resumes
from its checkpoint. In a long-running deployment the same operators in
``plover.streaming.jobs`` are started with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.operators import classifiers as clf
from plover.plans.basket_tables import FREQUENT_ITEMSETS_SQL
from plover.plans.tweet_tables import CLEAN_TWEETS_SQL, WS_SQL
from plover.plans.sentiment_tables import _label_names, _numbered, model_rows
from plover.session import new_output_dir
from plover.sources.tables import BASKET_LINES_SCHEMA, TWEETS_SCHEMA
from plover.streaming import batches, jobs
from plover.streaming.sources import table_stream


DISTINCT_BASKET_LINES_SQL = "SELECT DISTINCT basket_id, item_id, quantity, added_at FROM basket_lines"

HOURLY_AIRLINE_SENTIMENT_SQL = f"""
SELECT date_trunc('hour', tweet_created) AS window_start, airline, count(*) AS tweets,
  count(*) FILTER (WHERE sentiment = 'negative') AS negative,
  count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
  count(*) FILTER (WHERE sentiment = 'positive') AS positive
FROM ({CLEAN_TWEETS_SQL}) c
WHERE tweet_created IS NOT NULL
  AND received_at <= date_trunc('hour', tweet_created) + INTERVAL 25 HOURS
GROUP BY ALL
"""

LATE_TWEETS_SQL = f"""
SELECT tweet_id, received_at, tweet_created, window_start, airline, sentiment, text,
  CAST(floor((epoch_us(received_at) - epoch_us(window_start + INTERVAL 25 HOURS)) / 1000000) AS BIGINT) AS late_seconds
FROM (SELECT *, date_trunc('hour', tweet_created) AS window_start FROM ({CLEAN_TWEETS_SQL}) c)
WHERE received_at > window_start + INTERVAL 25 HOURS
"""

ITEM_HOURLY_UNITS_SQL = f"""
SELECT date_trunc('hour', added_at) AS hour_start, item, count(*) AS lines,
  count(DISTINCT basket_id) AS baskets,
  CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units
FROM (SELECT basket_id, upper(regexp_replace(item_id, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')) AS item,
             quantity, added_at
      FROM (SELECT DISTINCT * FROM basket_lines) d) l
WHERE item IS NOT NULL AND item <> ''
GROUP BY ALL
"""

STREAM_FREQUENT_ITEMSETS_SQL = FREQUENT_ITEMSETS_SQL


def _places(spark: SparkSession, name: str, target: str | None, checkpoint: str | None):
    base = new_output_dir(spark, name) if target is None or checkpoint is None else None
    return target or f"{base}/table", checkpoint or f"{base}/checkpoint"


def stream_ingest_tweets(spark: SparkSession, source_dir: str, target: str | None = None,
                         checkpoint: str | None = None, files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Current state of each tweet, merged batch by batch from the tweets stream."""
    target, checkpoint = _places(spark, "stream-tweets", target, checkpoint)
    stream = table_stream(spark, source_dir, "tweets", TWEETS_SCHEMA, files_per_trigger)
    batches.await_caught_up(jobs.ingest_tweets(stream, target, checkpoint))
    return jobs.read_current_tweets(spark, target)


def stream_ingest_baskets(spark: SparkSession, source_dir: str, target: str | None = None,
                          checkpoint: str | None = None, files_per_trigger: int | None = None
                          ) -> DataFrame:
    """Each distinct basket line once, appended from the basket_lines stream."""
    target, checkpoint = _places(spark, "stream-baskets", target, checkpoint)
    stream = table_stream(spark, source_dir, "basket_lines", BASKET_LINES_SCHEMA, files_per_trigger)
    batches.await_caught_up(jobs.dedupe_baskets(stream, target, checkpoint))
    return spark.read.schema(BASKET_LINES_SCHEMA).parquet(target)


def stream_hourly_airline_sentiment(spark: SparkSession, source_dir: str, target: str | None = None,
                                    checkpoint: str | None = None,
                                    files_per_trigger: int | None = None) -> DataFrame:
    """Hourly sentiment counts per airline, rows up to 24 hours after their hour accepted."""
    target, checkpoint = _places(spark, "stream-hourly-sentiment", target, checkpoint)
    stream = table_stream(spark, source_dir, "tweets", TWEETS_SCHEMA, files_per_trigger)
    batches.await_caught_up(jobs.hourly_airline_sentiment(stream, target, checkpoint))
    return jobs.read_hourly_airline_sentiment(spark, target)


def stream_late_tweets(spark: SparkSession, source_dir: str, target: str | None = None,
                       checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Tweets that reach the hourly sentiment stream too late to be counted, from its side table."""
    target, checkpoint = _places(spark, "stream-late-tweets", target, checkpoint)
    stream = table_stream(spark, source_dir, "tweets", TWEETS_SCHEMA, files_per_trigger)
    batches.await_caught_up(jobs.hourly_airline_sentiment(stream, target, checkpoint))
    return jobs.read_late_tweets(spark, target)


def stream_item_hourly_units(spark: SparkSession, source_dir: str, target: str | None = None,
                             checkpoint: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Hourly distinct lines, baskets and positive units per item from the basket_lines stream."""
    target, checkpoint = _places(spark, "stream-item-hours", target, checkpoint)
    stream = table_stream(spark, source_dir, "basket_lines", BASKET_LINES_SCHEMA, files_per_trigger)
    for query in jobs.item_hourly_units(stream, target, checkpoint):
        batches.await_caught_up(query)
    return jobs.read_item_hourly_units(spark, target)


def stream_frequent_itemsets(spark: SparkSession, source_dir: str, target: str | None = None,
                             checkpoint: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Frequent itemsets of all baskets seen so far, refreshed after each batch of lines."""
    target, checkpoint = _places(spark, "stream-itemsets", target, checkpoint)
    stream = table_stream(spark, source_dir, "basket_lines", BASKET_LINES_SCHEMA, files_per_trigger)
    batches.await_caught_up(jobs.frequent_itemsets(stream, target, checkpoint))
    return jobs.read_frequent_itemsets(spark, target)


def save_scoring_model(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Fit the base logistic-regression pipeline on all labelled tweets and save it at ``path``.

    Returns the (prediction, sentiment) table that names its outputs.
    """
    numbered = _numbered(spark, source_dir)
    rows = model_rows(numbered)
    clf.fit_pipeline("logistic_regression", clf.LR_BASE, rows).write().save(path)
    return spark.createDataFrame(_label_names(numbered).collect(), "prediction double, sentiment string")


def stream_score_tweets(spark: SparkSession, source_dir: str, target: str | None = None,
                        checkpoint: str | None = None, model_path: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Predicted sentiment of every streamed tweet with text, by a saved pipeline model.

    Without ``model_path`` a model is first fitted on the labelled tweets and
    saved beside the output.
    """
    target, checkpoint = _places(spark, "stream-scores", target, checkpoint)
    if model_path is None:
        model_path = f"{target}-model"
        names = save_scoring_model(spark, source_dir, model_path)
    else:
        names = _label_names(_numbered(spark, source_dir))
    stream = table_stream(spark, source_dir, "tweets", TWEETS_SCHEMA, files_per_trigger)
    batches.await_caught_up(jobs.score_tweets(stream, model_path, names, target, checkpoint))
    return spark.read.parquet(target)
