"""Per-airline trends over time, top lists and sketches over clean tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.normalize import normalize_label, utc_date
from plover.functions.scores import normalized_score


def _sentiment_counts():
    return [
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") == "neutral", 1)).alias("neutral"),
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("positive"),
    ]


def daily_sentiment(clean: DataFrame) -> DataFrame:
    """Sentiment counts and mean score per airline and UTC posting day."""
    return (
        clean.filter(F.col("tweet_created").isNotNull())
        .groupBy("airline", utc_date("tweet_created").alias("day"))
        .agg(*_sentiment_counts(), F.avg(normalized_score("sentiment")).alias("mean_score"))
    )


def rolling_sentiment(clean: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean score over each day and the ``days - 1`` calendar days before it.

    Rows are first reduced to one per airline and day; the range window then
    runs over those daily rows, never over raw tweets.
    """
    daily = (
        clean.filter(F.col("tweet_created").isNotNull())
        .groupBy("airline", utc_date("tweet_created").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(normalized_score("sentiment")).alias("_score"),
        )
        .withColumn("_d", F.unix_date("day"))
    )
    trailing = Window.partitionBy("airline").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "airline",
        "day",
        F.sum("_n").over(trailing).alias("window_tweets"),
        (F.sum("_score").over(trailing) / F.sum("_n").over(trailing)).alias("mean_score_7d"),
    )


def top_per_group(df: DataFrame, group: str, order, k: int, rank: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group with a third of all rows sends only k rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_retweeted(current: DataFrame, k: int = 10) -> DataFrame:
    rows = current.filter(F.col("retweet_count").isNotNull())
    top = top_per_group(rows, "airline", [F.desc("retweet_count"), F.asc("tweet_id")], k)
    return top.select("airline", "rank", "tweet_id", "retweet_count", "sentiment", "text")


def _with_author(current: DataFrame) -> DataFrame:
    """The tweets that have an author, a trimmed and lower-cased handle."""
    rows = current.select(normalize_label("name").alias("author"), "tweet_id", "sentiment", "airline", "tweet_created")
    return rows.filter(F.col("author").isNotNull() & (F.col("author") != ""))


def complaint_episodes(current: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Runs of an author's tweets to an airline that hold a complaint, and how they end.

    A tweet at most ``gap_hours`` after the one before belongs to the same episode. Tweets
    within one stretch of that length always do, so every task first reduces its tweets
    to one row per stretch. Only these are put in order, and an author with a large share
    of all tweets is no burden to one task.
    """
    gap = int(gap_hours * 3_600_000_000)
    time = F.unix_micros("tweet_created")
    who = ["author", "airline"]
    stretches = (
        _with_author(current).filter(F.col("tweet_created").isNotNull())
        .groupBy(*who, F.floor(time / F.lit(max(gap, 1))).alias("_stretch"))
        .agg(
            F.min("tweet_created").alias("started"), F.max("tweet_created").alias("ended"),
            F.count(F.lit(1)).alias("tweets"), F.count_if(F.col("sentiment") == "negative").alias("negative"),
            F.max(F.struct("tweet_created", "tweet_id", "sentiment")).alias("_last"),
        )
    )
    in_order = Window.partitionBy(*who).orderBy("_stretch")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    episodes = (
        stretches.withColumn("_new", (pause > gap).cast("long"))
        .withColumn("_episode", F.sum("_new").over(in_order))
        .groupBy(*who, F.coalesce("_episode", F.lit(0)).alias("_episode"))
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("tweets").alias("tweets"),
             F.sum("negative").alias("negative"), F.max("_last").alias("_last"))
    )
    last = F.col("_last.sentiment")
    return episodes.filter(F.col("negative") > 0).select(
        *who, "started", "ended", "tweets", "negative", last.alias("last_sentiment"),
        last.isin("neutral", "positive").alias("recovered"))


def author_activity(current: DataFrame) -> DataFrame:
    """Per author (handle trimmed and lower-cased): tweets, negatives, airlines, period."""
    return _with_author(current).groupBy("author").agg(
        F.count_distinct("tweet_id").alias("tweets"),
        F.count_distinct(F.when(F.col("sentiment") == "negative", F.col("tweet_id"))).alias("negative"),
        F.count_distinct("airline").alias("airlines"),
        F.min("tweet_created").alias("first_created"),
        F.max("tweet_created").alias("last_created"),
    )


def approx_distinct_authors(clean_with_name: DataFrame, log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct names per airline and day, rows exact.

    The sketch holds small sets exactly; beyond them 2^14 registers keep the
    standard error under 1%, whatever the group's size.
    """
    rows = clean_with_name.filter(F.col("tweet_created").isNotNull() & F.col("name").isNotNull())
    return rows.groupBy("airline", utc_date("tweet_created").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("name", log_registers)).cast("double").alias("authors_estimate"),
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_retweet_quantiles(current: DataFrame, probabilities=QUANTILES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of retweet_count per airline, rank error 1/accuracy."""
    rows = current.filter(F.col("retweet_count").isNotNull())
    agg = rows.groupBy("airline").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("retweet_count", list(probabilities), accuracy).alias("_q"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return agg.select(
        "airline", "rows", F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))).alias("_z")
    ).select("airline", F.col("_z.p").alias("p"), "rows", F.col("_z.value").cast("int").alias("value"))
