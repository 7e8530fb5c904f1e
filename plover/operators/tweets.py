"""Validation, cleaning, current state and profiles of the tweets table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.normalize import (
    SENTIMENTS,
    WHITE_SPACE_CLASS,
    is_blank,
    normalize_label,
    normalize_name,
    trim_ws,
)
from plover.sources.tables import TWEET_COLUMNS

# Validation rules in the order they are checked; a row reports the first it breaks.
RULES = (
    "null_text",
    "blank_text",
    "bad_label",
    "no_airline",
    "bad_confidence",
    "bad_retweets",
    "created_after_received",
)


def _outside_unit(c: str) -> Column:
    x = F.col(c)
    # Spark orders NaN above every number, so NaN must be let through explicitly.
    return x.isNotNull() & ~F.isnan(x) & ((x < 0) | (x > 1))


def first_broken_rule(tweets: DataFrame) -> Column:
    """The first validation rule a row breaks, or null for a valid row."""
    sentiment = normalize_label("airline_sentiment")
    return (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(is_blank("text"), F.lit("blank_text"))
        .when(sentiment.isNull() | ~sentiment.isin(*SENTIMENTS), F.lit("bad_label"))
        .when(F.col("airline").isNull() | is_blank("airline"), F.lit("no_airline"))
        .when(
            _outside_unit("airline_sentiment_confidence") | _outside_unit("negativereason_confidence"),
            F.lit("bad_confidence"),
        )
        .when(F.col("retweet_count") < 0, F.lit("bad_retweets"))
        .when(F.col("tweet_created") > F.col("received_at"), F.lit("created_after_received"))
    )


def with_rule(tweets: DataFrame, column: str = "rule") -> DataFrame:
    return tweets.withColumn(column, first_broken_rule(tweets))


def invalid_tweets(tweets: DataFrame) -> DataFrame:
    """Every failing row, repeats each listed, with all columns and its rule."""
    return with_rule(tweets).filter(F.col("rule").isNotNull())


def valid_tweets(tweets: DataFrame) -> DataFrame:
    return with_rule(tweets).filter(F.col("rule").isNull()).drop("rule")


def clean_tweets(tweets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows, exact repeats once, sentiment and airline normalised.

    Repeats are collapsed on the stored values before normalising, so rows that
    differ only in case or spacing stay two rows. ``keep`` names further stored
    columns to carry along, such as ``name`` or ``negativereason``.
    """
    distinct_valid = valid_tweets(tweets).dropDuplicates(TWEET_COLUMNS)
    return distinct_valid.select(
        "tweet_id",
        "received_at",
        "tweet_created",
        normalize_label("airline_sentiment").alias("sentiment"),
        normalize_name("airline").alias("airline"),
        "text",
        F.nanvl("airline_sentiment_confidence", F.lit(None).cast("double")).alias("sentiment_confidence"),
        F.nanvl("negativereason_confidence", F.lit(None).cast("double")).alias("reason_confidence"),
        "retweet_count",
        *keep,
    )


def latest_per_tweet(tweets: DataFrame) -> DataFrame:
    """One row per tweet_id: the greatest received_at, ties by all columns in order.

    ``max`` over a struct compares field by field with nulls lowest and strings
    by code point. It is associative and idempotent, so merging batches in any
    split or order, or a batch twice, gives the same rows, and each task
    pre-aggregates its share of a frequently delivered tweet.
    """
    key = F.struct(F.col("received_at").alias("_received"), *[F.col(c) for c in TWEET_COLUMNS])
    winners = tweets.groupBy("tweet_id").agg(F.max(key).alias("_w"))
    return winners.select(*[F.col(f"_w.{c}").alias(c) for c in TWEET_COLUMNS])


def current_valid_tweets(tweets: DataFrame) -> DataFrame:
    """Current state of each tweet, kept only if that row is valid, normalised."""
    current = valid_tweets(latest_per_tweet(tweets))
    return current.select(
        *[c for c in TWEET_COLUMNS if c not in ("airline_sentiment", "airline")],
        normalize_label("airline_sentiment").alias("sentiment"),
        normalize_name("airline").alias("airline"),
    )


def sentiment_value_counts(tweets: DataFrame) -> DataFrame:
    """Each stored label value, null included, with all rows and rows with text."""
    return tweets.groupBy("airline_sentiment").agg(
        F.count(F.lit(1)).alias("rows_all"),
        F.count("text").alias("rows_with_text"),
    )


def _profile_value(field) -> Column:
    """A string that two values share exactly when they are the same value."""
    name, dtype = field.name, field.dataType.simpleString()
    c = F.col(name)
    if dtype in ("double", "float"):
        # Adding 0.0 turns -0.0 into 0.0, which Spark's grouping also treats as equal.
        return F.when(F.isnan(c), F.lit("NaN")).otherwise((c + F.lit(0.0)).cast("string"))
    if dtype == "timestamp":
        return F.unix_micros(c).cast("string")
    return c.cast("string")


def column_profile(tweets: DataFrame) -> DataFrame:
    """Rows, nulls and distinct values (null and NaN each one value) per column and scope.

    Each row becomes one (column, value) pair per column; a single aggregation
    over those pairs, combined map-side, yields all counts for both scopes.
    """
    fields = tweets.schema.fields
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), _profile_value(f).alias("value"))
                  for f in fields])
    )
    long = tweets.select(F.col("text").isNotNull().alias("has_text"), pairs.alias("p")).select(
        "has_text", "p.column_name", "p.value"
    )
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.sum(F.col("has_text").cast("long")).alias("n_text"),
    )
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n_all").alias("rows_all"),
        F.sum(F.when(F.col("value").isNull(), F.col("n_all")).otherwise(0)).alias("nulls_all"),
        F.count(F.lit(1)).alias("distinct_all"),
        F.sum("n_text").alias("rows_text"),
        F.sum(F.when(F.col("value").isNull(), F.col("n_text")).otherwise(0)).alias("nulls_text"),
        F.sum(F.when(F.col("n_text") > 0, 1).otherwise(0)).alias("distinct_text"),
    )
    all_scope = per_column.select(
        F.lit("all").alias("scope"), "column_name",
        F.col("rows_all").alias("rows"), F.col("nulls_all").alias("nulls"),
        F.col("distinct_all").alias("distinct_values"),
    )
    text_scope = per_column.select(
        F.lit("with_text").alias("scope"), "column_name",
        F.col("rows_text").alias("rows"), F.col("nulls_text").alias("nulls"),
        F.col("distinct_text").cast("long").alias("distinct_values"),
    )
    counted = all_scope.unionByName(text_scope)
    # A scope without rows has no values to count, yet a row for each column.
    every = tweets.sparkSession.createDataFrame(
        [(scope, f.name) for scope in ("all", "with_text") for f in fields], "scope string, column_name string")
    return every.join(counted, ["scope", "column_name"], "left").fillna(0, ["rows", "nulls", "distinct_values"])


def preview(tweets: DataFrame, n: int = 20) -> DataFrame:
    """First n rows by tweet_id, received_at, then the other columns; nulls first."""
    order = ["tweet_id", "received_at"] + [c for c in TWEET_COLUMNS if c not in ("tweet_id", "received_at")]
    keys = [F.asc_nulls_first(c) for c in order]
    head = tweets.select(*TWEET_COLUMNS).orderBy(*keys).limit(n)
    # The window runs over at most n rows.
    return head.select(F.row_number().over(Window.orderBy(*keys)).alias("position"), *TWEET_COLUMNS)


def tweet_versions(tweets: DataFrame) -> DataFrame:
    """Copies, distinct versions, delivery span and retweet growth of repeated tweets."""
    versions = tweets.groupBy(*TWEET_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("tweet_id")
        .agg(
            F.sum("_copies").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            (F.max("retweet_count") - F.min("retweet_count")).alias("retweet_range"),
        )
        .filter(F.col("deliveries") > 1)
    )


def arrival_lag(tweets: DataFrame) -> DataFrame:
    """Rows per airline as stored and whole hours from posting to arrival."""
    lag = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("tweet_created")) / F.lit(3_600_000_000)
    ).cast("long")
    return (
        tweets.filter(F.col("tweet_created").isNotNull())
        .groupBy("airline", lag.alias("lag_hours"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# A decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"([+-]?[0-9]+(?:\.[0-9]+)?)"


def coordinate_pattern() -> str:
    ws = WHITE_SPACE_CLASS
    return rf"^\[{ws}*{NUMBER_PATTERN}{ws}*,{ws}*{NUMBER_PATTERN}{ws}*\]\z"


def parse_coordinates(tweets: DataFrame) -> DataFrame:
    """Latitude and longitude from '[lat, lon]' text, with a status per row."""
    pattern = coordinate_pattern()
    trimmed = trim_ws("tweet_coord")
    parsed = F.regexp_like(trimmed, F.lit(pattern))
    lat = F.regexp_extract(trimmed, pattern, 1).try_cast("double")
    lon = F.regexp_extract(trimmed, pattern, 2).try_cast("double")
    in_range = (lat >= -90) & (lat <= 90) & (lon >= -180) & (lon <= 180)
    rows = tweets.filter(F.col("tweet_coord").isNotNull() & ~is_blank("tweet_coord"))
    status = F.when(~parsed, F.lit("unparsed")).when(in_range, F.lit("ok")).otherwise(F.lit("out_of_range"))
    ok = status == "ok"
    return rows.select(
        "tweet_id", "received_at", "tweet_coord",
        F.when(ok, lat).alias("latitude"),
        F.when(ok, lon).alias("longitude"),
        status.alias("status"),
    )


# A tag sign at the start or after a character that is not a letter, digit or
# underscore, then the longest run of letters, digits and underscores.
TAG_PATTERN = r"(?<![\p{L}\p{Nd}_])[#@][\p{L}\p{Nd}_]+"


def tweet_tags(tweets: DataFrame) -> DataFrame:
    """Hashtag and mention counts per airline: rows using each tag and its uses.

    Each row is reduced to its distinct tags and their uses before the shuffle.
    """
    tags = tweets.filter(F.col("text").isNotNull()).select(
        "airline",
        F.transform(F.regexp_extract_all("text", F.lit(TAG_PATTERN), 0), F.lower).alias("_tags"),
    )
    per_row = tags.select("airline", "_tags", F.explode(F.array_distinct("_tags")).alias("tag")).select(
        "airline",
        F.when(F.substring("tag", 1, 1) == "#", F.lit("hashtag")).otherwise(F.lit("mention")).alias("kind"),
        "tag",
        F.size(F.filter("_tags", lambda t: t == F.col("tag"))).alias("_uses"),
    )
    return per_row.groupBy("airline", "kind", "tag").agg(
        F.count(F.lit(1)).alias("tweets"), F.sum("_uses").cast("long").alias("uses")
    )


def gold_pairs(tweets: DataFrame) -> DataFrame:
    return tweets.filter(
        F.col("airline_sentiment").isNotNull() & F.col("airline_sentiment_gold").isNotNull()
    ).select(F.col("airline_sentiment_gold").alias("gold_label"), F.col("airline_sentiment").alias("crowd_label"))


def gold_confusion(tweets: DataFrame) -> DataFrame:
    return gold_pairs(tweets).groupBy("gold_label", "crowd_label").agg(F.count(F.lit(1)).alias("rows"))


def sentiment_distribution(clean: DataFrame) -> DataFrame:
    """Rows per airline and sentiment with the share of the airline's rows."""
    counts = clean.groupBy("airline", "sentiment").agg(F.count(F.lit(1)).alias("tweets"))
    total = F.sum("tweets").over(Window.partitionBy("airline"))
    return counts.select("airline", "sentiment", "tweets", (F.col("tweets") / total).alias("share"))


def negative_reasons(clean_with_reason: DataFrame) -> DataFrame:
    """Reasons of negative rows per airline, ranked by count; blank reasons are null."""
    reason = trim_ws("negativereason")
    rows = clean_with_reason.filter(F.col("sentiment") == "negative").select(
        "airline", F.when(reason == "", F.lit(None)).otherwise(reason).alias("reason")
    )
    counts = rows.groupBy("airline", "reason").agg(F.count(F.lit(1)).alias("tweets"))
    by_airline = Window.partitionBy("airline")
    order = Window.partitionBy("airline").orderBy(F.desc("tweets"), F.asc_nulls_last("reason"))
    return counts.select(
        "airline", "reason", "tweets",
        (F.col("tweets") / F.sum("tweets").over(by_airline)).alias("share"),
        F.row_number().over(order).alias("rank"),
    )
