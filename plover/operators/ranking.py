"""Score tweets, average per airline and pick the best and worst airline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.normalize import normalize_name
from plover.functions.scores import label_score


def with_text(tweets: DataFrame, text: str = "text") -> DataFrame:
    """Rows whose text is not null (empty and blank text stay)."""
    return tweets.filter(F.col(text).isNotNull())


def scored_tweets(tweets: DataFrame, label: str = "airline_sentiment",
                  group: str = "airline", text: str = "text") -> DataFrame:
    """One row per tweet with text: id, group as stored and the label's score."""
    return with_text(tweets, text).select(
        "tweet_id", F.col(group).alias("airline"), label_score(label).alias("score")
    )


def group_means(scored: DataFrame, key: str = "airline", value: str = "score") -> DataFrame:
    """Mean of the non-null scores per non-null key, with scored and total row counts.

    The aggregate is partial per task, so a group holding a third of all rows
    is combined map-side before the shuffle.
    """
    return (
        scored.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.avg(value).alias("mean_score"),
            F.count(value).alias("scored_rows"),
            F.count(F.lit(1)).alias("tweet_rows"),
        )
    )


def normalised_group_means(scored: DataFrame, key: str = "airline", value: str = "score") -> DataFrame:
    """Mean score per name after trimming, collapsing inner white space and lower-casing.

    Stored variants of one name ('United', 'united ', 'UNITED') count towards
    one group; names blank after trimming are left out, like null names.
    Rows are first combined per (name, stored variant) and then per name, so
    the second shuffle carries one row per variant. Both aggregates are partial
    per task, so a name holding a third of all rows is combined map-side.
    """
    per_variant = (
        scored.filter(F.col(key).isNotNull())
        .withColumn("_name", normalize_name(key))
        .filter(F.col("_name") != "")
        .groupBy("_name", key)
        .agg(
            F.sum(value).alias("_total"),
            F.count(value).alias("_scored"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return (
        per_variant.groupBy("_name")
        .agg(
            F.sum("_total").alias("_total"),
            F.sum("_scored").alias("scored_rows"),
            F.sum("_rows").alias("tweet_rows"),
            F.count(F.lit(1)).alias("name_variants"),
        )
        .select(
            F.col("_name").alias(key),
            F.try_divide(F.col("_total"), F.col("scored_rows")).alias("mean_score"),
            "scored_rows",
            "tweet_rows",
            "name_variants",
        )
    )


def best_and_worst(means: DataFrame, key: str = "airline", mean: str = "mean_score") -> DataFrame:
    """Two rows, 'best' and 'worst'; ties go to the smaller key in code-point order.

    ``means`` has one row per group, so both top-1 sorts run over the group list.
    """
    ranked = means.filter(F.col(mean).isNotNull()).select(key, mean)
    best = ranked.orderBy(F.desc(mean), F.asc(key)).limit(1).select(F.lit("best").alias("rank"), key, mean)
    worst = ranked.orderBy(F.asc(mean), F.asc(key)).limit(1).select(F.lit("worst").alias("rank"), key, mean)
    return best.unionByName(worst)


def extreme_group_rows(tweets: DataFrame, extremes: DataFrame, key: str = "airline",
                       text: str = "text", leading: tuple[str, ...] = ()) -> DataFrame:
    """Tweets with text of the best and worst group, each row once.

    A group that is both best and worst is tagged 'both'. ``extremes`` holds at
    most two rows, so broadcasting it is always safe.
    """
    groups = extremes.groupBy(key).agg(
        F.when(F.count(F.lit(1)) > 1, F.lit("both")).otherwise(F.min("rank")).alias("rank")
    )
    return with_text(tweets, text).join(F.broadcast(groups), key).select(
        *leading, "tweet_id", key, text, "rank"
    )
