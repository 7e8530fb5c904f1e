"""Jobs over the tweets table: ranking, validation, cleaning, profiles, trends.

Each job takes a Spark session and the folder holding ``tweets.parquet``. SQL
constants beside a job state the same result for DuckDB over a view
``tweets``; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators import ranking, trends
from plover.operators import tweets as tw
from plover.session import new_output_dir
from plover.sources.tables import TWEETS_SCHEMA, read_table
from plover.streaming import batches
from plover.streaming.jobs import read_current_tweets


def _tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "tweets")


# ---------------------------------------------------------------- ranking

SCORE_CASE_SQL = """CASE airline_sentiment WHEN 'positive' THEN 5.0 WHEN 'neutral' THEN 2.5
  WHEN 'negative' THEN 1.0 ELSE CASE WHEN regexp_full_match(airline_sentiment,
  '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(airline_sentiment AS DOUBLE) END END"""

SCORED_TWEETS_SQL = f"""
SELECT tweet_id, airline, {SCORE_CASE_SQL} AS score FROM tweets WHERE text IS NOT NULL
"""

AIRLINE_MEAN_SENTIMENT_SQL = f"""
SELECT airline, avg(score) AS mean_score, count(score) AS scored_rows, count(*) AS tweet_rows
FROM ({SCORED_TWEETS_SQL}) s WHERE airline IS NOT NULL GROUP BY airline
"""

BEST_WORST_AIRLINES_SQL = f"""
WITH m AS ({AIRLINE_MEAN_SENTIMENT_SQL}), r AS (SELECT * FROM m WHERE mean_score IS NOT NULL)
SELECT * FROM (SELECT 'best' AS rank, airline, mean_score FROM r
               ORDER BY mean_score DESC, airline COLLATE "C" LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst' AS rank, airline, mean_score FROM r
               ORDER BY mean_score ASC, airline COLLATE "C" LIMIT 1)
"""

EXTREME_AIRLINE_TWEETS_SQL = f"""
WITH e AS ({BEST_WORST_AIRLINES_SQL}),
g AS (SELECT airline, CASE WHEN count(*) > 1 THEN 'both' ELSE min(rank) END AS rank FROM e GROUP BY airline)
SELECT t.tweet_id, t.airline, t.text, g.rank FROM tweets t JOIN g ON t.airline = g.airline
WHERE t.text IS NOT NULL
"""


def scored_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tweet with text and its label's satisfaction score."""
    return ranking.scored_tweets(_tweets(spark, source_dir))


def airline_mean_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean satisfaction score per airline as stored, over tweets with text."""
    return ranking.group_means(ranking.scored_tweets(_tweets(spark, source_dir)))


def best_worst_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airlines with the highest and the lowest mean score."""
    means = ranking.group_means(ranking.scored_tweets(_tweets(spark, source_dir)))
    return ranking.best_and_worst(means)


def extreme_airline_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tweets with text of the best and the worst airline."""
    tweets = _tweets(spark, source_dir)
    extremes = ranking.best_and_worst(ranking.group_means(ranking.scored_tweets(tweets)))
    return ranking.extreme_group_rows(tweets, extremes)


def normalised_airline_mean_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean satisfaction score per airline, with stored name variants counted together.

    The name is trimmed, inner white-space runs become one space and it is
    lower-cased; ``name_variants`` counts the distinct stored spellings.
    """
    return ranking.normalised_group_means(ranking.scored_tweets(_tweets(spark, source_dir)))


# ---------------------------------------------------------------- validation and cleaning

WS_SQL = "[\\x{9}-\\x{D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')"


def _blank_sql(c: str) -> str:
    return f"regexp_full_match({c}, '{WS_SQL}*')"


def _outside_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND ({c} < 0 OR {c} > 1))"


NORMALISED_AIRLINE_MEAN_SENTIMENT_SQL = f"""
SELECT airline, avg(score) AS mean_score, count(score) AS scored_rows, count(*) AS tweet_rows,
       count(DISTINCT stored) AS name_variants
FROM (SELECT lower(regexp_replace({_trim_sql("airline")}, '{WS_SQL}+', ' ', 'g')) AS airline,
             airline AS stored, score
      FROM ({SCORED_TWEETS_SQL}) s WHERE airline IS NOT NULL) n
WHERE airline <> '' GROUP BY airline
"""

RULE_CASE_SQL = f"""CASE
  WHEN text IS NULL THEN 'null_text'
  WHEN {_blank_sql('text')} THEN 'blank_text'
  WHEN airline_sentiment IS NULL OR lower({_trim_sql('airline_sentiment')})
       NOT IN ('negative', 'neutral', 'positive') THEN 'bad_label'
  WHEN airline IS NULL OR {_blank_sql('airline')} THEN 'no_airline'
  WHEN {_outside_sql('airline_sentiment_confidence')} OR {_outside_sql('negativereason_confidence')}
       THEN 'bad_confidence'
  WHEN retweet_count < 0 THEN 'bad_retweets'
  WHEN tweet_created > received_at THEN 'created_after_received'
END"""

VALIDATE_TWEETS_SQL = f"""
SELECT tweet_id, received_at, rule FROM (SELECT *, {RULE_CASE_SQL} AS rule FROM tweets) WHERE rule IS NOT NULL
"""

CLEAN_TWEETS_SQL = f"""
SELECT tweet_id, received_at, tweet_created,
  lower({_trim_sql('airline_sentiment')}) AS sentiment,
  lower(regexp_replace({_trim_sql('airline')}, '{WS_SQL}+', ' ', 'g')) AS airline,
  text,
  CASE WHEN isnan(airline_sentiment_confidence) THEN NULL ELSE airline_sentiment_confidence END
    AS sentiment_confidence,
  CASE WHEN isnan(negativereason_confidence) THEN NULL ELSE negativereason_confidence END
    AS reason_confidence,
  retweet_count
FROM (SELECT DISTINCT * FROM tweets) WHERE {RULE_CASE_SQL} IS NULL
"""

_TWEET_COLUMNS = [f.name for f in TWEETS_SCHEMA.fields]

# One row per tweet_id: the greatest received_at, then the greatest values
# column by column with nulls lowest, as the current-state merge keeps.
CURRENT_TWEETS_SQL = f"""
SELECT {", ".join(_TWEET_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY received_at DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in _TWEET_COLUMNS)}) AS pick
  FROM tweets) WHERE pick = 1
"""

COMPLAINT_EPISODES_SQL = f"""
WITH rows AS (
  SELECT lower({_trim_sql('name')}) AS author, lower(regexp_replace({_trim_sql('airline')}, '{WS_SQL}+', ' ', 'g')) AS airline,
    lower({_trim_sql('airline_sentiment')}) AS sentiment, tweet_id, tweet_created
  FROM ({CURRENT_TWEETS_SQL}) WHERE {RULE_CASE_SQL} IS NULL AND tweet_created IS NOT NULL),
flagged AS (
  SELECT *, coalesce(tweet_created > lag(tweet_created) OVER w + INTERVAL 24 HOURS, false) AS is_new
  FROM rows WHERE author <> '' WINDOW w AS (PARTITION BY author, airline ORDER BY tweet_created, tweet_id)),
numbered AS (
  SELECT *, sum(is_new::INT) OVER (PARTITION BY author, airline ORDER BY tweet_created, tweet_id) AS episode FROM flagged)
SELECT author, airline, min(tweet_created) AS started, max(tweet_created) AS ended, count(*) AS tweets,
  count(*) FILTER (WHERE sentiment = 'negative') AS negative,
  last(sentiment ORDER BY tweet_created, tweet_id) AS last_sentiment,
  last(sentiment ORDER BY tweet_created, tweet_id) <> 'negative' AS recovered
FROM numbered GROUP BY author, airline, episode HAVING count(*) FILTER (WHERE sentiment = 'negative') > 0
"""

_LABEL_SCORE_SQL = "CASE sentiment WHEN 'positive' THEN 5.0 WHEN 'neutral' THEN 2.5 ELSE 1.0 END::DOUBLE"

AIRLINE_SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT airline, sentiment, count(*) AS tweets, count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share
FROM ({CLEAN_TWEETS_SQL}) GROUP BY airline, sentiment
"""

NEGATIVE_REASON_BREAKDOWN_SQL = f"""
WITH n AS (
  SELECT lower(regexp_replace({_trim_sql('airline')}, '{WS_SQL}+', ' ', 'g')) AS airline,
         nullif({_trim_sql('negativereason')}, '') AS reason
  FROM (SELECT DISTINCT * FROM tweets)
  WHERE {RULE_CASE_SQL} IS NULL AND lower({_trim_sql('airline_sentiment')}) = 'negative'),
c AS (SELECT airline, reason, count(*) AS tweets FROM n GROUP BY ALL)
SELECT airline, reason, tweets, tweets / sum(tweets) OVER (PARTITION BY airline) AS share,
       row_number() OVER (PARTITION BY airline ORDER BY tweets DESC, reason NULLS LAST) AS rank
FROM c
"""

DAILY_AIRLINE_SENTIMENT_SQL = f"""
SELECT airline, tweet_created::DATE AS day, count(*) AS tweets,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive, avg({_LABEL_SCORE_SQL}) AS mean_score
FROM ({CLEAN_TWEETS_SQL}) WHERE tweet_created IS NOT NULL GROUP BY airline, day
"""

# Each day beside every clean tweet of its airline from that day and the six before it.
ROLLING_AIRLINE_SENTIMENT_SQL = f"""
WITH c AS (SELECT airline, tweet_created::DATE AS day, {_LABEL_SCORE_SQL} AS score
           FROM ({CLEAN_TWEETS_SQL}) WHERE tweet_created IS NOT NULL)
SELECT d.airline, d.day, count(*) AS window_tweets, avg(c.score) AS mean_score_7d
FROM (SELECT DISTINCT airline, day FROM c) d JOIN c ON c.airline = d.airline AND c.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
"""

_CURRENT_VALID_SQL = f"""
SELECT tweet_id, tweet_created, retweet_count, text, lower({_trim_sql('name')}) AS author,
       lower({_trim_sql('airline_sentiment')}) AS sentiment,
       lower(regexp_replace({_trim_sql('airline')}, '{WS_SQL}+', ' ', 'g')) AS airline
FROM ({CURRENT_TWEETS_SQL}) WHERE {RULE_CASE_SQL} IS NULL
"""

TOP_RETWEETED_TWEETS_SQL = f"""
SELECT airline, rank, tweet_id, retweet_count, sentiment, text FROM (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY retweet_count DESC, tweet_id) AS rank
  FROM ({_CURRENT_VALID_SQL}) WHERE retweet_count IS NOT NULL)
WHERE rank <= 10
"""

AUTHOR_ACTIVITY_SQL = f"""
SELECT author, count(*) AS tweets, count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(DISTINCT airline) AS airlines, min(tweet_created) AS first_created, max(tweet_created) AS last_created
FROM ({_CURRENT_VALID_SQL}) WHERE author <> '' GROUP BY author
"""

TWEET_TAGS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS row, airline, regexp_extract_all(
             text, '(?:^|[^\p{L}\p{Nd}_])([#@][\p{L}\p{Nd}_]+)', 1) AS tags FROM tweets WHERE text IS NOT NULL),
t AS (SELECT row, airline, lower(unnest(tags)) AS tag FROM r)
SELECT airline, CASE tag[1] WHEN '#' THEN 'hashtag' ELSE 'mention' END AS kind, tag,
       count(DISTINCT row) AS tweets, count(*) AS uses
FROM t GROUP BY airline, kind, tag
"""

_NUMBER_SQL = f"{WS_SQL}*([+-]?[0-9]+(?:[.][0-9]+)?){WS_SQL}*"
_COORDINATES_SQL = f"'^\\[{_NUMBER_SQL},{_NUMBER_SQL}\\]$'"

PARSE_TWEET_COORDINATES_SQL = f"""
WITH c AS (SELECT *, {_trim_sql('tweet_coord')} AS c FROM tweets WHERE NOT {_blank_sql('tweet_coord')}),
p AS (SELECT *, TRY_CAST(regexp_extract(c, {_COORDINATES_SQL}, 1) AS DOUBLE) AS lat,
             TRY_CAST(regexp_extract(c, {_COORDINATES_SQL}, 2) AS DOUBLE) AS lon FROM c),
s AS (SELECT *, CASE WHEN lat IS NULL THEN 'unparsed' WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN 'ok'
                     ELSE 'out_of_range' END AS status FROM p)
SELECT tweet_id, received_at, tweet_coord, CASE status WHEN 'ok' THEN lat END AS latitude,
       CASE status WHEN 'ok' THEN lon END AS longitude, status
FROM s
"""


def validate_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows with the first rule each breaks; the full rows go to a quarantine table."""
    out = new_output_dir(spark, "tweet-quarantine")
    tw.invalid_tweets(_tweets(spark, source_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("tweet_id", "received_at", "rule")


def clean_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean tweet table, written beside a quarantine of the failing rows."""
    tweets = _tweets(spark, source_dir)
    out = new_output_dir(spark, "clean-tweets")
    tw.invalid_tweets(tweets).write.mode("errorifexists").parquet(f"{out}/quarantine")
    tw.clean_tweets(tweets).write.mode("errorifexists").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def upsert_tweets(spark: SparkSession, source_dir: str, target: str | None = None,
                  parts: int = 3) -> DataFrame:
    """Merge the deliveries, in ``parts`` batches, into a current-state table.

    Each merge adds the latest deliveries of its batch to the target and leaves the files
    of earlier ones alone; the last batch is merged twice to show that a repeated batch
    changes nothing. The table is read with ``read_current_tweets``.
    """
    tweets = _tweets(spark, source_dir)
    target = target or new_output_dir(spark, "tweets-current")
    part = F.pmod(F.xxhash64("tweet_id", "received_at"), F.lit(parts))
    first = max(batches.committed_batches(spark, target), default=-1) + 1
    for batch_id, i in enumerate([*range(parts), parts - 1], start=first):
        batches.add_part(tweets.filter(part == i), target, batch_id, tw.latest_per_tweet)
    return read_current_tweets(spark, target)


# ---------------------------------------------------------------- profiles

SENTIMENT_VALUE_COUNTS_SQL = """
SELECT airline_sentiment, count(*) AS rows_all, count(text) AS rows_with_text
FROM tweets GROUP BY airline_sentiment
"""

TWEET_ARRIVAL_LAG_SQL = """
SELECT airline, CAST(floor((epoch_us(received_at) - epoch_us(tweet_created)) / 3600000000) AS BIGINT)
  AS lag_hours, count(*) AS rows
FROM tweets WHERE tweet_created IS NOT NULL GROUP BY ALL
"""

GOLD_LABEL_CONFUSION_SQL = """
SELECT airline_sentiment_gold AS gold_label, airline_sentiment AS crowd_label, count(*) AS rows
FROM tweets WHERE airline_sentiment IS NOT NULL AND airline_sentiment_gold IS NOT NULL GROUP BY ALL
"""

TWEET_VERSIONS_SQL = """
SELECT tweet_id, count(*) AS deliveries,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM tweets d WHERE d.tweet_id = t.tweet_id)) AS versions,
  min(received_at) AS first_received, max(received_at) AS last_received,
  max(retweet_count) - min(retweet_count) AS retweet_range
FROM tweets t GROUP BY tweet_id HAVING count(*) > 1
"""


def sentiment_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return tw.sentiment_value_counts(_tweets(spark, source_dir))


def tweet_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return tw.column_profile(_tweets(spark, source_dir))


def tweet_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    return tw.preview(_tweets(spark, source_dir), n)


def tweet_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tw.tweet_versions(_tweets(spark, source_dir))


def tweet_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return tw.arrival_lag(_tweets(spark, source_dir))


def parse_tweet_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return tw.parse_coordinates(_tweets(spark, source_dir))


def tweet_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    return tw.tweet_tags(_tweets(spark, source_dir))


def gold_label_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    return tw.gold_confusion(_tweets(spark, source_dir))


def gold_label_agreement_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crowd labels scored against expert labels as if they were predictions."""
    from plover.operators.evaluation import metrics_from_pairs

    pairs = tw.gold_pairs(_tweets(spark, source_dir))
    return metrics_from_pairs(pairs, truth="gold_label", prediction="crowd_label")


# ---------------------------------------------------------------- clean-table analytics

def airline_sentiment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return tw.sentiment_distribution(tw.clean_tweets(_tweets(spark, source_dir)))


def negative_reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = tw.clean_tweets(_tweets(spark, source_dir), keep=("negativereason",))
    return tw.negative_reasons(clean)


def daily_airline_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_sentiment(tw.clean_tweets(_tweets(spark, source_dir)))


def rolling_airline_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.rolling_sentiment(tw.clean_tweets(_tweets(spark, source_dir)))


def top_retweeted_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.top_retweeted(tw.current_valid_tweets(_tweets(spark, source_dir)))


def author_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.author_activity(tw.current_valid_tweets(_tweets(spark, source_dir)))


def complaint_episodes(spark: SparkSession, source_dir: str, gap_hours: float = 24) -> DataFrame:
    """Episodes of an author's tweets to an airline that hold a complaint, and how they end."""
    return trends.complaint_episodes(tw.current_valid_tweets(_tweets(spark, source_dir)), gap_hours)


def approx_distinct_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = tw.clean_tweets(_tweets(spark, source_dir), keep=("name",))
    return trends.approx_distinct_authors(clean)


def approx_retweet_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.approx_retweet_quantiles(tw.current_valid_tweets(_tweets(spark, source_dir)))
