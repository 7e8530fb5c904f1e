"""Topic jobs over the tweets table: tokens, term counts, vocabulary, count vectors,
LDA topics and the text report of the best and worst airlines.

The corpus is the tweets of the airlines with the highest and the lowest mean
satisfaction score. Its tokens are lower-cased words of four or more letters
without stop words; the twenty most frequent terms are dropped before the
rest is numbered, and a four-topic EM LDA is fitted to the count vectors.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.ids import consecutive_ids
from plover.functions.normalize import normalize_name
from plover.functions.text import stop_words_sql_list
from plover.operators import ranking, trends
from plover.operators import tweets as tw
from plover.operators import topics as tp
from plover.session import new_output_dir
from plover.sources import store
from plover.plans.tweet_tables import BEST_WORST_AIRLINES_SQL, CLEAN_TWEETS_SQL, EXTREME_AIRLINE_TWEETS_SQL
from plover.sources.tables import read_numbered, read_table

TOPICS = 4
TOP_TERMS = 15
DROP_TOP = 20
SEED = 42
# Topic models of single airlines that are fitted side by side.
FITS_AT_A_TIME = 4

_WS_SQL = "[\\t\\n\\x0B\\f\\r ]"

TOKENS_EXPR_SQL = f"""list_filter(regexp_split_to_array(lower(text), '{_WS_SQL}'),
  lambda t: length(t) >= 4 AND regexp_full_match(t, '\\p{{L}}+')
       AND NOT list_contains({stop_words_sql_list()}, t))"""

TOPIC_TOKENS_SQL = f"""
SELECT tweet_id, {TOKENS_EXPR_SQL} AS tokens
FROM tweets WHERE text IS NOT NULL
"""

CORPUS_TERM_COUNTS_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS doc, tokens FROM ({TOPIC_TOKENS_SQL}) s),
o AS (SELECT doc, unnest(tokens) AS term FROM d)
SELECT term, count(*) AS term_count, count(DISTINCT doc) AS doc_count FROM o GROUP BY term
"""


def topic_vocabulary_sql(extreme_tweets_sql: str) -> str:
    """The vocabulary of the tweets that ``extreme_tweets_sql`` selects."""
    return f"""
WITH x AS ({extreme_tweets_sql}),
tok AS ({TOPIC_TOKENS_SQL.replace('FROM tweets WHERE', 'FROM x WHERE')}),
c AS (SELECT term, count(*) AS term_count FROM (SELECT unnest(tokens) AS term FROM tok) u GROUP BY term),
n AS (SELECT term, term_count, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS pos FROM c)
SELECT term, CAST(pos - {DROP_TOP} AS INTEGER) AS term_id, term_count FROM n WHERE pos >= {DROP_TOP}
"""


TOPIC_VOCABULARY_SQL = topic_vocabulary_sql(EXTREME_AIRLINE_TWEETS_SQL)

TOPIC_COUNT_VECTORS_SQL = f"""
WITH d AS (SELECT row_no, tweet_id, {TOKENS_EXPR_SQL} AS tokens
           FROM (SELECT *, row_number() OVER () - 1 AS row_no FROM tweets)
           WHERE text IS NOT NULL AND airline IN (SELECT airline FROM ({BEST_WORST_AIRLINES_SQL})))
SELECT row_no, tweet_id, term_id, count(*) AS count
FROM (SELECT row_no, tweet_id, unnest(tokens) AS term FROM d) JOIN ({TOPIC_VOCABULARY_SQL}) USING (term)
GROUP BY row_no, tweet_id, term_id
"""


def _tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "tweets")


def _extremes(tweets: DataFrame) -> DataFrame:
    return ranking.best_and_worst(ranking.group_means(ranking.scored_tweets(tweets)))


def _by_airline_name(tweets: DataFrame) -> DataFrame:
    """Tweets with the spellings of an airline's name made one."""
    return tweets.withColumn("airline", normalize_name("airline"))


def _extreme_documents(spark: SparkSession, source_dir: str, as_stored: bool = True) -> DataFrame:
    """Numbered tweets with text of the best and worst airline, with their tokens.

    Airlines count by stored name or, unless ``as_stored``, by normalised name.
    """
    numbered, tweets = read_numbered(spark, source_dir, "tweets"), _tweets(spark, source_dir)
    if not as_stored:
        numbered, tweets = _by_airline_name(numbered), _by_airline_name(tweets)
    docs = ranking.extreme_group_rows(numbered, _extremes(tweets), leading=("row_no",))
    return tp.with_topic_tokens(docs)


def _vocabulary_checked(docs: DataFrame) -> tuple[DataFrame, int]:
    vocab = tp.vocabulary(docs, DROP_TOP).cache()
    return vocab, tp.require_terms(vocab)


# ---------------------------------------------------------------- text preparation


def topic_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic-model tokens of every tweet with text."""
    tweets = ranking.with_text(_tweets(spark, source_dir))
    return tweets.select("tweet_id", tp.topic_tokens("text").alias("tokens"))


def corpus_term_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences and documents of each token over all tweets with text."""
    tweets = ranking.with_text(_tweets(spark, source_dir))
    return tp.term_counts(tp.with_topic_tokens(tweets))


def topic_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbered vocabulary of the best and worst airlines' tweets, top terms dropped."""
    vocab, _ = _vocabulary_checked(_extreme_documents(spark, source_dir))
    return vocab


def topic_count_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse (document, term, count) rows of the best and worst airlines' tweets."""
    docs = _extreme_documents(spark, source_dir)
    vocab, n_terms = _vocabulary_checked(docs)
    return tp.count_vectors_long(docs, vocab, vocab_small=n_terms <= tp.BROADCAST_TERMS).select(
        "row_no", "tweet_id", F.col("term_id").cast("int"), F.col("count").cast("long")
    )


# ---------------------------------------------------------------- topic models


def _fit_extreme_topics(spark: SparkSession, source_dir: str, k: int, seed: int,
                        as_stored: bool = True):
    docs = _extreme_documents(spark, source_dir, as_stored)
    vocab, _ = _vocabulary_checked(docs)
    vectors = tp.count_vectors(docs, tp.vocabulary_list(vocab)).select(
        "row_no", "tweet_id", "airline", "features"
    ).cache()
    model = tp.fit_lda(vectors, k=k, seed=seed)
    return model, vocab, vectors


def extreme_airline_topics(spark: SparkSession, source_dir: str, k: int = TOPICS,
                           n_terms: int = TOP_TERMS, seed: int = SEED) -> DataFrame:
    """The heaviest terms of each topic of one LDA over the best and worst airlines' tweets."""
    model, vocab, _ = _fit_extreme_topics(spark, source_dir, k, seed)
    return tp.describe_topics(model, vocab, n_terms)


def tweet_topic_mixture(spark: SparkSession, source_dir: str, k: int = TOPICS,
                        seed: int = SEED) -> DataFrame:
    """Each best- or worst-airline tweet's weight on each fitted topic, airlines by normalised name."""
    model, _, vectors = _fit_extreme_topics(spark, source_dir, k, seed, as_stored=False)
    return tp.topic_mixture(model, vectors, ("row_no", "tweet_id", "airline"))


def airline_vocabularies(tokenized: DataFrame, drop_top: int = DROP_TOP) -> DataFrame:
    """Per-airline vocabularies, numbered by falling count then term, top terms dropped.

    One distributed numbering over (airline, count, term) and one small
    aggregate of each airline's first position; no airline's terms are
    gathered into one task.
    """
    counts = tp.term_counts(tokenized, by=("airline",)).select("airline", "term", "term_count")
    numbered = consecutive_ids(counts, [F.asc("airline"), F.desc("term_count"), F.asc("term")], "_pos")
    first = numbered.groupBy("airline").agg(F.min("_pos").alias("_first"))
    ranked = numbered.join(first, "airline").withColumn("_rank", F.col("_pos") - F.col("_first"))
    return ranked.filter(F.col("_rank") >= drop_top).select(
        "airline", "term", (F.col("_rank") - drop_top).cast("int").alias("term_id"), "term_count"
    )


def topics_per_airline(spark: SparkSession, source_dir: str, k: int = TOPICS,
                       n_terms: int = TOP_TERMS, seed: int = SEED) -> DataFrame:
    """Four topics fitted separately to each airline's tweets, with their heaviest terms.

    Every model is a distributed EM LDA. Several are fitted at a time, so that the tasks of
    large airlines fill the cluster while small ones wait for their next iteration.
    """
    tweets = ranking.with_text(_tweets(spark, source_dir)).filter(F.col("airline").isNotNull())
    docs = tp.with_topic_tokens(tweets.select("tweet_id", "airline", "text")).cache()
    vocabs = airline_vocabularies(docs).cache()
    sizes = vocabs.groupBy("airline").agg(F.sum("term_count").alias("n")).orderBy(F.desc("n"), "airline")
    airlines = [r["airline"] for r in sizes.collect()]

    def fit(airline: str) -> DataFrame:
        vocab = vocabs.filter(F.col("airline") == airline).select("term", "term_id")
        own = docs.filter(F.col("airline") == airline)
        vectors = tp.count_vectors(own, tp.vocabulary_list(vocab)).select("features")
        model = tp.fit_lda(vectors, k=k, seed=seed)
        described = tp.describe_topics(model, vocab, n_terms)
        return _materialise(described.select(F.lit(airline).alias("airline"), "*"))

    with ThreadPool(FITS_AT_A_TIME) as pool:
        # The largest airlines start first; chunks of one keep every thread busy to the end.
        parts = pool.map(fit, airlines, chunksize=1)
    vocabs.unpersist()
    docs.unpersist()
    if not parts:
        return spark.createDataFrame([], "airline string, topic int, rank int, term string, weight double")
    return reduce(DataFrame.unionByName, parts)


def _materialise(df: DataFrame) -> DataFrame:
    """Pin a small result (k x n rows) so that a later action does not refit its model."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


# ---------------------------------------------------------------- report


def topic_report_lines(extremes: DataFrame, topics: DataFrame) -> DataFrame:
    """Numbered lines: best and worst airline with their means, then one block per topic."""
    heads = extremes.select(
        F.lit(0).alias("section"),
        F.when(F.col("rank") == "best", 0).otherwise(1).alias("topic"),
        F.lit(-1).alias("rank"),
        F.concat(F.initcap("rank"), F.lit(" airline: "), F.col("airline"), F.lit(", mean score "),
                 F.format_number("mean_score", 4)).alias("line"),
    )
    titles = topics.select("topic").distinct().select(
        F.lit(1).alias("section"), "topic", F.lit(-1).alias("rank"),
        F.concat(F.lit("TOPIC "), F.col("topic").cast("string")).alias("line"),
    )
    body = topics.select(
        F.lit(1).alias("section"), "topic", "rank",
        F.concat(F.col("term"), F.lit("\t"), F.col("weight").cast("string")).alias("line"),
    )
    lines = heads.unionByName(titles).unionByName(body)
    # Two head lines plus k x (n + 1) topic lines: numbering them in one window is safe.
    order = Window.orderBy("section", "topic", "rank")
    return lines.select(F.row_number().over(order).cast("int").alias("line_no"), "line")


def airline_topic_report(spark: SparkSession, source_dir: str, output: str | None = None,
                         k: int = TOPICS, n_terms: int = TOP_TERMS, seed: int = SEED) -> DataFrame:
    """Rank airlines by normalised name and report the best and worst ones' topics as text."""
    extremes = _materialise(_extremes(_by_airline_name(_tweets(spark, source_dir))))
    model, vocab, _ = _fit_extreme_topics(spark, source_dir, k, seed, as_stored=False)
    topics = tp.describe_topics(model, vocab, n_terms)
    lines = _materialise(topic_report_lines(extremes, _materialise(topics)))
    store.write_lines(lines, output or new_output_dir(spark, "topic-report"))
    return lines


# ---------------------------------------------------------------- characteristic terms

SENTIMENT_TOP_TERMS = 25
AIRLINE_TOP_TERMS = 15

_CLEAN_TOKENS_SQL = f"""
SELECT sentiment, airline, {TOKENS_EXPR_SQL} AS tokens
FROM ({CLEAN_TWEETS_SQL}) c
"""

SENTIMENT_TERM_COUNTS_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS doc, sentiment, tokens FROM ({_CLEAN_TOKENS_SQL}) s),
c AS (SELECT sentiment, term, count(*) AS term_count, count(DISTINCT doc) AS doc_count
      FROM (SELECT doc, sentiment, unnest(tokens) AS term FROM d) o GROUP BY sentiment, term),
r AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY term_count DESC, term) AS rank FROM c)
SELECT sentiment, CAST(rank AS INTEGER) AS rank, term, term_count, doc_count
FROM r WHERE rank <= {SENTIMENT_TOP_TERMS}
"""

DISTINCTIVE_AIRLINE_TERMS_SQL = f"""
WITH t AS ({_CLEAN_TOKENS_SQL}),
n AS (SELECT count(DISTINCT airline) AS a FROM t),
tf AS (SELECT airline, term, count(*) AS tf FROM (SELECT airline, unnest(tokens) AS term FROM t) o
       GROUP BY airline, term),
s AS (SELECT airline, term, tf, count(*) OVER (PARTITION BY term) AS airlines_using FROM tf),
w AS (SELECT airline, term, tf, airlines_using, tf * ln((n.a + 1.0) / (airlines_using + 1.0)) AS score
      FROM s, n),
r AS (SELECT *, row_number() OVER (PARTITION BY airline ORDER BY score DESC, term) AS rank
      FROM w WHERE score > 0)
SELECT airline, CAST(rank AS INTEGER) AS rank, term, tf, airlines_using, score
FROM r WHERE rank <= {AIRLINE_TOP_TERMS}
"""


def _clean_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = tw.clean_tweets(_tweets(spark, source_dir))
    return tp.with_topic_tokens(clean.select("tweet_id", "sentiment", "airline", "text"))


def sentiment_term_counts(spark: SparkSession, source_dir: str,
                          k: int = SENTIMENT_TOP_TERMS) -> DataFrame:
    """The k most frequent cleaned terms of each sentiment over the clean tweets."""
    counts = tp.term_counts(_clean_tokens(spark, source_dir), by=("sentiment",))
    top = trends.top_per_group(counts, "sentiment", [F.desc("term_count"), F.asc("term")], k)
    return top.select("sentiment", F.col("rank").cast("int"), "term", "term_count", "doc_count")


def distinctive_airline_terms(spark: SparkSession, source_dir: str,
                              k: int = AIRLINE_TOP_TERMS) -> DataFrame:
    """Each airline's k terms of highest tf x ln((A + 1) / (n_t + 1)).

    tf counts a term's occurrences in the airline's clean tweets, A is the
    number of airlines and n_t the number of airlines using the term. The
    airline count is one scalar aggregate; n_t is a count over the term's
    rows, of which there are at most A, so no term's group grows with the data.
    """
    docs = _clean_tokens(spark, source_dir)
    airlines = docs.agg(F.count_distinct("airline").alias("a")).first()["a"]
    tf = tp.term_counts(docs, by=("airline",)).select("airline", "term", F.col("term_count").alias("tf"))
    using = tf.withColumn("airlines_using", F.count(F.lit(1)).over(Window.partitionBy("term")))
    score = F.col("tf") * F.log((F.lit(airlines) + 1.0) / (F.col("airlines_using") + 1.0))
    scored = using.withColumn("score", score).filter(F.col("score") > 0)
    top = trends.top_per_group(scored, "airline", [F.desc("score"), F.asc("term")], k)
    return top.select("airline", F.col("rank").cast("int"), "term", "tf", "airlines_using", "score")
