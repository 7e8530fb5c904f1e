import os

import pytest

from plover.plans import topic_tables as tt
from plover.operators.topics import EmptyVocabularyError
from tests.oracle import assert_same, duck

CASES = [
    (tt.topic_tokens, tt.TOPIC_TOKENS_SQL),
    (tt.corpus_term_counts, tt.CORPUS_TERM_COUNTS_SQL),
    (tt.sentiment_term_counts, tt.SENTIMENT_TERM_COUNTS_SQL),
    (tt.distinctive_airline_terms, tt.DISTINCTIVE_AIRLINE_TERMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    source = os.path.join(data_root, scale)
    assert_same(job(spark, source), source, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_vocabulary_matches_sql_or_fails_when_empty(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    _, want = duck(source, tt.TOPIC_VOCABULARY_SQL)
    if want:
        assert_same(tt.topic_vocabulary(spark, source), source, tt.TOPIC_VOCABULARY_SQL)
    else:
        with pytest.raises(EmptyVocabularyError):
            tt.topic_vocabulary(spark, source).collect()


@pytest.fixture(scope="module")
def sf_large(data_root):
    return os.path.join(data_root, "sf0.1")


def test_extreme_topics_shape(spark, sf_large):
    rows = tt.extreme_airline_topics(spark, sf_large).collect()
    topics = {}
    for r in rows:
        topics.setdefault(r["topic"], []).append(r)
    assert sorted(topics) == list(range(tt.TOPICS))
    for terms in topics.values():
        n_vocab = tt.topic_vocabulary(spark, sf_large).count()
        assert [r["rank"] for r in sorted(terms, key=lambda r: r["rank"])] == list(
            range(min(tt.TOP_TERMS, n_vocab)))
        weights = [r["weight"] for r in sorted(terms, key=lambda r: r["rank"])]
        assert weights == sorted(weights, reverse=True)
        assert all(0 < w <= 1 for w in weights)
        assert sum(weights) <= 1 + 1e-9
        assert len({r["term"] for r in terms}) == len(terms)


def test_count_vectors_match_sql(spark, sf_large):
    assert_same(tt.topic_count_vectors(spark, sf_large), sf_large, tt.TOPIC_COUNT_VECTORS_SQL)


def test_topic_report_lines(spark):
    extremes = spark.createDataFrame(
        [("worst", "air b", 1.25), ("best", "air a", 4.5)], "rank string, airline string, mean_score double")
    topics = spark.createDataFrame(
        [(1, 0, "gate", 0.5), (0, 1, "seat", 0.125), (0, 0, "crew", 0.25)],
        "topic int, rank int, term string, weight double")
    lines = {r["line_no"]: r["line"] for r in tt.topic_report_lines(extremes, topics).collect()}
    assert [lines[i + 1] for i in range(len(lines))] == [
        "Best airline: air a, mean score 4.5000", "Worst airline: air b, mean score 1.2500",
        "TOPIC 0", "crew\t0.25", "seat\t0.125", "TOPIC 1", "gate\t0.5"]


def test_topic_mixture_sums_to_one(spark, sf_large):
    mix = tt.tweet_topic_mixture(spark, sf_large)
    sums = mix.groupBy("row_no").sum("weight").collect()
    assert sums
    # A document with no vocabulary term gets an all-zero mixture.
    assert all(abs(r[1] - 1.0) < 1e-6 or r[1] == 0.0 for r in sums)
    assert any(abs(r[1] - 1.0) < 1e-6 for r in sums)


def test_topics_per_airline_are_its_own(spark, data_root):
    source = os.path.join(data_root, "odd")
    found = {}
    for r in tt.topics_per_airline(spark, source).collect():
        found.setdefault((r["airline"], r["topic"]), []).append((r["rank"], r["weight"], r["term"]))
    assert found and {topic for _, topic in found} == {0, 1, 2, 3}
    _, terms = duck(source, f"""
      SELECT airline, term, n, row_number() OVER (PARTITION BY airline ORDER BY n DESC, term) AS place FROM (
        SELECT airline, term, count(*) AS n FROM (
          SELECT airline, unnest({tt.TOKENS_EXPR_SQL}) AS term FROM tweets
          WHERE text IS NOT NULL AND airline IS NOT NULL) GROUP BY ALL)""")
    vocabulary = {}
    for airline, term, _, place in terms:
        if place > tt.DROP_TOP:
            vocabulary.setdefault(airline, set()).add(term)
    assert {airline for airline, _ in found} == set(vocabulary)
    for (airline, _), rows in found.items():
        ranks, weights, words = zip(*sorted(rows))
        assert len(rows) == min(tt.TOP_TERMS, len(vocabulary[airline])) == len(set(words))
        assert set(words) <= vocabulary[airline] and list(weights) == sorted(weights, reverse=True)
        assert 0 < weights[-1] and sum(weights) <= 1 + 1e-9
