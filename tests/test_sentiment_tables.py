import math
import os

import pytest
from pyspark.sql import functions as F

from plover.plans import sentiment_tables as st
from tests.oracle import assert_same, duck

CASES = [
    (st.tweet_word_tokens, st.TWEET_WORD_TOKENS_SQL),
    (st.category_indexes, st.CATEGORY_INDEXES_SQL),
    (st.classifier_cleaned_tweets, st.CLASSIFIER_CLEANED_TWEETS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    source = os.path.join(data_root, scale)
    assert_same(job(spark, source), source, sql)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_hashed_counts_add_up_to_words(spark, odd):
    # Every token counts, the empty tokens of repeated white space included.
    words = st.tweet_word_tokens(spark, odd).agg(F.sum(F.size("words"))).first()[0]
    counts = st.hashed_term_frequencies(spark, odd)
    assert counts.agg(F.sum("count")).first()[0] == words
    assert counts.filter((F.col("slot") < 0) | (F.col("slot") >= 2000)).count() == 0
    assert counts.groupBy("row_no", "slot").count().filter("count > 1").count() == 0


def test_idf_is_log_ratio_of_document_frequency(spark, odd):
    _, n = duck(odd, "SELECT count(*) FROM tweets WHERE text IS NOT NULL")
    n_docs = n[0][0]
    counts = st.hashed_term_frequencies(spark, odd)
    freq = {r.slot: r.df for r in counts.groupBy("slot").agg(F.count("*").alias("df")).collect()}
    rows = st.idf_weights(spark, odd).collect()
    assert len(rows) == 2000
    for r in rows:
        assert r.doc_freq == freq.get(r.slot, 0)
        assert math.isclose(r.idf, math.log((n_docs + 1) / (r.doc_freq + 1)), rel_tol=1e-12)


def test_tfidf_is_count_times_idf(spark, odd):
    idf = {r.slot: r.idf for r in st.idf_weights(spark, odd).collect()}
    counts = {(r.row_no, r.slot): r["count"] for r in st.hashed_term_frequencies(spark, odd).collect()}
    tfidf = st.tfidf_features(spark, odd).collect()
    assert len(tfidf) == len(counts)
    for r in tfidf:
        assert math.isclose(r.tfidf, counts[(r.row_no, r.slot)] * idf[r.slot], rel_tol=1e-12, abs_tol=1e-12)


def test_feature_vectors_lead_with_side_features(spark, odd):
    rows = {r.row_no: r for r in st.model_input_rows(spark, odd).collect()}
    vec = st.sentiment_feature_vectors(spark, odd).filter(F.col("slot") < 4).collect()
    side = ["sentiment_confidence", "reason_confidence", "retweets", "airline_index"]
    for r in vec:
        assert r.value == rows[r.row_no][side[r.slot]]
    assert st.sentiment_feature_vectors(spark, odd).agg(F.max("slot")).first()[0] < 2004


def test_split_covers_rows_once(spark, odd):
    split = st.train_test_split(spark, odd).collect()
    model_rows = st.model_input_rows(spark, odd).count()
    assert len(split) == model_rows
    assert len({r.row_no for r in split}) == model_rows
    test_share = sum(r.split == "test" for r in split) / model_rows
    assert 0.05 < test_share < 0.15


def test_base_logistic_regression_metrics(spark, odd):
    out = os.path.join(spark.sparkContext.getCheckpointDir(), "lr-metrics-test")
    metrics = {r.metric: r.value for r in st.fit_logistic_regression(spark, odd, out).collect()}
    assert set(metrics) == set(st.METRICS)
    assert all(0.0 <= v <= 1.0 for v in metrics.values())


def test_ablation_cuts_one_input_at_a_time(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(st, "chosen_params", lambda *_: {"reg_param": 0.001, "max_iter": 10})
    rows = {r["left_out"]: r for r in st.sentiment_feature_ablation(spark, sf_mid).collect()}
    assert set(rows) == {"none", "sentiment_confidence", "reason_confidence", "retweets", "airline", "text"}
    assert len({r["test_rows"] for r in rows.values()}) == 1
    for r in rows.values():
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["weighted_f1"] <= 1
        assert abs(rows["none"]["accuracy"] - r["accuracy"] - r["accuracy_loss"]) < 1e-12
    # Only negative tweets have a reason, and its confidence tells them apart.
    assert rows["reason_confidence"]["accuracy_loss"] > 0 and len({r["accuracy"] for r in rows.values()}) > 2


def test_ablation_deals_rows_out_once(spark, odd, monkeypatch):
    """Both sides' features are built from stored rows, which are let go before the fits."""
    dealt, stored, deal, write = [], [], st.clf.spread, st.store.write_and_read
    monkeypatch.setattr(st, "chosen_params", lambda *_: {"reg_param": 0.001, "max_iter": 10})
    monkeypatch.setattr(st.clf, "spread", lambda *args, **how: dealt.append(deal(*args, **how)) or dealt[-1])
    monkeypatch.setattr(st.store, "write_and_read", lambda *args: (
        stored.append(dealt[-1].storageLevel.useMemory) or write(*args)))
    monkeypatch.setattr(st.clf, "without_each_input", lambda model, params, train, test: {
        "none": test.select("label", F.col("label").alias("prediction"))})
    assert [r["accuracy"] for r in st.sentiment_feature_ablation(spark, odd).collect()] == [1.0]
    assert stored == [True, True] and not dealt[-1].storageLevel.useMemory
