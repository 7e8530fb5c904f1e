"""Sentiment classifier jobs over the tweets table.

The chain: words → hashed term counts → IDF → TF-IDF → modelling rows → the
2,004-slot feature vector (four side features, then 2,000 TF-IDF slots) →
a seeded 90/10 split → five-fold tuning of a logistic regression and a random
forest → hold-out metrics, predictions and a text report.

Modelling rows are the tweets with text whose label is exactly negative,
neutral or positive. Every job that reports hold-out figures fits its feature
stages (IDF, airline index) on the training side alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.normalize import is_blank, normalize_label
from plover.functions.text import classifier_words, stop_words_sql_list
from plover.operators import classifiers as clf
from plover.operators import evaluation
from plover.operators import features as ft
from plover.session import join_path, new_output_dir
from plover.sources import store
from plover.sources.tables import read_numbered, read_table

METRICS = ("accuracy", "weighted_precision", "weighted_recall")

TWEET_WORD_TOKENS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, tweet_id, regexp_split_to_array(lower(text), '[\\t\\n\\x0B\\f\\r ]') AS w
           FROM tweets WHERE text IS NOT NULL),
trimmed AS (
  SELECT rid, tweet_id, w, coalesce(max(CASE WHEN w[i] <> '' THEN i END), 0) AS last
  FROM (SELECT rid, tweet_id, w, unnest(range(1, len(w) + 1)) AS i FROM t) GROUP BY ALL
)
SELECT tweet_id,
       CASE WHEN len(w) = 1 AND w[1] = '' THEN [''] ELSE
         list_filter(w[1:last], lambda x: NOT list_contains({stop_words_sql_list()}, x)) END AS words
FROM trimmed
"""

CATEGORY_INDEXES_SQL = """
WITH r AS (SELECT * FROM tweets WHERE text IS NOT NULL),
c AS (SELECT 'airline_sentiment' AS column_name, airline_sentiment AS value, count(*) AS rows
      FROM r WHERE airline_sentiment IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'airline', airline, count(*) FROM r WHERE airline IS NOT NULL GROUP BY 2)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value COLLATE "C") - 1 AS INTEGER) AS idx,
       rows
FROM c
"""

CLASSIFIER_CLEANED_TWEETS_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER () - 1 AS row_no FROM tweets)
           WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL),
l AS (SELECT airline_sentiment, row_number() OVER (ORDER BY count(*) DESC, airline_sentiment) - 1 AS label_index
      FROM k GROUP BY airline_sentiment),
a AS (SELECT airline, row_number() OVER (ORDER BY count(*) DESC, airline) - 1 AS airline_index
      FROM k WHERE airline IS NOT NULL GROUP BY airline)
SELECT row_no, tweet_id, label_index, trunc(airline_sentiment_confidence)::INT AS sentiment_confidence,
       CASE WHEN negativereason_confidence IS NULL OR isnan(negativereason_confidence) THEN 0
            ELSE trunc(negativereason_confidence)::INT END AS reason_confidence,
       retweet_count, airline_index, coalesce(negativereason, '0') AS negativereason, text
FROM k JOIN l USING (airline_sentiment) LEFT JOIN a USING (airline)
"""


def _tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "tweets")


def _numbered(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_numbered(spark, source_dir, "tweets")


# ---------------------------------------------------------------- text features


def tweet_word_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-cased whitespace-split words of every tweet with text, stop words removed."""
    tweets = _tweets(spark, source_dir).filter(F.col("text").isNotNull())
    return classifier_words(tweets).select("tweet_id", "words")


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    tweets = _numbered(spark, source_dir).filter(F.col("text").isNotNull())
    return classifier_words(tweets.select("row_no", "tweet_id", "text"))


def hashed_term_frequencies(spark: SparkSession, source_dir: str,
                            num_features: int = ft.NUM_FEATURES) -> DataFrame:
    """(row_no, tweet_id, slot, count): each tweet's words counted in hash slots."""
    counts = ft.hashed_counts(_documents(spark, source_dir), ["row_no", "tweet_id"],
                              num_features=num_features)
    return counts.select("row_no", "tweet_id", F.col("slot").cast("int"), F.col("count").cast("double"))


def _idf(spark: SparkSession, docs: DataFrame, counts: DataFrame, num_features: int) -> DataFrame:
    n_docs = docs.count()
    return ft.idf_table(counts, n_docs, spark, num_features)


def idf_weights(spark: SparkSession, source_dir: str, num_features: int = ft.NUM_FEATURES) -> DataFrame:
    """(slot, doc_freq, idf) for every hash slot over all tweets with text."""
    docs = _documents(spark, source_dir)
    counts = ft.hashed_counts(docs, ["row_no"], num_features=num_features)
    return _idf(spark, docs, counts, num_features)


def tfidf_features(spark: SparkSession, source_dir: str, num_features: int = ft.NUM_FEATURES) -> DataFrame:
    """(row_no, tweet_id, slot, tfidf): hashed counts weighted by IDF, not normalised."""
    docs = _documents(spark, source_dir)
    # Both the IDF and the result read the counts, so that texts are split into words once.
    counts = store.write_and_read(ft.hashed_counts(docs, ["row_no", "tweet_id"], num_features=num_features),
                                  new_output_dir(spark, "word-counts"))
    idf = _idf(spark, docs, counts, num_features)
    return ft.tfidf_long(counts, idf, ["row_no", "tweet_id"])


# ---------------------------------------------------------------- modelling rows


def category_indexes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency indexes of the label and airline values over tweets with text."""
    rows = _tweets(spark, source_dir).filter(F.col("text").isNotNull())
    parts = [
        ft.frequency_index(rows, c).select(F.lit(c).alias("column_name"), "value", "idx", "rows")
        for c in ("airline_sentiment", "airline")
    ]
    return parts[0].unionByName(parts[1])


def model_rows(tweets: DataFrame) -> DataFrame:
    """Labelled modelling rows of numbered tweets (needs ``row_no``).

    Pipelines learn the airline index from these; ``with_airline_index`` adds it for others.
    """
    rows = tweets.filter(F.col("text").isNotNull() & F.col("airline_sentiment").isin(*ft.LABELS))
    return ft.with_frequency_index(rows, "airline_sentiment", "label").select(
        "row_no", "tweet_id",
        F.col("label").cast("double").alias("label"),
        ft.zero_filled("airline_sentiment_confidence").alias("sentiment_confidence"),
        ft.zero_filled("negativereason_confidence").alias("reason_confidence"),
        ft.zero_filled("retweet_count").alias("retweets"),
        "airline", "text",
    )


def with_airline_index(rows: DataFrame) -> DataFrame:
    """Modelling rows with ``airline_index``; rows without an airline get the next free one."""
    n_airlines = ft.frequency_index(rows, "airline").count()
    indexed = ft.with_frequency_index(rows, "airline", "airline_index")
    return indexed.withColumn(
        "airline_index", F.coalesce(F.col("airline_index"), F.lit(n_airlines)).cast("double"))


def _model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_rows(_numbered(spark, source_dir))


def model_input_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned modelling rows: label index, zero-filled side features, airline index, text."""
    return with_airline_index(_model_rows(spark, source_dir)).select(
        "row_no", "tweet_id", "label", "sentiment_confidence", "reason_confidence", "retweets", "airline_index", "text")


def classifier_cleaned_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The classifier's original cleaning: fill by type, index categories, truncate numbers."""
    rows = _numbered(spark, source_dir).filter(
        F.col("text").isNotNull() & F.col("airline_sentiment").isNotNull()
    )
    rows = ft.with_frequency_index(rows, "airline_sentiment", "label_index")
    rows = ft.with_frequency_index(rows, "airline", "airline_index")
    return rows.select(
        "row_no", "tweet_id",
        F.col("label_index").cast("int"),
        F.col("airline_sentiment_confidence").cast("int").alias("sentiment_confidence"),
        ft.zero_filled("negativereason_confidence").cast("int").alias("reason_confidence"),
        "retweet_count",
        F.col("airline_index").cast("int"),
        F.coalesce(F.col("negativereason"), F.lit("0")).alias("negativereason"),
        "text",
    )


def _feature_rows(rows: DataFrame) -> DataFrame:
    """Modelling rows with the feature vector, IDF counted over all modelling rows."""
    rows = with_airline_index(rows)
    return ft.features_pipeline(index_airline=False).fit(rows).transform(rows)


def sentiment_feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """(row_no, slot, value): the non-zero entries of each row's 2,004-slot vector."""
    entries = ft.vector_entries(_feature_rows(_model_rows(spark, source_dir)), "features", ["row_no"], "slot", "value")
    return entries.filter(F.col("value") != 0)


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """(row_no, split): a seeded 90/10 train/test assignment of the modelling rows."""
    return _model_rows(spark, source_dir).select("row_no", clf.split_side().alias("split"))


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    side = rows.withColumn("_side", clf.split_side())
    train = side.filter(F.col("_side") == "train").drop("_side")
    test = side.filter(F.col("_side") == "test").drop("_side")
    return train, test


# ---------------------------------------------------------------- tuning

_CHOSEN: dict[tuple, dict] = {}


def _table_state(spark: SparkSession, source_dir: str) -> int:
    """A checksum of the tweets table's files, their sizes and times; no column is read."""
    files = _tweets(spark, source_dir).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]


def _tuned(spark: SparkSession, source_dir: str, model: str) -> list[tuple[dict, float]]:
    """Cross-validated scores of every candidate, on precomputed feature vectors."""
    # Indexes, IDF and vectors each read the rows, which are dealt out once for all of them.
    rows = clf.spread(_model_rows(spark, source_dir), model=model).persist()
    train, _ = _sides(_feature_rows(rows).select("row_no", "label", "features"))
    train = train.persist()
    try:
        train.count()
        rows.unpersist()
        return clf.cross_validate(model, train)
    finally:
        for table in (train, rows):
            table.unpersist()


def chosen_params(spark: SparkSession, source_dir: str, model: str) -> dict:
    """The tuned candidate of one family, tuned again only when the table's files have changed."""
    key = (source_dir, model, _table_state(spark, source_dir))
    if key not in _CHOSEN:
        scored = _tuned(spark, source_dir, model)
        _CHOSEN[key] = scored[clf.choose(scored)][0]
    return _CHOSEN[key]


def _tuning_frame(spark: SparkSession, model: str, scored, schema: str, names: list[str]) -> DataFrame:
    best = clf.choose(scored)
    rows = [tuple(p[n] for n in names) + (f1, i == best) for i, (p, f1) in enumerate(scored)]
    return spark.createDataFrame(rows, schema)


def tune_logistic_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold mean weighted F1 of each logistic-regression candidate; the best is chosen."""
    scored = _tuned(spark, source_dir, "logistic_regression")
    return _tuning_frame(spark, "logistic_regression", scored,
                         "reg_param double, max_iter int, mean_f1 double, chosen boolean",
                         ["reg_param", "max_iter"])


def tune_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold mean weighted F1 of each random-forest candidate; the best is chosen."""
    scored = _tuned(spark, source_dir, "random_forest")
    return _tuning_frame(spark, "random_forest", scored,
                         "num_trees int, max_depth int, mean_f1 double, chosen boolean",
                         ["num_trees", "max_depth"])


# ---------------------------------------------------------------- fitting and hold-out


def _holdout_metrics(fitted, test: DataFrame) -> DataFrame:
    pairs = clf.predictions(fitted, test, ["label"])
    return evaluation.metrics_from_pairs(pairs, "label", "prediction", METRICS)


def _fit_one(spark: SparkSession, source_dir: str, model: str, params: dict,
             output: str | None) -> DataFrame:
    train, test = _sides(clf.spread(_model_rows(spark, source_dir), model=model))
    fitted = clf.fit_pipeline(model, params, train.persist())
    metrics = _materialise(_holdout_metrics(fitted, test))
    train.unpersist()
    lines = metrics.select(
        F.row_number().over(_by_metric()).cast("int").alias("line_no"),
        F.concat(F.col("metric"), F.lit(": "), F.format_string("%.9g", "value")).alias("line"),
    )
    store.write_lines(lines, output or new_output_dir(spark, f"{model}-metrics"))
    return metrics


def _by_metric():
    from pyspark.sql import Window

    # Three rows, one per metric.
    return Window.orderBy(F.array_position(F.array(*[F.lit(m) for m in METRICS]), F.col("metric")))


def fit_logistic_regression(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Base logistic regression fitted on the training side; hold-out metrics."""
    return _fit_one(spark, source_dir, "logistic_regression", clf.LR_BASE, output)


def fit_random_forest(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Random forest of 50 trees, depth at most 20, fitted on the training side; hold-out metrics."""
    return _fit_one(spark, source_dir, "random_forest", clf.RF_BASE, output)


def _chosen_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test predictions of both tuned models, fitted on one table of features."""
    rows, test = _sides(clf.spread(_model_rows(spark, source_dir)))
    rows = rows.persist()
    features = ft.features_pipeline(index_airline=True).fit(rows)
    train, test = features.transform(rows).select("label", "features").persist(), features.transform(test)

    def predicted(model: str) -> DataFrame:
        fitted = clf.estimator(model, chosen_params(spark, source_dir, model)).fit(train)
        pred = clf.predictions(fitted, test, ["row_no", "label", "airline"])
        return pred.select(F.lit(model).alias("model"), "*")

    regression, forest = clf.for_both_models(predicted)
    both = regression.unionByName(forest).checkpoint(eager=True)
    for table in (train, rows):
        table.unpersist()
    return both


def predict_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both tuned classifiers refitted on the training side, predicting every test row."""
    return _chosen_predictions(spark, source_dir).drop("airline")


def holdout_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows per model, true label and predicted label."""
    pred = _chosen_predictions(spark, source_dir)
    return pred.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def holdout_metrics_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out rows, correct predictions and accuracy per model and stored airline."""
    pred = _chosen_predictions(spark, source_dir)
    hit = (F.col("prediction") == F.col("label")).cast("long")
    return pred.groupBy("model", "airline").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("correct")
    ).select("model", "airline", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


def _classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out metrics of both families, each tuned with feature stages refit per fold."""
    train, test = _sides(clf.spread(_model_rows(spark, source_dir)))
    train = train.persist()

    def measured(model: str) -> DataFrame:
        scored = clf.cross_validate(model, train, ft.feature_stages(index_airline=True))
        params = scored[clf.choose(scored)][0]
        fitted = clf.fit_pipeline(model, params, train)
        return _holdout_metrics(fitted, test).select(F.lit(model).alias("model"), "*")

    regression, forest = clf.for_both_models(measured)
    metrics = _materialise(regression.unionByName(forest))
    train.unpersist()
    return metrics


def report_lines(metrics: DataFrame) -> DataFrame:
    """Eight numbered lines: a heading per model, then its accuracy, precision and recall."""
    heads = {"logistic_regression": "Logistic regression", "random_forest": "Random forest"}
    labels = {"accuracy": "Accuracy", "weighted_precision": "Weighted precision",
              "weighted_recall": "Weighted recall"}
    model_pos = F.array_position(F.array(*[F.lit(m) for m in clf.MODEL_NAMES]), F.col("model"))
    metric_pos = F.array_position(F.array(*[F.lit(m) for m in METRICS]), F.col("metric"))
    label = F.element_at(F.create_map(*[x for kv in labels.items() for x in map(F.lit, kv)]), F.col("metric"))
    body = metrics.select(
        ((model_pos - 1) * 4 + metric_pos + 1).cast("int").alias("line_no"),
        F.concat(label, F.lit(": "), F.format_string("%.9g", "value")).alias("line"),
    )
    spark = metrics.sparkSession
    titles = spark.createDataFrame(
        [(i * 4 + 1, heads[m]) for i, m in enumerate(clf.MODEL_NAMES)], "line_no int, line string"
    )
    return titles.unionByName(body)


def classify_tweet_sentiment(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Tune, refit and evaluate both classifiers; write the metrics as a text report."""
    metrics = _classification_metrics(spark, source_dir)
    store.write_lines(report_lines(metrics), output or new_output_dir(spark, "classification-report"))
    return metrics


def classification_report_lines(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """The classification report's numbered lines, also written as one text file."""
    lines = _materialise(report_lines(_classification_metrics(spark, source_dir)))
    store.write_lines(lines, output or new_output_dir(spark, "classification-report"))
    return lines


def fit_sentiment_models(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Fit both tuned classifiers with their feature stages on the training side and save them."""
    base = output or new_output_dir(spark, "sentiment-models")
    train, _ = _sides(clf.spread(_model_rows(spark, source_dir)))
    train = train.persist()

    def fitted(model: str) -> tuple[str, str, str]:
        params = chosen_params(spark, source_dir, model)
        path = join_path(base, model)
        clf.fit_pipeline(model, params, train).write().save(path)
        return model, path, ", ".join(f"{k}={v}" for k, v in params.items())

    saved = clf.for_both_models(fitted)
    train.unpersist()
    return spark.createDataFrame(saved, "model string, path string, params string")


def sentiment_feature_ablation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out metrics of the tuned logistic regression without each of its inputs in turn.

    ``accuracy_loss`` is what leaving an input out costs. A large loss marks an input that
    carries the prediction, or one that gives the label away.
    """
    params = chosen_params(spark, source_dir, "logistic_regression")
    dealt = clf.spread(_model_rows(spark, source_dir), model="logistic_regression").persist()
    train, test = _sides(dealt)
    features = ft.features_pipeline(index_airline=True).fit(train)
    train, test = (
        store.write_and_read(features.transform(side).select("label", "features"),
                             new_output_dir(spark, "ablation-features"))
        for side in (train, test))
    dealt.unpersist()
    rows = []
    for left_out, predicted in clf.without_each_input("logistic_regression", params, train, test).items():
        # At most one row for each pair of labels.
        counts = _materialise(evaluation.confusion(predicted))
        scores = {r["metric"]: r["value"] for r in evaluation.metrics_from_confusion(
            counts, "label", "prediction", ("accuracy", "weighted_f1")).collect()}
        size = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        rows.append((left_out, size, scores.get("accuracy"), scores.get("weighted_f1")))
    table = spark.createDataFrame(rows, "left_out string, test_rows long, accuracy double, weighted_f1 double")
    return table.withColumn("accuracy_loss", F.lit(rows[0][2]) - F.col("accuracy"))


def score_unlabelled_tweets(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Predict a label for tweets with text but no usable label, with the tuned logistic regression.

    The model, fitted on all modelling rows, is saved with its feature stages
    under ``output``/model and the predictions are written under
    ``output``/predictions.
    """
    base = output or new_output_dir(spark, "unlabelled-scores")
    numbered = _numbered(spark, source_dir)
    rows = clf.spread(model_rows(numbered), model="logistic_regression")
    fitted = clf.fit_pipeline("logistic_regression",
                              chosen_params(spark, source_dir, "logistic_regression"), rows)
    fitted.write().save(join_path(base, "model"))
    usable = normalize_label("airline_sentiment").isin(*ft.LABELS)
    unlabelled = numbered.filter(
        F.col("text").isNotNull() & ~is_blank("text") & ~F.coalesce(usable, F.lit(False))
    ).select(
        "tweet_id", "received_at", "airline", "text",
        ft.zero_filled("airline_sentiment_confidence").alias("sentiment_confidence"),
        ft.zero_filled("negativereason_confidence").alias("reason_confidence"),
        ft.zero_filled("retweet_count").alias("retweets"),
    )
    names = _label_names(numbered)
    pred = clf.predictions(fitted, unlabelled, ["tweet_id", "received_at"])
    scored = pred.join(F.broadcast(names), "prediction").select(
        "tweet_id", "received_at", "sentiment", "probability"
    )
    path = join_path(base, "predictions")
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _label_names(numbered: DataFrame) -> DataFrame:
    """(prediction, sentiment): one row per label, at most three."""
    rows = numbered.filter(F.col("text").isNotNull() & F.col("airline_sentiment").isin(*ft.LABELS))
    return ft.frequency_index(rows, "airline_sentiment").select(
        F.col("idx").cast("double").alias("prediction"), F.col("value").alias("sentiment")
    )


def _materialise(df: DataFrame) -> DataFrame:
    """Pin a result of a few rows so that later actions do not refit its models."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
