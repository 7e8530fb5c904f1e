"""Classifier features: category indexes, hashed term counts, IDF and the feature vector.

Term hashing uses Spark ML's ``HashingTF`` (MurmurHash3 x86 32-bit, seed 42,
over UTF-8 bytes), so slots agree with a fitted ``PipelineModel``. Long-form
views read the indices and values that a vector column stores, without a
Python UDF.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    HashingTF, IDF, SQLTransformer, StopWordsRemover, StringIndexer, Tokenizer, VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.text import ENGLISH_STOP_WORDS

NUM_FEATURES = 2000
SIDE_FEATURES = ("sentiment_confidence", "reason_confidence", "retweets", "airline_index")
LABELS = ("negative", "neutral", "positive")

# Category tables above this many values are joined by shuffle instead of broadcast.
BROADCAST_CATEGORIES = 1_000_000


def join_categories(rows: DataFrame, table: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join a per-value table, broadcasting it only when its row count is under the bound."""
    small = table.count() <= BROADCAST_CATEGORIES
    return rows.join(F.broadcast(table) if small else table, on, how)


def frequency_index(rows: DataFrame, column: str) -> DataFrame:
    """(value, idx, rows): distinct non-null values numbered by falling count, ties by value.

    The window runs over the distinct values only, after a map-side combined
    count, so a value holding a third of all rows costs one partial count per
    task.
    """
    counts = (
        rows.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.orderBy(F.desc("rows"), F.asc("value"))
    return counts.select("value", (F.row_number().over(order) - 1).cast("int").alias("idx"), "rows")


def with_frequency_index(rows: DataFrame, column: str, out: str, null_value: Column | None = None
                         ) -> DataFrame:
    """Add ``out``, the frequency index of ``column``; nulls get ``null_value``."""
    table = frequency_index(rows, column).select(F.col("value").alias(column), F.col("idx").alias(out))
    keyed = rows.withColumn("_is_null", F.col(column).isNull())
    joined = join_categories(keyed, table, column)
    if null_value is not None:
        joined = joined.withColumn(out, F.when(F.col("_is_null"), null_value).otherwise(F.col(out)))
    return joined.drop("_is_null")


def zero_filled(c: str) -> Column:
    """A double column with null and NaN as 0."""
    v = F.col(c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def text_stages(text: str = "text", words: str = "words", tf: str = "tf",
                num_features: int = NUM_FEATURES) -> list:
    """Tokenise, drop stop words ignoring case and hash the words into term counts."""
    raw = f"_{words}_raw"
    return [
        Tokenizer(inputCol=text, outputCol=raw),
        StopWordsRemover(inputCol=raw, outputCol=words, caseSensitive=False,
                         stopWords=list(ENGLISH_STOP_WORDS)),
        HashingTF(inputCol=words, outputCol=tf, numFeatures=num_features),
    ]


def feature_stages(index_airline: bool, num_features: int = NUM_FEATURES) -> list:
    """Stages that turn model rows into the 2,004-slot ``features`` vector.

    With ``index_airline`` the airline index is learnt by a ``StringIndexer``
    (nulls and unseen airlines after all seen ones), so that a pipeline fitted
    on training rows alone learns every feature statistic from them.
    """
    stages = []
    side = list(SIDE_FEATURES)
    if index_airline:
        # The sum sheds the index's category list: trees then treat it as a number and
        # need no more bins than airlines.
        stages += [
            StringIndexer(inputCol="airline", outputCol="airline_code",
                          handleInvalid="keep", stringOrderType="frequencyDesc"),
            SQLTransformer(statement="SELECT *, airline_code + 0D AS airline_index FROM __THIS__"),
        ]
    stages += text_stages(num_features=num_features)
    stages += [
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=side + ["tfidf"], outputCol="features", handleInvalid="keep"),
    ]
    return stages


def features_pipeline(index_airline: bool, num_features: int = NUM_FEATURES) -> Pipeline:
    return Pipeline(stages=feature_stages(index_airline, num_features))


def vector_entries(df: DataFrame, vector: str, keep: list[str], index: str = "slot",
                   value: str = "value") -> DataFrame:
    """One row per stored entry of a sparse or dense vector column."""
    parsed = df.select(*keep, F.unwrap_udt(F.col(vector)).alias("_v"))
    idx = F.coalesce(
        F.col("_v.indices"),
        F.sequence(F.lit(0), F.greatest(F.size("_v.values") - 1, F.lit(-1))),
    )
    pairs = parsed.select(*keep, F.explode(F.arrays_zip(idx.alias("i"), F.col("_v.values").alias("x"))).alias("_e"))
    return pairs.select(*keep, F.col("_e.i").cast("int").alias(index), F.col("_e.x").alias(value))


def hashed_counts(docs: DataFrame, keep: list[str], words: str = "words",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """(keep..., slot, count) for the words of each document; empty documents give no rows."""
    tf = HashingTF(inputCol=words, outputCol="_tf", numFeatures=num_features).transform(docs)
    return vector_entries(tf, "_tf", keep, "slot", "count")


def idf_table(counts: DataFrame, n_docs: Column | int, spark, num_features: int = NUM_FEATURES
              ) -> DataFrame:
    """(slot, doc_freq, idf) for every slot; idf = ln((N + 1) / (doc_freq + 1)).

    Document frequencies are one map-side combined count over at most
    ``num_features`` keys.
    """
    freq = counts.groupBy("slot").agg(F.count(F.lit(1)).alias("doc_freq"))
    slots = spark.range(num_features).select(F.col("id").cast("int").alias("slot"))
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return slots.join(freq, "slot", "left").select(
        "slot",
        F.coalesce("doc_freq", F.lit(0)).cast("long").alias("doc_freq"),
        F.log((n + 1) / (F.coalesce("doc_freq", F.lit(0)) + 1)).alias("idf"),
    )


def tfidf_long(counts: DataFrame, idf: DataFrame, keep: list[str]) -> DataFrame:
    """count x idf for every stored count; the idf table has ``num_features`` rows."""
    return counts.join(F.broadcast(idf.select("slot", "idf")), "slot").select(
        *keep, "slot", (F.col("count") * F.col("idf")).alias("tfidf")
    )
