"""Topic-model corpus, vocabulary, count vectors and EM LDA topics."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.ids import consecutive_ids
from plover.functions.text import term_occurrences, topic_tokens
from plover.session import shared_dir

# Vocabularies beyond this many terms are joined by shuffle instead of broadcast.
BROADCAST_TERMS = 2_000_000


class EmptyVocabularyError(ValueError):
    """Raised when dropping the most frequent terms leaves no vocabulary."""


def with_topic_tokens(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, topic_tokens(text))


def term_counts(tokenized: DataFrame, tokens: str = "tokens", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences and documents per term (and per ``by`` group).

    Each document is first reduced to its distinct terms with their counts, so
    the shuffle carries one entry per document and term.
    """
    per_doc = tokenized.select(*by, F.explode(term_occurrences(tokens)).alias("_t"))
    return per_doc.groupBy(*by, F.col("_t.term").alias("term")).agg(
        F.sum("_t.n").cast("long").alias("term_count"),
        F.count(F.lit(1)).alias("doc_count"),
    )


def vocabulary(tokenized: DataFrame, drop_top: int = 20, tokens: str = "tokens") -> DataFrame:
    """Terms by falling count, ties by term; the first ``drop_top`` dropped, the rest numbered.

    Numbering uses distributed consecutive ids, never a one-partition window.
    """
    counts = term_counts(tokenized, tokens).select("term", "term_count")
    numbered = consecutive_ids(counts, [F.desc("term_count"), F.asc("term")], "_pos")
    kept = numbered.filter(F.col("_pos") >= drop_top)
    return kept.select("term", (F.col("_pos") - drop_top).cast("int").alias("term_id"), "term_count")


def require_terms(vocab: DataFrame) -> int:
    n = vocab.count()
    if n == 0:
        raise EmptyVocabularyError(
            "no vocabulary left: the corpus has no more distinct terms than the number dropped"
        )
    return n


def count_vectors_long(docs: DataFrame, vocab: DataFrame, vocab_small: bool = True,
                       key: tuple[str, ...] = ("row_no", "tweet_id"), tokens: str = "tokens") -> DataFrame:
    """(document, term_id, count) for each vocabulary term of each document."""
    per_doc = docs.select(*key, F.explode(term_occurrences(tokens)).alias("_t")).select(
        *key, F.col("_t.term").alias("term"), F.col("_t.n").cast("long").alias("count")
    )
    ids = vocab.select("term", "term_id")
    if vocab_small:
        ids = F.broadcast(ids)
    return per_doc.join(ids, "term").select(*key, "term_id", "count")


def vocabulary_list(vocab: DataFrame) -> list[str]:
    """The vocabulary in term_id order, for ``CountVectorizerModel``.

    MLlib's LDA keeps its topic-term matrix on the driver, so the vocabulary
    has to fit there in any case.
    """
    return [r["term"] for r in vocab.orderBy("term_id").select("term").collect()]


def count_vectors(docs: DataFrame, terms: list[str], tokens: str = "tokens", out: str = "features") -> DataFrame:
    model = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol=out)
    return model.transform(docs)


def fit_lda(vectors: DataFrame, k: int = 4, max_iter: int = 10, seed: int = 42,
            doc_prior: float = 13.5, term_prior: float = 1.1, features: str = "features"):
    """EM LDA with the given priors; checkpoints go to the shared folder."""
    shared_dir(vectors.sparkSession)
    lda = LDA(
        k=k, maxIter=max_iter, seed=seed, optimizer="em", featuresCol=features,
        docConcentration=[doc_prior], topicConcentration=term_prior,
    )
    return lda.fit(vectors)


def describe_topics(model, vocab: DataFrame, n: int = 15) -> DataFrame:
    """(topic, rank, term, weight) for the n heaviest terms of each topic."""
    described = model.describeTopics(n).select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "_z"),
    ).select("topic", F.col("rank").cast("int"), F.col("_z.termIndices").alias("term_id"),
             F.col("_z.termWeights").alias("weight"))
    # k * n rows: the small side of the join.
    return F.broadcast(described).join(vocab.select("term", "term_id"), "term_id").select(
        "topic", "rank", "term", "weight"
    )


def topic_mixture(model, vectors: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Each document's weight on each topic, long form."""
    dist = model.transform(vectors).select(
        *key, F.posexplode(vector_to_array("topicDistribution")).alias("topic", "weight")
    )
    return dist.select(*key, F.col("topic").cast("int"), "weight")


def top_terms(counts: DataFrame, group: str, k: int, order) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
