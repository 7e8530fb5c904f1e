"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept and returns the same
columns; the last one returns token ids. ``run`` writes every stage to the shared
folder and reads it back, so a stage is computed once, whatever happens later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.bpe import encode_texts, vocabulary_path
from plover.llm.common import read_source, saved
from plover.llm.mixing import mixed
from plover.llm.near_duplicates import without_near_duplicates
from plover.llm.personal_data import without_personal_data
from plover.llm.quality import without_rejected


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; ``labels`` prove the cutoffs."""
    return without_rejected(docs, read_source(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return without_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; a document may come up twice or not at all."""
    return mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id``, ``n_tokens``, ``ids`` and the decoded text's digest."""
    return encode_texts(docs, vocabulary_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
