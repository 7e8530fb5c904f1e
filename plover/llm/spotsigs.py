"""Document fingerprints from spot signatures.

A spot is a very common word, such as an article. The two content words that
follow a spot, further spots skipped, form a signature. Running text has spots
everywhere, while menus, tables and lists of names have few, so the signatures
follow the prose. The start of a text counts as a spot, so any text with a word has
a signature. A fingerprint is the sorted set of signature checksums.

Fingerprints are compared by Jaccard similarity. To find the documents that are like
given ones, the sets are partitioned by their size: sets as similar as asked lie in the
same partition or in neighbouring ones, and share one of their first signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.ids import consecutive_ids
from plover.llm.common import bind, read_source

#: The commonest function words of English, German, French and Spanish.
SPOTS = [
    "the", "a", "an", "of", "to", "and", "in", "is", "that", "for",
    "der", "die", "das", "und", "den", "ist", "ein", "mit",
    "le", "la", "les", "des", "et", "un", "une", "est",
    "el", "los", "de", "que", "y", "en",
]
CHAIN_WORDS = 2
#: Least similarity of matching documents.
MIN_LIKENESS = 0.75


def signatures(text: Column) -> Column:
    """Sorted distinct checksums of a text's spot signatures; empty without words."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    padded = F.concat(F.lit(f" {SPOTS[0]} "), F.ltrim(plain), F.lit(" "))
    # Each run of spots becomes a mark in front of the content word after it. The run is
    # possessive, so that it may be of any length.
    marked = F.regexp_replace(padded, f" (?:(?:{'|'.join(SPOTS)}) )++", " >")
    chain = r">(?=([^ >]+(?: >?[^ >]+){0,%d}))" % (CHAIN_WORDS - 1)
    found = F.regexp_extract_all(marked, F.lit(chain), F.lit(1))
    return F.sort_array(F.array_distinct(
        F.transform(found, lambda s: F.crc32(F.translate(s, ">", "")))))


def as_text(prints: Column) -> Column:
    """A fingerprint as a string, eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(prints, lambda p: F.lpad(F.lower(F.hex(p)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints; 1 for two empty ones."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = bind(F.size(F.array_intersect(a, b)), lambda n: n / (small + large - n))
    return F.when(large == 0, 1.0).otherwise(shared)


def matches(queries: DataFrame, prints: DataFrame, least: float = MIN_LIKENESS) -> DataFrame:
    """All documents whose fingerprints are like those of the queries.

    Both tables have ``doc_id``, unique in each, and ``prints``. Returns ``query``,
    ``doc_id`` and ``likeness``, at least ``least``; a query that is among the documents
    finds itself. Empty fingerprints match nothing.

    Two sets of such a likeness differ in size by that factor at most, so a query visits
    the partition of its own size and its two neighbours. Sorted, they also share a
    signature among their first ones, as the rest alone is too small for the overlap.
    """
    n = F.size("prints")
    partition = F.floor(F.log(n.cast("double")) / -math.log(least)).cast("int")
    first = F.slice("prints", 1, n - F.ceil(n * least - 1e-9).cast("int") + 1)
    nearby = F.explode(F.array(partition - 1, partition, partition + 1))
    asked, held = (
        side.where(n > 0).select(F.col("doc_id").alias(name), places.alias("partition"), first.alias("first"))
        .select(name, "partition", F.explode("first").alias("signature"))
        for side, name, places in ((queries, "query", nearby), (prints, "doc_id", partition)))
    pairs = asked.join(held, ["partition", "signature"]).select("query", "doc_id").distinct()
    both = pairs.join(queries.select(F.col("doc_id").alias("query"), F.col("prints").alias("a")), "query").join(
        prints.select("doc_id", F.col("prints").alias("b")), "doc_id")
    alike = both.where(F.least(F.size("a"), F.size("b")) >= least * F.greatest(F.size("a"), F.size("b")) - 1e-9)
    return alike.select("query", "doc_id", likeness(F.col("a"), F.col("b")).alias("likeness")).where(
        F.col("likeness") >= least)


def with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its successor's and the text with its last third replaced.

    The successor is the next document by falling ``doc_id``, after the last the
    first. The replacement is the successor's beginning, as long as the part it
    replaces or all of it. Texts move through one shuffle, the beginnings through
    another. Rows that repeat id and text count as one document; null ids come last.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
        F.xxhash64(text).alias("hash"), "doc_id", text.alias("text"),
    )
    ranked = consecutive_ids(
        rows.select("id", "hash", "doc_id", F.length("text").alias("n_chars")).distinct(),
        [F.col("doc_id").desc_nulls_last(), F.col("hash")], "rank")
    n = ranked.count()
    receivers = ranked.select(
        ((F.col("rank") + 1) % max(n, 1)).alias("rank"),
        F.struct("id", "hash").alias("to"), F.floor(F.col("n_chars") / 3).alias("take"))
    gifts_due = ranked.select("id", "hash", "rank").join(receivers, "rank").drop("rank")
    printed = rows.withColumn("prints", signatures(F.col("text"))).repartition("id", "hash")
    # Both uses below need the same columns, so that Spark moves the texts once for both.
    copy = F.row_number().over(Window.partitionBy("id", "hash").orderBy("id"))
    gifts = (
        printed.withColumn("copy", copy).where("copy = 1")
        .join(gifts_due, ["id", "hash"])
        .select(F.col("to.id").alias("id"), F.col("to.hash").alias("hash"),
                F.substr("text", F.lit(1), F.col("take").cast("int")).alias("gift"),
                F.col("prints").alias("next_prints"))
    )
    n_chars = F.length("text")
    edited = F.concat(
        F.substr("text", F.lit(1), (n_chars - F.floor(n_chars / 3)).cast("int")), F.col("gift"))
    return (
        printed.join(gifts, ["id", "hash"])
        .select(F.when(F.col("id") != "", F.col("id").cast(docs.schema["doc_id"].dataType)).alias("doc_id"),
                n_chars.cast("long").alias("n_chars"), edited.alias("edited"),
                "prints", "next_prints")
        .withColumn("edited_prints", signatures(F.col("edited")))
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and how they hold up when a third is replaced.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts count as
    empty; an empty table gives an empty result.
    """
    return with_next(read_source(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("prints")).alias("fingerprint"),
        as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )
