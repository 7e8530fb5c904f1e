"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's set holds its distinct five-word shingles. Sixty-four MinHash
values, cut to 16 bits each, form its signature, and two signatures are close if
they differ in at most 31 values. Cut into 16 chunks of four values, close
signatures have by pigeonhole a chunk with at most one difference. Each document
therefore enters, for each chunk, the four buckets named by three of its values,
and every close pair meets in a bucket. Sets with a Jaccard similarity of 0.75
differ in 16 values on average; one pair in 100,000 differs in more than 31.

Close signatures only form groups of candidates. Within a group the full shingle
sets decide, so no link is reported that the texts do not bear out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from plover.llm.common import free_name, read_source, saved
from plover.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
VALUES = 64
CHUNK = 4
MAX_DIFFERENCES = 2 * (VALUES // CHUNK) - 1
#: A bucket of more documents becomes one candidate group without comparing signatures.
BUCKET_DOCUMENTS = 2_000
#: Shingles of a candidate group that one task compares; larger groups are compared in blocks.
BLOCK_SHINGLES = 2_000_000
#: Words whose hash a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20_240_607)
_FACTORS = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, VALUES, dtype=np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes | None, hashes: dict) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    A to Z count as lower case. Fewer words than a shingle has form one shingle
    together; no words form none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(SHINGLE_WORDS, len(words))
    n = len(words) - span + 1
    mixed = np.full(n, span, np.uint64)
    for i in range(span):
        mixed = (mixed ^ each[i : i + n]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty shingle set, 16 bits of each."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        part = found[start : start + 4096, None] * _FACTORS + _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    return ((least ^ (least >> np.uint64(29))) * _MIX >> np.uint64(48)).astype("<u2")


def _sign(batches):
    hashes = _WordHashes()
    for batch in batches:
        sizes, sums, signs = [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py(), hashes)
            sizes.append(len(found))
            sums.append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63)
            signs.append(signature(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
             pa.array(signs, pa.binary())],
            names=["doc_id", "n_shingles", "set_hash", "signature"],
        )


def _signatures_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, VALUES)


def _buckets(batches):
    for batch in batches:
        if not batch.num_rows:
            continue
        signs = _signatures_of(batch.column(1)).astype(np.int64)
        names = []
        for start in range(0, VALUES, CHUNK):
            for wrong in range(start, start + CHUNK):
                name = np.full(len(signs), wrong, np.int64)
                for i in range(start, start + CHUNK):
                    if i != wrong:
                        name = (name << 16) | signs[:, i]
                names.append(name)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(names)),
             pa.array(np.tile(np.asarray(batch.column(0)), VALUES))],
            names=["bucket", "doc_id"],
        )


def _close_in_bucket(ids: np.ndarray, signs: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the documents of one bucket whose signatures are close.

    ``ids`` are in ascending order. All documents that close signatures join are linked
    to the first of them, which leaves little to do for joining the buckets' groups.
    """
    if len(ids) > BUCKET_DOCUMENTS:
        return [(int(i), int(ids[0])) for i in ids[1:]]
    links, left = [], np.arange(len(ids))
    while len(left):
        first, reached, left = int(ids[left[0]]), [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = (signs[left] != signs[at]).sum(axis=1) <= MAX_DIFFERENCES
            links += [(int(ids[i]), first) for i in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def _close(batches):
    """Candidate links from rows that arrive sorted by bucket."""

    def linked(names, ids, signs):
        starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        ends = np.r_[starts[1:], len(names)]
        found = {x for a, b in zip(starts, ends) if b - a > 1
                 for x in _close_in_bucket(ids[a:b], signs[a:b])}
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                          names=["a", "b"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = (np.asarray(batch.column(0)), np.asarray(batch.column(1)),
                _signatures_of(batch.column(2)))
        if held is not None:
            rows = tuple(np.concatenate(x) for x in zip(held, rows))
        last = np.searchsorted(rows[0], rows[0][-1])
        if last:
            yield linked(*(x[:last] for x in rows))
        held = tuple(x[last:] for x in rows)
        if len(held[0]) > 2 * BUCKET_DOCUMENTS:
            # Its documents are linked to the first; enough rows stay to mark it as large.
            yield linked(*held)
            held = tuple(x[: BUCKET_DOCUMENTS + 1] for x in held)
    if held is not None:
        yield linked(*held)


def links_between(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join exactly those documents whose full sets are similar enough.

    Every pair is compared unless similar pairs already join its documents. Joined
    documents are each linked to the one with the smallest id.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(numbers.max() + 1, bool)
    part = np.arange(len(ids))
    for i in range(len(ids) - 1):
        apart = np.flatnonzero(part[i + 1 :] != part[i]) + i + 1
        if not len(apart):
            continue
        own = numbers[starts[i] : starts[i + 1]]
        present[own] = True
        if len(apart) * 4 < len(ids) - i:
            shared = np.array([present[numbers[starts[j] : starts[j + 1]]].sum() for j in apart])
        else:
            seen = present[numbers[starts[i + 1] :]].astype(np.int64)
            shared = np.add.reduceat(seen, starts[i + 1 : -1] - starts[i + 1])[apart - i - 1]
        present[own] = False
        union = sizes[i] + sizes[apart] - shared
        for j in apart[100 * shared >= MIN_SIMILARITY_PERCENT * union]:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, part, ids)
    return [(int(a), int(b)) for a, b in zip(ids, least[part]) if a != b]


def _confirm(rows):
    import pandas as pd

    hashes = _WordHashes()
    sets = [shingles(text, hashes) for text in rows["text"]]
    return pd.DataFrame(links_between(rows["doc_id"].tolist(), sets), columns=["a", "b"],
                        dtype="int64")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Link near-duplicate documents and name each document's component.

    ``docs`` needs the columns ``doc_id`` (long) and ``text``. Documents are
    linked if their sets share at least 75% of their union; a component holds all
    documents that links join. Returns ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (the smallest id in the component) and ``kept`` (whether
    that is this document), one row per input row.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows without an id have no component and are kept. Rows that repeat an id
    belong to the same document. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("binary").alias("text"))
    signed = saved(texts.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_hash long, signature binary"), "signatures")
    # Every table joined here grows with the corpus, so no join may broadcast one.
    # Equal sets need one comparison, whatever the number of copies.
    sets = saved(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_hash", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id")),
        "sets",
    )
    bucketed = sets.select("doc_id", "signature").mapInArrow(_buckets, "bucket long, doc_id long")
    shared = (
        bucketed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
        .where("n > 1")
        .select("bucket", "doc_id")
    )
    close = (
        shared.join(sets.select("doc_id", "signature").hint("merge"), "doc_id")
        .select("bucket", "doc_id", "signature")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(_close, "a long, b long")
    )
    groups = saved(
        connected_components(close)
        .withColumnRenamed("node", "doc_id")
        .join(sets.select("doc_id", "n_shingles").hint("merge"), "doc_id"),
        "candidate-groups",
    )
    # A group beyond one task's share is cut into blocks; each pair of blocks is compared.
    blocks = groups.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks"))
    placed = groups.join(blocks, "component").select(
        "doc_id", "component",
        F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1),
            lambda other: F.struct(F.least(block, other).alias("first"),
                                   F.greatest(block, other).alias("second")),
        )).alias("blocks"),
    )
    links = (
        texts.join(placed.hint("merge"), "doc_id")
        .groupBy("component", "blocks")
        .applyInPandas(_confirm, "a long, b long")
    )
    named = connected_components(links).withColumnRenamed("node", "doc_id").hint("merge")
    found = sets.join(named, "doc_id", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    return signed.join(found.hint("merge"), ["set_hash", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stand for their component, with all their columns.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    stays = free_name(docs, "stays")
    kept = (
        near_duplicate_components(docs)
        .where("kept and doc_id is not null")
        .select(F.col("doc_id").alias(stays))
        .distinct()
    )
    with_id = docs.where(F.col("doc_id").isNotNull())
    return (
        with_id.join(kept, with_id["doc_id"] == kept[stays], "left_semi")
        .dropDuplicates(["doc_id"])
        .unionByName(docs.where(F.col("doc_id").isNull()))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicate_components(read_source(spark, folder, "documents"))
