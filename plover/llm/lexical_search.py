"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

The index consists of segments, each written by one task from the documents it reads,
so building it moves no text. A segment keeps, for each term, its documents in blocks.
Every block names its largest term count and its shortest document, which bound what
any document in it can score, whatever the rest of the corpus is like.

A search visits each segment once, with all its queries. The bounds of whole lists
decide which lists are essential: documents that stand in none of these can't reach the
best ones found so far. For the other lists the bounds of single blocks reject most
documents that are left, and only blocks that still matter are unpacked. The best
documents of the segments are merged in two steps.

Scores follow BM25 with k1 = 0.8 and b = 0.9, in whole numbers, so that they are the
same everywhere: a term adds its weight times ``count / (count + 0.8 * length)``, where
the length is a tenth plus nine tenths of the document's share of the mean length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.common import read_source, saved

#: Documents of one term in a block.
BLOCK = 128
#: A segment ends after this many words.
SEGMENT_WORDS = 2_000_000
BEST = 10
#: Queries that one task holds at a time.
QUERY_BLOCK = 1_000
#: Groups of segments, which share a copy of the queries and merge their results first.
GROUPS = 64

INDEX_SCHEMA = ("segment long, term binary, n_docs long, n_words long, first int, last int, "
                "most int, shortest long, packed binary")
RESULT_SCHEMA = "item_id long, segment long, doc_id long, score long"

#: Upper-case letters become lower case, all other ASCII characters but digits a space.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for null."""
    return (text or b"").translate(_TERM_BYTES).split()


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest needs; the first byte says how many."""
    width = next(w for w in (1, 2, 4, 8) if int(values.max(initial=0)) < 256**w)
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


class _Segment:
    """Documents gathered by one task until they fill a segment."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.ids, self.lengths, self.words = [], [], []
        self.n_words = 0

    def add(self, doc_id: int, text: bytes | None) -> None:
        found = terms_of(text)
        if found:
            number = self.numbers.setdefault
            self.words.append(np.fromiter((number(t, len(self.numbers)) for t in found), np.int64, len(found)))
            self.ids.append(doc_id)
            self.lengths.append(len(found))
            self.n_words += len(found)

    def rows(self, name: int, block: int) -> pa.RecordBatch:
        """The segment's directory, whose term is empty, and its blocks of ``block`` documents."""
        lengths = np.array(self.lengths, np.int64)
        n = len(lengths)
        # One key for each pair of term and document, so that equal pairs count themselves.
        keys = np.concatenate(self.words) * n + np.repeat(np.arange(n), lengths)
        keys, counts = np.unique(keys, return_counts=True)
        terms, docs = np.divmod(keys, n)
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        within = np.arange(len(terms)) - np.repeat(starts, np.diff(starts, append=len(terms)))
        cuts = np.flatnonzero(within % block == 0)
        ends = np.append(cuts[1:], len(terms))
        words = list(self.numbers)
        packed = [np.array(self.ids, np.int64).tobytes() + lengths.tobytes()]
        packed += [pack(np.concatenate((docs[a:b] - docs[a], counts[a:b]))) for a, b in zip(cuts, ends)]

        def column(whole: int, blocks: np.ndarray, kind: pa.DataType) -> pa.Array:
            return pa.array(np.concatenate(([whole], blocks)), kind)

        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(cuts) + 1, name), pa.int64()),
            pa.array([b"", *(words[t] for t in terms[cuts])], pa.binary()),
            column(n, ends - cuts, pa.int64()),
            column(self.n_words, np.add.reduceat(counts, cuts), pa.int64()),
            column(0, docs[cuts], pa.int32()),
            column(n - 1, docs[ends - 1], pa.int32()),
            column(0, np.maximum.reduceat(counts, cuts), pa.int32()),
            column(0, np.minimum.reduceat(lengths[docs], cuts), pa.int64()),
            pa.array(packed, pa.binary()),
        ], names=[field.split()[0] for field in INDEX_SCHEMA.split(", ")])


def _indexer(segment_words: int, block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        segment = _Segment()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                segment.add(doc_id.as_py(), text.as_py())
                if segment.n_words >= segment_words:
                    yield segment.rows(name, block)
                    name, segment = name + 1, _Segment()
        if segment.n_words:
            yield segment.rows(name, block)

    return index


def build_index(docs: DataFrame, segment_words: int = SEGMENT_WORDS, block: int = BLOCK) -> DataFrame:
    """Index the ``text`` of all documents that have an id and at least one term."""
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return saved(texts.mapInArrow(_indexer(segment_words, block), INDEX_SCHEMA), "search-index")


class SegmentSearch:
    """Best documents of one segment for any number of queries."""

    def __init__(self, rows: pa.Table, n_docs: int, n_words: int):
        columns = {name: rows.column(name).to_pylist() for name in ("term", "packed")}
        numbers = {name: rows.column(name).to_numpy() for name in ("n_docs", "first", "last", "most", "shortest")}
        directory = columns["term"].index(b"")
        self.ids, lengths = np.frombuffer(columns["packed"][directory], np.int64).reshape(2, -1)
        self._mean = lambda length: 10 + 90 * length * n_docs // n_words
        self._norms = self._mean(lengths)
        self._packed, self._first, self._last = columns["packed"], numbers["first"], numbers["last"]
        self._bounds = self._gain(numbers["most"].astype(np.int64), self._mean(numbers["shortest"]))
        order = np.argsort(self._first, kind="stable")
        gathered: dict[bytes, list[int]] = {}
        for row in order:
            gathered.setdefault(columns["term"][row], []).append(row)
        gathered.pop(b"")
        #: Rows of each term's blocks, by the documents they hold.
        self._blocks = {term: np.array(found) for term, found in gathered.items()}
        self._unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _gain(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + 8 * norm)

    def _block(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what they gain by its term, before its weight."""
        found = self._unpacked.get(row)
        if found is None:
            docs, counts = unpack(self._packed[row]).reshape(2, -1)
            docs = docs + self._first[row]
            found = self._unpacked[row] = docs, self._gain(counts, self._norms[docs])
        return found

    def best(self, query: list[tuple[bytes, int]], k: int) -> list[tuple[int, int]]:
        """Up to ``k`` pairs of id and score above 0, all that can be among the best ``k``."""
        lists = [(weight * int(self._bounds[rows].max()), weight, rows)
                 for term, weight in query if weight and (rows := self._blocks.get(term)) is not None]
        lists.sort(key=lambda x: -x[0])
        rest = sum(bound for bound, _, _ in lists)
        scores = np.zeros(len(self.ids), np.int64)
        least = 0
        alive = None
        for bound, weight, rows in lists:
            if alive is None and rest < least:
                # No list from here on is essential: they only add to documents found before.
                alive = np.flatnonzero(scores + rest >= least)
            rest -= bound
            if alive is not None:
                block = np.searchsorted(self._last[rows], alive)
                held = block < len(rows)
                block[~held] = 0
                held &= self._first[rows[block]] <= alive
                most = np.where(held, weight * self._bounds[rows[block]], 0)
                hopeful = scores[alive] + most + rest >= least
                alive, rows = alive[hopeful], rows[np.unique(block[hopeful & held])]
            for row in rows:
                docs, gains = self._block(row)
                scores[docs] += weight * gains
            least = max(least, self._least(scores if alive is None else scores[alive], k))
        found = np.flatnonzero(scores) if alive is None else alive
        order = np.lexsort((self.ids[found], -scores[found]))[:k]
        return [(int(self.ids[d]), int(scores[d])) for d in found[order] if scores[d] > 0]

    @staticmethod
    def _least(scores: np.ndarray, k: int) -> int:
        """The score that a document needs to be among the best ``k`` so far."""
        return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _searcher(n_docs: int, n_words: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if index.num_rows and b"" in index.column("term").to_pylist():
            segment = SegmentSearch(index, n_docs, n_words)
            name = index.column("segment")[0].as_py()
            for query in (q for block in queries.column("queries").to_pylist() for q in block):
                terms = [(t["term"], t["weight"]) for t in query["terms"]]
                found += [(query["item_id"], name, doc, score) for doc, score in segment.best(terms, k)]
        columns = list(zip(*found)) or [[], [], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["item_id", "segment", "doc_id", "score"])

    return search


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(set(terms_of(text.as_py()))) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(terms, pa.list_(pa.binary()))], names=["item_id", "terms"])


def search(index: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents of ``index`` for each item (``item_id``, ``text``).

    Rows that share an item's id form one query. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores stand by ``doc_id``. Items without a term that
    some document holds have no rows.
    """
    totals = index.where(F.col("term") == F.lit(b"")).agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = (total or 0 for total in totals)
    asked = saved(
        items.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
        .mapInArrow(_item_terms, "item_id long, terms array<binary>")
        .select("item_id", F.explode("terms").alias("term")).distinct(),
        "asked-terms",
    )
    terms = asked.select("term").distinct()
    postings = index.join(terms, "term", "left_semi")
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (2 * F.sum("n_docs") + 1)))
    weights = postings.groupBy("term").agg(weight.cast("long").alias("weight"))
    queries = asked.join(weights, "term").groupBy("item_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms"))
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    packed = queries.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct("item_id", "terms")).alias("queries"))
    # Each segment gets the blocks of queries. Copies of a block serve groups of segments, so
    # that no task has to hand it to all of them.
    directories = index.where(F.col("term") == F.lit(b""))
    asking = (
        directories.select("segment", F.pmod(F.xxhash64("segment"), F.lit(GROUPS)).alias("copy"), block.alias("block"))
        .join(packed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1)))), ["block", "copy"])
        .select(F.col("segment").alias("asked"), F.col("block").alias("part"), "queries")
    )
    visited = postings.select(*index.columns).union(directories).withColumn("block", block)
    found = (
        visited.groupBy("segment", "block")
        .cogroup(asking.groupBy("asked", "part"))
        .applyInArrow(_searcher(n_docs, n_words, k), RESULT_SCHEMA)
    )
    best_first = [F.desc("score"), "doc_id", "segment"]
    for keys in (["item_id", F.pmod(F.xxhash64("segment"), F.lit(GROUPS))], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(*best_first)
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def document_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best ``documents`` for each item of ``benchmark``, see ``search``.

    Null and empty texts match nothing, rows without an id are left out. Rows that repeat
    an id are documents of their own. An empty table gives an empty result.
    """
    index = build_index(read_source(spark, folder, "documents"))
    return search(index, read_source(spark, folder, "benchmark"))
