"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in ascending id order, an end id closes each, and the stream
of ids is cut into sequences of 2,048. A file holds record batches of sequences, in
three columns: ``ids`` and ``mask`` are fixed-size lists, so sequence ``i`` lies at
a known place in a memory-mapped file and can be used without a copy; ``docs`` lists
the documents that start in the sequence, with their lengths. Only the last sequence
of a file is padded, which its mask shows.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.chunks import ChunkEncoder
from plover.llm.common import read_source, saved
from plover.session import new_output_dir

SEQUENCE_IDS = 2_048
SEQUENCES_IN_BATCH = 256
END_ID = 0
# How byte-level vocabularies write a space.
_SPACE = "\u0120"

_SCHEMA = pa.schema([
    ("ids", pa.list_(pa.uint16(), SEQUENCE_IDS)),
    ("mask", pa.list_(pa.bool_(), SEQUENCE_IDS)),
    ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))),
])
_FILES = "part int, path string, n_tokens long"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a Hadoop path, and the path in it."""
    scheme, found, rest = uri.partition(":")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if found else uri).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))


class _Writer:
    """Collects the ids of documents and writes them batch by batch."""

    def __init__(self, path: str):
        system, self.path = _located(path)
        system.create_dir(os.path.dirname(self.path))
        self._out = system.open_output_stream(self.path)
        self._file = ipc.new_file(self._out, _SCHEMA)
        self._ids, self._held, self._docs, self.n_tokens = [], 0, [], 0
        self._flushed = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append((self.n_tokens - self._flushed, doc_id, len(ids)))
        self._ids.append(ids)
        self._held += len(ids)
        self.n_tokens += len(ids)
        if self._held >= SEQUENCE_IDS * SEQUENCES_IN_BATCH:
            self._flush(self._held // SEQUENCE_IDS)

    def _flush(self, n: int) -> None:
        size, ids = n * SEQUENCE_IDS, np.concatenate(self._ids or [np.empty(0, np.uint16)])
        mask = np.arange(size) < len(ids)
        whole = np.zeros(size, np.uint16)
        whole[: len(ids)] = ids[:size]
        starting = [[] for _ in range(n)]
        while self._docs and self._docs[0][0] < size:
            at, doc_id, length = self._docs.pop(0)
            starting[at // SEQUENCE_IDS].append({"doc_id": doc_id, "n_tokens": length})
        for first in range(0, n, SEQUENCES_IN_BATCH):
            last = min(n, first + SEQUENCES_IN_BATCH)
            part = slice(first * SEQUENCE_IDS, last * SEQUENCE_IDS)
            self._file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(whole[part]), SEQUENCE_IDS),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[part]), SEQUENCE_IDS),
                pa.array(starting[first:last], _SCHEMA.field("docs").type),
            ], schema=_SCHEMA))
        self._ids, self._held = [ids[size:]], max(0, len(ids) - size)
        self._docs = [(at - size, doc_id, length) for at, doc_id, length in self._docs]
        self._flushed += size

    def close(self) -> None:
        if self._held:
            self._flush(-(-self._held // SEQUENCE_IDS))
        self._file.close()
        self._out.close()


def id_encoder(vocabulary: str) -> ChunkEncoder:
    """Encode texts into packed 16-bit ids; ``vocabulary`` is a tokenizer's JSON."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    if tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("ids of this vocabulary don't fit into 16 bits")

    def packed(encoding) -> bytes:
        return np.array(encoding.ids, "<u2").tobytes()

    opens = np.zeros(1 << 16, bool)
    opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True

    def packed_words(words: list[str]) -> list[bytes]:
        """Encode words as one text; each begins with the text's only ids that hold a space."""
        (found,) = tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u2")
        starts = np.flatnonzero(opens[ids])
        if len(starts) != len(words):
            return [packed(found) for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        data, ends = ids.tobytes(), (2 * np.append(starts, len(ids))).tolist()
        return [data[a:b] for a, b in pairwise(ends)]

    return ChunkEncoder(lambda chunk: packed(tokenizer.encode(chunk, add_special_tokens=False)), packed_words)


@lru_cache(maxsize=1)
def _encoder(vocabulary: Broadcast) -> ChunkEncoder:
    """The encoder, which a Python worker keeps for its next tasks."""
    return id_encoder(vocabulary.value)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Encode ``text`` and write the token files; return one row per file.

    The rows hold ``part`` (the files' order), ``path`` and ``n_tokens``. Each try of a
    task writes a file of its own and only the successful one is listed, so repeated
    tasks do no harm. ``vocabulary`` is the path of a tokenizer's JSON file.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches):
        writer = encoder = None
        part = TaskContext.get().partitionId()
        end = np.array([END_ID], np.uint16)
        for batch in batches:
            if writer is None and batch.num_rows:
                path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
                writer, encoder = _Writer(path), _encoder(shared)
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.many(texts) if writer else ()):
                writer.add(doc_id, np.concatenate([np.frombuffer(ids, "<u2"), end]))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": path, "n_tokens": writer.n_tokens}],
                pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())]))

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    return saved(ordered.mapInArrow(write, _FILES), "token-files")


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local file, the ids without a copy."""
    file = ipc.open_file(pa.memory_map(_located(path)[1]))
    batch = file.get_batch(number // SEQUENCES_IN_BATCH)
    row = number % SEQUENCES_IN_BATCH
    return (batch.column(0)[row].values.to_numpy(),
            batch.column(1)[row].values.to_numpy(zero_copy_only=False))


def read_documents(path: str):
    """Yield ``(doc_id, ids)`` for each document of a token file, in order."""
    system, place = _located(path)
    with system.open_input_file(place) as source:
        file = ipc.open_file(source)
        due, held, n_held = [], [], 0
        for i in range(file.num_record_batches):
            batch = file.get_batch(i)
            due += [doc for docs in batch.column(2).to_pylist() for doc in docs]
            held.append(batch.column(0).flatten().to_numpy())
            n_held += len(held[-1])
            if due and n_held < due[0]["n_tokens"]:
                continue
            ids, at, done = np.concatenate(held), 0, 0
            for doc in due:
                if at + doc["n_tokens"] > len(ids):
                    break
                yield doc["doc_id"], ids[at : at + doc["n_tokens"]]
                at, done = at + doc["n_tokens"], done + 1
            due, held, n_held = due[done:], [ids[at:]], len(ids) - at


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before this one. The checksum covers the
    ids as little-endian 32-bit integers.
    """

    def read(batches):
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for row in batch.to_pylist():
                at, found = row["first"], []
                for doc_id, ids in read_documents(row["path"]):
                    found.append((doc_id, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    at += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*found)], names=names)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = files.select("path", "part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return placed.repartition(max(1, files.count()), "part").select("path", "first").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` as token files and return what the files hold.

    Null texts count as empty and hold the end id alone; rows without an id come
    first. An empty table writes no file and gives an empty result.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(
        read_source(spark, folder, "documents"), vocabulary, new_output_dir(spark, "tokens")))
