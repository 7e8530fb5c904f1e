"""Byte-level BPE by dynamic programming over byte prefixes.

For every prefix of a byte string exactly one token can come last: the one whose
own spelling and whose seam with the token before it are what BPE merging gives.
The table of these last tokens is the encoding. Bytes appended to the string only
extend the table, and after an edit the table is rebuilt from the edit on, until it
agrees with the old one again.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.chunks import ChunkEncoder, Remembered
from plover.llm.common import read_source

#: Published split pattern of the vocabulary: each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Seams between two tokens that a task remembers before it starts afresh.
REMEMBERED_SEAMS = 500_000


class PrefixEncoder:
    """Encodes byte strings by the ranks of a vocabulary.

    It must hold every single byte, and each longer token must be a merge of two tokens
    of lower rank, as training makes them.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.seams: dict[tuple[bytes, bytes], bool] = {}
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if token not in self._halves:
            rank, parts = self.ranks[token], [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                least, at = min((self.ranks.get(a + b, rank), i)
                                for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if least >= rank:
                    raise ValueError("a token can't be made of tokens of lower rank")
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def fits(self, before: bytes, token: bytes) -> bool:
        """Whether BPE never merges across the seam between ``before`` and ``token``.

        Merges are undone from the last to the first. The seam holds if at no time the
        two tokens beside it make a token that comes before the merge undone last; of
        equal merges the left one comes first.
        """
        ranks, no_rank = self.ranks, len(self.ranks)
        left, right, due = before, token, no_rank
        while ranks.get(left + right, no_rank) >= due:
            of_left, of_right = self.halves(left), self.halves(right)
            if of_right and (not of_left or ranks[right] >= ranks[left]):
                right, due = of_right[0], ranks[right] + 1
            elif of_left:
                left, due = of_left[1], ranks[left]
            else:
                return True
        return False

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        return PrefixTable(self, data).ids()

    def extend(self, lengths: list[int], data: bytes, end: int) -> None:
        """Append the last token's length of each prefix of ``data`` up to ``end``."""
        ranks, seams, longest = self.ranks, self.seams, self.longest
        if len(seams) >= REMEMBERED_SEAMS:
            seams.clear()
        for stop in range(len(lengths), end + 1):
            for start in range(max(0, stop - longest), stop):
                token = data[start:stop]
                if token not in ranks:
                    continue
                if not start:
                    break
                seam = data[start - lengths[start] : start], token
                holds = seams.get(seam)
                if holds is None:
                    holds = seams[seam] = self.fits(*seam)
                if holds:
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")
            lengths.append(stop - start)


class PrefixTable:
    """A byte string, encoded, that can be appended to and edited.

    ``lengths[n]`` is the length of the last token of the first ``n`` bytes.
    """

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self._encoder, self.data, self.lengths = encoder, b"", [0]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what the table holds stays as it is."""
        self.data += more
        self._encoder.extend(self.lengths, self.data, len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:end]``; return how many entries were rebuilt.

        An entry depends on the two tokens before it at most. Once twice the longest
        token's length of entries past the edit equal the old ones, so do all others.
        """
        old, shift = self.lengths, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.lengths = old[: start + 1]
        same, enough = 0, 2 * self._encoder.longest
        for at in range(start + 1, len(self.data) + 1):
            self._encoder.extend(self.lengths, self.data, at)
            past = at - start - len(new)
            same = same + 1 if past > 0 and self.lengths[at] == old[at - shift] else 0
            if same >= enough:
                self.lengths += old[at - shift + 1 :]
                return at - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self._encoder.ranks[self.data[end - self.lengths[end] : end]])
            end -= self.lengths[end]
        return found[::-1]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def text_encoder(ranks: dict[bytes, int]) -> ChunkEncoder:
    """Encode whole texts into packed little-endian 32-bit ids."""
    pieces = regex.compile(SPLIT)
    of_piece = Remembered(
        lambda piece: np.array(encoder.encode(piece.encode()), "<u4").tobytes(), "")
    encoder = PrefixEncoder(ranks)
    return ChunkEncoder(lambda chunk: b"".join(map(of_piece.__getitem__, pieces.findall(chunk))))


@lru_cache(maxsize=1)
def _coder(ranks: Broadcast) -> tuple[ChunkEncoder, list[bytes]]:
    """Encoder and tokens by id; a Python worker keeps them for its next tasks."""
    return text_encoder(ranks.value), sorted(ranks.value, key=ranks.value.get)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode ``text`` and decode the ids again: ``doc_id``, ``ids``, ``decoded`` (both binary).

    ``vocabulary`` is the path of a rank file, which the driver reads and sends to the
    tasks. Null texts count as empty; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches):
        encode, tokens = _coder(shared)
        for batch in batches:
            ids = [encode(text.as_py() or "") for text in batch.column(1)]
            decoded = [b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids binary, decoded binary")


def summarise(encoded: DataFrame) -> DataFrame:
    """Token count and digests of encoded texts."""
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, which TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all ``documents`` with the multilingual vocabulary.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    return summarise(encode_texts(read_source(spark, folder, "documents"), vocabulary_path()))
