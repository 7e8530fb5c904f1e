"""Tokenize texts chunk by chunk, remembering chunks that were seen before."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

#: A space that a non-white-space character follows starts a chunk. Byte-level BPE
#: patterns never join what lies on its two sides, so chunks can be encoded alone.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CHUNK_START = re.compile(f" (?=[^{_WHITE}])")
_UNEVEN_SPACE = re.compile(f" (?:[{_WHITE}]|$)")
#: Chunks in each of the two generations that a Python worker remembers.
REMEMBERED_CHUNKS = 500_000
TEXTS_AT_A_TIME = 500


class Remembered(dict):
    """Encodings by chunk, each computed on first use.

    When the memory is full, its chunks become the old generation; those still in use
    move back from there, the others are forgotten with the next change.
    """

    def __init__(self, encode: Callable[[str], bytes], prefix: str):
        self.encode, self.prefix, self.old, self.stops = encode, prefix, {}, {}

    def __missing__(self, chunk: str) -> bytes:
        self._make_room()
        ids = self.old.get(chunk)
        if ids is None:
            ids = self.encode(self.prefix + chunk)
        self[chunk] = ids
        return ids

    def _make_room(self) -> None:
        if len(self) >= REMEMBERED_CHUNKS:
            self.old = dict(self)
            self.clear()

    def learn(self, chunks: set[str], encode_all: Callable[[list[str]], Iterable[bytes]]) -> None:
        """Encode those of ``chunks`` that are not remembered in one call.

        A word is encoded once for all stops that follow it: patterns end a run of letters
        before them. The few chunks with a space inside wait for their first use.
        """
        new = [chunk for chunk in chunks if chunk not in self and chunk not in self.old and " " not in chunk]
        words = {chunk: _without_stops(chunk) for chunk in new}
        unknown = [word for word in set(words.values()) if word not in self]
        known = dict(zip(unknown, encode_all([self.prefix + word for word in unknown]))) if unknown else {}
        for chunk, word in words.items():
            ids, stops = known.get(word) or self[word], chunk[len(word):]
            self._make_room()
            self[chunk] = ids + self._stops(stops) if stops else ids

    def _stops(self, stops: str) -> bytes:
        if stops not in self.stops:
            self.stops[stops] = self.encode(stops)
        return self.stops[stops]


def _without_stops(chunk: str) -> str:
    word = chunk.rstrip(",.")
    return word if word.isalpha() else chunk


class ChunkEncoder:
    """Encode whole texts with ``encode``, a function from one chunk to packed ids.

    ``encode_all`` does the same for a list of chunks that each hold one space, their first
    character, where that is faster.
    """

    def __init__(self, encode: Callable[[str], bytes],
                 encode_all: Callable[[list[str]], Iterable[bytes]] | None = None):
        self._encode, self._encode_all = encode, encode_all
        self._spaced = Remembered(encode, " ")

    def __call__(self, text: str) -> bytes:
        return self._joined(_split(text))

    def many(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Encode texts in order, the new chunks of ``TEXTS_AT_A_TIME`` texts together."""
        texts = iter(texts)
        while group := [_split(text) for text in islice(texts, TEXTS_AT_A_TIME)]:
            if self._encode_all:
                self._spaced.learn({chunk for _, *rest in group for chunk in rest}, self._encode_all)
            yield from map(self._joined, group)

    def _joined(self, chunks: list[str]) -> bytes:
        first, *rest = chunks
        found = [self._encode(first)] if first else []
        found += map(self._spaced.__getitem__, rest)
        return b"".join(found)


def _split(text: str) -> list[str]:
    return _CHUNK_START.split(text) if _UNEVEN_SPACE.search(text) else text.split(" ")
