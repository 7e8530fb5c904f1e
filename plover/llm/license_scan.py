"""License notices in texts, found through a positional index of rare words.

Each known notice has a key phrase that must stand in a text word for word. The index
holds the two rarest words of every key phrase and their positions in it. In a text
these words are looked up; each occurrence says where its phrase would have to begin.
Only where both words of a phrase agree on the beginning is the phrase compared. The
rest of the notice around it sets the score, so edited notices are found as well.

How rare a word is follows from the number of documents that hold it. The index has
two entries for each notice, however large the corpus is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.common import read_source

#: A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Label, key phrase and notice. The three base phrases stand first.
BASE_NOTICES = 3
NOTICES = [
    ("cc-by", "cc by", "licensed under cc by"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("agpl", "affero general public license",
     "licensed under the gnu affero general public license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "bsd license", "released under the bsd license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    ("cc0", "cc0 1 0", "licensed under cc0 1 0 universal"),
    ("creative-commons", "creative commons attribution",
     "this work is licensed under a creative commons attribution"),
    ("epl", "eclipse public license", "made available under the terms of the eclipse public license"),
    ("isc", "isc license", "released under the isc license"),
    ("lgpl", "lesser general public license",
     "licensed under the gnu lesser general public license"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("public-domain", "released into the public domain",
     "this is free and unencumbered software released into the public domain"),
]
#: A phrase and its beginning in a text are one number. A beginning may seem to lie up to
#: a phrase's length before the text.
_PLACES, _BEFORE = 2**40, 64


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: tuple[str, ...]
    words: tuple[str, ...]
    #: Position of the phrase in the notice.
    at: int


def known_notices() -> list[Notice]:
    """``NOTICES`` cut into words."""
    found = []
    for label, phrase, text in NOTICES:
        key, words = tuple(phrase.split()), tuple(text.split())
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        found.append(Notice(label, key, words, at))
    return found


#: The words of ``text`` as they stand; none for null.
WORDS = f"array_remove(split(coalesce(text, ''), r'{WORD_BREAK}'), '')"


def _lower(word: str) -> str:
    return f"translate({word}, '{UPPER}', '{LOWER}')"


def _literal(words) -> str:
    return ", ".join(f"'{w}'" for w in words)


def _is_one_of(word: str, known) -> str:
    # lower() is fast and settles nearly all words; it also changes letters beyond ASCII.
    return f"lower({word}) in ({_literal(known)}) and {_lower(word)} in ({_literal(known)})"


def document_frequencies(docs: DataFrame, known: list[str]) -> dict[str, int]:
    """In how many rows of ``docs`` each of the ``known`` words stands in ``text``."""
    held = f"array_distinct(transform(filter({WORDS}, w -> {_is_one_of('w', known)}), w -> {_lower('w')}))"
    counts = docs.select(F.explode(F.expr(held)).alias("word")).groupBy("word").count()
    return dict.fromkeys(known, 0) | {r["word"]: r["count"] for r in counts.collect()}


def rare_words(notices: list[Notice], frequencies: dict[str, int]) -> list[list[int]]:
    """Positions of the two rarest words of each key phrase, the rarest first."""
    return [sorted(range(len(n.phrase)), key=lambda i: (frequencies[n.phrase[i]], i))[:2] for n in notices]


def _beginnings(notices: list[Notice], positions: list[int]) -> str:
    """Where the phrases would begin, to judge by one indexed word of each among ``hits``."""
    postings: dict[str, list[int]] = {}
    for number, (notice, position) in enumerate(zip(notices, positions)):
        postings.setdefault(notice.phrase[position], []).append(number * _PLACES + _BEFORE - position)
    index = ", ".join(f"'{word}', array({', '.join(f'{n}L' for n in starts)})" for word, starts in postings.items())
    return (f"flatten(transform(filter(hits, h -> h.word in ({_literal(postings)})), "
            f"h -> transform(map({index})[h.word], start -> start + h.at)))")


def scan(notices: list[Notice], rare: list[list[int]]) -> Column:
    """Words of the column ``text`` and the notices in it.

    Returns a struct of ``n_words`` and ``places``, an array of ``notice`` (its number),
    ``at`` (the word at which its key phrase begins) and ``share`` (of the notice's words,
    those that stand in their place), one for each place.
    """
    indexed = sorted({n.phrase[i] for n, two in zip(notices, rare) for i in two})
    phrases = f"array({', '.join(f'array({_literal(n.phrase)})' for n in notices)})"
    wordings = f"array({', '.join(f'array({_literal(n.words)})' for n in notices)})"
    offsets = f"array({', '.join(str(n.at) for n in notices)})"
    hits = (f"filter(transform(words, (w, i) -> if({_is_one_of('w', indexed)}, "
            f"struct(i as at, {_lower('w')} as word), null)), h -> h is not null)")
    agreed = f"array_intersect({', '.join(_beginnings(notices, [two[i] for two in rare]) for i in (0, 1))})"
    candidates = (f"transform({agreed}, x -> struct(int(x div {_PLACES}) as notice, "
                  f"int(x % {_PLACES}) - {_BEFORE} as at))")
    stands = (f"p.at >= 0 and {phrases}[p.notice] = transform("
              f"slice(words, greatest(p.at, 0) + 1, size({phrases}[p.notice])), w -> {_lower('w')})")
    share = (f"size(filter({wordings}[p.notice], (w, i) -> coalesce("
             f"{_lower(f'get(words, p.at - {offsets}[p.notice] + i)')} = w, false))) / size({wordings}[p.notice])")
    places = (f"transform(filter({candidates}, p -> {stands}), "
              f"p -> struct(p.notice as notice, p.at as at, {share} as share))")
    # Each step in a list of its own, so that it is computed once however often it is used.
    return F.expr(f"""
        transform(array({WORDS}), words -> transform(array({hits}), hits ->
          struct(bigint(size(words)) as n_words, {places} as places))[0])[0]""")


def with_notices(docs: DataFrame, name: str = "found") -> DataFrame:
    """Add the result of ``scan`` as column ``name`` to documents that have a ``text``."""
    notices = known_notices()
    known = sorted({word for n in notices for word in n.phrase})
    rare = rare_words(notices, document_frequencies(docs, known))
    return docs.withColumn(name, scan(notices, rare))


def _labels(places: str) -> str:
    names = _literal(label for label, _, _ in NOTICES)
    return f"array_join(array_sort(array_distinct(transform({places}, p -> array({names})[p.notice]))), ',')"


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the base phrases), ``first_word``
    and ``last_word`` (the first and the last of them, counted in words from 0),
    ``base_labels``, ``labels`` (both sorted and joined by commas, empty for none) and
    ``score``, the largest share of a notice's wording that stands around its key phrase;
    0 without a notice. Null texts count as empty. Repeated rows give repeated results, an
    empty table an empty one.
    """
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    base = f"filter(found.places, p -> p.notice < {BASE_NOTICES})"
    return with_notices(docs).selectExpr(
        "doc_id", "found.n_words", f"bigint(size({base})) as n_base",
        f"bigint(array_min({base}.at)) as first_word", f"bigint(array_max({base}.at)) as last_word",
        f"{_labels(base)} as base_labels", f"{_labels('found.places')} as labels",
        "coalesce(array_max(found.places.share), 0D) as score")
