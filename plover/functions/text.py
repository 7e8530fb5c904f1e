"""Tokenisers for the classifier and for the topic model."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions.normalize import col_


# Spark ML's default English stop-word list (StopWordsRemover, 181 words), in its own order.
ENGLISH_STOP_WORDS = tuple(
    """i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom this
    that these those am is are was were be been being have has had having do does did doing a an
    the and but if or because as until while of at by for with about against between into through
    during before after above below to from up down in out on off over under again further then
    once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now i'll you'll he'll she'll we'll
    they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
    you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't
    wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
    there's what's when's where's who's why's would""".split()
)


def english_stop_words() -> tuple[str, ...]:
    """The stop words removed by both tokenisers."""
    return ENGLISH_STOP_WORDS


def stop_words_sql_list() -> str:
    """The stop words as a SQL list literal, for the DuckDB statements of the tests."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def classifier_words(df: DataFrame, text: str = "text", out: str = "words") -> DataFrame:
    """Lower-case, split at each whitespace character, drop stop words ignoring case.

    Punctuation stays attached and inner empty tokens stay, as Spark ML's
    ``Tokenizer`` and ``StopWordsRemover`` produce them.
    """
    raw = f"_{out}_raw"
    tokens = Tokenizer(inputCol=text, outputCol=raw).transform(df)
    cleaned = StopWordsRemover(
        inputCol=raw, outputCol=out, caseSensitive=False, stopWords=list(ENGLISH_STOP_WORDS)
    ).transform(tokens)
    return cleaned.drop(raw)


def topic_tokens(text) -> Column:
    """Lower-cased words of at least four code points, all letters, not stop words.

    '@beta', 'late!' and '4th' are dropped whole; 'café' and letters beyond
    U+FFFF stay. Order and repeats are kept.
    """
    stop = F.array(*[F.lit(w) for w in english_stop_words()])
    words = F.split(F.lower(col_(text)), r"\s", -1)
    return F.filter(
        words,
        lambda t: (F.length(t) >= 4) & t.rlike(r"^\p{L}+\z") & ~F.array_contains(stop, t),
    )


def term_occurrences(tokens) -> Column:
    """Each distinct token of an array with its number of occurrences in it."""
    toks = col_(tokens)
    return F.transform(
        F.array_distinct(toks),
        lambda t: F.struct(t.alias("term"), F.size(F.filter(toks, lambda x: x == t)).alias("n")),
    )
