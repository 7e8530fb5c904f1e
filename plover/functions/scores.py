"""Satisfaction scores of crowd labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plover.functions.normalize import col_

# Score of each exact label; other labels score null unless they are a number.
LABEL_SCORES = {"positive": 5.0, "neutral": 2.5, "negative": 1.0}

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def label_score(label) -> Column:
    """5.0, 2.5 or 1.0 for the exact labels; a number written as text scores itself.

    One CASE expression: anything else, including other cases and spacing, is null.
    """
    c = col_(label)
    expr = F.when(c == "positive", F.lit(LABEL_SCORES["positive"]))
    expr = expr.when(c == "neutral", F.lit(LABEL_SCORES["neutral"]))
    expr = expr.when(c == "negative", F.lit(LABEL_SCORES["negative"]))
    expr = expr.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    return expr.otherwise(F.lit(None).cast("double"))


def normalized_score(sentiment) -> Column:
    """Score of an already normalised sentiment (negative, neutral or positive)."""
    c = col_(sentiment)
    return (
        F.when(c == "positive", F.lit(5.0))
        .when(c == "neutral", F.lit(2.5))
        .when(c == "negative", F.lit(1.0))
    )
