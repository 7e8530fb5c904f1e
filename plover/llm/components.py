"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    ``links`` has two long columns ``a`` and ``b``. Each pass hangs the
    neighbours of a node under its smallest neighbour, first the larger ones,
    then the smaller ones, until every component is a star around its smallest
    node. The number of passes grows with the logarithm of a component's size.
    Minima are combined before the shuffle and the joins are plain equi-joins,
    which Spark splits when one node has very many links.

    Returns ``node`` and ``component``; null and self links are ignored, so an
    empty table gives an empty result.
    """
    pairs = saved(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = pairs.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
        ends = pairs.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            pairs.select(F.col("low").alias("u"), F.col("high").alias("v"))
        )
        least = ends.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        upper = ends.where("v > u").join(least.hint("merge"), "u").select(
            F.col("v").alias("high"), F.col("m").alias("low")
        )
        least = upper.groupBy("high").agg(F.min("low").alias("m"))
        lower = upper.join(least.hint("merge"), "high").where("low <> m").select(
            F.col("low").alias("high"), F.col("m").alias("low")
        )
        pairs = saved(lower.union(least.select("high", "m")).distinct(), "links")
    centres = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)
