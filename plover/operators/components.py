"""Connected components of a table of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import new_output_dir
from plover.sources.store import write_and_read


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every linked node with the least node that it can reach.

    The nodes in ``a`` and ``b`` may have any type that can be ordered; rows with a null
    are ignored. Each pass gives a node the least label among its neighbours and then the
    label of that label's node, so labels travel in leaps and the passes grow with the
    logarithm of a component's length. Least labels are combined before the shuffle, so a
    node with very many links costs no task more than others.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_and_read(df, new_output_dir(spark, "components"))

    known = links.select(F.col(a).alias("node"), F.col(b).alias("other")).filter(
        F.col("node").isNotNull() & F.col("other").isNotNull())
    ends = stored(known.union(known.select("other", "node")).distinct())
    labels = stored(ends.groupBy("node").agg(F.least("node", F.min("other")).alias("label")))
    while True:
        seen = labels.select(F.col("node").alias("other"), F.col("label").alias("near"))
        nearest = ends.join(seen, "other").groupBy("node").agg(F.min("near").alias("near"))
        lowered = labels.join(nearest, "node").select(
            "node", F.col("label").alias("before"), F.least("label", "near").alias("label"))
        leaps = labels.select(F.col("node").alias("label"), F.col("label").alias("leap"))
        labels = stored(lowered.join(leaps, "label").select(
            "node", "before", F.least("label", "leap").alias("label")))
        if labels.filter(F.col("label") != F.col("before")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))
