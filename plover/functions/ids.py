"""Consecutive row numbers without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.session import shared_dir

_LOCAL_BITS = 33


def consecutive_ids(df: DataFrame, order, column: str = "row_id", partitions: int | None = None
                    ) -> DataFrame:
    """Number rows 0..n-1 in ``order`` (which must be total for repeatable ids).

    Rows are range-partitioned and sorted within partitions, so each partition
    is one contiguous stretch of the order and a key holding a third of all rows
    is split by its other sort columns. The frame is checkpointed so that the
    sampled range bounds, and with them the ids, are fixed; the offset of each
    partition comes from one count per partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    running = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_p", (F.sum("_n").over(running) - F.col("_n")).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_p"))
    cols = [c for c in df.columns]
    return numbered.select(*cols, (F.col("_off") + local).alias(column))
