"""Tables written once per micro-batch, keyed by the batch id.

A batch writes its snapshot to ``b-<batch id>-<attempt>``; Spark's
``_SUCCESS`` marker commits it. A batch replayed after a failure finds its
snapshot already committed and writes nothing, so a sink fed by
``foreachBatch`` applies every batch exactly once. Readers take the committed
snapshot of the highest batch id.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.sources import store

BATCHES_PER_TOTAL = 50


def _committed(spark: SparkSession, base: str) -> dict[int, str]:
    done: dict[int, str] = {}
    for name in store.list_names(spark, base):
        parts = name.split("-")
        if len(parts) == 3 and parts[0] == "b" and parts[1].isdigit():
            if store.exists(spark, f"{base}/{name}/_SUCCESS"):
                done.setdefault(int(parts[1]), f"{base}/{name}")
    return done


def committed_batches(spark: SparkSession, base: str) -> list[int]:
    return sorted(_committed(spark, base))


def latest_snapshot(spark: SparkSession, base: str, schema) -> DataFrame | None:
    """The committed snapshot of the highest batch id, or None before the first batch."""
    done = _committed(spark, base)
    if not done:
        return None
    return spark.read.schema(schema).parquet(done[max(done)])


def all_parts(spark: SparkSession, base: str, schema) -> DataFrame | None:
    """Every committed batch part, one attempt per batch id."""
    done = _committed(spark, base)
    if not done:
        return None
    return spark.read.schema(schema).parquet(*[done[b] for b in sorted(done)])


def merged(spark: SparkSession, base: str, schema, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The table that ``add_part`` builds, or None before its first part."""
    wholes, parts = _committed(spark, f"{base}/totals"), _committed(spark, base)
    last = max(wholes, default=-1)
    paths = [path for b, path in wholes.items() if b == last] + [path for b, path in parts.items() if b > last]
    return merge(spark.read.schema(schema).parquet(*paths)) if paths else None


def add_part(rows: DataFrame, base: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's rows to a table without rewriting it.

    ``merge`` brings rows of any number of parts together, in any order: it must give the
    same for merged rows as for the rows they come from. A batch writes only its own rows,
    and readers merge the parts. Every ``BATCHES_PER_TOTAL`` batches the merged table is
    written as well, so that readers never meet more parts than that.
    """
    write_once(merge(rows), base, batch_id)
    if batch_id % BATCHES_PER_TOTAL == BATCHES_PER_TOTAL - 1:
        write_once(merged(rows.sparkSession, base, rows.schema, merge), f"{base}/totals", batch_id)


def _added_up(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda counts: counts.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in counts.columns if c not in keys])


def totals(spark: SparkSession, base: str, schema: str, keys: list[str]) -> DataFrame | None:
    """Counts added up over all batches that ``add_counts`` has written, or None before the first."""
    return merged(spark, base, schema, _added_up(keys))


def add_counts(counts: DataFrame, base: str, batch_id: int, keys: list[str]) -> None:
    """Add a batch's counts to those of earlier batches."""
    add_part(counts, base, batch_id, _added_up(keys))


def write_once(df: DataFrame, base: str, batch_id: int) -> bool:
    """Write ``df`` as the snapshot of ``batch_id`` unless one is committed; True if written."""
    spark = df.sparkSession
    if batch_id in _committed(spark, base):
        return False
    df.write.mode("errorifexists").parquet(f"{base}/b-{batch_id:012d}-{uuid.uuid4().hex[:12]}")
    return True


def await_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
