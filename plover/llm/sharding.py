"""Sharding by fixed virtual slots.

A record's key hashes to one of 4,096 virtual slots, for good. A small map says
which shard holds each slot. The map follows the bytes per slot, so shards come
out near equal in size, and rebalancing edits the map instead of hashing records
anew: only slots that no longer fit their shard move. Each edit is stored as a
new version of the map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.common import bind, read_source, saved
from plover.session import new_output_dir
from plover.sources.store import read_latest, write_next

VIRTUAL_SLOTS = 4_096
SHARDS = 16


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, virtual slot, size and checksum of every document, without its text.

    The size is the text's UTF-8 bytes plus 1; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.pmod(F.xxhash64("doc_id"), F.lit(VIRTUAL_SLOTS)).cast("int").alias("virtual_slot"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )


def slot_sizes(measured: DataFrame) -> DataFrame:
    """Bytes per virtual slot, at most one row per slot."""
    return measured.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))


def place_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """Map every virtual slot to one of ``shards`` shards: ``virtual_slot``, ``shard``.

    The slots, largest first, go to the shard with the fewest bytes. With a
    ``previous`` map a slot stays where it is while its shard has room for it, so
    that a new shard fills up with what the others have in excess. The fold runs
    over the fixed number of slots, not over records.
    """
    every = sizes.sparkSession.range(VIRTUAL_SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    known = every.join(sizes, "virtual_slot", "left").na.fill(0, ["bytes"])
    if previous is None:
        known = known.withColumn("held_by", F.lit(None).cast("int"))
    else:
        known = known.join(
            previous.select("virtual_slot", F.col("shard").alias("held_by")), "virtual_slot", "left")
    one = known.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "held_by")), asc=False)
        .alias("slots"),
        F.ceil(F.sum("bytes") / shards).alias("share"),
    )
    start = F.struct(
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                    lambda s: F.struct(F.lit(0).cast("long").alias("bytes"), s.alias("shard")))
        .alias("loads"),
        F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"),
    )

    def place(state, slot):
        held = F.get(F.filter(state["loads"], lambda x: (x["shard"] == slot["held_by"])
                              & (x["bytes"] + slot["bytes"] <= F.col("share"))), F.lit(0))["shard"]
        return bind(F.coalesce(held, F.array_min(state["loads"])["shard"]), lambda to: F.struct(
            F.transform(state["loads"], lambda x: F.struct(
                (x["bytes"] + F.when(x["shard"] == to, slot["bytes"]).otherwise(0)).alias("bytes"),
                x["shard"].alias("shard"))).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(
                slot["virtual_slot"].alias("virtual_slot"), to.alias("shard")))).alias("placed"),
        ))

    return one.select(F.inline(F.aggregate("slots", start, place, lambda s: s["placed"])))


def save_map(slot_map: DataFrame, folder: str) -> str:
    """Store the map as the next version in ``folder``; earlier versions stay."""
    return write_next(slot_map.coalesce(1), folder)


def load_map(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of the map in ``folder``."""
    return read_latest(spark, folder)


def assign(measured: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, its position in the shard from 0.

    A position is the number of records in the shard's earlier virtual slots plus
    the position within the record's own, so no task sorts a whole shard.
    """
    placed = slot_map.join(measured.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n")),
                           "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.select("virtual_slot", "shard",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        measured.withColumn("position", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), "virtual_slot")  # one row per virtual slot
        .withColumn("slot", (F.col("first") + F.col("position")).cast("long"))
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all ``documents`` into 16 shards of near equal bytes.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` (``bytes``), ``shard``,
    ``slot`` (position in the shard), ``grown_shard`` (null: sizes, not keys, decide
    the map) and ``virtual_slot``. Rows without an id share one virtual slot;
    repeated rows each get a position. An empty table gives an empty result.
    """
    measured = saved(measure(read_source(spark, folder, "documents")), "measured")
    maps = new_output_dir(spark, "slot-maps")
    save_map(place_slots(slot_sizes(measured), SHARDS), maps)
    return assign(measured, load_map(spark, maps)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
