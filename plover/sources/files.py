"""Text files as tables of numbered lines, the form in which the export parsers take them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, file_name, line_no, value) for every line of the text files at ``path``.

    Files in subfolders are read too; ``path`` tells files of one name apart. Lines end at a line feed; a carriage return before it stays in ``value``.
    Spark cuts a large file into blocks that different tasks read. Within a block
    the lines are numbered as they are read, and the line counts of the blocks
    before it, one row per block, say where it starts. No file is sorted or
    gathered in one task.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    lines = files.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.monotonically_increasing_id().alias("_read"),
        "value",
    )
    blocks = lines.groupBy("_file", "_block").agg(
        F.min("_read").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "_file", "_block",
        (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return lines.join(starts, ["_file", "_block"]).select(
        F.col("_file").alias("path"), "file_name", (F.col("_read") + F.col("_shift")).alias("line_no"), "value")
