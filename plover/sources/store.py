"""Versioned parquet tables and one-file text reports on any Hadoop file system.

A versioned table is a folder of ``v-000001``-style snapshots; a snapshot
counts once Spark's ``_SUCCESS`` marker is in it, so a write that dies half way
is never read and the next run simply writes the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    versions = []
    for name in list_names(spark, base):
        if name.startswith("v-") and exists(spark, f"{base}/{name}/_SUCCESS"):
            versions.append(int(name[2:]))
    return sorted(versions)


def read_latest(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    versions = committed_versions(spark, base)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{base}/v-{versions[-1]:06d}")


def write_next(df: DataFrame, base: str) -> str:
    """Write ``df`` as the next version of the table at ``base``; return its path."""
    spark = df.sparkSession
    versions = committed_versions(spark, base)
    taken = [int(n[2:]) for n in list_names(spark, base) if n.startswith("v-") and n[2:].isdigit()]
    nxt = max(versions + taken + [0]) + 1
    path = f"{base}/v-{nxt:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path``, a new folder, and read it back.

    What follows reads files that every executor can reach, so it neither computes
    ``df`` again nor holds memory for it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(lines: DataFrame, path: str, order: str = "line_no", text: str = "line") -> None:
    """Write numbered report lines, in order, as one text file; fail if the folder exists.

    Reports are tens of lines, so one task writes them.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions(order)
        .select(F.col(text).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
