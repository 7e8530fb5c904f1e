"""Streaming reads of parquet tables that grow by new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plover.sources import store
from plover.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files that land in ``folder``, optionally only those matching ``pattern``.

    ``files_per_trigger`` bounds each micro-batch, so a backlog of files is
    taken in several batches rather than one.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<source_dir>/<name>.parquet`` (a file or a folder of files) as it grows."""
    table = table_path(source_dir, name)
    if store.is_folder(spark, table):
        return read_stream(spark, table, schema, files_per_trigger=files_per_trigger)
    return read_stream(spark, source_dir, schema, f"{name}.parquet", files_per_trigger)
