"""Explicit schemas of the input tables and a reader that applies them.

Parquet files carry their own schema, but reading with the declared one keeps
a job from silently changing meaning when a delivery adds or retypes a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWEETS_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("airline_sentiment", T.StringType()),
        T.StructField("airline_sentiment_confidence", T.DoubleType()),
        T.StructField("negativereason", T.StringType()),
        T.StructField("negativereason_confidence", T.DoubleType()),
        T.StructField("airline", T.StringType()),
        T.StructField("airline_sentiment_gold", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("negativereason_gold", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("tweet_coord", T.StringType()),
        T.StructField("tweet_created", T.TimestampType()),
        T.StructField("tweet_location", T.StringType()),
        T.StructField("user_timezone", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TWEET_COLUMNS = [f.name for f in TWEETS_SCHEMA.fields]

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

BASKET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("basket_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

BASKET_COLUMNS = [f.name for f in BASKET_LINES_SCHEMA.fields]

SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "tweet_lines": LINES_SCHEMA,
    "basket_lines": BASKET_LINES_SCHEMA,
    "basket_text": LINES_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def with_storage_row_no(spark: SparkSession, df_reader_path: str, schema: T.StructType,
                        column: str = "row_no") -> DataFrame:
    """Read a parquet folder and number its rows 0..n-1 in storage order.

    Storage order is files by name, then rows within a file. Each row gets
    ``offset(file) + row_index``; the offsets come from one row per file, so
    no global sort or single-task window is needed however large the table.
    """
    raw = spark.read.schema(schema).parquet(df_reader_path)
    located = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_file.select(
        "_file",
        (
            F.sum("_rows").over(
                _file_order_window()
            )
            - F.col("_rows")
        ).alias("_offset"),
    )
    numbered = located.join(F.broadcast(offsets), "_file")
    return numbered.select(
        (F.col("_offset") + F.col("_row_index")).alias(column), *schema.fieldNames()
    )


def _file_order_window():
    from pyspark.sql import Window

    # One row per file: the window runs over the file list, not over the data.
    return Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def read_numbered(spark: SparkSession, source_dir: str, name: str,
                  column: str = "row_no") -> DataFrame:
    """``read_table`` plus a 0-based storage-order row number."""
    return with_storage_row_no(spark, table_path(source_dir, name), SCHEMAS[name], column)
