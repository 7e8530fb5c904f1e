"""Jobs over raw export lines: parsing, quarantine, restartable runs, line ids, CSV export.

Each ingest writes its valid rows and its quarantine as tables. The run-based
ingests keep one output partition per source file and a log of the files they
have finished; a file is logged only after its rows are written, and a file
taken again replaces its partition, so a stopped run restarts without loss or
repeats.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from plover.functions.normalize import WHITE_SPACE_CLASS
from plover.session import new_output_dir
from plover.sources import exports
from plover.sources import store
from plover.sources.files import read_lines
from plover.sources.tables import SCHEMAS, TWEETS_SCHEMA, read_table, table_path

# DuckDB statements of the same results over views of the raw line tables.
INGEST_BASKET_FILES_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS v FROM basket_text
), f AS (
  SELECT file_name, line_no, string_split(v, ',') AS f
  FROM l WHERE v <> '' AND v <> 'basket_id,item_id,quantity,added_at'
)
SELECT file_name, line_no, f[1] AS basket_id, nullif(f[2], '') AS item_id,
       TRY_CAST(nullif(f[3], '') AS INTEGER) AS quantity,
       try_strptime(f[4], '%Y-%m-%dT%H:%M:%SZ') AS added_at
FROM f
WHERE len(f) >= 4 AND f[1] <> ''
  AND (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
  AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
  AND try_strptime(f[4], '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
"""

LINE_ROW_IDS_SQL = """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id
FROM tweet_lines
"""

LEGACY_TWEET_LINE_PAIRS_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM tweet_lines
  WHERE value <> 'tweet_id,airline_sentiment,airline_sentiment_confidence,negativereason,negativereason_confidence,airline,airline_sentiment_gold,name,negativereason_gold,retweet_count,text,tweet_coord,tweet_created,tweet_location,user_timezone'
)
SELECT file_name, line_no, f[6] AS airline, f[11] AS text FROM f WHERE len(f) >= 11
"""

INCREMENTAL_TWEET_COLUMNS = ["file_name", "line_no", "tweet_id", "airline_sentiment", "airline", "text"]


def _write_pair(rows: DataFrame, quarantine: DataFrame, output: str) -> None:
    rows.write.mode("errorifexists").parquet(f"{output}/rows")
    quarantine.write.mode("errorifexists").parquet(f"{output}/quarantine")


def ingest_tweet_files(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Typed tweet rows parsed from raw CSV export lines; bad records go to quarantine."""
    out = output or new_output_dir(spark, "ingest-tweets")
    lines = read_table(spark, source_dir, "tweet_lines")
    records = exports.tweet_export_records(lines).persist()
    rows = records.filter("valid").drop("record", "valid")
    bad = records.filter(~F.col("valid")).select("file_name", "line_no", "record")
    _write_pair(rows, bad, out)
    records.unpersist()
    return spark.read.parquet(f"{out}/rows")


def ingest_basket_files(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Typed basket lines parsed from raw export lines; malformed lines go to quarantine."""
    out = output or new_output_dir(spark, "ingest-baskets")
    lines = read_table(spark, source_dir, "basket_text")
    _write_pair(exports.basket_export_rows(lines), exports.basket_export_quarantine(lines), out)
    return spark.read.parquet(f"{out}/rows")


def load_text_folder(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Numbered lines of all text files at ``path``: file_name, line_no and value.

    Only a line feed ends a line. Two files of one name in different folders both stay
    whole, each with its own line numbers.
    """
    out = output or new_output_dir(spark, "text-lines")
    return store.write_and_read(read_lines(spark, path).drop("path"), out)


def load_tweet_csv_folder(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Tweets in the CSV exports at ``path``, received now, with the columns of ``tweets``.

    The names in a file's first line say which column is which. Records that do not parse
    go to ``quarantine`` under ``output``, with the path of their file, first line number
    and raw text.
    """
    out = output or new_output_dir(spark, "tweet-exports")
    lines = read_lines(spark, path).select(F.col("path").alias("file_name"), "line_no", "value")
    records = store.write_and_read(exports.tweet_export_records(lines, by_name=True), f"{out}/records")
    received = datetime.now(timezone.utc)
    rows = records.filter("valid").withColumn("received_at", F.lit(received))
    bad = records.filter(~F.col("valid")).select("file_name", "line_no", "record")
    _write_pair(rows.select(*TWEETS_SCHEMA.names), bad, out)
    return spark.read.schema(TWEETS_SCHEMA).parquet(f"{out}/rows")


def load_export_files(spark: SparkSession, folder: str, tweet_files: str | None = None,
                      basket_files: str | None = None) -> None:
    """Read CSV export files into the tables in ``folder`` that all jobs take.

    ``tweet_files`` and ``basket_files`` are paths of files or folders. The first
    becomes ``tweet_lines`` (the lines as they are) and ``tweets`` (the valid
    records, received now), the second ``basket_text`` and ``basket_lines``.
    Records that do not parse go to ``<table>_quarantine``. Fails if a table exists, or
    if two files share a name, as the line tables know files by their names.
    """
    def store_table(rows: DataFrame, name: str) -> DataFrame:
        columns = [F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]
        rows.select(*columns).write.mode("errorifexists").parquet(table_path(folder, name))
        return read_table(spark, folder, name)

    def store_lines(path: str, name: str) -> DataFrame:
        lines = read_lines(spark, path)
        shared = lines.groupBy("file_name").agg(F.count_distinct("path").alias("n")).filter("n > 1").first()
        if shared:
            raise ValueError(f"{shared['n']} files at {path} are named {shared['file_name']}")
        return store_table(lines, name)

    def store_bad(rows: DataFrame, name: str) -> None:
        rows.write.mode("errorifexists").parquet(table_path(folder, f"{name}_quarantine"))

    if tweet_files:
        records = exports.tweet_export_records(store_lines(tweet_files, "tweet_lines"), by_name=True)
        store_table(records.filter("valid").withColumn("received_at", F.current_timestamp()), "tweets")
        store_bad(records.filter(~F.col("valid")).select("file_name", "line_no", "record"), "tweets")
    if basket_files:
        lines = store_lines(basket_files, "basket_text")
        store_table(exports.basket_export_rows(lines), "basket_lines")
        store_bad(exports.basket_export_quarantine(lines), "basket_lines")


def line_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive ids from 0 for every raw tweet line, in file order."""
    return exports.line_ids(read_table(spark, source_dir, "tweet_lines"))


def legacy_tweet_line_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """(airline, text) taken from each raw tweet line by comma position."""
    return exports.legacy_line_pairs(read_table(spark, source_dir, "tweet_lines"))


def _ingested_files(spark: SparkSession, target: str) -> DataFrame | None:
    if not store.exists(spark, f"{target}/ingested"):
        return None
    return spark.read.schema("file_name string").parquet(f"{target}/ingested")


def ingest_run(lines: DataFrame, target: str, parse) -> int:
    """Ingest the files of ``lines`` not yet logged at ``target``; return how many were taken.

    ``parse(lines)`` returns (rows, quarantine), both keyed by file_name. Rows
    and quarantine are written with dynamic partition overwrite by file, so a
    file whose earlier run stopped before it was logged is replaced whole. The
    log gets the run's files only after both writes have committed.
    """
    spark = lines.sparkSession
    done = _ingested_files(spark, target)
    todo = lines if done is None else lines.join(done, "file_name", "left_anti")
    todo = todo.persist()
    files = todo.select("file_name").distinct()
    taken = files.count()
    if taken:
        rows, bad = parse(todo)
        for df, name in ((rows, "rows"), (bad, "quarantine")):
            (
                df.write.option("partitionOverwriteMode", "dynamic")
                .mode("overwrite")
                .partitionBy("file_name")
                .parquet(f"{target}/{name}")
            )
        files.write.mode("append").parquet(f"{target}/ingested")
    todo.unpersist()
    return taken


def _tweet_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    records = exports.tweet_export_records(lines)
    return (
        records.filter("valid").drop("record", "valid"),
        records.filter(~F.col("valid")).select("file_name", "line_no", "record"),
    )


def _basket_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return exports.basket_export_rows(lines), exports.basket_export_quarantine(lines)


def _read_rows(parsed: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """The rows at ``target``, which may be none yet, with the types of ``parsed``."""
    reader = parsed.sparkSession.read.schema(parsed.schema)
    return reader.option("basePath", f"{target}/rows").parquet(f"{target}/rows").select(*columns)


def ingest_tweet_runs(lines: DataFrame, target: str) -> DataFrame:
    """One run of the restartable tweet ingest into ``target``; returns the target's rows."""
    ingest_run(lines, target, _tweet_parse)
    return _read_rows(_tweet_parse(lines)[0], target, INCREMENTAL_TWEET_COLUMNS)


def ingest_basket_runs(lines: DataFrame, target: str) -> DataFrame:
    """One run of the restartable basket ingest into ``target``; returns the target's rows."""
    ingest_run(lines, target, _basket_parse)
    cols = ["file_name", "line_no", "basket_id", "item_id", "quantity", "added_at"]
    return _read_rows(_basket_parse(lines)[0], target, cols)


def incremental_ingest_tweet_files(spark: SparkSession, source_dir: str, target: str | None = None
                                   ) -> DataFrame:
    """Take the tweet export files not yet ingested into ``target`` and return the target."""
    out = target or new_output_dir(spark, "tweet-runs")
    return ingest_tweet_runs(read_table(spark, source_dir, "tweet_lines"), out)


def incremental_ingest_basket_files(spark: SparkSession, source_dir: str, target: str | None = None
                                    ) -> DataFrame:
    """Take the basket export files not yet ingested into ``target`` and return the target."""
    out = target or new_output_dir(spark, "basket-runs")
    return ingest_basket_runs(read_table(spark, source_dir, "basket_text"), out)


# Numbers and timestamps of exported files: null is an empty field, NaN is written NaN and
# timestamps are ISO 8601 in UTC.
CSV_VALUE_OPTIONS = {
    "nanValue": "NaN",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# A text field is quoted when it is empty, holds a comma, a quote or a line break, or has
# white space at either end.
QUOTED_FIELD = f'^$|[,"\\r\\n]|^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$'

# Reader settings for the same files. A quoted empty field reads as the empty
# string; the null marker is a NUL character so that "" is not taken for null,
# and an unquoted empty field stays null.
CSV_READ_OPTIONS = {
    **CSV_VALUE_OPTIONS,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": "",
    "nullValue": "\u0000",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def _csv_field(name: str, data_type: DataType) -> Column:
    c = F.col(name)
    if not isinstance(data_type, StringType):
        return F.when(c.isNull(), F.lit("")).otherwise(F.to_csv(F.struct(c), CSV_VALUE_OPTIONS))
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike(QUOTED_FIELD), quoted).otherwise(F.coalesce(c, F.lit("")))


def csv_lines(rows: DataFrame) -> DataFrame:
    """One ``value`` per row in CSV, the first of each partition with a header line before it.

    A partition without rows comes first, so a table without rows has a header too.
    """
    header = ",".join(rows.columns)
    lines = rows.select(F.concat_ws(",", *[_csv_field(f.name, f.dataType) for f in rows.schema]).alias("value"))
    none = rows.sparkSession.range(0, 1, 1, 1).select(F.lit(None).cast("string").alias("value"))
    # The low 33 bits of this id count the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    return none.union(lines).select(
        F.when(first, F.concat_ws("\n", F.lit(header), "value")).otherwise(F.col("value")).alias("value"))


def write_tweets_csv(tweets: DataFrame, output: str) -> DataFrame:
    """Write ``tweets`` as headed CSV files at ``output`` and return the rows read back.

    Fails if the folder exists, and fails if the rows read back differ from
    the input as a multiset.
    """
    spark = tweets.sparkSession
    csv_lines(tweets).write.mode("errorifexists").option("maxRecordsPerFile", 0).text(output)
    back = spark.read.schema(TWEETS_SCHEMA).options(**CSV_READ_OPTIONS).csv(output)
    missing = tweets.exceptAll(back).limit(1).count()
    extra = back.exceptAll(tweets).limit(1).count()
    if missing or extra:
        raise ValueError(f"CSV export at {output} does not read back to its input rows")
    return back


def export_tweets_csv(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """The tweets table as headed CSV files, checked by reading them back."""
    out = output or new_output_dir(spark, "tweets-csv")
    return write_tweets_csv(read_table(spark, source_dir, "tweets"), out)
