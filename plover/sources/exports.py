"""Raw CSV export files, held as one row per physical line (file_name, line_no, value).

Tweet exports are quoted CSV whose quoted fields may span lines. Whether a line starts a
record depends on the quote state the line before left, and a line maps the state it
starts in (outside a field or inside a quoted one) to the state it ends in. That map is
one of four: keep, flip, or force either state. Such maps can be composed: the last
forcing line fixes the state, and the flips since then toggle it.

Files are therefore taken in ranges of lines, each by a task of its own. A range is first
read for both states it may start in and summed up as one map; the few maps of a file say
in which state each range really starts. Then every line knows the line its record starts
on, and grouping on (file, start line) rebuilds each record, also across ranges. No task
has to read a file from its beginning, however large it is.

The quote scan, typing and validation are Spark expressions. Splitting a record into
fields follows Python's ``csv`` reader (double-quote escapes, a quote inside an unquoted
field taken literally) and runs in Arrow batches.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from plover.functions.ids import consecutive_ids
from plover.sources.tables import TWEETS_SCHEMA

# The header line of a tweet export: the first 15 tweets columns, in order.
TWEET_EXPORT_COLUMNS = [f.name for f in TWEETS_SCHEMA.fields if f.name != "received_at"]
TWEET_EXPORT_HEADER = ",".join(TWEET_EXPORT_COLUMNS)

# The header line of a basket export.
BASKET_EXPORT_HEADER = "basket_id,item_id,quantity,added_at"

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
_CREATED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
_ADDED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Lines of one file that a task takes at a time.
RANGE_LINES = 50_000

# Quoted content: runs of non-quotes and doubled quotes. All repetitions are possessive, so
# that a doubled quote is never split into a closing quote and an opening one, and so that
# lines of any length match without recursion.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = r'(?:"' + _QUOTED_BODY + r'"(?:[^,"][^,]*+)?+|[^",][^,]*+|)'
# From the start of a field to the end of the line, which lies inside a quoted field.
_OPENS = r"(?:" + _FIELD + r",)*+" + r'"' + _QUOTED_BODY + r"\z"


def ends_inside(line: Column, inside: bool) -> Column:
    """Whether a line ends inside a quoted field if it starts inside one, or outside."""
    if not inside:
        return line.rlike("^" + _OPENS)
    return ~line.rlike("^" + _QUOTED_BODY + '"') | line.rlike("^" + _QUOTED_BODY + '"[^,]*+,' + _OPENS)


def _composed(rows: DataFrame, group: list[str], order: str, name: str) -> DataFrame:
    """Compose the maps in column ``name`` along each group.

    A map is a struct of two booleans: ``outside`` and ``inside`` say whether the row ends
    inside a quoted field if it starts outside or inside one. The result replaces them by
    the same for all rows from the group's first to this one.
    """
    upto = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside, inside = F.col(f"{name}.outside"), F.col(f"{name}.inside")
    counted = rows.withColumn("_flips", F.sum((outside & ~inside).cast("long")).over(upto))
    forcing = F.when(outside == inside, F.struct(F.col(order), outside.alias("state"), F.col("_flips").alias("n")))
    forced = counted.withColumn("_force", F.max(forcing).over(upto))
    odd = (F.col("_flips") - F.coalesce(F.col("_force.n"), F.lit(0))) % 2 == 1
    states = [(F.coalesce(F.col("_force.state"), F.lit(start)) != odd).alias(field)
              for field, start in (("outside", False), ("inside", True))]
    return forced.withColumn(name, F.struct(*states)).drop("_flips", "_force")


def _with_record(lines: DataFrame, range_lines: int) -> DataFrame:
    """``lines`` plus ``_record``, the number of the line on which a line's record starts."""
    quoted = F.contains("value", F.lit('"'))
    # A line without quotes keeps the state.
    scanned = lines.select(
        "file_name", "line_no", "value", F.floor(F.col("line_no") / range_lines).alias("_range"),
        F.struct((quoted & ends_inside(F.col("value"), False)).alias("outside"),
                 (~quoted | ends_inside(F.col("value"), True)).alias("inside")).alias("_end"))
    part = ["file_name", "_range"]
    in_range = Window.partitionBy(*part).orderBy("line_no")
    untouched = F.struct(F.lit(False).alias("outside"), F.lit(True).alias("inside"))
    read = _composed(scanned, part, "line_no", "_end").withColumn(
        "_begin", F.coalesce(F.lag("_end").over(in_range), untouched))
    # One row per range: what it does to the state, and its last record for either start.
    ranges = read.groupBy(*part).agg(
        F.max_by("_end", "line_no").alias("_end"),
        *[F.max(F.when(~F.col(f"_begin.{start}"), F.col("line_no"))).alias(f"_last_{start}")
          for start in ("outside", "inside")])
    in_file = Window.partitionBy("file_name").orderBy("_range")
    last = F.when(F.col("_inside"), F.col("_last_inside")).otherwise(F.col("_last_outside"))
    starts = (
        _composed(ranges, ["file_name"], "_range", "_end")
        .withColumn("_inside", F.coalesce(F.lag("_end.outside").over(in_file), F.lit(False)))
        .select(*part, "_inside", F.max(last).over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("_open"))
    )
    begins_inside = F.when(F.col("_inside"), F.col("_begin.inside")).otherwise(F.col("_begin.outside"))
    own = F.max(F.when(~begins_inside, F.col("line_no"))).over(
        in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return read.join(starts, part).select(
        "file_name", "line_no", "value", F.coalesce(own, F.col("_open")).alias("_record"))


def csv_records(lines: DataFrame, header: str | None = None, range_lines: int = RANGE_LINES) -> DataFrame:
    """(file_name, line_no, record): one row per CSV record of each file.

    ``line_no`` is the record's first line. Lines of a record are joined with line feeds;
    one carriage return ending the record is dropped. Empty lines that start a record are
    skipped, and so are lines equal to ``header``. A quote left open runs on to the line
    that closes it, or to the end of the file.
    """
    skipped = F.col("value") == "" if header is None else F.col("value").isin("", header)
    grouped = (
        _with_record(lines, range_lines)
        .filter(~(skipped & (F.col("_record") == F.col("line_no"))))
        .groupBy("file_name", "_record")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("_parts"))
    )
    joined = F.array_join(F.transform("_parts", lambda p: p["value"]), "\n")
    return grouped.select(
        "file_name",
        F.col("_record").alias("line_no"),
        F.regexp_replace(joined, r"\r\z", "").alias("record"),
    )


def _split_record(text: str | None) -> list[str] | None:
    if text is None:
        return None
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    try:
        rows = list(csv.reader(io.StringIO(text, newline="")))
    except csv.Error:
        return None
    return rows[0] if len(rows) == 1 else None


@pandas_udf(T.ArrayType(T.StringType()))
def split_csv_record(records: pd.Series) -> pd.Series:
    """Fields of one CSV record per row; null when it is not exactly one record."""
    return records.map(_split_record)


def _field(fields: str, i: int) -> Column:
    """Field ``i`` (0-based), or null when the record has fewer fields."""
    return F.try_element_at(F.col(fields), F.lit(i + 1))


def _blank_null(value: Column) -> Column:
    return F.when(value != "", value)


def _layouts(lines: DataFrame) -> DataFrame:
    """For each file its header line and where in a record each export column stands.

    A first line that names the export columns in any order is the header. Files without
    one have the columns in their usual order.
    """
    first = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace("value", r"\r\z", "").alias("_header"))
    named = first.select("*", split_csv_record("_header").alias("_names"))
    usual = F.array(*[F.lit(c) for c in TWEET_EXPORT_COLUMNS])
    names = F.when(F.array_sort("_names") == F.array_sort(usual), F.col("_names"))
    return named.select(
        "file_name",
        F.when(names.isNotNull(), F.col("_header")).otherwise(TWEET_EXPORT_HEADER).alias("_header"),
        F.transform(usual, lambda c: F.array_position(F.coalesce(names, usual), c).cast("int")).alias("_at"))


def tweet_export_records(lines: DataFrame, by_name: bool = False) -> DataFrame:
    """Every tweet export record with its fields, validity and typed columns.

    With ``by_name`` the columns are found by the names in a file's first line.
    Columns: file_name, line_no, record, valid, then the 15 export columns.
    """
    if by_name:
        records = csv_records(lines).join(_layouts(lines), "file_name").filter(F.col("record") != F.col("_header"))
        at = [F.col("_at")[i] for i in range(len(TWEET_EXPORT_COLUMNS))]
    else:
        records = csv_records(lines, TWEET_EXPORT_HEADER)
        at = [F.lit(i + 1) for i in range(len(TWEET_EXPORT_COLUMNS))]
    records = records.select("*", split_csv_record("record").alias("_f"))
    field = {name: _blank_null(F.try_element_at(F.col("_f"), at[i])) for i, name in enumerate(TWEET_EXPORT_COLUMNS)}

    def empty_or(name: str, pattern: str) -> Column:
        return field[name].isNull() | field[name].rlike(pattern)

    created = F.try_to_timestamp(field["tweet_created"], F.lit("yyyy-MM-dd HH:mm:ss xx"))
    valid = (
        (F.size("_f") == len(TWEET_EXPORT_COLUMNS))
        & field["tweet_id"].rlike(_INTEGER)
        & field["tweet_id"].try_cast("long").isNotNull()
        & empty_or("airline_sentiment_confidence", _NUMBER)
        & empty_or("negativereason_confidence", _NUMBER)
        & empty_or("retweet_count", _INTEGER)
        & (field["retweet_count"].isNull() | field["retweet_count"].try_cast("int").isNotNull())
        & empty_or("tweet_created", _CREATED)
        & (field["tweet_created"].isNull() | created.isNotNull())
    )
    typed = []
    for f in TWEETS_SCHEMA.fields:
        if f.name == "received_at":
            continue
        if f.name == "tweet_created":
            typed.append(created.alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            typed.append(field[f.name].alias(f.name))
        else:
            typed.append(field[f.name].try_cast(f.dataType).alias(f.name))
    return records.select(
        "file_name", "line_no", "record", F.coalesce(valid, F.lit(False)).alias("valid"), *typed
    )


def tweet_export_rows(lines: DataFrame) -> DataFrame:
    """Valid tweet export records as typed rows, keyed by file and first line."""
    return tweet_export_records(lines).filter("valid").drop("record", "valid")


def tweet_export_quarantine(lines: DataFrame) -> DataFrame:
    """Tweet export records that do not parse: file, first line number and raw text."""
    return tweet_export_records(lines).filter(~F.col("valid")).select("file_name", "line_no", "record")


def basket_export_lines(lines: DataFrame) -> DataFrame:
    """Every basket export line that is not a header or empty, with validity and typed fields."""
    value = F.regexp_replace("value", r"\r\z", "")
    stripped = lines.select("file_name", "line_no", "value", value.alias("_v")).filter(
        (F.col("_v") != "") & (F.col("_v") != BASKET_EXPORT_HEADER)
    )
    fields = stripped.select("*", F.split("_v", ",", -1).alias("_f"))
    f = [_field("_f", i) for i in range(4)]
    added = F.try_to_timestamp(f[3], F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    valid = (
        (F.size("_f") >= 4)
        & (f[0] != "")
        & ((f[2] == "") | (f[2].rlike(_INTEGER) & f[2].try_cast("int").isNotNull()))
        & f[3].rlike(_ADDED)
        & added.isNotNull()
    )
    return fields.select(
        "file_name",
        "line_no",
        "value",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        f[0].alias("basket_id"),
        _blank_null(f[1]).alias("item_id"),
        _blank_null(f[2]).try_cast("int").alias("quantity"),
        added.alias("added_at"),
    )


def basket_export_rows(lines: DataFrame) -> DataFrame:
    """Valid basket export lines as typed rows, a line written twice giving two rows."""
    return basket_export_lines(lines).filter("valid").drop("value", "valid")


def basket_export_quarantine(lines: DataFrame) -> DataFrame:
    """Basket export lines that fail validation, with file name, line number and raw value."""
    return basket_export_lines(lines).filter(~F.col("valid")).select("file_name", "line_no", "value")


def legacy_line_pairs(lines: DataFrame, header: str = TWEET_EXPORT_HEADER) -> DataFrame:
    """(airline, text) from fields 5 and 10 of each line split at every comma, quoting ignored.

    Trailing empty fields do not count towards the 11 a line needs.
    """
    fields = F.split(F.regexp_replace("value", r",+\z", ""), ",", -1)
    kept = lines.filter(F.col("value") != header).select("file_name", "line_no", fields.alias("_f"))
    return kept.filter(F.size("_f") >= 11).select(
        "file_name", "line_no", _field("_f", 5).alias("airline"), _field("_f", 10).alias("text")
    )


def line_ids(lines: DataFrame) -> DataFrame:
    """Number every line 0..n-1 by file name (code-point order), then line number."""
    # Spark compares strings by their UTF-8 bytes, which is code-point order.
    keys = lines.select("file_name", "line_no")
    return consecutive_ids(keys, [F.col("file_name"), F.col("line_no")], "row_id")
