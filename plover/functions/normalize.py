"""Expressions that normalise labels, names and white space.

Spark's ``trim`` removes only the space character, so white space here is the
Unicode White_Space set, written out as one character class that Java regular
expressions and RE2 read the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, NEL,
# no-break space, ogham space, the en quad to hair space range, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

SENTIMENTS = ("negative", "neutral", "positive")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(col_(c), f"^{ws}+|{ws}+$", "")


def is_blank(c) -> Column:
    """True for the empty string and strings of white space only; null for null."""
    return col_(c).rlike(f"^{WHITE_SPACE_CLASS}*$")


def normalize_label(c) -> Column:
    """Trimmed and lower-cased label, so 'Positive ' equals 'positive'."""
    return F.lower(trim_ws(c))


def normalize_name(c) -> Column:
    """Trimmed, inner white-space runs made one space, lower-cased."""
    return F.lower(F.regexp_replace(trim_ws(c), f"{WHITE_SPACE_CLASS}+", " "))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(col_(ts)) / hour) * hour)
