"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_KEY = "null"

# Tweet times are written like 'Mon Mar 02 02:24:00 +0000 2020'. Spark's
# parser refuses a day-of-week field, so the day name is checked by pattern
# and the rest is parsed.
_TWEET_TIME_SHAPE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
_TWEET_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def key_text(column: Column | str) -> Column:
    """A key as text, with SQL NULL written as the string 'null'.

    Count files keep a missing or null key as the word ``null``; the empty
    string stays a key of its own.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col, F.lit(NULL_KEY))


def strict_bigint(column: Column | str) -> Column:
    """Text of a JSON integer or a digit string as BIGINT, else NULL.

    Decimal points, exponents, spaces and values beyond 64 bits give NULL.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.rlike(r"^-?[0-9]{1,19}$"), col.try_cast("bigint"))


def tweet_time(column: Column | str) -> Column:
    """Parse 'Mon Mar 02 02:24:00 +0000 2020' into a UTC TIMESTAMP, else NULL."""
    col = F.col(column) if isinstance(column, str) else column
    parsed = F.try_to_timestamp(F.substring(col, 5, 1 << 20), F.lit(_TWEET_TIME_FORMAT))
    return F.when(col.rlike(_TWEET_TIME_SHAPE), parsed)


def archive_hour(column: Column | str) -> Column:
    """Arrival hour (UTC) from an archive name '<collector>/<yyyy-MM-ddTHH>.jsonl'."""
    col = F.col(column) if isinstance(column, str) else column
    stamp = F.regexp_extract(col, r"([^/]*)\.jsonl$", 1)
    return F.when(stamp.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$"),
                  F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd'T'HHX")))


def utc_day(column: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(column) if isinstance(column, str) else column
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def utc_hour(column: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    col = F.col(column) if isinstance(column, str) else column
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / 3600) * 3600)
