"""Parsing of the text times the exports deliver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every time in the raw extracts: local time, no zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """Text -> TIMESTAMP_NTZ. Null stays null; malformed text fails the job.

    The failure does not depend on the session's ANSI setting: a value that
    is present but does not parse raises instead of turning into null.
    """
    c = _col(c)
    parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    failure = F.raise_error(F.concat(F.lit("time text does not parse: "), c))
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parsed, failure.cast("timestamp_ntz")))


def parses_or_null(c: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """True for null or well-formed time text; raises on anything else.

    Used as a filter so that every row's times are validated even where the
    parsed value itself is pruned from the plan.
    """
    c = _col(c)
    return c.isNull() | parse_time(c, fmt).isNotNull()


def cast_timestamps(df, columns, fmt: str = TIME_FORMAT):
    """Parse the listed text columns in place (other columns untouched)."""
    return df.withColumns({name: parse_time(name, fmt) for name in columns})


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in whole seconds for zone-free times, as BIGINT.

    Built from calendar days and seconds of the day, so the session time
    zone (and its daylight-saving shifts) never enters the result.
    """
    a, b = _col(start), _col(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * 86400 + (_second_of_day(b) - _second_of_day(a)).cast("long")


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """floor((end - start) / 24 h) as BIGINT, exact to the second.

    Six hours early is -1 and 23 hours late is 0, unlike ``datediff`` or a
    truncating day difference.
    """
    secs = seconds_between(start, end)
    return ((secs - F.pmod(secs, F.lit(86400))) / F.lit(86400)).cast("long")


def days_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in days as a double, exact to the second."""
    return seconds_between(start, end) / F.lit(86400.0)


def order_month(ts: str | Column) -> Column:
    """Year-month text key such as ``2022-03``."""
    return F.date_format(_col(ts), "yyyy-MM")
