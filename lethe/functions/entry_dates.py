"""Entry dates: reduce the column that starts the retention clock to a calendar date.

* ``date``: used as is.
* ``timestamp`` (an instant): its UTC calendar date, whatever the session time zone.
* ``timestamp_ntz``: its wall-clock date.
* string with a pattern: the whole value must match the pattern and name a real date and
  time; the time of day is dropped; anything else gives NULL, never an error.
* string without a pattern: an ISO date ``yyyy-MM-dd``, optionally followed by a space or
  ``T`` and a time, surrounding white space ignored; anything else gives NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.policy import PolicyError

_MICROS_PER_DAY = 86_400 * 1_000_000

# Patterns already checked, with the parser policy they were checked under.
_VALID_PATTERNS: set[tuple[str, str]] = set()

# An ISO calendar date, optionally followed by a time after a space or a 'T'.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_date(text: Column) -> Column:
    """A string read as an ISO date; any other text gives NULL. A time with a zone offset
    (``Z`` or ``+hh:mm``) names an instant and gives its UTC date."""
    trimmed = F.trim(text, F.lit(" \t\n\x0b\x0c\r\u00a0"))
    zoned = trimmed.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    day = F.when(zoned, utc_date(trimmed.try_cast("timestamp"))).otherwise(trimmed.try_cast("date"))
    # The time of day has to exist as well.
    return F.when(trimmed.rlike(ISO_DATE_TEXT) & trimmed.try_cast("timestamp").isNotNull(), day)


def pattern_date(text: Column, pattern: str) -> Column:
    """A string parsed with ``pattern`` (whole value), reduced to its calendar date."""
    return F.to_date(F.try_to_timestamp(text, F.lit(pattern)))


def entry_date(c: Column, dtype: T.DataType, pattern: str | None = None) -> Column:
    """Calendar date of an entry-date column of any supported type."""
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, T.TimestampType):
        return utc_date(c)
    if isinstance(dtype, T.TimestampNTZType):
        return c.cast("date")
    if isinstance(dtype, T.StringType):
        return pattern_date(c, pattern) if pattern else iso_date(c)
    raise PolicyError(f"an entry date must be a date, timestamp or string, not {dtype.simpleString()}")


def check_pattern(spark: SparkSession, pattern: str) -> None:
    """Refuse a datetime pattern Spark cannot format or parse, before any row is read.

    The check evaluates the pattern on one literal value; no table is scanned.
    """
    if not pattern or not isinstance(pattern, str):
        raise PolicyError("a date pattern must be a non-empty string")
    policy = spark.conf.get("spark.sql.legacy.timeParserPolicy", "EXCEPTION")
    if (pattern, policy) in _VALID_PATTERNS:
        return
    probe = dt.datetime(2001, 2, 3, 4, 5, 6)
    try:
        spark.range(1).select(
            F.date_format(F.lit(probe), pattern).alias("f"),
            F.try_to_timestamp(F.lit("2001-02-03"), F.lit(pattern)).alias("p"),
        ).collect()
    except Exception as exc:
        raise PolicyError(f"invalid date pattern {pattern!r}") from exc
    _VALID_PATTERNS.add((pattern, policy))


def expired_predicate(entry: Column, dtype: T.DataType, pattern: str | None, cutoff: dt.date) -> Column:
    """``entry date + delay <= as_of`` written as a comparison Parquet can push down.

    ``cutoff`` is ``as_of - delay``. NULL (missing or unparseable) gives NULL.
    """
    if isinstance(dtype, T.DateType):
        return entry <= F.lit(cutoff)
    next_day = cutoff + dt.timedelta(days=1)
    if isinstance(dtype, T.TimestampType):
        midnight_utc = dt.datetime(next_day.year, next_day.month, next_day.day, tzinfo=dt.timezone.utc)
        micros = int(midnight_utc.timestamp()) * 1_000_000
        return entry < F.timestamp_micros(F.lit(micros))
    if isinstance(dtype, T.TimestampNTZType):
        return entry < F.lit(f"{next_day.isoformat()} 00:00:00").cast("timestamp_ntz")
    return entry_date(entry, dtype, pattern) <= F.lit(cutoff)
