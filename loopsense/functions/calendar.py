"""Calendar parts and epoch arithmetic on wall-clock (``TIMESTAMP_NTZ``) times.

Readings carry zone-less wall-clock times.  Calendar parts are taken from
the wall clock directly; epoch milliseconds need a zone, which is always an
explicit argument so results never depend on the session or machine zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIX_EPOCH = "1970-01-01 00:00:00"


def ntz(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``yyyy-MM-dd HH:mm:ss[.f]`` text.

    Casting text (rather than passing a Python ``datetime``) keeps the
    literal zone-less, so Catalyst folds it and can push comparisons on it
    into Parquet scans.
    """
    return F.lit(text).cast("timestamp_ntz")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as an exact ``DECIMAL(18,6)``."""
    return (end - start).cast("decimal(18,6)")


def epoch_millis(ts: Column, tz: str = "UTC") -> Column:
    """Milliseconds since 1970-01-01 00:00:00 UTC of ``ts`` read as local time in ``tz``.

    Sub-millisecond digits are floored.  A local time skipped by a clock
    change is read as shifted forward by the gap and a repeated local hour
    takes the earlier instant (``convert_timezone`` semantics).
    """
    utc = ts if tz == "UTC" else F.convert_timezone(F.lit(tz), F.lit("UTC"), ts)
    return F.floor(elapsed_seconds(ntz(UNIX_EPOCH), utc) * 1000).cast("bigint")


def iso_weekday(ts: Column) -> Column:
    """ISO day of week: Monday 1 ... Sunday 7."""
    return (F.weekday(ts) + 1).cast("int")


def day_period(hour: Column) -> Column:
    """Part of day by hour: 6-11 -> 1, 12-17 -> 2, 18-23 -> 3, 0-5 -> 4; null stays null."""
    return (
        F.when(hour >= 18, 3)
        .when(hour >= 12, 2)
        .when(hour >= 6, 1)
        .when(hour >= 0, 4)
        .cast("int")
    )
