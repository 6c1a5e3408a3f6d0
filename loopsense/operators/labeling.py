"""Time-range filter and jam labels."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopsense.functions.calendar import ntz

# Default inclusive range of reading times accepted for training.
DEFAULT_START = "2009-01-01 00:00:00"
DEFAULT_END = "2014-12-31 23:59:59"
DEFAULT_RATIO = 0.5


def check_ratio(ratio: float) -> float:
    """A jam ratio must be a number in (0, 1]."""
    r = float(ratio)
    if math.isnan(r) or not (0.0 < r <= 1.0):
        raise ValueError(f"jam ratio must lie in (0, 1], got {ratio!r}")
    return r


def parse_bound(text: str) -> str:
    """Normalise a range bound (``T`` or space between date and time) to ``yyyy-MM-dd HH:mm:ss[.f]``."""
    norm = str(text).strip().replace("T", " ")
    try:
        _dt.datetime.fromisoformat(norm)
    except ValueError as exc:
        raise ValueError(f"invalid time bound {text!r}") from exc
    if len(norm) < 19 or norm[10] != " ":
        raise ValueError(f"invalid time bound {text!r}")
    return norm


def in_time_range(ts: Column, start: str = DEFAULT_START, end: str = DEFAULT_END) -> Column:
    """``start <= ts <= end`` on wall-clock time, fractions of a second included."""
    return (ts >= ntz(parse_bound(start))) & (ts <= ntz(parse_bound(end)))


def filter_time_range(df: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Keep rows with ``start <= ts <= end``; null ``ts`` is dropped.

    The comparison uses zone-less literals, so it is pushed into the
    Parquet scan as a row-group filter.
    """
    return df.where(in_time_range(F.col("ts"), start, end))


def jam_label(velocity: Column, max_velocity: Column, ratio: float | Column = DEFAULT_RATIO) -> Column:
    """0 (jam) when ``velocity < max_velocity * ratio`` in doubles, ``velocity != 0``
    and neither value is NaN; otherwise 1.  Null when either input is null.

    Equality gives 1, zero velocity gives 1, a negative velocity under the
    threshold gives 0.
    """
    r = ratio if isinstance(ratio, Column) else F.lit(float(ratio))
    threshold = max_velocity * r
    jam = (velocity < threshold) & (velocity != 0) & ~F.isnan(velocity) & ~F.isnan(max_velocity)
    return (
        F.when(velocity.isNull() | max_velocity.isNull(), F.lit(None))
        .when(jam, 0)
        .otherwise(1)
        .cast("int")
    )


def screen_time_coverage(
    readings: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Flag each reading inside (true) or outside (false, also null ``ts``) the coverage window."""
    inside = F.coalesce(in_time_range(F.col("ts"), start, end), F.lit(False))
    return readings.select("sensor_id", "ts", "received_at", inside.alias("in_coverage"))
