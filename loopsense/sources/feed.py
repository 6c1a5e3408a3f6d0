"""The raw reading feed: headerless CSV lines, screened and parsed on executors.

Lines arrive as rows (``file_name``, ``line_no``, ``line``) so each one can
be traced back to its delivery.  All work here is built-in column
expressions: a regular-expression split that honours double quotes, pattern
checks for numbers and times, and ``try_cast`` for real dates.  A bad line
is tagged with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loopsense.functions.text import (
    is_decimal,
    is_integer,
    is_timestamp_text,
    trim_spaces,
)

# Names of the nine positional fields of a feed line.
FIELDS = (
    "sensor_id",
    "ts",
    "registration",
    "velocity",
    "rainfall",
    "temperature",
    "latitude",
    "longitude",
    "completeness",
)

# Header line some feed files open with; such lines are skipped.
HEADER_TEXT = "sensor_id,timestamp,registration,velocity,rainfall,temperature,latitude,longitude,completeness"

# Reasons a line is quarantined, in the order they are checked.
REASONS = ("bad_field_count", "bad_timestamp", "bad_velocity", "bad_number")

# A field with the comma before it.  Quotes count from the left, so commas
# after a quote that is never closed belong to its field.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def clean_line(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")


def clean_feed_lines(lines: DataFrame) -> DataFrame:
    """Clean every line (see :func:`clean_line`), then skip lines that are
    empty or the header text."""
    cleaned = clean_line(F.col("line"))
    return (
        lines.withColumn("line", cleaned)
        .where((F.col("line") != "") & (F.col("line") != HEADER_TEXT))
    )


def split_fields(line: Column) -> Column:
    """Split on commas outside double quotes and remove enclosing quotes."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    unquoted = F.transform(quoted, lambda p: F.regexp_replace(p, r'(?s)\A"(.*)"\z', "$1"))
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ",", -1))


def _with_fields(lines: DataFrame) -> DataFrame:
    # Exploding a one-element array keeps the optimiser from repeating the split in every expression on a field.
    return clean_feed_lines(lines).select("*", F.explode(F.array(split_fields(F.col("line")))).alias("_fields"))


def _field(i: int) -> Column:
    """Field ``i`` (0-based), null when the line is shorter."""
    return F.get(F.col("_fields"), i)


def scan_reading_lines(lines: DataFrame) -> DataFrame:
    """Name the nine text fields of each cleaned line by position.

    Text is neither trimmed nor converted; missing fields are null and
    fields after the ninth are ignored.
    """
    return _with_fields(lines).select(
        "file_name",
        "line_no",
        *[_field(i).alias(name) for i, name in enumerate(FIELDS)],
    )


def _optional_decimal_ok(c: Column) -> Column:
    t = trim_spaces(c)
    return (t == "") | is_decimal(t)


def screen_reason(fields: Column | None = None) -> Column:
    """The first reason a split line would break the export, else null.

    ``fields`` is the array of split fields (default: the ``_fields`` column).
    """
    fields = F.col("_fields") if fields is None else fields
    f = [F.get(fields, i) for i in range(9)]
    velocity = trim_spaces(f[3])
    other_numbers_ok = _optional_decimal_ok(f[2])
    for i in (4, 5, 6, 7, 8):
        other_numbers_ok = other_numbers_ok & _optional_decimal_ok(f[i])
    return (
        F.when(F.size(fields) != 9, "bad_field_count")
        .when(~is_timestamp_text(f[1]), "bad_timestamp")
        .when(~(is_decimal(velocity) | (velocity == "NaN")), "bad_velocity")
        .when(~(is_integer(trim_spaces(f[0])) & other_numbers_ok), "bad_number")
    )


def screen_malformed_lines(lines: DataFrame) -> DataFrame:
    """Tag every cleaned, non-skipped line with its quarantine reason (null when good)."""
    return _with_fields(lines).select(
        "file_name", "line_no", "line", screen_reason().alias("reason")
    )


def _number(c: Column, cast: str) -> Column:
    t = trim_spaces(c)
    return F.when(t == "", F.lit(None).cast(cast)).otherwise(t.try_cast(cast))


def parse_feed_lines(
    lines: DataFrame, keep_text: bool = False, observation: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """Screen and parse the feed into typed readings.

    Returns ``(readings, quarantine)``.  Readings hold one row per good line
    (repeats included) with ``sensor_id`` and ``registration`` as integers,
    ``ts`` as wall-clock time and the six measurements as doubles (text
    ``NaN`` is NaN, an empty field null).  With ``keep_text`` each
    copied field's trimmed text is kept too, in ``<name>_text`` columns
    (empty text becomes null), for exports that print input values as given.
    Quarantine holds ``file_name``, ``line_no``, ``line`` and ``reason``.
    An ``observation`` collects the counts of kept (not skipped), good and
    quarantined lines during whichever action runs first.
    """
    tagged = _with_fields(lines).withColumn("reason", screen_reason())
    if observation is not None:
        tagged = tagged.observe(
            observation,
            F.count(F.lit(1)).alias("kept"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("good"),
            F.count(F.col("reason")).alias("quarantined"),
        )
    good = tagged.where(F.col("reason").isNull())
    f = [_field(i) for i in range(9)]
    registration_text = trim_spaces(f[2])
    columns = [
        "file_name",
        "line_no",
        trim_spaces(f[0]).try_cast("bigint").alias("sensor_id"),
        f[1].try_cast("timestamp_ntz").alias("ts"),
        F.when(is_integer(registration_text), registration_text.try_cast("int"))
        .cast("int")
        .alias("registration"),
    ]
    for i, name in zip(range(3, 9), FIELDS[3:]):
        columns.append(_number(f[i], "double").alias(name))
    if keep_text:
        for i, name in enumerate(FIELDS):
            if name == "ts":
                continue
            t = trim_spaces(f[i])
            columns.append(F.when(t != "", t).alias(f"{name}_text"))
    readings = good.select(*columns)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return readings, quarantine


def feed_file_quality(lines: DataFrame) -> DataFrame:
    """Per feed file: all lines, skipped lines (empty or header), good and quarantined lines."""
    cleaned = clean_line(F.col("line"))
    skipped = (cleaned == "") | (cleaned == HEADER_TEXT)
    split = lines.select("file_name", skipped.alias("_skipped"), F.explode(F.array(split_fields(cleaned))).alias("_fields"))
    tagged = split.select("file_name", "_skipped", F.when(~F.col("_skipped"), screen_reason()).alias("_reason"))
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_skipped"), 1)).alias("n_skipped"),
        F.count(F.when(~F.col("_skipped") & F.col("_reason").isNull(), 1)).alias("n_good"),
        F.count(F.col("_reason")).alias("n_quarantined"),
    )
