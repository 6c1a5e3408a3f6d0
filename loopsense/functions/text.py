"""Text checks and number printing used by the feed screen and the export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal numbers: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Whole numbers: optional sign and digits; leading zeros are fine.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Reading times as the feed writes them: two-digit fields, a space, 1-9 fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
# Range bounds as callers type them: a T or a space between date and time.
BOUND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def trim_spaces(c: Column) -> Column:
    """Remove surrounding space characters (not tabs or other white space)."""
    return F.trim(c)


def is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def is_integer(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def is_timestamp_text(c: Column) -> Column:
    """True when ``c`` has the feed's time layout and names a real date and time."""
    return c.rlike(TIMESTAMP_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def double_text(c: Column) -> Column:
    """Print a double as its shortest round-trip decimal, never with an exponent.

    Spark's cast already prints the shortest round-trip digits
    (``52.52``, ``30.0``, ``NaN``) but switches to ``1.0E-4`` style outside
    ``[1e-3, 1e7)``; there the decimal point is moved within the text.
    """
    s = c.cast("string")
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(s.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(s, "E", 1), "[-.]", ""), r"(?<=[0-9])0+\z", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), "0")
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    return F.when(s.contains("E"), F.concat(sign, F.when(exponent < 0, small).otherwise(large))).otherwise(s)


def parse_timestamp(c: Column) -> Column:
    """Reading time text to ``TIMESTAMP_NTZ``; text that is not ``yyyy-MM-dd HH:mm:ss[.f]``
    naming a real time fails the query.  Null stays null."""
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        is_timestamp_text(c), c.try_cast("timestamp_ntz")
    ).otherwise(F.raise_error(F.concat(F.lit("invalid reading time: "), c)).cast("timestamp_ntz"))


def parse_double(c: Column) -> Column:
    """Number text (surrounding spaces allowed, ``NaN`` accepted) to a double; other text
    fails the query.  Null and empty text give null."""
    t = trim_spaces(c)
    return (
        F.when(c.isNull() | (t == ""), F.lit(None).cast("double"))
        .when(is_decimal(t) | (t == "NaN"), t.try_cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("invalid number: "), c)).cast("double"))
    )
