"""Column expressions shared by the operators."""

from loopsense.functions.calendar import (
    day_period,
    elapsed_seconds,
    epoch_millis,
    iso_weekday,
    ntz,
)
from loopsense.functions.catalog import FEATURES, select_features
from loopsense.functions.text import (
    double_text,
    is_decimal,
    is_integer,
    is_timestamp_text,
    parse_double,
    parse_timestamp,
    trim_spaces,
)

__all__ = [
    "FEATURES",
    "day_period",
    "double_text",
    "elapsed_seconds",
    "epoch_millis",
    "is_decimal",
    "is_integer",
    "is_timestamp_text",
    "iso_weekday",
    "ntz",
    "parse_double",
    "parse_timestamp",
    "select_features",
    "trim_spaces",
]
