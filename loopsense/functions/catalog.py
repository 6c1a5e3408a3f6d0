"""The ordered catalog of exportable features."""

from __future__ import annotations

from collections.abc import Iterable

# The sixteen exportable feature names, in the fixed order they are written.
# completeness comes before latitude and longitude.
FEATURES = (
    "sensor_id",
    "timestamp",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "weekday",
    "period",
    "registration",
    "velocity",
    "rainfall",
    "temperature",
    "completeness",
    "latitude",
    "longitude",
)

# Features copied unchanged from a reading column of the same name.
READING_FEATURES = (
    "sensor_id",
    "registration",
    "velocity",
    "rainfall",
    "temperature",
    "completeness",
    "latitude",
    "longitude",
)


def select_features(names: Iterable[str]) -> list[str]:
    """Resolve a feature request to catalog order.

    Request order and repeats have no effect; names are case-sensitive and
    not trimmed.  Unknown names raise ``ValueError``.
    """
    requested = list(names)
    unknown = sorted({n for n in requested if n not in FEATURES})
    if unknown:
        raise ValueError(f"unknown feature names: {unknown!r}; allowed: {list(FEATURES)}")
    wanted = set(requested)
    return [f for f in FEATURES if f in wanted]


def parse_feature_list(text: str) -> list[str]:
    """Split a ``;``-separated request the way a command line does.

    Trailing empty pieces are dropped, so ``";"`` names nothing, while an
    empty string or an inner empty piece is an (invalid) empty name.
    """
    if text == "":
        return [""]
    return text.rstrip(";").split(";") if text.rstrip(";") else []
