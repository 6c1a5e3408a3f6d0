"""Readers for the typed tables and the raw CSV feed."""

from loopsense.sources.feed import (
    clean_feed_lines,
    parse_feed_lines,
    scan_reading_lines,
    screen_malformed_lines,
)
from loopsense.sources.tables import (
    read_export_requests,
    read_limits,
    read_reading_lines,
    read_readings,
    read_sensors,
    read_table,
)

__all__ = [
    "clean_feed_lines",
    "parse_feed_lines",
    "read_export_requests",
    "read_limits",
    "read_reading_lines",
    "read_readings",
    "read_sensors",
    "read_table",
    "scan_reading_lines",
    "screen_malformed_lines",
]
