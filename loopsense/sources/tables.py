"""Readers for the Parquet tables a deployment keeps in one folder.

Each reader returns a lazy ``DataFrame``; column selection and filters
applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = (
    "sensor_id",
    "ts",
    "registration",
    "velocity",
    "rainfall",
    "temperature",
    "latitude",
    "longitude",
    "completeness",
    "received_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sensor readings: one row per report, in arrival order."""
    return read_table(spark, data_dir, "sensor_readings").select(*READINGS_COLUMNS)


def read_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum velocity per sensor (a small dimension table)."""
    return read_table(spark, data_dir, "speed_limits").select("sensor_id", "max_velocity")


def read_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of detectors, one row per sensor id."""
    return read_table(spark, data_dir, "sensors")


def read_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed: ``file_name``, ``line_no`` and the line text."""
    return read_table(spark, data_dir, "reading_lines").select("file_name", "line_no", "line")


def read_export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged export requests with their arguments as typed."""
    return read_table(spark, data_dir, "export_requests")
