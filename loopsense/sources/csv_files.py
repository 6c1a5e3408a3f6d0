"""Headerless CSV files on any Hadoop file system.

``read_readings_csv`` and ``read_limits_csv`` read the classic inputs: no
header, fields by position, every value kept as text.  ``read_feed_files``
reads raw feed files as (``file_name``, ``line_no``, ``line``) rows so they
can be screened line by line (see ``loopsense.sources.feed``); it reads each
file as one value and numbers its lines, so it suits delivery files of
ordinary size (the feed's are thousands of lines).  ``read_feed_lines``
gives no line numbers and splits files of any size over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopsense.sources.feed import FIELDS

READINGS_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in FIELDS])
LIMITS_TEXT_SCHEMA = T.StructType([T.StructField("sensor_id", T.StringType()), T.StructField("max_velocity", T.StringType())])


def _read_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("inferSchema", "false")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Readings from headerless CSV: the nine fields by position, as text."""
    return _read_text_csv(spark, path, READINGS_TEXT_SCHEMA)


def read_limits_csv(spark: SparkSession, path: str) -> DataFrame:
    """Limits from headerless CSV: ``sensor_id`` and ``max_velocity`` as text."""
    return _read_text_csv(spark, path, LIMITS_TEXT_SCHEMA)


def typed_limits(limits_text: DataFrame) -> DataFrame:
    """Limits with ``sensor_id`` as an integer and ``max_velocity`` as a double (unparsable text is null)."""
    return limits_text.select(
        F.trim("sensor_id").try_cast("bigint").alias("sensor_id"),
        F.trim("max_velocity").try_cast("double").alias("max_velocity"),
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed files as one row per physical line: ``file_name``, ``line_no`` (from 1), ``line``.

    A trailing newline does not make an extra line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value")
    )
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_feed_files` with null ``line_no``: large files are read by several tasks."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.input_file_name().alias("file_name"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
