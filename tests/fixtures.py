"""Small hand-built tables for exact tests (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

READINGS_DDL = (
    "sensor_id bigint, ts string, registration int, velocity double, rainfall double, temperature double, "
    "latitude double, longitude double, completeness double, received_at string"
)

# Ten readings covering the label and calendar edges; see the test module for what each row covers.
GOLDEN_READINGS = [
    (182, "2012-03-05 05:59:59", 12, 30.0, 0.0, 4.5, 52.52, 13.405, 1.0),
    (182, "2012-03-05 06:00:00", 40, 49.9, 0.2, 5.0, 52.52, 13.405, 1.0),
    (182, "2012-03-05 11:59:00", 35, 50.0, 0.0, 9.5, 52.52, 13.405, 0.8),
    (182, "2012-03-05 12:00:00", 0, 0.0, 0.0, 10.0, 52.52, 13.405, 0.0),
    (500, "2012-02-29 17:59:00", 22, 39.5, 1.5, -2.0, 52.48, 13.35, 1.0),
    (500, "2012-03-04 18:00:00", 18, 75.0, 0.0, 3.0, 52.48, 13.35, 1.0),
    (1222, "2009-01-01 00:00:00", 3, -1.0, 0.0, -7.5, 52.55, 13.3, 0.5),
    (1222, "2014-12-31 23:59:59", 5, 61.25, 0.0, 1.0, 52.55, 13.3, 1.0),
    (1222, "2014-12-31 23:59:59.5", 5, 10.0, 0.0, 1.0, 52.55, 13.3, 1.0),
    (999, "2008-12-31 23:59:59", 7, 20.0, 0.0, 0.0, 52.5, 13.4, 1.0),
]
GOLDEN_LIMITS = [(182, 100.0), (500, 80.0), (1222, 60.0), (700, 50.0)]


def readings_df(spark, rows):
    """Readings from (sensor_id, ts, registration, velocity, rainfall, temperature, lat, lon, completeness[, received_at])."""
    full = [tuple(r) + ((r[1],) if len(r) == 9 else ()) for r in rows]
    df = spark.createDataFrame(full, READINGS_DDL)
    return df.withColumns(
        {"ts": F.col("ts").cast("timestamp_ntz"), "received_at": F.col("received_at").cast("timestamp_ntz")}
    )


def limits_df(spark, rows):
    return spark.createDataFrame(rows, "sensor_id bigint, max_velocity double")
