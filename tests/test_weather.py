"""Filled weather: how many neighbours a missing value asks, and one whose report lies far back among others."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from loopsense.operators import weather

START = datetime(2012, 5, 4, 6)
NEAR, CROWD = (1, 2), range(100, 140)


def _tables(spark):
    """Two lone sensors, of which 2 reports once and 1 lacks rain 20 minutes later, and a crowd elsewhere in which 139 always lacks rain."""
    rows = [(2, START, 7.0), (1, START + timedelta(minutes=20), None)]
    rows += [(s, START + timedelta(minutes=m), None if s == 139 else float(s)) for s in CROWD for m in range(20)]
    readings = spark.createDataFrame(rows, "sensor_id long, ts timestamp_ntz, rainfall double").select(
        "sensor_id", "ts", F.lit(1).alias("registration"), F.lit(50.0).alias("velocity"), "rainfall", F.lit(9.0).alias("temperature"),
        F.lit(51.0).alias("latitude"), F.lit(7.0).alias("longitude"), F.lit(1.0).alias("completeness"), F.col("ts").alias("received_at"),
    )
    sensors = spark.createDataFrame([(s, 51.0, 7.0) for s in NEAR] + [(s, 52.0, 7.0) for s in CROWD], "sensor_id long, latitude double, longitude double")
    return readings, sensors


def test_a_missing_value_asks_one_of_many_neighbours(spark):
    readings, _ = _tables(spark)
    near = spark.createDataFrame([(139, list(CROWD)), (1, list(NEAR))], "sensor_id long, neighbours array<long>")
    listed = readings.select(F.lit(0).alias("kind"), "sensor_id", "ts", F.lit(1).alias("day"), "rainfall")
    asked, reports = listed.where("rainfall is null").drop("rainfall"), listed.where("rainfall is not null")
    found = [(r.sensor_id, sorted(r.neighbours)) for r in weather.neighbours_to_ask(asked, reports, near, 60).collect()]
    assert sorted(found) == [(1, [1, 2])] + [(139, [100])] * 20


def test_a_report_far_back_among_others_still_fills(spark):
    readings, sensors = _tables(spark)
    filled = weather.fill_weather(readings, sensors).where("rainfall_from is not null").select("sensor_id", "rainfall", "rainfall_from").collect()
    assert sorted(map(tuple, filled)) == [(1, 7.0, 2)] + [(139, 100.0, 100)] * 20
