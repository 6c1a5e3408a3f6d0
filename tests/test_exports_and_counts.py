"""Number text, rain buckets, range bounds, left-out counts and safe publishing, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from loopsense import session
from loopsense.functions.text import double_text, is_decimal
from loopsense.operators import stats
from loopsense.operators.components import connected_components
from loopsense.plans import training


def test_doubles_print_without_exponent(spark):
    values = {1e-20: "0.00000000000000000001", 0.00012345678901234567: "0.00012345678901234567", 1e25: "1" + "0" * 25 + ".0", -1.5e7: "-15000000.0", 12345678.25: "12345678.25", 52.5: "52.5", float("nan"): "NaN"}
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(double_text(F.col("x")).alias("t")).collect()
    assert [r["t"] for r in rows] == list(values.values())


def test_a_number_does_not_end_in_a_carriage_return(spark):
    rows = spark.createDataFrame([("0.9",), ("0.9\r",), ("0.9\n",)], "t string").select(is_decimal(F.col("t")).alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True, False, False]


def test_missing_rain_is_a_bucket_of_its_own(spark):
    rows = [(None, 0), (None, 1), (float("nan"), 1), (0.4, 1), (12.0, 0), (99.0, 1)]
    found = stats.jam_share_by_rain_bucket(spark.createDataFrame(rows, "rainfall double, label int")).collect()
    assert {r["rain_mm"]: (r["n_examples"], r["n_jam"]) for r in found} == {None: (3, 1), 0: (1, 0), 10: (2, 1)}


@pytest.mark.parametrize("bound", ["1999-01-01 00:00:00", "2030-01-01 00:00:00", "2012-01-01 00:00:00+05:00"])
def test_bounds_outside_the_coverage_fail_before_any_read(bound):
    with pytest.raises(ValueError):
        training.check_parameters(0.5, ["hour"], bound, "2014-12-31 23:59:59")


def test_left_out_readings_count_once(spark):
    # Sensor 1 has two limit rows; its reading without a velocity is one reading.
    readings = spark.createDataFrame([(1, None), (1, 50.0), (2, 10.0), (3, 10.0)], "sensor_id long, velocity double").withColumn("ts", F.lit("2012-03-01 06:00:00").cast("timestamp_ntz"))
    limits = spark.createDataFrame([(1, 50.0), (1, 60.0), (3, None)], "sensor_id long, max_velocity double")
    assert training.count_missing(readings, limits) == 3
    assert {(r["reason"], r["n_readings"]) for r in training.left_out_summary(readings, limits).collect()} == {("null_velocity", 1), ("no_limit_row", 1), ("null_limit", 1)}


def test_publishing_keeps_what_is_there(spark, scratch):
    for name in ("old", "new"):
        spark.range(1).write.parquet(f"{scratch}/{name}")
    with pytest.raises(FileExistsError):
        session.publish_folder(spark, f"{scratch}/new", f"{scratch}/old")
    assert session.path_exists(spark, f"{scratch}/new")
    session.publish_folder(spark, f"{scratch}/new", f"{scratch}/third")
    assert spark.read.parquet(f"{scratch}/third").count() == 1


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r["id"]: r["root"] for r in found} == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}
