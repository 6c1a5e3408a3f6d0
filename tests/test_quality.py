"""Quality screens and per-sensor diagnostics on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from loopsense import session, snapshots
from loopsense.operators import limits as limit_ops
from loopsense.operators import quality, stats
from tests.fixtures import limits_df, readings_df

NAN = float("nan")


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_exact_duplicates_treat_null_and_nan_as_equal(spark):
    row = (5, "2012-01-01 10:00:00", None, NAN, None, 1.0, 1.0, 1.0, None, "2012-01-01 10:00:05")
    other = (5, "2012-01-01 10:00:00", None, 3.0, None, 1.0, 1.0, 1.0, None, "2012-01-01 10:00:05")
    df = readings_df(spark, [row, row, row, other])
    dups = quality.exact_duplicate_readings(df).collect()
    assert len(dups) == 1 and dups[0].copies == 3
    deduped = quality.dedup_readings(df)
    assert deduped.count() == 2
    assert quality.dedup_readings(deduped).count() == 2


def test_latest_version_keeps_ties_once(spark):
    rows = [
        (5, "2012-01-01 10:00:00", 1, 10.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 10:00:05"),
        (5, "2012-01-01 10:00:00", 1, 20.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 11:00:00"),
        (5, "2012-01-01 10:00:00", 1, 30.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 11:00:00"),
        (5, "2012-01-01 10:00:00", 1, 30.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 11:00:00"),
        (5, None, 1, 40.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 12:00:00"),
    ]
    got = sorted(r.velocity for r in quality.latest_reading_version(readings_df(spark, rows)).collect())
    assert got == [20.0, 30.0]


def test_late_arrival_boundary_is_exclusive(spark):
    rows = [
        (5, "2012-01-01 10:00:00", 1, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 11:00:00"),
        (5, "2012-01-01 10:00:00", 1, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 11:00:00.000001"),
        (6, "2012-01-01 10:00:00", 1, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 11:00:00"),
    ]
    got = quality.late_arrivals(readings_df(spark, rows)).collect()
    assert [(r.sensor_id, r.n_rows, r.n_late, r.max_delay_seconds) for r in got] == [(5, 2, 1, 3600.000001)]


def test_location_mode_ties_go_to_smallest_position(spark):
    rows = [(5, "2012-01-01 10:00:00", 1, 1.0, 0.0, 0.0, lat, lon, 1.0) for lat, lon in
            [(2.0, 1.0), (2.0, 1.0), (1.0, 3.0), (1.0, 3.0), (1.0, 2.5), (None, 1.0)]]
    sensors = spark.createDataFrame([(5, 1.0, 3.0)], "sensor_id bigint, latitude double, longitude double")
    got = quality.sensor_location_drift(readings_df(spark, rows), sensors).first()
    assert (got.mode_lat, got.mode_lon, got.n_located, got.n_off) == (1.0, 3.0, 5, 3)
    assert (got.max_dlat, got.max_dlon, got.registry_match) == (1.0, 2.0, True)


def test_velocity_outlier_kinds(spark):
    rows = [(5, "2012-01-01 10:00:00", 1, v, 0.0, 0.0, 1.0, 1.0, 1.0) for v in (NAN, -1.0, 201.0, 200.0, None)]
    rows.append((9, "2012-01-01 10:00:00", 1, 500.0, 0.0, 0.0, 1.0, 1.0, 1.0))
    limits = limits_df(spark, [(5, 100.0), (5, NAN), (5, None), (5, 80.0)])
    got = sorted((r.sensor_id, r.kind, r.limit_used) for r in quality.velocity_outliers(readings_df(spark, rows), limits).collect())
    assert got == [(5, "nan", 100.0), (5, "negative", 100.0), (5, "too_fast", 100.0)]


def test_limit_diagnostics(spark):
    readings = readings_df(spark, [(s, "2012-01-01 10:00:00", 1, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0) for s in (1, 2, 3, 3, 4)])
    limits = limits_df(spark, [(2, None), (3, 50.0), (3, NAN), (3, 50.0), (4, NAN), (7, 60.0), (7, 60.0)])
    missing = {(r.sensor_id, r.reason, r.n_readings) for r in limit_ops.readings_without_limit(readings, limits).collect()}
    assert missing == {(1, "no_row", 1), (2, "null_limit", 1)}
    conflicts = limit_ops.conflicting_limits(limits, readings).collect()
    assert [(r.sensor_id, r.n_limit_rows, r.n_readings) for r in conflicts] == [(3, 3, 2)]
    assert conflicts[0].limits[0] == 50.0 and conflicts[0].limits[1] != conflicts[0].limits[1]
    assert [(r.sensor_id, r.n_limit_rows) for r in limit_ops.unused_limits(limits, readings).collect()] == [(7, 2)]


def test_screens(spark):
    sensors = spark.createDataFrame(
        [(1, "PZS"), (2, "pzs"), (3, "Aba"), (4, " PZS"), (5, "XYZ"), (6, ""), (7, None), (8, "aba ")],
        "sensor_id bigint, sensor_type string",
    )
    valid = {r.sensor_id: r.valid for r in quality.screen_sensor_type(sensors).collect()}
    assert valid == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False, 7: False, 8: False}
    census = {r.type_norm: (r.n_sensors, r.n_valid) for r in quality.sensor_type_census(
        sensors, readings_df(spark, [(1, "2012-01-01 10:00:00", 1, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0)])).collect()}
    assert census == {"PZS": (3, 2), "ABA": (2, 1), "XYZ": (1, 0), None: (2, 0)}
    ids = readings_df(spark, [(s, "2012-01-01 10:00:00", 1, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0) for s in (181, 182, 1222, 1223)])
    assert {r.sensor_id: r.valid for r in quality.screen_sensor_id(ids).collect()} == {181: False, 182: True, 1222: True, 1223: False}


def test_feature_profile_counts_nan_once(spark):
    rows = [(5, "2012-01-01 10:00:00", None, v, 0.0, 0.0, 1.0, 1.0, 1.0) for v in (NAN, NAN, 0.0, -0.0, 3.0, None)]
    got = {r.column_name: r for r in quality.feature_value_profile(readings_df(spark, rows)).collect()}
    v = got["velocity"]
    assert (v.n_rows, v.n_null, v.n_nan, v.n_zero, v.min_value, v.max_value, v.n_distinct) == (6, 1, 2, 2, 0.0, 3.0, 3)
    assert got["registration"].n_null == 6 and got["registration"].mean_value is None


def test_lower_median(spark):
    values = spark.createDataFrame([(1, v) for v in (5.0, 1.0, 3.0, 2.0)] + [(2, 7.0)], "k int, velocity double")
    got = {r.k: (r.n, r.median_velocity) for r in stats.lower_median(values, ["k"], "velocity").collect()}
    assert got == {1: (4, 2.0), 2: (1, 7.0)}


def test_heavy_reporting_threshold(spark):
    rows = [(1, "2012-01-01 10:00:00", 1, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0)] * 5
    rows += [(s, "2012-01-01 10:00:00", 1, 1.0, 0.0, 0.0, 1.0, 1.0, 1.0) for s in range(100, 595)]
    got = {r.sensor_id: r.est_rows for r in stats.heavy_reporting_sensors(readings_df(spark, rows)).collect()}
    assert got == {1: 5}


def test_hour_start_stays_zone_less(spark):
    df = spark.createDataFrame([(ts("2012-03-25 02:45:10"),)], "ts timestamp_ntz")
    assert df.select(stats.hour_start(F.col("ts")).alias("h")).first().h == ts("2012-03-25 02:00:00")


def test_current_readings_table_merges_corrections(spark, scratch):
    first = [(5, "2012-01-01 10:00:00", 1, 10.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 10:00:05"),
             (6, "2012-01-01 10:00:00", 1, 15.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 10:00:05")]
    second = [(5, "2012-01-01 10:00:00", 1, 20.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-02 09:00:00"),
              (6, "2012-01-01 10:00:00", 1, 99.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 10:00:01")]
    table = f"{scratch}/current"
    quality.merge_current_readings(spark, readings_df(spark, first), table, "1")
    quality.merge_current_readings(spark, readings_df(spark, second), table, "2")
    quality.merge_current_readings(spark, readings_df(spark, second), table, "2")
    got = sorted((r.sensor_id, r.velocity) for r in snapshots.read_current(spark, table).collect())
    assert got == [(5, 20.0), (6, 15.0)]


def test_a_merge_rewrites_only_the_months_it_touches(spark, scratch):
    def reading(sensor, time, velocity, received):
        return (sensor, time, 1, velocity, 0.0, 0.0, 1.0, 1.0, 1.0, received)

    batches = [
        [reading(5, "2012-01-31 23:59:00", 10.0, "2012-02-01 00:00:05"), reading(5, "2012-02-01 00:00:00", 11.0, "2012-02-01 00:00:05")],
        [reading(5, "2012-02-01 00:00:00", 12.0, "2012-02-03 00:00:00"), reading(6, "2012-03-01 00:00:00", 13.0, "2012-03-01 00:01:00")],
        [reading(7, None, 14.0, "2012-03-02 00:00:00")],
    ]
    table = f"{scratch}/current"
    # A table that was written as a whole before is taken over.
    snapshots.publish(spark, table, "0", lambda _: readings_df(spark, [reading(4, "2011-12-01 00:00:00", 9.0, "2011-12-01 00:00:00")]))
    for version, rows in enumerate(batches, 1):
        quality.merge_current_readings(spark, readings_df(spark, rows), table, str(version))
    assert session.subfolders(spark, f"{table}/v=1") == ["_month=201112", "_month=201201", "_month=201202"]
    assert session.subfolders(spark, f"{table}/v=2") == ["_month=201202", "_month=201203"]
    assert session.subfolders(spark, f"{table}/v=3") == []
    current = snapshots.read_current(spark, table)
    assert current.columns == readings_df(spark, batches[0]).columns
    assert sorted((r.sensor_id, r.velocity) for r in current.collect()) == [(4, 9.0), (5, 10.0), (5, 12.0), (6, 13.0)]


def test_deduplicated_readings_written_as_a_table(spark, scratch):
    row = (5, "2012-01-01 10:00:00", 1, 10.0, 0.0, 0.0, 1.0, 1.0, 1.0, "2012-01-01 10:00:05")
    quality.write_readings_table(quality.dedup_readings(readings_df(spark, [row, row])), f"{scratch}/dedup")
    assert spark.read.parquet(f"{scratch}/dedup").count() == 1
