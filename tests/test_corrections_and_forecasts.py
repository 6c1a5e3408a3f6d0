"""The change log, the forecast set, feature power and limit proposals on small made-up readings."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loopsense import session
from loopsense.operators import feature_power, limit_proposals, quality, sites
from loopsense.plans import change_log, forecast, scaled_sets, training
from tests.fixtures import limits_df, readings_df

START = datetime(2012, 3, 5, 6)


def _reading(sensor, ts, velocity, received=None, temperature=4.5):
    return (sensor, ts and str(ts), 5, velocity, 0.0, temperature, 52.5, 13.4, 1.0, str(received or ts))


def _corrected_readings():
    """Readings with resends, later corrections, several versions on one day, and one taken back for good."""
    rng = random.Random(1)
    rows = []
    for i in range(40):
        ts = START + timedelta(minutes=rng.randrange(12))
        received = ts + timedelta(hours=rng.choice([0, 1, 2, 30, 60]), seconds=rng.randrange(3))
        rows.append(_reading(rng.choice([182, 500]), ts, rng.choice([20.0, 80.0, 0.0, None]), received, rng.choice([-0.0, 3.0])))
    return [*rows, *rows[:9], _reading(182, None, 20.0, START), _reading(999, START, 20.0)]


def _lines(df):
    return Counter(r["value"] for r in df.collect())


def test_changes_add_up_to_the_export_of_every_day(spark, scratch):
    readings = readings_df(spark, _corrected_readings())
    limits = limits_df(spark, [(182, 100.0), (182, 100.0), (500, 90.0), (500, None)])
    days = sorted(r[0].isoformat() for r in readings.select(F.to_date("received_at")).distinct().collect())
    assert len(days) >= 3
    folder = f"{scratch}/log"
    assert change_log.append_changes(spark, readings, limits, folder, until=days[0]) == days[0]
    first = session.subfolders(spark, folder)
    assert change_log.append_changes(spark, readings, limits, folder) == days[-1]
    assert change_log.append_changes(spark, readings, limits, folder) == days[-1]  # nothing new
    assert set(first) < set(session.subfolders(spark, folder))
    changes = change_log.read_changes(spark, folder).collect()
    assert all(r["change"] for r in changes) and len({(r["day"], r["value"]) for r in changes}) == len(changes)
    for day in days:
        known = quality.latest_reading_version(readings.where(F.to_date("received_at") <= F.lit(day).cast("date")))
        total = Counter()
        for r in changes:
            if r["day"].isoformat() <= day:
                total[r["value"]] += r["change"]
        assert +total == _lines(training.training_lines(known, limits)) and min(total.values()) >= 0


def test_change_log_checks_parameters_first_and_takes_empty_tables(spark, scratch):
    readings, limits = readings_df(spark, _corrected_readings()), limits_df(spark, [(182, 100.0)])
    with pytest.raises(ValueError):
        change_log.training_set_changes(readings, limits, ratio=0)
    assert change_log.append_changes(spark, readings.limit(0), limits, f"{scratch}/none") is None


@pytest.mark.parametrize("minutes", [1, 60, 2000])
def test_forecast_labels_match_looking_ahead_by_hand(spark, minutes):
    rng = random.Random(2)
    rows = []
    for i in range(300):  # one sensor holds most rows, with ties in time and readings around midnight
        ts = START.replace(hour=22) + timedelta(seconds=rng.choice([30, 60]) * rng.randrange(900), microseconds=rng.choice([0, 1]))
        rows.append(_reading(rng.choice([182, 182, 182, 500]), ts, rng.choice([20.0, 80.0, 80.0, 80.0, 0.0, None])))
    rows += rows[:30]
    limits = {182: [100.0, 30.0], 500: [100.0]}
    examples = [(r[0], datetime.fromisoformat(r[1]), int(not 0 < r[3] < limit / 2)) for r in rows if r[3] is not None for limit in limits[r[0]]]
    want = Counter()
    for sensor, ts, _ in examples:
        ahead = [label for s, t, label in examples if s == sensor and ts < t <= ts + timedelta(minutes=minutes)]
        if ahead:
            want[sensor, str(int((ts - datetime(1970, 1, 1)) / timedelta(milliseconds=1))), min(ahead)] += 1
    lines = forecast.forecast_lines(readings_df(spark, rows).repartition(3), limits_df(spark, [(s, v) for s, own in limits.items() for v in own]), minutes)
    found = Counter()
    for value, n in _lines(lines).items():
        label, sensor, millis = value.split(" ")[:3]
        found[int(sensor[2:]), millis[2:], int(label)] += n
    assert found == want


def test_forecast_export_needs_a_new_folder_and_good_parameters(spark, scratch):
    readings, limits = readings_df(spark, _corrected_readings()), limits_df(spark, [(182, 100.0)])
    path = forecast.export_forecast_set(spark, readings, limits, f"{scratch}/set")
    assert spark.read.text(path).count() > 0
    with pytest.raises(FileExistsError):
        forecast.export_forecast_set(spark, readings, limits, path)
    for bad in ({"minutes": 0}, {"features": ["speed"]}, {"start": "2008-01-01 00:00:00"}):
        with pytest.raises(ValueError):
            forecast.export_forecast_set(spark, readings, limits, f"{scratch}/bad", **bad)


def test_feature_power_of_hand_counted_values(spark):
    # Sensor 182 always jams and 500 never does, in both years; temperatures: null, NaN and both zeros.
    odd = [None, float("nan"), 0.0, -0.0]
    rows = [_reading(s, START.replace(year=y, minute=i), v, temperature=odd[i]) for y in (2013, 2014) for i in range(4) for s, v in ((182, 20.0), (500, 80.0))]
    limits = limits_df(spark, [(182, 100.0), (500, 100.0)])
    power = {r["feature"]: r for r in feature_power.feature_predictive_power(training.reading_features(readings_df(spark, rows), limits)).collect()}
    assert len(power) == 16 and all(math.isclose(r["base_bits"], 1.0) for r in power.values())
    assert math.isclose(power["sensor_id"]["loss_bits"], -math.log2(4.5 / 5)) and power["sensor_id"]["n_unseen"] == 0
    for name in ("timestamp", "year"):
        assert power[name]["n_unseen"] == 8 and math.isclose(power[name]["loss_bits"], 1.0)
    assert power["temperature"]["n_unseen"] == 0
    untested = feature_power.feature_predictive_power(training.reading_features(readings_df(spark, rows[:8]), limits)).collect()
    nothing = feature_power.feature_predictive_power(training.reading_features(readings_df(spark, rows).limit(0), limits)).collect()
    assert [len(untested), len(nothing)] == [16, 16] and all(list(r)[1:] == [0, None, None] for r in [*untested, *nothing])


def test_limit_proposals_by_hand(spark):
    speeds = {
        1: [float(v) for v in range(1, 21)],  # 17 of 20 values are 85%
        2: [55.0], 3: [float("nan"), 0.0, -1.0, None], 4: [70.0], 7: [90.0], 9: [65.0],
    }
    rows = [_reading(s, START + timedelta(minutes=i), v) for s, own in speeds.items() for i, v in enumerate(own)]
    limits = limits_df(spark, [(5, 50.0), (5, 60.0), (5, 60.0), (6, 80.0), (2, None), (1, float("nan")), (4, 0.0), (7, 100.0), (9, float("inf"))])
    # Sensors 2, 3 and 5 stand together; 1, 4, 8 and 6 stand alone; 9 is not registered.
    sensors = spark.createDataFrame([(2, 1.0, 1.0), (3, 1.001, 1.0), (5, 1.002, 1.001), (1, 2.0, 2.0), (4, 3.0, 3.0), (6, 4.0, 4.0), (8, 5.0, 5.0)], "sensor_id bigint, latitude double, longitude double")
    found = limit_proposals.sensor_limit_proposals(readings_df(spark, rows), limits, sensors, sites.sensor_site_groups(sensors)).collect()
    assert {r["sensor_id"]: (r["v85"], r["site_limits"], r["proposed_limit"]) for r in found} == {
        1: (17.0, [], 50.0), 2: (55.0, [50.0, 60.0], 50.0), 3: (None, [50.0, 60.0], 50.0), 4: (70.0, [], 60.0), 8: (None, [], None), 9: (65.0, [], 60.0),
    }


def test_scaled_sets_by_hand(spark, scratch):
    odd = [(2012, 0.0), (2013, 8.0), (2013, None), (2013, float("nan")), (2014, 12.0), (2014, -0.0), (2014, float("inf"))]
    rows = [_reading(182, START.replace(year=y, minute=i), 20.0, temperature=t) for i, (y, t) in enumerate(odd)]
    readings, limits = readings_df(spark, rows), limits_df(spark, [(182, 100.0)])
    paths = scaled_sets.export_scaled_sets(spark, readings, limits, f"{scratch}/sets", features=["temperature", "year", "sensor_id"])
    lines = {name: sorted(r["value"] for r in spark.read.text(paths[name]).collect()) for name in scaled_sets.SETS}
    assert lines["train"] == ["0 1:0.0 2:0.0 3:0.0", "0 1:0.0 2:1.0", "0 1:0.0 2:1.0", "0 1:0.0 2:1.0 3:1.0"]
    assert lines["test"] == ["0 1:0.0 2:2.0", "0 1:0.0 2:2.0 3:0.0", "0 1:0.0 2:2.0 3:1.5"]
    bounds = {r["feature"]: (r["lo"], r["hi"]) for r in spark.read.parquet(paths["bounds"]).collect()}
    assert bounds == {"temperature": (0.0, 8.0), "year": (2012.0, 2013.0), "sensor_id": (182.0, 182.0)}
    with pytest.raises(FileExistsError):
        scaled_sets.export_scaled_sets(spark, readings, limits, f"{scratch}/sets")
    with pytest.raises(ValueError):
        scaled_sets.export_scaled_sets(spark, readings, limits, f"{scratch}/new", features=["speed"])
    nothing = scaled_sets.export_scaled_sets(spark, readings.limit(0), limits, f"{scratch}/none")
    assert spark.read.text(nothing["train"]).count() == spark.read.text(nothing["test"]).count() == 0
