"""Every plain statistic against figures worked out by hand, over readings with nulls, NaN and a repeated row (all made up)."""

import datetime as dt

import pytest

from loopsense.operators import labeling, quality, stats
from loopsense.plans import training
from tests.fixtures import limits_df, readings_df
from tests.rows import normalised, spark_rows

NAN = float("nan")
PLACE = (52.5, 13.4)
READINGS = [
    (200, "2012-03-05 06:10:00", 10, 20.0, 0.0, -2.5, *PLACE, 1.0),
    (200, "2012-03-05 06:10:00", 10, 20.0, 0.0, -2.5, *PLACE, 1.0),
    (200, "2012-03-05 06:50:00", None, 120.0, 0.0, 5.0, *PLACE, None),
    (200, "2012-03-06 18:00:00", 5, NAN, 0.0, None, *PLACE, 0.5),
    (200, "2012-04-01 00:00:00", 5, None, 0.0, 1.0, *PLACE, 1.0),
    (200, None, 7, 30.0, 0.0, 1.0, *PLACE, 1.0),
    (300, "2013-01-06 05:00:00", None, -5.0, 0.0, NAN, *PLACE, None),
    (300, "2014-12-31 23:59:59.5", 3, 10.0, 0.0, 1.0, *PLACE, 1.0),
    (400, "2013-01-06 05:30:00", 4, 45.0, 0.0, 0.0, *PLACE, 1.0),
    (9000, "2013-01-06 05:30:00", 8, 45.0, 0.0, 0.0, *PLACE, 1.0),
]
LIMITS = [(200, 100.0), (300, 50.0), (400, NAN), (500, None)]
SENSORS = [(200, " cam "), (300, ""), (9000, quality.SENSOR_TYPES[0].lower())]


def at(text):
    return dt.datetime.fromisoformat(text)


def day(text):
    return dt.date.fromisoformat(text)


# The labelled examples: sensor 200 has two jams and two others (one of unknown speed), 300 one jam, 400 (unknown limit) none.
OF_EXAMPLES = {
    "jam_share_by_hour_weekday": [(1, 6, 3, 2, 2 / 3), (2, 18, 1, 0, 0.0), (7, 5, 2, 1, 0.5)],
    "jam_share_by_period_month": [(2012, 3, 1, 3, 2, 2 / 3), (2012, 3, 3, 1, 0, 0.0), (2013, 1, 4, 2, 1, 0.5)],
    "label_counts_by_year": [(2012, 2, 2), (2013, 1, 1)],
    "jam_share_by_temperature_bucket": [(-5, 2, 2, 1.0), (0, 1, 0, 0.0), (5, 1, 0, 0.0), (None, 2, 1, 0.5)],
    "jam_share_by_ratio": [(r / 10, 6, 1 if r < 3 else 3, (1 if r < 3 else 3) / 6) for r in range(1, 11)],
    "speed_ratio_histogram": [(-1, 1), (2, 2), (12, 1)],
    "limit_exceedance_by_sensor": [(200, 3, 1, 1 / 3), (300, 1, 0, 0.0)],
}
OF_READINGS = {
    "sensor_daily_profile": [
        (200, day("2012-03-05"), 3, 160 / 3, 20.0, 120.0, 20),
        (200, day("2012-03-06"), 1, None, None, None, 5),
        (200, day("2012-04-01"), 1, None, None, None, 5),
        (300, day("2013-01-06"), 1, -5.0, -5.0, -5.0, None),
        (300, day("2014-12-31"), 1, 10.0, 10.0, 10.0, 3),
        (400, day("2013-01-06"), 1, 45.0, 45.0, 45.0, 4),
        (9000, day("2013-01-06"), 1, 45.0, 45.0, 45.0, 8),
    ],
    "sensor_hourly_velocity": [(200, 6, 3, 160 / 3), (300, 23, 1, 10.0), (400, 5, 1, 45.0), (9000, 5, 1, 45.0)],
    "hourly_traffic_volume": [
        (at("2012-03-05 06:00"), 20, 1, 3),
        (at("2012-03-06 18:00"), 5, 1, 1),
        (at("2012-04-01 00:00"), 5, 1, 1),
        (at("2013-01-06 05:00"), 12, 3, 3),
        (at("2014-12-31 23:00"), 3, 1, 1),
    ],
    "readings_per_sensor_month": [
        (200, 2012, 3, 4, 3, 2.5 / 3, 0),
        (200, 2012, 4, 1, 1, 1.0, 1),
        (300, 2013, 1, 1, 1, None, 0),
        (300, 2014, 12, 1, 1, 1.0, 0),
        (400, 2013, 1, 1, 1, 1.0, 0),
        (9000, 2013, 1, 1, 1, 1.0, 0),
    ],
    "first_last_reading": [
        (200, at("2012-03-05 06:10"), at("2012-04-01 00:00"), 3, 5),
        (300, at("2013-01-06 05:00"), at("2014-12-31 23:59:59.5"), 2, 2),
        (400, at("2013-01-06 05:30"), at("2013-01-06 05:30"), 1, 1),
        (9000, at("2013-01-06 05:30"), at("2013-01-06 05:30"), 1, 1),
    ],
}


@pytest.fixture(scope="module")
def readings(spark):
    return readings_df(spark, READINGS)


@pytest.fixture(scope="module")
def limits(spark):
    return limits_df(spark, LIMITS)


@pytest.fixture(scope="module")
def sensors(spark):
    return spark.createDataFrame(SENSORS, "sensor_id bigint, sensor_type string")


def holds(df, expected):
    assert spark_rows(df, df.columns) == normalised(expected)


@pytest.mark.parametrize("name", OF_EXAMPLES)
def test_statistics_of_examples(readings, limits, name):
    holds(getattr(stats, name)(training.training_examples(readings, limits)), OF_EXAMPLES[name])


@pytest.mark.parametrize("name", OF_READINGS)
def test_statistics_of_readings(readings, name):
    statistic = getattr(stats, name, None) or getattr(quality, name)
    holds(statistic(readings), OF_READINGS[name])


def test_sensor_types_share_a_group_when_unknown(readings, limits, sensors):
    holds(stats.jam_share_by_sensor_type(training.training_examples(readings, limits), sensors), [("CAM", 1, 4, 2, 0.5), (None, 2, 2, 1, 0.5)])


def test_ranked_sensors(readings, limits):
    examples = training.training_examples(readings, limits)
    holds(stats.top_jam_sensors(examples, n=2, min_examples=1), [(1, 300, 1, 1, 1.0), (2, 200, 4, 2, 0.5)])
    holds(stats.top_jam_sensors(examples, min_examples=2), [(1, 200, 4, 2, 0.5)])
    # Readings outside the covered years do not count: sensor 300 has no vehicles.
    holds(stats.busiest_sensors_by_volume(readings), [(1, 200, 30), (2, 9000, 8), (3, 400, 4), (4, 300, 0)])


def test_registry_coverage_and_screens(readings, limits, sensors):
    holds(quality.sensor_registry_coverage(readings, sensors, limits), [(200, 6, True, 1), (300, 2, True, 1), (400, 1, False, 1), (500, 0, False, 1), (9000, 1, True, 0)])
    holds(
        quality.sensor_screen_summary(readings, sensors, limits),
        [(200, 6, 1, True, False, True), (300, 2, 1, True, False, True), (400, 1, 0, True, None, True), (9000, 1, 0, False, True, False)],
    )
    inside = [(r["sensor_id"], r["in_coverage"]) for r in labeling.screen_time_coverage(readings).collect()]
    assert sorted(inside) == sorted((r[0], r[1] is not None and r[1] != "2014-12-31 23:59:59.5") for r in READINGS)
