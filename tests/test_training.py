"""The training-set export: labels, feature order, numbering, spacing, parameters, writing."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loopsense.functions.catalog import FEATURES, parse_feature_list, select_features
from loopsense.operators import labeling
from loopsense.operators.export import encode_lines, parse_training_lines
from loopsense.operators.limits import attach_limits, distinct_sensor_limits
from loopsense.plans import training
from tests.fixtures import GOLDEN_LIMITS, GOLDEN_READINGS, limits_df, readings_df

GOLDEN_ALL = sorted([
    "0 1:182 2:1330927199000 3:2012 4:3 5:5 6:5 7:59 8:1 9:4 10:12 11:30.0 12:0.0 13:4.5 14:1.0 15:52.52 16:13.405",
    "0 1:182 2:1330927200000 3:2012 4:3 5:5 6:6 7:0 8:1 9:1 10:40 11:49.9 12:0.2 13:5.0 14:1.0 15:52.52 16:13.405",
    "1 1:182 2:1330948740000 3:2012 4:3 5:5 6:11 7:59 8:1 9:1 10:35 11:50.0 12:0.0 13:9.5 14:0.8 15:52.52 16:13.405",
    "1 1:182 2:1330948800000 3:2012 4:3 5:5 6:12 7:0 8:1 9:2 10:0 11:0.0 12:0.0 13:10.0 14:0.0 15:52.52 16:13.405",
    "0 1:500 2:1330538340000 3:2012 4:2 5:29 6:17 7:59 8:3 9:2 10:22 11:39.5 12:1.5 13:-2.0 14:1.0 15:52.48 16:13.35",
    "1 1:500 2:1330884000000 3:2012 4:3 5:4 6:18 7:0 8:7 9:3 10:18 11:75.0 12:0.0 13:3.0 14:1.0 15:52.48 16:13.35",
    "0 1:1222 2:1230768000000 3:2009 4:1 5:1 6:0 7:0 8:4 9:4 10:3 11:-1.0 12:0.0 13:-7.5 14:0.5 15:52.55 16:13.3",
    "1 1:1222 2:1420070399000 3:2014 4:12 5:31 6:23 7:59 8:3 9:3 10:5 11:61.25 12:0.0 13:1.0 14:1.0 15:52.55 16:13.3",
])

GOLDEN_SUBSET = sorted([
    "0 1:182 2:5 3:30.0", "0 1:182 2:6 3:49.9", "1 1:182 2:11 3:50.0", "1 1:182 2:12 3:0.0",
    "0 1:500 2:17 3:39.5", "1 1:500 2:18 3:75.0", "0 1:1222 2:0 3:-1.0", "1 1:1222 2:23 3:61.25",
])


@pytest.fixture(scope="module")
def golden(spark):
    return readings_df(spark, GOLDEN_READINGS), limits_df(spark, GOLDEN_LIMITS)


def lines(df):
    return sorted(r.value for r in df.collect())


def test_all_sixteen_features_in_catalog_order(golden):
    readings, limits = golden
    assert lines(training.training_lines(readings, limits, 0.5)) == GOLDEN_ALL


def test_subset_is_renumbered_in_catalog_order(golden):
    readings, limits = golden
    got = training.training_lines(readings, limits, 0.5, features=["velocity", "hour", "sensor_id"])
    assert lines(got) == GOLDEN_SUBSET


def test_padded_layout_keeps_an_empty_slot_per_unselected_feature(golden):
    readings, limits = golden
    got = lines(training.training_lines(readings, limits, 0.5, features=["velocity", "hour", "sensor_id"], padded=True))
    assert "0 1:182     2:5     3:30.0      " in got
    assert all(v.count(" ") == 17 and v.endswith(" ") for v in got)


def test_join_and_distinct_limits_before_time_filter(golden):
    readings, limits = golden
    assert attach_limits(readings, limits).count() == 10
    pairs = {(r.sensor_id, r.max_velocity) for r in distinct_sensor_limits(readings, limits).collect()}
    assert pairs == {(182, 100.0), (500, 80.0), (1222, 60.0), (999, None)}


def test_epoch_millis_in_a_named_zone(golden):
    readings, limits = golden
    got = lines(training.training_lines(readings, limits, 0.5, features=["timestamp"], tz="Europe/Berlin"))
    assert "0 1:1330923600000" in got


def label_of(spark, velocity, limit, ratio=0.5):
    df = spark.createDataFrame([(velocity, limit)], "v double, m double")
    return df.select(labeling.jam_label(F.col("v"), F.col("m"), ratio).alias("l")).first().l


@pytest.mark.parametrize(
    "velocity,limit,ratio,expected",
    [
        (49.9, 100.0, 0.5, 0),
        (50.0, 100.0, 0.5, 1),  # equality is not a jam
        (0.0, 100.0, 0.5, 1),  # an idle detector is not a jam
        (-1.0, 100.0, 0.5, 0),  # a negative sentinel under the threshold is a jam
        (55.0, 100.0, 0.55, 0),  # 100 * 0.55 is 55.00000000000001 in doubles
        (10.0, float("nan"), 0.5, 1),
        (float("nan"), 100.0, 0.5, 1),
        (10.0, 0.0, 0.5, 1),
        (-5.0, 0.0, 0.5, 0),
        (None, 100.0, 0.5, None),
        (10.0, None, 0.5, None),
    ],
)
def test_jam_label_edges(spark, velocity, limit, ratio, expected):
    assert label_of(spark, velocity, limit, ratio) == expected


def test_repeated_limit_rows_repeat_the_reading(spark):
    readings = readings_df(spark, [GOLDEN_READINGS[1]])
    limits = limits_df(spark, [(182, 100.0), (182, 60.0)])
    got = lines(training.training_lines(readings, limits, 0.5, features=["sensor_id"]))
    assert got == ["0 1:182", "1 1:182"]


def test_null_feature_drops_only_its_token(spark):
    row = list(GOLDEN_READINGS[1])
    row[4] = None  # rainfall
    got = lines(training.training_lines(readings_df(spark, [row]), limits_df(spark, GOLDEN_LIMITS), 0.5,
                                        features=["rainfall", "temperature"]))
    assert got == ["0 2:5.0"]


@pytest.mark.parametrize("ratio", [0.0001, 1.0])
def test_accepted_ratios(ratio):
    assert labeling.check_ratio(ratio) == ratio


@pytest.mark.parametrize("ratio", [0, -0.1, 1.0001, math.nan])
def test_rejected_ratios(ratio):
    with pytest.raises(ValueError):
        labeling.check_ratio(ratio)


@pytest.mark.parametrize("name", ["Hour", "max_velocity", "", "hour "])
def test_rejected_feature_names(name):
    with pytest.raises(ValueError):
        select_features(["hour", name])


def test_feature_list_splitting():
    assert parse_feature_list("hour;velocity") == ["hour", "velocity"]
    assert parse_feature_list(";") == []
    assert parse_feature_list("") == [""]
    assert parse_feature_list(";month") == ["", "month"]


def test_parameters_are_checked_before_reading(spark):
    class Unreadable:
        def __getattr__(self, name):
            raise AssertionError("data was touched")

    with pytest.raises(ValueError):
        training.training_lines(Unreadable(), Unreadable(), 0)


def test_reversed_range_selects_nothing(golden):
    readings, limits = golden
    got = training.training_lines(readings, limits, 0.5, start="2013-01-01T00:00:00", end="2012-01-01 00:00:00")
    assert got.count() == 0


def test_empty_request_gives_label_only_lines(golden):
    readings, limits = golden
    assert set(lines(training.training_lines(readings, limits, 0.5, features=[]))) == {"0", "1"}


def test_strict_export_fails_with_the_count(spark):
    readings = readings_df(spark, GOLDEN_READINGS + [(999, "2012-01-01 00:00:00", 1, 10.0, 0.0, 0.0, 1.0, 1.0, 1.0)])
    with pytest.raises(training.MissingLimitError, match="^1 in-range"):
        training.strict_training_lines(readings, limits_df(spark, GOLDEN_LIMITS))


def test_strict_export_equals_lenient_when_nothing_is_missing(golden):
    readings, limits = golden
    assert lines(training.strict_training_lines(readings, limits)) == GOLDEN_ALL


def test_export_writes_a_new_folder_once_and_reports_left_out(spark, scratch):
    readings = readings_df(spark, GOLDEN_READINGS + [(999, "2012-01-01 00:00:00", 1, 10.0, 0.0, 0.0, 1.0, 1.0, 1.0),
                                                    (182, "2012-01-01 00:00:00", 1, None, 0.0, 0.0, 1.0, 1.0, 1.0)])
    limits = limits_df(spark, GOLDEN_LIMITS)
    report = training.export_training_set(spark, readings, limits, f"{scratch}/jam_", stamp="17-02-05T1200")
    assert report["path"].endswith("jam_17-02-05T1200.libsvm")
    assert (report["no_limit_row"], report["null_velocity"], report["left_out"]) == (1, 1, 2)
    assert sorted(r.value for r in spark.read.text(report["path"]).collect()) == GOLDEN_ALL
    with pytest.raises(FileExistsError):
        training.export_training_set(spark, readings, limits, f"{scratch}/jam_", stamp="17-02-05T1200")


def test_strict_export_writes_nothing_on_failure(spark, scratch):
    from loopsense import session

    readings = readings_df(spark, GOLDEN_READINGS + [(999, "2012-01-01 00:00:00", 1, 10.0, 0.0, 0.0, 1.0, 1.0, 1.0)])
    with pytest.raises(training.MissingLimitError):
        training.export_training_set(spark, readings, limits_df(spark, GOLDEN_LIMITS), f"{scratch}/s_", stamp="x", strict=True)
    assert not session.path_exists(spark, f"{scratch}/s_x.libsvm")


def test_export_loads_with_sparks_libsvm_reader(spark, scratch, golden):
    readings, limits = golden
    report = training.export_training_set(spark, readings, limits, f"{scratch}/rt_", stamp="a", padded=True)
    loaded = spark.read.format("libsvm").option("numFeatures", "16").load(report["path"])
    assert sorted(r.label for r in loaded.collect()) == sorted(float(v[0]) for v in GOLDEN_ALL)
    first = [r.features.toArray().tolist() for r in loaded.collect() if r.features[1] == 1330927199000.0]
    assert first and first[0][0] == 182.0 and first[0][15] == 13.405


def test_parse_training_lines_round_trip(golden, spark):
    readings, limits = golden
    parsed = parse_training_lines(training.training_lines(readings, limits, features=["sensor_id", "hour", "velocity"]))
    rows = parsed.collect()
    assert all(r.indices == [1, 2, 3] and r.label in (0, 1) for r in rows)
    assert sorted(r.values[2] for r in rows) == sorted([30.0, 49.9, 50.0, 0.0, 39.5, 75.0, -1.0, 61.25])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(FEATURES), max_size=24))
def test_request_order_and_repeats_do_not_matter(spark, request_names):
    readings = readings_df(spark, GOLDEN_READINGS[:3])
    limits = limits_df(spark, GOLDEN_LIMITS)
    got = lines(encode_lines(training.training_examples(readings, limits), request_names))
    canonical = [f for f in FEATURES if f in set(request_names)]
    assert got == lines(encode_lines(training.training_examples(readings, limits), canonical))
    for line in got:
        indices = [int(t.split(":")[0]) for t in line.split(" ")[1:]]
        assert indices == list(range(1, len(canonical) + 1))


def test_month_partitions_hold_their_own_lines(spark, scratch, golden):
    readings, limits = golden
    path = f"{scratch}/by_month"
    training.write_by_month(training.training_lines_by_month(readings, limits), path)
    back = spark.read.text(path).collect()
    assert sorted(r.value for r in back) == GOLDEN_ALL
    for r in back:
        tokens = r.value.split(" ")
        assert f"3:{r.year}" in tokens and f"4:{r.month}" in tokens


def test_blueprint_entry_points(golden):
    from loopsense.operators.export import encode_libsvm

    readings, limits = golden
    assert lines(training.build_training_set(readings, limits)) == GOLDEN_ALL
    assert lines(encode_libsvm(training.training_examples(readings, limits), ["velocity", "hour", "sensor_id"])) == GOLDEN_SUBSET
    with pytest.raises(training.MissingLimitError):
        training.build_training_set(readings_df(readings.sparkSession, GOLDEN_READINGS + [
            (999, "2012-01-01 00:00:00", 1, 10.0, 0.0, 0.0, 1.0, 1.0, 1.0)]), limits, strict=True)


def test_the_report_counts_readings_not_pairs(spark, scratch):
    readings = readings_df(spark, [(1, "2012-01-01 00:00:00", 1, None, 0.0, 0.0, 1.0, 1.0, 1.0), (1, "2012-01-01 00:01:00", 1, 10.0, 0.0, 0.0, 1.0, 1.0, 1.0)])
    report = training.export_training_set(spark, readings, limits_df(spark, [(1, 50.0), (1, 15.0)]), f"{scratch}/two_", features=["sensor_id"])
    assert (report["readings_in_range"], report["null_velocity"], report["left_out"]) == (2, 1, 1)
    assert sorted(r.value for r in spark.read.text(report["path"]).collect()) == ["0 1:1", "1 1:1"]
