"""Export requests, restartable and incremental exports, zones."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from loopsense import jobs, session
from loopsense.functions.calendar import epoch_millis
from loopsense.plans import restartable, training
from loopsense.sources import tables

REQUEST_DDL = "request_id bigint, jam_value string, feature_list string, start_time string, end_time string, target_prefix string"

# Logged requests made up for the tests: one per validation rule.
REQUESTS = [
    (1, "0.5", "hour;velocity", None, None, "out/a_"),
    (2, " 0.5", "velocity;hour;velocity", "2010-06-01T00:00:00", "2013-06-30 18:00:00", "out/b_"),
    (3, "0,5", "hour", None, None, "out/c_"),
    (4, "NaN", "hour", None, None, "out/d_"),
    (5, "1.0001", "hour", None, None, "out/e_"),
    (6, "1", "Hour", None, None, "out/f_"),
    (7, "1", "hour;", None, None, "out/g_"),
    (8, "1", ";hour", None, None, "out/h_"),
    (9, "1", "", None, None, "out/i_"),
    (10, "1", ";", None, None, "out/j_"),
    (11, "0.3", "hour", "yesterday", "2014-12-31T23:59:59", "out/k_"),
    (12, "0.3", "hour", "2012-13-01 00:00:00", "2014-12-31T23:59:59", "out/l_"),
    (13, "0.3", "hour", "2008-12-31T23:59:59", "2014-12-31T23:59:59", "out/m_"),
    (14, "0.3", "hour", "2013-03-31T00:00:00", "2012-01-01T00:00:00", "out/n_"),
    (15, "0.3", "hour", "2013-03-31T00:00:00", None, "out/o_"),
    (16, "abc", "max_velocity", "yesterday", None, "out/p_"),
]
EXPECTED = {
    1: (True, None, 0.5, ["hour", "velocity"]),
    2: (True, None, 0.5, ["hour", "velocity"]),
    3: (False, "bad_ratio", None, ["hour"]),
    4: (False, "bad_ratio", None, ["hour"]),
    5: (False, "bad_ratio", None, ["hour"]),
    6: (False, "bad_feature", 1.0, []),
    7: (True, None, 1.0, ["hour"]),
    8: (False, "bad_feature", 1.0, []),
    9: (False, "bad_feature", 1.0, []),
    10: (True, None, 1.0, []),
    11: (False, "bad_range", 0.3, ["hour"]),
    12: (False, "bad_range", 0.3, ["hour"]),
    13: (False, "bad_range", 0.3, ["hour"]),
    14: (True, None, 0.3, ["hour"]),
    15: (True, None, 0.3, ["hour"]),
    16: (False, "bad_ratio", None, []),
}


@pytest.fixture(scope="module")
def logged(spark):
    return spark.createDataFrame(REQUESTS, REQUEST_DDL).withColumn("requested_at", F.lit(None).cast("timestamp_ntz"))


def test_restartable_export_resumes(spark, sf0001, scratch):
    readings, limits = tables.read_readings(spark, sf0001), tables.read_limits(spark, sf0001)
    out = f"{scratch}/restartable"
    assert restartable.restartable_export(spark, readings, limits, out, stop_after=2) is False
    with pytest.raises(RuntimeError):
        restartable.read_completed_export(spark, out)
    assert restartable.restartable_export(spark, readings, limits, out) is True
    got = sorted(r.value for r in restartable.read_completed_export(spark, out).collect())
    assert got == sorted(r.value for r in training.training_lines(readings, limits).collect())


def test_increments_cover_the_export(spark, sf0001, scratch):
    readings, limits = tables.read_readings(spark, sf0001), tables.read_limits(spark, sf0001)
    out = f"{scratch}/increments"
    for cut in ("2011-01-01 00:00:00", "2013-06-01 00:00:00", "2030-01-01 00:00:00", "2030-01-01 00:00:00"):
        restartable.append_increment(spark, readings, limits, out, cut)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(r.value for r in training.training_lines(readings, limits).collect())
    assert session.read_marker(spark, f"{out}/_CUTOFF").strip() == "2030-01-01 00:00:00"


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_epoch_millis_ignores_the_session_zone(spark, session_zone):
    texts = ["2012-03-25 02:30:00", "2012-10-28 02:30:00", "2012-03-05 05:59:59.9995", "1969-12-31 23:59:59.9995"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = df.select(epoch_millis(F.col("ts"), "UTC").alias("u"), epoch_millis(F.col("ts"), "Europe/Berlin").alias("b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for text, row in zip(texts, got):
        wall = dt.datetime.fromisoformat(text)
        utc_us = (wall - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert row.u == utc_us // 1000
        local = wall.replace(tzinfo=ZoneInfo("Europe/Berlin"), fold=0)
        instant = local.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if text == "2012-03-25 02:30:00":
            instant = dt.datetime(2012, 3, 25, 1, 30)  # skipped hour: shifted forward by the gap
        assert row.b == ((instant - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)) // 1000


def test_epoch_job_reads_berlin_time(spark, sf0001):
    row = jobs.epoch_millis_by_zone(spark, sf0001).where("month(ts) = 7").first()
    assert row.epoch_ms_utc - row.epoch_ms_zone == 2 * 3600 * 1000


def test_file_sliced_export_resumes(spark, sf0001, scratch):
    readings, limits = tables.read_readings(spark, sf0001), tables.read_limits(spark, sf0001)
    source = f"{scratch}/readings_in_files"
    readings.repartition(5).write.parquet(source)
    out = f"{scratch}/by_files"
    assert restartable.restartable_export_by_files(spark, source, limits, out, slices=3, stop_after=1) is False
    assert restartable.restartable_export_by_files(spark, source, limits, out, slices=3, stop_after=1) is False
    with pytest.raises(ValueError, match="other parameters"):
        restartable.restartable_export_by_files(spark, source, limits, out, slices=3, ratio=0.4)
    assert restartable.restartable_export_by_files(spark, source, limits, out, slices=3) is True
    got = sorted(r.value for r in restartable.read_completed_export(spark, out).collect())
    assert got == sorted(r.value for r in training.training_lines(readings, limits).collect())
