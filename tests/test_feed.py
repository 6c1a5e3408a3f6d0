"""The raw CSV feed: cleaning, splitting, screening, typed parsing, ingestion."""

import pytest

from loopsense.plans import feed_export
from loopsense.sources import feed
from tests.fixtures import limits_df

GOOD = "182,2012-03-05 06:00:00,40,49.9,0.2,5.0,52.5200,13.4050,1.0"

# Feed lines made up for the tests: one per screening rule, plus lines that are skipped.
CASES = [
    (GOOD, None),
    ("\ufeff" + GOOD, None),
    (GOOD + "\r", None),
    ("182,2012-03-05T06:00:00,40,49.9,0.2,5.0,52.5200,13.4050,1.0", "bad_timestamp"),
    ("182,2012-3-5 06:00:00,40,49.9,0.2,5.0,52.5200,13.4050,1.0", "bad_timestamp"),
    ("182,2012-02-30 06:00:00,40,49.9,0.2,5.0,52.5200,13.4050,1.0", "bad_timestamp"),
    ("182,2012-03-05 06:00:00+01:00,40,49.9,0.2,5.0,52.5200,13.4050,1.0", "bad_timestamp"),
    ("182,,40,49.9,0.2,5.0,52.5200,13.4050,1.0", "bad_timestamp"),
    ("182,2012-03-05 06:00:00.123456789,40,49.9,0.2,5.0,52.5200,13.4050,1.0", None),
    ("182,2012-03-05 06:00:00,40,abc,0.2,5.0,52.5200,13.4050,1.0", "bad_velocity"),
    ("182,2012-03-05 06:00:00,40,n/a,0.2,5.0,52.5200,13.4050,1.0", "bad_velocity"),
    ("182,2012-03-05 06:00:00,40,,0.2,5.0,52.5200,13.4050,1.0", "bad_velocity"),
    ('182,2012-03-05 06:00:00,40,"45,5",0.2,5.0,52.5200,13.4050,1.0', "bad_velocity"),
    ("182,2012-03-05 06:00:00,40,45.0 km/h,0.2,5.0,52.5200,13.4050,1.0", "bad_velocity"),
    ("182,2012-03-05 06:00:00,40, 45 ,0.2,5.0,52.5200,13.4050,1.0", None),
    ("182,2012-03-05 06:00:00,40,NaN,0.2,5.0,52.5200,13.4050,1.0", None),
    ('182,2012-03-05 06:00:00,40,"NaN",0.2,5.0,52.5200,13.4050,1.0', None),
    ('182,2012-03-05 06:00:00,40,49.9,"1,5",5.0,52.5200,13.4050,1.0', "bad_number"),
    ("182,2012-03-05 06:00:00,40,49.9,0.2,−2.5,52.5200,13.4050,1.0", "bad_number"),
    ("18x,2012-03-05 06:00:00,40,49.9,0.2,5.0,52.5200,13.4050,1.0", "bad_number"),
    ("0182,2012-03-05 06:00:00,40,49.9,,5.0,52.5200,13.4050,1.0", None),
    (" 182,2012-03-05 06:00:00,40,49.9,0.2,5.0,52.5200,13.4050,1.0", None),
    ("182,2012-03-05 06:00:00,40,49.9,0.2,5.0,52.5200,13.4050", "bad_field_count"),
    (GOOD + ",1012", "bad_field_count"),
    (GOOD + ",diag=" + "x" * 900, "bad_field_count"),
    ("182,2012-3-5 06:00:00,40,abc,0.2,5.0,52.5200,13.4050", "bad_field_count"),
]
SKIPPED = ["", "\r", "\ufeff",
           "sensor_id,timestamp,registration,velocity,rainfall,temperature,latitude,longitude,completeness",
           "\ufeffsensor_id,timestamp,registration,velocity,rainfall,temperature,latitude,longitude,completeness\r"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f1.csv", i + 1, text) for i, (text, _) in enumerate(CASES)]
    rows += [("f2.csv", i + 1, text) for i, text in enumerate(SKIPPED)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_screen_reasons(lines):
    got = {(r.file_name, r.line_no): r.reason for r in feed.screen_malformed_lines(lines).collect()}
    assert got == {("f1.csv", i + 1): reason for i, (_, reason) in enumerate(CASES)}


def test_cleaned_line_is_returned(lines):
    got = {r.line_no: r.line for r in feed.screen_malformed_lines(lines).collect()}
    assert got[2] == GOOD and got[3] == GOOD


def test_scan_splits_on_commas_outside_quotes(spark):
    rows = [("f", 1, 'a,"b,c",,"d"'), ("f", 2, "1,2,3,4,5,6,7,8"), ("f", 3, "1,2,3,4,5,6,7,8,9,10")]
    got = feed.scan_reading_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()
    by_no = {r.line_no: r for r in got}
    assert (by_no[1].sensor_id, by_no[1].ts, by_no[1].registration, by_no[1].velocity, by_no[1].rainfall) == ("a", "b,c", "", "d", None)
    assert by_no[2].longitude == "8" and by_no[2].completeness is None
    assert by_no[3].completeness == "9"


def test_parsed_readings_are_typed(spark):
    rows = [("f", 1, "0182,2012-03-05 06:00:00.5,12.0, NaN ,,-1.5,52.5200,13.4050,")]
    readings, quarantine = feed.parse_feed_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    r = readings.first()
    assert r.sensor_id == 182 and str(r.ts) == "2012-03-05 06:00:00.500000"
    assert r.registration is None and r.velocity != r.velocity and r.rainfall is None
    assert r.temperature == -1.5 and r.completeness is None
    assert quarantine.count() == 0


def test_csv_export_prints_input_text(spark):
    rows = [("f", 1, "0182,2012-03-05 06:00:00,40, 49.90 ,,5.0,52.5200,13.4050,1.0"),
            ("f", 2, "182,2012-03-05 06:00:00,40,abc,0.2,5.0,52.5200,13.4050,1.0")]
    lines_df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = [r.value for r in feed_export.feed_training_lines(lines_df, limits_df(spark, [(182, 100.0)])).collect()]
    assert got == ["0 1:0182 2:1330927200000 3:2012 4:3 5:5 6:6 7:0 8:1 9:1 10:40 11:49.90 13:5.0 14:1.0 15:52.5200 16:13.4050"]


def test_csv_export_counts_and_quarantine(spark, scratch, lines):
    report = feed_export.export_training_set_from_feed(
        spark, lines, limits_df(spark, [(182, 100.0)]), f"{scratch}/csv_", f"{scratch}/quarantine", stamp="t"
    )
    bad = sum(1 for _, reason in CASES if reason)
    assert (report["good"], report["quarantined"], report["skipped"]) == (len(CASES) - bad, bad, len(SKIPPED))
    assert spark.read.parquet(f"{scratch}/quarantine").count() == bad
    assert spark.read.text(report["path"]).count() == len(CASES) - bad


def test_ingest_loads_each_file_once(spark, scratch, lines):
    table = f"{scratch}/readings_table"
    feed_export.ingest_feed(spark, lines, table)
    feed_export.ingest_feed(spark, lines, table)
    loaded = feed_export.read_ingested(spark, table)
    assert loaded.count() == sum(1 for _, reason in CASES if reason is None)
    assert spark.read.parquet(f"{table}/quarantine").count() == sum(1 for _, reason in CASES if reason)


def test_file_quality_adds_up(lines):
    got = {r.file_name: r for r in feed.feed_file_quality(lines).collect()}
    bad = sum(1 for _, reason in CASES if reason)
    f1, f2 = got["f1.csv"], got["f2.csv"]
    assert (f1.n_lines, f1.n_skipped, f1.n_good, f1.n_quarantined) == (len(CASES), 0, len(CASES) - bad, bad)
    assert (f2.n_lines, f2.n_skipped, f2.n_good, f2.n_quarantined) == (len(SKIPPED), len(SKIPPED), 0, 0)


def test_csv_files_round_trip(spark, scratch):
    from loopsense.plans import feed_export
    from loopsense.sources import csv_files

    readings_dir = f"{scratch}/readings_csv"
    limits_dir = f"{scratch}/limits_csv"
    import os

    os.makedirs(readings_dir)
    os.makedirs(limits_dir)
    # Made-up delivery files: one clean, one with a header, a quoted decimal comma and a CRLF ending.
    with open(f"{readings_dir}/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write(GOOD + "\n" + "500,2012-02-29 17:59:00,22,39.5,1.5,-2.0,52.4800,13.3500,1.0\n")
    with open(f"{readings_dir}/b.csv", "w", encoding="utf-8", newline="") as f:
        f.write("sensor_id,timestamp,registration,velocity,rainfall,temperature,latitude,longitude,completeness\r\n")
        f.write('182,2012-03-05 06:00:00,40,49.9,"1,5",5.0,52.5200,13.4050,1.0\r\n')
        f.write("182,2012-03-05 11:59:00,35,50,,9.5,52.5200,13.4050,0.8\r\n")
    with open(f"{limits_dir}/l.csv", "w", encoding="utf-8") as f:
        f.write("182,100\n500,80\n")
    lines_df = csv_files.read_feed_files(spark, readings_dir)
    assert lines_df.count() == 5
    assert {r.line_no for r in lines_df.collect()} == {1, 2, 3}
    text = csv_files.read_readings_csv(spark, f"{readings_dir}/a.csv").collect()
    assert text[0].latitude == "52.5200" and text[0].sensor_id == "182"
    limits = csv_files.typed_limits(csv_files.read_limits_csv(spark, limits_dir))
    assert sorted((r.sensor_id, r.max_velocity) for r in limits.collect()) == [(182, 100.0), (500, 80.0)]
    got = sorted(r.value for r in feed_export.training_lines_from_csv_files(
        spark, readings_dir, limits_dir, features=["sensor_id", "hour", "velocity", "rainfall"]).collect())
    assert got == ["0 1:182 2:6 3:49.9 4:0.2", "0 1:500 2:17 3:39.5 4:1.5", "1 1:182 2:11 3:50"]


def test_strict_parsers(spark):
    from pyspark.sql import functions as F

    from loopsense.functions import parse_double, parse_timestamp

    ok = spark.createDataFrame([(" 45.5 ", "2012-03-05 06:00:00"), ("NaN", None), ("", "2012-02-29 00:00:00.5")], "v string, t string")
    rows = ok.select(parse_double(F.col("v")).alias("v"), parse_timestamp(F.col("t")).alias("t")).collect()
    assert rows[0].v == 45.5 and rows[1].v != rows[1].v and rows[2].v is None and rows[1].t is None
    for bad_v, bad_t in (("45,5", "2012-03-05 06:00:00"), ("1", "2012-03-05T06:00:00"), ("1", "2013-02-30 06:00:00")):
        bad = spark.createDataFrame([(bad_v, bad_t)], "v string, t string")
        with pytest.raises(Exception):
            bad.select(parse_double(F.col("v")), parse_timestamp(F.col("t"))).collect()


def test_quotes_count_from_the_left(spark):
    # Made-up lines: a quote that is never closed, a comma inside quotes, a quoted middle, empty fields.
    given = ['182,2012-03-01 06:00:00,3,"45,1,2', '1,"4,5",x"a,b"y,', ',,"",7']
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(given)], "file_name string, line_no int, line string")
    got = {r.line_no: [r[name] for name in feed.FIELDS[:5]] for r in feed.scan_reading_lines(rows).collect()}
    assert got == {0: ["182", "2012-03-01 06:00:00", "3", '"45,1,2', None], 1: ["1", "4,5", 'x"a,b"y', "", None], 2: ["", "", "", "7", None]}


def test_the_split_is_planned_once(spark):
    lines_df = spark.createDataFrame([("f", 1, GOOD)], "file_name string, line_no int, line string")
    plan = feed.parse_feed_lines(lines_df)[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 2
