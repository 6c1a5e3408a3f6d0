"""The feed screen and parser against a plain-Python reading of the same rules, over whole tables."""

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from loopsense.sources import feed
from tests.conftest import data_root

HEADER = "sensor_id,timestamp,registration,velocity,rainfall,temperature,latitude,longitude,completeness"
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
INT = re.compile(r"^[+-]?\d+$")


def clean(line):
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def real_time(text):
    try:
        dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def reason(line):
    fields = next(csv.reader([line]))
    if len(fields) != 9:
        return "bad_field_count"
    if not (TS.match(fields[1]) and real_time(fields[1])):
        return "bad_timestamp"
    v = fields[3].strip(" ")
    if not (DEC.match(v) or v == "NaN"):
        return "bad_velocity"
    if not INT.match(fields[0].strip(" ")):
        return "bad_number"
    for i in (2, 4, 5, 6, 7, 8):
        t = fields[i].strip(" ")
        if t and not DEC.match(t):
            return "bad_number"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_screen_matches_python_reading(spark, folder):
    path = os.path.join(data_root(), folder, "reading_lines.parquet")
    expected = {}
    for r in pq.read_table(path).to_pylist():
        line = clean(r["line"])
        if line == "" or line == HEADER:
            continue
        expected[(r["file_name"], r["line_no"])] = (line, reason(line))
    got = {
        (r.file_name, r.line_no): (r.line, r.reason)
        for r in feed.screen_malformed_lines(spark.read.parquet(path)).collect()
    }
    assert got == expected


def feed_rows(folder):
    path = os.path.join(data_root(), folder, "reading_lines.parquet")
    for r in pq.read_table(path).to_pylist():
        line = clean(r["line"])
        if line == "" or line == HEADER:
            continue
        yield r["file_name"], r["line_no"], line


def wall_time(text):
    date_time, _, fraction = text.partition(".")
    base = dt.datetime.strptime(date_time, "%Y-%m-%d %H:%M:%S")
    return base + dt.timedelta(microseconds=int((fraction + "000000")[:6])) if fraction else base


def number(text):
    t = text.strip(" ")
    return None if t == "" else float(t)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_and_parse_match_python_reading(spark, folder):
    path = os.path.join(data_root(), folder, "reading_lines.parquet")
    lines = spark.read.parquet(path)
    scanned = {(r.file_name, r.line_no): tuple(r)[2:] for r in feed.scan_reading_lines(lines).collect()}
    parsed = {(r.file_name, r.line_no): r for r in feed.parse_feed_lines(lines)[0].collect()}
    expected_scan, expected_parse = {}, {}
    for name, no, line in feed_rows(folder):
        fields = next(csv.reader([line]))
        expected_scan[(name, no)] = tuple((fields + [None] * 9)[:9])
        if reason(line) is None:
            reg = fields[2].strip(" ")
            expected_parse[(name, no)] = (
                int(fields[0].strip(" ")), wall_time(fields[1]), int(reg) if INT.match(reg) else None,
                *[number(fields[i]) for i in range(3, 9)],
            )
    assert scanned == expected_scan
    got = {k: (r.sensor_id, r.ts, r.registration, r.velocity, r.rainfall, r.temperature, r.latitude,
               r.longitude, r.completeness) for k, r in parsed.items()}
    assert set(got) == set(expected_parse)
    for key, row in expected_parse.items():
        assert repr(got[key]) == repr(row), key


def python_lines(folder):
    limits = {}
    for r in pq.read_table(os.path.join(data_root(), folder, "speed_limits.parquet")).to_pylist():
        if r["max_velocity"] is not None:
            limits.setdefault(r["sensor_id"], []).append(r["max_velocity"])
    lo, hi = dt.datetime(2009, 1, 1), dt.datetime(2014, 12, 31, 23, 59, 59)
    out = []
    for _, _, line in feed_rows(folder):
        if reason(line) is not None:
            continue
        f = [x.strip(" ") for x in next(csv.reader([line]))]
        ts = wall_time(next(csv.reader([line]))[1])
        if not lo <= ts <= hi:
            continue
        v = float(f[3])
        for m in limits.get(int(f[0]), []):
            label = 0 if (v < m * 0.5 and v != 0 and v == v and m == m) else 1
            epoch_ms = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
            period = 3 if ts.hour >= 18 else 2 if ts.hour >= 12 else 1 if ts.hour >= 6 else 4
            values = [f[0], epoch_ms, ts.year, ts.month, ts.day, ts.hour, ts.minute, ts.isoweekday(), period,
                      f[2], f[3], f[4], f[5], f[8], f[6], f[7]]
            tokens = [f"{i}:{val}" for i, val in enumerate(values, start=1) if val != ""]
            out.append(" ".join([str(label), *tokens]))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_export_matches_python_reading(spark, folder):
    from loopsense import jobs

    got = sorted(r.value for r in jobs.jam_training_set_from_csv(spark, os.path.join(data_root(), folder)).collect())
    assert got == python_lines(folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_and_file_summaries_match_python(spark, folder):
    from loopsense import jobs

    data_dir = os.path.join(data_root(), folder)
    summary, files = {}, {}
    for r in pq.read_table(os.path.join(data_dir, "reading_lines.parquet")).to_pylist():
        line = clean(r["line"])
        f = files.setdefault(r["file_name"], [0, 0, 0, 0])
        f[0] += 1
        if line == "" or line == HEADER:
            f[1] += 1
            continue
        why = reason(line)
        f[2 if why is None else 3] += 1
        if why:
            n, first = summary.get((r["file_name"], why), (0, r["line_no"]))
            summary[(r["file_name"], why)] = (n + 1, min(first, r["line_no"]))
    got = {(r.file_name, r.reason): (r.n_lines, r.first_line_no) for r in jobs.quarantine_summary(spark, data_dir).collect()}
    assert got == summary
    got_files = {r.file_name: [r.n_lines, r.n_skipped, r.n_good, r.n_quarantined] for r in jobs.feed_file_quality(spark, data_dir).collect()}
    assert got_files == files


def test_preview_is_a_sub_multiset_of_the_join(spark):
    from collections import Counter

    from loopsense import jobs

    data_dir = os.path.join(data_root(), "odd")
    preview = Counter(repr(tuple(r)) for r in jobs.preview_joined_readings(spark, data_dir).collect())
    joined = Counter(repr(tuple(r)) for r in jobs.attach_limits(spark, data_dir)
                     .select("sensor_id", "ts", "velocity", "max_velocity").collect())
    assert sum(preview.values()) == 200
    assert all(joined[k] >= n for k, n in preview.items())
