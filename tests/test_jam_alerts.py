"""Jam alerts from made-up arrivals, held against the definition worked out over all readings at once."""

import random
from datetime import datetime, timedelta

import pytest

from loopsense.streaming import alerts
from loopsense.streaming import queries as sq
from tests.fixtures import limits_df, readings_df

MINUTE = timedelta(minutes=1)
BEGIN = datetime(2012, 3, 5, 8)


def expected(rows, limit=100.0):
    """``{(sensor, start): (alert, all-clear)}`` from (sensor, time, velocity, received) rows."""
    times = {}
    for sensor, ts, velocity, received in rows:
        if received - ts <= 10 * MINUTE and velocity is not None and ts.year <= 2014:
            own = times.setdefault(sensor, {})
            own[ts] = own.get(ts, False) or 0 != velocity < limit / 2
    found = {}
    for sensor, own in times.items():
        order = sorted(own)
        i = 0
        while i < len(order):
            j = i
            while own[order[i]] and j + 1 < len(order) and own[order[j + 1]] and order[j + 1] - order[j] <= 30 * MINUTE:
                j += 1
            lasting = [t for t in order[i : j + 1] if t - order[i] >= 15 * MINUTE]
            if own[order[i]] and lasting:
                silent = order[j] + 30 * MINUTE
                found[sensor, order[i]] = (lasting[0], min(order[j + 1], silent) if j + 1 < len(order) else silent)
            i = j + 1
    return found


def arrivals(seed):
    rng = random.Random(seed)
    rows = []
    for sensor in (182, 500, 600):
        at, slow = BEGIN, False
        while at < BEGIN + timedelta(hours=12):
            at += rng.choice([1, 3, 5, 5, 10, 30, 31]) * MINUTE
            slow ^= rng.random() < 0.2
            velocity = rng.choice([10.0, 49.9, -1.0] if slow else [50.0, 90.0, 0.0, None])
            delay = rng.choice([0, 0, 1, 4, 10, 10, 11, 60]) * MINUTE
            rows += [(sensor, at, velocity, at + delay)] * rng.choice([1, 1, 2])
            if rng.random() < 0.1:
                rows.append((sensor, at, 20.0, at + rng.choice([0, 10]) * MINUTE))
    return sorted(rows, key=lambda r: r[3])


@pytest.mark.parametrize("seed", range(40))
def test_messages_are_right_and_sent_once_however_arrivals_are_cut(seed):
    rows, rng = arrivals(seed), random.Random(seed)
    micros = lambda t: int((t - BEGIN) / timedelta(microseconds=1)) + 10**12
    sensors, sent, newest = {}, [], 0
    for i, (sensor, ts, velocity, received) in enumerate([*rows, (0, BEGIN, None, BEGIN + timedelta(days=99))]):
        if velocity is not None and received - ts <= 10 * MINUTE:
            sensors.setdefault(sensor, alerts.SensorJam(micros(BEGIN + 15 * MINUTE) - micros(BEGIN), 30 * 60_000_000)).add(micros(ts), 0 != velocity < 50)
        newest = micros(received)
        if rng.random() < 0.3 or i == len(rows):
            for number, jam in sensors.items():
                wake = jam.wake_at()
                messages = [(number, *m) for m in jam.settle(newest - 600_000_000)]
                # A timer that has not gone off must not hide a message.
                assert not messages or wake * 1000 < newest - 600_000_000
                sent += messages
    assert len(sent) == len(set(sent)) and all(not jam.times and jam.wake_at() is None for jam in sensors.values())
    want = expected(rows)
    assert {(s, b): t for s, b, kind, t in sent if kind == "alert"} == {(s, micros(b)): micros(a) for (s, b), (a, _) in want.items()}
    assert {(s, b): t for s, b, kind, t in sent if kind == "all_clear"} == {(s, micros(b)): micros(c) for (s, b), (_, c) in want.items()}


def test_stream_alerts_across_a_restart(spark, scratch):
    rows = arrivals(1)
    far = datetime(2100, 1, 1)
    cuts = [rows[: len(rows) // 3], rows[len(rows) // 3 : len(rows) // 2], rows[len(rows) // 2 :]]
    limits = limits_df(spark, [(182, 100.0), (500, 100.0), (600, 100.0), (600, None)])

    def deliver(part):
        full = [(s, str(ts), 1, v, 0.0, 1.0, 1.0, 1.0, 1.0, str(received)) for s, ts, v, received in part]
        readings_df(spark, full).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        # Each run is a new session on the same checkpoint.
        messages = alerts.jam_messages(sq.read_readings_stream(spark, f"{scratch}/in"), limits)
        sq.write_parquet_stream(messages, f"{scratch}/out", f"{scratch}/checkpoint")
        return spark.read.schema(messages.schema).parquet(f"{scratch}/out")

    for part in cuts:
        written = deliver(part)
    # Everything certain is out before the stream ends, and only jams near its end are open.
    want = expected(rows)
    settled = rows[-1][3] - 10 * MINUTE
    early = {(r["sensor_id"], r["started_at"]): r["alert_at"] for r in alerts.jam_alerts(written).collect()}
    assert early == {k: a for k, (a, _) in want.items() if a <= settled}
    written = deliver([(-1, far, 0.0, far)])
    assert written.count() == 2 * len(want) > 0
    assert {(r["sensor_id"], r["started_at"]): (r["alert_at"], r["cleared_at"]) for r in alerts.jam_alerts(written).collect()} == want


def test_many_sensors_share_few_states(spark, scratch):
    n = 3 * alerts.GROUPS
    # Two jammed readings of each sensor, 20 minutes apart, and one far in the future; all made up.
    rows = spark.range(n).selectExpr("id as sensor_id", "explode(array(0, 20, 1000000)) as minutes")
    ts = "timestamp_ntz'2012-03-05 08:00:00' + make_dt_interval(0, 0, minutes)"
    other = [f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in sq.READINGS_SCHEMA[2:9] if f.name != "velocity"]
    readings = rows.selectExpr("sensor_id", f"{ts} as ts", "10.0d as velocity", *other, f"{ts} as received_at", "minutes")
    limits = spark.range(n).selectExpr("id as sensor_id", "100.0d as max_velocity")
    for when in ("minutes <= 20", "minutes > 20 and sensor_id = 0"):
        readings.where(when).drop("minutes").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        messages = alerts.jam_messages(sq.read_readings_stream(spark, f"{scratch}/in"), limits)
        handle = sq.write_parquet_stream(messages, f"{scratch}/out", f"{scratch}/checkpoint")
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in handle.recentProgress) <= alerts.GROUPS
    found = alerts.jam_alerts(spark.read.schema(messages.schema).parquet(f"{scratch}/out"))
    assert found.where("alert_at = started_at + interval 20 minutes and cleared_at = alert_at + interval 30 minutes").count() == found.count() == n
