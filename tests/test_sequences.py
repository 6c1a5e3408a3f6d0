"""Per-sensor sequences, checked against straightforward Python over random data.

Times are drawn around midnights so runs, gaps and transitions cross the
day buckets the operators use to split hot sensors.
"""

import datetime as dt
import random

import pytest

from loopsense.operators import sequences

BASE = dt.datetime(2012, 3, 1, 23, 30)


def random_examples(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        sensor = rnd.choice([1, 2, 3])
        minutes = rnd.choice([rnd.randint(0, 90), rnd.randint(0, 6000), rnd.randint(1400, 1500)])
        ts = BASE + dt.timedelta(minutes=minutes, seconds=rnd.choice([0, 0, 30]))
        rows.append((sensor, ts, rnd.choice([0, 0, 1])))
    rows += rows[:20]  # repeated examples
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "sensor_id bigint, ts timestamp_ntz, label int")


def states(rows):
    out = {}
    for s, t, label in rows:
        out[(s, t)] = min(label, out.get((s, t), 1))
    by_sensor = {}
    for (s, t), state in sorted(out.items()):
        by_sensor.setdefault(s, []).append((t, state))
    return by_sensor


def brute_episodes(rows, step=dt.timedelta(minutes=5)):
    eps = []
    for s, seq in states(rows).items():
        cur = None
        prev = None
        for t, state in seq:
            if state == 0 and cur is not None and prev[1] == 0 and t - prev[0] <= step:
                cur[1], cur[2] = t, cur[2] + 1
            elif state == 0:
                if cur:
                    eps.append((s, cur[0], cur[1], cur[2]))
                cur = [t, t, 1]
            else:
                if cur:
                    eps.append((s, cur[0], cur[1], cur[2]))
                cur = None
            prev = (t, state)
        if cur:
            eps.append((s, cur[0], cur[1], cur[2]))
    return sorted(eps)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_jam_episodes_match_brute_force(spark, seed):
    rows = random_examples(seed)
    got = sorted(tuple(r) for r in sequences.jam_episodes(frame(spark, rows)).select("sensor_id", "start_ts", "end_ts", "n_times").collect())
    assert got == brute_episodes(rows)


@pytest.mark.parametrize("seed", [4, 5])
def test_transitions_match_brute_force(spark, seed):
    rows = random_examples(seed)
    expected = {}
    for s, seq in states(rows).items():
        for (_, a), (_, b) in zip(seq, seq[1:]):
            expected[(s, a, b)] = expected.get((s, a, b), 0) + 1
    got = {(r.sensor_id, r.from_label, r.to_label): r.n for r in sequences.jam_transition_counts(frame(spark, rows)).collect()}
    assert got == expected


def test_longest_episode_tie_breaks(spark):
    def t(minutes):
        return BASE + dt.timedelta(minutes=minutes)

    rows = [(1, t(0), 0), (1, t(5), 0), (1, t(100), 0), (1, t(104), 0), (1, t(105), 0), (1, t(300), 0), (1, t(305), 0)]
    got = sequences.longest_jam_per_sensor(sequences.jam_episodes(frame(spark, rows))).first()
    assert (got.start_ts, got.end_ts, got.n_times, got.duration_minutes) == (t(100), t(105), 3, 5.0)


@pytest.mark.parametrize("seed", [6, 7])
def test_reading_gaps_match_brute_force(spark, seed):
    rows = random_examples(seed, 120)
    readings = spark.createDataFrame([(s, t) for s, t, _ in rows] + [(1, None)], "sensor_id bigint, ts timestamp_ntz")
    expected = []
    for s, seq in states(rows).items():
        for (a, _), (b, _) in zip(seq, seq[1:]):
            if b - a > dt.timedelta(hours=24):
                expected.append((s, a, b, (b - a).total_seconds() / 3600))
    got = sorted(tuple(r) for r in sequences.reading_gaps(readings, min_gap_hours=24).collect())
    assert got == sorted(expected)
    got_short = sequences.reading_gaps(readings, min_gap_hours=0.5).count()
    assert got_short == sum(1 for seq in states(rows).values() for (a, _), (b, _) in zip(seq, seq[1:])
                            if b - a > dt.timedelta(minutes=30))


def test_rolling_share_counts_calendar_days(spark):
    def day(d, h=12):
        return dt.datetime(2012, 3, d, h)

    rows = [(1, day(1), 0), (1, day(1), 1), (1, day(7, 23), 0), (1, day(8, 0), 1), (1, day(20), 1)]
    got = {r.day.day: (r.n_7d, r.n_jam_7d) for r in sequences.rolling_jam_share(frame(spark, rows)).collect()}
    assert got == {1: (2, 1), 7: (3, 2), 8: (2, 1), 20: (1, 0)}
