"""Stored speed summaries against exact ranks over many ranges of dates."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from loopsense.operators import speed_summaries
from tests.fixtures import readings_df

SHARES = {"p50": 0.5, "p85": 0.85}
START = datetime(2012, 1, 20)


def _holds(row, values):
    """The number of values is exact and every percentile within one percent of its rank."""
    assert row["n"] == len(values)
    for name, share in SHARES.items():
        below, upto = sum(v < row[name] for v in values), sum(v <= row[name] for v in values)
        assert row[name] in values and below <= (share + 0.01) * len(values) and upto >= (share - 0.01) * len(values)


def test_any_range_is_answered_within_the_bound_and_late_readings_replace_their_days(spark, scratch):
    rng = random.Random(5)
    rows = []
    for _ in range(12_000):  # made up: one day with most readings, ties, and values that don't count
        day = 0 if rng.random() < 0.3 else rng.randrange(420)
        velocity = rng.choice([round(rng.gauss(80, 20), 1), round(rng.gauss(30, 5), 3), 50.0])
        if rng.random() < 0.02:
            velocity = rng.choice([None, math.nan])
        ts = START + timedelta(days=day, seconds=rng.randrange(86_000))
        rows.append((rng.choice([1, 1, 1, 2]), str(ts), 5, velocity, 0.0, 4.5, 52.5, 13.4, 1.0, str(ts)))
    late = [(1, str(START + timedelta(days=3, seconds=k)), 5, 5.0 + k, 0.0, 4.5, 52.5, 13.4, 1.0, "2014-01-01 00:00:00") for k in range(40)]
    table = f"{scratch}/summaries"
    speed_summaries.store_summaries(spark, readings_df(spark, rows), table)
    before = speed_summaries.read_versions(spark, table).count()
    speed_summaries.store_summaries(spark, readings_df(spark, rows + late), table, arrived_after="2013-12-31 00:00:00")
    assert speed_summaries.read_versions(spark, table).count() == before + 1
    summaries = speed_summaries.read_summaries(spark, table).cache()
    assert max(len(r["points"]) for r in summaries.collect()) <= 102

    values = defaultdict(list)
    for sensor, ts, _, velocity, *_ in rows + late:
        if velocity is not None and not math.isnan(velocity):
            values[sensor, date.fromisoformat(ts[:10])].append(velocity)
    for first, last in [(0, 0), (0, 419), (3, 3), (100, 130), (1, 300)]:
        a, b = ((START + timedelta(days=d)).date() for d in (first, last))
        for row in speed_summaries.percentiles_between(summaries, a.isoformat(), b.isoformat(), SHARES).collect():
            _holds(row, [v for (s, d), own in values.items() if s == row["sensor_id"] and a <= d <= b for v in own])
    found = speed_summaries.yearly_percentiles(summaries, SHARES).collect()
    assert {(r["sensor_id"], r["month"]) for r in found} == {(s, d.replace(day=1)) for s, d in values}
    for row in found:
        first = row["month"].replace(year=row["month"].year - 1)
        _holds(row, [v for (s, d), own in values.items() if s == row["sensor_id"] and first < d.replace(day=1) <= row["month"] for v in own])
