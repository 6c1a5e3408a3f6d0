"""Speed levels against an exhaustive search, and jams that reach a neighbouring site with a planted delay."""

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from loopsense.operators import change_points, jam_spread, sites
from loopsense.plans import training
from tests.fixtures import limits_df, readings_df


def _exhaustive(days, min_days):
    """The cheapest cuts of a list of days (each a list of values), the fewest and earliest of equals."""
    values = [v for day in days for v in day]
    deviation = lambda vs: sum((v - sum(vs) / len(vs)) ** 2 for v in vs)
    price = change_points.PENALTY * deviation(values) / len(values) * math.log(len(values))
    found = []
    for k in range(len(days)):
        for cuts in combinations(range(1, len(days)), k):
            borders = [0, *cuts, len(days)]
            if not k or min(np.diff(borders)) >= min_days:
                total = sum(deviation([v for day in days[a:b] for v in day]) for a, b in zip(borders, borders[1:])) + k * price
                found.append((round(total, 6), k, borders[:-1]))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_best_of_all(seed):
    rng = random.Random(seed)
    level, days = 80.0, []
    for _ in range(rng.randint(1, 11)):
        level = rng.choice([level, level, level, 30.0, 80.0])
        days.append([level + rng.choice([0, 0, 1.5, -2]) for _ in range(rng.randint(1, 6))])
    n, mean, spread = (np.array(x, dtype=float) for x in zip(*((len(d), np.mean(d), np.var(d) * len(d)) for d in days)))
    assert change_points.best_cuts(n, mean, spread, 2) == _exhaustive(days, 2)
    assert change_points.best_cuts(n, mean * 7, spread * 49, 2) == _exhaustive(days, 2)


def _reading(sensor, ts, velocity):
    return (sensor, str(ts), 5, velocity, 0.0, 4.5, 52.5, 13.4, 1.0)


def test_planted_shift_is_found(spark):
    start = datetime(2012, 1, 1, 8)
    # Made up: sensor 1 drops from about 80 to 50 after 30 days, sensor 2 never changes, sensor 3 has few days.
    rows = [_reading(1, start + timedelta(days=d, hours=h), (80.0 if d < 30 else 50.0) + h) for d in range(60) for h in range(3)]
    rows += [_reading(2, start + timedelta(days=d), 70.0) for d in range(40)] + [_reading(3, start + timedelta(days=d), 20.0 + 60 * (d > 9)) for d in range(20)]
    rows += [_reading(1, start, v) for v in (0.0, -1.0, None, math.nan, math.inf)] + [_reading(4, start, 0.0)]
    found = sorted(tuple(r) for r in change_points.speed_change_points(readings_df(spark, rows)).collect())
    day = lambda d: (start + timedelta(days=d)).date()
    assert [r[:4] for r in found] == [(1, day(0), day(29), 90), (1, day(30), day(59), 90), (2, day(0), day(39), 40), (3, day(0), day(19), 20)]
    assert [round(r[4], 6) for r in found] == [81.0, 51.0, 70.0, 50.0]
    assert change_points.speed_change_points(readings_df(spark, rows).limit(0)).count() == 0


def test_planted_delay_between_sites_is_the_peak(spark):
    start = datetime(2012, 3, 5)
    jams = set(random.Random(3).sample(range(300), 40))
    # Made up: site 2 jams 20 minutes (two slots) after site 1; site 3 is far away.
    rows = [_reading(s, start + timedelta(minutes=10 * k + 3), 20.0 if k - lag in jams else 80.0) for s, lag in ((1, 0), (2, 2), (3, 0)) for k in range(300)]
    sensors = spark.createDataFrame([(1, 1.0, 1.0), (2, 1.008, 1.01), (3, 2.0, 2.0)], "sensor_id bigint, latitude double, longitude double")
    examples = training.training_examples(readings_df(spark, rows + rows[:50]), limits_df(spark, [(s, 100.0) for s in (1, 2, 3)]))
    found = jam_spread.jam_spread_between_sites(examples, sensors, sites.sensor_site_groups(sensors)).collect()
    assert {(r["from_site"], r["to_site"]) for r in found} == {(1, 2), (2, 1)} and len(found) == 14
    (peak,) = [r for r in found if r["is_peak"] and r["from_site"] == 1]
    assert (peak["delay_minutes"], peak["share"]) == (20, 1.0) and peak["n_known"] == sum(k + 2 < 300 for k in jams)
