"""Days on which a sensor's speed level shifted lastingly.

The days of a sensor are cut into stretches so that the squared deviations
from the stretches' means, plus a price for each cut, are as small as
possible.  That is the optimum over all possible cuts, found by dynamic
programming over one summary for each day; readings are only ever summed up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 14
PENALTY = 3.0


def best_cuts(n: np.ndarray, mean: np.ndarray, spread: np.ndarray, min_days: int = MIN_DAYS) -> list[int]:
    """Where the stretches begin (the first at 0), from each day's number of values, mean and sum of squared deviations.

    Of equally good cuts the fewest count, then the earliest.  A stretch has at least ``min_days`` days.
    """
    days, total = len(n), n.sum()
    centre = (n * mean).sum() / total
    before = lambda x: np.concatenate([[0.0], np.cumsum(x)])
    count, first, second = before(n), before(n * (mean - centre)), before(spread + n * (mean - centre) ** 2)
    price = PENALTY * second[-1] / total * np.log(total)
    equal = 1e-9 * second[-1] + 1e-12 * total * centre**2  # sums of doubles differ by this much
    # From the last day back: the least cost from a day on, its number of stretches, and where the next one begins.
    cost, parts, onward = np.full(days + 1, np.inf), np.zeros(days + 1, dtype=np.int64), np.zeros(days + 1, dtype=np.int64)
    cost[days] = -price
    for start in range(days - min(min_days, days), -1, -1):
        ends = np.arange(start + min(min_days, days), days + 1)
        whole = second[ends] - second[start] - (first[ends] - first[start]) ** 2 / (count[ends] - count[start]) + price + cost[ends]
        good = ends[whole <= whole.min() + equal]
        onward[start] = good[np.argmin(parts[good])]
        cost[start], parts[start] = whole[onward[start] - ends[0]], parts[onward[start]] + 1
    found, at = [], 0
    while at < days:
        found.append(at)
        at = int(onward[at])
    return found


def speed_change_points(readings: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """One row for each sensor and stretch of days on one speed level: ``first_day``, ``last_day``, ``n`` values and their ``mean_velocity``.

    Only finite velocities above 0 count, resends included.  A sensor's group holds a row for each of its days.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = best_cuts(*(days[c].to_numpy(dtype=np.float64) for c in ("n", "mean", "spread")), min_days)
        part = np.searchsorted(starts, np.arange(len(days)), side="right")
        grouped = days.assign(total=days["n"] * days["mean"]).groupby(part)
        found = grouped.agg(sensor_id=("sensor_id", "first"), first_day=("day", "first"), last_day=("day", "last"), n=("n", "sum"), total=("total", "sum"))
        return found.assign(mean_velocity=found["total"] / found["n"]).drop(columns="total")

    moving = readings.where(F.col("ts").isNotNull() & (F.col("velocity") > 0) & (F.col("velocity") < float("inf")))
    days = moving.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("velocity").alias("mean"), (F.var_pop("velocity") * F.count(F.lit(1))).alias("spread")
    )
    return days.groupBy("sensor_id").applyInPandas(cut, "sensor_id long, first_day date, last_day date, n long, mean_velocity double")
