"""Jam alerts: one message when a jam has lasted, one when it is over.

A sensor's reading time is jammed if any example of that time is a jam, else
clear.  A jam is a run of jammed times without a clear one between them and
without a silence longer than ``silence_minutes``.  Once it has lasted
``after_minutes`` it gives an ``alert``, and later one ``all_clear``: at the
next clear time, or when the silence has lasted too long.

Readings arrive in ``received_at`` order, and those received more than
``max_delay_minutes`` after their time are ignored.  So once a reading has
arrived, every time further back than that delay is settled.  The watermark
stands there, and each sensor's state keeps only its unsettled times and the
jam it is in.  Sensors are dealt to ``GROUPS`` groups, which each keep one state:
a call of Python costs far more than a sensor's few readings in a batch.  A timer
wakes a group whose sensors send nothing more.  Messages go out
as soon as no reading to come can change them; the state and the file sink's
log keep them from going out twice after a restart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loopsense.functions.calendar import UNIX_EPOCH, elapsed_seconds, ntz
from loopsense.operators.labeling import DEFAULT_END, DEFAULT_RATIO, DEFAULT_START, in_time_range
from loopsense.plans.training import check_parameters, label_pairs
from loopsense.streaming.queries import instant

AFTER_MINUTES = 15
SILENCE_MINUTES = 30
MAX_DELAY_MINUTES = 10
# A checkpoint is bound to this number.
GROUPS = 2_000

_MINUTE = 60_000_000
_STATE = "sensors array<struct<sensor_id bigint, times array<bigint>, jammed array<boolean>, started bigint, last bigint, alerted boolean>>"
_MESSAGES = "sensor_id bigint, started bigint, message string, at bigint"


@dataclass
class SensorJam:
    """One sensor's unsettled times and current jam; times are microseconds."""

    after: int
    silence: int
    times: dict[int, bool] = field(default_factory=dict)
    started: int | None = None
    last: int | None = None
    alerted: bool = False

    def add(self, time: int, jammed: bool) -> None:
        """Note an example; one jam makes its whole time jammed."""
        if time != self.last:
            self.times[time] = jammed or self.times.get(time, False)

    def settle(self, until: int) -> Iterator[tuple[int, str, int]]:
        """Messages (start of the jam, kind, time) that are certain when only times from ``until`` on can still arrive."""
        for time in sorted(self.times):
            # A jammed time stays jammed, so it counts as soon as nothing can come before it.
            if time > until or time == until and not self.times[time]:
                break
            jammed = self.times.pop(time)
            if self.started is not None and time - self.last > self.silence:
                yield from self._end(self.last + self.silence)
            if not jammed:
                yield from self._end(time)
                continue
            if self.started is None:
                self.started = time
            self.last = time
            if not self.alerted and time - self.started >= self.after:
                self.alerted = True
                yield self.started, "alert", time
        if self.started is not None and self.last + self.silence < until:
            yield from self._end(self.last + self.silence)

    def _end(self, time: int) -> Iterator[tuple[int, str, int]]:
        if self.alerted:
            yield self.started, "all_clear", time
        self.started, self.last, self.alerted = None, None, False

    def wake_at(self) -> int | None:
        """The last millisecond of the watermark at which nothing more can be settled; None if nothing is left to settle."""
        wakes = [(time - 1 if jammed else time) // 1000 for time, jammed in self.times.items()]
        if self.started is not None:
            wakes.append((self.last + self.silence) // 1000)
        return min(wakes, default=None)


def jam_messages(readings: DataFrame, limits: DataFrame, ratio: float = DEFAULT_RATIO, after_minutes: int = AFTER_MINUTES,
                 silence_minutes: int = SILENCE_MINUTES, max_delay_minutes: int = MAX_DELAY_MINUTES,
                 start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """A stream of ``sensor_id``, ``started_at``, ``message`` (``alert`` or ``all_clear``) and ``at``."""
    ratio, _, start, end = check_parameters(ratio, (), start, end)
    arriving = readings.withColumn("_arrival", instant(F.col("received_at"))).withWatermark("_arrival", f"{max_delay_minutes} minutes")
    on_time = arriving.where(elapsed_seconds(F.col("ts"), F.col("received_at")) <= 60 * max_delay_minutes)
    # Readings out of range have no say but still move the watermark: a filter on ts would be pushed below it.
    jammed = F.when(in_time_range(F.col("ts"), start, end), F.col("label") == 0)
    examples = label_pairs(on_time, limits, ratio).select("sensor_id", F.unix_micros(instant(F.col("ts"))).alias("time"), jammed.alias("jammed"), "_arrival")

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sensors: defaultdict[int, SensorJam] = defaultdict(lambda: SensorJam(after_minutes * _MINUTE, silence_minutes * _MINUTE))
        for sensor_id, times, jams, started, last, alerted in state.get[0] if state.exists else ():
            sensor = sensors[sensor_id]
            sensor.times = dict(zip(times, jams, strict=True))
            sensor.started, sensor.last, sensor.alerted = started, last, alerted
        for batch in batches:
            known = batch[batch["jammed"].notna()]
            for sensor_id, time, jam in zip(known["sensor_id"].tolist(), known["time"].tolist(), known["jammed"].tolist(), strict=True):
                sensors[sensor_id].add(time, bool(jam))
        until = 1000 * state.getCurrentWatermarkMs()
        messages = [(sensor_id, *message) for sensor_id, sensor in sensors.items() for message in sensor.settle(until)]
        wakes = {sensor_id: wake for sensor_id, sensor in sensors.items() if (wake := sensor.wake_at()) is not None}
        if wakes:
            left = ((sensor_id, sensors[sensor_id]) for sensor_id in wakes)
            state.update(([(sensor_id, list(s.times), list(s.times.values()), s.started, s.last, s.alerted) for sensor_id, s in left],))
            state.setTimeoutTimestamp(min(wakes.values()))
        elif state.exists:
            state.remove()
        if messages:
            yield pd.DataFrame(messages, columns=["sensor_id", "started", "message", "at"])

    grouped = examples.withColumn("group", F.pmod(F.xxhash64("sensor_id"), F.lit(GROUPS))).groupBy("group")
    found = grouped.applyInPandasWithState(follow, _MESSAGES, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    started_at, at = (ntz(UNIX_EPOCH) + F.make_dt_interval(secs=(F.col(c) / 1_000_000).cast("decimal(18,6)")) for c in ("started", "at"))
    return found.select("sensor_id", started_at.alias("started_at"), "message", at.alias("at"))


def jam_alerts(messages: DataFrame) -> DataFrame:
    """One row for each jam from the messages written so far; ``cleared_at`` is null while it lasts."""
    at = {kind: F.max(F.when(F.col("message") == kind, F.col("at"))) for kind in ("alert", "all_clear")}
    return messages.groupBy("sensor_id", "started_at").agg(at["alert"].alias("alert_at"), at["all_clear"].alias("cleared_at"))
