"""Streaming operators on small made-up arrivals written by the test as Parquet files."""

import os
import time

from pyspark.sql import functions as F

from loopsense.streaming import queries as sq
from tests.fixtures import limits_df, readings_df

# Made-up arrivals, in received_at order, in three deliveries.
BATCHES = [
    [(182, "2012-03-05 08:01:00", 10, 20.0, 0.0, 1.0, 1.0, 1.0, 1.0, "2012-03-05 08:01:30"),
     (182, "2012-03-05 08:01:00", 10, 20.0, 0.0, 1.0, 1.0, 1.0, 1.0, "2012-03-05 08:01:30"),
     (182, "2012-03-05 08:14:00", 10, 90.0, 0.0, 1.0, 1.0, 1.0, 1.0, "2012-03-05 08:14:10")],
    [(182, "2012-03-05 08:16:00", 10, float("nan"), 0.0, 1.0, 1.0, 1.0, 1.0, "2012-03-05 08:16:05"),
     (182, "2012-03-05 07:00:00", 10, 10.0, 0.0, 1.0, 1.0, 1.0, 1.0, "2012-03-05 08:20:00"),
     (500, "2012-03-05 08:02:00", 5, 10.0, 0.0, 1.0, 1.0, 1.0, 1.0, "2012-03-05 08:30:00")],
    [(182, "2012-03-05 10:00:00", 10, 30.0, 0.0, 1.0, 1.0, 1.0, 1.0, "2012-03-05 10:00:01"),
     (999, "2100-01-01 00:00:00", None, 0.0, None, None, None, None, None, "2100-01-01 00:00:00")],
]


def deliver(spark, folder, start=0):
    os.makedirs(folder, exist_ok=True)
    now = time.time()
    for i, rows in enumerate(BATCHES[start:], start=start):
        readings_df(spark, rows).coalesce(1).write.parquet(f"{folder}/../stage-{i}")
        stage = f"{folder}/../stage-{i}"
        part = [f for f in os.listdir(stage) if f.startswith("part-")][0]
        target = f"{folder}/batch-{i}.parquet"
        os.rename(f"{stage}/{part}", target)
        os.utime(target, (now + i, now + i))


def test_streaming_operators(spark, scratch):
    folder = f"{scratch}/in"
    deliver(spark, folder)
    limits = limits_df(spark, [(182, 100.0), (500, 80.0)])

    stream = sq.read_readings_stream(spark, folder, files_per_batch=1)
    sq.write_parquet_stream(sq.dedup_stream(stream), f"{scratch}/dedup", f"{scratch}/ck-dedup")
    assert spark.read.parquet(f"{scratch}/dedup").count() == 7

    stream = sq.read_readings_stream(spark, folder, files_per_batch=1)
    sq.write_parquet_stream(sq.jam_share_windows_stream(stream, limits), f"{scratch}/win", f"{scratch}/ck-win")
    got = {(r.sensor_id, str(r.window_start)): (r.n_examples, r.n_jam) for r in spark.read.parquet(f"{scratch}/win").collect()}
    # 07:00 arrived 80 minutes late and is ignored; the 2100 reading only closes the windows.
    assert got == {
        (182, "2012-03-05 08:00:00"): (3, 2),
        (182, "2012-03-05 08:15:00"): (1, 0),
        (500, "2012-03-05 08:00:00"): (1, 1),
        (182, "2012-03-05 10:00:00"): (1, 1),
    }

    stream = sq.read_readings_stream(spark, folder, files_per_batch=1)
    sq.write_latest_state(stream, f"{scratch}/latest", f"{scratch}/ck-latest")
    latest = {r.sensor_id: str(r.ts) for r in sq.read_snapshot(spark, f"{scratch}/latest").collect()}
    assert latest == {182: "2012-03-05 10:00:00", 500: "2012-03-05 08:02:00", 999: "2100-01-01 00:00:00"}

    stream = sq.read_readings_stream(spark, folder, files_per_batch=1)
    sq.write_late_row_audit(sq.late_row_audit_stream(stream), f"{scratch}/audit", f"{scratch}/ck-audit")
    audit = {str(r.arrival_day): (r.n_rows, r.n_late) for r in sq.read_snapshot(spark, f"{scratch}/audit").collect()}
    assert audit == {"2012-03-05": (7, 1), "2100-01-01": (1, 0)}

    stream = sq.read_readings_stream(spark, folder, files_per_batch=1)
    sq.write_training_lines(sq.training_lines_stream(stream, limits, features=["sensor_id", "velocity"]),
                            f"{scratch}/lines", f"{scratch}/ck-lines")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect())
    assert lines == sorted(["0 1:182 2:20.0", "0 1:182 2:20.0", "1 1:182 2:90.0", "1 1:182 2:NaN",
                            "0 1:182 2:10.0", "0 1:500 2:10.0", "0 1:182 2:30.0"])


def test_a_new_checkpoint_adds_to_an_existing_snapshot(spark, scratch):
    for name, sensor in (("first", 182), ("second", 700)):
        # Made-up arrivals: each stream starts at batch 0 and brings a sensor of its own.
        readings_df(spark, [(sensor, "2012-03-05 08:01:00", 1, 20.0, 0.0, 1.0, 1.0, 1.0, 1.0, "2012-03-05 08:01:30")]).write.parquet(f"{scratch}/{name}")
        sq.write_latest_state(sq.read_readings_stream(spark, f"{scratch}/{name}"), f"{scratch}/table", f"{scratch}/ck-{name}")
    assert {r.sensor_id for r in sq.read_snapshot(spark, f"{scratch}/table").collect()} == {182, 700}
