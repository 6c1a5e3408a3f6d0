"""Long exports that survive interruption, and incremental exports by arrival time.

A restartable export is cut into slices -- groups of input files, or
calendar years of reading time.  Each slice is written by
its own job into an attempt folder and published by renaming it to
``slice=<n>`` -- a single metadata operation, so a slice is either wholly
visible or not at all.  A restart skips published slices.  ``_COMPLETE``
is written last; until then the export is not complete.  Attempt folders
of interrupted runs live under ``_attempts`` (ignored by Spark readers)
and are never reused.  ``_PLAN`` keeps the parameters and the input files
of the first run; a restart with others is refused.

An incremental export writes the lines of readings received in
``(previous cut-off, new cut-off]`` into a new folder named after the
window, then records the new cut-off.  A rerun of the same window finds
its folder already published and only records the cut-off, so nothing is
written twice and earlier files are never touched.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopsense import session
from loopsense.functions.catalog import FEATURES
from loopsense.operators.export import encode_lines
from loopsense.operators.labeling import DEFAULT_END, DEFAULT_RATIO, DEFAULT_START
from loopsense.plans.training import check_parameters, training_examples

COMPLETE_MARKER = "_COMPLETE"
CUTOFF_MARKER = "_CUTOFF"
PLAN_MARKER = "_PLAN"


def _begin(spark: SparkSession, out: str, **plan) -> None:
    """Keep ``plan`` on the first run into ``out``; raise ``ValueError`` when a later run differs."""
    text = json.dumps(plan, sort_keys=True)
    known = session.read_marker(spark, f"{out}/{PLAN_MARKER}")
    if known is None:
        session.write_marker(spark, f"{out}/{PLAN_MARKER}", text)
    elif known != text:
        raise ValueError(f"export at {out} was started with other parameters or files: {known}")


def year_slices(start: str, end: str) -> list[tuple[str, str]]:
    """Half-open ``[from, to)`` slices, one per calendar year touched by ``start..end``."""
    first, last = int(start[:4]), int(end[:4])
    return [(f"{y}-01-01 00:00:00", f"{y + 1}-01-01 00:00:00") for y in range(first, last + 1)]


def restartable_export(
    spark: SparkSession,
    readings: DataFrame,
    limits: DataFrame,
    out: str,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    stop_after: int | None = None,
) -> bool:
    """Write (or resume writing) the training lines into ``out``, slice by slice.

    Returns True once ``out/_COMPLETE`` exists.  ``stop_after`` ends the run
    after publishing that many new slices (for operators who run the export
    in bounded sessions).
    """
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    out = out.rstrip("/")
    _begin(spark, out, ratio=ratio, features=chosen, start=start, end=end)
    if session.path_exists(spark, f"{out}/{COMPLETE_MARKER}"):
        return True
    examples = training_examples(readings, limits, ratio, start, end)
    published = 0
    for n, (lo, hi) in enumerate(year_slices(start, end)):
        target = f"{out}/slice={n}"
        if session.path_exists(spark, target):
            continue
        if stop_after is not None and published >= stop_after:
            return False
        part = examples.where((F.col("ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("ts") < F.lit(hi).cast("timestamp_ntz")))
        attempt = f"{out}/_attempts/slice={n}-{uuid.uuid4().hex}"
        encode_lines(part, chosen).write.mode("errorifexists").text(attempt)
        if not session.rename(spark, attempt, target) and not session.path_exists(spark, target):
            raise RuntimeError(f"could not publish {attempt} as {target}")
        published += 1
    session.write_marker(spark, f"{out}/{COMPLETE_MARKER}", "complete\n")
    return True


def input_slices(files: list[str], slices: int) -> list[list[str]]:
    """``files`` cut into at most ``slices`` runs of about equal length."""
    length = -(-len(files) // slices) or 1
    return [files[i : i + length] for i in range(0, len(files), length)]


def restartable_export_by_files(
    spark: SparkSession,
    readings_path: str,
    limits: DataFrame,
    out: str,
    slices: int = 10,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    stop_after: int | None = None,
) -> bool:
    """As :func:`restartable_export`, but each slice is a group of the table's data files.

    Every slice reads only its own files, so the whole input is read once
    in total however the data is ordered.  Slices grow with the table and
    keep the whole cluster busy; an interruption repeats one at most.  A
    table whose files changed between a stop and the restart is refused.
    """
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    out = out.rstrip("/")
    table = spark.read.parquet(readings_path)
    names = sorted(table.inputFiles())
    digest = hashlib.sha256("\n".join(names).encode()).hexdigest()
    _begin(spark, out, ratio=ratio, features=chosen, start=start, end=end, slices=slices, files=digest)
    if session.path_exists(spark, f"{out}/{COMPLETE_MARKER}"):
        return True
    published = 0
    for n, files in enumerate(input_slices(names, slices)):
        target = f"{out}/slice={n}"
        if session.path_exists(spark, target):
            continue
        if stop_after is not None and published >= stop_after:
            return False
        readings = spark.read.schema(table.schema).parquet(*files)
        attempt = f"{out}/_attempts/slice={n}-{uuid.uuid4().hex}"
        lines = encode_lines(training_examples(readings, limits, ratio, start, end), chosen)
        lines.write.mode("errorifexists").text(attempt)
        if not session.rename(spark, attempt, target) and not session.path_exists(spark, target):
            raise RuntimeError(f"could not publish {attempt} as {target}")
        published += 1
    session.write_marker(spark, f"{out}/{COMPLETE_MARKER}", "complete\n")
    return True


def read_completed_export(spark: SparkSession, out: str) -> DataFrame:
    """Lines of a completed restartable export; fails if the export is not complete."""
    out = out.rstrip("/")
    if not session.path_exists(spark, f"{out}/{COMPLETE_MARKER}"):
        raise RuntimeError(f"export at {out} is not complete")
    return spark.read.text(out).select("value")


def arrival_window_lines(
    readings: DataFrame,
    limits: DataFrame,
    after: str,
    until: str,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Training lines of readings with ``after < received_at <= until`` (late readings of old times included)."""
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    arrived = readings.where(
        (F.col("received_at") > F.lit(after).cast("timestamp_ntz"))
        & (F.col("received_at") <= F.lit(until).cast("timestamp_ntz"))
    )
    return encode_lines(training_examples(arrived, limits, ratio, start, end), chosen)


def append_increment(
    spark: SparkSession,
    readings: DataFrame,
    limits: DataFrame,
    out: str,
    until: str,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
) -> str:
    """Append the lines received since the stored cut-off up to ``until``; store ``until`` afterwards."""
    out = out.rstrip("/")
    after = session.read_marker(spark, f"{out}/{CUTOFF_MARKER}")
    after = after.strip() if after else "0001-01-01 00:00:00"
    if after >= until:
        return after
    name = f"arrived={after}_{until}".replace(" ", "T").replace(":", "")
    target = f"{out}/{name}"
    if not session.path_exists(spark, target):
        attempt = f"{out}/_attempts/{name}-{uuid.uuid4().hex}"
        arrival_window_lines(readings, limits, after, until, ratio, features).write.mode("errorifexists").text(attempt)
        session.publish_folder(spark, attempt, target)
    session.write_marker(spark, f"{out}/{CUTOFF_MARKER}", until + "\n")
    return until
