"""The training-set job: join, time range, jam label, feature tokens, text export.

All parameters are checked in Python before any data is read.  The plan is
one scan of the readings with the time filter pushed into it, a broadcast
join to the limits (size-checked), a projection that builds each line, and
one write -- no shuffle of the readings at all.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loopsense import session
from loopsense.functions.catalog import FEATURES, select_features
from loopsense.operators.export import (
    encode_lines,
    export_folder,
    feature_frame,
    write_lines,
)
from loopsense.operators.labeling import (
    DEFAULT_END,
    DEFAULT_RATIO,
    DEFAULT_START,
    check_ratio,
    filter_time_range,
    jam_label,
    parse_bound,
)
from loopsense.operators.limits import attach_limits
from loopsense.session import checked_broadcast


class MissingLimitError(RuntimeError):
    """Raised by the strict export when in-range readings lack a limit or velocity."""


def check_parameters(ratio: float, features, start: str, end: str) -> tuple[float, list[str], str, str]:
    """Validate every job argument up front; raise ``ValueError`` on the first bad one."""
    bounds = parse_bound(start), parse_bound(end)
    for text in bounds:
        # Both are plain wall-clock text of one layout, so they compare as they are.
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", text) or not DEFAULT_START <= text[:19] <= DEFAULT_END:
            raise ValueError(f"time bound {text!r} is not a zone-less time from {DEFAULT_START} to {DEFAULT_END}")
    return check_ratio(ratio), select_features(features), *bounds


def training_examples(
    readings: DataFrame,
    limits: DataFrame,
    ratio: float = DEFAULT_RATIO,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Labelled examples: in-range pairs with both velocity and a limit present.

    An inner join plus null filters lets Catalyst push ``isnotnull`` into
    both scans.  Duplicated readings and repeated limit rows are kept.
    """
    return label_pairs(filter_time_range(readings, start, end), limits, ratio)


def label_pairs(readings: DataFrame, limits: DataFrame, ratio: float = DEFAULT_RATIO) -> DataFrame:
    """Readings paired with every non-null limit of their sensor and labelled;
    readings without velocity or limit are left out.  No time filter."""
    ratio = check_ratio(ratio)
    moving = readings.where(F.col("velocity").isNotNull())
    usable = limits.where(F.col("max_velocity").isNotNull())
    pairs = attach_limits(moving, usable, how="inner")
    return pairs.withColumn("label", jam_label(F.col("velocity"), F.col("max_velocity"), ratio))


def reading_features(readings: DataFrame, limits: DataFrame, ratio: float = DEFAULT_RATIO,
                     start: str = DEFAULT_START, end: str = DEFAULT_END, tz: str = "UTC") -> DataFrame:
    """The examples as typed columns: label plus the sixteen catalog features."""
    return feature_frame(training_examples(readings, limits, ratio, start, end), tz)


def left_out_summary(readings: DataFrame, limits: DataFrame, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """In-range readings the export leaves out, by the first reason that applies:
    ``no_limit_row``, ``null_limit``, ``null_velocity``."""
    return left_out_readings(readings, limits, start, end).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_readings"), F.countDistinct("sensor_id").alias("n_sensors")
    )


def training_lines(
    readings: DataFrame,
    limits: DataFrame,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    padded: bool = False,
    tz: str = "UTC",
) -> DataFrame:
    """Training lines (``value``) for the requested features, missing values skipped.

    Note that ``velocity`` is both a selectable feature and the label's
    input; selecting it gives the answer away to a model.
    """
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    examples = training_examples(readings, limits, ratio, start, end)
    return encode_lines(examples, chosen, padded=padded, tz=tz)


def build_training_set(
    readings: DataFrame,
    limits: DataFrame,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    padded: bool = False,
    tz: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """The whole job as one lazy plan: limits joined, time range kept, jams labelled,
    features encoded.  ``strict`` fails on readings without limit or velocity."""
    build = strict_training_lines if strict else training_lines
    return build(readings, limits, ratio, features, start, end, padded, tz)


def readings_with_limits(readings: DataFrame, limits: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """In-range readings, each once, with ``limits`` (its sensor's non-null limits, repeats kept) and ``reason``: why
    the export leaves the reading out (``no_limit_row``, ``null_limit``, ``null_velocity``), else null."""
    known = limits.groupBy("sensor_id").agg(F.collect_list("max_velocity").alias("limits"), F.max(F.col("max_velocity").isNull()).alias("null_limit"))
    joined = filter_time_range(readings, start, end).join(checked_broadcast(known), "sensor_id", "left")
    reason = (
        F.when(F.col("null_limit").isNull(), "no_limit_row")
        .when(F.col("null_limit"), "null_limit")
        .when(F.col("velocity").isNull(), "null_velocity")
    )
    return joined.withColumn("reason", reason).drop("null_limit")


def left_out_readings(readings: DataFrame, limits: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """``sensor_id`` and ``reason`` of in-range readings that the export leaves out; each reading once, however many limit rows its sensor has."""
    return readings_with_limits(readings, limits, start, end).select("sensor_id", "reason").where("reason is not null")


def count_missing(readings: DataFrame, limits: DataFrame, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> int:
    """In-range readings that lack a limit row, a non-null limit or a velocity."""
    return left_out_readings(readings, limits, start, end).count()


def strict_training_lines(
    readings: DataFrame,
    limits: DataFrame,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    padded: bool = False,
    tz: str = "UTC",
) -> DataFrame:
    """Lines as :func:`training_lines`, but any in-range reading without a usable
    limit or velocity fails the run, with the number of such readings.

    NaN values do not fail; they give label 1.  The check is one pruned scan
    (three columns) and runs before any line is produced.
    """
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    missing = count_missing(readings, limits, start, end)
    if missing:
        raise MissingLimitError(
            f"{missing} in-range readings have no usable maximum velocity or velocity"
        )
    return training_lines(readings, limits, ratio, chosen, start, end, padded, tz)


def export_training_set(
    spark: SparkSession,
    readings: DataFrame,
    limits: DataFrame,
    target_prefix: str,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    padded: bool = False,
    tz: str = "UTC",
    stamp: str | None = None,
    strict: bool = False,
) -> dict:
    """Write the training lines to ``target_prefix + stamp + .libsvm``.

    Fails, writing nothing, if that folder exists.  The counts of in-range
    readings left out (no limit row, null limit, null velocity) are gathered
    with an ``Observation`` during the single write pass.  With ``strict``
    any such reading fails the run: lines go to a staging folder that is
    published only when the counts are zero.
    Returns the folder and the counts.
    """
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    path = export_folder(target_prefix, stamp)
    if session.path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    obs = Observation("training_export")
    observed = readings_with_limits(readings, limits, start, end).observe(
        obs,
        F.count(F.lit(1)).alias("readings_in_range"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in ("no_limit_row", "null_limit", "null_velocity")],
        F.count("reason").alias("left_out"),
    )
    pairs = observed.where(F.col("velocity").isNotNull()).select("*", F.explode("limits").alias("max_velocity"))
    examples = pairs.withColumn("label", jam_label(F.col("velocity"), F.col("max_velocity"), ratio))
    lines = encode_lines(examples, chosen, padded=padded, tz=tz)
    # Beside the target, so that publishing is a move within one file system.
    target = f"{path}._unchecked-{uuid.uuid4().hex}" if strict else path
    counts = write_lines(spark, lines, target, obs)
    counts = {k: int(v or 0) for k, v in counts.items()}
    if strict:
        if counts["left_out"]:
            session.delete_own(spark, target)
            raise MissingLimitError(
                f"{counts['left_out']} in-range readings have no usable maximum velocity or velocity"
            )
        session.publish_folder(spark, target, path)
    return {"path": path, **counts}


def training_lines_by_month(readings: DataFrame, limits: DataFrame, ratio: float = DEFAULT_RATIO,
                            features=FEATURES, start: str = DEFAULT_START, end: str = DEFAULT_END,
                            tz: str = "UTC") -> DataFrame:
    """Training lines with the ``year`` and ``month`` of their reading's time."""
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    examples = training_examples(readings, limits, ratio, start, end).withColumns(
        {"year": F.year("ts").cast("int"), "month": F.month("ts").cast("int")}
    )
    return encode_lines(examples, chosen, tz=tz, keep=("year", "month"))


def write_by_month(lines_by_month: DataFrame, path: str) -> None:
    """Write lines as text into one folder per year and month (``year=Y/month=M``).

    Rows are gathered by month before the write, so each task writes into few
    folders; a large month is split over as many tasks as its size asks for.
    """
    lines_by_month.hint("rebalance", "year", "month").write.mode("errorifexists").partitionBy("year", "month").text(path)
