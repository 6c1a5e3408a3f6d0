"""Feature columns and the sparse ``label index:value`` text encoding.

Feature selection is resolved once, in Python, into a fixed list of column
expressions, so each output line is built by generated code with no
per-row branching on the request.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopsense.functions.calendar import day_period, epoch_millis, iso_weekday
from loopsense.functions.catalog import FEATURES, select_features
from loopsense.functions.text import double_text
from loopsense import session


def feature_values(ts: Column | None = None, tz: str = "UTC") -> dict[str, Column]:
    """Typed value of every catalog feature, keyed by name, in catalog order.

    Calendar parts come from the wall-clock ``ts``; ``timestamp`` is epoch
    milliseconds of ``ts`` read in ``tz``.  The other features copy the
    reading column of the same name.  ``ts`` defaults to the ``ts`` column.
    """
    ts = F.col("ts") if ts is None else ts
    hour = F.hour(ts)
    derived = {
        "timestamp": epoch_millis(ts, tz),
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "hour": hour.cast("int"),
        "minute": F.minute(ts).cast("int"),
        "weekday": iso_weekday(ts),
        "period": day_period(hour),
    }
    return {name: derived.get(name, F.col(name)) for name in FEATURES}


def value_text(c: Column, data_type: T.DataType) -> Column:
    """Text of a feature value: doubles as shortest round-trip decimals, integers as digits."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    return c.cast("string")


def feature_texts(df: DataFrame, tz: str = "UTC", text_columns: dict[str, str] | None = None) -> dict[str, Column]:
    """Printable text of every feature for rows of ``df``.

    ``text_columns`` maps a feature to a string column that already holds
    the text to print (used when input values must be printed exactly as
    they arrived); null text drops the token.
    """
    values = feature_values(F.col("ts"), tz)
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = {}
    for name, c in values.items():
        if text_columns and name in text_columns:
            texts[name] = F.col(text_columns[name])
        elif name in types:
            texts[name] = value_text(c, types[name])
        else:
            texts[name] = c.cast("string")
    return texts


def encode_lines(
    df: DataFrame,
    features: list[str] | tuple[str, ...] = FEATURES,
    padded: bool = False,
    tz: str = "UTC",
    text_columns: dict[str, str] | None = None,
    label: str = "label",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One ``value`` line per row: the label, then ``i:v`` tokens.

    Selected features are written in catalog order and numbered 1..k among
    the selected ones.  A null value drops its token and keeps the other
    indices.  With ``padded`` the line has 18 slots -- label, one per
    catalog feature (empty when unselected or null), one final empty slot --
    joined by single spaces, the byte layout of older exports.
    """
    chosen = select_features(features)
    texts = feature_texts(df, tz, text_columns)
    tokens = dict(zip(chosen, index_features(texts, chosen)))
    label_text = F.col(label).cast("string")
    if padded:
        slots = [F.coalesce(tokens[n], F.lit("")) if n in tokens else F.lit("") for n in FEATURES]
        value = F.concat_ws(" ", label_text, *slots, F.lit(""))
    else:
        value = F.concat_ws(" ", label_text, *[tokens[n] for n in chosen])
    return df.select(*keep, value.alias("value"))


def index_features(columns: dict[str, Column], features) -> list[Column]:
    """``i:value`` tokens for the selected features, numbered 1..k in catalog order.

    ``columns`` maps feature names to their text; a null text gives a null
    token, which the line encoder skips.
    """
    chosen = select_features(features)
    return [F.concat(F.lit(f"{i}:"), columns[name]) for i, name in enumerate(chosen, start=1)]


def encode_libsvm(examples: DataFrame, features=FEATURES, padded: bool = False, tz: str = "UTC") -> DataFrame:
    """Labelled examples to ``value`` lines; see :func:`encode_lines`."""
    return encode_lines(examples, features, padded=padded, tz=tz)


def feature_frame(examples: DataFrame, tz: str = "UTC", label: str = "label", keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled examples as typed columns, one per catalog feature (plus ``keep`` columns)."""
    values = feature_values(F.col("ts"), tz)
    return examples.select(
        *keep, F.col(label).cast("int").alias("label"), *[values[n].alias(n) for n in FEATURES]
    )


def run_stamp(now: _dt.datetime | None = None) -> str:
    """Run stamp for output folder names: ``yy-MM-ddTHHmm`` from the local clock."""
    now = now or _dt.datetime.now()
    return now.strftime("%y-%m-%dT%H%M")


def export_folder(prefix: str, stamp: str | None = None) -> str:
    """Output folder: ``prefix + run stamp + .libsvm``."""
    return f"{prefix}{stamp if stamp is not None else run_stamp()}.libsvm"


def write_libsvm(spark: SparkSession, lines: DataFrame, prefix: str, stamp: str | None = None) -> str:
    """Write lines to ``prefix + stamp + .libsvm`` (a new folder); returns the folder."""
    path = export_folder(prefix, stamp)
    write_lines(spark, lines, path)
    return path


def write_lines(spark: SparkSession, lines: DataFrame, path: str, observation: Observation | None = None) -> dict:
    """Write ``value`` lines as uncompressed text part files into a new folder.

    Fails, writing nothing, if ``path`` exists.  Spark's commit protocol
    makes the folder appear only when every task has committed.  Metrics
    attached with ``observation`` are gathered during the same pass.
    """
    if session.path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    lines.select("value").write.mode("errorifexists").text(path)
    return dict(observation.get) if observation is not None else {}


def parse_training_lines(lines: DataFrame) -> DataFrame:
    """Read ``label i:v ...`` lines back into ``label``, ``indices`` and ``values`` arrays.

    Lines are split on single spaces with empty pieces ignored, so both the
    compact and the padded layouts parse the same way.
    """
    pieces = F.filter(F.split(F.col("value"), " ", -1), lambda p: p != "")
    pairs = F.filter(pieces, lambda p, i: i > 0)
    return lines.select(
        pieces[0].cast("int").alias("label"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", 1).cast("int")).alias("indices"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", -1).cast("double")).alias("values"),
    )
