"""Versioned snapshot tables: whole-table versions published by rename.

A table folder holds ``v=<version>/`` Parquet folders and a ``_CURRENT``
file naming the live one.  A new version is written into an attempt folder
under ``_attempts`` (ignored by Spark readers), renamed into place, and only
then made current -- readers never see a half-written version, and
re-running a version that was already published only moves the pointer.

A version may also replace only some parts of the one before, such as the
months that changed.  Its folder then holds one subfolder for each new part and
a ``_PARTS`` file, which names the folder of every part, new or taken over.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from loopsense import session

CURRENT_MARKER = "_CURRENT"
PARTS_LIST = "_PARTS"


def current_version(spark: SparkSession, table: str) -> str | None:
    text = session.read_marker(spark, f"{table}/{CURRENT_MARKER}")
    return text.strip() if text else None


def _parts(spark: SparkSession, table: str, version: str) -> dict[str, str] | None:
    """The folder of each part of a version, or None if it was written as a whole."""
    text = session.read_marker(spark, f"{table}/v={version}/{PARTS_LIST}")
    return None if text is None else dict(line.split("\t") for line in text.splitlines())


def _read_folders(spark: SparkSession, table: str, folders: Iterable[str]) -> DataFrame | None:
    paths = [f"{table}/{folder}" for folder in folders]
    return spark.read.parquet(*paths) if paths else None


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The live version of ``table``, or None while it has none (or, if kept in parts, no rows)."""
    version = current_version(spark, table)
    if not version:
        return None
    parts = _parts(spark, table, version)
    return _read_folders(spark, table, [f"v={version}"] if parts is None else parts.values())


def _make_current(spark: SparkSession, table: str, version: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder unless the version is there already, and move the pointer to it."""
    target = f"{table}/v={version}"
    if not session.path_exists(spark, target):
        attempt = f"{table}/_attempts/v={version}-{uuid.uuid4().hex}"
        write(attempt)
        if not session.rename(spark, attempt, target) and not session.path_exists(spark, target):
            raise RuntimeError(f"could not publish {attempt} as {target}")
    session.write_marker(spark, f"{table}/{CURRENT_MARKER}", version)
    return target


def publish(spark: SparkSession, table: str, version: str, build) -> str:
    """Publish version ``version`` built by ``build(current_or_None)`` and make it current."""
    return _make_current(spark, table, version, lambda folder: build(read_current(spark, table)).write.mode("errorifexists").parquet(folder))


def publish_parts(spark: SparkSession, table: str, version: str, part: str, touched: Iterable[str], build) -> str:
    """Publish a version in which only the ``touched`` parts are new.

    ``build(rows_or_None)`` gets the live rows of those parts and returns their new rows, with the
    part's name in column ``part``.  A live version that was written as a whole is rewritten once.
    """

    def write(folder: str) -> None:
        live = current_version(spark, table)
        parts = _parts(spark, table, live) if live else {}
        if parts is None:
            parts, rows = {}, read_current(spark, table)
        else:
            rows = _read_folders(spark, table, [parts[name] for name in touched if name in parts])
        build(rows).write.mode("errorifexists").partitionBy(part).parquet(folder)
        new = {name.split("=", 1)[1]: f"v={version}/{name}" for name in session.subfolders(spark, folder)}
        session.write_marker(spark, f"{folder}/{PARTS_LIST}", "\n".join("\t".join(entry) for entry in sorted((parts | new).items())))

    return _make_current(spark, table, version, write)
