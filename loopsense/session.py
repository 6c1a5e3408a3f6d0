"""Session-level helpers: size-checked broadcasts and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension table shipped whole to every executor: a row bound and a
# bound on rows times the schema's estimated row width.  A per-sensor table
# at any realistic network size stays far below both.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Assumed sizes of variable-length values when estimating a row's width.
_STRING_BYTES = 32
_COLLECTION_ITEMS = 16


def row_width(data_type: T.DataType) -> int:
    """A generous estimate of one value's size in bytes, from its type."""
    if isinstance(data_type, T.StructType):
        return sum(row_width(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _COLLECTION_ITEMS * row_width(data_type.elementType)
    if isinstance(data_type, T.MapType):
        return _COLLECTION_ITEMS * (row_width(data_type.keyType) + row_width(data_type.valueType))
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return _STRING_BYTES
    if isinstance(data_type, T.DecimalType):
        return 16
    if isinstance(data_type, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(data_type, (T.ShortType,)):
        return 2
    if isinstance(data_type, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    return 8


def checked_broadcast(
    small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Mark ``small`` for broadcast only when its row count, and its row count
    times the estimated row width, are within the bounds.

    Counting a dimension table is one cheap job; above the bounds the join
    falls back to a shuffle join, where adaptive execution splits skewed keys.
    """
    if small.isStreaming:
        return small
    rows = small.count()
    fits = rows <= max_rows and rows * row_width(small.schema) <= max_bytes
    return F.broadcast(small) if fits else small


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting); never a machine-local default.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder for one job run."""
    return f"{shared_dir(spark)}/loopsense-work/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once: written to a new work folder and read from there."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` and ``Path`` for ``path``: works on HDFS, S3A, local."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``, in order; none if it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(jpath) if entry.isDirectory()) if fs.exists(jpath) else []


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (overwriting); used for progress and completion markers."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = hadoop_fs(spark, src)
    _, jdst = hadoop_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def publish_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder to its new place; raises if that exists or the move fails, and then leaves ``src`` as it is."""
    if path_exists(spark, dst):
        raise FileExistsError(f"output folder already exists: {dst}")
    if not rename(spark, src, dst):
        raise RuntimeError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (staging output)."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
