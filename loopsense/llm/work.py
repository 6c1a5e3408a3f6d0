"""Intermediate tables of a job, kept in the cluster's shared folder.

A stage that is read more than once is written as Parquet, so a lost
executor costs a re-read instead of a recomputation, and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loopsense import session


def with_fields(schema: T.StructType, **added: str) -> T.StructType:
    """A new schema with more fields behind those of ``schema``."""
    return T.StructType([*schema.fields, *(T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added.items())])


class WorkFolder:
    """A new folder for one run; tables it wrote can be dropped once used up."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = session.new_work_dir(spark, purpose)
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        target = f"{self.path}/{name}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
        self._written.add(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        for target in (f"{self.path}/{name}" for name in names):
            if target in self._written:
                session.delete_own(self.spark, target)
                self._written.remove(target)
