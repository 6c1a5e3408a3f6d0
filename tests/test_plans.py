"""Plan shape: filters reach the scan, the limits join is broadcast, no job runs Python per row."""

import inspect

import pytest

from loopsense import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_pushes_the_time_range_into_the_scan(spark, sf0001):
    plan = plan_text(jobs.jam_training_set(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2009-01-01T00:00)" in plan
    assert "SortMergeJoin" not in plan


def test_subset_export_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.jam_training_subset(spark, sf0001))
    assert "ReadSchema: struct<sensor_id:bigint,ts:timestamp_ntz,velocity:double>" in plan


TABLE_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and name not in {"jam_training_set_strict", "jam_classifier", "sensor_profile_clusters",
                     "training_export_restartable", "sensor_site_groups", "jam_share_by_site"}
]
# Dynamic programming over a sensor's days has no built-in form.
GROUPED_PYTHON_JOBS = {"speed_change_points"}


@pytest.mark.parametrize("name", sorted(set(TABLE_JOBS) - GROUPED_PYTHON_JOBS))
def test_no_python_evaluation_in_plans(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", sorted(GROUPED_PYTHON_JOBS))
def test_grouped_python_sees_aggregated_rows_only(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert plan.count("FlatMapGroupsInPandas") == 1 and plan.index("FlatMapGroupsInPandas") < plan.index("HashAggregate") < plan.index("FileScan")
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in plan


def test_broadcast_bound_counts_rows_and_width(spark):
    from pyspark.sql import functions as F

    from loopsense import session

    small = spark.range(10).select(F.col("id").alias("k"))
    wide = spark.range(10).select(F.col("id").alias("k"), F.array(*[F.lit("x" * 10)] * 5).alias("a"))
    assert session.row_width(wide.schema) == 8 + 16 * 32
    assert "broadcast" in session.checked_broadcast(small)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in session.checked_broadcast(wide, max_bytes=1000)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in session.checked_broadcast(small, max_rows=5)._jdf.queryExecution().logical().toString().lower()
