"""Every job with reference SQL returns exactly the rows DuckDB computes from that SQL."""

import os

import pytest

from loopsense import jobs
from loopsense.reference_sql import all_reference_sql
from tests.conftest import data_root
from tests.rows import assert_same, duck_rows, spark_rows

SQL = all_reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    columns = df.columns
    assert_same(spark_rows(df, columns), duck_rows(SQL[name], data_dir, columns), f"{name}@{folder}")


ZONE_SENSITIVE = ["jam_training_set", "hourly_traffic_volume", "sensor_daily_profile", "jam_episodes",
                  "rolling_jam_share", "late_arrivals", "epoch_millis_by_zone", "reading_gaps"]
