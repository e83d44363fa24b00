"""Compare each job that can be expressed in SQL with its DuckDB reference query."""

from itertools import product

import pytest
from gaugeflow.plans.catalogue import JOBS, sql_for
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_for(job)]

# These are checked against brute force, error bounds or held-out data in their own test modules.
JOBS_WITHOUT_SQL = {
    "approx_active_sites",
    "approx_frequent_values",
    "approx_value_quantiles",
    "baseflow_separation",
    "discharge_outlook",
    "estimate_missing_temperature",
    "flatten_properties",
    "flow_regime_clusters",
    "learned_suspicious_readings",
    "next_day_discharge_forecast",
    "replay_downloads",
    "replay_site_lists",
    "sample_scatter_points",
    "temperature_discharge_fit",
}


def test_every_job_has_reference_sql_or_is_exempt():
    assert set(JOBS) - set(JOBS_WITH_SQL) == JOBS_WITHOUT_SQL


def test_sql_comparison_detects_incorrect_results(spark, small_dir):
    job = JOBS["site_quality"]
    correct_df = job(spark, small_dir)
    for incorrect_df in (
        correct_df.union(correct_df.limit(1)),
        correct_df.withColumn("zero_pct", correct_df.zero_pct + 0.01),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(incorrect_df, sql_for(job), small_dir)
