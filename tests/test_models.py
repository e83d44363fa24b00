"""Evaluate the machine learning jobs on held-out data."""

import itertools
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.models import forecast, regimes, temperature
from gaugeflow.plans import hydrology, learning
from gaugeflow.plans.hydrology_sql import SITE_DAILY_TABLE
from gaugeflow.sources.stored import StoredTable
from tests.builders import create_data_folder, day, listing, observation, make_series
from tests.compare import assert_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def site_days(spark, medium_dir):
    return hydrology.site_daily_table(spark, medium_dir)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_forecast_outperforms_persistence_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = learning.next_day_discharge_forecast(spark, data_dir)
    expected_sql = f"""WITH d AS (FROM ({SITE_DAILY_TABLE}) WHERE discharge IS NOT NULL)
        SELECT monitoring_location_id, b.day, a.discharge, b.discharge
        FROM d a JOIN d b USING (monitoring_location_id)
        WHERE b.day = a.day + 1 AND b.day >= '2024-07-01'"""
    assert_rows(result.drop("predicted"), collect_rows(run_sql(expected_sql, data_dir)))

    log_flows = np.log1p(result.select("previous", "actual", "predicted").toPandas())
    assert np.isfinite(log_flows.predicted).all() and (log_flows.predicted >= 0).all()
    mse = (log_flows.sub(log_flows.actual, axis=0) ** 2).mean()
    assert mse.predicted < mse.previous


def test_saved_model_reproduces_predictions_without_data_leakage(
    spark, medium_dir, site_days, tmp_path
):
    is_target_day = F.col("day") == date(2024, 8, 1)
    original_df = learning.next_day_discharge_forecast(
        spark, medium_dir, str(tmp_path)
    ).where(is_target_day)
    perturbed_discharge = F.expr("discharge + if(day >= '2024-08-01', 99, 0)")
    perturbed_df = site_days.withColumn("discharge", perturbed_discharge)
    saved_model = StoredTable(spark, str(tmp_path / "forecast_model")).read()
    rescored_df = forecast.forecast(
        forecast.build_forecast_features(perturbed_df), saved_model
    ).where(is_target_day)
    assert_rows(rescored_df.drop("actual"), collect_rows(original_df.drop("actual")))

    retrained_model = forecast.train_forecast(
        forecast.build_forecast_features(perturbed_df), learning.FIRST_TEST_DAY
    )
    assert retrained_model.collect() == saved_model.collect()


def test_outlook_uses_saved_model_for_day_after_last_reading(spark, tmp_path):
    flows = [20 + 15 * math.sin(i / 3) for i in range(200)]
    output_dir = str(tmp_path / "out")
    full_data_dir = create_data_folder(tmp_path, daily_values=make_series(flows))
    backtest_df = learning.next_day_discharge_forecast(spark, full_data_dir, output_dir)

    truncated_rows = (
        make_series([*flows[:-1], "Ice"])
        + make_series([-4], "L2")
        + make_series([5], None)
    )
    outlook_df = learning.discharge_outlook(
        spark, create_data_folder(tmp_path, daily_values=truncated_rows), output_dir
    )
    assert_rows(
        outlook_df,
        collect_rows(backtest_df.where(F.col("day") == day(199)).drop("actual")),
    )
    assert StoredTable(spark, f"{output_dir}/forecast_model").version == 1


def test_forecast_falls_back_to_persistence_without_training_data(spark, tmp_path):
    folder = create_data_folder(
        tmp_path, daily_values=make_series([3, 1e308, 0, 2], start=date(2024, 8, 1))
    )
    result = (
        learning.next_day_discharge_forecast(spark, folder).orderBy("day").collect()
    )
    assert [row.predicted for row in result] == pytest.approx([3, math.exp(709), 0])


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_temperatures_are_estimated_for_missing_and_holdout_days(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected_sql = f"""SELECT monitoring_location_id, day, if(temperature_c ISNULL, 'missing', 'test'),
            discharge, temperature_c
        FROM (SELECT *, if(day(day) BETWEEN 11 AND 17, NULL, temperature_c) AS known
            FROM ({SITE_DAILY_TABLE}))
        QUALIFY count(known) OVER (PARTITION BY monitoring_location_id) >= 60
            AND known IS NULL AND discharge IS NOT NULL"""
    result = learning.estimate_missing_temperature(spark, data_dir)
    assert_rows(
        result.drop("estimated_c"), collect_rows(run_sql(expected_sql, data_dir))
    )
    assert all(-5 <= row.estimated_c <= 45 for row in result.collect())


def test_temperature_estimates_halve_baseline_mae_without_data_leakage(site_days):
    is_holdout = F.dayofmonth("day").between(11, 17)
    estimates_df = temperature.estimate_temperatures(site_days, is_holdout)
    site_means_df = (
        site_days.where(~is_holdout)
        .groupBy("monitoring_location_id")
        .avg("temperature_c")
    )
    holdout_pdf = (
        estimates_df.where("role = 'test'")
        .join(site_means_df, "monitoring_location_id")
        .toPandas()
    )
    baseline_mae = (
        (holdout_pdf["avg(temperature_c)"] - holdout_pdf.actual_c).abs().mean()
    )
    assert len(holdout_pdf) > 500
    assert (
        holdout_pdf.estimated_c - holdout_pdf.actual_c
    ).abs().mean() < baseline_mae / 2

    perturbed_df = site_days.withColumn(
        "temperature_c", F.col("temperature_c") + is_holdout.cast("int") * 9
    )
    reestimated_df = temperature.estimate_temperatures(
        perturbed_df.repartition(3), is_holdout
    )
    assert_rows(
        reestimated_df.drop("actual_c"),
        collect_rows(estimates_df.drop("actual_c")),
        tolerance=0,
    )


def make_profiles_df(spark, profiles: np.ndarray):
    rows = [(f"S{i:05d}", profile) for i, profile in enumerate(profiles.tolist())]
    return spark.createDataFrame(
        rows, "monitoring_location_id string, profile array<double>"
    )


def scatter(profiles: np.ndarray, labels) -> float:
    labels = np.asarray(labels)
    return sum(
        profiles[labels == k].var(axis=0).sum() * (labels == k).sum()
        for k in set(labels)
    )


def test_cluster_inertia_matches_brute_force_optimum(spark):
    profiles = np.random.default_rng(4).dirichlet(np.ones(12), 8)
    min_inertia = min(
        scatter(profiles, (0, *labels))
        for labels in itertools.product(range(4), repeat=7)
    )
    result = regimes.cluster_profiles(make_profiles_df(spark, profiles)).toPandas()
    assert set(result.cluster) == {0, 1, 2, 3}
    assert (result.distance**2).sum() == pytest.approx(min_inertia)


def test_clustering_finds_rare_regime_regardless_of_row_order(spark):
    rng = np.random.default_rng(5)
    true_labels = np.repeat(range(4), [3000, 1800, 1190, 10])
    shapes = np.ones((4, 12)) + np.eye(12)[[0, 3, 6, 9]] * [[3], [3], [3], [200]]
    profiles = np.array([rng.dirichlet(100 * shapes[k]) for k in true_labels])
    profiles_df = make_profiles_df(spark, profiles)
    result = (
        regimes.cluster_profiles(profiles_df)
        .orderBy("monitoring_location_id")
        .drop("profile")
    )
    sites = result.collect()
    assert [site.cluster for site in sites] == true_labels.tolist()
    assert sum(site.distance**2 for site in sites) == pytest.approx(
        scatter(profiles, true_labels)
    )
    assert_rows(
        regimes.cluster_profiles(profiles_df.repartition(3)).drop("profile"),
        collect_rows(result),
    )


def test_clustering_converges_on_poorly_separated_profiles(spark):
    profiles = np.random.default_rng(7).dirichlet(np.arange(1, 13) / 20, 3000)
    result = regimes.cluster_profiles(make_profiles_df(spark, profiles)).toPandas()
    points = np.stack(result.profile)
    centroids = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    reassigned_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert scatter(points, reassigned_labels) == pytest.approx(
        (result.distance**2).sum(), rel=1e-3
    )


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    original_seed_fn = regimes._seeded

    def seed_with_outlier_centroid(profiles, starts, clusters):
        if starts and not any(starts.values()):
            return {0: [[1 / 12] * 12, [9.0] * 12]}
        return original_seed_fn(profiles, starts, clusters)

    monkeypatch.setattr(regimes, "_seeded", seed_with_outlier_centroid)
    result = regimes.cluster_profiles(make_profiles_df(spark, np.eye(12)[[0, 0, 5]]), 2)
    assert_rows(result.select("cluster", "distance"), [(0, 0.0), (0, 0.0), (1, 0.0)])


def test_flow_regimes_are_scale_invariant(spark, tmp_path):
    def make_monthly_rows(site: str, flows) -> list[dict]:
        return [
            observation(site, date(2023, m, 5), flow)
            for m, flow in enumerate(flows, start=1)
        ]

    rows = make_monthly_rows("small", [0.1] * 11 + [0.9]) + make_monthly_rows(
        "large", [700] * 11 + [6300]
    )
    rows += (
        make_monthly_rows("even", [2] * 12)
        + make_monthly_rows("dry", [0] * 12)
        + make_monthly_rows("short", [1] * 11)
    )
    folder = create_data_folder(tmp_path, daily_values=rows)
    result = learning.flow_regime_clusters(spark, folder, str(tmp_path))
    assert_rows(
        result,
        [("even", 1 / 12, 0, 0.0), ("large", 0.45, 1, 0.0), ("small", 0.45, 1, 0.0)],
    )
    centroids_df = spark.read.parquet(str(tmp_path / "regime_centres"))
    december_df = centroids_df.selectExpr("cluster", "sites", "centre[11]")
    assert_rows(december_df, [(0, 1, 1 / 12), (1, 2, 0.45)])


def test_injected_anomalies_rank_first_and_outscore_regional_flood(spark, tmp_path):
    rng = np.random.default_rng(6)
    regional_flow = np.exp(
        np.convolve(rng.normal(0, 0.3, 400), 0.8 ** np.arange(20), "same")
    )
    regional_flow[200] *= 6
    seasonal_temperature = 12 + 8 * np.sin(np.arange(400) / 58)
    values = {}
    for i in range(6):
        values[f"S{i}", "00060"] = (
            20 * (i + 1) * regional_flow * rng.lognormal(0, 0.04, 400)
        )
        values[f"S{i}", "00010"] = seasonal_temperature + rng.normal(0, 0.3, 400)
    # Inject synthetic anomalies: a misplaced decimal point, a sentinel, and a summer value in winter.
    values["S0", "00060"][50] *= 10
    values["S1", "00060"][120] = -999999
    values["S2", "00010"][270] = 19
    rows = [
        row
        for (site, code), series in values.items()
        for row in make_series(series, site, code)
    ]
    rows += [observation(None, value="5"), observation("S9", value="1e308", code=None)]
    listings = [listing(f"S{i}") for i in range(6)]
    folder = create_data_folder(
        tmp_path, daily_values=rows, monitoring_locations=listings
    )

    ranked = (
        learning.learned_suspicious_readings(spark, folder)
        .orderBy("suspicion_rank")
        .collect()
    )
    assert [row.suspicion_rank for row in ranked] == list(range(1, len(rows) + 1))
    assert all(math.isfinite(row.score) for row in ranked)
    anomaly_keys = {
        ("S0-00060", day(50)),
        ("S1-00060", day(120)),
        ("S2-00010", day(270)),
    }
    assert {(row.time_series_id, row.day) for row in ranked[:3]} == anomaly_keys
    assert max(row.score for row in ranked if row.day == day(200)) < ranked[2].score / 2
