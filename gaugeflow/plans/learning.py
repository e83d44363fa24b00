"""Machine learning jobs: forecasting, imputation, flow regime clustering and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.models import forecast, regimes, suspicion, temperature
from gaugeflow.operators.revisions import series_points
from gaugeflow.plans.cleaning import typed_observations
from gaugeflow.plans.hydrology import site_day_rows
from gaugeflow.schemas import SITE_ID
from gaugeflow.sources.folders import materialize, resolve_output_folder, write_table
from gaugeflow.sources.stored import StoredTable
from gaugeflow.sources.tables import read_table, size_session_for_input

# Train/test split: the forecast model is trained on days before this date and tested on the rest.
FIRST_TEST_DAY = date(2024, 7, 1)

# Inclusive range of days in each month that are held out to evaluate temperature imputation.
HIDDEN_DAYS_OF_MONTH = (11, 17)


def next_day_discharge_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train a next-day discharge model and return its forecasts for the test period.

    The model is saved as `forecast_model` for use by `discharge_outlook`.
    """
    features_df = materialize(
        forecast.build_forecast_features(site_day_rows(spark, data_dir))
    )
    model_table = _get_model_table(spark, output_dir)
    model_table.replace(forecast.train_forecast(features_df, first_test_day))
    return forecast.forecast(
        features_df.filter(F.col("day") >= first_test_day), model_table.read()
    )


def discharge_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the day after each site's latest discharge reading with the saved `forecast_model`.

    If no model exists yet, one is trained on all days and saved.
    """
    site_days_df = site_day_rows(spark, data_dir)
    model_table = _get_model_table(spark, output_dir)
    if not model_table.exists():
        site_days_df = materialize(site_days_df)
        model_table.replace(
            forecast.train_forecast(
                forecast.build_forecast_features(site_days_df), date.max
            )
        )
    return forecast.forecast_next_day(site_days_df, model_table.read())


def _get_model_table(spark: SparkSession, output_dir: str | None) -> StoredTable:
    return StoredTable(
        spark, resolve_output_folder(spark, output_dir) / "forecast_model"
    )


def estimate_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily temperatures, plus one holdout week per month for evaluation."""
    is_holdout = F.dayofmonth("day").between(*HIDDEN_DAYS_OF_MONTH)
    return temperature.estimate_temperatures(site_day_rows(spark, data_dir), is_holdout)


def flow_regime_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 4
) -> DataFrame:
    """Cluster sites by seasonal flow profile and write the centroids to `regime_centres`."""
    profiles_df = regimes.flow_profiles(site_day_rows(spark, data_dir))
    clustered_df = regimes.cluster_profiles(profiles_df, count)
    path = resolve_output_folder(spark, output_dir) / "regime_centres"
    write_table(regimes.cluster_centres(clustered_df), path)
    return clustered_df.selectExpr(
        SITE_ID, "array_max(profile) AS peak_share", "cluster", "distance"
    )


def learned_suspicious_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all current readings by anomaly score: their deviation from the day's expected value."""
    spark = size_session_for_input(spark, data_dir)
    typed_df = typed_observations(spark, data_dir)
    points_df = series_points(typed_df, SITE_ID, "parameter_code", by_series=True)
    sites_df = read_table(spark, data_dir, "monitoring_locations")
    return suspicion.rank_by_anomaly_score(
        suspicion.score_readings(points_df, sites_df)
    )
