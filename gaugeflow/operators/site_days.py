"""Daily discharge and water temperature per site, and the analyses derived from them.

The grain is one row per site and day regardless of sensor count, so the date range bounds the
size of every per-site window partition and collected array.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow import codes
from gaugeflow.functions.dates import seasonal_features
from gaugeflow.functions.numbers import clamp
from gaugeflow.operators.regression import fit_least_squares
from gaugeflow.operators.series import day_window, with_streak_id
from gaugeflow.operators.site_statistics import daily_means
from gaugeflow.schemas import SITE_ID

# Standard baseflow filter parameter for daily data (Nathan and McMahon, 1990).
BASEFLOW_RECESSION = 0.925


def site_days(typed_df: DataFrame) -> DataFrame:
    """Average plausible daily means across sensors per site and day, with temperature in Celsius."""
    is_plausible = " OR ".join(
        f"(parameter_code = '{code}' AND value >= double('{low}') AND value <= double('{high}'))"
        for code, (low, high) in codes.PLAUSIBLE_RANGES.items()
    )
    is_discharge = f"parameter_code = '{codes.DISCHARGE}'"
    celsius = f"if(parameter_code = '{codes.TEMPERATURE_FAHRENHEIT}', (value - 32) / 1.8D, value)"
    return (
        daily_means(typed_df)
        .where(is_plausible)
        .groupBy(SITE_ID, "day")
        .agg(
            F.expr(f"avg(value) FILTER (WHERE {is_discharge}) AS discharge"),
            F.expr(
                f"avg({celsius}) FILTER (WHERE NOT {is_discharge}) AS temperature_c"
            ),
            F.expr(f"count_if({is_discharge}) AS discharge_sensors"),
            F.expr(f"count_if(NOT {is_discharge}) AS temperature_sensors"),
        )
    )


def _dated_temperature() -> Column:
    return F.expr("if(temperature_c IS NULL, NULL, struct(day, temperature_c))")


def nearest_temperatures(site_days_df: DataFrame, tolerance_days: int = 3) -> DataFrame:
    """Match each day's discharge to the nearest temperature within `tolerance_days`.

    Ties resolve to the earlier day. Sites with no temperature readings are excluded.
    """
    window = day_window(SITE_ID)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    temperature = _dated_temperature()
    candidates_df = site_days_df.withColumns(
        {
            "before": F.last(temperature, True).over(
                window.rangeBetween(-tolerance_days, 0)
            ),
            "after": F.first(temperature, True).over(
                window.rangeBetween(0, tolerance_days)
            ),
            "temperature_days": F.count("temperature_c").over(unbounded_window),
        }
    )
    after_is_nearer = (
        "before IS NULL OR datediff(after.day, day) < datediff(day, before.day)"
    )
    return (
        candidates_df.where("discharge IS NOT NULL AND temperature_days > 0")
        .withColumn("nearest", F.expr(f"if({after_is_nearer}, after, before)"))
        .selectExpr(
            SITE_ID,
            "day",
            "discharge",
            "nearest.day AS temperature_day",
            "nearest.temperature_c",
            "datediff(nearest.day, day) AS offset_days",
        )
    )


def lagged_correlations(
    site_days_df: DataFrame, max_lag_days: int = 7, min_pairs: int = 30
) -> DataFrame:
    """Compute each site's Pearson correlation of discharge with temperature 0 or more days later."""
    lookahead_window = day_window(SITE_ID).rangeBetween(0, max_lag_days)
    pairs_df = (
        site_days_df.withColumn(
            "ahead", F.collect_list(_dated_temperature()).over(lookahead_window)
        )
        .where("discharge IS NOT NULL")
        .selectExpr(SITE_ID, "day", "discharge AS x", "inline(ahead) AS (later_day, y)")
        .withColumn("lag_days", F.datediff("later_day", "day"))
    )
    has_variance = F.expr(
        f"least(max(x) - min(x), max(y) - min(y)) > {codes.CONSTANT_RANGE_TOLERANCE}"
    )
    pearson = F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    return (
        pairs_df.groupBy(SITE_ID, "lag_days")
        .agg(
            F.expr("count(*) AS pairs"),
            F.when(has_variance, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
        .where(f"pairs >= {min_pairs}")
    )


def fit_temperature_models(site_days_df: DataFrame, min_days: int = 120) -> DataFrame:
    """Fit temperature to ln(1 + discharge) and an annual cycle per site, using least squares."""
    features_df = site_days_df.dropna(
        subset=["discharge", "temperature_c"]
    ).withColumns({"flow": F.log1p("discharge"), **seasonal_features("day")})
    feature_cols = ["sin", "cos", "flow"]
    source_cols = {"flow": "discharge"}
    models_df = fit_least_squares(
        features_df, [SITE_ID], feature_cols, "temperature_c", derived_from=source_cols
    )
    return models_df.where(f"fit_rows >= {min_days}").selectExpr(
        SITE_ID,
        "fit_rows AS fit_days",
        "intercept",
        "flow_weight AS flow_slope",
        "sin_weight",
        "cos_weight",
        "rmse",
    )


def summarize_water_years(site_days_df: DataFrame, low_flow_days: int = 7) -> DataFrame:
    """Aggregate discharge by site and water year (October to September, labelled by end year).

    `peak_day` is the earliest day with the peak flow. `low_flow` is the minimum rolling mean over
    `low_flow_days` consecutive days ending in that year, or null if no window is complete.
    """
    rolling_window = day_window(SITE_ID).rangeBetween(1 - low_flow_days, 0)
    is_complete = F.count("discharge").over(rolling_window) == low_flow_days
    return (
        site_days_df.where("discharge IS NOT NULL")
        .withColumn(
            "sustained", F.when(is_complete, F.avg("discharge").over(rolling_window))
        )
        .groupBy(SITE_ID, F.expr("year(add_months(day, 3)) AS water_year"))
        .agg(
            F.expr("count(*) AS flow_days"),
            F.expr("count_if(discharge = 0) AS dry_days"),
            F.expr("avg(discharge) AS mean_flow"),
            F.expr("max(discharge) AS peak_flow"),
            F.expr("min_by(day, struct(-discharge, day)) AS peak_day"),
            F.expr("min(sustained) AS low_flow"),
        )
    )


def separate_baseflow(
    site_days_df: DataFrame, recession: float = BASEFLOW_RECESSION
) -> DataFrame:
    """Estimate the baseflow component of daily discharge with the Lyne-Hollick filter.

    The filter runs forward, backward and forward again over each streak of consecutive days. It
    is recursive (each output depends on the previous one), so a window function cannot express it.
    """

    @F.pandas_udf("array<double>")
    def compute_baseflow(streaks: pd.Series) -> pd.Series:
        lengths = streaks.map(len).to_numpy()
        ends = np.cumsum(lengths)
        flow = np.concatenate(streaks.to_list())
        for start_indices, direction in (
            (ends - lengths, 1),
            (ends - 1, -1),
            (ends - lengths, 1),
        ):
            flow = _filter_pass(flow, start_indices, lengths, direction, recession)
        return pd.Series(np.split(flow, ends[:-1]))

    streaks_df = (
        with_streak_id(site_days_df.where("discharge IS NOT NULL"), SITE_ID)
        .groupBy(SITE_ID, "stretch")
        .agg(
            F.expr("min(day) AS stretch_start"),
            F.expr(
                "sort_array(collect_list(struct(day, discharge))).discharge AS discharge"
            ),
        )
        .withColumn("baseflow", compute_baseflow("discharge"))
    )
    return streaks_df.selectExpr(
        SITE_ID,
        "stretch_start",
        "posexplode(arrays_zip(discharge, baseflow)) AS (step, flows)",
    ).selectExpr(
        SITE_ID, "date_add(stretch_start, step) AS day", "stretch_start", "flows.*"
    )


def _filter_pass(
    flow: np.ndarray,
    start_indices: np.ndarray,
    lengths: np.ndarray,
    direction: int,
    recession: float,
) -> np.ndarray:
    """Run one filter pass over concatenated streaks, vectorized across streaks at each step."""
    baseflow = flow.copy()
    for step in range(1, lengths.max()):
        idx = start_indices[lengths > step] + direction * step
        prev_idx = idx - direction
        smoothed = recession * baseflow[prev_idx] + (1 - recession) / 2 * (
            flow[idx] + flow[prev_idx]
        )
        baseflow[idx] = np.minimum(flow[idx], smoothed)
    return baseflow
