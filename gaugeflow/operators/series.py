"""Per-sensor time series analysis: gaps, streaks, outliers and smoothing.

The input has one row per series and day (`series_points`, or `current_readings` where noted), so
a window over a series is bounded by its date range.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.codes import DISCHARGE
from gaugeflow.functions.dates import month_start
from gaugeflow.functions.evaluation import pushdown_barrier
from gaugeflow.functions.numbers import clamp, is_finite, sorted_median
from gaugeflow.schemas import READING_KEY, SERIES_ID, SITE_ID

# Converts a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826

# Prevents floating-point error from pushing a value over the clipping threshold.
_CLIP_TOLERANCE = 1e-9


def day_window(*keys: str) -> WindowSpec:
    """Return a window ordered by day, with range frames measured in calendar days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("day"))


def _series_window() -> WindowSpec:
    """Return a per-series window that needs no extra sort if rows are already ordered by day."""
    return Window.partitionBy(SERIES_ID).orderBy("day")


def _rolling_aggregate(agg_expr: str, days_before: int, days_after: int) -> Column:
    """Apply a SQL aggregate over a rolling calendar-day frame, ordered like `_series_window`."""
    frame = f"RANGE BETWEEN {days_before} PRECEDING AND {days_after} FOLLOWING"
    return F.expr(f"{agg_expr} OVER (PARTITION BY {SERIES_ID} ORDER BY day {frame})")


def _value_at_offset(day_offset: int) -> Column:
    """Return the series' value on the next (1) or previous (-1) calendar day, or null if absent."""
    window_spec = _series_window()
    is_adjacent = (
        F.datediff(F.lead("day", day_offset).over(window_spec), "day") == day_offset
    )
    return F.when(is_adjacent, F.lead("value", day_offset).over(window_spec))


def with_streak_id(df: DataFrame, *keys: str) -> DataFrame:
    """Add `stretch`, an id for each run of consecutive days within a key (gaps and islands)."""
    return df.withColumn(
        "stretch", F.unix_date("day") - F.row_number().over(day_window(*keys))
    )


def rolling_means(
    points_df: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute trailing counts and means over calendar days, and the day-over-day change."""
    rolling_columns = []
    for days in window_sizes:
        rolling_columns.append(
            _rolling_aggregate("count(value)", days - 1, 0)
            .cast("int")
            .alias(f"points_{days}d")
        )
        rolling_columns.append(
            _rolling_aggregate("avg(value)", days - 1, 0).alias(f"mean_{days}d")
        )
    day_change = F.col("value") - _value_at_offset(-1)
    return points_df.select(
        *READING_KEY, "value", *rolling_columns, day_change.alias("day_change")
    )


def gaps(readings_df: DataFrame) -> DataFrame:
    """Find gaps between finite values in `current_readings`, counting unusable and absent days."""
    window_spec = _series_window()
    points_df = readings_df.withColumn(
        "row_no", F.row_number().over(window_spec)
    ).where(is_finite("value"))
    intervals_df = points_df.select(
        SERIES_ID,
        F.date_add(F.lag("day").over(window_spec), 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.col("row_no") - F.lag("row_no").over(window_spec) - 1).alias(
            "unusable_days"
        ),
    )
    return intervals_df.where("gap_start <= gap_end").selectExpr(
        SERIES_ID,
        "gap_start",
        "gap_end",
        "datediff(gap_end, gap_start) + 1 AS gap_days",
        "unusable_days",
        "datediff(gap_end, gap_start) + 1 - unusable_days AS absent_days",
    )


def coverage(readings_df: DataFrame, today: date) -> DataFrame:
    """Compute each series' period of record, completeness and staleness from `current_readings`."""
    value_day = F.when(is_finite("value"), F.col("day"))
    series_stats_df = readings_df.groupBy(SERIES_ID).agg(
        F.expr("min(day) AS first_day"),
        F.expr(f"max(struct(day, {SITE_ID}, parameter_code)) AS newest"),
        F.expr("count(*) AS reported_days"),
        F.count(value_day).alias("value_days"),
        F.datediff(F.lit(today), F.max(value_day)).alias("days_silent"),
    )
    return series_stats_df.selectExpr(
        SERIES_ID,
        f"newest.{SITE_ID}",
        "newest.parameter_code",
        "first_day",
        "newest.day AS last_day",
        "reported_days",
        "value_days",
        "value_days / (datediff(newest.day, first_day) + 1) AS coverage",
        "days_silent",
    )


def fill_short_gaps(points_df: DataFrame, max_days: int = 3) -> DataFrame:
    """Fill gaps of up to `max_days` days by linear interpolation, keeping the original points."""
    window_spec = _series_window()
    intervals_df = points_df.withColumns(
        {
            "span": F.datediff(F.lead("day").over(window_spec), "day"),
            "target": F.lead("value").over(window_spec),
        }
    )
    exploded_df = intervals_df.selectExpr(
        "*", f"explode(sequence(0, if(span <= {max_days + 1}, span - 1, 0))) AS step"
    )
    interpolated_value = clamp(
        F.expr("value + (target / span - value / span) * step"),
        F.least("value", "target"),
        F.greatest("value", "target"),
    )
    is_filled = F.col("step") > 0
    return exploded_df.select(
        SERIES_ID,
        F.date_add("day", "step").alias("day"),
        F.when(is_filled, interpolated_value).otherwise(F.col("value")).alias("value"),
        is_filled.alias("is_filled"),
    )


def find_flatlines(points_df: DataFrame, min_days: int = 7) -> DataFrame:
    """Find runs of at least `min_days` consecutive days with the same non-zero value."""

    def get_boundary_day(day_offset: int) -> Column:
        return F.when(
            ~F.col("value").eqNullSafe(_value_at_offset(day_offset)), F.col("day")
        )

    return (
        points_df.where("value <> 0")
        .withColumns(
            {"start_day": get_boundary_day(-1), "end_day": get_boundary_day(1)}
        )
        .withColumn("start_day", F.max("start_day").over(_series_window()))
        .withColumn("run_days", F.datediff("end_day", "start_day") + 1)
        .where(f"run_days >= {min_days}")
        .select(SERIES_ID, "start_day", "end_day", "run_days", "value")
    )


def _filter_discharge(points_df: DataFrame) -> DataFrame:
    return points_df.where(f"parameter_code = '{DISCHARGE}'")


def find_dry_spells(points_df: DataFrame) -> DataFrame:
    """Find runs of consecutive zero-discharge days, with the discharge the day before and after."""
    discharge_df = _filter_discharge(points_df).withColumns(
        {"before": _value_at_offset(-1), "after": _value_at_offset(1)}
    )
    return (
        with_streak_id(discharge_df.where("value = 0"), SERIES_ID)
        .groupBy(SERIES_ID, "stretch")
        .agg(
            F.expr("min(day) AS start_day"),
            F.expr("max(day) AS end_day"),
            F.expr("int(count(*)) AS spell_days"),
            F.expr("min_by(before, day) AS value_before"),
            F.expr("max_by(after, day) AS value_after"),
        )
        .drop("stretch")
    )


def monthly_dry_status(points_df: DataFrame) -> DataFrame:
    """Compute the `dry_status` of each discharge series independently for each `month`."""
    daily_status_df = _filter_discharge(points_df).select(
        SERIES_ID,
        month_start("day").alias("month"),
        F.expr("day AS last_day"),
        F.expr("value AS last_value"),
        F.expr("int(value = 0) AS dry_days"),
    )
    return dry_status(daily_status_df, "month")


def dry_status(periods_df: DataFrame, *keys: str) -> DataFrame:
    """Merge per-period statuses into each series' latest point and the dry spell ending on it."""
    descending_window = (
        f"OVER (PARTITION BY {', '.join((SERIES_ID, *keys))} ORDER BY last_day DESC)"
    )
    # A period's dry spell belongs to the final spell if every day after the period is dry.
    in_final_spell = f"sum(dry_days) {descending_window} - dry_days = datediff(max(last_day) {descending_window}, last_day)"
    return (
        periods_df.withColumn("reaches_end", F.expr(in_final_spell))
        .groupBy(SERIES_ID, *keys)
        .agg(
            F.expr("max(last_day) AS last_day"),
            F.expr("max_by(last_value, last_day) AS last_value"),
            F.expr("int(sum(dry_days) FILTER (WHERE reaches_end)) AS dry_days"),
        )
        .withColumn(
            "dry_since", F.expr("if(dry_days > 0, last_day - (dry_days - 1), NULL)")
        )
    )


def find_outliers(
    points_df: DataFrame,
    half_window_days: int = 7,
    min_neighbours: int = 9,
    threshold: float = 5.0,
) -> DataFrame:
    """Find points whose absolute robust z-score (rolling median and MAD) exceeds `threshold`."""
    z_score = f"try_divide(value - local_median, {MAD_TO_SIGMA}D * local_mad)"
    return (
        points_df.withColumn(
            "nearby",
            _rolling_aggregate(
                "collect_list(value)", half_window_days, half_window_days
            ),
        )
        .withColumn("neighbours", F.size("nearby"))
        .where(f"neighbours >= {min_neighbours}")
        .withColumn("nearby", F.sort_array("nearby"))
        .withColumn("local_median", sorted_median("nearby"))
        .withColumn(
            "local_mad", pushdown_barrier(_median_absolute_deviation(half_window_days))
        )
        .withColumn("score", F.expr(z_score))
        .where(f"abs(score) > {threshold}")
        .select(
            *READING_KEY, "value", "neighbours", "local_median", "local_mad", "score"
        )
    )


def _median_absolute_deviation(half_window_days: int) -> Column:
    """Return the median absolute deviation of the sorted `nearby` array from its `local_median`.

    No second sort is needed: the k values closest to the median are contiguous, so the k-th
    smallest deviation is the minimum, over all slices of length k, of the slice's largest deviation.
    """

    def get_deviation_at_rank(rank: str) -> str:
        max_deviations = (
            f"if({i} + {rank} < neighbours,"
            f" greatest(local_median - nearby[{i}], nearby[{i} + {rank}] - local_median), NULL)"
            for i in range(half_window_days + 1)
        )
        return f"least({', '.join(max_deviations)})"

    return F.expr(
        f"({get_deviation_at_rank('((neighbours - 1) >> 1)')} + {get_deviation_at_rank('(neighbours >> 1)')}) / 2"
    )


def sigma_clipped_statistics(
    points_df: DataFrame, sigma_threshold: float = 3.0
) -> DataFrame:
    """Compute per-series statistics after sigma clipping until convergence.

    The number of iterations varies by series, so a UDF iterates over each series' collected values
    and the table is shuffled only once.
    """
    schema = (
        "readings bigint, kept_readings bigint, rounds int,"
        " min_value double, max_value double, mean_value double, std_value double"
    )

    @F.pandas_udf(schema)
    def sigma_clip_udf(value_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values, sigma_threshold) for values in value_arrays]
        )

    grouped = points_df.repartition(SERIES_ID).groupBy(SERIES_ID)
    return grouped.agg(sigma_clip_udf(F.collect_list("value")).alias("kept")).select(
        SERIES_ID, "kept.*"
    )


def _sigma_clip(values: np.ndarray, sigma_threshold: float) -> dict:
    inliers, iterations = np.sort(values), 0
    while inliers[0] < inliers[-1]:
        is_outlier = (
            np.abs(inliers - inliers.mean())
            > sigma_threshold * inliers.std(ddof=1) + _CLIP_TOLERANCE
        )
        if not is_outlier.any() or is_outlier.all():
            break
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    has_variance = inliers[0] < inliers[-1]
    return {
        "readings": len(values),
        "kept_readings": len(inliers),
        "rounds": iterations,
        "min_value": inliers[0],
        "max_value": inliers[-1],
        "mean_value": inliers.mean() if has_variance else inliers[0],
        "std_value": (
            inliers.std(ddof=1) if has_variance else 0.0 if len(inliers) > 1 else None
        ),
    }
