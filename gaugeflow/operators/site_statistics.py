"""Statistics of daily means per site and parameter, across all of a site's sensors.

The data can be skewed, as one site may have a large share of all sensors, so no step shuffles all
of a site's rows to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.codes import DAILY_MEAN
from gaugeflow.functions.dates import month_index, month_start
from gaugeflow.operators.joins import join_on
from gaugeflow.operators.ordering import SkewSafeWindow
from gaugeflow.operators.revisions import series_points
from gaugeflow.schemas import LOOKUP_KEYS, SITE_ID

_GROUP_KEYS = (SITE_ID, "parameter_code")


def daily_means(typed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the daily mean points that have a non-null site ID and parameter code.

    Filtering happens after version selection, because a revision may change a reading's codes.
    """
    return series_points(typed_df, *LOOKUP_KEYS, *columns).filter(
        f"statistic_id = '{DAILY_MEAN}' AND {SITE_ID} IS NOT NULL AND parameter_code IS NOT NULL"
    )


def latest_readings(
    typed_df: DataFrame, lookback_days: tuple[int, ...] = (30, 60, 90)
) -> DataFrame:
    """Return the latest daily mean, trailing averages up to it, and the share of points below it."""
    points_df = daily_means(typed_df, "id", "unit_of_measure")
    latest_df = (
        points_df.groupBy(*_GROUP_KEYS)
        .agg(F.expr("max(struct(day, id, value, unit_of_measure)) AS newest"))
        .selectExpr(
            *_GROUP_KEYS,
            "newest.day AS latest_day",
            "newest.value AS latest_value",
            "newest.unit_of_measure",
        )
    )
    trailing_means = (
        F.expr(
            f"avg(value) FILTER (WHERE datediff(latest_day, day) < {days}) AS mean_{days}d"
        )
        for days in lookback_days
    )
    return (
        join_on(points_df.select(*_GROUP_KEYS, "day", "value"), latest_df, _GROUP_KEYS)
        .groupBy(*latest_df.columns)
        .agg(
            *trailing_means,
            F.expr("count_if(value < latest_value) / count(*) AS share_below"),
        )
    )


def monthly_statistics(typed_df: DataFrame) -> DataFrame:
    """Compute monthly statistics, along with the mean for the same month of the prior year."""
    stddev_sql = "if(min(value) = max(value) AND count(*) > 1, 0, stddev_samp(value))"
    monthly_df = (
        daily_means(typed_df)
        .groupBy(*_GROUP_KEYS, month_start("day").alias("month"))
        .agg(
            F.expr("count(*) AS readings"),
            # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
            F.expr(
                "bit_count(bit_or(shiftleft(1L, dayofmonth(day)))) AS days_with_data"
            ),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr(f"{stddev_sql} AS std_value"),
        )
    )
    prior_year_window = (
        Window.partitionBy(*_GROUP_KEYS)
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    return monthly_df.withColumn(
        "mean_year_before", F.max("mean_value").over(prior_year_window)
    )


def value_percentiles(
    typed_df: DataFrame, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute exact percentiles with linear interpolation.

    Spark's `percentile` buffers a group's values in one task's memory. To avoid that, the values
    are ranked and an aggregation selects the two on either side of each percentile.
    """
    ranked_df = SkewSafeWindow(_GROUP_KEYS, ["value"]).apply(
        daily_means(typed_df).select(*_GROUP_KEYS, "value"),
        sizes=typed_df.selectExpr(*_GROUP_KEYS, "1 AS count"),
    )

    def interpolate_percentile(percentile: int) -> Column:
        index_x100 = f"(group_size - 1) * {percentile}"
        lower = f"max(value) FILTER (WHERE position = {index_x100} div 100 + 1)"
        upper = f"max(value) FILTER (WHERE position = ({index_x100} + 99) div 100 + 1)"
        interpolated = f"{lower} + ({upper} - {lower}) * ({index_x100} % 100 / 100)"
        return F.expr(f"least({interpolated}, {upper}) AS p{percentile:02d}")

    percentiles_df = ranked_df.groupBy(*_GROUP_KEYS, "group_size").agg(
        *map(interpolate_percentile, percentiles)
    )
    return percentiles_df.withColumnRenamed("group_size", "readings")
