"""Network-wide estimates from fixed-size sketches, so shuffle size is independent of data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.dates import month_start
from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.cleaning import filter_parsed
from gaugeflow.schemas import SERIES_ID, SITE_ID

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# This many counters keep the error in a value's count below 0.1% of the row count.
_MAX_TRACKED_VALUES = 4_000


def _dated_values(typed_df: DataFrame) -> DataFrame:
    return filter_parsed(typed_df.filter("parameter_code IS NOT NULL"), "value", "time")


def approx_distinct_counts(typed_df: DataFrame) -> DataFrame:
    """Estimate distinct site, series and record counts per parameter and month.

    The row with a null month is a rollup of all months, built by merging the monthly sketches.
    """
    source_cols = {
        "approx_sites": SITE_ID,
        "approx_series": SERIES_ID,
        "approx_records": "id",
    }
    monthly_df = (
        _dated_values(typed_df)
        .select(
            "parameter_code",
            month_start("time").alias("month"),
            # Hash first, because HLL sketches ignore empty strings.
            *(
                F.expr(f"nvl2({c}, xxhash64({c}), NULL) AS {name}")
                for name, c in source_cols.items()
            ),
        )
        .groupBy("parameter_code", "month")
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.hll_sketch_agg(name, _REGISTER_BITS).alias(name)
                for name in source_cols
            ),
        )
    )
    group_keys = ["parameter_code", "month"]
    return monthly_df.groupingSets([group_keys, group_keys[:1]], *group_keys).agg(
        F.expr("sum(row_count) AS row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in source_cols
        ),
    )


def seasonal_quantiles(
    typed_df: DataFrame, percentiles: tuple[int, ...] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles per parameter and calendar month, across all years."""
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    quantiles_df = (
        _dated_values(typed_df)
        .filter(is_finite("value"))
        .groupBy("parameter_code", F.month("time").alias("month_of_year"))
        .agg(
            F.expr("count(*) AS readings"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
    )
    return quantiles_df.selectExpr(
        "*", "explode(estimates) AS (percentile, approx_value)"
    ).select(
        "parameter_code", "month_of_year", "percentile", "readings", "approx_value"
    )


def frequent_values(raw_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the raw value strings that occur in at least `min_share` of their parameter's rows.

    The threshold is lowered by 25% so that estimation error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    top_k_sql = f"approx_top_k(value, {round(2 / threshold)}, {max(_MAX_TRACKED_VALUES, round(30 / threshold))})"
    return (
        raw_df.filter("parameter_code IS NOT NULL AND value IS NOT NULL")
        .groupBy("parameter_code")
        .agg(F.expr("count(*) AS parameter_rows"), F.expr(f"{top_k_sql} AS top"))
        .selectExpr("parameter_code", "parameter_rows", "inline(top)")
        .filter(f"count >= {threshold}D * parameter_rows")
        .selectExpr(
            "parameter_code", "item AS value", "parameter_rows", "count AS approx_count"
        )
    )
