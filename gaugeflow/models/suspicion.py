"""Anomaly scoring for readings, based on regression residuals.

A linear model is fitted per series, using seasonality, the series' surrounding days, the other
parameters at its site, and the same parameter elsewhere in its county as features. A flood that
neighbouring sites also recorded scores low, while an isolated spike or sentinel value scores high.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow import codes
from gaugeflow.functions.dates import seasonal_features
from gaugeflow.functions.numbers import clamp, sorted_median
from gaugeflow.operators.joins import join_on
from gaugeflow.operators.ordering import SkewSafeWindow
from gaugeflow.operators.regression import fit_least_squares, prediction
from gaugeflow.operators.series import MAD_TO_SIGMA, day_window
from gaugeflow.operators.sites import site_counties
from gaugeflow.schemas import READING_KEY, SERIES_ID, SITE_ID
from gaugeflow.session import get_shuffle_partitions
from gaugeflow.sources.folders import materialize

_KINDS = ("discharge", "temperature", "other")
_FEATURES = ("sin", "cos", "nearby", *(f"site_{kind}" for kind in _KINDS), "neighbours")
_RIDGE = 0.5

# Days on either side of a reading to include in the rolling median.
_NEARBY_DAYS = 2

# Normalized levels are clipped to this limit for fitting, so outliers don't distort the model.
_LEVEL_LIMIT = 2.0

# Lower bounds on a series' spread, and on its residual scale in units of that spread.
_MIN_SPREAD = 0.1
_MIN_ERROR = 0.03

# Values are clipped to this magnitude to avoid overflow. They still score as extreme anomalies.
_ABSURD = 1e100

_IS_DISCHARGE = f"parameter_code <=> '{codes.DISCHARGE}'"

# Days per date bucket in the shuffle key, which spreads a large county over many tasks.
_DAYS_PER_BLOCK = 16

# Approximate number of readings in each ranking slice.
READINGS_PER_SLICE = 400_000


def score_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `expected_value` and `score`, the absolute residual over the series' residual scale."""
    # Sorting by reading key makes the columns that are constant per series compress well.
    with_context = _with_context(
        _with_scaling_stats(readings), sites
    ).sortWithinPartitions(*READING_KEY)
    with_median = _with_rolling_median(
        _with_normalized_levels(with_context.repartition(SERIES_ID))
    )
    passthrough_columns = [
        *readings.drop(SERIES_ID).columns,
        "centre",
        "spread",
        "level",
        *_FEATURES,
    ]
    features = with_median.withColumns(seasonal_features("day"))
    models = fit_least_squares(
        features, [SERIES_ID], _FEATURES, "tamed", _RIDGE, carry=passthrough_columns
    )
    residuals = (
        models.selectExpr("*", "inline(members)")
        .withColumn("expected", prediction(_FEATURES))
        .selectExpr(
            *readings.columns,
            "abs(level - expected) AS miss",
            "centre + expected * spread AS guess",
        )
    )
    residual_scale = MAD_TO_SIGMA * F.median("miss").over(Window.partitionBy(SERIES_ID))
    return residuals.select(
        *readings.columns,
        F.expr(
            f"if({_IS_DISCHARGE}, greatest(sinh(guess), 0), guess) AS expected_value"
        ),
        (F.col("miss") / F.greatest(residual_scale, F.lit(_MIN_ERROR))).alias("score"),
    )


def rank_by_anomaly_score(scored: DataFrame) -> DataFrame:
    """Add `suspicion_rank`, a global rank in which 1 is the highest score.

    Ties are broken by series and day. Readings are partitioned into slices of consecutive series,
    and only the counts per score and slice are sorted globally. The cumulative count gives the
    starting rank for a slice's readings with that score.
    """
    rounded = materialize(scored.withColumn("score", F.expr("rint(score * 1e4) / 1e4")))
    sliced = _with_slice(rounded)
    counts = materialize(sliced.groupBy("slice", "score").count())
    start_ranks = SkewSafeWindow([], ["-score", "slice"], weight="count").apply(counts)
    combined = sliced.unionByName(
        start_ranks.select("slice", "score", "position"), allowMissingColumns=True
    )
    tie_window = (
        f"OVER (PARTITION BY slice, score ORDER BY position NULLS LAST, {', '.join(READING_KEY)}"
        " ROWS UNBOUNDED PRECEDING)"
    )
    return (
        combined.repartitionById(get_shuffle_partitions(scored.sparkSession), "slice")
        .withColumn(
            "suspicion_rank",
            F.expr(f"first(position) {tie_window} + count(*) {tie_window} - 2"),
        )
        .filter("position IS NULL")
        .select("suspicion_rank", *scored.columns)
    )


def _with_slice(readings: DataFrame) -> DataFrame:
    """Add `slice`, an index into evenly sized series ranges, by binary search on their bounds."""
    series_counts = materialize(readings.groupBy(SERIES_ID).count())
    positions = SkewSafeWindow([], [SERIES_ID], weight="count").apply(series_counts)
    slice_starts = positions.groupBy(F.expr(f"position div {READINGS_PER_SLICE}")).agg(
        F.min(SERIES_ID)
    )
    bounds = [first_series for _, first_series in sorted(slice_starts.collect())][1:]
    bounds_array = F.lit(bounds)
    sliced = readings.withColumn("slice", F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = F.col("slice") + (1 << bit)
        meets_bound = F.get(bounds_array, candidate - 1) <= F.col(SERIES_ID)
        sliced = sliced.withColumn(
            "slice", F.when(meets_bound, candidate).otherwise(F.col("slice"))
        )
    return sliced


def _transformed_value() -> Column:
    """Return the clipped value, asinh-transformed for discharge, which varies multiplicatively."""
    value = F.expr(f"if({_IS_DISCHARGE}, sign(value) * asinh(abs(value)), value)")
    return clamp(value, -_ABSURD, _ABSURD)


def _with_scaling_stats(readings: DataFrame) -> DataFrame:
    """Add each series' median as `centre` and its interdecile range as `spread`."""
    deciles = F.percentile(_transformed_value(), [0.1, 0.5, 0.9]).over(
        Window.partitionBy(SERIES_ID)
    )
    return readings.withColumn("deciles", deciles).selectExpr(
        *readings.columns,
        "deciles[1] AS centre",
        f"greatest(deciles[2] - deciles[0], {_MIN_SPREAD}D) AS spread",
    )


def _with_normalized_levels(readings: DataFrame) -> DataFrame:
    """Add `level`, the value normalized by `centre` and `spread`, and its clipped copy `tamed`.

    Levels are cheaper to recompute than to shuffle.
    """
    levels = readings.withColumn(
        "level", (_transformed_value() - F.col("centre")) / F.col("spread")
    )
    return levels.withColumn(
        "tamed", clamp(F.col("level"), -_LEVEL_LIMIT, _LEVEL_LIMIT)
    )


def _with_rolling_median(levels: DataFrame) -> DataFrame:
    """Add `nearby`, the rolling median of the series' clipped levels, excluding the current day."""
    window = day_window(SERIES_ID)
    preceding = F.collect_list("tamed").over(window.rangeBetween(-_NEARBY_DAYS, -1))
    following = F.collect_list("tamed").over(window.rangeBetween(1, _NEARBY_DAYS))
    with_nearby = levels.withColumn(
        "nearby", F.sort_array(F.concat(preceding, following))
    )
    return with_nearby.withColumn(
        "nearby", F.coalesce(sorted_median("nearby"), F.lit(0.0))
    )


def _with_context(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the daily mean level of the site's other parameters and of the county's other sites.

    These leave-one-out means subtract the reading's own contribution from a site or county total,
    which avoids a self-join. A site belongs to one county, so a single shuffle by county and date
    bucket serves all of the aggregates.
    """
    partition_key = F.xxhash64(
        "state_name",
        F.coalesce("county_name", SITE_ID, SERIES_ID),
        F.expr(f"unix_date(day) div {_DAYS_PER_BLOCK}"),
    )
    kind_sql = (
        f"CASE WHEN {_IS_DISCHARGE} THEN 'discharge'"
        f" WHEN parameter_code IN {codes.TEMPERATURES} THEN 'temperature' ELSE 'other' END"
    )
    has_keys = f"{SITE_ID} IS NOT NULL AND parameter_code IS NOT NULL"
    sensor_window = (
        f"PARTITION BY block, day, {SITE_ID}, parameter_code ORDER BY {SERIES_ID}"
    )
    unbounded_window = (
        f"{sensor_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    bucketed = join_on(readings, site_counties(sites), [SITE_ID], "left").withColumn(
        "block", partition_key
    )
    contributions = _with_normalized_levels(bucketed.repartition("block")).selectExpr(
        *bucketed.columns,
        f"{kind_sql} AS kind",
        f"avg(if({has_keys}, tamed, NULL)) OVER ({unbounded_window}) AS share",
        # A site's sensors for one parameter are averaged, so only the first row counts in totals.
        f"row_number() OVER ({sensor_window}) = 1 AS is_first",
    )

    def leave_one_out_mean_sql(condition: str, keys: str) -> str:
        agg_suffix = f"(if(is_first AND {condition}, share, NULL)) OVER (PARTITION BY block, day, {keys})"
        total = f"sum{agg_suffix} - if({condition}, share, 0)"
        count = f"count{agg_suffix} - int({condition})"
        return f"coalesce(if({has_keys}, try_divide({total}, {count}), NULL), 0D)"

    site_means = {
        f"site_{k}": leave_one_out_mean_sql(f"kind = '{k}'", SITE_ID) for k in _KINDS
    }
    county_mean = leave_one_out_mean_sql(
        "county_name IS NOT NULL", "state_name, county_name, parameter_code"
    )
    return contributions.withColumns(
        {name: F.expr(mean) for name, mean in site_means.items()}
    ).selectExpr(*readings.columns, *site_means, f"{county_mean} AS neighbours")
