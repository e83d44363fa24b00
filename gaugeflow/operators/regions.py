"""Regional aggregations: the standard rollup and statistics for user-requested selections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.codes import TRAILING_DAYS
from gaugeflow.functions.dates import subtract_days, month_index, to_utc_ntz
from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators.cleaning import Lookups, add_labels, filter_parsed
from gaugeflow.operators.joins import join_on
from gaugeflow.operators.ordering import SkewSafeWindow
from gaugeflow.schemas import LOOKUP_KEYS, SITE_ID
from gaugeflow.sources.folders import materialize

_COUNTY_PARAMETER_KEYS = ("parameter_code", "state_name", "county_name")

# A lookback this long covers every parseable timestamp; a longer one would overflow.
_MAX_PERIOD_DAYS = 4_000_000

# Requests for the same county and parameter are salted into buckets of about this size.
REQUESTS_PER_TASK = 5_000


def _partial_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS obs"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("sum(value) AS total"),
    ]


def _merge_aggregates() -> list[Column]:
    return [
        F.expr("sum(obs) AS obs"),
        F.expr("min(min_value) AS min_value"),
        F.expr("max(max_value) AS max_value"),
        F.expr("sum(total) AS total"),
    ]


def regional_rollup(measurements_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate each parameter's finite values by county, by state and overall."""
    site_stats_df = (
        measurements_df.filter(is_finite("value") & F.isnotnull("parameter_code"))
        .groupBy(*LOOKUP_KEYS)
        .agg(*_partial_aggregates(), F.expr("count_if(value = 0) AS zero_obs"))
    )
    grouped = add_labels(site_stats_df, lookups).groupingSets(
        [
            _COUNTY_PARAMETER_KEYS,
            _COUNTY_PARAMETER_KEYS[:2],
            _COUNTY_PARAMETER_KEYS[:1],
        ],
        *_COUNTY_PARAMETER_KEYS,
    )
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END"
    )
    return grouped.agg(
        *_merge_aggregates(),
        F.expr(f"{level_expr} AS level"),
        F.expr(f"count(DISTINCT {SITE_ID}) AS sites"),
        F.expr("sum(zero_obs) AS zero_obs"),
    ).selectExpr(
        "parameter_code",
        "level",
        "state_name",
        "county_name",
        "obs",
        "sites",
        "zero_obs",
        "min_value",
        "max_value",
        "total / obs AS mean_value",
    )


def compute_selection_stats(requests_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Compute county statistics over a trailing window for each request and parameter code.

    Requests join to the pre-aggregated `_build_timeline` output rather than to observations or
    sites, and only on the months they span. The cost per request is thus independent of county size.
    """
    window_days = F.expr(
        f"least(coalesce(window_days, {TRAILING_DAYS}), {_MAX_PERIOD_DAYS})"
    )
    window_end = to_utc_ntz("requested_at")
    selections_df = requests_df.select(
        "request_id",
        F.expr(
            "explode(array_distinct(array_compact(requested_codes))) AS parameter_code"
        ),
        "state_name",
        "county_name",
        F.when(window_days >= 0, subtract_days(window_end, window_days)).alias("since"),
        window_end.alias("until"),
    )
    valid_selections_df = selections_df.dropna()
    request_bounds_df = valid_selections_df.groupBy(*_COUNTY_PARAMETER_KEYS).agg(
        F.expr("min(since) AS earliest"),
        F.expr("max(until) AS latest"),
        F.expr(f"ceil(count(*) / {REQUESTS_PER_TASK}) AS portions"),
    )
    observations_df = join_on(
        filter_parsed(cleaned_df.filter(is_finite("value")), "time"),
        request_bounds_df,
        _COUNTY_PARAMETER_KEYS,
    )
    timeline_df = _build_timeline(
        observations_df.filter("time BETWEEN earliest AND latest")
    )

    month_bounds_df = timeline_df.groupBy(*_COUNTY_PARAMETER_KEYS, "portions").agg(
        F.expr("min(month) AS first_month"), F.expr("max(month) AS last_month")
    )
    start_month = F.greatest(month_index("since"), "first_month")
    end_month = F.least(month_index("until"), "last_month")
    salted_requests_df = join_on(
        valid_selections_df, month_bounds_df, _COUNTY_PARAMETER_KEYS
    ).select(
        *valid_selections_df.columns,
        F.explode(
            F.when(start_month <= end_month, F.sequence(start_month, end_month))
        ).alias("month"),
        F.expr("pmod(xxhash64(request_id), portions) AS portion"),
    )
    replicated_timeline_df = timeline_df.withColumn(
        "portion", F.expr("explode(sequence(0L, portions - 1))")
    )
    stats_df = (
        salted_requests_df.join(
            replicated_timeline_df, [*_COUNTY_PARAMETER_KEYS, "month", "portion"]
        )
        .filter("time BETWEEN since AND until")
        .groupBy("request_id", "parameter_code")
        .agg(
            *_merge_aggregates(),
            F.expr("sum(if(previous_time >= since, 0, sites)) AS sites"),
            F.expr("max(time) AS recent_time"),
        )
    )
    return selections_df.join(
        stats_df, ["request_id", "parameter_code"], "left"
    ).selectExpr(
        "request_id",
        "parameter_code",
        "coalesce(obs, 0) AS obs",
        "coalesce(sites, 0) AS sites",
        "min_value",
        "max_value",
        "total / obs AS mean_value",
        "recent_time",
    )


def _build_timeline(observations_df: DataFrame) -> DataFrame:
    """Pre-aggregate by county, parameter, time and each site's previous observation time.

    Grouping by `previous_time` makes distinct site counts additive: a site that reports within a
    period has exactly one time there whose `previous_time` is null or before the period's start.
    """
    site_stats_df = materialize(
        observations_df.groupBy(
            *_COUNTY_PARAMETER_KEYS, "portions", SITE_ID, "time"
        ).agg(*_partial_aggregates())
    )
    return materialize(
        SkewSafeWindow([*_COUNTY_PARAMETER_KEYS, SITE_ID], ["time"], ["time"])
        .apply(site_stats_df)
        .groupBy(
            *_COUNTY_PARAMETER_KEYS,
            "portions",
            month_index("time").alias("month"),
            "time",
            "previous_time",
        )
        .agg(*_merge_aggregates(), F.expr(f"count({SITE_ID}) AS sites"))
    )
