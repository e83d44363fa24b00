"""Data profiling of raw observations before cleaning: null and zero counts by column and site.

The profiles describe the observations joined to their sites, but aggregate per site before the
join, so the observations are scanned once and never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import percent_of
from gaugeflow.functions.parsing import parse_number
from gaugeflow.functions.text import normalize_flag
from gaugeflow.operators.cleaning import join_sites
from gaugeflow.operators.joins import join_on
from gaugeflow.operators.ordering import top_rows
from gaugeflow.schemas import SITE_ID, SITE_NAME


def table_overview(raw_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return the position, data type, row count and non-null count of each joined column."""
    raw_columns = raw_df.columns
    site_counts_df = raw_df.groupBy(SITE_ID).agg(
        F.expr("count(*) AS _rows"),
        *(F.expr(f"count(`{c}`) AS `_filled_{c}`") for c in raw_columns),
    )

    def build_profile_expr(position: int, name: str, data_type: str) -> str:
        non_null_count = (
            f"`_filled_{name}`" if name in raw_columns else f"nvl2({name}, _rows, 0)"
        )
        return (
            f"struct('{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,"
            f" coalesce(sum(_rows), 0) AS row_count, coalesce(sum({non_null_count}), 0) AS non_null_count)"
        )

    columns = enumerate(join_sites(raw_df, sites_df).dtypes, start=1)
    profile_exprs = ", ".join(
        build_profile_expr(position, *column) for position, column in columns
    )
    return join_sites(site_counts_df, sites_df).selectExpr(
        f"inline(array({profile_exprs}))"
    )


def profile_nulls(overview_df: DataFrame) -> DataFrame:
    """Rank columns by null count. The `table_overview` input has only one row per column."""
    null_counts_df = overview_df.withColumn(
        "missing_count", F.expr("row_count - non_null_count")
    )
    return null_counts_df.select(
        "column_name",
        "missing_count",
        percent_of("missing_count", "row_count").alias("missing_pct"),
        F.expr(
            "row_number() OVER (ORDER BY missing_count DESC, column_name) AS missing_rank"
        ),
    )


def count_sites(observations_df: DataFrame) -> DataFrame:
    """Return the exact number of distinct site ids in the observations."""
    return observations_df.selectExpr(f"count(DISTINCT {SITE_ID}) AS unique_sites")


def value_counts(typed_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Count rows, non-null values and zeros per site id. `copies` is the site join's fan-out."""
    counts_df = typed_df.groupBy(SITE_ID).agg(
        F.expr("count(*) AS rows"),
        F.expr("count(value) AS numbers"),
        F.expr("count_if(value = 0) AS zeros"),
    )
    fanout_df = sites_df.groupBy(F.expr(f"id AS {SITE_ID}")).agg(
        F.expr("count(*) AS copies")
    )
    return join_on(counts_df, fanout_df, [SITE_ID], "left").fillna(1, ["copies"])


def site_quality(typed_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Compute each site's missing percentage (of all rows) and zero percentage (of non-nulls)."""
    counts_df = value_counts(typed_df, sites_df).filter(f"{SITE_ID} IS NOT NULL")
    return counts_df.selectExpr(
        SITE_ID,
        "rows * copies AS total_rows",
        "numbers * copies AS total_non_null_obs",
        "(rows - numbers) * copies AS missing_value_count",
        "zeros * copies AS zero_value_count",
    ).withColumns(
        {
            "missing_pct": percent_of("missing_value_count", "total_rows"),
            "zero_pct": percent_of("zero_value_count", "total_non_null_obs"),
        }
    )


def top_zero_sites(quality_df: DataFrame, limit: int) -> DataFrame:
    """Return the `site_quality` rows with the most zero values."""
    return top_rows(
        quality_df, [F.desc("zero_value_count"), SITE_ID], limit, "zero_rank"
    )


def preview(downloaded_df: DataFrame, sites_df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows of the joined table in source order."""
    source_order = ["response_id", "feature_index"]
    # The join preserves every observation, so it is safe to apply the limit first.
    joined_df = join_sites(
        downloaded_df.orderBy(*source_order).limit(limit), sites_df, "list_position"
    )
    return top_rows(
        joined_df, [*source_order, "list_position"], limit, "row_no"
    ).select(
        "row_no",
        *source_order,
        "id",
        SITE_ID,
        SITE_NAME,
        "parameter_code",
        "statistic_id",
        "time",
        "value",
    )


def qualifier_breakdown(raw_df: DataFrame) -> DataFrame:
    """Count rows per parameter and qualifier flag. Rows without flags count under a null flag."""
    qualifier_counts_df = raw_df.groupBy("parameter_code", "qualifier").agg(
        F.expr("count(*) AS rows"),
        F.count_if(parse_number(F.col("value")).isNull()).alias("missing"),
    )
    flags = F.filter(
        F.transform("qualifier", lambda flag: normalize_flag(flag)), lambda f: f != ""
    )
    flag_counts_df = (
        qualifier_counts_df.withColumn("flag", F.explode_outer(F.array_distinct(flags)))
        .groupBy("parameter_code", "flag")
        .agg(F.expr("sum(rows) AS row_count"), F.expr("sum(missing) AS missing_values"))
    )
    return join_on(
        flag_counts_df, raw_df.groupBy("parameter_code").count(), ["parameter_code"]
    ).selectExpr(
        "parameter_code",
        "flag",
        "row_count",
        "missing_values",
        "row_count / count AS share",
    )
