"""Water temperature imputation for days that have only discharge.

A seasonal model is fitted per site. Weather causes deviations from that model that last for days,
so gaps are interpolated from the residuals of the nearest measured days before and after. The
residuals decay according to the site's own lag-1 autocorrelation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.codes import PLAUSIBLE_RANGES, TEMPERATURE_CELSIUS
from gaugeflow.functions.dates import seasonal_features
from gaugeflow.functions.numbers import clamp
from gaugeflow.operators.regression import fit_least_squares, prediction
from gaugeflow.schemas import SITE_ID
from gaugeflow.sources.folders import materialize

_SEASONAL_FEATURES = ("sin", "cos")

# Regularization limits extreme extrapolation for sites with only a few months of data.
_RIDGE_PENALTY = 0.5

# Upper bound on the lag-1 autocorrelation of the daily residuals.
_MAX_AUTOCORRELATION = 0.98


def estimate_temperatures(
    site_days: DataFrame, is_holdout: Column, min_days: int = 60
) -> DataFrame:
    """Estimate the temperature on days with discharge where it is missing or held out.

    Held-out temperatures are excluded from all estimation, so rows with the role 'test' show the
    error to expect on rows with the role 'missing'. A site needs at least `min_days` temperatures
    outside the holdout set.
    """
    target = F.when(~is_holdout, F.col("temperature_c")).alias("known")
    df = materialize(
        site_days.select(SITE_ID, "day", "discharge", "temperature_c", target)
    )
    df = df.withColumns(seasonal_features("day"))
    models = fit_least_squares(
        df.filter("known IS NOT NULL"),
        [SITE_ID],
        _SEASONAL_FEATURES,
        "known",
        _RIDGE_PENALTY,
    )
    residuals = (
        df.join(models.filter(f"fit_rows >= {min_days}"), SITE_ID)
        .withColumn("usual", prediction(_SEASONAL_FEATURES))
        .withColumn("departure", F.expr("known - usual"))
    )
    estimate = clamp(F.expr("usual + carried"), *PLAUSIBLE_RANGES[TEMPERATURE_CELSIUS])
    return (
        _interpolate_residuals(residuals)
        .filter("discharge IS NOT NULL")
        .select(
            SITE_ID,
            "day",
            F.expr("nvl2(temperature_c, 'test', 'missing') AS role"),
            "discharge",
            F.col("temperature_c").alias("actual_c"),
            F.round(estimate, 4).alias("estimated_c"),
        )
    )


def _interpolate_residuals(df: DataFrame) -> DataFrame:
    """Return the rows with a null residual (`departure`), adding an interpolated one as `carried`.

    This is the expected value of a first-order autoregressive process between two known points.
    """
    ascending_window = Window.partitionBy(SITE_ID).orderBy("day")
    descending_window = Window.partitionBy(SITE_ID).orderBy(F.desc("day"))
    observed_residual = F.expr("nvl2(departure, struct(day, departure), NULL)")
    with_neighbours = df.withColumns(
        {
            "before": F.last(observed_residual, True).over(
                ascending_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.last(observed_residual, True).over(descending_window),
        }
    )

    def sum_over_adjacent_days(term: str) -> str:
        is_adjacent = "departure IS NOT NULL AND datediff(day, before.day) = 1"
        return f"sum(if({is_adjacent}, {term}, 0)) OVER (PARTITION BY {SITE_ID})"

    sum_products = sum_over_adjacent_days("departure * before.departure")
    sum_squares = sum_over_adjacent_days("before.departure * before.departure")
    autocorrelation = clamp(
        F.expr(f"try_divide({sum_products}, {sum_squares})"), 0.0, _MAX_AUTOCORRELATION
    )
    gaps = with_neighbours.withColumn("persistence", autocorrelation).filter(
        "departure IS NULL"
    )
    return gaps.selectExpr(
        "*",
        "coalesce(pow(persistence, datediff(day, before.day)), 0) AS p",
        "coalesce(pow(persistence, datediff(after.day, day)), 0) AS q",
    ).selectExpr(
        *df.columns,
        "(p * (1 - q * q) * coalesce(before.departure, 0)"
        " + q * (1 - p * p) * coalesce(after.departure, 0)) / (1 - p * p * q * q) AS carried",
    )
