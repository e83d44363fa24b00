"""Next-day discharge forecasting from a site's recent history.

A single linear model is shared by all sites. It predicts the day-over-day change in
ln(1 + discharge), a scale on which streams of any size rise and recede similarly.
"""

from datetime import date

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import clamp
from gaugeflow.operators.regression import fit_least_squares, prediction
from gaugeflow.operators.series import day_window
from gaugeflow.schemas import SITE_ID

FEATURES = (
    "rise",
    "fall",
    "above_week_low",
    "below_week_high",
    "above_month_mean",
    "is_flowing",
)

_COEFFICIENT_COLUMNS = ("intercept", *(f"{name}_weight" for name in FEATURES))
_RIDGE_PENALTY = 10.0

# Round coefficients to hide floating-point differences caused by summation order across tasks.
_COEFFICIENT_DIGITS = 8

# Upper bound that keeps the exponential from overflowing a double.
_MAX_LOG_DISCHARGE = 709.0


def build_forecast_features(
    site_days: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build a feature row for each site day with discharge data for both it and the day before.

    Features are computed from earlier days only. Any `passthrough_columns` are kept in the output.
    """

    def lookback_window(max_lag: int, min_lag: int = 1) -> WindowSpec:
        return day_window(SITE_ID).rangeBetween(-max_lag, -min_lag)

    log_scaled = site_days.filter("discharge IS NOT NULL").withColumn(
        "level", F.log1p("discharge")
    )
    history = log_scaled.select(
        SITE_ID,
        "day",
        *passthrough_columns,
        F.max("discharge").over(lookback_window(1)).alias("previous"),
        F.col("discharge").alias("actual"),
        F.max("level").over(lookback_window(2, 2)).alias("earlier"),
        F.min("level").over(lookback_window(7)).alias("week_low"),
        F.max("level").over(lookback_window(7)).alias("week_high"),
        F.avg("level").over(lookback_window(30)).alias("month_mean"),
    )
    return history.filter("previous IS NOT NULL").selectExpr(
        SITE_ID,
        "day",
        *passthrough_columns,
        "previous",
        "actual",
        "greatest(log1p(previous) - earlier, 0) AS rise",
        "least(log1p(previous) - earlier, 0) AS fall",
        "log1p(previous) - week_low AS above_week_low",
        "week_high - log1p(previous) AS below_week_high",
        "log1p(previous) - month_mean AS above_month_mean",
        "double(previous > 0) AS is_flowing",
    )


def train_forecast(features: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit the model on rows before `cutoff_date` and return it as a single row.

    With no training rows, the model predicts no change.
    """
    training = features.filter(F.col("day") < cutoff_date).withColumn(
        "change", F.expr("log1p(actual) - log1p(previous)")
    )
    return fit_least_squares(
        training, [], FEATURES, "change", _RIDGE_PENALTY
    ).selectExpr(
        "fit_rows",
        *(
            f"round(coalesce({c}, 0), {_COEFFICIENT_DIGITS}) AS {c}"
            for c in _COEFFICIENT_COLUMNS
        ),
    )


def forecast(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return the `predicted` discharge for each feature row, clamped to be finite and non-negative."""
    coefficients = model.first()
    scored = features.withColumns(
        {name: F.lit(coefficients[name]) for name in _COEFFICIENT_COLUMNS}
    )
    log_discharge = clamp(
        F.log1p("previous") + prediction(FEATURES), 0.0, _MAX_LOG_DISCHARGE
    )
    return scored.select(
        SITE_ID, "day", "previous", "actual", F.expm1(log_discharge).alias("predicted")
    )


def forecast_next_day(site_days: DataFrame, model: DataFrame) -> DataFrame:
    """Forecast the day after each site's latest day with non-null discharge."""
    is_last = F.lead("day").over(day_window(SITE_ID)).isNull()
    # Copy the last day as a placeholder for the next. This is safe because no feature uses the
    # current day's value.
    extended = (
        site_days.filter("discharge IS NOT NULL")
        .withColumn("is_last", is_last)
        .selectExpr("*", "explode(if(is_last, array(0, 1), array(0))) AS days_ahead")
        .withColumn("day", F.date_add("day", "days_ahead"))
    )
    features = build_forecast_features(extended, "days_ahead").filter("days_ahead = 1")
    return forecast(features, model).drop("actual")
