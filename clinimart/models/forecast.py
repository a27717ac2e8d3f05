"""Short-term forecasting of daily consultation volume."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from clinimart.arguments import validate_range
from clinimart.functions.measures import zero_if_null
from clinimart.operators.totals import stack

LEVEL_WEEKS = 8
PROFILE_WEEKS = 52
MAX_HORIZON_DAYS = 366


def forecast_daily_volume(
    trend: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily volume from ``start_date``, using only earlier dates in the trend mart.

    The forecast is the mean weekly volume of the last eight weeks, multiplied by each weekday's
    share of the last year. Volume drifts, but weekly seasonality is stable, and a full year gives
    a much less noisy estimate of it. The baseline is each weekday's mean over the last eight weeks.
    ``actual_count`` is the mart's count for the date, or 0 if missing.
    """
    end_date = start_date + timedelta(
        validate_range("days", horizon_days, 1, MAX_HORIZON_DAYS) - 1
    )
    history_start = start_date - timedelta(weeks=PROFILE_WEEKS)
    day = col("consultation_date")
    horizon = trend.sparkSession.range(1, numPartitions=1).select(
        explode(sequence(lit(start_date), lit(end_date))).alias("consultation_date")
    )
    # The window input is small: one row per day for at most two years.
    daily_counts = (
        stack([horizon, trend.filter(day.between(history_start, end_date))])
        .groupBy(day)
        .agg(zero_if_null(F.sum("consultation_count")).alias("actual_count"))
    )
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(weekday(day))

    def sum_trailing_weeks(weeks: int) -> Column:
        in_lookback = day.between(
            start_date - timedelta(weeks=weeks), start_date - timedelta(1)
        )
        return F.sum(when(in_lookback, col("actual_count")).otherwise(0))

    recent_sum = sum_trailing_weeks(LEVEL_WEEKS)
    yearly_sum = sum_trailing_weeks(PROFILE_WEEKS)
    weekday_share = zero_if_null(
        try_divide(yearly_sum.over(weekday_window), yearly_sum.over(global_window))
    )
    return daily_counts.select(
        day.alias("forecast_date"),
        "actual_count",
        (recent_sum.over(weekday_window) / LEVEL_WEEKS).alias("baseline_count"),
        (recent_sum.over(global_window) / LEVEL_WEEKS * weekday_share).alias(
            "predicted_count"
        ),
    ).filter(col("forecast_date") >= start_date)


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline."""
    actual = col("actual_count")
    return forecast.agg(
        avg(F.abs(col("predicted_count") - actual)).alias("model_error"),
        avg(F.abs(col("baseline_count") - actual)).alias("baseline_error"),
    )
