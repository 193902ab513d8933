"""Daily active physician forecast using a drift model with weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecensus.operators.lifecycle import compute_daily_running_totals

_DAYS_PER_WEEK = 7


def forecast_active(
    event_counts: DataFrame, start: date, end: date, lookback_weeks: int
) -> DataFrame:
    """Return the daily ``active_count`` and a ``forecast`` based only on events before ``start``.

    A state's predicted daily change is the recency-weighted mean change for that weekday over the
    last ``lookback_weeks`` weeks. Each day of the week is modelled separately because
    registrations pause at weekends.
    """
    days_back = F.datediff(F.lit(start), "event_date")
    is_history = days_back > 0
    weight = F.greatest(
        F.lit(lookback_weeks + 1) - F.ceil(days_back / _DAYS_PER_WEEK), F.lit(0)
    )
    weighted_change = {
        f"weekday_{weekday}": F.when(
            is_history & (F.pmod(-days_back, F.lit(_DAYS_PER_WEEK)) == weekday),
            weight * F.col("net_change"),
        )
        for weekday in range(_DAYS_PER_WEEK)
    }
    series = compute_daily_running_totals(
        event_counts,
        start,
        end,
        active_count=F.col("net_change"),
        opening=F.when(is_history, F.col("net_change")),
        history=F.when(is_history, F.col("event_count")),
        **weighted_change,
    )
    daily_change = F.array(*weighted_change)[
        F.datediff("day", F.lit(start)) % _DAYS_PER_WEEK
    ]
    drift = F.sum(daily_change).over(Window.partitionBy("state").orderBy("day"))
    forecast = F.col("opening") + drift / sum(range(lookback_weeks + 1))
    return series.where(F.col("history") > 0).select(
        "state", "day", "active_count", forecast.alias("forecast")
    )
