"""Enumeration, deactivation and reactivation events, and the daily counts derived from them.

Each of a provider's three dates is an independent event. Event order isn't validated, so totals
can be negative on bad data. They are not clamped, so that the problem stays visible.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.functions.dates import (
    check_window,
    date_range,
    is_malformed,
    parse_date,
)
from carecensus.operators.series import compute_running_totals, fill_calendar
from carecensus.schema import DATE_COLUMNS

# Change in the active count per event type. Each event's date is in the <event_type>_date column.
EVENT_DELTAS = {"enumeration": 1, "deactivation": -1, "reactivation": 1}


def with_typed_dates(providers: DataFrame) -> DataFrame:
    """Parse the three date columns in place and count parse failures in ``malformed_dates``."""
    parsed_dates = {column: parse_date(column) for column in DATE_COLUMNS}
    malformed_count = sum(
        is_malformed(F.col(column), parsed).cast("int")
        for column, parsed in parsed_dates.items()
    )
    return providers.withColumns({**parsed_dates, "malformed_dates": malformed_count})


def event_slots() -> Column:
    """Return the three dates as an array of ``(event_type, event_date, delta, date_text)``."""
    slots = (
        F.struct(
            F.lit(event_type).alias("event_type"),
            parse_date(f"{event_type}_date").alias("event_date"),
            F.lit(delta).cast("long").alias("delta"),
            F.col(f"{event_type}_date").alias("date_text"),
        )
        for event_type, delta in EVENT_DELTAS.items()
    )
    return F.array(*slots)


def explode_event_slots(providers: DataFrame) -> DataFrame:
    """Explode :func:`event_slots` into one row per slot, including those with null dates."""
    return providers.select("*", F.inline(event_slots()))


def extract_events(providers: DataFrame) -> DataFrame:
    """Return the rows from :func:`explode_event_slots` with a non-null ``event_date``."""
    return (
        explode_event_slots(providers)
        .where(F.col("event_date").isNotNull())
        .drop("date_text")
    )


def count_events(providers: DataFrame) -> DataFrame:
    """Return ``event_count`` and ``net_change`` per state, event type and day.

    Unparseable dates are also counted, with a null ``event_date`` and their ``malformed_text``, so
    one registry scan produces both the time series and the malformed-date report.
    """
    date_text = F.col("date_text")
    event_date = F.col("event_date")
    return (
        explode_event_slots(providers)
        .where(date_text != "")
        .groupBy(
            "state",
            "event_type",
            event_date,
            F.when(event_date.isNull(), date_text).alias("malformed_text"),
        )
        .agg(F.count("*").alias("event_count"), F.sum("delta").alias("net_change"))
    )


def malformed_date_counts(event_counts: DataFrame) -> DataFrame:
    """Return the unparseable dates from :func:`count_events` with their ``provider_count``."""
    return (
        event_counts.where(F.col("malformed_text").isNotNull())
        .groupBy("event_type", "malformed_text")
        .agg(F.sum("event_count").alias("provider_count"))
    )


def _counts_by_event_type(condition: Column) -> list[Column]:
    count = F.when(condition, F.col("event_count")).otherwise(0)
    return [
        F.sum(F.when(F.col("event_type") == event_type, count).otherwise(0)).alias(
            f"{event_type}s"
        )
        for event_type in EVENT_DELTAS
    ]


def _net_change() -> Column:
    return sum(
        delta * F.col(f"{event_type}s") for event_type, delta in EVENT_DELTAS.items()
    )


def opening_balance(event_counts: DataFrame, start: date, end: date) -> DataFrame:
    """Return event counts and net total before ``start`` for each state with events by ``end``."""
    check_window(start, end)
    return (
        event_counts.where(F.col("event_date") <= end)
        .groupBy("state")
        .agg(*_counts_by_event_type(F.col("event_date") < start))
        .withColumn("opening_count", _net_change())
    )


def count_daily_events(event_counts: DataFrame, start: date, end: date) -> DataFrame:
    """Return per-state counts by event type and net change for each day in range with events."""
    check_window(start, end)
    return (
        event_counts.where(F.col("event_date").between(start, end))
        .groupBy("state", F.col("event_date").alias("day"))
        .agg(*_counts_by_event_type(F.lit(True)))
        .withColumn("net_change", _net_change())
    )


def compute_daily_running_totals(
    events: DataFrame, start: date, end: date, **metrics: Column
) -> DataFrame:
    """Return each metric's running total per state and day, including events before ``start``."""
    day = F.greatest("event_date", F.lit(start)).alias("day")
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    deltas = events.where(F.col("event_date") <= end).select("state", day, *metric_cols)
    series = fill_calendar(deltas, "state", "day", date_range(start, end))
    return compute_running_totals(series, "state", "day", list(metrics))


def count_daily_active(event_counts: DataFrame, start: date, end: date) -> DataFrame:
    """Return ``(state, day, active_count)`` for each state with an event on or before ``end``."""
    return compute_daily_running_totals(
        event_counts, start, end, active_count=F.col("net_change")
    )


def count_daily_active_from_enumerations(
    event_counts: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute :func:`count_daily_active` using only enumerations for the opening balance.

    Only states with an enumeration or a deactivation before ``start`` are included.
    """
    is_before_start = F.col("event_date") < start
    event_type = F.col("event_type")
    series = compute_daily_running_totals(
        event_counts,
        start,
        end,
        active_count=F.when(
            ~is_before_start | (event_type == "enumeration"), F.col("net_change")
        ),
        openers=F.when(
            is_before_start & (event_type != "reactivation"), F.col("event_count")
        ),
    )
    return series.where(F.col("openers") > 0).drop("openers")


def compare_daily_active(
    original: DataFrame, revised: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute :func:`count_daily_active` for two sets of event counts, and their difference."""
    series = compute_daily_running_totals(
        original.unionByName(
            revised.withColumnRenamed("net_change", "now"), allowMissingColumns=True
        ),
        start,
        end,
        reported_count=F.col("net_change"),
        revised_count=F.col("now"),
    )
    return series.withColumn(
        "revision", F.col("revised_count") - F.col("reported_count")
    )


def is_active_on(as_of: Column) -> Column:
    """Check if a provider's event deltas through ``as_of`` sum above 0. Requires parsed dates."""
    deltas = (
        F.when(F.col(f"{event_type}_date") <= as_of, delta).otherwise(0)
        for event_type, delta in EVENT_DELTAS.items()
    )
    return sum(deltas) > 0


def filter_active_on(providers: DataFrame, as_of: date) -> DataFrame:
    """Return providers active on ``as_of``.

    Adds ``active_since``, the latest activation on or before that date.
    """
    activations = (
        F.col(f"{event_type}_date")
        for event_type, delta in EVENT_DELTAS.items()
        if delta > 0
    )
    active_since = F.greatest(
        *(F.when(activation <= as_of, activation) for activation in activations)
    )
    active_providers = with_typed_dates(providers).where(is_active_on(F.lit(as_of)))
    return active_providers.withColumn("active_since", active_since)
