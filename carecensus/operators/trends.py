"""Physician workforce trends over time.

Every window here runs over daily aggregates, so its partition size is bounded by the number of
days rather than the number of physicians.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecensus.functions.addresses import SIZE_BANDS, size_band
from carecensus.functions.arrays import distinct_non_null
from carecensus.functions.dates import month_range
from carecensus.operators.cohorts import filter_by_states
from carecensus.operators.lifecycle import (
    compute_daily_running_totals,
    explode_event_slots,
    is_active_on,
    with_typed_dates,
)
from carecensus.operators.series import compute_running_totals, fill_calendar
from carecensus.operators.taxonomy import explode_non_null_classifications, with_codes
from carecensus.schema import ADDRESS_COLUMNS, DATE_COLUMNS


def compute_practice_size_changes(
    physicians: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the net ``change`` in active physicians and new ``size`` per practice and event date.

    Physicians already active at ``start`` count as joining on that day. Each physician has at most
    three status changes, so neither physicians nor practices are expanded to one row per day.
    """
    day = F.col("event_date")
    was_active = (day > start) & is_active_on(F.date_sub(day, 1))
    candidate_dates = distinct_non_null(F.array(F.lit(start), *DATE_COLUMNS))
    cumulative_window = Window.partitionBy(*ADDRESS_COLUMNS).orderBy(day)
    return (
        with_typed_dates(physicians)
        .withColumn("event_date", F.explode(candidate_dates))
        .withColumn("change", is_active_on(day).cast("int") - was_active.cast("int"))
        .where(day.between(start, end) & (F.col("change") != 0))
        .groupBy(*ADDRESS_COLUMNS, day)
        .agg(F.sum("change").alias("change"))
        .withColumn("size", F.sum("change").over(cumulative_window))
    )


def compute_practice_lifespans(
    physicians: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each practice's ``opened_on``, ``closed_on``, ``peak_size`` and ``final_size``."""
    final_size = F.sum("change")
    return (
        compute_practice_size_changes(physicians, start, end)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            F.min("event_date").alias("opened_on"),
            F.when(final_size == 0, F.max("event_date")).alias("closed_on"),
            F.max("size").alias("peak_size"),
            final_size.alias("final_size"),
        )
    )


def compute_daily_size_distribution(
    physicians: DataFrame, states: Sequence[str], start: date, end: date
) -> DataFrame:
    """Count practices per state, day and size band, based on the physicians active that day."""
    band_transitions = compute_practice_size_changes(
        filter_by_states(physicians, states), start, end
    ).select(
        "state",
        "event_date",
        size_band(F.col("size") - F.col("change")).alias("left"),
        size_band(F.col("size")).alias("entered"),
    )
    state_seed_rows = physicians.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(states))).alias("state"), F.lit(start).alias("event_date")
    )

    def compute_band_delta(band: str) -> Column:
        entered, exited = (
            F.col(column).eqNullSafe(band).cast("int") for column in ("entered", "left")
        )
        return entered - exited

    series = compute_daily_running_totals(
        band_transitions.unionByName(state_seed_rows, allowMissingColumns=True),
        start,
        end,
        **{band: compute_band_delta(band) for band in SIZE_BANDS},
    )
    active_practices = sum(F.col(band) for band in SIZE_BANDS).alias("active_practices")
    return series.select("state", "day", active_practices, *SIZE_BANDS)


def count_monthly_active_by_classification(
    physicians: DataFrame, taxonomy: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the ``net_change`` and month-end ``active_count`` per classification and month."""
    first_month = F.lit(start.replace(day=1))
    month = F.trunc("event_date", "month")
    changes = explode_event_slots(
        explode_non_null_classifications(with_codes(physicians), taxonomy)
    ).select(
        "classification",
        F.when(month <= end, F.greatest(month, first_month)).alias("month_start"),
        F.when(month >= first_month, F.col("delta")).alias("net_change"),
        F.col("delta").alias("active_count"),
    )
    series = fill_calendar(
        changes, "classification", "month_start", month_range(start, end)
    )
    return compute_running_totals(
        series, "classification", "month_start", ["active_count"]
    )


def compute_survival_curves(physicians: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of staying registered for ``duration_days``, per state.

    Physicians not deactivated by ``as_of`` are censored at that date. Reactivations are ignored.
    """
    enumeration_date = F.col("enumeration_date")
    deactivation_date = F.col("deactivation_date")
    duration = F.datediff(F.least(deactivation_date, F.lit(as_of)), enumeration_date)
    state_window = Window.partitionBy("state")
    return (
        with_typed_dates(physicians)
        .groupBy("state", duration.alias("duration_days"))
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(deactivation_date <= as_of).alias("deactivated"),
        )
        .withColumn(
            "at_risk",
            F.sum("leaving").over(state_window.orderBy(F.desc("duration_days"))),
        )
        .where((F.col("duration_days") >= 0) & (F.col("deactivated") > 0))
        .select(
            "state",
            "duration_days",
            "at_risk",
            "deactivated",
            F.product(1 - F.col("deactivated") / F.col("at_risk"))
            .over(state_window.orderBy("duration_days"))
            .alias("survival"),
        )
    )


def detect_event_spikes(
    event_counts: DataFrame, lookback_days: int, factor: int, min_events: int
) -> DataFrame:
    """Return the days whose ``event_count`` exceeds ``factor`` times the trailing daily mean."""
    lookback_window = (
        Window.partitionBy("state", "event_type")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    count = F.col("event_count")
    return (
        event_counts.where(F.col("event_date").isNotNull())
        .select("state", "event_type", F.col("event_date").alias("day"), count)
        .withColumn(
            "prior_count", F.coalesce(F.sum(count).over(lookback_window), F.lit(0))
        )
        .where(
            (count >= min_events)
            & (lookback_days * count > factor * F.col("prior_count"))
        )
    )
