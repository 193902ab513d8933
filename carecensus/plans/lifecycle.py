"""Physician workforce time series, derived from the snapshot's three lifecycle dates.

Enumerations and reactivations have a delta of +1 and deactivations -1. Values that aren't valid
month/day/year dates are treated as null.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carecensus.defaults import (
    REGISTRY_START,
    REPORT_STATES,
    SERIES_END,
    SERIES_START,
    SNAPSHOT_DAY,
)
from carecensus.operators import lifecycle, trends
from carecensus.plans.inputs import read_physicians, read_physicians_and_taxonomy
from carecensus.schema import DATE_COLUMNS
from carecensus.sources.problems import MALFORMED_DATES, raise_on_problems
from carecensus.sources.tables import read_table


def lifecycle_dates(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse each provider's date strings and count the malformed values.

    With ``strict``, a malformed date fails the job.
    """
    providers = read_table(spark, data_dir, "providers")
    if strict:
        raise_on_problems(
            MALFORMED_DATES,
            lifecycle.malformed_date_counts(lifecycle.count_events(providers)),
        )
    return lifecycle.with_typed_dates(providers).select(
        "npi", *DATE_COLUMNS, "malformed_dates"
    )


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each physician's enumeration, deactivation and reactivation events with deltas."""
    events = lifecycle.extract_events(read_physicians(spark, data_dir))
    return events.select("npi", "state", "event_type", "event_date", "delta")


def opening_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
) -> DataFrame:
    """Break down each state's physician count at the start of the daily series by event type."""
    events = lifecycle.count_events(read_physicians(spark, data_dir, states))
    return lifecycle.opening_balance(events, start, end)


def daily_event_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
) -> DataFrame:
    """Count each day's enumerations, deactivations and reactivations, with the net change."""
    events = lifecycle.count_events(read_physicians(spark, data_dir, states))
    return lifecycle.count_daily_events(events, start, end)


def daily_active_physicians_enumerated(
    spark: SparkSession,
    data_dir: str,
    *,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
) -> DataFrame:
    """Build the daily series using only prior enumerations as the opening balance.

    This overcounts by including physicians deactivated before the window. It exists for
    comparison with historical reports that computed the opening balance this way.
    """
    events = lifecycle.count_events(read_physicians(spark, data_dir, states))
    return lifecycle.count_daily_active_from_enumerations(events, start, end)


def active_physicians_as_of(
    spark: SparkSession, data_dir: str, *, day: date = SERIES_END
) -> DataFrame:
    """List the physicians active on ``day``, with the date each last became active."""
    active = lifecycle.filter_active_on(read_physicians(spark, data_dir), day)
    return active.select("npi", "state", "active_since")


def daily_practice_size_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
) -> DataFrame:
    """Count practices by state, day and size band, based on the physicians active that day."""
    return trends.compute_daily_size_distribution(
        read_physicians(spark, data_dir), states, start, end
    )


def practice_lifespans(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = REGISTRY_START,
    end: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Derive each practice's opening date, closing date and peak size from its active physicians.

    ``closed_on`` is null while any physician is active. Physicians are attributed to their
    snapshot address.
    """
    return trends.compute_practice_lifespans(
        read_physicians(spark, data_dir), start, end
    )


def monthly_active_by_classification(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = REGISTRY_START,
    end: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Count active physicians by classification and month."""
    physicians, taxonomy = read_physicians_and_taxonomy(spark, data_dir)
    return trends.count_monthly_active_by_classification(
        physicians, taxonomy, start, end
    )


def physician_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    states: Sequence[str] = REPORT_STATES,
    as_of: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Estimate how long physicians stay registered, as a Kaplan-Meier survival curve per state."""
    return trends.compute_survival_curves(
        read_physicians(spark, data_dir, states), as_of
    )


def daily_event_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = 28,
    factor: int = 5,
    min_events: int = 3,
) -> DataFrame:
    """Detect spikes in event counts, such as bulk deactivations that distort the daily series."""
    events = lifecycle.count_events(read_physicians(spark, data_dir))
    return trends.detect_event_spikes(events, lookback_days, factor, min_events)
