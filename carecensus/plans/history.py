"""Jobs that apply the update feed to the snapshot and derive provider history.

A provider's current record is the full row of its latest update by ``(changed_at, update_id)``,
falling back to its snapshot row. Out-of-order and duplicate delivery does not affect the results.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carecensus.defaults import (
    FEED_END,
    REPORT_STATES,
    SERIES_END,
    SERIES_START,
    SNAPSHOT_DAY,
)
from carecensus.operators import cohorts, history, lifecycle
from carecensus.plans.inputs import read_tables
from carecensus.schema import (
    CODE_COLUMNS,
    DATE_COLUMNS,
    PROVIDER_FIELDS,
    REPORTED_COLUMNS,
)
from carecensus.sources.output import Output
from carecensus.streaming import counts
from carecensus.streaming.live_count import IncrementalCount
from carecensus.streaming.registry import StoredRegistry, split_by_arrival_time


def registry_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
    compact: bool = False,
) -> DataFrame:
    """Upsert the update feed into a stored registry seeded from the snapshot.

    Batches are merged in arrival order. To resume a stopped run, reuse the same ``output_dir``.
    ``compact`` also exports the final ``registry`` as a single table. Returns the stored registry.
    """
    providers, updates = _read_snapshot_and_updates(spark, data_dir)
    registry = StoredRegistry(Output.for_job(spark, "registry_upsert", output_dir))
    registry.seed(providers)
    for batch in split_by_arrival_time(updates, batches):
        registry.merge(batch)
    if compact:
        registry.table.export()
    return registry.read()


def practice_sizes_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Incrementally refresh a stored table of practice sizes from the update feed.

    Each run reads only the feed files not yet processed for its ``output_dir``, and the result
    matches a full recount. ``compact`` also exports it as a single table, ``counts``. Returns the
    practices that have opened, closed or changed size since the snapshot.
    """
    output = Output.for_job(spark, "practice_sizes_refresh", output_dir)
    sizes = IncrementalCount(output, counts.practice_sizes())
    changes = sizes.follow_feed(data_dir)
    if compact:
        sizes.counts.export()
    return changes.withColumnsRenamed({"old": "old_size", "new": "new_size"})


def registry_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = FEED_END,
    known_by: date | None = None,
    snapshot_day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Rebuild the registry as of the end of ``day``, to reproduce that day's reports.

    A later ``known_by`` also includes late-arriving changes that were made by ``day``.
    Neither date may precede ``snapshot_day``, since the snapshot contains no earlier history.
    """
    if min(day, known_by or day) < snapshot_day:
        raise ValueError(
            f"The registry is known only from its snapshot of {snapshot_day} on."
        )
    providers, updates = _read_snapshot_and_updates(spark, data_dir)
    known_updates = history.updates_as_of(updates, day, known_by or day)
    return history.current_records(providers, known_updates, PROVIDER_FIELDS)


def daily_series_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
) -> DataFrame:
    """Measure how much later updates revise the daily series reported from the snapshot.

    Address changes, blanked records and backdated dates all change historical counts, so the
    revisions indicate the series' margin of error.
    """
    providers, updates = _read_snapshot_and_updates(spark, data_dir)
    current = history.current_records(
        providers, updates, ["state", *DATE_COLUMNS, *CODE_COLUMNS]
    )
    reported, revised = (
        lifecycle.count_events(
            cohorts.filter_by_states(cohorts.physicians(registry), states)
        )
        for registry in (providers, current)
    )
    return lifecycle.compare_daily_active(reported, revised, start, end)


def registry_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses, dates and codes that differ between snapshot and current registry."""
    return history.build_change_log(
        *_read_snapshot_and_updates(spark, data_dir), REPORTED_COLUMNS
    )


def provider_address_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each provider's practice address history with validity periods (SCD Type 2).

    Periods use event time rather than arrival time, so a run that includes a late-arriving
    update corrects the adjacent periods. An unbounded start or end is null.
    """
    periods = history.address_history(*_read_snapshot_and_updates(spark, data_dir))
    output = Output.for_job(spark, "provider_address_history", output_dir)
    return output.publish(address_history=periods)["address_history"]


def inactive_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each provider's inactive periods, including those not visible in a single snapshot."""
    return history.inactive_periods(*_read_snapshot_and_updates(spark, data_dir))


def physician_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physician moves between states."""
    return history.state_moves(*_read_snapshot_and_updates(spark, data_dir))


def _read_snapshot_and_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "providers", "provider_updates")
