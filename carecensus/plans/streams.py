"""Streaming jobs over the provider update feed and registry deliveries.

Each job processes the available files, ``files_per_batch`` at a time or all in one micro-batch,
and returns the stored result. Rerun it with the same ``output_dir`` to process new files or to
resume after an interruption, without data loss or double counting.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carecensus.defaults import FEED_END, REPORT_STATES, SERIES_START
from carecensus.operators.deactivations import reported_dates
from carecensus.schema import DATE_COLUMNS
from carecensus.sources import csv_lines
from carecensus.sources.deliveries import DeliveryStore
from carecensus.sources.output import Output
from carecensus.sources.tables import read_table, stream_table
from carecensus.sources.workspace import materialize
from carecensus.streaming import counts, feed
from carecensus.streaming.live_count import IncrementalCount
from carecensus.streaming.runner import process_available, upsert_available


def stream_registry_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each new registry CSV file exactly once and return the ledger of per-file line counts.

    Reads CSV files from ``landing_dir`` if given, otherwise the lines table in ``data_dir``. That
    table is always processed in one micro-batch, because a CSV file may span several Parquet files.
    """
    output = Output.for_job(spark, "stream_registry_ingest", output_dir)
    delivery_store = DeliveryStore(output)
    if landing_dir:
        lines_df = csv_lines.stream_files(spark, landing_dir, files_per_batch)
        process_available(
            lines_df, output, lambda df: delivery_store.load(csv_lines.number_lines(df))
        )
    else:
        process_available(
            stream_table(spark, data_dir, "registry_lines"), output, delivery_store.load
        )
    return delivery_store.ledger()


def stream_psychologists_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the psychologist count per state and flag the top state."""
    output = Output.for_job(spark, "stream_psychologists_by_state", output_dir)
    return IncrementalCount(output, counts.define_psychologist_count()).follow_feed(
        data_dir, files_per_batch
    )


def stream_top_classification(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the most common physician classification per state."""
    output = Output.for_job(spark, "stream_top_classification", output_dir)
    definition = counts.top_classification(read_table(spark, data_dir, "taxonomy"))
    return IncrementalCount(output, definition).follow_feed(data_dir, files_per_batch)


def stream_practice_size_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    states: Sequence[str] = REPORT_STATES,
) -> DataFrame:
    """Incrementally update the practice size distribution as physicians join, move and leave."""
    output = Output.for_job(spark, "stream_practice_size_distribution", output_dir)
    definition = counts.define_size_distribution(states)
    return IncrementalCount(output, definition).follow_feed(data_dir, files_per_batch)


def stream_daily_active_physicians(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = FEED_END,
) -> DataFrame:
    """Incrementally update daily active physician counts from new and backdated updates."""
    output = Output.for_job(spark, "stream_daily_active_physicians", output_dir)
    definition = counts.define_daily_active_count(states, start, end)
    return IncrementalCount(output, definition).follow_feed(data_dir, files_per_batch)


def stream_update_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window_days: int = 7,
    late_hours: int = 24,
) -> DataFrame:
    """Count updates and late arrivals per state over sliding windows of ``window_days`` days."""
    updates_df = stream_table(spark, data_dir, "provider_updates", files_per_batch)
    windows_df = feed.aggregate_update_windows(
        updates_df, window_days, timedelta(hours=late_hours)
    )
    output = Output.for_job(spark, "stream_update_windows", output_dir)
    return upsert_available(windows_df, output, "windows", ["window_start", "state"])


def stream_deactivated_update_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert when an update shows a provider on the deactivation report as active."""
    output = Output.for_job(spark, "stream_deactivated_update_alerts", output_dir)
    reported_dates_df = materialize(
        reported_dates(read_table(spark, data_dir, "deactivations"))
    )
    alerts = feed.DeactivationAlerts(output, reported_dates_df)
    updates_df = stream_table(spark, data_dir, "provider_updates", files_per_batch)
    process_available(
        updates_df.select("update_id", "npi", "state", *DATE_COLUMNS),
        output,
        alerts.check,
    )
    return alerts.read()
