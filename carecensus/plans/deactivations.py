"""Jobs that process the deactivation report.

The report is a spreadsheet export, which pads NPIs and appends ``.0`` to them. All jobs except
``matched_deactivations`` normalize the NPIs and keep the latest reported date for each. With
``report_path`` they read the report from a CSV file instead of the table in ``data_dir``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carecensus.defaults import REPORT_STATES, SERIES_END, SERIES_START
from carecensus.functions.dates import parse_date
from carecensus.operators import deactivations
from carecensus.plans.inputs import read_deactivations, read_physicians
from carecensus.sources.output import Output
from carecensus.sources.tables import read_table


def matched_deactivations(
    spark: SparkSession, data_dir: str, *, report_path: str | None = None
) -> DataFrame:
    """Join the deactivation report to the registry on the raw NPI."""
    report = read_deactivations(spark, data_dir, report_path)
    return deactivations.join_on_raw_npi(
        report, read_table(spark, data_dir, "providers")
    )


def deactivation_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    report_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the deactivation report and reconcile each NPI with the registry.

    ``status`` is ``not_in_registry``, ``report_undated``, ``registry_undated``, ``same_date`` or
    ``different_date``. Rows without a valid NPI are written to ``quarantine``.
    """
    report = read_deactivations(spark, data_dir, report_path)
    output = Output.for_job(spark, "deactivation_reconciliation", output_dir)
    output.publish(quarantine=deactivations.invalid_npi_rows(report))
    return deactivations.reconcile(report, read_table(spark, data_dir, "providers"))


def deactivation_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    report_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the deactivation report's dates into the stored registry.

    The first run starts from the snapshot, later ones from the ``registry`` in ``output_dir``.
    Report rows that can't be applied are written to ``set_aside``. Returns each provider's
    deactivation date and whether this run ``set``, ``advanced`` or ``kept`` it.
    """
    report = read_deactivations(spark, data_dir, report_path)
    snapshot = read_table(spark, data_dir, "providers")
    output = Output.for_job(spark, "deactivation_merge", output_dir)
    registry = output.read("registry") if output.current() else snapshot
    merged = deactivations.merge_report(registry, report)
    output.publish(
        registry=merged.drop("outcome"),
        set_aside=deactivations.unapplied_rows(report, registry),
    )
    deactivation_date = parse_date("deactivation_date").alias("deactivation_date")
    return merged.select("npi", deactivation_date, "outcome")


def daily_active_with_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_path: str | None = None,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
) -> DataFrame:
    """Adjust daily active physician counts for reported deactivations missing from the registry."""
    physicians = read_physicians(spark, data_dir, states)
    report = read_deactivations(spark, data_dir, report_path)
    return deactivations.daily_active_with_report(physicians, report, start, end)
