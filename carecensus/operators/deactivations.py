"""Reconciliation of the deactivation report, a spreadsheet export, with the registry."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.joins import HotKeys, lookup_join, spread_join
from carecensus.functions.dates import format_date, parse_date
from carecensus.functions.identifiers import clean_npi
from carecensus.operators.lifecycle import compute_daily_running_totals, extract_events


def join_on_raw_npi(report: DataFrame, providers: DataFrame) -> DataFrame:
    """Inner join the report to providers on the raw NPI, keeping both dates as strings.

    Rows for a hot key may be exact duplicates, which salting can't split. The few matching
    providers are broadcast instead, so those rows are not shuffled.
    """
    report_rows = report.select(
        "npi", F.col("deactivation_date").alias("reported_date")
    )
    registry = providers.select(
        "npi", F.col("deactivation_date").alias("registry_date"), "state"
    )
    hot_keys = HotKeys.find(report_rows, ["npi"])
    regular_matches = report_rows.where(~hot_keys.matches()).join(registry, "npi")
    if not hot_keys:
        return regular_matches
    hot_matches = lookup_join(
        report_rows.where(hot_keys.matches()),
        registry.where(hot_keys.matches()),
        ["npi"],
    )
    return regular_matches.unionByName(hot_matches)


def clean_report(report: DataFrame) -> DataFrame:
    """Return one row per usable NPI with ``report_rows`` and the latest ``reported_date``, if any."""
    return (
        report.groupBy(clean_npi(F.col("npi")).alias("npi"))
        .agg(
            F.count("*").alias("report_rows"),
            F.max(parse_date("deactivation_date")).alias("reported_date"),
        )
        .where(F.col("npi").isNotNull())
    )


def reported_dates(report: DataFrame) -> DataFrame:
    """Return ``(npi, reported_date)`` for NPIs with a parseable date in the report."""
    return clean_report(report).select("npi", "reported_date").dropna()


def invalid_npi_rows(report: DataFrame) -> DataFrame:
    """Return the raw report rows whose NPI cannot be normalized."""
    return report.where(clean_npi(F.col("npi")).isNull())


def unapplied_rows(report: DataFrame, providers: DataFrame) -> DataFrame:
    """Return distinct report rows that can't be merged, with a ``copies`` count and ``reason``."""
    distinct_rows = (
        report.groupBy(*report.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("cleaned_npi", clean_npi(F.col("npi")))
    )
    registry = providers.select(
        F.col("npi").alias("cleaned_npi"), F.lit(True).alias("known")
    )
    reason = (
        F.when(F.col("cleaned_npi").isNull(), "unusable_npi")
        .when(F.col("known").isNull(), "not_in_registry")
        .when(parse_date("deactivation_date").isNull(), "unusable_date")
    )
    return (
        spread_join(distinct_rows, registry, ["cleaned_npi"], "left")
        .select(*report.columns, "copies", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def reconcile(report: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the cleaned report with the registry's date and state, and a match ``status``."""
    registry = providers.select(
        "npi", "deactivation_date", "state", F.lit(True).alias("known")
    )
    reported_date = F.col("reported_date")
    registry_date = F.col("registry_date")
    status = (
        F.when(F.col("known").isNull(), "not_in_registry")
        .when(reported_date.isNull(), "report_undated")
        .when(registry_date.isNull(), "registry_undated")
        .when(reported_date == registry_date, "same_date")
        .otherwise("different_date")
    )
    return (
        clean_report(report)
        .join(registry, "npi", "left")
        .withColumn("registry_date", parse_date("deactivation_date"))
        .select(
            "npi",
            "report_rows",
            reported_date,
            registry_date,
            "state",
            status.alias("status"),
        )
    )


def _reported_text_where(condition: Column) -> Column:
    formatted_date = format_date(F.col("reported_date"))
    return F.when(condition, formatted_date).otherwise(F.col("deactivation_date"))


def merge_report(providers: DataFrame, report: DataFrame) -> DataFrame:
    """Replace missing or earlier deactivation dates with reported ones, and add an ``outcome``.

    Dates with outcome ``set`` or ``advanced`` are written in the registry's format. ``kept`` dates
    and all other columns are unchanged.
    """
    registry_date = parse_date("deactivation_date")
    reported_date = F.col("reported_date")
    outcome = (
        F.when(reported_date.isNull(), "kept")
        .when(registry_date.isNull(), "set")
        .when(reported_date > registry_date, "advanced")
        .otherwise("kept")
    )
    return (
        providers.join(reported_dates(report), "npi", "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "deactivation_date", _reported_text_where(F.col("outcome") != "kept")
        )
        .drop("reported_date")
    )


def daily_active_with_report(
    physicians: DataFrame, report: DataFrame, start: date, end: date
) -> DataFrame:
    """Return daily active counts with missing deactivation dates filled from the report.

    ``report_deactivations`` is the running count of deactivations taken from the report.
    """
    backfilled = (
        physicians.join(reported_dates(report), "npi", "left")
        .withColumn("undated", parse_date("deactivation_date").isNull())
        .withColumn("deactivation_date", _reported_text_where(F.col("undated")))
    )
    is_from_report = F.col("undated") & (F.col("event_type") == "deactivation")
    return compute_daily_running_totals(
        extract_events(backfilled),
        start,
        end,
        active_count=F.col("delta"),
        report_deactivations=is_from_report.cast("int"),
    )


def find_conflicting_updates(updates: DataFrame, deactivations: DataFrame) -> DataFrame:
    """Return updates that conflict with a deactivation from :func:`reported_dates`.

    An update conflicts unless it has a deactivation or reactivation on or after the reported date.
    """
    last_event = F.greatest(
        parse_date("deactivation_date"), parse_date("reactivation_date")
    )
    changes = updates.select(
        "update_id", "npi", "state", last_event.alias("last_event")
    )
    return (
        lookup_join(changes.distinct(), deactivations, ["npi"])
        .where(
            F.col("last_event").isNull()
            | (F.col("last_event") < F.col("reported_date"))
        )
        .select("update_id", "npi", "state", "reported_date")
    )
