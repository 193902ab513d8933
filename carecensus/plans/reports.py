"""Jobs that generate the five standard reports, individually or as a batch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.defaults import (
    PSYCHOLOGIST_PREFIX,
    REPORT_STATES,
    SERIES_END,
    SERIES_START,
)
from carecensus.functions.dates import check_window
from carecensus.operators import classifications, cohorts, lifecycle, practices
from carecensus.plans.inputs import (
    read_delivery,
    read_physicians,
    read_physicians_and_taxonomy,
    read_tables,
)
from carecensus.session import run_concurrently
from carecensus.sources import csv_lines
from carecensus.sources.csv_reports import (
    unpivot_to_points,
    pivot_by_day,
    read_report,
    write_report,
)
from carecensus.sources.output import Output, Version
from carecensus.sources.problems import MALFORMED_DATES, UNKNOWN_CODES, report_problems
from carecensus.sources.tables import read_table
from carecensus.sources.workspace import materialize

# Output names of the reports.
TOP_STATE = "most_psychologists"
THREE_PHYSICIANS = "practices_with_3_physicians"
TOP_CLASSIFICATIONS = "top_classifications_per_state"
SIZE_DISTRIBUTION = "dist"
DAILY_SERIES = "practices_over_time"


@dataclass(frozen=True)
class ReportResults:
    """The five ``results`` keyed by report name, and the data quality ``problems`` they skip."""

    results: Mapping[str, DataFrame]
    problems: Mapping[str, DataFrame]


def compute_all_reports(
    providers: DataFrame,
    taxonomy: DataFrame,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
) -> ReportResults:
    """Compute all five reports from the loaded tables.

    Four concurrent, column-pruned scans reduce the registry to small aggregates, from which all
    results are derived. This is cheaper than caching a cohort that is half of the registry.
    """
    check_window(start, end)
    physicians = cohorts.physicians(providers)
    state_counts, histogram, outcomes, events = run_concurrently(
        providers.sparkSession,
        lambda: materialize(cohorts.count_by_state(cohorts.psychologists(providers))),
        lambda: materialize(practices.size_histogram(practices.sizes(physicians))),
        lambda: materialize(classifications.count_outcomes(physicians, taxonomy)),
        lambda: materialize(
            lifecycle.count_events(cohorts.filter_by_states(physicians, states))
        ),
    )
    results = {
        TOP_STATE: cohorts.top_state(state_counts),
        THREE_PHYSICIANS: practices.count_practices_of_size(histogram, 3),
        TOP_CLASSIFICATIONS: classifications.top_by_state(outcomes),
        SIZE_DISTRIBUTION: practices.size_distribution(
            cohorts.filter_by_states(histogram, states)
        ),
        DAILY_SERIES: lifecycle.count_daily_active(events, start, end),
    }
    problems = {
        UNKNOWN_CODES: classifications.unknown_code_counts(outcomes),
        MALFORMED_DATES: lifecycle.malformed_date_counts(events),
    }
    return ReportResults(results, problems)


def report_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
    strict: bool = False,
) -> DataFrame:
    """Compute all five reports from the loaded tables and write each as CSV.

    Returns every metric, read back from the output, as ``(report, state, label, value)``. Unknown
    codes and malformed dates are recorded alongside the reports; with ``strict`` they fail the
    job instead. The five reports atomically replace those of the previous run.
    """
    providers, taxonomy = read_tables(spark, data_dir, "providers", "taxonomy")
    report_results = compute_all_reports(providers, taxonomy, states, start, end)
    with Output.for_job(spark, "report_batch", output_dir).new_version() as version:
        return _write_reports(version, report_results, start, end, strict)


def report_batch_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_path: str | None = None,
    taxonomy_path: str | None = None,
    output_dir: str | None = None,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
    strict: bool = False,
) -> DataFrame:
    """Generate the five reports from the raw registry and taxonomy files.

    Each path is a CSV file or directory and defaults to the raw lines stored in ``data_dir``.
    Every record counts as a provider, even with a missing or duplicate NPI. Unparseable lines are
    written to ``rejected_lines``. Otherwise behaves like ``report_batch``.
    """
    check_window(start, end)

    def parse_csv(
        path: str | None, table: str, headers: Mapping[str, str]
    ) -> DataFrame:
        lines = read_delivery(spark, data_dir, table, path)
        return materialize(csv_lines.parse_lines(lines, headers))

    parsed = run_concurrently(
        spark,
        partial(parse_csv, registry_path, "registry_lines", csv_lines.REGISTRY_HEADERS),
        partial(parse_csv, taxonomy_path, "taxonomy_lines", csv_lines.TAXONOMY_HEADERS),
    )
    providers, taxonomy = map(csv_lines.loaded_records, parsed)
    report_results = compute_all_reports(providers, taxonomy, states, start, end)
    with Output.for_job(
        spark, "report_batch_from_csv", output_dir
    ).new_version() as version:
        rejected = reduce(DataFrame.union, map(csv_lines.rejected_lines, parsed))
        version.write("rejected_lines", rejected)
        return _write_reports(version, report_results, start, end, strict)


def top_psychologist_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    prefix: str = PSYCHOLOGIST_PREFIX,
) -> DataFrame:
    """Find the state with the most psychologists and write it as a single-row report.

    Ties are broken by state ascending, nulls last. The report is empty if there are no
    psychologists.
    """
    cohort = cohorts.filter_by_code_prefix(
        read_table(spark, data_dir, "providers"), prefix
    )
    top_state = cohorts.top_state(cohorts.count_by_state(cohort))
    with Output.for_job(
        spark, "top_psychologist_state", output_dir
    ).new_version() as version:
        return write_report(top_state, version.table_path(TOP_STATE))


def practices_with_three_physicians(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, size: int = 3
) -> DataFrame:
    """Count the practices with exactly ``size`` physicians and write a single-row report."""
    physicians = read_physicians(spark, data_dir)
    count = practices.count_practices_of_size(
        practices.size_histogram(practices.sizes(physicians)), size
    )
    output = Output.for_job(spark, "practices_with_three_physicians", output_dir)
    with output.new_version() as version:
        return write_report(
            count, version.table_path(f"practices_with_{size}_physicians")
        )


def top_classification_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find the most common physician classification in each state and write the report.

    Ties are broken by classification ascending, nulls last. The null state is returned but
    excluded from the report. Unknown codes are skipped and recorded; with ``strict`` they fail
    the job.
    """
    physicians, taxonomy = read_physicians_and_taxonomy(spark, data_dir)
    outcomes = materialize(classifications.count_outcomes(physicians, taxonomy))
    top = classifications.top_by_state(outcomes)
    with Output.for_job(
        spark, "top_classification_by_state", output_dir
    ).new_version() as version:
        report_problems(
            version,
            UNKNOWN_CODES,
            classifications.unknown_code_counts(outcomes),
            strict,
        )
        write_report(
            _format_classification_report(top), version.table_path(TOP_CLASSIFICATIONS)
        )
    return top


def practice_size_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    states: Sequence[str] = REPORT_STATES,
) -> DataFrame:
    """Write per-state counts of sole, small (2-5), medium (6-10) and large practices."""
    distribution = _compute_size_distribution(read_physicians(spark, data_dir, states))
    with Output.for_job(
        spark, "practice_size_distribution", output_dir
    ).new_version() as version:
        return write_report(distribution, version.table_path(SIZE_DISTRIBUTION))


def daily_active_physicians(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
    strict: bool = False,
) -> DataFrame:
    """Reconstruct daily active physician counts per state from the registry's dates.

    Each count is the running total of enumerations and reactivations minus deactivations through
    that day. Malformed dates are skipped and recorded; with ``strict`` they fail the job.
    """
    check_window(start, end)
    events = materialize(
        lifecycle.count_events(read_physicians(spark, data_dir, states))
    )
    with Output.for_job(
        spark, "daily_active_physicians", output_dir
    ).new_version() as version:
        report_problems(
            version, MALFORMED_DATES, lifecycle.malformed_date_counts(events), strict
        )
    return lifecycle.count_daily_active(events, start, end)


def daily_wide_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
) -> DataFrame:
    """Write the daily series of active physicians as a report with one column per day."""
    wide_series = _build_wide_series(
        read_physicians(spark, data_dir, states), start, end
    )
    with Output.for_job(
        spark, "daily_wide_report", output_dir
    ).new_version() as version:
        return write_report(wide_series, version.table_path(DAILY_SERIES))


def report_series(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
) -> DataFrame:
    """Write the size and daily reports, and read them back as labelled series for charts.

    Returns one row per data point: ``report`` is ``breakdown`` or ``daily``, ``label`` is the
    value's column header in the file, and ``point_no`` is its zero-based index in the series.
    """
    physicians = read_physicians(spark, data_dir, states)

    def write_and_unpivot(name: str, report: DataFrame, path: str) -> DataFrame:
        write_report(report, path)
        return unpivot_to_points(read_report(spark, path)).select(
            F.lit(name).alias("report"), "*"
        )

    distribution = _compute_size_distribution(physicians)
    wide_series = _build_wide_series(physicians, start, end)
    with Output.for_job(spark, "report_series", output_dir).new_version() as version:
        breakdown, daily = run_concurrently(
            spark,
            partial(
                write_and_unpivot,
                "breakdown",
                distribution,
                version.table_path(SIZE_DISTRIBUTION),
            ),
            partial(
                write_and_unpivot,
                "daily",
                wide_series,
                version.table_path(DAILY_SERIES),
            ),
        )
    return breakdown.union(daily)


def _compute_size_distribution(physicians: DataFrame) -> DataFrame:
    return practices.size_distribution(
        practices.size_histogram(practices.sizes(physicians))
    )


def _build_wide_series(physicians: DataFrame, start: date, end: date) -> DataFrame:
    series = lifecycle.count_daily_active(
        lifecycle.count_events(physicians), start, end
    )
    return pivot_by_day(series, start, end)


def _format_classification_report(top: DataFrame) -> DataFrame:
    return top.where(F.col("state").isNotNull()).withColumnRenamed(
        "provider_count", "count"
    )


def _write_reports(
    version: Version,
    report_results: ReportResults,
    start: date,
    end: date,
    strict: bool,
) -> DataFrame:
    """Write the data quality problems and the reports, and return the written reports' metrics."""
    checks = (
        partial(report_problems, version, name, problems, strict)
        for name, problems in report_results.problems.items()
    )
    run_concurrently(version.spark, *checks)

    reports = dict(report_results.results)
    reports[TOP_CLASSIFICATIONS] = _format_classification_report(
        reports[TOP_CLASSIFICATIONS]
    )
    reports[DAILY_SERIES] = pivot_by_day(reports[DAILY_SERIES], start, end)

    def write_and_extract_metrics(name: str) -> DataFrame:
        return _extract_report_metrics(
            name, write_report(reports[name], version.table_path(name))
        )

    metrics = run_concurrently(
        version.spark, *(partial(write_and_extract_metrics, name) for name in reports)
    )
    return reduce(DataFrame.union, metrics)


def _extract_report_metrics(name: str, report: DataFrame) -> DataFrame:
    if name == TOP_CLASSIFICATIONS:
        metrics = report.toDF("state", "label", "value")
    elif "state" in report.columns:
        metrics = unpivot_to_points(report)
    else:
        metrics = unpivot_to_points(report.select(F.lit(None).cast("string"), "*"))
    return metrics.select(F.lit(name).alias("report"), "state", "label", "value")
