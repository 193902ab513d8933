"""Incremental count definitions for the standard reports. Each report reuses its batch operator."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.functions.addresses import address
from carecensus.functions.codes import is_physician, is_psychologist, leading_codes
from carecensus.operators import classifications, cohorts, lifecycle, practices
from carecensus.schema import ADDRESS_COLUMNS
from carecensus.streaming.live_count import CountDefinition, Report


def _make_entries_transform(
    condition: Column, entries: Column
) -> Callable[[DataFrame], DataFrame]:
    return lambda records: records.withColumn("entries", F.when(condition, entries))


def _is_physician_in(states: Sequence[str]) -> Column:
    return is_physician() & F.col("state").isin(list(states))


def define_psychologist_count() -> CountDefinition:
    return CountDefinition(
        scope="psychologists",
        keys=["state"],
        count="provider_count",
        with_entries=_make_entries_transform(
            is_psychologist(), F.array(F.struct("state"))
        ),
        report=Report(cohorts.flag_top_state),
    )


def practice_sizes() -> CountDefinition:
    return CountDefinition(
        scope="physicians",
        keys=ADDRESS_COLUMNS,
        count="practice_size",
        with_entries=_make_entries_transform(is_physician(), F.array(address())),
    )


def define_size_distribution(states: Sequence[str]) -> CountDefinition:
    return CountDefinition(
        scope=f"physicians in {sorted(states)}",
        keys=ADDRESS_COLUMNS,
        count="practice_size",
        with_entries=_make_entries_transform(
            _is_physician_in(states), F.array(address())
        ),
        report=Report(practices.size_distribution, summarize=practices.size_histogram),
    )


def top_classification(taxonomy: DataFrame) -> CountDefinition:
    """Count providers by state and code list, so a new taxonomy release needs no recount."""
    taxonomy_hashes = taxonomy.select(
        F.xxhash64("code", "classification").alias("entry")
    ).distinct()
    report = Report(
        classifications.top_by_state,
        summarize=lambda code_lists: classifications.count_outcomes_from_code_lists(
            code_lists, taxonomy
        ),
        basis=f"_{taxonomy_hashes.agg(F.hex(F.bit_xor('entry'))).first()[0]}",
    )
    group_key = F.struct("state", leading_codes().alias("codes"))
    return CountDefinition(
        scope="physicians",
        keys=["state", "codes"],
        count="provider_count",
        with_entries=_make_entries_transform(is_physician(), F.array(group_key)),
        report=report,
    )


def define_daily_active_count(
    states: Sequence[str], start: date, end: date
) -> CountDefinition:
    """Count events for all dates, so the reporting window can change between runs."""

    def to_entry(event: Column) -> Column:
        event_date, delta = (
            event[field].alias(field) for field in ("event_date", "delta")
        )
        return F.when(
            event["event_date"].isNotNull(), F.struct("state", event_date, delta)
        )

    def build_report(counts: DataFrame) -> DataFrame:
        net_changes = counts.withColumn(
            "net_change", F.col("delta") * F.col("event_count")
        )
        return lifecycle.count_daily_active(net_changes, start, end)

    events = F.array_compact(F.transform(lifecycle.event_slots(), to_entry))
    return CountDefinition(
        scope=f"physicians in {sorted(states)}",
        keys=["state", "event_date", "delta"],
        count="event_count",
        with_entries=_make_entries_transform(_is_physician_in(states), events),
        report=Report(build_report),
    )
