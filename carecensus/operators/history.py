"""Provider record history, built from the snapshot and the update feed.

Each update is a full replacement record. Updates are applied in ``(changed_at, update_id)``
order, regardless of arrival order or duplicate delivery.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecensus.distributed.joins import HotKeys, lookup_join
from carecensus.distributed.sequences import SkewSafeWindow
from carecensus.functions.addresses import address
from carecensus.functions.codes import is_physician
from carecensus.functions.dates import parse_date
from carecensus.functions.tab_lines import (
    NULL_FIELD,
    decode_field,
    split_line,
    encode_line,
)
from carecensus.schema import PROVIDER_COLUMNS

_VERSION_WINDOW = SkewSafeWindow(["npi"], "version")


def versioned_updates(updates: DataFrame) -> DataFrame:
    """Add ``version``, the sort key for a provider's records."""
    return updates.withColumn("version", F.struct("changed_at", "update_id"))


def versioned_snapshot(providers: DataFrame) -> DataFrame:
    """Add a ``version`` with null fields, so snapshot rows sort before all updates."""
    initial_version = F.struct(
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("update_id"),
    )
    return providers.withColumn("version", initial_version)


def latest_updates(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``npi``, ``columns`` and ``version`` from each provider's latest update.

    Partial aggregation shuffles one row per provider per task, regardless of the update count.
    """
    latest_record = F.max_by(F.struct(*columns, "version"), "version").alias("record")
    return (
        versioned_updates(updates)
        .groupBy("npi")
        .agg(latest_record)
        .select("npi", "record.*")
    )


def deduplicate_by_load_order(records: DataFrame) -> DataFrame:
    """Deduplicate loaded CSV records by NPI, keeping the last by file name and line number."""
    last_record = F.max_by(
        F.struct(*PROVIDER_COLUMNS), F.struct("file_name", "line_no")
    ).alias("last")
    return (
        records.where(F.col("npi").isNotNull())
        .groupBy("npi")
        .agg(last_record)
        .select("last.*")
    )


def current_records(
    providers: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``npi`` and ``columns`` from each provider's latest update, or else the snapshot."""
    updated_npis = updates.select("npi").distinct()
    unchanged = lookup_join(
        providers.select("npi", *columns), updated_npis, ["npi"], "left_anti"
    )
    return unchanged.union(latest_updates(updates, columns).drop("version"))


def updates_as_of(updates: DataFrame, as_of: date, received_by: date) -> DataFrame:
    """Return updates made on or before ``as_of`` and received on or before ``received_by``."""
    changed_date, received_date = (
        F.col(column).cast("date") for column in ("changed_at", "received_at")
    )
    return updates.where((changed_date <= as_of) & (received_date <= received_by))


def find_superseding_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming records that are new or newer, with any existing record in ``replaces``."""
    previous = existing.select("npi", F.struct("*").alias("replaces"))
    is_newer = F.col("replaces").isNull() | (
        F.col("version") > F.col("replaces.version")
    )
    return incoming.join(previous, "npi", "left").where(is_newer)


def build_change_log(
    providers: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per provider and column whose current value differs from the snapshot.

    The join shuffles the entire snapshot, so records are serialized as text lines and only the
    changed fields are decoded.
    """
    encoded_record = encode_line(columns)
    current = latest_updates(updates.withColumn("new", encoded_record), ["new"])
    old = F.col("old")
    new = F.col("new")
    position = F.col("position")
    old_field = F.coalesce(old[position], F.lit(NULL_FIELD))
    new_field = F.col("new_field")
    return (
        current.join(
            providers.select("npi", encoded_record.alias("old")), "npi", "left"
        )
        .where(~old.eqNullSafe(new))
        .withColumn("old", split_line(old))
        .select(
            "npi", "old", F.posexplode(split_line(new)).alias("position", "new_field")
        )
        .where(old_field != new_field)
        .select(
            "npi",
            F.lit(list(columns))[position].alias("column_name"),
            decode_field(old_field).alias("old_value"),
            decode_field(new_field).alias("new_value"),
            old.isNull().alias("is_new"),
        )
    )


def _with_previous_value(
    providers: DataFrame, updates: DataFrame, value: Column
) -> DataFrame:
    """Return each distinct provider version with its ``value`` and the ``previous`` value."""
    columns = "npi", "version", value.alias("value")
    snapshot = (
        versioned_snapshot(providers).select(*columns).where(F.col("value").isNotNull())
    )
    versions = snapshot.union(versioned_updates(updates).select(*columns).distinct())
    sliced = _VERSION_WINDOW.slice(versions, HotKeys.find(updates, ["npi"]))
    return _VERSION_WINDOW.with_previous(sliced, "previous", F.col("value"))


def physician_moves(
    providers: DataFrame, updates: DataFrame, location: Column
) -> DataFrame:
    """Return ``(npi, origin, destination)`` for moves between consecutive physician records.

    No move is counted across an intervening non-physician record or null location.
    """
    return (
        _with_previous_value(providers, updates, F.when(is_physician(), location))
        .where(F.col("previous") != F.col("value"))
        .select(
            "npi",
            F.col("previous").alias("origin"),
            F.col("value").alias("destination"),
        )
    )


def state_moves(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Count moves and distinct physicians by origin and destination state."""
    return (
        physician_moves(providers, updates, F.col("state"))
        .groupBy(
            F.col("origin").alias("from_state"), F.col("destination").alias("to_state")
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("npi").alias("physician_count"),
        )
    )


def address_history(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a provider's records at one address."""
    runs = (
        _with_previous_value(providers, updates, address())
        .where(~F.col("previous").eqNullSafe(F.col("value")))
        .withColumn("valid_from", F.col("version.changed_at"))
    )
    runs = _VERSION_WINDOW.with_position(runs, "run_no")
    runs = _VERSION_WINDOW.with_next(runs, "valid_to", F.col("valid_from"))
    return runs.select("npi", "run_no", "value.*", "valid_from", "valid_to")


def inactive_periods(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the periods from a deactivation to the next reactivation, across all records.

    Each event sets the provider's status, so only events that differ from the previous one matter.
    Events are deduplicated by day, so the date range bounds the size of each window partition.
    """
    columns = "npi", "deactivation_date", "reactivation_date"
    status_events = (
        F.struct(parse_date(column).alias("day"), F.lit(is_active).alias("active"))
        for column, is_active in (
            ("deactivation_date", False),
            ("reactivation_date", True),
        )
    )
    event_window = Window.partitionBy("npi").orderBy("day", "active")
    return (
        providers.select(*columns)
        .union(updates.select(*columns))
        .select("npi", F.inline(F.array(*status_events)))
        .where(F.col("day").isNotNull())
        .distinct()
        .withColumn("was_active", F.lag("active", default=True).over(event_window))
        .where(F.col("active") != F.col("was_active"))
        .withColumn("end_date", F.lead("day").over(event_window))
        .where(~F.col("active"))
        .select(
            "npi",
            F.row_number().over(event_window).alias("spell_no"),
            F.col("day").alias("start_date"),
            "end_date",
        )
    )
