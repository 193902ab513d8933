"""Counts over the current registry, maintained incrementally from the update feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecensus.operators.history import (
    latest_updates,
    find_superseding_records,
    versioned_snapshot,
)
from carecensus.schema import REPORTED_COLUMNS
from carecensus.session import run_concurrently
from carecensus.sources.keyed_table import KeyedTable
from carecensus.sources.output import Output, Version
from carecensus.sources.tables import read_table, stream_table
from carecensus.sources.workspace import materialize, work_scope
from carecensus.streaming.runner import process_available


@dataclass(frozen=True)
class Report:
    """Transforms that turn counts into a published result via a small intermediate summary.

    The last column returned by ``summarize`` must be additive across groups, so that a batch can
    retract its groups' old values from the summary and add their new ones. ``basis`` identifies
    the summary's other dependencies; a stored summary is reused only while it is unchanged.
    """

    finish: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame] = lambda counts: counts
    basis: str = ""

    @property
    def summary_name(self) -> str:
        return f"summary{self.basis}"


@dataclass(frozen=True)
class CountDefinition:
    """The population, grouping keys and optional report of an incremental count.

    ``with_entries`` adds an ``entries`` array to registry records, with one struct of ``keys`` for
    each group the record counts toward. ``scope`` identifies the counted population, so that a
    stored count is never resumed with a different one.
    """

    scope: str
    keys: Sequence[str]
    count: str
    with_entries: Callable[[DataFrame], DataFrame]
    report: Report | None = None

    @property
    def tag(self) -> str:
        return f"{crc32(repr((self.scope, *self.keys)).encode()):08x}"


class IncrementalCount:
    """A stored count, maintained by applying the deltas from each batch of updates.

    Alongside ``counts`` it stores each provider's ``contributions``: the version of its current
    record and the groups that record counts toward. A newer record moves the provider between
    groups; stale and duplicate records are ignored. A batch reads only the buckets of the affected
    providers and groups. All tables are committed in a single version, together with the report's
    ``result`` or, for a count without a report, the ``changes`` since the snapshot.
    """

    def __init__(self, output: Output, definition: CountDefinition):
        self.output = output
        self.definition = definition
        self.contributions = KeyedTable(output, "contributions", ["npi"])
        self.counts = KeyedTable(
            output, "counts", definition.keys, F.col(definition.count) > 0
        )
        self.changes = KeyedTable(
            output, "changes", definition.keys, F.col("old") != F.col("new")
        )

    def follow_feed(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process new feed files and return the report result, or the changes if there is no report."""
        spark = self.output.spark
        self.seed(read_table(spark, data_dir, "providers"))
        updates = stream_table(spark, data_dir, "provider_updates", files_per_batch)
        projected_updates = updates.select(
            "update_id", "changed_at", "npi", *REPORTED_COLUMNS
        )
        initial_version = self.output.current()
        process_available(projected_updates, self.output, self.apply)
        if not self.definition.report:
            return self.changes.read()
        if self.output.current() == initial_version:
            # No batch published a result, and the stored one may use a different window or taxonomy.
            with self.output.new_version("restated") as version:
                self._publish(version)
        return self.output.read("result")

    def seed(self, providers: DataFrame) -> None:
        """Initialize the counts from the snapshot, unless they are already initialized."""
        label = f"snapshot-{self.definition.tag}"
        if self.output.current():
            if not self.output.has_version(label):
                raise ValueError(
                    f"{self.output.root} holds another count; use a new folder."
                )
            return
        records = versioned_snapshot(self.definition.with_entries(providers))
        with work_scope(), self.output.new_version(label) as version:
            contributions = records.select("npi", "entries", "version").where(
                F.size("entries") > 0
            )
            contributions = materialize(contributions)
            run_concurrently(
                self.output.spark,
                lambda: self.contributions.replace(version, contributions),
                lambda: self._start(
                    version,
                    _sum_and_drop_zeros(self._signed(contributions, "entries", 1)),
                ),
            )

    @work_scope()
    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates, which may be out of order or contain duplicates."""
        incoming = materialize(
            latest_updates(self.definition.with_entries(updates), ["entries"])
        )
        newer_records = materialize(
            find_superseding_records(incoming, self.contributions.rows_for(incoming))
        )
        if newer_records.isEmpty():
            return
        with self.output.new_version("updates") as version:
            run_concurrently(
                self.output.spark,
                lambda: self.contributions.upsert(version, newer_records),
                lambda: self._adjust(version, newer_records),
            )

    def _start(self, version: Version, counts: DataFrame) -> None:
        self.counts.replace(version, counts)
        if report := self.definition.report:
            version.write(
                report.summary_name, report.summarize(self.counts.read(version))
            )
        else:
            count_columns = (
                F.col(self.definition.count).alias(name) for name in ("old", "new")
            )
            self.changes.create(
                version, counts.select(*self.definition.keys, *count_columns).schema
            )

    def _adjust(self, version: Version, newer_records: DataFrame) -> None:
        keys = self.definition.keys
        count_column = self.definition.count
        deltas = self._signed(newer_records, "entries", 1).union(
            self._signed(newer_records, "replaces.entries", -1)
        )
        net_deltas = materialize(_sum_and_drop_zeros(deltas))
        stored_counts = self.counts.rows_for(net_deltas).withColumn(
            "old", F.col(count_column)
        )
        changed_groups = materialize(
            stored_counts.unionByName(net_deltas.withColumn("old", F.lit(0)))
            .groupBy(*keys)
            .agg(F.sum("old").alias("old"), F.sum(count_column).alias("new"))
        )
        self.counts.upsert(version, self._counts(changed_groups, "new"))
        if self.definition.report:
            self._publish(version, changed_groups)
        else:
            self._note_changes(version, changed_groups)

    def _publish(
        self, version: Version, changed_groups: DataFrame | None = None
    ) -> None:
        report = self.definition.report
        latest_version = self.output.current()
        name = report.summary_name
        if not latest_version.has(name):
            summary = report.summarize(self.counts.read(version))
        elif changed_groups is None:
            summary = latest_version.read(name)
        else:
            old, new = (
                report.summarize(
                    self._counts(changed_groups.where(F.col(column) > 0), column)
                )
                for column in ("old", "new")
            )
            retractions = old.withColumn(old.columns[-1], -F.col(old.columns[-1]))
            summary = _sum_and_drop_zeros(
                latest_version.read(name, new.schema).union(retractions).union(new)
            )
        version.write("result", report.finish(version.write(name, summary)))

    def _note_changes(self, version: Version, changed_groups: DataFrame) -> None:
        """Upsert count changes, preserving the snapshot's ``old`` count for previously changed groups."""
        previous_changes = (
            self.changes.rows_for(changed_groups)
            .withColumnRenamed("old", "first")
            .drop("new")
        )
        changes = (
            changed_groups.unionByName(previous_changes, allowMissingColumns=True)
            .groupBy(*self.definition.keys)
            .agg(
                F.coalesce(F.max("first"), F.max("old")).alias("old"),
                F.max("new").alias("new"),
            )
        )
        self.changes.upsert(version, changes)

    def _counts(self, changed_groups: DataFrame, source_column: str) -> DataFrame:
        return changed_groups.select(
            *self.definition.keys, F.col(source_column).alias(self.definition.count)
        )

    def _signed(self, records: DataFrame, entries_column: str, sign: int) -> DataFrame:
        return records.select(
            F.inline(entries_column), F.lit(sign).alias(self.definition.count)
        )


def _sum_and_drop_zeros(df: DataFrame) -> DataFrame:
    """Sum the last column, grouped by all other columns, and drop groups that sum to zero."""
    *keys, value_column = df.columns
    return (
        df.groupBy(*keys)
        .agg(F.sum(value_column).alias(value_column))
        .where(F.col(value_column) != 0)
    )
