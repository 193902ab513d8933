"""The stored registry, with the update feed merged in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecensus.operators.history import latest_updates, versioned_snapshot
from carecensus.schema import PROVIDER_COLUMNS, PROVIDER_FIELDS
from carecensus.sources.keyed_table import KeyedTable
from carecensus.sources.output import Output


class StoredRegistry:
    """A table of the current record for each provider.

    A merge reads only the buckets of the updated providers and writes only the changed records.
    """

    def __init__(self, output: Output):
        self.output = output
        self.table = KeyedTable(output, "registry", ["npi"])

    def seed(self, providers: DataFrame) -> None:
        """Initialize the table from the snapshot, unless it is already initialized."""
        if not self.output.current():
            with self.output.new_version("snapshot") as version:
                self.table.replace(
                    version, versioned_snapshot(providers.select(*PROVIDER_COLUMNS))
                )

    def merge(self, updates: DataFrame) -> None:
        """Upsert each provider's latest update if it is newer than the stored record."""
        incoming = latest_updates(updates, PROVIDER_FIELDS)
        # Any update supersedes a snapshot record, so snapshot files can be skipped using file statistics.
        stored = self.table.buckets_for(updates).where(
            F.col("version.update_id").isNotNull()
        )
        is_stale = (stored["npi"] == incoming["npi"]) & (
            stored["version"] >= incoming["version"]
        )
        with self.output.new_version("updates") as version:
            self.table.upsert(version, incoming.join(stored, is_stale, "left_anti"))

    def read(self) -> DataFrame:
        """Return the registry columns and ``last_update_id``, which is null for snapshot records."""
        last_update_id = F.col("version.update_id").alias("last_update_id")
        return self.table.read().select(*PROVIDER_COLUMNS, last_update_id)


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into batches of roughly equal size by ``received_at``."""
    received_at = F.col("received_at")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    if not quantiles:
        return [updates]
    boundaries = updates.agg(
        F.percentile_approx(received_at, quantiles).cast("array<string>")
    ).first()[0]
    batches, remaining = [], updates
    for boundary in dict.fromkeys(boundaries or []):
        upper_bound = F.lit(boundary).cast("timestamp_ntz")
        batches.append(remaining.where(received_at <= upper_bound))
        remaining = updates.where(received_at > upper_bound)
    return [*batches, remaining]
