"""Monitoring metrics and alerts for the update feed."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecensus.functions.codes import is_physician
from carecensus.operators.deactivations import find_conflicting_updates
from carecensus.sources.keyed_table import KeyedTable
from carecensus.sources.output import Output
from carecensus.sources.workspace import materialize, work_scope

_ALERTS_SCHEMA = "update_id bigint, npi string, state string, reported_date date"


def aggregate_update_windows(
    updates: DataFrame, window_days: int, late_after: timedelta
) -> DataFrame:
    """Aggregate update volume and lateness per state over sliding windows starting each midnight UTC.

    Accepts streaming and batch DataFrames. There is no watermark, because updates can arrive weeks
    late and must all be counted; the cost is one small state store entry per update.
    """
    changed_at = F.col("changed_at")
    days_into_window = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    facts = updates.select(
        "update_id",
        "state",
        changed_at.cast("date").alias("day"),
        is_physician().alias("physician"),
        (F.col("received_at") > changed_at + late_after).alias("late"),
    )
    return (
        _deduplicate_within_batches(facts)
        .dropDuplicates(["update_id"])
        .withColumn("days_into_window", days_into_window)
        .groupBy(
            F.date_sub("day", F.col("days_into_window")).alias("window_start"), "state"
        )
        .agg(
            F.count("*").alias("update_count"),
            F.count_if("physician").alias("physician_updates"),
            F.count_if("late").alias("late_updates"),
        )
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication, so it would shuffle every copy of
    a heavily duplicated update to one task.
    """

    def deduplicate(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


class DeactivationAlerts:
    """An append-only table of updates that conflict with a reported deactivation."""

    def __init__(self, output: Output, reported_dates: DataFrame):
        self.output = output
        self.reported_dates = reported_dates
        self.table = KeyedTable.open(output, "alerts", ["update_id"], _ALERTS_SCHEMA)

    @work_scope()
    def check(self, updates: DataFrame) -> None:
        """Append an alert for each conflicting update that is not already in the table."""
        alerts = materialize(find_conflicting_updates(updates, self.reported_dates))
        new_alerts = materialize(
            alerts.join(self.table.rows_for(alerts), "update_id", "left_anti")
        )
        if not new_alerts.isEmpty():
            with self.output.new_version("alerts") as version:
                self.table.upsert(version, new_alerts)

    def read(self) -> DataFrame:
        return self.table.read()
