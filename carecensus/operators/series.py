"""Convert sparse dated changes into gap-filled time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(
    changes: DataFrame, key: str, period: str, calendar: Column
) -> DataFrame:
    """Sum all other columns per key and calendar period, filling missing periods with 0.

    Rows whose period is null or outside the calendar contribute their key but no values. Changes
    are pre-aggregated by period, so a key's series is built from at most one entry per period.
    """
    value_columns = [
        column for column in changes.columns if column not in (key, period)
    ]
    entry = F.when(F.col(period).isNotNull(), F.struct(period, "sums"))
    sums = F.try_element_at("by_period", period)
    return (
        changes.groupBy(key, period)
        .agg(
            F.struct(*(F.sum(column).alias(column) for column in value_columns)).alias(
                "sums"
            )
        )
        .groupBy(key)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("by_period"))
        .withColumn(period, F.explode(calendar))
        .select(
            key,
            period,
            *(
                F.coalesce(sums[column], F.lit(0)).alias(column)
                for column in value_columns
            )
        )
    )


def compute_running_totals(
    series: DataFrame, key: str, period: str, columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their running totals, including the current period."""
    running_window = (
        Window.partitionBy(key)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return series.withColumns(
        {column: F.sum(column).over(running_window) for column in columns}
    )
