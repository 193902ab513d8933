"""Lag, lead and row number over window partitions too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carecensus.distributed.joins import HotKeys, max_salt_buckets
from carecensus.sources.workspace import materialize

_SLICE_COL = "_slice"
_CARRY_COL = "_carried"


@dataclass(frozen=True)
class SkewSafeWindow:
    """A window partitioned by non-null keys and ordered by a column that is unique per key.

    A standard window sends all rows of a key to one task. :meth:`slice` range-partitions hot keys
    into slices. The other methods then compute within each slice and use one summary row per
    slice to carry values across boundaries. Without hot keys they use a standard window. Rows may
    be filtered between calls, as long as no columns are dropped.
    """

    keys: Sequence[str]
    order: str

    def slice(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Range-partition the rows of hot keys into contiguous slices of roughly equal size."""
        if not hot_keys:
            return df
        num_slices = min(
            sum(hot_keys.parts.values()), max_salt_buckets(df.sparkSession)
        )
        # Range boundaries are sampled, so materialize the slices to keep them stable across uses.
        sliced = materialize(
            df.where(hot_keys.matches())
            .repartitionByRange(num_slices, *self.keys, self.order)
            .withColumn(_SLICE_COL, F.spark_partition_id() + 1)
        )
        return (
            df.where(~hot_keys.matches())
            .withColumn(_SLICE_COL, F.lit(0))
            .unionByName(sliced)
        )

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for a key's first row."""
        return self._with_neighbour(df, name, value, F.lag, F.max_by)

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for a key's last row."""
        return self._with_neighbour(df, name, value, F.lead, F.min_by)

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        row_number = F.row_number().over(self._within(df))
        if _SLICE_COL not in df.columns:
            return df.withColumn(name, row_number)
        preceding_slices = self._across().rowsBetween(Window.unboundedPreceding, -1)
        with_carry = self._carry(
            df, F.count("*"), F.sum(_CARRY_COL).over(preceding_slices)
        )
        offset = F.coalesce(_CARRY_COL, F.lit(0))
        return with_carry.withColumn(name, (row_number + offset).cast("int")).drop(
            _CARRY_COL
        )

    def _with_neighbour(
        self, df: DataFrame, name: str, value: Column, shift_fn, boundary_fn
    ) -> DataFrame:
        window = self._within(df)
        neighbour = shift_fn(value).over(window)
        if _SLICE_COL not in df.columns:
            return df.withColumn(name, neighbour)
        with_carry = self._carry(
            df,
            boundary_fn(value, self.order),
            shift_fn(_CARRY_COL).over(self._across()),
        )
        is_boundary = shift_fn(_SLICE_COL).over(window).isNull()
        neighbour = F.when(is_boundary, F.col(_CARRY_COL)).otherwise(neighbour)
        return with_carry.withColumn(name, neighbour).drop(_CARRY_COL)

    def _carry(
        self, df: DataFrame, slice_agg: Column, cross_slice_expr: Column
    ) -> DataFrame:
        summaries = (
            df.where(F.col(_SLICE_COL) > 0)
            .groupBy(*self.keys, _SLICE_COL)
            .agg(slice_agg.alias(_CARRY_COL))
            .withColumn(_CARRY_COL, cross_slice_expr)
        )
        return df.join(summaries, [*self.keys, _SLICE_COL], "left")

    def _within(self, df: DataFrame) -> WindowSpec:
        slice_cols = [_SLICE_COL] if _SLICE_COL in df.columns else []
        return Window.partitionBy(*self.keys, *slice_cols).orderBy(self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
