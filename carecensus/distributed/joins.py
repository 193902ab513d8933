"""Salted and broadcast joins for skewed keys.

Registry keys are heavily skewed: a head office, a switchboard number or one source file can
account for a third of all rows. Adaptive query execution splits a skewed join only when neither
side is aggregated on the join key. That is rare here, so these helpers salt hot keys explicitly.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SMALL_INPUT_BYTES
from carecensus.sources.workspace import input_bytes, materialize

# Maximum number of keys to salt. Any other key has under 1/5000 of the rows and is joined
# without salting.
MAX_HOT_KEYS = 5_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_AT_THRESHOLD = 100

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_PARTS_PER_TASK = 4

_SALT_COL = "_salt"


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the bucket count beyond which salting no longer improves the row distribution."""
    return _PARTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_small_input(df: DataFrame) -> bool:
    """Return whether the DataFrame's input files are too small for partitioning to matter."""
    return input_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def should_broadcast(lookup: DataFrame, to: DataFrame) -> bool:
    """Return whether ``lookup`` fits the broadcast limit and ``to`` is large enough to benefit.

    Measuring its size as JSON scans the lookup, so materialize it first if it is expensive.
    """
    if _is_small_input(to):
        return False
    size_bytes = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES.get(lookup.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed key values, each mapped to its number of salt buckets.

    Hot keys affect only partitioning, not results, so an estimate is sufficient.
    """

    keys: Sequence[str]
    parts: Mapping[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> "HotKeys":
        """Detect keys with more than ``max_rows`` rows by sampling."""
        spark = rows.sparkSession
        if max_rows is None:
            if _is_small_input(rows):
                return cls(keys, {})
            max_rows = HOT_KEY_ROWS.get(spark)
        fraction = min(1.0, _SAMPLED_AT_THRESHOLD / max_rows)
        threshold = max_rows * fraction
        top_keys = (
            rows.select(F.xxhash64(*keys).alias("key"))
            .sample(fraction, seed=0)
            .groupBy("key")
            .count()
            .where(F.col("count") > threshold)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        max_buckets = max_salt_buckets(spark)
        bucket_counts = (
            (key, _PARTS_PER_TASK * math.ceil(count / threshold))
            for key, count in top_keys
        )
        return cls(
            keys,
            {key: min(num_buckets, max_buckets) for key, num_buckets in bucket_counts},
        )

    def __bool__(self) -> bool:
        return bool(self.parts)

    def matches(self) -> Column:
        """Return whether a row has a hot key. Never null."""
        if not self:
            return F.lit(False)
        keys_sql = ", ".join(f"`{name}`" for name in self.keys)
        return F.expr(
            f"xxhash64({keys_sql}) IN ({', '.join(f'{key_hash}L' for key_hash in self.parts)})"
        )

    @property
    def join_keys(self) -> list[str]:
        """The columns used to join the outputs of :meth:`scatter` and :meth:`replicate`."""
        return [*self.keys, _SALT_COL] if self else list(self.keys)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt column, hashed from row content so that task retries are deterministic."""
        if not self:
            return rows
        return rows.withColumn(
            _SALT_COL, F.pmod(F.hash(*rows.columns), self._part_count())
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        if not self:
            return lookup
        return lookup.withColumn(
            _SALT_COL, F.explode(F.sequence(F.lit(0), self._part_count() - 1))
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted join. Key types must match, or the two sides would hash differently."""
        left_types = dict(rows.dtypes)
        right_types = dict(lookup.dtypes)
        if mismatched_keys := [
            key for key in self.keys if left_types[key] != right_types[key]
        ]:
            raise TypeError(
                f"The two sides have different types for {mismatched_keys}."
            )
        return (
            self.scatter(rows)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(_SALT_COL)
        )

    def _part_count(self) -> Column:
        entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.parts.items()
        )
        num_buckets = F.element_at(F.expr(f"map({entries})"), F.xxhash64(*self.keys))
        return F.when(self.matches(), num_buckets).otherwise(1)


def spread_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the hot keys of ``rows``.

    Exact duplicates get the same salt, so pre-aggregate them if there can be very many.
    """
    return HotKeys.find(rows, on).join(rows, lookup, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a typically small lookup table, broadcasting it if it fits and salting otherwise.

    The lookup is materialized before the size check and the join, so it is computed only once.
    """
    if _is_small_input(rows):
        return rows.join(lookup, list(on), how)
    lookup = materialize(lookup)
    if should_broadcast(lookup, to=rows):
        return rows.join(F.broadcast(lookup), list(on), how)
    return spread_join(rows, lookup, on, how)
