"""Bloom filter cascade for exact membership in a known key universe (Larisch et al., 2017).

Level 0 is a Bloom filter of the member keys. Level 1 holds the false positives of level 0, level 2
holds the member keys that match level 1, and so on until no false positives remain. A key is a
member if and only if it matches an odd number of consecutive levels, starting from level 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.llm.arrays import to_list_array, flatten, mix64
from carecensus.llm.runtime import Batches, make_arrow_udf, map_batches, store
from carecensus.sources.workspace import work_scope


@dataclass(frozen=True)
class _BloomLevel:
    """A Bloom filter over keys represented as the two halves of a 128-bit hash."""

    number: int
    probes: int
    bits: np.ndarray

    def passes(self, keys: pa.RecordBatch) -> np.ndarray:
        matches = np.ones(len(keys), bool)
        for word, mask in _probe_positions(
            keys, self.number, self.probes, len(self.bits)
        ):
            matches &= self.bits[word] & mask != 0
        return matches


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        *,
        bits_per_key: int = 12,
        max_bytes: int = 128 << 20,
    ) -> "BloomCascade":
        """Build the cascade from two DataFrames with a ``key`` column. Duplicates are allowed.

        Keys stay on the executors; only each level's bits are collected to the driver. Raises
        ``ValueError`` before building a level that would take the cascade over ``max_bytes``.
        """
        levels, total_bytes = [], 0
        with work_scope():
            members = store(members.select(*_hash_halves(F.col("key"))).distinct())
            included, excluded = members, universe.select(*_hash_halves(F.col("key")))
            # Give the first level extra bits for a larger universe, to keep the second level small.
            extra_bits = (universe.count() // max(members.count(), 1)).bit_length()
            while n_keys := included.count():
                bits = bits_per_key + (0 if levels else extra_bits)
                n_words = -(-n_keys * bits // 64)
                if (total_bytes := total_bytes + 8 * n_words) > max_bytes:
                    raise ValueError(
                        f"The cascade would take more than {max_bytes} bytes."
                    )
                levels.append(
                    _build_level(
                        included, len(levels), max(1, round(0.69 * bits)), n_words
                    )
                )
                false_positives = _filter_by_level(excluded, levels[-1])
                if included is members:
                    false_positives = false_positives.subtract(members)
                included, excluded = store(false_positives), included
        return cls(tuple(levels))

    def contains_each(self, spark: SparkSession, keys: Column) -> Column:
        """Return a membership flag for each key in an array. Keys must be in the universe."""
        broadcast_levels = spark.sparkContext.broadcast(self.levels)

        def check_membership(key_lists: pa.Array) -> pa.Array:
            hashed, bounds = flatten(key_lists)
            hashed = pa.RecordBatch.from_struct_array(hashed)
            is_member = np.zeros(len(hashed), bool)
            candidates = np.arange(len(hashed))
            for level in broadcast_levels.value:
                candidates = candidates[level.passes(hashed.take(candidates))]
                is_member[candidates] ^= True
            return to_list_array(is_member, bounds)

        hashed = F.transform(keys, lambda key: F.struct(*_hash_halves(key)))
        return make_arrow_udf(spark, check_membership, "array<boolean>")(hashed)


def _hash_halves(key: Column) -> list[Column]:
    return [F.xxhash64(F.lit(half), key).alias(half) for half in ("high", "low")]


def _probe_positions(keys: pa.RecordBatch, level: int, n_probes: int, n_words: int):
    """Yield the word index and bit mask of every key, once per probe of the level."""
    high, low = (keys[half].to_numpy().view(np.uint64) for half in ("high", "low"))
    seeds = mix64(high, level) ^ low
    for probe in range(n_probes):
        hashes = mix64(seeds, probe)
        yield ((hashes >> 6) % n_words).view(np.int64), (1 << (hashes & 63)).view(
            np.int64
        )


def _build_level(
    keys: DataFrame, level: int, n_probes: int, n_words: int
) -> _BloomLevel:
    def compute_masks(batches: Batches) -> Batches:
        for batch in batches:
            for word, mask in _probe_positions(batch, level, n_probes, n_words):
                yield pa.record_batch({"word": word, "mask": mask})

    masks = map_batches(keys, compute_masks, "word long, mask long")
    merged = masks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(n_words, np.int64)
    bits[merged["word"].to_numpy()] = merged["mask"].to_numpy()
    return _BloomLevel(level, n_probes, bits)


def _filter_by_level(keys: DataFrame, level: _BloomLevel) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)
    return map_batches(
        keys,
        lambda batches: (
            batch.filter(broadcast_level.value.passes(batch)) for batch in batches
        ),
        "high long, low long",
    )
