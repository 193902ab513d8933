"""Statistics from mergeable sketches and histograms, without shuffling or sorting all physicians."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecensus.functions.addresses import address
from carecensus.functions.dates import parse_date
from carecensus.operators.taxonomy import explode_non_null_classifications, with_codes
from carecensus.schema import ADDRESS_COLUMNS

# HyperLogLog with 2**14 registers has a standard error of about 0.8%.
_HLL_PRECISION = 14

# Partial sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 512


def build_practice_sketches(physicians: DataFrame) -> DataFrame:
    """Return the exact ``physician_count`` and a mergeable ``sketch`` of practices per state."""
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    key = F.xxhash64(
        *ADDRESS_COLUMNS, *(F.col(field).isNull() for field in ADDRESS_COLUMNS)
    )
    return (
        physicians.select("state", key.alias("practice"))
        .groupBy("state")
        .agg(
            F.count("*").alias("physician_count"),
            F.hll_sketch_agg("practice", _HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_practice_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from :func:`build_practice_sketches` into per-state and total estimates.

    The sketches may come from any deliveries. A practice present in several is counted once.
    """
    merged = sketches.rollup("state").agg(
        F.when(F.grouping("state") == 1, "total").otherwise("state").alias("grain"),
        F.sum("physician_count").alias("physician_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("practice_estimate"),
    )
    return merged.select("grain", "state", "physician_count", "practice_estimate")


def find_heavy_hitter_practices(physicians: DataFrame, share: float) -> DataFrame:
    """Find practices with a large share of all physicians using a frequent-items sketch.

    Returns every practice with at least ``share`` of the physicians, and none with less than half
    of that. The sketch overestimates a share by at most 3.5 / capacity, so it is sized to keep the
    error under a quarter of ``share``.
    """
    if not 0 < share <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {share}.")
    max_items = F.lit(math.ceil(2 / share))
    capacity = F.lit(math.ceil(14 / share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.to_json(address()), capacity
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", capacity)
    top_items = F.call_function("approx_top_k_estimate", "sketch", max_items)
    address_schema = physicians.select(*ADDRESS_COLUMNS).schema
    return (
        physicians.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("physicians"), partial_sketch.alias("sketch"))
        # Group by a constant so that empty input yields no rows rather than an empty sketch.
        .groupBy(F.lit("all"))
        .agg(F.sum("physicians").alias("physicians"), merged_sketch.alias("sketch"))
        .select("physicians", F.inline(top_items))
        .where(F.col("count") >= 0.75 * share * F.col("physicians"))
        .select(
            F.from_json("item", address_schema).alias("address"),
            F.col("count").alias("size_estimate"),
        )
        .select("address.*", "size_estimate")
    )


def compute_size_quantiles(practices: DataFrame) -> DataFrame:
    """Compute the median and upper percentiles of practice size per state."""
    quantiles = _compute_percentiles(
        practices, "state", "practice_size", {"p50": 50, "p90": 90, "p99": 99}
    )
    return quantiles.withColumnRenamed("count", "practice_count")


def compute_tenure_quantiles(
    physicians: DataFrame, taxonomy: DataFrame, as_of: date
) -> DataFrame:
    """Compute percentiles of physician tenure (days since registration) per classification."""
    tenures = (
        explode_non_null_classifications(with_codes(physicians), taxonomy)
        .withColumn("tenure", F.datediff(F.lit(as_of), parse_date("enumeration_date")))
        .where(F.col("tenure") >= 0)
    )
    quantiles = _compute_percentiles(
        tenures, "classification", "tenure", {"p10": 10, "p50": 50, "p90": 90}
    )
    return quantiles.withColumnRenamed("count", "physician_count")


def _compute_percentiles(
    df: DataFrame, key: str, value: str, levels: Mapping[str, int]
) -> DataFrame:
    """Compute the row ``count`` and nearest-rank percentiles of ``value`` per key.

    Sizes and day counts have low cardinality, so a histogram is no larger than a quantile sketch.
    It is also exact, and merges across many tasks whereas a sketch merges in one task per key.
    """
    window = Window.partitionBy(key)
    cumulative_pct = (
        F.sum("count").over(window.orderBy(value)) * 100 / F.sum("count").over(window)
    )
    percentiles = (
        F.min(F.when(F.col("reached") >= level, F.col(value))).alias(name)
        for name, level in levels.items()
    )
    histogram = df.groupBy(key, value).count().withColumn("reached", cumulative_pct)
    return histogram.groupBy(key).agg(F.sum("count").alias("count"), *percentiles)
