"""Exact similarity self-join on the trigram sets of strings.

Uses prefix filtering (Bayardo et al. 2007; Xiao et al. 2008): with trigrams sorted by ascending
frequency, the prefixes of two similar sets must overlap. Short strings join on pairs of shared
trigrams (Wang et al. 2012), which keeps buckets small when a block contains so many strings that
no single trigram is rare.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.joins import HotKeys
from carecensus.functions.arrays import evaluate_once, literal_array
from carecensus.functions.text import ascii_upper, trigrams
from carecensus.settings import HOT_KEY_ROWS
from carecensus.sources.workspace import materialize

# Sets up to this size join on trigram pairs. Larger sets would generate too many pair keys.
_SHORT_SET_SIZE = 48

_FREQUENCY_BUCKETS = 1 << 14


def find_similar_pairs(
    df: DataFrame, block_cols: Sequence[str], text_col: str, threshold: float
) -> DataFrame:
    """Find all pairs of distinct strings per block with trigram Jaccard similarity >= threshold.

    Returns the blocking columns, ``text_a``, ``text_b`` and ``similarity``, with
    ``text_a < text_b``. ASCII case is ignored. Rows with a null blocking or text column and
    strings shorter than three code points produce no pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    min_sim = Fraction(str(threshold))
    texts = materialize(
        df.select(*block_cols, F.col(text_col).alias("text")).dropna().distinct()
    )
    gram_sets = materialize(_sort_trigrams_by_frequency(texts))

    # The larger set of each pair is the probe side, so the smaller set can use a shorter prefix.
    larger = _explode_join_keys(
        gram_sets, block_cols, "larger", min_sim, _SHORT_SET_SIZE / min_sim
    )
    smaller = _explode_join_keys(
        gram_sets, block_cols, "smaller", 2 * min_sim / (1 + min_sim), _SHORT_SET_SIZE
    )
    # Join cost is quadratic in bucket size, so salt well below the usual hot-key threshold.
    max_bucket_rows = 10 * math.isqrt(HOT_KEY_ROWS.get(df.sparkSession))
    candidates = (
        HotKeys.find(larger, [*block_cols, "key"], max_bucket_rows)
        .join(larger, smaller)
        .where(_may_be_similar(F.col("larger"), F.col("smaller"), min_sim))
        .select(
            *block_cols,
            F.least("larger.text", "smaller.text").alias("text_a"),
            F.greatest("larger.text", "smaller.text").alias("text_b"),
            (F.col("larger.size") + F.col("smaller.size")).alias("sizes"),
        )
        .distinct()
    )

    overlap_expr = F.size(
        F.array_intersect(_trigrams("text_a"), _trigrams("text_b"))
    ).cast("long")
    overlap_size = F.col("shared")
    union_size = F.col("sizes") - F.col("shared")
    return (
        candidates.withColumn("shared", evaluate_once(overlap_expr))
        .where(overlap_size * min_sim.denominator >= union_size * min_sim.numerator)
        .select(
            *block_cols,
            "text_a",
            "text_b",
            (overlap_size / union_size).alias("similarity"),
        )
    )


def _trigrams(text_col: str) -> Column:
    return trigrams(ascii_upper(F.col(text_col)))


def _sort_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Add ``grams``, each string's trigrams sorted by ascending frequency.

    Any consistent order gives correct results, so frequencies are approximated with a fixed
    number of hash buckets. The counts are sent to every task, so sorting needs no shuffle.
    """

    def hash_bucket(gram: Column) -> Column:
        return F.pmod(F.hash(gram), F.lit(_FREQUENCY_BUCKETS))

    grams = texts.select(F.explode(_trigrams("text")).alias("gram"))
    counts = dict(grams.groupBy(hash_bucket(F.col("gram"))).count().collect())
    frequency = literal_array(
        [counts.get(index, 0) for index in range(_FREQUENCY_BUCKETS)], "bigint"
    )

    def with_frequency(gram: Column) -> Column:
        return F.struct(
            frequency[hash_bucket(gram)].alias("frequency"), gram.alias("gram")
        )

    sorted_grams = F.sort_array(F.transform(_trigrams("text"), with_frequency))
    return texts.withColumn("grams", sorted_grams["gram"])


def _explode_join_keys(
    gram_sets: DataFrame,
    block_cols: Sequence[str],
    side: str,
    min_overlap: Fraction,
    max_paired_size: Fraction,
) -> DataFrame:
    """Emit one row per set and prefix join key, for a trigram overlap ratio >= ``min_overlap``."""
    grams = F.col("grams")
    size = F.size("grams").cast("long")
    unmatched_ratio = 1 - min_overlap
    max_unmatched = F.floor(
        size * unmatched_ratio.numerator / unmatched_ratio.denominator
    ).cast("int")

    def hash_pairs(first: Column, position: Column) -> Column:
        following = F.slice(grams, position + 2, max_unmatched + 1 - position)
        return F.transform(following, lambda second: F.xxhash64(first, second))

    prefix = F.slice(grams, 1, max_unmatched + 1)
    pair_keys = F.flatten(F.transform(prefix, hash_pairs))
    single_keys = F.transform(prefix, lambda gram: F.xxhash64(gram))
    can_match_on_one_gram = size <= math.floor(1 / min_overlap)
    keys = F.concat(
        F.when(size <= math.floor(max_paired_size), pair_keys).otherwise(F.array()),
        F.when((size > _SHORT_SET_SIZE) | can_match_on_one_gram, single_keys).otherwise(
            F.array()
        ),
    )
    summary = F.struct(
        "text", size.alias("size"), _fingerprint(grams).alias("fingerprint")
    )
    return gram_sets.select(*block_cols, "grams", summary.alias(side)).select(
        *block_cols, side, F.explode(keys).alias("key")
    )


def _fingerprint(grams: Column) -> Column:
    """Build a 64-bit bitmap by XORing one hashed bit per trigram."""

    def flip_bit(bitmap: Column, gram: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(gram), F.lit(64))
        )
        return bitmap.bitwiseXOR(bit)

    return F.aggregate(grams, F.lit(0).cast("long"), flip_bit)


def _may_be_similar(larger: Column, smaller: Column, min_sim: Fraction) -> Column:
    """Apply cheap bitmap and length filters that have no false negatives.

    The size of two sets' symmetric difference is at least the Hamming distance between their
    fingerprints (Sandes et al. 2020), and at least the difference between their sizes.
    """
    hamming_distance = F.bit_count(
        larger["fingerprint"].bitwiseXOR(smaller["fingerprint"])
    )
    min_diff = F.greatest(hamming_distance, larger["size"] - smaller["size"])
    max_diff_ratio = (1 - min_sim) / (1 + min_sim)
    return (
        (
            min_diff * max_diff_ratio.denominator
            <= (larger["size"] + smaller["size"]) * max_diff_ratio.numerator
        )
        & (larger["size"] >= smaller["size"])
        & (larger["text"] != smaller["text"])
    )
