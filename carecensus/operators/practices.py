"""Aggregations over practices: physicians grouped by null-safe equality on six address fields."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecensus.distributed.joins import HotKeys, lookup_join, spread_join
from carecensus.functions.addresses import (
    SIZE_BANDS,
    address,
    normalized_address,
    size_band,
)
from carecensus.functions.dates import parse_date
from carecensus.functions.tab_lines import decode_line, encode_line
from carecensus.operators.taxonomy import look_up_codes, with_codes
from carecensus.schema import ADDRESS_COLUMNS
from carecensus.sources.workspace import materialize

# Sort key for a practice. The hash comes first so that most comparisons skip the address text.
_PRACTICE_KEY = ("hash", "address")


def sizes(physicians: DataFrame) -> DataFrame:
    """Return one row per practice with its six address fields and ``practice_size``."""
    return physicians.groupBy(*ADDRESS_COLUMNS).agg(F.count("*").alias("practice_size"))


def size_histogram(practices: DataFrame) -> DataFrame:
    """Return ``(state, practice_size, practice_count)``, a small summary for all counts by size."""
    return practices.groupBy("state", "practice_size").agg(
        F.count("*").alias("practice_count")
    )


def _count_practices_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("practice_count"))), F.lit(0))


def count_practices_of_size(histogram: DataFrame, size: int) -> DataFrame:
    """Return a single row with the ``practice_count`` for exactly the given size."""
    return histogram.agg(
        _count_practices_where(F.col("practice_size") == size).alias("practice_count")
    )


def _band_counts() -> list[Column]:
    band = size_band(F.col("practice_size"))
    return [_count_practices_where(band == name).alias(name) for name in SIZE_BANDS]


def size_distribution(histogram: DataFrame) -> DataFrame:
    """Count the practices in each size band per state."""
    return histogram.groupBy("state").agg(*_band_counts())


def summarize_sizes(histogram: DataFrame) -> DataFrame:
    """Return one row of totals: ``practices``, those ``with_three`` physicians, and each band."""
    return histogram.agg(
        _count_practices_where(F.lit(True)).alias("practices"),
        _count_practices_where(F.col("practice_size") == 3).alias("with_three"),
        *_band_counts(),
    )


def merge_by_normalized_address(practices: DataFrame) -> DataFrame:
    """Merge practices that have the same normalized address."""
    return (
        practices.withColumns(normalized_address())
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            F.sum("practice_size").alias("practice_size"),
            F.count("*").alias("spelling_count"),
        )
    )


def get_largest_by_state(physicians: DataFrame, top_n: int) -> DataFrame:
    """Return each state's ``top_n`` largest practices, with ``state_rank`` and ``state_share``.

    Spark applies the rank filter in every task before the shuffle, so each task shuffles only a
    few rows even for a large state.
    """
    tie_breakers = (
        F.asc_nulls_last(column) for column in ADDRESS_COLUMNS if column != "state"
    )
    rank_window = Window.partitionBy("state").orderBy(
        F.desc("practice_size"), *tie_breakers
    )
    largest = (
        sizes(physicians)
        .withColumn("state_rank", F.row_number().over(rank_window))
        .where(F.col("state_rank") <= top_n)
    )
    totals = physicians.groupBy(F.col("state").alias("of_state")).agg(
        F.count("*").alias("total")
    )
    return largest.join(totals, F.col("state").eqNullSafe(F.col("of_state"))).select(
        *largest.columns, (F.col("practice_size") / F.col("total")).alias("state_share")
    )


def _select_with_practice_key(physicians: DataFrame, *columns: Column) -> DataFrame:
    return physicians.select(
        "npi", F.xxhash64(address()).alias("hash"), address(), *columns
    )


def build_rosters(physicians: DataFrame, size: int) -> DataFrame:
    """Return practices of exactly ``size`` physicians, with sorted, comma-separated ``npis``.

    Practices are filtered by size before NPIs are collected, so no list is longer than ``size``.
    """
    members = _select_with_practice_key(physicians)
    matching_practices = (
        members.groupBy(*_PRACTICE_KEY).count().where(F.col("count") == size)
    )
    return (
        spread_join(members, matching_practices, _PRACTICE_KEY, "left_semi")
        .groupBy(*_PRACTICE_KEY)
        .agg(F.array_join(F.sort_array(F.collect_list("npi")), ",").alias("npis"))
        .select("address.*", "npis")
    )


def build_physician_profiles(physicians: DataFrame) -> DataFrame:
    """Return each physician's ``practice_size``, ``size_band`` and in-practice ``seniority_rank``.

    Most practices are ranked with a window over their physicians. To avoid skew on hot keys, the
    window runs over their daily counts instead and the result is joined back to the physicians.
    """
    date_window = Window.partitionBy(*_PRACTICE_KEY).orderBy(F.asc_nulls_last("since"))
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    members = _select_with_practice_key(
        physicians, parse_date("enumeration_date").alias("since")
    )
    hot_keys = HotKeys.find(members, ["hash"])
    profiles = members.where(~hot_keys.matches()).withColumns(
        {
            "practice_size": F.count("*").over(full_window),
            "rank": F.rank().over(date_window).cast("long"),
        }
    )
    if hot_keys:
        skewed_members = members.where(hot_keys.matches()).withColumn(
            "intake", F.struct("address", "since")
        )
        daily_ranks = (
            skewed_members.groupBy(*_PRACTICE_KEY, "since")
            .count()
            .select(
                F.struct("address", "since").alias("intake"),
                F.sum("count").over(full_window).alias("practice_size"),
                (F.sum("count").over(date_window) - F.col("count") + 1).alias("rank"),
            )
        )
        skewed_members = lookup_join(
            skewed_members, materialize(daily_ranks), ["intake"]
        )
        profiles = profiles.unionByName(skewed_members.drop("intake"))
    return profiles.select(
        "npi",
        "practice_size",
        size_band(F.col("practice_size")).alias("size_band"),
        F.when(F.col("since").isNotNull(), F.col("rank")).alias("seniority_rank"),
    )


def compute_city_concentration(practices: DataFrame) -> DataFrame:
    """Compute the largest practice's physician share and the sum of squared shares per city."""
    size = F.col("practice_size")
    physician_count = F.sum("practice_size")
    return (
        practices.dropna(subset=["state", "city"])
        .groupBy("state", "city")
        .agg(
            physician_count.alias("physicians"),
            F.count("*").alias("practices"),
            (F.max(size) / physician_count).alias("largest_share"),
            (F.sum(F.pow(size, 2)) / F.pow(physician_count, 2)).alias("concentration"),
        )
    )


def count_practice_classifications(
    physicians: DataFrame, taxonomy: DataFrame, *, by_line: bool = False
) -> DataFrame:
    """Return ``practice_size`` and ``holders`` (classification -> physician count) per practice.

    Physicians are counted before the map is built, so it has at most one entry per classification
    regardless of practice size.

    ``by_line`` groups on the address encoded as one string, which reduces shuffle size. It returns
    the same practices in a different order, which would change what a seeded model samples.
    """
    group_keys = address_fields = ADDRESS_COLUMNS
    if by_line:
        physicians = physicians.withColumn("line", encode_line(ADDRESS_COLUMNS))
        group_keys = ["line"]
        address_fields = decode_line(F.col("line"), ADDRESS_COLUMNS)
    entry = F.when(
        F.col("classification").isNotNull(), F.struct("classification", "holders")
    )
    return (
        look_up_codes(with_codes(physicians), taxonomy)
        .groupBy(*group_keys, "classification")
        .agg(
            F.count_if("is_holding").alias("holders"),
            F.count_if(F.col("slot") == 1).alias("physicians"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("physicians").alias("practice_size"),
            F.map_from_entries(F.collect_list(entry)).alias("holders"),
        )
        .select(*address_fields, "practice_size", "holders")
    )


def compute_specialty_mix(classification_counts: DataFrame) -> DataFrame:
    """Find each group practice's top classification from :func:`count_practice_classifications`."""
    top_count = F.coalesce(F.array_max(F.map_values("holders")), F.lit(0))
    top_classifications = F.map_filter(
        "holders", lambda name, count: count == F.col("top_count")
    )
    return (
        classification_counts.where(F.col("practice_size") >= 2)
        .withColumn("top_count", top_count)
        .select(
            *ADDRESS_COLUMNS,
            "practice_size",
            F.size("holders").cast("long").alias("classification_count"),
            F.array_min(F.map_keys(top_classifications)).alias("top_classification"),
            "top_count",
            (F.col("top_count") == F.col("practice_size")).alias("single_specialty"),
        )
    )
