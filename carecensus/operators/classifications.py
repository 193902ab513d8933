"""Physician counts by classification.

Physicians are pre-aggregated by code list, so the taxonomy lookup runs once per list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecensus.distributed.joins import lookup_join
from carecensus.operators.taxonomy import (
    count_code_lists,
    look_up_codes,
    explode_non_null_classifications,
)
from carecensus.sources.workspace import materialize


def _physicians(condition: Column | bool = True) -> Column:
    return F.sum(F.when(F.lit(condition), F.col("provider_count")).otherwise(0))


def count_outcomes(physicians: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return ``provider_count`` by state and ``classification``, and by state and ``unknown_code``.

    Computing both lets one registry scan produce the counts and the unknown-code report.
    """
    return count_outcomes_from_code_lists(
        count_code_lists(physicians, "state"), taxonomy
    )


def count_outcomes_from_code_lists(
    code_lists: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Compute :func:`count_outcomes` from physicians pre-aggregated by state and code list."""
    return (
        look_up_codes(code_lists, taxonomy)
        .where(F.col("is_holding") | F.col("unknown_code").isNotNull())
        .groupBy("state", "classification", "unknown_code")
        .agg(_physicians().alias("provider_count"))
    )


def classified(outcomes: DataFrame) -> DataFrame:
    """Return distinct physician counts as ``(state, classification, provider_count)``."""
    return outcomes.where(F.col("unknown_code").isNull()).drop("unknown_code")


def unknown_code_counts(outcomes: DataFrame) -> DataFrame:
    """Return ``(code, provider_count)`` for codes missing from the taxonomy."""
    return (
        outcomes.where(F.col("unknown_code").isNotNull())
        .groupBy(F.col("unknown_code").alias("code"))
        .agg(_physicians().alias("provider_count"))
    )


def rank_within_state(counts: DataFrame) -> DataFrame:
    """Add ``state_rank``, ordered by count descending, then classification with nulls last."""
    sort_order = F.desc("provider_count"), F.asc_nulls_last("classification")
    state_window = Window.partitionBy("state").orderBy(*sort_order)
    return counts.withColumn("state_rank", F.row_number().over(state_window))


def top_by_state(outcomes: DataFrame) -> DataFrame:
    """Return the most common physician classification in each state."""
    ranked = rank_within_state(classified(outcomes))
    return ranked.where(F.col("state_rank") == 1).drop("state_rank")


def _count_classification_sets(
    physicians: DataFrame, taxonomy: DataFrame, *group_cols: str
) -> DataFrame:
    """Count physicians per code list, adding its sorted set of classifications as ``held``.

    Code lists with no non-null classification are dropped.
    """
    code_lists = count_code_lists(physicians, *group_cols)
    return (
        explode_non_null_classifications(code_lists, taxonomy)
        .groupBy(*code_lists.columns)
        .agg(F.sort_array(F.collect_list("classification")).alias("held"))
    )


def rollup(physicians: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count distinct physicians by state and classification, by each alone, and in total.

    Each physician has one state, so summing across states does not double count. For subtotals
    across classifications, each physician is also counted once under a null classification, which
    avoids a distinct count.
    """
    classifications_with_null = F.array_append("held", F.lit(None).cast("string"))
    has_classification = F.col("classification").isNotNull()
    state_grain = F.when(has_classification, "state_classification").otherwise("state")
    national_grain = F.when(has_classification, "classification").otherwise("total")
    rollup_levels = F.array(
        F.struct(state_grain.alias("grain"), "state"),
        F.struct(national_grain.alias("grain"), F.lit(None).alias("state")),
    )
    return (
        _count_classification_sets(physicians, taxonomy, "state")
        .withColumn("classification", F.explode(classifications_with_null))
        .select(F.inline(rollup_levels), "classification", "provider_count")
        .groupBy("grain", "state", "classification")
        .agg(_physicians().alias("physician_count"))
    )


def supply_by_state(
    physicians: DataFrame, taxonomy: DataFrame, state_names: DataFrame
) -> DataFrame:
    """Return the physician count and location quotient per listed state and classification.

    Combinations with a count of zero are included.
    """
    counts = materialize(
        look_up_codes(count_code_lists(physicians, "state"), taxonomy)
        .groupBy("state", "classification")
        .agg(
            _physicians(F.col("is_holding")).alias("holders"),
            _physicians(F.col("slot") == 1).alias("physicians"),
        )
    )
    valid_states = state_names.select(F.col("state_code").alias("state"))
    counts = lookup_join(counts, valid_states, ["state"], "left_semi")
    state_totals = counts.groupBy("state").agg(F.sum("physicians").alias("in_state"))
    national_totals = (
        counts.groupBy("classification")
        .agg(F.sum("holders").alias("national"))
        .dropna()
    )

    all_classifications = national_totals.agg(F.collect_list(F.struct("*"))).scalar()
    total_physicians = state_totals.agg(F.sum("in_state")).scalar()
    provider_count = F.coalesce("holders", F.lit(0))
    location_quotient = (provider_count / F.col("in_state")) / (
        F.col("national") / total_physicians
    )
    return (
        state_totals.withColumn("every_classification", all_classifications)
        .select("state", "in_state", F.inline("every_classification"))
        .join(counts, ["state", "classification"], "left")
        .select(
            "state",
            "classification",
            provider_count.alias("provider_count"),
            location_quotient.alias("location_quotient"),
        )
    )


def count_classification_pairs(physicians: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the physician count and lift for each pair of co-occurring classifications.

    Pairs are generated once per distinct classification set, which has at most fifteen elements.
    """
    set_counts = materialize(
        _count_classification_sets(physicians, taxonomy)
        .groupBy("held")
        .agg(_physicians().alias("provider_count"))
    )
    exploded = set_counts.select(
        "*", F.posexplode("held").alias("position", "classification_a")
    )
    classification_counts = exploded.groupBy("classification_a").agg(_physicians())
    remaining_classifications = F.slice("held", F.col("position") + 2, F.size("held"))
    total_physicians = set_counts.agg(_physicians().cast("double")).scalar()
    count_product = F.col("holders_a").cast("double") * F.col("holders_b")
    return (
        exploded.withColumn("classification_b", F.explode(remaining_classifications))
        .groupBy("classification_a", "classification_b")
        .agg(_physicians().alias("pair_count"))
        .join(
            classification_counts.toDF("classification_a", "holders_a"),
            "classification_a",
        )
        .join(
            classification_counts.toDF("classification_b", "holders_b"),
            "classification_b",
        )
        .select(
            "classification_a",
            "classification_b",
            "pair_count",
            (F.col("pair_count") * total_physicians / count_product).alias("lift"),
        )
    )


def release_impact(
    physicians: DataFrame, old_taxonomy: DataFrame, new_taxonomy: DataFrame
) -> DataFrame:
    """Count physicians per classification under two taxonomy releases, with gains and losses."""
    code_lists = count_code_lists(physicians)
    old_classifications, new_classifications = (
        explode_non_null_classifications(code_lists, release).withColumn(
            "is_new", F.lit(is_new)
        )
        for release, is_new in ((old_taxonomy, False), (new_taxonomy, True))
    )
    in_old, in_new = F.col("was"), F.col("now")
    return (
        old_classifications.union(new_classifications)
        .groupBy(*code_lists.columns, "classification")
        .agg(F.bool_or(~F.col("is_new")).alias("was"), F.bool_or("is_new").alias("now"))
        .groupBy("classification")
        .agg(
            _physicians(in_old).alias("old_count"),
            _physicians(in_new).alias("new_count"),
            _physicians(~in_old).alias("gained"),
            _physicians(~in_new).alias("lost"),
        )
    )
