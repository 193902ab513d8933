"""Provider cohort filters and counts by state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecensus.defaults import PHYSICIAN_CATEGORY, PSYCHOLOGIST_CLASSIFICATION
from carecensus.functions.codes import (
    as_flag,
    has_code_prefix,
    is_physician,
    is_psychologist,
)
from carecensus.operators.taxonomy import with_matching_code_count
from carecensus.schema import ADDRESS_COLUMNS


def filter_by_code_prefix(providers: DataFrame, prefix: str) -> DataFrame:
    """Return providers with a code that starts with ``prefix``, in any slot."""
    return providers.where(has_code_prefix(prefix))


def physicians(providers: DataFrame) -> DataFrame:
    return providers.where(is_physician())


def psychologists(providers: DataFrame) -> DataFrame:
    return providers.where(is_psychologist())


def filter_by_states(df: DataFrame, states: Sequence[str]) -> DataFrame:
    """Return rows whose state exactly matches one of ``states``."""
    return df.where(F.col("state").isin(list(states)))


def filter_domestic(
    providers: DataFrame, domestic_codes: Sequence[str] = ()
) -> DataFrame:
    """Return providers whose country code is null or in ``domestic_codes``."""
    country = F.col("country_code")
    return providers.where(country.isNull() | country.isin(list(domestic_codes)))


def filter_by_classification(
    providers: DataFrame, taxonomy: DataFrame, classifications: Sequence[str]
) -> DataFrame:
    """Return providers with a code that any taxonomy row maps to one of ``classifications``.

    Adds ``matching_codes``, the number of distinct matching codes across all slots.
    """
    matching_taxonomy = taxonomy.where(
        F.col("classification").isin(list(classifications))
    )
    with_counts = with_matching_code_count(
        providers, matching_taxonomy, "matching_codes"
    )
    return with_counts.where(F.col("matching_codes") > 0)


def count_by_state(providers: DataFrame) -> DataFrame:
    """Return ``(state, provider_count)``. States are matched exactly; null is its own group."""
    return providers.groupBy("state").agg(F.count("*").alias("provider_count"))


def top_state(counts: DataFrame) -> DataFrame:
    """Return the row with the highest ``provider_count``, breaking ties by state, nulls last."""
    return counts.orderBy(F.desc("provider_count"), F.asc_nulls_last("state")).limit(1)


def flag_top_state(counts: DataFrame) -> DataFrame:
    """Add ``is_top``, true only for the row returned by :func:`top_state`."""
    top_state_code = top_state(counts).select("state").scalar()
    return counts.withColumn("is_top", F.col("state").eqNullSafe(top_state_code))


def compare_cohort_rules(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count providers matched by code prefix, by taxonomy, or by both, per cohort and state."""
    rules = {
        "physician": (is_physician(), F.col("category") == PHYSICIAN_CATEGORY),
        "psychologist": (
            is_psychologist(),
            F.col("classification") == PSYCHOLOGIST_CLASSIFICATION,
        ),
    }
    rule_results = []
    for cohort, (prefix_rule, taxonomy_rule) in rules.items():
        providers = with_matching_code_count(
            providers, taxonomy.where(taxonomy_rule), f"{cohort}_codes"
        )
        rule_results.append(
            F.struct(F.lit(cohort), as_flag(prefix_rule), F.col(f"{cohort}_codes") > 0)
        )
    by_prefix = F.col("by_prefix")
    by_taxonomy = F.col("by_taxonomy")
    exploded_results = F.inline(F.array(*rule_results)).alias(
        "cohort", "by_prefix", "by_taxonomy"
    )
    return (
        providers.select("state", exploded_results)
        .where(by_prefix | by_taxonomy)
        .groupBy("cohort", "state")
        .agg(
            F.count_if(by_prefix & by_taxonomy).alias("both_rules"),
            F.count_if(~by_taxonomy).alias("prefix_only"),
            F.count_if(~by_prefix).alias("taxonomy_only"),
        )
    )


def colocation_by_state(providers: DataFrame) -> DataFrame:
    """Per state, count psychologists at the street address of a physician other than themselves.

    Uses per-address counts to avoid a self-join on providers.
    """
    physician_flag = F.col("physician")
    psychologist_flag = F.col("psychologist")
    address_counts = (
        providers.withColumns(
            {"physician": is_physician(), "psychologist": is_psychologist()}
        )
        .where(physician_flag | psychologist_flag)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            F.count_if(physician_flag).alias("physicians"),
            F.count_if(psychologist_flag).alias("psychologists"),
            F.count_if(physician_flag & psychologist_flag).alias("both"),
        )
        .where(F.col("psychologists") > 0)
    )
    colocated_count = (
        F.when(F.col("address_line1").isNull() | (F.col("physicians") == 0), 0)
        .when(F.col("physicians") == 1, F.col("psychologists") - F.col("both"))
        .otherwise(F.col("psychologists"))
    )
    return (
        address_counts.groupBy("state")
        .agg(
            F.sum("psychologists").alias("psychologists"),
            F.sum(colocated_count).alias("colocated"),
        )
        .withColumn("colocated_share", F.col("colocated") / F.col("psychologists"))
    )
