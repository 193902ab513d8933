"""Jobs that select the physician and psychologist cohorts and summarize them by location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carecensus.defaults import (
    PHYSICIAN_PREFIX,
    PSYCHOLOGIST_CLASSIFICATION,
    PSYCHOLOGIST_PREFIX,
)
from carecensus.functions.codes import as_flag, is_psychologist
from carecensus.operators import cohorts
from carecensus.plans.inputs import read_tables
from carecensus.schema import ADDRESS_COLUMNS
from carecensus.sources.tables import read_table


def physician_cohort(
    spark: SparkSession, data_dir: str, *, prefix: str = PHYSICIAN_PREFIX
) -> DataFrame:
    """Select the physicians, with their address and whether they are also psychologists."""
    cohort = cohorts.filter_by_code_prefix(
        read_table(spark, data_dir, "providers"), prefix
    )
    also_psychologist = as_flag(is_psychologist()).alias("also_psychologist")
    return cohort.select("npi", *ADDRESS_COLUMNS, also_psychologist)


def psychologists_by_state(
    spark: SparkSession, data_dir: str, *, prefix: str = PSYCHOLOGIST_PREFIX
) -> DataFrame:
    """Count psychologists by raw ``state`` value, without normalization."""
    cohort = cohorts.filter_by_code_prefix(
        read_table(spark, data_dir, "providers"), prefix
    )
    return cohorts.count_by_state(cohort)


def cohort_by_classification(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = (PSYCHOLOGIST_CLASSIFICATION,)
) -> DataFrame:
    """Select providers by taxonomy classification, so codes with a new prefix also match."""
    providers, taxonomy = read_tables(spark, data_dir, "providers", "taxonomy")
    cohort = cohorts.filter_by_classification(providers, taxonomy, names)
    return cohort.select("npi", "state", "matching_codes")


def cohort_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prefix-based and taxonomy-based cohort membership by state."""
    providers, taxonomy = read_tables(spark, data_dir, "providers", "taxonomy")
    return cohorts.compare_cohort_rules(providers, taxonomy)


def psychologist_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, by state, how many psychologists work at the same address as a physician."""
    return cohorts.colocation_by_state(read_table(spark, data_dir, "providers"))
