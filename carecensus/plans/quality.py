"""Data quality checks to run on a snapshot before reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.operators import quality
from carecensus.plans.inputs import read_tables
from carecensus.sources.output import Output
from carecensus.sources.tables import read_table


def registry_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate registry rows against the rules the reports rely on, and quarantine invalid rows.

    Always writes both ``passed`` and ``quarantined``, even if one is empty. Each invalid row is
    quarantined once, with its ``broken_rules``. Returns one row per provider and violated rule.
    """
    tables = read_tables(spark, data_dir, "providers", "taxonomy", "state_names")
    checked = quality.with_broken_rules(*tables)
    is_invalid = F.size("broken_rules") > 0
    published = Output.for_job(spark, "registry_validation", output_dir).publish(
        passed=checked.where(~is_invalid).drop("broken_rules"),
        quarantined=checked.where(is_invalid),
    )
    return published["quarantined"].select(
        "npi", F.explode("broken_rules").alias("rule_name")
    )


def unknown_taxonomy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes missing from the taxonomy, and count physicians that would fail a strict run."""
    return quality.unknown_codes(*read_tables(spark, data_dir, "providers", "taxonomy"))


def registry_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each registry column: null, empty and distinct counts, maximum length and mode."""
    return quality.profile_columns(read_table(spark, data_dir, "providers"))


def state_standardization(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Map US providers' free-text state values to USPS state codes, and write the mapping."""
    mapping = quality.state_mapping(
        *read_tables(spark, data_dir, "providers", "state_names")
    )
    output = Output.for_job(spark, "state_standardization", output_dir)
    return output.publish(state_mapping=mapping)["state_mapping"]
