"""Data quality checks and column profiling for a registry snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.joins import lookup_join
from carecensus.functions.addresses import is_domestic
from carecensus.functions.arrays import distinct_non_null
from carecensus.functions.codes import (
    distinct_codes,
    has_slot_gap,
    is_physician,
    leading_codes,
)
from carecensus.functions.dates import is_malformed, parse_date
from carecensus.functions.identifiers import is_valid_npi
from carecensus.functions.text import ascii_letters
from carecensus.operators.cohorts import count_by_state
from carecensus.operators.taxonomy import with_matching_code_count
from carecensus.schema import DATE_COLUMNS


def with_listed_state(providers: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add ``listed_state``: the state if it exactly matches a state code, otherwise null."""
    state_lookup = state_names.select("state_code", "state_code").toDF(
        "state", "listed_state"
    )
    return lookup_join(providers, state_lookup, ["state"], "left")


def with_broken_rules(
    providers: DataFrame, taxonomy: DataFrame, state_names: DataFrame
) -> DataFrame:
    """Validate rows against the reports' assumptions, listing failed rules in ``broken_rules``."""
    parsed_dates = {column: F.col(f"parsed_{column}") for column in DATE_COLUMNS}
    enumerated, deactivated, reactivated = parsed_dates.values()
    rules = {
        "bad_npi": ~is_valid_npi(F.coalesce("npi", F.lit(""))),
        "bad_date": F.greatest(
            *(
                is_malformed(F.col(column), parsed)
                for column, parsed in parsed_dates.items()
            )
        ),
        "slot_gap": has_slot_gap(),
        "unknown_code": F.col("listed_codes") < F.size(distinct_codes()),
        "unlisted_state": is_domestic()
        & ~F.col("state").eqNullSafe(F.col("listed_state")),
        "deactivated_before_enumeration": deactivated < enumerated,
        "reactivated_without_deactivation": reactivated.isNotNull()
        & deactivated.isNull(),
    }
    violations = distinct_non_null(
        F.array(*(F.when(fails, name) for name, fails in rules.items()))
    )
    return (
        with_matching_code_count(
            with_listed_state(providers, state_names), taxonomy, "listed_codes"
        )
        .withColumns(
            {f"parsed_{column}": parse_date(column) for column in DATE_COLUMNS}
        )
        .select(*providers.columns, violations.alias("broken_rules"))
    )


def unknown_codes(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the codes in use that are missing from the taxonomy, with provider counts.

    ``blocking_physicians`` counts physicians with the code in a slot a classification run reads.
    """
    lookup_codes = F.when(is_physician(), leading_codes()).alias("looked_up")
    codes = providers.select(lookup_codes, F.explode(distinct_codes()).alias("code"))
    return (
        codes.groupBy("code")
        .agg(
            F.count("*").alias("provider_count"),
            F.count_if(F.array_contains("looked_up", F.col("code"))).alias(
                "blocking_physicians"
            ),
        )
        .join(taxonomy.select("code"), "code", "left_anti")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts, max length and mode for each string column.

    A single scan counts every (column, value) pair, so a skewed value shuffles one row per task.
    """
    value, count = F.col("value"), F.col("count")
    frequencies = (
        df.select(F.posexplode(F.array(*df.columns)).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    placeholder_rows = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        frequencies.union(placeholder_rows)
        .groupBy(F.lit(df.columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def state_mapping(providers: DataFrame, state_names: DataFrame) -> DataFrame:
    """Map each raw domestic state value to its state code, if any, comparing letters only.

    A value may be a code, a name, or both in either order. Misspellings are not corrected.
    """
    code = F.col("state_code")
    name = F.col("state_name")
    variants = F.array(code, name, F.concat(code, name), F.concat(name, code))
    state_lookup = (
        state_names.withColumn("form", F.explode(variants))
        .groupBy(ascii_letters(F.col("form")).alias("letters"))
        .agg(F.min(code).alias("state_code"))
        .where(F.col("letters") != "")
    )
    return (
        count_by_state(providers.where(is_domestic() & F.col("state").isNotNull()))
        .withColumn("letters", ascii_letters(F.col("state")))
        .join(state_lookup, "letters", "left")
        .select("state", "state_code", "provider_count")
    )
