"""Jobs that analyze physicians by specialty.

A physician's classifications are the distinct classifications of all codes before the first empty
slot, including non-physician codes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carecensus.operators import classifications, cohorts
from carecensus.operators.taxonomy import explode_classifications, with_codes
from carecensus.plans.inputs import read_delivery, read_physicians_and_taxonomy
from carecensus.sources import csv_lines
from carecensus.sources.output import Output
from carecensus.sources.problems import UNKNOWN_CODES, report_problems
from carecensus.sources.tables import read_table
from carecensus.sources.workspace import materialize


def physician_classifications(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Explode each physician's code slots into one row per classification, with its first slot.

    Unknown codes are skipped and reported; with ``strict`` they fail the run.
    """
    physicians, taxonomy = read_physicians_and_taxonomy(spark, data_dir)
    unknown_codes = classifications.unknown_code_counts(
        classifications.count_outcomes(physicians, taxonomy)
    )
    with Output.for_job(
        spark, "physician_classifications", output_dir
    ).new_version() as version:
        report_problems(version, UNKNOWN_CODES, unknown_codes, strict)
    exploded = explode_classifications(
        with_codes(physicians), taxonomy
    ).withColumnRenamed("slot", "first_slot")
    return exploded.select("npi", "state", "classification", "first_slot")


def classification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physicians by state and classification, ranked within each state."""
    outcomes = classifications.count_outcomes(
        *read_physicians_and_taxonomy(spark, data_dir)
    )
    return classifications.rank_within_state(classifications.classified(outcomes))


def domestic_top_classification(
    spark: SparkSession, data_dir: str, *, home_codes: Sequence[str] = ()
) -> DataFrame:
    """Find each state's most common classification among domestic physicians only.

    Domestic physicians have no country code. Add ``US`` to ``home_codes`` for feeds that set it.
    """
    physicians, taxonomy = read_physicians_and_taxonomy(spark, data_dir)
    domestic = cohorts.filter_domestic(physicians, home_codes)
    return classifications.top_by_state(
        classifications.count_outcomes(domestic, taxonomy)
    )


def classification_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physicians by state and classification, with distinct counts for the subtotals.

    ``grain`` is ``state_classification``, ``state``, ``classification`` or ``total``.
    """
    return classifications.rollup(*read_physicians_and_taxonomy(spark, data_dir))


def classification_supply_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which classifications are under-represented, absent or over-represented in each state.

    ``location_quotient`` is a classification's share of the state's physicians divided by its
    share of the physicians in all listed states.
    """
    physicians, taxonomy = read_physicians_and_taxonomy(spark, data_dir)
    state_names = read_table(spark, data_dir, "state_names")
    return classifications.supply_by_state(physicians, taxonomy, state_names)


def classification_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of physician classifications."""
    return classifications.count_classification_pairs(
        *read_physicians_and_taxonomy(spark, data_dir)
    )


def taxonomy_release_impact(
    spark: SparkSession, data_dir: str, *, taxonomy_path: str | None = None
) -> DataFrame:
    """Show how a new taxonomy release changes the number of physicians in each classification.

    ``taxonomy_path`` is the release's CSV file. If omitted, the lines in ``data_dir`` are used.
    """
    physicians, taxonomy = read_physicians_and_taxonomy(spark, data_dir)
    lines = read_delivery(spark, data_dir, "taxonomy_lines", taxonomy_path)
    new_taxonomy = csv_lines.loaded_records(
        csv_lines.parse_lines(lines, csv_lines.TAXONOMY_HEADERS)
    )
    return classifications.release_impact(
        physicians, taxonomy, materialize(new_taxonomy)
    )
