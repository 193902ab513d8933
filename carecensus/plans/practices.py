"""Practices: groups of physicians with exactly the same six address fields."""

from pyspark.sql import DataFrame, SparkSession

from carecensus.operators import practices
from carecensus.plans.inputs import read_physicians, read_physicians_and_taxonomy


def practice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the physicians in each practice."""
    return practices.sizes(read_physicians(spark, data_dir))


def normalized_practice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute practice sizes after normalizing case, punctuation, abbreviations and ZIP+4 codes.

    ``spelling_count`` is the number of raw addresses merged into each row.
    """
    return practices.merge_by_normalized_address(practice_sizes(spark, data_dir))


def largest_practices_by_state(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """List the largest practices in each state, with their share of its physicians."""
    return practices.get_largest_by_state(read_physicians(spark, data_dir), top)


def three_physician_rosters(
    spark: SparkSession, data_dir: str, *, size: int = 3
) -> DataFrame:
    """List the practices with exactly ``size`` physicians, along with those physicians' NPIs."""
    return practices.build_rosters(read_physicians(spark, data_dir), size)


def physician_practice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each physician's practice size and seniority rank within the practice.

    Seniority is ranked by enumeration date. Ties share a rank, and a null date gets a null rank.
    """
    return practices.build_physician_profiles(read_physicians(spark, data_dir))


def practice_specialty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each group practice as single- or multi-specialty and find its top specialty."""
    physicians, taxonomy = read_physicians_and_taxonomy(spark, data_dir)
    specialty_counts = practices.count_practice_classifications(
        physicians, taxonomy, by_line=True
    )
    return practices.compute_specialty_mix(specialty_counts)


def city_practice_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of physicians across practices in each city.

    ``concentration`` is the Herfindahl index: 1 for one practice, 1/n for n equally sized ones.
    """
    return practices.compute_city_concentration(practice_sizes(spark, data_dir))
