"""Input readers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.operators import cohorts
from carecensus.sources import csv_lines
from carecensus.sources.tables import read_table, table_path


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_physicians(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Read the physicians from the snapshot, optionally filtered to ``states``."""
    physicians = cohorts.physicians(read_table(spark, data_dir, "providers"))
    return (
        physicians if states is None else cohorts.filter_by_states(physicians, states)
    )


def read_physicians_and_taxonomy(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_physicians(spark, data_dir), read_table(spark, data_dir, "taxonomy")]


def read_delivery(
    spark: SparkSession, data_dir: str, table: str, path: str | None
) -> DataFrame:
    """Read raw CSV lines from ``path`` if given, otherwise from the stored ``table``."""
    return csv_lines.read_lines(spark, path or table_path(data_dir, table))


def read_deactivations(
    spark: SparkSession, data_dir: str, path: str | None
) -> DataFrame:
    """Read the deactivation report from the CSV at ``path`` if given, else the stored table."""
    if path is None:
        return read_table(spark, data_dir, "deactivations")
    lines = csv_lines.read_lines(spark, path)
    parsed = csv_lines.parse_lines(lines, csv_lines.DEACTIVATION_HEADERS)
    rows = parsed.where(F.col("status").isin(csv_lines.LOADED, csv_lines.REJECTED))
    # Use a malformed line's raw text as its NPI so it is quarantined like any other invalid row.
    return rows.select(F.coalesce("npi", "line_text").alias("npi"), "deactivation_date")
