"""Ingestion of raw CSV deliveries into tables."""

from pyspark.sql import DataFrame, SparkSession

from carecensus.operators.history import deduplicate_by_load_order
from carecensus.operators.taxonomy import build_classification_lookup
from carecensus.plans.inputs import read_delivery
from carecensus.sources import csv_lines
from carecensus.sources.deliveries import DeliveryStore
from carecensus.sources.output import Output
from carecensus.sources.workspace import materialize


def registry_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the wide registry CSV files into a table, keeping only the columns the reports use.

    ``registry_path`` is a CSV file or directory and defaults to the lines stored in ``data_dir``.
    Lines with malformed quoting are quarantined, and previously loaded files are skipped. Returns
    the full table, including each record's ``file_name`` and ``line_no``.
    """
    lines = read_delivery(spark, data_dir, "registry_lines", registry_path)
    delivery_store = DeliveryStore(
        Output.for_job(spark, "registry_csv_load", output_dir)
    )
    delivery_store.load(lines)
    return delivery_store.records()


def registry_snapshot_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the ``providers`` table used by downstream jobs from registry CSV files.

    Deduplicates by NPI, keeping the last record by file name and line number. Unparsable lines go
    to ``rejected_lines`` and records without an NPI to ``unidentified``. The published version can
    be used as a ``data_dir``.
    """
    lines = read_delivery(spark, data_dir, "registry_lines", registry_path)
    parsed = materialize(csv_lines.parse_lines(lines, csv_lines.SNAPSHOT_HEADERS))
    records = csv_lines.get_snapshot_records(parsed)
    tables = {
        "providers.parquet": deduplicate_by_load_order(records),
        "rejected_lines": csv_lines.rejected_lines(parsed),
        "unidentified": records.where(records["npi"].isNull()),
    }
    output = Output.for_job(spark, "registry_snapshot_from_csv", output_dir)
    return output.publish(**tables)["providers.parquet"]


def taxonomy_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    taxonomy_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a taxonomy release from CSV into a lookup table with one classification per code.

    ``taxonomy_path`` is a CSV file and defaults to the lines stored in ``data_dir``. Writes
    ``lookup`` and ``rejected_lines``, and returns the lookup table.
    """
    lines = read_delivery(spark, data_dir, "taxonomy_lines", taxonomy_path)
    parsed = csv_lines.parse_lines(lines, csv_lines.TAXONOMY_HEADERS)
    published = Output.for_job(spark, "taxonomy_csv_load", output_dir).publish(
        lookup=build_classification_lookup(csv_lines.loaded_records(parsed)),
        rejected_lines=csv_lines.rejected_lines(parsed),
    )
    return published["lookup"]
