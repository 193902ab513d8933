"""Read raw CSV deliveries as numbered lines and parse them into records.

A delivery is a DataFrame of ``(file_name, line_no, line_text)``. Files may differ in column order
and contain extra columns, so each line is parsed using the header of its own file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecensus.distributed.joins import lookup_join
from carecensus.functions.arrays import evaluate_once, literal_array
from carecensus.functions.csv_fields import all_fields, fields_at
from carecensus.schema import CODE_COLUMNS, LINES_SCHEMA
from carecensus.sources.tables import create_stream_reader
from carecensus.sources.workspace import materialize

# Maps internal column names to registry CSV headers.
REGISTRY_HEADERS = {
    "npi": "NPI",
    "address_line1": "Provider First Line Business Practice Location Address",
    "address_line2": "Provider Second Line Business Practice Location Address",
    "city": "Provider Business Practice Location Address City Name",
    "state": "Provider Business Practice Location Address State Name",
    "postal_code": "Provider Business Practice Location Address Postal Code",
    "country_code": "Provider Business Practice Location Address Country Code (If outside U.S.)",
    "enumeration_date": "Provider Enumeration Date",
    "deactivation_date": "NPI Deactivation Date",
    "reactivation_date": "NPI Reactivation Date",
    **{
        column: f"Healthcare Provider Taxonomy Code_{slot}"
        for slot, column in enumerate(CODE_COLUMNS, start=1)
    },
}

# Header mappings for a full snapshot, a taxonomy release and the deactivation report.
SNAPSHOT_HEADERS = {
    **REGISTRY_HEADERS,
    "entity_type": "Entity Type Code",
    "replacement_npi": "Replacement NPI",
    "org_name": "Provider Organization Name",
    "legal_org_name": "Provider Organization Name (Legal Business Name)",
    "last_name": "Provider Last Name",
    "legal_last_name": "Provider Last Name (Legal Name)",
    "first_name": "Provider First Name",
    "credential": "Provider Credential Text",
    "phone": "Provider Business Practice Location Address Telephone Number",
}
TAXONOMY_HEADERS = {"code": "Code", "classification": "Classification"}
DEACTIVATION_HEADERS = {"npi": "NPI", "deactivation_date": "NPPES Deactivation Date"}

HEADER = "header"
EMPTY = "empty"
LOADED = "loaded"
REJECTED = "rejected"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a CSV file or directory, or from a ``*.parquet`` lines table.

    Lines end with LF or CRLF; any other CR is kept as data. In a directory, files whose names
    start with ``_`` or ``.`` are treated as markers or incomplete uploads and skipped.
    """
    path = str(path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    return number_lines(_with_file_metadata(spark.read.text(path, lineSep="\n")))


def stream_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a landing directory. Pass each micro-batch to :func:`number_lines`."""
    return _with_file_metadata(
        create_stream_reader(spark, files_per_batch).text(str(path), lineSep="\n")
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add file and split metadata to batch or streaming text lines, and strip a trailing CR."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        stripped_line.alias("line_text"),
    )


def number_lines(raw_lines_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers without shuffling a whole file into one partition.

    Lines are counted per file split, and each split is offset by the total of the preceding splits.
    """
    lines_df = materialize(
        raw_lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    file_window = Window.partitionBy("file_name").orderBy("split", "file_path")
    offset = F.sum("lines").over(file_window) - F.col("lines") + 1 - F.col("first")
    duplicate_name_error = F.raise_error(
        F.concat(F.lit("Two delivered files are named "), "file_name")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "file_path", "split")
        .agg(F.min("position").alias("first"), F.count("*").alias("lines"))
        .select(
            "file_name",
            "split",
            F.when(F.first("file_path").over(file_window) == F.col("file_path"), offset)
            .otherwise(duplicate_name_error)
            .alias("offset"),
        )
    )
    return lookup_join(
        lines_df, materialize(offsets_df), ["file_name", "split"]
    ).select(
        "file_name", (F.col("position") + F.col("offset")).alias("line_no"), "line_text"
    )


def parse_lines(lines_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Assign each line a ``status`` and parse loaded lines into the columns in ``headers``.

    A rejected line keeps its ``line_text`` and gets a ``reason``: ``bad_quoting``, or
    ``no_header`` if its file's first line is missing, empty or rejected. Empty or missing fields
    are null, as are columns missing from the header. Duplicate headers use the first occurrence.
    """
    line_text = F.col("line_text")
    is_first_line = F.col("line_no") == 1
    reason = (
        F.when(line_text == "", None)
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.col("positions").isNull(), "no_header")
    )
    status = (
        F.when(F.col("reason").isNotNull(), REJECTED)
        .when(is_first_line, HEADER)
        .when(line_text == "", EMPTY)
        .otherwise(LOADED)
    )
    return (
        lookup_join(
            lines_df, _parse_header_positions(lines_df, headers), ["file_name"], "left"
        )
        .withColumn("fields", fields_at(line_text, F.col("positions")))
        .withColumn("reason", reason)
        .withColumn("status", status)
        .select(
            "file_name",
            "line_no",
            *(
                F.get("fields", index).alias(column)
                for index, column in enumerate(headers)
            ),
            "reason",
            F.when(F.col("status") == REJECTED, line_text).alias("line_text"),
            "status",
        )
    )


def _parse_header_positions(
    lines_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Return the ``positions`` of ``headers`` (-1 if missing) for each file with a valid header."""

    def find_position(header: Column) -> Column:
        return (F.array_position("names", header) - 1).cast("int")

    line_text = F.col("line_text")
    positions = F.transform(literal_array(headers.values(), "string"), find_position)
    return materialize(
        lines_df.where((F.col("line_no") == 1) & (line_text != ""))
        .withColumn("names", evaluate_once(all_fields(line_text)))
        .where(F.col("names").isNotNull())
        .select("file_name", positions.alias("positions"))
    )


def loaded_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == LOADED).drop("reason", "line_text", "status")


def get_snapshot_records(parsed: DataFrame) -> DataFrame:
    """Return loaded :data:`SNAPSHOT_HEADERS` records, coalescing names with their legal variants."""
    name_exprs = {
        name: F.coalesce(name, f"legal_{name}") for name in ("org_name", "last_name")
    }
    return (
        loaded_records(parsed)
        .withColumns(name_exprs)
        .drop(*(f"legal_{name}" for name in name_exprs))
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    rejected_df = parsed.where(F.col("status") == REJECTED)
    return rejected_df.select("file_name", "line_no", "reason", "line_text")


def build_file_ledger(parsed: DataFrame) -> DataFrame:
    """Count loaded, rejected and empty lines per file, excluding the header line."""
    status_counts = (
        F.count_if((F.col("line_no") != 1) & (F.col("status") == status)).alias(
            f"{status}_lines"
        )
        for status in (LOADED, REJECTED, EMPTY)
    )
    return parsed.groupBy("file_name").agg(*status_counts)
