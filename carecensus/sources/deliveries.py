"""Storage for ingested registry CSV files, with each file loaded exactly once."""

from pyspark.sql import DataFrame

from carecensus.distributed.joins import lookup_join
from carecensus.sources.csv_lines import (
    LOADED,
    REGISTRY_HEADERS,
    REJECTED,
    build_file_ledger,
    parse_lines,
)
from carecensus.sources.keyed_table import KeyedTable
from carecensus.sources.output import Output
from carecensus.sources.tables import create_empty_df
from carecensus.sources.workspace import materialize, work_scope

_LINE_KEY_SCHEMA = "file_name string, line_no bigint"
_RECORDS_SCHEMA = ", ".join(
    [_LINE_KEY_SCHEMA, *(f"{column} string" for column in REGISTRY_HEADERS)]
)
_QUARANTINE_SCHEMA = f"{_LINE_KEY_SCHEMA}, reason string, line_text string"
_LEDGER_SCHEMA = (
    "file_name string, loaded_lines bigint, rejected_lines bigint, empty_lines bigint"
)


class DeliveryStore:
    """Stores loaded records, quarantined lines and a ledger of their source files.

    All three are committed in one version, so each file is ingested atomically. Records and
    quarantined lines are partitions of one table, so both are parsed and written in a single pass.
    """

    def __init__(self, output: Output):
        self.output = output
        self._ledger = KeyedTable(output, "ledger", ["file_name"])

    @work_scope()
    def load(self, lines_df: DataFrame) -> None:
        """Load complete files, skipping file names already in the ledger."""
        write_ledger = self._ledger.replace
        if self.output.current():
            ingested_df = self._ledger.rows_for(
                materialize(lines_df.select("file_name").distinct())
            )
            lines_df = lookup_join(
                lines_df, ingested_df.select("file_name"), ["file_name"], "left_anti"
            )
            write_ledger = self._ledger.upsert
            if lines_df.isEmpty():
                return
        with self.output.new_version("load") as version:
            parsed_df = version.write(
                "lines", parse_lines(lines_df, REGISTRY_HEADERS), ["status"]
            )
            write_ledger(version, build_file_ledger(parsed_df))

    def records(self) -> DataFrame:
        return self.output.read_appended(f"lines/status={LOADED}", _RECORDS_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.output.read_appended(f"lines/status={REJECTED}", _QUARANTINE_SCHEMA)

    def ledger(self) -> DataFrame:
        if not self.output.current():
            return create_empty_df(self.output.spark, _LEDGER_SCHEMA)
        return self._ledger.read()
