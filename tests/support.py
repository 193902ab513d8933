"""Helpers for building small input tables and comparing results. All providers are synthetic."""

import math
from collections.abc import Iterable
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from carecensus import settings
from carecensus.schema import CODE_COLUMNS, TABLE_SCHEMAS
from carecensus.session import session_conf

# Force large-input code paths on small data: disable broadcasts and lower the hot-key threshold.
LARGE_INPUT_CONF = {
    settings.HOT_KEY_ROWS.key: "4",
    settings.SMALL_INPUT_BYTES.key: "0",
    settings.BROADCAST_BYTES.key: "0",
    settings.BUCKET_BYTES.key: "8000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def provider(npi, *codes, **fields) -> dict:
    return {"npi": str(npi), **dict(zip(CODE_COLUMNS, codes)), **fields}


def update(
    update_id: int, changed_at: str, record: dict, received_at: str | None = None
) -> dict:
    timestamps = {"changed_at": changed_at, "received_at": received_at or changed_at}
    parsed = {name: datetime.fromisoformat(text) for name, text in timestamps.items()}
    return {"update_id": update_id, **parsed, **record}


def make_line_rows(file_name: str, lines: Iterable[str], first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=first)
    ]


def add_rows(data_dir, table: str, rows: list[dict]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    fields = (field.split() for field in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), part_path)


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        add_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def get_job_sql(job) -> str | None:
    """Return the query named after a job in its sibling ``*_sql`` module, or None if absent."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def rows(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls last."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_close = all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
                if isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_close, f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, query)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"got {result_df.dtypes}, wanted {expected_dtypes}"
    assert_same_rows(rows(result_df), expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return ``explain("formatted")`` output via the JVM, as capturing stdout isn't thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute a DataFrame with AQE and auto-broadcast off, and sum a metric over its shuffles."""

    def sum_subtree(node) -> int:
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(df.sparkSession, conf):
        df.collect()
        return sum_subtree(df._jdf.queryExecution().executedPlan())


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph given as ``(a, b)`` edges."""
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {id(c): c for c in component_by_node.values()}.values()
    }
