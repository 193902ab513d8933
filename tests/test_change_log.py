"""Test change log edge cases and shuffle size. All providers are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from carecensus.operators.history import build_change_log
from carecensus.plans.history import registry_change_log
from carecensus.plans.inputs import read_tables
from carecensus.schema import REPORTED_COLUMNS
from tests.support import (
    sort_rows,
    provider,
    rows,
    sum_shuffle_metric,
    update,
    write_tables,
)

# Synthetic values that resemble delimiters, escape sequences and null markers.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t",
    "a\t",
    "%",
    "%%",
    "%09",
    "%25",
    "%2509",
    "null",
    "\0",
    "é\n😀",
]


def test_shuffle_avoids_per_column_overhead(spark, tmp_path):
    snapshot = [provider(n, "207R", state="FL") for n in range(1_000)]
    feed = [
        update(n, "2017-06-01", provider(n, "207R", state="TX")) for n in range(100)
    ]
    data_dir = write_tables(tmp_path, providers=snapshot, provider_updates=feed)
    overhead_bytes = 8 * len(REPORTED_COLUMNS) * (len(snapshot) + len(feed))
    assert (
        0
        < sum_shuffle_metric(registry_change_log(spark, data_dir), "dataSize")
        < overhead_bytes / 2
    )


def test_edge_case_strings_are_distinguished_and_preserved(spark, tmp_path):
    columns = ["address_line1", "address_line2", "code_15"]
    pairs = dict(enumerate(product(EDGE_CASE_STRINGS, repeat=2)))
    snapshot = [
        provider(n, **dict.fromkeys(columns, old)) for n, (old, _) in pairs.items()
    ]
    feed = [
        update(n, "2017-06-01", provider(n, **dict.fromkeys(columns, new)))
        for n, (_, new) in pairs.items()
    ]
    data_dir = write_tables(tmp_path, providers=snapshot, provider_updates=feed)
    assert rows(registry_change_log(spark, data_dir)) == sort_rows(
        (str(n), column, old, new, False)
        for n, (old, new) in pairs.items()
        for column in columns
        if old != new
    )


def test_handles_blank_records_and_null_or_duplicate_npis(spark, tmp_path):
    snapshot = [
        provider("blank"),
        provider("blanked", state="FL"),
        provider("twice", state="FL"),
        provider("twice", state="FL"),
        provider("twice", state="TX"),
        {"npi": None, "state": "FL"},
    ]
    updated_records = [
        provider("blank", state="TX"),
        provider("blanked"),
        provider("twice", state="TX"),
        provider("new", state=""),
        provider("new and blank"),
        {"npi": None, "state": "FL"},
    ]
    feed = [update(n, "2017-06-01", record) for n, record in enumerate(updated_records)]
    data_dir = write_tables(tmp_path, providers=snapshot, provider_updates=feed * 2)
    assert rows(registry_change_log(spark, data_dir)) == [
        ("blank", "state", None, "TX", False),
        ("blanked", "state", "FL", None, False),
        ("new", "state", None, "", True),
        ("twice", "state", "FL", "TX", False),
        ("twice", "state", "FL", "TX", False),
        (None, "state", None, "FL", True),
    ]


def test_invalid_utf8_bytes_are_preserved(spark, tmp_path):
    feed = [update(1, "2017-06-01", provider(1, city="41FE"))]
    data_dir = write_tables(
        tmp_path, providers=[provider(1, city="41C3")], provider_updates=feed
    )
    # Simulate corrupt data: neither city is valid UTF-8.
    corrupt_dfs = (
        df.withColumn("city", F.unhex("city").cast("string"))
        for df in read_tables(spark, data_dir, "providers", "provider_updates")
    )
    change_log_df = build_change_log(*corrupt_dfs, REPORTED_COLUMNS)
    assert rows(change_log_df.select(F.hex("old_value"), F.hex("new_value"))) == [
        ("41C3", "41FE")
    ]
