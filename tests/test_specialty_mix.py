"""Tests for specialty mix edge cases and shuffle size. All providers are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from carecensus.operators.practices import count_practice_classifications
from carecensus.plans.inputs import read_physicians_and_taxonomy
from carecensus.plans.practices import practice_specialty_mix
from carecensus.schema import ADDRESS_COLUMNS
from carecensus.sources.tables import read_table, table_path
from tests.support import sort_rows, provider, rows, sum_shuffle_metric, write_tables

TAXONOMY = [
    {"code": "207Q", "classification": "Family"},
    {"code": "207QA", "classification": "Family"},
    {"code": "207R", "classification": "Internal"},
    {"code": "208X", "classification": None},
]


def test_encoded_address_shuffles_fewer_bytes_than_separate_columns(spark, sample_dir):
    baseline = count_practice_classifications(
        *read_physicians_and_taxonomy(spark, sample_dir)
    )
    mix = practice_specialty_mix(spark, sample_dir)
    assert (
        0
        < sum_shuffle_metric(mix, "dataSize")
        < 0.8 * sum_shuffle_metric(baseline, "dataSize")
    )


def test_edge_case_addresses_round_trip_without_collisions(spark, tmp_path):
    # Synthetic values that resemble delimiters, escape sequences and null markers.
    values = [None, "", "a", "\t", "a\t", "\ta", "%", "%09", "%25", "null", "é\n😀"]
    addresses = [
        (a, b, None, "FL", None, c) for a, b, c in product(values, values, [None, ""])
    ]
    registry = [
        provider(n, "207R", **dict(zip(ADDRESS_COLUMNS, address)))
        for n, address in enumerate(addresses * 2)
    ]
    data = write_tables(tmp_path, providers=registry, taxonomy=TAXONOMY)
    expected = sort_rows((*address, 2, 1, "Internal", 2, True) for address in addresses)
    assert rows(practice_specialty_mix(spark, data)) == expected


def test_handles_duplicate_rows_null_keys_and_unmapped_codes(spark, tmp_path):
    registry = [
        provider(1, "207R", "207Q", "207QA", city="TWICE"),
        provider(1, "207R", "207Q", "207QA", city="TWICE"),
        provider(2, None, "207R", city="UNNAMED"),
        provider(3, "208X", "20?", city="UNNAMED"),
        provider(4, "207R", "207Q", city="SOLE"),
        provider(5, "207R", "207Q"),
        {"npi": None, "code_1": "207R"},
    ]
    data = write_tables(tmp_path, providers=registry, taxonomy=TAXONOMY)
    assert [
        (row[2], *row[6:]) for row in rows(practice_specialty_mix(spark, data))
    ] == [
        ("TWICE", 2, 2, "Family", 2, True),
        ("UNNAMED", 2, 0, None, 0, False),
        (None, 2, 2, "Internal", 2, True),
    ]


def test_preserves_invalid_utf8_bytes_in_addresses(spark, tmp_path):
    # Simulate corrupt data: neither city is valid UTF-8.
    cities = ["41C3", "41FE"]
    registry = [provider(n, "207R", city=city) for n, city in enumerate(cities * 2)]
    hex_df = read_table(
        spark, write_tables(tmp_path / "hex", providers=registry), "providers"
    )
    data = write_tables(tmp_path / "bytes", taxonomy=TAXONOMY)
    malformed_df = hex_df.withColumn("city", F.unhex("city").cast("string"))
    malformed_df.write.parquet(table_path(data, "providers"), mode="append")
    sizes = practice_specialty_mix(spark, data).select(F.hex("city"), "practice_size")
    assert rows(sizes) == [(city, 2) for city in cities]
