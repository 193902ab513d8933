"""Test CSV ingestion and report writing on synthetic lines, many deliberately malformed."""

import csv
import gzip
import itertools
import re

import pytest

from carecensus.plans import cohorts, deactivations, loading, reports, reports_sql
from carecensus.session import session_conf
from carecensus.sources import csv_lines
from carecensus.sources.csv_reports import write_report
from carecensus.sources.deliveries import DeliveryStore
from carecensus.sources.output import Output
from carecensus.sources.problems import DataQualityError
from carecensus.sources.tables import read_table
from tests.support import (
    add_rows,
    assert_matches_sql,
    sort_rows,
    make_line_rows,
    provider,
    read_rows,
    rows,
    write_tables,
)


def write_csv_files(lines: list[dict], directory):
    directory.mkdir()
    for line in sorted(lines, key=lambda line: line["line_no"]):
        with (directory / line["file_name"]).open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")
    return str(directory)


def parse_csv_lines(spark, tmp_path, lines):
    data_dir = write_tables(
        tmp_path, registry_lines=make_line_rows("f.csv", ["A,B,C", *lines])
    )
    lines_df = read_table(spark, data_dir, "registry_lines")
    parsed_df = csv_lines.parse_lines(lines_df, {"a": "A", "b": "B", "c": "C"})
    return [
        row[1:]
        for row in rows(parsed_df.select("line_no", "status", "a", "b", "c"))[1:]
    ]


def test_parser_matches_csv_module_on_short_lines(spark, tmp_path):
    lines = [
        "".join(t) for n in range(1, 7) for t in itertools.product('a", \\', repeat=n)
    ]
    lines += ["".join(t) for t in itertools.product('",é', repeat=9)]
    field_pattern = '("([^"]|"")*"|[^",]*)'

    def get_expected_row(line):
        if not re.fullmatch(f"{field_pattern}(,{field_pattern})*", line):
            return "rejected", None, None, None
        values = next(csv.reader([line])) + ["", ""]
        return "loaded", *(value or None for value in values[:3])

    assert parse_csv_lines(spark, tmp_path, lines) == [
        get_expected_row(line) for line in lines
    ]


def test_very_long_lines_are_not_truncated(spark, tmp_path):
    many_quotes = '"' + 'x""' * 200_000 + '",b'
    many_commas = "a" + "," * 200_000
    assert parse_csv_lines(
        spark, tmp_path, [many_quotes, many_commas, many_quotes[:-3]]
    ) == [
        ("loaded", 'x"' * 200_000, "b", None),
        ("loaded", "a", None, None),
        ("rejected", None, None, None),
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"line {n} é" if n % 7 else "" for n in range(1, 400)]
    (tmp_path / "a b+c%.csv").write_bytes("\r\n".join([*lines, ""]).encode("utf-8-sig"))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join([*lines, ""]).encode())
    )
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        numbered_lines = rows(csv_lines.read_lines(spark, tmp_path))
    assert numbered_lines == [
        (file_name, line_no, line)
        for file_name in ("a b+c%.csv", "packed.csv.gz")
        for line_no, line in enumerate(lines, start=1)
    ]


def test_line_feed_is_the_only_line_terminator(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'NPI\r\n"1\r2"\r\n3\n')
    (tmp_path / "_unfinished.csv").write_bytes(b"NPI\n4\n")
    parsed_df = csv_lines.parse_lines(
        csv_lines.read_lines(spark, tmp_path), {"npi": "NPI"}
    )
    assert rows(csv_lines.loaded_records(parsed_df)) == [
        ("a.csv", 2, "1\r2"),
        ("a.csv", 3, "3"),
    ]


def test_non_utf8_file_loads_with_replacement_characters(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes('x,NPI\né,1\n"é",é2\n'.encode("latin-1"))
    loaded_df = loading.registry_csv_load(spark, "unused", registry_path=tmp_path)
    assert rows(loaded_df.select("npi")) == [("1",), ("\N{REPLACEMENT CHARACTER}2",)]


def test_duplicate_file_names_are_rejected(spark, tmp_path):
    for directory in (tmp_path / "a", tmp_path / "b"):
        write_csv_files(make_line_rows("same.csv", ["NPI", "1"]), directory)
    with pytest.raises(Exception, match="Two delivered files are named same.csv"):
        csv_lines.read_lines(spark, tmp_path / "*")


def test_reports_from_files_match_reports_from_stored_lines(
    spark, sample_root, tmp_path
):
    data_dir = str(sample_root / "sf0.001")
    paths = {
        "registry_path": write_csv_files(
            read_rows(data_dir, "registry_lines"), tmp_path / "registry"
        ),
        "taxonomy_path": write_csv_files(
            read_rows(data_dir, "taxonomy_lines"), tmp_path / "taxonomy"
        ),
        "output_dir": str(tmp_path / "out"),
    }
    report_df = reports.report_batch_from_csv(spark, "unused", **paths)
    assert_matches_sql(report_df, data_dir, reports_sql.REPORT_BATCH_FROM_CSV)
    rejected_df = Output(spark, paths["output_dir"]).read("rejected_lines")
    assert ("taxonomy_next.csv", "bad_quoting") in rows(
        rejected_df.select("file_name", "reason")
    )
    with pytest.raises(DataQualityError):
        reports.report_batch_from_csv(spark, "unused", strict=True, **paths)


def test_load_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    initial_lines = make_line_rows(
        "a.csv", ["NPI", "007", '"cut', "", "007"]
    ) + make_line_rows("b.csv", ['"NPI', "2"])
    data_dir = write_tables(tmp_path, registry_lines=initial_lines)
    output = Output(spark, tmp_path / "out")

    def load():
        loaded_df = loading.registry_csv_load(spark, data_dir, output_dir=output.root)
        return rows(loaded_df.select("file_name", "line_no", "npi"))

    assert load() == load() == [("a.csv", 2, "007"), ("a.csv", 5, "007")]
    add_rows(data_dir, "registry_lines", make_line_rows("c.csv", ["x,NPI", "0,3"]))
    assert load() == [("a.csv", 2, "007"), ("a.csv", 5, "007"), ("c.csv", 2, "3")]
    assert rows(DeliveryStore(output).quarantine()) == [
        ("a.csv", 3, "bad_quoting", '"cut'),
        ("b.csv", 1, "bad_quoting", '"NPI'),
        ("b.csv", 2, "no_header", "2"),
    ]


def test_taxonomy_load_writes_lookup_table(spark, tmp_path):
    release_path = tmp_path / "release.csv"
    output = Output(spark, tmp_path / "out")
    release_path.write_text('Classification,Code\nA,1\nB,1\n,2\n"cut,3\n')
    loading.taxonomy_csv_load(
        spark, "unused", taxonomy_path=release_path, output_dir=output.root
    )
    assert rows(output.read("lookup")) == [("1", "B", 2), ("2", None, 1)]
    assert rows(output.read("rejected_lines")) == [
        ("release.csv", 5, "bad_quoting", '"cut,3')
    ]


def test_reads_deactivation_report_from_csv(spark, tmp_path):
    data_dir = write_tables(tmp_path, providers=[provider(3000000001, state="FL")])
    report_path = tmp_path / "report.csv"
    output = Output(spark, tmp_path / "out")
    report_path.write_text('NPI,NPPES Deactivation Date\n3000000001,5/9/2017\n"cut\n')
    matched_df = deactivations.matched_deactivations(
        spark, data_dir, report_path=report_path
    )
    assert rows(matched_df) == [("3000000001", "5/9/2017", None, "FL")]
    options = {"report_path": report_path, "output_dir": output.root}
    deactivations.deactivation_reconciliation(spark, data_dir, **options)
    assert rows(output.read("quarantine")) == [('"cut', None)]


def test_snapshot_from_csv_is_usable_as_data_dir(spark, tmp_path):
    header = "NPI,Healthcare Provider Taxonomy Code_1"
    lines = make_line_rows("a.csv", [header, "1,103T", "2,207R", ",207R"])
    lines += make_line_rows("b.csv", [header, "1,207R"])
    data_dir = write_tables(tmp_path, registry_lines=lines)
    output = Output(spark, tmp_path / "out")
    loading.registry_snapshot_from_csv(spark, data_dir, output_dir=output.root)
    physicians_df = cohorts.physician_cohort(spark, output.current().path)
    assert rows(physicians_df.select("npi")) == [("1",), ("2",)]
    assert rows(output.read("unidentified").select("file_name", "line_no")) == [
        ("a.csv", 4)
    ]


def test_snapshot_accepts_both_last_name_headers(spark, tmp_path):
    lines = make_line_rows("a.csv", ["NPI,Provider Last Name", "1,VELMORA"])
    lines += make_line_rows(
        "b.csv", ["NPI,Provider Last Name (Legal Name)", "2,TANNIK"]
    )
    data_dir = write_tables(tmp_path, registry_lines=lines)
    snapshot_df = loading.registry_snapshot_from_csv(spark, data_dir)
    assert rows(snapshot_df.select("npi", "last_name")) == [
        ("1", "VELMORA"),
        ("2", "TANNIK"),
    ]


def test_report_round_trip_preserves_strings(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a "b"',
        "a,b",
        "a\\",
        '\\"',
        "#a",
        "NULL",
        "\t",
    ]
    values += ["a\nb", "a\r\nb", "a\rb", "\n", "007", "\U0001f5fa", "\ufeffa", "a\0b"]
    report_rows = sort_rows((state, label, 1) for state in values for label in values)
    report_df = spark.createDataFrame(
        report_rows, "state string, label string, value bigint"
    )
    assert rows(write_report(report_df, str(tmp_path / "report"))) == report_rows
