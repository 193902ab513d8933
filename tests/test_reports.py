"""Tests for the five reports, using synthetic providers and hand-computed expected results."""

import csv
from datetime import date
from pathlib import Path

import pytest

from carecensus.plans import lifecycle, reports
from carecensus.sources.output import Output
from carecensus.sources.problems import DataQualityError
from carecensus.sources.tables import read_table
from tests.support import add_rows, provider, rows, write_tables

INTERNAL = "207R0"
CARDIAC = "207RC"
FAMILY = "207Q0"
PSYCHOLOGY = "103T0"
STUDENT = "39020"

TAXONOMY = [
    {"code": INTERNAL, "classification": "Internal Medicine"},
    {"code": CARDIAC, "classification": "Internal Medicine"},
    {"code": FAMILY, "classification": "Family Medicine"},
    {"code": PSYCHOLOGY, "classification": "Psychologist"},
    {"code": STUDENT, "classification": "Student"},
]


def at(street, state, enumerated="01/01/2010", deactivated=None, reactivated=None):
    return {
        "address_line1": street,
        "state": state,
        "enumeration_date": enumerated,
        "deactivation_date": deactivated,
        "reactivation_date": reactivated,
    }


PROVIDERS = [
    provider(1, INTERNAL, CARDIAC, **at("1 A ST", "CA")),
    provider(2, INTERNAL, **at("1 A ST", "CA", deactivated="06/01/2016")),
    provider(3, FAMILY, PSYCHOLOGY, **at("1 A ST", "CA", "03/01/2017")),
    provider(
        4,
        STUDENT,
        None,
        FAMILY,
        address_line2="STE 2",
        **at("1 A ST", "CA", "03/12/2017"),
    ),
    provider(
        5,
        FAMILY,
        **at("2 B ST", "NY", deactivated="02/01/2017", reactivated="04/01/2017"),
    ),
    provider(6, INTERNAL, **at("3 C ST", "NY", "05/01/2017")),
    provider(7, code_15=INTERNAL, **at("4 D ST", "TX", "03/15/2017", "04/15/2017")),
    provider(8, FAMILY, **at("5 E ST", "APO, AP")),
    provider(9, INTERNAL, **at(None, None)),
    provider(10, PSYCHOLOGY, **at("6 F ST", "CA")),
    provider(11, PSYCHOLOGY, **at("7 G ST", "NY")),
    provider(12, **at(None, None, None, "03/10/2017")),
]


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path / "data", providers=PROVIDERS, taxonomy=TAXONOMY)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, tmp_path / "out")


def read_report_rows(output: Output, name: str) -> list[list[str]]:
    (part_file,) = Path(output.current().table_path(name)).glob("*.csv")
    with part_file.open(newline="") as file:
        return list(csv.reader(file))


def summarize_series(series) -> dict:
    """Return each state's counts on March 1, March 12 and May 1, and its 62-day total."""
    counts = {}
    for state, _, count in rows(series):
        counts.setdefault(state, []).append(count)
    assert all(len(daily) == 62 for daily in counts.values())
    return {
        state: (daily[0], daily[11], daily[61], sum(daily))
        for state, daily in counts.items()
    }


def test_batch_writes_five_sorted_and_quoted_reports(spark, data, output):
    reports.report_batch(spark, data, output_dir=output.root)

    assert read_report_rows(output, "most_psychologists") == [
        ["state", "provider_count"],
        ["CA", "2"],
    ]
    assert read_report_rows(output, "practices_with_3_physicians") == [
        ["practice_count"],
        ["1"],
    ]
    assert read_report_rows(output, "top_classifications_per_state") == [
        ["state", "classification", "count"],
        ["APO, AP", "Family Medicine", "1"],
        ["CA", "Internal Medicine", "2"],
        ["NY", "Family Medicine", "1"],
    ]
    assert read_report_rows(output, "dist") == [
        ["state", "sole", "small", "medium", "large"],
        ["CA", "1", "1", "0", "0"],
        ["NY", "2", "0", "0", "0"],
        ["TX", "1", "0", "0", "0"],
    ]
    header, *series = read_report_rows(output, "practices_over_time")
    assert (header[:2], header[-1], len(set(header))) == (
        ["state", "2017-03-01"],
        "2017-05-01",
        63,
    )
    assert [(row[0], sum(map(int, row[1:]))) for row in series] == [
        ("CA", 175),
        ("NY", 32),
        ("TX", 31),
    ]


def test_report_results_are_keyed_by_name(spark, data):
    tables = (read_table(spark, data, name) for name in ("providers", "taxonomy"))
    results = reports.compute_all_reports(*tables).results
    assert len(results) == 5
    assert (None, "Internal Medicine", 1) in rows(
        results["top_classifications_per_state"]
    )


def test_daily_series_with_default_and_enumerated_baselines(spark, data):
    assert summarize_series(reports.daily_active_physicians(spark, data)) == {
        "CA": (2, 3, 3, 175),
        "NY": (0, 0, 2, 32),
        "TX": (0, 0, 0, 31),
    }
    assert summarize_series(
        lifecycle.daily_active_physicians_enumerated(spark, data)
    ) == {
        "CA": (3, 4, 4, 237),
        "NY": (1, 1, 3, 94),
    }


def test_reports_accept_custom_parameters(spark, data):
    day = date(2017, 4, 14)
    one_day = reports.daily_active_physicians(
        spark, data, states=["TX"], start=day, end=day
    )
    assert rows(one_day) == [("TX", day, 1)]
    assert rows(reports.top_psychologist_state(spark, data, prefix="39")) == [("CA", 1)]
    assert rows(reports.practices_with_three_physicians(spark, data, size=1)) == [(6,)]
    distribution = reports.practice_size_distribution(spark, data, states=["APO, AP"])
    assert rows(distribution) == [("APO, AP", 1, 0, 0, 0)]


def test_rejects_start_date_after_end_date(spark, data):
    with pytest.raises(ValueError, match="after its end"):
        reports.daily_active_physicians(spark, data, start=date(2017, 5, 2))


def test_practice_size_bucket_boundaries(spark, tmp_path):
    physicians = [
        provider(f"{size}-{n}", INTERNAL, **at(f"{size} A ST", "FL"))
        for size in (1, 2, 5, 6, 10, 11)
        for n in range(size)
    ]
    data = write_tables(tmp_path, providers=physicians)
    assert rows(reports.practice_size_distribution(spark, data)) == [("FL", 1, 2, 2, 1)]


@pytest.mark.parametrize(
    "states, leader", [([None, "NY", "CA"], ("CA", 1)), ([None, None, "CA"], (None, 2))]
)
def test_null_state_is_ranked_but_sorts_last_in_ties(spark, tmp_path, states, leader):
    cohort = [provider(n, PSYCHOLOGY, state=state) for n, state in enumerate(states)]
    data = write_tables(tmp_path, providers=cohort)
    assert rows(reports.top_psychologist_state(spark, data)) == [leader]


def test_batch_writes_and_logs_invalid_values(spark, data, output, caplog):
    add_rows(
        data,
        "providers",
        [provider(13, "20?", "20?", **at("8 H ST", "FL", "02/30/2017"))],
    )
    reports.report_batch(spark, data, output_dir=output.root)

    assert rows(output.read("unknown_codes")) == [("20?", 1)]
    assert rows(output.read("malformed_dates")) == [("enumeration", "02/30/2017", 1)]
    assert "20?" in caplog.text and "02/30/2017" in caplog.text


@pytest.mark.parametrize(
    "job, fault",
    [
        (reports.report_batch, {"code_2": "20?"}),
        (reports.report_batch, {"deactivation_date": "soon"}),
        (reports.top_classification_by_state, {"code_2": "20?"}),
        (reports.daily_active_physicians, {"deactivation_date": "soon"}),
    ],
)
def test_strict_mode_failure_preserves_previous_version(
    spark, data, output, job, fault
):
    job(spark, data, output_dir=output.root, strict=True)
    add_rows(data, "providers", [provider(13, INTERNAL, state="FL", **fault)])
    with pytest.raises(DataQualityError) as exc_info:
        job(spark, data, output_dir=output.root, strict=True)
    assert all(value in str(exc_info.value) for value in fault.values())
    assert output.current().number == 1


def test_rerun_after_failure_replaces_all_reports(spark, data, output, monkeypatch):
    reports.report_batch(spark, data, output_dir=output.root)
    add_rows(data, "providers", [provider(n, PSYCHOLOGY, state="NY") for n in (13, 14)])
    write_report = reports.write_report

    def fail_on_dist_report(report, path):
        if path.endswith("dist"):
            raise OSError("stopped")
        return write_report(report, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(reports, "write_report", fail_on_dist_report)
        reports.report_batch(spark, data, output_dir=output.root)
    assert read_report_rows(output, "most_psychologists")[1] == ["CA", "2"]

    reports.report_batch(spark, data, output_dir=output.root)
    assert read_report_rows(output, "most_psychologists")[1] == ["NY", "3"]
    assert len(read_report_rows(output, "dist")) == 4
