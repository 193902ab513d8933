"""Tests for job options, using a small set of synthetic providers."""

from datetime import date

import pytest

from carecensus.plans import classifications, cohorts, lifecycle, practices, quality
from carecensus.sources.output import Output
from tests.support import provider, rows, write_tables


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    reactivated = {"deactivation_date": "2/1/2010", "reactivation_date": "3/1/2010"}
    names = {"207R": "Internist", "207Q": "Family", "1223": "Dentist"}
    return write_tables(
        tmp_path_factory.mktemp("options"),
        providers=[
            provider(1, "207R", state="OH", enumeration_date="1/1/2010", **reactivated),
            provider(2, "207Q", state="OH", country_code="US"),
            provider(3, "207Q", None, "1223", state="OH", country_code="US"),
            provider(4, "1223", state="Ohio (oh)"),
        ],
        taxonomy=[
            {"code": code, "classification": name} for code, name in names.items()
        ],
        state_names=[{"state_code": "OH", "state_name": "OHIO"}],
    )


def test_cohorts_with_custom_prefix_or_classification(spark, data):
    by_prefix = cohorts.physician_cohort(spark, data, prefix="12")
    assert rows(by_prefix.select("npi")) == [("3",), ("4",)]
    by_name = cohorts.cohort_by_classification(spark, data, names=["Dentist", "Family"])
    assert rows(by_name.drop("state")) == [("2", 1), ("3", 2), ("4", 1)]


def test_additional_domestic_country_codes(spark, data):
    job = classifications.domestic_top_classification
    assert rows(job(spark, data)) == [("OH", "Internist", 1)]
    assert rows(job(spark, data, home_codes=["US"])) == [("OH", "Family", 2)]


@pytest.mark.parametrize(
    "day, since",
    [
        (date(2010, 1, 31), [date(2010, 1, 1)]),
        (date(2010, 2, 1), []),
        (date(2010, 3, 1), [date(2010, 3, 1)]),
    ],
)
def test_active_physicians_as_of_custom_date(spark, data, day, since):
    active = lifecycle.active_physicians_as_of(spark, data, day=day)
    assert [row.active_since for row in active.collect()] == since


def test_custom_roster_size_and_top_n(spark, data):
    assert rows(
        practices.three_physician_rosters(spark, data, size=2).select("npis")
    ) == [("2,3",)]
    largest = practices.largest_practices_by_state(spark, data, top=1)
    assert rows(largest.select("practice_size", "state_share")) == [(2, 2 / 3)]


def test_state_mapping_is_written_to_output_dir(spark, data, tmp_path):
    quality.state_standardization(spark, data, output_dir=tmp_path)
    mapping = Output(spark, tmp_path).read("state_mapping")
    assert rows(mapping) == [("OH", "OH", 3), ("Ohio (oh)", "OH", 1)]
