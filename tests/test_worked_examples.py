"""Edge-case tests with hand-calculated expected results. All provider data is synthetic."""

from datetime import date

import pytest

from carecensus.plans import classifications, cohorts, deactivations, history, lifecycle
from tests.support import (
    assert_same_rows,
    make_line_rows,
    provider,
    rows,
    update,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, options=None, **tables) -> list[tuple]:
        return rows(job(spark, write_tables(tmp_path, **tables), **(options or {})))

    return run_job


def physician(
    npi, enumerated=None, deactivated=None, reactivated=None, state="FL", **fields
):
    dates = {
        "enumeration_date": enumerated,
        "deactivation_date": deactivated,
        "reactivation_date": reactivated,
    }
    return provider(npi, "207R", state=state, **dates, **fields)


def make_taxonomy(classification_by_code: dict) -> list[dict]:
    return [
        {"code": code, "classification": name}
        for code, name in classification_by_code.items()
    ]


def test_survival_is_censored_after_snapshot_date(run):
    providers = [
        physician("leaves the same day", "5/1/2017", "5/1/2017"),
        physician("leaves on the last day", "5/5/2017", "5/7/2017"),
        physician("leaves a day too late", "5/5/2017", "5/8/2017"),
        physician("joins on the last day", "5/7/2017"),
        physician("comes back", "4/1/2017", "4/11/2017", "4/12/2017"),
        physician("stays", "1/1/2017", "2/30/2017"),
        physician("joins too late", "5/8/2017"),
        physician("leaves before joining", "5/2/2017", "5/1/2017"),
        physician("elsewhere", "5/1/2017", "5/2/2017", state="OH"),
    ]
    assert_same_rows(
        run(lifecycle.physician_survival, providers=providers),
        [("FL", 0, 6, 1, 5 / 6), ("FL", 2, 4, 1, 5 / 8), ("FL", 10, 2, 1, 5 / 16)],
    )


def test_inactive_periods_include_zero_length_and_ignore_redundant_events(run):
    updates = [
        update(1, "2017-06-01", physician(1, None, "3/1/2017", "3/1/2017")),
        update(2, "2017-06-02", physician(1, None, "4/1/2017", "3/15/2017")),
        update(3, "2017-06-03", physician(1, None, "4/5/2017", "4/9/2017")),
        update(4, "2017-06-04", physician(2, None, None, "4/9/2017")),
    ]
    snapshot = [physician(1, None, "05/01/2017", "01/01/2017")]
    assert run(
        history.inactive_spells, providers=snapshot, provider_updates=updates + updates
    ) == [
        ("1", 1, date(2017, 3, 1), date(2017, 3, 1)),
        ("1", 2, date(2017, 4, 1), date(2017, 4, 9)),
        ("1", 3, date(2017, 5, 1), None),
    ]


def test_spike_detection_uses_28_day_lookback_window(run):
    enumeration_counts = {
        ("inside", "1/1/2017"): 17,
        ("inside", "1/29/2017"): 3,
        ("outside", "1/1/2017"): 17,
        ("outside", "1/30/2017"): 3,
        ("tie", "1/1/2017"): 28,
        ("tie", "1/2/2017"): 5,
        (None, "1/1/2017"): 2,
        (None, "1/29/2017"): 3,
    }
    providers = [
        physician((state, day, n), day, state=state)
        for (state, day), count in enumeration_counts.items()
        for n in range(count)
    ]
    assert run(lifecycle.daily_event_spikes, providers=providers) == [
        ("inside", "enumeration", date(2017, 1, 1), 17, 0),
        ("outside", "enumeration", date(2017, 1, 1), 17, 0),
        ("outside", "enumeration", date(2017, 1, 30), 3, 0),
        ("tie", "enumeration", date(2017, 1, 1), 28, 0),
        (None, "enumeration", date(2017, 1, 29), 3, 2),
    ]


def test_state_moves_require_consecutive_physician_versions_with_non_null_state(run):
    updates = [
        update(3, "2017-06-01", physician("back and forth", state="TX")),
        update(2, "2017-07-01", physician("back and forth", state="TX")),
        update(1, "2017-07-01", physician("back and forth", state="FL")),
        update(4, "2017-06-01", physician("stateless", state=None)),
        update(5, "2017-07-01", physician("stateless", state="NY")),
        update(6, "2017-06-01", provider("retrained", "163W", state="FL")),
        update(7, "2017-07-01", physician("retrained", state="NY")),
        update(8, "2017-06-01", physician("new", state="FL")),
        update(9, "2017-07-01", physician("new", state="TX")),
    ]
    snapshot = [physician(npi) for npi in ("back and forth", "stateless", "retrained")]
    moves = run(
        history.physician_state_moves,
        providers=snapshot,
        provider_updates=updates + updates[:3],
    )
    assert moves == [("FL", "TX", 3, 2), ("TX", "FL", 1, 1)]


def test_latest_report_date_fills_only_missing_deactivation_dates(run):
    providers = [
        physician(3000000001, "1/1/2017"),
        physician(3000000002, "1/1/2017", "3/3/2017"),
        physician(3000000003, "1/1/2017", "2/30/2017"),
        physician(3000000004, "1/1/2017"),
    ]
    report = [
        (" 3000000001.0", "3/2/2017"),
        ("3000000001", "2/1/2017"),
        ("3000000001", "3/2/2017"),
    ]
    report += [
        ("3000000002", "3/1/2017"),
        ("3000000003", "2/1/2017"),
        ("3000000004", "42737"),
    ]
    assert run(
        deactivations.daily_active_with_report,
        {"end": date(2017, 3, 3)},
        providers=providers,
        deactivations=[{"npi": npi, "deactivation_date": day} for npi, day in report],
    ) == [
        ("FL", date(2017, 3, 1), 3, 1),
        ("FL", date(2017, 3, 2), 2, 2),
        ("FL", date(2017, 3, 3), 1, 2),
    ]


def test_colocation_requires_another_provider_and_street_address(run):
    providers = [
        provider("with a physician", "103T", address_line1="1 ELM", state="FL"),
        provider(
            "both, with a psychologist",
            "103T",
            "207R",
            address_line1="1 ELM",
            state="FL",
        ),
        provider(
            "other suite", "103T", address_line1="1 ELM", address_line2="", state="FL"
        ),
        provider("no street", "103T", state="FL"),
        provider("physician without a street", "207R", state="FL"),
        *(
            provider(f"both {n}", "103T", "207R", address_line1="2 OAK")
            for n in range(2)
        ),
    ]
    expected = [("FL", 4, 1, 0.25), (None, 2, 2, 1.0)]
    assert run(cohorts.psychologist_colocation, providers=providers) == expected


def test_rollup_subtotals_count_distinct_providers(run):
    providers = [
        provider(1, "20A", "20B", "20A2", state="FL"),
        provider(2, "20A", None, "20B"),
        provider(3, "20 unknown", "20 unnamed", state="TX"),
    ]
    taxonomy = make_taxonomy({"20A": "A", "20A2": "A", "20B": "B", "20 unnamed": None})
    assert run(
        classifications.classification_rollup, providers=providers, taxonomy=taxonomy
    ) == [
        ("classification", None, "A", 2),
        ("classification", None, "B", 1),
        ("state", "FL", None, 1),
        ("state", None, None, 1),
        ("state_classification", "FL", "A", 1),
        ("state_classification", "FL", "B", 1),
        ("state_classification", None, "A", 1),
        ("total", None, None, 2),
    ]


def test_release_impact_handles_reclassified_renamed_removed_and_added_codes(run):
    release_lines = ["Code,Classification", "20A,A", "20M,B", "20R,Renamed", "20N,B"]
    providers = [
        provider(1, "20A", "20M"),
        provider(2, "20M"),
        provider(3, "20R", "20D"),
    ]
    assert run(
        classifications.taxonomy_release_impact,
        providers=[*providers, provider(4, "20D", "20N")],
        taxonomy=make_taxonomy({"20A": "A", "20M": "A", "20R": "Old name", "20D": "B"}),
        taxonomy_lines=make_line_rows("release.csv", release_lines),
    ) == [
        ("A", 2, 1, 0, 1),
        ("B", 2, 3, 2, 1),
        ("Old name", 1, 0, 0, 1),
        ("Renamed", 0, 1, 1, 0),
    ]


def test_practice_lifespans_handle_closure_reopening_and_same_day_turnover(run):
    providers = [
        physician(1, "1/1/2010", "1/1/2014", city="CLOSED"),
        physician(2, "1/1/2011", "1/1/2012", city="CLOSED"),
        physician(3, "1/1/2010", "1/1/2012", city="HANDED OVER"),
        physician(4, "1/1/2012", "5/8/2017", city="HANDED OVER"),
        physician(5, "1/1/2010", "1/1/2011", "1/1/2013", city="REOPENED"),
        physician(6, "5/8/2017", city="NOT YET OPEN"),
    ]
    lifespans = run(lifecycle.practice_lifespans, providers=providers)
    assert [(row[2], *row[6:]) for row in lifespans] == [
        ("CLOSED", date(2010, 1, 1), date(2014, 1, 1), 2, 0),
        ("HANDED OVER", date(2010, 1, 1), None, 1, 1),
        ("REOPENED", date(2010, 1, 1), None, 1, 1),
    ]


def test_state_moves_and_backdated_deactivations_revise_historical_counts(run):
    updates = [
        update(1, "2017-06-01", physician(1, "1/1/2017", "3/2/2017")),
        update(2, "2017-06-01", physician(2, "1/1/2017", state="TX")),
    ]
    assert run(
        history.daily_series_revisions,
        {"end": date(2017, 3, 2)},
        providers=[physician(npi, "1/1/2017") for npi in (1, 2, 3)],
        provider_updates=updates,
    ) == [
        ("FL", date(2017, 3, 1), 3, 2, -1),
        ("FL", date(2017, 3, 2), 3, 1, -2),
        ("TX", date(2017, 3, 1), 0, 1, 1),
        ("TX", date(2017, 3, 2), 0, 1, 1),
    ]
