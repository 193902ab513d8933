"""Tests for persisted tables across reruns, incremental batches and failures."""

import os
import random
import time
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carecensus.plans import (
    classifications,
    deactivations,
    history,
    inputs_sql,
    lifecycle,
    loading_sql,
    quality,
    streams,
)
from carecensus.sources import files
from carecensus.sources.deliveries import DeliveryStore
from carecensus.sources.output import Output
from carecensus.sources.problems import DataQualityError
from carecensus.sources.tables import read_table
from carecensus.streaming.registry import StoredRegistry, split_by_arrival_time
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    provider,
    rows,
    get_job_sql,
    update,
    write_tables,
)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, tmp_path / "out")


def run_until_interrupted(monkeypatch, run, *, after_commit: bool, skip: int = 0):
    """Run a job and inject a failure just before or just after it commits a version."""
    create_marker = files.create_marker
    allowed_commits = iter(range(skip))

    def inject_failure(spark, path):
        if next(allowed_commits, None) is not None:
            return create_marker(spark, path)
        if after_commit:
            create_marker(spark, path)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "create_marker", inject_failure)
        run()


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_psychologists_by_state,
        streams.stream_top_classification,
        streams.stream_practice_size_distribution,
        streams.stream_daily_active_physicians,
        streams.stream_update_windows,
        streams.stream_deactivated_update_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_stream_handles_late_data_duplicates_and_failures(
    spark, tmp_path, output, monkeypatch, job
):
    tables = generate_edge_case_tables(seed=2)
    feed = tables.pop("provider_updates")
    random.Random(0).shuffle(feed)
    data = write_tables(tmp_path / "data", provider_updates=feed[:150], **tables)

    def run():
        return job(spark, data, output_dir=output.root, files_per_batch=1)

    assert_matches_sql(run(), data, get_job_sql(job))
    add_rows(data, "provider_updates", feed[150:300])
    add_rows(data, "provider_updates", feed[300:] + feed[:50])
    run_until_interrupted(monkeypatch, run, after_commit=False)
    run_until_interrupted(monkeypatch, run, after_commit=True)
    assert_matches_sql(run(), data, get_job_sql(job))


def test_stored_series_allows_later_end_date_but_rejects_different_states(
    spark, tmp_path, output
):
    new_provider = provider(1, "207R", state="FL", enumeration_date="12/01/2017")
    data = write_tables(tmp_path, providers=[new_provider])
    run = partial(
        streams.stream_daily_active_physicians, spark, data, output_dir=output.root
    )
    assert rows(run()) == []
    assert rows(run(end=date(2017, 12, 1)))[-1] == ("FL", date(2017, 12, 1), 1)
    with pytest.raises(ValueError, match="another count"):
        run(states=["OH"])


def test_taxonomy_change_recomputes_stored_summary(spark, tmp_path, output):
    initial_taxonomy = [{"code": "20A", "classification": "A"}]
    registry = [provider(1, "20A"), provider(2, "20B")]
    data = write_tables(tmp_path, providers=registry, taxonomy=initial_taxonomy)
    run = partial(
        streams.stream_top_classification, spark, data, output_dir=output.root
    )
    assert rows(run()) == [(None, "A", 1)]
    add_rows(data, "taxonomy", [{"code": "20B", "classification": "B"}])
    add_rows(data, "provider_updates", [update(1, "2017-06-01", provider(3, "20B"))])
    assert rows(run()) == [(None, "B", 2)]


def test_ingest_loads_each_file_exactly_once_across_restarts(
    spark, tmp_path, output, monkeypatch
):
    lines = generate_edge_case_tables(seed=2)["registry_lines"]
    data = write_tables(
        tmp_path, registry_lines=[x for x in lines if x["file_name"] < "o"]
    )
    remaining_lines = [line for line in lines if line["file_name"] >= "o"]

    def run():
        job = streams.stream_registry_ingest
        return job(spark, data, output_dir=output.root, files_per_batch=1)

    run_until_interrupted(monkeypatch, run, after_commit=True)
    add_rows(data, "registry_lines", remaining_lines[::2])
    add_rows(data, "registry_lines", remaining_lines[1::2])
    run_until_interrupted(monkeypatch, run, after_commit=False)
    assert_matches_sql(run(), data, get_job_sql(streams.stream_registry_ingest))
    assert_matches_sql(
        DeliveryStore(output).records(), data, loading_sql.REGISTRY_CSV_LOAD
    )


def test_ingest_discovers_new_csv_files_in_landing_dir(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run():
        options = {"landing_dir": str(landing_dir), "output_dir": output.root}
        return rows(streams.stream_registry_ingest(spark, "unused", **options))

    (landing_dir / "a.csv").write_text('NPI\n1\n\n"cut\n')
    assert run() == [("a.csv", 1, 1, 1)]
    (landing_dir / "b.csv").write_text("x,NPI\n0,2\n0,2\n")
    last_year = time.time() - 365 * 86_400
    os.utime(landing_dir / "b.csv", (last_year, last_year))
    assert run() == [("a.csv", 1, 1, 1), ("b.csv", 2, 0, 0)]
    assert rows(DeliveryStore(output).records().select("npi")) == [
        ("1",),
        ("2",),
        ("2",),
    ]


def test_backlog_is_split_in_arrival_order(spark, awkward_dir):
    updates = read_table(spark, awkward_dir, "provider_updates").select("received_at")
    batches = [rows(batch) for batch in split_by_arrival_time(updates, 3)]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == rows(updates)


def test_interrupted_upsert_keeps_table_readable_and_resumes(
    spark, awkward_dir, output, monkeypatch
):
    def run(**options):
        return history.registry_upsert(
            spark, awkward_dir, output_dir=output.root, **options
        )

    run_until_interrupted(monkeypatch, run, after_commit=False, skip=1)
    snapshot = StoredRegistry(output).read().drop("last_update_id")
    assert_matches_sql(snapshot, awkward_dir, "SELECT * FROM providers")
    run_until_interrupted(monkeypatch, run, after_commit=True)
    assert_matches_sql(
        run(compact=True), awkward_dir, get_job_sql(history.registry_upsert)
    )

    assert_matches_sql(
        run(batches=1), awkward_dir, get_job_sql(history.registry_upsert)
    )
    assert not list(Path(output.current().path).rglob("*.parquet"))


def test_incremental_size_refresh_matches_full_recompute(spark, tmp_path, output):
    tables = generate_edge_case_tables(seed=3)
    feed = tables.pop("provider_updates")
    data = write_tables(tmp_path, provider_updates=feed[:200], **tables)
    job = history.practice_sizes_refresh
    job(spark, data, output_dir=output.root)
    add_rows(data, "provider_updates", feed[200:])
    job(spark, data, output_dir=output.root)
    refreshed_version = output.current()

    assert_matches_sql(job(spark, data, output_dir=output.root), data, get_job_sql(job))
    assert output.current() == refreshed_version
    recompute_sql = (
        f"SELECT * FROM {inputs_sql.select_practices(inputs_sql.CURRENT_PHYSICIANS)}"
    )
    job(spark, data, output_dir=output.root, compact=True)
    assert_matches_sql(output.read("counts"), data, recompute_sql)


def test_refresh_skips_processed_feed_files(spark, tmp_path, output):
    inserts = [update(n, "2017-06-01", provider(n, "207R", city="A")) for n in range(2)]
    data = write_tables(tmp_path, provider_updates=inserts[:1])
    history.practice_sizes_refresh(spark, data, output_dir=output.root)
    (processed_file,) = (tmp_path / "provider_updates.parquet").iterdir()
    processed_file.write_text("deliberately made unreadable for the test")
    add_rows(data, "provider_updates", inserts[1:])
    changes = history.practice_sizes_refresh(spark, data, output_dir=output.root)
    assert rows(changes.select("city", "old_size", "new_size")) == [("A", 0, 2)]


def test_late_update_corrects_address_history(spark, tmp_path, output):
    move = update(1, "2017-08-01", provider(1, city="C"))
    data = write_tables(
        tmp_path, providers=[provider(1, city="A")], provider_updates=[move]
    )

    def refresh_history():
        history.provider_address_history(spark, data, output_dir=output.root)
        history_df = output.read("address_history")
        return rows(
            history_df.select(
                "run_no", "city", F.month("valid_from"), F.month("valid_to")
            )
        )

    assert refresh_history() == [(1, "A", None, 8), (2, "C", 8, None)]
    late_update = update(
        2, "2017-06-01", provider(1, city="B"), received_at="2017-09-01"
    )
    add_rows(data, "provider_updates", [late_update])
    assert refresh_history() == [(1, "A", None, 6), (2, "B", 6, 8), (3, "C", 8, None)]


def test_registry_as_of_includes_late_updates_only_with_known_by(spark, tmp_path):
    feed = [
        update(
            1, "2017-06-30 23:59:59", provider(1, city="B"), received_at="2017-07-09"
        ),
        update(2, "2017-07-01", provider(1, city="C")),
    ]
    data = write_tables(
        tmp_path, providers=[provider(1, city="A")], provider_updates=feed
    )
    for known_by, city in ((None, "A"), (date(2017, 7, 9), "B")):
        registry = history.registry_as_of(
            spark, data, day=date(2017, 6, 30), known_by=known_by
        )
        assert rows(registry.select("city")) == [(city,)]


def test_registry_as_of_rejects_date_before_snapshot(spark, empty_dir):
    with pytest.raises(ValueError, match="2017-05-07"):
        history.registry_as_of(spark, empty_dir, day=date(2017, 5, 6))
    earlier = date(2010, 1, 1)
    assert history.registry_as_of(
        spark, empty_dir, day=earlier, snapshot_day=earlier
    ).isEmpty()


def test_deactivation_merge_is_idempotent(spark, awkward_dir, output):
    first_run = rows(
        deactivations.deactivation_merge(spark, awkward_dir, output_dir=output.root)
    )
    merged = output.read("registry")
    snapshot = read_table(spark, awkward_dir, "providers")
    assert rows(merged.drop("deactivation_date")) == rows(
        snapshot.drop("deactivation_date")
    )
    changed_npis = {row[0] for row in set(rows(merged)) - set(rows(snapshot))}
    assert (
        changed_npis
        == {npi for npi, _, outcome in first_run if outcome != "kept"}
        != set()
    )

    second_run = rows(
        deactivations.deactivation_merge(spark, awkward_dir, output_dir=output.root)
    )
    assert second_run == [(npi, day, "kept") for npi, day, _ in first_run]
    assert rows(output.read("registry")) == rows(merged)


def test_invalid_deactivation_rows_are_quarantined(spark, tmp_path, output):
    # Synthetic identifiers with typical spreadsheet formatting corruption.
    report = [
        (" 3000000001.0", "1/2/2017"),
        ("3000000001", "42737"),
        ("3000000002", "1/2/2017"),
    ]
    report += [("3.00E+09", "1/2/2017")] * 2
    data = write_tables(
        tmp_path,
        providers=[provider(3000000001)],
        deactivations=[{"npi": npi, "deactivation_date": day} for npi, day in report],
    )
    deactivations.deactivation_merge(spark, data, output_dir=output.root)
    assert rows(output.read("set_aside")) == [
        ("3.00E+09", "1/2/2017", 2, "unusable_npi"),
        ("3000000001", "42737", 1, "unusable_date"),
        ("3000000002", "1/2/2017", 1, "not_in_registry"),
    ]
    deactivations.deactivation_reconciliation(spark, data, output_dir=output.root)
    assert rows(output.read("quarantine")) == report[3:]


def test_validation_routes_each_row_to_exactly_one_table(spark, awkward_dir, output):
    failures = rows(
        quality.registry_validation(spark, awkward_dir, output_dir=output.root)
    )
    passed = output.read("passed")
    failed = output.read("quarantined")
    assert rows(failed.select("npi", F.explode("broken_rules"))) == failures
    assert not {row[0] for row in rows(passed.select("npi"))} & {
        npi for npi, _ in failures
    }
    all_providers = passed.union(failed.drop("broken_rules"))
    assert_matches_sql(all_providers, awkward_dir, "SELECT * FROM providers")


def test_each_validation_run_overwrites_both_output_tables(spark, tmp_path, output):
    valid, invalid = ["3000000001"], ["not an npi"]
    for run, (passing, failing) in enumerate(
        [(valid, invalid), (valid, []), ([], invalid)]
    ):
        data = write_tables(
            tmp_path / str(run), providers=[*map(provider, passing + failing)]
        )
        quality.registry_validation(spark, data, output_dir=output.root)
        assert [row.npi for row in output.read("passed").collect()] == passing
        assert [row.npi for row in output.read("quarantined").collect()] == failing


@pytest.mark.parametrize(
    "job", [lifecycle.lifecycle_dates, classifications.physician_classifications]
)
def test_strict_mode_raises_only_on_invalid_input(spark, awkward_dir, empty_dir, job):
    assert job(spark, empty_dir, strict=True).isEmpty()
    with pytest.raises(DataQualityError):
        job(spark, awkward_dir, strict=True)
