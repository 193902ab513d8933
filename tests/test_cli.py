import pytest

from carecensus import cli
from carecensus.catalog import jobs
from tests.support import provider, rows, write_tables


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    dates = {"enumeration_date": "1/2/2020", "deactivation_date": "never"}
    data_dir = write_tables(
        tmp_path, providers=[provider(1, "207R", state="OH", **dates)]
    )
    return lambda *args: cli.main([*args, "--data-dir", data_dir])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--data-dir" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, run, tmp_path):
    output_path = str(tmp_path / "result")
    date_args = "--start", "2020-01-01", "--end", "2020-01-02"
    assert (
        run(
            "daily_active_physicians",
            "--states",
            "OH",
            "IA",
            *date_args,
            "--save",
            output_path
        )
        == 0
    )
    assert [row[2] for row in rows(spark.read.parquet(output_path))] == [0, 1]


def test_strict_mode_failure_prints_error_and_exits_nonzero(run, capsys):
    assert run("lifecycle_dates", "--strict") == 1
    assert "never" in capsys.readouterr().err
