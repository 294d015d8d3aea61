import pytest

from tests.support import timestamp_at, sorted_rows, ticket, write_tables
from trackmill import cli
from trackmill.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        JOBS
    )


def test_run_prints_regions_in_order(messy_dir, capsys):
    cli.main(["run", "region_order_totals", "--data", messy_dir])
    stdout = capsys.readouterr().out
    assert stdout.index("EAST") < stdout.index("NORTH") < stdout.index("WEST")


def test_rerun_with_same_work_dir_is_idempotent(spark, messy_dir, tmp_path):
    command = [
        "run",
        "timesheet_import",
        "--data",
        messy_dir,
        "--work-dir",
        f"{tmp_path}/work",
        "--output",
    ]
    output_dirs = [f"{tmp_path}/first", f"{tmp_path}/second"]
    for output_dir in output_dirs:
        cli.main([*command, output_dir])
    first_rows, second_rows = (
        sorted_rows(spark.read.parquet(output_dir)) for output_dir in output_dirs
    )
    assert first_rows and first_rows == second_rows


def test_report_job_rejects_work_dir(messy_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "backlog_aging", "--data", messy_dir, "--work-dir", "unused"])
    assert "keeps no tables" in capsys.readouterr().err


def test_timestamp_option_is_converted_to_utc(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        tickets=[ticket(1), ticket(2, created_at=timestamp_at(hours=2))],
    )
    output_dir = str(tmp_path / "report")
    cli.main(
        [
            "run",
            "backlog_aging",
            "--data",
            data_dir,
            "--as-of",
            "2024-03-04T03:00+02:00",
            "--output",
            output_dir,
        ]
    )
    assert sorted_rows(spark.read.parquet(output_dir), "n_under_7", "n_90_plus") == [
        (1, 0)
    ]


def test_ticket_search_accepts_searches_and_limit_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw", tickets=[ticket(n, title="disk full") for n in range(3)]
    )
    options = [
        "--searches",
        "disk full",
        "disk",
        "--limit",
        "1",
        "--output",
        str(tmp_path / "hits"),
    ]
    cli.main(["run", "ticket_search", "--data", data_dir, *options])
    assert sorted_rows(spark.read.parquet(options[-1]), "search_text", "ticket_id") == [
        ("disk", 0),
        ("disk full", 0),
    ]


@pytest.mark.parametrize(
    "option", [["--until", "tomorrow"], ["--limit", "0"], ["--conf", "nameless"]]
)
def test_invalid_option_value_reports_expected_format(capsys, option):
    with pytest.raises(SystemExit):
        cli.main(["run", "member_workload", "--data", "unused", *option])
    assert f"argument {option[0]}: expected" in capsys.readouterr().err
