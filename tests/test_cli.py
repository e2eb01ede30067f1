"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from starkeep import cli
from starkeep.plans.tables import DW_DATE, LOAD_LOG
from starkeep.plans.warehouse import watermark


def test_load_update_and_query_warehouse_end_to_end(spark, sample_dir, store, tmp_path):
    path_args = ["--source", sample_dir, "--warehouse", store.location]
    initial_load_args = [
        "--cutoff",
        "2013-09-30",
        "--calendar",
        "2013-09-01:2013-12-31",
    ]
    assert cli.main(["initial-load", *path_args, *initial_load_args]) == 0
    reconciliation_path = str(tmp_path / "accounts")
    reconcile_args = ["reconcile", "--source", sample_dir, "--star", store.location]
    assert cli.main([*reconcile_args, "--output", reconciliation_path]) == 0
    assert spark.read.parquet(reconciliation_path).count() > 20
    assert cli.main(["incremental-load", *path_args, "--through", "2013-10-31"]) == 0
    assert (watermark(store.latest()), store.read(DW_DATE).count()) == (
        date(2013, 10, 31),
        122,
    )
    assert store.read(LOAD_LOG).first().from_date == date(2013, 9, 30)

    report_path = str(tmp_path / "report")
    query_args = [
        "query",
        "monthly_sales_report",
        "--data",
        store.location,
        "--output",
        report_path,
    ]
    assert cli.main(query_args) == 0
    months = {row.month_name for row in spark.read.parquet(report_path).collect()}
    assert months == {"September", "October"}


def test_sql_command_resolves_tables_in_data_dir_by_name(spark, sample_dir, capsys):
    statement = "SELECT max(last_updated) FROM dw_watermark"
    assert cli.main(["sql", statement, "--data", sample_dir]) == 0
    assert "2013-06-30" in capsys.readouterr().out


def test_rejected_job_prints_error_and_returns_exit_code_one(sample_dir, store, capsys):
    assert (
        cli.main(["fact-append", "--source", sample_dir, "--warehouse", store.location])
        == 1
    )
    assert "no watermark" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_non_callback_job_parameter_has_cli_option(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    usage = capsys.readouterr().out
    for name in inspect.signature(cli.JOBS[command]).parameters.keys() - {"approve"}:
        assert f"--{name.replace('_', '-')}" in usage
