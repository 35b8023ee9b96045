"""End-to-end CLI tests covering argument parsing and exit codes."""

import inspect
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import tillhouse
from tests.support.compare import assert_matches_sql, collect_row_counts
from tillhouse.analytics.scorecard import scorecard_kpis
from tillhouse.catalog import JOBS
from tillhouse.cli import main
from tillhouse.history.reports import scd2_point_in_time
from tillhouse.plans.expected_sql import STORE_SUMMARY_ETL
from tillhouse.streaming.expected_sql import STREAM_STOCK_ALERTS


@pytest.fixture
def result_of(spark, tmp_path):
    def run_cli(*args: str):
        assert main([*args, "--output", str(tmp_path / "result")]) == 0
        return spark.read.parquet(str(tmp_path / "result"))

    return run_cli


@pytest.mark.parametrize("name", JOBS)
def test_every_job_parameter_has_a_cli_option(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    help_text = capsys.readouterr().out
    for parameter in inspect.signature(JOBS[name]).parameters.keys() - {
        "spark",
        "pace",
    }:
        assert f"--{parameter.replace('_', '-')}" in help_text


def test_list_arguments_are_passed_to_job(spark, small, result_of):
    result_df = result_of(
        "scorecard_kpis", "--source", small, "--channels", "Web", "Catalog"
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        scorecard_kpis(spark, small, ["Web", "Catalog"])
    )


def test_date_arguments_are_passed_to_job(spark, small, result_of):
    result_df = result_of(
        "scd2_point_in_time", "--source", small, "--day", "2022-02-02"
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        scd2_point_in_time(spark, small, date(2022, 2, 2))
    )


def test_assignment_arguments_are_passed_to_job(small, result_of):
    update_args = (
        "--condition",
        "store_id IS NULL",
        "--assignments",
        "store_id=if(1 = 1, -1, 0)",
    )
    ledger_df = result_of("update_where", "--source", small, *update_args)
    assert ledger_df.filter("store_id IS NULL").isEmpty()
    assert not ledger_df.filter("store_id = -1").isEmpty()


def test_streaming_job_processes_available_data_and_exits(small, result_of):
    alerts_df = result_of(
        "stream_stock_alerts", "--source", small, "--files-per-batch", "1"
    )
    assert_matches_sql(alerts_df, STREAM_STOCK_ALERTS, small)


def test_exit_code_reflects_validation_result(spark, small, empty, capsys):
    assert main(["quality_report", "--source", empty]) == 0
    assert main(["quality_report", "--source", small]) == 1
    assert capsys.readouterr().out.count("sales_line_unique") == 2
    assert main(["bulk_table_migration", "--source", small, "--tables", "item"]) == 0
    assert (
        main(["bulk_table_migration", "--source", small, "--tables", "item", "absent"])
        == 1
    )


def test_invalid_config_or_arguments_exit_with_code_2(spark, small, tmp_path):
    config = tmp_path / "job.yaml"
    config.write_text("source: {table: item}")
    assert main(["configured_etl", "--source", small, "--config", str(config)]) == 2
    with pytest.raises(SystemExit, match="2"):
        main(["scorecard_kpis"])


@pytest.mark.slow
def test_warehouse_tables_are_accessible_across_processes(spark, small, tmp_path):
    warehouse_args = ("--warehouse", str(tmp_path / "warehouse"))
    table_args = ("--tables", "store_sales", "facility")
    assert (
        main(["bulk_table_migration", "--source", small, *table_args, *warehouse_args])
        == 0
    )

    job_args = (
        "store_summary_etl",
        "--from-schemas",
        "retail_raw",
        "--master",
        "local[2]",
    )
    script = f"import sys; sys.path.insert(0, {str(Path(tillhouse.__file__).parents[1])!r}); "
    script += "import runpy; runpy.run_module('tillhouse', run_name='__main__')"
    subprocess.run(
        [sys.executable, "-c", script, *job_args, *warehouse_args],
        cwd=tmp_path,
        check=True,
    )

    statement = (
        "SELECT * EXCEPT (_calculated_at) FROM retail_gold.store_performance_daily"
    )
    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                "sql_query",
                *warehouse_args,
                "--statement",
                statement,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_path), STORE_SUMMARY_ETL, small)
