"""End-to-end CLI tests, from file ingestion to scoring."""

import inspect

import pytest

from riskspark import cli
from riskspark.sources.outputs import Output
from riskspark.sources.tables import table_path
from tests.support import collect_by_key, write_files


def run_cli(*args):
    return cli.main(list(map(str, args)))


@pytest.mark.parametrize("command", cli.JOBS)
def test_required_job_parameters_have_cli_arguments(command, capsys):
    _, *parameters = inspect.signature(cli.JOBS[command]).parameters.values()
    assert {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    } <= set(cli.ARGUMENTS)
    with pytest.raises(SystemExit, match="0"):
        run_cli(command, "--help")
    assert f"usage: riskspark {command}" in capsys.readouterr().out


def test_loads_files_and_scores_customers(spark, small_data_dir, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": ["CustomerId,Amount,TransactionStartTime", "C1,5,2024-01-01"]},
    )
    assert run_cli("load", input_dir, tmp_path / "loaded", "--text-ids") == 0
    assert (
        run_cli(
            "score-customers", tmp_path / "loaded", small_data_dir, tmp_path / "scores"
        )
        == 0
    )
    assert set(collect_by_key(Output(spark, tmp_path / "scores").read("scores"))) == {
        "C1"
    }


def test_stream_without_trigger_interval_processes_available_data_and_stops(
    spark, small_data_dir, tmp_path
):
    assert (
        run_cli(
            "follow-fraud",
            table_path(small_data_dir, "payments"),
            tmp_path,
            "--files-per-batch",
            5,
        )
        == 0
    )
    assert not Output(spark, tmp_path).read("daily_fraud").isEmpty()


def test_resolves_query_by_name(spark, small_data_dir, tmp_path):
    assert run_cli("query", "profiles.profile_overview", small_data_dir, tmp_path) == 0
    assert Output(spark, tmp_path).read("result").count() == 16
    for invalid_name in ("profiles", "profiles.nothing", "nothing.at_all"):
        assert run_cli("query", invalid_name, small_data_dir, tmp_path) == 1


def test_invalid_input_prints_single_line_error(spark, tmp_path, capsys):
    assert run_cli("label", tmp_path / "nowhere", tmp_path / "out") == 1
    assert run_cli("model", tmp_path) == 1
    assert capsys.readouterr().err.splitlines() == [
        f"riskspark label: There is no file or folder at {tmp_path}/nowhere",
        f"riskspark model: No run has been recorded in {tmp_path}",
    ]
