"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from covermill import cli
from covermill.operators.funnel import FlagGroup
from covermill.operators.pricing import rehearsal_tariff
from covermill.operators.rules import Rulebook
from tests.support import collect_as_dict, data_folder, read_published_csv

PATH_ARGS = ["--data-dir", "in", "--output", "out"]


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_options_are_parsed_to_parameter_types():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        [
            *("run", "detailed_funnel", *PATH_ARGS, "--report-date", "2023-06-20"),
            *("--groups", '{"flags": ["malus"], "within": "young"}'),
            *("--rulebook", '{"max_speed": 200}'),
        ]
    )
    assert options.report_date == date(2023, 6, 20)
    assert options.groups == [FlagGroup(["malus"], "young")]
    assert options.rulebook == Rulebook(max_speed=200)

    tariff = "covermill.operators.pricing:rehearsal_tariff"
    options = parse_args(
        ["run", "price_table", *PATH_ARGS, "--tariff", tariff, "--callers", "2"]
    )
    assert (options.tariff, options.callers) == (rehearsal_tariff, 2)


def test_report_date_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["run", "daily_funnel", *PATH_ARGS])
    assert "required: --report-date" in capsys.readouterr().err


def test_run_writes_output_and_locate_prints_its_path(spark, run, tmp_path, capsys):
    data_dir = data_folder("sf0.001")
    output = tmp_path / "conversion_by_package_name"
    args = ["run", "conversion_by_factor", "--data-dir", data_dir, "--output", tmp_path]
    assert run(*args, "--factor", "package_name") == 0
    assert {"RC", "TR"} <= {
        row["package_name"] for row in read_published_csv(spark, output)
    }
    assert run("locate", output) == 0
    assert capsys.readouterr().out == f"{output}/table_version=00000001\n"


def test_query_shows_and_saves_results(spark, run, tmp_path, capsys):
    args = ["query", "calendar_coverage", "--data-dir", data_folder("sf0.001")]
    assert run(*args) == 0
    assert "bound_outside" in capsys.readouterr().out
    assert (
        run(*args, "--calendar", '{"last": "2023-02"}', "--save", tmp_path / "saved")
        == 0
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert collect_as_dict(saved_df, "covered", "ends_after")[False] > 0


def test_failed_control_returns_nonzero_exit_code(run, tmp_path, caplog):
    args = [
        "run",
        "build_ledger",
        "--data-dir",
        data_folder("sf0.001"),
        "--output",
        tmp_path,
    ]
    assert (
        run(*args, "--run-date", "2023-09-30", "--calendar", '{"last": "2023-02"}') == 1
    )
    assert "extend the calendar" in caplog.text
