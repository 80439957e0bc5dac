"""Test that the CLI passes the right arguments to jobs. All ratings here are synthetic."""

import csv

import pytest

from corater import cli
from tests.support import read_part_file_lines, collect_rows, write_text


def run_cli(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(map(str, args)))


@pytest.mark.parametrize("command", [*cli.discover_jobs(), "report"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_options_are_passed_to_job_settings(spark, tmp_path):
    first_path = write_text(
        tmp_path / "first.txt", ["ann|Up, Up|5", "ann|Down|1", "broken"]
    )
    second_path = write_text(tmp_path / "second.txt", ["bo|Up, Up|4", "bo|Left|2"])
    held_out_path = write_text(
        tmp_path / "test.txt", ['"ann"|"Up, Up"|3', "ann|Left|3", '"open|x|1']
    )
    metrics = run_cli(
        spark,
        *[
            "train-and-evaluate",
            "--training",
            first_path,
            second_path,
            "--held-out",
            held_out_path,
        ],
        *[
            "--output",
            tmp_path / "out",
            "--axis",
            "user",
            "--max-interactions",
            "none",
            "--n",
            1,
        ],
    )
    assert collect_rows(metrics) == [(1.0, 1, 2)]
    for name in ("metrics", "rejected_training", "rejected_held_out"):
        assert (
            spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet")).count() == 1
        )


def test_report_can_be_written_as_csv(spark, odd_dir, tmp_path):
    output = tmp_path / "out"
    run_cli(
        spark,
        "report",
        "user-histories",
        "--data",
        odd_dir,
        "--output",
        output,
        "--format",
        "csv",
    )
    records = list(csv.reader(read_part_file_lines(output)))
    assert records[0] == ["user_id", "n_ratings", "history"]
    assert ["902", "1", '[{"item_id":902,"rating":3.0,"times":1}]'] in records
