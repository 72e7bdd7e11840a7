"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from cohortspark import cli
from tests.support import get_single_export, read_delimited


def parse(command: str) -> dict:
    return vars(cli.build_parser().parse_args(command.split()))


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in cli.JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
        assert name in parser.format_help()


def test_job_prints_preview_and_saves_output(spark, odd_dir, tmp_path, capsys):
    args = ["log_scan_summary", odd_dir, "--save-to", str(tmp_path), "--save-as", "tsv"]
    assert cli.main(args) == 0
    assert "(6 rows, 7 columns)" in capsys.readouterr().out
    assert (
        len(
            read_delimited(get_single_export(tmp_path, "log_scan_summary_*.tsv"), "\t")[
                1
            ]
        )
        == 6
    )


def test_failed_report_returns_nonzero_exit_code(spark, odd_dir, tmp_path):
    (tmp_path / "spec.json").write_text(json.dumps({"sql": "SELECT * FROM nowhere"}))
    assert (
        cli.main(
            ["run_report_file", odd_dir, "--spec-file", str(tmp_path / "spec.json")]
        )
        == 1
    )
