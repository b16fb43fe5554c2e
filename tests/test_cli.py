"""Test the command-line interface."""

import pytest

from moodtape import cli
from moodtape.catalog import JOBS
from tests.support import to_sorted_pandas


@pytest.mark.parametrize("words", [[], *[[name] for name in JOBS]], ids=" ".join)
def test_help_prints_usage(capsys, words):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*words, "--help"])
    assert "usage: moodtape" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    output_args = [
        "--output-dir",
        str(tmp_path / "out"),
        "--save",
        str(tmp_path / "result"),
    ]
    options = ["--start", "2024-11-01", "--no-use-alerts", "--proba-threshold", "-1"]
    assert cli.main(["posts_to_backtest", awkward_dir, *output_args, *options]) == 0
    result = to_sorted_pandas(spark.read.parquet(str(tmp_path / "result")), "date")
    assert set(result.position) == {1} and str(result.date[0]) > "2024-11-01"
    assert (tmp_path / "out" / "metrics").is_dir()


def test_unknown_period_logs_error_and_returns_nonzero_exit_code(
    spark, awkward_dir, caplog
):
    assert cli.main(["rebuild_period", awkward_dir, "--period", "nowhen"]) == 1
    assert "Unknown period 'nowhen'" in caplog.text
