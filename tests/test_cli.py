"""Tests for the command-line interface."""

import pytest

from shelfcast.cli import available_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "daily_forecast_run" in help_text and all(
        name in help_text for name in available_jobs()
    )


def test_invalid_option_exits_with_usage_error(capsys, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "feature_table",
                "--data-dir",
                str(tmp_path),
                "--out-dir",
                str(tmp_path),
                "--lags",
                "0",
            ]
        )
    assert "lag 0 is the target itself" in capsys.readouterr().err
