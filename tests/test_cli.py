"""Tests for running jobs and queries from the command line."""

import pytest

from frostline import cli
from frostline.plans.alerts.jumps import JUMP_ALERTS
from frostline.plans.catalog import discover_entry_points
from tests.comparing import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_entry_point_supports_help(capsys):
    for arguments in [[], *([name] for name in discover_entry_points())]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*arguments, "--help"])
    assert "--hold-seconds" in capsys.readouterr().out


def test_options_are_passed_to_streaming_job(lines_in):
    lines_in.land_lines("a, 0, 3", "a, 1, 4")
    path_args = ["--source", str(lines_in.source), "--output", lines_in.job.output]
    cli.main(["start_line_jump_alerts", *path_args, "--limit", "2.5", "--unset", "0"])
    assert collect_sorted_rows(lines_in.job.read(JUMP_ALERTS), "temperature") == [
        (3.0,)
    ]


def test_query_results_are_printed_or_saved(spark, small_dir, tmp_path, capsys):
    command = ["coldest_sensors_per_hour", "--data-dir", small_dir, "--places", "1"]
    cli.main(command)
    assert "min_temperature" in capsys.readouterr().out
    cli.main([*command, "--save", f"{tmp_path}/coldest"])
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/coldest"), "place")
    ) == {(1,)}
