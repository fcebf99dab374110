from dataclasses import replace

import pytest

from tabwright import cli
from tabwright.sources.tables import table_path

PATH_ARGS = ["--source", "in", "--folder", "out"]


@pytest.mark.parametrize(
    "job", [None, *cli.JOBS], ids=lambda job: getattr(job, "__name__", "all")
)
def test_help_is_available(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"] if job else ["--help"])
    assert "usage: tabwright" in capsys.readouterr().out


def test_unknown_setting_is_reported_in_error_message(capsys):
    with pytest.raises(SystemExit):
        cli.main(["train-purchase-network", *PATH_ARGS, "--spec", '{"epoch": 2}'])
    assert "unexpected keyword argument 'epoch'" in capsys.readouterr().err


def test_job_runs_from_command_line(spark, tiny_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    path_args = [
        "--source",
        table_path(tiny_dir, "trial_logs"),
        "--folder",
        str(tmp_path),
    ]
    goal_json = '{"metric": "accuracy", "higher_is_better": true}'
    cli.main(["gate-releases", *path_args, "--goal", goal_json, "--threshold", "0.8"])
    assert "released" in capsys.readouterr().out
    decisions = spark.read.parquet(f"{tmp_path}/decisions").toPandas()
    assert (
        decisions.released == (decisions.best_value > 0.8)
    ).all() and decisions.released.any()
