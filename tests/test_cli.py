from pathlib import Path

import pytest

from cohortlens import cli
from cohortlens.sources.storage import Workspace


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["list"])
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert listed_jobs == list(cli.discover_jobs())
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_run_applies_options_and_saves_result(spark, small_data, output_dir):
    path_args = ["--data", small_data, "--output", output_dir]
    cli.main(["run", "background_sample", *path_args, "--set", "size=7"])
    assert Workspace(spark, output_dir).load("result").count() == 7
