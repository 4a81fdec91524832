"""The command line lists every job with a description and runs one."""

from __future__ import annotations

from partymerge import cli
from tests.conftest import data_dir


def test_every_job_is_listed_with_a_description(capsys):
    assert cli.main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(cli.jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_into_parquet(spark, tmp_path):
    out = str(tmp_path / "sites")
    assert cli.main(["active_sites", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
