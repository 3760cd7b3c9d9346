"""The command-line entry lists the jobs and runs one into a new folder."""

import os

import pandas as pd

from lakeline import cli


def test_cli_lists_and_runs_a_job(spark, data_dir, tmp_dir, capsys):
    assert cli.main(["--list"]) == 0
    assert "top_urls_sliding" in capsys.readouterr().out.split()
    out = os.path.join(tmp_dir, "status")
    assert cli.main(["access_status_counts", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert list(pd.read_parquet(out).columns) == ["hour_start", "status", "cnt", "bytes_total"]
