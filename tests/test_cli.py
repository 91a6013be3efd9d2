"""The command-line entry point."""

from __future__ import annotations

import tempfile

from stationcounts.__main__ import main


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    out = capsys.readouterr().out
    assert "station_summary" in out and "missing_slots" in out


def test_runs_a_job_to_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/summary"
    assert main(["job", "station_summary", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 3
