"""The command line lists jobs and runs one over a data folder."""

from __future__ import annotations

import tempfile

from reelrank.cli import main


def test_running_a_job_writes_parquet(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="reelrank-cli-") + "/titles"
    assert main(["most_rated_titles", tiny_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
