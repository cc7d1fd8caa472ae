"""Python run on executors must not need this package on their import path."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from reelrank.operators.candidates import unseen_pairs
from reelrank.operators.factors import FactorModel
from reelrank.operators.topk import top_k_unseen

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
uf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id long, features array<float>")
vf = spark.createDataFrame([(10, [1.0, 2.0]), (11, [3.0, 1.0])], "id long, features array<float>")
users = spark.createDataFrame([(1, 5), (2, 5)], "user_id long, k int")
seen = spark.createDataFrame([(1, 11)], "user_id long, item_id long")
items = spark.createDataFrame([(10,), (11,)], "item_id long")
recs = sorted(tuple(r) for r in top_k_unseen(users, seen, items, FactorModel(uf, vf)).collect())
pairs = sorted(tuple(r) for r in unseen_pairs(seen, items).collect())
print("RESULT", recs, pairs)
spark.stop()
"""


def test_worker_functions_run_without_the_package_on_the_worker_path():
    workdir = tempfile.mkdtemp(prefix="reelrank-elsewhere-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO)],
        cwd=workdir,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    line = [x for x in out.stdout.splitlines() if x.startswith("RESULT")][0]
    assert "(1, 1, 10, 1.0)" in line and "(2, 1, 10, 2.0)" in line and "(2, 2, 11, 1.0)" in line
    assert "[(1, 10)]" in line
