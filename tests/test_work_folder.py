"""Tables in a lasting work folder are taken up by later applications."""

from __future__ import annotations

import logging
import os
import tempfile

import pytest

from reelrank.operators.tables import append_new_keys
from reelrank.plans import context, landing_jobs, preparation_jobs
from reelrank.storage import WORK_DIR
from tests.oracle import assert_same


@pytest.fixture
def work_dir(spark):
    folder = tempfile.mkdtemp(prefix="reelrank-work-")
    spark.conf.set(WORK_DIR, folder)
    yield folder
    spark.conf.unset(WORK_DIR)


@pytest.fixture
def forget(monkeypatch):
    """Forget what this application has built, as a new one would have."""

    def _forget():
        for name in ("_DICTIONARIES", "_INPUTS", "_PREPARED", "_MODELS"):
            monkeypatch.setattr(context, name, {})

    _forget()
    return _forget


def _files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_loading_the_same_files_again_adds_nothing(spark, tiny_dir, work_dir):
    assert_same(landing_jobs.ingest_rating_files_job(spark, tiny_dir), landing_jobs.INGEST_RATING_FILES_SQL, tiny_dir)
    again = landing_jobs.ingest_rating_files_job(spark, tiny_dir)
    assert_same(again, landing_jobs.INGEST_RATING_FILES_SQL, tiny_dir)


def test_core_rounds_are_reported_and_taken_up(spark, tiny_dir, work_dir, forget, caplog):
    with caplog.at_level(logging.INFO, logger="reelrank"):
        assert_same(preparation_jobs.kcore_filter_job(spark, tiny_dir), preparation_jobs.KCORE_FILTER_SQL, tiny_dir)
        written = _files(work_dir)
        forget()
        assert_same(preparation_jobs.kcore_filter_job(spark, tiny_dir), preparation_jobs.KCORE_FILTER_SQL, tiny_dir)
    first, second = (r.getMessage() for r in caplog.records if "k-core" in r.getMessage())
    assert first == second and "rounds" in first
    assert _files(work_dir) == written


def test_a_request_delivered_again_with_a_longer_list_adds_no_rows(spark):
    table = tempfile.mkdtemp(prefix="reelrank-served-") + "/served"
    schema = "request_id long, rank int"
    append_new_keys(spark.createDataFrame([(1, 1), (1, 2)], schema), table, ["request_id"])
    stored = append_new_keys(spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1)], schema), table, ["request_id"])
    assert sorted(map(tuple, stored.collect())) == [(1, 1), (1, 2), (2, 1)]
