"""Preset runs: report laws, serving laws, and resuming from written stages."""

from __future__ import annotations

from reelrank.operators.splitting import train_rows
from reelrank.plans.context import preset, rating_inputs
from reelrank.plans.prepare import prepare_training_data
from reelrank.plans.runs import fit_factors, run_preset
from reelrank.storage import join_path, new_run_folder


def _check_report(rows):
    rows = sorted(rows, key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(1, 101))
    assert len({r["rmse"] for r in rows}) == 1
    for r in rows:
        for m in ("ndcg", "precision", "recall", "map"):
            assert 0.0 <= r[m] <= 1.0
    recall = [r["recall"] for r in rows]
    hits = [r["precision"] * r["k"] for r in rows]
    assert all(b >= a - 1e-12 for a, b in zip(recall, recall[1:]))
    assert all(b >= a - 1e-9 for a, b in zip(hits, hits[1:]))


def test_a_stopped_run_resumes_from_written_stages(spark, tiny_dir):
    inputs = rating_inputs(spark, tiny_dir)
    settings = preset(spark, tiny_dir, "full")
    run_dir = new_run_folder(spark, "resume-test")
    prepared = prepare_training_data(
        inputs.usable,
        join_path(run_dir, "split"),
        settings.sampler,
        settings.sample_fraction,
        settings.kcore_k,
        settings.splitter,
        settings.split_fraction,
        settings.seed,
    )
    first = fit_factors(train_rows(prepared.table), settings, run_dir)
    before = sorted(map(tuple, first.user_factors.collect()))
    result = run_preset(inputs.usable, inputs.dictionary, settings, run_dir)
    assert sorted(map(tuple, result.model.user_factors.collect())) == before
    _check_report(result.report.collect())
    again = run_preset(inputs.usable, inputs.dictionary, settings, run_dir)
    assert sorted(map(tuple, again.report.collect())) == sorted(map(tuple, result.report.collect()))
