"""Tracking and registry jobs against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from lathe.plans import tracking as trk
from tests.helpers import assert_same

CASES = [
    (trk.best_trial_per_family, trk.BEST_TRIAL_PER_STUDY_SQL),
    (trk.best_run_in_batch, trk.BEST_RUN_PER_BATCH_SQL),
    (trk.top_trials_per_experiment, trk.TOP_TRIALS_SQL),
    (trk.study_summary, trk.STUDY_SUMMARY_SQL),
    (trk.flatten_trials, trk.FLAT_TRIALS_SQL),
    (trk.depth_effect_by_experiment, trk.DEPTH_EFFECT_SQL),
    (trk.model_lineage, trk.LINEAGE_SQL),
    (trk.threshold_gate, trk.THRESHOLD_GATE_SQL),
    (trk.current_champion, trk.CURRENT_ALIASES_SQL),
    (trk.alias_history, trk.ALIAS_INTERVALS_SQL),
    (trk.promote_champion, trk.PROMOTION_DECISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, tables, job, sql):
    assert_same(job(spark, tables), duck, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_on_other_tables(spark, scale):
    from tests.conftest import data_dir

    for job, _ in CASES:
        job(spark, data_dir(scale)).collect()
