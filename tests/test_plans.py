"""Physical plan shapes that the design relies on at scale."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from phenoanchor.operators import anchors, features, index as indexing, model, weights
from phenoanchor.plans import jobs
from phenoanchor.sources.tables import RecordTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_phenotype_datasets_do_not_shuffle(spark, small_dir):
    index = jobs._index(spark, small_dir)
    for df in (index.labeled(), index.labels(), index.labeled(side="train")):
        assert "Exchange" not in _plan(df)


def test_vectors_of_a_phenotype_are_cut_for_whole_batches(spark, small_dir):
    plan = _plan(jobs.sparse_vectors(spark, small_dir))
    assert "MapInArrow" in plan and "lambda" not in plan


def test_cohort_rows_lose_the_anchors_of_their_phenotype():
    lists = lambda rows, kind: pa.array(rows, pa.list_(kind))
    names, rows = pa.array(["a", "b"]), [[0, 2, 4], [2], [2, 3], [0, 2, 4]]
    cohort = pa.RecordBatch.from_pydict({
        "phenotype": ["a", "a", "b", "b"], "patient_id": ["1", "2", "3", "1"], "side": ["train"] * 4,
        "gids": lists(rows, pa.int32()), "values": lists([[float(g) for g in row] for row in rows], pa.float64()),
    })
    # Of five features, 2 is an anchor of "a", and 0 and 3 are anchors of "b".
    got = indexing.cohort_batch(cohort, names, np.array([2, 5, 8]), 5)
    assert got.schema == cohort.schema and got["gids"].to_pylist() == got["values"].to_pylist() == [[0, 4], [], [2], [2, 4]]
    assert indexing.cohort_batch(cohort.slice(2), names, np.array([2, 5, 8]), 5)["gids"].to_pylist() == [[2], [2, 4]]


def test_models_read_the_vectors_from_memory(spark, small_dir):
    index, plans = jobs._index(spark, small_dir), []
    name = next(i.name for i in index.learnable() if i.status == "train")
    model.fit_all(index, model.FitSettings(max_iter=1), [name], then=lambda result: plans.append(_plan(result.scores)))
    assert "InMemoryTableScan" in plans[0] and "InMemoryTableScan" not in _plan(index.examples(index.infos[name]))


def test_censoring_gathers_no_patients(spark, small_dir, monkeypatch):
    monkeypatch.setattr(indexing.PhenotypeIndex, "_patient_table", lambda self: pytest.fail("patients are gathered"))
    assert jobs.anchor_censor(spark, small_dir).count() > 0


def test_fits_over_many_rows_run_in_small_numbers(spark):
    """Each fit holds its rows in memory, and one with many parts uses all cores by itself."""
    cores = spark.sparkContext.defaultParallelism
    assert model.default_parallelism(spark) == cores
    assert model.default_parallelism(spark, 50 * model.ROWS_PER_PARTITION) == 2


def test_weights_are_fitted_without_scoring_anyone(spark, small_dir, monkeypatch):
    monkeypatch.setattr(model, "_hard_auc", lambda scored: pytest.fail("the hold-out side is scored"))
    assert jobs.regularized_phenotype_fit(spark, small_dir).count() > 0


def test_patients_are_gathered_whole():
    """Made-up tuples: a repeated feature keeps its largest value, and anchors give the phenotypes in order."""
    tuples = pa.table({
        "patient_id": ["b", "a", "b", "a", "b"], "gid": pa.array([7, 2, 3, 2, 3], pa.int32()), "value": [1.0, 0.0, 1.0, 1.0, 0.5]
    })
    rows = indexing.patient_rows(tuples, pa.array(["Flu", "Gout"]), np.array([3, 3, 7]), np.array([0, 1, 1]))
    assert sorted(rows.to_pylist(), key=lambda r: r["patient_id"]) == [
        {"patient_id": "a", "gids": [2], "values": [1.0], "positives": []},
        {"patient_id": "b", "gids": [3, 7], "values": [1.0, 1.0], "positives": ["Flu", "Gout"]},
    ]


def test_tuples_look_up_their_ids(spark, small_dir):
    for job in (jobs.feature_encode, jobs.anchor_censor):
        plan = _plan(job(spark, small_dir))
        # The vocabulary is searched for anchors once, below the join with the tuples.
        assert "array_contains" not in plan.split("Join")[0]


def test_feature_counts_use_more_tasks_for_more_records(spark, small_dir, monkeypatch):
    monkeypatch.setattr(features, "RECORDS_PER_TASK", 100)
    t = RecordTables(spark, small_dir)
    tasks = -(-sum(x.count() for x in (t.patients, t.diagnostics, t.prescriptions)) // 100)
    for job in (jobs.feature_prevalence, jobs.features_per_patient):
        assert f", {tasks}), REPARTITION_BY_NUM" in _plan(job(spark, small_dir))


def test_anchor_matching_broadcasts_the_catalog(spark, small_dir):
    t = RecordTables(spark, small_dir)
    cohort = anchors.anchor_cohort(jobs._features(t), anchors.anchor_catalog(t.phenotype_anchors))
    assert "BroadcastHashJoin" in _plan(cohort)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs._features(RecordTables(spark, small_dir)))
    assert "ReadSchema: struct<subject_id:bigint,icd9_code:string>" in plan
    assert "ReadSchema: struct<subject_id:bigint,drug:string>" in plan
    assert "loaded_at" not in plan


def test_top_k_limits_before_the_shuffle(spark):
    w = spark.range(1000).selectExpr(
        "cast(id % 7 as string) as phenotype", "cast(id as int) as feature_id", "rand(1) as weight"
    )
    plan = _plan(weights.top_coefficients(w, 20))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_pairs_are_judged_without_moving_a_row_for_every_feature(spark, small_dir):
    plan = _plan(jobs.compare_matched_patients(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert exchanges and not any("phenotype#" in x and "feature#" in x and "pair#" in x for x in exchanges)


def test_drift_uses_more_tasks_for_more_records(spark, small_dir, monkeypatch):
    monkeypatch.setattr(features, "RECORDS_PER_TASK", 100)
    t = RecordTables(spark, small_dir)
    tasks = -(-sum(x.count() for x in (t.feature_lines, t.patients, t.diagnostics, t.prescriptions)) // 100)
    # The codes, the drugs, and both stores together.
    assert _plan(jobs.feature_store_drift(spark, small_dir)).count(f", {tasks}), REPARTITION_BY_NUM") == 3
