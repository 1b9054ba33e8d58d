"""Updating a report after a catalog edit, and patients that the anchors miss; all rows are made up for the test."""

from __future__ import annotations

import math

import pytest

from phenoanchor.operators import anchors, evaluate
from phenoanchor.plans import jobs, learn

CATALOG = "phenotype string, anchor string"


def test_changed_phenotypes(spark):
    before = spark.createDataFrame([("A", "1"), ("A", "1"), ("B", "2"), ("C", None), ("Gone", "3"), ("D", "4")], CATALOG)
    after = spark.createDataFrame([("A", "1"), ("B", "2"), ("B", "5"), ("C", ""), ("New", "3"), ("D", "40"), ("d", "4")], CATALOG)
    assert sorted(r[0] for r in anchors.changed_phenotypes(before, after).collect()) == ["B", "D", "Gone", "New", "d"]


def test_only_changed_phenotypes_are_learned_again(spark, small_dir, tmp_path, monkeypatch):
    before = spark.read.parquet(f"{small_dir}/phenotype_anchors.parquet")
    names = sorted({r.phenotype for r in before.collect()})
    report = spark.createDataFrame([(n, "metric", None, "AUC", 0.5) for n in names], "phenotype string, kind string, rank int, name string, value double")
    after = before.where(before.phenotype != names[0]).union(spark.createDataFrame([(names[1], "Sex"), ("New", "nothing has this")], CATALOG))
    store = str(tmp_path / "store")
    jobs.refresh_feature_store(spark, small_dir, store)
    monkeypatch.setattr(jobs, "_features", lambda t: pytest.fail("features are built again"))
    got = jobs.relearn_phenotypes(spark, small_dir, report, before, after, store).collect()
    assert {r.phenotype for r in got if r.relearned} == {names[1], "New"}
    assert sorted((r.phenotype, r.value) for r in got if not r.relearned) == [(n, 0.5) for n in names[2:]]
    assert [(r.kind, r.value) for r in got if r.phenotype == "New"] == [("empty", 0.0)]
    same = jobs.relearn_phenotypes(spark, small_dir, report, before, before.union(before), store)
    assert same.count() == len(names) and not any(r.relearned for r in same.collect())


def test_scores_of_all_patients_are_plain_sums(spark):
    rows = [("1", "x", 1.0), ("1", "a", 1.0), ("2", "x", 1.0), ("2", "Age", 3.0), ("3", "a", 1.0), ("4", "y", 1.0)]
    index = learn.build_index(spark.createDataFrame(rows, "patient_id string, feature string, value double"), spark.createDataFrame([("P", "a")], CATALOG))
    # Without its anchor, the phenotype's features are Age, x and y.
    weights = spark.createDataFrame([("P", 0, 1 / 3), ("P", 1, -2.0)], "phenotype string, feature_id int, weight double")
    got = {r.patient_id: (r.label, r.margin) for r in evaluate.score_patients(index, weights).collect()}
    assert got.keys() == {"1", "2", "4"} and got["1"] == (1.0, -2.0) and got["4"] == (0.0, 0.0)
    assert got["2"][0] == 0.0 and math.isclose(got["2"][1], -1.0)
