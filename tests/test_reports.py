"""Report queries without expected-result SQL, checked against brute force on small tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from phenoanchor.operators import anchors
from phenoanchor.plans import jobs
from phenoanchor.sources import feature_store as store
from phenoanchor.sources.tables import RecordTables


def test_top_predictor_review_shares(spark, small_dir):
    review = jobs.top_predictor_review(spark, small_dir).collect()
    index = jobs._index(spark, small_dir)
    vocab = {(r.phenotype, r.feature): r.feature_id for r in index.vocabulary_of().collect()}
    holders = defaultdict(lambda: [0, 0])
    totals = defaultdict(lambda: [0, 0])
    for r in index.labeled(side="train").collect():
        slot = 0 if r.label == 1.0 else 1
        totals[r.phenotype][slot] += 1
        for fid in r.indices:
            holders[(r.phenotype, fid)][slot] += 1
    by_phenotype = defaultdict(list)
    for r in review:
        by_phenotype[r.phenotype].append(r)
    trained = {i.name for i in index.infos.values() if i.status == "train"}
    assert set(by_phenotype) == trained
    for name, rows in by_phenotype.items():
        assert sorted(r.rank for r in rows) == list(range(1, min(5, index.infos[name].size) + 1))
        weights = [r.weight for r in sorted(rows, key=lambda r: r.rank)]
        assert weights == sorted(weights, reverse=True)
        pos, neg = totals[name]
        for r in rows:
            pw, nw = holders[(name, vocab[(name, r.name)])]
            assert r.pos_share == pytest.approx(pw / pos if pos else 0.0)
            assert r.neg_share == pytest.approx(nw / neg if neg else 0.0)


def test_learn_from_saved_features_report(spark, small_dir):
    report = jobs.learn_from_saved_features(spark, small_dir).collect()
    t = RecordTables(spark, small_dir)
    lines = store.read_feature_lines(t.feature_lines).collect()
    catalog = {(r.phenotype, r.anchor) for r in anchors.anchor_catalog(t.phenotype_anchors).collect()}
    names = {p for p, _ in catalog}
    features = {r.feature for r in lines if r.patient_id != "Nan" and r.value == r.value}
    matched = {p for p, a in catalog if a in features}
    assert {r.phenotype for r in report} == names
    empty = {r.phenotype for r in report if r.kind == "empty"}
    assert empty >= names - matched
    for r in report:
        if r.kind == "empty":
            assert (r.rank, r.name, r.value) == (None, "Nan", 0.0)
    metrics = [r for r in report if r.kind == "metric"]
    assert {r.phenotype for r in metrics} == names - empty
    assert all(r.name == "AUC" and (r.value is None or 0.0 <= r.value <= 1.0) for r in metrics)
