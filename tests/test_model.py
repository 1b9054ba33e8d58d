"""Model checks: the penalised fit against a NumPy Newton solver, and laws of the default fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from phenoanchor.operators import evaluate, model
from phenoanchor.plans import jobs, learn


@pytest.fixture(scope="module")
def mid_index(spark, mid_dir):
    return jobs._index(spark, mid_dir)


def _training_matrix(index, name):
    rows = index.labeled([name]).where(F.col("side") == "train").collect()
    size = index.infos[name].size
    x = np.zeros((len(rows), size))
    y = np.zeros(len(rows))
    for i, r in enumerate(rows):
        x[i, list(r.indices)] = list(r.values)
        y[i] = r.label
    return x, y


def _newton(x, y, reg):
    """Minimise mean log loss + reg/2 * sum((w_j s_j)^2) with Newton steps."""
    n, d = x.shape
    s = x.std(axis=0, ddof=1)
    active = s > 0
    xa, sa = x[:, active], s[active]
    w = np.zeros(xa.shape[1])
    for _ in range(50):
        m = xa @ w
        p = 1 / (1 + np.exp(-m))
        grad = xa.T @ (p - y) / n + reg * sa**2 * w
        hess = (xa.T * (p * (1 - p))) @ xa / n + np.diag(reg * sa**2)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    full = np.zeros(d)
    full[active] = w
    return full


def test_regularized_fit_matches_newton(mid_index):
    name = learn.default_phenotype(mid_index)
    info = mid_index.infos[name]
    fit = model.fit_one(mid_index, info, learn.REGULARIZED)
    x, y = _training_matrix(mid_index, name)
    want = _newton(x, y, learn.REGULARIZED.reg_param)
    assert np.allclose(fit.weights, want, atol=1e-4, rtol=1e-3)


def test_default_fit_laws(mid_index):
    name = learn.default_phenotype(mid_index)
    info = mid_index.infos[name]
    fit = model.fit_one(mid_index, info, model.FitSettings())
    x, y = _training_matrix(mid_index, name)
    assert np.isfinite(fit.weights).all()
    absent = (x != 0).sum(axis=0) == 0
    assert np.all(fit.weights[absent] == 0)
    m = x @ fit.weights
    loss = np.mean(np.logaddexp(0, -m) * y + np.logaddexp(0, m) * (1 - y))
    assert loss <= math.log(2) + 1e-9
    assert fit.auc_hard is None or 0.0 <= fit.auc_hard <= 1.0


def test_report_shape(spark, mid_index):
    name = learn.default_phenotype(mid_index)
    report = learn.fitted_report(mid_index, names=[name]).collect()
    kinds = sorted(r.kind for r in report)
    assert kinds.count("metric") == 1 and kinds.count("coefficient") == min(20, mid_index.infos[name].size)
    ranks = sorted(r.rank for r in report if r.kind == "coefficient")
    assert ranks == list(range(1, len(ranks) + 1))
    values = [r.value for r in sorted(report, key=lambda r: r.rank or 0) if r.kind == "coefficient"]
    assert values == sorted(values, reverse=True)


def test_one_phenotype_unknown_name_is_an_error(spark, small_dir):
    with pytest.raises(ValueError, match="heart failure"):
        jobs.learn_one_phenotype(spark, small_dir, "heart failure")


def test_tuning_marks_one_best(spark, small_dir):
    rows = jobs.tune_phenotype_model(spark, small_dir).collect()
    assert sorted(r.reg_param for r in rows) == [0.001, 0.01, 0.1]
    assert sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.mean_auc == max(r.mean_auc for r in rows)


def test_cv_predictions_agree_with_probability(spark, small_dir):
    rows = jobs.cv_predictions(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_weight_table_rows(spark):
    results = [
        model.FitResult("A", np.array([0.5, -1.0, 2.0]), 0.0, None),
        model.FitResult("B ", np.array([]), 0.0, None),
        model.FitResult("C", np.array([3.0]), 0.0, None),
    ]
    rows = sorted(tuple(r) for r in model.weight_table(spark, results, rows_per_partition=2).collect())
    assert rows == [("A", 0, 0.5), ("A", 1, -1.0), ("A", 2, 2.0), ("C", 0, 3.0)]


def test_failed_fit_is_named_after_the_others_finished(mid_index, monkeypatch):
    name = learn.default_phenotype(mid_index)
    done = []

    def fit(index, info, settings):
        if info.name == name:
            raise ArithmeticError("singular")
        done.append(info.name)
        return model.FitResult(info.name, np.zeros(1), 0.0, None)

    monkeypatch.setattr(model, "fit_one", fit)
    with pytest.raises(RuntimeError, match=name):
        model.fitted_weights(mid_index, model.FitSettings())
    assert len(done) == sum(i.status == "train" for i in mid_index.infos.values()) - 1


def test_folds_without_both_classes_are_left_out():
    metric = lambda reg, fold, auc: model.FoldMetric(reg, fold, 5, 0 if auc is None else 2, auc)
    metrics = [metric(0.1, 0, 0.8), metric(0.1, 1, None), metric(0.1, 2, 0.6), metric(0.01, 0, 0.7), metric(0.01, 1, None), metric(0.01, 2, 0.7)]
    assert model.compare_penalties(metrics) == [(0.01, pytest.approx(0.7), True), (0.1, pytest.approx(0.7), False)]
    assert model.compare_penalties([metric(0.1, 0, None), metric(0.01, 0, None)]) == [(0.01, None, True), (0.1, None, False)]


def test_rare_phenotype_has_folds_without_auc(spark):
    """One positive among 40 patients made up for the test: two of three folds lack a class."""
    rows = [(str(i), f"f{i % 4}", 1.0) for i in range(40)] + [("1", "anchor", 1.0)]
    index = learn.build_index(
        spark.createDataFrame(rows, "patient_id string, feature string, value double"),
        spark.createDataFrame([("Rare", "anchor")], "phenotype string, anchor string"),
    )
    found = model.cross_validate(index, "Rare")
    assert len(found) == 9 and sum(m.rows for m in found) == 3 * index.n_by_side["train"]
    assert all((m.auc is None) == (m.positives == 0) for m in found)
    assert {m.positives for m in found} == {0, 1}
    known = {m.reg_param: m.auc for m in found if m.auc is not None}
    assert {r: mean for r, mean, _ in model.compare_penalties(found)} == known


def test_fold_metrics_average_to_the_tuning(spark, small_dir):
    folds, tuned = jobs.fold_metrics(spark, small_dir).collect(), jobs.tune_phenotype_model(spark, small_dir).collect()
    for row in tuned:
        own = [f.auc for f in folds if f.reg_param == row.reg_param and f.auc is not None]
        assert math.isclose(sum(own) / len(own), row.mean_auc, abs_tol=1e-9)


def test_fitted_weights_score_like_the_fitted_model(mid_index):
    """The scoring of weight tables and MLlib's own scoring give the same AUC on the hold-out side."""
    name = learn.default_phenotype(mid_index)
    fit = model.fit_one(mid_index, mid_index.infos[name], learn.REGULARIZED)
    scored = evaluate.logistic_predict(mid_index, model.weight_table(mid_index.spark, [fit]))
    got = {r.phenotype: r.auc_hard for r in evaluate.hard_auc(scored).collect()}
    assert got[name] == pytest.approx(fit.auc_hard) and 0 < got[name] < 1


def test_score_auc_beside_hard_auc(mid_index):
    name = learn.default_phenotype(mid_index)
    plain = learn.fitted_report(mid_index, learn.REGULARIZED, [name]).collect()
    report = learn.fitted_report(mid_index, learn.REGULARIZED, [name], score_auc=True).collect()
    added = [r for r in report if r.name == "score AUC"]
    assert len(added) == 1 and added[0].kind == "metric" and len(report) == len(plain) + 1
    scores = model.fit_one(mid_index, mid_index.infos[name], learn.REGULARIZED).scores.collect()
    pos, neg = ([r.probability for r in scores if r.label == x] for x in (1.0, 0.0))
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(added[0].value, want, abs_tol=1e-9)


def test_main_job_fills_and_reuses_a_store(spark, small_dir, tmp_path, monkeypatch):
    used = []
    refresh = jobs.store.refresh_store
    monkeypatch.setattr(jobs.store, "refresh_store", lambda *a: used.append(refresh(*a)) or used[-1])
    monkeypatch.setattr(learn, "fitted_report", lambda index: index.status_rows())
    jobs.learn_phenotypes(spark, small_dir)
    assert used[-1][1], "the job as called by default fills a store"
    root = str(tmp_path / "store")
    first = jobs.learn_phenotypes(spark, small_dir, store_root=root)
    monkeypatch.setattr(jobs, "_features", lambda t: pytest.fail("features are built again"))
    again = jobs.learn_phenotypes(spark, small_dir, store_root=root)
    assert not used[-1][1] and again.count() == first.count()
