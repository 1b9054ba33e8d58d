"""Forecast of later onsets against plain Python, on patients made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from phenoanchor.functions.hashing import split_side
from phenoanchor.plans import forecast

CATALOG = [("Gout", "274.9"), ("Gout", "allopurinol"), ("Rare", "999"), ("Never", "none")]


def fitted(x, y, reg):
    """Intercept and weights with the least mean log loss + reg/2 * sum((w_j s_j)^2), by Newton steps."""
    scale = np.append(0.0, x.std(axis=0, ddof=1))
    used = np.append(True, scale[1:] > 0)
    a = np.column_stack([np.ones(len(x)), x])[:, used]
    penalty, w = reg * scale[used] ** 2, np.zeros(used.sum())
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a.T * (p * (1 - p))) @ a / len(a) + np.diag(penalty), a.T @ (p - y) / len(a) + penalty * w)
    full = np.zeros(len(used))
    full[used] = w
    return full


def made_up_days(rng):
    """{patient: {feature: (first day, last day)}} of people with one to three stays."""
    days = {}
    for p in range(300):
        risk, own = rng.random() < 0.4, {}
        for day in range(rng.randint(1, 3)):
            shares = {"790.6": 0.8 if risk else 0.2, "401.9": 0.5, "274.9": 0.6 if risk and day else 0.05, "cough": 1}
            for feature, share in shares.items():
                if rng.random() < share:
                    own[feature] = (own.get(feature, (day,))[0], day)
        days[str(p)] = own
    days["0"] = {"999": (0, 1)}
    days["1"] = {"only here": (0, 0)}
    return days


def test_forecast_matches_a_plain_fit(spark):
    days = made_up_days(random.Random(3))
    rows = [(p, f, *span) for p, own in days.items() for f, span in own.items()]
    table = spark.createDataFrame(rows, "patient_id string, feature string, day int, last_day int")
    catalog = spark.createDataFrame(CATALOG, "phenotype string, anchor string")
    forecasts = forecast.forecast_onset(table, catalog)
    got = {(r.phenotype, r.patient_id): (r.label, r.probability) for r in forecasts.collect()}

    sides = table.select("patient_id", split_side(F.col("patient_id")).alias("side")).distinct()
    train = {r.patient_id for r in sides.collect() if r.side == "train"}
    names = sorted({f for own in days.values() for f in own})
    labels, vectors = {}, {}
    for p, own in days.items():
        start = min(a for a, _ in own.values())
        onset = own["274.9"][0] if "274.9" in own else None
        if onset != start:
            known = max(b for _, b in own.values()) > start
            labels[p] = float(onset is not None) if known else None
            vectors[p] = np.array([float(f in own and own[f][0] == start) for f in names])
    fit_on = [p for p in labels if labels[p] is not None and p in train]
    w = fitted(np.array([vectors[p] for p in fit_on]), np.array([labels[p] for p in fit_on]), 0.1)
    want = {("Gout", p): (labels[p], 1 / (1 + np.exp(-w[0] - vectors[p] @ w[1:]))) for p in labels if p not in fit_on}
    assert got.keys() == want.keys()
    for key, (label, probability) in want.items():
        assert got[key] == (label, pytest.approx(probability, abs=1e-5))

    scored = [x for x in want.values() if x[0] is not None]
    pairs = [(a > b) + (abs(a - b) < 1e-9) / 2 for la, a in scored if la for lb, b in scored if not lb]
    assert forecast.forecast_auc(forecasts).collect() == [("Gout", pytest.approx(sum(pairs) / len(pairs)))]


def test_a_later_day_without_new_features_counts(spark):
    rows = [("1", "a", 0, 5), ("2", "a", 0, 0), ("3", "a", 0, 0), ("3", "b", 2, 2)]
    table = spark.createDataFrame(rows, "patient_id string, feature string, day int, last_day int")
    catalog = spark.createDataFrame([("A", "a"), ("B", "b")], "phenotype string, anchor string")
    got = {r.patient_id: (r.known, r.present, r.later) for r in forecast.first_stays(table, catalog).collect()}
    assert got == {"1": (True, ["A"], []), "2": (False, ["A"], []), "3": (True, ["A"], ["B"])}


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([], "patient_id string, feature string, day int, last_day int")
    catalog = spark.createDataFrame(CATALOG, "phenotype string, anchor string")
    assert forecast.forecast_onset(table, catalog).count() == 0
