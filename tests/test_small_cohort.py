"""A hand-written cohort that walks every rule of feature building, censoring and vectors.

All rows are made up for the test.  Patients p1..p9 become subject ids 1..9.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from phenoanchor.operators import anchors, features, records
from phenoanchor.operators.index import PhenotypeIndex
from phenoanchor.plans import learn
from phenoanchor.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    patients = spark.createDataFrame(
        [
            (1, 1, "M", "1950-01-01 00:00:00", None),
            (2, 2, "F", "1980-06-15 00:00:00", None),
            (3, 3, "m", "2000-01-01 00:00:00", None),
            (4, 4, "F", "1970-01-01 00:00:00", None),
            (5, 5, "M", "", None),
            (6, 6, "F", "2010-01-10 00:00:00", None),
        ],
        RAW_SCHEMAS["patients"],
    )
    admissions = spark.createDataFrame(
        [
            (1, 1, 11, "2005-03-01 08:00:00", None, "EMERGENCY", T0),
            (2, 1, 12, "2012-07-04 23:59:59", None, "EMERGENCY", T0),
            (3, 2, 21, "2010-06-15 10:00:00", None, "EMERGENCY", T0),
            (4, 3, 31, "2009-12-29 00:00:00", None, "EMERGENCY", T0),
            (5, 5, 51, "2010-01-01 00:00:00", None, "EMERGENCY", T0),
            (6, 6, 61, "2010-01-01 00:00:00", None, "EMERGENCY", T0),
            (7, 9, 91, "2010-01-01 00:00:00", None, "EMERGENCY", T0),
        ],
        RAW_SCHEMAS["admissions"],
    )
    diag = [(1, "486"), (1, "486"), (1, "4280"), (2, "V6284"), (2, "311"), (3, None), (4, "486"), (5, "5990"), (7, "4019")]
    diagnostics = spark.createDataFrame(
        [(i, s, None, None, c, T0) for i, (s, c) in enumerate(diag)], RAW_SCHEMAS["diagnostics"]
    )
    drugs = [(1, "Aspirin"), (1, "ASPIRIN"), (2, "Bottle, Glass"), (3, "Calcium "), (5, "Calcium")]
    prescriptions = spark.createDataFrame(
        [(i, s, None, None, None, None, d, None, None, None, T0) for i, (s, d) in enumerate(drugs)],
        RAW_SCHEMAS["prescriptions"],
    )
    catalog = spark.createDataFrame(
        [("Pneumonia", "486"), ("Pneumonia", None), ("Pneumonia", "480-488"), ("Psych", "311"),
         ("Psych", "V62.84"), ("Syncope", "780.2")],
        RAW_SCHEMAS["phenotype_anchors"],
    )
    return patients, admissions, diagnostics, prescriptions, catalog


@pytest.fixture(scope="module")
def tuples(tables):
    patients, admissions, diagnostics, prescriptions, _ = tables
    return features.build_features(patients, admissions, diagnostics, prescriptions)


def test_feature_tuples(tuples):
    got = sorted((r.patient_id, r.feature, r.value) for r in tuples.collect())
    want = sorted(
        [
            ("1", "4280", 1.0), ("1", "486", 1.0), ("1", "aspirin", 1.0), ("1", "Age", 6.0), ("1", "Sex", 1.0),
            ("2", "311", 1.0), ("2", "v6284", 1.0), ("2", "bottle, glass", 1.0), ("2", "Age", 3.0), ("2", "Sex", 0.0),
            ("3", "", 1.0), ("3", "calcium ", 1.0), ("3", "Age", 1.0), ("3", "Sex", 0.0),
            ("4", "486", 1.0),
            ("5", "5990", 1.0), ("5", "calcium", 1.0), ("5", "Age", 0.0), ("5", "Sex", 1.0),
            ("6", "Age", 0.0), ("6", "Sex", 0.0),
            ("7", "4019", 1.0),
        ]
    )
    assert got == want


def test_age_decades_truncates_toward_zero(tables):
    patients, admissions, *_ = tables
    ages = records.age_decades(records.patient_admissions(patients, admissions))
    got = sorted((r.patient_id, r.age) for r in ages.collect())
    assert got == [("1", 5), ("1", 6), ("2", 3), ("3", 1), ("5", 0), ("6", 0)]


def test_cohorts_follow_exact_matching(tuples, tables):
    catalog = anchors.anchor_catalog(tables[4])
    cohort = sorted((r.phenotype, r.patient_id) for r in anchors.anchor_cohort(tuples, catalog).collect())
    assert cohort == [("Pneumonia", "1"), ("Pneumonia", "3"), ("Pneumonia", "4"), ("Psych", "2")]


@pytest.fixture(scope="module")
def index(tuples, tables):
    return PhenotypeIndex(tuples, anchors.anchor_catalog(tables[4]).cache())


def test_status_counts(index):
    by_name = {i.name: (i.cohort, i.examples, i.status) for i in index.infos.values()}
    # p4's only feature is an anchor, so Pneumonia has 6 of the 7 patients as examples.
    assert by_name == {"Pneumonia": (3, 6, "train"), "Psych": (1, 7, "train"), "Syncope": (0, 0, "empty")}


def test_pneumonia_vocabulary(index):
    vocab = index.vocabulary_of(["Pneumonia"]).orderBy("feature_id").collect()
    assert [r.feature for r in vocab] == [
        "311", "4019", "4280", "5990", "Age", "Sex", "aspirin", "bottle, glass", "calcium", "calcium ", "v6284",
    ]
    assert [r.feature_id for r in vocab] == list(range(11))


def test_pneumonia_vectors(index):
    rows = {r.patient_id: r for r in index.labeled(["Pneumonia"]).collect()}
    assert set(rows) == {"1", "2", "3", "5", "6", "7"}
    want = {
        "1": (1.0, [2, 4, 5, 6], [1, 6, 1, 1]),
        "2": (0.0, [0, 4, 5, 7, 10], [1, 3, 0, 1, 1]),
        "3": (1.0, [4, 5, 9], [1, 0, 1]),
        "5": (0.0, [3, 4, 5, 8], [1, 0, 1, 1]),
        "6": (0.0, [4, 5], [0, 0]),
        "7": (0.0, [1], [1]),
    }
    for pid, (label, idx, vals) in want.items():
        r = rows[pid]
        assert (r.label, list(r.indices), list(r.values), r.size) == (label, idx, [float(v) for v in vals], 11)


def test_label_export_includes_anchor_only_patients(index):
    labels = {(r.phenotype, r.patient_id): r.label for r in index.label_export().collect()}
    assert labels[("Pneumonia", "4")] == 1
    assert labels[("Syncope", "4")] == 0
    assert len(labels) == 3 * 7


def test_repeated_sex_values_keep_the_larger(spark):
    one = spark.createDataFrame([("p1", "Sex", 1.0), ("p1", "Sex", 0.0), ("p1", "x", 1.0)], "patient_id string, feature string, value double")
    catalog = spark.createDataFrame([("P", "x")], "phenotype string, anchor string")
    idx = PhenotypeIndex(one, catalog)
    row = idx.labeled(["P"]).first()
    assert (list(row.indices), list(row.values)) == ([0], [1.0])


def test_unknown_phenotype_is_an_error(tables):
    catalog = anchors.anchor_catalog(tables[4])
    with pytest.raises(ValueError, match="Sepsis"):
        anchors.phenotype_select(catalog, "Sepsis")
    assert anchors.phenotype_select(catalog, "").count() == catalog.count()
    assert anchors.phenotype_select(catalog, "Psych").count() == 2


def test_censor_keeps_other_phenotypes_anchors(index):
    censored = index.censored(names=["Psych"])
    feats = {r.feature for r in censored.where(F.col("patient_id") == "1").collect()}
    assert "486" in feats and "311" not in feats


def test_fitted_report_on_degenerate_cohorts(index):
    rows = learn.fitted_report(index, parallelism=2).collect()
    by_kind = {}
    for r in rows:
        by_kind.setdefault((r.phenotype, r.kind), []).append(r)
    assert set(by_kind) == {("Pneumonia", "coefficient"), ("Pneumonia", "metric"), ("Psych", "coefficient"),
                            ("Psych", "metric"), ("Syncope", "empty")}
    assert len(by_kind[("Pneumonia", "coefficient")]) == 11
    assert all(math.isfinite(r.value) for r in rows if r.kind == "coefficient")
    assert all(r.value is None or 0.0 <= r.value <= 1.0 for r in rows if r.kind == "metric")
