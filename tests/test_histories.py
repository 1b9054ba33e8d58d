"""Early signs and outcomes of stays, on a few patients made up for the test."""

from __future__ import annotations

import pytest

from phenoanchor.operators import histories


@pytest.fixture(scope="module")
def admissions(spark):
    rows = [
        (1, 11, "2100-01-01 00:00:00", "2100-01-03 00:00:00"),
        (1, 12, "2100-02-02 00:00:00", "2100-02-02 12:00:00"),  # exactly 30 days after the first stay
        (1, 13, "2100-02-02 12:00:00", "junk"),  # begins when the second stay ends: not later
        (2, 21, "2100-05-01", "2100-04-30 00:00:00"),  # ends before it starts
        (2, 22, "2100-06-01 00:00:00", "2100-06-02 00:00:00"),
        (2, 23, "2100-07-02 00:00:01", "2100-07-03 00:00:01"),  # a second too late
        (3, 31, None, "2100-01-01 00:00:00"),
    ]
    return spark.createDataFrame(rows, "subject_id long, hadm_id long, admittime string, dischtime string")


def test_outcomes(spark, admissions):
    patients = spark.createDataFrame([(1, "2100-03-03"), (1, "2100-03-05"), (2, None), (2, "N/A")], "subject_id long, dod string")
    stays = histories.stays_by_subject(patients, admissions)
    assert sorted(map(tuple, stays.collect())) == [("1", 2, 216_000, 1, 1), ("2", 2, 172_800, 0, 0)]
    cohort = spark.createDataFrame([("A", "1"), ("A", "3"), ("B", "3")], "phenotype string, patient_id string")
    got = sorted(map(tuple, histories.cohort_outcomes(stays, cohort).collect()))
    assert got == [("A", False, 1, 2, 1.0, 0, 0), ("A", True, 1, 2, 1.25, 1, 1), ("B", False, 2, 4, 1.125, 1, 1), ("B", True, 0, 0, None, 0, 0)]


def test_early_signs(spark, admissions):
    codes = [(1, 11, "Cough"), (1, 11, "cough"), (1, 12, "486"), (1, 12, "fever"), (2, 22, "486"), (2, 22, "cough"), (2, None, "rash"), (3, 31, "rash")]
    drugs = [(1, 11, "cough"), (1, 11, None), (1, 99, "syrup"), (2, 23, "tea")]
    firsts = histories.first_days(
        admissions,
        spark.createDataFrame(codes, "subject_id long, hadm_id long, icd9_code string"),
        spark.createDataFrame(drugs, "subject_id long, hadm_id long, drug string"),
    )
    catalog = spark.createDataFrame([("Flu", "486"), ("Tea", "tea"), ("Tea", "none")], "phenotype string, anchor string")
    got = sorted(map(tuple, histories.early_signs(firsts, catalog).collect()))
    assert got == [("Flu", "", 1, 1), ("Flu", "cough", 1, 1), ("Tea", "486", 1, 1), ("Tea", "cough", 1, 1)]
