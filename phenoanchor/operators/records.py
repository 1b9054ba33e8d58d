"""Projections of the raw tables into the records the features are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.functions.dates import duck_leading_date, leading_date

# Age is counted in units of 3650 days (about a decade), truncated toward zero.
AGE_UNIT_DAYS = 3650


def patient_id_of(subject_id: str = "subject_id"):
    """The text patient id: the decimal text of the subject id."""
    return F.col(subject_id).cast("string").alias("patient_id")


def medication_records(prescriptions: DataFrame) -> DataFrame:
    """One (patient_id, medicine) per order: the drug text lower-cased, null read as ''.

    Nothing is trimmed, so trailing spaces, commas, quotes and line breaks stay.
    """
    return prescriptions.select(
        patient_id_of(), F.lower(F.coalesce(F.col("drug"), F.lit(""))).alias("medicine")
    )


def diagnostic_records(diagnostics: DataFrame) -> DataFrame:
    """One (patient_id, code) per coded diagnosis, lower-cased, null read as ''."""
    return diagnostics.select(
        patient_id_of(), F.lower(F.coalesce(F.col("icd9_code"), F.lit(""))).alias("code")
    )


def patient_admissions(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """One row per (registration, admission) pair of a subject, with the days from birth.

    ``days`` is null when either date is missing or unreadable.  The join is a
    plain equi-join on ``subject_id``; AQE splits a subject with very many
    admissions across tasks.
    """
    pat = patients.select("subject_id", "gender", leading_date("dob").alias("birth"))
    adm = admissions.select("subject_id", leading_date("admittime").alias("admitted"))
    return pat.join(adm, "subject_id").select(
        patient_id_of(),
        F.col("gender"),
        F.datediff("admitted", "birth").cast("int").alias("days"),
    )


def age_decades(pairs: DataFrame) -> DataFrame:
    """Age at each admission in 3650-day units, truncated toward zero; null days count 0."""
    return pairs.select(
        "patient_id",
        F.expr(f"coalesce(days, 0) div {AGE_UNIT_DAYS}").cast("int").alias("age"),
    )


MEDICATION_RECORDS_SQL = """
SELECT CAST(subject_id AS VARCHAR) AS patient_id, lower(coalesce(drug, '')) AS medicine
FROM prescriptions
"""

DIAGNOSTIC_RECORDS_SQL = """
SELECT CAST(subject_id AS VARCHAR) AS patient_id, lower(coalesce(icd9_code, '')) AS code
FROM diagnostics
"""

PATIENT_ADMISSIONS_SQL = f"""
SELECT CAST(p.subject_id AS VARCHAR) AS patient_id, p.gender,
       CAST(date_diff('day', {duck_leading_date('p.dob')}, {duck_leading_date('a.admittime')}) AS INTEGER) AS days
FROM patients p JOIN admissions a ON p.subject_id = a.subject_id
"""

AGE_DECADES_SQL = f"""
SELECT patient_id, CAST(trunc(coalesce(days, 0) / {AGE_UNIT_DAYS}.0) AS INTEGER) AS age
FROM ({PATIENT_ADMISSIONS_SQL}) pa
"""
