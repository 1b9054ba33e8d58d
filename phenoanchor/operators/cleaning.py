"""Loading the raw feeds into clean tables: parsed dates, dropped repeats, merged corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.functions.dates import duck_leading_date, is_blank, leading_date, strict_timestamp
from phenoanchor.sources import feature_store as store

DIAGNOSIS_COLUMNS = ("row_id", "subject_id", "hadm_id", "seq_num", "icd9_code", "loaded_at")


def _present(text: str):
    return F.col(text).isNotNull() & ~is_blank(text)


def clean_patients(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned patients, quarantine) from raw patient rows.

    Identical repeated rows collapse.  ``dob`` and ``dod`` become dates; a
    present text that is not a date becomes null and its row also goes, with
    the raw texts, to the quarantine.
    """
    rows = patients.distinct()
    dob, dod = leading_date("dob"), leading_date("dod")
    bad = (_present("dob") & dob.isNull()) | (_present("dod") & dod.isNull())
    cleaned = rows.select(
        "row_id",
        "subject_id",
        "gender",
        dob.alias("dob"),
        dod.alias("dod"),
        F.when(_present("dob"), dob.isNotNull()).alias("dob_valid"),
    )
    return cleaned, rows.where(bad)


def clean_admissions(admissions: DataFrame, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned admissions, quarantine): times parsed, stays of unknown subjects flagged ``orphan``."""
    admit, disch = strict_timestamp("admittime"), strict_timestamp("dischtime")
    bad = (_present("admittime") & admit.isNull()) | (_present("dischtime") & disch.isNull())
    known = patients.select("subject_id").distinct().withColumn("known", F.lit(True))
    cleaned = admissions.join(known, "subject_id", "left").select(
        "row_id",
        "subject_id",
        "hadm_id",
        admit.alias("admittime"),
        disch.alias("dischtime"),
        "admission_type",
        "loaded_at",
        F.col("known").isNull().alias("orphan"),
    )
    return cleaned, admissions.where(bad)


def dedupe_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """One row per ``row_id``; repeated deliveries are identical, texts stay exactly as typed."""
    return prescriptions.dropDuplicates(["row_id"])


def latest_versions(diagnostics: DataFrame) -> DataFrame:
    """One row per ``row_id``: the version with the latest ``loaded_at``.

    ``max_by`` aggregates partially before the shuffle, so a re-sent row costs
    one row per task however often it was delivered.
    """
    latest = F.max_by(F.struct(*DIAGNOSIS_COLUMNS), F.col("loaded_at"))
    return diagnostics.groupBy("row_id").agg(latest.alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in DIAGNOSIS_COLUMNS]
    )


def merge_current_diagnoses(updates: DataFrame, root: str) -> DataFrame:
    """Upsert ``updates`` into the stored current-diagnoses table under ``root``.

    The newest complete version is merged with the updates by ``row_id``; a
    version only replaces the stored one when its ``loaded_at`` is later, so
    re-applying a feed, or applying its batches in any order, gives the same
    table.  The result is written as a new complete version and read back.
    """
    spark = updates.sparkSession
    current = store.latest_complete(spark, root)
    merged = updates.select(*DIAGNOSIS_COLUMNS)
    if current is not None:
        merged = spark.read.parquet(current).select(*DIAGNOSIS_COLUMNS).unionByName(merged)
    path = store.write_version(latest_versions(merged), root)
    return spark.read.parquet(path)


LOAD_PATIENTS_SQL = f"""
SELECT row_id, subject_id, gender, {duck_leading_date('dob')} AS dob, {duck_leading_date('dod')} AS dod,
       CASE WHEN dob IS NULL OR trim(dob) = '' THEN NULL ELSE {duck_leading_date('dob')} IS NOT NULL END AS dob_valid
FROM (SELECT DISTINCT * FROM patients) p
"""


def _duck_strict_timestamp(column: str) -> str:
    return (
        f"(CASE WHEN length({column}) = 10 AND regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({column}, '%Y-%m-%d') "
        f"WHEN length({column}) = 19 AND regexp_full_match({column}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(substr({column}, 1, 10) || ' ' || substr({column}, 12, 8), '%Y-%m-%d %H:%M:%S') END)"
    )


LOAD_ADMISSIONS_SQL = f"""
SELECT row_id, subject_id, hadm_id, {_duck_strict_timestamp('admittime')} AS admittime,
       {_duck_strict_timestamp('dischtime')} AS dischtime, admission_type, timezone('UTC', loaded_at) AS loaded_at,
       subject_id NOT IN (SELECT subject_id FROM patients) AS orphan
FROM admissions
"""

CURRENT_DIAGNOSES_SQL = """
SELECT row_id, subject_id, hadm_id, seq_num, icd9_code, timezone('UTC', loaded_at) AS loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn FROM diagnostics
) d WHERE rn = 1
"""

LOAD_PRESCRIPTIONS_SQL = """
SELECT DISTINCT row_id, subject_id, hadm_id, startdate, enddate, drug_type, drug, dose_val_rx, dose_unit_rx, route,
       timezone('UTC', loaded_at) AS loaded_at
FROM prescriptions
"""
