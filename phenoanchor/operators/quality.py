"""Data-quality profiles of the raw tables: spelling variants, orphans, conflicts, bad dates, top drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoanchor.functions.dates import duck_leading_date, is_blank, leading_date
from phenoanchor.operators.records import MEDICATION_RECORDS_SQL, medication_records

TOP_DRUGS = 20
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def drug_name_variants(prescriptions: DataFrame) -> DataFrame:
    """Drug texts that differ only in case or surrounding white space, grouped by normalised name."""
    normalized = F.lower(F.regexp_replace(F.col("drug"), _EDGE_SPACE, ""))
    return (
        prescriptions.select("drug", normalized.alias("normalized"))
        .where(F.col("normalized") != "")
        .groupBy("normalized")
        .agg(
            F.count_distinct("drug").alias("variants"),
            F.count_distinct(F.lower("drug")).alias("features"),
            F.count("*").alias("rows"),
        )
        .where(F.col("variants") >= 2)
        .select(
            "normalized",
            F.col("variants").cast("bigint"),
            F.col("features").cast("bigint"),
            F.col("rows").cast("bigint"),
        )
    )


def orphan_records(
    patients: DataFrame, admissions: DataFrame, diagnostics: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Per table, rows and distinct subjects whose subject has no patients row."""
    known = patients.select("subject_id").distinct()

    def orphans(name: str, table: DataFrame) -> DataFrame:
        return (
            table.select("subject_id")
            .join(known, "subject_id", "left_anti")
            .agg(F.count("*").alias("rows"), F.count_distinct("subject_id").alias("subjects"))
            .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.col("subjects").cast("bigint"))
        )

    return (
        orphans("admissions", admissions)
        .unionByName(orphans("diagnostics", diagnostics))
        .unionByName(orphans("prescriptions", prescriptions))
    )


def _distinct_with_null(column: str):
    return F.count_distinct(column) + F.max(F.col(column).isNull().cast("int"))


def conflicting_demographics(patients: DataFrame) -> DataFrame:
    """Subjects registered more than once with differing gender or birth-date text."""
    return (
        patients.groupBy("subject_id")
        .agg(
            F.count_distinct("row_id").alias("registrations"),
            _distinct_with_null("gender").alias("genders"),
            _distinct_with_null("dob").alias("dobs"),
        )
        .where((F.col("registrations") >= 2) & ((F.col("genders") > 1) | (F.col("dobs") > 1)))
        .select(
            "subject_id",
            F.col("registrations").cast("bigint"),
            F.col("genders").cast("bigint"),
            F.col("dobs").cast("bigint"),
        )
    )


def invalid_dates(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Null, blank, unreadable and valid counts of each date text column."""

    def profile(table: DataFrame, name: str, column: str) -> DataFrame:
        text = F.col(column)
        null = text.isNull()
        blank = ~null & is_blank(column)
        valid = leading_date(column).isNotNull()
        return table.agg(
            F.sum(null.cast("long")).alias("null_rows"),
            F.sum(blank.cast("long")).alias("blank_rows"),
            F.sum((~null & ~blank & ~valid).cast("long")).alias("invalid_rows"),
            F.sum(valid.cast("long")).alias("valid_rows"),
        ).select(
            F.lit(f"{name}.{column}").alias("column_name"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("null_rows", "blank_rows", "invalid_rows", "valid_rows")],
        )

    return (
        profile(patients, "patients", "dob")
        .unionByName(profile(patients, "patients", "dod"))
        .unionByName(profile(admissions, "admissions", "admittime"))
        .unionByName(profile(admissions, "admissions", "dischtime"))
    )


def medicine_counts(prescriptions: DataFrame) -> DataFrame:
    """Per medicine ('' excluded): distinct patients and records."""
    return (
        medication_records(prescriptions)
        .where(F.col("medicine") != "")
        .groupBy("medicine")
        .agg(F.count_distinct("patient_id").alias("patients"), F.count("*").alias("rows"))
    )


def top_drugs(prescriptions: DataFrame, k: int = TOP_DRUGS) -> DataFrame:
    """The k medicines with the most patients, then most records, then by name.

    ``orderBy`` + ``limit`` plans as a per-partition top-k merged on one task,
    which holds only k rows per partition.
    """
    order = [F.desc("patients"), F.desc("rows"), F.asc("medicine")]
    top = medicine_counts(prescriptions).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "medicine",
        F.col("patients").cast("bigint"),
        F.col("rows").cast("bigint"),
    )


DRUG_NAME_VARIANTS_SQL = r"""
SELECT normalized, CAST(count(DISTINCT drug) AS BIGINT) AS variants,
       CAST(count(DISTINCT lower(drug)) AS BIGINT) AS features, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT drug, lower(regexp_replace(drug, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS normalized FROM prescriptions) p
WHERE normalized <> ''
GROUP BY normalized HAVING count(DISTINCT drug) >= 2
"""

ORPHAN_RECORDS_SQL = """
SELECT 'admissions' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT subject_id) AS BIGINT) AS subjects
FROM admissions WHERE subject_id NOT IN (SELECT subject_id FROM patients)
UNION ALL
SELECT 'diagnostics', CAST(count(*) AS BIGINT), CAST(count(DISTINCT subject_id) AS BIGINT)
FROM diagnostics WHERE subject_id NOT IN (SELECT subject_id FROM patients)
UNION ALL
SELECT 'prescriptions', CAST(count(*) AS BIGINT), CAST(count(DISTINCT subject_id) AS BIGINT)
FROM prescriptions WHERE subject_id NOT IN (SELECT subject_id FROM patients)
"""

CONFLICTING_DEMOGRAPHICS_SQL = """
SELECT subject_id, CAST(count(DISTINCT row_id) AS BIGINT) AS registrations,
       CAST(count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS genders,
       CAST(count(DISTINCT dob) + max(CASE WHEN dob IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS dobs
FROM patients GROUP BY subject_id
HAVING count(DISTINCT row_id) >= 2
   AND (count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) > 1
        OR count(DISTINCT dob) + max(CASE WHEN dob IS NULL THEN 1 ELSE 0 END) > 1)
"""


def _duck_profile(table: str, column: str) -> str:
    valid = f"{duck_leading_date(column)} IS NOT NULL"
    return f"""
SELECT '{table}.{column}' AS column_name,
       CAST(coalesce(sum(CASE WHEN {column} IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_rows,
       CAST(coalesce(sum(CASE WHEN {column} IS NOT NULL AND trim({column}) = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS blank_rows,
       CAST(coalesce(sum(CASE WHEN {column} IS NOT NULL AND trim({column}) <> '' AND NOT ({valid}) THEN 1 ELSE 0 END), 0) AS BIGINT) AS invalid_rows,
       CAST(coalesce(sum(CASE WHEN {valid} THEN 1 ELSE 0 END), 0) AS BIGINT) AS valid_rows
FROM {table}"""


INVALID_DATES_SQL = " UNION ALL ".join(
    _duck_profile(t, c)
    for t, c in (("patients", "dob"), ("patients", "dod"), ("admissions", "admittime"), ("admissions", "dischtime"))
)

TOP_DRUGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY patients DESC, rows DESC, medicine) AS INTEGER) AS rank, medicine,
       CAST(patients AS BIGINT) AS patients, CAST(rows AS BIGINT) AS rows
FROM (SELECT medicine, count(DISTINCT patient_id) AS patients, count(*) AS rows
      FROM ({MEDICATION_RECORDS_SQL}) m WHERE medicine <> '' GROUP BY medicine) c
ORDER BY patients DESC, rows DESC, medicine LIMIT 20
"""
