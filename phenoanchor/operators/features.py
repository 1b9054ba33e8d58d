"""The four feature families and the shared (patient_id, feature, value) tuple table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.functions.dates import leading_date
from phenoanchor.operators.records import (
    AGE_DECADES_SQL,
    AGE_UNIT_DAYS,
    DIAGNOSTIC_RECORDS_SQL,
    MEDICATION_RECORDS_SQL,
    PATIENT_ADMISSIONS_SQL,
    diagnostic_records,
    medication_records,
    patient_id_of,
)

FEATURE_COLUMNS = ("patient_id", "feature", "value")
AGE_FEATURE = "Age"
SEX_FEATURE = "Sex"
# Distinct names of so many records take a task some 200 MB.
RECORDS_PER_TASK = 1_000_000


def _distinct(names: DataFrame, tasks: int | None) -> DataFrame:
    """Distinct (patient_id, feature), dealt to so many ``tasks`` if given."""
    return (names if tasks is None else names.repartition(tasks, "patient_id", "feature")).distinct()


def diagnostic_features(diagnostics: DataFrame, tasks: int | None = None) -> DataFrame:
    """Presence of each code: one (patient_id, code, 1.0) per distinct pair."""
    names = diagnostic_records(diagnostics).select("patient_id", F.col("code").alias("feature"))
    return _distinct(names, tasks).withColumn("value", F.lit(1.0))


def medication_features(prescriptions: DataFrame, tasks: int | None = None) -> DataFrame:
    """Presence of each medicine: one (patient_id, medicine, 1.0) per distinct pair."""
    names = medication_records(prescriptions).select("patient_id", F.col("medicine").alias("feature"))
    return _distinct(names, tasks).withColumn("value", F.lit(1.0))


def _demographics(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per admitted subject: the largest age over all (registration, admission) pairs and sex flags.

    Both sides are first reduced to one row per subject, so a subject with a
    huge number of admissions costs one row in the join.  The largest age over
    all pairs is the age from the earliest birth date to the latest admission,
    or 0 if any pair lacks a date and that is larger, because truncated
    division is monotone in the day count.
    """
    adm = (
        admissions.select("subject_id", leading_date("admittime").alias("admitted"))
        .groupBy("subject_id")
        .agg(
            F.max("admitted").alias("last_admitted"),
            F.bool_or(F.col("admitted").isNull()).alias("admit_gap"),
        )
    )
    male = F.col("gender").eqNullSafe(F.lit("M"))
    pat = (
        patients.select("subject_id", leading_date("dob").alias("birth"), male.alias("male"))
        .groupBy("subject_id")
        .agg(
            F.min("birth").alias("first_birth"),
            F.bool_or(F.col("birth").isNull()).alias("birth_gap"),
            F.bool_or("male").alias("any_male"),
            F.bool_or(~F.col("male")).alias("any_other"),
        )
    )
    span = F.expr(f"datediff(last_admitted, first_birth) div {AGE_UNIT_DAYS}")
    return pat.join(adm, "subject_id").select(
        patient_id_of(),
        F.greatest(span, F.when(F.col("admit_gap") | F.col("birth_gap"), F.lit(0)))
        .cast("double")
        .alias("age"),
        F.col("any_male"),
        F.col("any_other"),
    )


def age_features(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """One (patient_id, 'Age', largest age in 3650-day units) per admitted patient."""
    return _demographics(patients, admissions).select(
        "patient_id", F.lit(AGE_FEATURE).alias("feature"), F.col("age").alias("value")
    )


def sex_features(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """(patient_id, 'Sex', 1.0 for exactly 'M' else 0.0), one row per distinct value."""
    values = F.filter(
        F.array(F.when(F.col("any_male"), F.lit(1.0)), F.when(F.col("any_other"), F.lit(0.0))),
        lambda v: v.isNotNull(),
    )
    return _demographics(patients, admissions).select(
        "patient_id", F.lit(SEX_FEATURE).alias("feature"), F.explode(values).alias("value")
    )


def demographic_features(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Age and Sex tuples together, from a single pass over both tables."""
    demo = _demographics(patients, admissions)
    sexes = F.filter(
        F.array(F.when(F.col("any_male"), F.lit(1.0)), F.when(F.col("any_other"), F.lit(0.0))),
        lambda v: v.isNotNull(),
    )
    tuples = F.concat(
        F.array(F.struct(F.lit(AGE_FEATURE).alias("feature"), F.col("age").alias("value"))),
        F.transform(sexes, lambda v: F.struct(F.lit(SEX_FEATURE).alias("feature"), v.alias("value"))),
    )
    return demo.select("patient_id", F.inline(tuples))


def feature_union(*families: DataFrame) -> DataFrame:
    """All tuples of the given families, repeats across families kept."""
    out = families[0].select(*FEATURE_COLUMNS)
    for family in families[1:]:
        out = out.unionByName(family.select(*FEATURE_COLUMNS))
    return out


def build_features(
    patients: DataFrame, admissions: DataFrame, diagnostics: DataFrame, prescriptions: DataFrame, tasks: int | None = None
) -> DataFrame:
    """The shared tuple table: diagnosis, age, sex and medication families combined.

    With ``tasks``, the records are dealt to so many, which bounds what one of them holds.
    """
    return feature_union(
        diagnostic_features(diagnostics, tasks),
        demographic_features(patients, admissions),
        medication_features(prescriptions, tasks),
    )


def tasks_for(*records: DataFrame) -> int:
    """How many tasks to spread records over, so that what one of them holds doesn't grow with the tables."""
    return max(8, -(-sum(table.count() for table in records) // RECORDS_PER_TASK))


def named_records(
    patients: DataFrame, admissions: DataFrame, diagnostics: DataFrame, prescriptions: DataFrame, demographic: bool = True
) -> DataFrame:
    """(patient_id, feature) of the tuples of :func:`build_features`, but with one row for every record.

    Codes and drugs need no shuffle.  Without ``demographic``, Age and Sex are left out.
    """
    codes = diagnostic_records(diagnostics).withColumnRenamed("code", "feature")
    rows = codes.union(medication_records(prescriptions))
    if demographic:
        names = F.explode(F.array(F.lit(AGE_FEATURE), F.lit(SEX_FEATURE)))
        admitted = patients.select("subject_id").join(admissions.select("subject_id"), "subject_id", "left_semi")
        rows = rows.union(admitted.select(patient_id_of(), names))
    return rows


def feature_prevalence(
    patients: DataFrame, admissions: DataFrame, diagnostics: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Per feature name, the number of distinct patients having it (any value)."""
    named = named_records(patients, admissions, diagnostics, prescriptions)
    spread = named.repartition(tasks_for(patients, diagnostics, prescriptions), "patient_id", "feature")
    return spread.distinct().groupBy("feature").agg(F.count("*").alias("patients"))


def features_per_patient(
    patients: DataFrame, admissions: DataFrame, diagnostics: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Per patient: distinct codes, distinct medicines and distinct feature names overall.

    All records of a patient go to one task, which merges and counts them.
    """
    code, drug = F.col("family") == "code", F.col("family") == "drug"
    tagged = (
        diagnostic_records(diagnostics).select("patient_id", F.col("code").alias("feature"), F.lit("code").alias("family"))
        .union(medication_records(prescriptions).select("patient_id", "medicine", F.lit("drug")))
        .union(demographic_features(patients, admissions).select("patient_id", "feature", F.lit("demographic")))
    )
    names = tagged.repartition(tasks_for(patients, diagnostics, prescriptions), "patient_id").groupBy("patient_id", "feature")
    return names.agg(F.bool_or(code).alias("code"), F.bool_or(drug).alias("drug")).groupBy("patient_id").agg(
        F.count_if("code").alias("codes"), F.count_if("drug").alias("drugs"), F.count("*").alias("total")
    )


DIAGNOSTIC_FEATURES_SQL = f"""
SELECT DISTINCT patient_id, code AS feature, 1.0::DOUBLE AS value FROM ({DIAGNOSTIC_RECORDS_SQL}) d
"""

MEDICATION_FEATURES_SQL = f"""
SELECT DISTINCT patient_id, medicine AS feature, 1.0::DOUBLE AS value FROM ({MEDICATION_RECORDS_SQL}) m
"""

AGE_FEATURES_SQL = f"""
SELECT patient_id, 'Age' AS feature, CAST(max(age) AS DOUBLE) AS value
FROM ({AGE_DECADES_SQL}) ad GROUP BY patient_id
"""

SEX_FEATURES_SQL = f"""
SELECT DISTINCT patient_id, 'Sex' AS feature, CASE WHEN gender IS NOT DISTINCT FROM 'M' THEN 1.0 ELSE 0.0 END::DOUBLE AS value
FROM ({PATIENT_ADMISSIONS_SQL}) pa
"""

FEATURE_UNION_SQL = f"""
({DIAGNOSTIC_FEATURES_SQL}) UNION ALL ({AGE_FEATURES_SQL}) UNION ALL ({SEX_FEATURES_SQL}) UNION ALL ({MEDICATION_FEATURES_SQL})
"""

FEATURE_PREVALENCE_SQL = f"""
SELECT feature, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients FROM ({FEATURE_UNION_SQL}) f GROUP BY feature
"""

FEATURES_PER_PATIENT_SQL = f"""
WITH f AS ({FEATURE_UNION_SQL}),
c AS (SELECT patient_id, count(*) AS codes FROM ({DIAGNOSTIC_FEATURES_SQL}) x GROUP BY patient_id),
d AS (SELECT patient_id, count(*) AS drugs FROM ({MEDICATION_FEATURES_SQL}) x GROUP BY patient_id),
t AS (SELECT patient_id, count(DISTINCT feature) AS total FROM f GROUP BY patient_id)
SELECT t.patient_id, CAST(coalesce(c.codes, 0) AS BIGINT) AS codes, CAST(coalesce(d.drugs, 0) AS BIGINT) AS drugs,
       CAST(t.total AS BIGINT) AS total
FROM t LEFT JOIN c USING (patient_id) LEFT JOIN d USING (patient_id)
"""
