"""What happened to patients before and after a stay: early signs, readmission and death."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoanchor.functions.dates import duck_leading_date, leading_date, strict_timestamp
from phenoanchor.operators.anchors import ANCHOR_CATALOG_SQL, ANCHOR_COHORT_SQL, anchor_matches
from phenoanchor.operators.cleaning import LOAD_ADMISSIONS_SQL
from phenoanchor.operators.records import patient_id_of

FOLLOW_UP_DAYS = 30
DAY = 86_400


def first_days(admissions: DataFrame, diagnostics: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """(patient_id, feature, day, last_day): the earliest and the latest stay in which a patient had each code or drug.

    A record's day is that on which its stay began.  Records without a stay, or whose stay has no readable day, are left out.
    """
    stay = ["subject_id", "hadm_id"]
    days = admissions.groupBy(*stay).agg(F.min(leading_date("admittime")).alias("day")).where("day is not null")

    def feature(text: str):
        return F.lower(F.coalesce(text, F.lit(""))).alias("feature")

    rows = diagnostics.select(*stay, feature("icd9_code")).union(prescriptions.select(*stay, feature("drug")))
    # Repeated orders of a long stay don't move.
    rows = rows.distinct().select(*stay, patient_id_of(), "feature")
    return rows.join(days, stay).groupBy("patient_id", "feature").agg(
        F.min("day").alias("day"), F.max("day").alias("last_day")
    )


def early_signs(firsts: DataFrame, catalog: DataFrame) -> DataFrame:
    """(phenotype, feature, patients, with_history): features that patients had before the onset of a phenotype.

    Onset is the first day on which a patient has one of the anchors.
    ``with_history`` counts the phenotype's patients with anything before their onset.
    """
    onsets = (
        anchor_matches(firsts, catalog, "day").groupBy("phenotype", "patient_id").agg(F.min("day").alias("onset"))
    )
    before = onsets.join(firsts, "patient_id").where("day < onset")
    signs = before.groupBy("phenotype", "feature").agg(F.count("*").alias("patients"))
    known = before.groupBy("phenotype").agg(F.count_distinct("patient_id").alias("with_history"))
    return signs.join(known, "phenotype").select("phenotype", "feature", "patients", "with_history")


def stays_by_subject(patients: DataFrame, admissions: DataFrame, follow_up: int = FOLLOW_UP_DAYS) -> DataFrame:
    """(patient_id, stays, seconds, readmitted, died) of every subject with a stay.

    A stay has two readable times and does not end before it starts.  It counts as readmitted when the
    same subject is admitted again later than it ended, within ``follow_up`` days, and as died when the earliest
    known date of death lies between its first day and ``follow_up`` days after its last.
    """
    begin, end = strict_timestamp("admittime"), strict_timestamp("dischtime")
    rows = admissions.select("subject_id", begin.alias("begin"), end.alias("end")).where("begin is not null")
    # Every admission and every end of a stay, latest first: the last admission passed is the next one.
    events = rows.select("subject_id", F.col("begin").alias("at"), F.lit(1).alias("order"), F.col("begin").alias("admitted"), F.lit(None).cast("timestamp").alias("since"))
    ends = rows.where("end >= begin").select("subject_id", F.col("end").alias("at"), F.lit(0), F.lit(None).cast("timestamp"), "begin")
    later = Window.partitionBy("subject_id").orderBy(F.desc("at"), "order").rowsBetween(Window.unboundedPreceding, -1)
    stays = events.union(ends).withColumn("next", F.last("admitted", ignorenulls=True).over(later)).where("since is not null")
    deaths = patients.groupBy("subject_id").agg(F.min(leading_date("dod")).alias("dod"))
    gap = F.unix_timestamp("next") - F.unix_timestamp("at")
    alive = F.col("dod").between(F.to_date("since"), F.date_add(F.to_date("at"), follow_up))
    return stays.join(deaths, "subject_id", "left").groupBy(F.col("subject_id").cast("string").alias("patient_id")).agg(
        F.count("*").alias("stays"),
        F.sum(F.unix_timestamp("at") - F.unix_timestamp("since")).alias("seconds"),
        F.count_if(gap <= follow_up * DAY).alias("readmitted"),
        F.count_if(alive).alias("died"),
    )


def cohort_outcomes(stays: DataFrame, cohort: DataFrame) -> DataFrame:
    """Two rows for every phenotype of ``cohort``: the outcomes of its patients, and those of all others.

    The others are all patients minus the cohort, so their stays are not read once for each phenotype.
    """
    counts = ["patients", "stays", "seconds", "readmitted", "died"]
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    one = stays.withColumn("patients", F.lit(1))
    own = cohort.join(one, "patient_id", "left").groupBy("phenotype").agg(*sums)
    total = one.agg(*[s.alias(f"all_{c}") for s, c in zip(sums, counts)])
    inside = F.struct(F.lit(True).alias("in_cohort"), *counts)
    outside = F.struct(F.lit(False).alias("in_cohort"), *[(F.col(f"all_{c}") - F.col(c)).alias(c) for c in counts])
    rows = own.join(F.broadcast(total)).select("phenotype", F.inline(F.array(inside, outside)))  # a single row
    days = F.try_divide(F.col("seconds") / F.lit(DAY), F.col("stays"))
    return rows.select("phenotype", "in_cohort", "patients", "stays", days.alias("mean_days"), "readmitted", "died")


EARLY_SIGNS_SQL = f"""
WITH c AS ({ANCHOR_CATALOG_SQL}),
s AS (SELECT subject_id, hadm_id, min({duck_leading_date('admittime')}) AS day FROM admissions GROUP BY ALL),
r AS (SELECT subject_id, hadm_id, lower(coalesce(icd9_code, '')) AS feature FROM diagnostics
      UNION ALL SELECT subject_id, hadm_id, lower(coalesce(drug, '')) FROM prescriptions),
f AS (SELECT subject_id, feature, day FROM r JOIN s USING (subject_id, hadm_id) WHERE day IS NOT NULL),
o AS (SELECT phenotype, subject_id, min(day) AS onset FROM f JOIN c ON feature = anchor GROUP BY ALL),
b AS (SELECT phenotype, subject_id, feature FROM f JOIN o USING (subject_id) WHERE day < onset),
h AS (SELECT phenotype, count(DISTINCT subject_id) AS with_history FROM b GROUP BY phenotype)
SELECT phenotype, feature, count(DISTINCT subject_id) AS patients, any_value(with_history) AS with_history
FROM b JOIN h USING (phenotype) GROUP BY phenotype, feature
"""

COHORT_OUTCOMES_SQL = f"""
WITH co AS ({ANCHOR_COHORT_SQL}),
a AS ({LOAD_ADMISSIONS_SQL}),
d AS (SELECT subject_id, min({duck_leading_date('dod')}) AS dod FROM patients GROUP BY subject_id),
s AS (SELECT a.*, d.dod BETWEEN CAST(admittime AS DATE) AND CAST(dischtime AS DATE) + {FOLLOW_UP_DAYS} AS died,
             EXISTS (SELECT 1 FROM a n WHERE n.subject_id = a.subject_id AND n.admittime > a.dischtime
                     AND n.admittime <= a.dischtime + INTERVAL {24 * FOLLOW_UP_DAYS} HOUR) AS readmitted
      FROM a LEFT JOIN d USING (subject_id) WHERE dischtime >= admittime),
p AS (SELECT DISTINCT phenotype FROM co),
w AS (SELECT p.phenotype, b.in_cohort, s.* FROM p CROSS JOIN (VALUES (true), (false)) b(in_cohort) LEFT JOIN s
      ON b.in_cohort = EXISTS (SELECT 1 FROM co WHERE co.phenotype = p.phenotype AND co.patient_id = CAST(s.subject_id AS VARCHAR)))
SELECT phenotype, in_cohort, count(DISTINCT subject_id) AS patients, count(subject_id) AS stays,
       avg(epoch(dischtime) - epoch(admittime)) / {DAY} AS mean_days,
       count(*) FILTER (readmitted) AS readmitted, count(*) FILTER (died) AS died
FROM w GROUP BY phenotype, in_cohort
"""
