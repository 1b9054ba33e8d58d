"""Phenotype patients beside others of the same age and sex, paired one to one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.operators.anchors import ANCHOR_CATALOG_SQL, ANCHOR_COHORT_SQL
from phenoanchor.operators.features import (
    AGE_FEATURE,
    DIAGNOSTIC_FEATURES_SQL,
    FEATURE_UNION_SQL,
    MEDICATION_FEATURES_SQL,
    SEX_FEATURE,
)
from phenoanchor.operators.index import number_in_order
from phenoanchor.session import bounded_broadcast, materialize

SEED = 42


def places(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``place``, 0 for the first row of each group by ``order``; all columns together tell rows apart.

    Rows are numbered over all groups at once, by ranges, so a large group spreads over tasks.
    """
    key = F.struct(*group, order, *[c for c in rows.columns if c not in (*group, order)]).alias("key")
    numbered = materialize(number_in_order(rows.select(key), "key", "number", "places").select("key.*", "number"), "places")
    first = numbered.groupBy(*group).agg(F.min("number").alias("first"))
    return numbered.join(bounded_broadcast(first), group).withColumn("place", F.col("number") - F.col("first")).drop("first", "number")


def matched_pairs(demographics: DataFrame, cohort: DataFrame, seed: int = SEED) -> DataFrame:
    """(phenotype, case_id, control_id): cases and controls of the same age and sex, each in the order of a seeded hash.

    ``demographics`` has (patient_id, age, sex).  Of ``n`` cases in an age and sex, at most ``n``
    stand before the nth control, so only the first ``2 n`` patients there can be controls.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("patient_id")))
    people = places(demographics.withColumn("digest", digest), ["age", "sex"], "digest").withColumnRenamed("place", "rank")
    same = ["phenotype", "age", "sex"]
    cases = cohort.join(people, "patient_id").select(*same, "rank", "patient_id")
    wanted = cases.groupBy(*same).agg((2 * F.count("*")).alias("enough"))
    controls = (
        people.join(bounded_broadcast(wanted), ["age", "sex"]).where("rank < enough")
        .join(cohort, ["phenotype", "patient_id"], "left_anti")
        .select(*same, "rank", "patient_id")
    )
    both = cases.withColumn("is_case", F.lit(True)).unionByName(controls.withColumn("is_case", F.lit(False)))
    both = places(both, [*same, "is_case"], "rank")
    side = lambda is_case, name: both.where(F.col("is_case") == is_case).select(*same, "place", F.col("patient_id").alias(name))
    return side(True, "case_id").join(side(False, "control_id"), [*same, "place"]).select("phenotype", "case_id", "control_id")


def compare_pairs(pairs: DataFrame, presence: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per phenotype and feature, the pairs in which both, only the case or only the control has it.

    ``presence`` has (patient_id, feature), repeats allowed; a phenotype's own anchors are left out.
    A pair is judged in one row that holds the features of both patients, so that
    only counts are moved for each phenotype and feature.
    """
    held = presence.groupBy("patient_id").agg(F.collect_set("feature").alias("features"))
    of = lambda column, name: held.select(F.col("patient_id").alias(column), F.col("features").alias(name))
    both = pairs.join(of("case_id", "case"), "case_id", "left").join(of("control_id", "control"), "control_id", "left")
    case, control = (F.coalesce(name, F.array().cast("array<string>")) for name in ("case", "control"))
    kinds = F.array(F.array_intersect(case, control), F.array_except(case, control), F.array_except(control, case))
    found = both.select("phenotype", F.posexplode(kinds).alias("kind", "features"))
    counts = found.select("phenotype", "kind", F.explode("features").alias("feature")).groupBy("phenotype", "feature").agg(
        F.count_if(F.col("kind") == 0).alias("both_have"),
        F.count_if(F.col("kind") == 1).alias("case_only"),
        F.count_if(F.col("kind") == 2).alias("control_only"),
    )
    counts = counts.join(catalog.select("phenotype", F.col("anchor").alias("feature")), ["phenotype", "feature"], "left_anti")
    sizes = pairs.groupBy("phenotype").agg(F.count("*").alias("pairs"))
    return counts.join(sizes, "phenotype").select("phenotype", "feature", "pairs", "both_have", "case_only", "control_only")


def demographics(features: DataFrame) -> DataFrame:
    """(patient_id, age, sex) of the patients that have both, each the largest value."""
    value = lambda name: F.max(F.when(F.col("feature") == name, F.col("value")))
    rows = features.where(F.col("feature").isin(AGE_FEATURE, SEX_FEATURE)).groupBy("patient_id")
    return rows.agg(value(AGE_FEATURE).alias("age"), value(SEX_FEATURE).alias("sex")).where("age is not null and sex is not null")


COMPARE_MATCHED_PATIENTS_SQL = f"""
WITH f AS ({FEATURE_UNION_SQL}), co AS ({ANCHOR_COHORT_SQL}), c AS ({ANCHOR_CATALOG_SQL}),
h AS (SELECT DISTINCT patient_id, feature FROM (({DIAGNOSTIC_FEATURES_SQL}) UNION ALL ({MEDICATION_FEATURES_SQL})) x),
p AS (SELECT patient_id, max(value) FILTER (feature = '{AGE_FEATURE}') AS age, max(value) FILTER (feature = '{SEX_FEATURE}') AS sex
      FROM f GROUP BY patient_id),
r AS (SELECT n.phenotype, p.*, co.patient_id IS NOT NULL AS is_case,
             row_number() OVER (PARTITION BY n.phenotype, age, sex, co.patient_id IS NOT NULL ORDER BY md5('{SEED}:' || p.patient_id)) AS place
      FROM (SELECT DISTINCT phenotype FROM co) n CROSS JOIN p LEFT JOIN co ON co.phenotype = n.phenotype AND co.patient_id = p.patient_id
      WHERE age IS NOT NULL AND sex IS NOT NULL),
m AS (SELECT a.phenotype, a.patient_id AS a, b.patient_id AS b FROM r a JOIN r b
      ON a.phenotype = b.phenotype AND a.age = b.age AND a.sex = b.sex AND a.place = b.place AND a.is_case AND NOT b.is_case),
s AS (SELECT phenotype, count(*) AS pairs FROM m GROUP BY phenotype),
e AS (SELECT phenotype, a, feature, bool_or(mine) AS own, bool_or(NOT mine) AS other FROM (
        SELECT phenotype, a, feature, true AS mine FROM m JOIN h ON h.patient_id = a
        UNION ALL SELECT phenotype, a, feature, false FROM m JOIN h ON h.patient_id = b) y GROUP BY ALL)
SELECT phenotype, feature, any_value(pairs) AS pairs, count(*) FILTER (own AND other) AS both_have,
       count(*) FILTER (own AND NOT other) AS case_only, count(*) FILTER (other AND NOT own) AS control_only
FROM e JOIN s USING (phenotype)
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.phenotype = e.phenotype AND c.anchor = e.feature) GROUP BY phenotype, feature
"""
