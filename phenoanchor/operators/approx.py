"""Approximate counts, quantiles and heavy hitters for quick iteration on full data.

Estimates come from mergeable sketches (HyperLogLog, quantile summaries,
frequent-item sketches) that aggregate partially on every task.  Where a
small count must be exact, the exact count is taken only for the groups the
sketch places below a cut-off, so only their tuples are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.session import bounded_broadcast

# Binary logarithm of a distinct-count sketch's slots: a standard error of about 0.8%.
# The sketch of a small group stays small.
SKETCH_BITS = 14
# Cohorts are few and must stay within 2%, so they get a finer and larger sketch: about 0.3%.
COHORT_BITS = 17
# Groups estimated below this are counted exactly; it leaves a wide margin over
# the 100 below which counts must be exact.
EXACT_BELOW = 200
HEAVY_SHARE = 0.01
# Frequent-item sketch size: its count error is a few rows per 10,000 of the input.
FREQUENT_ITEMS_TRACKED = 20_000
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(tuples: DataFrame, key: str, counted: str, out: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Per ``key``, the number of distinct ``counted`` values: sketched, exact for small groups."""
    est = tuples.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(counted, bits)).alias("est"))
    small = bounded_broadcast(est.where(F.col("est") < EXACT_BELOW).select(key))
    exact = (
        tuples.join(small, key)
        .groupBy(key)
        .agg(F.count_distinct(counted).alias("exact"))
    )
    return est.join(exact, key, "left").select(
        key, F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias(out)
    )


def approx_feature_patients(features: DataFrame) -> DataFrame:
    """(feature, patients_est) for every feature name."""
    return approx_distinct_by(features, "feature", "patient_id", "patients_est")


def approx_cohort_sizes(matches: DataFrame, phenotypes: DataFrame) -> DataFrame:
    """(phenotype, cohort_est) for every catalog phenotype; 0 when nothing matches.

    ``matches`` holds (phenotype, patient_id) rows of anchor hits, repeats allowed.
    """
    est = approx_distinct_by(matches, "phenotype", "patient_id", "cohort_est", COHORT_BITS)
    return phenotypes.join(est, "phenotype", "left").select(
        "phenotype", F.coalesce("cohort_est", F.lit(0)).cast("bigint").alias("cohort_est")
    )


def approx_age_quantiles(cohort: DataFrame, features: DataFrame) -> DataFrame:
    """Approximate quartiles of the Age value among each phenotype's cohort patients."""
    ages = features.where(F.col("feature") == "Age").groupBy("patient_id").agg(F.max("value").alias("age"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        cohort.join(ages, "patient_id")
        .groupBy("phenotype")
        .agg(q.alias("q"))
        .select(
            "phenotype",
            F.col("q")[0].cast("double").alias("q25"),
            F.col("q")[1].cast("double").alias("q50"),
            F.col("q")[2].cast("double").alias("q75"),
        )
    )


def approx_top_drugs(med_records: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Medicines in at least ``share`` of the records, with approximate counts, in one pass.

    One aggregation computes the record total and a frequent-items sketch
    together; items are kept when their estimate reaches 95% of the
    threshold, which the sketch error cannot cross from below 0.9%.
    """
    top_k = int(round(1 / share)) * 2
    summary = med_records.agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k(medicine, {top_k}, {FREQUENT_ITEMS_TRACKED})").alias("items"),
    )
    return (
        summary.select("n", F.explode("items").alias("item"))
        .where(F.col("item.count") >= F.col("n") * (share * 0.95))
        .select(F.col("item.item").alias("medicine"), F.col("item.count").cast("bigint").alias("rows_est"))
    )
