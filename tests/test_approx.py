"""Approximate jobs against their exact counterparts, within the stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from phenoanchor.operators import approx, features, quality, records
from phenoanchor.plans import jobs
from phenoanchor.sources.tables import RecordTables


def test_feature_patients_estimates(spark, mid_dir):
    est = {r.feature: r.patients_est for r in jobs.approx_feature_patients(spark, mid_dir).collect()}
    exact = {r.feature: r.patients for r in jobs.feature_prevalence(spark, mid_dir).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[f] - n) / n for f, n in exact.items()]
    assert all(est[f] == n for f, n in exact.items() if n < 100)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_cohort_size_estimates(spark, mid_dir):
    est = {r.phenotype: r.cohort_est for r in jobs.approx_cohort_sizes(spark, mid_dir).collect()}
    exact = {r.phenotype: r.patients for r in jobs.phenotype_cohort_counts(spark, mid_dir).collect()}
    assert set(est) == set(exact)
    for name, n in exact.items():
        if n < 100:
            assert est[name] == n
        else:
            assert abs(est[name] - n) <= 0.02 * n


def test_named_records_have_the_pairs_of_the_features(spark, small_dir):
    t = RecordTables(spark, small_dir)
    tables = t.patients, t.admissions, t.diagnostics, t.prescriptions
    tuples, rows = features.build_features(*tables).select("patient_id", "feature"), features.named_records(*tables)
    assert rows.exceptAll(rows.distinct()).count() > 0
    assert tuples.subtract(rows).isEmpty() and rows.subtract(tuples).isEmpty()
    few = features.named_records(*tables, demographic=False).distinct()
    assert {r.feature for r in rows.subtract(few).collect()} == {"Age", "Sex"}


def test_age_quartiles_are_near_exact_ranks(spark, mid_dir):
    t = RecordTables(spark, mid_dir)
    tuples = features.build_features(t.patients, t.admissions, t.diagnostics, t.prescriptions)
    from phenoanchor.operators import anchors

    cohort = anchors.anchor_cohort(tuples, anchors.anchor_catalog(t.phenotype_anchors))
    ages = tuples.where(F.col("feature") == "Age").select("patient_id", F.col("value").alias("age"))
    per = {}
    for r in cohort.join(ages, "patient_id").collect():
        per.setdefault(r.phenotype, []).append(r.age)
    for r in approx.approx_age_quantiles(cohort, tuples).collect():
        values = sorted(per[r.phenotype])
        n = len(values)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values) - 1
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitter_drugs(spark, mid_dir):
    meds = records.medication_records(RecordTables(spark, mid_dir).prescriptions)
    total = meds.count()
    exact = {r.medicine: r["count"] for r in meds.groupBy("medicine").count().collect()}
    got = {r.medicine: r.rows_est for r in approx.approx_top_drugs(meds).collect()}
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got
        if n < 0.009 * total:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * total


def test_top_drugs_ranking(spark, small_dir):
    rows = jobs.top_drugs(spark, small_dir).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    counts = quality.medicine_counts(RecordTables(spark, small_dir).prescriptions).collect()
    best = sorted(counts, key=lambda r: (-r.patients, -r.rows, r.medicine.encode()))[: len(rows)]
    assert [r.medicine for r in rows] == [r.medicine for r in best]
