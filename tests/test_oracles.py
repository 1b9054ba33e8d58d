"""Every job that has expected-result SQL, compared row for row with DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from helpers import bag
from conftest import duck_for
from phenoanchor.operators import (
    anchors, cleaning, code_matching, evaluate, features, histories, index, leaks, matching, quality, records, weights,
)
from phenoanchor.plans import jobs, learn
from phenoanchor.sources import feature_store, views
from phenoanchor.streaming import feeds

CASES = [
    (jobs.medication_records, records.MEDICATION_RECORDS_SQL),
    (jobs.diagnostic_records, records.DIAGNOSTIC_RECORDS_SQL),
    (jobs.patient_admissions, records.PATIENT_ADMISSIONS_SQL),
    (jobs.age_decades, records.AGE_DECADES_SQL),
    (jobs.diagnostic_features, features.DIAGNOSTIC_FEATURES_SQL),
    (jobs.medication_features, features.MEDICATION_FEATURES_SQL),
    (jobs.age_features, features.AGE_FEATURES_SQL),
    (jobs.sex_features, features.SEX_FEATURES_SQL),
    (jobs.feature_union, features.FEATURE_UNION_SQL),
    (jobs.build_feature_store, features.FEATURE_UNION_SQL),
    (jobs.refresh_feature_store, features.FEATURE_UNION_SQL),
    (jobs.feature_prevalence, features.FEATURE_PREVALENCE_SQL),
    (jobs.features_per_patient, features.FEATURES_PER_PATIENT_SQL),
    (jobs.load_patients, cleaning.LOAD_PATIENTS_SQL),
    (jobs.load_admissions, cleaning.LOAD_ADMISSIONS_SQL),
    (jobs.load_prescriptions, cleaning.LOAD_PRESCRIPTIONS_SQL),
    (jobs.current_diagnoses, cleaning.CURRENT_DIAGNOSES_SQL),
    (jobs.clinical_sql_views, views.CLINICAL_SQL_VIEWS_SQL),
    (jobs.read_feature_lines, feature_store.READ_FEATURE_LINES_SQL),
    (jobs.quarantine_feature_lines, feature_store.QUARANTINE_FEATURE_LINES_SQL),
    (jobs.write_feature_lines, feature_store.WRITE_FEATURE_LINES_SQL),
    (jobs.feature_store_drift, feature_store.FEATURE_STORE_DRIFT_SQL),
    (jobs.anchor_catalog, anchors.ANCHOR_CATALOG_SQL),
    (jobs.phenotype_select, anchors.ANCHOR_CATALOG_SQL),
    (jobs.catalog_lint, anchors.CATALOG_LINT_SQL),
    (jobs.anchor_cohort, anchors.ANCHOR_COHORT_SQL),
    (jobs.phenotype_cohort_counts, anchors.PHENOTYPE_COHORT_COUNTS_SQL),
    (jobs.anchor_hit_counts, anchors.ANCHOR_HIT_COUNTS_SQL),
    (jobs.unmatched_anchors, anchors.UNMATCHED_ANCHORS_SQL),
    (jobs.cohort_overlap, anchors.COHORT_OVERLAP_SQL),
    (jobs.cohort_demographics, anchors.COHORT_DEMOGRAPHICS_SQL),
    (jobs.anchor_prefix_leaks, leaks.ANCHOR_PREFIX_LEAKS_SQL),
    (jobs.cohort_status, index.COHORT_STATUS_SQL),
    (jobs.label_export, index.LABEL_EXPORT_SQL),
    (jobs.anchor_censor, index.ANCHOR_CENSOR_SQL),
    (jobs.feature_encode, index.FEATURE_ENCODE_SQL),
    (jobs.anchor_labels, index.ANCHOR_LABELS_SQL),
    (jobs.feature_vocabulary, index.FEATURE_VOCABULARY_SQL),
    (jobs.sparse_vectors, index.SPARSE_VECTORS_SQL),
    (jobs.labeled_dataset, index.LABELED_DATASET_SQL),
    (jobs.train_test_split, evaluate.TRAIN_TEST_SPLIT_SQL),
    (jobs.class_balance, evaluate.CLASS_BALANCE_SQL),
    (jobs.smoothed_log_ratio_weights, weights.SMOOTHED_LOG_RATIO_WEIGHTS_SQL),
    (jobs.logistic_predict, evaluate.LOGISTIC_PREDICT_SQL),
    (jobs.roc_auc, evaluate.ROC_AUC_SQL),
    (jobs.top_coefficients, weights.TOP_COEFFICIENTS_SQL),
    (jobs.coefficient_names, weights.COEFFICIENT_NAMES_SQL),
    (jobs.naive_weight_report, learn.NAIVE_WEIGHT_REPORT_SQL),
    (jobs.report_text_export, learn.REPORT_TEXT_EXPORT_SQL),
    (jobs.drug_name_variants, quality.DRUG_NAME_VARIANTS_SQL),
    (jobs.orphan_records, quality.ORPHAN_RECORDS_SQL),
    (jobs.conflicting_demographics, quality.CONFLICTING_DEMOGRAPHICS_SQL),
    (jobs.invalid_dates, quality.INVALID_DATES_SQL),
    (jobs.top_drugs, quality.TOP_DRUGS_SQL),
    (jobs.anchor_match_variants, code_matching.ANCHOR_MATCH_VARIANTS_SQL),
    (jobs.early_signs, histories.EARLY_SIGNS_SQL),
    (jobs.cohort_outcomes, histories.COHORT_OUTCOMES_SQL),
    (jobs.compare_matched_patients, matching.COMPARE_MATCHED_PATIENTS_SQL),
    (jobs.stream_prescription_dedupe, cleaning.LOAD_PRESCRIPTIONS_SQL),
    (jobs.stream_diagnosis_upsert, cleaning.CURRENT_DIAGNOSES_SQL),
    (jobs.stream_cohort_updates, feeds.STREAM_COHORT_UPDATES_SQL),
    (jobs.incremental_feature_refresh, features.FEATURE_UNION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, small_dir, job, sql):
    got = bag(job(spark, small_dir).collect())
    want = bag(duck_for(small_dir).execute(sql).fetchall())
    assert got == want


ODD = {"anchor_cohort", "cohort_status", "labeled_dataset", "naive_weight_report", "load_patients",
       "load_admissions", "read_feature_lines", "quarantine_feature_lines", "catalog_lint", "current_diagnoses",
       "anchor_match_variants", "early_signs", "cohort_outcomes", "compare_matched_patients"}
ODD_CASES = [c for c in CASES if c[0].__name__ in ODD]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_expected_sql_on_odd_rows(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scales")
    assert bag(job(spark, folder).collect()) == bag(duck_for(folder).execute(sql).fetchall())
