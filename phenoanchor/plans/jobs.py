"""Runnable jobs: each takes a session and a folder of raw tables and returns a DataFrame.

These are the entry points a scheduler calls.  Jobs that save tables write
them under a fresh folder inside the session's shared work folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.operators import (
    anchors,
    approx,
    cleaning,
    code_matching,
    evaluate,
    features as feats,
    histories,
    leaks,
    matching,
    model,
    quality,
    records,
    weights,
)
from phenoanchor.operators.report import write_report_text
from phenoanchor.plans import backtest, forecast, judge, learn
from phenoanchor.session import materialize, run_dir
from phenoanchor.sources import feature_store as store
from phenoanchor.sources import fs
from phenoanchor.sources.tables import TABLE_NAMES, RecordTables, table_path
from phenoanchor.sources.views import sql_view, view_row_counts
from phenoanchor.streaming import feeds

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, folder: str) -> RecordTables:
    return RecordTables(spark, folder)


def _features(t: RecordTables) -> DataFrame:
    return feats.build_features(t.patients, t.admissions, t.diagnostics, t.prescriptions)


def _catalog(t: RecordTables) -> DataFrame:
    return anchors.anchor_catalog(t.phenotype_anchors)


def _index(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    store_root: str | None = None,
    fmt: str = "parquet",
    catalog: DataFrame | None = None,
):
    """Index the feature tuples of the raw tables against the folder's catalog, or another ``catalog``.

    A ``name`` must be a phenotype of the catalog; a wrong one fails before any
    feature is built.  With ``store_root`` the tuples of the complete store there
    are reused, or saved there if there is none.
    """
    t = RecordTables(spark, folder, fmt)
    catalog = t.phenotype_anchors if catalog is None else catalog
    if name is not None:
        anchors.phenotype_select(anchors.anchor_catalog(catalog), name)
    if store_root is None:
        return learn.build_index(_features(t), catalog)
    rows, _ = store.refresh_store(spark, store_root, lambda: _features(t))
    return learn.build_index(rows, catalog, stored=True)


def _saved(df: DataFrame, label: str) -> DataFrame:
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------ records and features
def medication_records(spark: SparkSession, folder: str) -> DataFrame:
    """One (patient, medicine) record per drug order: drug text lower-cased, null read as '', repeats kept."""
    return records.medication_records(_tables(spark, folder).prescriptions)


def diagnostic_records(spark: SparkSession, folder: str) -> DataFrame:
    """One (patient, code) record per coded diagnosis: code lower-cased, null read as '', repeats kept."""
    return records.diagnostic_records(_tables(spark, folder).diagnostics)


def patient_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every (registration, admission) pair of a subject with gender and the days from birth to admission."""
    t = _tables(spark, folder)
    return records.patient_admissions(t.patients, t.admissions)


def age_decades(spark: SparkSession, folder: str) -> DataFrame:
    """Age at each admission in 3650-day units, truncated toward zero; a missing date counts as zero."""
    t = _tables(spark, folder)
    return records.age_decades(records.patient_admissions(t.patients, t.admissions))


def diagnostic_features(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis presence tuples: one (patient, code, 1.0) per distinct pair."""
    return feats.diagnostic_features(_tables(spark, folder).diagnostics)


def medication_features(spark: SparkSession, folder: str) -> DataFrame:
    """Medication presence tuples: one (patient, medicine, 1.0) per distinct pair."""
    return feats.medication_features(_tables(spark, folder).prescriptions)


def age_features(spark: SparkSession, folder: str) -> DataFrame:
    """One Age tuple per admitted patient: the largest age over all admissions."""
    t = _tables(spark, folder)
    return feats.age_features(t.patients, t.admissions)


def sex_features(spark: SparkSession, folder: str) -> DataFrame:
    """Sex tuples per admitted patient: 1.0 for exactly 'M', else 0.0, one per distinct value."""
    t = _tables(spark, folder)
    return feats.sex_features(t.patients, t.admissions)


def feature_union(spark: SparkSession, folder: str) -> DataFrame:
    """All four feature families in one tuple table, repeats across families kept."""
    return _features(_tables(spark, folder))


def build_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tuple store from raw tables and save it as a complete store version."""
    path = store.write_version(_features(_tables(spark, folder)), run_dir(spark, "feature-store"))
    return store.read_store(spark, path)


def refresh_feature_store(spark: SparkSession, folder: str, root: str | None = None, refresh: bool = False) -> DataFrame:
    """Reuse the complete store under ``root`` or build one there."""
    t = _tables(spark, folder)
    rows, _ = store.refresh_store(spark, root or run_dir(spark, "feature-store"), lambda: _features(t), refresh)
    return rows


def feature_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature name, how many distinct patients have it: the basis for rare-feature review."""
    t = _tables(spark, folder)
    return feats.feature_prevalence(t.patients, t.admissions, t.diagnostics, t.prescriptions)


def features_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, distinct codes, medicines and feature names, to size vectors and spot extreme patients."""
    t = _tables(spark, folder)
    return feats.features_per_patient(t.patients, t.admissions, t.diagnostics, t.prescriptions)


# ------------------------------------------------------------ loading and cleaning
def load_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned patients (dates parsed, repeats collapsed) with unreadable dates quarantined; returns the cleaned table."""
    cleaned, quarantine = cleaning.clean_patients(_tables(spark, folder).patients)
    out = run_dir(spark, "patients")
    quarantine.write.parquet(f"{out}/quarantine")
    cleaned.write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def load_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned admissions (times parsed, unknown subjects flagged) with unreadable times quarantined."""
    t = _tables(spark, folder)
    cleaned, quarantine = cleaning.clean_admissions(t.admissions, t.patients)
    out = run_dir(spark, "admissions")
    quarantine.write.parquet(f"{out}/quarantine")
    cleaned.write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def load_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Drug orders with repeated deliveries dropped, texts kept exactly as typed."""
    return _saved(cleaning.dedupe_prescriptions(_tables(spark, folder).prescriptions), "prescriptions")


def current_diagnoses(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the diagnosis feed into the stored current table: the latest version of each row wins."""
    diagnostics = _tables(spark, folder).diagnostics
    return cleaning.merge_current_diagnoses(diagnostics, root or run_dir(spark, "current-diagnoses"))


def clinical_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register every raw table as a SQL view named after its file and count its rows through SQL."""
    names = [sql_view(spark, table_path(folder, name)) for name in TABLE_NAMES]
    return view_row_counts(spark, names)


# ------------------------------------------------------------ text feature store
def read_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the saved `patient$feature$value` lines; malformed lines become the ('Nan', 'Nan', 0.0) tuple."""
    return store.read_feature_lines(_tables(spark, folder).feature_lines)


def quarantine_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Check every saved line, store the good tuples and quarantine the bad lines with their reason."""
    return store.quarantine_feature_lines(_tables(spark, folder).feature_lines, run_dir(spark, "feature-lines"))


def feature_store_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved text store with a fresh build from the record tables."""
    t = _tables(spark, folder)
    tasks = feats.tasks_for(t.feature_lines, t.patients, t.diagnostics, t.prescriptions)
    built = feats.build_features(t.patients, t.admissions, t.diagnostics, t.prescriptions, tasks)
    return store.store_drift(store.read_feature_lines(t.feature_lines), built, tasks)


def write_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Save the tuple store as `patient$feature$value` lines, rejecting tuples that would break the format."""
    return store.write_feature_lines(_features(_tables(spark, folder)), run_dir(spark, "feature-text"))


# ------------------------------------------------------------ catalog and cohorts
def anchor_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The editable catalog as distinct (phenotype, anchor) pairs, verbatim."""
    return _catalog(_tables(spark, folder))


def phenotype_select(spark: SparkSession, folder: str, name: str = "") -> DataFrame:
    """One phenotype's anchors by exact name, or all for ''; an unknown name is an error."""
    return anchors.phenotype_select(_catalog(_tables(spark, folder)), name)


def catalog_lint(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows that look like typing mistakes, with the list of problems found."""
    return anchors.catalog_lint(_tables(spark, folder).phenotype_anchors)


def anchor_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Each phenotype's positive cohort: patients with a feature equal to one of its anchors."""
    t = _tables(spark, folder)
    return anchors.anchor_cohort(_features(t), _catalog(t))


def phenotype_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per phenotype, how many patients its anchors find and how many of its anchors match anything."""
    t = _tables(spark, folder)
    return anchors.phenotype_cohort_counts(_features(t), _catalog(t))


def anchor_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog anchor, the patients and raw records it matches, to find anchors that select too much or nothing."""
    t = _tables(spark, folder)
    return anchors.anchor_hit_counts(
        _features(t),
        records.diagnostic_records(t.diagnostics),
        records.medication_records(t.prescriptions),
        _catalog(t),
    )


def anchor_match_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each phenotype's cohort size under exact, dot-insensitive, prefix and range matching of its code anchors."""
    t = _tables(spark, folder)
    return code_matching.anchor_match_variants(_features(t), records.diagnostic_records(t.diagnostics), _catalog(t))


def early_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Per phenotype, the codes and drugs that patients had in stays before the first one showing an anchor."""
    t = _tables(spark, folder)
    return histories.early_signs(histories.first_days(t.admissions, t.diagnostics, t.prescriptions), _catalog(t))


def cohort_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Length of stay, readmission and death of each phenotype's patients beside all others."""
    t = _tables(spark, folder)
    stays = histories.stays_by_subject(t.patients, t.admissions)
    return histories.cohort_outcomes(stays, anchors.anchor_cohort(_features(t), _catalog(t)))


def compare_matched_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and drugs that set a phenotype's patients apart from others of the same age and sex, counted in pairs."""
    t = _tables(spark, folder)
    tuples, catalog = materialize(_features(t), "features"), _catalog(t)
    cohort = materialize(anchors.anchor_cohort(tuples, catalog), "cohort")
    pairs = _saved(matching.matched_pairs(matching.demographics(tuples), cohort), "matched-pairs")
    presence = feats.diagnostic_features(t.diagnostics).union(feats.medication_features(t.prescriptions))
    return matching.compare_pairs(pairs, presence.select("patient_id", "feature"), catalog)


def unmatched_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors that match no feature, and whether removing dots or lower-casing would make them match."""
    t = _tables(spark, folder)
    return anchors.unmatched_anchors(_features(t), _catalog(t))


def cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Patients shared by each pair of phenotype cohorts, with the Jaccard index, to spot duplicate anchor sets."""
    t = _tables(spark, folder)
    return anchors.cohort_overlap(anchors.anchor_cohort(_features(t), _catalog(t)))


def cohort_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort counted by Sex value and Age, from the features the model sees."""
    t = _tables(spark, folder)
    f = _features(t)
    return anchors.cohort_demographics(anchors.anchor_cohort(f, _catalog(t)), f)


def anchor_prefix_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Features that survive censoring but extend one of the phenotype's code anchors (child codes that leak the label)."""
    index = _index(spark, folder)
    return leaks.anchor_prefix_leaks(
        index.features,
        index.catalog,
        index.cohort(),
        index.vocabulary.select("feature"),
        [i.name for i in index.learnable()],
    )


def cohort_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per phenotype, cohort size, number of labelled examples, and whether it is trained or reported empty."""
    t = _tables(spark, folder)
    return anchors.cohort_status(materialize(_features(t), "features"), _catalog(t))


def label_export(spark: SparkSession, folder: str) -> DataFrame:
    """A 0/1 anchor label for every (phenotype, patient with a tuple), saved and read back."""
    return _saved(_index(spark, folder).label_export(), "labels")


# ------------------------------------------------------------ censoring and vectors
def anchor_censor(spark: SparkSession, folder: str) -> DataFrame:
    """Every tuple once per learnable phenotype it is not an anchor of: the features each model may use."""
    return _index(spark, folder).censored()


def feature_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The censored tuples with each feature name replaced by its id in the phenotype's vocabulary."""
    return _index(spark, folder).censored(encode=True)


def anchor_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The label of every patient left after censoring: 1.0 when in the phenotype's cohort."""
    return _index(spark, folder).labels().select("phenotype", "patient_id", "label")


def feature_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Each phenotype's censored feature names numbered 0..n-1 in byte order."""
    return _index(spark, folder).vocabulary_of()


def sparse_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled patient's features as one sparse vector of the phenotype's vocabulary size."""
    return _index(spark, folder).labeled().select("phenotype", "patient_id", "size", "indices", "values")


def labeled_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write each phenotype's labelled examples and vocabulary; return the examples."""
    index = _index(spark, folder)
    out = run_dir(spark, "labeled-dataset")
    index.vocabulary_of().write.parquet(f"{out}/vocabulary")
    examples = index.labeled().select("phenotype", "patient_id", "label", "size", "indices", "values")
    examples.write.parquet(f"{out}/examples")
    return spark.read.parquet(f"{out}/examples")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded 90/10 side of every labelled patient, the same for every phenotype."""
    return evaluate.train_test_split(_index(spark, folder).labels())


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Positives and negatives on each side of the split, to expose degenerate cohorts before fitting."""
    return evaluate.class_balance(_index(spark, folder).labels())


# ------------------------------------------------------------ weights, scores, report
def _smoothed(index) -> DataFrame:
    """Smoothed weights of every learnable phenotype."""
    return weights.smoothed_log_ratio_weights(index.training_counts())


def smoothed_log_ratio_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic feature weights: smoothed log ratio of prevalence in training positives versus negatives."""
    return _smoothed(_index(spark, folder))


def logistic_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out margin, probability and hard prediction under the smoothed weights."""
    index = _index(spark, folder)
    return evaluate.logistic_predict(index, _smoothed(index))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out AUC per phenotype, of the hard prediction and of the raw margin."""
    # Both areas read the same scores, so they are written once.
    return evaluate.roc_auc(materialize(logistic_predict(spark, folder), "scores"))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out AUC of the margin from scores grouped into about 2000 bins per phenotype."""
    return evaluate.approx_score_auc(materialize(logistic_predict(spark, folder), "scores"))


def top_coefficients(spark: SparkSession, folder: str, k: int = weights.TOP_K) -> DataFrame:
    """Each phenotype's ``k`` largest smoothed weights, ranked; ties go to the higher feature id."""
    return weights.top_coefficients(_smoothed(_index(spark, folder)), k)


def coefficient_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every smoothed weight with its feature name ('Nan' for an unknown id)."""
    index = _index(spark, folder)
    w = _smoothed(index).select("phenotype", "feature_id", "weight")
    return weights.coefficient_names(w, index.vocabulary_of()).select("phenotype", "feature_id", "name", "weight")


def naive_weight_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full report with smoothed weights in place of fitted ones, deterministic end to end."""
    return learn.naive_report(_index(spark, folder))


def report_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """The report as `(phenotype,name,value)` text lines, written to a folder and read back."""
    report = learn.naive_report(_index(spark, folder))
    return write_report_text(report, run_dir(spark, "report-text"))


# ------------------------------------------------------------ fitted models
def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted weights of every trained phenotype with the job's defaults: no intercept, no penalty, scaled features."""
    index = _index(spark, folder)
    return model.fitted_weights(index, model.FitSettings())


def regularized_phenotype_fit(spark: SparkSession, folder: str, reg_param: float = 0.1) -> DataFrame:
    """Fitted weights with an L2 penalty on the scaled weights, whose unique optimum is comparable across runs."""
    index = _index(spark, folder)
    settings = model.FitSettings(reg_param=reg_param, tol=learn.REGULARIZED.tol, max_iter=learn.REGULARIZED.max_iter)
    return model.fitted_weights(index, settings)


def top_predictor_review(spark: SparkSession, folder: str) -> DataFrame:
    """Each phenotype's five strongest penalised predictors beside their share among training positives and negatives."""
    index = _index(spark, folder)
    fitted = model.fitted_weights(index, learn.REGULARIZED)
    top = weights.top_coefficients(fitted, 5)
    named = weights.coefficient_names(top, index.vocabulary_of())
    shares = weights.feature_shares(index.training_counts())
    return named.join(shares, ["phenotype", "feature_id"], "left").select(
        "phenotype",
        "rank",
        "name",
        "weight",
        F.coalesce("pos_share", F.lit(0.0)).alias("pos_share"),
        F.coalesce("neg_share", F.lit(0.0)).alias("neg_share"),
    )


def learn_phenotypes(
    spark: SparkSession,
    folder: str,
    store_root: str | None = None,
    fmt: str = "parquet",
    catalog: DataFrame | None = None,
) -> DataFrame:
    """The whole job: top-20 fitted predictors and hold-out AUC per phenotype, or an 'empty' row; saved and read back.

    ``store_root`` names a feature store to reuse, or to fill on the first run; by
    default a new one is filled.  ``fmt`` is "csv" when the folder holds CSV extracts,
    and ``catalog`` a phenotype-to-anchor table to use in place of the folder's.
    """
    index = _index(spark, folder, None, store_root or run_dir(spark, "feature-store"), fmt, catalog)
    return _saved(learn.fitted_report(index), "report")


def relearn_phenotypes(
    spark: SparkSession, folder: str, report: DataFrame, before: DataFrame, after: DataFrame, store_root: str
) -> DataFrame:
    """Bring a saved report up to date after an edit of the catalog, fitting only what changed.

    ``before`` and ``after`` are the catalogs (phenotype, anchor) of the saved
    ``report`` and of the new one.  A phenotype is learned again when its set of
    anchors differs, with the features of ``store_root``; all other rows are taken over.
    Phenotypes no longer in the catalog are dropped.  ``relearned`` tells the rows apart.
    """
    changed = anchors.changed_phenotypes(before, after)
    edited = after.join(changed, "phenotype", "left_semi")
    kept = after.select("phenotype").distinct().join(changed, "phenotype", "left_anti")
    rows = report.join(kept, "phenotype", "left_semi").withColumn("relearned", F.lit(False))
    if not edited.isEmpty():
        index = _index(spark, folder, store_root=store_root, catalog=edited)
        rows = rows.unionByName(learn.fitted_report(index).withColumn("relearned", F.lit(True)))
    return _saved(rows, "report")


def find_missed_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The probability, by its penalised model, that a patient without any anchor has the phenotype.

    One row for every trained phenotype and every patient outside its cohort.
    """
    index = _index(spark, folder)
    fitted = model.fitted_weights(index, learn.REGULARIZED)
    scored = evaluate.score_patients(index, fitted, [i.name for i in index.infos.values() if i.status == "train"])
    return scored.where("label = 0").select("phenotype", "patient_id", (1.0 / (1.0 + F.exp(-F.col("margin")))).alias("probability"))


def judge_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """How well each anchor's patients fit the phenotype's model, and how many the cohort has by that anchor alone."""
    return judge.judge_anchors(_index(spark, folder))


def backtest_models(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """How well models learned from the rows loaded before ``cutoff`` recognise the patients of each later month."""
    t = _tables(spark, folder)
    records = [t.admissions, t.diagnostics, t.prescriptions]
    known = [table.where(F.col("loaded_at") < F.lit(cutoff)) for table in records]
    before = learn.build_index(feats.build_features(t.patients, *known), t.phenotype_anchors)
    now = learn.build_index(_features(t), t.phenotype_anchors)
    return backtest.backtest(before, now, backtest.new_patients(records, cutoff))


def forecast_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Who will first show a phenotype's anchor in a later stay, by the codes and drugs of the first one.

    The AUC of each phenotype over its labelled hold-out patients is logged.
    """
    t = _tables(spark, folder)
    days = materialize(histories.first_days(t.admissions, t.diagnostics, t.prescriptions), "first-days")
    forecasts = forecast.forecast_onset(days, _catalog(t))
    # One row a phenotype.
    for row in forecast.forecast_auc(forecasts).orderBy("phenotype").collect():
        log.info("hold-out AUC of later onset of %r: %s", row.phenotype, row.auc)
    return forecasts


def score_auc_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report with a second metric row: the AUC of the predicted probabilities beside that of the hard predictions."""
    return _saved(learn.fitted_report(_index(spark, folder), score_auc=True), "report")


def learn_one_phenotype(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """One phenotype's report; without a name, the trained phenotype with the most examples."""
    index = _index(spark, folder, name)
    chosen = learn.check_name(index, learn.default_phenotype(index) if name is None else name)
    return _saved(learn.fitted_report(index, names=chosen), "report")


def learn_from_saved_features(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job run from the saved text feature store instead of the record tables."""
    t = _tables(spark, folder)
    tuples = store.read_feature_lines(t.feature_lines)
    usable = tuples.where((F.col("patient_id") != store.SENTINEL) & ~F.isnan("value")).distinct()
    index = learn.build_index(usable, t.phenotype_anchors)
    return _saved(learn.fitted_report(index), "report")


def _one_trained(spark: SparkSession, folder: str, name: str | None):
    """The index and the named phenotype, or the trained one with the most examples."""
    index = _index(spark, folder, name)
    return index, learn.default_phenotype(index) if name is None else name


def tune_phenotype_model(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Mean 3-fold AUC of each L2 penalty for one phenotype, with the best one marked.

    A fold without both classes has no AUC and is left out of the mean.
    """
    index, chosen = _one_trained(spark, folder, name)
    rows = model.compare_penalties(model.cross_validate(index, chosen))
    return spark.createDataFrame(
        [(chosen, *r) for r in rows], "phenotype string, reg_param double, mean_auc double, best boolean"
    )


def fold_metrics(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The AUC of every fold and penalty behind the means of the tuning, with the fold's size."""
    index, chosen = _one_trained(spark, folder, name)
    rows = [(chosen, m.reg_param, m.fold, m.rows, m.positives, m.auc) for m in model.cross_validate(index, chosen)]
    return spark.createDataFrame(
        rows, "phenotype string, reg_param double, fold int, rows bigint, positives bigint, auc double"
    )


def cv_predictions(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Hold-out probability and prediction of one phenotype's best cross-validated model."""
    index, chosen = _one_trained(spark, folder, name)
    probability = vector_to_array(F.col("probability"))[1]
    test = index.examples(index.infos[chosen]).where("side = 'test'")
    return model.best_model(index, chosen).transform(test).select(
        F.lit(chosen).alias("phenotype"),
        "patient_id",
        "label",
        probability.alias("probability"),
        F.when(probability > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


# ------------------------------------------------------------ data quality
def drug_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Drug texts differing only in case or surrounding white space, which split one drug into several features."""
    return quality.drug_name_variants(_tables(spark, folder).prescriptions)


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, rows and subjects whose patient has no registration."""
    t = _tables(spark, folder)
    return quality.orphan_records(t.patients, t.admissions, t.diagnostics, t.prescriptions)


def conflicting_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects registered more than once with a different gender or birth-date text."""
    return quality.conflicting_demographics(_tables(spark, folder).patients)


def invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Null, blank, unreadable and valid counts of every date text column."""
    t = _tables(spark, folder)
    return quality.invalid_dates(t.patients, t.admissions)


def top_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 medicines prescribed to the most patients, with their order counts."""
    return quality.top_drugs(_tables(spark, folder).prescriptions)


# ------------------------------------------------------------ approximate
def approx_feature_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched count of patients per feature, exact for small features."""
    t = _tables(spark, folder)
    return approx.approx_feature_patients(feats.named_records(t.patients, t.admissions, t.diagnostics, t.prescriptions))


def approx_cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched cohort size per phenotype, within 2%, exact for small cohorts."""
    t = _tables(spark, folder)
    catalog = _catalog(t)
    # Hardly any catalog has Age or Sex as an anchor, and only these need a join.
    demographic = not catalog.where(F.col("anchor").isin(feats.AGE_FEATURE, feats.SEX_FEATURE)).isEmpty()
    rows = feats.named_records(t.patients, t.admissions, t.diagnostics, t.prescriptions, demographic)
    matches = anchors.anchor_matches(rows, catalog).select("phenotype", "patient_id")
    return approx.approx_cohort_sizes(matches, catalog.select("phenotype").distinct())


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of Age within each phenotype's cohort."""
    t = _tables(spark, folder)
    f = _features(t)
    return approx.approx_age_quantiles(anchors.anchor_cohort(f, _catalog(t)), f)


def approx_top_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Medicines in at least 1% of drug orders, found in one pass with a frequent-items sketch."""
    return approx.approx_top_drugs(records.medication_records(_tables(spark, folder).prescriptions))



# ------------------------------------------------------------ streaming
def _feed(spark: SparkSession, folder: str, name: str):
    """The feed of one table, which is either a single file or a folder of part files."""
    path = table_path(folder, name)
    if fs.is_dir(spark, path):
        return feeds.read_feed(spark, path, name)
    return feeds.read_feed(spark, folder, name, glob=f"{name}.parquet")


def stream_prescription_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the prescription feed and emit each order once, even when a repeat arrives much later."""
    out = run_dir(spark, "prescription-feed")
    return feeds.dedupe_prescriptions(_feed(spark, folder, "prescriptions"), f"{out}/table", f"{out}/checkpoint")


def stream_diagnosis_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the diagnosis feed as upserts into the current table, restartable from its checkpoint."""
    out = run_dir(spark, "diagnosis-feed")
    return feeds.upsert_diagnoses(_feed(spark, folder, "diagnostics"), f"{out}/table", f"{out}/checkpoint")


def stream_cohort_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both feeds and keep each phenotype's cohort with the time each patient first qualified."""
    out = run_dir(spark, "cohort-feed")
    return feeds.cohort_updates(
        _feed(spark, folder, "diagnostics"),
        _feed(spark, folder, "prescriptions"),
        _catalog(_tables(spark, folder)),
        f"{out}/table",
        f"{out}/checkpoint",
    )


def incremental_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both feeds into the tuple store exactly once, restartable without losing or doubling tuples."""
    t = _tables(spark, folder)
    out = run_dir(spark, "feature-feed")
    return feeds.refresh_features(
        _feed(spark, folder, "diagnostics"),
        _feed(spark, folder, "prescriptions"),
        t.patients,
        t.admissions,
        f"{out}/store",
        f"{out}/checkpoint",
    )
