"""The whole phenotyping job: index once, fit per phenotype, report the strongest predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.operators import evaluate, weights
from phenoanchor.operators.anchors import UnknownPhenotypeError, anchor_catalog
from phenoanchor.operators.index import PhenotypeIndex
from phenoanchor.operators.model import FitResult, FitSettings, fit_all, top_ids
from phenoanchor.operators.report import METRIC_NAME, SCORE_METRIC_NAME, report_rows
from phenoanchor.session import materialize, run_dir

# Penalised fits are reported to this tolerance.
REGULARIZED = FitSettings(reg_param=0.1, tol=1e-10, max_iter=1000)


def build_index(
    features: DataFrame, phenotype_anchors: DataFrame, seed: int = 42, stored: bool = False
) -> PhenotypeIndex:
    """Index a tuple table against the catalog (the tuples are written once first, unless they are ``stored``)."""
    catalog = anchor_catalog(phenotype_anchors).cache()
    return PhenotypeIndex(features if stored else materialize(features, "features"), catalog, seed)


def check_name(index: PhenotypeIndex, name: str) -> list[str] | None:
    """Phenotypes selected by ``name``: all for '', else exactly that name, which must exist."""
    if name == "":
        return None
    if name not in index.infos:
        raise UnknownPhenotypeError(f"phenotype not in the catalog: {name!r}")
    return [name]


def named_top(index: PhenotypeIndex, rows: list[tuple[str, int, int, float]]) -> DataFrame:
    """(phenotype, rank, name, weight) of the largest weights (phenotype, rank, gid, weight), named by the vocabulary."""
    top = index.spark.createDataFrame(rows, "phenotype string, rank int, gid int, weight double")
    # At most k rows per phenotype.
    return index.vocabulary.join(F.broadcast(top), "gid").select(
        "phenotype", "rank", F.col("feature").alias("name"), "weight"
    )


def fitted_report(
    index: PhenotypeIndex,
    settings: FitSettings | None = None,
    names: list[str] | None = None,
    k: int = weights.TOP_K,
    parallelism: int | None = None,
    score_auc: bool = False,
) -> DataFrame:
    """The report: per trained phenotype its top-k fitted weights and hard hold-out AUC.

    With ``score_auc`` a second metric row has the AUC of the predicted
    probabilities, from the same fit and patients.
    """
    top, scored = [], {}
    root = run_dir(index.spark, "hold-out-scores")

    def keep_top(result: FitResult) -> None:
        info = index.infos[result.name]
        top.extend((result.name, rank, index.global_id(info, local), w) for rank, local, w in top_ids(result.weights, k))
        if score_auc:
            path = f"{root}/{index.names().index(result.name)}"
            result.scores.select(F.lit(result.name).alias("phenotype"), "label", "probability").write.parquet(path)
            scored[result.name] = path

    results = fit_all(index, settings or FitSettings(), names, parallelism, keep_top)
    hard = index.spark.createDataFrame([(r.name, r.auc_hard) for r in results], "phenotype string, auc double")
    metrics = {METRIC_NAME: hard}
    if score_auc:
        schema = "phenotype string, label double, probability double"
        scores = index.spark.read.schema(schema).parquet(*scored.values()) if scored else index.spark.createDataFrame([], schema)
        metrics[SCORE_METRIC_NAME] = evaluate.score_auc(scores, "probability")
    status = index.status_rows()
    if names is not None:
        status = status.where(F.col("phenotype").isin(names))
    return report_rows(status, named_top(index, top), metrics)


def naive_report(index: PhenotypeIndex, k: int = weights.TOP_K) -> DataFrame:
    """The report with smoothed log-ratio weights in place of a fitted model."""
    # Ranking, naming and scoring all read the weights, so they are written once.
    w = materialize(weights.smoothed_log_ratio_weights(index.training_counts()), "weights")
    named = weights.coefficient_names(weights.top_coefficients(w, k), w)
    scored = evaluate.logistic_predict(index, w)
    metrics = evaluate.hard_auc(scored).select("phenotype", F.col("auc_hard").alias("auc"))
    return report_rows(index.status_rows(), named.select("phenotype", "rank", "name", "weight"), {METRIC_NAME: metrics})


def default_phenotype(index: PhenotypeIndex) -> str:
    """The trained phenotype with the most examples (ties by name), for single-phenotype runs."""
    trained = [i for i in index.infos.values() if i.status == "train"]
    if not trained:
        raise UnknownPhenotypeError("no phenotype has a non-empty cohort")
    return min(trained, key=lambda i: (-i.examples, i.name.encode("utf-8"))).name


def _report_sql() -> str:
    from phenoanchor.operators.evaluate import SCORED_CTES

    return f"""WITH {SCORED_CTES}
SELECT tk.phenotype, 'coefficient' AS kind, tk.rank, coalesce(voc.feature, 'Nan') AS name, tk.weight AS value
FROM tk JOIN st USING (phenotype) LEFT JOIN voc USING (phenotype, feature_id) WHERE st.status = 'train'
UNION ALL
SELECT st.phenotype, 'metric', CAST(NULL AS INTEGER), 'AUC', ha.auc_hard
FROM st LEFT JOIN ha USING (phenotype) WHERE st.status = 'train'
UNION ALL
SELECT phenotype, 'empty', CAST(NULL AS INTEGER), 'Nan', 0.0 FROM st WHERE status = 'empty'"""


NAIVE_WEIGHT_REPORT_SQL = _report_sql()
REPORT_TEXT_EXPORT_SQL = f"""
SELECT '(' || phenotype || ',' || name || ',' || coalesce(CAST(value AS VARCHAR), 'null') || ')' AS line
FROM ({NAIVE_WEIGHT_REPORT_SQL}) r"""
