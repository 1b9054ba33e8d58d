"""Logistic regression per phenotype with ``pyspark.ml``.

Each fit is a distributed L-BFGS run over that phenotype's training rows, which
MLlib caches itself.  Phenotypes are independent, so several fits run at once from a small
thread pool; Spark schedules their jobs side by side.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoanchor.functions.hashing import fold_of
from phenoanchor.operators.index import PhenotypeIndex, PhenotypeInfo
from phenoanchor.session import run_dir

log = logging.getLogger(__name__)

WEIGHT_SCHEMA = "phenotype string, feature_id int, weight double"
# Training rows per partition: each L-BFGS pass is one Spark job, so small
# phenotypes use few tasks and large ones spread over many.
ROWS_PER_PARTITION = 100_000


@dataclass
class FitSettings:
    """Model settings; the defaults are the job's: no intercept, no penalty, scaled features."""

    reg_param: float = 0.0
    fit_intercept: bool = False
    max_iter: int = 100
    tol: float = 1e-4
    standardization: bool = True
    #: Which patients to learn from, by a condition on ``patient_id``.  None: the training side, and the other judges the model.
    learn_from: Column | None = None
    #: Whether to score the hold-out side.
    judge: bool = True


@dataclass
class FitResult:
    name: str
    weights: np.ndarray | None
    intercept: float
    auc_hard: float | None
    error: str | None = None
    #: (label, probability, prediction) of the hold-out side, not yet computed.
    scores: DataFrame | None = None


def estimator(settings: FitSettings) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="binomial",
        fitIntercept=settings.fit_intercept,
        regParam=settings.reg_param,
        elasticNetParam=0.0,
        standardization=settings.standardization,
        maxIter=settings.max_iter,
        tol=settings.tol,
    )


def _hard_auc(scored: DataFrame) -> float | None:
    row = scored.agg(
        F.sum((F.col("label") == 1.0).cast("long")).alias("p"),
        F.sum((F.col("label") != 1.0).cast("long")).alias("n"),
        F.sum(((F.col("label") == 1.0) & (F.col("prediction") == 1.0)).cast("long")).alias("tp"),
        F.sum(((F.col("label") != 1.0) & (F.col("prediction") != 1.0)).cast("long")).alias("tn"),
    ).first()
    p, n = row["p"] or 0, row["n"] or 0
    if p == 0 or n == 0:
        return None
    return (row["tp"] / p + row["tn"] / n) / 2.0


def fit_one(index: PhenotypeIndex, info: PhenotypeInfo, settings: FitSettings) -> FitResult:
    """Fit one phenotype on its training side and score its hold-out side, if ``settings`` ask for it and leave one.

    The hard prediction is 1 when the probability exceeds 0.5.  An empty
    training side gives the all-zero model.
    """
    examples = index.examples(info)
    if settings.learn_from is None:
        known = examples.where("side = 'train'")
        rows = info.positives("train") + info.negatives("train", index.n_by_side["train"])
    else:
        known = examples.where(settings.learn_from)
        rows = known.count()
    parts = max(1, -(-rows // ROWS_PER_PARTITION))
    if rows == 0:
        weights, intercept, model = np.zeros(info.size), 0.0, None
    else:
        model = estimator(settings).fit(known.select("label", "features").coalesce(parts))
        # The anchors' columns are empty and not part of the phenotype's vocabulary.
        weights = np.delete(model.coefficients.toArray(), info.anchor_ids)
        intercept = float(model.intercept)
    if settings.learn_from is not None or not settings.judge:
        return FitResult(info.name, weights, intercept, None)
    test = examples.where("side = 'test'")
    if model is None:
        scored = test.select("label", F.lit(0.5).alias("probability"), F.lit(0.0).alias("prediction"))
    else:
        probability = vector_to_array(F.col("probability"))[1]
        scored = model.transform(test.select("label", "features")).select(
            "label", probability.alias("probability"), F.when(probability > 0.5, 1.0).otherwise(0.0).alias("prediction")
        )
    return FitResult(info.name, weights, intercept, _hard_auc(scored), scores=scored)


def default_parallelism(spark, rows: int = 0) -> int:
    """Concurrent fits over so many ``rows`` each: one per core, or fewer when each has many tasks; between 2 and 16.

    A fit keeps its rows in memory, so together they have three tasks a core at most, or are two.
    """
    cores, parts = spark.sparkContext.defaultParallelism, max(1, -(-rows // ROWS_PER_PARTITION))
    return max(2, min(16, cores, 3 * cores // parts))


def fit_all(
    index: PhenotypeIndex,
    settings: FitSettings,
    names: list[str] | None = None,
    parallelism: int | None = None,
    then: Callable[[FitResult], object] = lambda result: None,
) -> list[FitResult]:
    """Fit every phenotype with status 'train'; a failing phenotype is logged and has an ``error``.

    ``then`` gets each good result as soon as it is there.  The weights are
    dropped after it, so the driver holds those of the running fits only.
    """
    index.build_vectors()
    infos = [i for i in index.learnable(names) if i.status == "train"]
    parallelism = parallelism or default_parallelism(index.spark, index.n_by_side["train"])

    def run(info: PhenotypeInfo) -> FitResult:
        try:
            result = fit_one(index, info, settings)
            then(result)
            result.weights = result.scores = None
            return result
        except Exception as exc:  # keep the other phenotypes going
            log.warning("fit failed for phenotype %r: %s", info.name, exc)
            return FitResult(info.name, None, 0.0, None, error=str(exc))

    with index.vectors_at_hand(), ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(infos) or 1))) as pool:
        return list(pool.map(run, infos))


def fitted_weights(index: PhenotypeIndex, settings: FitSettings, names: list[str] | None = None) -> DataFrame:
    """(phenotype, feature_id, weight) of every trained phenotype, or of those in ``names``, each written as soon as it is fitted.

    When a fit fails, the others are finished first; then an error names those that failed.
    """
    root = run_dir(index.spark, "weights")
    numbers = {name: n for n, name in enumerate(index.names())}

    def write(result: FitResult) -> None:
        weight_table(index.spark, [result]).write.parquet(f"{root}/{numbers[result.name]}")

    results = fit_all(index, replace(settings, judge=False), names, then=write)
    if failed := [r.name for r in results if r.error is not None]:
        raise RuntimeError(f"no weights, because the fit failed: {failed}")
    if not results:
        return index.spark.createDataFrame([], WEIGHT_SCHEMA)
    return index.spark.read.schema(WEIGHT_SCHEMA).parquet(*[f"{root}/{numbers[r.name]}" for r in results])


def weight_table(spark, results: list[FitResult], rows_per_partition: int = 1_000_000) -> DataFrame:
    """(phenotype, feature_id, weight) rows for every fitted phenotype's vocabulary.

    The fitted weight vectors already sit on the driver (MLlib returns them
    there); they are shipped once as a broadcast variable, and the rows are
    generated in parallel from a range, so the table never passes through the
    driver row by row.
    """
    if failed := [r.name for r in results if r.error is not None]:
        raise RuntimeError(f"no weights, because the fit failed: {failed}")
    if not results:
        return spark.createDataFrame([], WEIGHT_SCHEMA)
    names = [r.name for r in results]
    sizes = np.array([len(r.weights) for r in results], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    total = int(starts[-1])
    shipped = spark.sparkContext.broadcast(
        (names, starts, np.concatenate([r.weights.astype(np.float64) for r in results]))
    )

    def expand(batches):
        names_, starts_, flat = shipped.value
        for batch in batches:
            ids = batch["id"].to_numpy()
            which = np.searchsorted(starts_, ids, side="right") - 1
            yield pd.DataFrame(
                {
                    "phenotype": np.asarray(names_, dtype=object)[which],
                    "feature_id": (ids - starts_[which]).astype(np.int32),
                    "weight": flat[ids],
                }
            )

    parts = max(1, -(-total // rows_per_partition))
    return spark.range(0, total, numPartitions=parts).mapInPandas(expand, WEIGHT_SCHEMA)


def top_ids(weights: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(rank, feature_id, weight) of the k largest signed weights; ties go to the higher id."""
    ids = np.arange(len(weights))
    order = np.lexsort((-ids, -weights))[:k]
    return [(rank + 1, int(ids[i]), float(weights[i])) for rank, i in enumerate(order)]


# ------------------------------------------------------------------ tuning
REG_GRID = (0.1, 0.01, 0.001)


@dataclass
class FoldMetric:
    """How well the model of one penalty, fitted on the other folds, ranks the patients of one fold."""

    reg_param: float
    fold: int
    rows: int
    positives: int
    auc: float | None


def _penalised(reg_param: float) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="label", fitIntercept=True, elasticNetParam=0.0, regParam=reg_param
    )


def _training_side(index: PhenotypeIndex, name: str) -> DataFrame:
    if index.infos[name].status != "train":
        raise ValueError(f"phenotype {name!r} has no cohort to learn from")
    return index.examples(index.infos[name]).where("side = 'train'")


def cross_validate(
    index: PhenotypeIndex, name: str, folds: int = 3, grid: tuple[float, ...] = REG_GRID, seed: int = 42
) -> list[FoldMetric]:
    """The AUC of every penalty and fold for one phenotype, from fits with an intercept.

    Folds come from a seeded hash of the patient id.  A fold without both classes
    has no ROC curve, so its AUC is None.  Where the other folds lack a class, there is
    nothing to tell patients apart by and the AUC is 0.5.  An empty cohort is an error.
    """
    train = (
        _training_side(index, name)
        .select("label", "features", fold_of(F.col("patient_id"), folds, seed).alias("fold"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    area = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )

    def fit(case: tuple[float, int]) -> FoldMetric:
        reg_param, fold = case
        rows, positives = sizes.get(fold, (0, 0))
        auc = None
        if 0 < positives < rows:
            auc = 0.5
            others = [size for f, size in sizes.items() if f != fold]
            if 0 < sum(p for _, p in others) < sum(n for n, _ in others):
                fitted = _penalised(reg_param).fit(train.where(F.col("fold") != fold))
                auc = area.evaluate(fitted.transform(train.where(F.col("fold") == fold)))
        return FoldMetric(reg_param, fold, rows, positives, auc)

    try:
        counts = train.groupBy("fold").agg(F.count("*").alias("rows"), F.sum("label").cast("int").alias("positives"))
        sizes = {r["fold"]: (r["rows"], r["positives"]) for r in counts.collect()}
        with ThreadPoolExecutor(max_workers=len(grid)) as pool:
            return list(pool.map(fit, [(r, f) for r in grid for f in range(folds)]))
    finally:
        train.unpersist()


def compare_penalties(metrics: list[FoldMetric]) -> list[tuple[float, float | None, bool]]:
    """(reg_param, mean_auc, best) for each penalty, the smallest first.

    Folds without an AUC are left out of the mean; it is None when no fold has
    one.  The highest mean is best, the smallest penalty on ties.
    """
    means = []
    for reg_param in sorted({m.reg_param for m in metrics}):
        known = [m.auc for m in metrics if m.reg_param == reg_param and m.auc is not None]
        means.append((reg_param, sum(known) / len(known) if known else None))
    best = max(means, key=lambda m: (-1.0 if m[1] is None else m[1], -m[0]))
    return [(*m, m is best) for m in means]


def best_model(index: PhenotypeIndex, name: str, **options) -> LogisticRegressionModel:
    """The model of the best penalty of :func:`cross_validate`, fitted on the whole training side."""
    reg_param = next(r for r, _, best in compare_penalties(cross_validate(index, name, **options)) if best)
    return _penalised(reg_param).fit(_training_side(index, name).select("label", "features"))
