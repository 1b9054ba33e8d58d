"""Forecast of later onsets: who will first show an anchor in a later stay, by the codes and drugs of the first one?"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.functions.hashing import split_side
from phenoanchor.functions.vectors import stored_vectors, vector_struct
from phenoanchor.operators.anchors import anchor_matches
from phenoanchor.operators.evaluate import score_auc
from phenoanchor.operators.index import VOCABULARY_BROADCAST_ROWS, number_in_order
from phenoanchor.operators.model import ROWS_PER_PARTITION, default_parallelism, estimator
from phenoanchor.plans.learn import REGULARIZED
from phenoanchor.session import bounded_broadcast, materialize, run_dir

SETTINGS = replace(REGULARIZED, fit_intercept=True)
FORECAST_SCHEMA = "phenotype string, patient_id string, label double, probability double"


def first_stays(days: DataFrame, catalog: DataFrame, seed: int = 42) -> DataFrame:
    """(patient_id, known, train, present, later, features): what each patient's earliest day tells and what came after.

    ``days`` is (patient_id, feature, day, last_day).  ``known`` patients have later days, and ``train`` marks
    those of them to learn from.  ``present`` and ``later`` list the phenotypes with onset on the earliest day and
    after it.  ``features`` is an ML vector of ones over the names that occur on earliest days.
    """
    spans = days.groupBy("patient_id").agg(F.min("day").alias("start"), F.max("last_day").alias("end"))
    onsets = anchor_matches(days, catalog, "day").groupBy("phenotype", "patient_id").agg(F.min("day").alias("onset"))
    # At most one entry a phenotype.
    onsets = onsets.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct("phenotype", "onset"))).alias("onsets"))
    known = F.col("end") > F.col("start")
    none = F.array().cast("array<string>")
    patients = spans.join(onsets, "patient_id", "left").select(
        "patient_id",
        "start",
        known.alias("known"),
        (known & (split_side(F.col("patient_id"), seed) == "train")).alias("train"),
        F.coalesce(F.filter("onsets", lambda o: o["onset"] == F.col("start"))["phenotype"], none).alias("present"),
        F.coalesce(F.filter("onsets", lambda o: o["onset"] > F.col("start"))["phenotype"], none).alias("later"),
    )
    facts = ["patient_id", "known", "train", "present", "later"]
    first = materialize(patients.join(days, "patient_id").where("day = start").select(*facts, "feature"), "first-stays")
    names = materialize(number_in_order(first.select("feature").distinct(), "feature", "gid"), "first-stay-names")
    ids = first.join(bounded_broadcast(names, VOCABULARY_BROADCAST_ROWS), "feature").groupBy(*facts).agg(
        F.sort_array(F.collect_list("gid")).alias("gids")
    )
    ones = F.transform("gids", lambda g: F.lit(1.0))
    return stored_vectors(ids.select(*facts, vector_struct(names.count(), F.col("gids"), ones).alias("features")), "features", "first-stay-vectors")


def learnable(stays: DataFrame) -> dict[str, int]:
    """The number of training patients of every phenotype that has both labels among them."""
    train = stays.where("train")
    total = train.count()
    marks = F.concat(
        F.transform("present", lambda p: F.struct(p.alias("phenotype"), F.lit(0).alias("label"))),
        F.transform("later", lambda p: F.struct(p.alias("phenotype"), F.lit(1).alias("label"))),
    )
    counts = train.select(F.inline(marks)).groupBy("phenotype").agg(
        F.count_if(F.col("label") == 0).alias("left_out"), F.count_if(F.col("label") == 1).alias("positives")
    )
    # One row a phenotype.
    return {r.phenotype: total - r.left_out for r in counts.collect() if 0 < r.positives < total - r.left_out}


def forecast_onset(days: DataFrame, catalog: DataFrame, seed: int = 42) -> DataFrame:
    """(phenotype, patient_id, label, probability) of every patient that a phenotype's model did not learn from.

    One penalised model with an intercept is fitted for each phenotype, on patients without an anchor on their earliest day.
    ``label`` is 1.0 for onset on a later day, 0.0 for later days without, and null for patients without later
    days.  A phenotype whose training patients lack a label gives no rows.  When a fit fails, the others are
    finished first; then an error names those that failed.
    """
    spark = days.sparkSession
    stays = first_stays(days, catalog, seed)
    sizes = learnable(stays)
    root = run_dir(spark, "forecasts")

    def run(case: tuple[int, str]) -> str | None:
        number, name = case
        label = F.array_contains("later", name).cast("double")
        rows = stays.where(~F.array_contains("present", name)).withColumn("label", F.when(F.col("known"), label))
        parts = -(-sizes[name] // ROWS_PER_PARTITION)
        try:
            model = estimator(SETTINGS).fit(rows.where("train").select("label", "features").coalesce(parts))
            scored = model.transform(rows.where("not train").select("patient_id", "label", "features"))
            probability = vector_to_array("probability")[1].alias("probability")
            scored.select(F.lit(name).alias("phenotype"), "patient_id", "label", probability).write.parquet(f"{root}/{number}")
        except Exception as exc:  # named below, after the other phenotypes
            return f"{name}: {exc}"

    if not sizes:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    with ThreadPoolExecutor(max_workers=min(default_parallelism(spark), len(sizes))) as pool:
        failed = [f for f in pool.map(run, enumerate(sorted(sizes))) if f]
    if failed:
        raise RuntimeError(f"no forecast, because the fit failed: {failed}")
    return spark.read.schema(FORECAST_SCHEMA).parquet(*[f"{root}/{n}" for n in range(len(sizes))])


def forecast_auc(forecasts: DataFrame) -> DataFrame:
    """(phenotype, auc) over the labelled patients; null where they lack a label."""
    return score_auc(forecasts.where("label is not null"), "probability")
