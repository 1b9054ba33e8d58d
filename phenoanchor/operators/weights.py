"""Weight tables: the smoothed log-ratio weights, top-k ranking and naming by vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


TOP_K = 20


def smoothed_log_ratio_weights(counts: DataFrame) -> DataFrame:
    """weight = round(ln((pos_with + 1) / (pos + 2)) - ln((neg_with + 1) / (neg + 2)), 6).

    ``counts`` has (phenotype, gid, feature_id, feature, pos, neg, pos_with,
    neg_with) over training-side patients for every vocabulary feature.
    """
    weight = F.round(
        F.log((F.col("pos_with") + 1.0) / (F.col("pos") + 2.0))
        - F.log((F.col("neg_with") + 1.0) / (F.col("neg") + 2.0)),
        6,
    )
    return counts.select("phenotype", "feature_id", "feature", weight.alias("weight"))


def top_coefficients(weights: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest signed weights per phenotype; ties go to the higher feature id.

    Catalyst turns the rank filter into a per-partition group limit before the
    shuffle, so each task forwards at most k rows per phenotype.
    """
    order = Window.partitionBy("phenotype").orderBy(F.desc("weight"), F.desc("feature_id"))
    return (
        weights.select("phenotype", "feature_id", "weight", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= k)
        .select("phenotype", F.col("rank").cast("int"), F.col("feature_id").cast("int"), "weight")
    )


def coefficient_names(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each weight's name from its phenotype's vocabulary; 'Nan' for an unknown id."""
    names = vocabulary.select("phenotype", "feature_id", F.col("feature").alias("_name"))
    return (
        weights.join(names, ["phenotype", "feature_id"], "left")
        .withColumn("name", F.coalesce("_name", F.lit("Nan")))
        .drop("_name")
    )


def feature_shares(counts: DataFrame) -> DataFrame:
    """(phenotype, feature_id, pos_share, neg_share): share of training positives and negatives having it."""
    return counts.select(
        "phenotype",
        "feature_id",
        F.try_divide(F.col("pos_with"), F.col("pos")).cast("double").alias("pos_share"),
        F.try_divide(F.col("neg_with"), F.col("neg")).cast("double").alias("neg_share"),
    )

def _weight_ctes() -> str:
    from phenoanchor.operators.index import LABELED_CTES

    return f"""{LABELED_CTES},
tr AS (SELECT * FROM sp WHERE side = 'train'),
tot AS (SELECT phenotype, sum(label) AS pos, sum(1 - label) AS neg FROM tr GROUP BY phenotype),
hv AS (SELECT e.phenotype, e.feature_id, sum(t.label) AS pos_with, sum(1 - t.label) AS neg_with
       FROM ent e JOIN tr t USING (phenotype, patient_id) GROUP BY e.phenotype, e.feature_id),
w AS (SELECT v.phenotype, v.feature_id, v.feature,
             round(ln((coalesce(hv.pos_with, 0) + 1.0) / (coalesce(tot.pos, 0) + 2.0))
                   - ln((coalesce(hv.neg_with, 0) + 1.0) / (coalesce(tot.neg, 0) + 2.0)), 6) AS weight
      FROM voc v LEFT JOIN tot USING (phenotype) LEFT JOIN hv USING (phenotype, feature_id)),
tk AS (SELECT phenotype, CAST(rn AS INTEGER) AS rank, feature_id, weight FROM (
         SELECT *, row_number() OVER (PARTITION BY phenotype ORDER BY weight DESC, feature_id DESC) AS rn FROM w) r
       WHERE rn <= {TOP_K})"""


WEIGHT_CTES = _weight_ctes()
SMOOTHED_LOG_RATIO_WEIGHTS_SQL = f"WITH {WEIGHT_CTES} SELECT phenotype, feature_id, feature, weight FROM w"
TOP_COEFFICIENTS_SQL = f"WITH {WEIGHT_CTES} SELECT phenotype, rank, feature_id, weight FROM tk"
COEFFICIENT_NAMES_SQL = f"""WITH {WEIGHT_CTES}
SELECT w.phenotype, w.feature_id, coalesce(voc.feature, 'Nan') AS name, w.weight
FROM w LEFT JOIN voc USING (phenotype, feature_id)"""
