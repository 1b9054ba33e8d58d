"""Split, class balance, scoring with a weight table and areas under the ROC curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoanchor.operators.index import PhenotypeIndex, PhenotypeInfo
from phenoanchor.session import bounded_broadcast, materialize

# Exact AUC splits each phenotype's distinct scores into this many score ranges,
# so the running sums run per range and no task holds a whole phenotype.
AUC_RANGES = 1024
RANGE_ROWS = 4096
# The approximate AUC groups scores into at least this many bins of about equal size.
APPROX_AUC_BINS = 2000
# Weights of all phenotypes are broadcast up to this size.
WEIGHT_BROADCAST_BYTES = 100_000_000


def train_test_split(labeled: DataFrame) -> DataFrame:
    """(phenotype, patient_id, label, side) for every labelled example (rows with or without vectors)."""
    return labeled.select("phenotype", "patient_id", "label", "side")


def class_balance(labeled: DataFrame) -> DataFrame:
    """Positives and negatives on each side of the split, per phenotype."""

    def n(side: str, label: float):
        return F.sum(((F.col("side") == side) & (F.col("label") == label)).cast("long")).alias(
            f"{side}_{'pos' if label else 'neg'}"
        )

    return labeled.groupBy("phenotype").agg(n("train", 1.0), n("train", 0.0), n("test", 1.0), n("test", 0.0))


def _weights_by_feature(index: PhenotypeIndex, weights: DataFrame, infos: list[PhenotypeInfo]) -> DataFrame:
    """(gid, w0, w1, ...): one row per feature with its weight in each phenotype of ``infos``.

    A feature without a weight counts as 0; an anchor of the phenotype is null.
    ``weights`` names a feature by its ``feature_id`` in the phenotype's own
    vocabulary; its global id is that plus the number of anchors before it.
    """
    numbers = index.spark.createDataFrame(
        [(i.name, n, [a - k for k, a in enumerate(i.anchor_ids)]) for n, i in enumerate(infos)],
        "phenotype string, number int, shifts array<int>",
    )
    before = F.size(F.filter("shifts", lambda a: a <= F.col("feature_id")))
    # One row per phenotype.
    wide = (
        weights.select("phenotype", "feature_id", "weight")
        .join(F.broadcast(numbers), "phenotype")
        .select("number", "weight", (F.col("feature_id") + before).alias("gid"))
        .groupBy("gid")
        .pivot("number", list(range(len(infos))))
        .agg(F.first("weight"))
    )
    columns = [
        F.when(~F.col("gid").isin(i.anchor_ids), F.coalesce(F.col(str(n)), F.lit(0.0))).alias(f"w{n}")
        for n, i in enumerate(infos)
    ]
    return materialize(index.vocabulary.select("gid").join(wide, "gid", "left").select("gid", *columns), "feature-weights")


def score_patients(
    index: PhenotypeIndex,
    weights: DataFrame,
    names: list[str] | None = None,
    side: str | None = None,
    patients: DataFrame | None = None,
) -> DataFrame:
    """(phenotype, patient_id, label, margin) with any (phenotype, feature_id, weight) table, smoothed or fitted.

    The margin is the sum of weight * value.  Each feature of a patient is read
    once and adds to the sums of all phenotypes; a patient that has only
    anchors of a phenotype gets no row for it.  ``side`` keeps 'train' or 'test' patients only,
    and ``patients`` are the rows of the index to score, all by default.
    """
    infos = index.learnable(names)
    if not infos:
        return index.spark.createDataFrame([], "phenotype string, patient_id string, label double, margin double")
    by_feature = _weights_by_feature(index, weights, infos)
    patients = index.patients if patients is None else patients
    if side is not None:
        patients = patients.where(F.col("side") == side)
    entries = patients.select(
        "patient_id", "positives", F.inline(F.arrays_zip(F.col("gids").alias("gid"), F.col("values").alias("value")))
    )
    sums = (
        entries.join(bounded_broadcast(by_feature, WEIGHT_BROADCAST_BYTES // (8 * len(infos))), "gid")
        .groupBy("patient_id", "positives")
        .agg(*[F.sum(F.col(f"w{n}") * F.col("value")).alias(f"m{n}") for n in range(len(infos))])
    )
    margins = F.array(
        *[F.struct(F.lit(i.name).alias("phenotype"), F.col(f"m{n}").alias("margin")) for n, i in enumerate(infos)]
    )
    return (
        sums.select("patient_id", "positives", F.inline(margins))
        .where(F.col("margin").isNotNull())
        .select("phenotype", "patient_id", F.array_contains("positives", F.col("phenotype")).cast("double").alias("label"), "margin")
    )


def logistic_predict(index: PhenotypeIndex, weights: DataFrame) -> DataFrame:
    """Score the hold-out side with any (phenotype, feature_id, weight) table.

    The margin is rounded to 6 places; probability = 1 / (1 + e^-margin);
    prediction = 1.0 when the margin is above 0.
    """
    scored = score_patients(index, weights, side="test").withColumn("margin", F.round("margin", 6))
    return scored.select(
        "*",
        (1.0 / (1.0 + F.exp(-F.col("margin")))).alias("probability"),
        F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def hard_auc(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """(phenotype, test_rows, positives, auc_hard) with auc_hard = (TPR + TNR) / 2."""
    pos = F.col("label") == 1.0
    hit = F.col(prediction) == 1.0
    counts = scored.groupBy("phenotype").agg(
        F.count("*").alias("test_rows"),
        F.sum(pos.cast("long")).alias("positives"),
        F.sum((pos & hit).cast("long")).alias("tp"),
        F.sum((~pos & ~hit).cast("long")).alias("tn"),
    )
    negatives = F.col("test_rows") - F.col("positives")
    auc = F.when(
        (F.col("positives") > 0) & (negatives > 0),
        (F.col("tp") / F.col("positives") + F.col("tn") / negatives) / 2.0,
    )
    return counts.select(
        "phenotype",
        F.col("test_rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        auc.alias("auc_hard"),
    )


def class_counts(scored: DataFrame, score: str) -> DataFrame:
    return scored.groupBy("phenotype", F.col(score).alias("score")).agg(
        F.sum((F.col("label") == 1.0).cast("long")).alias("pos"),
        F.sum((F.col("label") != 1.0).cast("long")).alias("neg"),
    )


def _bucketed(counts: DataFrame, rows: DataFrame, bins: int) -> DataFrame:
    """Attach a score-range number to each distinct score, from approximate per-phenotype
    quantiles of ``rows`` (one row per scored example, column ``score``).

    The range number is the count of bounds below the score, found by a binary
    search over the sorted bounds unrolled into one compiled step per bit.
    """
    if bins <= 1:
        return counts.withColumn("bucket", F.lit(0))
    n = bins - 1
    fractions = [i / bins for i in range(1, bins)]
    bounds = rows.groupBy("phenotype").agg(F.percentile_approx("score", fractions, 10_000).alias("bounds"))
    # One row of bounds per phenotype.
    out = counts.join(F.broadcast(bounds), "phenotype").withColumn("bucket", F.lit(0))
    step = 1 << (n.bit_length() - 1)
    while step:
        candidate = F.col("bucket") + step
        below = (candidate <= n) & (F.try_element_at("bounds", candidate) < F.col("score"))
        out = out.withColumn("bucket", F.when(below, candidate).otherwise(F.col("bucket")))
        step >>= 1
    return out.drop("bounds")


def _auc_from_pairs(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    return totals.join(pairs, "phenotype", "left").select(
        "phenotype",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def ranked_scores(counts: DataFrame) -> DataFrame:
    """(phenotype, score, pos, neg, neg_below) from the positives and negatives of every distinct score.

    The running count of negatives below each score is the sum of a per-range
    offset (over at most ``AUC_RANGES`` ranges) and a running sum within the range.
    """
    # Enough ranges that each holds a few thousand distinct scores at most.
    ranges = max(1, min(AUC_RANGES, counts.count() // RANGE_ROWS))
    ranged = _bucketed(counts, counts, ranges)
    per_range = ranged.groupBy("phenotype", "bucket").agg(F.sum("neg").alias("range_neg"))
    before = per_range.select(
        "phenotype",
        "bucket",
        F.coalesce(
            F.sum("range_neg").over(
                Window.partitionBy("phenotype").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("neg_before_range"),
    )
    within = Window.partitionBy("phenotype", "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(before, ["phenotype", "bucket"]).select(
        "phenotype",
        "score",
        "pos",
        "neg",
        (F.col("neg_before_range") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("neg_below"),
    )


def score_auc(scored: DataFrame, score: str = "margin") -> DataFrame:
    """Exact (phenotype, auc) of a score: P(positive above negative) + half of P(tie).

    Rows are first reduced to one per distinct score.
    """
    counts = class_counts(scored, score)
    pairs = ranked_scores(counts).groupBy("phenotype").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("U")
    )
    totals = counts.groupBy("phenotype").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return _auc_from_pairs(pairs, totals)


def approx_score_auc(scored: DataFrame, score: str = "margin", bins: int = APPROX_AUC_BINS) -> DataFrame:
    """(phenotype, auc_est) from scores grouped into about-equal bins; pairs within a bin count half."""
    counts = class_counts(scored, score)
    rows = scored.select("phenotype", F.col(score).alias("score"))
    binned = _bucketed(counts, rows, bins).groupBy("phenotype", "bucket").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    before = F.coalesce(
        F.sum("neg").over(Window.partitionBy("phenotype").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    pairs = (
        binned.select("phenotype", "pos", "neg", before.alias("neg_below"))
        .groupBy("phenotype")
        .agg(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("U"))
    )
    totals = counts.groupBy("phenotype").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return _auc_from_pairs(pairs, totals).withColumnRenamed("auc", "auc_est")


def roc_auc(scored: DataFrame) -> DataFrame:
    """(phenotype, test_rows, positives, auc_hard, auc_score) per phenotype."""
    return hard_auc(scored).join(
        score_auc(scored, "margin").withColumnRenamed("auc", "auc_score"), "phenotype"
    )


def _scored_ctes() -> str:
    from phenoanchor.operators.weights import WEIGHT_CTES

    return f"""{WEIGHT_CTES},
pr AS (SELECT t.phenotype, t.patient_id, t.label, round(sum(coalesce(w.weight, 0) * e.value), 6) AS margin
       FROM sp t JOIN ent e USING (phenotype, patient_id) LEFT JOIN w USING (phenotype, feature_id)
       WHERE t.side = 'test' GROUP BY t.phenotype, t.patient_id, t.label),
pd AS (SELECT phenotype, patient_id, label, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
              CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM pr),
ha AS (SELECT phenotype, CAST(count(*) AS BIGINT) AS test_rows, CAST(sum(label) AS BIGINT) AS positives,
              CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
                (sum(label * prediction) / sum(label) + sum((1 - label) * (1 - prediction)) / sum(1 - label)) / 2 END
                AS auc_hard
       FROM pd GROUP BY phenotype),
sa AS (SELECT a.phenotype,
              sum(CASE WHEN a.margin > b.margin THEN 1.0 WHEN a.margin = b.margin THEN 0.5 ELSE 0.0 END) AS u
       FROM pd a JOIN pd b ON a.phenotype = b.phenotype AND a.label = 1 AND b.label = 0 GROUP BY a.phenotype)"""


SCORED_CTES = _scored_ctes()

def _split_sql() -> str:
    from phenoanchor.operators.index import LABELED_CTES

    return f"WITH {LABELED_CTES} SELECT phenotype, patient_id, label, side FROM sp"


def _balance_sql() -> str:
    from phenoanchor.operators.index import LABELED_CTES

    return f"""WITH {LABELED_CTES}
SELECT phenotype,
       CAST(sum(CASE WHEN side = 'train' AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS train_pos,
       CAST(sum(CASE WHEN side = 'train' AND label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS train_neg,
       CAST(sum(CASE WHEN side = 'test' AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS test_pos,
       CAST(sum(CASE WHEN side = 'test' AND label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS test_neg
FROM sp GROUP BY phenotype"""


TRAIN_TEST_SPLIT_SQL = _split_sql()
CLASS_BALANCE_SQL = _balance_sql()
LOGISTIC_PREDICT_SQL = f"WITH {SCORED_CTES} SELECT phenotype, patient_id, label, margin, probability, prediction FROM pd"
ROC_AUC_SQL = f"""WITH {SCORED_CTES}
SELECT ha.phenotype, ha.test_rows, ha.positives, ha.auc_hard,
       CASE WHEN ha.positives > 0 AND ha.test_rows > ha.positives
            THEN coalesce(sa.u, 0) / (ha.positives * (ha.test_rows - ha.positives)) END AS auc_score
FROM ha LEFT JOIN sa USING (phenotype)"""
