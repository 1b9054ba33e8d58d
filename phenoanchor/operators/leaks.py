"""Features that survive censoring but extend a code anchor, such as child codes of an anchor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.operators.anchors import CATALOG_BROADCAST_ROWS, FEATURE_UNION_SQL, ANCHOR_CATALOG_SQL
from phenoanchor.session import bounded_broadcast


def anchor_prefix_leaks(
    features: DataFrame, catalog: DataFrame, cohort: DataFrame, names: DataFrame, phenotypes: list[str]
) -> DataFrame:
    """Per learnable phenotype and code anchor, its vocabulary features that start with the anchor.

    ``names`` holds the distinct feature names.  The prefix test is an
    equi-join: each name is cut to every anchor length that occurs (a handful),
    and the cut is joined to the anchors, so no name is compared with every
    anchor.  ``patients`` counts patients having the feature, ``positives``
    those of them in the phenotype's cohort.
    """
    spark = features.sparkSession
    codes = catalog.where(
        F.col("phenotype").isin(phenotypes) & (F.col("anchor") != "") & ~F.col("anchor").rlike("[. -]")
    ).withColumn("n", F.length("anchor"))
    lengths = sorted({int(r["n"]) for r in codes.select("n").distinct().collect()})
    if not lengths:
        return spark.createDataFrame(
            [], "phenotype string, anchor string, feature string, patients bigint, positives bigint"
        )
    cut = names.select("feature", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("n")).where(
        F.length("feature") > F.col("n")
    )
    cut = cut.withColumn("prefix", F.substring("feature", F.lit(1), F.col("n")))
    hits = cut.join(
        bounded_broadcast(codes, CATALOG_BROADCAST_ROWS), (cut["prefix"] == codes["anchor"]) & (cut["n"] == codes["n"])
    ).select("phenotype", "anchor", "feature")
    # A feature that is itself an anchor of the phenotype is censored, so not in its vocabulary.
    censored = catalog.select("phenotype", F.col("anchor").alias("feature"))
    leaks = hits.join(bounded_broadcast(censored, CATALOG_BROADCAST_ROWS), ["phenotype", "feature"], "left_anti")
    leak_names = bounded_broadcast(leaks.select("feature").distinct())
    holders = features.join(leak_names, "feature").select("feature", "patient_id").distinct()
    in_cohort = cohort.withColumn("positive", F.lit(1))
    counted = (
        leaks.join(holders, "feature")
        .join(in_cohort, ["phenotype", "patient_id"], "left")
        .groupBy("phenotype", "anchor", "feature")
        .agg(
            F.count("*").cast("bigint").alias("patients"),
            F.coalesce(F.sum("positive"), F.lit(0)).cast("bigint").alias("positives"),
        )
    )
    return counted


ANCHOR_PREFIX_LEAKS_SQL = f"""
WITH f AS ({FEATURE_UNION_SQL}), c AS ({ANCHOR_CATALOG_SQL}),
co AS (SELECT DISTINCT c.phenotype, f.patient_id FROM f JOIN c ON f.feature = c.anchor),
ph AS (SELECT DISTINCT phenotype FROM co),
names AS (SELECT DISTINCT feature FROM f),
leak AS (
  SELECT c.phenotype, c.anchor, n.feature
  FROM c JOIN ph USING (phenotype) JOIN names n ON starts_with(n.feature, c.anchor) AND length(n.feature) > length(c.anchor)
  WHERE c.anchor <> '' AND NOT regexp_matches(c.anchor, '[. -]')
    AND NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.phenotype = c.phenotype AND c2.anchor = n.feature)
),
holders AS (SELECT DISTINCT feature, patient_id FROM f)
SELECT l.phenotype, l.anchor, l.feature, CAST(count(*) AS BIGINT) AS patients,
       CAST(count(co.patient_id) AS BIGINT) AS positives
FROM leak l JOIN holders h ON h.feature = l.feature
LEFT JOIN co ON co.phenotype = l.phenotype AND co.patient_id = h.patient_id
GROUP BY 1, 2, 3
"""
