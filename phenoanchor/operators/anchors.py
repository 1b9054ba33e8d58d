"""The anchor catalog and the set logic around it: cohorts, hit counts, catalog checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoanchor.operators.features import AGE_FEATURE, FEATURE_UNION_SQL, SEX_FEATURE
from phenoanchor.operators.records import DIAGNOSTIC_RECORDS_SQL, MEDICATION_RECORDS_SQL
from phenoanchor.session import bounded_broadcast

# The catalog is user-edited and small; it is broadcast only below this size.
CATALOG_BROADCAST_ROWS = 1_000_000


def anchor_catalog(phenotype_anchors: DataFrame) -> DataFrame:
    """Distinct (phenotype, anchor) pairs, verbatim; a null anchor reads as ''."""
    return phenotype_anchors.select(
        F.col("phenotype"), F.coalesce(F.col("anchor"), F.lit("")).alias("anchor")
    ).distinct()


def changed_phenotypes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The names whose set of distinct anchors differs between two catalogs, those in only one included."""
    old, new = anchor_catalog(before), anchor_catalog(after)
    return old.exceptAll(new).union(new.exceptAll(old)).select("phenotype").distinct()


class UnknownPhenotypeError(ValueError):
    """Raised when a phenotype name is not in the catalog."""


def phenotype_select(catalog: DataFrame, name: str = "") -> DataFrame:
    """The catalog rows of one phenotype, compared exactly; all rows for ''.

    An unknown non-empty name raises :class:`UnknownPhenotypeError`.
    """
    if name == "":
        return catalog
    chosen = catalog.where(F.col("phenotype") == F.lit(name))
    if chosen.limit(1).count() == 0:
        raise UnknownPhenotypeError(f"phenotype not in the catalog: {name!r}")
    return chosen


def anchor_matches(features: DataFrame, catalog: DataFrame, *more: str) -> DataFrame:
    """(phenotype, anchor, patient_id) for every tuple whose feature equals an anchor exactly, with ``more`` of its columns."""
    cat = bounded_broadcast(catalog.select("phenotype", "anchor"), CATALOG_BROADCAST_ROWS)
    return features.join(cat, features["feature"] == cat["anchor"]).select(
        "phenotype", "anchor", "patient_id", *more
    )


def anchor_cohort(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each phenotype's positive cohort: distinct (phenotype, patient_id) with a matching tuple."""
    return anchor_matches(features, catalog).select("phenotype", "patient_id").distinct()


def phenotype_cohort_counts(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog phenotype: cohort size, number of anchors, and anchors that match any feature."""
    counts = anchor_matches(features, catalog).groupBy("phenotype").agg(
        F.count_distinct("patient_id").alias("patients"), F.count_distinct("anchor").alias("matched")
    )
    listed = catalog.groupBy("phenotype").agg(F.count("*").alias("anchors"))
    return (
        listed.join(counts, "phenotype", "left")
        .select(
            "phenotype",
            F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
            F.col("anchors").cast("bigint"),
            F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched_anchors"),
        )
    )


def cohort_status(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """(phenotype, cohort, examples, status) for every catalog phenotype, counted without building vectors.

    Every patient is an example but those of the cohort that have nothing
    besides the phenotype's anchors: as many matched anchors as features.
    """
    sizes = features.groupBy("patient_id").agg(F.count_distinct("feature").alias("features"))
    matched = anchor_matches(features, catalog).groupBy("phenotype", "patient_id").agg(
        F.count_distinct("anchor").alias("matched")
    )
    counts = matched.join(sizes, "patient_id").groupBy("phenotype").agg(
        F.count("*").alias("cohort"), F.count_if(F.col("matched") == F.col("features")).alias("bare")
    )
    patients = sizes.agg(F.count("*").alias("patients"))
    return (
        catalog.select("phenotype").distinct()
        .join(counts, "phenotype", "left")
        .join(F.broadcast(patients))  # a single row
        .select(
            "phenotype",
            F.coalesce("cohort", F.lit(0)).cast("bigint").alias("cohort"),
            F.coalesce(F.col("patients") - F.col("bare"), F.lit(0)).cast("bigint").alias("examples"),
        )
        .withColumn("status", F.when((F.col("cohort") > 0) & (F.col("examples") > 0), "train").otherwise("empty"))
    )


def anchor_hit_counts(
    features: DataFrame, diag_records: DataFrame, med_records: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Per catalog pair: distinct patients whose features equal the anchor, and raw records equal to it."""
    anchors = bounded_broadcast(catalog.select("anchor").distinct(), CATALOG_BROADCAST_ROWS)
    patients = (
        features.join(anchors, features["feature"] == anchors["anchor"])
        .groupBy("anchor")
        .agg(F.count_distinct("patient_id").alias("patients"))
    )
    texts = diag_records.select(F.col("code").alias("text")).unionByName(
        med_records.select(F.col("medicine").alias("text"))
    )
    records = (
        texts.join(anchors, texts["text"] == anchors["anchor"]).groupBy("anchor").agg(F.count("*").alias("records"))
    )
    return (
        catalog.join(patients, "anchor", "left")
        .join(records, "anchor", "left")
        .select(
            "phenotype",
            "anchor",
            F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        )
    )


def unmatched_anchors(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog pairs matching no feature, with whether an undotted or lower-case form would match."""
    shaped = catalog.select(
        "phenotype",
        "anchor",
        F.replace(F.col("anchor"), F.lit("."), F.lit("")).alias("undotted"),
        F.lower("anchor").alias("lowered"),
    )
    keys = bounded_broadcast(
        shaped.select(F.explode(F.array("anchor", "undotted", "lowered")).alias("key")).distinct(),
        CATALOG_BROADCAST_ROWS,
    )
    found = (
        features.select("feature")
        .join(keys, F.col("feature") == F.col("key"))
        .select("key")
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    found = F.broadcast(found)  # a subset of the broadcast keys

    def hit(column: str, alias: str) -> DataFrame:
        return found.select(F.col("key").alias(column), F.col("hit").alias(alias))

    joined = (
        shaped.join(hit("anchor", "anchor_hit"), "anchor", "left")
        .join(hit("undotted", "undotted_hit"), "undotted", "left")
        .join(hit("lowered", "lower_hit"), "lowered", "left")
    )
    return joined.where(F.col("anchor_hit").isNull()).select(
        "phenotype",
        "anchor",
        (
            (F.col("undotted") != "")
            & (F.col("undotted") != F.col("anchor"))
            & F.coalesce("undotted_hit", F.lit(False))
        ).alias("undotted_match"),
        ((F.col("lowered") != F.col("anchor")) & F.coalesce("lower_hit", F.lit(False))).alias("lower_match"),
    )


def catalog_lint(phenotype_anchors: DataFrame) -> DataFrame:
    """Rows of the raw catalog with likely typing mistakes, and the list of problems found.

    The catalog itself is not changed.
    """
    stripped = F.lower(F.regexp_replace("phenotype", r"^\s+|\s+$", ""))
    twins = (
        phenotype_anchors.select("phenotype")
        .distinct()
        .withColumn("key", stripped)
        .withColumn("twin", F.count("*").over(Window.partitionBy("key")) > 1)
        .select("phenotype", "twin")
    )
    copies = F.count("*").over(Window.partitionBy("phenotype", "anchor"))
    # One row per phenotype name of the catalog.
    rows = phenotype_anchors.join(F.broadcast(twins), "phenotype", "left").withColumn("copies", copies)
    anchor = F.col("anchor")
    checks = [
        (F.col("phenotype").rlike(r"^\s|\s$"), "name_space"),
        (F.col("twin"), "name_case_twin"),
        (anchor.isNull(), "null_anchor"),
        (anchor.isNotNull() & (F.trim(anchor) == ""), "blank_anchor"),
        (anchor != F.lower(anchor), "anchor_upper"),
        (anchor.rlike("^[0-9]+-[0-9]+$"), "anchor_range"),
        (F.col("copies") > 1, "repeated"),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks]),
        lambda p: p.isNotNull(),
    )
    return rows.select("phenotype", "anchor", problems.alias("problems")).where(F.size("problems") > 0)


def cohort_overlap(cohort: DataFrame) -> DataFrame:
    """Pairs of phenotypes a < b sharing patients, with shared, union size and Jaccard index.

    Patients are first grouped by the exact set of phenotypes they belong to,
    so pairs are generated once per distinct set rather than once per patient.
    """
    all_sets = (
        cohort.groupBy("patient_id")
        .agg(F.array_sort(F.collect_set("phenotype")).alias("names"))
        .groupBy("names")
        .agg(F.count("*").alias("patients"))
    )
    sets = all_sets.where(F.size("names") > 1)
    pairs = F.flatten(
        F.transform(
            "names",
            lambda a, i: F.transform(
                F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )
    shared = (
        sets.select(F.explode(pairs).alias("pair"), "patients")
        .groupBy(F.col("pair.a").alias("phenotype_a"), F.col("pair.b").alias("phenotype_b"))
        .agg(F.sum("patients").alias("shared"))
    )
    # Cohort sizes from the same grouped sets, without reading the cohort again.
    sizes = all_sets.select(F.explode("names").alias("phenotype"), "patients").groupBy("phenotype").agg(
        F.sum("patients").alias("size")
    )
    size_a = sizes.select(F.col("phenotype").alias("phenotype_a"), F.col("size").alias("size_a"))
    size_b = sizes.select(F.col("phenotype").alias("phenotype_b"), F.col("size").alias("size_b"))
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        shared.join(size_a, "phenotype_a")
        .join(size_b, "phenotype_b")
        .select(
            "phenotype_a",
            "phenotype_b",
            F.col("shared").cast("bigint"),
            union_size.cast("bigint").alias("union_size"),
            (F.col("shared") / union_size).alias("jaccard"),
        )
    )


def cohort_demographics(cohort: DataFrame, features: DataFrame) -> DataFrame:
    """Cohort patients counted by (phenotype, largest Sex value, Age value); nulls group together."""
    demo = (
        features.where(F.col("feature").isin(AGE_FEATURE, SEX_FEATURE))
        .groupBy("patient_id")
        .agg(
            F.max(F.when(F.col("feature") == SEX_FEATURE, F.col("value"))).alias("sex"),
            F.max(F.when(F.col("feature") == AGE_FEATURE, F.col("value"))).alias("age"),
        )
    )
    return (
        cohort.join(demo, "patient_id", "left")
        .groupBy("phenotype", "sex", "age")
        .agg(F.count("*").cast("bigint").alias("patients"))
    )


ANCHOR_CATALOG_SQL = """
SELECT DISTINCT phenotype, coalesce(anchor, '') AS anchor FROM phenotype_anchors
"""

ANCHOR_COHORT_SQL = f"""
SELECT DISTINCT c.phenotype, f.patient_id
FROM ({FEATURE_UNION_SQL}) f JOIN ({ANCHOR_CATALOG_SQL}) c ON f.feature = c.anchor
"""

PHENOTYPE_COHORT_COUNTS_SQL = f"""
WITH f AS ({FEATURE_UNION_SQL}), c AS ({ANCHOR_CATALOG_SQL}),
m AS (SELECT c.phenotype, c.anchor, f.patient_id FROM f JOIN c ON f.feature = c.anchor)
SELECT p.phenotype,
       CAST((SELECT count(DISTINCT patient_id) FROM m WHERE m.phenotype = p.phenotype) AS BIGINT) AS patients,
       CAST((SELECT count(*) FROM c WHERE c.phenotype = p.phenotype) AS BIGINT) AS anchors,
       CAST((SELECT count(DISTINCT anchor) FROM m WHERE m.phenotype = p.phenotype) AS BIGINT) AS matched_anchors
FROM (SELECT DISTINCT phenotype FROM c) p
"""

ANCHOR_HIT_COUNTS_SQL = f"""
WITH f AS ({FEATURE_UNION_SQL}), c AS ({ANCHOR_CATALOG_SQL}),
t AS (SELECT code AS text FROM ({DIAGNOSTIC_RECORDS_SQL}) d UNION ALL SELECT medicine FROM ({MEDICATION_RECORDS_SQL}) m)
SELECT c.phenotype, c.anchor,
       CAST((SELECT count(DISTINCT patient_id) FROM f WHERE f.feature = c.anchor) AS BIGINT) AS patients,
       CAST((SELECT count(*) FROM t WHERE t.text = c.anchor) AS BIGINT) AS records
FROM c
"""

UNMATCHED_ANCHORS_SQL = f"""
WITH names AS (SELECT DISTINCT feature FROM ({FEATURE_UNION_SQL}) f), c AS ({ANCHOR_CATALOG_SQL})
SELECT c.phenotype, c.anchor,
       (replace(c.anchor, '.', '') <> '' AND replace(c.anchor, '.', '') <> c.anchor
        AND replace(c.anchor, '.', '') IN (SELECT feature FROM names)) AS undotted_match,
       (lower(c.anchor) <> c.anchor AND lower(c.anchor) IN (SELECT feature FROM names)) AS lower_match
FROM c WHERE c.anchor NOT IN (SELECT feature FROM names)
"""

CATALOG_LINT_SQL = r"""
WITH r AS (
  SELECT phenotype, anchor,
         regexp_matches(phenotype, '^\s|\s$') AS name_space,
         (SELECT count(DISTINCT q.phenotype) FROM phenotype_anchors q
           WHERE lower(regexp_replace(q.phenotype, '^\s+|\s+$', '', 'g'))
               = lower(regexp_replace(p.phenotype, '^\s+|\s+$', '', 'g'))) > 1 AS name_case_twin,
         anchor IS NULL AS null_anchor,
         coalesce(anchor IS NOT NULL AND trim(anchor) = '', false) AS blank_anchor,
         coalesce(anchor <> lower(anchor), false) AS anchor_upper,
         coalesce(regexp_full_match(anchor, '[0-9]+-[0-9]+'), false) AS anchor_range,
         count(*) OVER (PARTITION BY phenotype, anchor) > 1 AS repeated
  FROM phenotype_anchors p
)
SELECT phenotype, anchor,
       list_filter([CASE WHEN name_space THEN 'name_space' END, CASE WHEN name_case_twin THEN 'name_case_twin' END,
                    CASE WHEN null_anchor THEN 'null_anchor' END, CASE WHEN blank_anchor THEN 'blank_anchor' END,
                    CASE WHEN anchor_upper THEN 'anchor_upper' END, CASE WHEN anchor_range THEN 'anchor_range' END,
                    CASE WHEN repeated THEN 'repeated' END], lambda x: x IS NOT NULL) AS problems
FROM r
WHERE name_space OR name_case_twin OR null_anchor OR blank_anchor OR anchor_upper OR anchor_range OR repeated
"""

COHORT_OVERLAP_SQL = f"""
WITH c AS ({ANCHOR_COHORT_SQL}),
s AS (SELECT phenotype, count(*) AS size FROM c GROUP BY phenotype),
p AS (SELECT a.phenotype AS phenotype_a, b.phenotype AS phenotype_b, count(*) AS shared
      FROM c a JOIN c b ON a.patient_id = b.patient_id AND a.phenotype < b.phenotype GROUP BY 1, 2)
SELECT p.phenotype_a, p.phenotype_b, CAST(p.shared AS BIGINT) AS shared,
       CAST(sa.size + sb.size - p.shared AS BIGINT) AS union_size,
       p.shared / (sa.size + sb.size - p.shared) AS jaccard
FROM p JOIN s sa ON sa.phenotype = p.phenotype_a JOIN s sb ON sb.phenotype = p.phenotype_b
"""

COHORT_DEMOGRAPHICS_SQL = f"""
WITH f AS ({FEATURE_UNION_SQL}), c AS ({ANCHOR_COHORT_SQL}),
d AS (SELECT patient_id, max(CASE WHEN feature = 'Sex' THEN value END) AS sex,
             max(CASE WHEN feature = 'Age' THEN value END) AS age
      FROM f WHERE feature IN ('Age', 'Sex') GROUP BY patient_id)
SELECT c.phenotype, d.sex, d.age, CAST(count(*) AS BIGINT) AS patients
FROM c LEFT JOIN d USING (patient_id) GROUP BY 1, 2, 3
"""
