"""Looser ways to match code anchors, to size what exact matching misses.

A prefix or a range of codes is looked up by equality: a code is listed under each of
its own prefixes, and a range is cut into the fewest prefixes that cover it, so
'400-599' becomes '4' and '5'.  No code is compared with every anchor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoanchor.operators.anchors import ANCHOR_CATALOG_SQL, ANCHOR_COHORT_SQL, anchor_cohort
from phenoanchor.operators.records import DIAGNOSTIC_RECORDS_SQL
from phenoanchor.session import bounded_broadcast

# Digits after at most one letter, with at most one dot between digits.
CODE_ANCHOR = r"^[A-Za-z]?[0-9]+([.][0-9]+)?\z"
RANGE_ANCHOR = r"^([0-9]+)-([0-9]+)\z"
RULES = ("exact", "dotless", "prefix", "range", "any")


def range_prefixes(first: str, last: str) -> list[str]:
    """The fewest prefixes of all numbers from ``first`` to ``last``, written with equally many digits."""
    digits, low, end = len(first), int(first), int(last) + 1
    found = []
    while low < end:
        free = 0
        while free < digits and low % 10 ** (free + 1) == 0 and low + 10 ** (free + 1) <= end:
            free += 1
        found.append(str(low).zfill(digits)[: digits - free])
        low += 10**free
    return found


def anchor_prefixes(catalog: DataFrame) -> DataFrame:
    """(phenotype, prefix, digits) of code anchors, whose ``digits`` are null, and of ranges of that many digits."""
    codes = catalog.where(F.col("anchor").rlike(CODE_ANCHOR)).select(
        "phenotype", F.replace("anchor", F.lit("."), F.lit("")).alias("prefix"), F.lit(None).cast("int").alias("digits")
    )
    ends = [F.regexp_extract("anchor", RANGE_ANCHOR, i) for i in (1, 2)]
    ranges = catalog.where(F.col("anchor").rlike(RANGE_ANCHOR) & (F.length(ends[0]) == F.length(ends[1])))
    cut = F.udf(range_prefixes, "array<string>", useArrow=False)
    return codes.unionByName(
        ranges.select("phenotype", F.explode(cut(*ends)).alias("prefix"), F.length(ends[0]).alias("digits"))
    )


def matching_codes(codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """(phenotype, code, dotless, prefix, range): which rules join a code without dots to some anchor."""
    anchors = anchor_prefixes(catalog)
    longest = anchors.agg(F.max(F.length("prefix"))).first()[0] or 0
    lengths = F.sequence(F.lit(0), F.least(F.length("code"), F.lit(longest)))
    listed = codes.select("code", F.explode(lengths).alias("length")).withColumn("prefix", F.expr("left(code, length)"))
    is_code = F.col("digits").isNull()
    in_range = F.expr("length(code) >= digits and left(code, digits) rlike '^[0-9]*$'")
    return (
        listed.join(bounded_broadcast(anchors), "prefix")
        .groupBy("phenotype", "code")
        .agg(
            F.max(is_code & (F.col("length") == F.length("code"))).alias("dotless"),
            F.max(is_code).alias("prefix"),
            F.max(~is_code & in_range).alias("range"),
        )
        .where("prefix or range")
    )


def anchor_match_variants(features: DataFrame, diag_records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Patients of each phenotype by exact, dot-insensitive, prefix, range and any matching of its code anchors.

    Looser rules apply to diagnosis codes only and add to the exact cohort.  Dots are
    ignored in codes and anchors; case and white space are not.
    """
    pairs = diag_records.select("patient_id", F.replace("code", F.lit("."), F.lit("")).alias("code")).distinct()
    matches = matching_codes(pairs.select("code").distinct(), catalog)
    found = pairs.join(bounded_broadcast(matches), "code").select(
        "phenotype", "patient_id", F.lit(False).alias("exact"), "dotless", "prefix", "range", F.lit(True).alias("any")
    )
    cohort = anchor_cohort(features, catalog).select("phenotype", "patient_id", *[F.lit(True).alias(r) for r in RULES])
    patients = found.unionByName(cohort).groupBy("phenotype", "patient_id").agg(*[F.max(r).alias(r) for r in RULES])
    counts = patients.groupBy("phenotype").agg(*[F.count_if(r).alias(f"{r}_patients") for r in RULES])
    return catalog.select("phenotype").distinct().join(counts, "phenotype", "left").na.fill(0)


ANCHOR_MATCH_VARIANTS_SQL = f"""
WITH c AS ({ANCHOR_CATALOG_SQL}),
d AS (SELECT DISTINCT patient_id, replace(code, '.', '') AS code FROM ({DIAGNOSTIC_RECORDS_SQL}) r),
k AS (SELECT phenotype, replace(anchor, '.', '') AS a FROM c WHERE regexp_full_match(anchor, '[A-Za-z]?[0-9]+([.][0-9]+)?')),
g AS (SELECT phenotype, split_part(anchor, '-', 1) AS lo, split_part(anchor, '-', 2) AS hi FROM c
      WHERE regexp_full_match(anchor, '[0-9]+-[0-9]+') AND length(split_part(anchor, '-', 1)) = length(split_part(anchor, '-', 2))),
m AS (SELECT phenotype, patient_id, true AS exact, true AS dotless, true AS prefix, true AS range FROM ({ANCHOR_COHORT_SQL}) e
      UNION ALL SELECT k.phenotype, d.patient_id, false, d.code = k.a, true, false FROM d JOIN k ON starts_with(d.code, k.a)
      UNION ALL SELECT g.phenotype, d.patient_id, false, false, false, true FROM d JOIN g
        ON regexp_full_match(left(d.code, length(g.lo)), '[0-9]+') AND length(d.code) >= length(g.lo)
           AND left(d.code, length(g.lo)) BETWEEN g.lo AND g.hi)
SELECT n.phenotype, count(DISTINCT patient_id) FILTER (exact) AS exact_patients,
       count(DISTINCT patient_id) FILTER (dotless) AS dotless_patients,
       count(DISTINCT patient_id) FILTER (prefix) AS prefix_patients,
       count(DISTINCT patient_id) FILTER (range) AS range_patients, count(DISTINCT patient_id) AS any_patients
FROM (SELECT DISTINCT phenotype FROM c) n LEFT JOIN m USING (phenotype) GROUP BY n.phenotype
"""
