"""The saved feature store, in Parquet and in the ``patient$feature$value`` text form.

A store location holds versions, one folder each.  A version counts as
complete only once its completion marker exists, and the marker is written
after Spark has committed every file of the version.  A version left by a
stopped run has no marker and is never read.  Nothing is deleted: a rebuild
adds a newer version next to the old ones.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.functions.text import shortest_decimal
from phenoanchor.sources import fs

COMPLETE_MARKER = "_COMPLETE"
SENTINEL = "Nan"
FEATURE_SCHEMA = "patient_id string, feature string, value double"

# A number as Java's Double.parseDouble reads it: decimal digits with an optional
# sign, fraction and exponent, or NaN / Infinity, with surrounding spaces.
_LENIENT_NUMBER = r"^ *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *$"
# A plain decimal with no surrounding white space and no NaN or Infinity.
_STRICT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# ---------------------------------------------------------------- versions
def _new_version_name() -> str:
    # Names sort in creation order: nanoseconds since the epoch, zero-padded.
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_complete(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root``, or None."""
    for name in reversed(fs.list_dirs(spark, root)):
        path = f"{root.rstrip('/')}/{name}"
        if fs.exists(spark, f"{path}/{COMPLETE_MARKER}"):
            return path
    return None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the store and mark it complete."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{_new_version_name()}"
    df.write.parquet(path)
    fs.touch(spark, f"{path}/{COMPLETE_MARKER}")
    return path


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_SCHEMA).parquet(path)


def refresh_store(
    spark: SparkSession, root: str, build, refresh: bool = False
) -> tuple[DataFrame, bool]:
    """Reuse the newest complete store, or build and save one; return (stored rows, built).

    ``build`` is a no-argument function returning the tuples to store.  With
    ``refresh=True`` a new version is always built.
    """
    current = None if refresh else latest_complete(spark, root)
    if current is not None:
        return read_store(spark, current), False
    path = write_version(build(), root)
    return read_store(spark, path), True


# ---------------------------------------------------------------- text form
def _bad_text(column: str):
    return F.col(column).contains("$") | F.col(column).contains("\r") | F.col(column).contains("\n")


def feature_lines(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tuples into (text lines, rejects).

    A tuple whose patient id or feature holds '$', a carriage return or a line
    feed would break the format; it goes unchanged to the rejects.
    """
    bad = F.coalesce(_bad_text("patient_id") | _bad_text("feature"), F.lit(False))
    lines = features.where(~bad).select(
        F.concat_ws("$", F.col("patient_id"), F.col("feature"), shortest_decimal(F.col("value"))).alias("line")
    )
    return lines, features.where(bad)


def write_feature_lines(features: DataFrame, folder: str) -> DataFrame:
    """Write the text store to ``folder``/lines and rejects to ``folder``/rejects; return the lines."""
    spark = features.sparkSession
    lines, rejects = feature_lines(features)
    lines.write.text(f"{folder}/lines")
    rejects.write.parquet(f"{folder}/rejects")
    return spark.read.text(f"{folder}/lines").select(F.col("value").alias("line"))


def read_feature_lines(lines: DataFrame) -> DataFrame:
    """Parse ``patient$feature$value`` lines; a malformed line becomes ('Nan', 'Nan', 0.0).

    Fields after the third are ignored and the first two are not trimmed.
    """
    parts = F.split(F.col("line"), r"\$", -1)
    third = F.try_element_at(parts, F.lit(3))
    good = F.coalesce(third.rlike(_LENIENT_NUMBER), F.lit(False))
    return lines.select(
        F.when(good, F.element_at(parts, 1)).otherwise(F.lit(SENTINEL)).alias("patient_id"),
        F.when(good, F.element_at(parts, 2)).otherwise(F.lit(SENTINEL)).alias("feature"),
        F.when(good, F.trim(third).cast("double")).otherwise(F.lit(0.0)).alias("value"),
    )


def check_feature_lines(lines: DataFrame) -> DataFrame:
    """(line, ok, reason): the first failed check, in order 'fields', 'patient', 'feature', 'value'."""
    parts = F.split(F.col("line"), r"\$", -1)
    first, second, third = (F.element_at(parts, i) for i in (1, 2, 3))
    number = third.cast("double")
    finite = third.rlike(_STRICT_NUMBER) & (F.abs(number) < F.lit(float("inf")))
    reason = (
        F.when(F.size(parts) != 3, F.lit("fields"))
        .when((first == "") | first.rlike(r"^\s|\s$"), F.lit("patient"))
        .when(second == "", F.lit("feature"))
        .when(~finite, F.lit("value"))
    )
    return lines.select("line", reason.isNull().alias("ok"), reason.alias("reason"))


def quarantine_feature_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write well-formed tuples to ``folder``/store and malformed lines to ``folder``/quarantine.

    Returns the per-line verdicts.
    """
    checked = check_feature_lines(lines)
    good = checked.where("ok").select("line")
    read_feature_lines(good).write.parquet(f"{folder}/store")
    checked.where(~F.col("ok")).select("line", "reason").write.parquet(f"{folder}/quarantine")
    return checked


READ_FEATURE_LINES_SQL = r"""
WITH p AS (SELECT string_split(line, '$') AS parts FROM feature_lines),
q AS (SELECT parts, len(parts) >= 3
             AND regexp_matches(parts[3], '^ *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *$') AS good
      FROM p)
SELECT CASE WHEN good THEN parts[1] ELSE 'Nan' END AS patient_id,
       CASE WHEN good THEN parts[2] ELSE 'Nan' END AS feature,
       CASE WHEN good THEN CAST(trim(parts[3]) AS DOUBLE) ELSE 0.0 END AS value
FROM q
"""

QUARANTINE_FEATURE_LINES_SQL = r"""
WITH p AS (SELECT line, string_split(line, '$') AS parts FROM feature_lines),
r AS (
  SELECT line,
         CASE WHEN len(parts) <> 3 THEN 'fields'
              WHEN parts[1] = '' OR regexp_matches(parts[1], '^\s|\s$') THEN 'patient'
              WHEN parts[2] = '' THEN 'feature'
              WHEN NOT (regexp_matches(parts[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                        AND isfinite(TRY_CAST(parts[3] AS DOUBLE))) THEN 'value'
         END AS reason
  FROM p)
SELECT line, reason IS NULL AS ok, reason FROM r
"""


def _write_lines_sql() -> str:
    from phenoanchor.operators.features import FEATURE_UNION_SQL

    return f"""
SELECT patient_id || '$' || feature || '$' || CAST(value AS VARCHAR) AS line
FROM ({FEATURE_UNION_SQL}) f
WHERE NOT (contains(patient_id, '$') OR contains(patient_id, chr(13)) OR contains(patient_id, chr(10))
        OR contains(feature, '$') OR contains(feature, chr(13)) OR contains(feature, chr(10)))
"""


WRITE_FEATURE_LINES_SQL = _write_lines_sql()


def store_drift(saved: DataFrame, built: DataFrame, tasks: int) -> DataFrame:
    """How far a saved tuple store has drifted from a fresh build: counts per status.

    Both sides are reduced to one value per (patient_id, feature), the largest;
    malformed saved lines (the sentinel) are left out.  Status is 'same',
    'value_changed', 'only_saved' or 'only_built'; each row gives the number of
    (patient, feature) pairs and of distinct patients with that status.  The pairs
    are dealt to so many ``tasks``, which bounds what one of them holds.
    """
    none = F.lit(None).cast("double")
    kept = saved.where(F.col("patient_id") != SENTINEL).select("patient_id", "feature", F.col("value").alias("saved"), none.alias("built"))
    both = kept.union(built.select("patient_id", "feature", none, "value")).repartition(tasks, "patient_id", "feature")
    joined = both.groupBy("patient_id", "feature").agg(F.max("saved").alias("saved"), F.max("built").alias("built"))
    status = (
        F.when(F.col("built").isNull(), F.lit("only_saved"))
        .when(F.col("saved").isNull(), F.lit("only_built"))
        .when(F.col("saved").eqNullSafe(F.col("built")), F.lit("same"))
        .otherwise(F.lit("value_changed"))
    )
    return (
        joined.select(status.alias("status"), "patient_id")
        .groupBy("status")
        .agg(F.count("*").cast("bigint").alias("tuples"), F.count_distinct("patient_id").cast("bigint").alias("patients"))
    )


def _drift_sql() -> str:
    from phenoanchor.operators.features import FEATURE_UNION_SQL

    return f"""
WITH s AS (SELECT patient_id, feature, max(value) AS saved FROM ({READ_FEATURE_LINES_SQL}) r
           WHERE patient_id <> 'Nan' GROUP BY patient_id, feature),
b AS (SELECT patient_id, feature, max(value) AS built FROM ({FEATURE_UNION_SQL}) f GROUP BY patient_id, feature),
j AS (SELECT coalesce(s.patient_id, b.patient_id) AS patient_id,
             CASE WHEN b.built IS NULL THEN 'only_saved' WHEN s.saved IS NULL THEN 'only_built'
                  WHEN s.saved IS NOT DISTINCT FROM b.built THEN 'same' ELSE 'value_changed' END AS status
      FROM s FULL OUTER JOIN b ON s.patient_id = b.patient_id AND s.feature = b.feature)
SELECT status, CAST(count(*) AS BIGINT) AS tuples, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
FROM j GROUP BY status
"""


FEATURE_STORE_DRIFT_SQL = _drift_sql()
