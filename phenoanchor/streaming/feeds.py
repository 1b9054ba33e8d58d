"""Structured Streaming jobs over the diagnosis and prescription feeds.

Feeds are folders of Parquet files read in arrival order.  Every query keeps
its progress and state in a checkpoint folder, so a stopped query restarts
where it left off: file sinks and the versioned tables commit each
micro-batch once, and replaying a batch after a failure rewrites the same
result.  Late rows are accepted whenever they arrive; no watermark drops them,
so the state grows with the number of distinct keys.  It is kept in RocksDB, on
the executors' disks, unless the session names another state store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.operators import anchors, cleaning, features as feats
from phenoanchor.session import bounded_broadcast
from phenoanchor.sources import feature_store as store
from phenoanchor.sources import fs
from phenoanchor.sources.tables import RAW_SCHEMAS


def read_feed(spark: SparkSession, folder: str, name: str, glob: str | None = None, max_files: int | None = None):
    """A streaming DataFrame over the Parquet files of one feed, oldest files first."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("latestFirst", False)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    chosen = spark.conf.get(STATE_STORE, None)
    if chosen is None:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        # A query keeps the settings that it starts with.
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ dedupe
def dedupe_prescriptions(feed: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Emit each prescription ``row_id`` once, at its first delivery, into a Parquet folder.

    The state of seen row ids lives in the checkpoint, so a repeat arriving
    in a later run is still dropped.
    """
    spark = feed.sparkSession
    _run(spark, feed.dropDuplicates(["row_id"]).writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(RAW_SCHEMAS["prescriptions"]).parquet(out)


# ------------------------------------------------------------------ upserts
# Deltas are folded into a new snapshot after this many micro-batches.
COMPACT_EVERY = 8


def _complete(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(sequence number, path) of complete folders named ``<prefix><seq>-<tag>`` under ``root``."""
    out = []
    for name in fs.list_dirs(spark, root):
        if name.startswith(prefix) and fs.exists(spark, f"{root}/{name}/{store.COMPLETE_MARKER}"):
            out.append((int(name[len(prefix):].split("-")[0]), f"{root}/{name}"))
    return sorted(out)


def _write_complete(df: DataFrame, path: str) -> None:
    df.write.parquet(path)
    fs.touch(df.sparkSession, f"{path}/{store.COMPLETE_MARKER}")


def _current_parts(spark: SparkSession, root: str) -> list[str]:
    """The newest snapshot under ``root`` and every later delta."""
    snapshots = _complete(spark, root, "snapshot-")
    covered = snapshots[-1][0] if snapshots else -1
    return [p for _, p in snapshots[-1:]] + [p for seq, p in _complete(spark, root, "delta-") if seq > covered]


def current_diagnoses_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current table: the newest snapshot merged with every later delta, latest version per row_id."""
    parts = _current_parts(spark, table_root)
    if not parts:
        return spark.createDataFrame([], RAW_SCHEMAS["diagnostics"])
    rows = spark.read.schema(RAW_SCHEMAS["diagnostics"]).parquet(*parts)
    return cleaning.latest_versions(rows)


def upsert_diagnoses(feed: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Merge the diagnosis feed into the current table by ``row_id``, one micro-batch at a time.

    Each micro-batch appends a delta holding its latest version of every row
    (cost grows with the batch, not the table); a version replaces the stored
    one only when its ``loaded_at`` is later, because readers keep the latest
    version over the newest snapshot and later deltas.  Every
    ``COMPACT_EVERY`` batches the deltas are folded into a new snapshot.  A
    replayed batch writes an identical delta, which changes nothing.
    """
    spark = feed.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        tag = uuid.uuid4().hex[:8]
        _write_complete(cleaning.latest_versions(batch), f"{table_root}/delta-{batch_id:012d}-{tag}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            snapshot = current_diagnoses_table(spark, table_root)
            _write_complete(snapshot, f"{table_root}/snapshot-{batch_id:012d}-{tag}")

    _run(spark, feed.writeStream.foreachBatch(merge), checkpoint)
    return current_diagnoses_table(spark, table_root)


# ------------------------------------------------------------------ cohorts
def _feed_texts(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    codes = diagnoses.select(
        F.col("subject_id").cast("string").alias("patient_id"),
        F.lower(F.coalesce("icd9_code", F.lit(""))).alias("text"),
        "loaded_at",
        F.lit("code").alias("family"),
    )
    drugs = prescriptions.select(
        F.col("subject_id").cast("string").alias("patient_id"),
        F.lower(F.coalesce("drug", F.lit(""))).alias("text"),
        "loaded_at",
        F.lit("drug").alias("family"),
    )
    return codes.unionByName(drugs)


COHORT_SCHEMA = "phenotype string, patient_id string, first_seen timestamp, rows bigint"


def _newest_cohort(spark: SparkSession, table_root: str) -> DataFrame:
    """COHORT_SCHEMA and ``batch``: for each pair the row of its last micro-batch."""
    schema = COHORT_SCHEMA + ", batch bigint"
    parts = _current_parts(spark, table_root)
    rows = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
    newest = F.max(F.struct("batch", "first_seen", "rows")).alias("newest")
    found = rows.groupBy("phenotype", "patient_id").agg(newest)
    return found.select("phenotype", "patient_id", "newest.first_seen", "newest.rows", "newest.batch")


def current_cohort_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current (phenotype, patient_id, first_seen, rows) that :func:`cohort_updates` keeps under ``table_root``."""
    return _newest_cohort(spark, table_root).drop("batch")


def cohort_updates(
    diagnoses: DataFrame, prescriptions: DataFrame, catalog: DataFrame, table_root: str, checkpoint: str
) -> DataFrame:
    """Keep (phenotype, patient_id, first_seen, rows) current as qualifying feed rows arrive.

    A stream-static join with the (small, broadcast) catalog finds qualifying
    rows; a streaming aggregation keeps the earliest ``loaded_at`` and the row
    count per pair, so a late row can move ``first_seen`` earlier.  Each
    micro-batch writes only the pairs that it changed, with their new totals; every
    ``COMPACT_EVERY`` batches these are folded into a snapshot.  A replayed
    batch writes the same totals again, so no row counts twice.
    """
    spark = diagnoses.sparkSession
    hits = _feed_texts(diagnoses, prescriptions).join(
        bounded_broadcast(catalog, anchors.CATALOG_BROADCAST_ROWS), F.col("text") == F.col("anchor")
    )
    state = hits.groupBy("phenotype", "patient_id").agg(
        F.min("loaded_at").alias("first_seen"), F.count("*").cast("bigint").alias("rows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        tag = uuid.uuid4().hex[:8]
        changed = batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        _write_complete(changed, f"{table_root}/delta-{batch_id:012d}-{tag}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            _write_complete(_newest_cohort(spark, table_root), f"{table_root}/snapshot-{batch_id:012d}-{tag}")

    _run(spark, state.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return current_cohort_table(spark, table_root)


# ------------------------------------------------------------------ features
def refresh_features(
    diagnoses: DataFrame,
    prescriptions: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    store_root: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the tuple store current from the two feeds, exactly once across restarts.

    Code and drug tuples are deduplicated per family by streaming state and
    appended by a file sink, which commits each micro-batch once.  Age and Sex
    tuples come from the patient and admission tables.  The result equals the
    batch-built store over everything read so far.
    """
    spark = diagnoses.sparkSession
    tuples = (
        _feed_texts(diagnoses, prescriptions)
        .select("family", "patient_id", F.col("text").alias("feature"))
        .dropDuplicates(["family", "patient_id", "feature"])
    )
    stream_out = f"{store_root}/records"
    _run(spark, tuples.writeStream.format("parquet").option("path", stream_out).outputMode("append"), checkpoint)
    demo_root = f"{store_root}/demographics"
    # Patients and admissions may have grown since the last run.
    demo, _ = store.refresh_store(
        spark, demo_root, lambda: feats.demographic_features(patients, admissions), refresh=True
    )
    coded = spark.read.schema("family string, patient_id string, feature string").parquet(stream_out)
    return feats.feature_union(coded.withColumn("value", F.lit(1.0)), demo)


STREAM_COHORT_UPDATES_SQL = f"""
WITH c AS ({anchors.ANCHOR_CATALOG_SQL}),
t AS (SELECT CAST(subject_id AS VARCHAR) AS patient_id, lower(coalesce(icd9_code, '')) AS text, loaded_at FROM diagnostics
      UNION ALL
      SELECT CAST(subject_id AS VARCHAR), lower(coalesce(drug, '')), loaded_at FROM prescriptions)
SELECT c.phenotype, t.patient_id, timezone('UTC', min(t.loaded_at)) AS first_seen, CAST(count(*) AS BIGINT) AS rows
FROM t JOIN c ON t.text = c.anchor GROUP BY c.phenotype, t.patient_id
"""
