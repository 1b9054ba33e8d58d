"""Streaming jobs: feeds split into arrival batches, a stop and restart, and late repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import bag
from phenoanchor.operators import anchors, cleaning, features
from phenoanchor.sources.tables import read_raw
from phenoanchor.streaming import feeds


def _land(df, folder: str, parts: int) -> list[str]:
    """Write a feed as ``parts`` files in loaded_at order; return the file folders in order."""
    ordered = df.withColumn("_bucket", F.ntile(parts).over(Window.orderBy("loaded_at", "row_id")))
    paths = []
    for b in range(1, parts + 1):
        path = f"{folder}/batch-{b:03d}"
        ordered.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_dir(tmp_path, name):
    d = tmp_path / name
    d.mkdir()
    return str(d)


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return {n: read_raw(spark, small_dir, n) for n in ("patients", "admissions", "diagnostics", "prescriptions", "phenotype_anchors")}


def _stage(spark, batches, landing, upto):
    """Copy the first ``upto`` batches into the landing folder (one sub-folder file each)."""
    for i, path in enumerate(batches[:upto]):
        target = f"{landing}/part-{i:03d}.parquet"
        if not os.path.exists(target):
            files = [f for f in os.listdir(path) if f.endswith(".parquet")]
            os.link(f"{path}/{files[0]}", target)


def test_prescription_dedupe_survives_restart(spark, raw, tmp_path):
    feed = raw["prescriptions"]
    batches = _land(feed.unionByName(feed.limit(50)), str(tmp_path / "src"), 4)
    landing = _feed_dir(tmp_path, "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _stage(spark, batches, landing, 2)
    feeds.dedupe_prescriptions(feeds.read_feed(spark, landing, "prescriptions", max_files=1), out, ck)
    _stage(spark, batches, landing, 4)
    got = feeds.dedupe_prescriptions(feeds.read_feed(spark, landing, "prescriptions", max_files=1), out, ck)
    assert bag(got.collect()) == bag(cleaning.dedupe_prescriptions(feed).collect())


def test_diagnosis_upsert_survives_restart(spark, raw, tmp_path):
    feed = raw["diagnostics"]
    batches = _land(feed, str(tmp_path / "src"), 3)
    landing = _feed_dir(tmp_path, "landing")
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _stage(spark, batches, landing, 1)
    feeds.upsert_diagnoses(feeds.read_feed(spark, landing, "diagnostics", max_files=1), table, ck)
    _stage(spark, batches, landing, 3)
    got = feeds.upsert_diagnoses(feeds.read_feed(spark, landing, "diagnostics", max_files=1), table, ck)
    assert bag(got.collect()) == bag(cleaning.latest_versions(feed).collect())


def test_cohort_updates_survive_restart_and_replay(spark, raw, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "COMPACT_EVERY", 2)
    catalog = anchors.anchor_catalog(raw["phenotype_anchors"])
    d_batches = _land(raw["diagnostics"], str(tmp_path / "d"), 3)
    p_batches = _land(raw["prescriptions"], str(tmp_path / "p"), 3)
    d_land, p_land = _feed_dir(tmp_path, "dl"), _feed_dir(tmp_path, "pl")
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _stage(spark, d_batches, d_land, 2)
    _stage(spark, p_batches, p_land, 1)

    def run():
        return feeds.cohort_updates(
            feeds.read_feed(spark, d_land, "diagnostics", max_files=1),
            feeds.read_feed(spark, p_land, "prescriptions", max_files=1),
            catalog,
            table,
            ck,
        )

    run()
    _stage(spark, d_batches, d_land, 3)
    _stage(spark, p_batches, p_land, 3)
    got = run()
    tuples = features.build_features(raw["patients"], raw["admissions"], raw["diagnostics"], raw["prescriptions"])
    want_pairs = {tuple(r) for r in anchors.anchor_cohort(tuples, catalog).collect()}
    assert {(r.phenotype, r.patient_id) for r in got.collect()} == want_pairs
    assert any(name.startswith("snapshot-") for name in os.listdir(table))

    texts = raw["diagnostics"].select("subject_id", F.col("icd9_code").alias("text"), "loaded_at").union(
        raw["prescriptions"].select("subject_id", "drug", "loaded_at")
    )
    hits = texts.join(catalog, F.lower(F.coalesce("text", F.lit(""))) == F.col("anchor"))
    want = hits.groupBy("phenotype", F.col("subject_id").cast("string").alias("patient_id")).agg(
        F.min("loaded_at").alias("first_seen"), F.count("*").alias("rows")
    )
    want = bag(want.collect())
    assert bag(got.collect()) == want
    # Without the note that it was done, the last micro-batch runs again, as after a failure.
    last = max(int(name) for name in os.listdir(f"{ck}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{ck}/commits/{name}")
    assert bag(run().collect()) == want
    assert sum(name.startswith(f"delta-{last:012d}-") for name in os.listdir(table)) == 2


def test_incremental_feature_refresh_survives_restart(spark, raw, tmp_path):
    d_batches = _land(raw["diagnostics"], str(tmp_path / "d"), 3)
    p_batches = _land(raw["prescriptions"], str(tmp_path / "p"), 3)
    d_land, p_land = _feed_dir(tmp_path, "dl"), _feed_dir(tmp_path, "pl")
    root, ck = str(tmp_path / "store"), str(tmp_path / "ck")

    def run():
        return feeds.refresh_features(
            feeds.read_feed(spark, d_land, "diagnostics", max_files=1),
            feeds.read_feed(spark, p_land, "prescriptions", max_files=1),
            raw["patients"],
            raw["admissions"],
            root,
            ck,
        )

    _stage(spark, d_batches, d_land, 1)
    _stage(spark, p_batches, p_land, 2)
    run()
    _stage(spark, d_batches, d_land, 3)
    _stage(spark, p_batches, p_land, 3)
    got = run()
    want = features.build_features(raw["patients"], raw["admissions"], raw["diagnostics"], raw["prescriptions"])
    assert bag(got.collect()) == bag(want.collect())


def test_diagnosis_upsert_with_compaction(spark, raw, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "COMPACT_EVERY", 2)
    feed = raw["diagnostics"]
    batches = _land(feed, str(tmp_path / "src"), 5)
    landing = _feed_dir(tmp_path, "landing")
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    _stage(spark, batches, landing, 3)
    feeds.upsert_diagnoses(feeds.read_feed(spark, landing, "diagnostics", max_files=1), table, ck)
    _stage(spark, batches, landing, 5)
    got = feeds.upsert_diagnoses(feeds.read_feed(spark, landing, "diagnostics", max_files=1), table, ck)
    assert any(name.startswith("snapshot-") for name in os.listdir(table))
    assert bag(got.collect()) == bag(cleaning.latest_versions(feed).collect())
