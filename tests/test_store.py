"""The saved store: completion markers, reuse without refresh, and save modes of the text report."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from phenoanchor.operators import cleaning
from phenoanchor.operators.report import write_report_text
from phenoanchor.plans import jobs
from phenoanchor.sources import feature_store as store
from phenoanchor.sources.tables import read_raw
from helpers import bag


def test_refresh_reuses_only_complete_copies(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    # A folder left by a stopped run: files but no completion marker.
    os.makedirs(f"{root}/v99999999999999999999-stopped")
    spark.createDataFrame([("x", "y", 1.0)], store.FEATURE_SCHEMA).write.parquet(f"{root}/v99999999999999999999-stopped/part")
    first = jobs.refresh_feature_store(spark, small_dir, root)
    built = bag(first.collect())
    assert ("x", "y", 1.0) not in built
    versions = sorted(os.listdir(root))
    second = jobs.refresh_feature_store(spark, small_dir, root)
    assert bag(second.collect()) == built
    assert sorted(os.listdir(root)) == versions
    third = jobs.refresh_feature_store(spark, small_dir, root, refresh=True)
    assert bag(third.collect()) == built
    assert len(os.listdir(root)) == len(versions) + 1


def test_report_text_save_mode(spark, tmp_path):
    # A made-up report.
    report = spark.createDataFrame(
        [("Psych", "coefficient", 1, "bottle, glass", 1.5), ("Psych", "metric", None, "AUC", None),
         ("Sepsis ", "empty", None, "Nan", 0.0)],
        "phenotype string, kind string, rank int, name string, value double",
    )
    out = str(tmp_path / "report")
    lines = sorted(r.line for r in write_report_text(report, out).collect())
    assert lines == ["(Psych,AUC,null)", "(Psych,bottle, glass,1.5)", "(Sepsis ,Nan,0.0)"]
    with pytest.raises(AnalysisException):
        write_report_text(report, out)
    assert len(write_report_text(report, out, mode="overwrite").collect()) == 3


def test_merge_in_any_batch_order(spark, small_dir, tmp_path):
    feed = read_raw(spark, small_dir, "diagnostics")
    want = bag(cleaning.latest_versions(feed).collect())
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=3)
    root = str(tmp_path / "current")
    for part in reversed(parts):
        got = cleaning.merge_current_diagnoses(part, root)
    assert bag(got.collect()) == want
    again = cleaning.merge_current_diagnoses(feed, root)
    assert bag(again.collect()) == want
