"""Jobs on tables stored as folders of part files, from CSV extracts and from a saved store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import bag
from phenoanchor.operators import model
from phenoanchor.operators.anchors import UnknownPhenotypeError
from phenoanchor.plans import jobs
from phenoanchor.sources.tables import RAW_SCHEMAS, read_raw
from phenoanchor.sources.views import view_name_for


@pytest.fixture(scope="module")
def folders(spark, small_dir, tmp_path_factory):
    """The small tables again, each as a folder of three part files, and as CSV."""
    parts, texts = str(tmp_path_factory.mktemp("parts")), str(tmp_path_factory.mktemp("csv"))
    for name in RAW_SCHEMAS:
        table = read_raw(spark, small_dir, name)
        table.repartition(3).write.parquet(f"{parts}/{name}.parquet")
        if name != "feature_lines":
            table.coalesce(1).write.option("header", True).option("escape", '"').option(
                "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{texts}/{name}.csv")
    return parts, texts


@pytest.mark.parametrize(
    "job", [jobs.stream_prescription_dedupe, jobs.stream_diagnosis_upsert, jobs.stream_cohort_updates, jobs.incremental_feature_refresh]
)
def test_feeds_read_every_part_file(spark, small_dir, folders, job):
    # Of repeated deliveries either may come first, so only their keys are compared.
    keys = [c for c in job(spark, small_dir).columns if c in ("row_id", "phenotype", "patient_id", "feature", "value", "rows")]
    whole = bag(job(spark, small_dir).select(*keys).collect())
    assert whole and bag(job(spark, folders[0]).select(*keys).collect()) == whole


def test_demographics_follow_grown_tables(spark, small_dir, tmp_path):
    from phenoanchor.streaming import feeds

    t = {n: read_raw(spark, small_dir, n) for n in ("patients", "admissions", "diagnostics", "prescriptions")}
    for share in (2, 1):
        got = feeds.refresh_features(
            jobs._feed(spark, small_dir, "diagnostics"), jobs._feed(spark, small_dir, "prescriptions"),
            t["patients"], t["admissions"].where(F.col("subject_id") % share == 0), f"{tmp_path}/store", f"{tmp_path}/progress",
        )
    assert bag(got.select("patient_id", "feature", "value").collect()) == bag(
        jobs.feature_union(spark, small_dir).select("patient_id", "feature", "value").collect()
    )


def test_saved_store_and_csv_start_the_main_index(spark, small_dir, folders, tmp_path, monkeypatch):
    want = bag(jobs._index(spark, small_dir).labels().select("phenotype", "patient_id", "label").collect())
    root = str(tmp_path / "store")
    from_csv = jobs._index(spark, folders[1], store_root=root, fmt="csv")
    assert bag(from_csv.labels().select("phenotype", "patient_id", "label").collect()) == want
    monkeypatch.setattr(jobs, "_features", lambda t: pytest.fail("features are built again"))
    again = jobs._index(spark, small_dir, store_root=root)
    assert bag(again.labels().select("phenotype", "patient_id", "label").collect()) == want
    with pytest.raises(UnknownPhenotypeError):
        jobs.learn_one_phenotype(spark, small_dir, "no such phenotype")


def test_failed_fit_gives_no_weights(spark):
    failed = model.FitResult("flu", None, 0.0, None, error="singular")
    with pytest.raises(RuntimeError, match="flu"):
        model.weight_table(spark, [failed])


def test_view_names_keep_inner_dots():
    assert [view_name_for(p) for p in ("/x/orders.v1.csv", "/x/orders.v2.csv", "/x/orders.parquet/")] == ["orders.v1", "orders.v2", "orders"]
