"""Comma-separated input: every column a string, quoted commas and line breaks, spaces kept."""

from __future__ import annotations

from pyspark.sql import functions as F

from phenoanchor.operators import features
from phenoanchor.sources.tables import read_raw
from phenoanchor.sources.views import csv_scan, quotes_line_breaks, sql_view

# Made-up extracts in the comma-separated form hospitals export.
PATIENTS = "subject_id,gender,dob\np1,M,1950-01-01 00:00:00\np2,F,1980-06-15 00:00:00\np5,M,\n"
ADMISSIONS = "subject_id,admittime\np1,2005-03-01 08:00:00\np1,2012-07-04 23:59:59\np2,2010-06-15 10:00:00\n"
DIAGNOSTICS = "subject_id,icd9_code\np1,0486\np2,V6284\np2,\n"
PRESCRIPTIONS = 'subject_id,drug\np1,Aspirin\np2,"Bottle, Glass"\np2,"Calcium "\np5,"two\nlines"\n'


def _write(tmp_path, name, text):
    path = tmp_path / f"{name}.csv"
    path.write_text(text)
    return str(path)


def test_csv_scan_keeps_text(spark, tmp_path):
    df = csv_scan(spark, _write(tmp_path, "prescriptions", PRESCRIPTIONS))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string"]
    assert sorted(r.drug for r in df.collect()) == ["Aspirin", "Bottle, Glass", "Calcium ", "two\nlines"]
    codes = csv_scan(spark, _write(tmp_path, "diagnostics", DIAGNOSTICS))
    assert sorted((r.icd9_code or "") for r in codes.collect()) == ["", "0486", "V6284"]


def test_views_named_after_files_feed_the_features(spark, tmp_path):
    names = [
        sql_view(spark, _write(tmp_path, n, t))
        for n, t in (("patients", PATIENTS), ("admissions", ADMISSIONS), ("diagnostics", DIAGNOSTICS),
                     ("prescriptions", PRESCRIPTIONS))
    ]
    assert names == ["patients", "admissions", "diagnostics", "prescriptions"]
    assert sql_view(spark, _write(tmp_path, "other", PATIENTS), "registrations") == "registrations"
    # Text ids p1, p2 ... become the numeric subject ids the feature code expects.
    subject = F.regexp_replace("subject_id", "p", "").cast("bigint")
    t = {n: spark.sql(f"SELECT * FROM {n}").withColumn("subject_id", subject) for n in names}
    tuples = features.build_features(t["patients"], t["admissions"], t["diagnostics"], t["prescriptions"])
    got = sorted((r.patient_id, r.feature, r.value) for r in tuples.collect())
    assert ("1", "0486", 1.0) in got and ("2", "", 1.0) in got and ("2", "calcium ", 1.0) in got
    assert ("1", "Age", 6.0) in got and ("5", "two\nlines", 1.0) in got


def test_plain_files_are_split_and_line_breaks_found(spark, tmp_path):
    long = "id,drug\n" + "".join(f'{i},"a, ""b"" {i}"\n' for i in range(50_000))
    path = _write(tmp_path, "long", long)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        assert not quotes_line_breaks(spark, path) and csv_scan(spark, path).rdd.getNumPartitions() > 3
        rows = csv_scan(spark, path)
        assert rows.count() == 50_000 and rows.where("id = 7").first().drug == 'a, "b" 7'
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    broken = _write(tmp_path, "broken", PRESCRIPTIONS)
    assert quotes_line_breaks(spark, broken) and csv_scan(spark, broken).count() == 4
    assert csv_scan(spark, broken, line_breaks=False).count() == 5


def test_columns_are_found_by_name(spark, tmp_path):
    _write(tmp_path, "diagnostics", "icd9_code,seq_num,hadm_id,subject_id,row_id\n008,1,,7,3\n \"x\" ,,5,8,4\n")
    rows = read_raw(spark, str(tmp_path), "diagnostics", "csv").orderBy("row_id").collect()
    assert [(r.row_id, r.subject_id, r.hadm_id, r.seq_num, r.icd9_code, r.loaded_at) for r in rows][0] == (3, 7, None, 1, "008", None)
