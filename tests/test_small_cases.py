"""Small cases of the scalar rules: dates, number text, line parsing, ranking and AUC."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phenoanchor.functions.dates import leading_date, strict_timestamp
from phenoanchor.functions.text import shortest_decimal
from phenoanchor.operators import evaluate, weights
from phenoanchor.sources import feature_store as store
from phenoanchor.sources.views import view_name_for


def test_leading_date_rule(spark):
    texts = ["2100-02-28 00:00:00", "2100-02-28", "2100-02-28T10:00:00", "2100-02-30", "26/11/2045",
             "N/A", "0000-00-00 00:00:00", " 2100-01-01", "2100-01-01x", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(leading_date("t").alias("d")).collect()]
    import datetime as dt

    d = dt.date(2100, 2, 28)
    assert got == [d, d, d, None, None, None, None, None, None, None, None]


def test_strict_timestamp_rule(spark):
    texts = ["2100-01-14 05:48:40", "2100-01-14T05:48:40", "2100-01-14", "2100-01-14 25:00:00",
             "2100-01-14 05:48", "?", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(strict_timestamp("t").cast("string").alias("ts")).collect()]
    assert got == ["2100-01-14 05:48:40", "2100-01-14 05:48:40", "2100-01-14 00:00:00", None, None, None, None]


@pytest.mark.parametrize(
    "value,text",
    [(1.0, "1.0"), (6.0, "6.0"), (0.0, "0.0"), (-0.25, "-0.25"), (1.5, "1.5"), (0.0001, "0.0001"),
     (1.23e-5, "0.0000123"), (12345678.0, "12345678.0"), (1.5e20, "150000000000000000000.0"),
     (-2.5e-7, "-0.00000025"), (0.733333, "0.733333")],
)
def test_shortest_decimal(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(shortest_decimal(F.col("v")).alias("s")).first().s == text
    assert float(text) == value


# The feature lines below are made up for the test, malformed ones on purpose.
@pytest.mark.parametrize(
    "line,tup",
    [
        ("p1$486$1.0", ("p1", "486", 1.0)),
        ("p1$486$1.0$x", ("p1", "486", 1.0)),
        ("p3$$1.0", ("p3", "", 1.0)),
        ("p1$486$", ("Nan", "Nan", 0.0)),
        ("", ("Nan", "Nan", 0.0)),
        ("broken", ("Nan", "Nan", 0.0)),
        ("p1$a$b$1.0", ("Nan", "Nan", 0.0)),
        ("  7$207$1.0", ("  7", "207", 1.0)),
        ("7$877$1e0", ("7", "877", 1.0)),
        ("7$Age$ 2.0 ", ("7", "Age", 2.0)),
    ],
)
def test_read_feature_lines(spark, line, tup):
    df = spark.createDataFrame([(line,)], "line string")
    r = store.read_feature_lines(df).first()
    assert (r.patient_id, r.feature, r.value) == tup


def test_read_feature_lines_nan(spark):
    r = store.read_feature_lines(spark.createDataFrame([("7$Age$NaN",)], "line string")).first()
    assert r.patient_id == "7" and r.value != r.value


@pytest.mark.parametrize(
    "line,reason",
    [("1$486$1.0", None), ("1$486", "fields"), ("1$486$1.0$stale", "fields"), ("  1$486$1.0", "patient"),
     ("$486$1.0", "patient"), ("1$$1.0", "feature"), ("1$486$one", "value"), ("1$486$NaN", "value"),
     ("1$486$ 1.0", "value"), ("1$486$1e0", None), ("1$486$1e999", "value"), ("", "fields")],
)
def test_check_feature_lines(spark, line, reason):
    r = store.check_feature_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert (r.ok, r.reason) == (reason is None, reason)


def test_feature_lines_round_trip(spark, tmp_path):
    # Made-up tuples, including ones whose text would break the line format.
    tuples = spark.createDataFrame(
        [("1", "486", 1.0), ("1", "Age", 6.0), ("2", "coupon $5", 1.0), ("3", "a\nb", 1.0), ("4", "x", -1.0),
         ("4", "x", -1.0)],
        store.FEATURE_SCHEMA,
    )
    lines = store.write_feature_lines(tuples, str(tmp_path / "text"))
    back = sorted(tuple(r) for r in store.read_feature_lines(lines).collect())
    assert back == [("1", "486", 1.0), ("1", "Age", 6.0), ("4", "x", -1.0), ("4", "x", -1.0)]
    rejects = spark.read.parquet(str(tmp_path / "text" / "rejects"))
    assert sorted(r.patient_id for r in rejects.collect()) == ["2", "3"]


def test_view_names():
    assert view_name_for("data/patients.csv") == "patients"
    assert view_name_for("/x/y/patients.parquet") == "patients"


def _scored(spark, pos, neg, phenotype="P"):
    rows = [(phenotype, f"p{i}", 1.0, s) for i, s in enumerate(pos)] + [
        (phenotype, f"n{i}", 0.0, s) for i, s in enumerate(neg)
    ]
    df = spark.createDataFrame(rows, "phenotype string, patient_id string, label double, margin double")
    return df.withColumn("prediction", F.when(F.col("margin") > 0.5, 1.0).otherwise(0.0))


def test_auc_small_case(spark):
    scored = _scored(spark, [0.9, 0.6, 0.4], [0.7, 0.5, 0.3, 0.2, 0.1])
    r = evaluate.roc_auc(scored).first()
    assert (r.test_rows, r.positives) == (8, 3)
    assert r.auc_hard == pytest.approx(0.733333, abs=1e-6)
    assert r.auc_score == pytest.approx(0.8)


def test_auc_ties_count_half(spark):
    scored = _scored(spark, [0.5, 0.5], [0.5, 0.1])
    assert evaluate.score_auc(scored).first().auc == pytest.approx(0.75)


def test_auc_one_class_is_null(spark):
    scored = _scored(spark, [0.9, 0.6], [])
    r = evaluate.roc_auc(scored).first()
    assert r.auc_hard is None and r.auc_score is None


def test_exact_auc_matches_pair_count_with_many_scores(spark):
    import random

    rnd = random.Random(7)
    pos = [round(rnd.gauss(0.3, 1), 2) for _ in range(700)]
    neg = [round(rnd.gauss(0, 1), 2) for _ in range(900)]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    scored = _scored(spark, pos, neg)
    assert evaluate.score_auc(scored).first().auc == pytest.approx(want, abs=1e-12)
    assert evaluate.approx_score_auc(scored).first().auc_est == pytest.approx(want, abs=0.01)


def test_top_coefficients_rank_signed_with_ties_to_higher_id(spark):
    w = spark.createDataFrame(
        [("P", 0, 0.5), ("P", 1, -9.0), ("P", 2, 2.0), ("P", 3, 0.5)], "phenotype string, feature_id int, weight double"
    )
    got = [(r.rank, r.feature_id) for r in weights.top_coefficients(w, 3).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 3), (3, 0)]
