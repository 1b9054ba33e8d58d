"""The quality classifier on held-out ratings, and all stages on odd and ordinary documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from phenoanchor.llm import quality
from phenoanchor.session import materialize


def test_classifier_on_held_out_ratings(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    known = quality.good_documents(labels.where("doc_id % 2 = 0"))
    held = quality.resample(docs, known).join(labels.where("doc_id % 2 = 1"), "doc_id")
    kept = {r.quality: (r.n, r.kept) for r in held.groupBy("quality").agg(F.count("*").alias("n"), F.avg(F.col("selected").cast("int")).alias("kept")).collect()}
    assert kept[1][1] > 0.99 and kept[0][1] < 0.02 and kept[0][0] > 100


def test_kth_largest(spark):
    values = [float(v) for v in np.random.default_rng(0).normal(size=30_000)] + [5.0] * 12_000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values, reverse=True)
    for k in (1, 12_000, 12_500, 30_000, 42_000):
        assert quality.kth_largest(df, k) == ordered[k - 1]
    assert quality.kth_largest(df, 0) is None and quality.kth_largest(df.limit(0), 0) is None


ODD = [
    (1, None, None, 0), (2, "", "src", 0), (2, "", "src", 0), (None, "a few plain words", "src", 17), (4, "word " * 30_000, "src", 150_000),
    (5, "one of the texts", "src", 16), (6, "one of the texts", "src", 16), (7, "x" * 500, "src", 500), (8, "é" * 300, "src", 300),
]


@pytest.mark.parametrize("rows", [ODD, []])
def test_stages_take_odd_rows(spark, small_dir, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    docs = docs.withColumns({c: F.lit(1) for c in ("ids", "weight", "root", "kept", "size")})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(docs, "stage")
        before, docs = docs, stage(spark, docs, small_dir)
        assert name == "packing" or docs.columns == columns
    ids = {r.doc_id for r in docs.collect()}
    assert ids == {r.doc_id for r in before.collect()}
    assert not rows or {None, 7} <= ids and 6 not in ids


def test_only_cut_characters_go(spark, small_dir):
    """The texts are made up: a replacement character of their own, and a repeat that starts and ends inside a character."""
    passage = "".join(chr(97 + i * i % 23) for i in range(120))
    rows = [(1, f"one \ufffd é{passage}é"), (2, f"two \ufffd ©{passage}ê end \ufffd"), (3, f"{passage}è")]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "characters")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, small_dir).collect()}
    assert got == {1: rows[0][1], 2: "two \ufffd  end \ufffd", 3: ""}


def test_all_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, mid_dir)
    n = packed.select("doc_id").distinct().count()
    assert 0.7 * docs.count() < n < docs.count()
    assert packed.groupBy("doc_id").agg((F.sum("length") == F.max("doc_tokens")).alias("whole")).where("not whole").isEmpty()
