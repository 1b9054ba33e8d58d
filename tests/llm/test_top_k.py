"""Threshold search against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from phenoanchor.llm import top_k


def plain(rows, is_query, k=10):
    good = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in filter(is_query, good):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])}
    return out


def test_embeddings(spark, small_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    got = top_k.nearest_vectors(spark, small_dir).collect()
    assert {tuple(r) for r in got} == plain(rows, lambda i: i % 100 == 0) and len(got) > 0


def test_blocks_ties_and_odd_vectors(spark):
    rng = random.Random(7)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.5, 1.0]) for _ in range(3)]) for i in range(400)]
    rows += [(400, None), (405, [1.0, None, 0.0]), (410, [math.nan, 1.0, 0.0]), (415, [math.inf, 0.0, 0.0]), (None, [1.0, 1.0, 1.0]),
             (420, [0.0, 0.0, 0.0]), (425, [0.25]), (430, [])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = top_k.search(df, F.col("vec_id") % 5 == 0, candidates=50).collect()
    assert {tuple(r) for r in got} == plain(rows, lambda i: i % 5 == 0) and len(got) == len(set(map(tuple, got)))
    assert top_k.search(df.limit(0), F.lit(True)).count() == 0
    assert top_k.search(df.where("vec_id < 4"), F.col("vec_id") == 0).count() == 3


@pytest.mark.parametrize("size", [1e4, 1e6, 1e12])
def test_large_components(spark, size):
    """Up to sums that only whole numbers of any length hold; the highest scores still fit a long."""
    rng = random.Random(8)
    rows = [(i, [rng.uniform(-1, 1) * (size if i % 2 else 1.0) for _ in range(3)]) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k.search(df, F.col("vec_id") % 10 == 0, k=5).collect()
    assert {tuple(r) for r in got} == plain(rows, lambda i: i % 10 == 0, k=5)


def test_scores_beyond_a_long_are_an_error(spark):
    df = spark.createDataFrame([(i, [1e12]) for i in range(3)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="OverflowError"):
        top_k.search(df, F.lit(True)).collect()
