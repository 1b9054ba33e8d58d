"""Near-duplicate vectors against the cosine of every pair."""

import math

import numpy as np
import pytest

from phenoanchor.llm import vector_groups
from phenoanchor.llm.components import local_roots


def plain(ids, vectors, cosine=0.95):
    """{vec_id: (links, least vec_id reachable)} from all pairs."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    order = np.argsort(ids)
    a, b = np.nonzero(near[order][:, order])
    roots = np.array(ids)[order][local_roots(len(ids), a, b)]
    return {int(i): (int(n), int(r)) for i, n, r in zip(np.array(ids)[order], near[order].sum(1), roots)}


def vectors_with_copies(seed=4):
    """300 directions; some have near copies, one has 400, another 100 exact ones."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((300, 32))
    near = np.repeat(base[:60], 5, axis=0) + rng.standard_normal((300, 32)) * 0.1
    crowd = base[60] + rng.standard_normal((400, 32)) * 0.15
    return np.concatenate([base, near, crowd, np.repeat(base[61:62], 100, axis=0), base[62:70] * 7])


@pytest.mark.parametrize("tile", [50, 8192])
def test_links_and_groups(spark, tile):
    vectors = vectors_with_copies()
    ids = list(range(5000, 5000 - len(vectors), -1))
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, node int")
    want = plain(ids, vectors)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups.near_duplicates(df, tile=tile).collect()}
    assert got.keys() == want.keys() and all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert sum(got[i] == want[i] for i in want) >= 0.97 * len(want)


def test_one_bucket_finds_every_link(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "LEAST_PLANES", 0)
    vectors = vectors_with_copies()
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_groups.near_duplicates(df, bucket=1 << 20, tile=100).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == plain(range(len(vectors)), vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1e200, 0.0]), (3, [1e-300]), (4, [-1.0, 0.0]), (5, None), (6, []), (7, [0.0, 0.0]),
            (8, [math.nan, 1.0]), (9, [1.0, None]), (None, [0.0, 2.0]), (10, [0.0, 1.0]), (4, [-1.0, 0.0]), (11, [math.inf, 0.0]), (None, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((tuple(r) for r in vector_groups.near_duplicates(df).collect()), key=str)
    linked = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 1, 4, True), (4, 1, 4, True), (10, 1, 10, True), (None, 1, 10, False)]
    alone = [(i, 0, i, True) for i in (5, 6, 7, 8, 9, 11, None)]
    assert got == sorted(linked + alone, key=str)
    assert vector_groups.near_duplicates(df.limit(0)).count() == 0
    assert vector_groups.near_duplicates(df.where("vec_id = 7")).count() == 1


def test_recall_of_the_tables():
    """At the limit itself, where the chance of sharing a bucket is least."""
    for planes in 8, 12:
        tables = vector_groups.table_count(planes, 0.95, 0.99)
        rng = np.random.default_rng(1)
        a, b = np.linalg.qr(rng.standard_normal((1000, 24, 2)))[0].transpose(2, 0, 1)
        near = 0.95 * a + math.sqrt(1 - 0.95**2) * b
        both = [vector_groups.buckets(x, tables, planes, 7) for x in (a, near)]
        assert (both[0] == both[1]).any(1).mean() > 0.97
