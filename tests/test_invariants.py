"""Invariants of the shared index on real-sized tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phenoanchor.operators.index import number_in_order
from phenoanchor.plans import jobs


@pytest.fixture(scope="module")
def index(spark, small_dir):
    return jobs._index(spark, small_dir)


def test_vocabulary_ids_are_contiguous_and_censored(index):
    vocab = index.vocabulary_of()
    stats = vocab.groupBy("phenotype").agg(
        F.min("feature_id").alias("lo"), F.max("feature_id").alias("hi"), F.count("*").alias("n")
    ).collect()
    for r in stats:
        assert (r.lo, r.hi, r.n) == (0, index.infos[r.phenotype].size - 1, index.infos[r.phenotype].size)
    leaked = vocab.join(index.catalog, (vocab["phenotype"] == index.catalog["phenotype"])
                        & (vocab["feature"] == index.catalog["anchor"]))
    assert leaked.count() == 0


def test_split_sides_are_disjoint_and_complete(index):
    rows = index.labels().groupBy("patient_id").agg(F.collect_set("side").alias("sides")).collect()
    assert all(len(r.sides) == 1 for r in rows)
    assert {r.patient_id for r in rows} == {r.patient_id for r in index.patients.select("patient_id").collect()}


def test_numbering_ignores_partitioning(spark, index):
    names = index.features.select("feature").distinct()
    one = {r.feature: r.gid for r in number_in_order(names.coalesce(1), "feature", "gid").collect()}
    many = {r.feature: r.gid for r in number_in_order(names.repartition(7), "feature", "gid").collect()}
    assert one == many
    assert sorted(one.values()) == list(range(len(one)))
    assert [f for f, _ in sorted(one.items(), key=lambda kv: kv[1])] == sorted(one, key=lambda s: s.encode())


def test_vectors_match_labels(index):
    vectors = index.labeled().select("phenotype", "patient_id", "label", "side")
    assert sorted(map(tuple, vectors.collect())) == sorted(map(tuple, index.labels().collect()))
