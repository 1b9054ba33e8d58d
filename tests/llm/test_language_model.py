"""Counts against plain ones, and the model on texts it has not seen."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from phenoanchor.llm import language_model as lm


def plain_tokens(text):
    return (text or "").encode().lower().split() + [None]


def test_documents(spark, mid_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in texts}
    counts = Counter(t for d, text in texts.items() if not held[d] for t in plain_tokens(text))
    n, v = sum(counts.values()), len(counts)
    got = lm.document_scores(spark, mid_dir).collect()
    assert {r.doc_id for r in got} == set(texts) and len(got) == len(texts)
    for r in got:
        own = plain_tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(t in counts for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_add_up_to_one(spark, tmp_path):
    """All one-word continuations of a known text, and an unknown word, share its probability."""
    train = ["a b a c", "b a", "c a b", "a b", "b c a", "a"] * 3
    rows = [(i, t, lm.DELETED if i % 3 == 0 else lm.KEPT) for i, t in enumerate(train)]
    # The probability of the end after "a x", over all x, adds up with the text "a" alone.
    rows += [(100, "a", 2), (101, None, 2), (102, "", 2), (None, "new new", 2), (103, "A\tB", 2), (104, "a b", 2)]
    spark.createDataFrame(rows, "doc_id long, text string, part int").coalesce(1).write.parquet(f"{tmp_path}/t")
    docs = spark.read.parquet(f"{tmp_path}/t")
    got = {r.doc_id: r for r in lm.score(docs, F.col("part")).collect()}
    assert len(got) == len(rows)
    assert got[101].score == got[102].score and got[101].n_tokens == 1
    assert got[103].score == got[104].score and got[None].n_known == 1
    assert all(r.score < 0 for r in got.values())
    assert lm.score(docs.limit(0), F.col("part")).count() == 0


def test_all_documents_when_files_are_split_anew(spark, tmp_path):
    """A later scan may read the files in fewer partitions, as after the loss of an executor."""
    rows = [(i, f"a b {i}", i % 3) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(4).write.parquet(f"{tmp_path}/t")
    scored = lm.score(spark.read.parquet(f"{tmp_path}/t"), F.col("part"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert sorted(r.doc_id for r in scored.collect()) == list(range(40))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_more_shards_than_keys(spark, tmp_path, monkeypatch):
    """Few words leave most shards without a question; the scores don't depend on their number."""
    spark.createDataFrame([(i, f"a b {i % 5}", i % 3) for i in range(40)], "doc_id long, text string, part int").write.parquet(f"{tmp_path}/t")
    docs = spark.read.parquet(f"{tmp_path}/t")
    few = {r.doc_id: r for r in lm.score(docs, F.col("part")).collect()}
    monkeypatch.setattr(lm, "shard_count", lambda docs: 500)
    for r in lm.score(docs, F.col("part")).collect():
        assert r.score == pytest.approx(few[r.doc_id].score) and r[:6] == pytest.approx(few[r.doc_id][:6])


def test_weights_mix_to_one():
    import pandas as pd

    seen = pd.DataFrame({"bucket": [1, 1, 5], "pair": [0.5, 0.0, 0.9], "word": [0.1, 0.2, 0.1], "even": 0.01, "n": [5, 5, 9]})
    weights = lm.learn_weights(seen)
    assert weights.sum(1) == pytest.approx(1) and weights[0, 0] == 0 and weights[5, 0] > 0.9 > weights[1, 0]
