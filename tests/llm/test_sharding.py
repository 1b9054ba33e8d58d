"""Shards against a plain running sum."""

import zlib

from phenoanchor.llm import sharding


def test_cuts_at_equal_shares_in_order(spark):
    sizes = [5, 1, 700, 30, 30, 30, 1, 1, 400, 9] * 30
    rows = spark.createDataFrame([(i, s, "x") for i, s in enumerate(sizes)], "doc_id long, size long, shard string")
    got = {r.doc_id: (r.shard, r.slot) for r in sharding.shard_by_size(rows, ["doc_id"], shards=7).collect()}
    before, seen = 0, {}
    for i, size in enumerate(sizes):
        shard = before * 7 // sum(sizes)
        assert got[i] == (shard, seen.get(shard, 0))
        seen[shard] = seen.get(shard, 0) + 1
        before += size


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 4), (1, 4), (None, 4), (2, None)], "doc_id long, size long")
    got = sharding.shard_by_size(rows, ["doc_id"], shards=3).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (1, 0), (2, 0), (2, 1)]
    assert sharding.shard_by_size(rows.limit(0), ["doc_id"]).count() == 0


def test_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = sharding.document_shards(spark, small_dir).collect()
    assert {r.doc_id for r in got} == set(docs) and len(got) == len(docs)
    bytes_of = {s: 0 for s in range(16)}
    for r in got:
        raw = (docs[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        bytes_of[r.shard] += r["size"]
    most = max(r["size"] for r in got)
    assert all(abs(b - sum(bytes_of.values()) / 16) <= most for b in bytes_of.values())
