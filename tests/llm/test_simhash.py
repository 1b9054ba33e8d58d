"""SimHash groups against all pairs compared one by one."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from phenoanchor.llm import components, simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """doc_id: least doc_id reachable."""
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], changed = group[b], True
    return group


def test_documents_match_brute_force(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    groups = plain_groups(prints)
    got = simhash.document_groups(spark, small_dir).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {d: (f"{prints[d]:016x}", groups[d]) for d in texts}


def test_small_tiles_find_every_chain(spark):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1, 1, 7}
    for v in list(values)[:60]:
        for _ in range(rng.randrange(9)):
            v ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            values.add(v)
    signed = lambda v: int(np.uint64(v).astype(np.int64))
    rows = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    links = simhash.near_links(rows, 2, tile=5)
    got = {r.node: r.root for r in components.components(links).collect()}
    want = plain_groups({signed(v): v for v in values})
    assert {v: got.get(v, v) for v in want} == want


def test_long_path_is_one_component(spark):
    ids = random.Random(2).sample(range(10_000), 200)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = components.components(links).collect()
    assert {r.node for r in got} == set(ids) and {r.root for r in got} == {min(ids)}


def test_one_of_each_with_odd_rows(spark):
    long = "one two three four " * 40_000
    rows = [(3, "a b c d", 1), (1, "a b c d", 2), (1, "a b c d", 2), (None, "x y z", 3), (5, None, 4), (6, "", 5),
            (8, long, 6), (9, long, 7), (7, "quite another text", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.root for r in kept.collect()) == [2, 3, 4, 6, 8]
    assert simhash.one_of_each(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs).where(F.col("doc_id") == 9).first().component_id == 8
