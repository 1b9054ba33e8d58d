"""Fingerprints against exact Jaccard similarity, and the next row across blocks."""

import random

from pyspark.sql import functions as F

from phenoanchor.llm import fingerprints


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_follows_jaccard(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([12, 80, 400]))]
        other = words[: int(len(words) * rng.random())]
        other += [f"v{rng.randrange(5000)}" for _ in range(len(words) - len(other))]
        rows.append((i, " ".join(words), "\n".join(other)))
    df = spark.createDataFrame(rows, "id int, a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    errors = []
    for r in df.select("a", "b", fingerprints.likeness(F.col("fa"), F.col("fb")).alias("near")).collect():
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
    assert sum(map(abs, errors)) / len(errors) < 0.05 and abs(sum(errors) / len(errors)) < 0.02


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "One ", "a b c d", "a b c d e", "é " * 9, "word " * 50_000]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, fingerprint int")
    got = [r.f for r in fingerprints.with_fingerprint(df, "text", "f").orderBy("fingerprint").collect()]
    assert got[0] == got[1] == got[2] and got[3] == got[4] and all(len(f) == 128 for f in got)
    assert len(set(got)) == 6


def test_next_row_across_blocks(spark):
    ids = random.Random(1).sample(range(10_000), 500)
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    after = dict(zip(sorted(ids), sorted(ids)[1:] + sorted(ids)[:1]))
    for blocks in (1, 2, 37):
        got = fingerprints.with_next(df, "doc_id", ["text"], blocks).collect()
        assert {r.doc_id: r.next_text for r in got} == {i: f"t{n}" for i, n in after.items()} and len(got) == 500
    assert fingerprints.with_next(df.limit(0), "doc_id", ["text"], 4).count() == 0
    odd = spark.createDataFrame([(None, "n"), (5, "a"), (5, "b")], "doc_id long, text string")
    got = {r.text: r.next_text for r in fingerprints.with_next(odd, "doc_id", ["text"], 3).collect()}
    assert got == {"n": "a", "a": "b", "b": "n"}
