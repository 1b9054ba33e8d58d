"""Suffix arrays and repeated strings against plain search."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from phenoanchor.llm import repeats, suffixes


def test_suffix_array_and_prefixes():
    rng = random.Random(1)
    for _ in range(600):
        letters = b"abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])]
        text = bytes(rng.choices(letters, k=rng.randrange(1, 60))) * rng.randrange(1, 5)
        data = np.frombuffer(text, np.uint8)
        assert suffixes.suffix_array(data, 1000).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        for depth in (1, 4):
            order = suffixes.suffix_array(data, depth)
            pairs = zip(order.tolist(), order.tolist()[1:])
            agree = [text[a : a + depth] == text[b : b + depth] and len(text) - max(a, b) >= depth for a, b in pairs]
            assert suffixes.neighbours_agree(data, order, depth).tolist() == [False, *agree]


def plain(texts, length=100):
    """(removed bytes, spans, kept) of texts in order, by a dictionary of all strings."""
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(raw[i : i + length])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(raw), sum(gone), runs, kept))
    return out


def test_documents_match_plain_search(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    got = {r.doc_id: tuple(r)[1:] for r in repeats.document_repeats(spark, small_dir).collect()}
    want = plain([d.text for d in docs])
    assert got == {d.doc_id: (n, m, s, hashlib.sha256(k).hexdigest()) for d, (n, m, s, k) in zip(docs, want)}
    assert sum(w[1] for w in want) > 0


def test_odd_texts(spark, tmp_path):
    rng = random.Random(4)
    passage = "".join(rng.choices("abc déf", k=300))
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 4000, passage, "left " + passage[50:] + " right", passage,
             passage[:130] + passage[110:], "é" * 120, *["".join(rng.choices("ab ", k=40)) + passage[:140] + str(i) for i in range(40)]]
    rows = [(i // 2 * 2 if i > 20 else i, t, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, kept int").coalesce(1).write.parquet(f"{tmp_path}/odd")
    docs = spark.read.parquet(f"{tmp_path}/odd")
    got = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    want = plain(texts)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(
        (rows[i][0], *w) for i, w in enumerate(want)
    )
    assert repeats.remove_repeats(docs.limit(0)).agg(F.count("*")).first()[0] == 0


def test_frequent_passage_is_shared_out(spark, tmp_path, monkeypatch):
    """No suffix array gets all the different surroundings of one passage."""
    rng = random.Random(6)
    passage, *sides = ("".join(rng.choices("abcdefgh ", k=k)) for k in (150, *[60] * 1600))
    texts = [a + passage + b for a, b in zip(sides[::2], sides[1::2])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2).write.parquet(f"{tmp_path}/t")
    search = repeats.repeated_starts

    def bounded(data, *rest):
        assert len(data) < 60_000
        return search(data, *rest)

    monkeypatch.setattr(repeats, "repeated_starts", bounded)
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 20_000)
    monkeypatch.setattr(repeats, "FREQUENT", 20, raising=False)
    got = repeats.remove_repeats(spark.read.parquet(f"{tmp_path}/t")).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == plain(texts)


def test_only_pieces_with_repeats_are_sorted():
    rng = random.Random(6)
    shared = bytes(rng.choices(b"abcdef ", k=100))
    # Different digits at both ends, so that no piece goes on like another.
    letters = [b"%d" % i + bytes(rng.choices(b"abcdef ", k=150)) + b"%d" % i for i in range(5)]
    # Alike over 99 bytes only, over 100 bytes, and within one piece.
    pieces = [letters[0] + shared[:99], shared[:99] + letters[1], letters[2] + shared, shared + letters[3], letters[4] + b"x" * 101]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    found = repeats.hold_repeats(data, np.array([len(p) for p in pieces]))
    assert found.tolist() == [False, False, True, True, True]
