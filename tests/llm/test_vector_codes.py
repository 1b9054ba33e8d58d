"""Vector compression against trying every codebook entry, in plain whole numbers."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from phenoanchor.llm import vector_codes


def plain(rows, parts=16, entries=64, rounds=2):
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    rows = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows)
    size = len(rows[0][1]) // parts
    cut = lambda v: [v[p * size : (p + 1) * size] for p in range(parts)]
    books = [list(b) for b in zip(*(cut(v) for _, v, _ in rows[:entries]))]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v, _ in rows:
            for p, part in enumerate(cut(v)):
                groups[p, nearest(part, p)[1]].append(part)
        for (p, k), members in groups.items():
            books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    coded = [(i, label, [nearest(part, p) for p, part in enumerate(cut(v))]) for i, v, label in rows]
    by_label = defaultdict(int)
    for _, label, found in coded:
        by_label[label] += sum(d for d, _ in found)
    return {(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), by_label[x], digest) for i, x, f in coded}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_embeddings(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    got = {tuple(r) for r in vector_codes.vector_codes(spark, folder).collect()}
    assert got == plain(rows) and len(got) > 400


def test_bounds_never_hide_the_nearest_entry():
    """Also with many ties and with numbers whose distances are rounded."""
    rng = np.random.default_rng(5)
    for size, span in (3, 2), (4, 300), (2, 1 << 29):
        entries, parts = rng.integers(-span, span, (40, size)), rng.integers(-span, span, (500, size))
        pivots = vector_codes.choose_pivots(entries)
        known = np.sqrt(vector_codes.squares(parts[:, None], pivots[None]).astype(float))
        code, best = vector_codes.nearest(parts, known, entries, pivots)
        all_distances = vector_codes.squares(parts[:, None], entries[None])
        assert (code == all_distances.argmin(1)).all() and (best == all_distances.min(1)).all()


def test_odd_vectors(spark):
    """Few, short, equal and unusable vectors; a null vec_id comes last; labels and other columns may be missing or clash."""
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.5, 0.0, 0.25, 1.0]) for _ in range(4)], rng.choice([None, "x", "y"])) for i in range(30)]
    bad = [(90, None, "x"), (91, [1.0, None, 0.0, 0.0], "x"), (92, [math.nan] * 4, None), (93, [math.inf] * 4, None)]
    schema = "vec_id long, embedding array<double>, label string, codes int, error string"
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows + bad], schema)
    coded, books = vector_codes.compress(df, parts=2, entries=8)
    got = {(r.vec_id, "".join(f"{c:02x}" for c in r.codes), r.error) for r in coded.collect()}
    assert got == {(i, code, error) for i, code, error, _, _ in plain(rows, parts=2, entries=8)}
    assert {r[4] for r in plain(rows, parts=2, entries=8)} == {books.digest()}
    short = spark.createDataFrame([(None, [1.0], None), (1, [1.0, 0.0, 0.0], None), (2, [], None)], "vec_id long, embedding array<double>, label int")
    coded, _ = vector_codes.compress(short, parts=2)
    assert {(r.vec_id, r.error) for r in coded.collect()} == {(None, 0), (1, 0), (2, 0)}
    empty, books = vector_codes.compress(df.where("vec_id > 89"))
    assert empty.count() == 0 and books is None
    with pytest.raises(Exception, match="OverflowError|too large"):
        vector_codes.compress(spark.createDataFrame([(1, [1e30], 1)], "vec_id long, embedding array<double>, label int"))[0].collect()
