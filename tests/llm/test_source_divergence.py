"""The divergence audit against plain counting with whole numbers of any length."""

import random
import re
from collections import Counter, defaultdict

import pytest

from phenoanchor.llm import source_divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top=10):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([x or "" for x in r] for r in rows):
        words = [w.translate(LOWER) for w in TERMS.findall(text)]
        counts[lang, source].update(words)
        holders[lang].update(set(words))
    out = []
    for lang in holders:
        kept = [w for w, n in holders[lang].items() if n >= least]

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        own = {s: shares(c) for (x, s), c in counts.items() if x == lang}
        whole = shares(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(-sum(apart(p[w], q[w]) for w in kept), s.encode()) for s, q in own.items() if s != source]
            terms = [(-apart(p[w], whole[w]), w.encode()) for w in kept if counts[lang, source][w] and p[w] > whole[w]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_documents(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "source", "text").collect()
    got = sorted(tuple(r) for r in source_divergence.source_divergence(spark, small_dir).collect())
    assert got == plain(rows, 10) and len(got) > 100


@pytest.mark.parametrize("cells", [4, 1 << 20])
def test_odd_texts_in_any_number_of_blocks(spark, monkeypatch, cells):
    """Nulls, empty and very long texts, a source without words, a language without common words, repeated rows."""
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    rng = random.Random(3)
    words = ["über", "Zoo", "zoo", "Ä", "ä", "a-b", "x9y", "日本", "tail x", "one", "two", "three"]
    rows = [("en", rng.choice(["s1", "s2", "s3", "é"]), " ".join(rng.choices(words, k=rng.randint(0, 9)))) for _ in range(60)]
    rows += [("en", "bare", "1 2 3"), ("en", "bare", None), (None, None, "zoo"), (None, "s1", ""), ("fr", "only", "un deux"),
             ("en", "s1", "Zoo one " * 50_000), ("en", "s2", "w" * 300_000)] + rows[:5]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, source string, text string, count int, term string")
    got = sorted(tuple(r) for r in source_divergence.divergence(docs, least_documents=3).collect())
    assert got == plain(rows, 3) and {r[2] for r in got} == {"pair", "term"}
    assert source_divergence.divergence(docs.limit(0)).count() == 0
