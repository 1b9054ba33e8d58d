"""Near duplicates by SimHash: exact comparison of all fingerprints, tile by tile.

Two fingerprints whose numbers of set bits differ by more than the radius cannot
be near, so tiles are made of fingerprints with the same number of set bits and
only neighbouring ones meet.  Inside a pair of tiles the same test on each
quarter of the fingerprint skips most blocks before the exclusive-or.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.llm.common import read_documents, small_batches
from phenoanchor.llm.components import components, local_roots
from phenoanchor.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
#: Fingerprints on each side of a comparison task.
TILE = 32_768
HELD_PAIRS = 1 << 20


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 when it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def near(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` (unsigned 64-bit) of all pairs that differ in at most ``radius`` bits."""

    def blocks(x):
        counts = np.bitwise_count(x.view(np.uint16)).reshape(-1, 4)
        order = np.lexsort(counts.T)
        kinds, first = np.unique(counts[order], axis=0, return_index=True)
        # unique() sorts by the first column first, lexsort by the last, so places are sorted anew.
        by = np.argsort(first)
        return order, kinds[by].astype(int), np.append(first[by], len(x))

    (order_a, kinds_a, at_a), (order_b, kinds_b, at_b) = blocks(a), blocks(b)
    for k, kind in enumerate(kinds_a):
        left = order_a[at_a[k] : at_a[k + 1]]
        for m in np.flatnonzero(np.abs(kinds_b - kind).sum(1) <= radius):
            right = order_b[at_b[m] : at_b[m + 1]]
            rows = max(1, (1 << 21) // len(right))
            for i in range(0, len(left), rows):
                i, j = np.nonzero(np.bitwise_count(a[left[i : i + rows], None] ^ b[right][None, :]) <= radius), i
                yield left[i[0] + j], right[i[1]]


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join all distinct ``fp`` of ``prints`` within ``radius`` bits into the right components.

    A task reports a spanning forest of the pairs it finds, at most one link
    for each fingerprint, so a large group of near copies stays small.
    """
    rows = prints.select("fp", F.bit_count("fp").alias("ones"))
    sizes = {r.ones: r.n for r in rows.groupBy("ones").agg(F.count("*").alias("n")).collect()}
    tiles = np.array([-(-sizes.get(k, 0) // tile) for k in range(65 + radius)])

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each fingerprint once for each pair of tiles that it takes part in."""
        for frame in frames:
            fp, ones = frame.fp.to_numpy(), frame.ones.to_numpy()
            mixed = fp.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            own = (mixed % np.maximum(tiles[ones], 1).astype(np.uint64)).astype(int)
            for more in range(-radius, radius + 1):
                other = tiles[np.maximum(ones + more, 0)] * (ones + more >= 0)
                for t in range(other.max(initial=0)):
                    right = (more < 0) | ((more == 0) & (own > t))
                    at = t < other
                    low, high = np.where(right, ones + more, ones), np.where(right, ones, ones + more)
                    i, j = np.where(right, t, own), np.where(right, own, t)
                    pair = pd.DataFrame({"low": low, "high": high, "i": i, "j": j, "fp": fp, "right": right})
                    yield pair[at]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        fp = group.fp.to_numpy().view(np.uint64)
        right = group.right.to_numpy()
        places = np.flatnonzero(~right), np.flatnonzero(right)
        if not len(places[1]) and group.low.iloc[0] == group.high.iloc[0] and group.i.iloc[0] == group.j.iloc[0]:
            places = places[0], places[0]
        root, held, found = np.arange(len(fp)), 0, [(np.arange(0), np.arange(0))]
        if len(places[0]) and len(places[1]):
            for a, b in near(fp[places[0]], fp[places[1]], radius):
                found.append((places[0][a], places[1][b]))
                held += len(a)
                if held > HELD_PAIRS:
                    root, held = merged(root, found), 0
                    found = found[:1]
        root = merged(root, found)
        child = np.flatnonzero(root != np.arange(len(fp)))
        return pd.DataFrame({"a": fp[child].view(np.int64), "b": fp[root[child]].view(np.int64)})

    def merged(root, found):
        a, b = (np.concatenate(x) for x in zip((np.arange(len(root)), root), *found))
        return local_roots(len(root), a, b)

    pairs = rows.mapInPandas(spread, "low int, high int, i int, j int, fp bigint, right boolean")
    return pairs.groupBy("low", "high", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text).

    Returns doc_id, ``fp`` (the fingerprint as a signed number), ``root`` (the
    same for all rows of a group), ``component_id`` (the group's least doc_id,
    null if it has none) and ``text_key`` (a hash of the text that tells rows
    with the same doc_id apart).  Null and empty texts have fingerprint 0.
    Repeated rows each keep a row.  Other columns are not read.
    """
    small_batches(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            columns = [batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fp", "text_key"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    rows = materialize(rows.mapInArrow(hashed, "doc_id bigint, fp bigint, text_key bigint"), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    roots = components(near_links(prints, radius)).withColumnRenamed("node", "fp")
    prints = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = prints.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = prints.select("fp", "root").join(least, "root")
    return rows.join(groups, "fp").select("doc_id", "fp", "root", "component_id", "text_key")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of least doc_id, then of least text hash."""
    groups = near_duplicates(docs, **options)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = groups.groupBy("root").agg(F.min(first).alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")
    )
    rows = docs.withColumn("_text_key", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["_text_key"] == kept["_key"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the least doc_id among its near duplicates."""
    groups = near_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
