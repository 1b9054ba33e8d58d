"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are sorted once in each dimension.  A query reads all lists from its
best end at once and scores what it meets.  The values reached so far bound
every score not yet seen, so reading stops when the bound cannot beat the k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoanchor.llm.common import finite, matrix, read_table, small_batches

SCALE = 1024
CANDIDATES = 8192
FOUND = "query bigint, query_id bigint, vec_id bigint, score bigint"


def exact(vectors: np.ndarray, most: int) -> np.ndarray:
    """Whole numbers in the fastest type that holds inner products up to ``most`` without rounding."""
    if most < 1 << 53:
        return vectors
    return vectors.astype(np.int64) if most < 1 << 63 else np.frompyfunc(int, 1, 1)(vectors)


def largest(vectors: np.ndarray) -> int:
    return int(np.abs(vectors).max(initial=0))


class Lists:
    """A block of candidates with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(-self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, scores) of the ``k`` best candidates other than ``own``; ties go to the smaller id."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = self.ids == own
        places, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        depth, more = 0, max(1, k)
        while depth < n:
            end = min(n, depth + more)
            met = np.zeros(n, bool)
            met[self.order[depth:end, up]] = True
            met[self.order[n - end : n - depth, down]] = True
            if not len(up) and not len(down):
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            places, scores = places[order := np.argsort(places)], scores[order]
            top = np.argsort(-scores, kind="stable")[:k]
            places, scores = places[top], scores[top]
            bound = self.values[end - 1, up] @ query[up] + self.values[n - end, down] @ query[down]
            # An unseen candidate that ties with the k-th result may have a smaller id.
            if len(places) == k and bound < scores[-1] or seen.all():
                break
            depth, more = end, 2 * more
        return places, scores


def meet(batches: Iterator[pa.RecordBatch], size: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best candidates of each query in its block, from rows sorted by (block, asks).

    Only the candidates of one block are held, and sorted once; its queries pass by.
    """
    now, held, lists = None, [], None
    for batch in batches:
        block, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
        cuts = [0, *(np.flatnonzero(np.diff(2 * block + asks)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if block[a] != now:
                now, held, lists = block[a], [], None
            rows = batch.slice(a, b - a)
            ids = rows.column("vec_id").to_numpy()
            vectors = np.floor(matrix(rows.column("embedding"), size) * SCALE)
            if not asks[a]:
                held.append((ids, vectors))
                continue
            if held:
                whole = [np.concatenate(x) for x in zip(*held)]
                top, held, lists = largest(whole[1]), [], Lists(*whole)
            if lists is None:
                continue
            most = top * largest(vectors) * size
            if most >= 1 << 53:
                lists = Lists(lists.ids, exact(lists.vectors, most))
            out = []
            for row, own, query in zip(rows.column("row").to_numpy(), ids, exact(vectors, most)):
                places, scores = lists.best(query, own, k)
                found = [np.full(len(places), row), np.full(len(places), own), lists.ids[places], scores.astype(np.int64)]
                out.append(np.column_stack(found))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T], FOUND.replace(" bigint", "").split(", "))


def search(vectors: DataFrame, is_query: Column, k: int = 10, candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` highest scores of every query row of ``vectors`` (vec_id, embedding) against all other rows.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the
    vectors in units of 1/1024, each component rounded down.  A result whose score
    does not fit a long is an error.  Rows whose vector is
    null, or has null or non-finite components, take no part.  A shorter vector ends in zeros.
    Rows with a query's own vec_id are not its candidates, and repeated query rows
    are answered each.  Candidates move once, to blocks of about ``candidates`` rows, and queries to every block.
    """
    small_batches(vectors.sparkSession)
    rows = vectors.where(finite("embedding") & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"), "embedding",
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    total = rows.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("size")).first()
    blocks, size = max(1, -(-total.n // candidates)), max(1, total.size or 1)
    stored = rows.withColumn("asks", F.lit(False)).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    asked = rows.where("asks").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sorted_rows = stored.union(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")
    found = sorted_rows.mapInArrow(lambda batches: meet(batches, size, k), FOUND)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
