"""Near-duplicate vectors by random hyperplanes, exact cosines and connected components.

Each of several tables cuts space with its own random hyperplanes; the sides on
which a vector lies are its bucket.  Vectors that share a bucket in any table are
compared exactly.  There are so many tables that two vectors just near enough
to be linked miss each other in all of them with a chance of at most 1 - ``RECALL``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.llm.common import finite, look_up, matrix, read_table
from phenoanchor.llm.components import components, local_roots
from phenoanchor.session import bounded_broadcast, materialize

COSINE = 0.95
RECALL = 0.995
#: Vectors that a bucket holds when all are spread evenly, and the most that one task compares on each side.
BUCKET = 1024
TILE = 8192
LEAST_PLANES = 8
CELLS = 1 << 22


def table_count(planes: int, cosine: float, recall: float) -> int:
    """Tables of ``planes`` hyperplanes each in which two vectors at ``cosine`` share a bucket at least once."""
    same = (1 - math.acos(cosine) / math.pi) ** planes
    return 1 if same >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - same))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1; scaled first, so that neither very large nor very small ones lose their length."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def buckets(vectors: np.ndarray, tables: int, planes: int, seed: int) -> np.ndarray:
    """The bucket of each vector in each table."""
    normals = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return sides @ (1 << np.arange(planes, dtype=np.int64))


def near(left: np.ndarray, right: np.ndarray, cosine: float):
    """Places of all pairs of unit vectors with at least ``cosine``, a bounded number of comparisons at a time."""
    step = max(1, CELLS // max(1, len(right)))
    for i in range(0, len(left), step):
        a, b = np.nonzero(left[i : i + step] @ right.T >= cosine)
        yield a + i, b


def found_links(hashed: DataFrame, size: int, cosine: float, tile: int) -> DataFrame:
    """(node, links, root) for vectors of ``hashed`` (node, copies, codes, embedding), several rows each.

    ``links`` adds up to the rows that the vector is linked to, and the pairs
    (node, root) join all linked vectors.  A pair counts in the first table in
    which it shares a bucket, so no pair leaves its task.  A crowded bucket is cut into tiles that meet two by two.
    """
    places = hashed.select(F.posexplode("codes").alias("table", "code")).groupBy("table", "code").count()
    crowded = places.where(F.col("count") > tile).select("table", "code", F.ceil(F.col("count") / tile).alias("tiles"))
    rows = hashed.select("*", F.posexplode("codes").alias("table", "code"))
    rows = rows.join(bounded_broadcast(crowded), ["table", "code"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), "tiles"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
    rows = rows.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        node, copies, own = (group[c].to_numpy() for c in ("node", "copies", "own"))
        table, low, high = (group[c][0].as_py() for c in ("table", "low", "high"))
        codes, vectors = matrix(group["codes"], len(group["codes"][0])), unit(matrix(group["embedding"], size))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for a, b in near(vectors[left], vectors[right], cosine):
            a, b = left[a], right[b]
            new = a < b if low == high else np.ones(len(a), bool)
            for earlier in range(table):
                new[new] = codes[a[new], earlier] != codes[b[new], earlier]
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            # What was joined before stays joined.
            root = local_roots(len(node), np.append(a, np.arange(len(node))), np.append(b, root))
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "root": node[root[some]]})

    columns = rows.select("table", "code", "low", "high", "own", "node", "copies", "codes", "embedding")
    return columns.groupBy("table", "code", "low", "high").applyInArrow(compare, "node bigint, links bigint, root bigint")


def near_duplicates(
    vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, bucket: int = BUCKET, tile: int = TILE, seed: int = 7
) -> DataFrame:
    """The near-duplicate group of every row of ``vectors`` (vec_id, embedding), a stored table.

    Returns vec_id, ``n_links`` (other rows whose vector has at least ``cosine`` with
    it), ``component_id`` (the least vec_id that links lead to) and ``kept`` (whether that is its own).
    A vector that is null, empty, all zeros, or holds null or non-finite
    components is linked with nothing.  A shorter vector ends in zeros.  Repeated rows
    are linked with each other; a null vec_id is never the least one.  Other columns are not read.
    """
    links_at_all = finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.coalesce(links_at_all, F.lit(False)).alias("fit"))
    # Two 64-bit hashes name a vector; equal ones are compared with others only once.
    keyed = rows.where("fit").select("vec_id", "embedding", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"))
    total = keyed.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("size")).first()
    planes = max(LEAST_PLANES, math.ceil(math.log2(max(1, total.n) / bucket)))
    tables = table_count(planes, cosine, recall)
    classes = keyed.groupBy("h1", "h2").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    ).withColumn("node", F.monotonically_increasing_id())

    def hashed(batches):
        for batch in batches:
            codes = buckets(unit(matrix(batch["embedding"], total.size)), tables, planes, seed)
            codes = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, "codes"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    schema = f"h1 bigint, h2 bigint, least bigint, copies bigint, embedding {kind}, node bigint, codes array<bigint>"
    classes = materialize(classes.mapInArrow(hashed, schema), "vector-classes")
    found = materialize(found_links(classes.select("node", "copies", "codes", "embedding"), total.size, cosine, tile), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (
        classes.select("h1", "h2", "least", "copies", "node").join(links, "node", "left").join(roots, "node", "left")
        .select("h1", "h2", "least", "copies", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    known = materialize(known, "vector-roots")
    groups = known.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    known = look_up(known, groups, ["root"], "members").select(
        "h1", "h2", "copies", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    linked = look_up(keyed.select("vec_id", "h1", "h2"), known, ["h1", "h2"], "copies").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.col("fit")).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near duplicates, their least vec_id, and whether deduplication keeps it."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
