"""Vector compression: each part of a vector is stored as the number of its codebook's nearest entry.

Codebooks are learned on whole numbers, so the result does not depend on the
order of the rows.  The nearest entry is found with pivots (LAESA): the distances of
every part to a few fixed points are computed once; in each round, the distances
of the entries to the same points bound how near an entry can be.  Parts try
entries in order of that bound and stop when it cannot beat the best one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.llm.common import finite, look_up, matrix, read_table
from phenoanchor.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
PIVOTS = 4
#: Distances of doubles near 2**53 are rounded; bounds are lowered by this share of them.
SLACK = 1e-14


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the last axis, in whole numbers."""
    return ((a - b) ** 2).sum(-1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` entries that lie far apart: each next one is farthest from those chosen."""
    chosen = [0]
    apart = squares(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, squares(entries, entries[chosen[-1]]))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest entry, squared distance) of every part; ties go to the lower number.

    ``to_pivots`` are the distances of the parts to the pivots.
    """
    from_pivots = np.sqrt(squares(entries[:, None], pivots[None]).astype(float))
    bound = np.zeros((len(parts), len(entries)))
    for known, entry in zip(to_pivots.T, from_pivots.T):
        apart = np.abs(known[:, None] - entry[None]) - SLACK * (known[:, None] + entry[None])
        np.maximum(bound, apart, out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    code = np.zeros(len(parts), np.int64)
    left = np.arange(len(parts))
    for step in range(len(entries)):
        entry = order[left, step]
        # A part is done when even the least bound left exceeds its best distance.
        open_ = bound[left, entry] ** 2 * (1 - SLACK) <= best[left]
        left, entry = left[open_], entry[open_]
        if not len(left):
            break
        distance = squares(parts[left], entries[entry])
        better = (distance < best[left]) | ((distance == best[left]) & (entry < code[left]))
        best[left[better]], code[left[better]] = distance[better], entry[better]
    return code, best


class Codebooks:
    """The entries of all parts' codebooks, and their pivots, which stay as they are from the start."""

    def __init__(self, first: np.ndarray, parts: int):
        """From the first vectors, one a row."""
        self.entries = np.ascontiguousarray(first.reshape(len(first), parts, -1).swapaxes(0, 1))
        self.pivots = np.stack([choose_pivots(e) for e in self.entries])

    def pivot_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances of every vector's parts to the pivots: one row a vector."""
        parts = vectors.reshape(len(vectors), len(self.entries), 1, -1)
        return np.sqrt(squares(parts, self.pivots[None]).astype(float)).reshape(len(vectors), -1)

    def encode(self, vectors: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, squared distances), one column a part."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        distances = distances.reshape(len(vectors), len(self.entries), -1)
        found = [
            nearest(parts[:, p], distances[:, p], entries, pivots)
            for p, (entries, pivots) in enumerate(zip(self.entries, self.pivots))
        ]
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; an error when squared distances may not fit 64 bits."""
    with np.errstate(over="ignore"):
        scaled = np.floor(vectors * scale)
    if vectors.shape[1] * (2 * np.abs(scaled).max(initial=0)) ** 2 >= 2.0**63:
        raise OverflowError("vector components are too large: squared distances do not fit a long")
    return scaled.astype(np.int64)


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a table of numbers as a list column."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, rows * width + 1, max(1, width), dtype=np.int32)[: rows + 1], values.ravel())


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, Codebooks | None]:
    """(rows of vec_id, label, ``codes`` and ``error``; the codebooks) for ``vectors`` (vec_id, embedding, label).

    Each component is taken times ``scale``, rounded down.  The codebooks start from
    the vectors of the least vec_id, a null one last and equal ones by their components.
    In each round, an entry moves to the mean, rounded down, of the parts nearest to it.
    ``error`` adds up the squared distances of a vector's parts to their entries.
    Vectors that are null or hold null or non-finite components are left
    out.  A shorter vector ends in zeros, as does one that the parts don't divide evenly.
    Without any vector there are no codebooks.  Components too large for exact distances are an error.
    """
    spark = vectors.sparkSession
    rows = vectors.where(finite("embedding")).select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding")
    size = rows.agg(F.max(F.size("embedding"))).first()[0]
    label = vectors.schema["label"].dataType.simpleString()
    if size is None:
        return spark.createDataFrame([], f"vec_id bigint, label {label}, codes array<bigint>, error bigint"), None
    size = max(1, -(-size // parts)) * parts
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    books = Codebooks(whole_numbers(matrix(first["embedding"], size), scale), parts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(matrix(batch["embedding"], size), scale)
            columns = [batch["vec_id"], batch["label"], lists(whole), lists(books.pivot_distances(whole))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "whole", "to_pivots"])

    schema = f"vec_id bigint, label {label}, whole array<bigint>, to_pivots array<double>"
    measured = materialize(rows.mapInArrow(measure, schema), "vector-parts")

    def encoded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = np.asarray(batch["whole"].flatten()).reshape(len(batch), -1)
        return whole, *books.encode(whole, np.asarray(batch["to_pivots"].flatten()).reshape(len(batch), -1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many parts each entry got, and the sum of each of their components."""
        n, total = np.zeros(books.entries.shape[:2], np.int64), np.zeros(books.entries.shape, np.int64)
        for batch in batches:
            whole, codes, _ = encoded(batch)
            for p, part in enumerate(whole.reshape(len(whole), parts, -1).swapaxes(0, 1)):
                n[p] += np.bincount(codes[:, p], minlength=n.shape[1])
                np.add.at(total[p], codes[:, p], part)
        values = np.concatenate([n.ravel(), total.ravel()])
        used = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(values[used])], ["place", "value"])

    for _ in range(rounds):
        # One row for each component of the codebooks, whatever the number of vectors.
        got = measured.mapInArrow(sums, "place bigint, value bigint").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        values = np.zeros(books.entries[..., 0].size + books.entries.size, np.int64)
        values[got["place"].to_numpy()] = got["value"].to_numpy()
        n, total = np.split(values, [books.entries[..., 0].size])
        n, total = n.reshape(*books.entries.shape[:2], 1), total.reshape(books.entries.shape)
        books.entries = np.where(n > 0, total // np.maximum(n, 1), books.entries)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, apart = encoded(batch)
            columns = [batch["vec_id"], batch["label"], lists(codes), pa.array(apart.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    return measured.mapInArrow(finish, f"vec_id bigint, label {label}, codes array<bigint>, error bigint"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, its error and that of its label, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, folder, "embeddings"))
    digits = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    # Null labels count as one label.
    coded = coded.select(
        "vec_id", digits.alias("code"), "error", F.col("label").isNull().alias("bare"), F.coalesce("label", F.lit(0)).alias("label")
    )
    coded = materialize(coded, "vector-codes")
    errors = coded.groupBy("bare", "label").agg(F.sum("error").alias("label_error"), F.count("*").alias("vectors"))
    return look_up(coded, errors, ["bare", "label"], "vectors").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256")
    )
