"""Chunks of documents that several passes over a table can name alike.

A question about many small keys (which are repeated elsewhere? how often do
they occur?) is answered by sending each chunk's distinct keys to shards, packed
in arrays, and the answers back to the chunk.  Text moves once, frequent
keys are merged before they move, and no task sees more than its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_ROWS = 2048
GROUP_BYTES = 1 << 19


def steady_splits(spark: SparkSession) -> None:
    """Let Spark split files alike in every scan of this session, also when executors come or go.

    By default the splits follow the number of cores at the time of the scan.  A setting of the session is kept.
    """
    key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(spark.sparkContext.defaultParallelism))


def with_rows(docs: DataFrame) -> DataFrame:
    """Add ``_row`` (unique) and ``_chunk`` (of up to 2048 rows), the same in every scan.

    ``docs`` must be a stored table, or one that adds only row by row steps to it.
    """
    steady_splits(docs.sparkSession)
    docs = docs.withColumn("_row", F.monotonically_increasing_id())
    return docs.withColumn("_chunk", F.floor(F.col("_row") / CHUNK_ROWS).cast("bigint"))


def shard_count(docs: DataFrame) -> int:
    """Enough shards that each holds the keys of some 4000 rows."""
    return max(8, docs.count() // 4096)


def whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """(chunk, its rows) from batches of a partition, in which chunks follow each other."""
    held: list[pa.RecordBatch] = []
    now = None
    for batch in batches:
        chunk = batch.column("_chunk").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                if held and chunk[a] != now:
                    yield now, pa.Table.from_batches(held)
                    held = []
                now = int(chunk[a])
                held.append(batch.slice(a, b - a))
    if held:
        yield now, pa.Table.from_batches(held)


def groups(texts: list[bytes], size: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first, texts) for runs of texts of about ``size`` bytes."""
    first = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= size or i == len(texts) - 1:
            yield first, texts[first : i + 1]
            first, held = i + 1, 0
