"""Reading the corpus tables, and bounds on what one Python worker holds."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_ROWS = 1000
#: Keys whose values are sent to all executors when rows look them up.
HOT_KEYS = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def small_batches(spark: SparkSession, rows: int = ARROW_ROWS) -> None:
    """Let Spark hand Python workers at most ``rows`` rows at a time in this session.

    Whole documents are long, so Spark's default of 10,000 rows a batch would
    take hundreds of megabytes in each worker.  A smaller setting is kept.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def default_vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], name))


def read_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file of a few megabytes, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()["content"])


def schema_of(df: DataFrame, *more: str) -> str:
    """The columns of ``df`` and ``more`` ones, as Spark's schema text."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *more])


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of number lists as rows of ``size`` doubles; a shorter list ends in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def finite(vector: str) -> Column:
    """Whether a list column is there and holds finite numbers only."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & all_finite, F.lit(False))


def look_up(rows: DataFrame, values: DataFrame, keys: list[str], times: str) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has one row for every key of ``rows``.

    ``times`` is the column of ``values`` that says how often the key occurs.  The
    rows of the ``HOT_KEYS`` most frequent keys stay where they are, so that no task gets all rows of one.
    """
    if values.limit(HOT_KEYS + 1).count() <= HOT_KEYS:
        return rows.join(F.broadcast(values), keys)
    hot = F.broadcast(values.orderBy(F.desc(times)).limit(HOT_KEYS))  # at most HOT_KEYS rows
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(values, keys))
