"""Sparse vectors at the ``pyspark.ml`` boundary.

Examples are kept as index and value arrays everywhere; only the fitting step
needs an ML ``VectorUDT``.  Parquet stores such a vector as a struct, so a table
written with that struct can be read back with vectors in its place.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoanchor.session import run_dir


def vector_struct(size: int, indices: Column, values: Column) -> Column:
    """The stored form of a sparse ML vector."""
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def stored_vectors(df: DataFrame, column: str, label: str) -> DataFrame:
    """Write ``df`` under the work folder and read it back with ML vectors in ``column``."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    fields = [T.StructField(f.name, VectorUDT() if f.name == column else f.dataType) for f in df.schema]
    return df.sparkSession.read.schema(T.StructType(fields)).parquet(path)
