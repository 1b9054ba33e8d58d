"""Contiguous shards of nearly equal byte size, cut from global prefix sums.

Only DataFrame functions are used.  The text itself is read once and never
moved: the shuffle carries an id and a size per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoanchor.llm.common import read_documents
from phenoanchor.session import materialize


def shard_by_size(rows: DataFrame, order: list[str], size: str = "size", shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... inside the shard) to ``rows``.

    Rows are put in the order of the ``order`` columns over range partitions.
    The sum of ``size`` in each partition gives the byte position where the
    partition starts, and a row belongs to the shard in whose equal share of all
    bytes its first byte lies.  Shards are therefore contiguous in that order
    and differ from an equal share by less than one row.

    Rows that tie on every ``order`` column are put in the order of their other
    columns, and equal rows are interchangeable.  Nulls in ``order`` come first; a null ``size`` counts as 0.
    Columns named ``shard`` or ``slot`` are replaced.  No rows give no rows.
    """
    rows = rows.drop("shard", "slot")
    keys = [F.col(c) for c in dict.fromkeys([*order, *rows.columns])]
    placed = materialize(
        rows.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "shard-rows"
    )
    bytes_of = F.coalesce(F.col(size), F.lit(0)).cast("bigint")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window and the broadcast stay small.
    parts = (
        placed.groupBy("_part")
        .agg(F.sum(bytes_of).alias("_bytes"), F.count("*").alias("_rows"))
        .select(
            "_part",
            F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
            F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
        )
    )
    inside = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("_bytes_before") + F.sum(bytes_of).over(inside) - bytes_of
    cut = (
        placed.join(F.broadcast(parts), "_part")
        .withColumn("_start", start)
        .withColumn("_row", F.col("_rows_before") + F.row_number().over(inside) - 1)
        .withColumn(
            "shard",
            F.least(F.lit(shards - 1), F.floor(F.col("_start") * shards / F.greatest("_total", F.lit(1)))).cast("int"),
        )
    )
    firsts = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return cut.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of all documents with sizes near equal, in ``doc_id`` order.

    A document's size is its UTF-8 bytes plus 1; a null text has none.  With
    this law a further shard moves rows of every shard, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shard_by_size(rows, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
