"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, folder): the documents that the stage before kept,
as a stored table, and the folder of all corpus tables.  Its result is written
to the shared work folder before the next stage reads it, so a lost executor
costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.llm import packing, quality, repeats, simhash
from phenoanchor.llm.common import default_vocabulary, read_documents, read_table
from phenoanchor.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier selects, unchanged."""
    target = quality.good_documents(read_table(spark, folder, "labels"))
    return quality.resample(docs, target).where("selected").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that of least doc_id."""
    return simhash.one_of_each(docs, shingle_words=simhash.SHINGLE_WORDS, radius=simhash.RADIUS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the 100-byte strings that occur earlier; ``n_chars`` follows the text.

    A character of which only some bytes are cut goes whole.  A text of which
    nothing is left stays as an empty one.
    """
    left = F.col("kept").cast("string")
    cut = repeats.remove_repeats(docs, characters=True).withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.describe(packing.pack(docs, default_vocabulary("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, starting from the ``documents`` table of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
