"""Document fingerprints by one-permutation MinHash, with DataFrame functions only.

Every shingle is hashed once.  The top seven bits of the hash name one of 128 bins,
and each bin keeps its smallest hash.  An empty bin borrows the value of a
randomly chosen full bin (optimal densification), and the four low-order bits
of each value are stored.  Two fingerprints agree in a bin with the probability
of the texts' Jaccard similarity plus chance agreement, which is taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoanchor.llm.common import read_documents

BINS = 128
BITS = 4
SHINGLE_WORDS = 5
#: Random bins that an empty bin tries before it ranks all full ones.
TRIES = 8
SHIFT = 57
LOW = (1 << SHIFT) - 1
#: The largest hash of each bin: it marks the bin's place among the sorted hashes.
LAST_OF_BIN = [((b - BINS // 2) << SHIFT) | LOW for b in range(BINS)]


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``: 128 hex digits, one for each bin.

    Words are what stands between ASCII white space, in lower case; a text of
    fewer than five words is one shingle.  Equal texts get equal fingerprints,
    a null text that of an empty one.  Columns starting with ``_fp`` are internal.
    """
    # Each step is a column of its own, so that it is computed once for each row.
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "[ \\t-\\r]+"), "")
    df = df.withColumn("_fp_words", F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.slice("_fp_words", F.lit(1), F.greatest(F.lit(1), F.size("_fp_words") - (SHINGLE_WORDS - 1)))
    starts = F.when(F.size("_fp_words") > 0, starts).otherwise(F.array(F.lit(0).cast("bigint")))
    # Past the end there is nothing to hash, so a short text becomes one shingle of all its words.
    shingles = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get("_fp_words", i + k) for k in range(1, SHINGLE_WORDS)]))
    df = df.withColumn("_fp_sorted", F.sort_array(F.concat(shingles, F.lit(LAST_OF_BIN))))
    bin_of = lambda h: F.shiftright(h, SHIFT)
    first = lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_fp_sorted", i - 1)))
    df = df.withColumn("_fp_least", F.filter("_fp_sorted", first))
    df = df.withColumn("_fp_bins", F.transform("_fp_least", lambda h: F.when(h.bitwiseAND(F.lit(LOW)) != LOW, h)))
    df = df.withColumn("_fp_full", F.array_compact("_fp_bins"))

    def borrowed(i: Column) -> list[Column]:
        tries = [F.get("_fp_bins", F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(TRIES)]
        ranked = F.transform("_fp_full", lambda h: F.struct(F.xxhash64(i, bin_of(h)).alias("rank"), h.alias("hash")))
        # The second use of the column keeps Spark from computing it anew for every bin.
        return [*tries, F.when(F.size("_fp_full") > 0, F.array_min(ranked)["hash"])]

    digits = F.lit(list("0123456789abcdef"))
    digit = lambda h: F.get(digits, h.bitwiseAND(F.lit(15)).cast("int"))
    packed = F.array_join(F.transform("_fp_bins", lambda h, i: digit(F.coalesce(h, *borrowed(i)))), "")
    return df.withColumn(name, packed).drop("_fp_words", "_fp_sorted", "_fp_least", "_fp_bins", "_fp_full")


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity (0 to 1) of two fingerprints, free of chance agreement."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda x: x))
    chance = 1 / 2**BITS
    return F.greatest(F.lit(0.0), (same / F.lit(BINS) - chance) / (1 - chance))


def with_next(df: DataFrame, key: str, columns: list[str], blocks: int) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the next row by ``key``.

    After the last row comes the first.  Rows go to blocks between quantiles of
    ``key``, so each row moves once and no task sees more than its blocks.  The
    first row of each block is also sent to the block before it.  Rows
    with an equal key follow each other by their other columns; null keys come first.
    """
    df = df.withColumn("_key", F.coalesce(F.col(key).cast("bigint"), F.lit(-(2**63))))
    cuts = df.agg(
        F.percentile_approx("_key", [i / blocks for i in range(1, blocks)] or [0.5], 100 * blocks).alias("cuts"),
        F.min("_key").alias("least"),
    ).first()
    bounds = sorted({cuts["least"], *cuts["cuts"]}) if cuts["least"] is not None else [0]
    steps = F.lit([2**i for i in reversed(range(len(bounds).bit_length()))])
    starts = F.lit(bounds)
    # Binary search: how many bounds after the first are at or below the key.
    block = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step) <= F.col("_key"), at + step).otherwise(at)
    )
    home = lambda b, copy: F.struct(b.cast("int").alias("block"), F.lit(copy).alias("copy"))
    df = df.withColumn("_block", block)
    is_first = F.col("_key") == F.get(starts, F.col("_block"))
    before = F.pmod(F.col("_block") - 1, F.lit(len(bounds)))
    df = df.withColumn(
        "_home",
        F.explode(F.when(is_first, F.array(home(F.col("_block"), False), home(before, True))).otherwise(
            F.array(home(F.col("_block"), False)))),
    )
    order = Window.partitionBy("_home.block").orderBy("_home.copy", "_key", *columns)
    found = df.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return found.where(~F.col("_home.copy")).drop("_home", "_block", "_key")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with their likeness.

    The edited text has the second half of the document's code points replaced
    by the start of the next document, in the order of ``doc_id``.
    """
    docs = read_documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_fingerprint(docs, "text", "fingerprint")
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = with_next(docs, "doc_id", ["text", "fingerprint"], min(blocks, 10_000))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    docs = with_fingerprint(docs, "edited", "edited_fingerprint")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
