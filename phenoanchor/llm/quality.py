"""Quality classifier by importance resampling.

Two generative models count hashed word n-grams: one in texts that people rated
good (the target), one in all texts (the raw corpus).  A document's weight is
the log ratio of its probabilities under both.  With Gumbel noise added to the
weights, the k largest are a sample drawn in proportion to the ratio, without
replacement.  k is the number of documents that the target model does not find
at least ``ODDS`` times less likely than the raw one does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.llm.chunks import groups
from phenoanchor.llm.common import read_documents, read_table, schema_of, small_batches
from phenoanchor.llm.ngrams import mix, words
from phenoanchor.session import materialize

BUCKETS = 1 << 16
ODDS = 1_000_000
#: Occurrences added to both counts of a bucket, which keep rare n-grams from deciding.
PRIOR = 10
#: Words back within which a repeat is told apart from new words.
REPEAT_SPAN = 2
#: Rated texts that the target model learns from, and bytes of text hashed at once.
RATED = 200_000
TEXT_BYTES = 1 << 22


def encoded(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every n-gram, index of its text): single words and pairs, case and punctuation kept.

    A word that repeats one of the two before it counts as "a repeat", whichever word it is.
    """
    hashes, text = words(texts, fold=False, signs=True)
    one = hashes.copy()
    for back in range(1, REPEAT_SPAN + 1):
        same = (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
        one[back:][same] = back
    pair = text[1:] == text[:-1]
    two = mix(one[:-1] * np.uint64(3) + one[1:])[pair]
    return (mix(np.concatenate([one, two])) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[1:][pair]])


def train(docs: DataFrame, target: DataFrame, most: int = RATED) -> np.ndarray:
    """How often each bucket occurs in all of ``docs``, and in those that ``target`` (doc_id) names.

    Of more than ``most`` target texts, the model learns from that many, chosen by a hash of their doc_id.
    """
    small_batches(docs.sparkSession)
    rated = target.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("_good", F.lit(True))
    # At most ``most`` numbers, so that texts stay where they are.
    rows = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id", "left").select("text", F.coalesce("_good", F.lit(False)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            rated_good = batch.column(1).to_numpy(zero_copy_only=False)
            for first, texts in groups(encoded(batch.column(0)), TEXT_BYTES):
                bucket, text = features(texts)
                good = rated_good[first + text]
                totals += [np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket[good], minlength=BUCKETS)]
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *totals[:, used])], ["bucket", "raw", "good"])

    sums = rows.mapInArrow(count, "bucket bigint, raw bigint, good bigint").groupBy("bucket").agg(F.sum("raw"), F.sum("good"))
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, good in sums.collect():  # one row a bucket
        counts[:, bucket] = raw, good
    return counts


def log_ratios(counts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The log ratio of each text's probability as target text to that as raw text.

    A text's own n-grams are taken out of the raw counts, as they would
    speak against every text that nobody rated.
    """
    bucket, text = features(texts)
    (raw, good), share = counts, counts[1].sum() / max(1, counts[0].sum())
    own, times = np.unique(text * BUCKETS + bucket, return_counts=True)
    text, bucket = own // BUCKETS, own % BUCKETS
    ratio = np.log((good[bucket] + PRIOR) / (np.maximum(raw[bucket] - times, 0) * share + PRIOR))
    return np.bincount(text, times * ratio, minlength=len(texts)).astype(float)


def weigh(docs: DataFrame, counts: np.ndarray, seed: int = 7) -> DataFrame:
    """Add ``weight`` (log ratio of the whole text) and ``draw`` (with Gumbel noise); columns so named are replaced.

    Equal rows get equal noise.  A text without words has weight 0.
    """
    small_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(counts)
    kept = docs.drop("weight", "draw")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [log_ratios(model.value, texts) for _, texts in groups(encoded(batch.column(at)), TEXT_BYTES)]
            weight = pa.array(np.concatenate(weights or [np.zeros(0)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, weight], [*batch.schema.names, "weight"])

    weighed = kept.mapInArrow(run, schema_of(kept, "weight double"))
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / 2.0**53
    return weighed.withColumn("draw", F.col("weight") - F.log(-F.log(even)))


def kth_largest(values: DataFrame, k: int) -> float | None:
    """The ``k``-th largest number of a one-column table, by counting in ever finer ranges."""
    name = values.columns[0]
    while k > 0:
        low, high, n = values.agg(F.min(name), F.max(name), F.count(name)).first()
        if n <= 10_000 or low == high:
            return sorted((r[0] for r in values.collect()), reverse=True)[k - 1] if low != high else low
        place = F.least(F.lit(4095), F.floor((F.col(name) - low) / (high - low) * 4096))
        for r in sorted(values.groupBy(place.alias("place")).count().collect(), reverse=True):
            if k <= r["count"]:
                values = values.where(place == r.place)
                break
            k -= r["count"]
    return None


def resample(docs: DataFrame, target: DataFrame, odds: float = ODDS) -> DataFrame:
    """``docs`` with ``weight``, ``draw`` and ``selected``: whether the sample holds the row.

    ``target`` names the doc_id of good texts; without any, all weights are 0 and
    nothing is rejected.  Rows that tie at the limit are all selected.
    """
    weighed = weigh(docs, train(docs, target))
    drawn = materialize(weighed.select("weight", "draw"), "draws")
    k = drawn.where(F.col("weight") >= -np.log(odds)).count()
    limit = kth_largest(drawn.select("draw"), k)
    return weighed.withColumn("selected", F.col("draw") >= F.lit(float("inf") if limit is None else limit))


def good_documents(labels: DataFrame) -> DataFrame:
    """The doc_id of texts rated good; a text with contradicting ratings is not."""
    return labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log ratio of target to raw text, and whether the classifier keeps it."""
    target = good_documents(read_table(spark, folder, "labels"))
    return resample(read_documents(spark, folder), target).select("doc_id", "weight", "draw", "selected")
