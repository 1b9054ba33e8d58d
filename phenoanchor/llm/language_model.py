"""Scoring texts by a word bigram model with deleted interpolation.

The probability of a word is a mix of its share after the word before, its share
in all text, and an even share.  How much each counts depends on how often the
word before was seen.  These weights are learned by expectation-maximisation on
a part of the training texts whose own counts are deleted first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.llm.chunks import groups, shard_count, whole_chunks, with_rows
from phenoanchor.llm.common import read_documents, small_batches
from phenoanchor.llm.ngrams import mix, words
from phenoanchor.session import materialize

START, END = np.uint64(1), np.uint64(2)
BUCKETS = 40
ROUNDS = 50
#: Learned from in full, in the part whose counts are deleted to learn the weights, or not at all.
KEPT, DELETED, HELD_OUT = range(3)
BLOCKS = "_chunk bigint, ids array<bigint>, part array<bigint>, sizes array<bigint>, body binary"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token, token before, text index) of all texts in order; each text is closed by END."""
    found = []
    for first, part in groups(texts):
        word, text = words([t.decode() for t in part])
        ends = np.searchsorted(text, np.arange(len(part)), side="right")
        token = np.insert(word, ends, END)
        text = np.insert(text, ends, np.arange(len(part)))
        before = np.concatenate(([START], token[:-1]))
        before[before == END] = START
        found.append((token, before, text + first))
    return tuple(np.concatenate(x) for x in zip(*found))


def pairs(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + token)


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys by shard, where each shard begins and the last ends, place of every key among them)."""
    kinds, place = np.unique(keys, return_inverse=True)
    shard = (kinds % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return kinds[order], np.searchsorted(shard[order], np.arange(shards + 1)), back[place]


def used_shards(dealt: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """The shards that hold a key in some result of :func:`by_shard`: never more than there are keys."""
    return np.flatnonzero(sum(np.diff(cuts) for _, cuts, _ in dealt))


def pack_counts(x: np.ndarray) -> bytes:
    """Counts as compressed numbers; most are tiny."""
    return pa.compress(x.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack_counts(x: bytes, n: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(x, 8 * n, "zstd", asbytes=True), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view("<i8").reshape(-1)


def pack_keys(x: np.ndarray) -> bytes:
    """The upper 48 bits.  In a shard of a few million keys two hardly ever agree in them."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def unpack_keys(x: bytes) -> np.ndarray:
    out = np.zeros((len(x) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(x, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).reshape(-1)


def unpack_texts(body: bytes, sizes: np.ndarray) -> list[bytes]:
    whole = pa.decompress(body, int(sum(sizes)), "zstd", asbytes=True)
    ends = np.cumsum(sizes)
    return [whole[a:b] for a, b in zip(ends - sizes, ends)]


def learn_weights(seen: pd.DataFrame) -> np.ndarray:
    """The share of pair, word and even probability for each bucket, from rows (bucket, pair, word, even, n)."""
    weights = np.full((BUCKETS + 1, 3), 1 / 3)
    shares = seen[["pair", "word", "even"]].to_numpy(float)
    n = seen.n.to_numpy(float)[:, None]
    # The last row pools all buckets; it serves those without events.
    for bucket in range(BUCKETS + 1):
        own = (seen.bucket == bucket).to_numpy() if bucket < BUCKETS else np.ones(len(seen), bool)
        for _ in range(ROUNDS if own.any() else 0):
            part = shares[own] * weights[bucket]
            weights[bucket] = (n[own] * part / part.sum(1, keepdims=True)).sum(0) / n[own].sum()
    empty = ~np.isin(np.arange(BUCKETS), seen.bucket)
    weights[:BUCKETS][empty] = weights[BUCKETS]
    # Nothing is known after a word that was never seen.
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights[:BUCKETS]


def score(docs: DataFrame, part: Column) -> DataFrame:
    """Score all ``docs`` (doc_id, text); ``part`` says for each whether it is KEPT, DELETED or HELD_OUT.

    Returns SCORES: log10 probabilities of the whole text under the model and
    under smoothed word counts (``base_score``).  A null or empty text has one token, its end.
    Repeated rows are scored each.  The chunks are stored once and every pass reads
    these, as another scan of ``docs`` may number its rows anew.
    """
    small_batches(docs.sparkSession)
    shards = shard_count(docs)
    docs = with_rows(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", part.cast("bigint").alias("part")))

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row a chunk: its texts, compressed."""
        for chunk, rows in whole_chunks(batches):
            texts = [(t or "").encode() for t in rows["text"].to_pylist()]
            body = pa.compress(b"".join(texts), "zstd", asbytes=True)
            ids, of = rows["doc_id"].to_pylist(), rows["part"].to_pylist()
            yield pa.RecordBatch.from_pydict({"_chunk": [chunk], "ids": [ids], "part": [of], "sizes": [[len(t) for t in texts]], "body": [body]})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's distinct words and pairs for each shard that has some, with their counts in both training parts."""
        for chunk, of, sizes, body in (row for batch in batches for row in zip(*batch.columns)):
            token, before, text = tokens(unpack_texts(body.as_py(), sizes.values.to_numpy()))
            of = of.values.to_numpy()[text]
            dealt = [by_shard(keys, shards) for keys in (token, pairs(before, token))]
            used, columns = used_shards(dealt), []
            for (kinds, cuts, place), pack in zip(dealt, (lambda x: x.tobytes(), pack_keys)):
                counts = [np.bincount(place[of == p], minlength=len(kinds)) for p in (KEPT, DELETED)]
                spans = list(zip(cuts[used], cuts[used + 1]))
                columns += [[pack(kinds[a:b]) for a, b in spans], *([pack_counts(c[a:b]) for a, b in spans] for c in counts)]
            arrays = [pa.array([chunk.as_py()] * len(used), pa.int64()), pa.array(used, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["_chunk", "shard", "words", "w0", "w1", "pairs", "p0", "p1"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        """For each chunk its keys' counts in the corpus, in the order of its question."""
        out = {"_chunk": rows._chunk, "shard": rows.shard}
        for kind, unpack in (("words", lambda x: np.frombuffer(x, np.uint64)), ("pairs", unpack_keys)):
            keys = [unpack(x) for x in rows[kind]]
            _, place = np.unique(np.concatenate(keys), return_inverse=True)
            cuts = np.cumsum([len(x) for x in keys])[:-1]
            for p in "01":
                own = np.concatenate([unpack_counts(x, len(k)) for x, k in zip(rows[kind[0] + p], keys)])
                total = np.bincount(place, own).astype(np.int64)
                out[kind[0] + p] = [pack_counts(x) for x in np.split(total[place], cuts)]
                if kind == "words":
                    seen = total if p == "0" else np.stack([seen, total])
            if kind == "words":
                first = np.arange(len(rows)) == 0
                out |= {"n0": first * seen[0].sum(), "n1": first * seen[1].sum()}
                out |= {"v0": first * (seen[0] > 0).sum(), "v": first * (seen.sum(0) > 0).sum()}
        return pd.DataFrame(out)

    question = ", ".join(["_chunk bigint", "shard int", *(f"{c} binary" for c in ("words", "w0", "w1", "pairs", "p0", "p1"))])
    reply = ", ".join(["_chunk bigint", "shard int", *(f"{c} binary" for c in ("w0", "w1")), "n0 bigint", "n1 bigint", "v0 bigint", "v bigint", "p0 binary", "p1 binary"])
    blocks = materialize(docs.select("_chunk", "doc_id", "text", "part").mapInArrow(block, BLOCKS), "chunks")
    asked = blocks.select("_chunk", "part", "sizes", "body").mapInArrow(ask, question)
    answers = materialize(asked.groupBy("shard").applyInPandas(answer, reply), "counts")
    totals = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n0", "n1", "v0", "v"))).first()

    def counted(block: pd.DataFrame, replies: pd.DataFrame):
        """(token, text, counts of word, word before and pair in both parts) of a chunk."""
        row = block.iloc[0]
        token, before, text = tokens(unpack_texts(row.body, row.sizes))
        dealt = [by_shard(keys, shards) for keys in (token, pairs(before, token))]
        used, replies = used_shards(dealt), replies.sort_values("shard")
        if not np.array_equal(replies.shard, used):
            raise RuntimeError(f"chunk {row._chunk} has counts from {len(replies)} of {len(used)} shards")
        counts = []
        for letter, (_, cuts, place) in zip("wp", dealt):
            for p in "01":
                whole = np.concatenate([unpack_counts(x, n) for x, n in zip(replies[letter + p], np.diff(cuts)[used])])
                counts.append(whole[place])
        word, pair = np.stack(counts[:2]), np.stack(counts[2:])
        # What stands before a token is the token before it; before a text stand as many starts as there are ends.
        end = word[:, token == END][:, :1]
        context = np.where(before == START, end, np.roll(word, 1, axis=1))
        return row, token, text, word, context, pair

    def bucket(seen: np.ndarray) -> np.ndarray:
        return np.minimum(np.ceil(np.log2(seen + 1)).astype(np.int64), BUCKETS - 1)

    def events(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        """How often each mix of probabilities occurs in the deleted part, seen from the kept part's counts."""
        names = ["bucket", "pair", "word", "n"]
        if not len(block):
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in names})
        row, _, text, word, context, pair = counted(block, replies)
        own = np.asarray(row.part)[text] == DELETED
        word, context, pair = word[0, own], context[0, own], pair[0, own]
        # In quarters of a power of two, so that the table stays small at any size; 1 stands for none.
        step = lambda a, b: np.where(a > 0, np.round(4 * np.log2(np.maximum(a, 1) / np.maximum(b, 1))), 1).astype(np.int64)
        found = pd.DataFrame({"bucket": bucket(context), "pair": step(pair, context), "word": step(word, np.int64(totals.n0))})
        return found.groupby(names[:3], as_index=False).size().rename(columns={"size": "n"})[names]

    def rate(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame({c.split()[0]: [] for c in SCORES.split(", ")})
        row, _, text, *counts = counted(block, replies)
        word, context, pair = (c.sum(0) for c in counts)
        mixed = np.column_stack([pair / np.maximum(context, 1), word / max(n, 1), np.full(len(word), 1 / (v + 1))])
        chance = (weights[bucket(context)] * mixed).sum(1)
        sums = lambda x: np.bincount(text, x, minlength=len(row.ids))
        return pd.DataFrame({
            "doc_id": pd.array(row.ids, "Int64") if len(row.ids) else [], "held_out": np.asarray(row.part) == HELD_OUT,
            "n_tokens": sums(None), "n_known": sums(word > 0).astype(np.int64), "train_tokens": n,
            "base_score": sums(np.log10((word + 1) / (n + v + 1))), "score": sums(np.log10(chance)),
        })

    def chunked(blocks: DataFrame):
        return blocks.groupBy("_chunk").cogroup(answers.select("_chunk", "shard", "w0", "w1", "p0", "p1").groupBy("_chunk"))

    n, v = totals.n0 + totals.n1, totals.v
    learned = blocks.where(F.array_contains("part", F.lit(DELETED).cast("bigint")))
    seen = chunked(learned).applyInPandas(events, "bucket bigint, pair bigint, word bigint, n bigint")
    seen = seen.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()  # bounded by the steps
    chance = lambda step: np.where(step == 1, 0.0, 2.0 ** (np.minimum(step, 0) / 4))
    weights = learn_weights(seen.assign(pair=chance(seen.pair), word=chance(seen.word), even=1 / (totals.v0 + 1)))
    return chunked(blocks).applyInPandas(rate, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of those whose crc32(doc_id) modulo 7 is not 2."""
    seventh = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(0))
    part = F.when(seventh == 2, HELD_OUT).when(seventh == 3, DELETED).otherwise(KEPT)
    return score(read_documents(spark, folder), part)
