"""Removal of long byte strings that occur earlier in the corpus, by suffix arrays.

A repeated 100-byte string contains the same 32-byte strings wherever it occurs,
and in particular the one of least hash.  Stretches of text are therefore sorted
into shards by that hash, so equal strings meet in one shard, whose suffix array
finds them.  Stretches whose hash occurs once in the corpus cannot repeat and stay at home.
Those of a very frequent hash are sorted by the hashes of their whole 100-byte strings instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.llm.chunks import groups, shard_count, whole_chunks, with_rows
from phenoanchor.llm.common import read_documents, schema_of, small_batches
from phenoanchor.llm.ngrams import mix, run_hashes
from phenoanchor.llm.suffixes import neighbours_agree, suffix_array

LENGTH = 100
ANCHOR = 32
#: About how many bytes one suffix array covers.
ARRAY_BYTES = 1 << 20
#: Bytes hashed at once: the numbers of so many stay in a core's cache.
HASHED_BYTES = 1 << 15
#: An anchor is named once more for every so many stretches of a chunk, and is frequent from so many names on.
STRETCHES_A_NAME = 8
FREQUENT = 1024
STRETCHES = "shard int, anchor binary, row binary, doc binary, start binary, size binary, bytes binary, done boolean"


def stretches(texts: list[bytes], length: int = LENGTH, count: bool = False) -> tuple[np.ndarray, ...]:
    """(anchor, text index, start, end) of the stretches that hold all ``length``-byte strings of ``texts``.

    With ``count`` also how often each stretch holds its anchor.

    Strings that start next to each other and share their anchor, the least hash
    of their ``ANCHOR``-byte strings, form a stretch.
    """
    found = []
    for first, part in groups(texts, HASHED_BYTES):
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        offsets = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(part), np.uint8)
        if len(data) < length:
            continue
        places = np.arange(len(data) - ANCHOR + 1)
        hashes = run_hashes(data, places, places + ANCHOR)
        least, width = hashes, 1
        wanted = length - ANCHOR + 1
        while width < wanted:
            more = min(width, wanted - width)
            least = np.minimum(least[:-more], least[more:])
            width += more
        own = np.repeat(np.arange(len(part)), sizes)[: len(least)]
        inside = np.arange(len(least)) + length <= (offsets + sizes)[own]
        cut = np.ones(len(least), bool)
        cut[1:] = (least[1:] != least[:-1]) | (own[1:] != own[:-1]) | (inside[1:] != inside[:-1])
        a = np.flatnonzero(cut)
        b = np.append(a[1:], len(least))
        a, b = a[inside[a]], b[inside[a]]
        text = own[a]
        found.append((least[a], text + first, a - offsets[text], b - 1 + length - offsets[text]))
        if count:
            many = b - a + wanted - 1
            ends = np.cumsum(many)
            same = hashes[np.arange(many.sum()) + np.repeat(a - ends + many, many)] == np.repeat(least[a], many)
            found[-1] += (np.add.reduceat(same, ends - many, dtype=np.int64) if len(a) else many,)
    if not found:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3 + count))
    return tuple(np.concatenate(x) for x in zip(*found))


def same_strings(pieces: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(hash, piece index, start, end) of all ``length``-byte strings of ``pieces``; equal ones in a row are one run."""
    found = []
    for first, part in groups(pieces, HASHED_BYTES):
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        many = sizes - length + 1
        own = np.repeat(np.arange(len(part)), many)
        start = np.arange(many.sum()) - (np.cumsum(many) - many)[own]
        at = start + (np.cumsum(sizes) - sizes)[own]
        key = run_hashes(np.frombuffer(b"".join(part), np.uint8), at, at + length)
        a = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1])))
        b = np.append(a[1:], len(key)) - 1
        found.append((key[a], own[a] + first, start[a], start[b] + length))
    return tuple(np.concatenate(x) for x in zip(*found))


def seen_before(pieces: list[bytes]) -> np.ndarray:
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(p, i) != i for i, p in enumerate(pieces)), bool, len(pieces))


def hold_repeats(data: np.ndarray, sizes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the pieces that make up ``data`` hold a ``length``-byte string that occurs again in any of them.

    Told by hashes, so that a piece without repeats may rarely count too.
    """
    many = sizes - length + 1
    first = np.cumsum(many) - many
    at = np.arange(many.sum()) + np.repeat(np.cumsum(sizes) - sizes - first, many)
    key = run_hashes(data, at, at + length)
    order = np.argsort(key)
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    again = np.zeros(len(key), bool)
    again[order[same]] = again[order[same + 1]] = True
    return np.logical_or.reduceat(again, first)


def by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, its places) for every shard that occurs, the places in order."""
    order = np.argsort(shard, kind="stable")
    used, first = np.unique(shard[order], return_index=True)
    return zip(used.tolist(), np.split(order, first[1:]))


def repeated_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether each place of ``data`` starts a ``length``-byte string that also starts at an earlier place.

    Only strings that lie within one of the runs ``starts`` to ``ends`` count.
    """
    order = suffix_array(data, length)
    group = np.cumsum(~neighbours_agree(data, order, length))
    counted = np.zeros(len(data) + 1, np.int64)
    np.add.at(counted, starts, 1)
    np.add.at(counted, ends - length + 1, -1)
    counts = np.cumsum(counted)[:-1][order] > 0
    order, group = order[counts], group[counts]
    out = np.zeros(len(data), bool)
    if len(order):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        least = np.minimum.reduceat(order, first)
        out[order] = order != np.repeat(least, np.diff(np.append(first, len(order))))
    return out


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(_row, first, last): stretches of bytes to remove from the rows of ``docs`` (doc_id, text, _row, _chunk)."""
    shards = shard_count(docs)
    small_batches(docs.sparkSession)
    numbers = lambda x, kind=np.int64: np.frombuffer(x, kind)
    encoded = lambda texts: [(t or "").encode() for t in texts]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's distinct anchors for each shard; those that repeat inside the chunk come twice or more."""
        for chunk, rows in whole_chunks(batches):
            anchor, *_, held = stretches(encoded(rows["text"].to_pylist()), length, count=True)
            anchor, count = np.unique(np.concatenate([anchor, anchor[held > 1]]), return_counts=True)
            anchor = np.repeat(anchor, 1 + (count > 1) + count // STRETCHES_A_NAME)
            packed = [(s, anchor[at].tobytes()) for s, at in by_shard((anchor % np.uint64(shards)).astype(int)) if len(at)]
            used, packed = zip(*packed) if packed else ((), ())
            columns = [pa.array([chunk] * len(used), pa.int64()), pa.array(used, pa.int32()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_chunk", "shard", "anchors"])

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        """Of each chunk's anchors, those that occur more than once in the corpus, and the frequent ones again."""
        own = numbers(b"".join(rows.anchors), np.uint64)
        chunk = np.repeat(np.arange(len(rows)), rows.anchors.map(len) // 8)
        order = np.argsort(own, kind="stable")
        own, chunk = own[order], chunk[order]
        new = np.append(True, own[1:] != own[:-1])
        count = np.diff(np.append(np.flatnonzero(new), len(own)))[np.cumsum(new) - 1]
        # Names of one chunk stand together, and one of them is enough.
        new[1:] |= chunk[1:] != chunk[:-1]

        def answer(least: int) -> list[bytes]:
            asked = np.flatnonzero(new & (count > least))
            asked = asked[np.argsort(chunk[asked], kind="stable")]
            ends = np.searchsorted(chunk[asked], np.arange(1, len(rows)))
            return [x.tobytes() for x in np.split(own[asked], ends)]

        return pd.DataFrame({"_chunk": rows._chunk, "anchors": answer(1), "frequent": answer(FREQUENT)})

    def gather(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """The stretches of a chunk that may repeat.  Of equal ones only the first moves on; the rest is done."""
        texts = texts.sort_values(["doc_id", "_row"], na_position="first")
        raw = encoded(texts.text)
        anchor, text, start, end = stretches(raw, length)
        among = lambda column: np.isin(anchor, np.concatenate([numbers(x, np.uint64) for x in column] or [anchor[:0]]))
        known = among(answers.anchors)
        anchor, text, start, end = anchor[known], text[known], start[known], end[known]
        pieces = [raw[t][a:b] for t, a, b in zip(text.tolist(), start.tolist(), end.tolist())]
        done = seen_before(pieces)
        split = among(answers.frequent) & ~done
        if split.any():
            # One task would get all stretches around a frequent passage; equal strings also meet by their own hash.
            old, rest = np.flatnonzero(split), np.flatnonzero(~split)
            key, piece, a, b = same_strings([pieces[i] for i in old.tolist()], length)
            of = old[piece]
            parts = [pieces[i][x:y] for i, x, y in zip(of.tolist(), a.tolist(), b.tolist())]
            pieces = [pieces[i] for i in rest.tolist()] + parts
            done = np.concatenate([done[rest], seen_before(parts)])
            anchor, text = np.concatenate([anchor[rest], key]), np.concatenate([text[rest], text[of]])
            start, end = np.concatenate([start[rest], start[of] + a]), np.concatenate([end[rest], start[of] + b])
        rows, ids = texts._row.to_numpy(), texts.doc_id.fillna(-(2**63)).to_numpy(np.int64)
        out = []
        for s, places in by_shard((anchor % np.uint64(shards)).astype(int)):
            for over in (False, True):
                at = places[done[places] == over]
                if len(at):
                    body = b"" if over else pa.compress(b"".join([pieces[i] for i in at.tolist()]), "zstd", asbytes=True)
                    packed = [x.astype(np.int64).tobytes() for x in (anchor.view(np.int64)[at], rows[text[at]], ids[text[at]], start[at], (end - start)[at])]
                    out.append((s, *packed, body, over))
        return pd.DataFrame(out, columns=["shard", "anchor", "row", "doc", "start", "size", "bytes", "done"])

    def search(packed: pd.DataFrame) -> pd.DataFrame:
        """The bytes of a shard's stretches that an earlier string covers."""
        over, rest = packed[packed.done], packed[~packed.done]
        row, start, size = (numbers(b"".join(over[c])) for c in ("row", "start", "size"))
        found = [(row, start, start + size)]
        anchor, row, doc, start, size = (numbers(b"".join(rest[c])) for c in ("anchor", "row", "doc", "start", "size"))
        whole = [pa.decompress(x, numbers(s).sum(), "zstd", asbytes=True) for x, s in zip(rest.bytes, rest["size"])]
        data = np.frombuffer(b"".join(whole), np.uint8)
        at = np.cumsum(size) - size
        parts = -(-len(data) // ARRAY_BYTES)
        part = mix(anchor.view(np.uint64)) % np.uint64(max(parts, 1))
        corpus_order = lambda own: own[np.lexsort((start[own], row[own], doc[own]))]
        left: list[np.ndarray] = []
        for p in range(parts):
            # In the order of the corpus, so that an earlier place is an earlier string.
            own = corpus_order(np.flatnonzero(part == p))
            # All strings of a stretch that another chunk holds too start earlier there.
            again = seen_before([data[a:b].tobytes() for a, b in zip(at[own].tolist(), (at + size)[own].tolist())])
            same, own = own[again], own[~again]
            found.append((row[same], start[same], (start + size)[same]))
            if len(own):
                # Most stretches share no more than their anchor, and need no place in a suffix array.
                left.append(own[hold_repeats(pick(data, at[own], size[own]), size[own], length)])
            if left and (p == parts - 1 or sum(size[x].sum() for x in left) >= ARRAY_BYTES):
                own, left = corpus_order(np.concatenate(left)), []
                if len(own):
                    found.append(cut_out(pick(data, at[own], size[own]), size[own], row[own], start[own]))
        return pd.DataFrame(dict(zip(("_row", "first", "last"), map(np.concatenate, zip(*found)))))

    def pick(data, places, size):
        return data[np.repeat(places - np.cumsum(size) + size, size) + np.arange(size.sum())]

    def cut_out(data, size, row, start):
        """(row, first, last) of the repeated bytes in the stretches that make up ``data``."""
        at = np.cumsum(size) - size
        hit = np.flatnonzero(repeated_starts(data, at, at + size, length))
        owner = np.searchsorted(at, hit, side="right") - 1
        fresh = np.ones(len(hit), bool)
        fresh[1:] = (np.diff(hit) > 1) | (np.diff(owner) > 0)
        a = np.flatnonzero(fresh)
        b = np.append(a[1:], len(hit))[: len(a)] - 1
        shift = start[owner] - at[owner]
        return row[owner[a]], (hit + shift)[a], (hit + shift)[b] + length

    chosen = docs.select("_chunk", "_row", F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    asked = chosen.select("_chunk", "text").mapInArrow(anchors, "_chunk bigint, shard int, anchors binary")
    answers = asked.groupBy("shard").applyInPandas(repeated, "_chunk bigint, anchors binary, frequent binary")
    moved = chosen.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInPandas(gather, STRETCHES)
    return moved.groupBy("shard").applyInPandas(search, "_row bigint, first bigint, last bigint")


def whole_characters(raw: bytes, first: int, last: int) -> tuple[int, int]:
    """The least span of whole UTF-8 characters that holds the bytes from ``first`` to ``last``."""
    while first > 0 and raw[first] & 0xC0 == 0x80:
        first -= 1
    while last < len(raw) and raw[last] & 0xC0 == 0x80:
        last += 1
    return first, last


def remove_repeats(docs: DataFrame, length: int = LENGTH, characters: bool = False) -> DataFrame:
    """Add what is left of each text when repeated strings are cut out.

    A byte goes if a ``length``-byte string over it also starts earlier: in a
    smaller doc_id, or earlier in the same document.  With ``characters``, a character
    of which only some bytes would go goes whole.  Adds ``kept`` (the bytes that
    stay), ``n_bytes``, ``n_removed`` and ``n_spans``, in place of columns so
    named.  Null texts count as empty.  Null ids come first, and rows with
    the same id follow each other as stored.  ``docs`` must be a stored table (see ``with_rows``).
    """
    docs = with_rows(docs.drop("kept", "n_bytes", "n_removed", "n_spans"))
    spans = find_repeats(docs, length).groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_spans")
    )
    rows = docs.drop("_chunk").join(spans, "_row", "left").drop("_row")
    at, of = rows.columns.index("text"), rows.columns.index("_spans")
    more = ["kept", "n_bytes", "n_removed", "n_spans"]

    def cut(text: str | None, spans: pa.ListScalar) -> tuple[bytes, int, int, int]:
        raw = (text or "").encode()
        if not spans.is_valid:
            return raw, len(raw), 0, 0
        kept, end, runs = [], -1, 0
        for first, last in zip(*(x.to_pylist() for x in spans.values.flatten())):
            if characters:
                first, last = whole_characters(raw, first, last)
            if first > end:
                kept.append(raw[max(end, 0) : first])
                runs += 1
            end = max(end, last)
        kept = b"".join([*kept, raw[end:]])
        return kept, len(raw), len(raw) - len(kept), runs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = zip(*map(cut, batch.column(at).to_pylist(), batch.column(of)))
                added = [pa.array(x, k) for x, k in zip(found, [pa.binary(), *[pa.int64()] * 3])]
                columns = [c for i, c in enumerate(batch.columns) if i != of]
                names = [n for i, n in enumerate(batch.schema.names) if i != of]
                yield pa.RecordBatch.from_arrays([*columns, *added], [*names, *more])

    return rows.mapInArrow(run, schema_of(rows.drop("_spans"), "kept binary", *(f"{c} bigint" for c in more[1:])))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier 100-byte string, and a digest of what is left."""
    cut = remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
