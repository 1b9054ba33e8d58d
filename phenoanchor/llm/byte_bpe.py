"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut before they are merged.  Each code point becomes a small symbol
(letter, number, other, kinds of white space), and each symbol is a function on
the states of a cutting automaton.  Composition of such functions is associative,
so the state before every code point comes from a scan over blocks of text at
once, with no regular expression.  The slices go through a cache of merged
pieces.  The byte offset of every token is kept, so that any run of tokens can
be decoded in place.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoanchor.llm.common import default_vocabulary, read_documents, read_file, schema_of, small_batches

# States: at a boundary; in a run of letters, numbers, others; after a joining
# space; in white space; with one or two more letters of a contraction to come.
FRESH, LETTERS, NUMBERS, OTHERS, JOINING, SPACES, ONE_MORE, TWO_MORE = range(8)
# Symbols.  LAST_SPACE and LAST_BLANK (other white space) stand before a visible
# code point; BLANK is white space before more white space or the end.  SHORT and
# LONG are apostrophes before one or two letters of a contraction.
LETTER, NUMBER, OTHER, LAST_SPACE, LAST_BLANK, BLANK, SHORT, LONG, END = range(9)
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
GROUP_CHARS = 1 << 20
CACHED_PIECES = 800_000
#: Pieces up to this length are merged in a plain list, longer ones with a heap.
SHORT_PIECE = 100
NO_RANK = 1 << 40


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a slice begins at this symbol."""
    if symbol == END:
        return FRESH, True
    if state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if symbol == BLANK:
        return SPACES, state != SPACES
    if symbol in (LAST_SPACE, LAST_BLANK):
        return (JOINING if symbol == LAST_SPACE else FRESH), True
    if symbol in (SHORT, LONG):
        if state not in (OTHERS, JOINING):
            return (ONE_MORE if symbol == SHORT else TWO_MORE), True
        symbol = OTHER
    run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS}[symbol]
    return run, state not in (run, JOINING)


@cache
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(function of each symbol, composition table, next state of each function, boundary by state and symbol)."""
    functions = [tuple(step(s, x)[0] for s in range(8)) for x in range(9)]
    known = {f: i for i, f in enumerate(dict.fromkeys(functions))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in functions:
            if (h := tuple(g[s] for s in f)) not in known:
                known[h] = len(known)
                todo.append(h)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    starts = np.array([[step(s, x)[1] for x in range(9)] for s in range(8)])
    return np.array([known[f] for f in functions], np.uint16), compose, np.array(list(known), np.uint8), starts


@cache
def classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[[ord(c) for c in WHITE]] = BLANK
    return table


def scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """The composition of all functions up to and with each one."""
    n, width = len(functions), 64
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], functions[i]]
        return out
    rows = -(-n // width)
    padded = np.zeros(rows * width, np.uint16)
    padded[:n] = functions
    blocks = np.ascontiguousarray(padded.reshape(rows, width).T)
    for i in range(1, width):
        blocks[i] = compose[blocks[i - 1], blocks[i]]
    before = scan(blocks[-1], compose)[:-1]
    blocks[:, 1:] = compose[before[None, :], blocks[:, 1:]]
    return blocks.T.reshape(-1)[:n]


def slice_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where slices begin in texts that stand one after another; ``ends`` are the places of their end marks."""
    symbol = classes()[codes]
    symbol[ends] = END
    white = symbol == BLANK
    last = np.flatnonzero(white[:-1] & ~white[1:] & (symbol[1:] != END))
    symbol[last] = np.where(codes[last] == ord(" "), LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[symbol[quotes] == OTHER]
    letter = lambda k: np.where(symbol[np.minimum(quotes + k, len(codes) - 1)] == LETTER, codes[np.minimum(quotes + k, len(codes) - 1)], 0)
    one, two = letter(1), letter(2)
    symbol[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    symbol[quotes[np.logical_or.reduce(pairs)]] = LONG
    of_symbol, compose, states, starts = automaton()
    after = scan(of_symbol[symbol], compose)
    state = np.concatenate(([FRESH], states[after[:-1], FRESH]))
    return np.flatnonzero(starts[state, symbol])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the neighbouring pair of least rank until none is known; ties go to the left."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    if len(parts) <= SHORT_PIECE:
        rank = ranks.get
        found = [rank(piece[i : i + 2], NO_RANK) for i in range(len(parts) - 1)]
        while found and (least := min(found)) < NO_RANK:
            i = found.index(least)
            parts[i] += parts.pop(i + 1)
            del found[i]
            if i < len(found):
                found[i] = rank(parts[i] + parts[i + 1], NO_RANK)
            if i:
                found[i - 1] = rank(parts[i - 1] + parts[i], NO_RANK)
        return [ranks[p] for p in parts]
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    heap = [(r, i, parts[i] + parts[i + 1]) for i in range(len(parts) - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, joined = heapq.heappop(heap)
        j = after[i]
        if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != joined:
            continue
        parts[i], parts[j] = joined, None
        after[i] = k = after[j]
        if k < len(parts):
            before[k] = i
            if (r := ranks.get(joined + parts[k])) is not None:
                heapq.heappush(heap, (r, i, joined + parts[k]))
        if (h := before[i]) >= 0 and (r := ranks.get(parts[h] + joined)) is not None:
            heapq.heappush(heap, (r, h, parts[h] + joined))
    return [ranks[p] for p in parts if p is not None]


class Pieces(dict):
    """Merged slices as little-endian ids.  Forgetting them when full bounds memory."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", merge(piece.encode(), self.ranks)).tobytes()
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """A rank file of lines with a base64 token and its id."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines.splitlines()) if t}
        self.pieces = Pieces(self.ranks)
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for t, i in self.ranks.items():
            tokens[i] = t
        self.lengths = np.fromiter(map(len, tokens), np.int32, size)
        self.places = np.concatenate(([0], np.cumsum(self.lengths)[:-1]))
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts after one another, and where each text's ids begin (and the last end)."""
        joined = "\0".join(texts) + "\0"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = slice_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
        marks = np.searchsorted(starts, ends)
        cuts = starts.tolist()
        ids, first = [], 0
        for mark in marks.tolist():
            own = cuts[first : mark + 1]
            ids.append(b"".join(map(self.pieces.__getitem__, [joined[a:b] for a, b in zip(own, own[1:])])))
            first = mark + 1
        bounds = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids])))
        return np.frombuffer(b"".join(ids), np.int32), bounds

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of a run of tokens, each put at its offset."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        shift = np.repeat(self.places[ids] - (offsets - offsets[0]), lengths)
        return self.bytes[np.arange(len(shift)) + shift].tobytes()


@cache
def codec(lines: bytes) -> Codec:
    return Codec(lines)


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` and ``offsets`` (the byte where each token begins in the text) to ``docs``.

    Special tokens are ordinary text.  A null or empty text has no ids.
    Columns named ``ids`` or ``offsets`` are replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)
    lines = spark.sparkContext.broadcast(read_file(spark, ranks_path))
    kept = docs.drop("ids", "offsets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(lines.value)
        for whole in batches:
            texts = whole.column(text).to_pylist()
            first = size = 0
            for i, t in enumerate(texts):
                size += len(t or "")
                if size >= GROUP_CHARS or i == len(texts) - 1:
                    batch = whole.slice(first, i + 1 - first)
                    ids, bounds = own.encode([t or "" for t in texts[first : i + 1]])
                    lengths = own.lengths[ids]
                    ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
                    offsets = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
                    at = pa.array(bounds, pa.int32())
                    lists = [pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (ids, offsets)]
                    yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "ids", "offsets"])
                    first, size = i + 1, 0

    return kept.mapInArrow(run, schema_of(kept, "ids array<int>", "offsets array<int>"))


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` and ``offsets`` stand for; it replaces a column of that name."""
    spark = tokens.sparkSession
    lines = spark.sparkContext.broadcast(read_file(spark, ranks_path))
    kept = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(lines.value)
        for batch in batches:
            runs = zip(batch.column("ids"), batch.column("offsets"))
            out = [own.decode(*(x.values.to_numpy() for x in pair)) if pair[0].is_valid else None for pair in runs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, schema_of(kept, "decoded binary"))


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of all documents' ids and of the bytes they decode to."""
    path = ranks_path or default_vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = decode(encode(read_documents(spark, folder).select("doc_id", "text"), path).drop("text"), path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
