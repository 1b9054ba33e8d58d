"""Packing tokenized documents into training sequences with almost no padding.

Each partition keeps a fixed number of open windows.  A document's full-length
runs become sequences of their own, and its rest goes to the window where it
leaves the least room.  If it fits none, the fullest window is topped up with the
document's next tokens and emitted.  Windows still open at the end are merged
across partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phenoanchor.llm.common import default_vocabulary, read_documents, read_file, small_batches
from phenoanchor.session import materialize

SEQUENCE = 2048
OPEN_WINDOWS = 32
#: Partitions whose open windows are merged in one task: at most 4 million tokens.
MERGED_PARTITIONS = 64
END_ID = 1
CACHED_WORDS = 600_000
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Parts(dict):
    """Little-endian ids of what the tokenizer's pre-tokenization leaves whole.  Forgetting them when full bounds memory."""

    def __init__(self, tokenizer: Tokenizer):
        self.merge = tokenizer.model.tokenize

    def __missing__(self, part: str) -> bytes:
        ids = b"".join([token.id.to_bytes(4, "little") for token in self.merge(part)])
        if len(part) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[part] = ids
        return ids


class Words(dict):
    """Little-endian ids of what stands between spaces, bounded like :class:`Parts`.

    The tokenizer drops white space and never joins what it parts, so a text's
    ids are those of its words.  It lower-cases them and parts letters from signs,
    which leaves far fewer parts to merge than there are words.
    """

    def __init__(self, vocabulary: bytes):
        tokenizer = Tokenizer.from_buffer(vocabulary)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.parts = Parts(tokenizer)

    def __missing__(self, word: str) -> bytes:
        parts = self.parts
        # Most words are plain letters, perhaps with a sign behind them, and need no look at the rules.
        if word.isascii() and word.isalpha():
            ids = parts[word.lower()]
        elif word[-1:] in (",", ".") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + parts[word[-1]]
        else:
            ids = b"".join([parts[part] for part, _ in self.split(self.normalize(word))])
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def words(vocabulary: bytes) -> Words:
    return Words(vocabulary)


class Packer:
    """The open windows of one partition.  A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, sequence: int, windows: int, first_id: int):
        self.sequence, self.windows, self.next_id = sequence, windows, first_id
        self.open: list[tuple[int, list]] = []

    def emit(self, pieces: list) -> list[tuple]:
        """One sequence as rows of PIECES."""
        rows, offset = [], 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, len(ids) // 4, bytes(ids), total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1
        return rows

    def add(self, doc: int | None, start: int, ids: memoryview, total: int) -> Iterator[tuple]:
        """Place a document's tokens; yields the rows of the sequences that this completes."""
        cut = lambda a, b: (doc, start + a, ids[4 * a : 4 * b], total)
        n, at = len(ids) // 4, 0
        while n - at >= self.sequence:
            yield from self.emit([cut(at, at + self.sequence)])
            at += self.sequence
        if n == at:
            return
        fits = [w for w, (room, _) in enumerate(self.open) if room >= n - at]
        if not fits and len(self.open) == self.windows:
            fullest = min(range(self.windows), key=lambda w: self.open[w][0])
            room, pieces = self.open.pop(fullest)
            yield from self.emit([*pieces, cut(at, at + room)])
            at += room
        if fits:
            best = min(fits, key=lambda w: self.open[w][0])
            room, pieces = self.open[best]
            pieces.append(cut(at, n))
            self.open[best] = (room - (n - at), pieces)
            if room == n - at:
                yield from self.emit(self.open.pop(best)[1])
        else:
            self.open.append((self.sequence - (n - at), [cut(at, n)]))


def merge_windows(pieces: list[tuple], sequence: int, first_id: int) -> Iterator[tuple]:
    """Join the pieces of open windows end to end and cut full sequences; the rest is cut at powers of two."""
    packer = Packer(sequence, 0, first_id)
    left = sum(len(ids) // 4 for _, _, ids, _ in pieces)
    size = lambda: sequence if left >= sequence else 1 << (left.bit_length() - 1)
    room, row = size() if left else 0, []
    for doc, start, ids, total in pieces:
        at, n = 0, len(ids) // 4
        while at < n:
            take = min(room, n - at)
            row.append((doc, start + at, ids[4 * at : 4 * (at + take)], total))
            at, room, left = at + take, room - take, left - take
            if not room:
                yield from packer.emit(row)
                room, row = size() if left else 0, []


def pack(
    docs: DataFrame, vocabulary_path: str, sequence: int = SEQUENCE, windows: int = OPEN_WINDOWS,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Tokenize ``docs`` and pack them: one row of PIECES for each piece of a document.

    Every document ends with id 1, which also stands for a null or empty text.
    Sequences hold ``sequence`` (a power of two) tokens, but for at most a few
    at the end of each group of partitions, whose lengths are smaller powers of two.
    Repeated rows are packed each, null ids are kept, and other columns are not read.
    No documents give no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    vocabulary = spark.sparkContext.broadcast(read_file(spark, vocabulary_path))
    names = [n for n in PIECES.replace(",", "").split()[::2]]

    def table(rows: list[tuple], closed: bool, part: int) -> pa.RecordBatch:
        columns = list(zip(*rows))
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        more = [pa.array([closed] * len(rows)), pa.array([part] * len(rows), pa.int32())]
        return pa.RecordBatch.from_arrays([*arrays, *more], [*names, "closed", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        packer, known = Packer(sequence, windows, part << 32), words(vocabulary.value)
        end, rows, held = np.array([END_ID], "<u4").tobytes(), [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = known.encode(value.as_py() or "") + end
                rows += packer.add(doc, 0, memoryview(ids), len(ids) // 4)
                held += len(ids)
                if held > 1 << 22 and rows:
                    yield table(rows, True, part)
                    rows, held = [], 0
        if rows:
            yield table(rows, True, part)
        if rest := [row for _, pieces in packer.open for row in packer.emit(pieces)]:
            yield table(rest, False, part)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["sequence_id", "offset"])
        pieces = list(zip(group.doc_id, group.start, group.ids, group.doc_tokens))
        first_id = (1 << 62) + (int(group.part.iloc[0]) // MERGED_PARTITIONS << 32)
        merged = pd.DataFrame(list(merge_windows(pieces, sequence, first_id)), columns=names)
        return merged.astype({"doc_id": "Int64"})

    chosen = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    packed = materialize(chosen.mapInArrow(run, f"{PIECES}, closed boolean, part int"), "packed")
    group = F.floor(F.col("part") / MERGED_PARTITIONS)
    merged = packed.where("not closed").groupBy(group).applyInPandas(merge, PIECES)
    return packed.where("closed").select(*names).unionByName(merged)


def document_sequences(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a digest of its ids."""
    path = vocabulary_path or default_vocabulary("word_bpe_49k.json")
    return describe(pack(read_documents(spark, folder), path))


def describe(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
