"""Byte-level BPE and packing against the public tokenizer libraries."""

import base64
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phenoanchor.llm import byte_bpe, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
ODD = [None, "", " ", "a", "\n\n", "  x", " \n x ", "it's we'll've 'sa' !'s ''s 'S", "don't stop  now\x1c\x1f",
       "<|endoftext|> ok", "a\0b\0", "naïve ÉTÉ ⅷ²³ 数字１２", "😀😀 é", "z" * 5000, "ab " * 3000, "'", "x'", "'r", "'re"]


@pytest.fixture(scope="module")
def known():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_slices_and_merges_match_the_library(known):
    rng = random.Random(3)
    alphabet = "abstrevmdl'' ' \n\t  .,19é 　!"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(4000)] + [t or "" for t in ODD]
    ids, bounds = byte_bpe.codec(open(RANKS, "rb").read()).encode(texts)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == known.encode_ordinary(text), text


def test_round_trip_with_odd_rows_and_clashing_names(spark, known):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert bytes(r.decoded).decode() == (ODD[r.doc_id] or "") and r.ids == known.encode_ordinary(ODD[r.doc_id] or "")
    r = next(r for r in rows if len(r.ids) > 9)
    own = byte_bpe.codec(open(RANKS, "rb").read())
    assert own.decode(np.array(r.ids[3:7]), np.array(r.offsets[3:7])) == bytes(r.decoded)[r.offsets[3] : r.offsets[7]]
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


def check_pieces(rows, texts, sequence=2048):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(by_doc[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == sequence or at < sequence and at & (at - 1) == 0


def test_every_id_lies_in_one_piece(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    check_pieces(packing.document_sequences(spark, small_dir).collect(), texts)


def test_odd_documents_pack(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD * 9)], "doc_id long, text string, length int")
    path = f"{FOLDER}/word_bpe_49k.json"
    rows = packing.describe(packing.pack(docs.repartition(5), path, sequence=64, windows=3)).collect()
    check_pieces(rows, dict(enumerate(ODD * 9)), 64)
    assert packing.pack(docs.limit(0), path).count() == 0
    twins = spark.createDataFrame([(None, "a"), (None, "a")], "doc_id long, text string")
    assert packing.pack(twins, path).agg(F.sum("length")).first()[0] == 4
