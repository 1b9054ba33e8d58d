"""How far the sources of each language differ in their words, in exact arithmetic.

A source gives every word a share p, from how often it uses it.  Two sources differ
by the sum of (p - q)**2 / (p + q) over all words.  Most words are rare, and words
that occur equally often in a source have equal shares there.  So the vocabulary is
ordered such that equal counts lie together, each source's column of counts becomes a list of
runs, and two sources are compared run by run instead of word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoanchor.llm.chunks import shard_count
from phenoanchor.llm.common import look_up, read_documents, small_batches
from phenoanchor.llm.ngrams import ODD, mix, run_hashes
from phenoanchor.session import materialize

#: Documents of a language that must hold a word for it to count.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000
#: Bytes of text counted at once, and counts that a merging task takes in before it adds up equal words.
TEXT_BYTES = 1 << 24
HELD_WORDS = 1 << 20
#: Counts in one comparison task: different rows of the vocabulary times sources.
CELLS = 1 << 20

COLUMNS = ["lang", "source", "term", "count", "docs"]
# Letters A-Z become small ones, and every other ASCII sign but a-z a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def tally(texts: list[bytes], names: list[tuple[str, str]], shards: int) -> pa.RecordBatch:
    """How often each word occurs in these texts, and in how many, for each (lang, source) of ``names``.

    One row for every shard lists its words.  Words are told apart by 64-bit hashes, mixed with their source's number.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).translate(WORD_BYTES), np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.append(0, edges)
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    numbers: dict[tuple[str, str], int] = {}
    group = np.array([numbers.setdefault(n, len(numbers)) for n in names])[text]
    hashes = run_hashes(data, starts, ends)
    key = mix(hashes + group.astype(np.uint64) * np.uint64(ODD))
    order = np.argsort(key, kind="stable")
    key, text = key[order], text[order]
    new = np.diff(key, prepend=~key[:1]) != 0
    first = np.flatnonzero(new)
    # Rows of a word keep the order of their texts.
    docs = np.add.reduceat(new | (np.diff(text, prepend=-1) != 0), first, dtype=np.int64) if len(first) else first
    count = np.diff(first, append=len(key))
    shard = hashes[order[first]] % np.uint64(shards)
    row = np.argsort(shard)
    shard, count, docs, first = shard[row], count[row], docs[row], order[first[row]]
    size = ends[first] - starts[first]
    limits = np.append(0, np.cumsum(size))
    places = np.repeat(starts[first] - limits[:-1], size) + np.arange(limits[-1])
    words = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(limits.astype(np.int32)), pa.py_buffer(data[places])])
    sources = pa.array(group[first])
    ids, at = np.unique(shard, return_index=True)
    columns = [*(pa.array([n[k] for n in numbers], pa.string()).take(sources) for k in (0, 1)), words, count, docs]
    lists = [pa.ListArray.from_arrays(np.append(at, len(shard)).astype(np.int32), pa.array(c)) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), *lists], ["shard", *COLUMNS])


def counted(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """The words of all texts by shard, for about ``TEXT_BYTES`` of text at a time."""
    texts, names, size = [], [], 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
            texts.append(text.as_py())
            names.append((lang, source))
            size += len(texts[-1])
            if size > TEXT_BYTES:
                yield tally(texts, names, shards)
                texts, names, size = [], [], 0
    if texts:
        yield tally(texts, names, shards)


def term_hashes(words: pa.StringArray) -> np.ndarray:
    limits = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][: len(words) + 1].astype(np.int64)
    return run_hashes(np.frombuffer(words.buffers()[2] or b"", np.uint8), limits[:-1], limits[1:])


def merged(batches: Iterator[pa.RecordBatch], least_documents: int) -> Iterator[pa.RecordBatch]:
    """(lang, term, total, sources, counts) of the words in enough documents, from all rows of some shards.

    Counts are added up as they arrive, so that only different words are held.
    """
    keys = COLUMNS[:3]

    def add_up(held: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("count", "sum"), ("docs", "sum")])
        return table.rename_columns({"count_sum": "count", "docs_sum": "docs"}).select(COLUMNS)

    held, rows, limit = [], 0, HELD_WORDS
    for batch in batches:
        held.append(pa.table([batch[c].flatten() for c in COLUMNS], COLUMNS))
        rows += len(held[-1])
        if rows > limit:
            held = [add_up(held)]
            rows = len(held[0])
            limit = max(HELD_WORDS, 2 * rows)
    if held:
        table = pa.concat_tables(held).combine_chunks()
        # Most words are rare; all words of a place together are in no fewer documents than each of them.
        place = (term_hashes(table["term"].chunk(0)) % np.uint64(HELD_WORDS)).astype(np.int64)
        most = np.bincount(place, table["docs"].to_numpy(), HELD_WORDS)
        table = add_up([table.filter(pa.array(most[place] >= least_documents))])
        common = table.group_by(["lang", "term"], use_threads=False).aggregate([("docs", "sum")])
        common = common.filter(pc.field("docs_sum") >= least_documents).select(["lang", "term"])
        table = table.join(common, ["lang", "term"], join_type="inner", use_threads=False).sort_by([("source", "ascending")])
        words = table.group_by(["lang", "term"], use_threads=False).aggregate([("count", "sum"), ("source", "list"), ("count", "list")])
        columns = words.select(["lang", "term", "count_sum", "source_list", "count_list"])
        yield from columns.rename_columns(["lang", "term", "total", "sources", "counts"]).to_batches()


def shared_words(docs: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, total, counts) of each language's words in at least ``least_documents`` documents.

    ``counts`` has the source and count of every source that uses the word.  Words move to their
    shard packed in lists, and nothing is moved for words that a task has seen before.
    """
    small_batches(docs.sparkSession)
    shards = shard_count(docs)
    lists = "shard bigint, lang array<string>, source array<string>, term array<string>, count array<bigint>, docs array<bigint>"
    found = docs.select("lang", "source", "text").mapInArrow(lambda b: counted(b, shards), lists).repartition(shards, "shard")
    words = found.mapInArrow(
        lambda b: merged(b, least_documents), "lang string, term string, total bigint, sources array<string>, counts array<bigint>"
    )
    pairs = F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("count"))
    return words.select("lang", "term", "total", pairs.alias("counts"))


def differences(patterns: pa.Table, sources: pa.Table) -> Iterator[tuple[int, int, int]]:
    """(source, other source, sum of differences) of all pairs, over the words of one block.

    ``patterns`` has the counts of ``weight`` words by source, in the order ``place``;
    ``sources`` has each source's number of counted words and the number of ``terms`` of its language.
    """
    patterns = patterns.sort_by("place")
    upto = np.concatenate([[0], np.cumsum(patterns["weight"].to_numpy())])
    counts = patterns["counts"].combine_chunks()
    row = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy(zero_copy_only=False))
    entry = counts.flatten()
    number = pc.index_in(entry.field("source"), sources["source"]).to_numpy()
    order = np.argsort(number, kind="stable")
    row, count = row[order], entry.field("count").to_numpy()[order]
    limits = np.searchsorted(number[order], np.arange(len(sources) + 1))
    all_words = sources["n"].to_numpy() + 2 * sources["terms"].to_numpy()
    shares, changes = [], []
    for s, total in enumerate(all_words.tolist()):
        column = np.zeros(len(counts), np.int64)
        own = slice(limits[s], limits[s + 1])
        column[row[own]] = count[own]
        changes.append(np.diff(column, prepend=-1) != 0)
        # Python's whole numbers hold products of any length.
        exact = column if UNIT * (int(column.max()) + 2) < 1 << 63 else column.astype(object)
        shares.append((1 + UNIT * (exact + 2) // total).astype(np.int64))
    for a, b in combinations(range(len(shares)), 2):
        # Runs of both sources end wherever one of them changes.
        starts = np.flatnonzero(changes[a] | changes[b])
        p, q = shares[a][starts], shares[b][starts]
        length = upto[np.append(starts[1:], len(counts))] - upto[starts]
        yield a, b, int(((p - q) ** 2 // (p + q) * length).sum())


def pair_differences(words: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every ordered pair of a language's sources.

    Words with the same counts in all sources are merged.  The rest is sorted by its
    counts and cut into blocks; a task holds one block and the sources of one language, and returns one row for each pair of these.
    """
    patterns = words.groupBy("lang", "counts").agg(F.count("*").alias("weight"))
    widest = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    blocks = max(1, -(-words.count() * widest // CELLS))
    patterns = materialize(
        patterns.repartitionByRange(blocks, "lang", "counts").sortWithinPartitions("lang", "counts")
        .select("lang", "counts", "weight", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("place")),
        "word-patterns",
    )
    # An empty block gives sources of languages without any word their zeros.
    places = patterns.select("lang", "block").union(groups.select("lang", F.lit(-1))).distinct()
    sources = groups.join(places, "lang").select(F.col("lang").alias("of"), F.col("block").alias("at"), "source", "n", "terms")

    def compare(key: tuple[pa.Scalar, ...], patterns: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        if len(patterns):
            found = list(differences(patterns, sources))
        else:
            found = [(a, b, 0) for a, b in combinations(range(len(names)), 2)]
        a, b, value = zip(*found) if found else ((), (), ())
        columns = [[key[0].as_py()] * len(a), [names[i] for i in a], [names[i] for i in b], value]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "a", "b", "value"])

    both = patterns.groupBy("lang", "block").cogroup(sources.groupBy("of", "at"))
    sums = both.applyInArrow(compare, "lang string, a string, b string, value bigint")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")])
    return sums.select("lang", "value", F.inline(ways)).select("lang", "source", "item", "value")


def term_differences(words: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for the words that a source uses more than its language does as a whole."""
    used = words.select("lang", F.col("term").alias("item"), "total", F.inline("counts"))
    used = look_up(used, groups, ["lang", "source"], "used")

    def share(count: str, n: str) -> Column:
        """In decimals, which are slow, only where the product does not fit a long."""
        short, long = (f"{UNIT}{kind} * ({count} + 2) div ({n} + 2 * terms)" for kind in ("L", "BD"))
        return F.expr(f"1 + if({count} < 9000000000, {short}, {long})")

    shares = used.select("lang", "source", "item", share("count", "n").alias("p"), share("total", "lang_n").alias("q")).where("p > q")
    return shares.select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the other sources, and by which words from the whole language.

    ``docs`` (lang, source, text) is a stored table; nulls read as ''.  Words are
    runs of letters A-Z and of signs outside ASCII, with A-Z in lower case; those in fewer than
    ``least_documents`` documents of the language are left out.
    Returns lang, source, ``part``, ``item``, ``value`` (how far the shares lie apart) and ``rank``
    (the largest value first, equal ones by item).  Part 'pair' has every other source of the
    language, 'term' the ``top_terms`` words that set the source apart.  Repeated rows count each; other columns are not read.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    words = materialize(shared_words(docs, least_documents), "shared-words")
    langs = words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_n"))
    used = words.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("count").alias("n"), F.count("*").alias("used"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.na.fill(0), "sources")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    terms = ranked(term_differences(words, groups), "term").where(F.col("rank") <= top_terms)
    return ranked(pair_differences(words, groups), "pair").unionByName(terms)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents."""
    return divergence(read_documents(spark, folder))
