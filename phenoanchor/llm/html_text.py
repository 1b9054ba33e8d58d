"""Main text of web pages: markup first, then page differencing.

Lines inside an article or main element are the page's text, and lines in menus,
footers, adverts and the like are not.  The lines left are compared with those of
the nearest other page on the same host: what both share, aligned by longest common
subsequence, is boilerplate and goes if further pages have it too.  An article loses
only what most pages of its host have, as its own sentences may recur elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoanchor.llm.common import read_table, schema_of, small_batches
from phenoanchor.session import bounded_broadcast, materialize

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset("nav header footer aside form menu dialog button select script style noscript template head title iframe svg object canvas".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Classes and ids that mark parts beside the text.
SKIPPED_NAMES = re.compile(
    r"ads?|ads?[-_].*|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|header|masthead|related|share|sharing|social|comments?|"
    r"comment-list|disqus|replies|pagination|pager|login|signup", re.I
)
#: Elements that end where the next of their kind starts, and the elements that confine this.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, {"table"})),
}
#: In an article, left open by markup, in an article inside a skipped part, or in a form.
MAIN, OPEN, INNER, FORM = 1, 0, 2, 3
#: Words from which on a form is taken to hold a whole page, if nothing else does.
FRAME_WORDS = 25

#: Line comparisons up to this size use a full table.
TABLE_CELLS = 1 << 20


class Page(HTMLParser):
    """Collects (kind, text) of a page's blocks outside the skipped parts, and of articles inside them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: (tag, whether its text is skipped, kind of its text)
        self.stack: list[tuple[str, bool, int]] = []
        self.lines: list[tuple[int, str]] = []
        self.parts: list[str] = []
        self.kind = OPEN
        self.inner = 0

    def kind_here(self) -> int:
        return self.stack[-1][2] if self.stack else OPEN

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((self.kind, text))
        self.parts = []
        self.kind = self.kind_here()

    def end_element(self, place: int) -> None:
        """End the element at this place of the stack and all in it."""
        tag, skipped, _ = self.stack[place]
        if tag in BLOCKS and not (skipped and self.stack[-1][1]):
            self.end_block()
        del self.stack[place:]
        self.kind = self.kind if self.parts else self.kind_here()

    def end_unclosed(self, tag: str) -> None:
        """End what the start of ``tag`` ends: a paragraph before any block, an item before the next one."""
        ended, confined = ENDED_BY.get(tag, ((), ()))
        paragraph = tag in BLOCKS
        for i in range(len(self.stack) - 1, -1, -1):
            name = self.stack[i][0]
            if name in ended or name == "p" and paragraph:
                self.end_element(i)
            if name in ended or name in confined or name in BLOCKS and not ended:
                return
            paragraph = paragraph and name not in BLOCKS

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "wbr":
            return
        self.end_unclosed(tag)
        if tag in EMPTY:
            self.parts.append(" ")
            if tag == "hr":
                self.end_block()
            return
        known = {k: v or "" for k, v in attrs}
        kind = self.kind_here()
        # The header of an article holds its title.
        skip = tag in SKIPPED and not (tag == "header" and kind in (MAIN, INNER))
        skip = skip or known.get("role", "").lower() in SKIPPED_ROLES or "hidden" in known
        names = [*known.get("class", "").split(), known.get("id", "").strip()]
        skip = skip or tag not in ("html", "body", "article", "main") and any(map(SKIPPED_NAMES.fullmatch, names))
        # A comment is often marked as an article of its own.
        skip = skip or tag == "article" and re.search(r"comment|reply", known.get("class", ""), re.I) is not None
        within = bool(self.stack) and self.stack[-1][1]
        if tag == "form" and kind == OPEN and not within:
            # Some pages are a single form.
            skip, kind = False, FORM
        main = not skip and kind in (OPEN, FORM) and (tag in ("article", "main") or known.get("role") == "main")
        enters = main and within
        if enters or tag in BLOCKS and not within:
            self.end_block()
        self.inner += enters
        self.stack.append((tag, skip or within and not enters, INNER if enters else MAIN if main else kind))
        if enters or tag in BLOCKS:
            self.kind = self.kind_here()

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self.end_element(i)
                return
            # A stray end tag inside a part does not close what stands around the part.
            if self.stack[i][0] in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][1]):
            self.parts.append(data)


def page_lines(html: str | None) -> tuple[list[str], list[int]]:
    """(texts, kinds) of a page's lines in order.  If some are MAIN, only these are returned.

    Without such lines, an article inside a skipped part stays if it is the page's
    only one, or if the page has no other text.  The text of a form counts only if it is
    long and there is no other.
    """
    page = Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    kinds = {kind for kind, _ in page.lines}
    if MAIN in kinds:
        wanted, kind = {MAIN}, MAIN
    elif OPEN in kinds:
        wanted, kind = {OPEN, INNER} if page.inner == 1 else {OPEN}, OPEN
    elif INNER in kinds or sum(len(text.split()) for _, text in page.lines) < FRAME_WORDS:
        wanted, kind = {INNER}, MAIN
    else:
        wanted, kind = {FORM}, OPEN
    lines = [text for k, text in page.lines if k in wanted]
    return lines, [kind] * len(lines)


def prefix_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` and ``b[:j]``, for every j.

    A row of the usual table is held as one number, whose zero bits are the places where the length grows.
    """
    bits = lambda x: int.from_bytes(np.packbits(b == x, bitorder="little").tobytes(), "little")
    places = lru_cache(64)(bits)
    full = row = (1 << len(b)) - 1
    for x in a.tolist():
        both = row & places(x)
        row = (row + both | row - both) & full
    raw = np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    grows = np.unpackbits(raw, bitorder="little")[: len(b)] == 0
    return np.concatenate(([0], np.cumsum(grows)))


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in ``a`` of a longest common subsequence with ``b``, in memory that grows with their lengths only."""
    n = min(len(a), len(b))
    first = int(np.argmin(np.append(a[:n] == b[:n], False)))
    last = int(np.argmin(np.append(a[::-1][: n - first] == b[::-1][: n - first], False)))
    ends = np.arange(first), np.arange(len(a) - last, len(a))
    a, b = a[first : len(a) - last], b[first : len(b) - last]
    if not len(a) or not len(b):
        inside = np.zeros(0, np.int64)
    elif len(a) == 1:
        inside = np.flatnonzero(np.isin(a, b))
    elif len(a) * len(b) > TABLE_CELLS:
        # Some longest subsequence splits where both halves together are longest.
        half = len(a) // 2
        cut = int(np.argmax(prefix_lengths(a[:half], b) + prefix_lengths(a[half:][::-1], b[::-1])[::-1]))
        inside = np.concatenate([common(a[:half], b[:cut]), half + common(a[half:], b[cut:])])
    else:
        inside = common_by_table(a, b)
    return np.concatenate([ends[0], first + inside, ends[1]])


def common_by_table(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    longest = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i in range(len(a) - 1, -1, -1):
        take = np.where(b == a[i], longest[i + 1, 1:] + 1, longest[i + 1, :-1])
        longest[i, :-1] = np.maximum.accumulate(take[::-1])[::-1]
    found, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            found.append(i)
            i, j = i + 1, j + 1
        elif longest[i + 1, j] >= longest[i, j + 1]:
            i += 1
        else:
            j += 1
    return np.array(found, np.int64)


def not_shared(own: list[str], other: list[str]) -> list[bool]:
    """Which lines of ``own`` lie outside its longest common subsequence with ``other``."""
    ids: dict[str, int] = {}
    a, b = (np.array([ids.setdefault(x, len(ids)) for x in lines], np.int64) for lines in (own, other))
    # A line that only one page has is in no common subsequence.
    both = np.flatnonzero(np.isin(a, b))
    keep = np.ones(len(a), bool)
    keep[both[common(a[both], b[np.isin(b, a)])]] = False
    return keep.tolist()


def earlier(pages: list[tuple]) -> tuple[list[int | None], list[tuple]]:
    """For each of ``pages`` (host, path, text, row), in order of host and path, the row of its neighbour.

    That is the nearest page before it on its host with another path and another text.
    Also returns the last few pages, which tell later ones all they need of these.
    """
    found, last, aside = [], None, None
    for page in pages:
        # Each page is held with the nearest one before it that has another text.
        if last and last[0][0] != page[0]:
            last = aside = None
        if last and last[0][1] != page[1]:
            aside = last
        other = aside and (aside[0] if aside[0][2] != page[2] else aside[1])
        found.append(other[3] if other else None)
        last = page, last and (last[0] if last[0][2] != page[2] else last[1])
    return found, [page for pair in (aside, last) if pair for page in pair if page]


def neighbours(placed: DataFrame) -> DataFrame:
    """(_row, other): the next page on the host with another path and another text, or else the one before.

    ``placed`` (part, host, path, page_id, _row, _open) is stored, its parts ranges of the order by these columns.
    """
    keys = placed.select("part", "host", "path", "page_id", "_row", F.xxhash64("_open").alias("text"))
    columns = ["host", "path", "text", "_row"]
    in_order = lambda x: x.sort_values("n")[columns]
    tuples = lambda x: list(x.itertuples(index=False, name=None))
    order = Window.partitionBy("part").orderBy("host", "path", "page_id", "_row")
    keys = keys.withColumn("n", F.row_number().over(order)).select(
        "part", "n", F.xxhash64("host").alias("host"), F.xxhash64("host", "path").alias("path"), "text", "_row")

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        own = tuples(in_order(rows))
        kept = {page[3] for pages in (own, own[::-1]) for page in earlier(pages)[1]}
        return rows[rows._row.isin(kept)]

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        part, own = rows.part.iloc[0], tuples(in_order(rows))
        before = tuples(ends[(ends.part < part) & (ends.host == own[0][0])][columns])
        after = tuples(ends[(ends.part > part) & (ends.host == own[-1][0])][columns])
        back = earlier(before + own)[0][len(before) :]
        ahead = earlier((own + after)[::-1])[0][::-1][: len(own)]
        other = [b if a is None else a for a, b in zip(ahead, back)]
        return pd.DataFrame({"_row": [page[3] for page in own], "other": pd.array(other, "Int64")})

    kinds = "part int, n int, host bigint, path bigint, text bigint, _row bigint"
    ends = keys.groupBy("part").applyInPandas(edges, kinds).toPandas().sort_values(["part", "n"])  # up to eight a part
    return keys.groupBy("part").applyInPandas(near, "_row bigint, other bigint").where("other is not null")


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text`` (the main text, one block a line) to ``pages`` (page_id, url, html); it replaces a column so named.

    The neighbour of a page is the next one of its host, by path and page_id, with
    another path and another text, or else the one before.  Shared lines go only if
    three paths and three texts of the host have them, as two may be copies of one
    story.  In an article they must also be in over half of the host's texts; if that
    would take most of its lines, it is a version of a story told there often, and stays whole.
    Pages without a neighbour or a URL keep their lines.  A null html gives an empty text.
    """
    small_batches(pages.sparkSession)
    pages = pages.drop("text", "_lines", "_marked", "_row").withColumn("_row", F.monotonically_increasing_id())
    at = pages.columns.index("html")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(html) for html in batch.column(at).to_pylist()]
            lines = pa.array([lines for lines, _ in found], pa.list_(pa.string()))
            marked = pa.array([MAIN in kinds for _, kinds in found], pa.bool_())
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            names = [n for i, n in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, lines, marked], [*names, "_lines", "_marked"])

    rest = pages.drop("html")
    parsed = materialize(pages.mapInArrow(parse, schema_of(rest, "_lines array<string>", "_marked boolean")), "page-lines")
    # Lines are compared by their hashes, so the texts stay where they are.
    # The sort is by range, so a host with very many pages spreads over tasks.
    host = F.lower(F.regexp_extract("url", r"^(?:[^:/?#]+:)?//([^/?#]*)", 1))
    # Articles are compared with articles, and whole pages with whole pages.
    group = F.concat(host, F.when(F.col("_marked"), "/article").otherwise(""))
    path = F.regexp_extract("url", r"^(?:[^:/?#]+:)?//[^/?#]*([^?#]*)", 1)
    hashes = F.transform("_lines", lambda line: F.xxhash64(line))
    opened = parsed.where((host != "") & (F.size("_lines") > 0)).select(
        "_row", "page_id", "_marked", hashes.alias("_open"), group.alias("host"), path.alias("path")
    )
    order = ["host", "path", "page_id", "_row"]
    placed = materialize(opened.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "placed-pages")
    hosted = placed.select("_row", "_marked", F.xxhash64("host").alias("host"), F.xxhash64("path").alias("path"), F.xxhash64("_open").alias("text"), "_open")
    lines = hosted.select("_row", "_marked", "host", "path", "text", F.explode(F.array_distinct("_open")).alias("line"))
    # Few lines recur, and only these are moved to count their paths and texts.
    recurring = materialize(lines.groupBy("host", "line").agg(F.count("*").alias("n")).where("n > 2").drop("n"), "recurring-lines")
    shared = lines.join(bounded_broadcast(recurring), ["host", "line"], "left_semi")
    frequent = shared.groupBy("host", "line").agg(F.count_distinct("path").alias("paths"), F.count_distinct("text").alias("texts"))
    sizes = hosted.groupBy("host").agg(F.count_distinct("text").alias("all"))
    frequent = frequent.where("paths > 2 and texts > 2").join(sizes, "host").select("host", "line", F.expr("2 * texts > all").alias("usual"))
    known = shared.join(frequent, ["host", "line"]).where("usual or not _marked").groupBy("_row").agg(F.collect_set("line").alias("known"))
    # The page's own lines come first, so that a neighbour of very many pages makes a join that Spark can split.
    own = hosted.select("_row", "_marked", F.col("_open").alias("own"))
    others = hosted.select(F.col("_row").alias("other"), F.col("_open").alias("lines"))
    pairs = neighbours(placed).join(known, "_row").join(own, "_row").join(others, "other")

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keeps = [], []
            for row, marked, own, other, known in zip(*(c.to_pylist() for c in batch.columns)):
                often = set(known)
                keep = [k or line not in often for line, k in zip(own, not_shared(own, other))]
                if not (marked and 2 * sum(keep) < len(keep)):
                    rows.append(row)
                    keeps.append(keep)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(keeps, pa.list_(pa.bool_()))], ["_row", "_keep"])

    compared = pairs.select("_row", "_marked", "own", "lines", "known").mapInArrow(difference, "_row bigint, _keep array<boolean>")
    kept = F.filter("_lines", lambda _, i: F.get("_keep", i))
    text = F.array_join(F.when(F.col("_keep").isNull(), F.col("_lines")).otherwise(kept), "\n")
    joined = parsed.join(bounded_broadcast(materialize(compared, "shared-lines")), "_row", "left")
    return joined.withColumn("text", text).select(*rest.drop("_row").columns, "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))
