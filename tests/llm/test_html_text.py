"""Page texts against hand-made pages and a plain longest common subsequence."""

import random
import tracemalloc
from functools import cache

import pytest

from phenoanchor.llm import html_text


def test_markup_decides():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy!</div>
    <article><h1>Big &amp; small</h1><p><b>One<br>two  <i>three</i><p>Caf&eacute;&nbsp;&#8212; 1 &lt; 2</p>
    <aside>Side</aside><form><label>Mail</label></form><div class="comments"><p>First!</p></div><p>End</article>
    <footer>&copy; 2020</footer>"""
    assert html_text.page_lines(page) == (["Big & small", "One two three", "Café — 1 < 2", "End"], [1] * 4)
    assert html_text.page_lines(None) == html_text.page_lines("<p> </p><!-- x -->") == ([], [])


def test_articles_in_parts_with_telling_names():
    lines = lambda page: html_text.page_lines(page)[0]
    assert lines('<div class="layout has-sidebar"><article><p>Story</article></div>') == ["Story"]
    assert lines('<article><header class="entry-header"><h1>Title</h1></header><p>Story</article>') == ["Title", "Story"]
    assert lines('<article><div class="entry-header"><h1>Title</h1></div><div class="x share">Tell</div><p>Story</article>') == ["Title", "Story"]
    # The only article stays wherever it is, and text outside it is not lost for it.
    assert lines('<form><p>Log in</p><article><p>Story<nav>Next</nav></article><p>Go</p></form>') == ["Story"]
    assert lines('<p>Story</p><aside><p>See</p><article>Other</aside><p>End</p>') == ["Story", "Other", "End"]
    assert lines('<p>Story</p><aside><article>One</article><article>Two</article></aside>') == ["Story"]
    assert lines('<article>Story</article><aside><article>Other</article></aside>') == ["Story"]


def test_unclosed_elements_end_where_the_next_one_starts():
    lines = lambda page: html_text.page_lines(page)[0]
    assert lines('<article><h1>T</h1><p class="share">Tell<p>Story one<p>Story two</article>') == ["T", "Story one", "Story two"]
    assert lines('<article><ul><li class="ad">Buy<li>Point one</ul></article>') == ["Point one"]
    assert lines('<ul><li class="menu"><div>Home<ul><li>Sub</ul></div><li>Point<li><p>One<p>Two</ul>') == ["Point", "One", "Two"]
    assert lines('<table><tr><td class="ad">Buy<td>Cell<tr><td>Next</table><dl><dt class="ad">x<dd>Meaning</dl>') == ["Cell", "Next", "Meaning"]
    assert lines('<p class="ad">Buy<div>Text</div>') == ["Text"] and lines("inter<wbr>national") == ["international"]
    assert lines('<div class="ad-slot">Buy</div><p>Text') == ["Text"]


def test_a_page_inside_one_form():
    story = "word " * 30
    page = f'<form id="frame"><nav>Home</nav><header>Site</header><p>{story}<p>End</form>'
    assert html_text.page_lines(page) == ([story.strip(), "End"], [html_text.OPEN] * 2)
    assert html_text.page_lines("<form><p>Log in</form>")[0] == [] and html_text.page_lines(page + "<p>Out")[0] == ["Out"]


@pytest.mark.parametrize("cells", [html_text.TABLE_CELLS, 0])
def test_common_subsequence_is_longest(monkeypatch, cells):
    monkeypatch.setattr(html_text, "TABLE_CELLS", cells)
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))

        @cache
        def longest(i, j):
            if i == len(a) or j == len(b):
                return 0
            return 1 + longest(i + 1, j + 1) if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

        keep = html_text.not_shared(a, b)
        assert len(a) - sum(keep) == longest(0, 0)
        rest = iter(b)
        assert all(x in rest for x, k in zip(a, keep) if not k)


def test_long_pages_take_little_memory():
    rng = random.Random(3)
    own, other = ([str(rng.randrange(3000)) for _ in range(6000)] for _ in range(2))
    tracemalloc.start()
    keep = html_text.not_shared(own, other)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 0 < sum(keep) < len(own) and peak < 20 << 20


def test_differencing_on_a_host(spark):
    body = lambda own: f"<div>Welcome</div><div>{own}</div><div>Imprint</div>"
    rows = [(i, f"http://a.org/x/{i}?q=1", body(f"Story {i}"), "clash") for i in range(25)]
    rows += [(30, "http://b.org/", body("Alone"), ""), (31, None, body("Lost"), ""), (32, "http://a.org/z", None, ""),
             (33, "http://c.org/1", body("Twin"), ""), (33, "http://c.org/1", body("Twin"), ""),
             (34, "http://a.org/y", "<main><p>Welcome</p></main>", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract(pages.repartition(4)).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(texts[i] == f"Story {i}" for i in range(25))
    whole = "Welcome\n{}\nImprint".format
    assert [texts[i] for i in (30, 31, 32, 33, 34)] == [whole("Alone"), whole("Lost"), "", whole("Twin"), "Welcome"]
    assert html_text.extract(pages.limit(0)).count() == 0


def test_neighbours_have_another_path_and_text(spark):
    rng = random.Random(5)
    rows = sorted((rng.choice("ab"), rng.choice("pqrst"), i, i, [rng.choice("xyz")]) for i in range(60))
    for cuts in ([], [20, 21, 22, 40], range(60)):
        parts = [(sum(i >= c for c in cuts), *row) for i, row in enumerate(rows)]
        placed = spark.createDataFrame(parts, "part int, host string, path string, page_id long, _row long, _open array<string>")
        got = dict(map(tuple, html_text.neighbours(placed).collect()))
        for i, (host, path, _, row, text) in enumerate(rows):
            near = [r[3] for r in rows[i + 1 :] + rows[:i][::-1] if r[0] == host and r[1] != path and r[4] != text]
            assert got.get(row) == (near[0] if near else None)


def test_copies_of_a_story_keep_it(spark):
    """Two fetches of one story differ in a line; two pages alone do not show what is boilerplate."""
    page = lambda *own: "".join(f"<div>{line}</div>" for line in ("Menu", *own, "Imprint"))
    rows = [(1, "http://a.org/story/5?utm=a", page("Story", "Monday")), (2, "http://a.org/story/5?utm=b", page("Story", "Tuesday")),
            (4, "http://a.org/story/7", page("Else")), (5, "http://b.org/1", page("One")),
            (6, "http://b.org/2", page("Two")), (7, "http://a.org/x", page("X"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert texts == {1: "Story\nMonday", 2: "Story\nTuesday", 4: "Else", 5: "Menu\nOne\nImprint", 6: "Menu\nTwo\nImprint", 7: "X"}


def test_articles_are_differenced_too(spark):
    """What most pages of a host have in their articles goes; a sentence that some share stays, and so does a retold story."""
    page = lambda i: f"<article><h1>Title {i}</h1><p>Text {i}</p>{'<p>So it goes.</p>' * (i % 3 == 0)}<p>Read our other stories</p></article>"
    retold = lambda i: f"<article><p>One</p><p>Two</p><p>Three</p><p>Day {i}</p></article>"
    rows = [(i, f"http://a.org/{i}", page(i)) for i in range(12)] + [(20 + i, f"http://b.org/{i}", retold(i)) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    own = {i: f"Title {i}\nText {i}" + "\nSo it goes." * (i % 3 == 0) for i in range(12)}
    assert texts == own | {20 + i: f"One\nTwo\nThree\nDay {i}" for i in range(5)}


def test_all_pages(spark, small_dir):
    got = html_text.page_texts(spark, small_dir).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) > 0 for r in got)
    for r in got:
        title = pages[r.page_id].split("<h1>")[1].split("</h1>")[0]
        assert r.text.split("\n")[0] == " ".join(html_text.page_lines(f"<p>{title}")[0][0].split())
