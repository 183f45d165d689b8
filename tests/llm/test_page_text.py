import random
import time

import pandas as pd

from actiontally.llm import page_text
from actiontally.llm.page_text import blocks_of, extract_text, shared_lines

SCHEMA = "page_id long, url string, html string"
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div><header>Site</header>
<article class="post"><header><h1>A &amp; B</h1></header><p><b>One  two</b>,\n three<br>four<p>five<aside>Box</aside>
<form>Mail</form><div id="comments"><p>Nice!</p></div><p>last&nbsp;one &#233;</article><footer>&copy; me</footer></body></html>"""


def page(*lines):
    return "<body>" + "".join(f"<div>{line}</div>" for line in lines) + "</body>"


def test_article_without_furniture():
    assert blocks_of(ARTICLE) == (["A & B", "One two, three", "four", "five", "last one é"], True)
    assert blocks_of(None) == ([], False)
    assert blocks_of("plain <b>te")[0] == ["plain te"]
    left_open = "<nav><article><nav>a</article>b</nav><p>c"
    assert blocks_of(left_open)[0] == ["c"]
    stray = "<div><article><p>one</p></div><p>two</article>"
    assert blocks_of(stray)[0] == ["one", "two"]


def test_names_condemn_only_whole_and_only_small_elements():
    inside = '<div class="site-content with-sidebar"><article><p>one</p><div class="entry related-work">two</div><p class="ad">buy</p></article></div>'
    assert blocks_of(inside) == (["one", "two"], True)
    most = '<div id="widget">all that the page has to say<div class="share">tell</div></div><div class="ad">buy</div><p>end</p>'
    assert blocks_of(most)[0] == ["all that the page has to say", "end"]


def test_time_grows_with_the_page():
    start = time.perf_counter()
    for inner in ("", "<article>"):
        html = "<div>" + inner + "<b>" * 100_000 + "text" + "</i>" * 100_000 + "</div>" * 100_000
        assert blocks_of(html)[0] == ["text"]
    assert time.perf_counter() - start < 20


def test_copies_in_a_row_get_equal_texts():
    htmls = [page("Menu", "same story", "Notice")] * 3 + [page("Menu", "other", "Notice")]
    rows = [(i, f"http://a.org/{i}", "a.org", f"/{i}", html) for i, html in enumerate(htmls)]
    one_task = page_text._extract([pd.DataFrame(rows, columns=["page_id", "url", "host", "path", "html"])])
    assert [text for part in one_task for text in part["text"]] == ["same story"] * 3 + ["other"]


def plain_common(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.choice("abcdefg") for _ in range(rng.randrange(0, 12))] for _ in range(2))
        kept = [x for x, s in zip(a, shared_lines(a, b)) if s]
        left = iter(b)
        assert len(kept) == plain_common(a, b) and all(x in left for x in kept)


def test_lines_of_the_next_page_go_where_no_article_is_marked(spark):
    rows = [
        (1, "http://a.org/news/1", page("Top", "first story", "Bottom")),
        (2, "https://a.org/news/2", page("Top", "second story", "more", "Bottom")),
        (3, "http://A.org/about", page("Top", "about us", "Bottom")),
        (4, "http://b.org/news/1", page("Top", "alone", "Bottom")),
        (5, "http://c.org/1", ARTICLE),
        (6, "http://c.org/1", ARTICLE),
        (7, None, None),
        (7, "", "<p></p>"),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", host string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = sorted((r.page_id, r.text) for r in extract_text(pages).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    article = "A & B One two, three four five last one é"
    texts = ["first story", "second story more", "about us", "Top alone Bottom", article, article, "", ""]
    assert found == list(zip([1, 2, 3, 4, 5, 6, 7, 7], texts))


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []
