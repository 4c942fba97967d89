"""The main text of pages: hand-made pages (invented for these tests) and the linear scan."""

from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercado.llm.main_text import best_region, extract, learn_weights, main_text

PAGE = """<html><head><title>A title</title><script>var x = "<p>no</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies here</div>
<article><header><h1>Big &amp; small</h1></header><p>First  part<br>of a <a href="x">linked</a> text.
<p>Second&nbsp;part.<aside>See also this</aside><ul><li>one item</li></ul>
<form><label>Mail</label><button>Send</button></form><div>Third part in a plain box.</div></article>
<section id="comments"><p>I disagree with all of this, said a reader at length.</p></section>
<footer>&copy; nobody</footer></body></html>"""
TEXT = "Big & small\n\nFirst part of a linked text.\n\nSecond part.\n\none item\n\nThird part in a plain box."


def test_only_the_article_is_kept():
    assert extract(PAGE, {}) == TEXT


def test_wrappers_of_the_main_text_are_kept():
    body = PAGE.replace("<body>", '<body><form id="aspnetForm">').replace("</body>", "</form></body>")
    assert extract(body, {}) == TEXT
    for names in ("has-sidebar", "post category-social"):
        assert extract(PAGE.replace("<article>", f'<article class="{names}">'), {}) == TEXT
        wrapped = PAGE.replace("<article>", f'<div class="{names}"><article>').replace("</article>", "</article></div>")
        assert extract(wrapped, {}) == TEXT
    plain = "<h1>Title</h1><div class='has-sidebar'><p>One two three four.</p><div class='sidebar'>Off</div></div>"
    assert extract(plain, {}) == "Title\n\nOne two three four."


def test_long_comments_and_menus_stay_apart():
    talk = "<article class='comment'><p>" + "I disagree with this. " * 50 + "</p></article>"
    assert extract(PAGE.replace('<section id="comments">', '<section id="comments">' + talk), {}) == TEXT
    menu = "<div class='menu'><a href='/'>Home and all the rest</a></div>"
    assert extract(menu + "<h1>Title</h1><p>Short.</p><div id='comments'>" + talk + "</div>", {}) == "Title\n\nShort."


def test_pages_without_text_give_an_empty_one():
    for html in (None, "", " ", "<p></p>", "<nav>Home</nav>", "<!-- only a comment", "<script>x</script>"):
        assert extract(html, {}) == ""
    assert extract("a < b", {}) == "a < b"


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_the_best_region_has_the_largest_sum(scores):
    start, end = best_region(scores)
    best = max((sum(scores[i:j]) for i, j in combinations(range(len(scores) + 1), 2)), default=0)
    assert sum(scores[start:end]) == max(best, 0)


def test_weights_are_learned_from_marked_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>not marked</p>"), (3, None)], "page_id int, html string")
    weights = learn_weights(pages)
    assert weights["in p"] > 0 > weights["in apart"]
    found = pages.select("page_id", main_text(F.col("html"), weights).alias("text")).collect()
    assert {r.page_id: r.text for r in found} == {1: TEXT, 2: "not marked", 3: ""}
    assert learn_weights(pages.limit(0)) == {}
