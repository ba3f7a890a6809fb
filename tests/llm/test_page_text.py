"""Main text of pages: parsing, wrappers, and whole tables.  All pages here are made up for the tests."""

import time

import pytest

from adoptcast.llm import page_text as pt


def test_article_is_cut_from_its_frame():
    page = ('<body><header>Site</header><div class="cookie-notice">We use</div><main><header><h1>A &amp; B</h1></header>'
            '<p>one<br>two <b>x</b>y<p>three<ul><li>i<li>j</ul><aside>no</aside><div id="comments"><p>c</p></div></main>'
            '<form>f</form><script>var t="</p>";</script></body>')
    assert pt.extract(page, "/body/main", []) == "A & B\n\none two xy\n\nthree\n\ni\n\nj"


def test_wrapper_folds_repeats_and_marks_optional_elements():
    one = pt.wrapper_of(pt.parse("<div class=x><p>a</p><p>b</p></div>"))
    two = pt.wrapper_of(pt.parse("<div class=x><h2>t</h2><p>c</p></div>"))
    (key, _, _, _, _, inner), = pt.align(one, two)
    assert key == "div.x"
    assert {i[0]: (i[3], i[4]) for i in inner} == {"h2": (1, 0), "p": (0, 1)}
    assert inner[-1][5][0][1] is None  # the paragraphs' text is a slot


def test_pages_without_article_lose_what_all_pages_of_the_host_share(spark):
    body = "<body><div class=top>Our site</div><div class=c><p>{0} is one text</p><p>and {0} more of it</p></div></body>"
    rows = [(i, "http://a.example/x", body.format(w)) for i, w in enumerate(("red", "green", "blue", "black"))]
    rows += [(9, None, None), (10, "http://b.example/", ""), (11, "http://b.example/", "<p>alone &lt;3</p>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, part string")
    out = pt.page_texts(pages)
    assert out.columns == ["page_id", "url", "html", "part", "main_text"]
    got = {r.page_id: r.main_text for r in out.collect()}
    assert got[1] == "green is one text\n\nand green more of it"
    assert (got[9], got[10], got[11]) == ("", "", "alone <3")
    assert pt.page_texts(pages.limit(0)).count() == 0


def test_text_of_a_single_page_and_titles_beside_the_body_stay(spark):
    body = ("<body><div class=top><ul><li>Start</li><li>Contact</li></ul></div><h1>Title {0}</h1>"
            "<div class=body><p>{0} begins a long text about {0} things</p>{1}</div></body>")
    words = ("red", "green", "blue", "black")
    rows = [(w, "http://a.example/" + w, body.format(w, "<blockquote>only here</blockquote>" if w == "blue" else "")) for w in words]
    got = {r.name: r.main_text for r in pt.page_texts(spark.createDataFrame(rows, "name string, url string, html string")).collect()}
    for w in words:
        assert got[w] == f"Title {w}\n\n{w} begins a long text about {w} things" + ("\n\nonly here" if w == "blue" else "")


def test_names_that_only_contain_a_frame_word_hide_no_text():
    page = ('<body><div class="ad">buy</div><article class="post comments-open"><h1 class="search">Title</h1><p>one text</p>'
            '<section id="related-work"><p>others</p></section><div class="share">send</div></article></body>')
    assert pt.extract(page, None, None) == "Title\n\none text\n\nothers"
    most = '<body><div class="sidebar">links</div><div class="content search"><p>nearly all text of this page</p></div></body>'
    assert pt.extract(most, None, None) == "nearly all text of this page"


@pytest.mark.parametrize("comments", ['<div class="comments">{}</div>', '<section id="reader-comments">{}</section>',
                                      '<article class="comment-body">{}</article>', '<ol class="comment-list">{}</ol>'])
def test_comments_are_never_text(comments):
    said = "".join(f"<p>Reader {i} says that this is made up.</p>" for i in range(50))
    html = f"<main><h1>Title</h1><p>Short article.</p>{comments.format(said)}</main>"
    assert pt.extract(html, None, None) == "Title\n\nShort article."


def test_layout_names_of_elements_that_hold_the_article():
    html = '<div class="page sidebar"><div id="menu">Home</div><article class="post comments-open"><p>Text.</p></article></div>'
    assert pt.extract(html, None, None) == "Text."


@pytest.mark.parametrize("html, text", [
    ('<p class="a"">First</p>', "First"), ("<p title=it's>First</p><p>It's second.</p>", "First\n\nIt's second."),
    ('<p class="a>b" id=c>One</p', "One"), ("<p>a < b</p><a href=x?a=1>c</a", "a < b\n\nc"), ("<p>One<!-- two", "One"),
    ("<p>One</p><script>two</p>three", "One"), ("<p>One<script>x > y</script> two", "One two"), ("<p>1 &lt; 2<br>3</p>", "1 < 2 3"),
    ("<svg><p>drawn</p></svg><p>Text", "Text"), ("<p a='x>One</p>", "One"), (None, ""), ("", ""), ("plain", "plain")])
def test_faulty_html_keeps_its_text(html, text):
    assert pt.extract(html, None, None) == text


@pytest.mark.parametrize("part", ["<a b=", '<p class="', "<div ", "<!-", "</", "<script ", "<a b='c' ", "=\"'<", "<b>", "</i>", "<div><b>"])
def test_long_faulty_pages_take_little_time(part):
    began = time.process_time()
    pt.wrapper_of(pt.parse(part * (1_000_000 // len(part)) + "<p>end</p>"))
    assert time.process_time() - began < 20


def test_deeply_nested_elements(spark):
    for tag in ("div", "span", "ul><li"):
        html = f"<{tag}>x " * 10_000 + '<div class="comments">no</div>y' + "</div>" * 10_000 + "<p>after</p>"
        text = pt.extract(html, None, None).split()
        assert text.count("x") == 10_000 and text[-2:] == ["y", "after"]
    pages = spark.createDataFrame([(f"https://a.example/{i}", "<div>x" * 10_000 + str(i)) for i in range(4)], "url string, html string")
    assert all(r.main_text for r in pt.page_texts(pages).collect())
