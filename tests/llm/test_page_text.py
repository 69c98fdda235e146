import pytest

from tilecast.llm.page_text import blocks, host_templates, main_text

# made-up pages
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li>Menu</ul></nav><!-- x --><div class="ad">Buy</div>
<article><header><h1>Head &amp; <i>tail</i></h1></header><p><b>One<br>two  &eacute;<p>Thr<b>ee</b> &lt;b&gt;</p><ul><li>a<li>b</ul>
<form>Sign up<input></form><div id="comments"><p>Nice!</p></div><p class="lead">Last</article><aside>Side</aside><footer>&copy;</footer>"""


def rows(spark, pages):
    return spark.createDataFrame([(u, k, h, "x") for k, (u, h) in enumerate(pages)], "url string, page_id long, html string, text string")


def test_article(spark):
    cases = {
        ARTICLE: "Head & tail\n\nOne two é\n\nThree <b>\n\na\n\nb\n\nLast",
        None: "", "": "", "plain &amp text": "plain & text", "<p>cut <b>off &am": "cut off &am", "<p>x<script>y": "x",
        "<article>a &lt; b<": "a < b<", "<article><p>long " + "word " * 50000: "long " + "word " * 49999 + "word",
    }
    got = {r.page_id: r for r in main_text(rows(spark, [(f"http://h{k}/", h) for k, h in enumerate(cases)])).collect()}
    assert [got[k].text for k in range(len(cases))] == list(cases.values())


def test_names_do_not_hide_the_article(spark):
    cases = {
        '<div class="content-sidebar-wrap"><main><p>Text</main><p>Side</div>': "Text",
        '<form class="form"><div id="sidebar">Side<main><p>Text<div class="share">Share</div></main></div></form>': "Text",
        '<div class="widget"><article><p>Text</article></div>': "Text",
        '<article><p>Text</article><div id="comments"><article>Nice!</article></div>': "Text",
        '<article><h2 id="copyright">Law</h2><section id="search-algorithms"><p>Trees</section><section id="search">Sort</section></article>': "Law\n\nTrees\n\nSort",
        '<article><p>Text<section class="related">More</section></article>': "Text",
    }
    got = {r.page_id: r.text for r in main_text(rows(spark, [(f"http://h{k}/", h) for k, h in enumerate(cases)])).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())


@pytest.mark.parametrize("around", ["{}", "<main>{}</main>", "<article>{}</article>"])
def test_template_of_a_host_goes(spark, around):
    def page(k):
        return around.format(f"<div><div>Welcome to the site</div><div><p>Story {k}</p><p>More {k}</p></div><div>All rights reserved</div></div>")

    pages = [("https://A.example/x", page(k)) for k in range(30)] + [("http://b.example", page(99)), (None, page(98)), ("https://a.example", page(3))]
    frame = rows(spark, pages)
    assert [r.host for r in host_templates(frame).collect()] == ["a.example"]
    got = {r.page_id: r.text for r in main_text(frame).collect()}
    assert [got[k] for k in range(30)] == [f"Story {k}\n\nMore {k}" for k in range(30)]
    assert got[32] == got[3]
    assert got[30] == "Welcome to the site\n\nStory 99\n\nMore 99\n\nAll rights reserved"


def test_copies_of_one_article_keep_their_text(spark):
    pages = [(f"http://a.example/{k}", "<article><h1>Head</h1><p>Text</article>") for k in range(20)]
    assert {r.text for r in main_text(rows(spark, pages)).collect()} == {"Head\n\nText"}


def test_longer_names_set_parts_aside(spark):
    cases = {
        '<main><h1>Title</h1><p>Text</p><div class="comments-area"><p>Nice!</div><div class="ad-slot">Buy</div><div id="x" class="cookie-banner">OK?</div></main>': "Title\n\nText",
        '<div class="page_sidebar_left"><h1>Title</h1><p>Text</p><div class="post__share">Share</div></div><div>More</div>': "Title\n\nText\n\nMore",
        '<article><div class="text has-sidebar"><p>Text</div><div class="ad-slot">Buy</div></article>': "Text",
        '<article><div class="share-text"><p>All of it</div></article>': "All of it",
        '<article><p>One<div id="ad-hoc-networks">Two</div></article>': "One\n\nTwo",
    }
    got = {r.page_id: r.text for r in main_text(rows(spark, [(f"http://h{k}/", h) for k, h in enumerate(cases)])).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())


def test_stray_quotes_and_formulas(spark):
    cases = {
        "<p>one</p><a title=it's>link</a><p>two</p><p>don't</p><p>five</p>": "one\n\nlink\n\ntwo\n\ndon't\n\nfive",
        "<p title=\"a>b\" lang='x>'>one</p><p \">two</p><p class=\">three": "one\n\ntwo\n\nthree",
        "<article><p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>, stop": "If x=2, stop",
    }
    got = {r.page_id: r.text for r in main_text(rows(spark, [(f"http://h{k}/", h) for k, h in enumerate(cases)])).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>"])
def test_articles_keep_the_headings_they_share(spark, around):
    def page(k):
        return around.format(
            f"<p>Welcome</p><h1>Story {k}</h1><h2>Background</h2><p>Text {k}</p><div><p>Join our club</p></div>"
            f"<h2>Sources</h2><p>Book {k}</p><h2>Opinions</h2><p>All rights reserved</p>"
        )

    got = {r.page_id: r.text for r in main_text(rows(spark, [(f"http://a.example/{k}", page(k)) for k in range(30)])).collect()}
    assert got == {k: f"Story {k}\n\nBackground\n\nText {k}\n\nSources\n\nBook {k}" for k in range(30)}


def test_deep_nesting_stays_small():
    found = blocks("<div>x" * 20000)
    assert len(found) == 20000 and max(len(b.path) for b in found) == 16


def test_empty_table(spark):
    assert main_text(rows(spark, [("a", "b")]).limit(0)).count() == 0
