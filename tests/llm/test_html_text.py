import time

import pytest

from tessera.llm.html_text import main_text, page_texts

# Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var a="</p>";</script></head>
<body class="with-sidebar"><header>Site <b>name</b></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><div id="sidebar">Popular now</div>
<article><h1>A  title &amp; more</h1><p><b>First\n paragraph &lt;here&gt;<br><p>Ok.<p>A third one, quite long, with <a href="x">a link</a> inside.</p>
<aside>Related</aside><form>Your e-mail <input></form><div class="ad">Buy</div></article>
<section class="post-comments"><p>A reader's long comment that is no part of the article at all.</p></section>
<footer>&copy; 2024</footer></body></html>"""
TEXT = "A title & more\nFirst paragraph <here>\nOk.\nA third one, quite long, with a link inside."


def test_article_only():
    assert main_text(PAGE) == TEXT


def test_page_without_article_element():
    body = "".join(f"<p>Sentence number {i} of a text that goes on for a while.</p>" for i in range(8))
    links = "".join(f"<span><a href='/{i}'>x{i}</a></span>" for i in range(30))
    assert main_text(f"<body><div>{links}</div><div>{body}</div></body>") == "\n".join(
        f"Sentence number {i} of a text that goes on for a while." for i in range(8))


def test_odd_pages(spark):
    pages = [(1, "u", PAGE), (1, "u", PAGE), (None, None, None), (2, "u", ""), (3, "u", "plain text"), (4, "u", "<p>a<nav>b"),
             (5, "u", "<article>" + "<p>word</p>" * 20_000), (6, "u", "<!-- only -->")]
    rows = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [(r["text"] if len(r["text"]) < 200 else "long", r["n_chars"]) for r in rows] == [
        (TEXT, len(TEXT)), (TEXT, len(TEXT)), ("", 0), ("", 0), ("plain text", 10), ("a", 1), ("long", 99_999), ("", 0)]


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main>{}</main></div>', '<div class="elementor-widget-container">{}</div>',
    '<article class="post category-social">{}</article>', '<div class="page-sidebar"><div><article>{}</article></div></div>',
    '<div class="blog-widget"><p>{}</div>', '<article>{}</article><div id="comments"><article>A reader writes.</article></div>',
    '<div class="related-posts">Another text</div><div>{}</div>',
])
def test_names_do_not_hide_the_article(page):
    assert main_text(page.format("<p>The text of the article.</p>")) == "The text of the article."


def test_short_paragraphs_stay_without_article_element():
    long = "A sentence of a long paragraph. " * 12
    texts = ["A headline", long, "Thirty characters of a remark.", "Forty characters of another short remark", long, "Yes.", "No.",
             "Perhaps.", long, "The end"]
    menu = "".join(f"<div><a href='/{i}'>Topic {i}</a></div>" for i in range(9))
    body = "".join(f"<div>{t}</div>" for t in texts)
    want = "\n".join(t.strip() for t in texts)
    assert main_text(f"<body><div>{menu}</div><div>{body}</div><div>{menu}</div></body>") == want
    assert main_text(f"<body>{menu}{body}{menu}</body>") == want
    # A table of contents in the middle is part of the article.
    inner = "".join(f"<div>{t}</div>" for t in texts[:5]) + f"<div>{menu}</div>" + "".join(f"<div>{t}</div>" for t in texts[5:])
    assert main_text(f"<body><div>{inner}</div></body>").split("\n") == [
        t.strip() for t in texts[:5] + [f"Topic {i}" for i in range(9)] + texts[5:]]


@pytest.mark.parametrize("page", [
    "<html><head><title>x</title><body>{}", "<head><meta charset=utf-8><title>x</title>{}", '<p class="ad">Buy<p>{}', '<p class="ad">Buy<div>{}</div>',
    '<ul><li class="ad">Buy<li>{}</ul>', '<table><tr><td class="ad">Buy<td>{}</table>', "<form action=/><nav><a href=/>Home</a></nav><div>{}</div><input></form>",
    "<form><main>{}</main></form>", "<form><input>Search</form><div>{}</div>",
    '<article>{}</article><div><p>About the author, who has written so many books that this box is as long as the article.</div>',
])
def test_pages_without_all_tags_keep_their_article(page):
    text = "The text of the article, which is long enough to be one."
    assert main_text(page.format(text)) == text


def test_headline_before_the_article():
    page = "<body><h1>Site</h1><div><h1>Headline</h1><p>By someone</p></div><article><p>The text of the article.</p></article><h1>More</h1>"
    assert main_text(page) == "Headline\nThe text of the article."


@pytest.mark.parametrize("stray", ["</i>", "<i><div></i>", "<div>", "<p><div>", "<li>", "</p>", "<td><table>"])
def test_time_grows_with_the_page_only(stray):
    start = time.process_time()
    main_text("<i><div>" + stray * 40_000 + "<p>End</p>")
    assert time.process_time() - start < 2
