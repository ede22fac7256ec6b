import random
import time

from odd_documents import prose

from tidemark.llm.main_text import extract_main_text, main_text

ARTICLE = "<h1>A  title</h1><p>The first paragraph &amp; its <b>bold</b> text, long enough to be an article.</p>"


def test_article_without_furniture():
    html = f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
    <nav><a href="/">Home</a> <a href="/x">More</a></nav><div class="cookie-notice">We use cookies.</div>
    <div class="content">{ARTICLE}<ul><li>One<li>Two</ul><p>Last&nbsp;line<br>goes on.</p></div>
    <div class="sidebar"><p>Other stories that are not part of this page at all</p></div>
    <div id="comments"><p>A reader says that this is a very good and long article.</p></div>
    <script>var x = "<p>no</p>";</script><footer>Imprint</footer></body></html>"""
    assert main_text(html).split("\n") == [
        "A title", "The first paragraph & its bold text, long enough to be an article.", "One", "Two", "Last line goes on."]


def test_odd_pages(spark):
    pages = [None, "", "no markup", "<p>", "<div><div><p>unclosed", "</p></div>stray", "<!-- only -->", "<![CDATA[x]]>", "<a href='", "&#0;&#xD800;&bogus;"]
    rows = spark.createDataFrame([(i, h, 5) for i, h in enumerate(pages)], "page_id long, html string, text int")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert len(got) == len(pages) and None not in got.values()
    assert (got[0], got[1], got[2], got[4]) == ("", "", "no markup", "unclosed")
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_an_article_keeps_its_own_blocks_whatever_their_names():
    names = ["notice", "related", "social", "share-price", "menu-card", "comments-policy", "promo-story", "header"]
    blocks = [f'<div class="{name}"><p>Part {i} of the article.</p></div>' for i, name in enumerate(names)]
    html = (f'<body><div class="ad">{"Buy this now. " * 30}</div><article><header><h1>Title</h1></header>{"".join(blocks)}{ARTICLE}'
            f'<ul class="more"><li><a href="/a">Another story</a><li><a href="/b">One more story</a></ul>'
            f'<section id="comments"><p>{"I like it. " * 50}</p></section></article></body>')
    lines = main_text(html).split("\n")
    assert lines[:9] == ["Title", *(f"Part {i} of the article." for i in range(8))]
    assert "Buy" not in " ".join(lines) and "I like it" not in " ".join(lines)


def test_the_densest_part_is_taken_where_nothing_is_marked():
    rng = random.Random(4)
    for _ in range(30):  # made-up pages: the article is a plain div, everything else is thinner or mostly links
        article = [prose(rng, rng.randint(60, 90)).replace("\n", " ") for _ in range(rng.randint(3, 9))]
        parts = ["<div>" + "".join(f"<p>{p}</p>" for p in article) + "</div>"]
        for _ in range(3):
            links = "".join(f'<li><a href="/{i}">{prose(rng, 3)}</a></li>' for i in range(9))
            parts.insert(rng.randrange(len(parts) + 1), rng.choice([f"<ul>{links}</ul>", f'<div class="sidebar"><p>{prose(rng, 9)}</p></div>']))
        assert main_text(f"<body>{''.join(parts)}</body>").split("\n") == [" ".join(p.split()) for p in article]


def test_of_two_equal_parts_the_first_is_the_core_and_both_stay():
    part = "<div>" + "<p>Just as long and as dense as the other one is.</p>" * 4 + "</div>"
    assert main_text(part + part).count("\n") == 7


def test_time_grows_with_the_page():
    n = 100_000
    for html in ("<b>" * n + "<p></p>" * n, "<div>" * n + "x", "<p><b>x" * n, "</b>" * n + "<span>" * n + "</div>" * n):
        start = time.process_time()
        main_text(html)
        assert time.process_time() - start < 30
