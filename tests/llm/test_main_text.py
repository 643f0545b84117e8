"""Main text of made-up pages and of the sample pages, whose article element is known."""

import html
import os
import re
import time

from ledgerline.llm.main_text import PageTree, extract_main_text, learn_content

TEXT = "The river rose by two metres overnight, and the lower town was cut off. Boats were sent at noon."
SURROUNDED = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body>
<div id="top-menu"><a href=/>Home</a> <a href=/n>News</a></div><script>var t = "<p>{TEXT}</p>";</script>
OPEN<h1>A&nbsp;&amp;\n B</h1><p>{TEXT}<br>Next<p>Short.<p class="ad">Buy a boat, cheap, today.</p><p>{TEXT}</p>
<div class="comments"><p>Great article, thanks a lot for it.</p></div>CLOSE
<div class="cookie-notice"><p>We use cookies, as all do.</p></div><footer>&copy; us</footer></body></html>"""
EXPECTED = f"A & B\n{TEXT} Next\nShort.\n{TEXT}"


def page(start, end):
    return SURROUNDED.replace("OPEN", start).replace("CLOSE", end)


def test_articles_without_surroundings(spark):
    pages = {1: page("<article>", "</article>"), 2: None, 3: "", 4: "<nav><a>x</a></nav>",
             5: page("<div>", "</div>"), 6: page("<main>", ""),
             7: "<article>" + "<div>" * 3000 + "deep, very deep.", 8: "<article><p>" + "word, " * 100_000}
    frame = spark.createDataFrame([(i, None, h, 0) for i, h in pages.items()],
                                  "page_id long, url string, html string, n_chars int")
    sample = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    got = {r.page_id: r.text for r in extract_main_text(frame, learn_content(sample)).collect()}
    assert got[1] == got[6] == got[5] == EXPECTED
    assert got[2] == got[3] == got[4] == ""
    assert got[7] == "deep, very deep." and len(got[8]) == 599_999
    assert extract_main_text(frame.limit(0), learn_content(frame.limit(0))).collect() == []


STORY = f"<h1>Floods</h1><p>{TEXT}</p><p>{TEXT}</p>"
PLAIN = f"Floods\n{TEXT}\n{TEXT}"
MENU, FOOT = "<ul class=nav><li><a>Home</a><li><a>News</a></ul>", "<div id=site-footer><p>About us, and more.</p></div>"
#: Made-up pages of unlike layouts, each with the text it should give.
LAYOUTS = {
    "sidebar named by the wrapper": (f"<div class='layout has-sidebar'>{MENU}<article>{STORY}</article></div>{FOOT}", PLAIN),
    "page-wide form": (f"<form>{MENU}<article>{STORY}</article><input></form>{FOOT}", PLAIN),
    "page-wide form without article": (f"<form>{MENU}<div class=content>{STORY}</div></form>{FOOT}", PLAIN),
    "article that names what it lacks": (f"{MENU}<article class=no-ads>{STORY}</article>{FOOT}", PLAIN),
    "section named by its topic": (f"<main>{STORY}<section id=search-for-life><p>Is it out there?</p></section></main>",
                                   PLAIN + "\nIs it out there?"),
    "short cells": (f"{MENU}<article>{STORY}<table><tr><td>1<td>2<tr><td>a<td>b</table></article>{FOOT}",
                    PLAIN + "\n1\n2\na\nb"),
    "list of links": (f"<article>{STORY}<ul>" + "<li><a>See this</a>" * 9 + f"</ul></article>{FOOT}",
                      PLAIN + "\nSee this" * 9),
    "formula": (f"<article>{STORY}<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</article>", PLAIN + "\nSo x=2 holds."),
    "heading in a header": (f"<header>Site</header><article><header><h1>Up</h1></header>{STORY}</article>", "Up\n" + PLAIN),
    "comments as articles": (f"<article>{STORY}</article><section class=comments><article><p>{TEXT}</p></article></section>",
                             PLAIN),
    "cards in an aside": (f"<aside><article><p>{TEXT}</p></article></aside><main>{STORY}</main>", PLAIN),
    "nested boxes without names": (f"<div><div><a>Home</a> <a>News</a></div><div><div>{STORY}</div></div></div>{FOOT}", PLAIN),
    "unnamed line beside an article": (f"<div><div>The best news.</div><article>{STORY}</article><div>Since 1990</div></div>",
                                       PLAIN),
    "unnamed line in a box named content": (f"<div class=content><article>{STORY}</article><div>Since 1990</div></div>", PLAIN),
    "links in a box of the article": (f"<article>{STORY}<div><a>The report</a></div></article>{FOOT}", PLAIN + "\nThe report"),
    "wrapper named like a menu": (f"<div class=menu>{MENU}<main>{STORY}</main></div>{FOOT}", PLAIN),
}


def test_unlike_layouts(spark):
    sample = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    for model in (learn_content(sample), learn_content(sample.limit(0))):
        got = {name: model.text(f"<html><body>{html}</body></html>") for name, (html, _) in LAYOUTS.items()}
        assert got == {name: text for name, (_, text) in LAYOUTS.items()}


def test_unmatched_end_tags_take_linear_time():
    started = time.process_time()
    tree = PageTree("<div>" * 20_000 + "x" + "</section>" * 20_000)
    assert len(tree.elements) == 20_001 and time.process_time() - started < 1


def test_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><script>var a;</script>\n"
    for body in ("<body><p>Seen.", "<p>Seen.</p>", "Seen.", "<head><body>Seen.", "</head><body>Seen.",
                 "<svg><text>x</text></svg>Seen."):
        assert [text for _, text in PageTree(head + body).blocks] == ["Seen."]


def test_sample_pages(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    source = {r.page_id: r.html for r in pages.collect()}
    for row in extract_main_text(pages, learn_content(pages)).collect():
        article = re.search("(?s)<article>(.*?)</article>", source[row.page_id])[1]
        blocks = (re.sub("(?s)<[^>]*>", " ", b) for b in re.split("</?(?:p|h1|article)>", article))
        assert row.text == "\n".join(" ".join(html.unescape(b).split()) for b in blocks if b.strip())
        assert row.n_chars == len(row.text)
