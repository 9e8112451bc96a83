"""Main text of pages whose article is known; all pages are made up."""

from __future__ import annotations

import random
import re
from html import unescape

from snapmart.llm import pages

COSTS = {"nav": 6.0, "/nav": 6.0, "ul": 6.0, "li": 6.0, "/li": 6.0, "a": 3.0, "/a": 3.0, "div": 2.0, "/div": 2.0, "p": 0.01, "/p": 0.01}
MENU = "<nav><ul>" + "<li><a href='/x>y'>Menu item</a></li>" * 8 + "</ul></nav>"


def test_marked_article():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>if (a<b) x="</p><p>no</p>"</script></head><body class="has-sidebar">
      <div class="cookie-notice">We use cookies on this site.</div><header><h1>Site name</h1></header>{MENU}
      <article class="post"><header><h1>Fish &amp; chips</h1></header><!-- <p>gone</p> --><div class="ad">Buy now</div>
      <p>One <b>b</b>old\n\t word&nbsp;here.<br>Next&#33;<p>Two.</p><ul><li>First <a href=x>link</a></li><li>Second</li></ul>
      <aside>More to read</aside><form>Name <input name=n> <button>Send</button></form><section id="comments"><article>
      <p>{"I disagree. " * 80}</p></article></section><p>End.</p></article><div id=sidebar>Side</div><footer>&copy; us</footer></body></html>"""
    assert pages.main_text(page, COSTS) == "Fish & chips\n\nOne bold word here. Next!\n\nTwo.\n\nFirst link\n\nSecond\n\nEnd."


def test_title_and_lead_before_the_article():
    story = "Some longer text. " * 9
    page = f"<body>{MENU}<main><h1>Title</h1><p>Lead</p><article><p>{story}</p></article><p>End.</p></main>{MENU}</body>"
    assert pages.main_text(page, COSTS) == f"Title\n\nLead\n\n{story.strip()}\n\nEnd."


def test_story_in_several_articles():
    parts = ["First part. " * 9, "Second part. " * 20, "End."]
    page = f"<body>{MENU}<div>{''.join(f'<article><p>{p}</p></article>' for p in parts)}</div>{MENU}</body>"
    assert pages.main_text(page, COSTS | {"/article": 8.0}) == "\n\n".join(p.strip() for p in parts)


def test_region_without_marked_article():
    page = f"<body>{MENU}<div><h2>Head</h2><p>{'Some longer text. ' * 9}</p><p>Short.</p></div>{MENU}<div>x</div></body>"
    assert pages.main_text(page, COSTS) == "Head\n\n" + ("Some longer text. " * 9).strip() + "\n\nShort."


def test_class_names_that_only_look_like_extras():
    story = ("Some longer text. " * 9).strip()
    framed = ['<div class="content no-sidebar"><article><p>{}</p></article></div>', '<article class="post category-social"><p>{}</p></article>',
              '<div class="widget"><article><p>{}</p><div class="share-buttons">Share</div></article></div>',
              '<form id="page"><header>Site</header><div><p>{}</p></div><footer>End</footer></form>',
              '<div hidden><main><p>{}</p></main></div>', '<article class="social"><p>{}</p></article>']
    for frame in framed:
        assert pages.main_text(f"<body>{MENU}{frame.format(story)}{MENU}</body>", COSTS) == story, frame


def test_comments_and_forms_stay_out_without_an_article():
    text = "Some longer text. " * 9
    assert pages.main_text(f'<div class="comments"><article><p>{text}</p></article></div>', COSTS) == ""
    assert pages.main_text(f"<form><p>{text}</p></form>", COSTS) == ""


def test_brackets_in_attributes_formulas_and_custom_elements():
    page = """<article><p>See <a title="a > b" href='<x>'>this link</a>, it's <b it's>so</b>.</p><title-bar>Bar</title-bar>
      <p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation encoding="t">x = 1</annotation></math> hold.</p></article>"""
    assert pages.main_text(page, COSTS) == "See this link, it's so.\n\nBar\n\nLet x=1 hold."


def test_best_region_equals_brute_force():
    chance = random.Random(5)
    for _ in range(300):
        order = [chance.random() < 0.5 for _ in range(chance.randrange(1, 14))]
        blocks = [pages.Block(at, chance.randrange(1, 9), "x", 0, chance.random() < 0.2) for at, word in enumerate(order) if word]
        tags = [(at, chance.choice(["p", "li", "a", "div"])) for at, word in enumerate(order) if not word]
        scores = {b.at: 0 if b.extra else b.words for b in blocks} | {at: -COSTS[name] for at, name in tags}
        sums = [sum(scores[at] for at in range(i, j)) for i in range(len(order)) for j in range(i + 1, len(order) + 1)]
        first, last = pages.best_region(blocks, tags, COSTS)
        assert abs(sum(scores[at] for at in range(first, last + 1)) - max(0, *sums)) < 1e-9


def test_odd_pages(spark):
    html = [None, "", "plain text only", "<p>cut off <b", "<article><p>a</p><p>b &am", "<!-- never closed <p>x</p>", "<script>x", "a < b > c",
            "<article>" * 2000 + "deep" + "</article>" * 2000, "<p>" + "long " * 100_000, "<a title=\"x" + "'" * 5000]
    rows = spark.createDataFrame([(i, h, "extra") for i, h in [*enumerate(html), (0, "<p>again")]], "page_id long, html string, text string")
    got = pages.extract_main_text(rows, pages.learn_tag_costs(rows), ["page_id"]).collect()
    want = ["", "", "plain text only", "cut off", "a\n\nb &am", "", "", "a < b > c", "deep", ("long " * 100_000).strip(), ""]
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == sorted((i, t, len(t)) for i, t in [*enumerate(want), (0, "again")])
    assert pages.extract_main_text(rows.limit(0), pages.learn_tag_costs(rows.limit(0)), ["page_id"]).count() == 0


def test_generated_pages(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    for r in pages.extract_main_text(rows, pages.learn_tag_costs(rows), ["page_id", "html"]).collect():
        article = re.search(r"(?s)<article>(.*?)(?:</article>|\Z)", r.html)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*(>|\Z)", "", b.replace("<br>", " "))).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(b for b in blocks if b), r.page_id
