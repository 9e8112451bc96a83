"""Main text of web pages: the best-scoring contiguous region of words and tags.

Words score one point each, tags cost what labelled pages teach: a tag that
mostly stands outside the article costs much, one that stands inside it almost
nothing. One scan finds the region with the highest sum. The article is the
outermost content element that this region lies in, with those beside it (the
region alone where the page marks none), without the menus, adverts, notices
and other extras inside.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.batches import by_bytes

LABELLED_PAGES = 2000  # about so many pages that mark their article teach the tag costs
LEAST_COST = 0.01
BATCH_BYTES = 8_000_000

# Comments and elements whose content is not page text run to their end tag, or to the end of the page.
# A quote opens a value only after an equals sign; the value then runs to the closing quote, angle brackets included.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|object|canvas|annotation(?:-xml)?)(?![^\s/>])"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split())
# Elements that may hold others and are always closed, so that their nesting can be followed.
NESTED = frozenset("""article aside blockquote body button details dialog div dl fieldset figure footer form header main menu nav
    ol search section select span table ul""".split())
EXTRAS = frozenset("aside button dialog footer form menu nav search select".split())
CONTENT = frozenset(["article", "main"])
# Parts that an element around a whole page or article holds, but a menu, notice or form does not.
PAGE_PARTS = CONTENT | {"footer", "header", "nav"}
# A class, id or role made of these words, alone or with the general ones below, marks an element as no part of the article.
EXTRA_NAMES = frozenset("""ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification pager
    pagination popup promo promotion recommended related replies search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
GENERAL_NAMES = frozenset("""area articles bar block bottom box button buttons container content form icons inner item items left link links list
    main media message outer page post posts primary right secondary section site slot top unit widgets wrap wrapper""".split())
READER_NAMES = frozenset("comment comments disqus replies".split())


class Block(NamedTuple):
    """A block of text: its token number, words, text, home and whether it is an extra.

    Its home is 0 outside content elements, and the same in an outermost content element as in those beside it.
    """

    at: int
    words: int
    text: str
    home: int
    extra: bool


# How surely an element is no part of the article: its looks may deceive, a menu or reader comment is never one.
LOOKS, SURELY = 1, 2


def _extra(name: str, attributes: str, inside: bool) -> int:
    if name == "form":
        return LOOKS
    if name in EXTRAS or name == "header" and not inside:
        return SURELY
    if name in ("html", "body", "main") or not attributes:
        return 0
    level = LOOKS if HIDDEN.search(attributes) else 0
    for one in " ".join("".join(found) for found in NAMES.findall(attributes)).split():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", one)}
        telling = words & EXTRA_NAMES or words & {"header"} and not inside
        if telling and words <= EXTRA_NAMES | GENERAL_NAMES | {"header"}:
            level = max(level, SURELY if words & READER_NAMES else LOOKS)
    return level


def parse(html: str, frames: frozenset[int] = frozenset()) -> tuple[list[Block], list[tuple[int, str]]]:
    """The page's blocks in order, and its tags as (token number, name; an end tag's starts with a slash).

    An element that holds most of the text and other parts of a page frames the
    article, whatever its class: where every content element would be an extra,
    the page is read again with the token numbers of such elements as ``frames``.
    """
    blocks: list[Block] = []
    tags: list[tuple[int, str]] = []
    stack: list[tuple[str, int, int, int, int, int]] = []  # name, home, extra, token number, words and parts before it
    open_now: Counter[str] = Counter()
    pieces: list[str] = []
    held: dict[int, int] = {}  # words in each element that looks like an extra and holds parts of a page
    home, extra, at, last, words, parts = 0, 0, 0, 0, 0, 0

    def end_block() -> None:
        nonlocal words
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            blocks.append(Block(at, text.count(" ") + 1, text, home, extra > 0))
            words += blocks[-1].words if extra < SURELY else 0

    def close() -> str:
        nonlocal home, extra
        name, _, level, opened, words_before, parts_before = stack.pop()
        open_now[name] -= 1
        if level == LOOKS and parts > parts_before:
            held[opened] = words - words_before
        home, extra = stack[-1][1:3] if stack else (0, 0)
        return name

    for token in TOKEN.finditer(html):
        if token.start() > last:
            pieces.append(unescape(html[last : token.start()]))
        last = token.end()
        name = token["name"]
        if not name:
            continue
        name = name.lower()
        if name == "br":
            pieces.append(" ")
        if name in BLOCKS:
            end_block()
        at += 1
        tags.append((at, token["end"] + name))
        if name not in NESTED:
            continue
        if not token["end"]:
            before = parts
            parts += name in PAGE_PARTS
            extra = max(extra, 0 if at in frames else _extra(name, token["attributes"], home > 0))
            if name in CONTENT and not home:
                home = 1 + (stack[-1][3] if stack else 0)  # by the element around it
            stack.append((name, home, extra, at, words, before))
            open_now[name] += 1
        elif open_now[name]:
            while close() != name:
                pass
    pieces.append(unescape(html[last:]))
    end_block()
    while stack:
        close()
    if held and not frames and not any(b.home and not b.extra for b in blocks):
        frames = frozenset(opened for opened, inside in held.items() if 2 * inside > words)
        if frames:
            return parse(html, frames)
    return blocks, tags


def best_region(blocks: list[Block], tags: list[tuple[int, str]], costs: dict[str, float]) -> tuple[int, int]:
    """First and last token number of the contiguous region with the largest sum of scores."""
    scored = sorted([(b.at, 1, 0.0 if b.extra else float(b.words)) for b in blocks]
                    + [(at, 0, -costs.get(name, costs.get("", LEAST_COST))) for at, name in tags])
    best, region, total, first = 0.0, (0, -1), 0.0, 0
    for at, _, score in scored:
        if total <= 0:
            total, first = 0.0, at
        total += score
        if total > best:
            best, region = total, (first, at)
    return region


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """The article's blocks, one empty line between them."""
    if not html:
        return ""
    blocks, tags = parse(html)
    first, last = best_region(blocks, tags, costs)
    inside = [b for b in blocks if first <= b.at <= last and not b.extra]
    homes = Counter()
    for b in inside:
        homes[b.home] += b.words
    loose = homes.pop(0, 0)  # words outside content elements
    chosen = [b for b in blocks if b.home in homes and not b.extra] if homes.total() > loose else inside
    return "\n\n".join(b.text for b in chosen)


def _count_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tags of labelled pages, inside and outside the marked article."""
    inside, outside = Counter(), Counter()
    for batch in batches:
        for html in batch.column("html").to_pylist():
            blocks, tags = parse(html)
            marked = [b.at for b in blocks if b.home and not b.extra]
            for at, name in tags:
                (inside if marked and min(marked) <= at < max(marked) else outside)[name] += 1
    names = sorted({*inside, *outside})
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
                                      pa.array([outside[n] for n in names], pa.int64())], ["tag", "inside", "outside"])


def learn_tag_costs(pages: DataFrame, html_col: str = "html", most: int = LABELLED_PAGES) -> dict[str, float]:
    """Cost of each tag, from about ``most`` of the pages that mark their article with an element of its own.

    Pages are chosen by a hash of their text, so reruns agree. A tag's cost is
    the logarithm of how much oftener it stands outside the article. Without
    labelled pages every tag costs the same small amount. The table of costs is
    as small as the sample: it has one row for each tag name found there.
    """
    marked = pages.select(F.col(html_col).alias("html")).where(F.contains(F.lower("html"), F.lit("<article")))
    share = min(1.0, most / max(1, marked.count()))
    sample = marked.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = sample.mapInArrow(_count_tags, "tag string, inside long, outside long").groupBy("tag") \
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    return {r.tag: max(LEAST_COST, math.log((r.outside + 1) / (r.inside + 1))) for r in counts.collect()}


def extract_main_text(pages: DataFrame, costs: dict[str, float], columns: list[str], html_col: str = "html") -> DataFrame:
    """``columns`` of each page with ``text``, its main text, and ``n_chars``, its length.

    Text inside a block has its character references decoded and each run of
    white space turned into one space; blocks are joined in page order by an
    empty line. A NULL or empty page, and one without any text, gives an empty
    text; a page that breaks off is read as far as it goes. Each row is read on
    its own, so repeated rows and ids do not matter.
    """
    schema = pages.select(*columns).withColumn("text", F.lit("")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "_html", BATCH_BYTES):
                text = pa.array([main_text(html, costs) for html in part.column("_html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), text], [*columns, "text"])

    return pages.select(*columns, F.col(html_col).alias("_html")).mapInArrow(extract, schema) \
        .withColumn("n_chars", F.length("text").cast("long"))
