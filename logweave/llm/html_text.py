"""Main text of web pages, by a vote of each host's pages.

Pages of a host share a layout.  Every page votes for the smallest container that
has its headline and nearly all of its text outside links, with the length of that
text; the votes of a host's pages are added up by generalised path, the tags and
classes from the body down without digits.  All pages of the host are then read by
the winning path, and a page with much text elsewhere by its own container.  Pages
that consist mostly of links are read as a whole.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import saved

# Elements whose content is never part of the main text.
DROPPED = frozenset(
    "head script style noscript template iframe object svg math canvas audio video button select "
    "textarea".split())
# Elements that seldom are: they stay if they hold an article or most of the page's text.
DOUBTFUL = frozenset("nav footer aside form dialog menu".split())
# The same by a whole class, id or role, with "-" for "_" and without a number at its end.
DOUBTFUL_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-wrapper "
    "adsbygoogle banner-ad sponsor sponsored promo banner cookie cookies cookie-banner cookie-bar "
    "cookie-consent cookie-notice consent notice notices alert popup modal overlay menu main-menu nav "
    "navbar nav-bar nav-links nav-menu navigation main-nav main-navigation site-nav site-navigation "
    "post-navigation breadcrumb breadcrumbs pagination pager sidebar left-sidebar right-sidebar "
    "sidebar-left sidebar-right aside widget widget-area footer-widgets footer page-footer site-footer "
    "comment comments comment-body comment-form comment-list comment-respond comments-area disqus "
    "disqus-thread respond share share-buttons sharing social social-links social-media social-share "
    "related related-articles related-posts recommended newsletter newsletter-signup subscribe "
    "subscription signup login login-form search search-form toolbar masthead skip skip-link "
    "contentinfo complementary".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var br wbr img".split())
# Elements of running text; the container of such a block is the element around it.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption table tbody thead tfoot "
    "tr td th caption hr address summary details".split())
# Elements whose text belongs to the page's main text even outside its container.
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# Share of a page's text that its container has at least.
NEARLY_ALL = 0.95
# Elements nested deeper become siblings, as in browsers, which keeps broken pages cheap.
MAX_DEPTH = 256
# Start tags that end an open element of the listed kinds, up to the element in the second set.
_PARTS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"})}

_TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|</?([a-zA-Z][^\s/>]*)"""
    r"""((?:[^>"'=]++|=\s*+(?:"[^"]*"|'[^']*')?|["'])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_ARTICLE = re.compile(r"<(?:article|main)[\s>]", re.I)
_NO_DISPLAY = re.compile(r"(?:^|[\s;])display\s*:\s*none")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None
    path: str
    dropped: bool
    article: Element | None
    # The nearest element, from this one up, that is left out unless it holds the main text.
    doubtful: Element | None = None
    depth: int = 0


@dataclass(slots=True)
class Block:
    text: str
    linked: int
    element: Element


def _child(parent: Element | None, tag: str, attributes: str) -> Element:
    while parent and parent.depth >= MAX_DEPTH:
        parent = parent.parent
    values = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    article = parent.article if parent else None
    names = {re.sub(r"[-\d]+$", "", name.replace("_", "-"))
             for key in ("class", "id", "role") for name in values.get(key, "").split()}
    comment = tag == "article" and not names.isdisjoint(("comment", "comment-body"))
    doubtful = (tag in DOUBTFUL or comment or "hidden" in values
                or tag not in ("html", "body", "article", "main") and not names.isdisjoint(DOUBTFUL_NAMES)
                or article is None and (tag == "header" or tag not in ("html", "body", "article", "main")
                                        and not names.isdisjoint(("header", "site-header")))
                or bool(_NO_DISPLAY.search(values.get("style", ""))))
    classes = sorted({re.sub(r"\d+", "", c) for c in values.get("class", "").split()} - {""})
    element = Element(tag, parent, f"{parent.path if parent else ''}/{'.'.join([tag, *classes])}",
                      tag in DROPPED or bool(parent and parent.dropped), article)
    element.doubtful = element if doubtful else parent and parent.doubtful
    element.depth = parent.depth + 1 if parent else 0
    if tag in ("article", "main") and not comment and (article is None or article.tag == "main"):
        element.article = element
    return element


def _doubtful(element: Element | None) -> Iterator[Element]:
    """All doubtful elements from ``element`` up."""
    while element and (element := element.doubtful):
        yield element
        element = element.parent


def text_blocks(page: str) -> list[Block]:
    """Blocks of text of a page in order, menus and the like left out.

    An element that looks like a menu by its tag or names stays if it holds an
    article, or if it has most of the text of a page without an article elsewhere.
    """
    blocks, skipped = _all_blocks(page)
    if skipped > sum(len(b.text) for b in blocks):
        blocks, _ = _all_blocks(page, skip_inline=False)
    articles = {b.element.article for b in blocks if b.element.article}
    main = {e for article in articles for e in _doubtful(article.parent)}
    if all(article.doubtful for article in articles):
        held: dict[Element, int] = defaultdict(int)
        for block in blocks:
            for element in _doubtful(block.element):
                held[element] += len(block.text)
        size = sum(len(b.text) for b in blocks)
        main |= {e for e, n in held.items() if 2 * n > size}
    return [b for b in blocks if main.issuperset(_doubtful(b.element))]


def _all_blocks(page: str, skip_inline: bool = True) -> tuple[list[Block], int]:
    """Blocks with those in doubtful elements, and the length of what was skipped within lines."""
    blocks: list[Block] = []
    pieces: list[str] = []
    at, linked, link, skipped = 0, 0, 0, 0
    element = _child(None, "html", "")

    def flush() -> None:
        nonlocal linked
        if pieces:
            if not element.dropped and (text := " ".join("".join(pieces).split())):
                blocks.append(Block(text, linked, element))
            pieces.clear()
        linked = 0

    def leave(tags: set[str] | frozenset[str], limit: set[str]) -> None:
        nonlocal element
        up = element
        while up.parent and up.tag not in tags and up.tag not in limit:
            up = up.parent
        if up.tag in tags and up.parent:
            element = up.parent

    while True:
        found = _TAG.search(page, at)
        if text := page[at:found.start() if found else len(page)]:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) if link else 0
        if not found:
            flush()
            return blocks, skipped
        at = found.end()
        if not found[1]:
            continue
        tag, closing = found[1].lower(), page[found.start() + 1] == "/"
        if tag == "a":
            link = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif skip_inline and not closing and found[2] and not element.dropped and (
                    inner := _child(element, tag, found[2])).doubtful is inner:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                if end and not _ARTICLE.search(page, at, end.start()):
                    skipped += len(_TAG.sub("", page[at:end.start()]))
                    at = end.end()
                    link = 0 if tag == "a" else link
            continue
        flush()
        link = 0
        if closing:
            leave({tag}, set())
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "html" or tag == "body" and "/body" in element.path:
            continue
        elif tag not in VOID:
            if tag == "body":
                leave({"head"}, set())
            if tag in _PARTS:
                leave(*_PARTS[tag])
            else:  # a new block ends an open paragraph
                leave({"p"}, {"td", "th", "li", "div", "article", "section", "main", "body"})
            element = _child(element, tag, found[2])


def _containers(element: Element) -> Iterator[str]:
    """Paths of the containers around an element, from the inside; an article is not divided."""
    up = element.article or element
    while up:
        if up.tag not in TEXT_TAGS:
            yield up.path
        up = up.parent


def _plain(block: Block) -> int:
    return max(0, len(block.text) - 2 * block.linked)


def _headline(blocks: list[Block]) -> Block | None:
    """The first heading of the highest level that is no link, those in an article before others."""
    headings = [b for b in blocks if re.fullmatch("h[1-6]", b.element.tag) and _plain(b)]
    return min(headings, key=lambda b: (b.element.tag, b.element.article is None), default=None)


def whole_containers(blocks: list[Block]) -> dict[str, int]:
    """Text outside links in every container that has nearly all of the page's and its headline.

    If articles have most of the text, only theirs counts.  A page that consists
    mostly of links has no such container.
    """
    sizes = [(b, _plain(b)) for b in blocks]
    total = sum(n for _, n in sizes)
    if 2 * total < sum(len(b.text) for b in blocks):
        return {}
    marked = sum(n for b, n in sizes if b.element.article)
    if 2 * marked >= total:
        sizes, total = [(b, n) for b, n in sizes if b.element.article], marked
    held: dict[Element, int] = defaultdict(int)
    for block, n in sizes:
        held[block.element.article or block.element] += n
    scores: dict[str, int] = defaultdict(int)
    for element, n in held.items():
        for path in set(_containers(element)):
            scores[path] += n
    headline = _headline(blocks)
    around = set(_containers(headline.element)) if headline else scores.keys()
    return {p: n for p, n in scores.items() if n and n >= NEARLY_ALL * total and p in around}


def own_container(blocks: list[Block]) -> tuple[str, int] | None:
    """Path and text of the smallest container that has nearly all of the page's text."""
    return max(whole_containers(blocks).items(), key=lambda c: (len(c[0]), c), default=None)


def text_of(blocks: list[Block], path: str | None) -> str:
    """Text of the blocks inside ``path``, or inside the page's own container if much is outside.

    Without any such container it is the text of all blocks.  On pages without an
    article, paragraphs and headings outside the container stay as well.
    """
    if path not in whole_containers(blocks):
        path = (own_container(blocks) or ("", 0))[0]
    marked = any(b.element.article for b in blocks)
    return "\n".join(b.text for b in blocks if f"{b.element.path}/".startswith(f"{path}/")
                     or not marked and b.element.tag in PROSE_TAGS and 2 * b.linked < len(b.text))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                      page: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` has one line per block, with white space as single spaces and
    character references decoded; it is empty for null or empty pages.  Pages
    without a URL vote together.  Repeated rows are returned as often as they
    occur.  Other columns are ignored.
    """
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(page, F.lit("")).alias("html"),
        F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
        .alias("host"))

    @F.arrow_udf("path string, score bigint")
    def vote(pages: pa.Array) -> pa.Array:
        found = [own_container(text_blocks(t)) for t in pages.to_pylist()]
        return pa.array([f and {"path": f[0], "score": f[1]} for f in found],
                        pa.struct([("path", pa.string()), ("score", pa.int64())]))

    @F.arrow_udf("string")
    def text(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([text_of(text_blocks(t), p) for t, p in
                         zip(pages.to_pylist(), paths.to_pylist(), strict=True)], pa.string())

    votes = (rows.select("host", vote("html").alias("vote"))
             .groupBy("host", "vote.path").agg(F.sum("vote.score").alias("score")))
    # One row per host, read back from a file: its size decides how it is joined.
    winners = saved(votes.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")),
                    "host-paths")
    return (rows.join(winners, "host", "left").select("page_id", "url", text("html", "path").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
