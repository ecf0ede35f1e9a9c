"""Main text of web pages, with each site's own furniture removed.

A page is read into its elements. What a site repeats is found by counting: the
boxes of the whole page are hashed with all that they hold, and one that recurs on
many pages of its host is part of the site's template. Places with the same text
count once, so an article served under several addresses stays. Articles quote popular
paragraphs, so a paragraph within an article is template only on a large share of
them. Menus, headers, footers, adverts, forms and comments that escape the count go
by their tag, role, class or id. The counts are aggregated by host and hash, so a
host with a third of all pages is spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import slices, stored
from shelfwise.llm.url_filter import host_of

#: A comment, tag or declaration. As in browsers, a quote holds a ">" only where it begins an attribute's value.
PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Elements whose content is no markup; it ends at their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "template", "svg", "canvas", "annotation", "annotation-xml"}
#: Elements that have no content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line of text; all others begin a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "br", "noscript", "object", "math", "semantics", "mi", "mn", "mo", "ms", "mtext", "mspace",
          "mrow", "mfrac", "msqrt", "mroot", "mstyle", "mpadded", "mphantom", "msub", "msup", "msubsup", "munder", "mover",
          "munderover", "mmultiscripts", "mtable", "mtr", "mtd"}
#: Elements that are never main text.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: Words that mark furniture where a class, id or role has no others but neutral ones: "share-price" is text.
MARKS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
         "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "aside", "complementary", "widget",
         "footer", "contentinfo", "masthead", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal",
         "newsletter", "subscribe", "signup", "login", "search", "share", "sharing", "social", "related", "recommended",
         "comment", "comments", "disqus", "replies", "respond", "pagination", "pager", "toolbar", "hidden"}
NEUTRAL = {"area", "articles", "bar", "block", "blog", "bottom", "box", "button", "buttons", "col", "column", "container", "content",
           "field", "form", "global", "group", "header", "icons", "id", "inner", "item", "items", "js", "left", "link", "links",
           "list", "main", "outer", "page", "panel", "post", "posts", "primary", "reader", "right", "row", "secondary", "section",
           "site", "slot", "stories", "thread", "top", "unit", "user", "wrap", "wrapper"}
#: Blocks of running text.
TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "dt", "dd", "td", "th", "figcaption"}
#: Blocks that end an open paragraph.
BLOCKS = TEXT | {"div", "ul", "ol", "dl", "table", "section", "article", "main", "header", "footer", "nav", "aside", "form",
                 "figure", "hr", "address", "fieldset"}
#: Elements nested deeper lie flat in their parent.
DEPTH = 200
#: Cells and items are counted with their table or list only: "yes" or "0" in many articles is no template.
CELLS = {"li", "dt", "dd", "td", "th"}
#: A box is template in this many places of its kind and of different text on its host, and in this share of them. The kinds of places:
#: boxes and paragraphs around the articles (or anywhere on a page without one), whole articles on a page, boxes and paragraphs within an article.
PLACES, SHARES = 5, {"page": 0.01, "line": 0.3, "article": 0.3, "box": 0.01, "paragraph": 0.3}


@dataclass
class Element:
    tag: str
    marks: frozenset[str] = frozenset()
    parts: list = field(default_factory=list)  # strings and elements, in order
    digest: int | None = None

    def furniture(self, in_article: bool) -> bool:
        if self.tag in ("html", "body", "article", "main"):
            return self.tag == "article" and not MARKS.isdisjoint(self.marks)  # a reader's comment, say
        return self.tag in FURNITURE or self.tag == "header" and not in_article or not MARKS.isdisjoint(self.marks)


def _marks(attributes: str) -> frozenset[str]:
    found: set[str] = set()
    for name, value in NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            found.add("hidden")
        elif name != "aria-hidden":
            for one in value.split():
                words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", one).lower())
                found.update(words if MARKS.union(NEUTRAL).issuperset(words) else ())
    return frozenset(found)


def parse(html: str) -> Element:
    """The elements of a page; missing end tags are supplied, stray ones and a cut-off last tag ignored."""
    root = Element("html")
    open_, at = [root], 0
    last = html.rfind(">") + 1  # no tag ends after this
    while piece := PIECE.search(html, at, last):
        if piece.start() > at:
            open_[-1].parts.append(html[at:piece.start()])
        at = piece.end()
        closing, tag, attributes = piece.groups()
        if tag is None:
            if piece[0].startswith("<!--") and not piece[0].endswith("-->"):
                at = len(html)
            continue
        tag = tag.lower()
        if closing:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), len(open_))
            del open_[depth:]
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in BLOCKS:
            depth = next(i for i in range(len(open_) - 1, -1, -1) if not i or open_[i].tag not in INLINE)
            if depth and open_[depth].tag in ("p", tag if tag in ("li", "dt", "dd", "td", "th") else "p"):
                del open_[depth:]
        element = Element(tag, _marks(attributes) if attributes else frozenset())
        open_[-1].parts.append(element)
        if tag not in VOID and not attributes.endswith("/") and len(open_) < DEPTH:
            open_.append(element)
    open_[-1].parts.append(re.split("<[a-zA-Z/!?]", html[at:], maxsplit=1)[0])
    return root


def articles(page: Element) -> list[Element]:
    """The page's article elements, else its main elements."""
    found: dict[str, list[Element]] = {"article": [], "main": []}

    def visit(element: Element) -> None:
        for part in element.parts:
            if isinstance(part, Element) and not part.furniture(False):
                if part.tag in found:
                    found[part.tag].append(part)
                if part.tag != "article":
                    visit(part)

    visit(page)
    return found["article"] or found["main"]


def hash_boxes(page: Element) -> list[tuple[str, bool, int, list[int]]]:
    """(kind, whether the page's text is there, hash of its text, hashes) of each place with boxes that could be template.

    Each element's hash covers all that it holds, and whether it is in an article.
    The text is that of the article, or of the page for boxes around articles.
    """
    whole = articles(page)
    tops = {id(top) for top in whole}
    content = _text_hash(whole or [page], bool(whole))
    around, every = (set(), set()), set()
    places: list[tuple[str, bool, int, set[int]]] = [("page", not whole, content, around[0]), ("line", not whole, content, around[1])]
    if whole:
        places.append(("article", True, content, every))

    def visit(element: Element, boxes: set[int], paragraphs: set[int], in_article: bool) -> tuple[int, bool]:
        """The element's hash, and whether it holds an article; such boxes stay, as the article decides."""
        top = id(element) in tops
        if top:
            inside = set(), set()
            content = _text_hash([element], True)
            places.extend([("box", True, content, inside[0]), ("paragraph", True, content, inside[1])])
        inner, holds = [], False
        for part in element.parts:
            if isinstance(part, Element):
                digest, more = visit(part, *(inside if top else (boxes, paragraphs)), top or in_article)
                inner.append(digest)
                holds |= more
            else:
                inner.append(" ".join(part.split()))
        element.digest = xxhash.xxh3_64_intdigest(repr((element.tag, inner)), seed=in_article) - (1 << 63)
        if any(inner) and top:
            every.add(element.digest)
        elif any(inner) and not holds and element.tag not in INLINE and not (in_article and element.tag in CELLS):
            (paragraphs if element.tag in TEXT else boxes).add(element.digest)
        return element.digest, holds or top

    for part in page.parts:
        if isinstance(part, Element):
            visit(part, *around, False)
    return [(kind, read, content, sorted(boxes)) for kind, read, content, boxes in places]


def text_of(tops: list[Element], in_article: bool, template: frozenset[int] = frozenset()) -> str:
    """The blocks of ``tops``, less ``template`` boxes and furniture."""
    blocks = [""]

    def visit(element: Element, in_article: bool) -> None:
        for part in element.parts:
            if not isinstance(part, Element):
                blocks[-1] += part
            elif part.tag == "br":
                blocks[-1] += " "
            elif part.digest in template or part.furniture(in_article):
                blocks[-1] += " "
            elif part.tag in INLINE:
                visit(part, in_article)
            else:
                blocks.append("")
                visit(part, in_article)
                blocks.append("")

    for top in tops:
        visit(top, in_article)
        blocks.append("")
    return "\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))


def _text_hash(tops: list[Element], in_article: bool) -> int:
    return xxhash.xxh3_64_intdigest(text_of(tops, in_article)) - (1 << 63)


def main_text(page: Element, template: frozenset[int] = frozenset()) -> str:
    """The text of the articles, or of the whole page without one.

    Articles that are template themselves are left out where the page has others.
    """
    whole = articles(page)
    return text_of([a for a in whole if a.digest not in template] or whole or [page], bool(whole), template)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of ``pages`` (page_id, url, html).

    The text is empty for null, empty and text-free pages. Repeated rows are read
    one by one. Pages without a url share one host.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            rows = [(page_id, host, *place)
                    for page_id, host, html in zip(*(part.column(c).to_pylist() for c in ("page_id", "host", "html"))) if html
                    for place in hash_boxes(parse(html))]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             names=["page_id", "host", "kind", "read", "content", "boxes"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            found = []
            for html, template in zip(part.column("html").to_pylist(), part.column("template").to_pylist()):
                page = parse(html or "")
                if template:
                    hash_boxes(page)
                found.append(main_text(page, frozenset(template or ())))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string())],
                                             names=["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    places = stored(pages.select("page_id", host_of(F.col("url")).alias("host"), "html")
                    .mapInArrow(hashes, "page_id long, host string, kind string, read boolean, content long, "
                                        "boxes array<long>"), "boxes")
    on_hosts = places.groupBy("host", "kind").agg(F.countDistinct("content").alias("places"))
    each = places.select("page_id", "host", "kind", "read", "content", F.explode("boxes").alias("box"))
    share = F.create_map(*(F.lit(x) for pair in SHARES.items() for x in pair))[F.col("kind")]
    template = (each.groupBy("host", "kind", "box").agg(F.countDistinct("content").alias("n"))
                .filter(F.col("n") >= PLACES)
                .join(on_hosts, ["host", "kind"]).filter(F.col("n") >= share * F.col("places")).select("host", "kind", "box"))
    # stored, so that its size is known: pages move only if many of them hold template boxes
    of_page = stored(each.filter("read").join(template, ["host", "kind", "box"]).groupBy("page_id").agg(F.collect_set("box").alias("template")),
                     "templates")
    return (pages.join(of_page, "page_id", "left").select("page_id", "url", "html", "template")
            .mapInArrow(texts, "page_id long, url string, text string"))
