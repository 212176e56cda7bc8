"""The main text of web pages, found by text density.

A page's elements form a tree. An element's density is its characters outside links
per tag. The element whose children have the largest sum of
densities lies in the article; the lowest density on the path from there to the body is what
the parts around it must reach to belong to the main text. Elements that say by tag, class or
id that they are menus, adverts, comments or the like do not belong to it, unless the article
itself stands in them.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Like browsers, this takes a comment, tag or quoted value that never ends to run to the page's end.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]{2,}")

RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}  # hold text, not markup
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
NEVER_TEXT = {"button", "datalist", "head", "noscript", "object", "select", "svg", "template"} | RAW
BESIDE_TEXT = {"aside", "footer", "menu", "nav"}
NOT_TEXT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                  "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                  "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
# Words that may stand beside those in a class name: "site-footer" is a footer, "has-sidebar" is no sidebar.
PLAIN_NAMES = {"area", "bar", "block", "body", "bottom", "box", "buttons", "container", "global", "inner", "item", "left", "links", "list",
               "main", "outer", "page", "primary", "right", "secondary", "section", "site", "slot", "top", "widget", "wrap", "wrapper"}
CLOSED_BY = {  # an open element of these ends where one of those begins
    "p": {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
          "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "head": {"body", "article", "div", "h1", "header", "main", "nav", "p", "section"},
}
CLOSES = {new: {old for old, by in CLOSED_BY.items() if new in by} for new in set().union(*CLOSED_BY.values())}
LISTS = {"div", "dl", "ol", "section", "table", "ul"}  # elements that may hold only links
BARRIERS = {"table", "ul", "ol", "dl", "article", "section", "div", "body", "td", "th", "select"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = HEADINGS | {"blockquote", "figure", "p", "pre"}

# How surely an element is not main text.
TEXT, DOUBTFUL, BESIDE, NEVER = range(4)


class _Element:
    __slots__ = ("chars", "children", "density", "drop", "kind", "link_chars", "link_tags", "parent", "tag", "tags")

    def __init__(self, tag: str, parent: _Element | None, kind: int):
        self.tag, self.parent, self.kind = tag, parent, kind
        self.children: list[_Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density, self.drop = 0.0, False

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars


def _kind(tag: str, attributes: str, inside: bool) -> int:
    if tag in NEVER_TEXT:
        return NEVER
    if tag in BESIDE_TEXT:
        return BESIDE
    kind = DOUBTFUL if tag in ("dialog", "form") or (tag == "header" and not inside) else TEXT
    if not attributes:
        return kind
    for name in " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split():
        words = set(_WORD.findall(name))
        telling = words & NOT_TEXT_NAMES
        if telling and words <= NOT_TEXT_NAMES | PLAIN_NAMES:
            if telling & {"comment", "comments"}:
                return BESIDE
            kind = DOUBTFUL
    return DOUBTFUL if _HIDDEN.search(attributes) else kind


def _close(here: _Element, node: _Element, open_tags: Counter[str]) -> _Element:
    """Close `node` and all elements open in it, from `here` up; gives the element around it."""
    while here is not node.parent:
        open_tags[here.tag] -= 1
        here = here.parent
    return here


def _parse(page: str) -> tuple[_Element, list[_Element], list]:
    """Root, all elements in page order, and the page's texts and block bounds with their elements."""
    root = _Element("body", None, TEXT)
    elements, flow = [root], []
    here, at = root, 0
    open_tags: Counter[str] = Counter()
    while True:
        mark = _MARKUP.search(page, at)
        text = page[at : mark.start() if mark else len(page)]
        if text:
            flow.append((here, html.unescape(text)))
        if not mark:
            return root, elements, flow
        at = mark.end()
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if mark[1]:
            if open_tags[tag]:
                node = here
                while node.tag != tag:
                    node = node.parent
                here = _close(here, node, open_tags)
                if tag not in INLINE:
                    flow.append((here, None))
            continue
        if any(open_tags[old] for old in CLOSES.get(tag, ())):
            node = here
            while node.tag not in CLOSES[tag] and node.tag not in BARRIERS:
                node = node.parent
            if node.tag in CLOSES[tag]:
                here = _close(here, node, open_tags)
        if tag not in INLINE:
            flow.append((here, None))
        if tag in ("html", "body"):  # the root stands for both
            continue
        if tag == "br":
            flow.append((here, " "))
        new = _Element(tag, here, _kind(tag, mark[3], open_tags["article"] + open_tags["main"] > 0))
        here.children.append(new)
        elements.append(new)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            here = new
            open_tags[tag] += 1


def _drop(root: _Element, elements: list[_Element]) -> None:
    """Mark what is not main text by its tag or name, but nothing that the article stands in."""
    for element in elements[1:]:
        element.drop = element.parent.drop or element.kind == NEVER
    articles = [e for e in elements if e.tag in ("main", "article") and e.kind == TEXT and e.plain_chars and not e.drop]
    core = max(articles, key=lambda e: (e.tag == "main", e.plain_chars), default=root)
    most, inner = core.plain_chars / 2, core
    while inner:  # down to the smallest element with most of its text
        core = inner
        inner = next((c for c in core.children if c.plain_chars > most and c.kind <= DOUBTFUL), None)
    around = set()
    while core:
        around.add(core)
        core = core.parent
    for element in elements[1:]:
        named = element.kind != TEXT and element.tag not in ("main", "article")
        element.drop = element.parent.drop or element.kind == NEVER or (named and element not in around)


def _take(root: _Element, elements: list[_Element], best: _Element, path: set[_Element]) -> set[_Element]:
    """The elements of the main text.

    The article, or else each dense part around it, is taken whole, without what is dropped by
    name and lists of links.
    """
    least = min(e.density for e in path)
    article = next((e for tag in ("article", "main") for e in elements if e in path and e.tag == tag), None)
    wrappers, node = set(), article.parent if article else best
    while node:
        wrappers.add(node)
        node = node.parent

    taken = {root}
    for element in elements:
        if element not in taken:
            continue
        parts = [c for c in element.children if not c.drop]
        plain = [c for c in parts if c in path or c.tag not in LISTS or 2 * c.link_chars <= c.chars]
        if element not in wrappers:
            taken.update(plain)
            continue
        dense = [c in path or c.tag in INLINE or (c.density >= least and c.chars > 0) for c in parts]
        taken.update(c for c, is_dense in zip(parts, dense, strict=True) if is_dense)
        if element is best:  # its short paragraphs, and what stands between its dense parts
            blocks = [at for at, c in enumerate(parts) if dense[at] and c.tag not in INLINE]
            between = set(parts[blocks[0] : blocks[-1]]) if blocks else set()
            taken.update(c for c in plain if c.tag in PROSE or c in between)
        for part, after in zip(parts[-2::-1], parts[:0:-1], strict=True):
            if part.tag in HEADINGS and after in taken:
                taken.add(part)
    return taken


def main_text(page: str) -> str:
    """Blocks of the main text in page order, two line feeds between them."""
    root, elements, flow = _parse(page)
    for element, text in flow:
        if text:
            element.chars += len(text.strip())
    for element in reversed(elements):  # children come after their parents
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if element.parent and element.kind != NEVER:
            element.parent.chars += element.chars
            element.parent.tags += element.tags + 1
            element.parent.link_chars += element.link_chars
            element.parent.link_tags += element.link_tags
    _drop(root, elements)
    for element in elements:
        element.density = element.plain_chars / max(element.tags, 1)

    best = max((e for e in elements if not e.drop), key=lambda e: sum(c.density for c in e.children if not c.drop))
    path, node = set(), best
    while node:
        path.add(node)
        node = node.parent
    taken = _take(root, elements, best, path)

    blocks, block = [], []
    for element, text in [*flow, (root, None)]:
        if text is None:
            if words := " ".join("".join(block).split()):
                blocks.append(words)
            block = []
        elif element in taken:
            block.append(text)
    return "\n\n".join(blocks)


def extract_text(page: Column) -> Column:
    """Main text of each page's HTML; empty for null, empty and text-free pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) if page else "" for page in pages.to_pylist()], pa.string())

    return extract(page)
