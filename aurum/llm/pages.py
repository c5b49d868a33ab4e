"""Main text of web pages by composite text density.

Every element of the page gets a density: its characters outside links per tag.
The element with the largest sum of its children's densities holds the article.
Every element of the page that is as dense as the thinnest one on the path to
it belongs to the article too.  The text is what the element around all of them
holds, with headings, lists and short paragraphs, but without lists of links.
A page that marks its article by tag is taken at its word.

Menus, forms, adverts, comments and the like are left out beforehand, by tag and
by the words of their class, id and role.  A form, or such a word alone, does not
suffice if the element holds the article, as wrappers like "no-sidebar" do.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[a-z/!?][^<>]*(?:>|\Z)|([^<]+|<)",
    re.S | re.I,
)
_ATTRIBUTES = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that never belong to an article.
ASIDE = {"aside", "button", "dialog", "footer", "head", "menu", "nav", "object", "select", "svg"}
# Words of a class, id or role that mark such elements.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "contentinfo", "cookie",
    "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Elements that mark the article, and those whose names say nothing about what they hold.
MARKED = {"article", "main"}
NAMELESS = {*MARKED, "body", "html"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that a following one of the listed kinds closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Element:
    __slots__ = ("tag", "parent", "children", "aside", "named", "block", "inside", "text", "plain", "marked", "dense", "titled", "chars", "linked", "tags", "sum")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, named: bool = False):
        self.tag, self.parent, self.aside, self.named = tag, parent, aside, named
        # The innermost block around a place in the text, and whether an element stands within a marked one.
        self.block = parent.block if parent and tag in INLINE else self
        self.inside = parent is not None and (parent.inside or parent.tag in MARKED)
        self.children: list[Element | str] = []
        self.marked = self.dense = self.titled = False
        self.text = self.plain = self.chars = self.linked = self.tags = 0
        self.sum = 0.0

    @property
    def density(self) -> float:
        return (self.chars - self.linked) / max(1, self.tags)


def _judge(tag: str, rest: str, inside: bool) -> tuple[bool, bool]:
    """Whether an element is an aside for certain, and whether it looks like one."""
    given = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTES.findall(rest)} if rest else {}
    aside = tag in ASIDE or tag == "header" and not inside or "hidden" in given or bool(_NOT_SHOWN.search(given.get("style", "")))
    words = " ".join(given.get(k, "") for k in ("class", "id", "role")).lower()
    return aside, tag == "form" or not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", words))


def parse(html: str) -> Element:
    """The page's elements as a tree; missing end tags are supplied.

    Open elements are counted by tag, so an end tag without a start costs
    nothing, and time grows with the length of the page alone.
    """
    root = here = Element("html", None)
    opened = Counter({"html": 1})

    def leave(element: Element) -> Element:
        """Closes all open elements up to this one."""
        last = here
        while last is not element:
            opened[last.tag] -= 1
            last = last.parent
        opened[element.tag] -= element is not root
        return element.parent or root

    for raw, slash, tag, rest, text in _PARTS.findall(html):
        if text:
            here.children.append(text)
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            if opened[tag]:
                up = here
                while up is not root and up.tag != tag:
                    up = up.parent
                here = leave(up)
            continue
        up = here.block
        if tag not in INLINE and up is not root and (up.tag == "p" or tag in CLOSED_BY.get(up.tag, ())):
            here = leave(up)
        new = Element(tag, here, *_judge(tag, rest, here.inside or here.tag in MARKED))
        here.children.append(new)
        if tag not in VOID and not (rest.endswith("/") and tag in INLINE):
            opened[tag] += 1
            here = new
    return root


def _path(element: Element | None) -> list[Element]:
    out = []
    while element is not None:
        out.append(element)
        element = element.parent
    return out


def _parts(element: Element) -> list[Element]:
    return [c for c in element.children if not isinstance(c, str) and not c.aside]


def _order(root: Element) -> list[Element]:
    """All elements outside asides in page order, each before what it holds."""
    out, todo = [], [root]
    while todo:
        x = todo.pop()
        out.append(x)
        todo += reversed(_parts(x))
    return out


def _judge_names(root: Element) -> None:
    """Makes asides of the elements named like one, except those that hold the article.

    These hold an article or main element that is not itself named like an
    aside or, on pages without one, most of the text outside links.
    """
    order = _order(root)
    for x in reversed(order):
        parts = _parts(x)
        x.text = sum(len("".join(c.split())) for c in x.children if isinstance(c, str))
        x.plain = 0 if x.tag == "a" else x.text + sum(c.plain for c in parts)
        x.marked = any(c.marked or (c.tag in MARKED and not c.named) for c in parts)
    for x in order:
        if x.named and x.tag not in NAMELESS:
            x.aside = not (x.marked if root.marked else 2 * x.plain > root.plain)


def _measure(order: list[Element]) -> None:
    for x in reversed(order):
        own = x.text
        for c in _parts(x):
            x.chars, x.linked, x.tags = x.chars + c.chars, x.linked + c.linked, x.tags + c.tags
            x.sum += c.density if c.tag not in INLINE else 0
            own += c.chars - c.linked if c.tag in INLINE else 0
            x.titled |= c.titled or c.tag == "h1"
        x.chars += x.text
        x.tags += 1
        x.linked = x.chars if x.tag == "a" else x.linked
        x.sum += own / x.tags


def article(root: Element) -> list[Element]:
    """The elements that hold the article, in page order; what they hold besides becomes an aside."""
    _judge_names(root)
    order = _order(root)
    _measure(order)
    best = max((x for x in order if x.tag not in INLINE), key=lambda x: x.sum)
    path = _path(best)
    least = min(x.density for x in path)
    if least <= 0:
        return [best]
    on_path = set(path)
    for x in reversed(order):
        x.dense = x.tag not in INLINE and x.density >= least or any(c.dense for c in _parts(x))
        x.aside = x.named and x.tag not in NAMELESS and x not in on_path and x.density < least
    marked = [x for x in path if x.tag in MARKED]
    if marked and marked[-1].tag == "article":
        return [x for x in order if x is marked[-1] or x.tag == "article" and not x.named and x.density >= least and not x.inside]
    if marked:
        around = marked[-1]
    else:
        around = next(x for x in reversed(path) if x is best or any(c.dense and c not in on_path for c in _parts(x)))
        around = next((x for x in _path(around) if x.titled), around)
    _drop_links(around, best, on_path, least)
    return [around]


def _drop_links(around: Element, best: Element, path: set[Element], least: float) -> None:
    """Makes asides of the blocks beside the article that consist mostly of links."""
    todo = [around] if around is not best else []
    while todo:
        for c in _parts(todo.pop()):
            if c is best or c.tag in INLINE or c.tag in HEADINGS or c.tag == "article":
                continue
            if c in path or c.dense and c.density < least:
                todo.append(c)
            elif c.density < least and 2 * c.linked > c.chars:
                c.aside = True


def text_blocks(elements: list[Element]) -> list[str]:
    """Text of each block in page order, with single spaces."""
    blocks: list[list[str]] = [[]]
    todo: list[Element | str | None] = list(reversed(elements))
    while todo:
        x = todo.pop()
        if x is None:
            blocks.append([])
        elif isinstance(x, str):
            blocks[-1].append(x)
        elif x.tag == "br":
            blocks[-1].append(" ")
        elif not x.aside:
            edge = [None] if x.tag not in INLINE else []
            todo += [*edge, *reversed(x.children), *edge]
    return [b for b in (" ".join(unescape("".join(parts)).split()) for parts in blocks) if b]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    return "\n".join(text_blocks(article(parse(html)))) if html else ""


@F.arrow_udf(T.StringType())
def extract(pages: pa.Array) -> pa.Array:
    """Column function: html to the page's main text."""
    return pa.array((main_text(x.as_py()) for x in pages), pa.string())
