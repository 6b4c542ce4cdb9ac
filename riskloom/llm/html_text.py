"""Main text of web pages by tag-path ratios.

Text nodes that share the path of tags from the root share a role.  For each
path the length and the punctuation of its text are divided by its number of
nodes, both ratios are fused and smoothed over the page, and paths above a
threshold are content, wherever they stand.  Headings, short paragraphs and
lists between or next to them complete the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*)>?", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-label)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Elements that never hold article text.
NOISE = {"head", "nav", "footer", "aside", "button", "select", "dialog", "svg", "object", "audio", "video",
         "canvas", "menu"} | RAW
#: Words in class, id or role that mark such elements, unless they stand on a wrapper of the page's text.
NOISE_WORDS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
               "promotion", "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "popup", "modal",
               "overlay", "newsletter", "subscribe", "signup", "sidebar", "menu", "nav", "navbar", "navigation", "topbar",
               "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "disqus", "replies", "share", "sharing",
               "social", "related", "recommended", "widget", "login", "search", "contentinfo", "complementary", "hidden"}
#: Those of them that mark what readers write, which is often longer than the article.
READER_WORDS = {"comment", "comments", "disqus", "replies"}
#: A word after one of these tells how the page is laid out, as in has-sidebar.
LAYOUT_PREFIXES = {"has", "no", "with", "without"}
ARTICLE = {"article", "main"}
CONTAINERS = ARTICLE | {"html", "body", "div", "section", "center", "td", "#page"}
#: Opening one of these ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1",
                  "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
PUNCTUATION = re.compile(r"[.,;:!?¡¿、。，！？]")
#: What the text in an element is, by its own and all enclosing elements.
CONTENT, MARKED, NOISE_TAG = range(3)
#: Share of the mean fused ratio, weighted by text, from which on a path is content.
THRESHOLD = 0.3
#: An article or main element around a path raises its ratio by this factor.
ARTICLE_WEIGHT = 2.0
HEADING = re.compile(r"h[1-6]")
SENTENCE = re.compile(r"[.!?…。！？][\"'”’»)\]]*$")


def noise_words(tag: str, attributes: str, inside_article: bool) -> set[str]:
    """The words that mark an element as noise; a form counts as marked, as some pages stand in one as a whole."""
    found = {"form"} if tag == "form" else set()
    if not attributes or tag in ARTICLE or tag in ("html", "body"):
        return found
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            words = re.split(r"[^a-z0-9]+", value.lower())
            found.update(w for before, w in zip(["", *words], words) if before not in LAYOUT_PREFIXES
                         and (w in NOISE_WORDS or w == "header" and not inside_article))
    return found


def is_hidden(tag: str, attributes: str) -> bool:
    return ("hidden" in attributes.lower() and tag not in ARTICLE and tag not in ("html", "body")
            and any(name.lower() == "hidden" for name, _ in ATTRIBUTE.findall(attributes)))


class TagPath:
    """A path of tags from the root, made once for each parent and tag, so that depth costs nothing."""

    __slots__ = ("tag", "in_article", "below")

    def __init__(self, tag: str, in_article: bool = False):
        self.tag, self.in_article, self.below = tag, in_article or tag in ARTICLE, {}

    def child(self, tag: str) -> TagPath:
        if tag not in self.below:
            self.below[tag] = TagPath(tag, self.in_article)
        return self.below[tag]


class Element(NamedTuple):
    """An open element: its state, its path without inline tags and the number of the innermost container."""

    number: int
    tag: str
    state: int
    in_article: bool
    path: TagPath
    container: int


def text_blocks(html: str) -> list[tuple[TagPath, int, str]]:
    """(path of tags, number of the innermost container, text) for each block outside noise, in page order."""
    blocks, wrappers = read_blocks(html, set())
    return read_blocks(html, wrappers)[0] if wrappers else blocks


def read_blocks(html: str, wrappers: set[int]) -> tuple[list[tuple[TagPath, int, str]], set[int]]:
    """The blocks, and the numbers of elements that are marked as noise but wrap the page's text.

    Those hold most of the text, or most of that in articles.  Where the mark
    speaks of readers' comments, they hold the page's title or main element too.
    Marks on the given ``wrappers`` are ignored.
    """
    stack = [Element(0, "#page", CONTENT, False, TagPath("#page"), 0)]
    depths: dict[str, list[int]] = defaultdict(list)  # where each tag is open
    blocks, parts, made, at = [], [], 0, 0
    # characters of all text, of that outside noise tags, of that in articles; titles and main elements
    seen = [0, 0, 0, 0]
    marked: dict[int, tuple[bool, list[int]]] = {}
    held: list[tuple[int, bool, list[int]]] = []

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append((stack[-1].path, stack[-1].container, text))

    def close(depth: int) -> None:
        if any(element.tag not in INLINE for element in stack[depth:]):
            end_block()
        for element in stack[depth:]:
            depths[element.tag].pop()
            if element.number in marked:
                readers, before = marked.pop(element.number)
                held.append((element.number, readers, [x - y for x, y in zip(seen, before)]))
        del stack[depth:]

    def innermost(tags: set[str], within: set[str]) -> int | None:
        found, border = (max((depths[tag][-1] for tag in of if depths.get(tag)), default=0) for of in (tags, within))
        return found if found and found >= border else None

    while at < len(html):
        found = TOKEN.search(html, at)
        stop = found.start() if found else len(html)
        if stop > at:
            size = len(html[at:stop].strip())
            seen[0] += size
            if stack[-1].state != NOISE_TAG:
                seen[1] += size
                seen[2] += size if stack[-1].in_article else 0
            if stack[-1].state == CONTENT:
                parts.append(unescape(html[at:stop]))
        if not found:
            break
        at = found.end()
        if not found[2]:
            if found[0].startswith("<![CDATA[") and stack[-1].state == CONTENT:
                parts.append(found[0][9:].removesuffix("]]>"))
            continue
        tag = found[2].lower()
        if found[1]:
            depth = innermost({tag}, {"td", "th", "table"} - {tag} if tag in INLINE | {"p", "li"} else set())
            if depth is not None:
                close(depth)
            elif tag in ("p", "br"):
                end_block()
            continue
        if tag in RAW:
            ended = re.compile(rf"</{re.escape(tag)}\s*>?", re.I).search(html, at)
            at = ended.end() if ended else len(html)
            continue
        ends = CLOSES.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else None)
        if ends and (depth := innermost(ends, CONTAINERS | {"table", "ul", "ol", "dl", "blockquote"} - ends)) is not None:
            close(depth)
        if tag not in INLINE:
            end_block()
        if tag not in VOID and not found[0].endswith("/>"):
            made += 1
            above = stack[-1]
            inside_article = above.in_article
            words = noise_words(tag, found[3], inside_article)
            if words:
                marked[made] = (not READER_WORDS.isdisjoint(words), list(seen))
            seen[3] += tag in ("h1", "main")
            own = (NOISE_TAG if tag in NOISE or tag == "header" and not inside_article or is_hidden(tag, found[3])
                   else MARKED if words and made not in wrappers else CONTENT)
            depths[tag].append(len(stack))
            stack.append(Element(made, tag, max(own, above.state), inside_article or tag in ARTICLE,
                                 above.path if tag in INLINE else above.path.child(tag), made if tag in CONTAINERS else above.container))
    close(1)
    end_block()
    return blocks, {number for number, readers, (text, _, article, titles) in held
                    if (2 * text > seen[0] or 2 * article > seen[1]) and (titles or not readers)}


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty if the page has no text outside noise."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    nodes, length, marks = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, _, text in blocks:
        nodes[path] += 1
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
    fused = np.array([length[p] / nodes[p] * (1 + marks[p] / nodes[p]) for p, _, _ in blocks])
    around = np.convolve(np.pad(fused, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    smooth: dict[TagPath, float] = defaultdict(float)
    for (path, _, _), value in zip(blocks, around.tolist()):
        smooth[path] += value / nodes[path]
    for path in smooth:
        if path.in_article:
            smooth[path] *= ARTICLE_WEIGHT
    size = np.array([len(text) for _, _, text in blocks])
    least = THRESHOLD * float(np.average([smooth[p] for p, _, _ in blocks], weights=size))
    kept = with_neighbours(blocks, [smooth[path] >= least for path, _, _ in blocks])
    return " ".join(text for (_, _, text), own in zip(blocks, kept) if own)


def with_neighbours(blocks: list[tuple[TagPath, int, str]], content: list[bool]) -> list[bool]:
    """Which blocks belong to the article, given those that are content by their paths.

    Everything between two content blocks of one container belongs to it.  From
    each content block on, in both directions, so do blocks of its container
    and sentences in others, and headings in front of any of these.
    """
    kept, home = list(content), [container for _, container, _ in blocks]
    chosen = [i for i, own in enumerate(content) if own]
    for i, j in zip(chosen, chosen[1:]):
        if home[i] == home[j]:
            kept[i:j] = [True] * (j - i)
    headings = [bool(HEADING.fullmatch(path.tag)) for path, _, _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        near, reached = None, False
        for i in order:
            if content[i]:
                near, reached = home[i], True
            elif kept[i]:
                reached = True
            elif not headings[i]:
                reached = reached and (home[i] == near or bool(SENTENCE.search(blocks[i][2])))
            elif order.step == 1:
                continue  # what follows decides on a heading, on the way back
            kept[i] = reached
    return kept


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; null, empty and text-free pages give an empty string."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return pages.withColumn(name, arrow_udf(extract, "string")(F.col(html)))
