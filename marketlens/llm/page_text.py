"""Main text of web pages, by the ratios of their tag paths.

Text blocks with the same path of elements from the root play the same part on
a page: paragraphs of an article share one path, entries of a menu another.
For each path, text outside links and punctuation are set against the number of
its blocks.  Both ratios are smoothed in page order and multiplied, and the
paths near the best one hold the content.  Headings and short lines among
them belong to it as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# elements that begin a new block of text
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# elements whose text is never part of an article
NOISE = frozenset("aside button canvas dialog footer form head header iframe menu nav noscript object select svg template".split())
# words that open or end the class, id or role of such elements
NOISE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar".split())
RAW = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in ("script", "style", "textarea", "title", "xmp")}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
ARTICLES = frozenset(("article", "main"))
# an opening tag ends the open element of the same list, unless one of the second list lies between
_ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
         "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.I)
_STOPS = re.compile("[.,;:!?…。，、；：！？]")

SMOOTH = np.array([1.0, 2.0, 1.0])
ARTICLE_WEIGHT = 10.0  # of text that the page itself marks as an article
LEAST_SHARE = 0.2  # of the best path's score


@dataclass(slots=True)
class Element:
    tag: str
    path: str
    noise: bool
    article: Element | None  # the nearest one around its text
    parent: Element | None


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    size: int  # outside links
    stops: int


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NOISE and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    for name in " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split():
        parts = re.split("[-_]+", name)
        if tag == "article":
            parts = [p for p in parts if p.startswith("comment")]
        elif in_article:
            parts = [p for p in parts if p != "header"]
        if parts and (parts[0] in NOISE_NAMES or parts[-1] in NOISE_NAMES and parts[0] not in ("has", "no", "with", "without")):
            return True
    return False


def text_blocks(page: str) -> Iterator[Block]:
    """The blocks of text of a page in order, without scripts, styles and comments of the markup."""
    root = Element("", "", False, None, None)
    stack, parts, link = [root], [], None  # link: how deep the stack was where the open link began
    size = stops = at = 0

    def finish() -> Iterator[Block]:
        nonlocal size, stops
        text = " ".join("".join(parts).split())
        if text:
            yield Block(stack[-1], text, size, stops)
        parts.clear()
        size = stops = 0

    def add(raw: str) -> None:
        nonlocal size, stops
        text = unescape(raw) if "&" in raw else raw
        parts.append(text)
        if link is None:
            size += len(text)
            stops += len(_STOPS.findall(text))

    while found := _MARKUP.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        closing, tag = found[1], found[2].lower()
        if tag == "a":
            link = None if closing else len(stack)
        elif tag == "br":
            parts.append(" ")
        elif tag in RAW and not closing:
            end = RAW[tag].search(page, at)
            at = end.start() if end else len(page)
        elif tag in BLOCKS or tag in NOISE:
            yield from finish()
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), len(stack))
            else:
                depth = len(stack)
                same, around = _ENDS.get(tag, (("p",), ("button", "td", "th")))
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].tag in around:
                        break
                    if stack[k].tag in same or stack[k].tag == "p":
                        depth = k
            del stack[depth:]
            if link is not None and len(stack) < link:
                link = None
            if not closing and tag != "hr":
                above = stack[-1]
                if tag in ARTICLES or tag == "h1":
                    for element in stack:  # a form around the whole page is no input form
                        element.noise &= element.tag != "form"
                own = Element(tag, f"{above.path}/{tag}", _is_noise(tag, found[3], above.article is not None), above.article, above)
                if tag in ARTICLES:
                    own.article = own
                stack.append(own)
    add(page[at:])
    yield from finish()


def _in_noise(element: Element | None) -> bool:
    while element is not None:
        if element.noise:
            return True
        element = element.parent
    return False


def _smooth(values: np.ndarray) -> np.ndarray:
    """Geometric mean of each block's value and the average around it, so that the last lines of a page stay low."""
    around = np.convolve(values, SMOOTH)[1:-1] / np.convolve(np.ones(len(values)), SMOOTH)[1:-1]
    return np.sqrt(values * around)


def content_paths(blocks: list[Block]) -> set[str]:
    """The paths whose blocks are long and punctuated, beside the best one."""
    names, path = np.unique([b.element.path for b in blocks], return_inverse=True)
    count = np.bincount(path)
    text = np.bincount(path, [b.size for b in blocks]) / count
    stops = np.bincount(path, [b.stops for b in blocks]) / count
    weight = np.array([ARTICLE_WEIGHT if b.element.article else 1.0 for b in blocks])
    fused = _smooth(text[path]) * (1 + _smooth(stops[path])) * weight
    score = np.bincount(path, fused) / count
    return set(names[(score > 0) & (score >= LEAST_SHARE * score.max())].tolist())


def main_text(page: str | None) -> str:
    """The article of a page, its blocks parted by an empty line."""
    blocks = [b for b in text_blocks(page or "") if not _in_noise(b.element)]
    chosen = content_paths(blocks) if blocks else set()
    if not chosen:  # nothing, or nothing but links
        return ""
    inside = [b.element.path in chosen for b in blocks]
    articles = {id(b.element.article) for b, own in zip(blocks, inside, strict=True) if own and b.element.article}
    first, last = inside.index(True), len(inside) - inside[::-1].index(True)
    while first and blocks[first - 1].element.tag in HEADINGS:
        first -= 1
    return "\n\n".join(
        b.text for k, b in enumerate(blocks) if (id(b.element.article) in articles if articles else first <= k < last))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(page.as_py()) for page in batch.column("html")], pa.string())
        yield batch.drop_columns(["html"]).append_column("text", texts)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url`` and ``text``, one row for each input row.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments
    of readers are left out.  Character references are decoded and white space
    within a block is one space.  ``html`` that is null or has no article gives
    an empty text.  Other columns are not read.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(_texts, "page_id long, url string, text string")
