"""Extraction of a page's main text by text-to-tag-path ratios."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import read_table

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z][^>]*>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
RAW = frozenset("script style textarea title noscript template iframe svg math object".split())
APART = frozenset("nav footer aside form dialog menu button select fieldset head".split())
#: Words of class, id and role values that mark what is not the article.
LABELS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|comments?|replies"
    r"|sidebar|menu|navbar|navigation|nav|breadcrumbs?|footer|header|share|sharing|social|related|newsletter"
    r"|subscribe|login|search|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
_ARTICLE = {"article", "main"}
_CLOSES_SELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _labelled(tag: str, attributes: str, main: bool) -> bool:
    """Whether class, id or role mark an element as not the article.

    Ids of headings and sections are often made from titles, such as "related-work".  So a
    heading's id says nothing, and a section's id counts as a whole only.  Neither do parts
    of their classes count, except for sections outside the article.
    """
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, named = "".join(values), name.lower() == "id"
        if tag in _HEADINGS and named:
            continue
        if tag in _HEADINGS or (tag == "section" and (main or named)):
            if any(LABELS.fullmatch(x) for x in value.split()):
                return True
        elif LABELS.search(value):
            return True
    return False


class Path:
    """The block-level tags that lead to a text, as a chain, so that deep pages cost no more than flat ones."""

    def __init__(self, above: Path | None, tag: str) -> None:
        self.above, self.tag = above, tag
        self.inside: bool = tag in _ARTICLE or above is not None and above.inside
        self.top = above is None or above.top and tag in {"html", "body"}
        self._below: dict[str, Path] = {}

    def below(self, tag: str) -> Path:
        """The path one tag further; the same object each time."""
        if tag not in self._below:
            self._below[tag] = Path(self, tag)
        return self._below[tag]


class Block(NamedTuple):
    """A stretch of text between block-level tags, with the tags that lead to it."""

    path: Path
    text: str


class Element(NamedTuple):
    """An open tag: where it is, whether it is left out, and its nearest block-level element's place on the stack."""

    tag: str
    path: Path
    apart: bool
    block: int


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order, without those in menus, forms, adverts and the like."""
    blocks: list[Block] = []
    stack = [Element("", Path(None, ""), False, 0)]
    opened: Counter[str] = Counter()
    text: list[str] = []

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined and not stack[-1].apart:
            blocks.append(Block(stack[-1].path, joined))

    def leave(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    at = 0
    while found := _TAG.search(page, at):
        text.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            flush()
        elif tag in {"br", "img"}:
            text.append(" ")
        if found[1]:
            if opened[tag] > 0:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            continue
        if tag in VOID or found[3].endswith("/") and tag in INLINE:
            continue
        if tag not in INLINE and stack[stack[-1].block].tag in _CLOSES_SELF.get(tag, {"p"}):
            leave(stack[-1].block)
        inner = stack[-1]
        main = inner.path.inside
        labelled = _labelled(tag, found[3], main)
        apart = tag in APART or (tag == "header" and not main) or (tag not in {"html", "body", "article", "main"} and labelled)
        apart |= tag == "article" and opened["article"] > 0 and labelled
        inline = tag in INLINE
        stack.append(
            Element(tag, inner.path if inline else inner.path.below(tag), inner.apart or apart, inner.block if inline else len(stack))
        )
        opened[tag] += 1
    text.append(page[at:])
    flush()
    return blocks


def _leads_through(path: Path, known: dict[Path, bool]) -> bool:
    """Whether a path is, or leads through, one that is ``known`` to; ``known`` takes up all that it meets."""
    passed: list[Path] = []
    at: Path | None = path
    while at is not None and at not in known:
        passed.append(at)
        at = at.above
    found = at is not None and known[at]
    known.update(dict.fromkeys(passed, found))
    return found


def main_text(page: str) -> str:
    """The article's blocks, one a line; empty where the page has no text.

    Text length and punctuation are summed for each tag path and divided by its number of
    blocks.  Both ratios are smoothed over neighbouring paths and multiplied.  Paths
    above a share of the deviation are content, and so is what stands beside or below
    them in the same element, such as headings and lists.  The page's body is such an element
    if half of the content stands directly in it.
    """
    blocks = text_blocks(page)
    if not blocks:
        return ""
    paths = list(dict.fromkeys(b.path for b in blocks))
    place = {p: i for i, p in enumerate(paths)}
    length, marks, count = np.zeros((3, len(paths)))
    for path, text in blocks:
        i = place[path]
        length[i] += len(text)
        marks[i] += len(_PUNCTUATION.findall(text))
        count[i] += 1
    weights = np.exp(-0.5 * np.arange(-1, 2) ** 2 / 0.25)
    smoothed = [np.convolve(np.pad(x / count, 1), weights / weights.sum(), "valid") for x in (length, marks + 1)]
    fused = smoothed[0] * smoothed[1]
    inside = np.array([p.inside for p in paths])
    if inside.any():
        fused = np.where(inside, fused, 0)
    chosen = fused >= min(fused.max(), fused.std())
    homes = {paths[i].above or paths[i] for i in np.flatnonzero(chosen)}
    direct = chosen & np.array([(p.above or p).top for p in paths])
    if 2 * length[direct].sum() < length[chosen].sum():
        homes = {h for h in homes if not h.top}
    near = inside if inside.any() else ~inside
    within = dict.fromkeys(homes, True)
    content = {p for i, p in enumerate(paths) if chosen[i] or near[i] and _leads_through(p, within)}
    return "\n".join(text for path, text in blocks if path in content)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main text of each page as ``text``, replacing a column of that name.

    A null or empty page, and one without text, gives an empty text.  Nothing else is
    dropped or shortened: every block of the article is kept, in page order.
    """
    others = [c for c in pages.columns if c not in {html_col, "text"}]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py() or "") for x in batch.column(len(others))], pa.string())
            yield pa.record_batch([*batch.columns[:-1], texts], names=[*others, "text"])

    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others]
    return pages.select(*[F.col(c) for c in others], html_col).mapInArrow(scan, ", ".join([*fields, "text string"]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
