"""Main text of web pages, by the ratio of text to tags along the page.

A streaming parser turns a page into lines, one per block element, and counts the characters and
tags of each. Their ratio, smoothed by a Gaussian along the page, is high over running text and low
over menus and lists of links. The lines above the page's threshold show which regions hold the
article; all lines of these regions and of the regions beside them are kept, short ones too. On pages
without regions the text is all of the innermost container around the lines above the threshold.

Elements that never hold article text (navigation, scripts and so on) are left out wherever they
stand. So are forms and elements whose class, id or role names an advert, a menu or the like, unless an
article stands inside: then the form or name belongs to the layout. Reader comments and teasers are often
articles themselves, so inside an element that is named as such only a main region counts. Ids of headings
and paragraphs are made from their text and say nothing.

Null and empty pages have an empty text. Pages are read one by one: repeated rows and repeated or
null ids give a row each. Unclosed and misnested tags are closed by the elements around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
# Never part of an article.
SKIPPED = frozenset(
    "aside button canvas datalist dialog embed footer head iframe menu nav noscript object "
    "option script select style svg template textarea title".split())
# An element that a new element of the same kind closes if it was left open.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
REGIONS = frozenset(("article", "main"))
CONTAINERS = frozenset(("body", "div", "section"))
# Words in class, id or role that mark an element as something beside the article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|"
    r"footer|masthead|cookies?|consent|notice|alert|pop-?up|modal|newsletter|subscri\w*|share|"
    r"sharing|social|related|recommend\w*|comments?|disqus|repl(?:y|ies)|toolbar|pagination|widget|"
    r"contentinfo|complementary|search|login|signup)(?:$|[\s_-])", re.IGNORECASE)

# Whole names of reader comments and of teasers for other articles.
OTHERS = re.compile(
    r"(?:reader-|user-)?(?:comments?|repl(?:y|ies)|related|recommended|teasers?)"
    r"(?:-(?:list|section|area|body|item|posts|articles|stories|block))*", re.IGNORECASE)
TEXT_BLOCKS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th blockquote pre figcaption".split())

SIGMA = 1.0
_OFFSETS = np.arange(-3, 4)
GAUSSIAN = np.exp(-_OFFSETS ** 2 / (2 * SIGMA ** 2))
GAUSSIAN /= GAUSSIAN.sum()


class PageLines(HTMLParser):
    """The lines of a page: text, number of tags, and the outermost region each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[str] = []
        self.region = 0  # depth of the outermost open region, or 0
        self.n_regions = 0
        self.skip = 0  # depth of the skipped element that is open, or 0
        # Open marked elements: depth, lines and containers before them, the text they interrupt, and
        # whether articles inside belong to others.
        self.marked: list[tuple[int, int, int, list[str], bool]] = []
        self.around: list[list[int]] = []  # open containers: depth, first line, lines of their own
        self.containers: list[tuple[int, int]] = []  # first line and end of each closed container
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.n_regions if self.region else 0))
            self.tags = 0
            block = next((i for i in range(len(self.open), 0, -1) if self.open[i - 1] not in INLINE), 0)
            if self.around and self.around[-1][0] == block:
                self.around[-1][2] += 1
        self.text = []

    def close_to(self, depth: int) -> None:
        """Close the elements from ``depth`` on."""
        del self.open[depth:]
        if self.skip > depth:
            self.skip = 0
        if self.region > depth:
            self.region = 0
        while self.around and self.around[-1][0] > depth:
            _, first, own = self.around.pop()
            # A container that is a single paragraph itself has its neighbours in the next one.
            if len(self.lines) - first > own or own > 1:
                self.containers.append((first, len(self.lines)))
        while self.marked and self.marked[-1][0] > depth:
            _, n_lines, n_containers, self.text, _ = self.marked.pop()
            self.tags += sum(tags for _, tags, _ in self.lines[n_lines:])
            del self.lines[n_lines:], self.containers[n_containers:]

    def keep_marked(self) -> None:
        """An article begins: the marked elements around it are layout."""
        self.text = [piece for *_, text, _ in self.marked for piece in text]
        self.marked.clear()
        self.end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE and not self.skip:
            self.end_line()
        if tag in VOID:
            return
        if tag not in INLINE and "p" in self.open:
            self.close_to(len(self.open) - 1 - self.open[::-1].index("p"))
        elif tag in SELF_CLOSING and self.open and self.open[-1] == tag:
            self.close_to(len(self.open) - 1)
        self.open.append(tag)
        if self.skip:
            return
        main = tag == "main" or ("role", "main") in attrs
        named = [] if tag in ("html", "body") else attrs
        names = [value for name, value in named if value and (
            name in ("class", "role") or (name == "id" and tag not in TEXT_BLOCKS))]
        others = not main and any(OTHERS.fullmatch(word) for value in names for word in value.split())
        article = tag == "article" or ("role", "article") in attrs
        if tag in SKIPPED:
            self.skip = len(self.open)
        elif main or (article and not others and not any(m[-1] for m in self.marked)):
            if self.marked:
                self.keep_marked()
            if not self.region:
                self.n_regions += 1
                self.region = len(self.open)
        elif tag not in ("html", "body") and (
                others or tag == "form" or (tag == "header" and not self.region) or self.is_hidden(attrs)
                or any(MARKS.search(value) for value in names)):
            self.marked.append((len(self.open), len(self.lines), len(self.containers), self.text, others))
            self.text = []
        if tag in CONTAINERS and not self.region:
            self.around.append([len(self.open), len(self.lines), 0])

    @staticmethod
    def is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
        return any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE and not self.skip:
            self.end_line()
        if tag in self.open:
            self.close_to(len(self.open) - 1 - self.open[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if not self.skip:
            self.text.append(data)


def content_lines(lines: list[tuple[str, int, int]], containers: list[tuple[int, int]]) -> list[str]:
    """The lines of the regions, or else of the container, with the text above the threshold."""
    if not lines:
        return []
    sizes = np.array([len(text) for text, _, _ in lines], float)
    ratios = sizes / np.maximum([tags for _, tags, _ in lines], 1)
    smooth = np.convolve(ratios, GAUSSIAN, "full")[3:-3]
    dense = smooth >= min(smooth.std(), smooth.max())
    regions = np.array([region for _, _, region in lines])
    weights = sizes * dense
    in_regions = weights[regions > 0].sum() >= weights[regions == 0].sum()
    first, last = np.flatnonzero(dense & (regions > 0) if in_regions else dense)[[0, -1]]
    start, end = min(((a, b) for a, b in containers if a <= first and last < b),
                     key=lambda c: c[1] - c[0], default=(0, len(lines)))
    return [text for text, _, region in lines[start:end] if region or not in_regions]


def main_text(html: str | None) -> str:
    """The article of one page, a line per block."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    page.close_to(0)
    return "\n".join(content_lines(page.lines, page.containers))


def extract(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
            into: str = "text") -> DataFrame:
    """The columns ``keep`` of every page and its main text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.columns[-1]]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())],
                                  names=[*batch.schema.names[:-1], into])

    source = pages.select(*keep, F.col(html).alias("_html"))
    return source.mapInArrow(run, StructType(
        [*source.schema.fields[:-1], StructField(into, StringType())]))
