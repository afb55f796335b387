"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events. They become lines, one
per block element, each with its text-to-tag ratio. Parts that say what they
are (menus, footers, adverts, forms, comments) are left out. Where only a name
says so, the part is judged at the end of the page and stays if it holds most
of the main text: a name often describes the layout around an article.
The ratios of the other lines are smoothed with a Gaussian and split into two
clusters; the high one marks the lines with content.

How much content each element holds then sets the bounds, so that titles,
bylines and short paragraphs stay. Where an article element holds the most, it
is taken whole. Where the text lies outside articles, small ones beside it are
teasers, and the smallest element that holds nearly all of the content is taken
from its title on, without links at its edges. Elements are looked up by tag, so
reading a page takes time in proportion to its length, however malformed it is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.sources.tables import read_table

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
BATCH_ROWS = 500
NEARLY_ALL = 0.75  # of the content, which the chosen element must hold
LEAD_CHARACTERS = 200  # of a line between a title and the element with the text
TEASER_SHARE = 0.25  # of the main text; a smaller article beside it only points elsewhere

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "title tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never hold main text.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template textarea "
    "title video".split()
)
# Words in an element's class, id or role that name a part around the main text.
PARTS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie "
    "cookies copyright disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promoted recommended related replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
    "widget".split()
)
COMMENTS = frozenset("comment comments reply replies".split())
# First words of names for a state of the whole layout, like has-sidebar or no-comments.
STATES = frozenset("has is no not with without".split())
ARTICLES = frozenset(("article", "main"))
_CLOSES_P = BLOCKS - {"html", "head", "body"}
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("article aside body div dl footer form header main menu nav ol section table ul".split())
_NOTICE = re.compile(r"©|\(c\)|copyright\b", re.IGNORECASE)
_PART_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def part_named(tag: str, attrs: list[tuple[str, str | None]], article: int, heading: bool) -> str:
    """What an element's names make it: ``comments``, another ``part`` around the main text, or nothing."""
    given = {name: value for name, value in attrs if name in ("class", "id", "role") and value}
    if not given:
        return ""
    names = [[word.lower() for word in _PART_WORDS.findall(name)] for key in ("class", "role") for name in given.get(key, "").split()]
    own = [word.lower() for word in _PART_WORDS.findall(given.get("id", ""))]
    if tag == "section" or ["section"] in names:  # the id is mostly its title
        names += [own] if COMMENTS.issuperset(own) else []
    elif tag in ("div", "form", "ol", "ul") and not heading:  # elsewhere it is a link's target
        names += [own] if not article or PARTS.issuperset(own) else []
    names = [words for words in names if words and words[0] not in STATES]
    if any(COMMENTS.issuperset(words) for words in names):
        return "comments"
    known = COMMENTS if tag == "article" else PARTS  # an article may be about any of these; a reader's comment is one too
    return "part" if any(not known.isdisjoint(words) for words in names) else ""


@dataclass(slots=True)
class Open:
    """An open element, and what holds for text inside it."""

    tag: str = ""
    out: bool = False  # left out
    article: int = 0  # number of the outermost article around, or 0
    part: int = 0  # number of the innermost article or named part around
    node: int = 0  # number of the innermost block element
    main: bool = False
    link: bool = False


@dataclass(slots=True)
class Line:
    """The text of one block element, or what stands between two."""

    pieces: list[tuple[str, int, bool]]  # text, the part around, whether it is a link's
    tags: int
    heading: int  # 1 to 6, or 0
    around: Open
    text: str = ""
    links: int = 0  # characters that are links

    @property
    def is_links(self) -> bool:
        return 2 * self.links > len(self.text)


class Lines(HTMLParser):
    """A page's text as lines, with the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Open()]
        self.places: dict[str, list[int]] = {}  # where elements of each tag are open
        self.scopes: list[int] = [0]  # where containers are open
        self.parts: list[tuple[int, str]] = [(0, "")]  # the part around, and what it is
        self.around_main = {0}  # parts that hold a main element
        self.nodes = [0]  # the block element around each
        self.kinds: list[set[str]] = [set()]  # class names of each article
        self.lines: list[Line] = []
        self.text: list[tuple[str, int, bool]] = []
        self.tags = self.heading = 0

    def end_line(self) -> None:
        if self.text:
            self.lines.append(Line(self.text, self.tags, self.heading, self.open[-1]))
        self.text, self.tags, self.heading = [], 0, 0

    def close_from(self, at: int) -> None:
        for element in reversed(self.open[at:]):
            self.places[element.tag].pop()
            if element.tag in _SCOPES:
                self.scopes.pop()
        del self.open[at:]

    def pop_to(self, tags: tuple[str, ...]) -> None:
        """Close the innermost of ``tags``, unless a container was opened inside it."""
        at = max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)
        if at and at >= self.scopes[-1]:
            self.close_from(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append((" ", self.open[-1].part, False))
        if tag in BLOCKS:
            self.end_line()
            if tag in _CLOSES_P:
                self.pop_to(("p", *_ENDS.get(tag, ())) if tag in _ENDS else ("p",))
            self.heading = int(tag[1]) if tag in HEADINGS else 0
        if tag in VOID:
            return
        around = self.open[-1]
        article, part, node = around.article, around.part, around.node
        if tag == "article" and not around.out and not article:
            self.kinds.append(set((dict(attrs).get("class") or "").split()))
            article = len(self.kinds) - 1
        if tag in BLOCKS:
            self.nodes.append(node)
            node = len(self.nodes) - 1
        own = article or around.main or tag == "main"  # headers in it are its own
        out = around.out or tag in LEFT_OUT or tag == "header" and not own or any(name == "hidden" for name, _ in attrs) and tag not in ("html", "body", "main")
        if not out and tag not in ("html", "body"):
            if tag == "main":  # what is around it is no part beside it
                at = part
                while at not in self.around_main:
                    self.around_main.add(at)
                    above, kind = self.parts[at]
                    self.parts[at] = above, "article" if kind == "article" else ""
                    at = above
            kind = "" if tag == "main" else part_named(tag, attrs, bool(own), self.heading > 0)
            kind = kind or ("part" if tag == "form" else "article" if tag in ARTICLES else "")
            if kind:
                self.parts.append((part, kind))
                part = len(self.parts) - 1
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in _SCOPES:
            self.scopes.append(len(self.open))
        self.open.append(Open(tag, out, article, part, node, around.main or tag == "main", around.link or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if tag not in _SCOPES:
            self.pop_to((tag,))
        elif self.places.get(tag):
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.text.append((data, self.open[-1].part, self.open[-1].link))

    def parts_left_out(self) -> list[bool]:
        """Whether each part is left out: named as one, and without most of the main text.

        The main text is the longest article, or the whole page if more text
        than that is in neither articles nor named parts. Comments count only
        where there is nothing else.
        """
        own = Counter()
        for line in self.lines:
            for text, part, _ in line.pieces:
                own[part] += len("".join(text.split()))
        article, named, comments = [0], [False], [False]  # around each part, itself included
        for part, (around, kind) in enumerate(self.parts[1:], 1):
            article.append(part if kind == "article" else article[around])
            named.append(named[around] or kind in ("part", "comments"))
            comments.append(comments[around] or kind == "comments")
        sizes = Counter({0: 0})
        for part, size in own.items():
            if not comments[part] and (article[part] or not named[part]):
                sizes[article[part]] += size
        main = max(sizes, key=sizes.get)
        held = [own[part] if not comments[part] and main in (0, article[part]) else 0 for part in range(len(self.parts))]
        if not any(held):
            held = [own[part] for part in range(len(self.parts))]
        for part in range(len(self.parts) - 1, 0, -1):
            held[self.parts[part][0]] += held[part]
        out = [False]
        for part, (around, kind) in enumerate(self.parts[1:], 1):
            out.append(out[around] or kind in ("part", "comments") and 2 * held[part] <= held[0])
        return out

    def kept(self) -> list[Line]:
        """The lines with text outside the parts left out."""
        out = self.parts_left_out()
        for line in self.lines:
            pieces = [(text, link) for text, part, link in line.pieces if not out[part]]
            line.text = " ".join("".join(text for text, _ in pieces).split())
            line.links = len(" ".join("".join(text for text, link in pieces if link).split()))
        return [line for line in self.lines if line.text]


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Lines whose ratio, smoothed or not, is near the higher of two clusters or in it.

    Smoothing takes in short lines between long ones. Roots of the ratios are
    taken, so that one very long paragraph does not set the others apart.
    """
    ratios = np.sqrt(ratios)
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]
    smooth = np.convolve(ratios, kernel)[reach : reach + len(ratios)] / weight
    cut, before = smooth.mean(), None
    while cut != before:  # two-means on a line: the cut lies halfway between the clusters' means
        high = smooth >= cut
        top, rest = smooth[high].mean(), smooth[~high].mean() if not high.all() else 0.0
        cut, before = max(cut, (top + rest) / 2), cut
    return np.maximum(smooth, ratios) >= min(cut, top / 2**0.5)


def smallest_element(lines: list[Line], sizes: list[int], nodes: list[int]) -> set[int]:
    """The smallest block element with nearly all of the content and more than one line, and all elements in it."""
    mass, count = [0] * len(nodes), [0] * len(nodes)
    for line, size in zip(lines, sizes):
        mass[line.around.node] += size
        count[line.around.node] += 1
    for node in range(len(nodes) - 1, 0, -1):  # an element comes after the one around it
        mass[nodes[node]] += mass[node]
        count[nodes[node]] += count[node]
    chosen = max(node for node in range(len(nodes)) if not node or mass[node] >= NEARLY_ALL * mass[0] and count[node] > 1)
    inside = {chosen}
    for node in range(chosen + 1, len(nodes)):
        if nodes[node] in inside:
            inside.add(node)
    return inside


def title_between(lines: list[Line], first: int, last: int) -> int | None:
    """The nearest of the highest headings among the lines from ``first`` up to ``last``."""
    levels = [line.heading for line in lines[first:last] if line.heading]
    return max(i for i in range(first, last) if lines[i].heading == min(levels)) if levels else None


def title_above(lines: list[Line], at: int) -> int | None:
    """A title above line ``at`` with only a byline, a date or a lead between."""
    above = at
    while above and len(lines[above - 1].text) <= LEAD_CHARACTERS and not lines[above - 1].is_links:
        above -= 1
    return title_between(lines, above, at)


def around_content(lines: list[Line], content: list[bool], nodes: list[int]) -> tuple[int, int]:
    """Bounds of the lines from the title to the end of the element that holds the content."""
    inside = smallest_element(lines, [len(line.text) * high for line, high in zip(lines, content)], nodes)
    own = [line.around.node in inside for line in lines]
    first, last = content.index(True), len(content) - 1 - content[::-1].index(True)
    start = first
    while start and own[start - 1]:
        start -= 1
    title = title_between(lines, start, first + 1)
    if title is None:
        title = title_above(lines, start)
    if title is None:
        while start < first and lines[start].is_links:
            start += 1
    end = last + 1
    while end < len(lines) and own[end] and not lines[end].is_links and not _NOTICE.match(lines[end].text):
        end += 1
    while end > last + 1 and lines[end - 1].heading:  # of what was left out
        end -= 1
    return start if title is None else title, end


def main_text(html: str) -> str:
    """The main text's blocks in page order, one per line."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.kept()
    main = [line for line in lines if line.around.main]
    if sum(len(line.text) for line in main) > TEASER_SHARE * sum(len(line.text) for line in lines):
        lines = main
    if not lines:
        return ""
    content = content_lines(np.array([len(line.text) / max(1, line.tags) for line in lines])).tolist()
    sizes = Counter()
    for line, high in zip(lines, content):
        sizes[line.around.article] += len(line.text) * high
    longest = max(sizes, key=sizes.get)
    if not longest and sizes[0] < TEASER_SHARE * sizes.total():  # a few words around many posts
        longest = max(sizes.keys() - {0}, key=sizes.get)
    kind = page.kinds[longest]
    chosen = {0} if not longest else set()
    for article in sizes.keys() - {0}:
        alike = longest and (kind & page.kinds[article] or not kind and not page.kinds[article])
        if sizes[article] and (alike or sizes[article] >= TEASER_SHARE * sizes[longest]):
            chosen.add(article)
    own = [i for i, line in enumerate(lines) if line.around.article in chosen]
    if longest:
        first = next(i for i in own if content[i] or lines[i].heading)
        title = None if lines[first].heading else title_above(lines, own[0])
        own = [*range(own[0] if title is None else title, own[0]), *own]
    else:
        first, end = around_content([lines[i] for i in own], [content[i] for i in own], page.nodes)
        own = own[first:end]
    return "\n".join(lines[i].text for i in own)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    White space inside a block becomes one space and blocks are joined by a line
    feed. A null or empty page, and one without main text, has an empty text.
    Repeated rows are extracted each; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                texts = [main_text(html) if html else "" for html in part.column("html").to_pylist()]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return columns.mapInArrow(read, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all stored pages."""
    return extract(read_table(spark, data_dir, "pages"))
