"""The article text of web pages, selected by smoothed text-to-tag ratios.

The standard library's parser streams its events into lines, one per block element.
Reader comments and notices are left out, however long they are. So is the text inside menus,
adverts, forms and other page furniture, unless such an element wraps most of the page's dense
text. The rest is scored as in CETR (Weninger, Hsu and Han, WWW 2010): characters per tag in each
line, smoothed by a Gaussian over neighbouring lines; lines above a threshold form the
clusters that show where the content lies, and the element that encloses them is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from factorframe.sources.tables import read_table

#: Width of the smoothing, in lines.
SIGMA = 1.0
#: Share of the dense text that the selected region must enclose, or a wrapper that looks like furniture.
ENCLOSED = 0.8

#: Elements that never have a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a line of their own.
BLOCK = frozenset("""address article aside blockquote body center dd details div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section
    summary table tbody tfoot thead tr ul caption""".split())
#: Elements whose text is not part of an article.
FURNITURE = frozenset("""aside audio button canvas dialog embed footer form head iframe input label
    menu nav noscript object option script select style svg template textarea title video""".split())
#: Elements that may wrap a whole page, whatever their names say.
WRAPPERS = frozenset("article aside div fieldset form header main section".split())
#: Roles of page furniture.
FURNITURE_ROLES = frozenset("""alert alertdialog banner complementary contentinfo dialog form menu
    menubar navigation search toolbar""".split())
#: Words in class names and ids of page furniture.
FURNITURE_NAME = re.compile(r"""(?:^|[-_])(?:ads?|advert\w*|adslot|adsense|banner|breadcrumbs?|
    captcha|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|
    navbar|navigation|newsletter|notices?|notification|outbrain|pager|paginat\w*|popup|promo\w*|
    recommended|related|replies|respond|share|sharing|sidebar|signup|skip|social|sponsor\w*|
    subscri\w*|taboola|toolbar|widgets?)(?:$|[-_])""", re.X | re.I)
#: Class names and ids of what is no part of an article, however long: its readers' comments, and notices.
APART_NAME = re.compile(r"""^(?:[a-z0-9]+[-_])*(?:comments?|commentlist|disqus|replies|respond|cookies?|
    consent|gdpr|newsletter)(?:[-_](?:area|banner|block|body|box|container|content|form|inner|list|notice|
    section|thread|wrap|wrapper|\d+))*$""", re.X | re.I)
#: Class names of boxes that page builders put around any part of a page.
BOX_NAME = re.compile(r"(?:^|[-_])widgets?(?:$|[-_])", re.I)
#: Why an element is probably no part of the article.
LAYOUT, BOX, APART = 1, 2, 3
_MODIFIER = re.compile(r"^(?:has|with|no|without|is)[-_]", re.I)
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _furniture(tag: str, attrs: dict[str, str | None], in_article: bool) -> int:
    """LAYOUT, BOX or APART for an element that looks like page furniture, else 0."""
    if tag in ("html", "body", "main", "article") and attrs.get("role") is None:
        names = attrs.get("class") if tag == "article" else None
    else:
        names = attrs.get("class") or ""
        # Ids of headings and sections are often made from their text. Within an article, only those of
        # its readers' comments count.
        ident = attrs.get("id") or ""
        if tag not in ("h1", "h2", "h3", "h4", "h5", "h6", "section") and (
                not in_article or re.match("comments?|disqus|respond", ident, re.I)):
            names += f" {ident}"
    found = [name for name in (_CAMEL.sub("-", n) for n in (names or "").split() if not _MODIFIER.match(n))
             if FURNITURE_NAME.search(name)]
    if any(map(APART_NAME.match, found)):
        return APART
    if tag in FURNITURE or tag == "header" and not in_article:
        return LAYOUT
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return LAYOUT * (tag not in ("html", "body"))
    if (attrs.get("role") or "").lower() in FURNITURE_ROLES:
        return LAYOUT
    return BOX if found and all(map(BOX_NAME.search, found)) else LAYOUT if found else 0


class PageLines(HTMLParser):
    """Collects the lines of a page with their tag counts and enclosing elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, region, whether left out, and for doubtful wrappers the count of tags before them.
        self.open: list[tuple[str, int, bool, int | None]] = []
        self.parents = [-1]
        self.articles = [False]
        self.doubtful = [0]
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.regions: list[int] = []
        self.titles: list[int] = []
        self._pieces: list[str] = []
        self._tag_count = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.texts.append(text)
            self.tags.append(self._tag_count)
            self.regions.append(self.open[-1][1] if self.open else 0)
            self._tag_count = 0
        self._pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        region, left_out = self.open[-1][1:3] if self.open else (0, False)
        if left_out and tag in VOID:
            return
        if not left_out:
            if tag in BLOCK:
                self._end_line()
                if self.open and self.open[-1][0] == "p":
                    self.open.pop()
            self._tag_count += 1
            if tag in VOID:
                self._pieces.append(" ")
                return
            named = dict(attrs)
            kind = _furniture(tag, named, self.articles[region])
            doubtful = kind if tag in WRAPPERS and "hidden" not in named and named.get("aria-hidden") != "true" else 0
            left_out = bool(kind and not doubtful)
            if tag == "h1":
                self.titles.append(region)
            if doubtful or tag in ("div", "section", "article", "main", "td", "header"):
                self.parents.append(region)
                self.articles.append(self.articles[region] or tag in ("article", "main"))
                self.doubtful.append(doubtful)
                region = len(self.parents) - 1
            elif tag in ("td", "th"):
                self._pieces.append(" ")
            if doubtful:
                self.open.append((tag, region, False, self._tag_count))
                return
        self.open.append((tag, region, left_out, None))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("script", "style", "iframe", "svg", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                break
        else:
            return
        before = next((count for *_, count in self.open[depth:] if count is not None), None)
        if before is not None or not self.open[-1][2] and tag in BLOCK:
            self._end_line()
        if before is not None:
            self._tag_count = before
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self._pieces.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def dense_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio above the page's threshold."""
    ratio = lengths / np.maximum(tags, 1)
    reach = np.arange(-round(3 * SIGMA), round(3 * SIGMA) + 1)
    kernel = np.exp(-0.5 * (reach / SIGMA) ** 2)
    smooth = np.convolve(ratio, kernel / kernel.sum())[len(reach) // 2:][:len(ratio)]
    return smooth >= min(smooth.std(), smooth.max())


def _weights(page: PageLines) -> tuple[np.ndarray, np.ndarray]:
    """Per region, the characters of dense text and the titles in it, inner regions included."""
    lengths = np.array([len(t) for t in page.texts])
    dense = dense_lines(lengths, np.array(page.tags))
    weight = np.bincount(np.array(page.regions)[dense], lengths[dense], len(page.parents))
    titles = np.bincount(page.titles, minlength=len(page.parents)) if page.titles else weight * 0
    for region in range(len(page.parents) - 1, 0, -1):  # inner regions come after outer ones
        weight[page.parents[region]] += weight[region]
        titles[page.parents[region]] += titles[region]
    return weight, titles


def _leave_out(page: PageLines, chosen: np.ndarray) -> None:
    """Drop the lines and titles of some regions and of all within them."""
    out = chosen.tolist()
    for region in range(1, len(page.parents)):
        out[region] = out[region] or out[page.parents[region]]
    kept = [i for i, region in enumerate(page.regions) if not out[region]]
    page.texts, page.tags, page.regions = ([x[i] for i in kept] for x in (page.texts, page.tags, page.regions))
    page.titles = [region for region in page.titles if not out[region]]


def leave_out_furniture(page: PageLines) -> None:
    """Drop what is apart from the article, then other furniture that doesn't wrap most of the dense text.

    Boxes of a page builder are judged together, since an article may be spread over several.
    """
    kinds = np.array(page.doubtful)
    if page.texts and (kinds == APART).any():
        # An element with the page's title is no comment, whatever its name.
        _leave_out(page, (kinds == APART) & (_weights(page)[1] == 0))
    if page.texts and kinds.any():
        weight = _weights(page)[0]
        parents = np.array(page.parents)
        outer_boxes = (kinds == BOX) & (kinds[parents] != BOX)
        most = ENCLOSED * weight[0]
        small = np.where(kinds == BOX, weight[outer_boxes].sum() < most, weight < most)
        _leave_out(page, (kinds > 0) & small)


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by an empty line."""
    page = PageLines()
    page.feed(html)
    page.close()
    leave_out_furniture(page)
    if not page.texts:
        return ""
    weight, titles = _weights(page)
    chosen = max(np.flatnonzero(weight >= ENCLOSED * weight[0]).tolist())
    if not page.articles[chosen]:  # nothing marks the article, so all dense text belongs to it
        chosen = max(np.flatnonzero(weight >= weight[0]).tolist())
    # An article's own parts are never cut off: its outermost element is kept whole, and a
    # region without an article element reaches out to the one that has its title.
    while (outer := page.parents[chosen]) > 0 and (
            page.articles[outer] or not page.articles[chosen] and titles[outer] > titles[chosen] == 0):
        chosen = outer
    inside = np.zeros(len(page.parents), dtype=bool)
    for region, parent in enumerate(page.parents):
        inside[region] = region == chosen or parent >= 0 and inside[parent]
    return "\n\n".join(t for t, r in zip(page.texts, page.regions) if inside[r])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of each page's ``html`` (a column of that name is replaced).

    A page without html or without content gets an empty text. Broken markup is read
    as far as it goes; rows are independent, and none is dropped or repeated.
    """
    kept = pages.drop("text")
    at = kept.columns.index("html")
    schema = StructType([*kept.schema.fields, StructField("text", StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             schema.names)

    return kept.mapInArrow(extract, schema)


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
