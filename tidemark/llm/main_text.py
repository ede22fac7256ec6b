"""The main text of a web page, found by composite text density."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
#: What an opening tag closes, and the elements in which it looks for that no further.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("article aside blockquote body div dl footer form header html main nav ol section table td th ul".split())
#: Elements that never hold the article, and roles that say the same.
NOT_TEXT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select "
                     "style svg template textarea title".split())
ROLES = frozenset("banner navigation complementary contentinfo search form dialog alert menu".split())
#: Names of classes and ids that only adverts and readers' comments have.
FOREIGN_NAMES = frozenset("ad ads advert adverts advertisement advertisements comments comment-list reader-comments "
                          "user-comments disqus_thread".split())
#: Names that furniture often has, but parts of an article may have too.
FURNITURE_NAMES = re.compile(
    r"(?:site|page|main|top|bottom|global|user|reader|left|right|cookie|post)?[-_]?"
    r"(?:ads?|advert(?:s|isements?|ising)?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|"
    r"menu|modal|nav(?:bar|igation)?|newsletter|notices?|popup|promo(?:tion)?s?|related|repl(?:y|ies)|share|sharing|"
    r"sidebar|social|sponsor(?:ed|s)?|subscribe)(?:[-_].*)?", re.I)
#: What such a name leaves of an element's density outside of article and main elements.
FURNITURE_WEIGHT = 0.2
ARTICLE = frozenset(("article", "main"))


class PageTree(HTMLParser):
    """A page's elements in page order, each with its parent, and its pieces of text.

    End tags that authors leave out are supplied for paragraphs, list items,
    cells and options; an end tag that nothing opened is ignored.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["html"], [0]
        self.dropped, self.in_article, self.weights = [False], [False], [1.0]
        self.open = [0]
        self.places: dict[str, list[int]] = defaultdict(list)  # where open elements of a tag stand in ``open``
        self.scopes: list[int] = []
        self.text: list[tuple[int, str | None]] = []  # (element, text), or None where a block begins or ends
        self.feed(html)
        self.close()

    def _close_from(self, at: int) -> None:
        for i in self.open[at:]:
            self.places[self.tags[i]].pop()
        del self.open[at:]
        while self.scopes and self.scopes[-1] >= at:
            self.scopes.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        closes = CLOSES.get(tag) or ({"p"} if tag in BLOCKS else ())
        last = max((self.places[name][-1] for name in closes if self.places[name]), default=0)
        if last and (not self.scopes or self.scopes[-1] <= last):
            self._close_from(last)
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.in_article.append(self.in_article[parent] or tag in ARTICLE)
        dropped, weight = self._judge(tag, attrs)
        self.dropped.append(self.dropped[parent] or dropped)
        self.weights.append(self.weights[parent] * weight)
        if tag in BLOCKS:
            self.text.append((parent, None))
        elif tag == "br":
            self.text.append((parent, " "))
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            if tag in SCOPES:
                self.scopes.append(len(self.open))
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        last = self.places[tag][-1] if self.places[tag] else 0
        if tag not in SCOPES and self.scopes and self.scopes[-1] > last:
            return
        if last:
            self._close_from(last)
        if tag in BLOCKS:
            self.text.append((self.open[-1], None))

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.text.append((self.open[-1], data))

    def _judge(self, tag: str, attrs: list) -> tuple[bool, float]:
        """Whether an element is certainly not text, and the weight of its density."""
        if tag in NOT_TEXT:
            return True, 1
        if tag in ARTICLE or tag in ("html", "body"):
            return False, 1
        weight = 1.0 if self.in_article[-1] or tag != "header" else FURNITURE_WEIGHT
        for key, value in attrs:
            if key == "role" and value in ROLES or key == "hidden" or key == "aria-hidden" and value == "true":
                return True, 1
            if key in ("class", "id") and value:
                names = value.split()
                if not FOREIGN_NAMES.isdisjoint(map(str.lower, names)):
                    return True, 1
                if not self.in_article[-1] and any(map(FURNITURE_NAMES.fullmatch, names)):
                    weight = FURNITURE_WEIGHT
        return False, weight


def densities(tree: PageTree) -> tuple[list[float], list[float], list[bool]]:
    """Every element's composite text density, the sum of its children's, and whether it is mostly links.

    The density is characters per tag, times a logarithm that shrinks it as
    the share of characters and tags in links grows, times the element's weight.
    """
    n = len(tree.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[tree.parents[i]] or tree.tags[i] == "a"
    for i, text in tree.text:
        if text:
            size = len(text.strip())
            chars[i] += size
            link_chars[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):  # children come after their parents
        if not tree.dropped[i]:
            up = tree.parents[i]
            chars[up] += chars[i]
            tags[up] += tags[i] + 1
            link_chars[up] += link_chars[i]
            link_tags[up] += link_tags[i] + (tree.tags[i] == "a")
    share = link_chars[0] / max(chars[0], 1)
    density, of_children = [0.0] * n, [0.0] * n
    for i in range(n - 1, -1, -1):
        if chars[i] and not tree.dropped[i]:
            c, t, lc, lt = chars[i], max(tags[i], 1), max(link_chars[i], 1), max(link_tags[i], 1)
            base = log(c * link_chars[i] / max(c - link_chars[i], 1) + share * c + e)
            density[i] = tree.weights[i] * c / t * max(log(c * t / (lc * lt)), 0.0) / base
            if i:
                of_children[tree.parents[i]] += density[i]
    return density, of_children, [2 * link > all_ for link, all_ in zip(link_chars, chars)]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for a null page or one without text.

    Scripts, forms, navigation, adverts, readers' comments and the like are
    left out first.  Of the rest, the element whose children have the largest
    sum of densities is the core, the first one if there are several.  The lowest density on the way from
    it up to the body is the threshold.  Next to that way, subtrees at least as
    dense belong to the text too; within an article or main element, so does
    all that isn't mostly links, such as headings and short paragraphs.

    Names of classes and ids are weak evidence: outside of article and main
    elements they lower an element's density, and it has to be as dense as the core.
    """
    if not html:
        return ""
    tree = PageTree(html)
    density, of_children, links = densities(tree)
    core = max(range(len(density)), key=of_children.__getitem__)
    way = {core if of_children[core] else 0}
    at = next(iter(way))
    taken = [False] * len(density)
    taken[at] = True
    while at:
        at = tree.parents[at]
        way.add(at)
    threshold = min(density[i] for i in way)

    def dense(i: int) -> bool:
        return density[i] >= (threshold if tree.weights[i] == 1 else density[core]) > 0

    for i in range(1, len(density)):
        up = tree.parents[i]
        if taken[up]:
            taken[i] = tree.weights[i] == tree.weights[up] or dense(i)
        elif up in way and i not in way:
            taken[i] = dense(i) or tree.in_article[up] and not links[i]
    blocks, block = [], []
    for i, text in [*tree.text, (0, None)]:
        if text is None:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
        elif taken[i] or i in way and tree.in_article[i]:
            block.append(text)
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page (see ``main_text``); an input column ``text`` is replaced."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extracted(F.col(f"`{html_col}`")))
