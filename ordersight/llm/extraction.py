"""Main text of web pages by composite text density.

For every node of a page's tree, the text density is its characters per tag,
adjusted for links: characters and tags inside links lower it, the more so the
more of the page is links. A node's density sum is that of its children. The
node with the largest sum is the heart of the article, and the lowest density
on the path from the body down to it is the threshold: below every node that
is at least that dense, the subtree with the largest sum belongs to the main
text. So an article in several parts is found whole, and a thin menu isn't.

Parts that say what they are, such as ``nav``, ``aside`` or a ``div`` of class
``comments``, are left out before anything is measured. A name only counts as a
whole, so ``has-sidebar`` is no sidebar, and never for a part that holds the
article, or most of the text of a page without one: density decides there.

Pages are handled one by one where they are read, without a shuffle.

Defined results: a null or empty page, or one without text, gives an empty
text; broken markup is read as far as it goes; repeated pages each get a row.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import read_table
from ordersight.llm.words import chunks

# Elements that never hold main text.
ASIDES = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
# Words in a class or id that mark such a part.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promotion related respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in a name, as in `comments-area`.
PLACES = frozenset("area bar block body bottom box container inner item left list right section site slot top unit wrap wrapper".split())
ARTICLES = ("article", "main")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
# An opening tag closes an open element of its own group, up to the nearest container of the group.
GROUPS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


def names_aside(names: str) -> bool:
    """Whether one of the names in a class, id or role says that the element is no main text."""
    parts = ({w for w in re.split(r"[^a-z]+", name) if w} for name in names.lower().split())
    return any(p & ASIDE_NAMES and p <= ASIDE_NAMES | PLACES for p in parts)


class Page(HTMLParser):
    """A page's elements in order, each after its parent, and its pieces of text."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.linked, self.aside, self.named = [-1], ["body"], [False], [False], [False]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.open, self.block = [0], 0
        # Where in `open` the elements of each tag are, so that one is found without a search.
        self.depths: dict[str, list[int]] = defaultdict(list)
        # A tag cut off at the end of the page is no text.
        self.feed(re.sub(r"<[/!?a-zA-Z][^<>]*\Z", "", html))
        self.close()
        self._leave_out_named()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            self.block += tag == "hr"
            return
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.block += 1
            self._close({"p"}, {"table", "button", "object"})
        if tag in GROUPS:
            self._close(*GROUPS[tag])
        parent = self.open[-1]
        header = tag == "header" and not any(self.depths[t] for t in ARTICLES)
        self.parents.append(parent)
        self.tags.append(tag)
        self.linked.append(tag == "a" or self.linked[parent])
        self.aside.append(self.aside[parent] or header or tag in ASIDES)
        self.named.append(any(k in ("class", "id", "role") and v and names_aside(v) for k, v in attrs))
        self.depths[tag].append(len(self.open))
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        self.block += tag not in INLINE
        self._close({tag}, set())

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Closes the innermost open element of these tags, and all inside it, unless one of `within` comes first."""
        innermost = lambda names: max((self.depths[t][-1] for t in names if self.depths[t]), default=0)
        depth = innermost(tags)
        if depth > innermost(within - tags):
            for element in self.open[depth:]:
                self.depths[self.tags[element]].pop()
            del self.open[depth:]

    def _leave_out_named(self) -> None:
        """Drops the parts whose names say that they are no main text."""
        if not any(self.named):
            return
        chars = [0] * len(self.tags)
        for element, _, text in self.texts:
            chars[element] += len(text.strip())
        chars = summed(chars, self.parents)
        # The article is the one with the most text; comments and teasers can be articles too.
        articles = [i for i, tag in enumerate(self.tags) if tag in ARTICLES and chars[i] and not self.named[i]]
        article = max(articles, key=chars.__getitem__, default=-1)
        holders, i = set(), article
        while i >= 0:
            holders.add(i)
            i = self.parents[i]
        for i in range(1, len(self.tags)):
            named = self.named[i] and i not in holders and (article >= 0 or 2 * chars[i] <= chars[0])
            self.aside[i] |= named or self.aside[self.parents[i]]
        self.texts = [t for t in self.texts if not self.aside[t[0]]]

    def handle_data(self, data: str) -> None:
        if not self.aside[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))


def summed(values: list[float], parents: list[int]) -> list[float]:
    """For each element the sum over its whole subtree."""
    total = list(values)
    for i in range(len(total) - 1, 0, -1):
        total[parents[i]] += total[i]
    return total


def densities(page: Page) -> list[float]:
    """The composite text density of each element. Inline markup is part of its block and has none."""
    n, parents = len(page.tags), page.parents
    chars, linked = [0] * n, [0] * n
    for element, _, text in page.texts:
        size = len(text.strip())
        chars[element] += size
        linked[element] += size * page.linked[element]
    inline = [tag in INLINE for tag in page.tags]
    seen = [not aside and (not i or tag == "a") for aside, i, tag in zip(page.aside, inline, page.tags)]
    chars, linked = summed(chars, parents), summed(linked, parents)
    tags = summed([float(s) for s in seen], parents)
    links = summed([float(s and t == "a") for s, t in zip(seen, page.tags)], parents)
    ratio = linked[0] / max(chars[0], 1)
    out = []
    for c, lc, t, lt, i in zip(chars, linked, tags, links, inline):
        if not c or i:
            out.append(0.0)
            continue
        # The logarithm's base grows with the share of links; it is at least a little over 1.
        base = max(math.log(c / max(c - lc, 1) * lc + ratio * c + math.e), 1.0001)
        out.append(c / t * math.log(max(c / max(lc, 1) * t / max(lt, 1), 1), base))
    return out


def main_elements(page: Page) -> list[bool]:
    """Whether each element belongs to the main text."""
    density, parents = densities(page), page.parents
    n = len(density)
    sums = [0.0] * n
    for i in range(1, n):
        sums[parents[i]] += density[i]
    # The element with the largest sum in each subtree; the outer one if equal.
    best = list(range(n))
    for i in range(n - 1, 0, -1):
        if sums[best[i]] > sums[best[parents[i]]]:
            best[parents[i]] = best[i]
    heart, threshold = best[0], density[best[0]]
    while heart:
        heart = parents[heart]
        threshold = min(threshold, density[heart])
    marked = [False] * n
    for i in range(n):
        if density[i] and density[i] >= threshold:
            marked[best[i]] = True
    for i in range(1, n):
        marked[i] |= marked[parents[i]]
    return marked


def main_text(html: str | None) -> str:
    """The main text of a page: one line per block, in page order."""
    page = Page(html or "")
    marked, blocks = main_elements(page), {}
    for element, block, text in page.texts:
        if marked[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """`page_id, url, text` for every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "html"):
                texts = pa.array(map(main_text, part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
