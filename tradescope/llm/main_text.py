"""The main text of web pages by composite text density.

For every element the density is the number of characters outside links per
tag outside links. The element whose children's densities add up to the most
holds the main text. The lowest density on its path to the body is the
threshold that neighbours of that path must reach to belong to the text as
well. Menus, forms, adverts and the like are left out before, by their element
or by the names that pages give them. A name doesn't count against an element
that holds the article or most of the page's text, as wrappers of a whole page
often have such names.

One page is handled at a time, in time linear in its length and without
recursion; Spark spreads the pages.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Annotations repeat a formula in another notation; browsers don't show them.
RAW = frozenset("script style title textarea noscript iframe template svg annotation annotation-xml".split())
SELF_CLOSED = frozenset("svg math annotation annotation-xml".split())  # of these, a tag that ends in "/>" is all
# The parts of a formula are no elements of their own, so that formulas don't make a text look like a menu.
FORMULA_PARTS = frozenset(
    "maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
LEFT_OUT = RAW | frozenset("head nav footer aside button select menu dialog object canvas audio video".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark math q s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
# An element of the left kind ends open ones of the right kinds, up to an element that bounds them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
BOUNDS = frozenset("ul ol dl table td th button body html article section".split())
DEEPEST = 512  # like browsers, put elements nested deeper than this side by side
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMED = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|footer|menu|nav|navbar|navigation|newsletter|popup|"
    r"promo|related|share|sharing|sidebar|social|sponsor|sponsored|subscribe|widget)(?![a-z])"
)
# These may be longer than the text that they stand beside, so their length doesn't speak for them.
REMARKS = re.compile(r"(?<![a-z])(?:comments?|consent|cookies?|disclaimer|disqus|notices?|replies)(?![a-z])")
# Names that tell what a page has or allows, not what the element is.
STATES = re.compile(
    r"(?<![\w-])(?:(?:has|no|not|with|without)[-_][\w-]*|[\w-]*[-_](?:open|closed|enabled|disabled|free)(?![\w-]))"
)
PAGE_HEADER = re.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])")
REST_OF_TAG = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
NAME = re.compile(r"[a-zA-Z][^\s/>]*")
NAMES_GIVEN = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
KEPT, ASIDE, REMARK, DROPPED = range(4)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


def _hidden(attributes: str) -> bool:
    """Whether an attribute `hidden` or the style keeps an element from being shown; other values may hold these words."""
    if not re.search("hidden|display", attributes, re.I):
        return False
    found = [(m[1].lower(), m[2] or "") for m in ATTRIBUTE.finditer(attributes)]
    return any(name == "hidden" or name == "style" and NOT_SHOWN.search(value) for name, value in found)


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """(kind, value, attributes) with kind open, close or text; raw elements are passed over whole."""
    at = 0
    while at < len(html):
        tag = html.find("<", at)
        if tag < 0:
            tag = len(html)
        if tag > at:
            yield "text", html[at:tag], ""
        if html.startswith("<!--", tag):
            end = html.find("-->", tag + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        closing = html.startswith("</", tag)
        name = NAME.match(html, tag + 1 + closing)
        if not name:
            if html.startswith(("<!", "<?", "</"), tag):
                at = (html.find(">", tag) + 1) or len(html)
            elif tag < len(html):
                yield "text", "<", ""
                at = tag + 1
            else:
                return
            continue
        rest = REST_OF_TAG.match(html, name.end())
        at = rest.end() if rest else (html.find(">", tag) + 1) or len(html)
        value = name[0].lower()
        if value in FORMULA_PARTS:
            continue
        if closing:
            yield "close", value, ""
            continue
        if value in SELF_CLOSED and html.endswith("/>", tag, at):
            continue
        if value in RAW:
            end = re.compile(rf"</{value}[\s/>]", re.I).search(html, at)
            at = (html.find(">", end.start()) + 1) or len(html) if end else len(html)
            continue
        yield "open", value, html[name.end() : at]


class _Page:
    """Elements of a page in order, with their parents and the places of their texts."""

    def __init__(self, html: str):
        self.names, self.parents, self.kinds = ["html"], [0], [KEPT]
        self.events: list[tuple[int, str | None]] = []  # element and its text; None marks the edge of a block
        self.begins, self.ends = [0], [0]
        self.stack = [0]
        self.open: Counter[str] = Counter()
        for kind, value, attributes in _tokens(html):
            if kind == "text":
                self.events.append((self.stack[-1], unescape(value)))
            elif kind == "open":
                self._open(value, attributes)
            else:
                self._close(value)
        self._leave(0)
        self.in_link = [False] * len(self.names)
        for node in range(1, len(self.names)):
            self.in_link[node] = self.names[node] == "a" or self.in_link[self.parents[node]]
        self.dropped = self._dropped()

    def _leave(self, depth: int) -> None:
        while len(self.stack) > depth:
            node = self.stack.pop()
            self.open[self.names[node]] -= 1
            self._edge(node)
            self.ends[node] = len(self.events)

    def _edge(self, node: int) -> None:
        if self.names[node] not in INLINE:
            self.events.append((node, None))

    def _end_open(self, kinds: set[str] | frozenset[str], bounds: frozenset[str]) -> None:
        if not any(self.open[k] > 0 for k in kinds):
            return None
        for depth in range(len(self.stack) - 1, 0, -1):
            name = self.names[self.stack[depth]]
            if name in kinds:
                return self._leave(depth)
            if name in bounds:
                return None
        return None

    def _open(self, name: str, attributes: str) -> None:
        if name in ("html", "body") and name in (self.names[n] for n in self.stack[1:2]) or name == "html":
            return
        if name == "body":
            self._leave(1)
        if name in CLOSES_P:
            self._end_open({"p"}, BOUNDS)
        if name in ENDS:
            self._end_open(ENDS[name], BOUNDS - ENDS[name])
        if name == "br":
            self.events.append((self.stack[-1], " "))
        node, parent = len(self.names), self.stack[-1]
        self.names.append(name)
        self.parents.append(parent)
        self.kinds.append(DROPPED if self.kinds[parent] == DROPPED else self._kind(name, attributes))
        self.begins.append(len(self.events))
        self.ends.append(len(self.events))
        self._edge(node)
        if name not in VOID and len(self.stack) < DEEPEST:
            self.stack.append(node)
            self.open[name] += 1

    def _kind(self, name: str, attributes: str) -> int:
        """What the element's own name and attributes say of it."""
        if name in LEFT_OUT:
            return DROPPED
        if name in ("body", "main"):
            return KEPT
        if _hidden(attributes):
            return DROPPED
        given = STATES.sub("", " ".join(x.strip("\"'") for x in NAMES_GIVEN.findall(attributes)).lower())
        if REMARKS.search(given):
            return REMARK
        inside = name == "article" or self.open["article"] > 0 or self.open["main"] > 0
        header = not inside and (name == "header" or PAGE_HEADER.search(given))
        return ASIDE if name == "form" or header or NAMED.search(given) else KEPT

    def _dropped(self) -> list[bool]:
        """Which elements are left out, with all that they hold."""
        n = len(self.names)
        if not any(k in (ASIDE, REMARK) for k in self.kinds):
            return [k == DROPPED for k in self.kinds]
        own, sizes, plain, remarks = [0] * n, [0] * n, [0] * n, [False] * n
        for node in range(1, n):
            remarks[node] = self.kinds[node] == REMARK or remarks[self.parents[node]]
        for node, text in self.events:
            if text and self.kinds[node] != DROPPED and not self.in_link[node]:
                own[node] += len("".join(text.split()))
        for node in range(n - 1, -1, -1):
            sizes[node] += own[node]
            plain[node] += own[node] * (not remarks[node])
            if node:
                sizes[self.parents[node]] += sizes[node]
                plain[self.parents[node]] += plain[node]
        wraps = {self.parents[node] for node in range(1, n) if self.names[node] in CLOSES_P}
        needed = [self.kinds[node] == ASIDE and node in wraps and 2 * plain[node] > plain[0] for node in range(n)]
        free, beside = own[0], [False] * n
        for node in range(1, n):
            beside[node] = beside[self.parents[node]] or self.kinds[node] != KEPT and not needed[node]
            free += own[node] * (not beside[node])
        # The article is the longest one, unless the text outside of all such elements is longer.
        articles = [i for i in range(n) if self.names[i] in ("article", "main") and self.kinds[i] in (KEPT, ASIDE)]
        node = max(articles, key=sizes.__getitem__, default=0)
        if sizes[node] > free:
            while node:
                needed[node] = True
                node = self.parents[node]
        dropped = [False] * n
        for node in range(1, n):
            kind = self.kinds[node]
            dropped[node] = dropped[self.parents[node]] or kind == DROPPED or kind != KEPT and not needed[node]
        return dropped

    def _close(self, name: str) -> None:
        if name in ("html", "body") or self.open[name] <= 0:
            return None
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.names[self.stack[depth]] == name:
                return self._leave(depth)
        return None

    def main_nodes(self) -> list[int]:
        """The elements that hold the main text, in page order."""
        n = len(self.names)
        chars, links, tags, link_tags = [0] * n, [0] * n, [1] * n, [0] * n
        for node in range(1, n):
            link_tags[node] = int(self.in_link[node])
        for node, text in self.events:
            if text and not self.dropped[node]:
                size = len("".join(text.split()))
                chars[node] += size
                links[node] += size * self.in_link[node]
        density, sums = [0.0] * n, [0.0] * n
        for node in range(n - 1, -1, -1):
            density[node] = (chars[node] - links[node]) / max(tags[node] - link_tags[node], 1)
            if node and not self.dropped[node]:
                parent = self.parents[node]
                sums[parent] += density[node]
                for counts in (chars, links, tags, link_tags):
                    counts[parent] += counts[node]
        best = max(range(n), key=sums.__getitem__)
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        for node in path:
            if self.names[node] in ("article", "main"):
                return [node]
        threshold, chosen = min(density[node] for node in path), {best}
        on_path = set(path)
        for node in range(1, n):
            if self.parents[node] in on_path - {best} and node not in on_path and not self.dropped[node]:
                if chars[node] and (density[node] >= threshold or self.names[node] in HEADINGS):
                    chosen.add(node)
        return sorted(chosen)

    def text(self) -> str:
        blocks: list[str] = []
        for top in self.main_nodes():
            held: list[str] = []
            for node, text in [*self.events[self.begins[top] : self.ends[top]], (top, None)]:
                if text is not None:
                    if not self.dropped[node]:
                        held.append(text)
                elif held:
                    blocks.append(" ".join("".join(held).split()))
                    held = []
        return "\n".join(filter(None, blocks))


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if the page has none."""
    return _Page(html).text() if html else ""


@F.arrow_udf(StringType())
def extracted(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet")).select("page_id", "url", "html")
    texts = pages.select("page_id", "url", extracted("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
