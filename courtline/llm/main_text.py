"""The main text of web pages, by scoring the page's tree.

Every paragraph gives points for its length and its commas, less the share of
its text that is links, to the elements around it: all to the nearest, less to
those further out.  The element with the most points holds the article, and
siblings with a fair share of its points, or that read like prose, belong to it.
Without an <article> element, the text reaches out to what holds all long prose
of the page, and every part of that and beside it which holds prose and isn't
mostly links belongs to it.
Menus, forms, adverts and the like are left out before that.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from courtline.functions.workers import ship_by_value

#: Elements whose content is never article text.
LEFT_OUT = set("head script style noscript template nav header footer aside form button select textarea iframe object svg math menu dialog audio video canvas".split())
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = set("script style textarea title noscript iframe xmp noembed".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "html body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr caption blockquote pre address figure figcaption details summary "
    "hr fieldset center hgroup search nav header footer aside form menu dialog".split()
)
#: Elements that are a paragraph in themselves and give their points to the element around them.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd tr caption pre figcaption summary address".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: An element that starts while another of its row is open ends that one, unless an element named last lies between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {k: (set(a.split()), set(b.split())) for k, (a, b) in ENDS.items()}
#: Words in class, id and role that mark what isn't the article, and words that mark the article.
ASIDE = set(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert disclaimer paywall popup modal overlay "
    "sidebar widget widgets nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead footer contentinfo complementary comment comments disqus replies respond "
    "share sharing social related recommended newsletter subscribe subscription signup login search form toc skip".split()
)
ARTICLE = set("article body content main post entry story text".split())

# A quote opens a value only right after "=".
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*?)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
MARKS = re.compile(r"""(?:^|[\s"'])(class|id|role|style|aria-hidden|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Share of an element's points that each next element outwards gets.
SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)


def _set_aside(tag: str, attributes: str) -> bool:
    """Whether an element's tag or attributes show that it isn't part of the article."""
    if tag in LEFT_OUT:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in MARKS.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name == "id":  # often made from a heading's text, so single words of it say nothing
            if tag not in HEADINGS and value.strip().lower() in ASIDE:
                return True
        elif name in ("class", "role"):
            for word_group in value.split():
                words = {w.lower() for w in WORDS.findall(word_group)}
                if words & ASIDE and not words & ARTICLE or "comments" in words or "sidebar" in words:
                    return True
    return False


class Page:
    """The elements of a page, and its blocks of text in page order.

    Elements are numbered as they start; ``end`` is the number after the last
    one inside, so that an element holds another if that number lies between.
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.ends = ["#page"], [-1], []
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of it in links
        self._stack, self._open, self._aside = [0], Counter(), 0  # aside: size of the stack below what is left out
        self._parts: list[str] = []
        self._linked = 0
        at = 0
        while at < len(html):
            token = TOKEN.search(html, at)
            self._text(html[at : token.start()] if token else html[at:])
            if not token:
                break
            at = token.end()
            closing, tag, attributes = token.groups()
            if tag:
                tag = tag.lower()
                if closing:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
                    if tag in RAW:
                        stop = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
                        at = stop.start() if stop else len(html)
        self._break()
        self.ends += [0] * (len(self.tags) - len(self.ends))
        for element in range(len(self.tags) - 1, -1, -1):  # what an element holds follows it
            self.ends[element] = max(self.ends[element], element + 1)
            if element:
                parent = self.parents[element]
                self.ends[parent] = max(self.ends[parent], self.ends[element])

    def _text(self, text: str) -> None:
        if text and not self._aside:
            text = unescape(text)
            self._parts.append(text)
            if self._open["a"]:
                self._linked += len(text)

    def _break(self) -> None:
        """End the current block of text."""
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                element = next(e for e in reversed(self._stack) if not e or self.tags[e] in BLOCKS)
                self.blocks.append((element, text, min(self._linked, len(text))))
            self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._break()
            if self._open["p"]:
                self._end("p")
        elif tag in ("br", "td", "th") and not self._aside:
            self._parts.append(" ")
        if tag in ENDS:
            ended, within = ENDS[tag]
            for element in reversed(self._stack):
                if self.tags[element] in within:
                    break
                if self.tags[element] in ended:
                    self._end(self.tags[element])
                    break
        if tag in VOID:
            return
        self.tags.append(tag)
        self.parents.append(self._stack[-1])
        if not self._aside and _set_aside(tag, attributes):
            self._aside = len(self._stack)
        self._stack.append(len(self.tags) - 1)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open[tag]:
            return
        if tag in BLOCKS:
            self._break()
        while True:
            ended = self.tags[self._stack.pop()]
            self._open[ended] -= 1
            if self._aside >= len(self._stack):
                self._aside = 0
            if ended == tag:
                return

    def _with_prose(self, parent: int, prose: set[int]) -> list[tuple[int, int]]:
        """The elements right inside ``parent`` that hold prose and aren't mostly links."""
        inside = [e for e, p in enumerate(self.parents) if p == parent]
        letters, linked, with_prose = Counter(), Counter(), set()
        for element, text, in_links in self.blocks:
            if (i := bisect(inside, element)) and element < self.ends[inside[i - 1]]:
                letters[inside[i - 1]] += len(text)
                linked[inside[i - 1]] += in_links
                if element in prose:
                    with_prose.add(inside[i - 1])
        return [(e, self.ends[e]) for e in with_prose if linked[e] <= letters[e] / 2]

    def article(self) -> list[str]:
        """The blocks of the article, in page order."""
        points, letters, linked = Counter(), Counter(), Counter()
        for element, text, in_links in self.blocks:
            given = (1 + text.count(",") + min(3, len(text) / 100)) * (1 - in_links / len(text))
            element = self.parents[element] if self.tags[element] in PARAGRAPHS else element
            for share in SHARES:
                if element < 0:
                    break
                points[element] += given * share
                letters[element] += len(text)
                linked[element] += in_links
                element = self.parents[element]
        if not points:
            return []
        score = {e: p * (1 - linked[e] / letters[e]) for e, p in points.items()}
        best = max(score, key=lambda e: (score[e], -e))
        outer = best
        while outer > 0 and self.tags[outer] != "article":
            outer = self.parents[outer]
        best = outer if outer > 0 else best
        prose = {e for e, text, in_links in self.blocks if in_links < len(text) / 4 and (len(text) > 80 or self.tags[e] in ("h1", "h2", "p"))}
        if self.tags[best] == "article":
            parent, enough = self.parents[best], max(score.get(best, 0) / 5, 1)
            kept = [(best, self.ends[best])]
            for element in {e for e in (*score, *prose) if self.parents[e] == parent and e != best}:
                if score.get(element, 0) >= enough or element in prose and self.tags[element] in PARAGRAPHS:
                    kept.append((element, self.ends[element]))
        else:  # nothing marks where the article ends
            long = [e for e, text, in_links in self.blocks if in_links < len(text) / 4 and len(text) > 80]
            outer = best
            while outer > 0 and not (outer <= min(long, default=outer) and max(long, default=outer) < self.ends[outer]):
                outer = self.parents[outer]
            kept = [(best, self.ends[best])] if outer == best else [(outer, outer + 1), *self._with_prose(outer, prose)]
            kept += [k for k in self._with_prose(self.parents[outer], prose) if k[0] != outer]
        kept.sort()  # none holds another
        starts = [a for a, _ in kept]
        return [text for element, text, _ in self.blocks if (i := bisect(starts, element)) and element < kept[i - 1][1]]


def main_text(html: str | None) -> str:
    """The article's blocks with an empty line between them; empty for null or if there is no text."""
    return "\n\n".join(Page(html).article()) if html else ""


def with_main_text(pages: DataFrame, html: str = "html", to: str = "text", length: str = "n_chars") -> DataFrame:
    """The pages without ``html``, and with their main text and its length in code points."""
    ship_by_value(__name__)
    others = [c for c in pages.columns if c != html]
    clash = {to, length} & set(others)
    if clash:
        raise ValueError(f"the pages already have columns named {sorted(clash)}; name others")
    at = pages.columns.index(html)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(at)]
            kept = [batch.column(i) for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*others, to, length])

    schema = pages.drop(html).schema.add(to, "string").add(length, "long")
    return pages.mapInArrow(extract, schema)
