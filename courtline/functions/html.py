"""Reading stored pages the way a browser would, one page at a time.

A page is turned into a light element tree: a regular-expression tokenizer
splits it into tags, comments and text, tag and attribute names are
lower-cased, character references are decoded, comments are dropped, and the
end tags a browser infers (an unclosed cell, row, table section or paragraph)
are closed here too.
Two things are read from the tree:

* links: every ``a`` element with an ``href``, in document order, with flags
  for the page regions the crawl follows;
* tables: every table, as rows of cell texts with spanning cells copied into
  every column they cover.

This is a per-row helper for ``mapInArrow`` tasks; all joins, grouping and
de-duplication around it are Spark jobs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.entities import html5

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
TABLE_PARTS = frozenset("table caption colgroup thead tbody tfoot tr td th".split())
SECTIONS = frozenset(("thead", "tbody", "tfoot"))
CELLS = frozenset(("td", "th"))
#: Stands for a run of neighbouring cells without attributes that hold only text; its children are their texts.
PLAIN_CELLS = "#cells"
# An end tag only closes an element if none of these lies in between.
SCOPE = frozenset("applet caption html table td th marquee object template".split())
TABLE_SCOPE = frozenset(("html", "table", "template"))
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
        "summary table ul"
    ).split()
)
_HIDDEN = re.compile(r"display:\s*none")


class Element:
    """An element; ``order`` and ``end`` delimit its subtree in the document's
    list of elements, which is in document order. Elements with the same
    attributes may share ``attrs``, which is only read. ``content`` is set for a
    table that was read without a tree, and ``source`` is the text between its tags."""

    __slots__ = ("tag", "attrs", "children", "order", "end", "doc", "content", "source", "_links")

    def __init__(self, tag: str, attrs: dict[str, str], order: int = -1, end: int = -1, doc: list | None = None) -> None:
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.order = order
        self.end = end
        self.doc = doc
        self.content: Table | None = None

    @property
    def id(self) -> str | None:
        return self.attrs.get("id")

    @property
    def classes(self) -> set[str]:
        return set(self.attrs.get("class", "").lower().split())

    @property
    def hidden(self) -> bool:
        style = self.attrs.get("style")
        return bool(style) and bool(_HIDDEN.search(style.lower()))

    def inner_links(self) -> list[Element]:
        """The links of a table that was read without a tree; always the same elements."""
        if not hasattr(self, "_links"):
            self._links = [Element("a", _attributes(text)) for text in _PLAIN_LINK.findall(self.source)]
        return self._links

    def iter(self):
        """This element and its descendants, in document order."""
        yield self
        if self.doc is not None and self.end >= 0:
            yield from self.doc[self.order + 1 : self.end]
            return
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def text(self, skip_hidden: bool = False) -> str:
        out: list[str] = []
        stack: list = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif not (skip_hidden and node.hidden):
                stack.extend(reversed(node.children))
        return "".join(out)


_TAG = (
    r"<!--.*?(?:-->|\Z)"  # comment, possibly unterminated
    r"|<![^>]*>|<\?[^>]*>"  # declarations and processing instructions
    r"|</([A-Za-z][^\s/>]*)[^>]*>"  # end tag
    # start tag and its attributes; a quote opens a value only right after "="
    r"|<(?P<tag>[A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"(?:([^<&]*+)</(?P=tag)>)?"  # the element's end too, if it holds only plain text
)
# Neighbouring cells of plain text, the most common thing in box scores. Each ends with its end tag or where the next cell or row begins or the row ends.
_CELLS = r"((?:<td>[^<&]*+(?:</td>|(?=<t[dhr]>|</tr>))|<th>[^<&]*+</th>)++)"
_TOKEN = re.compile(f"{_CELLS}|{_TAG}", re.S)
_ONE_TAG = re.compile(f"(){_TAG}", re.S)
_ATTR = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_TEXT = frozenset("iframe noembed noframes script style textarea title xmp".split())


_REFERENCE = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*(?:;|(?!=)))")


def _decoded(reference: re.Match) -> str:
    """A character reference in an attribute; a name without ``;`` counts only if nothing of it is left over."""
    name = reference.group(1)
    return unescape(reference.group()) if name[0] == "#" or name in html5 else reference.group()


#: Attributes by their text: a page repeats the same few tags over and over.
_KNOWN: dict[str, dict[str, str]] = {"": {}}


def _attributes(text: str) -> dict[str, str]:
    attrs = _KNOWN.get(text)
    if attrs is None:
        if len(_KNOWN) > 4096:
            _KNOWN.clear()
        attrs = _KNOWN[text] = _read_attributes(text)
    return attrs


def _read_attributes(text: str) -> dict[str, str]:
    attrs: dict[str, str] = {}
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name not in attrs:
            value = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
            attrs[name] = _REFERENCE.sub(_decoded, value) if value else ""
    return attrs


_NO_ATTRS: dict[str, str] = {}


class _TreeBuilder:
    def __init__(self, plain_tables: bool = False) -> None:
        self.plain_tables = plain_tables
        self.elements: list[Element] = []
        self.root = Element("#root", {}, doc=self.elements)
        self.stack = [self.root]

    def feed(self, page: str) -> None:
        pos, n = 0, len(page)
        while pos < n:
            for m in _TOKEN.finditer(page, pos):
                start = m.start()
                if start > pos:
                    self.handle_data(unescape(page[pos:start]))
                cells, end_tag, start_tag, attrs, text = m.groups()
                pos = m.end()
                if cells:
                    if self.handle_cells(cells):
                        continue
                    m = _ONE_TAG.match(page, start)
                    _, end_tag, start_tag, attrs, text = m.groups()
                    pos = m.end()
                if end_tag is not None:
                    self.handle_endtag(end_tag.lower())
                elif start_tag is not None:
                    tag = start_tag.lower()
                    self.handle_starttag(tag, _attributes(attrs))  # a slash at the end closes nothing
                    if tag in _RAW_TEXT:
                        begin = pos if text is None else m.start(5)
                        close = re.compile(f"</{tag}\\s*>", re.I).search(page, begin)
                        self.handle_data(unescape(page[begin : close.start() if close else n]))
                        pos = close.end() if close else n
                        self.handle_endtag(tag)
                        break
                    if text is not None:
                        if text:
                            self.handle_data(text)
                        self.handle_endtag(tag)
                    elif tag == "table" and self.plain_tables and not any(e.tag == tag for e in self.stack[:-1]):
                        if read := _plain_table(page, pos):
                            table = self.stack[-1]
                            table.content, end = read
                            table.source, pos = page[pos:end], end
                            self.handle_endtag(tag)
                            break
                if cells:  # only the first tag of the run has been read
                    break
            else:
                if pos < n:
                    self.handle_data(unescape(page[pos:]))
                break

    def close(self) -> None:
        self._pop_to(0)

    # -- helpers -----------------------------------------------------------
    def _push(self, tag: str, attrs: dict[str, str]) -> Element:
        el = Element(tag, attrs, order=len(self.elements), doc=self.elements)
        self.elements.append(el)
        self.stack[-1].children.append(el)
        if tag in VOID:
            el.end = el.order + 1
        else:
            self.stack.append(el)
        return el

    def _open_index(self, tags, boundaries) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in boundaries:
                return -1
        return -1

    def _pop_to(self, i: int) -> None:
        for el in reversed(self.stack[i:]):
            if el.tag == "template":  # what it holds is no part of the page
                del self.elements[el.order + 1 :]
                el.children.clear()
            el.end = len(self.elements)
        del self.stack[i:]

    # -- parser callbacks ----------------------------------------------------
    def handle_cells(self, cells) -> bool:
        """Add a run of plain cells to the open row; without one, nothing is done."""
        stack = self.stack
        if stack[-1].tag in CELLS and stack[-2].tag == "tr":
            stack.pop().end = len(self.elements)
        row = stack[-1]
        if row.tag != "tr":
            return False
        if "<th>" in cells:
            cells = cells.replace("<th>", "<td>").replace("</th>", "</td>")
        order = len(self.elements)
        run = Element(PLAIN_CELLS, _NO_ATTRS, order, order + 1, self.elements)
        run.children = cells.replace("</td>", "")[4:].split("<td>")
        self.elements.append(run)
        row.children.append(run)
        return True

    def handle_starttag(self, tag, attrs):
        if tag in CELLS and self.stack[-1].tag != "tr":
            i = self._open_index(CELLS, TABLE_SCOPE)
            if i > 0:
                self._pop_to(i)
            if self.stack[-1].tag == "table":
                self._push("tbody", {})
            if self.stack[-1].tag in SECTIONS:
                self._push("tr", {})
        elif tag == "tr":
            i = self._open_index({"tr"}, TABLE_SCOPE)
            if i <= 0:
                i = self._open_index(CELLS, TABLE_SCOPE)
            if i > 0:
                self._pop_to(i)
            if self.stack[-1].tag == "table":
                self._push("tbody", {})
        elif tag in SECTIONS:
            for group in (SECTIONS, {"tr"}, CELLS):
                i = self._open_index(group, TABLE_SCOPE)
                if i > 0:
                    self._pop_to(i)
                    break
        elif tag == "li":
            i = self._open_index({"li"}, SCOPE | {"ul", "ol"})
            if i > 0:
                self._pop_to(i)
        elif tag == "a":
            i = self._open_index({"a"}, SCOPE)
            if i > 0:
                self._pop_to(i)
        if tag in CLOSES_P:
            i = self._open_index({"p"}, SCOPE | {"button"})
            if i > 0:
                self._pop_to(i)
        self._push(tag, attrs)

    def handle_endtag(self, tag):
        if self.stack[-1].tag == tag:
            self._pop_to(len(self.stack) - 1)
            return
        boundaries = TABLE_SCOPE if tag in TABLE_PARTS else SCOPE
        i = self._open_index({tag}, boundaries - {tag})
        if i > 0:
            self._pop_to(i)

    def handle_data(self, data):
        if self.stack[-1].tag in ("script", "style"):
            return
        self.stack[-1].children.append(data)


def parse(html: str | None, plain_tables: bool = False) -> Element:
    """The page's tree. With ``plain_tables``, tables of simple markup are read at once, several times
    faster: ``read_table`` and ``links`` give the same, but nothing inside them is in the tree."""
    builder = _TreeBuilder(plain_tables)
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def release(root: Element) -> None:
    """Free a page that has been read: its list of elements keeps them in a cycle, which would wait for the garbage collector."""
    root.doc.clear()


def first(root: Element, pred) -> Element | None:
    for el in root.iter():
        if el is not root and pred(el):
            return el
    return None


def first_by_id(root: Element, ident: str) -> Element | None:
    return next((e for e in root.iter() if e.attrs.get("id") == ident and e is not root), None)


def first_with_class_inside(root: Element, ident: str, cls: str) -> Element | None:
    container = first_by_id(root, ident)
    if container is None:
        return None
    return first(container, lambda e: cls in e.classes)


def links(root: Element) -> list[Element]:
    """``a`` elements with an ``href``, in document order."""
    found = []
    for e in root.iter():
        if e.content is not None:
            found += e.inner_links()
        elif e.tag == "a":
            found.append(e)
    return [a for a in found if "href" in a.attrs]


@dataclass(frozen=True)
class LinkScopes:
    """Which region each link lies in: the season filter of ``#content``, the
    schedule block and the bottom navigation."""

    filter: set[int]
    schedule: set[int]
    nav: set[int]


def link_scopes(root: Element) -> LinkScopes:
    def ids(el: Element | None) -> set[int]:
        return set() if el is None else {id(a) for a in links(el)}

    return LinkScopes(
        ids(first_with_class_inside(root, "content", "filter")),
        ids(first_by_id(root, "all_schedule")),
        ids(first_by_id(root, "bottom_nav_container")),
    )


def _span(attrs: dict[str, str], name: str) -> int:
    if name not in attrs:
        return 1
    try:
        return max(1, int(attrs[name] or 1))
    except ValueError:
        return 1


def _expand(rows: list[tuple[list[str], dict[int, tuple[int, int]]]]) -> list[list[str]]:
    """Copy spanning cells into every row and column they cover."""
    out: list[list[str]] = []
    carried: list[tuple[int, str, int]] = []
    for row, spans in rows:
        if not carried and not spans:
            out.append(row)
            continue
        texts: list[str] = []
        pending: list[tuple[int, str, int]] = []
        queue = list(carried)

        def take_carried(upto: int) -> None:
            while queue and queue[0][0] <= upto:
                _, text, left = queue.pop(0)
                texts.append(text)
                if left > 1:
                    pending.append((len(texts) - 1, text, left - 1))

        for i, text in enumerate(row):
            colspan, rowspan = spans.get(i, (1, 1))
            take_carried(len(texts))
            for _ in range(colspan):
                texts.append(text)
                if rowspan > 1:
                    pending.append((len(texts) - 1, text, rowspan - 1))
        while queue:
            take_carried(queue[0][0])
        out.append(texts)
        carried = pending
    return out


@dataclass(frozen=True)
class Table:
    """Header row, body rows and footer rows of cell texts, trimmed at both ends."""

    header: list[str]
    body: list[list[str]]
    footer: list[list[str]]


_DROPPED_ROWS = frozenset(("over_header", "thead"))


def _rows(section: Element) -> list[Element]:
    return [
        r
        for r in section.children
        if isinstance(r, Element) and r.tag == "tr" and not (r.attrs and (r.classes & _DROPPED_ROWS or r.hidden))
    ]


def cells(row: Element) -> list[Element]:
    """The cells of a row."""
    out = []
    for c in row.children:
        if isinstance(c, str):
            continue
        if c.tag == PLAIN_CELLS:
            for text in c.children:
                cell = Element("td", _NO_ATTRS)
                cell.children.append(text)
                out.append(cell)
        elif c.tag in CELLS:
            out.append(c)
    return out


def _cells(row: Element) -> tuple[list[str], dict[int, tuple[int, int]]]:
    """The texts of a row's visible cells, and the columns and rows that a cell covers where these are several."""
    texts: list[str] = []
    spans: dict[int, tuple[int, int]] = {}
    for c in row.children:
        if isinstance(c, str):
            continue
        if c.tag == PLAIN_CELLS:
            texts += map(str.strip, c.children)
            continue
        attrs = c.attrs
        if c.tag not in CELLS or ("style" in attrs and c.hidden):
            continue
        if "colspan" in attrs or "rowspan" in attrs:
            span = _span(attrs, "colspan"), _span(attrs, "rowspan")
            if span != (1, 1):
                spans[len(texts)] = span
        inside = c.children
        plain = len(inside) == 1 and isinstance(inside[0], str)
        texts.append((inside[0] if plain else c.text(skip_hidden=True) if inside else "").strip())
    return texts, spans


def read_table(table: Element) -> Table:
    """The first row of the table's head, and all rows of its bodies and footers.

    Decoration rows (class ``over_header`` or ``thead``) are dropped first.
    """
    if table.content is not None:
        return table.content
    rows: dict[str, list[Element]] = {"thead": [], "tbody": [], "tfoot": []}
    for part in table.children:
        if isinstance(part, Element) and part.tag in rows and not part.hidden:
            rows[part.tag] += _rows(part)
    head, body, foot = (_expand([_cells(r) for r in part]) for part in rows.values())
    return Table(head[0] if head else [], body, foot)


_PLAIN_ATTRS = r'(?: [a-z][a-z-]*+="[^"<>&]*+")*+'
_PLAIN_LINK = re.compile(rf"<a({_PLAIN_ATTRS})>")
_PLAIN_SECTION = re.compile(r"\s*+(?:<caption>[^<]*+</caption>\s*+)?<(thead|tbody|tfoot)>")
_PLAIN_END = re.compile(r"\s*+</table>")
# The usual row: a label, perhaps linked, and cells without attributes.
_PLAIN_ROW = re.compile(
    rf"\s*+<tr>(?:<th({_PLAIN_ATTRS})>(?:<a{_PLAIN_ATTRS}>)?([^<]*+)(?:</a>)?</th>)?((?:<td>[^<]*+(?:</td>)?+)*+)\s*+"
)
_PLAIN_ROW_START = re.compile(rf"\s*+<tr({_PLAIN_ATTRS})>\s*+")
_PLAIN_CELL = re.compile(
    rf"<(t[dh])({_PLAIN_ATTRS})>([^<]*+(?:<(a|strong){_PLAIN_ATTRS}>[^<]*+</\4>[^<]*+)*+)(?:</\1>\s*+|(?=<t[dh][ >])|\Z)"
)
_INNER_TAG = re.compile("<[^>]*>")
_Row = tuple[list[str], dict[int, tuple[int, int]]]
#: Rows other than the usual one, by their text: pages repeat their heads over and over.
_KNOWN_ROWS: dict[str, _Row | str] = {}


def _other_row(row: str) -> _Row | str:
    """A row with attributes, spans or tags in its cells, or "dropped" for a decoration row, or "" if its markup isn't plain."""
    m = _PLAIN_ROW_START.match(row)
    if not m:
        return ""
    dropped = m[1] and _DROPPED_ROWS & set(_attributes(m[1]).get("class", "").lower().split())
    texts, spans, pos = [], {}, m.end()
    while pos < len(row):
        m = _PLAIN_CELL.match(row, pos)
        if not m:
            return ""
        found = _attributes(m[2])
        span = _span(found, "colspan"), _span(found, "rowspan")
        if span != (1, 1):
            spans[len(texts)] = span
        texts.append("".join(map(unescape, _INNER_TAG.split(m[3]))).strip())
        pos = m.end()
    return "dropped" if dropped else (texts, spans)


def _plain_rows(section: str) -> list[_Row] | None:
    """The rows in the text of a table section, as ``_cells`` gives them; None if its markup isn't plain."""
    *rows, rest = section.split("</tr>")
    if rest.strip() or " style=" in section or " id=" in section:
        return None
    out = []
    for row in rows:
        m = _PLAIN_ROW.fullmatch(row)
        if m and "span=" not in (m[1] or ""):
            _, label, run = m.groups()
            texts = run.replace("</td>", "")[4:].split("<td>") if run else []
            if label is not None:
                texts.insert(0, label)
            out.append((list(map(str.strip, map(unescape, texts) if "&" in row else texts)), {}))
            continue
        read = _KNOWN_ROWS.get(row)
        if read is None:
            if len(_KNOWN_ROWS) > 4096:
                _KNOWN_ROWS.clear()
            read = _KNOWN_ROWS[row] = _other_row(row)
        if not read:
            return None
        if read != "dropped":
            out.append(read)
    return out


def _plain_table(page: str, pos: int) -> tuple[Table, int] | None:
    """The table whose start tag ends at ``pos``, and where its end tag ends; None if its markup isn't plain."""
    parts: dict[str, list[_Row]] = {"thead": [], "tbody": [], "tfoot": []}
    while m := _PLAIN_SECTION.match(page, pos):
        end = page.find(f"</{m[1]}>", m.end())
        rows = _plain_rows(page[m.end() : end]) if end >= 0 else None
        if rows is None:
            return None
        parts[m[1]] += rows
        pos = end + len(m[1]) + 3
    m = _PLAIN_END.match(page, pos)
    if not m:
        return None
    head, body, foot = map(_expand, parts.values())
    return Table(head[0] if head else [], body, foot), m.end()


def tables(root: Element) -> list[Element]:
    """``table`` elements, in document order."""
    return [e for e in root.iter() if e.tag == "table"]
