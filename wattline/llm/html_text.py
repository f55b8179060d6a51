"""Visible text of web pages, laid out as a reader sees it.

A small tree builder closes the tags that HTML lets authors leave out. The renderer skips
what a browser doesn't show, keeps all other text, separates blocks as their margins do,
marks list items and aligns the cells of tables.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The layout of elements nested deeper than this is flattened; what they hide stays hidden.
MAX_DEPTH = 200
# Columns are padded up to this width; longer cells push the rest of their row.
MAX_COLUMN = 60

_MARKUP = re.compile(r"<!--|<[!?]|</?[a-zA-Z]|</")
_TAG_NAME = re.compile(r"[^\s/>]+")
_TAG_STOP = re.compile(r"[>\"']")
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_COLLAPSED = re.compile(r"[ \t\n\f\r]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is text up to their own end tag.
RAW = set("script style textarea title xmp noembed noframes".split())
UNSEEN = set("head title script style template noscript noembed noframes datalist audio video canvas object iframe".split())
# Whatever else begins in an open head ends it.
HEAD_CONTENT = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Blocks with a blank line around them, and blocks that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
BLOCKS = SPACED | set(
    "address article aside body center dd details dialog dir div dt fieldset figcaption footer form header hgroup "
    "html legend li main menu nav option optgroup search section summary tr caption".split())
_CELLS = {"td", "th"}
_ROW_GROUPS = {"thead", "tbody", "tfoot"}
# An opening tag ends these open elements, looking no further out than the barrier.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}),
    "tr": (_CELLS | {"tr", "caption"}, {"table"}),
    "thead": (_CELLS | {"tr", "caption"} | _ROW_GROUPS, {"table"}),
    "tbody": (_CELLS | {"tr", "caption"} | _ROW_GROUPS, {"table"}),
    "tfoot": (_CELLS | {"tr", "caption"} | _ROW_GROUPS, {"table"}),
    "body": ({"head"}, set()),
}
_ENDS_PARAGRAPH = BLOCKS - {"option", "optgroup", "html", "body", "tr", "caption"}
_PARAGRAPH_BARRIER = _CELLS | {"table", "caption", "button", "object"}


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes = tag, attributes
        self.children: list[Node | str] = []

    def attribute(self, name: str) -> str | None:
        """The value of an attribute, empty if it has none; None if it is absent."""
        if name not in self.attributes.lower():
            return None
        for key, *values in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return html.unescape("".join(values))
        return None


class OpenElement:
    """An element whose end hasn't come yet.

    One nested too deep for the layout has no node of its own: its text goes to the deepest
    node that has one, unless it is ``hidden``. ``visibility`` keeps the attributes that last
    declared it among such elements.
    """
    __slots__ = ("tag", "node", "hidden", "only_summary", "visibility")

    def __init__(self, tag: str, node: Node, hidden: bool = False, only_summary: bool = False, visibility: str = ""):
        self.tag, self.node, self.hidden, self.only_summary, self.visibility = tag, node, hidden, only_summary, visibility


class TreeBuilder:
    """Open elements, found by tag without a search, so that no page takes long for its length."""

    def __init__(self) -> None:
        self.root = Node("html")
        self.open = [OpenElement("html", self.root)]
        self._places: dict[str, list[int]] = {}

    def _innermost(self, tags: set[str]) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places.get(tag)), default=0)

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            element = self.open.pop()
            self._places[element.tag].pop()
            if len(self.open) >= MAX_DEPTH:
                self._flat_break(element)

    def end(self, tags: set[str], barrier: set[str]) -> None:
        """Ends the innermost open element of these tags, unless one of the barrier is open inside it."""
        place = self._innermost(tags)
        if place > self._innermost(barrier):
            self.close_from(place)
            # A row may have to end both its cell and the row before it.
            if len(tags) > 2:
                self.end(tags, barrier)

    def end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.close_from(len(self.open) - 1)

    def add(self, child: Node | str) -> None:
        """Puts text, or an element without open content, into the innermost open element."""
        inside = self.open[-1]
        if inside.hidden or inside.only_summary:
            return
        if inside.visibility:
            span = Node("span", inside.visibility)
            span.children.append(child)
            child = span
        inside.node.children.append(child)

    def begin(self, node: Node) -> None:
        outer = self.open[-1]
        if len(self.open) < MAX_DEPTH:
            outer.node.children.append(node)
            element = OpenElement(node.tag, node)
        else:
            hidden = outer.hidden or not _is_shown(node) or outer.only_summary and node.tag != "summary"
            inherits = _visibility(node, True) != _visibility(node, False)
            element = OpenElement(node.tag, outer.node, hidden, node.tag == "details" and node.attribute("open") is None,
                                  outer.visibility if inherits else node.attributes)
            self._flat_break(element)
        self._places.setdefault(node.tag, []).append(len(self.open))
        self.open.append(element)

    def _flat_break(self, element: OpenElement) -> None:
        if not element.hidden and (element.tag in BLOCKS or element.tag in _CELLS):
            element.node.children.append(Node("div"))


def _tag_end(page: str, at: int, quoted: bool) -> int:
    """Where the tag's ``>`` stands: the first outside of quotes. -1 if there is none."""
    if not quoted:
        return page.find(">", at)
    while stop := _TAG_STOP.search(page, at):
        at = stop.end()
        if stop[0] == ">":
            return stop.start()
        # A quote that is never closed is no quote.
        at = page.find(stop[0], at) + 1 or at
    return -1


def parse(page: str) -> Node:
    """The tree of a page. Never fails: stray end tags are dropped, open elements end with the page.

    Takes time in proportion to the page. Once a tag ends nowhere outside of quotes, quotes no
    longer count in the rest of the page; a tag without any ``>`` after it is text.
    """
    tree, at, quoted = TreeBuilder(), 0, True

    def add_text(text: str) -> None:
        text = html.unescape(text)
        if not _COLLAPSED.fullmatch(text):
            tree.end_head()
        tree.add(text)

    while markup := _MARKUP.search(page, at):
        start, opening = markup.start(), markup[0]
        named = opening[-1].isalpha()
        if opening == "<!--":
            end = page.find("-->", start + 4)
            close = end + 2 if end >= 0 else len(page)
        else:
            close = _tag_end(page, markup.end(), quoted and named)
        if named and close < 0 and quoted:
            quoted, close = False, page.find(">", start)
        if named and close < 0:
            break
        if start > at:
            add_text(page[at:start])
        at = close + 1 if close >= 0 else len(page)
        if not named:
            continue
        name = _TAG_NAME.match(page, markup.end() - 1)
        tag, attributes = name[0].lower(), page[name.end():close]
        if opening[1] == "/":
            barrier = set() if tag in BLOCKS or tag in _CELLS or tag in _ROW_GROUPS else _PARAGRAPH_BARRIER
            tree.end({tag}, barrier - {tag})
            continue
        if tag == "html" and len(tree.open) > 1:
            continue
        if tag not in HEAD_CONTENT:
            tree.end_head()
        if tag in IMPLIED_END:
            tree.end(*IMPLIED_END[tag])
        if tag in _ENDS_PARAGRAPH:
            tree.end({"p"}, _PARAGRAPH_BARRIER)
        node = Node(tag, attributes)
        if tag in RAW:
            last = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, at)
            content = page[at:last.start() if last else len(page)]
            node.children.append(html.unescape(content) if tag in ("textarea", "title") else content)
            at = page.find(">", last.end()) + 1 or len(page) if last else len(page)
        if tag in RAW or tag in VOID:
            tree.add(node)
        else:
            tree.begin(node)
    if at < len(page):
        add_text(page[at:])
    return tree.root


class Layout:
    """Lines of text with the blank lines that block margins ask for."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._gap = 0
        self._inline: list[tuple[str, bool]] = []

    def write(self, text: str, preserved: bool) -> None:
        if preserved:
            *whole, rest = text.replace("\r\n", "\n").split("\n")
            for line in whole:
                self._inline.append((line, True))
                self.end_line(keep_empty=True)
            text = rest
        if text:
            self._inline.append((text, preserved))

    def end_line(self, keep_empty: bool = False) -> None:
        line, open_space = "", False
        for text, preserved in self._inline:
            if not preserved:
                text = _COLLAPSED.sub(" ", text)
                if text[0] == " " and (not line or open_space):
                    text = text[1:]
            if text:
                line += text
                open_space = not preserved and text[-1] == " "
        self._inline = []
        line = line[:-1] if open_space else line
        if line or keep_empty:
            self.add([line])

    def end_block(self, blank_lines: int) -> None:
        self.end_line()
        self._gap = max(self._gap, blank_lines)

    def add(self, lines: list[str]) -> None:
        if self.lines:
            self.lines += [""] * self._gap
        self._gap = 0
        self.lines += lines


def _is_shown(node: Node) -> bool:
    if node.tag in UNSEEN:
        return False
    if node.tag == "dialog" and node.attribute("open") is None or node.attribute("hidden") is not None:
        return False
    if "display" not in node.attributes.lower():
        return True
    return "display:none" not in re.sub(r"\s", "", node.attribute("style") or "").lower()


def _visibility(node: Node, visible: bool) -> bool:
    """Whether text right inside is seen: ``visibility`` is inherited, and can be set back."""
    if "visibility" not in node.attributes.lower():
        return visible
    found = re.findall(r"visibility:(\w+)", re.sub(r"\s", "", node.attribute("style") or "").lower())
    return visible if not found or found[-1] == "inherit" else found[-1] == "visible"


def _render(node: Node, out: Layout, visible: bool, preserved: bool) -> None:
    number = 0
    if node.tag == "ol":
        start = node.attribute("start") or ""
        number = int(start) - 1 if re.fullmatch(r"-?\d{1,9}", start) else 0
    closed = node.tag == "details" and node.attribute("open") is None
    for child in node.children:
        if isinstance(child, str):
            if visible and not closed:
                out.write(child, preserved)
            continue
        if not _is_shown(child) or closed and child.tag != "summary":
            continue
        seen = _visibility(child, visible)
        tag = child.tag
        if tag == "br":
            out.end_line(keep_empty=True)
        elif tag == "img":
            if seen and (alternative := child.attribute("alt")):
                out.write(alternative, False)
        elif tag == "table":
            out.end_block(1)
            if lines := _table(child, seen):
                out.add(lines)
            out.end_block(1)
        elif tag == "li":
            number += 1
            out.end_line()
            item = Layout()
            _render(child, item, seen, preserved)
            item.end_line()
            if item.lines:
                mark = f"{number}. " if node.tag == "ol" else "- "
                out.add([(mark if i == 0 else " " * len(mark) * bool(line)) + line for i, line in enumerate(item.lines)])
        elif tag in BLOCKS:
            margin = 1 if tag in SPACED and not (tag in ("ul", "ol") and node.tag == "li") else 0
            out.end_block(margin)
            _render(child, out, seen, preserved or tag == "pre")
            out.end_block(margin)
        else:
            _render(child, out, seen, preserved or tag == "textarea")


def _table(table: Node, visible: bool) -> list[str]:
    """The lines of a table: text outside of cells first, then its rows with aligned columns."""
    loose, rows = Layout(), []

    def gather(node: Node, visible: bool) -> None:
        for child in node.children:
            if isinstance(child, str):
                if visible:
                    loose.write(child, False)
            elif _is_shown(child):
                seen = _visibility(child, visible)
                if child.tag in _ROW_GROUPS:
                    gather(child, seen)
                elif child.tag == "tr":
                    rows.append([])
                    gather(child, seen)
                elif child.tag in _CELLS:
                    cell = Layout()
                    _render(child, cell, seen, False)
                    cell.end_line()
                    span = child.attribute("colspan") or ""
                    if not rows:
                        rows.append([])
                    rows[-1].append(cell.lines)
                    rows[-1].extend([] for _ in range(min(int(span), 100) - 1 if re.fullmatch(r"\d{1,4}", span) else 0))
                else:
                    loose.end_line()
                    _render(child, loose, seen, False)
                    loose.end_line()

    gather(table, visible)
    loose.end_line()
    widths = [0] * max((len(row) for row in rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *(min(len(line), MAX_COLUMN) for line in cell)])
    lines = loose.lines
    for row in rows:
        for k in range(max((len(cell) for cell in row), default=0)):
            cells = [(cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths, strict=False) if width]
            lines.append("  ".join(cells).rstrip())
    return lines


def page_text(page: str | None) -> str:
    """The visible text of a page; empty for null or empty input."""
    out = Layout()
    _render(parse(page or ""), out, True, False)
    out.end_line()
    return "\n".join(out.lines).strip("\n")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [page_text(page.as_py()) for page in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Renders the visible text of every page: ``id_col`` and ``text``, one row per input row.

    A null, empty or invisible page has an empty text. Text that isn't HTML comes back with its
    white space collapsed. Repeated rows stay repeated; other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"id {kind}, text string").withColumnRenamed("id", id_col)
