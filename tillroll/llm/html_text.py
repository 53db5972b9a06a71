"""Layout-aware text of web pages.

A tree builder closes elements whose end tags HTML lets authors leave out, and
visibility rules skip what a browser does not show. All visible text is kept;
blocks are set apart by line breaks, list items are marked and indented, and
table cells are aligned in columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object audio video canvas datalist".split())
#: Elements not shown within a drawing, besides those.
UNSEEN_IN_SVG = frozenset("desc defs metadata".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table caption thead
    tbody tfoot tr td th ul""".split())
#: Blocks with an empty line before and after them.
SPACED = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
#: A start tag closes the nearest open element named here, unless one of the second group lies between.
CLOSED_BY = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "td": ("td th caption", "table"), "th": ("td th caption", "table"), "tr": ("tr caption", "table"),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ("thead tbody tfoot caption", "table")),
}
CLOSED_BY = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in CLOSED_BY.items()}
_HOLDS_BLOCKS = frozenset("table td th caption li dd dt blockquote button object".split())
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?]")
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: Cells longer than this are written whole but do not widen their column.
COLUMN = 40


class _Flow:
    """Finished lines, and the line being written."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.gap = False

    def text(self, data: str, keep: bool) -> None:
        if keep:
            first, *rest = data.split("\n")
            self._add(first)
            for line in rest:
                self.end_line(always=True)
                self._add(line)
            return
        words = _SPACE.sub(" ", data)
        if words.startswith(" ") and self.line:
            self.space = True
        if body := words.strip(" "):
            self._add(" " * self.space + body)
            self.space = words.endswith(" ")

    def _add(self, text: str) -> None:
        if text:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append("".join(self.line).rstrip(" "))
        self.line, self.space = [], False

    def block(self, lines: list[str]) -> None:
        self.end_line()
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines += lines

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


class _Element:
    """``displayed`` elements take part in the layout; only ``visible`` ones show their own text, and inner ones may differ."""

    __slots__ = ("tag", "flow", "displayed", "visible", "keep", "rows", "count", "span", "height", "taken", "closed")

    def __init__(self, tag: str, flow: _Flow, displayed: bool, visible: bool, keep: bool) -> None:
        self.tag, self.flow, self.displayed, self.visible, self.keep = tag, flow, displayed, visible, keep
        self.rows: list[list[list[str]]] = []
        self.count, self.span, self.height, self.closed = 0, 1, 1, False
        self.taken: dict[int, int] = {}  # the last row of each column that a cell from above reaches

    @property
    def seen(self) -> bool:
        return self.displayed and self.visible

    def add_cell(self, cell: list[str], span: int, height: int) -> None:
        """Put a cell in the table's last row, beside cells that reach down from rows above."""
        if not self.rows:
            self.rows.append([])
        row, at = self.rows[-1], len(self.rows) - 1
        while self.taken.get(len(row), -1) >= at:
            row.append([])
        if height > 1:
            self.taken |= dict.fromkeys(range(len(row), len(row) + span), at + height - 1)
        row += [cell] + [[]] * (span - 1)


def _number(value: str | None, default: int) -> int:
    return int(value) if value and re.fullmatch(r"[0-9]{1,4}", value.strip()) else default


class _Page(HTMLParser):
    """Each open element writes to its flow; items and cells get their own, laid out as they close."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", _Flow(), True, True, False)]
        self.names: dict[str, int] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSED_BY:
            self._close(*CLOSED_BY[tag])
        elif tag in BLOCKS:
            self._close(frozenset(["p"]), _HOLDS_BLOCKS)
        if tag in BLOCKS and "head" in self.names:
            self._close(frozenset(["head"]), frozenset())
        top = self.open[-1]
        if tag in VOID:
            if tag == "br" and top.seen:
                top.flow.end_line(always=True)
            elif tag == "hr" and top.seen:
                top.flow.end_line()
                top.flow.gap = True
            return
        named = dict(attrs)
        style = named.get("style") or ""
        displayed = top.displayed and tag not in UNSEEN and "hidden" not in named and not _NOT_DISPLAYED.search(style)
        if tag == "dialog" and "open" not in named or tag in UNSEEN_IN_SVG and "svg" in self.names:
            displayed = False
        stated = _VISIBILITY.findall(style)
        visible = stated[-1].lower() == "visible" if stated else top.visible
        closed = tag == "details" and "open" not in named  # of which only the summary shows
        if top.closed and tag == "summary":
            visible = self.open[-2].visible
        elif top.closed:
            displayed = False
        if displayed and visible and self._label(tag):
            top.flow.text(" ", False)
        own = tag in ("li", "dd", "blockquote", "td", "th", "table")
        if tag in BLOCKS and displayed:
            top.flow.end_line()
            top.flow.gap |= tag in SPACED and not (tag in ("ul", "ol") and top.tag == "li")
        element = _Element(tag, _Flow() if own else top.flow, displayed, visible, top.keep or tag in ("pre", "textarea"))
        if tag == "ol":
            element.count = _number(named.get("start"), 1) - 1
        element.span = min(_number(named.get("colspan"), 1), 1000) or 1
        if closed:
            element.visible, element.closed = False, True
        element.height = _number(named.get("rowspan"), 1) or 10_000  # none means to the end
        if tag == "tr" and displayed and (table := self._nearest("table")):
            table.rows.append([])
        self.open.append(element)
        self.names[tag] = self.names.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag in self.names:
            self._close(frozenset([tag]), frozenset() if tag in ("table", "body", "html") else frozenset(["table"]))

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if top.seen:
            top.flow.text(data, top.keep)

    def _label(self, tag: str) -> bool:
        """Whether the element is a control or a label of a drawing, which stand apart from the next one."""
        return tag in ("option", "button") or tag in ("text", "tspan") and "svg" in self.names

    def _nearest(self, *tags: str) -> _Element | None:
        if not any(tag in self.names for tag in tags):
            return None
        return next((e for e in reversed(self.open) if e.tag in tags), None)

    def _close(self, tags: frozenset[str], stop: frozenset[str]) -> None:
        """Close the nearest open element of ``tags`` and all within it."""
        if not any(tag in self.names for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                while len(self.open) > at:
                    self._leave()
                return
            if self.open[at].tag in stop:
                return

    def _leave(self) -> None:
        element = self.open.pop()
        tag, outer = element.tag, self.open[-1].flow
        self.names[tag] -= 1
        if not self.names[tag]:
            del self.names[tag]
        if element.seen and self._label(tag):
            outer.text(" ", False)
        if not element.displayed or tag not in BLOCKS:
            return
        if element.flow is outer:
            outer.end_line()
        elif tag in ("td", "th") and (table := self._nearest("table")):
            table.add_cell(element.flow.finish(), element.span, element.height)
        elif tag == "table":
            outer.block(element.flow.finish() + _aligned(element.rows))
        else:
            mark = self._mark() if tag == "li" else "  " if tag in ("dd", "blockquote") else ""
            outer.block([(mark if i == 0 else " " * len(mark)) + line if line or i == 0 else ""
                         for i, line in enumerate(element.flow.finish())])
        outer.gap |= tag in SPACED

    def _mark(self) -> str:
        items = self._nearest("ul", "ol", "menu")
        if items is None or items.tag != "ol":
            return "- "
        items.count += 1
        return f"{items.count}. "

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._leave()
        return "\n".join(self.open[0].flow.finish()).strip("\n")


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """The rows' cells side by side, each column as wide as its widest cell of up to ``COLUMN`` characters."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *(len(line) for line in cell if len(line) <= COLUMN)])
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            cells = [cell[k] if k < len(cell) else "" for cell in row]
            while cells and not cells[-1]:
                cells.pop()
            lines.append(" | ".join(cell.ljust(width) for cell, width in zip(cells, widths)).rstrip(" "))
    return lines


def page_text(html: str | None) -> str:
    """All visible text of a page, laid out; empty for null and empty pages.

    A tag that the page's end cuts short is dropped with what follows it, as browsers do.
    """
    page = _Page()
    html = html or ""
    cut = _TAG.search(html, html.rfind(">") + 1)
    page.feed(html[:cut.start()] if cut else html)
    return page.text()


def _rendered(html: pd.Series) -> pd.Series:
    return html.map(page_text)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of ``html``; a column of that name is replaced."""
    render = F.pandas_udf(_rendered, "string")
    return pages.withColumn("text", render("html"))
