"""Visible text of web pages, laid out as a reader sees it.

A tree builder closes and opens elements that the markup leaves out, visibility
rules drop what a browser does not show, and each element is laid out as it
closes: blocks on lines of their own, list items with their marks and depth, and
table cells in aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: HTML elements that have no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: HTML elements of which a browser shows no text.
UNSEEN = frozenset("head title script style template noscript noframes iframe object audio video canvas datalist annotation annotation-xml mphantom".split())
#: Parts of an SVG drawing whose text is not shown where it stands.
UNDRAWN = frozenset("defs desc metadata symbol clippath mask marker pattern".split())
#: Elements that may stand in a head; any other, and any text, ends a head that is still open.
IN_HEAD = frozenset("head html title meta link base basefont bgsound style script noscript noframes template".split())
#: HTML elements that begin and end a line; those of SPACED also leave an empty line around them.
BLOCKS = frozenset("address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header hgroup html legend li main menu nav ol search section summary table ul caption".split())
SPACED = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre hr".split())
#: An opening tag ends these open elements, unless one of the bounds lies between.
ENDS = {"option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
        "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
        "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"})}
#: A hidden display takes all content along; visibility can be given back to elements inside.
UNDISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none(?![\w-])", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)(?![\w-])", re.I)
#: Types of input that show no text; buttons without a value have a label of their own.
TEXTLESS = frozenset("hidden checkbox radio password file range color image".split())
LABELS = {"submit": "Submit", "reset": "Reset"}
#: These keep end tags of other elements from closing what stands around them.
CELLS, TABLE_PARTS = ("td", "th", "table"), frozenset("table tr tbody thead tfoot body html".split())
OWN_BOX = frozenset("li td th caption table blockquote pre textarea select option".split())


class Box:
    """Lines of text under way: words are gathered until a block ends the line."""

    def __init__(self, preserve: bool = False):
        self.lines, self.words, self.gap, self.preserve, self.rows = [], [], 0, preserve, []

    def text(self, data: str) -> None:
        self.words.append(data)

    def end_line(self, gap: int = 0) -> None:
        """Finish the line; at least ``gap`` empty lines come before the next."""
        line = "".join(self.words)
        self.words = []
        if self.preserve:
            self.add(line.split("\n") if line else [])
        elif line := " ".join(line.split()):
            self.add([line])
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.lines:
                self.lines.extend([""] * self.gap)
            self.gap = 0
            self.lines.extend(lines)


def aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Lay rows of cells (lines, columns spanned) out in columns as wide as their widest line.

    The last cell of a row is not padded. Columns in which no cell begins take no room.
    """
    placed, begins = [], {0}
    for row in rows:
        at, cells = 0, []
        for lines, span in row:
            begins.add(at)
            cells.append((lines, at, at + span))
            at += span
        placed.append(cells)
    order = sorted(begins)
    placed = [[(lines, bisect_left(order, a), bisect_left(order, b)) for lines, a, b in cells] for cells in placed]
    widths = [0] * len(order)
    for wide in (False, True):  # cells over several columns widen the last of them, if they must
        for cells in placed:
            for lines, a, b in cells[:-1]:
                if (b - a > 1) == wide:
                    widths[b - 1] = max([widths[b - 1], *(len(line) - sum(widths[a: b - 1]) - 2 * (b - 1 - a) for line in lines)])
    out = []
    for cells in placed:
        room = [sum(widths[a:b]) + 2 * (b - a) for _, a, b in cells[:-1]] + [0]
        for depth in range(max((len(lines) for lines, _, _ in cells), default=0)):
            out.append("".join((lines[depth] if depth < len(lines) else "").ljust(n) for (lines, _, _), n in zip(cells, room)).rstrip())
    return out


class LayoutBuilder(HTMLParser):
    """Builds the tree of open elements and lays each out into its parent as it closes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Box | None, tuple[bool, bool], list]] = []  # tag, own box, state outside, list counter and attributes
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.box = [Box()]
        self.drawing = [False]  # whether text is that of an SVG drawing, which shows only its text elements
        self.displayed = self.visible = True

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of these tags, or -1."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "body":
            self.close_to("head")
        elif (tag in BLOCKS or tag in SPACED) and tag != "html" and self.last(["p"]) > self.last(["td", "th", "li", "table", "blockquote", "div"]):
            self.close_to("p")
        closes, bounds = ENDS.get(tag, ((), ()))
        while (k := self.last(closes)) > self.last(bounds):
            self.close_from(k)
        if tag in ("td", "th") and self.last(["table"]) >= max(0, self.last(["tr"])):
            self.handle_starttag("tr", [])
        given = dict(attrs)
        style, outside = given.get("style") or "", (self.displayed, self.visible)
        displayed = self.displayed
        if tag == "summary" and self.open and self.open[-1][0] == "details" and not self.open[-1][3][0]:
            displayed, self.open[-1][3][0] = self.open[-1][2][0], 1  # the first summary also shows while the rest is folded away
        displayed = displayed and tag not in UNSEEN and "hidden" not in given and not UNDISPLAYED.search(style)
        displayed = displayed and not (self.drawing[-1] and tag in UNDRAWN) and (tag != "dialog" or "open" in given)
        stated = VISIBILITY.findall(style)
        visible = stated[-1].lower() == "visible" if stated else self.visible
        if tag in VOID:
            if displayed and tag == "br":
                self.box[-1].text("\n") if self.box[-1].preserve else self.box[-1].end_line()
            elif displayed and tag == "hr":
                self.box[-1].end_line(1)
            elif displayed and visible and tag == "img" and given.get("alt"):
                self.box[-1].text(f" {given['alt']} ")
            elif displayed and visible and tag == "input" and (kind := (given.get("type") or "text").lower()) not in TEXTLESS:
                self.box[-1].text(f" {given.get('value') or LABELS.get(kind, '')} ")
            return
        if displayed and (tag in BLOCKS or tag in SPACED or tag == "textarea"):
            self.box[-1].end_line(int(tag in SPACED and visible))
        if displayed and tag == "tr":
            self.box[-1].rows.append([])
        own = Box(tag in ("pre", "textarea") or self.box[-1].preserve) if displayed and tag in OWN_BOX else None
        start = given.get("start") or "1"
        count = 0 if tag == "details" else int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        self.places[tag].append(len(self.open))
        self.open.append((tag, own, outside, [count, given]))
        if displayed and self.drawing[-1] and tag == "text":
            self.box[-1].text(" ")  # each has a place of its own in the drawing
        self.drawing.append(tag == "svg" or self.drawing[-1] and tag not in ("text", "foreignobject"))
        if own:
            self.box.append(own)
        self.displayed, self.visible = displayed and (tag != "details" or "open" in given), visible

    def handle_endtag(self, tag: str) -> None:
        self.close_to(tag)

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_from(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if not self.displayed and not data.isspace():
            self.end_head()
        if self.displayed and self.visible and not self.drawing[-1]:
            self.box[-1].text(data)

    def close_to(self, tag: str) -> None:
        k = self.last([tag])
        if k >= 0 and (tag in TABLE_PARTS or k >= self.last(CELLS)):
            self.close_from(k)

    def close_from(self, k: int) -> None:
        while len(self.open) > k:
            tag, own, outside, (_, given) = self.open.pop()
            self.places[tag].pop()
            self.drawing.pop()
            displayed, visible = self.displayed, self.visible
            self.displayed, self.visible = outside
            if own:
                own.end_line()
                self.box.pop()
                self.lay_out(tag, own, given)
            elif displayed and (tag in BLOCKS or tag in SPACED):
                self.box[-1].end_line(int(tag in SPACED and visible))

    def lay_out(self, tag: str, own: Box, given: dict) -> None:
        box, lines = self.box[-1], own.lines
        if tag in ("td", "th"):
            if box.rows:
                span = given.get("colspan") or "1"
                box.rows[-1].append((lines, min(1000, max(1, int(span))) if re.fullmatch("[0-9]{1,9}", span) else 1))
            else:
                box.add(lines)
        elif tag == "table":
            box.add(lines + aligned([r for r in own.rows if any(lines for lines, _ in r)]))
        elif tag == "option":
            box.rows.append((given, given.get("label") or " ".join(lines)))
        elif tag == "select":
            chosen = [text for option, text in own.rows if "selected" in option][-1:] or [text for option, text in own.rows if "disabled" not in option][:1]
            if "multiple" in given or (given.get("size") or "1").strip() not in ("0", "1"):  # a list, which shows every option
                chosen = [text for _, text in own.rows]
            box.text(f" {' '.join(chosen)} ")
        elif tag == "li":
            place, mark = self.last(["ul", "ol", "menu"]), "- "
            if place >= 0 and (above := self.open[place])[0] == "ol":
                mark = f"{above[3][0]}. "
                above[3][0] += 1
            box.add([mark * (not i) + " " * len(mark) * bool(i and line) + line for i, line in enumerate(lines)])
        else:
            box.add(["  " + line if line and tag == "blockquote" else line for line in lines])
            box.gap = max(box.gap, int(tag in SPACED))


def visible_text(html: str | None) -> str:
    """The visible text of a page; null, empty and fully hidden pages give an empty text."""
    if not html:
        return ""
    builder = LayoutBuilder()
    builder.feed(html)
    builder.close()
    builder.close_from(0)
    builder.box[0].end_line()
    return "\n".join(builder.box[0].lines).strip("\n")


def layout_text(html) -> Column:
    """The visible text of a column of pages."""
    @F.pandas_udf("string")
    def lay_out(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(visible_text, na_action=None)
    return lay_out(html)


def extract_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the visible text of ``html`` to ``pages``; a column already called ``column`` is replaced.

    Each row is laid out by itself, so repeated pages all get their text. Null
    and empty pages get an empty text.
    """
    return pages.withColumn(column, layout_text("html"))
