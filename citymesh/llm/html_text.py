"""The visible text of HTML pages, laid out as a reader sees it.

Tags build a stack of open elements that closes omitted end tags as browsers
do.  Elements that aren't shown hide all inside them.  Blocks stand on lines of
their own, list items have bullets or numbers, and table cells are padded so
that columns align.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from citymesh.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object audio video canvas datalist".split())
# Parts of formulas and drawings that describe or define something and aren't shown themselves.
UNDRAWN = frozenset(
    "annotation annotation-xml mphantom title desc metadata defs symbol marker mask pattern filter clippath "
    "lineargradient radialgradient".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article header footer nav main aside address form fieldset legend figcaption details "
    "summary dialog li dt dd tr caption option center menu".split()
)
# Elements that end where one of the given tags begins, unless an element of the third kind is between.
IMPLIED_END = (
    (frozenset(["p"]), BLOCKS - {"html", "body", "tr", "caption", "option"}, frozenset("td th caption button object".split())),
    (frozenset(["li"]), frozenset(["li"]), frozenset("ul ol menu".split())),
    (frozenset(["dt", "dd"]), frozenset(["dt", "dd"]), frozenset(["dl"])),
    (frozenset(["option"]), frozenset(["option", "optgroup"]), frozenset(["select"])),
    (frozenset(["td", "th"]), frozenset("td th tr tbody thead tfoot".split()), frozenset(["table"])),
    (frozenset(["tr"]), frozenset("tr tbody thead tfoot".split()), frozenset(["table"])),
    (frozenset(["head"]), BLOCKS - {"html"}, frozenset()),
)
# Per starting tag, the elements it ends and what keeps them open.
ENDED_BY = {
    start: [(ended, barriers) for ended, starts, barriers in IMPLIED_END if start in starts]
    for start in frozenset().union(*(starts for _, starts, _ in IMPLIED_END))
}
TABLE_PARTS = frozenset("table tbody thead tfoot tr td th caption".split())
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")
STYLE_SHEET = re.compile(r"<style[^>]*>(.*?)</style", re.I | re.S)
# Comments, and rules that hold for some media only.
STYLE_ASIDE = re.compile(r"/\*.*?\*/|@[^{;]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})", re.S)
STYLE_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
SIMPLE_SELECTOR = re.compile(r"([a-z][a-z0-9]*)?([.#][\w-]+)?", re.I)


@dataclass
class Area:
    """Text of a page, list item or table cell as it grows; ``gap`` is the line breaks due before more text."""

    parts: list[str] = field(default_factory=list)
    gap: int = 0
    space: bool = False

    def write(self, text: str, keep: bool) -> None:
        if not keep:
            leading = text[:1] in " \t\n\r\f"
            trailing = text[-1:] in " \t\n\r\f"
            text = SPACES.sub(" ", text).strip(" ")
            self.space |= leading
            if not text:
                return
        if self.parts:
            self.parts.append("\n" * self.gap if self.gap else " " if self.space and not keep else "")
        self.parts.append(text)
        self.gap, self.space = 0, not keep and trailing

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


@dataclass
class Element:
    tag: str
    hidden: bool
    number: int | None = None
    rows: list[list[str]] = field(default_factory=list)
    # Of a table: per column, the number of the last row that a cell from above reaches.
    free: dict[int, int] = field(default_factory=dict)
    span: int = 1
    down: int = 1
    # Of closed details: only the summary inside is shown.
    folded: bool = False


def _hiding_rules(html: str) -> frozenset[tuple[str, str]]:
    """(tag, class or id) of the simple selectors by which the page's style sheets hide elements; either may be empty."""
    found = set()
    for sheet in STYLE_SHEET.findall(html):
        for selectors, rule in STYLE_RULE.findall(STYLE_ASIDE.sub("", sheet)):
            if HIDING.search(rule):
                simple = (SIMPLE_SELECTOR.fullmatch(one.strip()) for one in selectors.split(","))
                found |= {((m[1] or "").lower(), m[2] or "") for m in simple if m and m[0]}
    return frozenset(found)


def _number(text: str | None, most: int = 1000) -> int:
    """The cells that a colspan or rowspan covers."""
    return min(int(text), most) if re.fullmatch(r"[1-9]\d{0,3}", text or "") else 1


class PageText(HTMLParser):
    """Collects the visible text of one page."""

    def __init__(self, hiding: frozenset[tuple[str, str]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.hiding = hiding
        self.areas = [Area()]
        self.open: list[Element] = []
        # Open elements per tag, so that no search goes through all of them in vain.
        self.tags: Counter[str] = Counter()
        self.kept = 0
        self.in_items = 0

    def _break(self, tag: str) -> None:
        if tag in BLOCKS:
            # Lists and paragraphs inside an item follow it without a blank line.
            lines = 2 if tag in SPACED and not self.in_items else 1
            self.areas[-1].gap = max(self.areas[-1].gap, lines)
        elif tag in ("svg", "mtd", "mfrac") or tag == "text" and self._nearest("svg"):
            self.areas[-1].space = True

    def _nearest(self, *tags: str) -> Element | None:
        return next((e for e in reversed(self.open) if e.tag in tags), None) if any(self.tags[t] for t in tags) else None

    def _hidden_by_sheet(self, tag: str, shown: dict[str, str | None]) -> bool:
        names = ["", *("." + c for c in (shown.get("class") or "").split()), "#" + (shown.get("id") or "")]
        return any((t, name) in self.hiding for t in ("", tag) for name in names)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for ended, barriers in ENDED_BY.get(tag, ()):
            self._end(ended, barriers)
        shown = dict(attrs)
        hidden = (
            bool(self.open and (self.open[-1].hidden or self.open[-1].folded and tag != "summary"))
            or tag in UNSEEN
            or "hidden" in shown
            or bool(HIDING.search(shown.get("style") or ""))
            or bool(self.hiding and self._hidden_by_sheet(tag, shown))
            or (tag == "dialog" and "open" not in shown)
            or (
                (tag in UNDRAWN or shown.get("display") == "none" or shown.get("visibility") in ("hidden", "collapse"))
                and self._nearest("svg", "math") is not None
            )
        )
        if not hidden:
            self._break(tag)
            # Labels with a place of their own, cells of a matrix and the two parts of a fraction don't run together.
            if tag == "tspan" and "x" in shown or self.open and self.open[-1].tag == "mfrac":
                self.areas[-1].space = True
            if tag == "br":
                self.areas[-1].gap += 1
        if tag in VOID:
            return
        element = Element(tag, hidden, folded=tag == "details" and "open" not in shown)
        self.open.append(element)
        self.tags[tag] += 1
        if tag in ("pre", "textarea"):
            self.kept += 1
        if hidden:
            return
        if tag == "ol":
            start = shown.get("start") or ""
            element.number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
        elif tag == "li":
            self.areas.append(Area())
            self.in_items += 1
        elif tag == "tr" and (table := self._nearest("table")):
            table.rows.append([])
        elif tag in ("td", "th"):
            element.span, element.down = _number(shown.get("colspan")), _number(shown.get("rowspan"))
            self.areas.append(Area())

    def handle_endtag(self, tag: str) -> None:
        self._end(frozenset([tag]), frozenset() if tag in TABLE_PARTS else frozenset(["td", "th", "caption"]))

    def _end(self, tags: frozenset[str], barriers: frozenset[str]) -> None:
        """Close the nearest open element of these tags and all inside it, if no barrier is in between."""
        if not any(self.tags[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._close(self.open.pop())
                return
            if self.open[i].tag in barriers:
                return

    def _close(self, element: Element) -> None:
        tag = element.tag
        self.tags[tag] -= 1
        if tag in ("pre", "textarea"):
            self.kept -= 1
        if element.hidden:
            return
        if tag == "li":
            text = self.areas.pop().text()
            self.in_items -= 1
            around = self._nearest("ol", "ul", "menu")
            mark = "- "
            if around is not None and around.number is not None:
                mark = f"{around.number}. "
                around.number += 1
            if text:
                self.areas[-1].write(mark + text.replace("\n", "\n" + " " * len(mark)), keep=True)
        elif tag in ("td", "th"):
            text = self.areas.pop().text()
            if (table := self._nearest("table")) is None:
                self.areas[-1].write(text + " ", keep=False)
            else:
                table.rows = table.rows or [[]]
                row, number = table.rows[-1], len(table.rows)
                while table.free.get(len(row), 0) >= number:
                    row.append("")
                if element.down > 1:
                    table.free |= dict.fromkeys(range(len(row), len(row) + element.span), number + element.down - 1)
                row += [text] + [""] * (element.span - 1)
        elif tag == "table":
            if text := _aligned(element.rows):
                self.areas[-1].write(text, keep=True)
        self._break(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and (self.open[-1].hidden or self.open[-1].folded)):
            self.areas[-1].write(data, keep=self.kept > 0)

    def close(self) -> None:
        super().close()
        while self.open:
            self._close(self.open.pop())


def _aligned(rows: list[list[str]]) -> str:
    """The cells of each row side by side, each column as wide as its widest line."""
    rows = [r for r in rows if any(r)]
    widths: list[int] = []
    cells = [[c.split("\n") for c in row] for row in rows]
    for row in cells:
        widths += [0] * (len(row) - len(widths))
        for i, lines in enumerate(row):
            widths[i] = max(widths[i], *map(len, lines))
    out = []
    for row in cells:
        for k in range(max(map(len, row))):
            line = " | ".join((lines[k] if k < len(lines) else "").ljust(w) for lines, w in zip(row, widths))
            out.append(line.rstrip())
    return "\n".join(out)


def page_text(html: str) -> str:
    """The visible text of one page."""
    page = PageText(_hiding_rules(html))
    page.feed(html)
    page.close()
    return page.areas[0].text()


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the column of HTML by one of visible text; the other columns stay.

    A column that already has the name of the new one is replaced.  Broken
    HTML gives what a browser would still show; a null page gives null, an
    empty one an empty text.
    """
    rest = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if h.as_py() is None else page_text(h.as_py()) for h in batch.columns[-1]]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "text"])

    # Plain names on the way, as those of the table may hold dots and quotes.
    quoted = ["`" + c.replace("`", "``") + "`" for c in [*rest, html_col]]
    rows = pages.select(*quoted).toDF(*[f"c{i}" for i in range(len(quoted))])
    return rows.mapInArrow(run, T.StructType([*rows.schema[:-1], T.StructField("text", T.StringType())])).toDF(*rest, text_col)


def visible_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
