"""The visible text of web pages, laid out as a reader sees it.

A page's tags are followed with a stack of open elements, which closes elements whose end
tag may be left out and knows what is hidden. Text flows into lines; blocks start new ones,
paragraphs are set apart by a blank line, list items get their mark and indent, and the cells
of a table are aligned in columns.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from broadsheet.llm import words
from broadsheet.sources.tables import read_source

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<[!?][^>]*>?
    |<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attrs>(?>[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.S | re.X)
_BLANKS = re.compile(" {2,}")
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_MAY_HIDE = re.compile("hidden|display", re.I)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text: everything up to their end tag is passed over.
RAW = frozenset("script style title noscript iframe template noembed noframes".split())
#: Elements whose content is shown as it stands, without tags.
SHOWN_RAW = frozenset({"textarea", "xmp"})
_RAW_END = {tag: re.compile(f"</{tag}", re.I) for tag in RAW | SHOWN_RAW}
HIDDEN = frozenset("head datalist audio video canvas object".split())
#: Elements that are hidden within drawings and formulas.
HIDDEN_WITHIN = {"svg": frozenset("defs desc metadata symbol".split()), "math": frozenset({"annotation", "annotation-xml"})}
#: What can stand in a head; anything else ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta title script style noscript noframes template".split())
BLOCKS = frozenset("address article aside body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
                   "caption thead tbody tfoot tr td th ul blockquote".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
#: Elements that have their own line but may stand in a paragraph: options, and the texts of a drawing.
LINES = frozenset("option optgroup text".split())
#: A start tag of the key closes an open element of the first set, unless one of the second stands between.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
_CLOSED_BY_BLOCK = ({"p"}, {"td", "th", "table", "button", "object", "caption", "body"})
#: Widest column that other rows are padded to; longer cells run on.
WIDEST = 40


def _hides(attrs: str) -> bool:
    """Whether a tag's attributes hide its element."""
    return bool(_MAY_HIDE.search(attrs)) and any(
        name.lower() == "hidden" or name.lower() == "style" and _HIDING_STYLE.search(value)
        for name, value in _ATTRIBUTE.findall(attrs))


def _flowed(text: str) -> str:
    """The text with any white space as one blank."""
    for c in "\n\t\r\f":
        if c in text:
            text = text.replace(c, " ")
    return _BLANKS.sub(" ", text) if "  " in text else text


class _Lines:
    """Text that flows into lines, with at most one blank line between paragraphs."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.now: list[str] = []
        self.apart = False
        self.indent = self.mark = ""

    def add(self, text: str) -> None:
        """Add running text, in which any white space is one blank."""
        text = _flowed(text)
        if text != " " or self.now:
            self.now.append(text)

    def end_line(self, apart: bool = False) -> None:
        line = _flowed("".join(self.now)).strip(" ")
        self.now.clear()
        if line:
            self.put([self.indent + self.mark + line])
            self.indent, self.mark = self.indent + " " * len(self.mark), ""
        self.apart |= apart

    def put(self, lines: list[str]) -> None:
        """Add finished lines."""
        if self.apart and self.lines:
            self.lines.append("")
        self.apart = False
        self.lines.extend(lines)


class _Open:
    """An open element, and what to return to when it closes."""

    __slots__ = ("tag", "hidden", "lines", "rows", "count", "indent")

    def __init__(self, tag: str, hidden: bool, lines: _Lines):
        self.tag, self.hidden, self.lines, self.indent = tag, hidden, lines, lines.indent
        self.rows: list[list[list[str]]] = []
        self.count = 0


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells (lists of lines) as lines whose columns begin at the same place."""
    widths: list[int] = []
    for row in rows:
        for k, cell in enumerate(row):
            wide = max(map(len, cell), default=0)
            widths[k:k + 1] = [max(widths[k] if k < len(widths) else 0, wide if wide <= WIDEST else 0)]
    out = []
    for row in rows:
        for i in range(max(map(len, row), default=0)):
            out.append("  ".join((c[i] if i < len(c) else "").ljust(w) for c, w in zip(row, widths)).rstrip())
    return [line for line in out if line]


class _Page:
    def __init__(self) -> None:
        self.lines = _Lines()
        self.open = [_Open("", False, self.lines)]
        self.count: dict[str, int] = {}

    def close(self, to: int) -> None:
        """Close the innermost elements until ``to`` remain open."""
        while len(self.open) > to:
            e = self.open.pop()
            self.count[e.tag] -= 1
            if e.hidden:
                continue
            if e.tag in ("td", "th"):
                self.lines.end_line()
                row = next((x for x in reversed(self.open) if x.tag in ("tr", "table")), None)
                if row is None:
                    e.lines.put(self.lines.lines)
                else:
                    if row.tag == "table" or not row.rows:
                        row.rows.append([])
                    row.rows[-1].append([line for line in self.lines.lines if line])
                self.lines = e.lines
            elif e.tag == "tr":
                table = next((x for x in reversed(self.open) if x.tag == "table"), None)
                if table is not None:
                    table.rows += e.rows
                else:
                    self.lines.put(_aligned(e.rows))
            elif e.tag == "table":
                self.lines.end_line()
                self.lines.put([self.lines.indent + line for line in _aligned(e.rows)])
                self.lines.apart = True
            elif e.tag in BLOCKS or e.tag in LINES:
                if e.tag == "pre" and "".join(self.lines.now).strip():
                    self.lines.put([self.lines.indent + "".join(self.lines.now).rstrip()])
                    self.lines.now.clear()
                self.lines.end_line(e.tag in APART and not (e.tag in ("ul", "ol") and self.count.get("li")))
                self.lines.indent, self.lines.mark = e.indent, ""

    def close_tag(self, tags: set[str], within: set[str]) -> None:
        if any(self.count.get(t) for t in tags):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in tags:
                    self.close(k)
                    return
                if self.open[k].tag in within:
                    return

    def is_empty(self, tag: str, attrs: str) -> bool:
        """Whether the tag closes itself, as those of drawings and formulas can."""
        return attrs.endswith("/") and (tag in ("svg", "math") or bool(
            (self.count.get("svg") or self.count.get("math")) and not self.count.get("foreignobject")))

    def text(self, text: str) -> None:
        """Add text to the innermost element; those with lines of their own keep them."""
        if self.open[-1].hidden:
            return
        if self.open[-1].tag == "textarea":
            for k, line in enumerate(text.split("\n")):
                if k:
                    self.lines.end_line()
                self.lines.add(line)
        elif self.count.get("pre"):
            for k, line in enumerate(text.split("\n")):
                if k:
                    self.lines.put([self.lines.indent + "".join(self.lines.now).rstrip()])
                    self.lines.now.clear()
                self.lines.now.append(line)
        else:
            self.lines.add(text)

    def end_head(self) -> None:
        """Close an open head, whose end tag may be left out."""
        if self.count.get("head"):
            self.close_tag({"head"}, set())

    def start(self, tag: str, attrs: str) -> None:
        if tag in _CLOSES:
            self.close_tag(*_CLOSES[tag])
        if tag in BLOCKS:
            self.close_tag(*_CLOSED_BY_BLOCK)
        hidden = self.open[-1].hidden or tag in HIDDEN or bool(attrs and _hides(attrs))
        hidden = hidden or any(tag in tags and self.count.get(around) for around, tags in HIDDEN_WITHIN.items())
        if not hidden:
            if tag == "br":
                self.lines.end_line()
            elif tag in LINES or tag in BLOCKS and tag not in ("td", "th"):
                self.lines.end_line(tag in APART and not (tag in ("ul", "ol") and self.count.get("li")))
        if tag in VOID or self.is_empty(tag, attrs):
            return
        self.open.append(_Open(tag, hidden, self.lines))
        self.count[tag] = self.count.get(tag, 0) + 1
        if hidden:
            return
        if tag in ("td", "th"):
            self.lines = _Lines()
        elif tag == "li":
            around = next((x for x in reversed(self.open) if x.tag in ("ol", "ul")), None)
            if around is not None:
                around.count += 1
            self.lines.mark = f"{around.count}. " if around is not None and around.tag == "ol" else "- "
        elif tag == "dd":
            self.lines.indent += "  "

    def end(self, tag: str) -> None:
        if self.count.get(tag):
            fence = {"table"} if tag != "table" else set()
            self.close_tag({tag}, fence if tag not in ("body", "html") else set())
        elif tag == "p" and not self.open[-1].hidden:
            self.lines.end_line(True)


def visible_text(html: str | None) -> str:
    """All visible text of a page; a null page has none, and text without tags stays as it flows."""
    html = html or ""
    page, at = _Page(), 0
    while True:
        m = _TOKEN.search(html, at)
        words_ = html[at:m.start() if m else len(html)]
        if words_ and page.count.get("head") and not words_.isspace():
            page.end_head()
        if words_:
            page.text(unescape(words_) if "&" in words_ else words_)
        if not m:
            break
        at = m.end()
        if m["data"] and not page.open[-1].hidden:
            page.lines.add(m["data"])
        elif m["name"]:
            tag = m["name"].lower()
            if m["end"]:
                page.end(tag)
                continue
            if tag not in IN_HEAD:
                page.end_head()
            if tag in _RAW_END and not page.is_empty(tag, m["attrs"]):
                end = _RAW_END[tag].search(html, at)
                start, at = at, end.start() if end else len(html)
                if tag in SHOWN_RAW:
                    page.start("pre" if tag == "xmp" else tag, m["attrs"])
                    page.text(html[start:at] if tag == "xmp" else unescape(html[start:at]))
                    page.close(len(page.open) - 1)
            else:
                page.start(tag, m["attrs"])
    page.close(1)
    page.lines.end_line()
    return "\n".join(page.lines.lines)


def add_visible_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """``keep`` columns of ``pages`` with the ``text`` that its pages show (replacing one of that name)."""
    return words.add_columns(pages, html, lambda: lambda column: [[visible_text(v.as_py()) for v in column]],
                             [("text", "string")], keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: its visible text with blocks, lists and tables laid out."""
    return add_visible_text(read_source(spark, tables_dir, "pages"), ["page_id", "url"])
