"""Visible text of web pages, laid out as a reader sees it.

A small tree builder reads the tags of a page, with the end tags that HTML
leaves out, and keeps what is visible: no scripts, styles, templates or hidden
elements.  Blocks are separated by line breaks and paragraphs by blank lines,
list items carry their bullets or numbers, preformatted text keeps its blanks,
and the cells of a table are padded so that its columns line up.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.words import text_chunks

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("head script style template noscript title datalist iframe object svg math".split())
_RAW = frozenset("script style textarea title iframe noscript".split())
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
_BLOCKS = _PARAGRAPHS | frozenset("address article aside body dd details dialog div dt fieldset figcaption footer form "
                                  "header html legend li main nav option section summary tr caption".split())
# A start tag ends these open elements, looked for up to the nearest element of the second set.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
}
_SECTIONS = frozenset("thead tbody tfoot".split())
# Parts of a table end every element that is open between them and the part they belong to.
_PARTS = _SECTIONS | frozenset("caption colgroup tr td th".split())
_IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
_SCOPES = frozenset("table td th caption".split())  # an end tag does not reach out of a cell
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S)
_MAY_HIDE = re.compile(r"hidden|display|visibility", re.I)
_ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'][^\s]*)))?")
_SPACES = re.compile(r"[ \t\n\r\f]+")

# Line breaks while a page is built: between blocks, and between paragraphs.  "\1" and "\2" are a blank and a
# line end that stay as they are.
_NEXT, _WIDE = "\3", "\4"
_GAPS = re.compile(f" *[{_NEXT}{_WIDE}][ {_NEXT}{_WIDE}]*| *\n *")
_OWN_MARKS = str.maketrans("", "", "\1\2\3\4")


def _attributes(source: str) -> dict[str, str]:
    """Values by name in lower case; of equal names the first counts."""
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(source):
        found.setdefault(m[1].lower(), html.unescape(m[2] or m[3] or m[4] or ""))
    return found


def _hides(source: str) -> bool:
    """Whether the attributes of a tag hide its element."""
    if not _MAY_HIDE.search(source):
        return False
    named = _attributes(source)
    style = {}
    for rule in named.get("style", "").lower().split(";"):
        name, _, value = rule.partition(":")
        style[name.strip()] = value.partition("!")[0].strip()
    return ("hidden" in named or named.get("aria-hidden", "").strip().lower() == "true"
            or style.get("display") == "none" or style.get("visibility") == "hidden")


class _Element:
    __slots__ = ("tag", "hidden", "parts", "count", "rows")

    def __init__(self, tag: str, hidden: bool):
        self.tag, self.hidden, self.count = tag, hidden, 0
        self.parts: list[str] = []  # text and line breaks, or the cells of a row
        self.rows: list[list[str]] = []


def _layout(parts: list[str]) -> str:
    """Join texts; of the line breaks asked for at one place the longest counts, and blanks beside it go."""
    text = _GAPS.sub(lambda m: "\n\n" if _WIDE in m[0] else "\n", "".join(parts))
    return text.strip(" \n").replace("\1", " ").replace("\2", "\n")


def _table(rows: list[list[str]]) -> str:
    """Cells separated by two spaces, each column as wide as its widest cell."""
    rows = [[" ".join(cell.split()) for cell in row] for row in rows]
    widths = [max((len(row[k]) for row in rows if k < len(row)), default=0) for k in range(max(map(len, rows), default=0))]
    return "\2".join("\1\1".join(c.ljust(w).replace(" ", "\1") for c, w in zip(row, widths)).rstrip("\1") for row in rows)


class _Page:
    def __init__(self):
        self.open = [_Element("", False)]

    def text(self, text: str) -> None:
        if self.open[-1].tag in ("head", "colgroup") and text.strip():
            self.close(len(self.open) - 1)
        top = self.open[-1]
        if top.hidden or top.tag in ("table", "tr", "tbody", "thead", "tfoot", "colgroup") and not text.strip():
            return
        text = html.unescape(text).translate(_OWN_MARKS)
        if any(e.tag == "pre" for e in self.open):
            top.parts.append(text.replace(" ", "\1").replace("\n", "\2"))
        elif text := _SPACES.sub(" ", text):
            last = top.parts[-1] if top.parts else ""
            top.parts.append(text[1:] if text[0] == " " and last[-1:] == " " else text)

    def close(self, down_to: int) -> None:
        while len(self.open) > down_to:
            done = self.open.pop()
            above = self.open[-1]
            if done.hidden:
                continue
            if done.tag in ("td", "th"):
                above.parts.append(_layout(done.parts))
            elif done.tag == "tr":
                above.rows.append(done.parts)
            elif done.tag in _SECTIONS:
                above.rows += done.rows
                above.parts += done.parts
            else:
                parts = done.parts
                if done.tag == "table":
                    parts = [*parts, _NEXT, _table(done.rows)]
                gap = _WIDE if done.tag in _PARAGRAPHS else _NEXT if done.tag in _BLOCKS else ""
                if done.tag in ("ul", "ol") and any(e.tag == "li" for e in self.open):
                    gap = _NEXT
                above.parts += [gap, *parts, gap]

    def nearest(self, tags: frozenset[str] | set[str], above: int = 0) -> int:
        """Place of the innermost open element with one of these tags, not looking out of a template; or 0."""
        for k in range(len(self.open) - 1, above, -1):
            if self.open[k].tag in tags:
                return k
            if self.open[k].tag == "template":
                break
        return 0

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self.close(len(self.open) - 1)
        if tag in _PARTS:
            table = self.nearest({"table"})
            if not table:  # the tag means nothing there, and what follows is plain text
                return
            if tag in ("td", "th"):
                if not self.nearest({"tr"}, table):
                    self.start("tr", "")
                self.close(self.nearest({"tr"}, table) + 1)
            else:
                self.close((tag == "tr" and self.nearest(_SECTIONS, table) or table) + 1)
        elif tag == "form" and self.open[-1].tag in _SECTIONS | {"table", "tr"}:
            return  # a form between the parts of a table holds nothing
        ended, scope = _ENDS.get(tag, ({"p"}, _SCOPES) if tag in _BLOCKS else ((), ()))
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in ended:
                self.close(k)
                break
            if self.open[k].tag in scope:
                break
        top = self.open[-1]
        if tag == "br":
            top.parts.append("\n")
        elif tag not in _VOID:
            hidden = top.hidden or tag in _HIDDEN or _hides(attributes)
            self.open.append(_Element(tag, hidden))
            if tag == "ol" and re.fullmatch(r"\d{1,9}", first := _attributes(attributes).get("start", "").strip(), re.A):
                self.open[-1].count = int(first) - 1
            if tag == "li":
                depth = sum(e.tag in ("ul", "ol") for e in self.open)
                top.count += 1
                mark = f"{top.count}." if top.tag == "ol" else "-"
                self.open[-1].parts.append("\1\1" * max(0, depth - 1) + mark + "\1")
        elif tag == "hr":
            top.parts.append(_WIDE)

    def end(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                return self.close(k)
            if self.open[k].tag in _SCOPES and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return None


def visible_text(page: str | None) -> str:
    """All visible text of one page; empty for null, empty or fully hidden pages.  Broken tags never raise."""
    if not page:
        return ""
    built, at = _Page(), 0
    while found := _TOKEN.search(page, at):
        if found.start() > at:
            built.text(page[at:found.start()])
        at = found.end()
        if tag := (found[2] or "").lower():
            if found[1]:
                built.end(tag)
            else:
                built.start(tag, found[3])
                if tag in _RAW:
                    stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                    if tag == "textarea":
                        built.text(page[at:stop.start() if stop else len(page)])
                    at = stop.end() if stop else len(page)
                    built.end(tag)
    built.text(page[at:])
    built.close(1)
    return _layout(built.open[0].parts)


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Replace the column ``html_col`` by the page's visible text in ``out``; other columns stay.

    One row per input row; a column already named ``out`` is replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, out)]
    kept = pages.select(*others, F.col(html_col).alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "_html"):
            texts = pa.array([visible_text(x) for x in batch.column("_html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*others, out])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields[:-1], T.StructField(out, T.StringType())]))
