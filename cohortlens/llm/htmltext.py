"""Visible text of web pages, laid out as a reader sees it.

A small tree builder follows the tags HTML lets authors leave out, and marks
what a browser hides.  Rendering keeps blocks apart by blank lines, marks list
items, keeps preformatted text and lines up table cells in columns.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.tables import read_table

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)|<[!?][^>]*>|(<?[^<]+|<)", re.S)
# What follows a tag's name, quoted values whole; never goes back, so a tag without an end is read once.
_REST_OF_TAG = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(>?)")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas datalist noembed noframes".split())
# Parts of formulas and drawings that are not shown.
HIDDEN_FOREIGN = frozenset(
    "annotation annotation-xml mphantom defs desc metadata symbol clippath mask marker pattern lineargradient radialgradient filter".split())
# Boxes, labels and cells that stand apart from the text beside them.
APART = frozenset("select text mtd".split())
# Blocks with a blank line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
PLAIN = frozenset(
    "address article aside body center dd details dialog div dt figcaption footer form header html legend li main nav "
    "search section summary tr td th caption thead tbody tfoot menu".split())
# An opening tag ends these open elements, up to the nearest of the limits.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, set()),
}
_ENDS_P = SPACED | PLAIN - {"html", "body", "td", "th", "tr", "caption", "thead", "tbody", "tfoot"}


class Node:
    __slots__ = ("tag", "hidden", "children", "start", "columns", "foreign", "flags")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1, columns: int = 1) -> None:
        self.tag, self.hidden, self.children, self.start, self.columns = tag, hidden, [], start, columns
        self.foreign, self.flags = False, frozenset()


def _show_options(select: Node) -> None:
    """A list box shows each option on a line; a closed menu shows the chosen one, or else the first that can be chosen."""
    options = []
    for x in select.children:
        if isinstance(x, Node):
            options += [x] if x.tag == "option" else [c for c in x.children if isinstance(c, Node) and c.tag == "option"]
    if "multiple" in select.flags:
        for x in options:
            x.flags |= {"line"}
        return
    chosen = [x for x in options if "selected" in x.flags][-1:] or [x for x in options if "disabled" not in x.flags][:1]
    for x in options:
        x.hidden |= x not in chosen


def _summary_only(details: Node) -> None:
    """Closed details show their first summary."""
    details.children = [x for x in details.children if isinstance(x, Node) and x.tag == "summary"][:1]


def build_tree(source: str) -> Node:
    """Elements and texts of a page; unclosed and badly nested tags are mended."""
    root = Node("html")
    stack, at, length, selects, closed = [root], 0, len(source), [], []

    def close(tags: set, limits: set) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                del stack[k:]
                return close(tags, limits)
            if stack[k].tag in limits:
                return None
        return None

    while at < length:
        found = _TOKEN.match(source, at)
        begin, at = at, found.end()
        ending, name, text = found.groups()
        if text is not None:
            stack[-1].children.append(html.unescape(text) if "&" in text else text)
            continue
        if name is None:
            continue
        found = _REST_OF_TAG.match(source, at)
        at = found.end()
        attributes, end_of_tag = found.groups()
        if not end_of_tag:  # the page is cut off inside a tag, or ends in text such as "a <b"
            if "=" not in attributes:
                stack[-1].children.append(html.unescape(source[begin:]))
            break
        tag = name.lower()
        if ending:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if stack[k].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                    break
            continue
        if tag == "html":
            continue
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        if tag in _ENDS_P:
            close({"p"}, {"td", "th", "table", "button", "object"})
            if stack[-1].tag == "head":
                stack.pop()
        parent = stack[-1]
        foreign = tag in ("svg", "math") or parent.foreign and parent.tag != "foreignobject"
        hidden, start, columns, flags = tag in HIDDEN or foreign and tag in HIDDEN_FOREIGN, 1, 1, set()
        if attributes and not attributes.isspace():
            for key, *values in _ATTRIBUTE.findall(attributes):
                key, value = key.lower(), "".join(values)
                hidden |= key == "hidden" or key == "style" and bool(_HIDING_STYLE.search(value))
                if key == "start" and tag == "ol" and re.fullmatch(r"-?\d{1,9}", value):
                    start = int(value)
                if key == "colspan" and tag in ("td", "th") and re.fullmatch(r"\d{1,4}", value):
                    columns = min(max(int(value), 1), 1000)
                if tag in ("select", "option", "details", "dialog"):
                    flags.add("multiple" if key == "size" and re.fullmatch(r"0*([2-9]|[1-9]\d+)", value) else key)
        node = Node(tag, hidden or tag == "dialog" and "open" not in flags, start, columns)
        node.foreign, node.flags = foreign, flags
        parent.children.append(node)
        if tag == "select":
            selects.append(node)
        if tag == "details" and "open" not in flags:
            closed.append(node)
        if foreign and attributes.endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            inner = source[at:end.start() if end else length]
            node.children.append(html.unescape(inner) if tag == "textarea" else inner)
            at = end.end() if end else length
        elif tag not in VOID:
            stack.append(node)
    for node in selects:
        _show_options(node)
    for node in closed:
        _summary_only(node)
    return root


class _Lines:
    """Text under construction: lines, pending white space and blank lines."""

    def __init__(self) -> None:
        self.lines, self.line, self.gap, self.space = [], "", 0, False

    def add(self, text: str) -> None:
        pieces = text.split()
        if not pieces:
            self.space |= bool(text)
            return
        if self.line and (self.space or text[0].isspace()):
            self.line += " "
        elif not self.line and self.gap > 1 and self.lines:
            self.lines.append("")
        self.gap = 0
        self.line += " ".join(pieces)
        self.space = text[-1].isspace()

    def end(self, gap: int = 1) -> None:
        if self.line:
            self.lines.append(self.line)
            self.line = ""
        self.gap, self.space = max(self.gap, gap), False

    def block(self, lines: list[str], gap: int) -> None:
        """Finished lines, kept as they are."""
        self.end(gap)
        if lines:
            if self.gap > 1 and self.lines:
                self.lines.append("")
            self.lines.extend(lines)
            self.gap = gap


def _plain(node: Node) -> str:
    """All visible characters below a node, unchanged."""
    out, stack = [], [node]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            out.append(x)
        elif x.tag == "br":
            out.append("\n")
        elif not x.hidden:
            stack.extend(reversed(x.children))
    return "".join(out)


def _table(node: Node) -> tuple[list[str], list[str]]:
    """Caption lines, and rows with their cells padded to the width of their columns.

    Cells of one column set its width.
    """
    cell = lambda x: (" ".join(" ".join(render(x)).split()), x.columns)
    rows, caption, stack = [], [], list(reversed(node.children))
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            if x.strip():  # text that belongs in no cell stands before the table
                caption.append(" ".join(x.split()))
        elif x.hidden:
            continue
        elif x.tag == "tr":
            rows.append([cell(c) for c in x.children if isinstance(c, Node) and not c.hidden])
            caption += [" ".join(c.split()) for c in x.children if isinstance(c, str) and c.strip()]
        elif x.tag in ("thead", "tbody", "tfoot"):
            stack.extend(reversed(x.children))
        elif x.tag in ("td", "th"):
            rows.append([cell(x)])
        else:
            caption += render(x)
    widths = [0] * max((sum(n for _, n in r) for r in rows), default=0)
    for row in rows:
        at = 0
        for text, n in row:
            widths[at] = max(widths[at], len(text) if n == 1 else 0)
            at += n
    lines = []
    for row in rows:
        at, line = 0, []
        for text, n in row:
            line.append(text.ljust(sum(widths[at:at + n]) + 2 * (n - 1)))
            at += n
        lines.append("  ".join(line).rstrip())
    return caption, [line for line in lines if line]


def render(root: Node) -> list[str]:
    """Lines of the visible text below a node."""
    out = _Lines()
    stack: list = list(reversed(root.children))
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            out.add(x)
        elif isinstance(x, int):
            out.end(x)
        elif x.hidden:
            continue
        elif x.tag == "br":
            out.end(0 if out.line else 2)
        elif x.tag == "pre":
            out.block([line.rstrip() for line in _plain(x).strip("\n").split("\n")], 2)
        elif x.tag == "textarea":
            if text := _plain(x).strip("\n").rstrip():
                out.block([line.rstrip() for line in text.split("\n")], 1)
        elif x.tag in APART:
            out.add(" ")
            stack.append(" ")
            stack.extend(reversed(x.children))
        elif x.tag == "mfrac":  # numerator and denominator
            stack.extend(part for c in reversed(x.children) for part in (" ", c))
        elif x.tag == "table":
            caption, rows = _table(x)
            out.block(caption, 2)
            out.block(rows, 1 if caption else 2)
            out.gap = 2
        elif x.tag in ("ul", "ol", "menu"):
            lines, number = [], x.start
            for c in x.children:
                body = [" ".join(c.split())] if isinstance(c, str) else [] if c.hidden else render(c)
                body = [line for line in body if line]
                if not body:
                    continue
                mark = "" if isinstance(c, str) or c.tag != "li" else f"{number}. " if x.tag == "ol" else "- "
                number += bool(mark)
                lines += [(mark if k == 0 else " " * len(mark)) + line for k, line in enumerate(body)]
            out.block(lines, 2)
        else:
            gap = 2 if x.tag in SPACED else 1 if x.tag in PLAIN or "line" in x.flags else 0
            if gap:
                out.end(gap)
                stack.append(gap)
            stack.extend(reversed(x.children))
    out.end()
    return out.lines


def page_text(source: str | None) -> str:
    """Visible text of one page; null and empty pages give an empty text."""
    return "\n".join(render(build_tree(source or ""))).strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id, text`` of every page.

    Null and empty pages, and pages with nothing visible, give an empty text.
    Pages that repeat, and null ids, are returned as often as they come.
    """

    def extract(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [page_text(x) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return pages.select(pages[id_col].cast("long").alias("id"), pages[html_col].cast("string")).mapInArrow(extract, "id long, text string")


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")
