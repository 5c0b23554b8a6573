"""Render web pages as plain text, preserving their layout."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from firstbell.llm.batches import Columns, with_text_columns
from firstbell.llm.html_styles import Styles
from firstbell.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    HtmlTree,
)
from firstbell.llm.text_layout import TextFlow, TableGrid

# Block tags surrounded by blank lines, and the indent width of indented block tags.
_BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTS = {"blockquote": 2, "dd": 2}

_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "flow-root", "grid", "list-item", "table", "table-row"}
)
_ZERO_OPACITY_VALUES = frozenset({"0", "0.0", ".0"})

# These numeric entities are far outside the Unicode range, and Python raises an error when parsing very long integers.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and visible ``text`` extracted from each page's ``html``, without a shuffle.

    Block elements start new lines, and paragraphs, headings, lists and tables are surrounded by blank lines. List
    items are indented after a bullet or number, table cells are padded into columns, and preformatted text is
    preserved. Scripts, comments and content hidden by markup or simple CSS rules are dropped. Navigation and footers
    are visible, so they are kept. Malformed markup is repaired much as in a browser, at any nesting depth.

    A null or empty page yields an empty text and a null title. Each row is rendered independently of its id and of
    other rows.
    """
    return with_text_columns(pages, _render_pages, "title string, text string", "html")


def _render_pages(pages: pa.Array) -> Columns:
    sources = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    titles, texts = zip(
        *(render(source.decode("utf-8-sig", "replace")) for source in sources)
    )
    return {"title": list(titles), "text": list(texts)}


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    tree = HtmlTree(_OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", html))
    flow = TextFlow()
    styles = Styles(tree.style_sheets)
    # Use an explicit stack because page nesting can exceed Python's recursion limit.
    stack = [_render_element(tree.root, {}, _RenderContext(flow))]
    while stack:
        for child, context in stack[-1]:
            style = styles.of(child)
            if (
                style.get("display") != "none"
                and style.get("opacity") not in _ZERO_OPACITY_VALUES
            ):
                stack.append(_render_element(child, style, context))
                break
        else:
            stack.pop()
    return tree.title, "\n".join(flow.lines())


@dataclass
class _ListNumbering:
    """The next item number and the increment for an ordered list. Unordered lists have step 0."""

    number: int
    step: int


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    flow: TextFlow
    grid: TableGrid | None = None
    numbering: _ListNumbering | None = None
    visible: bool = True
    verbatim: bool = False


ChildVisits = Iterator[tuple[Element, _RenderContext]]


def _render_element(
    element: Element, style: dict[str, str], context: _RenderContext
) -> ChildVisits:
    """Render an element, yielding each child element for the caller to render."""
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(verbatim=style["white-space"].startswith("pre"))

    if element.tag == "br":
        context.flow.break_line()
    elif element.tag == "tr":
        context.grid.add_row()
    elif element.tag in CELL_TAGS:
        return _render_cell(element, style, context)
    elif element.tag == "table":
        return _render_table(element, context)
    elif style.get("display") in _BLOCK_DISPLAYS:
        return _block(element, context)
    return _render_children(element, context)


def _render_children(element: Element, context: _RenderContext) -> ChildVisits:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = _child_elements(element, "summary")[:1]
    for index, child in enumerate(children):
        if not isinstance(child, str):
            yield child, context
        elif not context.visible:
            context.flow.write(" ")
        elif context.verbatim:
            context.flow.write_verbatim(
                child.removeprefix("\n")
                if (element.tag, index) == ("pre", 0)
                else child
            )
        else:
            context.flow.write(child)


def _block(element: Element, context: _RenderContext) -> ChildVisits:
    flow, tag = context.flow, element.tag
    margin = int(
        tag in _BLANK_LINE_TAGS and not (tag in LIST_TAGS and context.numbering)
    )
    marker = _next_list_marker(element, context.numbering) if tag == "li" else ""
    indent = len(marker) + _INDENTS.get(tag, 0)
    if tag in LIST_TAGS:
        context = context._replace(numbering=_get_list_numbering(element))

    flow.end_block(margin)
    flow.indent += indent
    flow.marker += marker
    yield from _render_children(element, context)
    flow.marker = flow.marker.removesuffix(marker)
    flow.indent -= indent
    flow.end_block(margin)


def _get_list_numbering(element: Element) -> _ListNumbering:
    if element.tag != "ol":
        return _ListNumbering(0, 0)
    if "reversed" in element.attributes:
        return _ListNumbering(
            _get_int_attribute(element, "start", len(_child_elements(element, "li"))),
            -1,
        )
    return _ListNumbering(_get_int_attribute(element, "start", 1), 1)


def _next_list_marker(item: Element, numbering: _ListNumbering | None) -> str:
    if not numbering or not numbering.step:
        return "* "
    number = _get_int_attribute(item, "value", numbering.number)
    numbering.number = number + numbering.step
    return f"{number}. "


def _render_table(element: Element, context: _RenderContext) -> ChildVisits:
    """Render a table. The caption and any text outside cells are written directly to the flow, before the rows."""
    flow, grid = context.flow, TableGrid()
    flow.end_block(1)
    yield from _render_children(element, context._replace(grid=grid))
    flow.end_block(0)
    flow.write_verbatim("\n".join(grid.lines()))
    flow.end_block(1)


def _render_cell(
    element: Element, style: dict[str, str], context: _RenderContext
) -> ChildVisits:
    flow = TextFlow()
    yield from _render_children(element, context._replace(flow=flow, numbering=None))
    align = style.get("text-align") or element.attributes.get("align", "").lower()
    context.grid.add_cell(
        flow.lines(),
        _get_int_attribute(element, "colspan", 1),
        _get_int_attribute(element, "rowspan", 1),
        align,
    )


def _child_elements(element: Element, tag: str) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.tag == tag
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
