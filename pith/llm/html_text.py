"""Extract visible text from HTML pages, preserving the rendered layout."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pith.llm.corpus import sanitize_text
from pith.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_html,
    tag_set,
)
from pith.llm.words import map_texts

# Tag categories based on default browser style sheets.
_NON_RENDERED_TAGS = tag_set(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template "
    "title video"
)
_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | tag_set("blockquote dl figure hr listing p pre table")
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | tag_set("caption option textarea tr")
_PREFORMATTED_TAGS = tag_set("listing pre textarea")

_INDENT = "  "
_CELL_GAP = 2
# Wider cells shift the rest of their own line instead of adding padding to all other rows.
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMN_SPAN = 100

_WHITE_SPACE = re.compile(r"[ \t\n\f\r]+")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(r"(?<![\w-])(display|visibility|white-space)\s*:\s*([\w-]+)")


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with its visible ``text``, in one scan without a shuffle.

    Each row is rendered independently and in full, even if malformed. Null HTML yields an empty
    string. Other columns are preserved, except that an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text", map_texts(sanitize_text("html"), _render_batch, "string")
    ).drop("html")


def render_html(html: str) -> str:
    """Return the visible text of one HTML page.

    Paragraph-like blocks are separated by a blank line and other blocks by a line break. List items
    get a marker and a hanging indent, and table cells are padded into columns. Elements are skipped
    if browsers don't render them, or if they are hidden by an attribute, an inline style or a CSS
    rule with a single tag, class or id selector.
    """
    body, styles = parse_html(html)
    return "\n".join(_Renderer(styles).lines(body, _Style()))


def _render_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(render_html, pages.to_pylist()), pa.string())


class _Style(NamedTuple):
    display: str = "block"
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _TextFlow:
    """Line buffer that collapses whitespace and blank lines between blocks."""

    def __init__(self):
        self._lines = []
        self._current = []
        self._blank_due = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._current.append(line)
                self.end_line()
        else:
            text = _WHITE_SPACE.sub(" ", text)
            if not self._current or self._current[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._current.append(text)

    def end_line(self) -> None:
        self.add_lines(
            ["".join(self._current).replace("\xa0", " ").replace("\xad", "")]
        )
        self._current = []

    def end_block(self, needs_blank_line: bool) -> None:
        if self._current:
            self.end_line()
        self._blank_due |= needs_blank_line

    def add_lines(self, lines: list[str]) -> None:
        for line in map(str.rstrip, lines):
            if self._blank_due and line and self._lines and self._lines[-1]:
                self._lines.append("")
            if line or self._lines:
                self._lines.append(line)
            self._blank_due = False

    def finish(self) -> list[str]:
        self.end_block(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _Renderer:
    def __init__(self, styles: str):
        self._rules = _parse_style_rules(styles)

    def lines(self, element: Element, style: _Style) -> list[str]:
        """Render an element's content in a separate text flow and return its lines."""
        flow = _TextFlow()
        self._content(element, style, flow)
        return flow.finish()

    def _style(self, element: Element, parent_style: _Style) -> _Style:
        tag, attributes = element.tag, element.attributes
        declarations = {}
        if self._rules:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            for selector in (tag, *classes, f"#{attributes.get('id', '')}"):
                declarations |= self._rules.get(selector, {})
        if "style" in attributes:
            declarations |= _parse_declarations(attributes["style"])
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = (
            "none" if is_hidden else "block" if tag in _LINE_BREAK_TAGS else "inline"
        )
        visibility = declarations.get("visibility")
        white_space = (
            "pre"
            if parent_style.preformatted or tag in _PREFORMATTED_TAGS
            else "normal"
        )
        return _Style(
            (
                "none"
                if tag in _NON_RENDERED_TAGS
                else declarations.get("display", display)
            ),
            visibility == "visible"
            or (parent_style.visible and visibility not in ("collapse", "hidden")),
            declarations.get("white-space", white_space).startswith("pre"),
            parent_style.in_list or tag == "li",
        )

    def _shown(
        self, element: Element, style: _Style
    ) -> Iterator[tuple[Element | str, _Style]]:
        """Yield the children that participate in layout, with their computed styles."""
        is_collapsed = element.tag == "details" and "open" not in element.attributes
        for child in element.children:
            if isinstance(child, str):
                if style.visible and not is_collapsed:
                    yield child, style
            elif not is_collapsed or child.tag == "summary":
                if (child_style := self._style(child, style)).display != "none":
                    yield child, child_style

    def _content(self, element: Element, style: _Style, flow: _TextFlow) -> None:
        item_number = (
            _parse_int_attribute(element, "start", 1) if element.tag == "ol" else None
        )
        for child, child_style in self._shown(element, style):
            marker = "- "
            if (
                item_number is not None
                and isinstance(child, Element)
                and child.tag == "li"
            ):
                item_number = _parse_int_attribute(child, "value", item_number)
                marker = f"{item_number}. "
                item_number = item_number + 1
            self._node(child, child_style, flow, marker)

    def _node(
        self, node: Element | str, style: _Style, flow: _TextFlow, marker: str = "- "
    ) -> None:
        if isinstance(node, str):
            flow.write(node, style.preformatted)
        elif node.tag == "br":
            flow.end_line()
        elif style.display.startswith(("inline", "contents")) and node.tag != "table":
            self._content(node, style, flow)
        else:
            needs_blank_line = node.tag in _BLANK_LINE_TAGS and not (
                node.tag in LISTS and style.in_list
            )
            flow.end_block(needs_blank_line)
            if node.tag == "table":
                rows = list(self._rows(node, style, flow))
                flow.end_block(False)
                flow.add_lines(_format_table(_assign_cell_columns(rows)))
            elif node.tag in ("blockquote", "dd", "li"):
                prefix = marker if node.tag == "li" else _INDENT
                for line in self.lines(node, style):
                    flow.add_lines([prefix + line])
                    prefix = " " * len(prefix)
            else:
                self._content(node, style, flow)
            flow.end_block(needs_blank_line)

    def _rows(self, element: Element, style: _Style, flow: _TextFlow) -> Iterator[list]:
        """Yield rows of (cell, lines) pairs. Captions and non-cell content render before the table."""
        cells = []
        for child, child_style in self._shown(element, style):
            tag = getattr(child, "tag", None)
            if tag in CELLS:
                cells.append((child, self.lines(child, child_style)))
            elif tag == "tr" or tag in ROW_GROUPS:
                yield from self._rows(child, child_style, flow)
            else:
                self._node(child, child_style, flow)
        if cells or element.tag == "tr":
            yield cells


def _assign_cell_columns(
    rows: list[list[tuple[Element, list[str]]]],
) -> list[list[_Cell]]:
    """Assign each cell to the first free column, accounting for colspan and rowspan."""
    next_free_row, grid = {}, []
    for row_idx, row in enumerate(rows):
        column, cells = 0, []
        for element, lines in row:
            while next_free_row.get(column, 0) > row_idx:
                column += 1
            span = min(
                max(_parse_int_attribute(element, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            end_row = row_idx + _parse_int_attribute(element, "rowspan", 1)
            next_free_row |= dict.fromkeys(range(column, column + span), end_row)
            cells.append(_Cell(column, span, lines))
            column += span
        grid.append(cells)
    return grid


def _format_table(grid: list[list[_Cell]]) -> list[str]:
    cells = sorted(
        (cell for row in grid for cell in row if cell.lines), key=lambda cell: cell.span
    )
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, lines in cells:
        required_width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _CELL_GAP
        )
        widths[column + span - 1] += max(
            required_width - sum(widths[column : column + span]), 0
        )
    offsets = [0, *accumulate(widths)]
    table_lines = []
    for row in grid:
        row_lines = [""] * max((len(cell.lines) for cell in row), default=0)
        for column, _, lines in row:
            for i, line in enumerate(lines):
                padding = max(
                    offsets[column] - _display_width(row_lines[i]),
                    _CELL_GAP if row_lines[i] else 0,
                )
                row_lines[i] += " " * padding + line
        table_lines += row_lines
    return table_lines


def _display_width(text: str) -> int:
    """Return the width in display columns, counting combining marks as 0 and wide characters as 2."""
    if text.isascii():
        return len(text)
    base_characters = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_characters
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _parse_declarations(css: str) -> dict[str, str]:
    return dict(_DECLARATION.findall(css.lower()))


def _parse_style_rules(css: str) -> dict[str, dict[str, str]]:
    """Return layout properties by selector, ignoring rules nested in blocks such as ``@media``."""
    rules, open_blocks = {}, []
    tokens = re.split(r"([{}])", _CSS_COMMENT.sub("", css))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            open_blocks.append(text.rpartition(";")[2])
        elif open_blocks:
            selectors = open_blocks.pop()
            if not open_blocks and (declarations := _parse_declarations(text)):
                for selector in map(str.strip, selectors.split(",")):
                    rules[selector] = rules.get(selector, {}) | declarations
    return rules
