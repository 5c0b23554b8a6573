"""Plain-text layout: text blocks with indentation and list markers, and tables with aligned columns."""

import re
import unicodedata
from itertools import accumulate
from typing import NamedTuple

# These limits cap padding only, keeping output size proportional to input size. Longer text overflows untruncated.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 60
MAX_ALIGNED_WIDTH = 400
MAX_ALIGNED_COLUMNS = 100

_COLUMN_GAP = 2
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")


class TextFlow:
    """Builder for lines of text. Line breaks, indents and list markers are deferred until more text is written."""

    def __init__(self) -> None:
        self.indent = 0
        self.marker = ""
        self._lines: list[str] = []
        self._line: list[str] = []
        self._blank_lines = 0

    def write(self, text: str) -> None:
        """Append text, collapsing consecutive whitespace into a single space."""
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._append(
            text.lstrip(" ") if not self._line or self._line[-1].endswith(" ") else text
        )

    def write_verbatim(self, text: str) -> None:
        first_line, *remaining_lines = text.split("\n")
        self._append(first_line)
        for line in remaining_lines:
            self.break_line()
            self._append(line)

    def break_line(self) -> None:
        self.end_block(0 if self._line else self._blank_lines + 1)

    def end_block(self, blank_lines: int) -> None:
        """Flush the current line. The margins of adjacent blocks collapse to the larger of the two."""
        if self._line:
            self._lines.append("".join(self._line).rstrip(" "))
            self._line = []
        self._blank_lines = max(self._blank_lines, blank_lines)

    def lines(self) -> list[str]:
        self.end_block(0)
        return self._lines

    def _append(self, text: str) -> None:
        if not text:
            return
        if not self._line:
            self._lines += [""] * self._blank_lines if self._lines else []
            self._line.append(self.marker.rjust(min(self.indent, MAX_INDENT)))
            self._blank_lines, self.marker = 0, ""
        self._line.append(text)


class _Cell(NamedTuple):
    first: int
    end: int
    lines: list[str]
    align: str


class TableGrid:
    """Builder for a plain-text table with aligned columns."""

    def __init__(self) -> None:
        self._rows: list[list[_Cell]] = []
        self._taken_until: dict[int, int] = {}

    def add_row(self) -> None:
        self._rows.append([])

    def add_cell(
        self, lines: list[str], colspan: int, rowspan: int, align: str
    ) -> None:
        """Add a cell in the next column that is not occupied by a rowspan from an earlier row."""
        row = self._rows[-1]
        start_col = row[-1].end if row else 0
        while self._taken_until.get(start_col, 0) >= len(self._rows):
            start_col += 1
        end_col = max(start_col + 1, min(start_col + colspan, MAX_ALIGNED_COLUMNS))
        row.append(_Cell(start_col, end_col, lines, align))
        self._taken_until.update(
            dict.fromkeys(
                range(start_col, min(end_col, MAX_ALIGNED_COLUMNS)),
                len(self._rows) + rowspan - 1,
            )
        )

    def lines(self) -> list[str]:
        col_offsets, result = self._edges(), []
        for row in self._rows:
            height = max((len(cell.lines) for cell in row), default=0)
            parts, line_widths = [[] for _ in range(height)], [0] * height
            for cell in row:
                for index, line in enumerate(cell.lines):
                    free_width = max(
                        col_offsets[cell.end]
                        - col_offsets[cell.first]
                        - _COLUMN_GAP
                        - _display_width(line),
                        0,
                    )
                    start = col_offsets[cell.first] + {
                        "right": free_width,
                        "center": free_width // 2,
                    }.get(cell.align, 0)
                    padding = max(
                        start - line_widths[index], _COLUMN_GAP if parts[index] else 0
                    )
                    parts[index] += (" " * padding, line)
                    line_widths[index] += padding + _display_width(line)
            result += ("".join(line).rstrip(" ") for line in parts)
        return result

    def _edges(self) -> list[int]:
        """Return the column boundary offsets. A multi-column cell that needs more room widens its last column."""
        cells = [cell for row in self._rows for cell in row if cell.lines]
        widths = [0] * max((cell.end for cell in cells), default=0)
        for cell in sorted(cells, key=lambda cell: cell.end - cell.first):
            required_width = (
                min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
                + _COLUMN_GAP
            )
            widths[cell.end - 1] += max(
                required_width - sum(widths[cell.first : cell.end]), 0
            )
        return [
            min(offset, MAX_ALIGNED_WIDTH) for offset in accumulate(widths, initial=0)
        ]


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )
