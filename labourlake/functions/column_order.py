"""Bring the columns of a results table back into the registry's usual order.

The records take their fields from fixed places in a row. When the site changes
the order of its columns, the heads move with them, so the first row of the table
tells where each column went. Cells are moved as pieces of the page's source,
before it is parsed: links, nested tables and unclosed tags stay as they were.
"""

from __future__ import annotations

import sys
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.types import StringType

from labourlake.functions.html_table import CELL_TAGS, _ListingBuilder
from labourlake.functions.parts import value_udf

# The heads of the results table in the order that the records rely on.
HEADS = ["Id", "-", "Registro", "Assinatura", "Início", "Fim", "Partes"]


class _Layout(_ListingBuilder):
    """Also records where each row's own cells begin, where the row ends and what its cells say."""

    def __init__(self, html: str):
        super().__init__()
        self.line_starts = [0, *accumulate(len(line) + 1 for line in html.split("\n"))]
        self.cells = {}  # row -> the places where its own cells begin
        self.ends = {}
        self.texts = {}
        self.owners = {}  # row -> its table
        self.feed(html)
        self.close()
        for row in self.cells:
            self.ends.setdefault(row, len(html))

    def _place(self) -> int:
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def _innermost(self, tag: str):
        i = self._find_open((tag,), ())
        return self.stack[i][1] if i >= 0 else None

    def _flush(self):
        text = "".join(self.pending).strip()
        i = self._find_open(CELL_TAGS, ())
        if text and i >= 0:
            row = next((node for tag, node in reversed(self.stack[:i]) if tag == "tr"), None)
            if self.texts.get(row):
                self.texts[row][-1] += text
        super()._flush()

    def _pop_to(self, index):
        for tag, node in self.stack[index:]:
            if tag == "tr":
                self.ends[node] = self._place()
        super()._pop_to(index)

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        if tag == "tr":
            row = self.stack[-1][1]
            self.owners[row] = self._innermost("table")
            self.cells[row], self.texts[row] = [], []
        elif tag in CELL_TAGS and self._find_open(("tr",), ("table",)) >= 0:
            row = self._innermost("tr")
            self.cells[row].append(self._place())
            self.texts[row].append("")


def move_cells(html: str, css_class: str, order_of) -> str:
    """The page with the cells of its results table in another order.

    ``order_of`` takes the texts of the first row's cells and returns, for each
    new place, the old place of its cell, or None to leave the page as it is.
    Only rows with that many cells of their own change; a nested table moves with the
    cell around it.
    """
    layout = _Layout(html)
    table = next((t for t in layout.tables if css_class in t.classes), layout.tables[0] if layout.tables else None)
    order = order_of(layout.texts[table.rows[0]]) if table and table.rows else None
    if order is None:
        return html
    pieces, done = [], 0
    for row in table.rows:
        starts = layout.cells[row]
        if layout.owners[row] is table and len(starts) == len(order):
            bounds = [*starts, layout.ends[row]]
            pieces.append(html[done : starts[0]])
            pieces += [html[bounds[i] : bounds[i + 1]] for i in order]
            done = bounds[-1]
    return "".join(pieces) + html[done:]


def usual_order(heads: list[str]) -> list[int] | None:
    """Where each usual column stands now; None if the heads are others or in order."""
    return [heads.index(head) for head in HEADS] if heads != HEADS and sorted(heads) == sorted(HEADS) else None


def usual_columns(html: Column, css_class: str) -> Column:
    """Column expression: each page with its table's columns in the usual order."""
    restored = value_udf(lambda page: page and move_cells(page, css_class, usual_order), StringType(), pa.string())
    return restored(html)


# Executors may not have this package on their path; ship the helpers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
