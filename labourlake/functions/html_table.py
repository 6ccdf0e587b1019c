"""Extract the results table of a captured listing page.

The registry renders its results as an HTML table. A page is parsed with the
standard library's tokenizer and a small tree builder that closes ``<td>``
and ``<tr>`` implicitly, as browsers and lxml do. Only what the record
extraction needs is kept: every table in document order with its class
tokens, every ``<tr>`` inside each table (nested tables included), every
``<td>`` inside each row at any depth, each cell's text and the ``href`` of
the first anchor inside each cell.

Text follows the registry scraper's rule: every text node is stripped of
surrounding white space (Unicode, so a no-break space from ``&nbsp;`` goes
too) and the pieces are joined with no separator, so ``A <br> B`` is ``AB``.
Comments, scripts and styles give no text.

:func:`parse_listing` is plain Python on one page; :func:`listing_udf` wraps
it as an Arrow-batched column function so Spark parses pages in parallel,
one value per page.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

from labourlake.functions.parts import value_udf
from labourlake.schemas import LISTING

# Elements that never have content, so they are never pushed on the stack.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr basefont frame keygen".split()
)
# Elements whose text is not readable text.
HIDDEN_TEXT = frozenset(["script", "style"])
CELL_TAGS = frozenset(["td", "th"])


class _Table:
    __slots__ = ("classes", "rows")

    def __init__(self, classes):
        self.classes = classes
        self.rows = []


class _Row:
    __slots__ = ("cells",)

    def __init__(self):
        self.cells = []


class _Cell:
    __slots__ = ("parts", "link", "seen_anchor")

    def __init__(self):
        self.parts = []
        self.link = None
        self.seen_anchor = False


class _ListingBuilder(HTMLParser):
    """Tokenizes a page and records tables, rows, cells, texts and first links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = []  # (tag, node or None)
        self.tables = []
        self.pending = []
        self.hidden = 0

    # -- text -----------------------------------------------------------
    def _flush(self):
        if not self.pending:
            return
        text = "".join(self.pending).strip()
        self.pending.clear()
        if text:
            for tag, node in self.stack:
                if tag == "td":
                    node.parts.append(text)

    def handle_data(self, data):
        if not self.hidden:
            self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    # -- structure ------------------------------------------------------
    def _find_open(self, names, stop):
        """Index of the innermost open element in ``names``, not crossing ``stop``."""
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag in names:
                return i
            if tag in stop:
                return -1
        return -1

    def _pop_to(self, index):
        while len(self.stack) > index:
            tag, _ = self.stack.pop()
            if tag in HIDDEN_TEXT:
                self.hidden -= 1

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag == "tr":
            i = self._find_open(("tr",), ("table",))
            if i >= 0:
                self._pop_to(i)
            row = _Row()
            for open_tag, node in self.stack:
                if open_tag == "table":
                    node.rows.append(row)
            self.stack.append(("tr", row))
        elif tag in CELL_TAGS:
            i = self._find_open(CELL_TAGS, ("tr", "table"))
            if i >= 0:
                self._pop_to(i)
            if tag == "td":
                cell = _Cell()
                for open_tag, node in self.stack:
                    if open_tag == "tr":
                        node.cells.append(cell)
                self.stack.append(("td", cell))
            else:
                self.stack.append(("th", None))
        elif tag == "table":
            classes = ()
            for name, value in attrs:
                if name == "class" and value:
                    classes = tuple(value.split())
                    break
            table = _Table(classes)
            self.tables.append(table)
            self.stack.append(("table", table))
        elif tag == "a":
            href = None
            for name, value in attrs:
                if name == "href":
                    href = "" if value is None else value
                    break
            for open_tag, node in self.stack:
                if open_tag == "td" and not node.seen_anchor:
                    node.seen_anchor = True
                    node.link = href
            self.stack.append(("a", None))
        elif tag in VOID_ELEMENTS:
            return
        else:
            if tag in HIDDEN_TEXT:
                self.hidden += 1
            self.stack.append((tag, None))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        if tag in VOID_ELEMENTS:
            return
        stop = () if tag == "table" else ("table",)
        i = self._find_open((tag,), stop)
        if i >= 0:
            self._pop_to(i)

    def close(self):
        super().close()
        self._flush()


def parse_listing(html: str | None, css_class: str = "table-striped") -> dict:
    """Parse one listing page into its chosen results table.

    The chosen table is the first ``<table>`` whose class tokens include
    ``css_class`` (a matching table wins even when empty), else the first
    table of any kind, else none. ``matched_by`` says which: ``class``,
    ``first``, ``none``, or ``failed`` for a missing page. ``rows`` lists
    every ``<tr>`` of the chosen table in document order (the header row
    included, at position 0) with its ``<td>`` texts and the first link of
    its first cell.
    """
    if html is None:
        return {"matched_by": "failed", "n_tr": 0, "rows": []}
    builder = _ListingBuilder()
    builder.feed(html)
    builder.close()
    chosen = None
    matched_by = "none"
    for table in builder.tables:
        if css_class in table.classes:
            chosen, matched_by = table, "class"
            break
    if chosen is None and builder.tables:
        chosen, matched_by = builder.tables[0], "first"
    rows = []
    if chosen is not None:
        for row in chosen.rows:
            cells = row.cells
            rows.append(
                {
                    "n_cells": len(cells),
                    "cells": ["".join(c.parts) for c in cells],
                    "link": cells[0].link if cells else None,
                }
            )
    return {"matched_by": matched_by, "n_tr": len(rows), "rows": rows}


_ARROW_LISTING = pa.struct(
    [
        ("matched_by", pa.string()),
        ("n_tr", pa.int32()),
        (
            "rows",
            pa.list_(
                pa.struct([("n_cells", pa.int32()), ("cells", pa.list_(pa.string())), ("link", pa.string())])
            ),
        ),
    ]
)


def listing_udf(css_class: str = "table-striped"):
    """An Arrow-batched column function: html string -> parsed listing struct."""
    return value_udf(lambda html: parse_listing(html, css_class), LISTING, _ARROW_LISTING)


def parse_listing_column(html: Column, css_class: str = "table-striped") -> Column:
    """Column expression that parses each page's html."""
    return listing_udf(css_class)(html)


# Executors may not have this package on their path; ship the parser by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
