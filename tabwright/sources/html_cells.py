"""Every HTML table cell of every page, as one cell table.

Pages are parsed on the executors by a small tag scanner that only tracks
tables, rows and cells, one page at a time; the result is a plain DataFrame that
Spark joins, pivots and aggregates like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tabwright._shipping import ship_by_value
from tabwright.runtime import spread_for_python

TABLE_SCHEMA = "page_id long, table_idx int, cells array<struct<row_idx: int, col_idx: int, value: string>>"
# A task holds about so many parsed cells before it hands them on.
_CELLS_AT_ONCE = 20_000


# One markup token: a comment, a declaration or processing instruction, or a
# start or end tag with its attributes (quoted values may hold '>').
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\t\n\r\f />]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S)
_SPANS = {kind: re.compile(r"""(?:^|[\s/])%s\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""" % kind, re.I)
          for kind in ("colspan", "rowspan")}
# HTML's limits: a wider or taller cell counts as one of this size.
_MOST = {"colspan": 1000, "rowspan": 65534}
# Parts of a table that no cell reaches out of.
_ROW_GROUPS = ("thead", "tbody", "tfoot")
# Elements whose content is raw text, never markup.
_RAW_TEXT = ("script", "style")
_RAW_END = {tag: re.compile(r"</%s\s*>" % tag, re.I) for tag in _RAW_TEXT}


def _span(attrs: str, kind: str) -> int:
    """A span from a tag's attribute text; 1 when absent or not a positive number.

    A row span of 0 reaches to the end of the row group.
    """
    m = _SPANS[kind].search(attrs)
    if not m:
        return 1
    v = next(g for g in m.groups() if g is not None)
    try:
        span = int(html.unescape(v).strip())
    except ValueError:
        return 1
    if span == 0 and kind == "rowspan":
        return _MOST[kind]
    return min(max(1, span), _MOST[kind])


def parse_cells(page: str) -> list[tuple[int, int, int, str | None]]:
    """Cells (table_idx, row_idx, col_idx, value) of all tables of one page, in document order.

    Tables are numbered in the order they open, nested ones included; a cell
    before the first ``tr`` is in row 0. Positions expand ``colspan`` and ``rowspan``:
    a cell fills all that it covers, and later cells of a row move past those
    that reach down into it;
    text of nested tags is joined without separators; entities are decoded;
    surrounding white space (including no-break space) is trimmed and an
    empty cell is null. Unclosed cells, rows and tables end with the page.
    """
    cells: list[tuple[int, int, int, str | None]] = []
    # Open tables, innermost last: [table_idx, row_idx, col_idx, open cell, held].
    # An open cell is [column span, text pieces, row span]; ``held`` maps a column to
    # the last row and the value of the cell that reaches down in it.
    stack: list[list] = []
    tables = 0

    def close_cell() -> None:
        if not stack:
            return
        t = stack[-1]
        cell = t[3]
        if cell is None:
            return
        text = "".join(cell[1])
        if "&" in text:
            text = html.unescape(text)
        text = text.strip()
        value = text if text else None
        for _ in range(cell[0]):
            pass_held(t)
            cells.append((t[0], t[1], t[2], value))
            if cell[2] > 1:
                t[4][t[2]] = (t[1] + cell[2] - 1, value)
            t[2] += 1
        t[3] = None

    def pass_held(t: list) -> None:
        while t[2] in t[4] and t[4][t[2]][0] >= t[1]:
            cells.append((t[0], t[1], t[2], t[4][t[2]][1]))
            t[2] += 1

    def end_row(t: list) -> None:
        """Fill what cells from above cover behind the row's own cells."""
        close_cell()
        for column in sorted(c for c, (last, _) in t[4].items() if c >= t[2] and last >= t[1]):
            cells.append((t[0], t[1], column, t[4][column][1]))
            t[2] = column + 1

    pos, n = 0, len(page)
    while pos < n:
        m = _TOKEN.search(page, pos)
        end = m.start() if m else n
        if end > pos and stack and stack[-1][3] is not None:
            stack[-1][3][1].append(page[pos:end])
        if not m:
            break
        pos = m.end()
        name = m.group(2)
        if name is None:
            continue
        tag = name.lower()
        if m.group(1):
            if stack and tag in ("td", "th", "tr"):
                close_cell()
            elif stack and tag == "table":
                end_row(stack[-1])
                stack.pop()
            elif stack and tag in _ROW_GROUPS:
                end_row(stack[-1])
                stack[-1][4].clear()
            continue
        if tag in _RAW_TEXT:
            close = _RAW_END[tag].search(page, pos)
            raw_end = close.start() if close else n
            if stack and stack[-1][3] is not None:
                stack[-1][3][1].append(page[pos:raw_end])
            pos = close.end() if close else n
            continue
        if tag == "table":
            stack.append([tables, -1, 0, None, {}])
            tables += 1
        elif not stack:
            continue
        elif tag in _ROW_GROUPS:
            end_row(stack[-1])
            stack[-1][4].clear()
        elif tag == "tr":
            t = stack[-1]
            end_row(t)
            t[1] += 1
            t[2] = 0
        elif tag in ("td", "th"):
            close_cell()
            t = stack[-1]
            if t[1] < 0:
                t[1] = 0
            t[3] = [_span(m.group(3), "colspan"), [], _span(m.group(3), "rowspan")]
    while stack:
        end_row(stack[-1])
        stack.pop()
    return cells


def _tables_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tables of the pages, handed on every ``_CELLS_AT_ONCE`` cells."""
    for batch in batches:
        tables, starts, cells = [], [], []
        for page_id, page in zip(*batch.columns):
            if not page.is_valid:
                continue
            # Cells of a nested table stand among those of the table around it.
            found: dict[int, list] = {}
            for table, *cell in parse_cells(page.as_py()):
                found.setdefault(table, []).append(cell)
            for table in sorted(found):
                tables.append((page_id.as_py(), table))
                starts.append(len(cells))
                cells += found[table]
            if len(cells) >= _CELLS_AT_ONCE:
                yield _table_batch(tables, starts, cells)
                tables, starts, cells = [], [], []
        if tables:
            yield _table_batch(tables, starts, cells)


def _table_batch(tables: list, starts: list[int], cells: list) -> pa.RecordBatch:
    page_ids, numbers = zip(*tables)
    row, column, value = zip(*cells)
    packed = pa.StructArray.from_arrays(
        [pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(value, pa.string())],
        ["row_idx", "col_idx", "value"])
    return pa.RecordBatch.from_arrays(
        [pa.array(page_ids, pa.int64()), pa.array(numbers, pa.int32()),
         pa.ListArray.from_arrays(pa.array([*starts, len(cells)], pa.int32()), packed)],
        ["page_id", "table_idx", "cells"])


def html_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row (page_id, table_idx, cells) per table of every page, its cells in one array.

    Steps that work within a table take it whole from here, without bringing its cells
    together again.  Tables without cells and pages without tables give no rows; each page
    is parsed where it lies unless the scan is narrower than the cluster.
    """
    src = pages.select(pages[id_col].cast("long").alias("page_id"), pages[html_col].alias("html"))
    return spread_for_python(src, "page_id").mapInArrow(_tables_of_batches, TABLE_SCHEMA)


def html_table_cells(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Cell table (page_id, table_idx, row_idx, col_idx, value) of every page's tables."""
    return html_tables(pages, id_col, html_col).select("page_id", "table_idx", F.inline("cells"))


ship_by_value(__name__)
