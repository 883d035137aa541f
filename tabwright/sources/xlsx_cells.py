"""Cells of one named worksheet from a column of XLSX workbook files.

A workbook is a zip of XML parts; it is read on the executors with the
standard library (``zipfile`` and ``xml.etree``), one Arrow batch of files
at a time.  Shared and inline strings, numbers, booleans, sparse cells and
cached formula results are covered.  Files that cannot be opened, or lack
the sheet, give one status row each instead of cells.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from tabwright._shipping import ship_by_value

SHEET_CELL_SCHEMA = ("book_id long, file_name string, reason string, "
                     "row_number long, col_idx int, value string")

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d+)$")

CANNOT_OPEN = "cannot be opened"
NO_SHEET = "sheet not found"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """Concatenated text of all <t> elements under ``el`` (plain or rich runs)."""
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def read_sheet(content: bytes, sheet: str) -> tuple[str | None, list[tuple[int, int, str | None]]]:
    """(reason, cells) for one workbook; cells are (row_number, col_idx, text)."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    except Exception:
        return CANNOT_OPEN, []
    rid = None
    for s in book.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{_REL}id")
            break
    if rid is None:
        return NO_SHEET, []
    target = None
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target")
    if target is None:
        return CANNOT_OPEN, []
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    try:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{_MAIN}si")]
        return None, _cells(ElementTree.fromstring(zf.read(path)), shared)
    except Exception:
        return CANNOT_OPEN, []


def _cells(ws: ElementTree.Element, shared: list[str]) -> list[tuple[int, int, str | None]]:
    """(row, column, value) of every cell of a sheet."""
    cells = []
    for row_pos, row in enumerate(ws.iter(f"{_MAIN}row"), start=1):
        rnum = int(row.get("r") or row_pos)
        next_col = 0
        for c in row.iter(f"{_MAIN}c"):
            m = _REF.match(c.get("r") or "")
            col = _col_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "inlineStr":
                is_ = c.find(f"{_MAIN}is")
                val = _text(is_) if is_ is not None else None
            elif kind == "s":
                val = shared[int(v.text)] if v is not None and v.text is not None else None
            elif kind == "b":
                val = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
            else:
                val = v.text if v is not None else None
            cells.append((rnum, col, val if val != "" else None))
    return cells


def _batches(sheet: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for bid, name, content in zip(pdf["book_id"], pdf["file_name"], pdf["content"]):
                reason, cells = read_sheet(bytes(content) if content is not None else b"", sheet)
                if reason is not None:
                    rows.append((bid, name, reason, None, None, None))
                else:
                    rows.extend((bid, name, None, r, c, v) for r, c, v in cells)
            out = pd.DataFrame(rows, columns=["book_id", "file_name", "reason", "row_number",
                                              "col_idx", "value"])
            yield out.astype({"book_id": "int64", "row_number": "Int64", "col_idx": "Int32"})
    return run


def sheet_cells(workbooks: DataFrame, sheet: str) -> DataFrame:
    """(book_id, file_name, reason, row_number, col_idx, value) for one sheet name.

    The sheet name is matched exactly (case-sensitive).  Rows with a
    non-null ``reason`` mark files that cannot be opened or lack the sheet.
    """
    src = workbooks.select("book_id", "file_name", "content")
    return src.mapInPandas(_batches(sheet), SHEET_CELL_SCHEMA)


ship_by_value(__name__)
