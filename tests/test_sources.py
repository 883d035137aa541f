"""Sources: CSV folders with quarantine, HTML table cells, XLSX sheets."""

import io
import os
import re
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F
import pytest

from tabwright.plans.factsheet import (build_ingest, build_ingest_quarantine, build_transpose, fact_sheet_transpose_query,
                                       typed_body_rows)
from tabwright.plans.workbooks import build_duplicate_files, build_varlist, build_varlist_quarantine
from tabwright.runtime import scratch_path
from tabwright.schemas import PEPPERS_REQUIRED, PEPPERS_SCHEMA
from tabwright.sources.csv_ingest import ingest_csv_folder, number_lines, read_csv_folder, read_ingested, text_lines
from tabwright.sources.html_cells import _tables_of_batches, html_table_cells, parse_cells

# Made-up pepper files for the test, with deliberately broken lines.
GOOD = ('pepper_id,name,species,origin,min_shu,max_shu\n'
        '1,"Jalapeño, ""red""",Capsicum annuum,Coast,2000,9000\n'
        '2, Padded ,,Coast,,\n'
        '2, Padded ,,Coast,,\n')
BAD = ('pepper_id,name,species,origin,min_shu,max_shu\n'
       '3,Ghost,Capsicum chinense,Hills,1000,2000\n'
       ',NoId,x,y,1,2\n'
       '4,TooFew,x\n'
       '5,Text,x,y,lots,2\n'
       '6,Last,x,y,1,2\n')


def _write(folder, name, text):
    folder = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_folder_quarantines_bad_lines(spark):
    folder = scratch_path(spark, "csv")
    _write(folder, "a.csv", GOOD)
    _write(os.path.join(folder, "sub"), "b.csv", BAD)
    rows, bad = read_csv_folder(spark, folder, PEPPERS_SCHEMA, PEPPERS_REQUIRED)
    got = sorted(map(tuple, rows.collect()), key=lambda r: r[0])
    assert got == [(1, 'Jalapeño, "red"', "Capsicum annuum", "Coast", 2000, 9000),
                   (2, " Padded ", None, "Coast", None, None),
                   (2, " Padded ", None, "Coast", None, None),
                   (3, "Ghost", "Capsicum chinense", "Hills", 1000, 2000),
                   (6, "Last", "x", "y", 1, 2)]
    q = {(os.path.basename(r.file_name), r.line_number): r.reason for r in bad.collect()}
    assert set(q) == {("b.csv", 3), ("b.csv", 4), ("b.csv", 5)}
    assert q[("b.csv", 3)] == "missing pepper_id"
    assert q[("b.csv", 4)].startswith("field count")
    assert "min_shu" in q[("b.csv", 5)]


def test_lines_are_numbered_where_they_are_read(spark):
    folder = scratch_path(spark, "numbered-csv")
    spark.range(0, 3000, 1, 3).write.csv(folder)
    lines = text_lines(spark, folder)
    before = {s: spark.conf.get(s, None) for s in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.files.maxPartitionBytes")}
    try:
        # However large the table of file splits is taken for, and with files in several splits.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        numbered = number_lines(lines)
        got = numbered.withColumn("task", F.spark_partition_id()).collect()
        assert numbered.rdd.getNumPartitions() == lines.rdd.getNumPartitions() > 3
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len({r.task for r in got}) > 3
    assert sorted((int(r.value) % 1000 + 1, r.line_number) for r in got) == [(n, n) for n in range(1, 1001) for _ in range(3)]


def test_csv_ingest_resumes_without_reloading(spark):
    folder = scratch_path(spark, "csv-stream")
    out = scratch_path(spark, "csv-out")
    _write(folder, "a.csv", GOOD)
    args = (spark, folder, PEPPERS_SCHEMA, PEPPERS_REQUIRED, os.path.join(out, "t"),
            os.path.join(out, "q"), os.path.join(out, "ck"))
    ingest_csv_folder(*args)
    ingest_csv_folder(*args)
    assert read_ingested(spark, os.path.join(out, "t"), PEPPERS_SCHEMA).count() == 3
    _write(folder, "b.csv", BAD)
    ingest_csv_folder(*args)
    assert read_ingested(spark, os.path.join(out, "t"), PEPPERS_SCHEMA).count() == 5
    assert spark.read.parquet(os.path.join(out, "q")).count() == 3


PAGE = """<html><body><TABLE>
<tr><th>&nbsp;</th><th><b>Ab</b></th><th>Cd</th></tr>
<tr><TD>Mass (10<sup>24</sup>kg)</TD><td>1,234*</td><td>Unknown*</td></tr>
<tr><td>Ring System?</td><td colspan="2">Yes</td></tr>
<tr><td>Number of Moons</td><td>2.5</td><td> 3 </td></tr>
<tr><td>Surface Pressure (bars)</td><td>&minus;1</td><td>Unknown origin</td></tr>
<tr><th>&nbsp;</th><th>Ab</th><th>Cd</th></tr>
</TABLE><table></table><table><tr><td>x &amp; y</td></tr></table></body></html>"""


def test_parse_cells_spans_entities_and_blanks():
    cells = parse_cells(PAGE)
    assert (0, 0, 0, None) in cells
    assert (0, 1, 0, "Mass (1024kg)") in cells
    assert (0, 2, 1, "Yes") in cells and (0, 2, 2, "Yes") in cells
    assert (0, 4, 1, "−1") in cells
    assert (2, 0, 0, "x & y") in cells
    assert parse_cells("<p>no tables</p>") == []


def table_grid(rows):
    cells = parse_cells(f"<table>{rows}</table>")
    assert len({c[:3] for c in cells}) == len(cells)
    height = 1 + max(c[1] for c in cells)
    return ["".join(c[3] or "." for c in sorted(cells, key=lambda c: c[2]) if c[1] == r) for r in range(height)]


@pytest.mark.parametrize("rows,want", [
    ("<tr><td rowspan=2>a<td>b<tr><td>c", ["ab", "ac"]),
    ("<tr><td>a<td ROWSPAN='3'>b<td>c<tr><td>d<td>e<tr><td>f</table>", ["abc", "dbe", "fb"]),
    ("<tr><td rowspan=2 colspan=2>a<td>b<tr><td>c<tr><td>d", ["aab", "aac", "d"]),
    ("<tr><td>a<td rowspan=2>b<tr><td colspan=2>c", ["ab", "cbc"]),
    ("<tr><td>a<td rowspan=2>b<tr></tr><tr><td>c", ["ab", "b", "c"]),
    ("<thead><tr><td rowspan=9>a<td>b</thead><tbody><tr><td rowspan=0>c<td>d<tr><td>e</tbody>", ["ab", "cd", "ce"]),
    ("<tr><td rowspan=x>a<td rowspan=-1>b<tr><td>c", ["ab", "c"]),
])
def test_cells_reach_over_rows(rows, want):
    assert table_grid(rows) == want


def test_fact_sheet_cleaning_and_quarantine(spark):
    pages = spark.createDataFrame([(7, PAGE)], "page_id long, html string")
    tr = build_transpose(html_table_cells(pages))
    names = {r.body_idx: r.value for r in tr.where(F.col("label") == "Planet Name").collect()}
    assert names == {1: "Ab", 2: "Cd"}
    bodies = {r.body_idx: r for r in build_ingest(tr).collect()}
    assert bodies[1].mass == 1234.0 and bodies[2].mass is None
    assert bodies[1].RingSystem is True and bodies[2].RingSystem is True
    assert bodies[1].Moons is None and bodies[2].Moons == 3
    assert bodies[2].SurfacePressure is None
    q = {(r.body_idx, r.column): r.raw for r in build_ingest_quarantine(tr).collect()}
    assert q == {(1, "Moons"): "2.5", (1, "SurfacePressure"): "−1",
                 (2, "SurfacePressure"): "Unknown origin"}


def test_parsed_cells_are_handed_on_in_small_batches():
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(5000)), "html": [PAGE] * 5000})
    found = list(_tables_of_batches(iter([pages])))
    cells = len(parse_cells(PAGE))
    assert sum(len(c) for b in found for c in b["cells"]) == 5000 * cells
    assert max(len(b["cells"].flatten()) for b in found) < 20_000 + cells


def test_fact_sheets_are_typed_without_sorting_cells(spark, small):
    for query in fact_sheet_transpose_query, typed_body_rows:
        plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" in plan
        assert not re.search("Sort|Window|Aggregate", plan)


def _xlsx(sheets, shared=None):
    buf = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships">{rels}</Relationships>')
        if shared is not None:
            sis = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sis}</sst>')
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    return buf.getvalue()


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


HEADER = ("<row r=\"1\">" + "".join(_inline(f"{c}1", h) for c, h in zip(
    "ABCDEFG", ["varNumber", "varName", "DataType", "Fieldwidth", "format", "imputationvar",
                "varTitle"])) + "</row>")
BODY = ('<row r="2"><c r="A2"><v>10</v></c>' + _inline("B2", "X1") + '<c r="C2" t="s"><v>0</v></c>'
        '<c r="D2"><v>4</v></c>' + _inline("G2", " Title ") + '</row><row r="3"></row>'
        '<row r="4">' + _inline("B4", "X2") + '</row><row r="5">' + _inline("J5", "no label above") + '</row>')


def test_varlist_sheets(spark):
    good = _xlsx([("Description", '<row r="1">' + _inline("A1", "x") + "</row>"),
                  ("Varlist", HEADER + BODY)], shared=["N"])
    renamed = _xlsx([("varlist", HEADER + BODY)], shared=["N"])
    books = spark.createDataFrame(
        [(1, "a.xlsx", bytearray(good)), (2, "b.xlsx", bytearray(good[:200])),
         (3, "c.xlsx", bytearray(renamed)), (4, "d.xlsx", bytearray(good))],
        "book_id long, file_name string, content binary")
    rows = sorted(map(tuple, build_varlist(books).collect()))
    assert rows == [(1, "a.xlsx", 2, 10, "X1", "N", 4, None, None, " Title "),
                    (1, "a.xlsx", 4, None, "X2", None, None, None, None, None),
                    (1, "a.xlsx", 5, *[None] * 7),
                    (4, "d.xlsx", 2, 10, "X1", "N", 4, None, None, " Title "),
                    (4, "d.xlsx", 4, None, "X2", None, None, None, None, None),
                    (4, "d.xlsx", 5, *[None] * 7)]
    q = {r.book_id: r.reason for r in build_varlist_quarantine(books).collect()}
    assert set(q) == {2, 3}
    dup = build_duplicate_files(books).collect()
    assert [(list(r.book_ids), r.file_name, r.copies) for r in dup] == [([1, 4], "a.xlsx", 2)]
