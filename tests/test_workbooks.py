"""The workbook reader on a small workbook written by the test."""

import io
import zipfile

from pyspark.sql import functions as F

from tablescope.plans.workbook_profile import profile_workbooks
from tablescope.sources import workbooks
from tablescope.sources.workbooks import Workbook, date_text, header_names, is_date_format, sheet_cells, workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xlsx(rows: str, **parts: str) -> bytes:
    rels = "http://schemas.openxmlformats.org/package/2006/relationships"
    # the first sheet by workbook order is the second file
    files = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="S" sheetId="2" r:id="rId7"/><sheet name="N" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{rels}"><Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/notes.xml"/>'
            f'<Relationship Id="rId7" Type="{REL}/worksheet" Target="worksheets/table.xml"/></Relationships>'
        ),
        "xl/worksheets/notes.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/worksheets/table.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>',
        **{f"xl/{name}.xml": f'<{tag} xmlns="{MAIN}">{text}</{tag}>' for name, (tag, text) in parts.items()},
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in files.items():
            z.writestr(k, v)
    return buf.getvalue()


def text(ref: str, value: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def tiny_xlsx(more: str = "") -> bytes:
    # made up for the test: inline strings, a number, a boolean, a gap and a repeated header
    return xlsx(
        f'<row r="1">{text("A1", "name")}{text("B1", "name")}{text("D1", "ok")}</row>'
        f'<row r="2">{text("A2", "Zoë")}<c r="B2"><v>2.5</v></c><c r="D2" t="b"><v>1</v></c></row>{more}'
    )


def test_rows_of_the_first_sheet():
    rows = list(Workbook(tiny_xlsx()).rows())
    assert rows == [
        (1, {1: ("text", "name"), 2: ("text", "name"), 4: ("text", "ok")}),
        (2, {1: ("text", "Zoë"), 2: ("number", "2.5"), 4: ("bool", "True")}),
    ]
    assert header_names(["name", "name", None, "ok"]) == ["name", "name.1", "Unnamed: 2", "ok"]


def test_workbook_cells(spark):
    files = spark.createDataFrame([("a.xlsx", bytearray(tiny_xlsx()))], "path string, content binary")
    got = [tuple(r) for r in workbook_cells(files).orderBy("ordinal").collect()]
    assert got == [
        ("a.xlsx", 1, 1, "name", "Zoë", "text"),
        ("a.xlsx", 1, 2, "name.1", "2.5", "number"),
        ("a.xlsx", 1, 3, "Unnamed: 2", None, None),
        ("a.xlsx", 1, 4, "ok", "True", "bool"),
    ]


def test_dates():
    assert [is_date_format(f) for f in ("yyyy-mm-dd", "D. MMM", '[$-409]h:mm AM/PM;@', "General", '0.00" days"', "#,##0;[Red]-#,##0", "0.00E+00", r"0\h")] == [True] * 3 + [False] * 5
    assert date_text(45292) == "2024-01-01 00:00:00" and date_text(45292.75) == "2024-01-01 18:00:00"
    assert date_text(1) == "1900-01-01 00:00:00" and date_text(61) == "1900-03-01 00:00:00"
    assert date_text(0, from_1904=True) == "1904-01-01 00:00:00"


def typed_xlsx() -> bytes:
    # made up for the test: two date formats, shared and formatted texts, an error cell, a missing row and blank ends
    rows = (
        f'<row r="1">{text("A1", "day")}{text("B1", "n")}{text("C1", "mix")}{text("D1", "flag")}{text("E1", "void")}</row>'
        '<row r="2"><c r="A2" s="1"><v>45292</v></c><c r="B2"><v>3</v></c><c r="C2" t="s"><v>0</v></c><c r="D2" t="b"><v>1</v></c></row>'
        '<row r="4"><c r="A4" s="2"><v>45293.5</v></c><c r="B4" t="e"><v>#DIV/0!</v></c><c r="C4"><v>1</v></c><c r="D4" t="b"><v>0</v></c></row>'
        f'<row r="5">{text("A5", "NaN")}<c r="B5"><v>4.0</v></c><c r="C5" t="s"><v>1</v></c>{text("E5", "N/A")}</row><row r="9"><c r="A9" s="1"/></row>'
    )
    styles = '<numFmts count="1"><numFmt numFmtId="170" formatCode="dd/mm/yyyy hh:mm"/></numFmts><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs>'
    return xlsx(rows, sharedStrings=("sst", "<si><t>1</t></si><si><r><t>a</t></r><r><t>b</t></r><rPh><t>x</t></rPh></si>"), styles=("styleSheet", styles))


def test_kinds_of_cells():
    cells = {(r, c): (v, k) for r, c, _, v, k in sheet_cells(typed_xlsx())}
    assert len(cells) == 20  # four rows below the header, one of them blank
    assert cells[1, 1] == ("2024-01-01 00:00:00", "date") and cells[3, 1] == ("2024-01-02 12:00:00", "date")
    assert cells[3, 2] == (None, "error") and cells[2, 3] == (None, None) and cells[4, 3] == ("ab", "text")


def test_profile_of_workbooks(spark):
    head_only = xlsx(f'<row r="1">{text("A1", "x")}</row><row r="2"><c r="A2"/></row>')
    files = [(1, typed_xlsx()), (2, head_only), (3, typed_xlsx()[:200]), (4, b"")]
    df = spark.createDataFrame([(str(i), bytearray(b)) for i, b in files], "path string, content binary")
    cells = workbook_cells(df).withColumn("file_id", F.col("path").cast("long"))
    got = {(r.file_id, r.ordinal): tuple(r)[1:2] + tuple(r)[3:] for r in profile_workbooks(cells).collect()}
    none = (None,) * 8
    assert got == {
        (1, 1): ("accepted", "day", "datetime64", 4, 2, 2, None, "2024-01-01 00:00:00", "2024-01-02 12:00:00"),
        (1, 2): ("accepted", "n", "float64", 4, 2, 2, 3.5, None, None),
        (1, 3): ("accepted", "mix", "object", 4, 1, 3, None, None, None),  # the text 1 isn't the number 1
        (1, 4): ("accepted", "flag", "float64", 4, 2, 2, 0.5, None, None),
        (1, 5): ("accepted", "void", "float64", 4, 4, 0, None, None, None),
        (2, 0): ("empty", *none), (3, 0): ("parse_error", *none), (4, 0): ("parse_error", *none),
    }


def test_large_sheets_leave_in_chunks(monkeypatch):
    # the first chunk is out before the rest of the second reading
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, 5001))
    read = []
    plain = Workbook.rows
    monkeypatch.setattr(workbooks.Workbook, "rows", lambda self: (read.append(r[0]) or r for r in plain(self)))
    cells = sheet_cells(xlsx(rows))
    assert [next(cells)[3] for _ in range(3)] == ["2", "3", "4"] and len(read) == 5000 + 4


def test_values_beyond_the_header(spark):
    # made up for the test: a value right of the last header cell, then a cell without one
    wide = tiny_xlsx('<row r="3"><c r="A3"><v>1</v></c><c r="F3"><v>7</v></c><c r="G3"/></row>')
    files = spark.createDataFrame([("a.xlsx", bytearray(wide))], "path string, content binary")
    got = [(r.row_no, r.ordinal, r.column_name, r.value) for r in workbook_cells(files).where("ordinal > 4").orderBy("row_no", "ordinal").collect()]
    assert got == [(1, 5, "Unnamed: 4", None), (1, 6, "Unnamed: 5", None), (2, 5, "Unnamed: 4", None), (2, 6, "Unnamed: 5", "7")]
