"""Reading the first sheet of ``.xlsx`` workbooks.

Workbooks arrive as ``(path, content)`` rows, the shape ``binaryFile`` reading
gives. Each is decoded in one task with the standard library (an ``.xlsx`` is a zip of
XML parts) and comes out in long form, one row per data row and header field, because
every workbook has its own columns. Row 1 of the sheet is the header.

A sheet is read twice as a stream of cells, first for its extent, then for its values,
which leave in chunks. So a task holds the packed file and its table of shared texts,
but never a whole sheet.

``kind`` tells what a cell holds: 'text', 'number', 'bool', 'date' (a number in a date
format, given as ``yyyy-MM-dd HH:mm:ss``) or 'error'; gaps have none. Workbooks without
values give one row with row_no 0 and no column, of kind 'unreadable' if the file
can't be opened, or 'empty' if nothing stands below the header.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CELLS_SCHEMA = "path string, row_no bigint, ordinal int, column_name string, value string, kind string"
CHUNK = 20_000  # cells given out at once
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Numbers of the built-in formats that show dates or times of day.
DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)}
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')


def is_date_format(code: str) -> bool:
    """Whether a number format shows days, months, years, hours or seconds."""
    return re.search("[dmyhs]", _LITERAL.sub("", code.split(";")[0]).replace("General", ""), re.IGNORECASE) is not None


def date_text(serial: float, from_1904: bool = False) -> str:
    """The date and time that a sheet stores as days since its epoch."""
    # day 60 of the older calendar is a 29 February 1900 that never was
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30 if serial >= 60 else 31)
    return (epoch + timedelta(seconds=round(serial * 86400))).isoformat(" ")


def _text(node: ElementTree.Element) -> str:
    """The text of a plain or formatted string, without reading aids."""
    return "".join(t.text or "" for part in (node, *node.findall(f"{_MAIN}r")) for t in part.findall(f"{_MAIN}t"))


def _column(ref: str) -> int:
    n = 0
    for letter in ref.rstrip("0123456789"):
        n = n * 26 + ord(letter) - 64
    return n


def _each(part: io.BufferedIOBase, name: str) -> Iterator[ElementTree.Element]:
    """The elements of a name in an XML part; what has been read is let go."""
    path = []
    for event, node in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            path.append(node)
            continue
        path.pop()
        if node.tag == _MAIN + name:
            yield node
            path[-1].remove(node)


class Workbook:
    """The first sheet of a workbook, in the order that the workbook gives its sheets."""

    def __init__(self, content: bytes):
        self.parts = zipfile.ZipFile(io.BytesIO(content))
        book = ElementTree.fromstring(self.parts.read("xl/workbook.xml"))
        link = book.find(f"{_MAIN}sheets/{_MAIN}sheet").get(_LINK)
        targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(self.parts.read("xl/_rels/workbook.xml.rels"))}
        target = targets[link]
        self.sheet = target[1:] if target.startswith("/") else f"xl/{target}"
        settings = book.find(f"{_MAIN}workbookPr")
        self.from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        names = set(self.parts.namelist())
        self.shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            with self.parts.open("xl/sharedStrings.xml") as part:
                self.shared = [_text(si) for si in _each(part, "si")]
        self.dates = self._date_styles() if "xl/styles.xml" in names else set()

    def _date_styles(self) -> set[int]:
        styles = ElementTree.fromstring(self.parts.read("xl/styles.xml"))
        own = {int(f.get("numFmtId")): is_date_format(f.get("formatCode", "")) for f in styles.iter(f"{_MAIN}numFmt")}
        used = [int(x.get("numFmtId", 0)) for x in styles.findall(f"{_MAIN}cellXfs/{_MAIN}xf")]
        return {i for i, f in enumerate(used) if own.get(f, f in DATE_FORMATS)}

    def _value(self, cell: ElementTree.Element) -> tuple[str, str] | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = cell.find(f"{_MAIN}is")
            text = _text(node) if node is not None else ""
            return ("text", text) if text else None
        text = cell.findtext(f"{_MAIN}v")
        if not text:
            return None
        if kind == "s":
            text = self.shared[int(text)]
            return ("text", text) if text else None
        if kind == "b":
            return "bool", "True" if text == "1" else "False"
        if kind == "e":
            return "error", text
        if kind == "d":
            return "date", datetime.fromisoformat(text).replace(microsecond=0, tzinfo=None).isoformat(" ")
        if kind == "n" and int(cell.get("s", 0)) in self.dates:
            return "date", date_text(float(text), self.from_1904)
        return ("number" if kind == "n" else "text"), text

    def rows(self) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
        """Row numbers from 1 with the filled cells (column from 1: kind, text)."""
        number = 0
        with self.parts.open(self.sheet) as part:
            for row in _each(part, "row"):
                number = int(row.get("r", number + 1))
                column, cells = 0, {}
                for cell in row.findall(f"{_MAIN}c"):
                    column = _column(cell.get("r")) if cell.get("r") else column + 1
                    value = self._value(cell)
                    if value is not None:
                        cells[column] = value
                yield number, cells


def header_names(header: list[str | None]) -> list[str]:
    """Empty names become 'Unnamed: k'; a repeated name gets '.1', '.2', ..."""
    out, seen = [], {}
    for i, h in enumerate(header):
        h = h if h not in (None, "") else f"Unnamed: {i}"
        k = seen.get(h, 0)
        out.append(h if k == 0 else f"{h}.{k}")
        seen[h] = k + 1
    return out


def sheet_cells(content: bytes) -> Iterator[tuple[int, int, str | None, str | None, str | None]]:
    """(row_no, ordinal, column_name, value, kind) of each place below the header, down to the
    last row and right to the last column that hold anything."""
    try:
        book = Workbook(content)
        header, width, height = {}, 0, 1
        for number, cells in book.rows():
            if cells:
                width, height = max(width, *cells), max(height, number)
            if number == 1:
                header = cells
    except (zipfile.BadZipFile, ElementTree.ParseError, zlib.error, EOFError, KeyError, ValueError, IndexError, AttributeError, NotImplementedError):
        yield 0, 0, None, None, "unreadable"
        return
    if height == 1:
        yield 0, 0, None, None, "empty"
        return
    names = header_names([header.get(c, (None, None))[1] for c in range(1, width + 1)])
    last = 1
    for number, cells in book.rows():
        if 1 < number <= height:
            for r in range(last + 1, number + 1):  # rows that the file leaves out are blank
                for c, name in enumerate(names, start=1):
                    kind, value = cells.get(c, (None, None)) if r == number else (None, None)
                    yield r - 1, c, name, None if kind == "error" else value, kind
            last = number


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            cells = sheet_cells(content.as_py() or b"")
            while chunk := list(islice(cells, CHUNK)):
                columns = [pa.array(c, t) for c, t in zip(zip(*chunk), kinds)]
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(chunk), pa.string()), *columns], names=["path", "row_no", "ordinal", "column_name", "value", "kind"])


def workbook_cells(files: DataFrame) -> DataFrame:
    """Cells of the first sheet of every workbook in ``files`` (columns path, content):
    (path, row_no, ordinal, column_name, value, kind)."""
    return files.select("path", "content").mapInArrow(_decode, CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, path_glob: str) -> DataFrame:
    """Cells of the first sheet of every ``.xlsx`` file matching ``path_glob``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path_glob)
    return workbook_cells(files)
