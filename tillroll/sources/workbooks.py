"""Landing spreadsheet workbooks (.xlsx) as one long table.

Workbooks are read with ``binaryFile`` (one row per file) and decoded inside
``mapInPandas`` with ``zipfile`` and ``xml.etree`` (no spreadsheet library is
needed). A workbook is the unit of work: the format is a zip archive that cannot
be split, and a sheet is bounded by the format (at most 1,048,576 rows). A task
decodes one workbook at a time, row by row, and passes its cells on in batches. It holds the
packed file and its shared texts, never a whole sheet. Many workbooks spread over many tasks.

The result is long: one row per non-empty data cell with the file, the sheet,
the data row number (the header row is row 0 and gives the names), the column
number and the header name, and the value as text. Numbers keep their written
form, booleans read ``TRUE``/``FALSE`` and cells formatted as dates become ISO
timestamps. :func:`to_wide` turns the long rows into one column per header.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS_SCHEMA = ("file_path string, sheet_name string, sheet_index int, row_no long, column_no int, "
                "header string, value string")
CELLS_PER_BATCH = 50_000

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _is_date_format(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[ymdhs]", plain, re.IGNORECASE))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iterfind("m:numFmts/m:numFmt", _NS)}
    dates = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            dates.add(i)
    return dates


def _serial_to_text(serial: str) -> str:
    moment = _EXCEL_EPOCH + dt.timedelta(seconds=round(float(serial) * 86400))
    return moment.isoformat(sep=" ") if moment.time() != dt.time(0) else moment.date().isoformat()


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path) in workbook order."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("rel:Relationship", _NS)}
    out = []
    for s in book.iterfind("m:sheets/m:sheet", _NS):
        target = targets[s.get(_REL_ID)].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def _cell_value(c, shared: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return _text_of(node) if node is not None else None
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in ("str", "e"):
        return v.text
    if int(c.get("s", "0")) in date_styles:
        return _serial_to_text(v.text)
    return v.text


def _elements(zf: zipfile.ZipFile, member: str, parent: str, name: str) -> Iterator[ET.Element]:
    """The ``name`` elements of ``parent`` one by one; each is forgotten once the next is asked for."""
    parent, name = f"{{{_NS['m']}}}{parent}", f"{{{_NS['m']}}}{name}"
    within = None
    with zf.open(member) as stream:
        for event, node in ET.iterparse(stream, ("start", "end")):
            if event == "start" and node.tag == parent:
                within = node
            elif event == "end" and node.tag == name:
                yield node
                within.clear()


def workbook_cells(path: str, content: bytes, sheets: str | Sequence[str] = "first") -> Iterator[tuple]:
    """Cells of one workbook: ``sheets`` is 'first', 'all' or a list of sheet names."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text_of(si) for si in _elements(zf, "xl/sharedStrings.xml", "sst", "si")]
        date_styles = _date_styles(zf)
        chosen = _sheets(zf)
        if sheets == "first":
            chosen = chosen[:1]
        elif sheets != "all":
            wanted = set(sheets)
            chosen = [s for s in chosen if s[0] in wanted]
        for index, (name, member) in enumerate(chosen):
            header: dict[int, str] = {}
            first_row = None
            for row in _elements(zf, member, "sheetData", "row"):
                for c in row.iterfind("m:c", _NS):
                    m = _CELL_REF.fullmatch(c.get("r", ""))
                    if not m:
                        continue
                    col, row_no = _column_number(m.group(1)), int(m.group(2))
                    value = _cell_value(c, shared, date_styles)
                    if first_row is None:
                        first_row = row_no
                    if row_no == first_row:
                        if value is not None:
                            header[col] = value
                    elif value is not None:
                        yield path, name, index, row_no - first_row, col, header.get(col), value


def _ship_decoder() -> None:
    """Send this module's code with the tasks, so executors need no installed copy."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbooks(spark: SparkSession, paths: str | Sequence[str], sheets: str | Sequence[str] = "first",
                   glob: str = "*.xlsx") -> DataFrame:
    """Long table of the data cells of every workbook under ``paths``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(paths).select("path", "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["file_path", "sheet_name", "sheet_index", "row_no", "column_no", "header", "value"]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                cells = workbook_cells(path, bytes(content), sheets)
                while rows := list(islice(cells, CELLS_PER_BATCH)):
                    yield pd.DataFrame(rows, columns=cols)

    _ship_decoder()
    return files.mapInPandas(decode, CELLS_SCHEMA)


def to_wide(cells: DataFrame, headers: Sequence[str]) -> DataFrame:
    """One row per (file, sheet, data row) and one text column per header name.

    The header names are given, so the pivot needs no pass to discover them.
    """
    return (cells.groupBy("file_path", "sheet_name", "row_no")
            .pivot("header", list(headers)).agg(F.first("value")))
