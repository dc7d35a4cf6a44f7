"""Reading export files and the dictionary workbook, and removing intermediate tables."""

from __future__ import annotations

import tracemalloc
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import pytest
from helpers import assert_same_rows, rows_of
from pyspark.sql import functions as F

from tillroll.operators import present
from tillroll.session import materialize, scratch_path, temporary_tables
from tillroll.sources import xml_exports as X
from tillroll.sources import xml_files
from tillroll.sources.dictionary import HEADERS, read_promo_dictionary
from tillroll.sources.workbooks import workbook_cells
from tillroll.sources.xml_files import read_export_files


def write_export_files(rows, folder: Path) -> set[tuple[str, int, str]]:
    """Write the fragments as one XML file per file name; return name, offset and text of each."""
    folder.mkdir()
    expected, texts = set(), {}
    for name, _, xml in sorted(set(rows)):
        text = texts.setdefault(name, bytearray('<?xml version="1.0"?>\n<purchases note="все чеки">\n'.encode()))
        expected.add((name, len(text), xml))
        text += xml.encode() + b"\n"
    for name, text in texts.items():
        (folder / name).write_bytes(text + b"</purchases>\n")
    return expected


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_export_files_land_the_same_lines_as_tables(spark, data_dir, tmp_path, small_splits):
    table = spark.read.parquet(str(data_dir / "odd" / "pos_export.parquet"))
    table = table.withColumn("xml", F.regexp_replace("xml", r"^\s+|\s+$", "")).where("file_name is not null and xml <> ''")
    expected = write_export_files(rows_of(table, ["file_name", "file_offset", "xml"]), tmp_path / "pos")
    read = read_export_files(spark, str(tmp_path / "pos"))

    assert {(r.file_name, r.file_offset, r.xml) for r in read.collect()} == expected
    parts = spark.read.text(str(tmp_path / "pos")).groupBy("_metadata.file_name").agg(
        F.count_distinct("_metadata.file_block_start").alias("n"))
    assert parts.agg(F.max("n")).first()[0] > 1
    columns = [c for c in X.RECEIPT_LINE_COLUMNS if c != "file_offset"]
    assert_same_rows(rows_of(X.receipt_lines(read), columns), rows_of(X.receipt_lines(table), columns))


def test_unusual_export_files(spark, tmp_path):
    # Made-up receipts: short and spaced tags, one cut short before the next, one cut off by the end of the file.
    texts = ['<purchase shop="1"/>', '<purchase shop="2" note="a > b"></purchase >', '<purchase shop="3"><positions>',
             '<purchase shop="4"><purchaseInfo/></purchase>', '<purchase shop="5"><positions></positions>']
    (tmp_path / "day 1+2.xml").write_text("<purchases>" + " ".join(texts))
    (tmp_path / "none.xml").write_text("<purchases></purchases>")
    (tmp_path / "empty.xml").write_text("")
    found = read_export_files(spark, str(tmp_path)).orderBy("file_offset").collect()
    assert [r.xml for r in found] == texts
    assert {r.file_name for r in found} == {"day 1+2.xml"}
    whole = (tmp_path / "day 1+2.xml").read_text()
    assert [r.file_offset for r in found] == [whole.index(t) for t in texts]


def test_receipts_in_comments_are_left_out(spark, tmp_path, small_splits):
    # Made-up receipts. The comments are longer than a split, so that parts start inside them.
    def receipts(first: int, count: int) -> list[str]:
        return [f'<purchase shop="{n}" note="{"x" * 300}"></purchase>' for n in range(first, first + count)]

    real = [receipts(0, 40), receipts(100, 30), ['<purchase shop="7"><!-- <purchase shop="8"/> --></purchase>'], receipts(200, 5)]
    hidden = [receipts(300, 60), receipts(400, 1), receipts(500, 40)]
    text = "<purchases>" + "\n".join(real[0])
    for shown, out in zip(real[1:], hidden):
        text += "<!-- " + "\n".join(out) + " -->" + "\n".join(shown)
    (tmp_path / "day.xml").write_text(text + "<!-- the end --></purchases>")
    found = read_export_files(spark, str(tmp_path)).orderBy("file_offset").collect()
    assert [r.xml for r in found] == [x for part in real for x in part]
    assert [r.file_offset for r in found] == [text.index(r.xml) for r in found]


def test_declared_encodings(spark, tmp_path):
    receipt = '<purchase userName="Ёлкина № 5 «Ключ»"></purchase>'
    for encoding in ("windows-1251", "UTF-8", "koi8-r", "none"):
        head = f'<?xml version="1.0" encoding="{encoding}"?>' if encoding != "none" else ""
        used = "utf-8" if encoding == "none" else encoding
        (tmp_path / f"{encoding}.xml").write_bytes(f"{head}<purchases>{receipt}</purchases>".encode(used, "xmlcharrefreplace"))
    found = {r.file_name: r.xml for r in read_export_files(spark, str(tmp_path)).collect()}
    assert found.pop("koi8-r.xml") == receipt.encode("koi8-r", "xmlcharrefreplace").decode("koi8-r")
    assert len(found) == 3 and set(found.values()) == {receipt}


def test_encodings_of_several_bytes_are_refused(spark, tmp_path):
    (tmp_path / "a.xml").write_bytes(b'<?xml version="1.0" encoding="gbk"?><purchases></purchases>')
    with pytest.raises(ValueError, match="gbk"):
        read_export_files(spark, str(tmp_path))


def write_sheet(path: Path, rows: list[list]) -> None:
    """A workbook with one sheet of text cells; None leaves a cell out."""
    ns = "http://schemas.openxmlformats.org/"
    cells = "".join(f'<row r="{i}">' + "".join(
        f'<c r="{chr(65 + j)}{i}" t="inlineStr"><is><t>{escape(v)}</t></is></c>' for j, v in enumerate(row) if v is not None)
        + "</row>" for i, row in enumerate(rows, 1))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}spreadsheetml/2006/main" xmlns:r="{ns}officeDocument/2006/'
                   'relationships"><sheets><sheet name="s" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{ns}package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}spreadsheetml/2006/main"><sheetData>{cells}</sheetData></worksheet>')


def test_dictionary_workbook(spark, tmp_path):
    header = ["no", *HEADERS.values()]
    write_sheet(tmp_path / "names.xlsx", [
        header, ["1", "SR10_1", "0123", "N+1", "Акция & Ко", "Чай"], ["2", "SR10_2", "12.5", None, "Цена", None],
        ["3", "SR10_1", "0123", "N+1", "Акция & Ко", "Чай"]])
    found = read_promo_dictionary(spark, str(tmp_path))
    assert found.dtypes == [("promo_code", "string"), ("goods_code", "bigint"), ("mechanic", "string"),
                            ("promo_name", "string"), ("goods_name", "string")]
    tea = ("SR10_1", 123, "N+1", "Акция & Ко", "Чай")
    assert_same_rows(rows_of(found), [tea, tea, ("SR10_2", None, None, "Цена", None)])


def test_large_sheets_take_little_memory(tmp_path):
    rows = 100_000
    write_sheet(tmp_path / "large.xlsx", [["name"], *([str(n)] for n in range(rows))])
    content = (tmp_path / "large.xlsx").read_bytes()
    tracemalloc.start()
    try:
        found = sum(int(value) for *_, value in workbook_cells("large.xlsx", content))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == rows * (rows - 1) // 2
    assert peak < len(content) + 2_000_000  # as a tree the sheet takes over 50 MB


def test_intermediate_tables_are_removed(spark):
    with temporary_tables(spark):
        inner = scratch_path(spark).removeprefix("file:")
        assert materialize(spark.range(3)).count() == 3
        with temporary_tables(spark):
            innermost = scratch_path(spark).removeprefix("file:")
        assert Path(inner).exists() and not Path(innermost).exists()
    kept = scratch_path(spark).removeprefix("file:")
    assert Path(kept).exists() and not Path(inner).exists()


def test_detail_labels_cover_every_column():
    assert list(present.DETAIL_LABELS) == present.DETAIL_COLUMNS
    assert len(set(present.DETAIL_LABELS.values())) == len(present.DETAIL_COLUMNS)


def test_small_files_are_cut_together(spark, tmp_path, monkeypatch):
    for shop in range(600):
        # A receipt made up for the test.
        (tmp_path / f"{shop}.xml").write_text(f'<purchases><purchase shop="{shop}"></purchase></purchases>')
    written = []
    monkeypatch.setattr(xml_files, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    assert read_export_files(spark, str(tmp_path)).count() == 600
    assert len(written[0].inputFiles()) <= spark.sparkContext.defaultParallelism + 1
