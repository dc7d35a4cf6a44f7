"""Reading the XML export files themselves: one row per ``<purchase>`` fragment.

A file is read as text that ends at each ``</purchase>``, so large files are split over many tasks.
A task knows where a fragment lies in its own part of the file. The lengths of the parts before it,
summed afterwards, turn that into the offset in the whole file.

A task doesn't know either whether its part starts inside a comment. Until the first comment mark tells, it cuts the
text for both cases; the ends of the parts before it decide which one counts.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

END = "</purchase>"
START_TAG = re.compile(rb"""<purchase(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*>""")
START = re.compile(rb"<purchase(?=[\s/>])")
SPACED_END = re.compile(rb"</purchase\s+>")

# A comment, which the text may end before, or a CDATA section.
HIDDEN = re.compile(rb"<!--.*?(-->|\Z)|<!\[CDATA\[.*?\]\]>", re.DOTALL)
ENCODING = re.compile(rb"""(?:\xef\xbb\xbf)?<\?xml[^>]*?\sencoding\s*=\s*["']([A-Za-z0-9._-]+)["']""")
# Encodings whose bytes are read as they are.
PLAIN = ("utf-8", "ascii")

# What opening a file costs, in bytes that a task could cut meanwhile. Spark's default of 4 MB is meant for plain scans, and
# would give each task only a few of the small files.
OPEN_COST_BYTES = 64 << 10

PIECES = ("path string, part long, file_name string, file_size long, loaded_at timestamp, at long, length long, "
          "encoding string, is_utf8 boolean, after_text boolean, after_comment boolean, "
          "fragments array<struct<at: long, xml: binary, open: boolean, in_comment: boolean>>")


def visible(text: bytes, in_comment: bool) -> tuple[bytes, bool]:
    """``text`` with comments and CDATA sections blanked out, and whether it ends inside a comment."""
    if in_comment:
        end = text.find(b"-->") + 3
        if end < 3:
            return b"", True
        text = b" " * end + text[end:]
    if b"<!" not in text:
        return text, False
    unclosed = any(m[1] == b"" for m in HIDDEN.finditer(text))
    return HIDDEN.sub(lambda m: b" " * len(m[0]), text), unclosed


def fragments_of(text: bytes, seen: bytes, in_comment: bool | None) -> list[dict]:
    """The purchase elements that start in ``text``, which ends where an end tag was cut off.

    Tags are looked for in ``seen``, the same text without comments. ``open`` marks the element that the end tag
    belongs to. An element cut short by the next one ends there, so a damaged receipt does not take its neighbour
    with it.
    """
    starts = [m.start() for m in START.finditer(seen)]
    found = []
    for start, end in zip(starts, [*starts[1:], len(text)]):
        tag = START_TAG.match(seen, start, end)
        closed = SPACED_END.search(seen, start, end)
        if tag and tag[0].endswith(b"/>"):
            end = tag.end()
        elif closed:
            end = closed.end()
        is_open = end == len(text) and not closed and not (tag and tag[0].endswith(b"/>"))
        xml = text[start:end]
        found.append({"at": start, "xml": xml if is_open else xml.rstrip(), "open": is_open, "in_comment": in_comment})
    return found


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, position = None, 0
    encoding = None  # that of the current part; only the part at the start of a file tells it
    cases: dict[bool, bool] = {}  # is the text inside a comment now, if the part started outside or inside one?
    for batch in batches:
        rows = {c: [] for c in ("at", "length", "encoding", "is_utf8", "after_text", "after_comment", "fragments")}
        for path, start, text in zip(*(batch.column(c).to_pylist() for c in ("path", "part", "text"))):
            named = None
            if (path, start) != part:
                part, position = (path, start), 0
                cases = {False: False, True: start > 0}
                declared = ENCODING.match(text) if start == 0 else None
                named = encoding = declared and codecs.lookup(declared[1].decode()).name
            known = cases[False] == cases[True]
            fragments = []
            for case in [False] if known else [False, True]:
                seen, cases[case] = visible(text, cases[case])
                fragments += fragments_of(text, seen, None if known else case)
            if known:
                cases[True] = cases[False]
            recoded = encoding not in (None, *PLAIN)
            if recoded:
                for fragment in fragments:
                    fragment["xml"] = fragment["xml"].decode(encoding, "replace").encode()
            for column, value in zip(rows, (position, len(text) + len(END), named, recoded,
                                            cases[False], cases[True], fragments)):
                rows[column].append(value)
            position += len(text) + len(END)
        fragment = pa.struct([("at", pa.int64()), ("xml", pa.binary()), ("open", pa.bool_()), ("in_comment", pa.bool_())])
        types = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_(), pa.list_(fragment)]
        kept = ["path", "part", "file_name", "file_size", "loaded_at"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, rows.values(), types)],
                                         names=[*kept, *rows])


def as_text(xml: Column, encoding: str) -> Column:
    """Bytes as text. Encodings with one byte a character are read as Latin-1, and their upper half is then replaced."""
    if encoding in PLAIN:
        return xml.cast("string")
    upper = bytes(range(128, 256))
    characters = upper.decode(encoding, "replace")
    if len(characters) != len(upper):
        raise ValueError(f"export files in {encoding} can't be read: only UTF-8 and encodings with one byte a character")
    return F.translate(F.decode(xml, "ISO-8859-1"), upper.decode("latin-1"), characters)


def read_export_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The fragments of uncompressed export files: ``file_name, file_offset, loaded_at, xml``.

    These are the columns that the landing functions take. ``file_offset`` is the fragment's first byte in
    its file, not counting a byte-order mark, and ``loaded_at`` the time the file was last changed. Files are read in the
    encoding that they declare, else as UTF-8. Damaged fragments are returned as they are.

    Receipts in comments are left out. A comment that is never closed hides the rest of its file, as XML has it. A
    receipt with another one's end tag in a comment inside it is cut there, and so counts as damaged.
    """
    texts = spark.read.option("lineSep", END).text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
        "_metadata.file_name", "_metadata.file_size", F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("value").cast("binary").alias("text"))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", OPEN_COST_BYTES)
    try:
        pieces = materialize(texts.mapInArrow(_cut, PIECES))
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    file = Window.partitionBy("path")
    before = file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A part without comment marks ends as it began, whichever that is.
    ends = F.when(F.max_by("after_text", "at") == F.max_by("after_comment", "at"), F.max_by("after_text", "at"))
    parts = materialize(pieces.groupBy("path", "part").agg(
        F.sum("length").alias("length"), F.max("encoding").alias("encoding"), ends.alias("ends")).select(
        "path", "part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"),
        F.coalesce(F.last("ends", ignorenulls=True).over(before), F.lit(False)).alias("began"),
        F.coalesce(F.max("encoding").over(file), F.lit("utf-8")).alias("encoding")))
    placed = pieces.drop("encoding").join(parts, ["path", "part"]).select(
        "file_name", "loaded_at", (F.col("base") + F.col("at")).alias("start"), "length", "file_size", "began", "encoding", "is_utf8",
        F.explode("fragments").alias("fragment")).where("fragment.in_comment is null or fragment.in_comment = began")
    # Only the text after the last end tag of a file has none.
    ended = F.col("fragment.open") & (F.col("start") + F.col("length") <= F.col("file_size"))
    xml = F.lit(None).cast("string")
    for (encoding,) in parts.select("encoding").distinct().collect():
        xml = F.when(F.col("encoding") == encoding, as_text(F.col("fragment.xml"), encoding)).otherwise(xml)
    xml = F.when(F.col("is_utf8"), F.col("fragment.xml").cast("string")).otherwise(xml)
    return placed.select(
        F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.col("start") + F.col("fragment.at")).alias("file_offset"), "loaded_at",
        F.when(ended, F.concat(xml, F.lit(END))).otherwise(xml).alias("xml"))
