"""Web archives: write pages as WARC records, and read archives back record by record.

An archive is a file of gzip members, one for each record. The reader goes through it
sequentially: it decompresses small chunks as they come, finds each record by its header and
Content-Length, and checks the digests that the header states. It never holds more than one
record, so archives may be of any size.

Archives are written and read with Arrow's filesystems, by URI (``file:``, ``hdfs:``, ``s3:``, ...).
The folder must be shared by all executors. A task that is run again writes a new file, and only
files named in the returned manifest belong to the archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.rows import broadcast_if_small

REVISIT_FROM = 100  # bytes; smaller payloads are stored each time
ARCHIVE_BYTES = 256 << 20  # a task begins a new file after this much
CHUNK = 1 << 16
_END = b"\r\n\r\n"
_RECORD = re.compile(rb"<urn:page:(-?\d+)>")


class Record(NamedTuple):
    headers: dict[str, str]  # names in lower case
    http: dict[str, str]  # of an HTTP block, else empty
    payload: bytes
    intact: bool  # complete, and every stated digest holds


def _lines(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


class _Inflated:
    """A file of gzip members as one stream of bytes, decompressed as it is read."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._zip = zlib.decompressobj(wbits=31)
        self._ready = bytearray()

    def _more(self) -> bool:
        data = self._zip.unconsumed_tail or self._zip.unused_data
        if self._zip.eof:  # the next member begins in what is left
            self._zip = zlib.decompressobj(wbits=31)
        if not data:
            data = self._source.read(CHUNK)
        if not data:
            return False
        try:
            self._ready += self._zip.decompress(data, CHUNK)
        except zlib.error:
            return False  # damaged from here on
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes before ``mark``, which is skipped; None at the end of the file."""
        seen = 0
        while (at := self._ready.find(mark, seen)) < 0:
            seen = max(0, len(self._ready) - len(mark))
            if not self._more():
                return None
        found = bytes(self._ready[:at])
        del self._ready[:at + len(mark)]
        return found

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes, fewer at the end of the file."""
        while len(self._ready) < n and self._more():
            pass
        found = bytes(self._ready[:n])
        del self._ready[:n]
        return found


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of a gzip-compressed archive, in order.

    A record cut off by the end of the file or by damage is the last one, and not intact.
    """
    stream = _Inflated(source)
    while (head := stream.until(_END)) is not None:
        headers = _lines(head.lstrip(b"\r\n"))
        length = int(headers.get("content-length", 0))
        block = stream.take(length)
        complete = len(block) == length and stream.take(4) == _END
        is_http = headers.get("content-type", "").startswith("application/http")
        http, _, payload = block.partition(_END) if is_http else (b"", b"", block)
        stated = [(headers.get("warc-block-digest"), block)]
        if headers.get("warc-type") != "revisit":  # a revisit states the digest of what it leaves out
            stated.append((headers.get("warc-payload-digest"), payload))
        yield Record(headers, _lines(http), payload, complete and all(_holds(d, data) for d, data in stated))


def _holds(digest: str | None, data: bytes) -> bool:
    """Whether a SHA-256 digest is that of ``data``; other kinds aren't checked."""
    kind, _, value = (digest or "").partition(":")
    return kind != "sha256" or hashlib.sha256(data).hexdigest() == value


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member: a response, or a revisit of the page ``refers_to`` without the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no crawl time
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    zipped = zlib.compressobj(level=4, wbits=31)
    return zipped.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + _END) + zipped.flush()


def first_with_payload(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` for each page whose payload a page with a smaller id already has."""
    digests = pages.where(F.octet_length("html") >= REVISIT_FROM).select("page_id", F.sha2("html", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.distinct().join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; returns the manifest ``path, records``.

    Each row is a record of its own, also where ids repeat; pages that share both the smallest id and the payload
    are all responses. A null html is an empty payload. Tables without rows write no file.
    """
    revisits = broadcast_if_small(first_with_payload(pages), 96)  # two numbers and 64 hexadecimal digits
    rows = (pages.select("page_id", "url", "html", F.sha2("html", 256).alias("digest"))
            .join(revisits, ["page_id", "digest"], "left"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = []
        file = None
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base)
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (v.as_py() for v in row)
                if file is None or file.tell() >= ARCHIVE_BYTES:
                    if file:
                        file.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    file = files.open_output_stream(f"{base}/{name}", compression=None)
                    written.append({"path": f"{folder}/{name}", "records": 0})
                file.write(record_bytes(page_id, url, (html or "").encode(), refers_to))
                written[-1]["records"] += 1
        if file:
            file.close()
        yield pa.RecordBatch.from_pylist(written, pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return rows.mapInArrow(run, "path string, records long").checkpoint()


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives in ``manifest`` (column ``path``).

    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, intact, payload``. A revisit has
    the size and digest of the payload that it stands for, and a null payload.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("intact", pa.bool_()), ("payload", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with files.open_input_stream(name, compression=None) as source:
                    for record in read_records(source):
                        rows.append(_row(record))
                        size += len(record.payload)
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    paths = manifest.select("path").repartition(max(1, manifest.count()), "path")
    ddl = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, intact boolean, payload binary")
    return paths.mapInArrow(run, ddl)


def _row(record: Record) -> dict:
    def page(header: str) -> int | None:
        found = _RECORD.match(record.headers.get(header, "").encode())
        return int(found[1]) if found else None

    revisit = record.headers.get("warc-type") == "revisit"
    size = int(record.http.get("content-length", 0)) if revisit else len(record.payload)
    digest = record.headers.get("warc-payload-digest", "") if revisit else hashlib.sha256(record.payload).hexdigest()
    return {"page_id": page("warc-record-id"), "url": record.headers.get("warc-target-uri") or None,
            "record_type": record.headers.get("warc-type"), "refers_to": page("warc-refers-to"),
            "payload_bytes": size, "payload_digest": digest.removeprefix("sha256:"), "intact": record.intact,
            "payload": None if revisit else record.payload}
