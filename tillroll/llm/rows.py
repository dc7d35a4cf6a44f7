"""Apply a function to the text column of a table, batch by batch, keeping its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

# Texts are worked on in runs of about this many bytes, so that the arrays
# derived from them (8 bytes or more per text byte) stay small.
RUN_BYTES = 1 << 20
# Results are returned for about this many bytes of text at a time.
RESULT_BYTES = 8 << 20


def free_name(columns: Sequence[str], wanted: str) -> str:
    """``wanted``, with underscores appended until no column has that name in any case."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


# The one function that this Python worker keeps for its next tasks, by its key.
_kept: dict[str, Callable[[pa.Array], Sequence[pa.Array]]] = {}


def release_memory() -> None:
    """Drop what earlier tasks left in this Python worker; workers live on from one operator to the next."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def _started(start: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
             reuse: str | None) -> Callable[[pa.Array], Sequence[pa.Array]]:
    if reuse in _kept:
        return _kept[reuse]
    release_memory()
    compute = start()
    if reuse is not None:
        _kept[reuse] = compute
    return compute


def with_text_result(docs: DataFrame, name: str, fields: str,
                     start: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]], *,
                     text: str = "text", keep: Sequence[str] | None = None, reuse: str | None = None) -> DataFrame:
    """``docs`` with one more struct column computed from the text column.

    ``start`` runs once per task and returns the function that turns an Arrow array of
    texts (no nulls: they arrive as empty texts) into one array per field of ``fields``.
    ``keep`` names the columns to carry along (all by default). ``name`` must be free;
    see :func:`free_name`. With ``reuse``, a Python worker's next tasks with the same key go on with the
    function that its first one got, until another operator runs there.
    """
    kept = list(docs.columns if keep is None else keep)
    source = docs.select(*dict.fromkeys([*kept, text]))
    result = StructType.fromDDL(fields)
    schema = StructType([*(source.schema[c] for c in kept), StructField(name, result, False)])
    names = [f.name for f in result.fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = _started(start, reuse)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
            for first, end, _, _ in text_runs(texts, RESULT_BYTES):
                added = pa.StructArray.from_arrays(list(compute(texts[first:end])), names=names)
                columns = [batch.column(batch.schema.get_field_index(c))[first:end] for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, added], names=[*kept, name])

    return source.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array and the offset at which each text begins."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[:1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``run_bytes``: first and end row, bytes, offsets."""
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + run_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


# Tables of fixed-width rows up to this size are broadcast to joins; larger ones are shuffled.
BROADCAST_BYTES = 16 << 20


def broadcast_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """``table``, computed once, and marked for broadcast if its rows fit BROADCAST_BYTES.

    Only for tables whose columns all have a fixed width of ``row_bytes`` together.
    """
    table = table.checkpoint()
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table
