"""Benchmark passages in documents, found by winnowed fingerprints.

Texts are compared by their words (see :mod:`tillroll.llm.words`). A *window* is any run of
``WINDOW`` words of a benchmark item; an item with fewer words is one window as a whole.

Every run of ``GRAM`` words has a hash, and of each ``WINDOW - GRAM + 1`` consecutive hashes the
smallest is kept as a fingerprint. Two texts that share a window share all hashes in it, hence its
smallest, so joining the fingerprints of documents and items misses no shared window. Each hit
is then extended: the windows around it are looked up whole, and the words of those that occur
in an item are marked. Items shorter than a window are looked up by the hash of all their words.

The benchmark is the stated query set. It is broadcast in blocks of bounded size. A benchmark of
more than one block takes a pass over the documents for each, and their findings are merged by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.rows import free_name, text_bytes, text_runs, with_text_result
from tillroll.llm.words import gram_starts, hash_grams, hash_words

WINDOW = 10
GRAM = 5
BLOCK_BYTES = 32 << 20  # benchmark text in one broadcast


def fingerprints(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and values of the winnowed hashes; ties within a window are all kept."""
    span = WINDOW - GRAM + 1
    windows = np.flatnonzero(gram_starts(bounds, WINDOW))
    grams = hash_grams(hashes, GRAM)
    if not len(windows):
        return windows, grams[:0]
    smallest = grams[:len(grams) - span + 1].copy()
    for i in range(1, span):
        np.minimum(smallest, grams[i:len(grams) - span + 1 + i], out=smallest)
    chosen = np.zeros(len(grams), bool)
    for i in range(span):
        at = windows[grams[windows + i] == smallest[windows]] + i
        chosen[at] = True
    positions = np.flatnonzero(chosen)
    return positions, grams[positions]


class Lookup(NamedTuple):
    """Sorted distinct window hashes and, for each, the items that contain it."""

    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, items: np.ndarray) -> Lookup:
        pairs = np.unique(np.rec.fromarrays([hashes, items], names="h,i"))
        values, first = np.unique(pairs.h, return_index=True)
        return cls(values, np.append(first, len(pairs)), np.ascontiguousarray(pairs.i))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The index of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


class Benchmark:
    """The fingerprints and windows of a block of benchmark items."""

    def __init__(self, ids: list[str | None], texts: list[str | None]) -> None:
        self.ids = ids
        words = hash_words(*text_bytes(pa.array([t or "" for t in texts], pa.large_string())))
        item = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        starts = np.flatnonzero(gram_starts(words.bounds, WINDOW))
        self.prints = np.unique(fingerprints(words.hashes, words.bounds)[1])
        self.windows = {WINDOW: Lookup.of(hash_grams(words.hashes, WINDOW)[starts], item[starts])}
        lengths = np.diff(words.bounds)
        for n in np.unique(lengths[(lengths > 0) & (lengths < WINDOW)]).tolist():
            short = np.flatnonzero(lengths == n)
            self.windows[n] = Lookup.of(hash_grams(words.hashes, n)[words.bounds[short]], short)
        # Most fingerprints occur in no item; a table over their low bits rejects those quickly.
        self._table = np.zeros(1 << max(16, len(self.prints).bit_length() + 3), bool)
        self._table[self._low(self.prints)] = True

    def _low(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & np.uint64(len(self._table) - 1)

    def hits(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length: it, the word positions of found windows, their index in the lookup."""
        positions, values = fingerprints(hashes, bounds)
        likely = self._table[self._low(values)]
        positions = positions[likely][np.isin(values[likely], self.prints)]
        around = np.unique(np.add.outer(positions, np.arange(GRAM - WINDOW, 1)))
        for n, lookup in self.windows.items():
            fits = gram_starts(bounds, n)
            starts = around[around >= 0] if n == WINDOW else np.arange(len(hashes))
            starts = starts[fits[starts]]
            if n == WINDOW:
                grams = _grams_at(hashes, starts, n)
            else:
                grams = hash_grams(hashes, n)[starts]
            at = lookup.find(grams)
            yield n, starts[at >= 0], at[at >= 0]


def _grams_at(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """``hash_grams(hashes, n)[starts]`` for few starts."""
    return hash_grams(hashes[np.add.outer(starts, np.arange(n))].ravel(), n)[::n] if len(starts) else starts.astype(np.uint64)


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Benchmark]:
    ids: list[str | None] = []
    texts: list[str | None] = []
    size = 0
    for row in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len((row[1] or "").encode())
        if size >= BLOCK_BYTES:
            yield Benchmark(ids, texts)
            ids, texts, size = [], [], 0
    yield Benchmark(ids, texts)


def find_passages(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are ranges ``start, end`` of words (end excluded) covered by windows that occur in the
    benchmark, and ``n_hit`` counts the words in them. ``items`` are the ids, as strings in order, of
    the items those windows come from. Texts without words and an empty benchmark give empty
    lists. Items without an id mark words but are not listed.
    """
    docs, blocks = docs.select(id_column, text), _blocks(benchmark, item_id, item_text)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        found = _search(docs, first, text)
    else:
        # Ids may repeat or be null, so rows are numbered; stored, the numbers are the same in every pass.
        row = free_name(docs.columns, "row")
        docs = docs.withColumn(row, F.monotonically_increasing_id()).checkpoint()
        parts = [_search(docs, block, text) for block in chain([first, second], blocks)]
        found = reduce(DataFrame.union, parts).groupBy(row, id_column).agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.select(id_column, "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items")


def _covered(spans: Column) -> Column:
    """How many words sorted, possibly overlapping spans cover."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["end"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["end"], span["end"]).alias("end"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def _search(docs: DataFrame, block: Benchmark, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    fields = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    keep = [c for c in docs.columns if c != text]
    found = with_text_result(docs, "found", fields, lambda: lambda texts: _find(texts, shared.value),
                             text=text, keep=keep)
    return found.select(*keep, "found.*")


def _find(texts: pa.Array, block: Benchmark) -> list[pa.Array]:
    n_words = np.zeros(len(texts), np.int64)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for first, end, data, offsets in text_runs(texts):
        hashes, bounds, _ = hash_words(data, offsets)
        n_words[first:end] = np.diff(bounds)
        change = np.zeros(len(hashes) + 1, np.int64)
        for n, starts, found in block.hits(hashes, bounds):
            np.add.at(change, starts, 1)
            np.add.at(change, starts + n, -1)
            lookup = block.windows[n]
            owners = np.searchsorted(bounds, starts, side="right") - 1
            for doc, at in np.unique(np.stack([owners, found], 1), axis=0):
                items[first + doc].update(block.ids[i] for i in lookup.items[lookup.first[at]:lookup.first[at + 1]])
        covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        # A range that runs on into the next text is cut there.
        cuts = np.zeros(len(covered), bool)
        cuts[1:] = covered[1:] != covered[:-1]
        inner = np.unique(bounds[1:-1])
        inner = inner[(inner > 0) & (inner < len(hashes))]
        both = inner[covered[inner] & covered[inner + 1]]
        starts = np.sort(np.concatenate([np.flatnonzero(cuts & covered) - 1, both]))
        ends = np.sort(np.concatenate([np.flatnonzero(cuts & ~covered) - 1, both]))
        owners = np.searchsorted(bounds, starts, side="right") - 1
        for doc, a, b in zip(owners.tolist(), (starts - bounds[owners]).tolist(), (ends - bounds[owners]).tolist()):
            spans[first + doc].append({"start": a, "end": b})
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return [pa.array(n_words), pa.array(spans, span),
            pa.array([sorted(s - {None}) for s in items], pa.list_(pa.string()))]
