"""Collocations: phrases of two to four words that occur together more often than their parts do apart.

Texts are split into pieces at punctuation and line breaks, and pieces into words. Every run of up to four
words in a piece is an n-gram. N-grams are known by Rabin-Karp fingerprints, which numpy takes from prefix
polynomials over the bytes of words and over the words of texts:

1. A first pass counts n-grams by the first 32 bits of their fingerprints, two bytes for each distinct one of a task.
   N-grams that share these bits count together, so no count is too low. Those that may be frequent are marked in a
   bitmap of fixed size, which is broadcast.
2. A second pass counts the marked n-grams whose shorter parts are marked too. Beside each count goes a pointer to one
   occurrence and a second, independent fingerprint.
3. Frequent n-grams are read from the text at their pointers; no other phrase is ever materialised. Where the
   second fingerprints of one count differ, different phrases collided, and these are counted again by their text.

Scores and the removal of phrases within longer ones are joins over the frequent phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.llm.rows import broadcast_if_small, text_runs
from tillroll.llm.words import hash_spans, mix
from tillroll.session import materialize

LONGEST = 4  # words in a phrase
LEAST = 30  # occurrences of a phrase
NESTED_PERCENT = 80  # a phrase goes if a longer one around it occurs at least this often in comparison
PER_LANGUAGE = 2000
SCALE = 2_000_000  # score of a phrase whose parts never occur without each other
BITS = 1 << 27  # of the bitmap of n-grams that may be frequent: 16 MB
COUNTED = 1 << 24  # n-grams that the first pass gathers before it counts them: 64 MB a task
COUNT_BYTES = 2 << 20  # text whose n-grams are counted at a time

_codes = np.arange(256)
_BREAKS = np.isin(_codes, [*b".,;:!?\n\v\f\r"])
_IN_WORD = ~_BREAKS & ~np.isin(_codes, [*b" \t"])
_lower = np.where((_codes >= ord("A")) & (_codes <= ord("Z")), _codes + 32, _codes)
# Two independent sets of byte values, for the fingerprint and for the second one that checks it.
_VALUES = np.random.default_rng(20240307).integers(1, 1 << 64, (2, 256), np.uint64)[:, _lower]
_WORDS = [re.compile(rb"[^ \t.,;:!?\n-\r]+(?:[ \t]+[^ \t.,;:!?\n-\r]+){%d}" % n) for n in range(LONGEST)]


class Grams(NamedTuple):
    """N-grams of several texts."""

    prints: np.ndarray
    # The following are empty where n-grams are only counted.
    checks: np.ndarray  # the second fingerprint
    texts: np.ndarray  # position of the text
    spans: np.ndarray  # where it begins, times 8, and its number of words

    def take(self, which: np.ndarray) -> Grams:
        return Grams(*(part[which] for part in self))


def grams_of(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, longest: int = LONGEST,
             frequent: np.ndarray | None = None, mask: int = -1) -> Grams:
    """The n-grams of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Without ``frequent`` these are only counted. With that bitmap, n-grams that are marked there with all their parts are
    returned in full, and each word also gives an n-gram of no words, which counts the words of a language.
    ``mask`` narrows fingerprints, for tests.
    """
    inside = _IN_WORD[data]
    edge = np.append(True, inside[1:] != inside[:-1]) if len(data) else np.zeros(0, bool)
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    # Words of one piece have the same number of breaks before them and the same text.
    breaks = np.append(0, np.cumsum(_BREAKS[data]))[starts]
    words = [hash_spans(values[data], starts, ends) for values in (_VALUES if frequent is not None else _VALUES[:1])]
    language = languages.astype(np.uint64)[owner]

    def prints(at: np.ndarray, size: int, kind: int) -> np.ndarray:
        found = mix(hash_spans(words[kind], at, at + size) + language[at] * np.uint64(2 * size + 3))
        return found if kind else found & np.uint64(mask & (1 << 64) - 1)

    found: list[Grams] = []
    at = np.arange(len(starts))
    whole = at  # where the n-grams of the last size begin
    none = np.zeros(0, np.int64)
    for size in range(frequent is None, longest + 1):
        if size > 1:
            at = whole[whole + size <= len(starts)]
            last = at + size - 1
            at = at[(breaks[at] == breaks[last]) & (owner[at] == owner[last])]
            if frequent is not None:
                follows = np.zeros(len(starts) + 1, bool)
                follows[whole] = True
                at = at[follows[at + 1]]
        found_prints = prints(at, size, 0)
        if frequent is not None and size:
            marked = _is_marked(frequent, found_prints)
            at, found_prints = at[marked], found_prints[marked]
        if size:
            whole = at
        if frequent is None:
            found.append(Grams(found_prints, none, none, none))
        else:
            found.append(Grams(found_prints, prints(at, size, 1), owner[at], (starts[at] - offsets[owner[at]]) * 8 + size))
    return Grams(*(np.concatenate(parts) for parts in zip(*found)))


def _is_marked(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints >> np.uint64(64 - BITS.bit_length() + 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _bitmap(prints: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks the values of column ``print``."""
    at = F.shiftrightunsigned("print", 64 - BITS.bit_length() + 1)
    words = (prints.groupBy(F.shiftrightunsigned(at, 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(print, %d) & 63 as int))" % (64 - BITS.bit_length() + 1))).alias("bits"))
             .toArrow())
    bitmap = np.zeros(BITS // 64, np.uint64)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Texts, their keys and language keys, for about COUNT_BYTES at a time."""
    for batch in batches:
        texts = batch.column(0).cast(pa.large_string())
        keys, languages = (batch.column(i).to_numpy() for i in (1, 2))
        for first, end, _, _ in text_runs(texts, COUNT_BYTES):
            yield texts[first:end], keys[first:end], languages[first:end]


def _possibly_frequent(docs: DataFrame, longest: int, least: int, mask: int) -> DataFrame:
    """``print``: the first 32 bits of fingerprints that occur at least ``least`` times, the other bits 0."""
    enough = min(least, 65_535)  # higher counts need not be told apart

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for texts, _, languages in _batches(batches):
            for first, end, data, offsets in text_runs(texts):
                prints = grams_of(data, offsets, languages[first:end], longest, None, mask).prints
                gathered.append((prints >> np.uint64(32)).astype(np.uint32))
                if sum(map(len, gathered)) >= COUNTED:
                    yield _packed(gathered, enough)
                    gathered = []
        if gathered:
            yield _packed(gathered, enough)

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts = None, np.zeros(1 << 16, np.int64)  # of one range at a time

        def found() -> np.ndarray:
            return (np.flatnonzero(counts >= enough) + (now or 0) * (1 << 16)).astype(np.uint64) << np.uint64(32)

        for batch in batches:
            frequent = [np.zeros(0, np.uint64)]
            for key, ends, times in zip(*(column.to_pylist() for column in batch.columns)):
                if key != now:
                    frequent.append(found())
                    now = key
                    counts[:] = 0
                counts[np.frombuffer(ends, np.uint16)] += np.frombuffer(times, np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(frequent).view(np.int64))], names=["print"])
        yield pa.RecordBatch.from_arrays([pa.array(found().view(np.int64))], names=["print"])

    counted = docs.select("text", "doc", "language").mapInArrow(count, "range int, ends binary, times binary")
    return counted.repartition("range").sortWithinPartitions("range").mapInArrow(total, "print long")


def _packed(gathered: list[np.ndarray], enough: int) -> pa.RecordBatch:
    """How often each 32-bit number occurs: a row for each first half, with the second halves and counts as bytes."""
    numbers, times = np.unique(np.concatenate(gathered), return_counts=True)
    ranges, first = np.unique(numbers >> np.uint32(16), return_index=True)
    offsets = pa.py_buffer((np.append(first, len(numbers)) * 2).astype(np.int32))
    halves = [(numbers & np.uint32(0xFFFF)).astype(np.uint16), np.minimum(times, enough).astype(np.uint16)]
    packed = [pa.Array.from_buffers(pa.binary(), len(ranges), [None, offsets, pa.py_buffer(half)]) for half in halves]
    return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), *packed], names=["range", "ends", "times"])


def _count_grams(docs: DataFrame, longest: int, frequent: np.ndarray, mask: int) -> DataFrame:
    """``print, check, n, doc, span`` for the n-grams of each part of a task; parts are still to be summed."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, keys, languages in _batches(batches):
            parts = []
            for first, end, data, offsets in text_runs(texts):
                grams = grams_of(data, offsets, languages[first:end], longest, shared.value, mask)
                parts.append(grams._replace(texts=keys[first:end][grams.texts]))
            grams = Grams(*(np.concatenate(p) for p in zip(*parts)))
            del parts
            order = np.argsort(grams.prints, kind="stable")
            prints, checks = grams.prints[order], grams.checks[order]
            new = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1]))[:len(prints)])
            columns = (prints[new].view(np.int64), checks[new].view(np.int64), np.diff(np.append(new, len(prints))),
                       grams.texts[order[new]], grams.spans[order[new]])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["print", "check", "n", "doc", "span"])

    return docs.select("text", "doc", "language").mapInArrow(run, "print long, check long, n long, doc long, span long")


def _read_phrases(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``lang, phrase, print`` for the n-grams at the pointers ``print, doc, span``."""
    pointers = wanted.groupBy("doc").agg(F.collect_list(F.struct("print", "span")).alias("pointers"))
    texts = docs.join(broadcast_if_small(pointers.select("doc"), 8), "doc", "left_semi").dropDuplicates(["doc"]).join(pointers, "doc")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, pointers in zip(*(batch.column(i) for i in range(3))):
                data = text.as_py().encode()
                found = [(lang.as_py(), _phrase_at(data, p["span"]), p["print"]) for p in pointers.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.string(), pa.int64()))],
                                                 names=["lang", "phrase", "print"])

    return texts.select("lang", "text", "pointers").mapInArrow(run, "lang string, phrase string, print long")


def _phrase_at(text: bytes, span: int) -> str:
    start, size = divmod(span, 8)
    return b" ".join(_WORDS[size - 1].match(text, start)[0].split()).lower().decode() if size else ""


def _count_by_text(docs: DataFrame, collided: DataFrame, frequent: np.ndarray, longest: int, mask: int) -> DataFrame:
    """``lang, phrase, n`` for all phrases with a fingerprint in ``collided``, compared by their text."""
    marked = docs.sparkSession.sparkContext.broadcast((frequent, _bitmap(collided)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, wanted = marked.value
        for texts, _, languages in _batches(batches):
            for first, end, data, offsets in text_runs(texts):
                grams = grams_of(data, offsets, languages[first:end], longest, frequent, mask)
                grams = grams.take(_is_marked(wanted, grams.prints))
                content = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                phrases = [_phrase_at(content[text], span) for text, span in zip(grams.texts.tolist(), grams.spans.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(languages[first:end][grams.texts]), pa.array(phrases, pa.string()),
                                                  pa.array(grams.prints.view(np.int64))], names=["language", "phrase", "print"])

    found = docs.select("text", "doc", "language").mapInArrow(run, "language long, phrase string, print long")
    names = docs.select("language", "lang").distinct()
    return (found.groupBy("language", "phrase", "print").agg(F.count("*").alias("n"))
            .join(collided, "print", "left_semi").join(names, "language").select("lang", "phrase", "n"))


def frequent_phrases(docs: DataFrame, *, text: str = "text", language: str = "lang", least: int = LEAST,
                     longest: int = LONGEST, mask: int = -1) -> DataFrame:
    """``lang, phrase, size, n``: phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Null languages count as ``und``, null texts as empty. The empty phrase (size 0) counts the words of a language.
    Texts that repeat count each time. ``mask`` narrows the fingerprints, so that tests see collisions.
    """
    lang = F.coalesce(F.col(language).cast("string"), F.lit("und"))
    docs = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), lang.alias("lang"))
    # Pointers name a text by its hash, which needs no ids and is the same in every pass.
    docs = docs.withColumns({"doc": F.xxhash64("lang", "text"), "language": F.xxhash64("lang")})

    frequent = _bitmap(_possibly_frequent(docs, longest, least, mask))
    counted = (_count_grams(docs, longest, frequent, mask).groupBy("print")
               .agg(F.sum("n").alias("n"), F.min("check").alias("low"), F.max("check").alias("high"),
                    F.min("doc").alias("doc"), F.min_by("span", "doc").alias("span"))
               .where(F.col("n") >= least))
    counted = materialize(counted, "counted")
    alone = counted.where("low = high")
    phrases = _read_phrases(docs, alone.select("print", "doc", "span")).join(alone.select("print", "n"), "print").select("lang", "phrase", "n")
    collided = counted.where("low <> high").select("print")
    if not collided.isEmpty():
        phrases = phrases.union(_count_by_text(docs, collided, frequent, longest, mask).where(F.col("n") >= least))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return materialize(phrases.select("lang", "phrase", size.alias("size"), "n"), "phrases")


def _words_of(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(phrases: DataFrame, *, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The best ``per_language`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``phrases`` is a table of :func:`frequent_phrases`. A phrase that occurs ``a`` times is cut in two where that
    gives the lowest score ``floor(SCALE * a / (l + r))``, with ``l`` and ``r`` the occurrences of its parts (the
    first such cut counts). Phrases inside longer ones that are nearly as frequent are left out. ``n`` is the number
    of words in the language.
    """
    known = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))

    cuts = candidates.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words_of(F.lit(1), F.col("k")).alias("first"),
                       _words_of(F.col("k") + 1, F.col("size")).alias("rest"))
    cuts = cuts.join(known.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
    cuts = cuts.join(known.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Each shorter run of words inside a phrase, with the most that a longer phrase around it occurs.
    within = (candidates.where("size > 2")
              .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("long"))
              .select("lang", "a", "words", "long", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("long") + 1)).alias("from"))
              .groupBy("lang", _words_of(F.col("from"), F.col("long")).alias("phrase")).agg(F.max("a").alias("around")))
    nested = F.expr(f"cast(around as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {NESTED_PERCENT}")
    left = (scored.join(within, ["lang", "phrase"], "left").where(F.col("around").isNull() | ~nested)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # Parts of a language are ranked first, so that no task gets all of its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= per_language)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = phrases.where("size = 0").select("lang", "n")
    return (best.where(F.col("rank") <= per_language).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
