"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over character n-grams
tells the languages that have the bit from those that have not; it is a multinomial naive
Bayes classifier, so all of them come from one table of n-gram counts per language. A text gets a
margin for each bit, and the language whose codeword has the smallest loss wins. Bits that
separate their two sides poorly in training weigh less, and a few wrong bits are corrected by
the others. A close runner-up marks the text as ambiguous.

N-grams are runs of three bytes of the lower-cased text with everything but letters as spaces, hashed
into a fixed number of buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.rows import free_name, text_runs, with_text_result
from tillroll.llm.sampling import sample_per_class

SAMPLE_PER_LANGUAGE = 5_000  # labelled documents of each language to learn from
BUCKETS = 1 << 15
UNDETERMINED = "und"
AMBIGUOUS = 0.9  # scores below this are flagged

_codes = np.arange(256)
_LETTER = (_codes >= 128) | ((_codes | 32 >= ord("a")) & (_codes | 32 <= ord("z")) & (_codes >= 65))
_FOLDED = np.where(_LETTER, np.where(_codes < 128, _codes | 32, _codes), 32).astype(np.uint32)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte; texts end in spaces."""
    first = _FOLDED[data]
    second, third = (np.append(first[n:], np.full(min(n, len(first)), 32, np.uint32)) for n in (1, 2))
    ends = offsets[1:][np.diff(offsets) > 0]
    second[ends - 1] = third[ends - 1] = 32
    third[np.maximum(ends - 2, 0)] = 32
    joined = (first << np.uint32(16)) | (second << np.uint32(8)) | third
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to 7 languages get every way of parting them; more get about ten bits for each
    doubling, drawn with a fixed seed, and no two alike.
    """
    if languages <= 7:
        parts = np.arange(1, 1 << max(languages - 1, 1))
        return np.where(parts >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    draw = np.random.default_rng(7)
    while True:
        code = draw.choice([-1.0, 1.0], (languages, 10 * int(np.ceil(np.log2(languages)))))
        if len(np.unique(code, axis=0)) == languages and (np.abs(code.sum(0)) < languages).all():
            return code


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x buckets: log-ratio of each n-gram
    scale: np.ndarray  # bits: typical margin in training
    trust: np.ndarray  # bits: how well each separates its sides


def learn_languages(labelled: DataFrame, *, language: str = "lang", text: str = "text",
                    id_column: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit on about ``per_language`` documents of each non-null language."""
    rows = labelled.select(id_column, text, language).where(F.col(language).isNotNull())
    sample = sample_per_class(rows, language, id_column, per_language).select(language, text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), object)
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            for first, end, data, offsets in text_runs(texts):
                buckets = gram_buckets(data, offsets)
                owner = np.repeat(labels[first:end], np.diff(offsets))
                for label in set(labels[first:end]):
                    counted = np.bincount(buckets[owner == label], minlength=BUCKETS)
                    totals[label] = totals.get(label, 0) + counted
        yield pa.RecordBatch.from_pydict({"language": pa.array(list(totals), pa.string()),
                                          "counts": pa.array([c.tolist() for c in totals.values()], pa.list_(pa.int64()))})

    # One row of BUCKETS counts for each task and language.
    partial = sample.mapInArrow(run, "language string, counts array<long>")
    summed = (partial.select("language", F.posexplode("counts").alias("bucket", "n")).where("n > 0")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    return _fit(summed)


def _fit(summed) -> Model:
    languages = sorted(summed["language"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, summed["language"]), summed["bucket"]] = summed["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True) if languages else counts
    code = codewords(len(languages))
    if len(languages) < 2:
        return Model(languages, code, np.zeros((0, BUCKETS), np.float32), np.ones(0), np.ones(0))
    sides = [np.log((shares[bit > 0]).mean(0)) - np.log((shares[bit < 0]).mean(0)) for bit in code.T]
    weights = np.stack(sides).astype(np.float32)
    margins = shares @ weights.T * code  # of a typical text of each language, by bit
    scale = np.maximum(margins.mean(0), 1e-6)
    trust = np.clip(margins.min(0) / scale, 0.05, 1)
    return Model(languages, code, weights, scale, trust)


def identify_language(docs: DataFrame, model: Model, *, name: str = "language", text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``language, score, ambiguous``.

    Texts without a letter, null and empty ones included, are ``und`` with score 0. So is
    every text when no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: _identify(shared.value, texts)

    name = free_name(keep or docs.columns, name)
    return with_text_result(docs, name, "language string, score double, ambiguous boolean", start, text=text, keep=keep)


def _identify(model: Model, texts: pa.Array) -> list[pa.Array]:
    margins = np.zeros((len(texts), len(model.weights)))
    lettered = np.zeros(len(texts), bool)
    for first, end, data, offsets in text_runs(texts):
        buckets = gram_buckets(data, offsets)
        filled = np.flatnonzero(np.diff(offsets)) + first
        starts = offsets[filled - first]
        if not len(filled):
            continue
        # Plain spaces say nothing about the language.
        solid = np.add.reduceat(_LETTER[data], starts, dtype=np.int64)
        lettered[filled] = np.add.reduceat(_LETTER[data] & (data < 128), starts, dtype=np.int64) > 0
        for bit, weights in enumerate(model.weights):
            margins[filled, bit] = np.add.reduceat(weights[buckets], starts, dtype=np.float64) / np.maximum(solid, 1)
    for i in np.flatnonzero(~lettered):
        lettered[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    if not model.languages:
        lettered[:] = False
        return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts))), pa.array(~lettered)]
    bits = np.clip(margins / model.scale, -3, 3)
    losses = np.stack([(model.trust * np.exp(-bits * word)).sum(1) for word in model.code], 1) / max(model.trust.sum(), 1e-9)
    chances = np.exp(-4 * (losses - losses.min(1, keepdims=True)))
    score = np.where(lettered, 1 / chances.sum(1), 0.0)
    best = np.where(lettered, np.array(model.languages, object)[losses.argmin(1)], UNDETERMINED)
    return [pa.array(best.tolist(), pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)]
