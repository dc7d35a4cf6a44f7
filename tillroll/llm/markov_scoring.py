"""Likelihood of texts under a hidden Markov language model trained on the corpus.

Tokens are runs of non-white-space with A-Z as a-z, and an end token after each text. They are known
by a 64-bit hash. A hidden state emits a token in two steps: first its class, then the token within the
class. The most frequent tokens are classes of their own, all others are classed by their last two
bytes, which tell languages and kinds of words apart. The probability of a token within its class
comes from its count in all training texts, smoothed as in the unigram baseline:

    unigram: (c + 0.1) / (N + 0.1 (V + 1))      within a class: (c + 0.1) / (N_k + 0.1 (V_k + 1))

with c the token's count and N, V (N_k, V_k) the number of tokens and distinct tokens (of the class).

Baum-Welch trains the states: in each pass, every partition runs forward-backward over its texts and
returns expected counts, whose sum gives the next parameters. Scoring runs the scaled forward recursion
over each whole text, which gives the exact likelihood.

The counts of frequent tokens are broadcast in a table of fixed size. All other tokens are joined to the
count table by hash; being rare, they have no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.rows import RUN_BYTES, text_runs, with_text_result
from tillroll.llm.words import hash_words, mix

STATES = 8
PASSES = 4
OWN_CLASS = 200  # most frequent tokens with a class of their own
SUFFIX_CLASSES = 256
FREQUENT = 1 << 19  # at most this many counts are broadcast, in a table of four times as many slots
SMOOTH = 0.1
STRETCH = 128  # training texts are cut into stretches of this many tokens

_END = np.uint64(0)  # hash of the end token; no word hashes to it in practice
_IN_TOKEN = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])


class Sequences(NamedTuple):
    """Tokens of several texts, each text closed by an end token."""

    hashes: np.ndarray
    suffixes: np.ndarray  # suffix class; 0 for the end token, which has a class of its own
    bounds: np.ndarray


def tokens_of(texts: pa.Array) -> Sequences:
    """The tokens of all ``texts``; the bytes are gone through in short runs."""
    parts = [_run_tokens(data, offsets) for _, _, data, offsets in text_runs(texts)]
    lengths = np.concatenate([np.diff(p.bounds) for p in parts])
    return Sequences(np.concatenate([p.hashes for p in parts]), np.concatenate([p.suffixes for p in parts]),
                     np.concatenate([[0], np.cumsum(lengths)]))


def _run_tokens(data: np.ndarray, offsets: np.ndarray) -> Sequences:
    words = hash_words(data, offsets, _IN_TOKEN)
    lengths = np.diff(words.bounds) + 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    is_word = np.ones(bounds[-1], bool)
    is_word[bounds[1:] - 1] = False
    hashes = np.full(bounds[-1], _END)
    hashes[is_word] = words.hashes
    suffixes = np.zeros(bounds[-1], np.int32)
    if len(words.hashes):
        last, before = data[words.ends - 1], data[np.maximum(words.ends - 2, 0)]
        pair = (last.astype(np.uint64) << np.uint64(8)) | (before | 32)
        suffixes[is_word] = mix(pair + np.uint64(1)) % np.uint64(SUFFIX_CLASSES)
    return Sequences(hashes, suffixes, bounds)


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``token, suffix, n`` for every distinct token of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _slices(batch.column(0), 32 * RUN_BYTES):
                part = tokens_of(texts)
                tokens, first, n = np.unique(part.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(part.suffixes[first]),
                                                  pa.array(n)], names=["token", "suffix", "n"])

    counted = docs.select(text).mapInArrow(run, "token long, suffix int, n long")
    # Two words may share a hash but not a suffix; they then count as one.
    return counted.groupBy("token").agg(F.min("suffix").alias("suffix"), F.sum("n").alias("n"))


def _slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``slice_bytes``, with nulls as empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for first, end, _, _ in text_runs(texts, slice_bytes):
        yield texts[first:end]


class Vocabulary(NamedTuple):
    total: int  # N
    distinct: int  # V
    own: np.ndarray  # sorted hashes of tokens with a class of their own
    keys: np.ndarray  # slots of the table of frequent tokens: hash, and count
    counts: np.ndarray
    log_norm: np.ndarray  # by class: log10(N_k + 0.1 (V_k + 1))

    @property
    def base_norm(self) -> float:
        return float(np.log10(self.total + SMOOTH * (self.distinct + 1)))

    def classes(self, part: Sequences) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, part.hashes), len(self.own) - 1)
        return np.where(self.own[at] == part.hashes, SUFFIX_CLASSES + at, part.suffixes)

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens are in the table, and their counts."""
        slots = hashes >> np.uint64(65 - len(self.keys).bit_length())
        return self.keys[slots] == hashes, self.counts[slots]


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals, classes and the table of frequent tokens, from the token counts."""
    groups = counts.groupBy("suffix", _size_class(F.col("n")).alias("size")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    by_size = groups.groupby("size")["types"].sum().sort_index(ascending=False).cumsum()
    fitting = by_size[by_size <= FREQUENT]
    least = int(fitting.index[-1]) if len(fitting) else int(by_size.index[0]) + 1 if len(by_size) else 0
    frequent = counts.where(_size_class(F.col("n")) >= least).toPandas().sort_values("n", kind="stable")
    own = frequent.tail(OWN_CLASS)
    own = np.union1d(own["token"].to_numpy(np.int64).view(np.uint64), _END)
    sums = np.zeros((2, SUFFIX_CLASSES + len(own)))
    np.add.at(sums, (slice(None), groups["suffix"].to_numpy(int)), groups[["n", "types"]].to_numpy(float).T)
    hashes = frequent["token"].to_numpy(np.int64).view(np.uint64)
    n, suffix = frequent["n"].to_numpy(np.int64), frequent["suffix"].to_numpy(int)
    at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
    alone = own[at] == hashes
    for sign, where in ((-1, suffix[alone]), (1, SUFFIX_CLASSES + at[alone])):
        np.add.at(sums[0], where, sign * n[alone])
        np.add.at(sums[1], where, sign)
    # Of tokens that meet in a slot, the most frequent stays; the others are joined like rare ones.
    slots = 4 * FREQUENT
    keys, values = np.full(slots, ~np.uint64(0)), np.zeros(slots, np.int64)
    slot = hashes >> np.uint64(65 - slots.bit_length())
    keys[slot], values[slot] = hashes, n
    return Vocabulary(int(groups["n"].sum()), int(groups["types"].sum()), own, keys, values,
                      np.log10(sums[0] + SMOOTH * (sums[1] + 1)))


def _size_class(n: Column) -> Column:
    """Counts in eighths of a doubling."""
    return F.floor(F.log2(n) * 8)


class States(NamedTuple):
    start: np.ndarray  # of a text
    within: np.ndarray  # of a stretch that begins within a text
    move: np.ndarray
    emit: np.ndarray  # classes x states


def train_states(docs: DataFrame, vocabulary: Broadcast[Vocabulary], text: str = "text",
                 states: int = STATES, passes: int = PASSES) -> States:
    """Baum-Welch over all of ``docs``; expected counts are summed across partitions."""
    classes = len(vocabulary.value.log_norm)
    draw = np.random.default_rng(11)
    emit = draw.dirichlet(np.ones(classes) * 2, states).T
    even = np.full(states, 1 / states)
    model = States(even, even, 0.9 * np.eye(states) + 0.1 / states, emit)
    for _ in range(passes):
        model = _next(model, _expected(docs.select(text), vocabulary, model))
    return model


def _expected(texts: DataFrame, vocabulary: Broadcast[Vocabulary], model: States) -> np.ndarray:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for texts in _slices(batch.column(0), 4 * RUN_BYTES):
                part = tokens_of(texts)
                total = total + expected_counts(vocabulary.value.classes(part), part.bounds, shared.value)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "n"])

    summed = texts.mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    states = len(model.start)
    result = np.zeros(states * (2 + states + len(model.emit)))
    result[summed["at"].to_numpy(int)] = summed["n"]
    return result.reshape(-1, states)


def _next(old: States, counts: np.ndarray) -> States:
    states = len(old.start)
    counts = counts + 1e-3  # no class or move is ever impossible
    start, within, move, emit = np.split(counts, [1, 2, 2 + states])
    return States(start[0] / start.sum(), emit.sum(0) / emit.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def expected_counts(classes: np.ndarray, bounds: np.ndarray, model: States) -> np.ndarray:
    """Forward-backward over stretches of the texts; flat rows: start, within, moves, emissions."""
    states = len(model.start)
    firsts = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(bounds[:-1], bounds[1:])])
    lengths = np.minimum(np.append(firsts[1:], bounds[-1]) - firsts, STRETCH)
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    opens = np.isin(firsts, bounds[:-1])
    active = np.searchsorted(-lengths, -np.arange(STRETCH), side="left")  # stretches longer than t
    emit, move = model.emit.astype(np.float32), model.move.astype(np.float32)
    ahead, likely, scales = [], [], []
    now = np.where(opens[:, None], model.start, model.within).astype(np.float32)
    for t in range(int(lengths[0])):
        n = active[t]
        seen = emit[classes[firsts[:n] + t]]
        now = (now[:n] @ move if t else now[:n]) * seen
        scale = now.sum(1, keepdims=True)
        now /= scale
        ahead.append(now)
        likely.append(seen)
        scales.append(scale)
    moves = np.zeros((states, states))
    emitted = np.zeros((len(classes), states), np.float32)
    back = np.ones((0, states), np.float32)
    for t in range(len(ahead) - 1, -1, -1):
        n = active[t]
        if t + 1 < len(ahead):
            m = active[t + 1]
            weighed = back * likely[t + 1] / scales[t + 1]
            moves += ahead[t][:m].T @ weighed
            back = weighed @ move.T
        back = np.concatenate([back, np.ones((n - len(back), states), np.float32)])
        emitted[firsts[:n] + t] = ahead[t] * back
    by_class = np.stack([np.bincount(classes, emitted[:, s], len(emit)) for s in range(states)], 1)
    first = emitted[firsts]
    return np.concatenate([first[opens].sum(0)[None], first[~opens].sum(0)[None], moves * model.move, by_class]).ravel().astype(float)


def sequence_likelihood(classes: np.ndarray, bounds: np.ndarray, model: States) -> np.ndarray:
    """log10 probability of each text's class sequence, by the scaled forward recursion."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = bounds[:-1][order], lengths[order]
    total = np.zeros(len(firsts))
    now = np.tile(model.start, (len(firsts), 1))
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for t in range(longest):
        n = active[t]
        now = (now[:n] @ model.move if t else now) * model.emit[classes[firsts[:n] + t]]
        scale = now.sum(1)
        total[:n] += np.log10(scale)
        now /= scale[:, None]
    result = np.zeros(len(firsts))
    result[order] = total
    return result


def score_texts(docs: DataFrame, training: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                states: int = STATES, passes: int = PASSES) -> DataFrame:
    """One row per document: its id, ``n_tokens, n_known, train_tokens, base_score, score``.

    ``base_score`` is the unigram log10 probability, ``score`` that of the hidden Markov model. Null and
    empty texts are a lone end token. Without training texts every token is unknown.
    """
    context = docs.sparkSession.sparkContext
    counts = count_tokens(training, text).checkpoint()
    vocabulary = context.broadcast(learn_vocabulary(counts))
    model = context.broadcast(train_states(training, vocabulary, text, states, passes))

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: _score(texts, vocabulary.value, model.value)

    fields = ("n_tokens long, n_known long, counted double, classes double, "
              "rare array<struct<token: long, times: long>>")
    scored = with_text_result(docs, "found", fields, start, text=text, keep=[id_column]).select(id_column, "found.*")
    # Ids may repeat or be null, so rows are numbered.
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
    joined = rare.join(counts.select("token", "n"), "token", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("rare_counted"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    known = vocabulary.value
    return scored.drop("rare").join(joined, "row", "left").select(
        id_column, "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * known.base_norm).alias("base_score"),
        (counted + F.col("classes")).alias("score"))


def _score(texts: pa.Array, vocabulary: Vocabulary, model: States) -> list[pa.Array]:
    """Per text: tokens, known ones, sum of log10(c + 0.1) over frequent ones, class part, rare tokens."""
    columns: list[list[np.ndarray]] = [[], [], [], []]
    sizes, tokens, times = [], [], []
    for run in _slices(texts, 8 * RUN_BYTES):
        part = tokens_of(run)
        classes = vocabulary.classes(part)
        frequent, n = vocabulary.lookup(part.hashes)
        starts = part.bounds[:-1]
        log_counts = np.where(frequent, np.log10(n + SMOOTH), 0.0)
        class_part = sequence_likelihood(classes, part.bounds, model) - np.add.reduceat(vocabulary.log_norm[classes], starts)
        for column, values in zip(columns, (np.diff(part.bounds), np.add.reduceat(frequent, starts, dtype=np.int64),
                                            np.add.reduceat(log_counts, starts), class_part)):
            column.append(values)
        owners = np.repeat(np.arange(len(run)), np.diff(part.bounds))[~frequent]
        hashes = part.hashes[~frequent]
        order = np.lexsort((hashes, owners))
        owners, hashes = owners[order], hashes[order]
        new = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1]))[:len(owners)])
        sizes.append(np.bincount(owners[new], minlength=len(run)))
        tokens.append(hashes[new].view(np.int64))
        times.append(np.diff(np.append(new, len(owners))))
    if not sizes:
        return [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                                          pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int64())])))]
    pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(tokens)), pa.array(np.concatenate(times))], names=["token", "times"])
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return [*(pa.array(np.concatenate(c)) for c in columns), pa.ListArray.from_arrays(offsets, pairs)]
