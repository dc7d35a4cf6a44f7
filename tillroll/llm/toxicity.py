"""Toxicity of texts by a weighted lexicon that is learned from labelled documents.

Texts are folded before they are searched, so that disguised words match: look-alike letters of
other scripts, digits and signs that stand for letters, and case. The lexicon holds whole
words and word beginnings. Each was found in many toxic and hardly any other documents and weighs
its log-odds. One Aho-Corasick automaton finds all of them in a single pass over a text. Hits inside
*exception phrases* do not count: words, or words with their next word, that start like
an entry but occur in documents that are not toxic.

A text's score is a logistic function of its summed weights and of its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.rows import free_name, release_memory, with_text_result
from tillroll.llm.sampling import sample_per_class

SAMPLE_PER_LABEL = 8_000  # labelled documents of each label to learn from
STEMS = (4, 5, 6)  # lengths of word beginnings considered as entries
MIN_TOXIC = 4  # toxic documents that an entry must occur in
MIN_RATIO = 30.0  # how much likelier it must be in a toxic document
# An entry needs so many contexts that, were it unrelated to toxicity, all of them would be
# toxic with at most this probability.
CHANCE = 1e-7

# Letters that look like Latin ones, then digits and signs that stand for letters. A 1 can
# stand for "i" and for "l", so "l" is folded to "i" too.
LOOK_ALIKES = dict(zip("авеикмнорстухіјѕԁԛԝαεικνορτυχ", "abeukmhopctyxijsdqwaeiknoptux"))
STAND_INS = dict(zip("0134578@$l", "oieastbasi"))


class _Fold(dict):
    """For str.translate: folded characters; everything that is no letter becomes a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        char = LOOK_ALIKES.get(char, STAND_INS.get(char, char))
        self[code] = char if char.isalpha() else " "
        return self[code]


_FOLD = _Fold()


_WORD = re.compile(r"\S+")


def fold(text: str) -> str:
    """Lower case, look-alikes and stand-ins as Latin letters, all else as spaces."""
    return f" {text.lower().translate(_FOLD)} "


def terms_of(folded: str) -> set[str]:
    """Candidate entries in a folded text: ``" word "`` and the beginnings ``" stem"`` of longer words."""
    words = set(folded.split())
    terms = {f" {w} " for w in words if len(w) > 2}
    for n in STEMS:
        terms |= {" " + w[:n] for w in words if len(w) > n}
    return terms


class Lexicon(NamedTuple):
    weights: dict[str, float]
    exceptions: frozenset[str]
    # score = logistic(bias + per_weight * log(1 + weight) + per_length * log(1 + words))
    bias: float
    per_weight: float
    per_length: float


class Matcher:
    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = ()) -> None:
        self._exceptions = frozenset(exceptions)
        self._automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self._automaton.add_word(term, (term, weight))
        if weights:
            self._automaton.make_automaton()
        self._weights = weights

    def hits(self, folded: str) -> Iterator[tuple[str, float, str, str]]:
        """Entry, weight, the word it begins or is, and that word with the next one."""
        if not self._weights:
            return
        for end, (term, weight) in self._automaton.iter(folded):
            start = end + 2 - len(term)
            stop = folded.index(" ", start)
            after = _WORD.search(folded, stop)
            word = folded[start:stop]
            yield term, weight, word, f"{word} {after[0]}" if after else word

    def weight(self, folded: str) -> float:
        return sum(w for _, w, word, phrase in self.hits(folded)
                   if word not in self._exceptions and phrase not in self._exceptions)


def learn_lexicon(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", text: str = "text",
                  id_column: str = "doc_id", per_label: int = SAMPLE_PER_LABEL) -> Lexicon:
    """Fit a lexicon on about ``per_label`` documents of each label (1 toxic, 0 not; others ignored).

    Without toxic documents the lexicon is empty and every text scores near 0.
    """
    rows = labels.select(id_column, F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    # The sample is bounded by ``per_label``, so it is broadcast and the texts stay where they are.
    chosen = F.broadcast(sample_per_class(rows, "label", id_column, per_label))
    sample = docs.select(id_column, text).join(chosen, id_column).select("label", text)
    totals, counts = _count_terms(sample, text)
    candidates = _candidates(totals, counts)
    found = _hits_by_document(sample, text, candidates)
    return _fit(totals, candidates, found)


def _count_terms(sample: DataFrame, text: str) -> tuple[dict[int, int], list]:
    """Documents of each label, and the toxic and other documents of terms that are much likelier in toxic ones."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for label, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if label else clean).update(terms_of(fold(value or "")) | {""})
        terms = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                          "toxic": pa.array([toxic[t] for t in terms], pa.int64()),
                                          "clean": pa.array([clean[t] for t in terms], pa.int64())})

    # The empty term counts all documents.
    counts = (sample.mapInArrow(run, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= MIN_TOXIC) | (F.col("term") == "")).checkpoint())
    total = counts.where("term = ''").first()
    if total is None:
        return {1: 0, 0: 0}, []
    ratio = (F.col("toxic") + 0.5) / (total["toxic"] + 1) / ((F.col("clean") + 0.5) / (total["clean"] + 1))
    return {1: total["toxic"], 0: total["clean"]}, counts.where((F.col("term") != "") & (ratio >= MIN_RATIO)).collect()


def _candidates(totals: dict[int, int], counts: list) -> dict[str, float]:
    def weight(row) -> float:
        return math.log((row["toxic"] + 0.5) / (totals[1] + 1)) - math.log((row["clean"] + 0.5) / (totals[0] + 1))

    return {r["term"]: weight(r) for r in counts}


def _hits_by_document(sample: DataFrame, text: str, candidates: dict[str, float]) -> list:
    """For each sampled document: label, words, candidates in it with the phrases around them, and how often each occurs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(candidates)
        for batch in batches:
            rows = []
            for label, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                folded = fold(value or "")
                rows.append({"label": label, "words": len(folded.split()),
                             "hits": [{"term": t, "word": w, "phrase": p, "n": n} for (t, w, p), n in
                                      Counter((t, w, p) for t, _, w, p in matcher.hits(folded)).items()]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    hit = pa.struct([("term", pa.string()), ("word", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
    schema = pa.schema([("label", pa.int32()), ("words", pa.int64()), ("hits", pa.list_(hit))])
    return sample.mapInArrow(run, "label int, words long, hits array<struct<term:string,word:string,phrase:string,n:long>>").collect()


def _fit(totals: dict[int, int], candidates: dict[str, float], found: list) -> Lexicon:
    # A word that merely stands in a copied toxic document has the same neighbours in every
    # copy, so an entry is supported by its different contexts, not by its documents.
    contexts = defaultdict(set)
    for row in found:
        if row["label"]:
            for hit in row["hits"]:
                contexts[hit["term"]].add(hit["phrase"])
    share = totals[1] / max(1, totals[1] + totals[0])
    needed = max(MIN_TOXIC, math.log(CHANCE) / math.log(share)) if 0 < share < 1 else MIN_TOXIC
    chosen: dict[str, float] = {}
    for term in sorted(contexts, key=lambda t: (-len(contexts[t]), -len(t), t)):
        # Of a word and its beginning, the one with more contexts stands for both.
        if len(contexts[term]) >= needed and not any(t.startswith(term) or term.startswith(t) for t in chosen):
            chosen[term] = candidates[term]
    phrases = {1: Counter(), 0: Counter()}
    for row in found:
        phrases[row["label"]].update({p for h in row["hits"] if h["term"] in chosen for p in (h["word"], h["phrase"])})
    exceptions = frozenset(p for p, n in phrases[0].items() if n > phrases[1][p])
    weights = [sum(chosen[h["term"]] * h["n"] for h in r["hits"] if h["term"] in chosen
                   and h["word"] not in exceptions and h["phrase"] not in exceptions) for r in found]
    x = np.stack([np.ones(len(found)), np.log1p(weights), np.log1p([r["words"] for r in found])], 1)
    fitted = _logistic(x, np.array([r["label"] for r in found], float)) if found else np.array([-5.0, 0, 0])
    return Lexicon(chosen, exceptions, *map(float, fitted))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - ridge * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        beta += np.linalg.solve(curve, slope)
    return beta


def score_toxicity(docs: DataFrame, lexicon: Lexicon, *, name: str = "toxicity", text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``score`` (0 to 1) and ``weight``, the summed lexicon weights.

    Null and empty texts score as texts without hits.
    """
    def start() -> Callable[[pa.Array], list[pa.Array]]:
        matcher = Matcher(lexicon.weights, lexicon.exceptions)
        return lambda texts: _score(matcher, lexicon, texts)

    name = free_name(keep or docs.columns, name)
    return with_text_result(docs, name, "score double, weight double", start, text=text, keep=keep)


def _score(matcher: Matcher, lexicon: Lexicon, texts: pa.Array) -> list[pa.Array]:
    weights, words = np.zeros(len(texts)), np.zeros(len(texts))
    for i, text in enumerate(texts):
        folded = fold(text.as_py())
        weights[i], words[i] = matcher.weight(folded), folded.count(" ") - 1
    at = lexicon.bias + lexicon.per_weight * np.log1p(weights) + lexicon.per_length * np.log1p(words)
    return [pa.array(1 / (1 + np.exp(-np.clip(at, -30, 30)))), pa.array(weights)]
