"""Words of many texts at once, as 64-bit hashes in flat numpy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
Every byte has a fixed random 64-bit value, and a word's hash is the polynomial of its
bytes' values modulo 2**64, taken from running sums, so no loop visits single words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_codes = np.arange(256)
_upper = (_codes >= ord("A")) & (_codes <= ord("Z"))
_lower = np.where(_upper, _codes + 32, _codes)
IS_WORD = (_codes >= 128) | ((_lower >= ord("a")) & (_lower <= ord("z"))) | ((_codes >= ord("0")) & (_codes <= ord("9")))
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 64, 256, dtype=np.uint64)[_lower]

_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the longest table so far is kept."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Words(NamedTuple):
    hashes: np.ndarray  # one per word, in text order
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]
    ends: np.ndarray  # the byte after each word


def hash_words(data: np.ndarray, offsets: np.ndarray, inside_word: np.ndarray = IS_WORD) -> Words:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``.

    ``inside_word`` says for each byte value whether it belongs to words.
    """
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64))
    inside = inside_word[data]
    edge = np.empty(len(data), bool)
    edge[0] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:])
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True  # a word ends with its text
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(data))
    is_word = inside[starts]
    starts, ends = starts[is_word], ends[is_word]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, offsets), ends)


def hash_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words, by the position of its first word.

    Runs may cross from one text to the next; the caller leaves those out.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i:len(hashes) - n + 1 + i]
    return mix(total)


def gram_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """True for each word position from which ``n`` words of the same text follow."""
    count = int(bounds[-1])
    fits = np.zeros(count, bool)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    np.less_equal(np.arange(count) + n, ends, out=fits)
    return fits


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp fingerprints of the spans ``values[starts:ends]``, from prefix sums of one polynomial.

    Equal spans have equal fingerprints wherever they stand.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])
