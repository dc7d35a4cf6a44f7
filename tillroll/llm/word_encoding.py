"""Byte-pair encoding of whole texts by walking a trie of their distinct words.

The vocabulary is one whose merges never leave a word. A BPE encoding has a property that makes
prefixes shareable: the encoding of a prefix is fixed by its last token and the encoding of what
comes before that token. The last token is the one suffix of the prefix that is a token and
that BPE leaves apart from the token before it. So each node of a trie of words needs only its
last token, and words with a common prefix share that work.

Words are visited in sorted order, which is the depth-first order of their trie: the nodes on the
path to the current word are a stack, and the next word keeps the part of it that it shares.

Each task encodes the distinct words of a batch once and puts the documents together from them.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillroll.llm.rows import free_name, with_text_result

# Encodings of this many words are remembered between batches (about 100 MB a task).
REMEMBERED = 300_000


def byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves, the others for characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordTrieEncoder:
    """Encodes words with the merges of a ``tokenizers`` BPE file that marks word ends."""

    def __init__(self, tokenizer: bytes) -> None:
        spec = json.loads(tokenizer)
        model = spec["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._end: str = model["end_of_word_suffix"]
        # Tokens into which their own characters merge; BPE gives no others.
        self._whole = {t for t in self._ids if len(self._merge(self._symbols(t))) == 1}
        # By the last two characters of a prefix or word: the lengths of tokens that may end it.
        self._inner = self._lengths(t for t in self._whole if not t.endswith(self._end))
        self._final = self._lengths(t[:-len(self._end)] for t in self._whole if t.endswith(self._end))
        self._apart: dict[tuple[str, str], bool] = {}
        self.written_ids = {token: str(i) for token, i in self._ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}

    @staticmethod
    def _lengths(tokens: Iterable[str]) -> dict[str, list[int]]:
        found = defaultdict(set)
        for token in tokens:
            found[token[-2:]].add(len(token))
        return {end: sorted(lengths, reverse=True) for end, lengths in found.items()}

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self._end):
            stem = token[:-len(self._end)]
            return [*stem[:-1], stem[-1] + self._end]
        return list(token)

    def _merge(self, symbols: list[str]) -> list[str]:
        """Plain BPE: join the best-ranked pair, leftmost first, until none is left."""
        while len(symbols) > 1:
            pairs = [self._ranks.get(p, len(self._ranks)) for p in zip(symbols, symbols[1:])]
            best = min(pairs)
            if best == len(self._ranks):
                break
            at = pairs.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _stay_apart(self, left: str, right: str) -> bool:
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > REMEMBERED:
                self._apart.clear()
            merged = self._merge(self._symbols(left) + self._symbols(right))
            known = self._apart[left, right] = merged == [left, right]
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, list[str]]:
        """The tokens of each distinct word (in byte characters)."""
        encoded = {}
        last = [""]  # last token of the current word's prefixes, by length
        previous = ""
        for word in sorted(words):
            n = len(word) - 1  # the last character carries the word's end, so it is a leaf
            most = min(n, len(last) - 1)
            shared = 0
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1:]
            for i in range(shared + 1, n + 1):
                last.append(self._last_token(word, i, "", last))
            tokens = [self._last_token(word, n + 1, self._end, last)]
            i = n + 1 - (len(tokens[0]) - len(self._end))
            while i:
                tokens.append(last[i])
                i -= len(last[i])
            encoded[word] = tokens[::-1]
            previous = word
        return encoded

    def _last_token(self, word: str, end: int, suffix: str, last: list[str]) -> str:
        whole, apart = self._whole, self._apart
        lengths = self._final if suffix else self._inner
        for n in lengths.get(word[max(0, end - 2):end], ()) if end > 1 else ():
            if n <= end and (token := word[end - n:end] + suffix) in whole:
                if n == end:
                    return token
                pair = last[end - n], token
                if apart[pair] if pair in apart else self._stay_apart(*pair):
                    return token
        return word[end - 1:end] + suffix



# Characters beyond Latin letters and common punctuation, and the one whose lower case is such.
_RARE = re.compile("[^\x00-\u012F\u0131-\u017F\u2010-\u2027\u2030-\u205E]")
# What the vocabulary counts as a word, for all other characters: contractions, runs of
# letters, single digits, runs of the rest.
_LETTER, _DIGIT, _SPACE = "a-zªµºß-öø-\u017F", "0-9²³¹¼½¾", "\t-\r \x85\xA0"
_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^{_SPACE}{_LETTER}{_DIGIT}]+")


class TextEncoder:
    """Encodes whole texts; keeps each word's ids and tokens as text, ready to be joined."""

    def __init__(self, tokenizer: bytes) -> None:
        self._words = WordTrieEncoder(tokenizer)
        self._file = tokenizer
        self._bytes = byte_characters()
        self._codes = {char: byte for byte, char in self._bytes.items()}
        special = self._words.special
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        # By word: its ids and its tokens, each joined by spaces.
        self._fixed_ids = {text: str(i) for text, i in special.items()}
        self._known_ids = dict(self._fixed_ids)
        self._known_tokens = {text: text for text in special}

    def split(self, text: str) -> list[str]:
        """Normalised words, and special tokens as they are."""
        if "<|" not in text:
            return self._split_plain(text)
        parts = self._special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._split_plain(part))]

    @cached_property
    def _rules(self) -> Tokenizer:
        """The library's own tokenizer, loaded only when a text needs its splitting rules."""
        return Tokenizer.from_buffer(self._file)

    def _split_plain(self, text: str) -> list[str]:
        if text.isascii():
            return _WORD.findall(text.lower())
        if not _RARE.search(text):
            return _WORD.findall(unicodedata.normalize("NFC", text).lower())
        # Unicode versions differ on what is a letter, so the vocabulary's own rules split these.
        text = self._rules.normalizer.normalize_str(text)
        pieces = self._rules.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(self._codes.__getitem__, piece)).decode() for piece, _ in pieces]

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text: number of tokens, ids joined by spaces, decoded text."""
        split = [self.split(t) for t in texts]
        ids, tokens = self._known_ids, self._known_tokens
        if len(ids) > REMEMBERED:
            for known in (ids, tokens):
                fixed = {text: known[text] for text in self._fixed_ids}
                known.clear()
                known.update(fixed)
        new = {w for w in set().union(*split) if w not in ids}
        written = {w if w.isascii() and w.isprintable() else "".join(map(self._bytes.__getitem__, w.encode())): w for w in new}
        written_ids = self._words.written_ids
        for chars, found in self._words.encode_words(written).items():
            word = written[chars]
            ids[word] = " ".join(map(written_ids.__getitem__, found))
            tokens[word] = " ".join(found)
        del new, written
        result = []
        for words in split:
            joined = " ".join(map(ids.__getitem__, words))
            n = joined.count(" ") + 1 if words else 0
            result.append((n, joined, " ".join(map(tokens.__getitem__, words))))
        return result


def encode_texts(docs: DataFrame, tokenizer: bytes, *, name: str = "encoded", text: str = "text",
                 keep: list[str] | None = None, digests: Collection[str] = ()) -> DataFrame:
    """``docs`` with a struct column ``n_tokens, ids, decoded``.

    ``ids`` are the decimal token ids joined by single spaces. ``decoded`` is what the
    vocabulary gives back for them: its tokens joined by single spaces. Those named in ``digests``
    are replaced by their SHA-256 in hex. Null and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = TextEncoder(shared.value)
        return lambda texts: _encode(encoder, texts, digests)

    name = free_name(keep or docs.columns, name)
    known_words = f"{sha256(tokenizer).hexdigest()} {sorted(digests)}"
    return with_text_result(docs, name, "n_tokens long, ids string, decoded string", start, text=text, keep=keep,
                            reuse=known_words)


def _encode(encoder: TextEncoder, texts: pa.Array, digests: Collection[str]) -> list[pa.Array]:
    counts, ids, decoded = [], [], []
    for first in range(0, len(texts), 256):
        for n, i, d in encoder.encode(texts[first:first + 256].to_pylist()):
            counts.append(n)
            ids.append(sha256(i.encode()).hexdigest() if "ids" in digests else i)
            decoded.append(sha256(d.encode()).hexdigest() if "decoded" in digests else d)
    return [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
