"""Token counts of whole texts, without building their token ids.

A piece of the SentencePiece model never continues across the white space in front of a word.
A text can therefore be cut before each run of spaces, and its token count is the sum over
these pre-tokens. Each task counts the pieces of every distinct pre-token once, joins the counts
to each document's pre-token frequencies and sums. The pre-tokens of a corpus are several times
its documents' size as rows, so they are not shuffled; only counts leave a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from operator import mul

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tillroll.llm.rows import free_name, with_text_result

# Counts of this many pre-tokens are remembered between batches (about 50 MB a task).
REMEMBERED = 400_000
_LONG = 200  # longer pre-tokens are counted but not remembered

_SPACE = "▁"  # how the model writes a space
_PRE_TOKEN = re.compile(" ( *[^ ]*)")


class PieceCounter:
    """Counts tokens as the SentencePiece model does, without begin and end tokens."""

    def __init__(self, model: bytes) -> None:
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        # The model puts a space in front of what it encodes, except for an empty text.
        # So the empty pre-token, a lone space, is counted as the end of "a ".
        self._lone = {"": len(self._encode("a ")) - len(self._encode("a"))}
        self._known = dict(self._lone)

    def _learn(self, pre_tokens: Iterable[str]) -> None:
        new = list(pre_tokens)
        self._known.update(zip(new, map(len, self._encode(new, num_threads=1))))

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(_SPACE, " ")
        plain = text[0] != " " and text[-1] != " " and "  " not in text
        frequencies = Counter(text.split(" ") if plain else _PRE_TOKEN.findall(" " + text))
        if new := [w for w in frequencies if w not in self._known]:
            self._learn(new)
        total = sum(map(mul, frequencies.values(), map(self._known.__getitem__, frequencies)))
        for long in [w for w in new if len(w) > _LONG]:
            del self._known[long]
        if len(self._known) > REMEMBERED:
            self._known = dict(self._lone)
        return total


def count_tokens(docs: DataFrame, model: bytes, *, name: str = "tokens", text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``n_bytes, n_tokens`` (null and empty texts: 0, 0)."""

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        count = PieceCounter(model).count
        return lambda texts: [pc.binary_length(texts).cast(pa.int64()),
                              pa.array((count(t.as_py()) for t in texts), pa.int64())]

    name = free_name(keep or docs.columns, name)
    return with_text_result(docs, name, "n_bytes long, n_tokens long", start, text=text, keep=keep)
