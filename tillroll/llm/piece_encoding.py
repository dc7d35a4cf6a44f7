"""SentencePiece encoding and decoding of whole texts through a table of last tokens.

Byte-pair encoding by merges has a property that makes it readable from left to right: a sequence of tokens is
the encoding of its text exactly if each pair of neighbours stays apart when encoded on its own. So every
prefix of a text has one last token: the one piece that ends there and stays apart from the last token of what
comes before it. An automaton over all pieces finds the pieces that end at each position in one pass, the table
keeps the one that passes the test, and the tokens are read off backwards from the end of the text.

No piece continues across the white space in front of a word, so texts are cut before each run of spaces, and
each task encodes a distinct part once. Characters that no piece covers become the tokens of their bytes.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from hashlib import sha256
from itertools import groupby

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tillroll.llm.rows import free_name, with_text_result

# Encodings of this many parts of texts are remembered between batches (about 100 MB a task).
REMEMBERED = 300_000
_LONG = 200  # longer parts are encoded but not remembered

_SPACE = "▁"  # how the model writes a space
_PART = re.compile(" ( *[^ ]*)")
_ENDINGS = ".,;:!?"
_NEVER = float("inf")  # order of a merge that the model doesn't know

# Bytes that are no UTF-8 become one replacement character each.
codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceCodec:
    """Encodes and decodes as the SentencePiece library does for a BPE model with byte tokens.

    The model must leave texts as they are but for a space in front (no normalisation).
    """

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self._bytes = {int(p[1:-1], 16): i for i, p in enumerate(pieces) if library.is_byte(i)}
        plain = {p: i for i, p in enumerate(pieces)
                 if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self._order = {p: -library.get_score(i) for p, i in plain.items()}
        self._pieces = pieces
        self._sizes = [len(p) for p in pieces]
        self._leads = {i for p, i in plain.items() if p.startswith(_SPACE)}
        # What each token stands for: text, or the bytes of one.
        self._content: list[str | bytes] = [p.replace(_SPACE, " ") if p in plain else "" for p in pieces]
        for byte, i in self._bytes.items():
            self._content[i] = bytes([byte])
        self._content[library.unk_id()] = " ⁇ "
        self._automaton = ahocorasick.Automaton()
        for piece, i in plain.items():
            self._automaton.add_word(piece, i)
        self._automaton.make_automaton()
        self._apart: dict[int, bool] = {}
        self._edges_of: dict[int, tuple[list, list] | None] = {}
        self._neighbours = {p[i:i + 2] for p in plain for i in range(len(p) - 1)}
        self._written = [str(i) for i in range(len(pieces))]
        self._known: dict[str, tuple[str, str]] = {}
        self._endings: dict[str, tuple[str, str]] = {}

    def _edges(self, token: int) -> tuple[list, list] | None:
        """What stands at a token's first and last character while its characters are merged.

        Each is a list of symbols with the order of the merge that each goes into (never for the token itself).
        None for a piece that its own characters don't merge into.
        """
        if token not in self._edges_of:
            symbols = [*self._pieces[token]]
            firsts, lasts = [], []
            while len(symbols) > 1:
                orders = [self._order.get(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
                best = min(orders)
                if best == _NEVER:
                    break
                at = orders.index(best)
                if at == 0:
                    firsts.append((symbols[0], best))
                if at == len(symbols) - 2:
                    lasts.append((symbols[-1], best))
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            whole = [(symbols[0], _NEVER)]
            self._edges_of[token] = (firsts + whole, lasts + whole) if len(symbols) == 1 else None
        return self._edges_of[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the characters of both tokens merge into just these two; ``left`` may be 0 for none.

        Pieces are ordered as they were learned, so a merge's parts are always complete before its turn. The tokens
        join if at some time the symbols on both sides of their border do so before either goes into its own token.
        """
        ends, begins = self._edges(left) if left else ([], []), self._edges(right)
        result = begins is not None and ends is not None
        if result and left:
            i = j = 0
            while True:
                (a, a_goes), (b, b_goes) = ends[1][i], begins[0][j]
                joins = self._order.get(a + b, _NEVER)
                if joins < a_goes and joins <= b_goes:  # of equal merges the leftmost is first
                    result = False
                    break
                if a_goes == b_goes == _NEVER:
                    break
                if a_goes <= b_goes:
                    i += 1
                else:
                    j += 1
        if len(self._apart) > 4 * REMEMBERED:
            self._apart.clear()
        self._apart[left << 32 | right] = result
        return result

    def encode_part(self, text: str) -> list[int]:
        """Token ids of ``text``, in which spaces are already written as the model does."""
        # The last token up to and with each character; 0 for one without a piece, and in front of the text (-1).
        last = [0] * (len(text) + 1)
        apart, sizes = self._apart, self._sizes
        for end, piece in self._automaton.iter(text):  # of the pieces that end at a character, the longest is first
            if not last[end]:
                left = last[end - sizes[piece]]
                found = apart.get(left << 32 | piece)
                if found or found is None and self._stay_apart(left, piece):
                    last[end] = piece
        ids, end = [], len(text) - 1
        while end >= 0:
            if piece := last[end]:
                ids.append(piece)
                end -= sizes[piece]
            else:
                ids += [self._bytes[b] for b in reversed(text[end].encode())]
                end -= 1
        ids.reverse()
        return ids

    def _content_of(self, ids: Iterable[int]) -> str:
        content = [self._content[i] for i in ids]
        try:
            return "".join(content)
        except TypeError:  # there are byte tokens
            runs = groupby(content, lambda c: isinstance(c, bytes))
            return "".join(b"".join(run).decode(errors="each_byte") if of_bytes else "".join(run) for of_bytes, run in runs)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of any token ids. The space that encoding puts in front is left out."""
        text = self._content_of(ids)
        first = next((i for i in ids if self._content[i]), None)
        return text[1:] if first in self._leads else text

    def _learn(self, part: str) -> tuple[str, str]:
        stem = part.rstrip(_ENDINGS)
        if stem != part and stem[-1:] not in ("", " ") and part[len(stem) - 1:len(stem) + 1] not in self._neighbours:
            # No piece reaches from the word into what follows it.
            ending = part[len(stem):]
            first = self._known.get(stem) or self._learn(stem)
            second = self._endings.get(ending) or self._learn_ending(ending)
            found = f"{first[0]} {second[0]}", first[1] + second[1]
        else:
            found = self._found((" " + part).replace(" ", _SPACE))
        if len(part) <= _LONG:
            self._known[part] = found
        return found

    def _learn_ending(self, ending: str) -> tuple[str, str]:
        found = self._found(ending)
        if len(ending) <= 3:
            self._endings[ending] = found
        return found

    def _found(self, text: str) -> tuple[str, str]:
        ids = self.encode_part(text)
        return " ".join([self._written[i] for i in ids]), self._content_of(ids)

    def encode(self, text: str, between: str = " ") -> tuple[int, str, str]:
        """Number of tokens, decimal ids joined by ``between``, and the text they decode to."""
        if not text:
            return 0, "", ""
        text = text.replace(_SPACE, " ")
        plain = text[0] != " " and text[-1] != " " and "  " not in text
        parts = text.split(" ") if plain else _PART.findall(" " + text)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known = self._known
        found = [known[p] if p in known else self._learn(p) for p in parts]
        ids = " ".join([f[0] for f in found])
        return ids.count(" ") + 1, ids.replace(" ", between), "".join([f[1] for f in found]).removeprefix(" ")


def encode_pieces(docs: DataFrame, model: bytes, *, name: str = "encoded", text: str = "text", between: str = " ",
                  keep: list[str] | None = None, digests: Collection[str] = ()) -> DataFrame:
    """``docs`` with a struct column ``n_tokens, ids, decoded``.

    ``ids`` are the decimal token ids joined by ``between``, without begin and end tokens; ``decoded`` is the text
    that they stand for. Those named in ``digests`` are replaced by their SHA-256 in hex. Null and
    empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        codec = PieceCodec(shared.value)
        return lambda texts: _encode(codec, texts, between, digests)

    name = free_name(keep or docs.columns, name)
    key = f"pieces {sha256(model).hexdigest()} {between} {sorted(digests)}"
    return with_text_result(docs, name, "n_tokens long, ids string, decoded string", start, text=text, keep=keep, reuse=key)


def _encode(codec: PieceCodec, texts: pa.Array, between: str, digests: Collection[str]) -> list[pa.Array]:
    counts, ids, decoded = [], [], []
    for text in texts:
        n, i, d = codec.encode(text.as_py(), between)
        counts.append(n)
        ids.append(sha256(i.encode()).hexdigest() if "ids" in digests else i)
        decoded.append(sha256(d.encode()).hexdigest() if "decoded" in digests else d)
    return [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]


def decode_pieces(encoded: DataFrame, model: bytes, *, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with a struct column ``text``: what its column ``ids`` (decimal, between spaces) stands for.

    Null and empty lists give empty texts.
    """
    def start() -> Callable[[pa.Array], list[pa.Array]]:
        codec = PieceCodec(model)
        return lambda lists: [pa.array((codec.decode([int(i) for i in v.as_py().split()]) for v in lists), pa.string())]

    return with_text_result(encoded, free_name(encoded.columns, name), "text string", start, text=ids)
