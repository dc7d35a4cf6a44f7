"""SentencePiece encoding, collocations and whitening against the library or plain-Python statements of the rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from tillroll.llm import phrases, piece_encoding, whitening

ODD_TEXTS = [None, "", " ", "  ", "\n\t ", "...", " !!", "a", "É", "x" * 5000, "a  b   c ", " lead", "tail ", "▁ ▁▁a", "日本 語", "\x00",
             "<s>a</s><0x0A>", "end.\nStart", " " * 70 + "a"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_pieces_match_the_library(spark, model):
    library, draw = sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(3)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    made = ["".join(draw.choices(pieces, k=draw.randint(1, 6))) for _ in range(3000)]
    made += ["".join(draw.choices("aaabeinst  ▁,.\n語🙂é", k=20)) for _ in range(3000)]
    texts = dict(enumerate(ODD_TEXTS + made))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, encoded string").repartition(3)
    encoded = piece_encoding.encode_pieces(docs, model)
    rows = {r.doc_id: r.encoded_ for r in encoded.collect()}
    for i, text in texts.items():
        ids = library.encode(text or "")
        assert (rows[i].n_tokens, rows[i].ids, rows[i].decoded) == (len(ids), " ".join(map(str, ids)), library.decode(ids)), text
    again = piece_encoding.decode_pieces(encoded.select("doc_id", "encoded_.ids", "encoded_.decoded"), model)
    assert again.where("not (decoded_.text <=> decoded)").count() == 0
    assert piece_encoding.encode_pieces(docs.limit(0), model).count() == 0


def test_any_ids_decode_as_in_the_library(model):
    library, codec, draw = sentencepiece.SentencePieceProcessor(model_proto=model), piece_encoding.PieceCodec(model), random.Random(4)
    for _ in range(3000):
        ids = [draw.randint(0, draw.choice([300, library.get_piece_size() - 1])) for _ in range(draw.randint(0, 6))]
        assert codec.decode(ids) == library.decode(ids), ids


def plain_collocations(rows: list[tuple[str | None, str | None]], per_language: int) -> list[tuple]:
    times, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            times.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {k: a for k, a in times.items() if len(k[1]) > 1 and a >= 30}
    nested = {(lang, p[i:i + n]) for (lang, p), a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
              if 100 * a >= 80 * found[lang, p[i:i + n]]}
    result = []
    for lang, n in total.items():
        scored = []
        for (of, p), a in found.items():
            if of == lang and (lang, p) not in nested:
                parts = [(times[lang, p[:k]], times[lang, p[k:]]) for k in range(1, len(p))]
                left, right = min(parts, key=lambda lr: 2_000_000 * a // sum(lr))
                scored.append((2_000_000 * a // (left + right), a, " ".join(p), left, right))
        scored.sort(key=lambda s: (-s[0], -s[1], s[2].encode()))
        result += [(lang, i, phrase, a, left, right, n, score) for i, (score, a, phrase, left, right) in enumerate(scored[:per_language], 1)]
    return sorted(result)


# With few bits in a fingerprint, different phrases share one.
@pytest.mark.parametrize("mask", [-1, 0xFFF8000000000000])
def test_collocations(spark, mask):
    draw = random.Random(1)
    words = ["the", "of", "New", "york", "a", "é,", "stop.", "b\tc", "X\n", "日"]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 60))), draw.choice(["en", "fr", None])) for _ in range(400)]
    rows += [(None, "en"), ("", None), ("  ", None), (".", "fr"), ("w" * 9000, "de")] + [rows[0]] * 40
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(5)
    found = phrases.collocations(phrases.frequent_phrases(docs, mask=mask), per_language=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 50)
    assert phrases.collocations(phrases.frequent_phrases(docs.limit(0))).count() == 0


def test_whitening(spark):
    draw = np.random.default_rng(2)
    made = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).round(3)
    good = {i: v.tolist() for i, v in enumerate(made)} | {1000 + i: made[0].tolist() for i in range(150)}
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [*good.items(), *((5000 + i, v) for i, v in enumerate(bad))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, steps string").repartition(4)
    vectors = whitening.whole_vectors(table)
    model = whitening.fit_whitening(vectors, steps="steps_", components=4)
    found = whitening.whiten(vectors, model, steps="steps_").collect()

    steps = {i: np.floor(256 * np.array(v)).astype(int) for i, v in good.items()}
    distinct = np.unique(list(steps.values()), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert model.n == n and model.sums == sums.tolist()
    assert np.allclose(model.variances, variances[::-1][:4]) and np.isclose(model.total, variances.sum())
    expected = axes[:, ::-1][:, :4] * np.sign((axes[:, ::-1][:, :4] * model.axes).sum(0)) / np.sqrt(variances[::-1][:4])
    assert sorted(r.vec_id for r in found) == sorted(good)
    for r in found:
        assert r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(steps[r.vec_id], sums))
        assert np.allclose(r.whitened, (steps[r.vec_id] - sums / n) @ expected)
    assert whitening.identity_error(whitening.whiten(vectors, model, steps="steps_"), 4, steps="steps_") < 1e-9


def test_whitening_without_vectors_or_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.fit_whitening(whitening.whole_vectors(spark.createDataFrame([(1, None)], schema))) is None
    same = whitening.whole_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema))
    model = whitening.fit_whitening(same)
    assert model.n == 1 and not len(model.variances)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, model).collect()] == [(0, []), (0, [])]
