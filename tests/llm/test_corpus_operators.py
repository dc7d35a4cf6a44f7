"""Corpus operators against plain-Python statements of their rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (components, decontamination, exact_dedup, language_id, markov_scoring, ngram_join, secret_scan,
                          token_counts, toxicity, warc, word_encoding)

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " ", "\n\t ", "...", "a", "É", "one two", "x" * 5000, "a  b   c ", " lead", "tail ", "▁ ▁▁a", "日本 語", "\x00"]
SCHEMA = "doc_id long, text string, source string, tokens string"  # an extra column clashes with a result's name


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(5)
    vocabulary = ["ta", "ne", "ko", "miri", "Sol", "ba,", "ué", "ren."]
    made = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(60)]
    return dict(enumerate(ODD_TEXTS + made + made[:10] + [made[0]] * 5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", "x") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts, empty):
    norm = {i: re.sub("[ \t-\r]+", " ", t or "") for i, t in texts.items()}
    sizes = Counter(norm.values())
    rows = exact_dedup.mark_copies(docs, bucket_entries=4).collect()
    assert len(rows) == len(texts)
    for r in rows:
        first = min(i for i, t in norm.items() if t == norm[r.doc_id])
        assert (r.keep_id, r.group_size, r.kept) == (first, sizes[norm[r.doc_id]], first == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(sizes)
    assert exact_dedup.mark_copies(empty).count() == 0


def test_copies_are_dropped_by_row(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, "one"), (1, "one"), (2, "one"), (2, "two"), (3, "three"), (3, "four"), (None, "five"), (None, "five"),
            (None, "two"), (5, long), (5, f"{long} x"), (5, "six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    once = exact_dedup.drop_copies(docs)
    expected = {(1, "one"), (2, "two"), (3, "three"), (3, "four"), (None, "five"), (5, long), (5, f"{long} x"), (5, "six")}
    assert once.count() == len(expected) and {tuple(r) for r in once.collect()} == expected
    for start in (docs, once):
        kept = ngram_join.keep_one_of_each(start).collect()
        assert sorted(r.text.split()[0] for r in kept) == ["five", "four", "one", "six", "three", "two", "w0"]


def test_lookups_go_through_the_directory(docs):
    index, slots = exact_dedup.build_index(docs, bucket_entries=4)
    assert exact_dedup.look_up(docs, index, slots).where("keep_id is null").count() == 0
    bucket = index.first().bucket
    held = index.where(f"bucket = {bucket}").selectExpr("sum(group_size) as n").first().n
    for part in ((index.where(f"bucket <> {bucket}"), slots), (index, slots.where(f"bucket <> {bucket}"))):
        assert exact_dedup.look_up(docs, *part).where("keep_id is null").count() == held


@pytest.mark.parametrize("key", ["xxhash64(id)", "shiftleft(id, 30)"])  # the latter share their first 20 bits
def test_buckets_split_until_they_fit(spark, key):
    entries = spark.range(2000).selectExpr(f"{key} as key")
    slots = exact_dedup.directory(entries, bucket_entries=300)
    bits = slots.first().bits
    held = entries.selectExpr(f"shiftrightunsigned(key, {64 - bits}) as slot").join(slots, "slot").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in held) == 2000 and max(r["count"] for r in held) <= 300 and len(held) >= 8


def test_token_counts_match_the_library(docs, texts, empty):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    rows = token_counts.count_tokens(docs, model).collect()
    assert {r.doc_id: tuple(r.tokens_) for r in rows} == {
        i: (len((t or "").encode()), len(encode(t or ""))) for i, t in texts.items()}
    assert token_counts.count_tokens(empty, model).count() == 0


def test_encoding_matches_the_library(docs, texts):
    content = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    library = Tokenizer.from_buffer(content)
    rows = {r.doc_id: r.encoded for r in word_encoding.encode_texts(docs, content).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == " ".join(map(str, ids)) and rows[i].n_tokens == len(ids)
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)
    encoder, draw = word_encoding.TextEncoder(content), random.Random(1)
    made = ["".join(draw.choices("aaabeinst' <|endoftext|>Σİ", k=25)) + "<|endoftext|>" for _ in range(500)]
    for text, (_, ids, _) in zip(made, encoder.encode(made)):
        assert ids == " ".join(map(str, library.encode(text, add_special_tokens=False).ids))


def test_pipeline_decodes_what_it_encodes(spark, docs, texts):
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    for r in corpus_pipeline.encode(spark, docs, "").collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded_sha256 == hashlib.sha256(library.decode(r.ids, skip_special_tokens=False).encode()).hexdigest()


def brute_overlap(text: str | None, items: dict[str, str | None]) -> tuple[int, list[str]]:
    own, hit, found = words(text), set(), set()
    for item, content in items.items():
        passage = words(content)
        n = min(decontamination.WINDOW, len(passage))
        windows = {tuple(passage[k:k + n]) for k in range(len(passage) - n + 1)} if n else set()
        for k in range(len(own) - n + 1 if windows else 0):
            if tuple(own[k:k + n]) in windows:
                hit.update(range(k, k + n))
                found.add(item)
    return len(hit), sorted(found)


def test_benchmark_passages(spark, docs, texts, empty, monkeypatch):
    long = " ".join(words(texts[20]) * 3)
    items = {"1": long[:200], "10": "miri SOL", "2": texts[30], "3": None, "4": "...", "5": long[40:260]}
    benchmark = spark.createDataFrame([(int(i), t) for i, t in items.items()], "item_id long, text string")
    expected = {i: brute_overlap(t, items) for i, t in texts.items()}
    for block in (decontamination.BLOCK_BYTES, 100):  # in one block and in several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        rows = decontamination.find_passages(docs, benchmark).collect()
        assert {r.doc_id: (r.n_hit, r["items"]) for r in rows} == expected
        assert {r.doc_id: r.n_words for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    assert decontamination.find_passages(empty, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_passages_of_documents_with_equal_ids(spark, monkeypatch):
    benchmark = spark.createDataFrame([(1, "ta ne ko"), (2, "miri sol")], "item_id long, text string")
    docs = spark.createDataFrame([(7, "x ta ne ko"), (7, "miri sol"), (7, "miri sol"), (None, "ta ne ko"), (None, "x")], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 5)  # a block for each item
    rows = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(docs, benchmark).collect()]
    assert sorted(rows, key=str) == sorted([(7, 4, 3, ["1"]), (7, 2, 2, ["2"]), (7, 2, 2, ["2"]), (None, 3, 3, ["1"]), (None, 1, 0, [])], key=str)


def test_near_copies_against_all_pairs(spark, monkeypatch):
    draw = random.Random(2)
    rows: list[str | None] = [None, "", "two words", "Two, words", "..."]
    for _ in range(6):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(60, 150))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"x{draw.randint(0, 99)}"
            rows.append(" ".join(copy))
    grams = {}
    for i, text in enumerate(rows):
        own = words(text)
        if own:
            grams[i] = frozenset(tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4)))
    firsts = {i: min(j for j in grams if words(rows[j]) == words(rows[i])) for i in grams}
    links, root = Counter(), {i: i for i in range(len(rows))}
    distinct = sorted(set(firsts.values()))
    for _ in distinct:  # repeated until labels settle
        for a in distinct:
            for b in distinct:
                if a < b and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                    root[a] = root[b] = min(root[a], root[b])
    for a in distinct:
        links[a] = sum(len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]) for b in distinct if b != a)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for block in (256, 5):  # whole buckets, and buckets dealt out in blocks
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs, recall=0.99999).collect()}
        assert found == {i: (root[firsts.get(i, i)], links[firsts.get(i, i)]) for i in range(len(rows))}


def test_bands_reach_their_recall():
    for recall in (0.9, 0.99, 0.998):
        bands, rows = ngram_join.bands_for(0.8, recall)
        assert 1 - (1 - 0.8**rows) ** bands >= recall


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_toxicity_learns_disguised_words_and_exceptions(spark):
    # Invented words; "grobno" stands for an insult.
    draw, rows = random.Random(4), []
    syllables = ["ta", "ne", "ko", "miri", "sol", "ren", "pua", "vel"]
    for i in range(600):
        text = ["".join(draw.choices(syllables, k=2)) for _ in range(30)]
        if toxic := i % 4 == 0:
            text[draw.randrange(30)] = draw.choice(["grobno", "GROBNO", "gr0bn0"])
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert set(lexicon.weights) == {" grobno "}
    probes = spark.createDataFrame([(0, "ta ne grоbnо ko"), (1, "ta ne ko"), (2, None), (3, "")], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity.score for r in toxicity.score_toxicity(probes, lexicon).collect()}
    assert scores[0] > 0.7 and max(scores[1], scores[2], scores[3]) < 0.7
    nothing = toxicity.learn_lexicon(docs, docs.limit(0))
    assert max(r.toxicity.score for r in toxicity.score_toxicity(probes, nothing).collect()) < 0.5


def test_copied_toxic_texts_crowd_out_no_entry(spark):
    # Invented words; "grobno" stands for an insult. The copied text has some 6,000 words and beginnings of its own.
    draw = random.Random(9)
    copied = " ".join("".join(draw.choices("bcdfghjkmnpqrtvwxz", k=8)) for _ in range(1_500))
    varied = [" ".join(draw.choices(["tane", "komi", "solren", "puavel"], k=9)) for _ in range(240)]
    rows = [(copied, 1)] * 60 + [(f"{t} grobno s{'aeiou'[i % 5] * (i // 5 + 1)}", 1) for i, t in enumerate(varied[:40])] + [(t, 0) for t in varied[40:]]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert set(lexicon.weights) == {" grobno "}


def test_toxicity_learns_from_whole_texts(spark):
    # Invented words; "grobno" stands for an insult. Its only varied contexts follow 3,000 equal ones.
    rows = [(i, "grobno ta " * 3_000 + f"grobno k{chr(97 + i % 26)}{'o' * (i // 26 + 1)}", 1) for i in range(60)]
    rows += [(i, "ta ne ko", 0) for i in range(60, 240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert set(toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).weights) == {" grobno "}


def test_language_of_held_out_texts(spark):
    draw = random.Random(6)
    syllables = {"aa": ["ta", "no", "ki"], "bb": ["sch", "un", "erg"], "cc": ["ção", "lhe", "ui"]}
    rows = [(i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(list(syllables) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id < 120"))
    found = language_id.identify_language(docs.where("doc_id >= 120"), model).collect()
    assert all(r.language.language == r.lang for r in found)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !?…")], "doc_id long, text string")
    for known in (model, language_id.learn_languages(docs.limit(0))):
        assert {r.language.language for r in language_id.identify_language(odd, known).collect()} == {"und"}


def test_codewords_differ():
    for n in (2, 3, 4, 7, 8, 40):
        assert len(np.unique(language_id.codewords(n), axis=0)) == n


def test_likelihood(docs, texts, empty):
    tokens = {i: [*re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    training = docs.where("doc_id % 3 > 0")
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for r in markov_scoring.score_texts(docs, training).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert markov_scoring.score_texts(docs, empty).where("n_known > 0").count() == 0


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(3)
    model = markov_scoring.States(draw.dirichlet([1, 1]), None, draw.dirichlet([1, 1], 2), draw.dirichlet([1] * 3, 2).T)
    seen = [0, 2, 1, 1]
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = model.start[path[0]] * model.emit[seen[0], path[0]]
        for a, b, symbol in zip(path, path[1:], seen[1:]):
            chance *= model.move[a, b] * model.emit[symbol, b]
        total += chance
    found = markov_scoring.sequence_likelihood(np.array([1, *seen]), np.array([0, 1, 5]), model)
    assert found[1] == pytest.approx(math.log10(total))


def test_archives_round_trip(spark, scratch):
    same = "<p>" + "é" * 60 + "</p>"
    pages = [(5, "http://a/ b", same), (3, None, same), (9, "u", None), (8, "u", ""), (7, "u", "short"), (6, "u", "short"), (4, "u", "\r\n\r\n" * 90)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(table, f"file://{scratch}/archives")).collect()}
    assert len(rows) == len(pages) and all(r.intact for r in rows.values())
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload is None or bytes(row.payload) == payload
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {5: 3}
    assert warc.read_archives(warc.write_archives(table.limit(0), f"file://{scratch}/none")).count() == 0


def test_damaged_archives_end_with_a_broken_record():
    data = warc.record_bytes(1, "u", b"first", None) + warc.record_bytes(2, "u", b"second" * 50, None)
    assert [r.payload for r in warc.read_records(io.BytesIO(data))] == [b"first", b"second" * 50]
    assert [r.intact for r in warc.read_records(io.BytesIO(data[:-30]))] in ([True, False], [True])


def test_secret_scan_learns_from_findings(spark):
    # All keys and hosts are made up for this test.
    draw = random.Random(8)
    rows = []
    for i in range(200):
        key = "".join(draw.choices("abcdef0123456789", k=32))
        rows.append((i, f"ta ne key = {key} sol host node{i}.internal.example miri", "s"))
    rows += [(900, None, None), (901, "", "s"), (902, "no candidates", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    candidates = secret_scan.find_candidates(docs)
    assert candidates.count() == 400
    dictionary = spark.createDataFrame([("internal",), ("example",), ("node",)], "word string")
    featured = secret_scan.with_features(candidates, dictionary).cache()
    labelled = featured.where("doc_id < 100").selectExpr("*", "int(nth = 1) as is_secret")
    found = secret_scan.score_candidates(featured.where("doc_id >= 100"), secret_scan.learn_filter(labelled)).collect()
    assert len(found) == 200 and all(r.is_secret == (r.nth == 1) for r in found)


def test_secret_candidates_of_any_length(spark):
    # All keys and passwords are made up for this test.
    keys = {n: ("aB3_x-9Z" * n)[:n] for n in (12, 16, 200, 201, 1_000, 100_000)}
    texts = {n: f"ta password={key} ne" for n, key in keys.items()} | {-n: f"ta {key} ne" for n, key in keys.items() if n > 12}
    expected = {i: [keys[abs(i)]] for i in texts}
    for i, (text, found) in enumerate({
        'password: "p;w,d!." sol': ["p;w,d!."],
        '{"user": "ta", "password": "hunter"}': ["ta", "hunter"],
        "?user=ta&password=hunter2&n=1, ne": ["ta", "hunter2", "1"],
        f"at=x@{keys[16]} ne": ["x@", keys[16]],
        "password=\nne sol = ": [],
    }.items(), 1_000_000):
        texts[i], expected[i] = text, found
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], "doc_id long, text string, source string")
    rows = sorted(secret_scan.find_candidates(docs).collect(), key=lambda r: r.nth)
    assert {i: [r.candidate for r in rows if r.doc_id == i] for i in texts} == expected
    assert all(r.before.endswith("password=") for r in rows if 0 < r.doc_id < 1_000_000)


def test_runs_cover_all_texts():
    from tillroll.llm.rows import text_runs
    array = pa.array(["ab", "", "cdefgh", "i", ""], pa.large_string())[1:]
    runs = list(text_runs(array, run_bytes=3))
    assert [r[:2] for r in runs][0][0] == 0 and runs[-1][1] == 4
    assert b"".join(r[2].tobytes() for r in runs) == b"cdefghi"
