"""Corpus operators on rows whose ids repeat or are null, and on empty tables."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from tillroll.llm import markov_scoring, ngram_join, secret_scan, warc

SCHEMA = "doc_id long, text string, source string"


def test_archives_hold_a_record_for_each_row(spark, scratch):
    page, other = "<p>" + "a" * 200, "<p>" + "b" * 200
    pages = [(1, page), (2, page), (2, page), (2, other), (3, other), (None, page), (1, page)]
    table = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string").repartition(3)
    rows = warc.read_archives(warc.write_archives(table, f"file://{scratch}/repeated")).collect()
    first = {hashlib.sha256(page.encode()).hexdigest(): 1, hashlib.sha256(other.encode()).hexdigest(): 2}
    assert sorted((r.page_id or 0, r.payload_digest) for r in rows) == sorted(
        (i or 0, hashlib.sha256(html.encode()).hexdigest()) for i, html in pages)
    for r in rows:
        least = first[r.payload_digest]
        assert r.refers_to == (least if r.page_id and r.page_id > least else None)


def test_equal_ids_join_no_classes(spark):
    base, unlike = " ".join(f"w{i}" for i in range(80)), " ".join(f"v{i}" for i in range(80))
    docs = spark.createDataFrame([(1, base, ""), (1, unlike, ""), (2, f"{base} x", ""), (3, f"{unlike} x", ""), (3, "alone", ""), (None, "alone", "")], SCHEMA)
    found = sorted(((r.doc_id, r.class_id, r.n_links, r.n_copies) for r in ngram_join.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(1, 1, 1, 1), (1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 1, 1), (3, 3, 0, 2), (None, 3, 0, 2)], key=str)
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_blocks_of_long_texts(spark, monkeypatch):
    base = [f"w{i}" for i in range(120)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"x{i}"]), "") for i in range(12)], SCHEMA)
    monkeypatch.setattr(ngram_join, "BLOCK_WORDS", 300)
    assert {(r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect()} == {(0, 11)}


def test_equal_texts_score_alike_whatever_their_ids(spark):
    rows = [(1, "ta ne rare1"), (1, "ta ne rare1"), (None, "ta ne rare1"), (2, "ta ne rare1"), (2, "ko")] + [(9, "ta ne ko")] * 30
    docs = spark.createDataFrame([(*r, "") for r in rows], SCHEMA).repartition(3)
    found = [r for r in markov_scoring.score_texts(docs, docs).collect() if r.n_tokens == 4 and r.doc_id != 9]
    assert len(found) == 4
    for r in found:
        assert (r.base_score, r.score, r.n_known) == pytest.approx((found[0].base_score, found[0].score, found[0].n_known))


def test_secrets_of_repeated_rows_and_of_none(spark):
    # The key is made up for this test.
    docs = spark.createDataFrame([(1, "ta key = internal0123456789 ne", "s")] * 3, SCHEMA)
    words = spark.createDataFrame([("internal",)], "word string")
    featured = secret_scan.with_features(secret_scan.find_candidates(docs), words)
    assert [r.covered for r in featured.collect()] == [pytest.approx(8 / 18)] * 3
    none = featured.limit(0)
    forest = secret_scan.learn_filter(none.selectExpr("*", "1 as is_secret"))
    assert forest is None and secret_scan.score_candidates(none, forest).count() == 0


def test_pipeline_drops_only_texts_with_passages(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"a {passage}", "s"), (1, "clean", "s"), (None, passage, "s"), (None, None, "s")], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == [(1, "clean", "s"), (None, None, "s")]
