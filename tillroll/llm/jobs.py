"""Corpus queries over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet. Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm import (decontamination, exact_dedup, language_id, markov_scoring, ngram_join, phrases, piece_encoding,
                          token_counts, toxicity, warc, whitening, word_encoding)
from tillroll.llm.sampling import remainder
from tillroll.session import materialize, scratch_path

MODEL_TOKEN_LIMIT = 4096
TOXIC_FROM = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    docs = _table(spark, tables_dir, "documents")
    counted = token_counts.count_tokens(docs, _tokenizer("piece_bpe_32k.model"), keep=["doc_id"])
    return counted.select("doc_id", "tokens.*", (F.col("tokens.n_tokens") > MODEL_TOKEN_LIMIT).alias("over_limit"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays among its exact copies."""
    return exact_dedup.mark_copies(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its words that lie in benchmark passages and the items they come from."""
    found = decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def word_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, tables_dir, "documents")
    encoded = word_encoding.encode_texts(docs, _tokenizer("word_bpe_49k.json"), keep=["doc_id"], digests=["ids", "decoded"])
    return encoded.select("doc_id", "encoded.n_tokens", F.col("encoded.ids").alias("ids_sha256"),
                          F.col("encoded.decoded").alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents")
    # A third of the labels is held out for evaluation.
    lexicon = toxicity.learn_lexicon(docs, _table(spark, tables_dir, "labels").where(remainder("doc_id", 3) != 1))
    scored = toxicity.score_toxicity(docs, lexicon, keep=["doc_id"])
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxicity.weight")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the documents that state one."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.learn_languages(docs.where(remainder("doc_id", 5) != 0))
    found = language_id.identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"),
                        F.col("language.language").alias("lang_pred"), "language.score", "language.ambiguous")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, then list the records read back from them."""
    manifest = warc.write_archives(_table(spark, tables_dir, "pages"), scratch_path(spark, "archives"))
    return warc.read_archives(manifest).drop("payload")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likelihood under a model of nine tenths of the documents."""
    docs = _table(spark, tables_dir, "documents")
    scored = markov_scoring.score_texts(docs, docs.where(remainder("doc_id", 10) != 0))
    return scored.withColumn("held_out", remainder("doc_id", 10) == 0)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its class of near duplicates and its number of similar texts."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    encoded = piece_encoding.encode_pieces(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"),
                                           between=",", keep=["doc_id"], digests=["ids", "decoded"])
    return encoded.select("doc_id", "encoded.n_tokens", F.col("encoded.ids").alias("ids_sha256"),
                          F.col("encoded.decoded").alias("decoded_sha256"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(phrases.frequent_phrases(_table(spark, tables_dir, "documents")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four main components: one row for each vector and component."""
    vectors = whitening.whole_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    whitened = materialize(whitening.whiten(vectors, model), "whitened")
    error = whitening.identity_error(whitened, len(model.variances))
    shares = F.lit([float(v / model.total) for v in model.variances])
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error")))
