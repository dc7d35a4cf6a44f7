"""Prepare the documents for training: filter, remove copies and benchmark passages, encode.

Every stage is ``(spark, docs, tables_dir) -> DataFrame``. All but the last return rows of ``docs`` unchanged.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm import decontamination, exact_dedup, ngram_join, toxicity, word_encoding
from tillroll.llm.jobs import TOXIC_FROM
from tillroll.llm.rows import broadcast_if_small, free_name
from tillroll.session import scratch_path


# Texts are long, so fewer of them than usual are passed to Python at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the lexicon is learned from all labels."""
    lexicon = toxicity.learn_lexicon(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    name = free_name(docs.columns, "toxicity")
    return toxicity.score_toxicity(docs, lexicon, name=name).where(F.col(name)["score"] < TOXIC_FROM).drop(name)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    # Texts are told apart by a digest, as ids may repeat or be null.
    digest = free_name(docs.columns, "digest")
    marked = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    found = decontamination.find_passages(marked, benchmark, id_column=digest).where("n_hit > 0").select(digest).distinct()
    return marked.join(broadcast_if_small(found, 80), digest, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document and a digest of the text they decode to: ``doc_id, n_tokens, ids, decoded_sha256``."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    encoded = word_encoding.encode_texts(docs, tokenizer, name="encoded", keep=["doc_id"], digests=["decoded"])
    ids = F.when(F.col("encoded.n_tokens") > 0, F.split("encoded.ids", " ")).otherwise(F.array())
    return encoded.select("doc_id", "encoded.n_tokens", ids.cast("array<int>").alias("ids"),
                          F.col("encoded.decoded").alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram similarity", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "1000")
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
