"""Exact duplicates through an extendible-hash index written to shared storage.

Texts are equal when they are the same after replacing each run of ASCII white space by one
space; null counts as empty. The index has one entry per distinct text: its 64-bit hash key, its
SHA-256 digest, the smallest id and the number of copies. Copies are combined before the shuffle,
so a text copied a million times is one entry and never overfills a bucket. Entries whose keys
collide are chained: they are grouped by key and bytes, so only equal bytes share an entry.

Buckets own ranges of the key space. A bucket is named by the first bits of its keys; one that
would hold more than ``bucket_entries`` is split by the next bit, which doubles the directory. The
directory grows with the corpus, so buckets never do. One
task writes each bucket to the shared checkpoint folder. A lookup finds a text's bucket by its key in the
directory, and its entry in that bucket by key and digest.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.rows import BROADCAST_BYTES, broadcast_if_small, free_name

BUCKET_ENTRIES = 16_384
KEY_BITS = 63  # of a key that a directory can tell apart


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    # A lone space already is what it should become, so only other white space is replaced.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The bucket of each ``slot`` in use: ``slot, bits, depth, bucket``.

    A slot is the first ``bits`` bits of a ``key``. They are as many as it takes for no slot to be overfull, unless more
    than ``bucket_entries`` entries share one key. A slot belongs to the widest range around it that is not overfull;
    ``bucket`` is the range's first slot, which no other bucket has.
    """
    bits = max(1, math.ceil(math.log2(max(1, entries.count()) / bucket_entries)) + 1)
    slots = _count_slots(entries, bits)
    while bits < KEY_BITS and not slots.where(F.col("n") > bucket_entries).isEmpty():
        bits += 1
        slots = _count_slots(entries, bits)
    depths = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    width = F.pow(F.lit(2), F.lit(bits) - F.col("depth")).cast("long")
    ranges = slots.select("slot", "n", depths).withColumn("bucket", F.col("slot") - F.col("slot") % width)
    fits = (ranges.groupBy("depth", "bucket").agg(F.sum("n").alias("n"))
            .where((F.col("n") <= bucket_entries) | (F.col("depth") == bits)).select("depth", "bucket"))
    widest = ranges.join(fits, ["depth", "bucket"]).groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("at"))
    return widest.select("slot", F.lit(bits).alias("bits"), "at.depth", "at.bucket")


def _count_slots(entries: DataFrame, bits: int) -> DataFrame:
    return entries.groupBy(_slot("key", bits).alias("slot")).agg(F.count("*").alias("n")).checkpoint()


def _slot(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.col(key), 64 - bits)


def build_index(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """The index and its :func:`directory`, both on shared storage.

    The index has one row per distinct text: ``bucket, key, digest, keep_id, group_size``.
    """
    norm = docs.select(F.col(id_column).alias("id"), normalised(F.col(text)).alias("norm"))
    entries = (norm.groupBy(F.xxhash64("norm").alias("key"), "norm")
               .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("key", F.sha2("norm", 256).alias("digest"), "keep_id", "group_size")
               .checkpoint())
    slots = directory(entries, bucket_entries).checkpoint()
    index = (_with_bucket(entries, slots).select("bucket", "key", "digest", "keep_id", "group_size")
             .repartition("bucket").sortWithinPartitions("bucket", "key").checkpoint())
    return index, slots


def _with_bucket(keyed: DataFrame, slots: DataFrame) -> DataFrame:
    """``keyed`` with the bucket of each ``key``, null if the directory has none."""
    first = slots.first()
    bits = first["bits"] if first else 1
    slots = slots.select("slot", "bucket")
    # There are at most 2 ** bits rows of two longs.
    slots = F.broadcast(slots) if 16 << bits <= BROADCAST_BYTES else slots
    return keyed.withColumn("slot", _slot("key", bits)).join(slots, "slot", "left").drop("slot")


def look_up(docs: DataFrame, index: DataFrame, slots: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``id``, ``digest``, and ``keep_id`` and ``group_size`` of its entry, null if there is none."""
    norm = normalised(F.col(text))
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(norm).alias("key"), F.sha2(norm, 256).alias("digest"))
    return _with_bucket(keyed, slots).join(index, ["bucket", "key", "digest"], "left").select("id", "digest", "keep_id", "group_size")


def mark_copies(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among equal texts. Null and empty texts form one group.
    Rows that share an id are separate copies of it, and all of them are kept or dropped.
    """
    index, slots = build_index(docs, id_column=id_column, text=text, bucket_entries=bucket_entries)
    # A text without an entry among these has no copies.
    return (look_up(docs, index.where("group_size > 1"), slots, id_column=id_column, text=text)
            .select(F.col("id").alias(id_column),
                    F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("id"))).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each text, one of those with its smallest id. Ids may repeat."""
    copies = (mark_copies(docs, id_column=id_column, text=text).where("group_size > 1")
              .select(F.col(id_column).alias("copy_id"), F.col("text_sha256").alias("copy_digest"), "kept").checkpoint())
    digest = free_name(docs.columns, "digest")
    marked = docs.withColumn(digest, F.sha2(normalised(F.col(text)), 256))
    # An id alone does not tell which text to drop. A row is an id and 64 hexadecimal digits.
    dropped = broadcast_if_small(copies.where("not kept").select("copy_id", "copy_digest").distinct(), 88)
    firsts = marked.join(dropped, marked[id_column].eqNullSafe(dropped["copy_id"]) & (marked[digest] == dropped["copy_digest"]), "left_anti")
    repeated = copies.where("kept").groupBy(F.col("copy_digest").alias(digest)).count().where("count > 1").select(digest)
    repeated = broadcast_if_small(repeated, 80)
    if repeated.isEmpty():
        return firsts.drop(digest)
    # Only rows that repeat both id and text are shuffled.
    once = firsts.join(repeated, digest, "left_semi").dropDuplicates([digest])
    return firsts.join(repeated, digest, "left_anti").unionByName(once).drop(digest)
