"""Join of texts whose word n-grams overlap: all pairs with a Jaccard similarity of at least 0.8.

Texts are compared by the set of their five-word n-grams (a text of fewer words has one, all its
words). MinHash signatures are cut into bands, and texts that agree in a band share a bucket. The
band and row counts are chosen so that a pair at the threshold meets with the target recall.

1. Texts with the same words in the same order form one *text*; only its smallest id goes on.
2. Band hashes are shuffled. Buckets of one text go, as do buckets with the same members as another.
3. The full n-gram sets of the texts in each remaining bucket are compared in one task. Buckets of more
   than ``BLOCK`` texts or ``BLOCK_WORDS`` words are dealt out in blocks, and each pair of blocks is a group of its own. A pair
   counts only in the first bucket that it shares.
4. A task returns, for each text, its number of links and the smallest text it is connected to,
   never the pairs. Connected components over these give the classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.components import components
from tillroll.llm.rows import broadcast_if_small, free_name, text_runs, with_text_result
from tillroll.llm.words import Words, gram_starts, hash_grams, hash_words, mix

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.998
BLOCK = 256
BLOCK_WORDS = 1 << 19  # bounds the memory of a comparison, also among very long texts


def bands_for(similarity: float = SIMILARITY, recall: float = RECALL, most: int = 100) -> tuple[int, int]:
    """Bands and rows: the most selective bands that reach ``recall`` with at most ``most`` hashes.

    A pair of similarity s meets with probability ``1 - (1 - s**rows)**bands``.
    """
    for rows in range(most, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most:
            return bands, rows
    raise ValueError("no bands reach the recall with so few hashes")


def text_grams(words: Words, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram hashes of each text and their bounds; shorter texts have one gram of all words."""
    lengths = np.diff(words.bounds)
    is_start = gram_starts(words.bounds, n)
    short = np.flatnonzero((lengths > 0) & (lengths < n))
    is_start[words.bounds[short]] = True
    starts = np.flatnonzero(is_start)
    grams = np.zeros(len(words.hashes), np.uint64)
    whole = hash_grams(words.hashes, n)
    grams[:len(whole)] = whole
    for size in np.unique(lengths[short]):
        at = words.bounds[short[lengths[short] == size]]
        grams[at] = hash_grams(words.hashes, int(size))[at]
    return grams[starts], np.searchsorted(starts, words.bounds)


def _signatures(texts: pa.Array, bands: int, rows: int) -> list[pa.Array]:
    """Per text: a hash of its word sequence, its number of words, and its band hashes (none without words)."""
    factors = np.random.default_rng(5).integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys, counts, sizes, hashes = [], [], [], []
    for _, _, data, offsets in text_runs(texts):
        words = hash_words(data, offsets)
        grams, bounds = text_grams(words)
        filled = np.flatnonzero(np.diff(bounds))
        starts = bounds[filled]
        signature = np.zeros((len(filled), bands), np.uint64)
        key = np.zeros(len(offsets) - 1, np.uint64)
        if len(filled):
            for i, factor in enumerate(factors):
                least = np.minimum.reduceat(grams * factor, starts)
                signature[:, i // rows] = mix(signature[:, i // rows] + least)
            place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
            key[filled] = np.add.reduceat(mix(words.hashes + place.astype(np.uint64) * factors[0]), words.bounds[filled])
        size = np.zeros(len(key), np.int64)
        size[filled] = bands
        keys.append(key.view(np.int64))
        counts.append(np.diff(words.bounds))
        sizes.append(size)
        hashes.append(signature.ravel().view(np.int64))
    if not keys:
        return [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64()))]
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return [pa.array(np.concatenate(keys)), pa.array(np.concatenate(counts)),
            pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(hashes)))]


def _gram_sets(texts: pa.Array) -> list[pa.Array]:
    """The sorted distinct n-gram hashes of each text, as bytes."""
    sets = []
    for _, _, data, offsets in text_runs(texts):
        grams, bounds = text_grams(hash_words(data, offsets))
        sets += [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return [pa.array(sets, pa.binary())]


def _compare(group: pa.Table, similarity: float) -> pa.Table:
    """Links among the texts of a bucket, or between its two blocks."""
    ids, bucket = group["id"].to_numpy(), group["bucket"][0].as_py()
    two_blocks = group["left"][0].as_py() != group["right"][0].as_py()
    block = group["block"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in group["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    # A pair belongs to the first bucket that both texts are in.
    earlier = [[b for b in buckets if b < bucket] for buckets in group["buckets"].to_pylist()]
    seen = {b: i for i, b in enumerate({b for found in earlier for b in found})}
    others = np.zeros((len(ids), len(seen) + 1), np.float32)
    for row, found in zip(others, earlier):
        row[[seen[b] for b in found]] = 1
    links = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    marked = np.zeros(codes.max() + 1, bool)
    for i in range(len(ids) - 1):
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1], dtype=np.int64)
        marked[own] = False
        near = shared >= similarity * (sizes[i] + sizes[i + 1:] - shared)
        near &= others[i + 1:] @ others[i] == 0
        if two_blocks:
            near &= block[i + 1:] != block[i]
        found = np.flatnonzero(near) + i + 1
        links[i] += len(found)
        links[found] += 1
        for j in found:
            a, b = sorted((find(i), find(j)), key=lambda k: ids[k])
            root[b] = a
    linked = np.flatnonzero(links)
    return pa.table({"id": pa.array(ids[linked]), "links": pa.array(links[linked]),
                     "root": pa.array(ids[[find(i) for i in linked]] if len(linked) else [], pa.int64())})


def _ids_repeat(docs: DataFrame, id_column: str) -> bool:
    """Whether an id is null or occurs twice."""
    ids = docs.select(F.col(id_column).alias("id")).groupBy("id").count()
    return not ids.where(F.col("id").isNull() | (F.col("count") > 1)).isEmpty()


def _numbered(docs: DataFrame, id_column: str, text: str) -> tuple[DataFrame, str]:
    """``docs`` with rows numbered in the order of their ids, and the name of that column."""
    row = free_name(docs.columns, "row")
    ordered = docs.orderBy(F.asc_nulls_last(id_column), F.xxhash64(text))
    return ordered.withColumn(row, F.monotonically_increasing_id()).checkpoint(), row


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: its id, ``class_id``, ``n_links``, ``text_id`` and ``n_copies``.

    ``class_id`` is the smallest id among the documents that similar texts connect it to, ``n_links`` the
    number of other texts similar to its own. Documents with the same words share a ``text_id``,
    the smallest id among them, and ``n_copies`` counts them. Ids are integers; they may repeat or be null, and
    each row is then a document of its own. Texts without words, null ones included, are similar to nothing,
    and each is a class of its own.
    """
    if _ids_repeat(docs, id_column):
        numbered, row = _numbered(docs, id_column, text)
        found = near_duplicates(numbered, id_column=row, text=text, similarity=similarity, recall=recall)
        for column in ("class_id", "text_id", row):
            ids = numbered.select(F.col(row).alias("of"), F.col(id_column).cast("long").alias("id"))
            found = found.withColumnRenamed(column, "of").join(ids, "of").drop("of").withColumnRenamed("id", column)
        return found.select(F.col(row).alias(id_column), "class_id", "n_links", "text_id", "n_copies")
    bands, rows = bands_for(similarity, recall)
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))

    def sign() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: _signatures(texts, bands, rows)

    signed = with_text_result(source, "found", "key long, n_words long, bands array<long>", sign, keep=["id"])
    signed = signed.select("id", "found.*").checkpoint()
    worded = signed.where("n_words > 0")
    texts = worded.groupBy("key", "n_words").agg(F.min("id").alias("text_id"), F.count("*").alias("n_copies")).checkpoint()
    firsts = worded.join(texts.select(F.col("text_id").alias("id")), "id").select("id", "n_words", F.posexplode("bands").alias("band", "hash"))

    member = F.xxhash64("id")
    buckets = (firsts.groupBy(F.xxhash64("band", "hash").alias("bucket"))
               .agg(F.count("*").alias("n"), F.sum("n_words").alias("words"), F.sum(member.cast("decimal(38,0)")).alias("members"))
               .where("n > 1").groupBy("n", "words", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n", "words"))
    members = firsts.select("id", F.xxhash64("band", "hash").alias("bucket")).join(buckets, "bucket").checkpoint()
    compared = _compare_buckets(source, members, similarity).checkpoint()

    classes = components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (compared.groupBy("id").agg(F.sum("links").alias("n_links"))
              .join(classes, F.col("id") == F.col("node")).select(F.col("id").alias("text_id"), "root", "n_links"))
    known = texts.join(linked, "text_id", "left")
    return signed.drop("bands").join(known, ["key", "n_words"], "left").select(
        F.col("id").alias(id_column), F.coalesce("root", "text_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("text_id", "id").alias("text_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def _compare_buckets(source: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """``id, links, root`` for each text and bucket, or pair of blocks, in which it has links."""
    wanted = members.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))  # at most one for each band
    wanted_ids = broadcast_if_small(wanted.select("id"), 8)
    grams = with_text_result(source.join(wanted_ids, "id"), "found", "grams binary", lambda: _gram_sets, keep=["id"])
    grams = grams.select("id", "found.grams").join(wanted, "id")

    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.least("n", F.col("words") / BLOCK_WORDS))).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(3)), blocks).cast("int")
    # A text goes to one task for each block of its bucket, as the left or the right one.
    dealt = (members.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("id", "bucket", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))

    return (dealt.join(grams, "id").groupBy("bucket", "left", "right")
            .applyInArrow(lambda group: _compare(group, similarity), "id long, links long, root long"))


def keep_one_of_each(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first document of each class of near duplicates. Ids may repeat."""
    if _ids_repeat(docs, id_column):
        numbered, row = _numbered(docs, id_column, text)
        return keep_one_of_each(numbered, id_column=row, text=text).drop(row)
    classes = near_duplicates(docs, id_column=id_column, text=text)
    dropped = broadcast_if_small(classes.where(f"`{id_column}` <> class_id").select(id_column), 8)
    return docs.join(dropped, id_column, "left_anti")
