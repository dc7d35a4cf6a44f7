"""Join helpers: null-safe equi-joins, a size-checked broadcast, and joins that split heavy keys.

The reports match NULL keys to each other (a missing item code on a line joins
a discount whose item code is also missing). Spark plans ``<=>`` conditions as
ordinary equi-join keys, so these joins still run as sort-merge or hash joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The line key: one receipt position. Its first five columns are the receipt key.
RECEIPT_KEY = ("oper_day", "shop", "till", "shift", "receipt_no")
LINE_KEY = RECEIPT_KEY + ("goods_code", "line_no")

_RIGHT = "__right_"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the key columns appear once.

    For ``left_semi`` and ``left_anti`` only the left columns are returned.
    """
    renamed = right.withColumnsRenamed({k: _RIGHT + k for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(_RIGHT + k)) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*[_RIGHT + k for k in keys])


def broadcast_if_small(df: DataFrame, max_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcast only when its values take at most ``max_bytes``.

    The size is summed with one cheap job on the (small) dimension itself. Beyond the bound the join falls
    back to a shuffle join, and adaptive execution may still pick a broadcast at run time from the real shuffle size.
    """
    size = F.lit(0)
    for name, kind in df.dtypes:
        # Fixed-size values take 8 bytes, and so does the place of a text in its row.
        size = size + 8 + (F.coalesce(F.octet_length(name), F.lit(0)) if kind == "string" else 0)
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= max_bytes else df


# A key is split when it holds more than this part of what one task of a shuffle gets on average.
PIECES_PER_TASK = 16


def split_heavy_keys(rows: DataFrame, looked_up: DataFrame, keys: Sequence[str], counts: DataFrame,
                     place: Column) -> DataFrame:
    """Left-join ``looked_up``, which has one row per key, so that no task gets all rows of a heavy key.

    ``counts`` says how many ``rows`` there are per key, or per finer key. Keys are cut into pieces of
    equal size: ``place``, an evenly spread number, picks a row's piece, and the looked-up row is repeated for each
    piece. NULL keys match nothing, but they are spread in the same way.

    There are fewer heavy keys than pieces, so their list can be broadcast however large ``rows`` is.
    """
    pieces = PIECES_PER_TASK * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.col("rows") * pieces / F.lit(counts.agg(F.sum("rows")).first()[0] or 1)
    heavy = F.broadcast(counts.groupBy(*keys).agg(F.sum("rows").alias("rows")).where(share > 1)
                        .select(*keys, F.ceil(share).cast("int").alias("_pieces")))
    marked = null_safe_join(rows, heavy, keys).withColumn("_piece", F.coalesce(F.pmod(place, "_pieces"), F.lit(0)))
    each_piece = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_pieces", F.lit(1)).cast("long") - 1))
    repeated = looked_up.join(heavy, list(keys), "left").withColumn("_piece", each_piece).drop("_pieces")
    return marked.drop("_pieces").join(repeated, [*keys, "_piece"], "left").drop("_piece")
