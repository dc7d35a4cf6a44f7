"""Splits and bounded samples by a document's id, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def remainder(id_column: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``; null ids fall into part 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts, F.lit(0))


def sample_per_class(rows: DataFrame, label: str, id_column: str, most: int) -> DataFrame:
    """``rows`` of each label, thinned by a hash of the id to about ``most`` a label.

    A label with fewer rows is kept whole. Labels are few; their counts are broadcast.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("_n"))
    chance = (F.xxhash64(id_column, F.lit(1)) / F.lit(2.0**64) + 0.5) * F.col("_n")
    return rows.join(F.broadcast(counts), label).where(chance <= most).drop("_n")
