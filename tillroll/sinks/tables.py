"""Writing report tables: stage tables, per-shop and per-promotion parts, dated bundles.

Tables that are replaced again and again are published by version (see
:mod:`tillroll.sinks.versions`): a write that fails leaves the earlier table
readable. :func:`read_table` reads the current version. Partitioned writes first apply a
``rebalance`` on the partition column: adaptive execution splits a hot shop or
promotion over several tasks and merges small ones, so part sizes stay even.
Manifests are counted from the data read back, which checks the write as well.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import shop_label
from tillroll.sinks.versions import publish, read_current

BY_SHOP = "by_shop"


def write_table(df: DataFrame, path: str, partition_by: str | tuple[str, ...] | None = None,
                dynamic: bool = False) -> None:
    """Write plain files at ``path``, replacing what is there (or, with ``dynamic``, only the parts written).

    For folders that one job has to itself.
    """
    parts = (partition_by,) if isinstance(partition_by, str) else tuple(partition_by or ())
    writer = (df.hint("rebalance", *parts) if parts else df).write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written or published table; with ``like``, use its schema and column order."""
    published = read_current(spark, path, like)
    if published is not None:
        return published
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_stage_table(df: DataFrame, path: str) -> DataFrame:
    """Save a stage result, replacing earlier content; returns the table read back."""
    publish(df, path)
    return read_table(df.sparkSession, path, like=df)


def read_all_shops(spark: SparkSession, target: str, like: DataFrame | None = None) -> DataFrame:
    """All rows of the last run that wrote shops below ``target``, without the parts kept from earlier runs."""
    return read_current(spark, f"{target}/{BY_SHOP}", like, newest=True)


def write_by_shop(enriched: DataFrame, target: str) -> DataFrame:
    """Write one part per shop and return the shop manifest.

    The rows are stored once: :func:`read_all_shops` gives them all, and a filter on ``shop`` reads only that shop's part.
    """
    publish(enriched, f"{target}/{BY_SHOP}", partition_by="shop")
    parts = read_table(enriched.sparkSession, f"{target}/{BY_SHOP}", like=enriched)
    return (parts.groupBy("shop").agg(F.count(F.lit(1)).alias("row_count"))
            .select("shop", shop_label(F.col("shop")).alias("shop_label"), "row_count"))


def republish_partitions(enriched: DataFrame, target: str) -> DataFrame:
    """Replace the rows of :func:`read_all_shops`, and only the shop parts present in this run; both change at once.

    Each shop in this run gets exactly its rows, and parts of shops absent from the
    run keep their earlier content. Returns the row count of each shop in this run.
    """
    publish(enriched, f"{target}/{BY_SHOP}", partition_by="shop", keep_other_parts=True)
    return (read_all_shops(enriched.sparkSession, target, like=enriched)
            .groupBy("shop").agg(F.count(F.lit(1)).alias("row_count")))


def write_by_promo(enriched: DataFrame, target: str) -> DataFrame:
    """Write the rows split by promotion code, NULL codes in their own part.

    Parts are named ``code=<code>`` or ``none``, as an empty code and a NULL one would otherwise share
    a folder. The code stays a column of the data.
    """
    part = F.coalesce(F.concat(F.lit("code="), F.col("promo_code")), F.lit("none"))
    publish(enriched.withColumn("promo_part", part), target, partition_by="promo_part")
    parts = read_table(enriched.sparkSession, target, like=enriched)
    return parts.groupBy("promo_code").agg(F.count(F.lit(1)).alias("row_count"))


def run_stamp(run_date) -> str:
    """The run date as ``dd_MM_yyyy``, the name of a report bundle."""
    return run_date.strftime("%d_%m_%Y")


def write_bundle(datasets: Mapping[str, DataFrame], root: str, run_date) -> DataFrame:
    """Write each dataset under ``root/<dd_MM_yyyy>/<name>``; return the manifest.

    Rerunning with the same date replaces those datasets; other dates stay.
    """
    stamp = run_stamp(run_date)
    counts = []
    spark = None
    for name, df in datasets.items():
        spark = df.sparkSession
        path = f"{root}/{stamp}/{name}"
        publish(df, path)
        counts.append(read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(stamp).alias("run_stamp"), F.lit(name).alias("dataset"), "row_count"))
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest
