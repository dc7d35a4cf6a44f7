"""Session settings and the locations the jobs write to.

Jobs write their tables under one output root. It is the session setting
``spark.tillroll.output.dir`` when given, else ``spark.sql.warehouse.dir``; on a
cluster both name shared storage. Lineage is cut with reliable checkpoints in the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tillroll.output.dir"

# Settings the jobs are tuned for. Adaptive execution re-plans joins from real
# shuffle sizes, splits skewed join partitions (a shop may hold a third of all
# receipts) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), "tillroll", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for the tables that one run of a job returns.

    Later or concurrent runs of the job leave it alone, so earlier results stay readable.
    """
    return output_path(spark, name, f"run-{uuid.uuid4().hex}")


# The folders made inside the current thread's :func:`temporary_tables` block, if it is in one.
_block = threading.local()


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as that file system's object."""
    sc = spark.sparkContext
    found = sc._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(sc._jsc.hadoopConfiguration()), found


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run's intermediate tables, in the checkpoint folder.

    Intermediate tables cut lineage (a lost executor recomputes from them, not
    from the raw exports), so they live in the shared folder the cluster names in
    ``spark.checkpoint.dir``. Without that setting they go under the output root.
    The folder is removed when the application ends, or earlier by :func:`temporary_tables`.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = output_path(spark, "_scratch")
    folder = f"{base.rstrip('/')}/tillroll-{uuid.uuid4().hex}"
    files, path = hadoop_path(spark, folder)
    files.mkdirs(path)
    files.deleteOnExit(path)
    made = getattr(_block, "made", None)
    if made is not None:
        made.append(folder)
    return "/".join([folder, *parts])


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables made inside the block once it ends.

    For jobs that run again and again in one application and leave their results elsewhere.
    """
    outer, _block.made = getattr(_block, "made", None), []
    try:
        yield
    finally:
        made, _block.made = _block.made, outer
        for folder in made:
            files, path = hadoop_path(spark, folder)
            files.delete(path, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in a fresh checkpoint-folder path and read it back.

    This cuts lineage like a reliable checkpoint, but computes ``df`` in a single
    pass (an eager ``checkpoint()`` runs its input twice) and leaves a columnar
    table later scans can prune.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
