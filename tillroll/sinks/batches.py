"""Tables that grow by batches, stored so that reading them stays cheap.

Each batch is a folder, and the table's pointer (see :mod:`tillroll.sinks.versions`) lists those that count. A batch
written again after a crash takes the place of its first attempt. As small batches add up, eight at a time are merged into
one folder, and eight such folders again, so a day that arrived in hundreds of batches lies in few files. A merge writes a new folder
before the pointer changes: a merge that fails changes nothing, and running readers keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sinks.versions import point, pointer, write_folder

MERGED = 8  # folders of one level that are merged into one of the next
LEVELS = 3  # no row is rewritten more often than this


def _folders(spark: SparkSession, root: str) -> tuple[int, list[dict]]:
    """The number of the table's pointer, and its folders: the newest batch is the last."""
    number, content = pointer(spark, root) or (0, {"batches": []})
    return number, content["batches"]


def _without(folders: list[dict], batch_id: int | None) -> list[dict]:
    """``folders`` without an earlier attempt at this batch. Only the newest batch is ever repeated, and it is never merged."""
    return folders[:-1] if folders and folders[-1]["batch"] == batch_id else folders


def _read(spark: SparkSession, root: str, folders: list[dict], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{f['folder']}" for f in folders]
    return spark.read.option("basePath", root).schema(schema).parquet(*paths).select(*schema.names)


def newest_batch(spark: SparkSession, root: str) -> int | None:
    """The id of the batch written last, None if there is none."""
    folders = _folders(spark, root)[1]
    return folders[-1]["batch"] if folders else None


def read_batches(spark: SparkSession, root: str, schema: StructType, apart_from: int | None = None) -> DataFrame | None:
    """All batches, None if there are none yet. An earlier attempt at batch ``apart_from`` is left out."""
    folders = _folders(spark, root)[1]
    return _read(spark, root, _without(folders, apart_from), schema) if folders else None


def add_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> DataFrame:
    """Add ``df`` as a batch, or put it in place of an earlier attempt at it; returns the batch read back."""
    spark = df.sparkSession
    new = {"folder": write_folder(df, root, partition_by), "batch": batch_id, "level": 0}
    number, folders = _folders(spark, root)
    folders = [*_without(folders, batch_id), new]
    point(spark, root, number + 1, {"batches": folders})
    _merge(spark, root, df.schema, partition_by)
    return _read(spark, root, [new], df.schema)


def _merge(spark: SparkSession, root: str, schema: StructType, partition_by: str | None) -> None:
    for level in range(LEVELS):
        number, folders = _folders(spark, root)
        old = [f for f in folders[:-1] if f["level"] == level]
        if len(old) < MERGED:
            return
        rows = _read(spark, root, old, schema)
        merged = write_folder(rows if partition_by else rows.hint("rebalance"), root, partition_by)
        kept = [f for f in folders if f not in old]
        point(spark, root, number + 1, {"batches": [{"folder": merged, "batch": old[-1]["batch"], "level": level + 1}, *kept]})
