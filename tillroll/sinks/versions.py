"""Tables that are replaced by version, so that readers never see half a table.

Publishing writes a new folder ``table_version=<id>`` below the table's root and then a small pointer file that
names it. Until the pointer is there the earlier version is the table; a write that fails midway changes nothing.
A version may take over parts of earlier ones: republishing some shops leaves the others where they lie.

A pointer may also state what the table was made from. :func:`reuse` compares that with the sources' files and makes
the table anew only when they have changed.

Folders of earlier versions stay, as running queries may still read them. They can be removed once no query does.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import hadoop_path

POINTERS = "_versions"
_FOLDER = "table_version"


def _names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it doesn't exist."""
    files, folder = hadoop_path(spark, path)
    return [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []


def pointer(spark: SparkSession, root: str) -> tuple[int, dict] | None:
    """Number and content of the newest pointer of the table at ``root``."""
    names = [n for n in _names(spark, f"{root}/{POINTERS}") if n.endswith(".json")]
    if not names:
        return None
    files, path = hadoop_path(spark, f"{root}/{POINTERS}/{max(names)}")
    stream = files.open(path)
    try:
        return int(max(names).split("-")[0]), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def point(spark: SparkSession, root: str, number: int, content: dict) -> None:
    """Make ``content`` the pointer with ``number``, which must be above that of the newest one."""
    # The file gets its final name once it is complete. Of writers at the same time, one wins.
    name = f"{root}/{POINTERS}/{number:012d}-{uuid.uuid4().hex}"
    files, draft = hadoop_path(spark, f"{name}.draft")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    if not files.rename(draft, hadoop_path(spark, f"{name}.json")[1]):
        raise OSError(f"the new version of {root} could not be made current")


def write_folder(df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` to a new folder below ``root``, which is no part of the table until a pointer names it."""
    folder = f"{_FOLDER}={uuid.uuid4().hex}"
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{root}/{folder}")
    return folder


def publish(df: DataFrame, root: str, partition_by: str | None = None, keep_other_parts: bool = False,
            source: str | None = None) -> None:
    """Make ``df`` the current version of the table at ``root``.

    With ``keep_other_parts``, partitions that ``df`` has no rows of keep their earlier content. ``source`` states
    what the table was made from.
    """
    spark = df.sparkSession
    folder = write_folder(df, root, partition_by)
    number, before = pointer(spark, root) or (0, {"folders": {}})
    folders: dict[str, list[str] | None] = {folder: None}  # no list: all parts of that folder
    if keep_other_parts:
        new = set(_names(spark, f"{root}/{folder}"))
        for old, parts in before["folders"].items():
            kept = [p for p in parts or _names(spark, f"{root}/{old}") if "=" in p and p not in new]
            if kept:
                folders[old] = kept
    point(spark, root, number + 1, {"folders": folders, "newest": folder, "source": source})


def read_current(spark: SparkSession, root: str, like: DataFrame | None = None, newest: bool = False) -> DataFrame | None:
    """The current version of the table at ``root``, None if none was published; ``like`` gives schema and column order.

    With ``newest``, parts kept from earlier versions are left out.
    """
    found = pointer(spark, root)
    if found is None:
        return None
    folders = {found[1]["newest"]: None} if newest else found[1]["folders"]
    paths = [f"{root}/{folder}{part}" for folder, parts in folders.items() for part in ([f"/{p}" for p in parts] if parts else [""])]
    reader = spark.read.option("basePath", root)
    if like is not None:
        return reader.schema(like.schema).parquet(*paths).select(*like.columns)
    return reader.parquet(*paths).drop(_FOLDER)


def files_identity(spark: SparkSession, path: str) -> str:
    """A text that changes when a file at or below ``path`` is added, removed or written again.

    Names, sizes and times are compared; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return json.dumps([str(v) for v in files.agg(F.count("*"), F.sum("length"), F.sum(file)).first()])


def reuse(spark: SparkSession, root: str, source: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``root`` if it was made from ``source``, else what ``make`` returns, published there."""
    found = pointer(spark, root)
    if found is None or found[1]["source"] != source:
        publish(make(), root, source=source)
    return read_current(spark, root)
