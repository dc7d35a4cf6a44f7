"""Whitening of embeddings: project vectors on their principal components, each scaled to unit variance.

The work on vectors is done by Spark MLlib's distributed block matrices. Entries are first made whole numbers
(``SCALE`` steps to one). The model is fitted on every distinct vector once: their rows, centred, become a
BlockMatrix, whose transpose times itself is the scatter matrix. That has one row and column per dimension, so its
eigenvectors are found locally. A second BlockMatrix of all rows is multiplied by the whitening matrix.

Rows are centred at the whole numbers nearest to the means. Entries then stay small whole numbers: products are
exact in doubles, blocks compress well when shuffled, and what is left of the means is corrected afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix, Matrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.rows import free_name
from tillroll.session import materialize

SCALE = 256
COMPONENTS = 4
BLOCK_ENTRIES = 1 << 18  # of a block, which holds all columns of some rows
_NO_VARIANCE = 1e-12  # components with less of the total variance than this are left out


class Whitening(NamedTuple):
    n: int  # distinct vectors
    sums: list[int]  # of their entries, by dimension
    variances: np.ndarray  # of the components, falling
    total: float  # variance of all dimensions together
    axes: np.ndarray  # dimensions x components, unit columns

    @property
    def centre(self) -> list[int]:
        """The whole numbers nearest to the means."""
        return [(2 * s + self.n) // (2 * self.n) for s in self.sums]

    @property
    def rest(self) -> list[int]:
        """``n`` times what the means differ from ``centre``."""
        return [s - self.n * c for s, c in zip(self.sums, self.centre)]


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``rows`` with the column ``steps``: each entry times ``scale``, rounded down.

    Rows go whose vector is null, empty, holds a null or an entry that isn't finite, or has another length than most.
    """
    steps = free_name(rows.columns, "steps")
    valid = rows.where((F.size(vector) > 0) & F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))))
    lengths = valid.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    valid = valid.where(F.size(vector) == (lengths[0]["size"] if lengths else 0))
    return valid.withColumn(steps, F.transform(vector, lambda e: F.floor(e.cast("double") * scale).cast("long")))


def _indexed(rows: DataFrame) -> DataFrame:
    """``rows`` numbered from 0 in the column ``index``, stored so that the numbers stay."""
    placed = materialize(rows.withColumn("place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row for each partition
    firsts = np.cumsum([0, *(r["count"] for r in sizes)])
    first = placed.sparkSession.createDataFrame([(r["part"], int(f)) for r, f in zip(sizes, firsts)], "part long, first long")
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(first), part == F.col("part")).withColumn("index", F.col("first") + within).drop("part", "first", "place")


def _blocks(indexed: DataFrame, steps: str, centre: list[int]) -> BlockMatrix:
    """The centred rows as blocks of some rows and all columns."""
    centred = F.zip_with(steps, F.lit(centre), lambda x, c: (x - c).cast("double"))
    rows = indexed.select("index", array_to_vector(centred).alias("row"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "row")).toBlockMatrix(max(1, BLOCK_ENTRIES // len(centre)), len(centre))


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself.

    The product is one block. Its sum over the rows is cut into parts of 16 blocks, so that no task gets all rows.
    """
    turned = blocks.transpose()
    splits = -(-blocks.numRowBlocks // 16)
    model = turned._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(model, turned.rowsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def fit_whitening(vectors: DataFrame, *, steps: str = "steps", components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of :func:`whole_vectors`; None if there are none."""
    distinct = _indexed(vectors.select(steps).distinct())
    entries = distinct.select(F.posexplode(steps).alias("dimension", "x"))
    sums = [int(r["s"]) for r in entries.groupBy("dimension").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"))
            .orderBy("dimension").collect()]
    if not sums:
        return None
    n = distinct.count()
    model = Whitening(n, sums, np.zeros(0), 0.0, np.zeros((len(sums), 0)))
    blocks = _blocks(distinct, steps, model.centre)
    rest = np.array(model.rest, float) / n
    covariance = _scatter(blocks) / n - np.outer(rest, rest)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    total = float(np.trace(covariance))
    order = order[variances[order] > _NO_VARIANCE * total]
    return model._replace(variances=variances[order], total=total, axes=axes[:, order])


def whiten(vectors: DataFrame, model: Whitening, *, steps: str = "steps") -> DataFrame:
    """``vectors`` with ``whitened`` (one double for each component) and ``deviation``.

    Without variance there are no components. ``deviation`` is the exact sum over dimensions of the squares of ``n`` times the entry less the dimension's sum.
    """
    if not len(model.variances):
        return vectors.withColumns({"deviation": _deviation(F.col(steps), model), "whitened": F.array().cast("array<double>")})
    indexed = _indexed(vectors)
    scaled = model.axes / np.sqrt(model.variances)
    offset = np.array(model.rest, float) / model.n @ scaled
    dimensions, components = scaled.shape
    right = indexed.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(dimensions, components, scaled.ravel(order="F")))], 1)
    blocks = _blocks(indexed, steps, model.centre)
    height = blocks.rowsPerBlock
    product = blocks.multiply(BlockMatrix(right, dimensions, components))

    def rows(block: tuple[tuple[int, int], Matrix]) -> Iterator[tuple[int, list[float]]]:
        (number, _), values = block
        return ((number * height + i, row) for i, row in enumerate((values.toArray() - offset).tolist()))

    projected = product.blocks.flatMap(rows).toDF("index long, whitened array<double>")
    return indexed.withColumn("deviation", _deviation(F.col(steps), model)).join(projected, "index").drop("index")


def _deviation(steps: Column, model: Whitening) -> Column:
    """With y an entry less its centre and d the dimension's rest: the sum of (n y - d)^2, from sums that fit a long."""
    centred = F.zip_with(steps, F.lit(model.centre), lambda x, c: x - c)
    squares = F.aggregate(centred, F.lit(0).cast("long"), lambda total, y: total + y * y)
    mixed = F.aggregate(F.zip_with(centred, F.lit(model.rest), lambda y, d: y * d), F.lit(0).cast("long"), lambda total, v: total + v)
    wide = "decimal(19,0)"
    n = F.lit(model.n).cast(wide)
    return (squares.cast(wide) * n * n - mixed.cast(wide) * n * 2 + F.lit(sum(d * d for d in model.rest)).cast("decimal(38,0)")).cast("long")


def identity_error(whitened: DataFrame, components: int, *, steps: str = "steps") -> float:
    """The largest absolute entry of the covariance of column ``whitened``, over distinct vectors, less the identity."""
    if not components:
        return 0.0
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.dropDuplicates([steps]).agg(*(F.covar_pop(F.get("whitened", i), F.get("whitened", j)) for i, j in pairs)).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))
