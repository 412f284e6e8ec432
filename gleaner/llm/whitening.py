"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

The centred vectors become a distributed matrix of blocks. Its transpose times itself gives
the scatter of all dimensions, whose eigenvectors are found on the driver, since it is no
larger than dimensions times dimensions. A second block multiplication projects every row.

Vectors that are null or hold null or non-finite entries are left out, as are those of
another length than most. Repeated rows count as rows of their own. Components without
variance are not returned; equal vectors, a single one or none thus give no rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.tables import stored

BLOCK_VALUES = 1 << 19
BLOCKS_PER_TASK = 16


class Whitened(NamedTuple):
    """``rows`` has the input's columns and, in place of any column of that name, the array
    ``components`` of whitened values; ``sums`` has the sum of each dimension over ``count``
    rows, ``explained`` the share of all variance that each component has."""

    rows: DataFrame
    count: int
    sums: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector can be compared with the others."""
    v = F.col(f"`{column}`")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(v.isNotNull() & finite & (F.size(v) > 0))
    lengths = rows.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(v) == (lengths["length"] if lengths else 0))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``row``, counting from 0 without gaps, as the blocks of a matrix need."""
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "vectors")
    task, place = F.shiftright("at", 33), F.col("at") % (1 << 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # one row per task that wrote vectors
    counts = rows.groupBy(task.alias("task")).count()
    counts = counts.select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    numbered = rows.join(F.broadcast(counts), task == F.col("task"))
    return numbered.select("kept", "x", (place + F.col("earlier")).alias("row"))


def column_sums(rows: DataFrame, column: str) -> np.ndarray:
    """The sum of every dimension, added up per task first; exact for whole numbers."""
    kind = rows.schema[column].dataType.elementType.simpleString()
    total = {"bigint": "bigint", "int": "bigint"}.get(kind, "double")

    def run(batches):
        sums = None
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            if len(flat):
                part = flat.reshape(batch.num_rows, -1).sum(axis=0)
                sums = part if sums is None else sums + part
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], names=["sums"])

    parts = rows.select(column).mapInArrow(run, f"sums array<{total}>").select(F.posexplode("sums"))
    found = parts.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return np.array([r["total"] for r in found])


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself.

    The product is a single block, to which all blocks of rows add. The number of splits lets
    many tasks multiply them and add up what they have; Python's ``multiply`` lacks it.
    """
    splits = max(1, -(-matrix.numRowBlocks // BLOCKS_PER_TASK))
    flipped = matrix.transpose()._java_matrix_wrapper
    product = BlockMatrix(flipped.call("multiply", matrix._java_matrix_wrapper._java_model, splits),
                          matrix.colsPerBlock, matrix.colsPerBlock)
    return product.toLocalMatrix().toArray()


def _rows_of(matrix: BlockMatrix, name: str) -> DataFrame:
    """``row`` and the array ``name`` for each row of ``matrix``, without a detour by Python."""
    model = matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model
    return callMLlibFunc("getIndexedRows", model).select(
        F.col("index").alias("row"), vector_to_array("vector").alias(name)
    )


def whiten(vectors: DataFrame, *, column: str = "embedding", components: int = 8) -> Whitened:
    """The first ``components`` whitened components of every usable vector."""
    others = [F.col(f"kept.`{c}`") for c in vectors.columns if c != "components"]
    rows = usable(vectors, column).select(F.struct("*").alias("kept"), F.col(f"`{column}`").alias("x"))
    rows = stored(_numbered(rows), "numbered-vectors")
    count = rows.count()
    nothing = rows.select(*others, F.lit(None).cast("array<double>").alias("components")).limit(0)
    if not count:
        return Whitened(nothing, 0, np.zeros(0), np.zeros(0), 0.0)

    sums = column_sums(rows, "x")
    means = F.array(*[F.lit(float(s) / count) for s in sums])
    centred = F.zip_with(F.col("x").cast("array<double>"), means, lambda x, m: x - m)
    centred = rows.select(F.col("row").alias("index"), array_to_vector(centred).alias("vector"))
    height = max(1, BLOCK_VALUES // len(sums))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), count, len(sums))
    matrix = indexed.toBlockMatrix(height, len(sums)).persist(StorageLevel.MEMORY_AND_DISK)

    values, directions = np.linalg.eigh(_scatter(matrix) / count)
    strongest = np.argsort(-values)[:components]
    strongest = strongest[values[strongest] > 1e-12 * max(values.max(), 0.0)]
    if not len(strongest):
        return Whitened(nothing, count, sums, np.zeros(0), 0.0)
    turn = directions[:, strongest] / np.sqrt(values[strongest])
    local = DenseMatrix(len(sums), len(strongest), turn.flatten(order="F"))
    context = vectors.sparkSession.sparkContext
    whitening = BlockMatrix(context.parallelize([((0, 0), local)], 1), len(sums), len(strongest))
    projected = matrix.multiply(whitening).persist(StorageLevel.MEMORY_AND_DISK)

    error = float(np.abs(_scatter(projected) / count - np.eye(len(strongest))).max())
    result = rows.join(_rows_of(projected, "components"), "row").select(*others, "components")
    result = stored(result, "whitened-vectors")
    for used in (projected, matrix):
        used._java_matrix_wrapper._java_model.blocks().unpersist(False)
    return Whitened(result, count, sums, values[strongest] / values.sum(), error)
