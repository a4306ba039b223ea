"""Whitening of embeddings: directions without correlation, each with variance one.

Rows are dealt to blocks of a distributed matrix where they lie. Its product with
its transpose gives the scatter of the whole table, whose size depends on the
vectors' length only, so the directions are found on the driver. A second product,
with the whitening matrix, projects all rows.

A block is named by the task that made it and its number there. Products that add
up over all blocks see them as one tall matrix. For the projection the tasks are
columns of blocks, each meeting the same whitening matrix on the diagonal, as
Spark spreads a square grid over far more tasks than a tall one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.scratch import written
from tagwise.plans.tables import empty_frame

BLOCK_ROWS = 1024
#: Blocks that one task of a summing product holds at once.
BLOCKS_AT_ONCE = 16
COMPONENTS = 32

BLOCK_SCHEMA = "task int, place int, vec_id array<long>, deviation array<long>, data binary"
RESULT_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def quantised(vector: Column, scale: int) -> Column:
    """``vector`` times ``scale``, rounded down to whole numbers; null if an entry is null or not finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


def exact_squares(offsets: np.ndarray) -> list[int | None]:
    """The sum of squares of each row, or None where it exceeds a long."""
    squares = (offsets * offsets).sum(1).tolist()
    fits = np.square(offsets.astype(np.float64)).sum(1) < 2.0**62
    return [s if ok else None for s, ok in zip(squares, fits.tolist())]


def centred_blocks(rows: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Rows (vec_id, vector) as blocks of centred doubles, with the ids and squared deviations of their rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                # The difference is exact before it is divided, however far from zero the vectors lie.
                offsets = part.column(1).flatten().to_numpy().reshape(len(part), len(sums)) * n - sums
                yield pa.record_batch(
                    [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([place], pa.int32()), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([exact_squares(offsets)], pa.list_(pa.int64())), pa.array([(offsets / n).tobytes()], pa.binary())],
                    names=["task", "place", "vec_id", "deviation", "data"])
                place += 1

    return written(rows.mapInArrow(run, BLOCK_SCHEMA), "whitening-blocks")


def scatter(blocks: DataFrame, width: int) -> np.ndarray:
    """The sum over all rows of ``blocks`` (task, place, data) of each row's outer product with itself."""
    size = blocks.agg(F.count("*").alias("n"), F.max("task").alias("tasks"), F.max("place").alias("places")).first()
    tasks = size.tasks + 1

    def tall(row) -> tuple:
        values = np.frombuffer(row.data)
        return (row.place * tasks + row.task, 0), DenseMatrix(len(values) // width, width, values, isTransposed=True)

    matrix = BlockMatrix(blocks.select("task", "place", "data").rdd.map(tall), BLOCK_ROWS, width, tasks * (size.places + 1) * BLOCK_ROWS, width)
    # All blocks meet in one block of the result, so the sum is split over tasks; Python's multiply() lacks that option.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, -(-size.n // BLOCKS_AT_ONCE))
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The whitening matrix, one column for each component, and each one's share of the variance.

    Components come by falling variance, with their largest entry positive.
    Directions without variance have a column of zeros.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])])
    total = np.trace(covariance)
    varied = values > total * len(covariance) * np.finfo(float).eps
    safe = np.where(varied, values, 1)
    return np.where(varied, vectors / np.sqrt(safe), 0), np.where(varied, safe / (total or 1), 0)


def project(blocks: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Rows (task, place, data): the blocks' rows times ``matrix``."""
    width, components = matrix.shape
    size = blocks.agg(F.max("task").alias("tasks"), F.max("place").alias("places")).first()
    tasks, context = size.tasks + 1, blocks.sparkSession.sparkContext

    def wide(row) -> tuple:
        values = np.frombuffer(row.data)
        return (row.place, row.task), DenseMatrix(len(values) // width, width, values, isTransposed=True)

    left = BlockMatrix(blocks.select("task", "place", "data").rdd.map(wide), BLOCK_ROWS, width, (size.places + 1) * BLOCK_ROWS, tasks * width)
    diagonal = context.parallelize(range(tasks), min(tasks, context.defaultParallelism)).map(lambda t: ((t, t), DenseMatrix(width, components, matrix.ravel(), isTransposed=True)))
    product = left.multiply(BlockMatrix(diagonal, width, components, tasks * width, tasks * components))
    rows = product.blocks.map(lambda b: (b[0][1], b[0][0], bytearray(b[1].toArray().tobytes())))
    return written(blocks.sparkSession.createDataFrame(rows, "task int, place int, data binary"), "whitened-blocks")


def recentred(blocks: DataFrame, n: int, width: int) -> DataFrame:
    """``blocks`` (task, place, data) without what their rows' mean still differs from zero."""

    def values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (np.frombuffer(v.as_py()).reshape(-1, width) for v in batch.column(batch.schema.get_field_index("data")))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = sum((v.sum(0) for v in values(batch)), np.zeros(width))
            yield pa.record_batch([pa.array(np.arange(width)), pa.array(total)], names=["at", "total"])

    mean = np.zeros(width)
    for row in blocks.mapInArrow(sums, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
        mean[row["at"]] = row.total / n

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(batch.schema.get_field_index("data"), "data", pa.array([(v - mean).tobytes() for v in values(batch)], pa.binary()))

    return blocks.mapInArrow(run, blocks.schema)


def whiten(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each row's whitened components, as (vec_id, component, n, deviation, whitened, explained, identity_error).

    ``vector`` holds whole numbers (see ``quantised``), so that sums are exact.
    Null and empty vectors, and those that hold a null, take no part. Nor do
    vectors of another length than most (the greater length, if two are as common).
    All others, repeated rows and null ids included, count and are returned.

    There are as many components as the vectors' length allows, ``components`` at
    most, numbered from 1 by falling variance. ``explained`` is a component's share
    of all variance. A component without variance has 0 for both, as does the only
    row of a table. ``deviation`` is the exact sum of the squares of n times the
    vector less the sum of all vectors, or null where that exceeds a long.
    ``identity_error`` is the largest difference between the covariance of the
    whitened components and the identity matrix. No rows give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    common = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return empty_frame(spark, spark.createDataFrame([], RESULT_SCHEMA).schema)
    n, width = common.n, common.width
    rows, sums = rows.where(F.size("vector") == width), np.zeros(width, np.int64)
    for row in rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total")).collect():
        sums[row["at"]] = row.total
    blocks = centred_blocks(rows, n, sums)
    matrix, explained = directions(scatter(blocks, width) / n, components)
    kept = matrix.shape[1]
    whitened = project(blocks, matrix)
    error = float(np.abs(scatter(recentred(whitened, n, kept), kept) / n - np.eye(kept)).max())

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, data in zip(*(batch.column(i) for i in range(3))):
                size = len(ids)
                each = lambda values: values.values.take(pa.array(np.repeat(np.arange(size), kept)))
                yield pa.record_batch(
                    [each(ids), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)), pa.array(np.full(size * kept, n)), each(deviations),
                     pa.array(np.frombuffer(data.as_py())), pa.array(np.tile(explained, size)), pa.array(np.full(size * kept, error))],
                    names=[part.split()[0] for part in RESULT_SCHEMA.split(", ")])

    both = blocks.select("task", "place", "vec_id", "deviation").join(whitened, ["task", "place"])
    return both.select("vec_id", "deviation", "data").mapInArrow(listed, RESULT_SCHEMA)
