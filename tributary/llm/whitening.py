"""Whitens embeddings: blockwise QR on the vectors, and singular values and directions from one small triangle.

1. Entries are whole numbers, such as quantised embeddings have, so counts and sums are exact.
2. Each task reduces its centred vectors to a triangle by QR, block by block; triangles are joined by QR again until few
   are left.  The last one has the singular values of the whole table, and squares are never summed.
3. Its principal axes (see :mod:`.bidiagonal`) whiten the vectors in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bidiagonal import principal_axes
from .tables import saved

#: Vectors with entries of this size or more are left out; exact sums would not fit.
LARGEST = 2**30
#: Most components that are returned.
COMPONENTS = 32
#: Vectors factorised at a time, and triangles joined in one group.
BLOCK, JOINED = 4096, 64


def _whole(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with complete vectors of ``size`` entries (of each size if none is given), and their entries."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for one in [size] if size else np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == one)
        values = pc.fill_null(column.take(pa.array(rows)).flatten(), LARGEST).to_numpy().reshape(len(rows), one)
        good = (np.abs(values) < LARGEST).all(axis=1)
        yield rows[good], values[good]


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for rows, whole in _whole(batch.column(0)):
            size = whole.shape[1]
            sums[size] = sums.get(size, 0) + np.append(whole.sum(axis=0), len(rows))
    for size, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, total[-1])), pa.array(total[:-1])],
            ["size", "place", "n", "total"])


def _triangle(parts: list[np.ndarray]) -> np.ndarray:
    """A square triangle with the same products of columns as all ``parts`` together."""
    r = np.linalg.qr(np.vstack(parts), mode="r")
    return np.vstack([r, np.zeros((r.shape[1] - len(r), r.shape[1]))])


def _packed_triangle(r: np.ndarray, task: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([task]), pa.array([r.ravel().tolist()], pa.list_(pa.float64()))], ["task", "r"])


def _triangle_batches(n: int, total: np.ndarray):
    def factorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, r, task = len(total), None, 0
        for batch in batches:
            _, whole = next(_whole(batch.column(0), size))
            for at in range(0, len(whole), BLOCK):
                centred = (n * whole[at:at + BLOCK] - total) / n
                r = _triangle([centred] if r is None else [r, centred])
            task = batch.column(1)[0].as_py() if batch.num_rows else task
        if r is not None:
            yield _packed_triangle(r, task)
    return factorise


def _join_triangles(size: int):
    def join(group: pa.Table) -> pa.Table:
        parts = group["r"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        return pa.Table.from_batches([_packed_triangle(_triangle([parts]), group["part"][0].as_py())])
    return join


def _white_batches(n: int, total: np.ndarray, axes: np.ndarray, explained: np.ndarray, error: float):
    """Rows of the result: every vector along every axis; ``axes`` are divided by the deviation along them."""
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, count = axes.shape
        for batch in batches:
            rows, whole = next(_whole(batch.column(1), size))
            apart = n * whole - total
            squares = (apart.astype(float) ** 2).sum(axis=1)
            deviation = pa.array((apart**2).sum(axis=1), mask=squares >= 2.0**63 * (1 - 1e-9))
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            tile = lambda values: pa.array(np.tile(values, len(rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)).take(each), tile(np.arange(1, count + 1, dtype=np.int32)),
                 pa.array(np.full(len(each), n)), deviation.take(each), pa.array((apart / n @ axes).ravel()), tile(explained),
                 pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return whiten


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector along the principal axes of all vectors, scaled to unit variance; one row per vector and axis.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of whole numbers; scale and round fractions first.  Vectors
    that are null or hold a null are left out, and so are those of another length than most.  ``deviation`` is the exact sum of (n * x - S)² over
    the entries x with their sums S, null where a long can't hold it.  ``explained`` is an axis' share of the whole
    variance and ``identity_error`` the largest entry by which the covariance of the whitened vectors differs from the
    identity.  Along an axis without variance all values are 0.  Rows that repeat an id count on their own; an empty
    table gives an empty result, other columns are ignored.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<long>").alias("embedding"))
    sums = saved(vectors.select("embedding").mapInArrow(_sum_batches, "size long, place long, n long, total long")
                 .groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "vector-sums")
    most = sums.where("place = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        n, total = 1, np.zeros(1, np.int64)
    else:
        n, total = most["n"], np.array([r["total"] for r in sums.where(F.col("size") == most["size"]).orderBy("place").collect()])
    size = len(total)

    triangles = saved(vectors.select("embedding", F.spark_partition_id().cast("long").alias("task")).mapInArrow(
        _triangle_batches(n, total), "task long, r array<double>"), "triangles")
    while triangles.count() > JOINED:
        triangles = saved(triangles.withColumn("part", F.floor(F.col("task") / JOINED)).groupBy("part").applyInArrow(
            _join_triangles(size), "task long, r array<double>"), "triangles")
    r = _triangle([np.zeros((1, size)), *(np.reshape(t["r"], (size, size)) for t in triangles.orderBy("task").collect())])

    values, axes = principal_axes(r)
    kept = slice(min(components, size))
    spread = np.sqrt(values[kept] / n)
    real = values[kept] > values[0] * size * np.finfo(float).eps
    scaled = np.divide(axes[:, kept], spread, out=np.zeros((size, len(spread))), where=real)
    error = float(np.abs((r @ scaled).T @ (r @ scaled) / n - np.eye(len(spread))).max())
    explained = values[kept] / (values.sum() or 1)
    return vectors.mapInArrow(
        _white_batches(n, total, scaled, explained, error), "vec_id long, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double")
