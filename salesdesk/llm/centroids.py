"""Group vectors around centroids, comparing them from coarse to fine.

Vectors and centroids are integers and go through a Walsh-Hadamard transform, which is exact and
multiplies every squared distance by the number of components.  The coefficients with the fewest
sign changes come first and carry most of a smooth vector, so the distance summed over a few of them
already rules out most centroids: those that are farther, so far, than one centroid is in all.  The
others go on to the next coefficients, and the last ones left have exact distances.

A round reads the transformed vectors once.  Tasks send only the sum and number of the vectors of
each centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdesk.scratch import Scratch

#: Vectors compared at once; coefficients added between two comparisons.
BLOCK, STEP = 4_096, 8


def walsh_hadamard(size: int) -> np.ndarray:
    """The transform of vectors of ``size`` components, a power of two, as a matrix of 1 and -1.

    Columns are in order of their sign changes.  The matrix times its transpose is ``size`` times
    the identity.
    """
    if size < 1 or size & (size - 1):
        raise ValueError(f"the number of components must be a power of two, not {size}")
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:, np.argsort((np.diff(matrix, axis=0) != 0).sum(0))]


def closest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per transformed point, the number of the closest centre (the first of equals) and the distance."""
    so_far = ((points[:, None, :STEP] - centres[None, :, :STEP]) ** 2).sum(2)
    limit = ((points - centres[so_far.argmin(1)]) ** 2).sum(1)
    point, centre = np.nonzero(so_far <= limit[:, None])
    total = so_far[point, centre]
    for at in range(STEP, points.shape[1], STEP):
        total = total + ((points[point, at : at + STEP] - centres[centre, at : at + STEP]) ** 2).sum(1)
        able = total <= limit[point]
        point, centre, total = point[able], centre[able], total[able]
    order = np.lexsort((centre, total, point))
    first = order[np.unique(point[order], return_index=True)[1]]
    return centre[first], total[first]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part.column("vec_id"), part.column("point").flatten().to_numpy().reshape(-1, size)


def cluster(
    vectors: DataFrame, centroids: int = 40, rounds: int = 5, seed: str = "2", size: int = 64,
    vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256,
) -> DataFrame:
    """Per vector ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid``.

    Components are turned into ``floor(scale * x)``, which must stay within 4,194,304 either way, so
    that distances fit 64 bits.  The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``.  Every round assigns each vector to its closest centroid, the first of equals,
    and moves each centroid that has vectors to their mean, rounded down.  Vectors of another size
    than ``size``, and those that are null or hold a null or non-finite component, are left out.
    Repeated rows count one by one, and rows with a null id never begin a centroid.  With fewer
    vectors than ``centroids`` each begins one; a table without usable vectors gives no rows.
    """
    spark, value, matrix = vectors.sparkSession, F.col(vector), walsh_hadamard(size)
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(F.size(value) == size).where(sound).select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("point"))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, plain in _blocks(batches, size):
            if np.abs(plain).max(initial=0) > 1 << 22:
                raise ValueError("a vector has components too large for exact 64-bit distances")
            points = pa.FixedSizeListArray.from_arrays(pa.array((plain @ matrix).ravel()), size)
            yield pa.RecordBatch.from_arrays([ids, points.cast(pa.list_(pa.int64()))], names=["vec_id", "point"])

    work = Scratch(spark, "centroids")
    points = work.table(usable.mapInArrow(transform, "vec_id long, point array<long>"), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.where("vec_id IS NOT NULL").orderBy(order, "point").limit(centroids).collect()
    centres = np.array([row.point for row in first], np.int64).reshape(-1, size)

    def sums(centres: np.ndarray):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros_like(centres), np.zeros(len(centres), np.int64)
            for _, block in _blocks(batches, size):
                near, _ = closest(block, centres)
                np.add.at(total, near, block)
                n += np.bincount(near, minlength=len(n))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(n)), pa.int32()), pa.array(n), pa.array(total.tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

        return add_up

    def assigned(centres: np.ndarray):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, block in _blocks(batches, size):
                near, distance = closest(block, centres)
                yield pa.RecordBatch.from_arrays([ids, pa.array(near.astype(np.int32)), pa.array(distance // size)], names=["vec_id", "cluster", "distance"])

        return assign

    result = "vec_id long, cluster int, distance long"
    if not len(centres):
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        moved = points.mapInArrow(sums(centres @ matrix), "cluster int, n long, total array<long>").groupBy("cluster")
        for row in moved.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[k]) for k in range(size))).alias("total")).where("n > 0").collect():
            centres[row.cluster] = matrix @ np.array(row.total) // size // row.n
    found = work.table(points.mapInArrow(assigned(centres @ matrix), result), "assigned")
    inertia = {row.cluster: row.d for row in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    # One row per centroid.
    about = spark.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), centre.tolist()) for k, centre in enumerate(centres)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
