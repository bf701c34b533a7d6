"""k-means on whole numbers with the equal-average equal-variance search.

Centroids stand in the order of their component sums. A vector starts at the centroid
whose sum is closest to its own and looks outward in both directions. By how much the
sums and the deviations differ bounds the distance from below, so most centroids are
rejected without looking at their components, and a direction ends as soon as sums alone
rule out the rest. What is left is compared in exact integers, so results don't depend on
how rows are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import pieces, scratch, stored

#: Components must stay below this size, so that squared distances fit 64 bits.
LIMIT = 1 << 27


class Search:
    """Nearest centroids for batches of integer vectors."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.points, self.sums = centroids[self.order], sums[self.order]
        self.spread = self._deviation(self.points, self.sums)

    @staticmethod
    def _deviation(x: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Distance of each vector from the one with its mean everywhere."""
        return np.sqrt(np.maximum(np.square(x.astype(float)).sum(axis=1) - np.square(sums.astype(float)) / x.shape[1], 0))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller one of equals, and its squared distance."""
        k, dims = self.points.shape
        sums = x.sum(axis=1)
        spread = self._deviation(x, sums)
        best, found = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), k)
        right = np.searchsorted(self.sums, sums)
        left, rows = right - 1, np.arange(len(x))
        while len(rows):
            # The next centroid outward is the one whose sum differs less.
            gaps = [np.where(ok, np.abs(self.sums[np.clip(at[rows], 0, k - 1)] - sums[rows]).astype(float), np.inf)
                    for at, ok in ((left, left[rows] >= 0), (right, right[rows] < k))]
            gap, go_left = np.minimum(*gaps), gaps[0] <= gaps[1]
            # Bounds are floating point: a small margin keeps rounding from rejecting an equal distance.
            reach = best[rows] * (1 + 1e-9) + 1
            by_mean = gap ** 2 / dims
            going = by_mean <= reach
            rows, go_left, reach, by_mean = rows[going], go_left[going], reach[going], by_mean[going]
            at = np.where(go_left, left[rows], right[rows])
            left[rows[go_left]] -= 1
            right[rows[~go_left]] += 1
            close = by_mean + np.square(self.spread[at] - spread[rows]) <= reach
            hit, at = rows[close], at[close]
            distance = np.square(x[hit] - self.points[at]).sum(axis=1)
            number = self.order[at]
            better = (distance < best[hit]) | (distance == best[hit]) & (number < found[hit])
            best[hit[better]], found[hit[better]] = distance[better], number[better]
        return found, best


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def whole_numbers(df: DataFrame, id: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``x``, the components times ``scale`` rounded down, of all vectors with exactly ``dims`` finite components.

    Vectors with a component of ``LIMIT`` or more after scaling are left out too.
    """
    x = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * scale))
    fine = F.forall(F.col(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < LIMIT))
    return df.where((F.size(vector) == dims) & fine).select(F.col(id).alias("id"), x.cast("array<int>").alias("x"))


def cluster(df: DataFrame, first: Column, k: int = 8, rounds: int = 10, id: str = "vec_id", vector: str = "embedding",
            dims: int = 64, scale: int = 1024) -> DataFrame:
    """Per vector: ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and the cluster's ``centroid``.

    The ``k`` vectors with the smallest ``first``, an expression over ``id``, are the first
    centroids, in that order; of equal ones, those with the smallest components. Each round
    assigns every vector and moves each centroid to the mean, rounded down, of its vectors;
    one without vectors stays. With fewer than ``k`` vectors each is a centroid. See
    ``whole_numbers`` for the vectors that take part.
    """
    spark = df.sparkSession
    with scratch(spark) as folder:
        points = stored(whole_numbers(df, id, vector, dims, scale), "points", folder)
        start = points.orderBy(first.asc_nulls_last(), "x").limit(k).select("x").collect()
        centroids = np.array([r["x"] for r in start], np.int64).reshape(-1, dims)
        for _ in range(rounds if start else 0):
            centroids = _moved(points, centroids)
        found = stored(_assigned(points, centroids), "assigned", folder)
        inertia = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
        # One row per centroid, a table that doesn't grow with the vectors.
        summary = spark.createDataFrame([(c, d, sum(inertia.values()), centroids[c].tolist()) for c, d in inertia.items()],
                                        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
        return stored(found.join(F.broadcast(summary), "cluster").select(
            F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid"), "clusters")


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round. Tasks add up their own vectors, so a few sums per task are all that moves."""
    k, dims = centroids.shape

    def add_up(batches):
        search, sums, counts = Search(centroids), np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in pieces(batches):
            x = _matrix(batch.column(0), dims)
            found, _ = search.nearest(x)
            for c in np.unique(found):
                sums[c] += x[found == c].sum(axis=0)
            counts += np.bincount(found, minlength=k)
        yield pa.RecordBatch.from_pydict({"cluster": np.repeat(np.arange(k), dims), "at": np.tile(np.arange(dims), k),
                                          "total": sums.ravel(), "n": np.repeat(counts, dims)})

    added = (points.select("x").mapInArrow(add_up, "cluster long, at long, total long, n long")
             .groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
    moved = centroids.copy()
    for r in added.collect():
        moved[r["cluster"], r["at"]] = r["total"] // r["n"]
    return moved


def _assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    dims = centroids.shape[1]

    def assign(batches):
        search = Search(centroids)
        for batch in pieces(batches):
            found, distance = search.nearest(_matrix(batch.column(1), dims))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int32()), pa.array(distance, pa.int64())], names=["id", "cluster", "distance"])

    return points.select("id", "x").mapInArrow(assign, f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance long")
