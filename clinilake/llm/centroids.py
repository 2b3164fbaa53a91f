"""Clustering of vectors around centroids that a vantage-point tree finds.

Each round builds a tree over the centroids: a node's centroid is its vantage point, and the
others lie in its near or far half. Every vector searches it best-first: it visits the node
with the least possible distance next, and stops when no node left can be as near as the best
centroid found. All distances are sums of squared integers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.storage import stored

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64

#: Integers per unit of a component; components beyond the limit (in integers) count as the limit,
#: so that distances fit in 64 bits.
SCALE = 1024
LIMIT = 1 << 27

#: Vectors that search at once.
BLOCK = 4096


@dataclass
class VantageTree:
    """A tree over the rows of ``centroids``.

    Node ``n`` has the centroid ``number[n]`` and up to two children; the centroids below a child
    have distances between its ``low`` and ``high`` to the node's own.
    """

    centroids: np.ndarray
    number: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> VantageTree:
        size = len(centroids)
        number = np.zeros(size, np.int64)
        child = np.full((size, 2), -1)
        low, high = np.zeros((size, 2)), np.zeros((size, 2))
        free, open_nodes = 1, [(0, np.arange(size))]
        while open_nodes:
            node, members = open_nodes.pop()
            number[node], rest = members[0], members[1:]
            far = np.sqrt(squared(centroids[rest], centroids[members[0]]).astype(float))
            order = np.argsort(far, kind="stable")
            for side, part in enumerate(np.array_split(order, 2)):
                if len(part):
                    child[node, side], low[node, side], high[node, side] = free, far[part[0]], far[part[-1]]
                    open_nodes.append((free, rest[np.sort(part)]))
                    free += 1
        return cls(centroids, number, child, low, high)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the number of the nearest centroid (the smallest among equally near ones) and the squared distance."""
        rows = np.arange(len(points))
        best = np.full(len(points), np.iinfo(np.int64).max)
        found = np.full(len(points), len(self.centroids))
        least = np.full((len(points), len(self.number)), np.inf)
        least[:, 0] = 0
        while len(rows):
            node = least[rows].argmin(axis=1)
            bound = least[rows, node]
            # A bound that equals the best distance may hide an equally near centroid; rounding errors get room.
            open_rows = bound <= np.sqrt(best[rows].astype(float)) * (1 + 1e-9) + 1e-3
            rows, node, bound = rows[open_rows], node[open_rows], bound[open_rows]
            distance = squared(points[rows], self.centroids[self.number[node]])
            better = (distance < best[rows]) | ((distance == best[rows]) & (self.number[node] < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], self.number[node[better]]
            least[rows, node] = np.inf
            away = np.sqrt(distance.astype(float))
            for side in (0, 1):
                below = self.child[node, side]
                has = below >= 0
                gap = np.maximum(away - self.high[node, side], self.low[node, side] - away)
                least[rows[has], below[has]] = np.maximum(bound, gap)[has]
            rows = rows[np.isfinite(least[rows].min(axis=1))]
        return found, best


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of rows, as exact integers."""
    apart = points.astype(np.int64) - others
    return np.einsum("ij,ij->i", apart, apart)


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, point)``: the vectors with so many components, all of them finite, as integers."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x, F.lit(1e9)), F.lit(-1e9)) * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    return vectors.where((F.size("embedding") == components) & finite).select("vec_id", whole.alias("point"))


def starts(points: DataFrame, clusters: int = CLUSTERS, seed: int = 3) -> np.ndarray:
    """The points of the vectors whose seeded ids have the smallest digests; those without an id come last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.select(draw.alias("draw"), "point").orderBy(F.col("draw").asc_nulls_last(), "point").limit(clusters).collect()
    return np.array([row["point"] for row in rows], np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for lo in range(0, batch.num_rows, BLOCK):
            part = batch.slice(lo, BLOCK)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids of the next round: the floor of each cluster's mean; empty clusters keep theirs."""
    tree = points.sparkSession.sparkContext.broadcast(VantageTree.build(centroids))
    clusters, components = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((clusters, components), np.int64), np.zeros(clusters, np.int64)
        for _, block in _blocks(batches, "point"):
            found, _ = tree.value.nearest(block)
            np.add.at(total, found, block)
            count += np.bincount(found, minlength=clusters)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(clusters), "total": list(total), "count": count})

    parts = points.select("point").mapInArrow(sums, "cluster long, total array<long>, count long")
    # One row per cluster comes to the driver.
    rows = parts.groupBy("cluster").agg(F.array(*[F.sum(F.col("total")[i]) for i in range(components)]).alias("total"), F.sum("count").alias("count")).collect()
    centroids = centroids.copy()
    for row in rows:
        if row["count"]:
            centroids[row["cluster"]] = [total // row["count"] for total in row["total"]]
    return centroids


def assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)``: each point's nearest centroid and the squared distance to it."""
    tree = points.sparkSession.sparkContext.broadcast(VantageTree.build(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, "point"):
            found, distance = tree.value.nearest(block)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, points.select("vec_id").schema.add("cluster", "integer").add("distance", "long"))


def cluster_centroids(points: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> np.ndarray:
    """The centroids after so many rounds; with fewer vectors than clusters, there are fewer of them."""
    centroids = starts(points, clusters)
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, moved(points, centroids)
        if np.array_equal(before, centroids):
            break  # further rounds change nothing
    return centroids


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Per vector: its cluster, its squared distance to the centroid, the sums of these, and the centroid's digest.

    Vectors that are null, have another number of components, or null or non-finite ones are left
    out. Repeated rows and rows without a vec_id are clustered each. Sums too large for 64 bits
    are null. Other columns are ignored; an empty table gives an empty result.
    """
    points = stored(integer_vectors(vectors))
    centroids = cluster_centroids(points)
    if not len(centroids):
        centroids = np.zeros((1, COMPONENTS), np.int64)
    result = stored(assigned(points, centroids))
    names = [(number, sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()) for number, centroid in enumerate(centroids)]
    digests = vectors.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string")
    # One row per cluster.
    totals = result.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    every = result.agg(F.try_sum("distance").alias("inertia"))
    clusters = digests.join(F.broadcast(totals), "cluster").join(F.broadcast(every))
    return result.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
