"""Clustering against plain distances to all centroids, over made-up vectors."""

import math
from hashlib import sha256

import numpy as np
import pytest

from clinilake.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, point string, distance string"


def _vectors(spark, rows):
    return spark.createDataFrame([(vec_id, values, "x", "y", "z") for vec_id, values in rows], SCHEMA)


def plain_report(rows):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v in whole])
    draw = sorted(range(len(whole)), key=lambda at: sha256(f"3:{whole[at][0]}".encode()).hexdigest())[:8]
    middle = points[draw]
    for turn in range(11):
        apart = ((points[:, None] - middle[None]) ** 2).sum(2)
        nearest = apart.argmin(1)
        if turn < 10:
            middle = np.array([points[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else middle[k] for k in range(len(middle))])
    least = apart.min(1)
    digests = [sha256(",".join(map(str, row.tolist())).encode()).hexdigest() for row in middle]
    return sorted((i, int(k), int(d), int(least[nearest == k].sum()), int(least.sum()), digests[k]) for (i, _), k, d in zip(whole, nearest, least))


def test_report_matches_plain_clustering(spark):
    rng = np.random.default_rng(7)
    near = rng.normal(size=(12, 64)).repeat(30, axis=0) + rng.normal(scale=0.2, size=(360, 64))
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(near)]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 63), (1003, [None] + [1.0] * 63), (1004, [float("nan")] * 64), (1005, [float("inf")] * 64), (1006, [0.0] * 64), (1007, rows[3][1])]
    report = centroids.cluster_report(_vectors(spark, rows).repartition(5)).collect()
    assert sorted(map(tuple, report)) == plain_report(rows)


@pytest.mark.parametrize("vectors", [1, 5, 8])
def test_equal_vectors_go_to_the_smallest_cluster(spark, vectors):
    report = centroids.cluster_report(_vectors(spark, [(i, [0.5] * 64) for i in range(vectors)])).collect()
    assert [(row["cluster"], row["distance"]) for row in report] == [(0, 0)] * vectors


def test_odd_ids_sizes_and_empty_tables(spark):
    rows = [(None, [1.0] * 64), (None, [1.0] * 64), (4, [3e38] * 64), (4, [-3e38] * 64)]
    assert centroids.cluster_report(_vectors(spark, rows)).count() == 4
    assert centroids.cluster_report(_vectors(spark, []).where("false")).count() == 0
    assert centroids.cluster_report(_vectors(spark, [(1, None)])).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_tree_finds_the_nearest_with_ties(size):
    rng = np.random.default_rng(size)
    middle, points = rng.integers(-2, 3, (size, 3)), rng.integers(-3, 4, (500, 3))
    found, distance = centroids.VantageTree.build(middle).nearest(points)
    apart = ((points[:, None] - middle[None]) ** 2).sum(2)
    assert (found == apart.argmin(1)).all() and (distance == apart.min(1)).all()
