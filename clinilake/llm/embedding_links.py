"""Near-duplicate vectors by exact cosine, over tiles of 8-bit vectors.

Vectors of a label are cut into tiles. For each pair of tiles one matrix product of 8-bit
vectors gives all cosines to within a bound that follows from each vector's own rounding
error. Pairs certainly below the threshold end there; those that the bound leaves open are
recomputed in double precision. A tile pair returns a count and one link per vector, so
groups in which all vectors are alike cost no more output than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.components import components, joined_labels
from clinilake.llm.storage import stored

COSINE = 0.98
TILE = 2_048

#: Rows of a tile that are compared at once.
ROWS = 256

#: Products of so many 8-bit numbers still add up exactly in single precision.
_EXACT = 1_000


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, and the length of what rounding took from each."""
    scales = np.maximum(np.abs(units).max(axis=1), 1e-300) / 127
    small = np.rint(units / scales[:, None]).astype(np.int8)
    return small, scales, np.linalg.norm(units - small * scales[:, None], axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors) have a cosine of at least ``least``."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    product = np.zeros((len(a), len(b)))
    for lo in range(0, a.shape[1], _EXACT):
        product += qa[:, lo : lo + _EXACT].astype(np.float32) @ qb[:, lo : lo + _EXACT].astype(np.float32).T
    product *= sa[:, None] * sb[None, :]
    # |xy - x'y'| <= |x - x'||y| + |x'||y - y'| with |y| = 1 and |x'| <= 1 + |x - x'|
    error = ea[:, None] + (1 + ea[:, None]) * eb[None, :] + 1e-12
    alike = product - error >= least
    left, right = np.nonzero(~alike & (product + error >= least))
    for lo in range(0, len(left), 1 << 16):
        i, j = left[lo : lo + (1 << 16)], right[lo : lo + (1 << 16)]
        alike[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return alike


def _tile_links(least: float):
    def link(table: pa.Table) -> pa.Table:
        ids, copies, side = (table[name].to_numpy() for name in ("vec_id", "copies", "side"))
        by_size: dict[int, list[int]] = {}
        vectors = table["vector"].to_pylist()
        for row, vector in enumerate(vectors):
            by_size.setdefault(len(vector), []).append(row)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for rows in map(np.array, by_size.values()):
            a, b = rows[side[rows] != 1], rows[side[rows] != 0]  # side 2 is on both sides
            if not len(a) or not len(b):
                continue
            units_a, units_b = (_units(np.array([vectors[i] for i in part])) for part in (a, b))
            for lo in range(0, len(a), ROWS):
                own = a[lo : lo + ROWS]
                alike = similar_pairs(units_a[lo : lo + ROWS], units_b, least)
                if side[a[0]] == 2:
                    alike[np.arange(len(own)), lo + np.arange(len(own))] = False
                else:
                    links[b] += alike.T @ copies[own]
                links[own] += alike @ copies[b]
                left, right = np.nonzero(alike)
                label = joined_labels(label, own[left], b[right])
        return pa.table({"vec_id": ids, "links": links, "other": ids[label]})

    return link


def embedding_groups(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding, label, ...)``.

    Vectors link when their labels are equal and not null and their cosine, in double
    precision, is at least ``least``. ``n_links`` counts the other rows that a row links with,
    ``component_id`` is the smallest vec_id reachable, and ``kept`` marks the row that has
    it. Vectors that are null, empty or zero, or hold null or non-finite components, link
    with nothing, nor do vectors of different lengths. Equal vectors are compared once.
    Rows without a vec_id stay without a group; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0)
    rows = rows.where(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    equal = rows.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    equal = stored(equal.withColumnRenamed("first", "vec_id"))
    member = rows.select("vec_id", "label", "vector").join(equal.withColumnRenamed("vec_id", "first"), ["label", "vector"]).select("vec_id", "first", "copies")

    tiles = equal.groupBy("label").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = (
        equal.join(tiles, "label")
        .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "vec_id", "label", "vector", "copies",
            F.least("tile", "other").alias("low"),
            F.greatest("tile", "other").alias("high"),
            F.when(F.col("tile") == F.col("other"), 2).otherwise((F.col("tile") > F.col("other")).cast("int")).alias("side"),
        )
    )
    found = stored(placed.groupBy("label", "low", "high").applyInArrow(_tile_links(least), "vec_id long, links long, other long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    groups = components(found.select(F.col("vec_id").alias("src"), F.col("other").alias("dst"))).withColumnRenamed("node", "first")
    linked = (
        member.join(links, "first")
        .join(groups, "first", "left")
        .select("vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
        .distinct()
    )
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )
