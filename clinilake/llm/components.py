"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.storage import stored


def smallest_reachable(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..count-1 the smallest node that each reaches over the links."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[left], label[right])
        step = label.copy()
        np.minimum.at(step, label[left], low)
        np.minimum.at(step, label[right], low)
        step = step[step]
        if np.array_equal(step, label):
            return label
        label = step


def joined_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``label`` (smallest reachable nodes so far) after more links."""
    nodes = np.arange(len(label))
    return smallest_reachable(len(label), np.concatenate((nodes, left)), np.concatenate((label, right)))


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        src, dst = (np.asarray(batch.column(i)) for i in (0, 1))
        nodes, at = np.unique(np.concatenate((src, dst)), return_inverse=True)
        label = smallest_reachable(len(nodes), at[: len(src)], at[len(src) :])
        moved = label != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], ["src", "dst"])


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(src, dst)`` (longs, no nulls).

    ``component`` is the smallest node reachable. Each round first replaces the links
    of a batch by those to the batch's smallest reachable nodes, then links all
    larger neighbours of a node to its smallest neighbour, and the smaller ones among
    themselves; the number of rounds grows with the logarithm of the longest path.
    Minima are taken before the shuffle, and joins on a node that many rows share can
    be split, so a component may hold most of the nodes. An empty table gives an
    empty result.
    """
    edges = stored(
        links.select(F.col("src").cast("long"), F.col("dst").cast("long"))
        .where("src <> dst")
        .mapInArrow(_contracted, "src long, dst long")
        .distinct()
    )
    while True:
        # Done when every node has one link, and no node is both a start and an end.
        unsettled = edges.groupBy("src").count().where("count > 1").select("src").union(
            edges.select("src").join(edges.select(F.col("dst").alias("src")), "src", "left_semi")
        )
        if unsettled.isEmpty():
            roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        large = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        large = large.distinct()
        down = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(down, "src").select("src", "low").union(large.join(down, "src").select("dst", "low"))
        edges = stored(small.where("src <> low").mapInArrow(_contracted, "src long, dst long").distinct())
