"""Merkle manifest of a table of documents: one digest for all rows, and proofs for each.

The rows of each language form a tree: leaves in order of doc_id, every ``FAN`` consecutive
nodes hashed into one until one is left, its subroot. The subroots form a tree in the same
way. Only every ``RISE``-th level of a tree is kept. A proof needs the siblings on all levels:
each aligned subtree between two kept levels is hashed again from its lower nodes, gives
the siblings of each of them, and is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinilake.llm.storage import small_side, stored

FAN = 8
RISE = 3

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree long, place long, size long, digest string"
PATH = T.ArrayType(T.StructType().add("left", "string").add("right", "string"))
ARROW_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(**changed: Column) -> Column:
    """The leaf of a row: the digest of its fields, each as ``-`` if null, else as its bytes' number, a colon and itself."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v), F.lit(":"), v)) for v in values]), 256)


def levels_above(size: int) -> int:
    """How many levels a tree has above one of ``size`` nodes."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def subtree(nodes: list[str], rise: int) -> list[list[str]]:
    """``nodes`` and the ``rise`` levels above them."""
    levels = [nodes]
    for _ in range(rise):
        levels.append([digest(*levels[-1][at : at + FAN]) for at in range(0, len(levels[-1]), FAN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[dict[str, str]]:
    """What stands left and right of node ``at`` and of the nodes above it, each time in a run of ``FAN``."""
    path = []
    for nodes in levels[:-1]:
        run = at - at % FAN
        path.append({"left": "".join(nodes[run:at]), "right": "".join(nodes[at + 1 : run + FAN])})
        at //= FAN
    return path


def _in_order(group: pa.Table) -> tuple[pa.Table, int]:
    """The nodes of a subtree in order, and the number of levels up to the next kept one."""
    return group.sort_by("place"), min(RISE, levels_above(group["size"][0].as_py()))


def _next_kept(group: pa.Table) -> pa.Table:
    group, rise = _in_order(group)
    size = group["size"][0].as_py()
    for _ in range(rise):
        size = -(-size // FAN)
    top = subtree(group["digest"].to_pylist(), rise)[-1]
    return pa.table({"tree": group["tree"][:1], "place": group["block"][:1], "size": [size], "digest": top})


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN**RISE))


def kept_levels(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Every ``RISE``-th level of trees with at most ``largest`` leaves, from the leaves in ``nodes`` to the roots."""
    levels = [nodes]
    for _ in range(0, max(1, levels_above(largest)), RISE):
        below = _blocks(levels[-1].select("tree", "place", "size", "digest"))
        levels.append(stored(below.groupBy("tree", "block").applyInArrow(_next_kept, NODE)))
    return levels


def paths_below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the ``path`` of siblings from each up to the root, and ``subroot`` and ``root``.

    ``above(tree, place, path, subroot, root)`` has these for the next kept level.
    """
    names = nodes.columns

    def extend(group: pa.Table, parent: pa.Table) -> pa.Table:
        group, rise = _in_order(group)
        levels, upper = subtree(group["digest"].to_pylist(), rise), parent["path"][0].as_py()
        columns = {name: group[name] for name in names}
        columns["path"] = pa.array([siblings(levels, at) + upper for at in range(len(group))], ARROW_PATH)
        for name in ("subroot", "root"):
            columns[name] = pa.array([parent[name][0].as_py()] * len(group), pa.string())
        return pa.table(columns)

    schema = T.StructType(nodes.schema.fields).add("path", PATH).add("subroot", "string").add("root", "string")
    above = above.select("tree", "place", "path", "subroot", "root")
    return _blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(extend, schema)


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves(lang, doc_id, digest, ...)`` with the number and size of their tree, and their place in it.

    Trees are numbered by language, null first. Leaves without a doc_id come first; those with
    the same one stand in order of their digests. Places come from a distributed sort and the
    number of rows that each of its parts has of each language.
    """
    # The upper bits of the id number the parts of the sort, the lower ones their rows.
    ordered = stored(leaves.orderBy("lang", "doc_id", "digest").withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    of_lang = Window.partitionBy("of_lang")
    spans = ordered.groupBy(F.col("lang").alias("of_lang"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    spans = spans.select(
        "of_lang", "part", (F.dense_rank().over(Window.orderBy("of_lang")) - 1).cast("long").alias("tree"),
        (F.sum("rows").over(of_lang.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"), F.sum("rows").over(of_lang).alias("size"),
    )
    placed = ordered.join(small_side(spans), F.col("lang").eqNullSafe(F.col("of_lang")) & (part == F.col("part")))
    return placed.select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", *[name for name in leaves.columns if name != "lang"])


@dataclass
class Manifest:
    """The kept levels of the trees of all languages, and of the tree of their subroots."""

    levels: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole table; null for an empty one."""
        row = self.top[-1].first()
        return row and row["digest"]

    def proofs(self) -> DataFrame:
        """Each leaf with its ``path``: the siblings that lead from it over its ``subroot`` to the ``root``."""
        above = self.top[-1].select("tree", "place", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
        for nodes in reversed(self.top[:-1]):
            above = paths_below(nodes, above)
        above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root")
        for nodes in reversed(self.levels[:-1]):
            above = paths_below(nodes, above)
        return above


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves(lang, doc_id, digest, ...)``, one tree per language; other columns stay with the leaves."""
    placed = stored(placed_leaves(leaves))
    counts = placed.agg(F.max("size").alias("largest"), (F.max("tree") + 1).alias("trees")).first()
    levels = kept_levels(placed, counts["largest"] or 0)
    subroots = levels[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(counts["trees"] or 0).cast("long").alias("size"), "digest"
    )
    return Manifest(levels, kept_levels(subroots, counts["trees"] or 0))


def folded(start: Column, path: Column) -> Column:
    """The root that ``start`` leads to over the siblings of a path."""
    return F.aggregate(path, start, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def manifest_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its leaf, the roots above it, the digest of its proof, and whether the proof holds.

    To show that proofs notice changes, the capitals A-Z of about a third of the texts, chosen by
    doc_id, are made small before these are checked; a text without capitals, or null, still
    holds. Repeated rows have a leaf each, and so do rows without a doc_id, which are never
    changed. Other columns are ignored; an empty table gives an empty result.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = F.when(chosen, row_digest(text=F.translate(F.col("text").cast("string"), capitals, capitals.lower())))
    leaves = docs.select(F.col("lang").cast("string"), "doc_id", row_digest().alias("digest"), changed.alias("changed"))
    proof = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return (
        build_manifest(leaves)
        .proofs()
        .select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
            folded(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
