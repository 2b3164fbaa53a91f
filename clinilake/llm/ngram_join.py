"""Exact join of documents on the Jaccard similarity of their word n-grams.

All n-grams have one global order, that of their hashes. The order is cut into
fragments, so that a fragment holds every occurrence of its n-grams and is worked on
by itself; results for a document or pair are sums over fragments.

1. Documents with equal n-gram sets become one set.
2. In the first fragments, count for each set the n-grams that occur in another set.
   A set with too many n-grams of its own to reach the threshold has no partner. Most
   texts end here, after a part of their n-grams has been shuffled.
3. For the rest, all fragments give each n-gram's frequency. Two similar sets share one
   of their rarest n-grams, enough of which are taken to make that certain. Sets
   connected over such n-grams form a neighbourhood.
4. In a neighbourhood, cut into tiles of bounded size, overlaps are counted fragment by
   fragment for all pairs of a tile at once. What leaves a tile is a spanning set of the
   links found, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.components import components, smallest_reachable
from clinilake.llm.storage import stored
from clinilake.llm.text import mixed, shingle_sets, slices, utf8

WIDTH = 5
PERCENT = 80
#: Part of the global order that is enough to rule out a set without partners:
#: more than the part that two linked sets may differ in.
FIRST_PART = 0.375
FRAGMENT_NGRAMS = 500_000
BUCKET_SETS = 20_000
TILE_SETS = 1_024
TILE_COLUMNS = 4_096


def _set_key(own: np.ndarray) -> int:
    return int(mixed(np.array([own.sum(dtype=np.uint64) + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def _below(part: float) -> np.uint64:
    return np.uint64(min(int(part * 2.0**64), 2**64 - 1))


def ngram_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``n_first`` (those in the first part) and the set's key."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows = [
                (len(own), int(np.searchsorted(own, _below(FIRST_PART))), _set_key(own))
                for own in shingle_sets(*utf8(batch.column(1)), width)
            ]
            sizes, first, keys = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "n_shingles", "n_first", "set_key"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, n_shingles long, n_first long, set_key long"
    )


def _fragments(docs: DataFrame, width: int, part: float, count: int) -> DataFrame:
    """The n-grams of the order's first ``part``, in ``count`` fragments: packed keys, sizes and n-grams."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = (np.arange(1, count + 1) * (part / count) * 2.0**64).clip(max=2.0**64 - 2048).astype(np.uint64)
        seen: set[int] = set()
        for batch in slices(batches, 1):
            keys, ends, grams = [], [], []
            for own in shingle_sets(*utf8(batch.column(1)), width):
                key = _set_key(own)
                if len(own) and key not in seen:
                    seen.add(key)
                    keys.append(key)
                    ends.append(np.concatenate(([0], np.searchsorted(own, limits))))
                    grams.append(own)
            if not keys:
                continue
            if part == 1:
                for end, own in zip(ends, grams):
                    end[-1] = len(own)
            names, ends = np.array(keys, np.int64), np.array(ends)
            out: dict[str, list] = {"fragment": [], "keys": [], "sizes": [], "grams": []}
            for f in range(count):
                sizes = ends[:, f + 1] - ends[:, f]
                if sizes.any():
                    out["fragment"].append(f)
                    out["keys"].append(names[sizes > 0].tobytes())
                    out["sizes"].append(sizes[sizes > 0].astype(np.int32).tobytes())
                    out["grams"].append(np.concatenate([g[e[f] : e[f + 1]] for g, e in zip(grams, ends)]).tobytes())
            yield pa.RecordBatch.from_pydict(
                out, pa.schema({"fragment": pa.int32(), "keys": pa.binary(), "sizes": pa.binary(), "grams": pa.binary()})
            )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, "fragment int, keys binary, sizes binary, grams binary"
    )


def _occurrences(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A fragment's distinct (n-gram, set) pairs in order, and how many sets have the n-gram."""
    joined = {name: np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("keys", np.int64), ("sizes", np.int32), ("grams", np.uint64))}
    keys, grams = np.repeat(joined["keys"], joined["sizes"]), joined["grams"]
    order = np.lexsort((keys, grams))
    keys, grams = keys[order], grams[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (grams[1:] != grams[:-1])
    keys, grams = keys[fresh], grams[fresh]
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    sizes = np.diff(np.append(starts, len(grams)))
    return grams, keys, np.repeat(sizes, sizes)


def _by_key(keys: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys, the ends of their runs, and the other arrays in the order of keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))[: None if len(keys) else 0]
    return keys[ends - 1], ends, [other[order] for other in others]


def _packed(buckets: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """A row for each bucket of sets, with the bytes of its ``keys`` and ``columns``."""
    bucket, ends, ordered = _by_key(keys % buckets, keys, *columns.values())
    parts = [[column[lo:hi].tobytes() for lo, hi in zip(np.append(0, ends[:-1]), ends)] for column in ordered]
    return pa.table({"bucket": bucket, **{name: pa.array(part, pa.binary()) for name, part in zip(("keys", *columns), parts)}})


def _shared_counts(buckets: int):
    """How many of a fragment's n-grams each set shares with others, packed by buckets of sets."""

    def count(table: pa.Table) -> pa.Table:
        _, keys, frequency = _occurrences(table)
        names, shared = np.unique(keys[frequency > 1], return_counts=True)
        return _packed(buckets, names, shared=shared.astype(np.uint32))

    return count


def _added_counts(table: pa.Table) -> pa.Table:
    """For each set of a bucket the sum of its counts over all fragments."""
    keys, shared = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("keys", np.int64), ("shared", np.uint32)))
    names, at = np.unique(keys, return_inverse=True)
    return pa.table({"set_key": names, "shared": np.bincount(at, shared, len(names)).astype(np.int64)})


def _shared_grams(buckets: int):
    """The n-grams of a fragment that several sets have, with their frequencies, packed by buckets of sets."""

    def share(table: pa.Table) -> pa.Table:
        grams, keys, frequency = _occurrences(table)
        kept = frequency > 1
        return _packed(buckets, keys[kept], grams=grams[kept], frequencies=frequency[kept].astype(np.uint32))

    return share


def _joined_fragments(percent: int):
    """For each set of a bucket all its shared n-grams, and the rarest of them, of which a partner must have one."""
    kinds = {"keys": np.int64, "grams": np.uint64, "frequencies": np.uint32}

    def join(table: pa.Table, sets: pa.Table) -> pa.Table:
        keys, ends, (grams, often) = _by_key(*(np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()))
        runs = dict(zip(keys.tolist(), zip(np.append(0, ends[:-1]).tolist(), ends.tolist())))
        out: dict[str, list] = {"set_id": [], "n_shingles": [], "grams": [], "rare": []}
        for key, size, set_id in zip(*(sets[name].to_pylist() for name in ("set_key", "n_shingles", "set_id"))):
            lo, hi = runs.get(key, (0, 0))
            own = grams[lo:hi]
            may_differ = size - -(-size * percent // 100)  # a partner has all but these at least
            take = max(0, may_differ + 1 - (size - len(own)))
            if len(own) and take:
                out["set_id"].append(set_id)
                out["n_shingles"].append(size)
                out["grams"].append(np.sort(own).tobytes())
                out["rare"].append(own[np.lexsort((own, often[lo:hi]))[:take]].view(np.int64))
        return pa.table(out, pa.schema({"set_id": pa.int64(), "n_shingles": pa.int64(), "grams": pa.binary(), "rare": pa.list_(pa.int64())}))

    return join


def _tile_links(percent: int):
    """Spanning links of the similar pairs between the two sides of each tile."""

    def between(sizes_a, grams_a, sizes_b, grams_b) -> tuple[np.ndarray, np.ndarray]:
        common = np.intersect1d(np.concatenate(grams_a), np.concatenate(grams_b))
        overlap = np.zeros((len(sizes_a), len(sizes_b)), np.float32)
        for lo in range(0, len(common), TILE_COLUMNS):
            fragment = common[lo : lo + TILE_COLUMNS]
            left, right = (_incidence(grams, fragment) for grams in (grams_a, grams_b))
            overlap += left @ right.T
        return np.nonzero(100 * overlap >= percent * (sizes_a[:, None] + sizes_b[None, :] - overlap))

    def _incidence(grams, fragment) -> np.ndarray:
        has = np.zeros((len(grams), len(fragment)), np.float32)
        for row, own in enumerate(grams):
            own = own[np.searchsorted(own, fragment[0]) : np.searchsorted(own, fragment[-1], "right")]
            at = np.searchsorted(fragment, own)
            has[row, at[fragment[at] == own]] = 1
        return has

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("neighbourhood")
        ids, sizes, side, area = (table[name].to_numpy() for name in ("set_id", "n_shingles", "side", "neighbourhood"))
        grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        src, dst = [], []
        starts = np.flatnonzero(np.concatenate(([True], area[1:] != area[:-1])))
        for lo, hi in zip(starts, np.append(starts[1:], len(area))):
            a, b = (lo + np.flatnonzero(side[lo:hi] != other) for other in (1, 0))  # side 2 is on both sides
            if not len(a) or not len(b):
                continue
            left, right = between(sizes[a], [grams[i] for i in a], sizes[b], [grams[i] for i in b])
            label = smallest_reachable(hi - lo, a[left] - lo, b[right] - lo)
            moved = np.flatnonzero(label != np.arange(hi - lo))
            src.append(ids[lo + moved])
            dst.append(ids[lo + label[moved]])
        return pa.table({"src": np.concatenate(src or [ids[:0]]), "dst": np.concatenate(dst or [ids[:0]])})

    return link


def _neighbourhood_links(sets: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each neighbourhood; small ones share a task, large ones have a task per tile."""
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / TILE_SETS).cast("int").alias("tiles"))
    placed = (
        sets.join(near.withColumnRenamed("node", "set_id"), "set_id")
        .join(sizes, "component")
        .withColumn("tile", F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    small = F.col("tiles") == 1
    return (
        placed.select(
            F.col("component").alias("neighbourhood"),
            F.when(small, F.pmod(F.xxhash64("component"), F.lit(1024))).otherwise(F.col("component")).alias("area"),
            F.when(small, -1).otherwise(F.least("tile", "other")).alias("low"),
            F.when(small, -1).otherwise(F.greatest("tile", "other")).alias("high"),
            F.when(F.col("tile") == F.col("other"), 2).otherwise((F.col("tile") > F.col("other")).cast("int")).alias("side"),
            "set_id",
            "n_shingles",
            "grams",
        )
        .groupBy("area", "low", "high")
        .applyInArrow(_tile_links(percent), "src long, dst long")
    )


def ngram_jaccard_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text, ...)``.

    Two documents link when their sets of distinct ``width``-word sequences have a
    Jaccard similarity of at least ``percent``/100; ``component_id`` is the smallest
    doc_id reachable over links, itself included. A-Z count as a-z and words are
    separated by white space. A text of fewer words counts as one sequence; a null text,
    or one without words, has no sequences and links with nothing. Rows that repeat a
    doc_id are kept and get the same group. Rows without a doc_id stay, without a group.
    Other columns are ignored. No link is lost and none is added; an empty table gives an
    empty result.
    """
    documents = stored(ngram_sets(docs, width))
    sets = documents.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "n_shingles", "n_first").agg(F.min("doc_id").alias("set_id"))
    total, distinct = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.count("*")).first()

    first = _fragments(docs, width, FIRST_PART, 1 + int(total * FIRST_PART) // FRAGMENT_NGRAMS)
    counts = first.groupBy("fragment").applyInArrow(_shared_counts(1 + distinct // BUCKET_SETS), "bucket long, keys binary, shared binary")
    shared = counts.groupBy("bucket").applyInArrow(_added_counts, "set_key long, shared long")
    may_link = F.coalesce("shared", F.lit(0)) * 100 >= F.col("n_first") * 100 - F.col("n_shingles") * (100 - percent)
    open_sets = stored(sets.join(shared, "set_key", "left").where(may_link).select("set_key", "n_shingles", "set_id"))
    remaining = open_sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(open_sets.select(F.col("set_id").alias("doc_id")), "doc_id", "left_semi")
    count = 1 + int(remaining) // FRAGMENT_NGRAMS
    shared_grams = _fragments(texts, width, 1, count).groupBy("fragment").applyInArrow(
        _shared_grams(count), "bucket long, keys binary, grams binary, frequencies binary"
    )
    in_buckets = open_sets.withColumn("bucket", F.pmod("set_key", F.lit(count)))
    candidates = stored(
        shared_grams.groupBy("bucket")
        .cogroup(in_buckets.groupBy("bucket"))
        .applyInArrow(_joined_fragments(percent), "set_id long, n_shingles long, grams binary, rare array<long>")
    )
    postings = candidates.select("set_id", F.explode("rare").alias("gram"))
    least = postings.groupBy("gram").agg(F.min("set_id").alias("dst"), F.count("*").alias("n")).where("n > 1")
    near = components(postings.join(least, "gram").select(F.col("set_id").alias("src"), "dst"))
    # Stored in between: a task that runs two Python functions in a row needs the memory of two workers.
    linked = components(stored(_neighbourhood_links(candidates.drop("rare"), near, percent)))

    groups = sets.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "set_id").alias("component_id")
    )
    return documents.join(groups, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group of near duplicates, with the same columns.

    Rows without a doc_id, and those without words, are kept.
    """
    others = ngram_jaccard_groups(docs, width, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
