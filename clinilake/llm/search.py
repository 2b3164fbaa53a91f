"""Exact top-k search by BM25 over a stored inverted index in shards, with block-max WAND pruning.

The index is built once: each task turns its documents into shards of bounded size, which
hold for every term its documents and counts. A search takes one shard at a time. Terms that
many of its documents have take most of the work: they lie in a table, and one matrix product
scores them for many queries at once. For each other list and each block of documents the
search knows the largest contribution to a score. Added up in document order on top of the
product, these maxima give each block its pivot: the first document that can reach the k-th
best score found so far. Blocks without a pivot and lists that end before it are skipped.
Blocks with the highest bounds come first. Documents that remain are scored exactly.
Term and length statistics are those of all documents, so the best results of the shards can
be merged. Queries go to the index in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinilake.llm.storage import stored
from clinilake.llm.text import WHITE_SPACE, byte_set, hashed_words, slices, utf8

BEST = 10
K1, B = 1.2, 0.75

#: Distinct terms, summed over its documents, after which a shard is full, and over the queries of a block.
SHARD_TERMS = 2_000_000
QUERY_TERMS = 1_000_000
#: Documents of a block, and blocks that are scored first; each later step takes so many times more.
BLOCK = 1024
FIRST_BLOCKS = 16
#: A term that one document in so many has gets a row in the table of its shard.
OFTEN = 16
#: Numbers in the tables of queries that are scored together.
CELLS = 1_000_000

INDEX_COLUMNS = "ids binary, words binary, terms binary, sizes binary, docs binary, counts binary"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Id, number of words, and distinct terms with their counts, for each ``(doc_id, text)`` with a word."""
    for batch in slices(batches, 1):
        words, bounds = hashed_words(*utf8(batch.column(1)), byte_set(WHITE_SPACE + b".,;:!?\"()"))
        for doc, lo, hi in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            if hi > lo:
                terms, counts = np.unique(words[lo:hi], return_counts=True)
                yield doc, hi - lo, terms.view(np.int64), counts.astype(np.int32)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _packed(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The index row of some documents; those of like length are neighbours, so that block maxima are tight."""
    found.sort(key=lambda doc: doc[1])
    docs = np.repeat(np.arange(len(found), dtype=np.int32), [len(terms) for _, _, terms, _ in found])
    terms = np.concatenate([terms for _, _, terms, _ in found])
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    columns = (
        np.array([doc for doc, *_ in found], np.int64), np.array([words for _, words, *_ in found], np.int64), terms[starts],
        np.diff(starts, append=len(terms)), docs[order], np.concatenate([counts for *_, counts in found])[order],
    )
    return pa.RecordBatch.from_arrays([pa.array([column.tobytes()], pa.binary()) for column in columns], [c.split()[0] for c in INDEX_COLUMNS.split(", ")])


def build_index(docs: DataFrame) -> DataFrame:
    """The inverted index of ``docs(doc_id, text)``, one row per shard, kept in the shared folder.

    Rows without a doc_id or without words are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for doc in _term_counts(batches):
            found.append(doc)
            size += len(doc[2])
            if size >= SHARD_TERMS:
                shard, found, size = _packed(found), [], 0
                yield shard
        if found:
            yield _packed(found)

    return stored(_texts(docs).mapInArrow(run, INDEX_COLUMNS))


def _frequencies(index: DataFrame) -> DataFrame:
    """``(term, n, words)``: in how many documents each term occurs; a null term counts all documents and words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                words, terms, sizes = (np.frombuffer(values, np.int64) for values in row)
                every = np.append(np.zeros(len(terms), bool), True)
                columns = [pa.array(np.append(terms, 0), mask=every), pa.array(np.append(sizes, len(words))), pa.array(np.where(every, words.sum(), 0))]
                yield pa.RecordBatch.from_arrays(columns, ["term", "n", "words"])

    counted = index.select("words", "terms", "sizes").mapInArrow(run, "term long, n long, words long")
    return counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))


def _query_terms(queries: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query, _, terms, counts in _term_counts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), query)), pa.array(terms), pa.array(counts)], ["query_id", "term", "count"])

    found = _texts(queries).mapInArrow(run, "query_id long, term long, count int")
    return found.groupBy("query_id", "term").agg(F.max("count").alias("count"))


def _places(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of the chosen runs, and the runs' lengths."""
    sizes = starts[chosen + 1] - starts[chosen]
    return np.arange(sizes.sum()) + np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes), sizes


class Shard:
    """One index row for searching: a table of the terms that many documents have, and the other lists.

    These are cut into runs, the entries of a term in a block of documents. Each document's
    own terms serve to score it exactly, added up in the same order in every shard.
    """

    def __init__(self, row: dict[str, bytes], mean_words: float):
        self.ids, words, self.terms, sizes = (np.frombuffer(row[name], np.int64) for name in ("ids", "words", "terms", "sizes"))
        docs, counts = (np.frombuffer(row[name], np.int32) for name in ("docs", "counts"))
        long = (K1 * (1 - B + B * words / mean_words)).astype(np.float32)
        parts = counts * np.float32(K1 + 1) / (counts.astype(np.float32) + long[docs])
        term = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        order = np.argsort(docs.astype(np.min_scalar_type(len(self.ids))), kind="stable")
        self.own, self.own_terms, self.own_parts = np.append(0, np.cumsum(np.bincount(docs))), term[order], parts[order]
        self.weights = np.zeros(len(sizes))
        # At most OFTEN cells for each entry, however long the documents are.
        often = sizes * OFTEN >= len(self.ids)
        self.column = np.where(often, np.cumsum(often) - 1, -1)
        self.table = np.zeros((often.sum(), len(self.ids)), np.float32)
        dense = often[term]
        self.table[self.column[term[dense]], docs[dense]] = parts[dense]
        self.docs, self.parts = docs[~dense].astype(np.intp), parts[~dense]
        ends = np.concatenate(([0], np.cumsum(np.where(often, 0, sizes))))
        blocks = self.docs // BLOCK
        edges = np.zeros(len(blocks), bool)
        edges[ends[:-1][~often]] = True
        edges[1:] |= blocks[1:] != blocks[:-1]
        starts = np.flatnonzero(edges)
        self.starts = np.append(starts, len(blocks))
        self.runs = np.searchsorted(self.starts, ends)  # for each term its first run
        self.block, self.first, self.last = blocks[starts], self.docs[starts], self.docs[self.starts[1:] - 1]
        self.most = np.maximum.reduceat(self.parts, starts) if len(starts) else self.parts
        self.n_blocks = (len(self.ids) - 1) // BLOCK + 1
        # Single-precision sums of so many parts may be too small by this share.
        self.least_share = 1 - (len(self.table) + 64) * 2.0**-23

    def best(self, asked: list[tuple[np.ndarray, np.ndarray]], k: int, found: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of the ``k`` best documents of this shard and those ``found`` before (equal scores by id)."""
        best, step = [], max(1, CELLS // max(self.table.shape))
        for start in range(0, len(asked), step):
            some = asked[start : start + step]
            own, often = [], np.zeros((len(some), len(self.table)), np.float32)
            for row, (terms, weights) in zip(often, some):
                at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
                known = self.terms[at] == terms
                at, weights = at[known], weights[known]
                column = self.column[at]
                row[column[column >= 0]] = weights[column >= 0]
                own.append((at, weights))
            reached = np.zeros((len(some), self.n_blocks * BLOCK), np.float32)
            reached[:, : len(self.ids)] = often @ self.table
            best += [self._best(*query, k, *rest) for query, rest in zip(own, zip(reached, found[start:]))]
        return best

    def _best(self, at: np.ndarray, weights: np.ndarray, k: int, reached: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` for one query, given what each document has ``reached`` by the terms of the table."""
        runs, sizes = _places(self.runs, at)
        factors = np.repeat(weights, sizes)
        block, last = self.block[runs], self.last[runs]
        # What a document can reach: its part from the table and the maxima of the runs that have begun in its block.
        reach = np.bincount(self.first[runs], self.most[runs] * factors, len(reached)).reshape(-1, BLOCK).cumsum(1) + reached.reshape(-1, BLOCK)
        most = reach.max(1)
        order = np.argsort(-most, kind="stable")
        done, step = 0, FIRST_BLOCKS
        while done < len(order):
            least = max(found[1][-1] * self.least_share if len(found[1]) == k else 0.0, 1e-300)
            some = order[done : done + step]
            some = some[most[some] >= least]
            if not len(some):
                break
            pivot = np.full(self.n_blocks, len(reached))
            pivot[some] = some * BLOCK + (reach[some] >= least).argmax(1)
            live = np.flatnonzero(last >= pivot[block])
            entries, sizes = _places(self.starts, runs[live])
            scores = reached + np.bincount(self.docs[entries], self.parts[entries] * np.repeat(factors[live], sizes), len(reached))
            chosen = np.flatnonzero(scores >= least)
            chosen = chosen[chosen >= pivot[chosen // BLOCK]]
            if len(chosen) > k:
                near = scores[chosen]
                chosen = chosen[near >= np.partition(near, -k)[-k] * self.least_share**2]
            if len(chosen):
                ids, scores = np.concatenate((found[0], self.ids[chosen])), np.concatenate((found[1], self._scores(chosen, at, weights)))
                top = np.lexsort((ids, -scores))[:k]
                found = ids[top], scores[top]
            done, step = done + step, step * FIRST_BLOCKS
        return found

    def _scores(self, chosen: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of the chosen documents; equal texts get equal ones."""
        self.weights[at] = weights
        entries, sizes = _places(self.own, chosen)
        parts = self.own_parts[entries] * self.weights[self.own_terms[entries]]
        self.weights[at] = 0
        return np.bincount(np.repeat(np.arange(len(chosen)), sizes), parts, len(chosen))


def _search(queries: pa.Table, mean_words: float, k: int):
    """A task's search for the best ``k`` documents of its shards for each query."""
    names = queries["query_id"].to_numpy()
    asked = [(own.values.to_numpy(), weights.values.to_numpy()) for own, weights in zip(queries["terms"], queries["weights"])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(asked)
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard({name: batch[name][row].as_buffer() for name in batch.schema.names}, mean_words)
                best = shard.best(asked, k, best)
                del shard
        if best:
            columns = np.repeat(names, [len(ids) for ids, _ in best]), np.concatenate([ids for ids, _ in best]), np.concatenate([scores for _, scores in best])
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "doc_id", "score"])

    return run


def search_index(index: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``top_documents`` for an index that ``build_index`` returned; the documents are not read again."""
    frequencies = stored(_frequencies(index))
    total, words = frequencies.where("term is null").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    asked = stored(_query_terms(queries))
    blocks = max(1, math.ceil(asked.count() / QUERY_TERMS))
    weight = F.col("count") * F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = stored(
        asked.join(frequencies, "term")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("found"))
        .select("query_id", F.col("found.term").alias("terms"), F.col("found.weight").alias("weights"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    found = []
    for block in range(blocks):  # the driver holds one block of queries at a time
        some = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        best = index.mapInArrow(_search(some, words / max(total, 1), k), "query_id long, doc_id long, score double")
        found.append(stored(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)))
    return reduce(DataFrame.unionByName, found).select("query_id", "rank", "doc_id", "score")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best rows of ``docs`` for each row of ``queries``.

    Both have ``doc_id`` and ``text``; a query's doc_id becomes its query_id, and all words of
    its text count, as often as they occur. Words are separated by white space and common
    punctuation; A-Z count as a-z. Equal scores rank by doc_id. Null and empty texts find
    nothing and are not found, nor are rows without a doc_id; rows that repeat a doc_id are
    ranked each. Queries that repeat a doc_id are one query, in which a word counts as often
    as in the row that has it most. Other columns are ignored.
    """
    return search_index(build_index(docs), queries, k)
