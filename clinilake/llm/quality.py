"""Quality scores by votes of the nearest labelled texts.

A text's terms describe its form: sequences of three character classes, and whether words
repeat the ones before them. Term counts of labelled texts span a latent-semantic space;
every text is placed in it, compared by cosine with all labelled texts, and gets the labels
of the nearest ones, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clinilake.llm.columns import free_name
from clinilake.llm.text import SEGMENT_BYTES, WHITE_SPACE, byte_set, hashed_words, slices, utf8

#: Labelled texts used at most, spread evenly over the labels; this bounds what is broadcast.
SAMPLE = 6_000
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.3

#: Weight of the terms that count repeated words, of which there are few among the others.
REPEATS = 4

_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:", b"!?", b"'\"()[]{}", b"-_/\\|", b"#$%&*+<=>@^`~"]
_CLASS = np.full(256, len(_CLASSES), np.int64)
for _number, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _number
_N = len(_CLASSES) + 1
TERMS = _N**3 + 3


def term_counts(column: pa.Array) -> np.ndarray:
    """A row of term counts for each text of a column."""
    offsets, data = utf8(column)
    counts = np.zeros((len(offsets) - 1, TERMS), np.float32)
    words, bounds = hashed_words(offsets, data, byte_set(WHITE_SPACE))
    for row, (lo, hi, first, last) in enumerate(zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:])):
        for start in range(lo, hi, SEGMENT_BYTES):
            kinds = _CLASS[data[start : min(hi, start + SEGMENT_BYTES + 2)]]
            if len(kinds) > 2:
                counts[row, : _N**3] += np.bincount((kinds[:-2] * _N + kinds[1:-1]) * _N + kinds[2:], minlength=_N**3)
        own = words[first:last]
        repeats = int((own[1:] == own[:-1]).sum())
        counts[row, _N**3 :] = repeats, len(own) - repeats, len(own) - len(np.unique(own))
    return counts


@dataclass
class QualityModel:
    """Term weights, the latent space, and the labelled texts in it."""

    weights: np.ndarray
    space: np.ndarray
    texts: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weights) @ self.space)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each row: the share of similarity that votes for label 1; 0.5 if no text is labelled."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = min(NEIGHBOURS, len(self.labels))
        scores = np.empty(len(counts))
        for lo in range(0, len(counts), 512):
            cosine = self.place(counts[lo : lo + 512]) @ self.texts.T
            best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            votes = np.take_along_axis(cosine, best, axis=1).clip(1e-6).astype(float)
            scores[lo : lo + 512] = (votes * self.labels[best]).sum(1) / votes.sum(1)
        return scores.clip(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(1000 * counts / np.maximum(counts.sum(1, keepdims=True), 1)) * weights)


def fit(counts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """The model of labelled texts with these term counts."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    weights[_N**3 :] *= REPEATS
    rows = _weighted(counts, weights)
    values, vectors = np.linalg.eigh(rows.T @ rows)
    space = vectors[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    return QualityModel(weights, space, _unit(rows @ space), labels.astype(np.float32))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """``(text, quality)`` of up to ``rows`` labelled documents, those with the lowest hashes.

    ``labels(doc_id, quality)``; null labels, texts and ids are left out.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = docs.where("text is not null").select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "quality")


def train(sample: DataFrame) -> QualityModel:
    """The model of a labelled sample, which may be empty; its term counts, not its texts, come to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                rows = [row.astype(np.float32).tobytes() for row in term_counts(part.column(0))]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column(1)], ["counts", "quality"])

    table = sample.mapInArrow(count, "counts binary, quality int").toArrow()
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.float32).reshape(-1, TERMS)
    order = np.lexsort((counts.sum(1), table["quality"].to_numpy()))
    return fit(counts[order], table["quality"].to_numpy()[order])


def quality_scores(docs: DataFrame, model: QualityModel, *keep: str, name: str = "score") -> DataFrame:
    """``docs(doc_id, text, ...)`` as ``(doc_id, *keep)`` and the score, called ``name``.

    The score, 0 to 1, depends on the text alone. Null and empty texts get one score too,
    that of a text without terms. Repeated rows and rows without a doc_id are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = ["doc_id", *keep]
    source = docs.select(*columns, F.col("text").cast("string").alias(free_name(docs, "_text")))
    schema = StructType([*source.schema[: len(columns)], StructField(name, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(columns)):
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                scores = shared.value.score(term_counts(part.column(len(columns))))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores)], [*columns, name])

    return source.mapInArrow(score, schema)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it is held out of training, its score, and the predicted label.

    Null and empty texts have a score too; repeated rows and rows without a doc_id, which are
    never held out, are scored each. Without labelled texts all scores are 0.5. Other columns
    are ignored; an empty table gives an empty result.
    """
    model = train(labelled_sample(docs, labels.where(~_held_out())))
    return quality_scores(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``THRESHOLD``, with the same columns.

    The texts of ``labels`` are looked up in ``labelled``, or in ``docs`` itself; without any,
    all rows are kept. Null texts, repeated rows and rows without a doc_id are judged each.
    """
    model = train(labelled_sample(docs if labelled is None else labelled, labels))
    others = [name for name in docs.columns if name != "doc_id"]
    score = free_name(docs, "score")
    return quality_scores(docs, model, *others, name=score).where(F.col(score) >= THRESHOLD).select(*docs.columns)
