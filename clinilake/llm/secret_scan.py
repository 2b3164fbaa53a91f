"""Secrets in texts: fixed forms, and strings that look random to character models.

Two first-order Markov models of characters, one of random strings and one of ordinary
words and identifiers, are trained on the corpus: the strings of fixed form are the
labelled random samples, everything else is ordinary. A string is reported as kind
``random`` when its log-likelihood ratio is high enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.personal_data import kind_counts, span_text
from clinilake.llm.text import SEGMENT_BYTES, slices, utf8

KINDS = ("assign", "access", "hex")
LEARNED = "random"

#: Least length of a string that the models judge, and least mean log-likelihood ratio of its steps.
LEAST_LENGTH = 12
LEAST_RATIO = 1.0
#: A mean over fewer steps is less certain, so that of a shorter string must be higher by as much.
SURE_STEPS = 15

#: Steps from a character below which ordinary ones lean on how common the next character is,
#: so that a few secrets without a label do not make their own steps ordinary.
RARE_STEPS = 500

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % LEAST_LENGTH)

#: Characters as model states: digits, lower and upper case letters, all others.
_STATES = np.full(256, 62, np.int64)
_STATES[48:58], _STATES[97:123], _STATES[65:91] = np.arange(10), np.arange(10, 36), np.arange(36, 62)
N_STATES = 63


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed forms in a text, in this order, in code points."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6] if ":" in text or "=" in text else []
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def random_samples(text: str) -> list[str]:
    """The values of the fixed forms in a text, without the keywords before them."""
    assigned = [m[1] for m in _ASSIGN.finditer(text) if len(m[1]) >= 6] if ":" in text or "=" in text else []
    return assigned + [text[start:end] for start, kind, end in fixed_spans(text) if kind]


def _steps(data: np.ndarray) -> np.ndarray:
    """How often each state follows each other one."""
    counts = np.zeros(N_STATES * N_STATES, np.int64)
    for lo in range(0, len(data) - 1, SEGMENT_BYTES):
        states = _STATES[data[lo : lo + SEGMENT_BYTES + 1]]
        counts += np.bincount(states[:-1] * N_STATES + states[1:], minlength=len(counts))
    return counts


def character_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Steps between characters in the random samples and in all other text of ``docs``.

    Each task returns at most one row per pair of states.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, every = np.zeros(N_STATES**2, np.int64), np.zeros(N_STATES**2, np.int64)
        for batch in slices(batches, 0):
            every += _steps(utf8(batch.column(0))[1])
            samples = [sample for text in batch.column(0).to_pylist() if text for sample in random_samples(text)]
            random += _steps(np.frombuffer(" ".join(samples).encode("utf-8", "replace"), np.uint8))
        seen = np.flatnonzero(every + random)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(random[seen]), pa.array((every - random)[seen].clip(0))], ["step", "random", "ordinary"])

    totals = docs.select(F.col("text").cast("string")).mapInArrow(count, "step long, random long, ordinary long")
    random, ordinary = np.zeros((2, N_STATES**2), np.int64)
    for step, *n in totals.groupBy("step").agg(F.sum("random"), F.sum("ordinary")).collect():
        random[step], ordinary[step] = n
    return random.reshape(N_STATES, N_STATES), ordinary.reshape(N_STATES, N_STATES)


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Per pair of states, the log of how much likelier the step is in random strings.

    Random strings are few, so an even spread over letters and digits counts as one more
    step for each of their pairs. Ordinary steps from a character that is rare in ordinary
    text lean on how common the next one is there.
    """
    unlikely = np.ones((N_STATES, N_STATES))
    unlikely[:, 62] = 0.01
    common = (ordinary.sum(0) + 0.5) / (ordinary.sum() + 0.5 * N_STATES)
    first, second = random + unlikely, ordinary + RARE_STEPS * common
    return np.log(first / first.sum(1, keepdims=True)) - np.log(second / second.sum(1, keepdims=True))


def secrets(docs: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``(doc_id, found)`` for each row of ``docs(doc_id, text, ...)``.

    ``found`` lists all spans as structs of ``start`` and ``end`` in code points and
    ``kind`` (a place in ``KINDS``; one more for strings that the models find), by start and
    kind. Null and empty texts have none; repeated rows and rows without a doc_id are kept;
    other columns are ignored.
    """
    ratios = log_ratios(*character_counts(docs))

    def looks_random(string: str) -> bool:
        states = _STATES[np.frombuffer(string.encode(), np.uint8)]
        lettered = ((states >= 10) & (states < 62)).any()  # numbers and rules are no secrets
        return lettered and ratios[states[:-1], states[1:]].sum() >= least_ratio * max(len(states) - 1, SURE_STEPS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()})
        for batch in slices(batches, 1):
            found = []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = fixed_spans(text)
                for other in _STRING.finditer(text):
                    start, end = other.span()
                    if all(b <= start or end <= a for a, _, b in spans) and looks_random(other[0]):
                        spans.append((start, len(KINDS), end))
                found.append([dict(zip(("start", "kind", "end"), s)) for s in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, found array<struct<start:int,kind:int,end:int>>"
    )


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each fixed kind, a digest of the fixed spans, and all spans as text."""
    fixed = F.filter("found", lambda s: s["kind"] < len(KINDS))
    return secrets(docs).select(
        "doc_id", *kind_counts("found", KINDS), F.sha2(span_text(fixed, KINDS), 256).alias("base_sha256"), span_text(F.col("found"), (*KINDS, LEARNED)).alias("spans")
    )
