"""Personal data found by fixed forms, and by contexts learned from what those forms find.

Spans of fixed form (e-mail and IP addresses, payment cards, phone numbers) are the
seeds. The words around them become patterns. Patterns and the identifier-like strings
that they surround form a graph, which Spark scores in turns: a pattern is as reliable as
the strings it surrounds, and a string as likely personal as its patterns are reliable.
Strings that end above the threshold are reported as kind ``id``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.columns import free_name
from clinilake.llm.storage import stored
from clinilake.llm.text import slices

KINDS = ("email", "ip", "card", "phone")
LEARNED = "id"

#: Turns of scoring, distinct strings that a pattern must surround, and least score of a string.
TURNS = 3
SUPPORT = 5
CONFIDENCE = 0.8

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z./_-]*+[0-9])[A-Za-z0-9](?:[./_-]?[A-Za-z0-9])++")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")

#: Characters read on either side of a string for its context.
CONTEXT = 60

_FOUND = "array<struct<kind:int,start:int,end:int>>"
_CUES = "array<struct<start:int,end:int,name:long,seed:boolean,patterns:array<string>>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for found in _DOMAIN.finditer(text):
        start = at = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            free = found.end()
            yield start, free


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the seeds in a text, by kind and start, in code points."""
    spans = [(0, *span) for span in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in found[0].split(".")):
            spans.append((1, *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = _NO_DIGIT.sub("", found[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append((2, *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 8 <= len(_NO_DIGIT.sub("", found[0])) <= 15:
                spans.append((3, *found.span()))
    return spans


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before, and the word before with the word after; digits are masked."""
    before = _DIGIT.sub("0", text[max(0, start - CONTEXT) : start].lower()).split()[-2:]
    after = _DIGIT.sub("0", text[end : end + CONTEXT].lower()).split()[:1]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _cues(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Seeds and other strings with at least five digits, each with its patterns."""
    places = sorted((start, end) for _, start, end in spans)
    places = [(start, end, True) for start, end in places]
    taken = iter([*places, (len(text) + 1, len(text) + 1, True)])
    nearest = next(taken)
    if _DIGIT.search(text):
        for found in _IDENTIFIER.finditer(text):
            start, end = found.span()
            while nearest[1] <= start:
                nearest = next(taken)
            if end <= nearest[0] and end - start >= 5 and len(_NO_DIGIT.sub("", found[0])) >= 5:
                places.append((start, end, False))
    return [
        (start, end, int.from_bytes(blake2b(text[start:end].encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True), seed, _patterns(text, start, end))
        for start, end, seed in places
    ]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32()})
    cue = pa.struct({"start": pa.int32(), "end": pa.int32(), "name": pa.int64(), "seed": pa.bool_(), "patterns": pa.list_(pa.string())})
    for batch in slices(batches, 1):
        found, cues = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = fixed_spans(text)
            found.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            cues.append([dict(zip(("start", "end", "name", "seed", "patterns"), c)) for c in _cues(text, spans)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.list_(span)), pa.array(cues, pa.list_(cue))], ["key", "found", "cues"]
        )


def reliable_strings(cues: DataFrame, turns: int = TURNS, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``(name)`` of strings that are no seeds but have patterns as reliable as those of seeds.

    ``cues`` has a row per occurrence: ``name``, ``seed``, ``patterns``. Occurrences of the
    same string under a pattern count once, so copied documents add nothing.
    """
    edges = cues.select("name", "seed", F.explode("patterns").alias("pattern")).groupBy("pattern", "name").agg(F.max("seed").alias("seed"))
    useful = edges.groupBy("pattern").agg(F.count("*").alias("n"), F.max("seed").alias("known")).where((F.col("n") >= support) & F.col("known"))
    edges = stored(edges.join(useful.select("pattern"), "pattern"))
    scores = edges.select("name", F.col("seed").cast("double").alias("score")).groupBy("name").agg(F.max("score").alias("score"))
    for _ in range(turns):
        reliability = edges.join(scores, "name").groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("reliability"))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("reliability"), F.lit(1e-9)))))
        scores = edges.join(reliability, "pattern").groupBy("name").agg(F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("score"))
    return scores.join(edges.where("seed").select("name"), "name", "left_anti").where(F.col("score") >= confidence).select("name")


def _spans(texts: DataFrame) -> DataFrame:
    """``texts(key, text)`` as ``(key, found)``."""
    key = texts.schema["key"].dataType.simpleString()
    rows = stored(
        texts.select("key", F.col("text").cast("string"))
        .mapInArrow(_scan, f"key {key}, found {_FOUND}, cues {_CUES}")
        .withColumn("row", F.monotonically_increasing_id())
    )
    cues = rows.select("row", F.explode("cues").alias("cue")).select("row", "cue.*")
    more = (
        cues.where(~F.col("seed"))
        .join(reliable_strings(cues), "name")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(F.lit(len(KINDS)).alias("kind"), "start", "end"))).alias("more"))
    )
    return rows.join(more, "row", "left").select(
        "key", F.when(F.col("more").isNull(), F.col("found")).otherwise(F.concat("found", "more")).alias("found")
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, found)`` for each row of ``docs(doc_id, text, ...)``.

    ``found`` lists all spans as structs of ``kind`` (a place in ``KINDS``; one more for
    learned ones), ``start`` and ``end`` in code points, by kind and start. Null and empty
    texts have none; repeated rows and rows without a doc_id are kept; other columns are
    ignored. Spans of fixed form never depend on other documents.
    """
    return _spans(docs.select(F.col("doc_id").cast("long").alias("key"), "text")).withColumnRenamed("key", "doc_id")


def span_text(found, kinds: tuple[str, ...]):
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def kind_counts(found: str, kinds: tuple[str, ...]) -> list:
    """One ``n_KIND`` column per kind, counted over the spans in column ``found``."""
    return [
        F.expr(f"cast(size(filter({found}, s -> s.kind = {place})) as long)").alias(f"n_{name}") for place, name in enumerate(kinds)
    ]


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each fixed kind, a digest of the fixed spans, and all spans as text."""
    fixed = F.filter("found", lambda s: s["kind"] < len(KINDS))
    return personal_data(docs).select(
        "doc_id", *kind_counts("found", KINDS), F.sha2(span_text(fixed, KINDS), 256).alias("base_sha256"), span_text(F.col("found"), (*KINDS, LEARNED)).alias("spans")
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span found in its text replaced by ``[KIND]``; a null text stays null.

    All columns and rows are kept, repeated ones and those without a doc_id too; an empty table
    gives an empty result.
    """
    digest = F.md5(F.col("text").cast("binary"))
    spans = _spans(docs.where("text is not null").select(digest.alias("key"), "text")).where(F.size("found") > 0)
    key, found = free_name(docs, "_key"), free_name(docs, "_found")
    spans = spans.dropDuplicates(["key"]).select(F.col("key").alias(key), F.col("found").alias(found))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        return texts.combine(found, _masked)

    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(masked("text", found))
    return docs.join(spans, digest == F.col(key), "left").withColumn("text", text).select(*docs.columns)


def _masked(text: str | None, found) -> str | None:
    if text is None or found is None:
        return text
    parts, end = [], 0
    for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"[{(*KINDS, LEARNED)[span['kind']].upper()}]"]
        end = max(end, span["end"])
    return "".join(parts) + text[end:]
