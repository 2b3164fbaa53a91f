"""Byte-pair encoding and decoding with a given vocabulary, piece by piece.

A pair of bytes that never occurs inside any token of the vocabulary is a certain cut: no
token can span it. Texts are cut before spaces wherever the pair of bytes is of this kind,
so each piece can be encoded by itself, once for all its occurrences in a task, and the
ids of the pieces are joined.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinilake.llm.text import slices

#: Pieces whose ids a task keeps at most.
KEPT_PIECES = 100_000

#: New pieces that are encoded as one text.
JOINT_PIECES = 500

# A task has one core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def token_bytes(vocabulary_file: str) -> tuple[list[bytes], set[str]]:
    """The bytes of each id, and the strings of the added tokens."""
    with open(vocabulary_file, encoding="utf-8") as file:
        content = json.load(file)
    letters = _byte_letters()
    added = {token["id"]: token["content"] for token in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    table = [b""] * (max([*vocabulary.values(), *added]) + 1)
    for token, number in vocabulary.items():
        table[number] = bytes(letters[c] for c in token) if number not in added else b""
    for number, string in added.items():
        table[number] = string.encode()
    return table, set(added.values())


def cut_characters(table: list[bytes]) -> frozenset[str]:
    """The characters after which no token goes on with a space.

    Only visible ASCII characters count: after them the vocabulary's own splitting into
    words ends a word too, whatever follows the space.
    """
    inside = {pair for token in table for pair in zip(token, token[1:])}
    return frozenset(chr(b) for b in range(33, 127) if (b, 32) not in inside)


class PieceEncoder:
    """Encodes texts by their pieces; ids of pieces seen before are looked up."""

    def __init__(self, vocabulary_file: str):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        table, added = token_bytes(vocabulary_file)
        self.sizes = np.array([len(token) for token in table])
        self.before = cut_characters(table)
        self.cuts = re.compile(f"(?<=[{re.escape(''.join(self.before))}])(?= )" if self.before else "(?!)")
        if any(self.cuts.search(string) for string in added):
            self.before, self.cuts = frozenset(), re.compile("(?!)")
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Encode new pieces: those with a cut at both ends as one text, the others one by one."""
        joint = [piece for piece in new if piece[0] == " " and piece[-1] in self.before]
        single = [piece for piece in new if not (piece[0] == " " and piece[-1] in self.before)]
        texts = ["".join(joint[lo : lo + JOINT_PIECES]) for lo in range(0, len(joint), JOINT_PIECES)]
        parts = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = [np.concatenate([self.ids[:0], *parts])]
        stops = np.cumsum([len(piece.encode()) for piece in joint])
        ends = [np.searchsorted(np.cumsum(self.sizes[ids[0]]), stops) + 1]
        alone = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(single, add_special_tokens=False)]
        ends.append(len(ids[0]) + np.cumsum([len(own) for own in alone], dtype=np.int64))
        self.places.update(zip(joint + single, range(len(self.places), len(self.places) + len(new))))
        self.ids, first = np.concatenate([self.ids, *ids, *alone]), self.ends[-1]
        self.ends = np.concatenate([self.ends, *(first + end for end in ends)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and for each text the number of ids before it."""
        if len(self.places) > KEPT_PIECES:
            self._forget()
        places, pieces, counts = self.places, [], []
        for text in texts:
            own = self.cuts.split(text) if text else []
            pieces += own
            counts.append(len(own))
        new = [piece for piece in dict.fromkeys(pieces) if piece not in places]
        if new:
            self._learn(new)
        at = np.fromiter(map(places.__getitem__, pieces), np.int64, len(pieces))
        lengths = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[at] - ends[:-1], lengths)]
        return ids, ends[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]


def encode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``docs(doc_id, text, ...)`` as ``(doc_id, ids)``, one row for each, in any order.

    ``ids`` are those that the tokenizers library gives for the whole text with
    ``vocabulary_file`` (a byte-level BPE file that every executor can open), without
    adding special tokens; strings of added tokens in a text become their ids. A null or
    empty text has no ids. Repeated rows are kept; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_file)
        for batch in slices(batches, 1):
            ids, ends = encoder.encode(batch.column(1).fill_null("").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


class Decoder:
    """Turns ids back into text with one table of all tokens' bytes."""

    def __init__(self, vocabulary_file: str):
        table, _ = token_bytes(vocabulary_file)
        self.sizes = np.array([len(token) for token in table])
        self.starts, self.flat = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(table), np.uint8)

    def text(self, ids: np.ndarray) -> str:
        ids = ids[(ids >= 0) & (ids < len(self.sizes))]
        lengths = self.sizes[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.flat[at].tobytes().decode("utf-8", "replace")


@cache
def _encoder(vocabulary_file: str) -> PieceEncoder:
    """One encoder for all tasks of a worker."""
    return PieceEncoder(vocabulary_file)


@cache
def _decoder(vocabulary_file: str) -> Decoder:
    """One decoder for all tasks of a worker."""
    return Decoder(vocabulary_file)


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``, the text of each row's ``ids``.

    Bytes that are no UTF-8 become U+FFFD, as may happen where a list of ids ends inside a
    character. Null ids give null, no ids an empty text; unknown ids are skipped.
    """

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        decoder = _decoder(vocabulary_file)
        texts = (decoder.text(own.values.drop_null().to_numpy(zero_copy_only=False)) if own.is_valid else None for own in ids)
        return pa.array(texts, pa.string())

    return encoded.withColumn("decoded", text("ids"))


def encoding_report(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the text decoded from them.

    Encodes and decodes in one pass, so that no list of ids leaves its task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _encoder(vocabulary_file), _decoder(vocabulary_file)
        for batch in slices(batches, 1):
            ids, ends = encoder.encode(batch.column(1).fill_null("").to_pylist())
            lists = [ids[lo:hi] for lo, hi in zip(ends[:-1], ends[1:])]
            digests = [[sha256(text).hexdigest() for text in texts] for texts in (
                (",".join(map(str, own.tolist())).encode() for own in lists),
                (decoder.text(own).encode() for own in lists),
            )]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends)), *(pa.array(d, pa.string()) for d in digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
