"""Licence notices in texts, by longest matches against licence templates.

The templates' words form one suffix automaton. Streaming a text through it gives, at each
word, the longest run of words ending there that some template contains. Long runs are
chained into the part of a template that a text covers. The automaton also holds the short
phrases that mark a licence by themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm.text import byte_set, hashed_words, slices, utf8

#: Phrases that mark a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening sentences of licences and of their notices, with their labels.
OPENINGS = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: Names that mark a licence wherever they stand, with their labels.
NAMES = {
    "apache-2.0": ("Apache License Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache Software License 2.0"),
    "apache-1.1": ("Apache License Version 1.1", "Apache License 1.1", "Apache Software License Version 1.1"),
    "mit": ("MIT License", "MIT Licence", "MIT/X11 License", "MIT-style License", "Expat License"),
    "bsd": ("BSD License", "BSD Licence", "BSD-style License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD"),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL"),
    "agpl": ("GNU Affero General Public License", "GNU AGPL"),
    "gpl-notice": ("GNU GPL",),
    "mpl-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License v. 2.0", "Mozilla Public License 2.0"),
    "isc": ("ISC License", "ISC Licence"),
    "unlicense": ("The Unlicense", "free and unencumbered software"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nc-sa": ("CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd": ("CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives", "Creative Commons Attribution-NonCommercial-NoDerivs"),
}

#: Short names that mark a licence only after one of the ``LEADS``, with their labels.
SHORT_NAMES = {
    "apache-2.0": ("Apache License", "Apache 2.0", "Apache-2"),
    "apache-1.1": ("Apache License Version 1.1", "Apache License 1.1", "Apache 1.1"),
    "mit": ("MIT",),
    "bsd": ("BSD",),
    "gpl-notice": ("GPL", "GPLv2", "GPLv3"),
    "lgpl": ("LGPL", "LGPLv2", "LGPLv3"),
    "agpl": ("AGPL", "AGPLv3"),
    "mpl-2.0": ("MPL 2.0", "MPLv2", "Mozilla Public License"),
    "mpl-1.1": ("MPL 1.1", "Mozilla Public License Version 1.1", "Mozilla Public License 1.1"),
    "isc": ("ISC",),
    "unlicense": ("Unlicense",),
    "cc0": ("CC0",),
}
LEADS = ("under", "under the", "terms of the", "license", "licence", "license identifier")

#: Files with full licence texts, with their labels.
FULL_TEXTS = {
    "apache-2.0": ("apache-2.0",), "mit": ("mit",), "bsd": ("bsd",), "gpl": ("gpl-2", "gpl-3"), "lgpl": ("lgpl-2.1", "lgpl-3"),
    "mpl-2.0": ("mpl-2.0",), "isc": ("isc",), "unlicense": ("unlicense",), "cc0": ("cc0",), "artistic": ("artistic",), "gfdl": ("gfdl",),
}

#: Words that a run must have to count, words of a text that a chain may skip, and the part
#: of a template that must be covered. Templates of fewer than ``SHORT`` words must be covered
#: whole, since any of their words may name the licence. In others, one run must have
#: ``TELLING`` words that follow each other in no other licence.
LEAST_RUN = 3
GAP = 5
COVERED = 0.4
SHORT = 10
TELLING = 6

#: All ASCII characters but letters and digits separate words.
_BREAKS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


def _words(text: str) -> list[int]:
    return hashed_words(*utf8(pa.array([text])), _BREAKS)[0].tolist()


def _paragraphs(text: str) -> Iterator[str]:
    """Paragraphs and numbered items of a text; headings and other short ones go with the next."""
    held = ""
    for part in re.split(r"\n\s*\n|\n(?=\s*[0-9]+\. )", text):
        held = f"{held} {part}"
        if len(_words(held)) >= SHORT:
            yield held
            held = ""


@cache
def common_templates() -> dict[str, tuple[str, ...]]:
    """Names, opening sentences and all paragraphs of common licences, by label."""
    found: dict[str, dict[str, None]] = {label: {text: None} for label, text in OPENINGS.items()}
    for label, names in NAMES.items():
        found.setdefault(label, {}).update(dict.fromkeys(f"{lead} {name}" for name in names for lead in ("", *LEADS)))
    for label, names in SHORT_NAMES.items():
        found.setdefault(label, {}).update(dict.fromkeys(f"{lead} {name}" for name in names for lead in LEADS))
    for label, files in FULL_TEXTS.items():
        for file in files:
            text = resources.files("clinilake.llm").joinpath("licenses", f"{file}.txt").read_text("utf-8")
            found.setdefault(label, {}).update(dict.fromkeys(_paragraphs(text)))
    return {label: tuple(texts) for label, texts in found.items()}


class Automaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state the (sequence, end) places of its words.
        self.places: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                self.places[state].add((number, end))
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in reversed(by_length):
            self.places[self.link[state]] |= self.places[state]
        #: For each state the whole sequences that end its words.
        self.whole: list[set[int]] = [set() for _ in self.link]
        for number, words in enumerate(sequences):
            self.whole[[state for state, _ in self.matches(words)][-1]].add(number)
        for state in by_length:
            self.whole[state] |= self.whole[self.link[state]]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.places.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """``target`` itself if ``state`` and ``word`` are its longest words, else a shorter copy of it."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word, self.next[state][word])
        new = self._state(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """At each word, the state and the number of words of the longest match that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Span(NamedTuple):
    """Words ``first`` to ``last`` of a text, of which ``words`` are the part ``covered`` of a template."""

    first: int
    last: int
    words: int
    covered: float
    label: str


class _Chain(NamedTuple):
    first: int
    last: int
    end: int
    words: int
    telling: bool


class LicenseScanner:
    """Finds phrases and covered templates in batches of texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, Sequence[str]]):
        self.labels = [*phrases.values(), *(label for label, texts in templates.items() for _ in texts)]
        self.sequences = [_words(text) for text in (*phrases, *(text for texts in templates.values() for text in texts))]
        self.phrases = len(phrases)
        self.automaton = Automaton(self.sequences)
        #: For each state whether its words stand in templates of one licence only.
        self.telling = [len({self.labels[number] for number, _ in places if number >= self.phrases}) == 1 for places in self.automaton.places]
        pairs = {pair for words in self.sequences for pair in zip(words, words[1:])}
        self.known = np.array(sorted({w for words in self.sequences for w in words}), np.uint64)
        self.pairs = np.zeros((len(self.known) + 1, len(self.known) + 1), bool)
        self.pairs[tuple(np.searchsorted(self.known, np.array(sorted(pairs), np.uint64)).T)] = True
        self.whole_pairs = np.array([self._pair(np.searchsorted(self.known, np.array(words, np.uint64))) for words in self.sequences if len(words) == 2], np.int64)

    def _pair(self, at: np.ndarray) -> np.ndarray:
        return at[0] * len(self.pairs) + at[1]

    def scan(self, column: pa.Array) -> Iterator[tuple[int, list[dict], float]]:
        """Per text: words, the spans of phrases and covered templates, and the score."""
        words, bounds = hashed_words(*utf8(column), _BREAKS)
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        at[self.known[at] != words] = len(self.known)
        inside = np.zeros(len(words) + 1, bool)  # whether a word and the one before it are neighbours in a template
        inside[1 : len(words)] = self.pairs[at[:-1], at[1:]]
        inside[bounds[(bounds < len(words))]] = False
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        runs = edges.reshape(-1, 2)  # first word of a run, and the last one
        runs = runs[(runs[:, 1] - runs[:, 0] + 1 >= LEAST_RUN) | np.isin(self._pair(at[runs].T), self.whole_pairs)]
        first_run = np.searchsorted(runs[:, 0], bounds)
        for text in range(len(bounds) - 1):
            own = runs[first_run[text] : first_run[text + 1]].tolist()
            yield (int(bounds[text + 1] - bounds[text]), *self._text(words, int(bounds[text]), own))

    def _text(self, words: np.ndarray, offset: int, runs: list[list[int]]) -> tuple[list[dict], float]:
        marks, found, spans = [], [], []
        for lo, hi in runs:
            previous = (0, 0)
            for place, (state, length) in enumerate([*self.automaton.matches(words[lo : hi + 1].tolist()), (0, 0)], lo - offset):
                for number in self.automaton.whole[state]:
                    size = len(self.sequences[number])
                    if size > length:
                        continue
                    (marks if number < self.phrases else spans).append(Span(place - size + 1, place, size, 1.0, self.labels[number]))
                if length <= previous[1] and previous[1] >= LEAST_RUN:  # the longest match of a run ended one word before
                    telling = previous[1] >= TELLING and self.telling[previous[0]]
                    found += [
                        (number, _Chain(place - previous[1], place - 1, end, previous[1], telling))
                        for number, end in self.automaton.places[previous[0]]
                        if number >= self.phrases and len(self.sequences[number]) >= SHORT
                    ]
                previous = state, length
        spans += self._chains(found)
        score = 1.0 if marks else max((span.covered for span in spans), default=0.0)
        apart = _set_apart([span for span in spans if span.covered >= COVERED])
        rows = sorted([(s.first, s.last, s.label, s.covered, True) for s in marks] + [(s.first, s.last, s.label, s.covered, False) for s in apart])
        return [dict(zip(("first_word", "last_word", "label", "covered", "phrase"), row)) for row in rows], score

    def _chains(self, found: list[tuple[int, _Chain]]) -> Iterator[Span]:
        """The parts of templates that chains of matches cover, in the same order in both."""
        chains: dict[int, list[_Chain]] = {}
        for number, match in sorted(found, key=lambda f: (f[1].last, f[1].end)):
            near = [c for c in chains.get(number, ()) if match.first - c.last - 1 <= GAP]
            best = match
            for chain in near:
                more = min(match.words, match.last - chain.last, match.end - chain.end)
                if more > 0 and chain.words + more > best.words:
                    best = _Chain(chain.first, match.last, match.end, chain.words + more, chain.telling or match.telling)
            chains[number] = [*near, best]
            if best.telling:
                yield Span(best.first, best.last, best.words, best.words / len(self.sequences[number]), self.labels[number])


def _set_apart(spans: list[Span]) -> list[Span]:
    """The spans without those that lie in one that explains as many words or more.

    Of equal words, those that are the larger part of a template count. Words that two
    licences explain equally well tell neither.
    """
    places: dict[tuple[int, int], list[Span]] = {}
    for span in spans:
        places.setdefault((span.first, span.last), []).append(span)
    kept, around = [], []
    for first, last in sorted(places, key=lambda p: (p[0], -p[1])):
        best = max(places[first, last], key=lambda s: (s.words, s.covered))
        around = [s for s in around if s.last >= first]
        if not any(s.last >= last and (s.words, s.covered) >= (best.words, best.covered) for s in around):
            around.append(best)
            if len({s.label for s in places[first, last] if (s.words, s.covered) == (best.words, best.covered)}) == 1:
                kept.append(best)
    return kept


@lru_cache(maxsize=2)
def _scanner(phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, tuple[str, ...]], ...]) -> LicenseScanner:
    return LicenseScanner(dict(phrases), dict(templates))


def license_spans(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Where each row of ``docs(doc_id, text, ...)`` names, quotes or carries a licence.

    ``n_words`` counts words of letters and digits (A-Z as a-z; characters beyond ASCII belong
    to words). ``spans`` has the label, the first and the last word (from 0) and the covered
    share of every phrase (``phrase`` is true, the share 1) and of every template of which
    enough is covered by words that set the licence apart from others, in the order of the
    text. ``score`` is 1 with a phrase, else the largest part of a template so covered. Null
    and empty texts have no words. Repeated rows and rows without a doc_id are kept; other
    columns are ignored.
    """
    known = tuple((phrases or PHRASES).items()), tuple((label, tuple(texts)) for label, texts in (templates or common_templates()).items())
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64()), ("phrase", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*known)
        for batch in slices(batches, 1):
            columns = list(zip(*scanner.scan(batch.column(1)))) or [()] * 3
            kinds = [pa.int64(), pa.list_(span), pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", "n_words", "spans", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, spans array<struct<label string, first_word long, last_word long, covered double, phrase boolean>>, score double"
    )


def license_report(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Licence marks of each row of ``docs(doc_id, text, ...)``, summed up from its ``license_spans``.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are their first
    and last start; ``base_labels`` are their labels, ``labels`` also those of templates, both
    sorted and joined by commas. ``n_words`` and ``score`` are those of the spans.
    """
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    base = F.col("base")
    return license_spans(docs, phrases, templates).withColumn("base", F.filter("spans", lambda span: span["phrase"])).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["first_word"]).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"), "score",
    )
