"""The quality rules against plain counts, over made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinilake.llm import quality_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {place for start, window in enumerate(windows) if often[window] > 1 for place in range(start, start + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def _sorted(rows):
    return sorted((tuple(row) for row in rows), key=str)


def test_counts_match_plain_ones(make_docs, odd_texts):
    draw = random.Random(5)
    texts = [(100 + i, "".join(draw.choice(["a", "b", "é", "#", " ", " ", "\n", "\t", " "]) for _ in range(draw.randrange(300)))) for i in range(300)]
    docs = make_docs(odd_texts + texts).withColumnRenamed("found", "words").withColumnRenamed("score", "kept")
    report = quality_rules.rule_report(docs).select("doc_id", *COUNTS).collect()
    assert _sorted(report) == _sorted((doc_id, *plain_counts(text)) for doc_id, text in odd_texts + texts)


def _prose(draw, words):
    listed = quality_rules.COMMON_WORDS["en"]
    weights = [1 / (place + 1) for place in range(len(listed))]
    made_up = lambda: "".join(draw.choice(["ta", "re", "lo", "mi", "sen"]) for _ in range(draw.randrange(1, 6)))
    return [draw.choices(listed, weights)[0] if draw.random() < 0.3 else made_up() for _ in range(words)]


def test_texts_unlike_their_language_go(make_docs):
    draw = random.Random(3)
    clean = {i: " ".join(_prose(draw, draw.choice([60, 120, 400]))) + "." for i in range(60)}
    junk = {
        100: " | ".join(_prose(draw, 300)), 101: " ".join(word.upper() + "!!" for word in _prose(draw, 300)),
        102: " ".join(word + "$$$" for word in _prose(draw, 300)), 103: " ".join(str(draw.random()) for _ in range(200)),
    }
    kept = quality_rules.rule_report(make_docs([*clean.items(), *junk.items()])).where("kept").collect()
    assert {row["doc_id"] for row in kept} == set(clean)


def test_languages_without_listed_words_and_empty_tables(make_docs):
    draw = random.Random(4)
    docs = make_docs([(i, " ".join(_prose(draw, 200))) for i in range(9)])
    for lang in (None, "xx"):
        assert quality_rules.rule_report(docs.withColumn("lang", F.lit(lang).cast("string"))).where("kept").count() == 9
    assert quality_rules.rule_report(docs.where("false")).count() == 0


@pytest.mark.parametrize("left,right", [([1, 0, 3], [0, 2, 2]), ([1, 1], [5, 5]), ([1, 0], [0, 1])])
def test_distance(spark, left, right):
    p, q = np.array(left) / sum(left), np.array(right) / sum(right)
    m = (p + q) / 2
    expected = np.sqrt(sum(x * np.log2(x / y) for x, y in [*zip(p, m), *zip(q, m)] if x) / 2)
    distance = quality_rules.histogram_distance(*[F.array(*[F.lit(float(x)) for x in side]) for side in (left, right)])
    assert spark.range(1).select(distance).first()[0] == pytest.approx(expected, abs=1e-9)
