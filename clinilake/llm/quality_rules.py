"""Quality rules: plain counts, and how far a text's character and word mix is from its language.

For every text two histograms are taken: kinds of characters, and the commonest words of
its language among all words. The typical mix of a language is the median over the texts that
pass the plain rules, so that junk moves it little. A text is rejected if the Jensen-Shannon
distances of its histograms to the typical ones are too large for its length. Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.llm.storage import small_side, stored

WORD = r"[^\x20\x09-\x0D]"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: A text with fewer words, or a larger part of them in repeated three-word windows (percent), fails.
LEAST_WORDS = 50
MOST_REPEATED = 50

#: Kinds of characters that are counted, besides white space and all others (mostly small letters).
CHARACTER_KINDS = {
    "capitals": r"\p{Lu}",
    "digits": r"[0-9]",
    "marks": r"[.,;:'\x22()-]",
    "symbols": r"[#*$%&|<>!?@_=+~^/\x5C\[\]{}`]",
}

#: The commonest words of languages, by language code.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein", "eine", "als"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on", "with", "as", "be", "by", "this", "are", "or"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "una", "su", "para", "es", "al"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "a", "par", "au", "il"],
}

#: Largest mean Jensen-Shannon distance (0 to 1) to the language's histograms. The second part
#: is divided by the root of the number of words: a short text's shares stray by chance.
MOST_DISTANCE = 0.1
MOST_CHANCE = 1.3


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more among ``words``."""

    def both(a: Column, b: Column) -> Column:
        same = (a["word1"] == b["word1"]) & (a["word2"] == b["word2"]) & (a["word3"] == b["word3"])
        return F.when(same, F.array(a["place"], b["place"]))

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        pairs = F.filter(F.zip_with(windows, F.slice(windows, 2, F.size(windows)), both), lambda pair: pair.isNotNull())
        places = F.array_distinct(F.flatten(pairs))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(at, at + 1, at + 2)))))

    count = F.size(words) - 2
    first, second, third = (F.slice(words, start, count) for start in (1, 2, 3))
    # Most texts repeat no window, which their hashes tell.
    hashes = F.zip_with(first, F.zip_with(second, third, lambda a, b: F.xxhash64(a, b)), lambda a, b: F.xxhash64(a, b))
    windows = F.arrays_zip(first.alias("word1"), second.alias("word2"), third.alias("word3"), F.sequence(F.lit(1), count).alias("place"))
    some = (count > 1) & (F.size(F.array_distinct(hashes)) < count)
    return F.when(some, _bound(F.sort_array(windows), covered)).otherwise(0)


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document: the plain counts, and ``characters`` and ``common`` (histograms as shares).

    ``common`` has the shares of its language's commonest words and of all other words; it is
    null for other languages. A null text counts as empty; its shares are 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(bare != "", F.split(bare, SPACES)).otherwise(F.array().cast("array<string>"))
    split = docs.select("doc_id", F.lower(F.col("lang").cast("string")).alias("lang"), text.alias("text"), words.alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    vocabulary = F.create_map(*[F.lit(part) for lang, listed in COMMON_WORDS.items() for part in (lang, listed)])
    every = sorted({word for listed in COMMON_WORDS.values() for word in listed})
    known = F.filter(F.transform("words", lambda word: F.lower(word)), lambda word: word.isin(every))

    def occurrences(own: Column) -> Column:
        return F.transform(F.try_element_at(vocabulary, F.col("lang")), lambda word: F.size(F.filter(own, lambda other: other == word)))

    counted = split.select(
        "doc_id", "lang", F.length("text").alias("length"), F.size("words").alias("n_words"),
        F.regexp_count("text", F.lit(SYMBOL)).alias("n_symbols"),
        _bound(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        *[F.regexp_count("text", F.lit(kind)).alias(name) for name, kind in CHARACTER_KINDS.items()],
        _bound(known, occurrences).alias("known"),
    )

    def shares(counts: Column, total: str) -> Column:
        rest = F.col(total) - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
        return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(F.col(total), F.lit(1)))

    kinds = F.array(F.col("length") - F.col("word_chars"), *CHARACTER_KINDS)
    return counted.select(
        "doc_id", "lang", *[F.col(name).cast("long") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        shares(kinds, "length").alias("characters"), shares(F.col("known"), "n_words").alias("common"),
    )


def failed_base() -> Column:
    """Whether the plain rules reject a row of :func:`text_measures`."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)


def language_histograms(measures: DataFrame) -> DataFrame:
    """``(lang, typical_characters, typical_common)``: median shares over the texts of each language that pass the plain rules."""

    def medians(name: str, size: int) -> Column:
        shares = F.array(*[F.percentile_approx(F.get(name, F.lit(i)), 0.5) for i in range(size)])
        return F.transform(shares, lambda share: F.coalesce(share, F.lit(0.0))).alias(f"typical_{name}")

    most = max(map(len, COMMON_WORDS.values())) + 1
    return measures.where(~failed_base()).groupBy("lang").agg(medians("characters", len(CHARACTER_KINDS) + 2), medians("common", most))


def histogram_distance(shares: Column, others: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms, each scaled to sum to 1; null if one is null or all 0."""

    def scaled(values: Column) -> Column:
        return _bound(F.aggregate(values, F.lit(0.0), lambda a, b: a + b), lambda total: F.when(total > 0, F.transform(values, lambda v: v / total)))

    def part(share: Column, other: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / (share + other))).otherwise(0.0)

    terms = F.zip_with(scaled(shares), scaled(others), lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def rule_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, lang, text)``: the plain counts, whether they reject it, and the verdict ``kept``.

    Null and empty texts have no words and fail. Repeated rows and rows without a doc_id are
    judged each. Texts without a language form a language of their own; for languages without
    listed words, characters alone are compared. Other columns are ignored; an empty table
    gives an empty result.
    """
    measures = stored(text_measures(docs))
    typical = small_side(language_histograms(measures).withColumnRenamed("lang", "of_lang"))
    distances = F.array_compact(F.array(*[histogram_distance(F.col(name), F.col(f"typical_{name}")) for name in ("characters", "common")]))
    mean = F.aggregate(distances, F.lit(0.0), lambda a, b: a + b) / F.greatest(F.size(distances), F.lit(1))
    near = mean <= MOST_DISTANCE + MOST_CHANCE / F.sqrt(F.greatest("n_words", F.lit(1)))
    return (
        measures.join(typical, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumn("base_failed", failed_base())
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & near).alias("kept"),
        )
    )
