"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinilake.llm.storage import small_side, stored

#: Parts of all words that the mix takes, and how often a document is repeated at most.
TOTAL = 1.5
MOST_COPIES = 2

#: Draws among which each source gets the one that comes nearest to its target.
DRAWS = 16

WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame, *more: str) -> DataFrame:
    """``(doc_id, source, size)`` per document, ``size`` being its number of words (null text: 0)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), *more)


def source_targets(sizes: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), total: float = TOTAL, most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)``: words that the mix takes of each source.

    Sources in code-point order, null last, weigh as ``cycle`` says, over and over. Together
    they get ``total`` times all words, but none more than ``most`` times its own; what one
    can't take goes to the others by weight. The table has a row per source; its window runs
    over the sources, not the documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    limited = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(weights, F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle)))))
        .withColumn("most", F.col("source_size") * most)
    )
    # Let the level be the words per unit of weight of all sources below their limits.
    # Sources reach limits in the order of limit to weight; taking them at their limits one
    # after the other raises the level for the rest as long as they can't take their share,
    # and lowers it afterwards, so the highest level is the right one.
    upward = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    below, every = upward.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(every) * float(total) - F.coalesce(F.sum("most").over(below), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    )
    return limited.withColumn("level", level).select(
        "source", "source_size", F.least(F.max("level").over(every) * F.col("weight"), F.col("most").cast("double")).alias("target")
    )


def _taken(draw, rate, seed: int):
    """floor(rate), and one more if the number drawn from the row's hash is below the rest."""
    chance = F.pmod(F.xxhash64(F.lit(seed), draw, F.col("doc_id"), F.col("size")), F.lit(1 << 30)) / (1 << 30)
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def mix_plan(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``targets`` with each source's repetition ``rate`` and the ``draw`` that it uses.

    Of ``DRAWS`` draws each source uses the one whose words come nearest to its target, so
    that a few very long documents don't move the mix.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = targets.withColumn("rate", rate).withColumnRenamed("source", "_source")
    off = [F.abs(F.sum(_taken(F.lit(d), F.col("rate"), seed) * F.col("size")) - F.first("target")) for d in range(DRAWS)]
    return (
        sizes.join(small_side(rated), F.col("source").eqNullSafe(F.col("_source")))
        .groupBy("_source", "source_size", "target", "rate")
        .agg(F.array(*off).alias("off"))
        .select("_source", "source_size", "target", "rate", F.expr("cast(array_position(off, array_min(off)) - 1 as int)").alias("draw"))
    )


def copies(sizes: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``sizes`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each document."""
    return (
        sizes.join(small_side(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", _taken(F.col("draw"), F.col("rate"), seed))
        .drop("_source", "rate", "draw")
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it.

    Null and empty texts have size 0 and add nothing; documents without a source are one
    source. Repeated rows count each; rows without a doc_id are drawn by size alone. Other
    columns are ignored; an empty table gives an empty result.
    """
    sizes = stored(document_sizes(docs))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return copies(sizes, mix_plan(sizes, source_targets(sizes))).select("doc_id", "size", "source_size", "target", taken)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, with the same columns."""
    sizes = stored(document_sizes(docs))
    whole = document_sizes(docs, F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row"))
    taken = copies(whole, mix_plan(sizes, source_targets(sizes))).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
