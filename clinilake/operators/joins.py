"""Join helpers: broadcast only behind a size check, tasks of a bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every task.  A region lookup
# is a few dozen rows; anything past this bound is joined by a shuffle and
# left to Catalyst and adaptive execution.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df``, a curated lookup, for broadcast if it holds at most ``max_rows`` rows.

    Each task counts its own rows, so the check moves one number a task.
    Beyond the bound the DataFrame is returned unhinted: the join then uses
    Spark's own size estimate (``autoBroadcastJoinThreshold``) or a
    sort-merge join, with adaptive skew splitting.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


# Shuffles are cut fine and put together again to tasks of 8 MB, so that more rows give more
# tasks, not larger ones; a key that alone has more than 8 MB is split among tasks.
SMALL_TASKS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
}

# Buckets of one sorted file each, as the warehouse writes them, are merged without sorting them again.
SORTED_BUCKETS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the queries started inside."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
