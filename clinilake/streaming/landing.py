"""Exactly-once landing of streamed exports into bronze tables.

Both jobs write through Spark's file sink, which commits each micro-batch
in its own metadata log next to the data; together with the source's
checkpoint this makes a stopped and restarted query neither lose nor
repeat rows.  Readers of the landed table go through that log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def land_stream(
    stream: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append every streamed row, unchanged, to the Parquet table at ``table_path``."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def visit_rejection(as_of: dt.date | str) -> Column:
    """Why a visit cannot be landed (NULL when it can): no id, no date, unreadable or future date."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    parsed = F.col("visit_date").try_cast("date")
    return (
        F.when(F.col("visit_id").isNull(), F.lit("missing_visit_id"))
        .when(F.col("visit_date").isNull(), F.lit("missing_visit_date"))
        .when(parsed.isNull(), F.lit("unreadable_visit_date"))
        .when(parsed > F.lit(as_of), F.lit("future_visit_date"))
    )


def intake_visits_stream(
    stream: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    as_of: dt.date | str,
    *,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Land usable visits into bronze and the rest, with a reason, into quarantine.

    Two queries read the same source with their own checkpoints; each row
    goes to exactly one of the two tables.
    """
    reason = visit_rejection(as_of)
    accepted = stream.where(reason.isNull())
    rejected = stream.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return [
        land_stream(accepted, accepted_path, f"{checkpoint_root}/accepted", available_now=available_now),
        land_stream(rejected, quarantine_path, f"{checkpoint_root}/quarantine", available_now=available_now),
    ]
