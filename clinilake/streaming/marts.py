"""Live marts, running checks and roster history over streams.

Each job is a streaming query whose micro-batches update stored tables in
a :class:`~clinilake.sources.warehouse.Warehouse`.  State that Spark keeps
(streaming aggregations) lives in the query checkpoint; state this module
keeps is written per batch id, so a replayed batch overwrites its own
output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clinilake.operators import gold, history, quality
from clinilake.operators.joins import settings
from clinilake.plans.roster_log import RosterLog
from clinilake.schemas import CLAIM_STATUSES, PAYER_NAMES, ROSTER_CHANGES, ROSTER_COLUMNS
from clinilake.sources.warehouse import RunLog, Warehouse
from clinilake.streaming.incremental import RegionMonthlyMerger


def _start(stream: DataFrame, checkpoint: str, fn, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# State kept outside the executors' heap; a checkpoint holds the changes of its batch.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# -- provider visit counts ------------------------------------------------------
def provider_visit_counts_stream(
    visits: DataFrame, providers_enriched: DataFrame, wh: Warehouse, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Running visit counts per provider over streamed visits.

    The stream is enriched by a stream-static left join with the provider
    roster and aggregated by Spark's stateful streaming aggregation; every micro-batch stores the complete
    result (one row per provider) as a new version of
    ``gold.provider_visit_counts``.
    """
    p = providers_enriched.select("provider_id").alias("p")
    v = visits.alias("v")
    enriched = v.join(p, F.col("v.provider_id") == F.col("p.provider_id"), "left").select(
        F.col("v.provider_id").alias("provider_id"), F.col("v.visit_status").alias("visit_status")
    )
    counts = gold.provider_visit_counts(enriched)

    def store(batch: DataFrame, batch_id: int) -> None:
        wh.write(batch, "gold", "provider_visit_counts")

    return _start(counts, checkpoint, store, mode="complete", available_now=available_now)


# -- regional monthly mart --------------------------------------------------------
def region_monthly_stream(
    claims: DataFrame, merger: RegionMonthlyMerger, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep ``gold_region_monthly`` current as claims stream in, late claims included."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merger.merge(batch, [f"stream-{batch_id}"])

    return _start(claims, checkpoint, merge, available_now=available_now)


# -- running claim checks -------------------------------------------------------------
CLAIM_ROW_CHECKS = [
    ("claim_id", "not_null", "error"),
    ("visit_id", "not_null", "error"),
    ("billed_amount", "not_null", "error"),
    ("billed_amount", "non_negative", "error"),
    ("allowed_amount", "non_negative", "error"),
    ("paid_amount", "non_negative", "error"),
    ("discount_amount", "non_negative", "error"),
    ("claim_date", "not_future_date", "error"),
]
CLAIM_VALUE_CHECKS = [
    ("payer_name", PAYER_NAMES),
    ("claim_status", CLAIM_STATUSES),
]


class ClaimChecksStream:
    """The checks declared on bronze claims, kept as running counts over a stream.

    Row-level checks store one count row per micro-batch; accepted-value
    checks store each batch's distinct offending values; uniqueness uses a
    streaming count per claim_id and records every id seen on two or more
    rows; the counts lie in RocksDB on the executors' disks, and checkpoints
    hold only what a batch changes.  :meth:`report` adds them up.  A batch in
    which an error check fails raises an alert at once; see :meth:`alerts`.
    """

    def __init__(self, wh: Warehouse, as_of: dt.date | str) -> None:
        self.wh = wh
        self.spark = wh.spark
        self.as_of = as_of
        self.rows_path = f"{wh.base}/work/claim_checks/row_counts"
        self.values_path = f"{wh.base}/work/claim_checks/bad_values"
        self.dups_path = f"{wh.base}/work/claim_checks/duplicate_ids"
        self.alerts_path = f"{wh.base}/work/claim_checks/alerts"

    def _store(self, rows: DataFrame, path: str, batch_id: int, *by: str) -> None:
        """Store a batch's rows in a partition of its own, which a repeated batch replaces."""
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast(T.LongType()))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by, "batch_id").parquet(path))

    def _row_batch(self, batch: DataFrame, batch_id: int) -> None:
        rules = [quality.Rule("bronze_insurance_claims", c, chk, sev) for c, chk, sev in CLAIM_ROW_CHECKS]
        counts = batch.agg(*[F.count_if(quality.row_violation(r, self.as_of)).alias(f"_c{i}")
                             for i, r in enumerate(rules)])
        args = [F.lit(len(rules))]
        for i, (c, chk, _) in enumerate(CLAIM_ROW_CHECKS):
            args += [F.lit(c), F.lit(chk), F.col(f"_c{i}")]
        # One row per check, computed once for the counts and the alerts.
        rows = counts.select(F.stack(*args).alias("column_name", "check_name", "failures"))
        rows = batch.sparkSession.createDataFrame(rows.collect(), rows.schema)
        self._store(rows, self.rows_path, batch_id)
        self._store(rows.where("failures > 0").withColumn("check_kind", F.lit("rows")), self.alerts_path, batch_id, "check_kind")
        bad = None
        for column, values in CLAIM_VALUE_CHECKS:
            c = F.col(column)
            part = batch.where(c.isNotNull() & ~c.isin(*values)).select(
                F.lit(column).alias("column_name"), c.alias("value")
            ).distinct()
            bad = part if bad is None else bad.unionByName(part)
        self._store(bad, self.values_path, batch_id)

    def _dup_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._store(batch.where(F.col("count") >= 2).select("claim_id"), self.dups_path, batch_id)
        stored = self.spark.read.schema("claim_id string, batch_id long").parquet(self.dups_path).where(F.col("batch_id") == batch_id)
        repeated = stored.agg(F.count("*").alias("failures")).where("failures > 0")
        alert = repeated.select(F.lit("claim_id").alias("column_name"), F.lit("unique").alias("check_name"), "failures", F.lit("ids").alias("check_kind"))
        self._store(alert, self.alerts_path, batch_id, "check_kind")

    def alerts(self) -> DataFrame:
        """The error checks that failed so far, by micro-batch; it can be read while the stream runs."""
        return self.spark.read.schema(
            "column_name string, check_name string, failures long, check_kind string, batch_id long"
        ).parquet(self.alerts_path)

    def start(self, claims: DataFrame, checkpoint_root: str, *, available_now: bool = True) -> list[StreamingQuery]:
        per_id = claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id").count()
        rows = _start(claims, f"{checkpoint_root}/rows", self._row_batch, available_now=available_now)
        with settings(self.spark, ROCKSDB_STATE):
            return [rows, _start(per_id, f"{checkpoint_root}/ids", self._dup_batch, mode="update", available_now=available_now)]

    def report(self) -> DataFrame:
        """Eleven rows (column_name, check_name, severity, failures) and the alert state."""
        rows = self.spark.read.schema(
            "column_name string, check_name string, failures long, batch_id long"
        ).parquet(self.rows_path)
        row_part = rows.groupBy("column_name", "check_name").agg(
            F.sum("failures").cast(T.LongType()).alias("failures")
        ).withColumn("severity", F.lit("error"))
        values = self.spark.read.schema("column_name string, value string, batch_id long").parquet(self.values_path)
        names = self.spark.createDataFrame([(c,) for c, _ in CLAIM_VALUE_CHECKS], "column_name string")
        value_counts = values.groupBy("column_name").agg(F.count_distinct("value").alias("failures"))
        value_part = names.join(value_counts, "column_name", "left").select(
            "column_name", F.lit("accepted_values").alias("check_name"),
            F.coalesce("failures", F.lit(0)).cast(T.LongType()).alias("failures"), F.lit("warn").alias("severity"),
        )
        dups = self.spark.read.schema("claim_id string, batch_id long").parquet(self.dups_path)
        dup_part = dups.agg(F.count_distinct("claim_id").cast(T.LongType()).alias("failures")).select(
            F.lit("claim_id").alias("column_name"), F.lit("unique").alias("check_name"), "failures",
            F.lit("error").alias("severity"),
        )
        out = dup_part.unionByName(row_part.select("column_name", "check_name", "failures", "severity"))
        return out.unionByName(value_part).select("column_name", "check_name", "severity", "failures")

    def store_report(self) -> DataFrame:
        """Store the report and an alert table listing the failing error checks."""
        stored = self.wh.write(self.report(), "audit", "claim_checks")
        self.wh.write(stored.where((F.col("severity") == "error") & (F.col("failures") > 0)), "audit", "claim_alerts")
        return stored


# -- roster history -------------------------------------------------------------------
class RosterSnapshotStream:
    """Apply each micro-batch of roster changes, then snapshot the roster history.

    The changes in force are stored beside the roster, so a change that arrives
    after a later one doesn't undo it, whatever batches they come in.

    The roster and history tables are versioned in the warehouse; a batch
    id is recorded once both are written, so a replayed batch is skipped.
    """

    def __init__(self, wh: Warehouse) -> None:
        self.wh = wh
        self.log = RunLog(wh, "roster-stream")
        self.roster_log = RosterLog(wh)

    def initialise(self, roster: DataFrame) -> None:
        if not self.wh.exists("raw", "providers"):
            self.wh.write(history.backfill_updated_at(roster), "raw", "providers")
        if not self.roster_log.exists():
            clean, quarantined = history.split_snapshot_source(self.wh.read("raw", "providers"))
            self.wh.write(quarantined, "quarantine", "provider_roster_source")
            self.roster_log.start(clean)

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if self.log.is_done(tag):
            return
        known = changes.select(*ROSTER_CHANGES.fieldNames())
        if self.wh.exists("work", "roster_changes_in_force"):
            known = known.unionByName(self.wh.read("work", "roster_changes_in_force"))
        in_force = self.wh.write(history.changes_in_force(known), "work", "roster_changes_in_force")
        roster = self.wh.write(
            history.apply_roster_changes(self.wh.read("raw", "providers"), in_force), "raw", "providers"
        )
        clean, _ = history.split_snapshot_source(roster.select(*ROSTER_COLUMNS))
        self.roster_log.merge(clean)
        self.log.mark(tag)

    def start(self, changes: DataFrame, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
        return _start(changes, checkpoint, self.apply_batch, available_now=available_now)

    def history(self) -> DataFrame:
        return self.roster_log.read()
