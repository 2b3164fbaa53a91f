"""Jobs that store tables in a target: landing, refreshes, checks, history, the nightly run.

:class:`TargetRun` runs the steps of one target (``dev`` or ``prod``) over
a :class:`~clinilake.sources.warehouse.Warehouse`.  Every stored table is a
new version published only after Spark has committed it, and a named run
records its finished steps, so a run stopped part way and started again
with the same ``run_id`` skips what is done and finishes with the same
tables as an uninterrupted run.

The module-level ``job(spark, source_dir)`` functions run one step (with
the steps it depends on) in a fresh folder under the session's shared
storage root and return the step's report.
"""

from __future__ import annotations

import uuid
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.functions.metrics import EXCHANGE_RATE_TO_LOCAL
from clinilake.operators import billing, bronze, gold, history, quality, silver
from clinilake.operators.joins import SORTED_BUCKETS, bounded_broadcast, settings
from clinilake.plans.model import ClinicModel
from clinilake.plans.roster_log import RosterLog
from clinilake.plans.silver_views import SILVER_VIEWS
from clinilake.schemas import RAW_TABLES, REGION_LOOKUP, ROSTER_CHANGES
from clinilake.sources.tables import read_export, seed_csv_load, seed_parquet_load
from clinilake.sources.warehouse import (
    RunLog,
    Warehouse,
    bucket_count,
    default_root,
    describe_columns,
    load_row_counts,
    materialize_table,
    materialize_view,
    open_run,
    raw_land,
    source_scan,
)

AS_OF = "2026-01-01"
# Exchange rate tried out in dev before a release.
TRIAL_RATE = Decimal("11.50")
# Calendar days of the roster change feed replayed between two stored history versions.
REPLAY_DAYS_PER_CHUNK = 92
# The step that ends a roster snapshot, and with it a night.
LAST_STEP = "roster_snapshot_2"
RAW_EXPORTS = ("providers", "patient_visits", "insurance_claims")
BRONZE_TABLES = {
    "bronze_providers": ("raw", "providers", bronze.bronze_providers),
    "bronze_patient_visits": ("raw", "patient_visits", bronze.bronze_patient_visits),
    "bronze_insurance_claims": ("raw", "insurance_claims", bronze.bronze_insurance_claims),
    "bronze_region_lookup": ("bronze", "region_lookup", bronze.bronze_region_lookup),
}
BY_VISIT = {"bronze_patient_visits", "bronze_insurance_claims"}
MART_ORDER = {
    "gold_provider_performance": None,
    "gold_provider_revenue": lambda df: gold.order_by_revenue(df, "revenue_realized_in_cedis"),
    "gold_region_revenue": lambda df: gold.order_by_revenue(df, "net_revenue_realized_in_cedis"),
    "gold_region_monthly": gold.order_by_month_region,
}


class TargetRun:
    """The steps of the clinic jobs for one target."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse: Warehouse,
        *,
        as_of: str = AS_OF,
        rate: Decimal = EXCHANGE_RATE_TO_LOCAL,
        run_id: str | None = None,
        seed_path: str | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.wh = warehouse
        self.as_of = as_of
        self.rate = rate
        self.history = RosterLog(warehouse)
        self.log = RunLog(warehouse, run_id) if run_id else None
        self.seed_path = seed_path or f"{self.source_dir}/region_lookup.parquet"

    def _step(self, name: str, fn) -> None:
        if self.log is not None and self.log.is_done(name):
            return
        fn()
        if self.log is not None:
            self.log.mark(name)

    # -- landing ----------------------------------------------------------
    def land_raw(self) -> DataFrame:
        """Replace the target's raw tables with the exports, read with their declared schemas."""
        def run():
            for name in RAW_EXPORTS:
                raw_land(read_export(self.spark, self.source_dir, name), self.wh, name, RAW_TABLES[name])
        self._step("raw_landing", run)
        return load_row_counts([(n, source_scan(self.wh, n)) for n in RAW_EXPORTS], "table_name")

    def load_region_seed(self) -> DataFrame:
        """Load the region lookup with its five-column text schema into the bronze seed table.

        CSV seeds are read in FAILFAST mode, so a malformed row fails the
        load; a Parquet seed must match the schema or the read fails.
        """
        def run():
            load = seed_csv_load if self.seed_path.endswith(".csv") else seed_parquet_load
            seed = load(self.spark, self.seed_path, REGION_LOOKUP)
            self.wh.write(seed, "bronze", "region_lookup")
        self._step("region_seed_load", run)
        return self.wh.read("bronze", "region_lookup")

    # -- bronze, silver, gold --------------------------------------------
    def refresh_bronze(self, tables: tuple[str, ...] = tuple(BRONZE_TABLES)) -> DataFrame:
        """Full refresh of the bronze tables from the raw tables and the seed.

        Claims and visits are stored in the same number of buckets by visit_id, so all that
        joins them later needs no shuffle for it.
        """
        buckets = bucket_count(max(self.wh.read("raw", src).count() for src in ("patient_visits", "insurance_claims"))) if BY_VISIT & set(tables) else 0
        for name in tables:
            schema, src, op = BRONZE_TABLES[name]
            materialize_table(
                op(self.wh.read(schema, src)), self.wh, name, "bronze", bucket_by=("visit_id", buckets) if name in BY_VISIT else None
            )
        return load_row_counts([(n, self.wh.read("bronze", n)) for n in tables], "model")

    def _stored_once(self, name: str, sources: list[tuple[str, str]], build, buckets: int | None = None) -> DataFrame:
        """The working table ``name``, built anew only if one of its sources has been written since."""
        entries = self.wh.entries()
        stored = entries.get(("work", name))
        if stored is None or stored.written_at < max(entries[source].written_at for source in sources):
            with settings(self.spark, SORTED_BUCKETS):
                self.wh.write(build(*(self.wh.read(*source) for source in sources)), "work", name, bucket_by=("visit_id", buckets) if buckets else None)
        return self.wh.read("work", name)

    def claims_with_visits(self) -> DataFrame:
        """Claims joined with their visits, stored once for each state of the bronze tables, in the buckets of the claims."""
        sources = [("bronze", "bronze_insurance_claims"), ("bronze", "bronze_patient_visits")]
        return self._stored_once("claims_with_visits", sources, silver.claims_with_visits, self.wh.entries()[sources[0]].buckets)

    def claim_totals(self, joined: DataFrame | None = None) -> DataFrame:
        """What the marts need of the claims, summed up and stored once for all of them.

        ``joined`` are the rows of :meth:`claims_with_visits`, if they are stored: claims and visits are then not joined again.
        """
        def build(claims, visits, providers, regions):
            rows = silver.claims_with_visits(claims, visits) if joined is None else joined
            return silver.claim_totals(rows, silver.silver_providers(providers, bounded_broadcast(regions)), regions)

        sources = ("bronze_insurance_claims", "bronze_patient_visits", "bronze_providers", "bronze_region_lookup")
        return self._stored_once("claim_totals", [("bronze", name) for name in sources], build)

    def model(self, claims_with_visits: DataFrame | None = None, claim_totals: DataFrame | None = None) -> ClinicModel:
        return ClinicModel(
            self.wh.read("bronze", "bronze_providers"),
            self.wh.read("bronze", "bronze_patient_visits"),
            self.wh.read("bronze", "bronze_insurance_claims"),
            self.wh.read("bronze", "bronze_region_lookup"),
            self.rate,
            claims_with_visits,
            claim_totals,
        )

    def publish_silver(self) -> DataFrame:
        """Publish the five silver relations as views of the target's database; later bronze refreshes show through them."""
        names = {name: self.wh.view_name("silver", name) for name in SILVER_VIEWS}
        names |= {name: self.wh.view_name("bronze", name) for name in BRONZE_TABLES}
        views = [(name, self.spark.table(materialize_view(text.format(**names), self.wh, name))) for name, text in SILVER_VIEWS.items()]
        return load_row_counts(views, "view_name")

    def refresh_gold(self, database: str | None = None, checks_follow: bool = True) -> DataFrame:
        """Build and store the four gold marts, in ``database`` if one is named; all but the first are stored sorted.

        If ``checks_follow``, the join of claims and visits that they read is stored, and the marts start from it too.
        """
        def run():
            joined = self.claims_with_visits() if checks_follow else None
            model = self.model(claim_totals=self.claim_totals(joined))
            for name, df in model.gold_marts().items():
                materialize_table(df, self.wh, name, "gold", database)
        self._step("gold_refresh", run)
        place = Warehouse(self.spark, self.wh.root, self.wh.target, database) if database else self.wh
        return load_row_counts([(n, place.read("gold", n)) for n in MART_ORDER], "mart")

    def mart(self, name: str) -> DataFrame:
        stored = self.wh.read("gold", name)
        order = MART_ORDER[name]
        return order(stored) if order else stored

    # -- checks -----------------------------------------------------------
    def relations(self) -> dict[str, DataFrame]:
        model = self.model(self.claims_with_visits())
        rel = {name: self.wh.read("bronze", name) for name in BRONZE_TABLES}
        rel.update(model.silver_relations())
        rel.update({name: self.wh.read("gold", name) for name in MART_ORDER})
        # The snapshot checks look at the first snapshot of the current roster.
        roster = history.backfill_updated_at(rel["bronze_providers"])
        rel["provider_roster"] = history.scd2_initial(history.split_snapshot_source(roster)[0])
        return rel

    def check_quality(self, fail_on_error: bool = False) -> DataFrame:
        """Evaluate the declared checks, store the report, and mark the run failed on errors.

        The marts written before stay in place whatever the outcome.
        """
        def run():
            report = quality.quality_report(self.relations(), as_of=self.as_of)
            stored = self.wh.write(report, "audit", "quality_report")
            failed = stored.where(F.col("status") == "fail").count()
            if self.log is not None:
                self.log.mark("run_failed" if failed else "run_passed")
        self._step("quality_report", run)
        report = self.wh.read("audit", "quality_report")
        if fail_on_error:
            quality.raise_on_errors(report.where(F.col("status") == "fail").collect())
        return report

    # -- roster history -----------------------------------------------------
    def backfill_raw_providers(self) -> DataFrame:
        raw = self.wh.read("raw", "providers")
        if "updated_at" not in raw.columns:
            self.wh.write(history.backfill_updated_at(raw), "raw", "providers")
        return self.wh.read("raw", "providers")

    def snapshot_initial(self) -> DataFrame:
        """First history from the bronze roster; NULL and repeated keys go to quarantine."""
        clean, quarantined = history.split_snapshot_source(self.wh.read("bronze", "bronze_providers"))
        self.wh.write(quarantined, "quarantine", "provider_roster_source")
        return self.history.start(clean)

    def apply_changes_to_raw(self, changes: DataFrame) -> DataFrame:
        return self.wh.write(
            history.apply_roster_changes(self.wh.read("raw", "providers"), changes), "raw", "providers"
        )

    def snapshot_merge(self) -> DataFrame:
        """Next snapshot of the bronze roster, appended to the history."""
        clean, quarantined = history.split_snapshot_source(self.wh.read("bronze", "bronze_providers"))
        self.wh.write(quarantined, "quarantine", "provider_roster_source")
        return self.history.merge(clean)

    def snapshot(self) -> DataFrame:
        """The first snapshot if the target has no history yet, else the next one on top of it."""
        return self.snapshot_merge() if self.history.exists() else self.snapshot_initial()

    def snapshot_roster(self, changes: DataFrame | None = None) -> DataFrame:
        """Backfill, bronze refresh, snapshot, apply the feed, bronze refresh, snapshot; earlier history is kept."""
        if changes is None:
            changes = read_export(self.spark, self.source_dir, "roster_changes")
        if not self.wh.exists("raw", "providers"):
            self.wh.write(read_export(self.spark, self.source_dir, "providers"), "raw", "providers")
        self._step("roster_backfill", self.backfill_raw_providers)
        self._step("roster_bronze_1", lambda: self.refresh_bronze(("bronze_providers",)))
        self._step("roster_snapshot_1", self.snapshot)
        self._step("roster_apply_changes", lambda: self.apply_changes_to_raw(changes))
        self._step("roster_bronze_2", lambda: self.refresh_bronze(("bronze_providers",)))
        self._step(LAST_STEP, self.snapshot_merge)
        return self.history.read()

    def replay_roster_history(self, changes: DataFrame | None = None, days_per_chunk: int = REPLAY_DAYS_PER_CHUNK) -> DataFrame:
        """Rebuild the roster history by replaying the change feed in chunks of calendar days.

        After each chunk the history and the roster state are stored and the
        chunk's last day is recorded, so a stopped replay resumes after the
        last finished day; replaying a finished chunk again changes nothing.
        """
        if changes is None:
            changes = read_export(self.spark, self.source_dir, "roster_changes")
        if self.log is None:
            self.log = RunLog(self.wh, "replay")
        if not self.log.is_done("replay_start"):
            roster = history.backfill_updated_at(read_export(self.spark, self.source_dir, "providers"))
            clean, quarantined = history.split_snapshot_source(roster)
            self.wh.write(quarantined, "quarantine", "provider_roster_source")
            self.history.start(clean)
            self.wh.write(clean, "work", "replay_roster_state")
            self.log.mark("replay_start")
        day = F.to_date("updated_at")
        # One row per calendar day of the feed: a list bounded by the calendar.
        days = sorted(r.d for r in changes.where(F.col("updated_at").isNotNull()).select(day.alias("d")).distinct().collect())
        finished = [step.split(":", 1)[1] for step in self.log.done() if step.startswith("replay_through:")]
        last_done = max(finished) if finished else ""
        pending = [d for d in days if d.isoformat() > last_done]
        for i in range(0, len(pending), max(1, days_per_chunk)):
            chunk = pending[i:i + days_per_chunk]
            versions, new_state = history.replay_changes(
                self.history.read(),
                self.wh.read("work", "replay_roster_state"),
                changes.where(day.between(chunk[0], chunk[-1])),
            )
            self.history.extend(versions)
            self.wh.write(new_state, "work", "replay_roster_state")
            self.log.mark(f"replay_through:{chunk[-1].isoformat()}")
        return self.history.read()

    def follow_deliveries(self, changes: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Carry the roster history on by one run for each delivery of changes that is new to this target.

        A run adds the new changes to those in force, so a late one never replaces a later value,
        applies these to the roster and merges it into the stored history.  Finished deliveries
        are recorded; repeating one that was stored but not recorded changes nothing.  The
        quarantine holds the rows that the latest run refused.
        """
        log = self.log or RunLog(self.wh, "deliveries")
        roster = history.backfill_updated_at(read_export(self.spark, self.source_dir, "providers"))
        if not self.history.exists():
            self.history.start(history.split_snapshot_source(roster)[0])
        # One row per file of the feed.
        files = sorted(r.delivered_at for r in deliveries.select("delivered_at").distinct().collect())
        pending = [at for at in files if not log.is_done(f"delivery:{at.isoformat()}")]
        delivered = changes.join(deliveries, "change_seq")
        for at in pending:
            known = delivered.where(F.col("delivered_at") == F.lit(at).cast("timestamp_ntz")).select(*ROSTER_CHANGES.fieldNames())
            if self.wh.exists("work", "delivered_changes_in_force"):
                known = known.unionByName(self.wh.read("work", "delivered_changes_in_force"))
            in_force = self.wh.write(history.changes_in_force(known), "work", "delivered_changes_in_force")
            clean, refused = history.split_snapshot_source(history.apply_roster_changes(roster, in_force))
            if at == pending[-1]:
                self.wh.write(refused, "quarantine", "provider_roster_source")
            self.history.merge(clean)
            log.mark(f"delivery:{at.isoformat()}")
        return self.history.read()

    # -- the whole night ------------------------------------------------------
    def nightly(self, fail_on_error: bool = False) -> DataFrame:
        """Land, seed, bronze, silver, gold, checks, roster history; returns the check report."""
        self.land_raw()
        self.load_region_seed()
        self._step("bronze_refresh", self.refresh_bronze)
        self.publish_silver()
        self.refresh_gold()
        report = self.check_quality(fail_on_error=False)
        self.snapshot_roster()
        if fail_on_error:
            quality.raise_on_errors(report.where(F.col("status") == "fail").collect())
        return report


def target_run(
    spark: SparkSession, source_dir: str, purpose: str, root: str | None = None, target: str = "dev", **kw
) -> TargetRun:
    """A run on ``target`` in the folder ``root``, by default a new one under the session's shared storage root."""
    root = root or f"{default_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    return TargetRun(spark, source_dir, Warehouse(spark, root, target), **kw)


# -- jobs -----------------------------------------------------------------------
def raw_landing(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    return target_run(spark, source_dir, "raw_landing", **where).land_raw()


def region_seed_load(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    return target_run(spark, source_dir, "region_seed_load", **where).load_region_seed()


def _landed(spark: SparkSession, source_dir: str, purpose: str, **where: str) -> TargetRun:
    run = target_run(spark, source_dir, purpose, **where)
    run.land_raw()
    run.load_region_seed()
    return run


def bronze_refresh(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    return _landed(spark, source_dir, "bronze_refresh", **where).refresh_bronze()


def silver_publish(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    return _refreshed(spark, source_dir, "silver_publish", **where).publish_silver()


def _refreshed(spark: SparkSession, source_dir: str, purpose: str, **where: str) -> TargetRun:
    run = _landed(spark, source_dir, purpose, **where)
    run.refresh_bronze()
    return run


def gold_refresh(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    return _refreshed(spark, source_dir, "gold_refresh", **where).refresh_gold(checks_follow=False)


def quality_report(spark: SparkSession, source_dir: str, run_id: str | None = None, **where: str) -> DataFrame:
    """The report of all declared checks; the run's log says whether an error check failed it."""
    run = _refreshed(spark, source_dir, "quality_report", run_id=run_id or f"checks-{uuid.uuid4().hex}", **where)
    run.refresh_gold()
    return run.check_quality()


def _next_run(spark: SparkSession, source_dir: str, purpose: str, name: str, run_id: str | None, **where: str) -> TargetRun:
    """The run ``run_id``; without one, the unfinished run called ``name``, or else a new one."""
    run = target_run(spark, source_dir, purpose, **where)
    run.log = RunLog(run.wh, run_id or open_run(run.wh, name, LAST_STEP))
    return run


def nightly_full_run(spark: SparkSession, source_dir: str, run_id: str | None = None, **where: str) -> DataFrame:
    return _next_run(spark, source_dir, "nightly", "nightly", run_id, **where).nightly()


def roster_snapshot_run(spark: SparkSession, source_dir: str, run_id: str | None = None, **where: str) -> DataFrame:
    return _next_run(spark, source_dir, "roster_snapshot_run", "roster", run_id, **where).snapshot_roster()


def backfill_updated_at(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "backfill_updated_at", **where)
    run.land_raw()
    return run.backfill_raw_providers()


def apply_roster_changes(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "apply_roster_changes", **where)
    run.land_raw()
    run.backfill_raw_providers()
    changes = read_export(spark, source_dir, "roster_changes")
    return run.apply_changes_to_raw(changes)


def roster_snapshot_initial(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "roster_snapshot_initial", **where)
    run.land_raw()
    run.backfill_raw_providers()
    run.refresh_bronze(("bronze_providers",))
    return run.snapshot_initial()


def roster_snapshot_merge(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "roster_snapshot_merge", **where)
    return run.snapshot_roster()


def roster_change_intake(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "roster_change_intake", **where)
    changes = read_export(spark, source_dir, "roster_changes")
    providers = read_export(spark, source_dir, "providers")
    classified = history.classify_changes(changes, providers)
    stored = run.wh.write(classified, "quarantine", "roster_changes_classified")
    run.wh.write(stored.where(F.col("accepted")).select(*ROSTER_CHANGES.fieldNames()), "raw", "roster_changes")
    run.wh.write(stored.where(~F.col("accepted")), "quarantine", "roster_changes")
    return stored


def roster_change_replay(spark: SparkSession, source_dir: str, run_id: str = "replay", **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "roster_change_replay", run_id=run_id, **where)
    return run.replay_roster_history()


def roster_history_across_runs(spark: SparkSession, source_dir: str, run_id: str = "deliveries", **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "roster_history_across_runs", run_id=run_id, **where)
    return run.follow_deliveries(*(read_export(spark, source_dir, name) for name in ("roster_changes", "roster_deliveries")))


def dev_prod_revenue_comparison(
    spark: SparkSession, source_dir: str, root: str | None = None, rate: Decimal = EXCHANGE_RATE_TO_LOCAL, trial_rate: Decimal = TRIAL_RATE
) -> DataFrame:
    """The region revenue mart stored in prod with the current rate and in dev with a trial rate, side by side."""
    root = root or f"{default_root(spark)}/rates-{uuid.uuid4().hex[:12]}"
    prod, dev = (
        _stored_mart(spark, source_dir, "gold_region_revenue", root=root, target=target, rate=r)
        for target, r in (("prod", rate), ("dev", trial_rate))
    )
    return billing.compare_region_revenue(prod, dev)


def reporting_database_build(spark: SparkSession, source_dir: str, root: str | None = None, database: str = "reporting") -> DataFrame:
    """All models of prod, its gold marts in a database of their own; one row per model says where it went."""
    run = _landed(spark, source_dir, "reporting_database_build", root=root, target="prod")
    own = run.wh.target
    built = [
        (run.refresh_bronze(), own, "bronze", "table"),
        (run.publish_silver(), own, "silver", "view"),
        (run.refresh_gold(database, checks_follow=False), database, "gold", "table"),
    ]
    parts = [
        counts.select(
            F.col(counts.columns[0]).alias("model"), F.lit(place).alias("database_name"),
            F.lit(schema).alias("schema_name"), F.lit(kind).alias("kind"), "row_count",
        )
        for counts, place, schema, kind in built
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def warehouse_catalog(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """What analysts find by name in prod once it is built: a row per column of every model.

    The models are read by a session of their own, which knows no more than where the tables lie.
    """
    run = _refreshed(spark, source_dir, "warehouse_catalog", root=root, target="prod")
    run.publish_silver()
    run.refresh_gold(checks_follow=False)
    found = Warehouse(spark.newSession(), run.wh.root, "prod").open()
    listed = [describe_columns(found, schema, name) for schema, name in found.entries() if schema in ("bronze", "silver", "gold") and name.startswith(schema)]
    found.write(reduce(DataFrame.unionByName, listed), "audit", "catalog")
    return Warehouse(spark, run.wh.root, "prod").read("audit", "catalog")


def gold_provider_performance(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "gold_provider_performance", **where)


def gold_provider_revenue(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "gold_provider_revenue", **where)


def gold_region_revenue(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "gold_region_revenue", **where)


def gold_region_monthly(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    return _stored_mart(spark, source_dir, "gold_region_monthly", **where)


def _stored_mart(spark: SparkSession, source_dir: str, name: str, **where: str) -> DataFrame:
    """Compute one mart from the exports, store it in a target's gold schema, return it sorted."""
    run = target_run(spark, source_dir, name, **where)
    model = ClinicModel(
        read_export(spark, source_dir, "providers"),
        read_export(spark, source_dir, "patient_visits"),
        read_export(spark, source_dir, "insurance_claims"),
        read_export(spark, source_dir, "region_lookup"),
        run.rate,
    )
    run.wh.write(model.gold_marts()[name], "gold", name)
    return run.mart(name)
