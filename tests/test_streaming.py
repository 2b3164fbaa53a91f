"""Streaming jobs: exactly-once landing across restarts, live marts equal their batch versions."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from clinilake.operators import history
from clinilake.operators.joins import SMALL_TASKS
from clinilake.plans.model import ClinicModel
from clinilake.schemas import INSURANCE_CLAIMS, PATIENT_VISITS, ROSTER_CHANGES
from clinilake.sources.tables import ClinicSources
from clinilake.sources.warehouse import Warehouse
from clinilake.streaming import landing
from clinilake.streaming.incremental import RegionMonthlyMerger, merge_daily_batches
from clinilake.streaming.marts import ClaimChecksStream, RosterSnapshotStream, provider_visit_counts_stream, region_monthly_stream, settings
from clinilake.streaming.sources import read_stream
from tests.test_plans import plan_text


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per write, so a stream sees them one by one."""
    keyed = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    for i in range(parts):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return ClinicSources.load(spark, odd_dir)


def test_landing_is_exactly_once_across_restarts(spark, odd, tmp_path):
    incoming = str(tmp_path / "incoming")
    claims = odd.insurance_claims
    parts = _split_into_files(claims, str(tmp_path / "staged"), 3)
    os.makedirs(incoming)
    table, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    for i, p in enumerate(parts):
        # Deliver one more file, then run the query again from its checkpoint.
        spark.read.parquet(p).coalesce(1).write.parquet(f"{incoming}/batch{i}")
        q = landing.land_stream(read_stream(spark, f"{incoming}/*", INSURANCE_CLAIMS), table, ckpt)
        q.awaitTermination()
    assert _bag(spark.read.parquet(table)) == _bag(claims)


def test_visit_intake_splits_the_input_bag(spark, odd, tmp_path):
    visits = odd.patient_visits
    staged = _split_into_files(visits, str(tmp_path / "v"), 2)
    stream = read_stream(spark, f"{tmp_path}/v/*", PATIENT_VISITS, max_files_per_trigger=1)
    acc, quar = str(tmp_path / "acc"), str(tmp_path / "quar")
    for q in landing.intake_visits_stream(stream, acc, quar, str(tmp_path / "ck"), "2026-01-01"):
        q.awaitTermination()
    assert len(staged) == 2
    accepted = spark.read.parquet(acc)
    rejected = spark.read.parquet(quar)
    assert _bag(accepted.unionByName(rejected.drop("reason"))) == _bag(visits)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert accepted.where(F.col("visit_id").isNull() | (F.col("visit_date").cast("date") > "2026-01-01")).count() == 0


def test_region_monthly_stream_equals_batch_mart(spark, odd, tmp_path):
    model = ClinicModel.from_sources(odd)
    # Claims arrive in two files; the second holds late claims for old months.
    late = F.col("claim_date") < "2025-01-01"
    claims = odd.insurance_claims
    claims.where(~late | F.col("claim_date").isNull()).write.parquet(f"{tmp_path}/in/a")
    claims.where(late).write.parquet(f"{tmp_path}/in/b")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    merger = RegionMonthlyMerger(wh, model.silver_patient_visits)
    stream = read_stream(spark, f"{tmp_path}/in/*", INSURANCE_CLAIMS, max_files_per_trigger=1)
    region_monthly_stream(stream, merger, str(tmp_path / "ck")).awaitTermination()
    assert _bag(merger.current()) == _bag(model.gold_region_monthly)


def test_daily_merges_equal_batch_mart_and_rerun_is_a_no_op(spark, odd, tmp_path):
    model = ClinicModel.from_sources(odd)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    merger = RegionMonthlyMerger(wh, model.silver_patient_visits)
    out = merge_daily_batches(merger, odd.insurance_claims)
    expected = _bag(model.gold_region_monthly)
    assert _bag(out) == expected
    path = wh.current_path("gold", "gold_region_monthly")
    again = merge_daily_batches(merger, odd.insurance_claims)
    assert wh.current_path("gold", "gold_region_monthly") == path
    assert _bag(again) == expected


def test_late_corrected_and_withdrawn_claims_enter_merged_dates(spark, odd, tmp_path):
    model = ClinicModel.from_sources(odd)
    merger = RegionMonthlyMerger(Warehouse(spark, str(tmp_path / "wh")), model.silver_patient_visits)
    claims = odd.insurance_claims
    late = F.coalesce(F.xxhash64("claim_id") % 3 == 0, F.lit(False))
    withdrawn = claims.limit(3).withColumn("claim_date", F.lit("2031-01-01"))
    first = claims.where(~late).withColumn("paid_amount", F.col("paid_amount") + 1).unionByName(withdrawn)
    merge_daily_batches(merger, first, whole=True)
    again = RegionMonthlyMerger(Warehouse(spark, str(tmp_path / "wh")), model.silver_patient_visits)
    assert _bag(merge_daily_batches(again, claims, whole=True)) == _bag(model.gold_region_monthly)


def test_visit_counts_stream_equals_batch(spark, odd, tmp_path):
    model = ClinicModel.from_sources(odd)
    _split_into_files(odd.patient_visits, str(tmp_path / "v"), 2)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    stream = read_stream(spark, f"{tmp_path}/v/*", PATIENT_VISITS, max_files_per_trigger=1)
    provider_visit_counts_stream(stream, model.silver_providers, wh, str(tmp_path / "ck")).awaitTermination()
    assert _bag(wh.read("gold", "provider_visit_counts")) == _bag(model.provider_visit_counts)


def test_claim_checks_stream_equals_batch_checks(spark, odd, tmp_path):
    from clinilake.operators import quality

    claims = odd.insurance_claims
    _split_into_files(claims, str(tmp_path / "c"), 3)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    checks = ClaimChecksStream(wh, "2026-01-01")
    stream = read_stream(spark, f"{tmp_path}/c/*", INSURANCE_CLAIMS, max_files_per_trigger=1)
    for q in checks.start(stream, str(tmp_path / "ck")):
        q.awaitTermination()
    got = {(r.column_name, r.check_name): r.failures for r in checks.store_report().collect()}
    rules = [r for r in quality.DECLARED_RULES if r.model == "bronze_insurance_claims"]
    batch = quality.evaluate_rules({"bronze_insurance_claims": claims}, rules, as_of="2026-01-01")
    assert got == {(r.column_name, r.check_name): r.failures for r in batch.collect()}
    alerts = wh.read("audit", "claim_alerts").collect()
    assert {r.check_name for r in alerts} <= {"unique", "not_null", "non_negative", "not_future_date"}


def test_claim_alerts_appear_while_the_stream_runs_and_ids_survive_a_restart(spark, tmp_path):
    # Made-up claims: the second delivery repeats an id of the first.
    def deliver(name, ids):
        rows = [(i, "V1", "Aetna", 10.0, 10.0, 10.0, 0.0, "Paid", "2025-01-01") for i in ids]
        spark.createDataFrame(rows, INSURANCE_CLAIMS).coalesce(1).write.parquet(f"{tmp_path}/c/{name}")

    deliver("first", ["C1", "C2", None])
    checks = ClaimChecksStream(Warehouse(spark, str(tmp_path / "wh")), "2026-01-01")
    stream = read_stream(spark, f"{tmp_path}/c/*", INSURANCE_CLAIMS)
    rows, ids = checks.start(stream, str(tmp_path / "ck"), available_now=False)
    try:
        limit = time.time() + 90
        while not (rows.recentProgress and ids.recentProgress and checks.alerts().count()) and time.time() < limit:
            time.sleep(1)
        assert rows.isActive and [tuple(r)[:3] for r in checks.alerts().collect()] == [("claim_id", "not_null", 1)]
        assert any("rocksdb" in metric for metric in ids.recentProgress[0]["stateOperators"][0]["customMetrics"])
    finally:
        rows.stop()
        ids.stop()
    deliver("second", ["C2", "C3"])
    for query in checks.start(stream, str(tmp_path / "ck")):
        query.awaitTermination()
    assert {r.check_name: r.failures for r in checks.alerts().collect()} == {"not_null": 1, "unique": 1}


def test_roster_stream_with_one_batch_equals_snapshot_merge(spark, odd, tmp_path):
    changes = odd.roster_changes
    changes.coalesce(1).write.parquet(f"{tmp_path}/rc/all")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    job = RosterSnapshotStream(wh)
    job.initialise(odd.providers)
    stream = read_stream(spark, f"{tmp_path}/rc/*", ROSTER_CHANGES)
    job.start(stream, str(tmp_path / "ck")).awaitTermination()
    roster = history.backfill_updated_at(odd.providers)
    initial = history.scd2_initial(history.split_snapshot_source(roster)[0])
    applied = history.apply_roster_changes(roster, changes)
    expected = history.scd2_merge(initial, history.split_snapshot_source(applied)[0])
    assert _bag(job.history()) == _bag(expected)


def test_a_merge_stopped_before_its_record_is_not_counted_twice(spark, odd, tmp_path, monkeypatch):
    model = ClinicModel.from_sources(odd)
    merger = RegionMonthlyMerger(Warehouse(spark, str(tmp_path / "wh")), model.silver_patient_visits)
    early = odd.insurance_claims.where("claim_date < '2024-09-01'")

    def stop(*steps):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(merger.log, "mark", stop)
        merge_daily_batches(merger, early)
    again = RegionMonthlyMerger(Warehouse(spark, str(tmp_path / "wh")), model.silver_patient_visits)
    assert _bag(merge_daily_batches(again, odd.insurance_claims)) == _bag(model.gold_region_monthly)


def test_roster_stream_gives_one_roster_whatever_the_batches(spark, odd, tmp_path):
    changes = odd.roster_changes
    rosters = []
    for name, parts in (("whole", [changes]), ("late", [changes.where("change_seq % 3 = 1"), changes.where("change_seq % 3 = 0"), changes.where("change_seq % 3 = 2")])):
        job = RosterSnapshotStream(Warehouse(spark, str(tmp_path / name)))
        job.initialise(odd.providers)
        for number, part in enumerate(parts):
            job.apply_batch(part, number)
        rosters.append(_bag(job.wh.read("raw", "providers")))
    assert rosters[0] == rosters[1]


def test_groups_to_recompute_are_sent_to_the_claims(spark, tmp_path):
    claims = spark.range(1000).select(F.concat(F.lit("R"), F.col("id") % 3).alias("region_id"), F.col("id").alias("claim_id"))
    merger = RegionMonthlyMerger(Warehouse(spark, str(tmp_path / "wh")), claims)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        few = merger._few(claims.select("region_id").distinct())
        rows = claims.join(few, claims.region_id.eqNullSafe(few.region_id), "left_semi")
        plan = plan_text(rows, "simple")
        assert rows.count() == 1000
    # A shuffle by group would give one task all claims of the largest region.
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_more_claims_give_a_merge_more_tasks(spark, tmp_path, monkeypatch):
    visit = F.concat(F.lit("V"), F.col("id")).alias("visit_id")
    names = ("provider_id", "provider_name", "specialty", "region_id", "region_name", "network_tier")
    visits = spark.range(20000).select(visit, *[F.lit("A").alias(name) for name in names], F.lit("2025-01-05").alias("visit_date"))
    amounts = [F.lit(1.0).alias(f"{name}_amount") for name in ("billed", "allowed", "paid", "discount")]
    claims = spark.range(20000).select(
        F.concat(F.lit("C"), F.col("id")).alias("claim_id"), visit, F.lit("Aetna").alias("payer_name"), *amounts,
        F.lit("Paid").alias("claim_status"), F.lit("2025-01-06").alias("claim_date"),
    )
    merger = RegionMonthlyMerger(Warehouse(spark, str(tmp_path / "wh")), visits)
    for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        monkeypatch.setitem(SMALL_TASKS, f"spark.sql.adaptive.{name}", "16k")
    with settings(spark, {"spark.sql.shuffle.partitions": "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert merger.merge(claims, ["one"]).collect()[0].claim_count == 20000
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    # Each task that joins claims stores one file.
    assert len(spark.read.parquet(merger.claims_path).inputFiles()) > 4
