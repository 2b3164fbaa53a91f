"""Stored runs: target isolation, repeatable results, restart after a stop."""

from __future__ import annotations

import os
import re

import pytest

from clinilake.plans import runs
from clinilake.plans.model import ClinicModel
from clinilake.plans.runs import MART_ORDER, TargetRun
from clinilake.sources.tables import ClinicSources, read_export, seed_csv_load, seed_parquet_load
from clinilake.sources.warehouse import Warehouse, materialize_table
from tests.test_plans import plan_text


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def small_dir(sf0001):
    return sf0001


def _tables(wh: Warehouse) -> dict:
    names = [("raw", n) for n in ("providers", "patient_visits", "insurance_claims")]
    names += [("bronze", n) for n in ("bronze_providers", "bronze_patient_visits", "bronze_insurance_claims",
                                      "bronze_region_lookup")]
    names += [("gold", n) for n in MART_ORDER] + [("snapshots", "provider_roster"), ("audit", "quality_report")]
    return {n: _bag(wh.read(*n)) for n in names}


def test_nightly_is_isolated_repeatable_and_restartable(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    dev = Warehouse(spark, root, "dev")
    report = TargetRun(spark, small_dir, dev, run_id="night-1").nightly()
    rows = report.collect()
    assert len(rows) == 67
    assert not os.path.exists(f"{root}/prod")
    first = _tables(dev)

    # A second run on the same inputs gives identical tables.
    again = Warehouse(spark, root, "dev")
    TargetRun(spark, small_dir, again, run_id="night-2").nightly()
    assert _tables(again) == first

    # A run stopped after the gold refresh and restarted finishes with the same tables.
    other = Warehouse(spark, str(tmp_path / "restart"), "prod")
    partial = TargetRun(spark, small_dir, other, run_id="night-3")
    partial.land_raw()
    partial.load_region_seed()
    partial._step("bronze_refresh", partial.refresh_bronze)
    partial.publish_silver()
    partial.refresh_gold()
    resumed = TargetRun(spark, small_dir, Warehouse(spark, str(tmp_path / "restart"), "prod"), run_id="night-3")
    resumed.nightly()
    assert _tables(resumed.wh) == first
    assert resumed.log.is_done("gold_refresh") and resumed.log.is_done("roster_snapshot_2")


def test_error_checks_fail_the_run_but_keep_the_marts(spark, small_dir, tmp_path):
    from clinilake.operators.quality import QualityCheckFailed

    wh = Warehouse(spark, str(tmp_path / "s"), "dev")
    run = TargetRun(spark, small_dir, wh, run_id="strict")
    with pytest.raises(QualityCheckFailed):
        run.nightly(fail_on_error=True)
    assert wh.exists("gold", "gold_region_revenue")
    assert run.log.is_done("run_failed")


def test_landing_reports_rows_and_passes_new_columns_to_bronze(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "s"), "dev")
    run = TargetRun(spark, small_dir, wh)
    counts = {r.table_name: r.row_count for r in run.land_raw().collect()}
    assert counts == {n: spark.read.parquet(f"{small_dir}/{n}.parquet").count()
                      for n in ("providers", "patient_visits", "insurance_claims")}
    run.load_region_seed()
    run.backfill_raw_providers()
    run.refresh_bronze()
    assert "updated_at" in wh.read("bronze", "bronze_providers").columns
    assert wh.read("bronze", "bronze_region_lookup").columns == [
        "region_id", "region_name", "state", "timezone", "network_tier"]


def test_published_views_follow_a_bronze_refresh(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "s"), "dev")
    run = TargetRun(spark, small_dir, wh)
    run.land_raw()
    run.load_region_seed()
    run.refresh_bronze()
    run.publish_silver()
    for name, relation in run.model().silver_relations().items():
        view = spark.table(wh.view_name("silver", name))
        assert view.columns == relation.columns and _bag(view) == _bag(relation)
    denied = wh.read("bronze", "bronze_insurance_claims").where("claim_status = 'Denied'")
    wh.write(denied, "bronze", "bronze_insurance_claims")
    for name in ("silver_claims", "silver_visit_claims"):
        statuses = spark.table(wh.view_name("silver", name)).select("claim_status").distinct()
        assert _bag(statuses) == [("Denied",)]


def test_a_table_can_go_to_another_database(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "s"), "prod")
    materialize_table(spark.range(3), wh, "numbers", "gold", database="finance")
    assert not wh.exists("gold", "numbers")
    assert Warehouse(spark, wh.root, "prod", "finance").read("gold", "numbers").count() == 3


def test_sorted_marts_come_back_sorted(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "s"), "dev")
    run = TargetRun(spark, small_dir, wh)
    run.land_raw()
    run.load_region_seed()
    run.refresh_bronze()
    run.refresh_gold()
    revenue = [r.net_revenue_realized_in_cedis for r in run.mart("gold_region_revenue").collect()]
    present = [v for v in revenue if v is not None]
    assert present == sorted(present, reverse=True) and revenue[:len(present)] == present
    monthly = [(r.revenue_month, r.region_name) for r in run.mart("gold_region_monthly").collect()]
    key = [(m is None, m, n is None, n) for m, n in monthly]
    assert key == sorted(key, key=lambda k: (k[0], k[1] or 0, k[2], k[3] or ""))


def test_seed_csv_fails_on_malformed_rows(spark, tmp_path):
    from clinilake.sources.tables import read_export, seed_csv_load, seed_parquet_load

    good = tmp_path / "good.csv"
    good.write_text("region_id,region_name,state,timezone,network_tier\nR1,North,WA,UTC,tier 2\nR2,South,TX,UTC,\n")
    rows = seed_csv_load(spark, str(good)).collect()
    assert [(r.region_id, r.network_tier) for r in rows] == [("R1", "tier 2"), ("R2", None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("region_id,region_name,state,timezone,network_tier\nR1,North,WA,UTC,Tier 1,extra,cols\n")
    with pytest.raises(Exception):
        seed_csv_load(spark, str(bad)).collect()


def test_replay_resumes_after_the_last_finished_day(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from clinilake.operators import history
    from clinilake.sources.tables import read_export

    changes = read_export(spark, small_dir, "roster_changes")
    roster = history.backfill_updated_at(read_export(spark, small_dir, "providers"))
    expected = _bag(history.replay_roster_changes(history.split_snapshot_source(roster)[0], changes))
    wh = Warehouse(spark, str(tmp_path / "s"), "dev")
    # The first run stops after the days before 2025 have been replayed.
    TargetRun(spark, small_dir, wh, run_id="replay").replay_roster_history(
        changes.where(F.col("updated_at") < "2025-01-01"), days_per_chunk=60)
    resumed = TargetRun(spark, small_dir, Warehouse(spark, str(tmp_path / "s"), "dev"), run_id="replay")
    assert _bag(resumed.replay_roster_history(changes, days_per_chunk=60)) == expected


def test_roster_history_of_earlier_nights_is_kept(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    feed = spark.read.parquet(f"{small_dir}/roster_changes.parquet")
    early = feed.where("updated_at < '2025-01-01'")
    first = TargetRun(spark, small_dir, wh, run_id="night-1").snapshot_roster(early)
    versions = {(r.provider_id, r.dbt_scd_id) for r in first.collect()}
    second = TargetRun(spark, small_dir, wh, run_id="night-2").snapshot_roster(feed)
    later = {(r.provider_id, r.dbt_scd_id) for r in second.collect()}
    assert versions < later
    again = TargetRun(spark, small_dir, wh, run_id="night-3").snapshot_roster(feed)
    assert {(r.provider_id, r.dbt_scd_id) for r in again.collect()} == later


def test_columns_added_to_an_export_are_kept_and_missing_ones_fail(spark, small_dir, tmp_path):
    providers = spark.read.parquet(f"{small_dir}/providers.parquet")
    added = providers.selectExpr("'x' as origin", "*", "timestamp_ntz'2025-05-05 00:00:00' as updated_at")
    added.write.parquet(f"{tmp_path}/a/providers.parquet")
    assert read_export(spark, f"{tmp_path}/a", "providers").columns == added.columns
    providers.drop("specialty").write.parquet(f"{tmp_path}/b/providers.parquet")
    with pytest.raises(ValueError, match="specialty"):
        read_export(spark, f"{tmp_path}/b", "providers")


def test_seed_columns_are_matched_by_name(spark, small_dir, tmp_path):
    seed = spark.read.parquet(f"{small_dir}/region_lookup.parquet")
    seed.select(*reversed(seed.columns)).write.parquet(f"{tmp_path}/reversed.parquet")
    loaded = seed_parquet_load(spark, f"{tmp_path}/reversed.parquet")
    assert _bag(loaded) == _bag(seed.select(*loaded.columns))
    seed.drop("state").write.parquet(f"{tmp_path}/short.parquet")
    with pytest.raises(ValueError, match="columns"):
        seed_parquet_load(spark, f"{tmp_path}/short.parquet")
    seed.select(*reversed(seed.columns)).coalesce(1).write.option("header", "true").csv(f"{tmp_path}/reversed.csv")
    with pytest.raises(Exception, match="(?i)header|schema"):
        seed_csv_load(spark, f"{tmp_path}/reversed.csv").collect()


@pytest.mark.parametrize("job, step", [(runs.nightly_full_run, "nightly"), (runs.roster_snapshot_run, "snapshot_roster")])
def test_a_finished_run_is_followed_by_a_new_one_and_a_stopped_one_resumed(spark, small_dir, tmp_path, monkeypatch, job, step):
    seen = []

    def first_part(run):
        seen.append((run.log.run_id, run.log.is_done("landed")))
        run.log.mark("landed")

    def whole(run):
        first_part(run)
        run.log.mark("roster_snapshot_2")

    for steps in (first_part, whole, first_part, whole, whole):
        monkeypatch.setattr(runs.TargetRun, step, steps)
        job(spark, small_dir, root=str(tmp_path))
    assert [done for _, done in seen] == [False, True, False, True, False]
    assert len({run_id for run_id, _ in seen}) == 3


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    """A prod target with bronze tables, silver views and gold marts, these in a reporting database too."""
    root = str(tmp_path_factory.mktemp("built"))
    runs.reporting_database_build(spark, small_dir, root=root)
    return TargetRun(spark, small_dir, Warehouse(spark, root, "prod"))


def test_marts_join_bucketed_claims_and_visits_without_a_shuffle(spark, built):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for marts, shuffles in ((built.model(), False), (ClinicModel.from_sources(ClinicSources.load(spark, built.source_dir)), True)):
            for name, mart in marts.gold_marts().items():
                by_visit = re.search(r"hashpartitioning\(visit_id#\d+, \d+\)", plan_text(mart, "simple"))
                assert bool(by_visit) == shuffles, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_marts_and_checks_read_one_stored_join_of_the_current_bronze_tables(spark, small_dir, tmp_path):
    run = runs._refreshed(spark, small_dir, "join", root=str(tmp_path))
    run.refresh_gold()
    path = run.wh.current_path("work", "claims_with_visits")
    relations, joined_anew = run.relations(), run.model()
    assert run.wh.current_path("work", "claims_with_visits") == path
    for name in ("silver_claims", "silver_visit_claims"):
        assert "bronze_patient_visits" not in plan_text(relations[name], "simple")
        assert relations[name].dtypes == getattr(joined_anew, name).dtypes
        assert _bag(relations[name]) == _bag(getattr(joined_anew, name))
    run.wh.write(run.wh.read("bronze", "bronze_insurance_claims").limit(5), "bronze", "bronze_insurance_claims")
    assert run.relations()["silver_claims"].select("claim_id").distinct().count() <= 5


def test_claims_meet_their_visits_once_for_marts_and_checks(spark, small_dir, tmp_path, monkeypatch):
    joins, join = [], runs.silver.claims_with_visits
    monkeypatch.setattr(runs.silver, "claims_with_visits", lambda *tables: joins.append(tables) or join(*tables))
    run = runs._refreshed(spark, small_dir, "once", root=str(tmp_path))
    run.refresh_gold()
    run.relations()
    assert len(joins) == 1
    unjoined = run.model().gold_marts()
    for name in MART_ORDER:
        assert _bag(run.wh.read("gold", name)) == _bag(unjoined[name]), name


def test_marts_start_from_one_stored_sum_of_the_claims(built):
    path = built.wh.current_path("work", "claim_totals")
    marts = built.model(claim_totals=built.claim_totals()).gold_marts()
    assert path is not None and built.wh.current_path("work", "claim_totals") == path
    for name, mart in marts.items():
        assert "bronze_insurance_claims" not in plan_text(mart, "simple"), name


def test_another_session_finds_tables_and_views_by_name(spark, built):
    other = spark.newSession()
    for table in ("reporting.gold_region_revenue", "prod.bronze_patient_visits", "prod.silver_claims"):
        for database in ("prod", "reporting"):
            other.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
        assert not other.catalog.tableExists(table)
        Warehouse(other, built.wh.root, "prod").open()
        Warehouse(other, built.wh.root, "prod", "reporting").open()
        assert other.table(table).count() > 0
    # A refresh by the first session shows through the views of the other.
    claims = built.wh.read("bronze", "bronze_insurance_claims")
    built.wh.write(claims.limit(5), "bronze", "bronze_insurance_claims")
    assert other.table("prod.silver_claims").count() >= 5
    assert other.table("prod.silver_visit_claims").select("claim_id").distinct().count() <= 5
    built.wh.write(claims, "bronze", "bronze_insurance_claims", bucket_by=("visit_id", 8))


def test_catalog_lists_every_column_with_its_missing_values(spark, small_dir, tmp_path):
    listed = runs.warehouse_catalog(spark, small_dir, root=str(tmp_path)).collect()
    assert len({row.model for row in listed}) == 13
    visits = {row.column_name: row for row in listed if row.model == "bronze_patient_visits"}
    export = read_export(spark, small_dir, "patient_visits")
    assert [visits[name].position for name in export.columns] == list(range(1, 10))
    for name in ("visit_id", "provider_id"):
        assert visits[name].null_count == export.where(f"{name} is null").count()
    assert {row.kind for row in listed if row.schema_name == "silver"} == {"view"}


def test_single_steps_take_a_target_and_checks_fail_the_command(spark, small_dir, tmp_path, monkeypatch):
    from clinilake import __main__ as command
    from clinilake.plans import catalog

    where = {"root": str(tmp_path), "target": "prod"}
    for job in (runs.raw_landing, runs.region_seed_load):
        job(spark, small_dir, **where)
    assert os.listdir(tmp_path) == ["prod"]
    report = spark.createDataFrame([("m", "c", "unique", "error", 2, "fail")], "model string, column_name string, check_name string, severity string, failures long, status string")
    for rows, status in ((report, 1), (report.where("false"), 0)):
        monkeypatch.setitem(catalog.JOBS, "quality_report", lambda spark, source_dir, rows=rows: rows)
        assert command.main(["quality_report", small_dir]) == status


def test_a_snapshot_writes_only_changed_versions(spark, small_dir, tmp_path, monkeypatch):
    from clinilake.operators import history
    from clinilake.plans import roster_log

    roster = history.backfill_updated_at(read_export(spark, small_dir, "providers"))
    clean = history.split_snapshot_source(roster)[0].persist()
    log = roster_log.RosterLog(Warehouse(spark, str(tmp_path), "dev"))
    expected = log.start(clean)
    monkeypatch.setattr(roster_log, "MOST_PARTS", 3)
    for day, provider in enumerate([row.provider_id for row in clean.limit(4).collect()], 1):
        changed = clean.where(f"provider_id = '{provider}'").selectExpr("* except (updated_at)", f"timestamp_ntz'2027-01-0{day} 00:00:00' as updated_at")
        expected = spark.createDataFrame(history.scd2_merge(expected, changed).collect(), expected.schema)
        assert _bag(log.merge(changed)) == _bag(expected)
        newest = log.wh.current_path("snapshots", "roster_log").strip("{}").split("/")[-1].split(",")[-1].strip("{}")
        assert spark.read.parquet(f"{tmp_path}/dev/snapshots/roster_log/{newest}").count() == 2
    assert log.wh.parts("snapshots", "roster_log") < 4
    before = _bag(log.read())
    assert _bag(log.merge(changed)) == before


def test_a_snapshot_reads_the_roster_once_and_the_log_for_open_and_ended_versions(spark, small_dir, tmp_path):
    from clinilake.operators import history
    from clinilake.plans.roster_log import RosterLog

    wh = Warehouse(spark, str(tmp_path), "dev")
    roster = wh.write(history.backfill_updated_at(read_export(spark, small_dir, "providers")), "bronze", "bronze_providers")
    clean = history.split_snapshot_source(roster)[0]
    log = RosterLog(wh)
    log.start(clean)
    changes = plan_text(history.scd2_changes(log.open_versions(), clean), "simple")
    assert len(re.findall(r"FileScan parquet", changes)) == 3


def test_deliveries_give_the_history_of_all_changes_so_far(spark, small_dir, tmp_path):
    from clinilake.operators import history

    changes, deliveries = (read_export(spark, small_dir, name) for name in ("roster_changes", "roster_deliveries"))
    first, *_, last = times = sorted({row.delivered_at for row in deliveries.collect()})
    files = deliveries.where(deliveries.delivered_at.isin(first, times[len(times) // 2], last)).persist()
    got = TargetRun(spark, small_dir, Warehouse(spark, str(tmp_path), "dev")).follow_deliveries(changes, files)
    roster = history.backfill_updated_at(read_export(spark, small_dir, "providers"))
    expected = history.scd2_initial(history.split_snapshot_source(roster)[0])
    for at in sorted({row.delivered_at for row in files.collect()}):
        so_far = changes.join(files.where(files.delivered_at <= at).select("change_seq"), "change_seq").select(*changes.columns)
        expected = history.scd2_merge(expected, history.split_snapshot_source(history.apply_roster_changes(roster, so_far))[0])
    assert _bag(got) == _bag(expected)
