"""Streaming and incremental jobs over a folder of exports: ``job(spark, source_dir)``.

Each job streams an export file through its query until everything
available is processed (``availableNow``), in a fresh folder under the
session's shared storage root, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinilake.operators import silver
from clinilake.plans.runs import AS_OF, target_run
from clinilake.sources.tables import read_export
from clinilake.streaming import landing
from clinilake.streaming.incremental import RegionMonthlyMerger, merge_daily_batches
from clinilake.streaming.marts import ClaimChecksStream, RosterSnapshotStream, provider_visit_counts_stream, region_monthly_stream
from clinilake.streaming.sources import read_export_stream


def _wait(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _visits_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    providers = silver.silver_providers(
        read_export(spark, source_dir, "providers"), read_export(spark, source_dir, "region_lookup")
    )
    return silver.silver_patient_visits(read_export(spark, source_dir, "patient_visits"), providers)


def streaming_claims_landing(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "streaming_claims_landing", **where)
    path = f"{run.wh.base}/bronze/bronze_insurance_claims_stream"
    q = landing.land_stream(read_export_stream(spark, source_dir, "insurance_claims"), path,
                            run.wh.progress_path("claims-landing"))
    _wait([q])
    return spark.read.parquet(path)


def streaming_visits_intake(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "streaming_visits_intake", **where)
    accepted = f"{run.wh.base}/bronze/bronze_patient_visits_stream"
    quarantine = f"{run.wh.base}/quarantine/patient_visits_stream"
    _wait(landing.intake_visits_stream(read_export_stream(spark, source_dir, "patient_visits"), accepted,
                                       quarantine, run.wh.progress_path("visits-intake"), AS_OF))
    return spark.read.parquet(accepted)


def streaming_provider_visit_counts(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "streaming_provider_visit_counts", **where)
    providers = silver.silver_providers(
        read_export(spark, source_dir, "providers"), read_export(spark, source_dir, "region_lookup")
    )
    q = provider_visit_counts_stream(read_export_stream(spark, source_dir, "patient_visits"), providers, run.wh,
                                     run.wh.progress_path("visit-counts"))
    _wait([q])
    return run.wh.read("gold", "provider_visit_counts")


def streaming_region_monthly(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "streaming_region_monthly", **where)
    merger = RegionMonthlyMerger(run.wh, _visits_enriched(spark, source_dir))
    q = region_monthly_stream(read_export_stream(spark, source_dir, "insurance_claims"), merger,
                              run.wh.progress_path("region-monthly"))
    _wait([q])
    return merger.current()


def incremental_region_monthly_upsert(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "incremental_region_monthly_upsert", **where)
    merger = RegionMonthlyMerger(run.wh, _visits_enriched(spark, source_dir))
    return merge_daily_batches(merger, read_export(spark, source_dir, "insurance_claims"), whole=True)


def streaming_claim_checks(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "streaming_claim_checks", **where)
    checks = ClaimChecksStream(run.wh, AS_OF)
    _wait(checks.start(read_export_stream(spark, source_dir, "insurance_claims"), run.wh.progress_path("claim-checks")))
    return checks.store_report()


def streaming_roster_snapshot(spark: SparkSession, source_dir: str, **where: str) -> DataFrame:
    run = target_run(spark, source_dir, "streaming_roster_snapshot", **where)
    job = RosterSnapshotStream(run.wh)
    job.initialise(read_export(spark, source_dir, "providers"))
    _wait([job.start(read_export_stream(spark, source_dir, "roster_changes"), run.wh.progress_path("roster-stream"))])
    return job.history()
