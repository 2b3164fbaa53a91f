"""Keeping the regional monthly mart current from batches of new claims.

New claims are enriched with their visit and the provider's region (both
static), stamped with their batch id and appended to a store of enriched
claims partitioned by revenue month.  The (region, month) groups a batch
touches are then recomputed from every claim received so far -- reading
only the touched month partitions -- and replace those groups in the
stored mart; untouched groups are kept.  Late claims for old months thus
revise their month, and the mart after the last batch equals the mart
built from all claims at once.

Merges can be stopped and repeated: each writes its enriched claims under a
name of its own, which counts only once it is recorded together with the
ids of the merged batches.  What a stopped merge has left is never read,
and re-applying a merged batch is a no-op.

The claims of a claim date can be replaced: the record of such a merge has a
digest of them, and rows of that date from earlier merges no longer count.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinilake.functions.metrics import month_start
from clinilake.operators import gold, silver
from clinilake.operators.joins import SMALL_TASKS, bounded_broadcast, settings
from clinilake.sources.warehouse import RunLog, Warehouse

# Log entries with this prefix name the stored claims of finished merges.
STORED = "stored:"
# Entries with this prefix name a claim date, the digest of its claims and the merge that stored them.
REPLACED = "replaced:"
# The date of claims without one.
NO_DATE = "no-date"
MART_KEYS = ["region_id", "region_name", "network_tier", "revenue_month"]
# What is stored of an enriched claim: all that the mart and the replacement of claim dates read.
CLAIM_COLUMNS = [
    "visit_id", "region_id", "region_name", "network_tier", "visit_date", "claim_date",
    "billed_amount", "allowed_amount", "paid_amount", "discount_amount", "is_denied", "revenue_month",
]


def _claim_day() -> Column:
    return F.coalesce(F.col("claim_date").try_cast("date").cast("string"), F.lit(NO_DATE))


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class RegionMonthlyMerger:
    """Merge claim batches into the stored ``gold_region_monthly`` of a warehouse."""

    def __init__(self, warehouse: Warehouse, visits_enriched: DataFrame, name: str = "gold_region_monthly") -> None:
        self.wh = warehouse
        self.spark = warehouse.spark
        self.visits = visits_enriched
        self.name = name
        self.claims_path = f"{warehouse.base}/work/{name}_claims"
        self.log = RunLog(warehouse, f"merge:{name}")
        self._schema: T.StructType | None = None

    def enrich(self, claims: DataFrame) -> DataFrame:
        enriched = silver.silver_claims(claims, self.visits).withColumn("revenue_month", month_start("visit_date"))
        return enriched.select(*CLAIM_COLUMNS)

    def is_merged(self, batch_id: str) -> bool:
        return self.log.is_done(batch_id)

    def merge(self, claims: DataFrame, batch_ids: list[str]) -> DataFrame | None:
        """Merge the claims of ``batch_ids`` (already merged ids are skipped by the caller)."""
        pending = [b for b in batch_ids if not self.is_merged(b)]
        return self._merge(claims, pending, {}) if pending else None

    def stored_days(self) -> dict[str, tuple[str, str]]:
        """For each claim date that was replaced, the last merge that did so and the digest of its claims."""
        days: dict[str, tuple[str, str]] = {}
        for step in self.log.done():
            if step.startswith(REPLACED):
                day, digest, tag = step.removeprefix(REPLACED).split(":")
                days[day] = max(days.get(day, ("", "")), (tag, digest))
        return days

    def replace_days(self, claims: DataFrame, digests: dict[str, str]) -> DataFrame:
        """Let ``claims`` be all claims of the claim dates that ``digests`` names."""
        return self._merge(claims, [], digests)

    def _counting(self, store: DataFrame) -> DataFrame:
        """The stored claims of finished merges whose claim date no later merge has replaced."""
        complete = [step.removeprefix(STORED) for step in self.log.done() if step.startswith(STORED)]
        store = store.where(F.col("_batch").isin(complete))
        days = [(day, tag) for day, (tag, _) in self.stored_days().items()]
        if not days:
            return store
        # One row per calendar day in the data.
        since = F.broadcast(self.spark.createDataFrame(days, "_day string, _since string"))
        current = store.withColumn("_day", _claim_day()).join(since, "_day", "left")
        return current.where(F.col("_since").isNull() | (F.col("_batch") >= F.col("_since"))).select(store.columns)

    def _few(self, groups: DataFrame) -> DataFrame:
        """The groups (regions and months) computed once and sent to all tasks, so that no task gets all claims of a large one."""
        path = self.wh.scratch_path(f"{self.name}_groups")
        groups.write.parquet(path)
        return bounded_broadcast(self.spark.read.schema(groups.schema).parquet(path))

    def _merge(self, claims: DataFrame, batch_ids: list[str], digests: dict[str, str]) -> DataFrame:
        # The session of a micro-batch is its own, so that of the stream's owner keeps its settings.
        with settings(claims.sparkSession, SMALL_TASKS):
            return self._merge_claims(claims, batch_ids, digests)

    def _merge_claims(self, claims: DataFrame, batch_ids: list[str], digests: dict[str, str]) -> DataFrame:
        finished = sum(step.startswith(STORED) for step in self.log.done())
        # Names sort in the order of the merges, and after names of hexadecimal digits only.
        tag = f"m{finished:09d}-{uuid.uuid4().hex}"
        enriched = self.enrich(claims).withColumn("_batch", F.lit(tag))
        (
            enriched.write.mode("append")
            .partitionBy("revenue_month", "_batch")
            .parquet(self.claims_path)
        )
        if self._schema is None:
            self._schema = enriched.schema
        # Read back what was stored, so that the joins of the enrichment run once.
        stored_claims = claims.sparkSession.read.schema(self._schema).parquet(self.claims_path)
        own = stored_claims.where(F.col("_batch") == tag)
        earlier = self._counting(stored_claims)
        groups = own.select(*MART_KEYS)
        if digests and finished:
            groups = groups.unionByName(earlier.where(_claim_day().isin(list(digests))).select(*MART_KEYS))
        touched = self._few(groups.distinct())
        # The months a batch touches are few (bounded by the calendar), so
        # they are fetched to the driver to prune the store's partitions.
        months = [r.revenue_month for r in touched.select("revenue_month").distinct().collect()]
        dated = [m for m in months if m is not None]
        month_filter = F.col("revenue_month").isin(dated) if dated else F.lit(False)
        if len(dated) < len(months):
            month_filter = month_filter | F.col("revenue_month").isNull()
        kept = earlier.where(~_claim_day().isin(list(digests))) if digests else earlier
        store = kept.unionByName(own).where(month_filter)
        rows = store.join(touched, _null_safe(store, touched, MART_KEYS), "left_semi")
        recomputed = gold.gold_region_monthly(rows, ordered=False)
        if self.wh.exists("gold", self.name):
            current = self.wh.read("gold", self.name)
            untouched = current.join(touched, _null_safe(current, touched, MART_KEYS), "left_anti")
            recomputed = recomputed.unionByName(untouched)
        stored = self.wh.write(gold.order_by_month_region(recomputed), "gold", self.name)
        self.log.mark(*batch_ids, *(f"{REPLACED}{day}:{digest}:{tag}" for day, digest in digests.items()), STORED + tag)
        return stored

    def current(self) -> DataFrame:
        return self.wh.read("gold", self.name)


def _digests(claims: DataFrame) -> dict[str, str]:
    """For each claim date a digest of its claims, whatever their order."""
    row = F.xxhash64(F.to_json(F.struct(*sorted(claims.columns)))).cast("decimal(20,0)")
    days = claims.groupBy(_claim_day().alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("total"))
    # One row per calendar day in the data: a list bounded by the calendar.
    return {r.day: f"{r.n}/{r.total}" for r in days.collect()}


def merge_daily_batches(merger: RegionMonthlyMerger, claims: DataFrame, whole: bool = False) -> DataFrame:
    """Merge the claims of all claim dates that are new or have changed, then those without a date.

    Run daily, this merges one claim date and the dates of late or corrected claims, whose
    stored claims are replaced.  After a pause the dates that have piled up go in one pass:
    the mart after it is the one that merging them one by one leaves, because every merge
    recomputes its groups from all claims received so far.  Dates without any claims in
    ``claims`` stay as they are, unless ``claims`` is the ``whole`` export: then they have none.
    """
    stored = {day: digest for day, (_, digest) in merger.stored_days().items()}
    now = _digests(claims)
    if whole:
        now = dict.fromkeys(stored, "0") | now
    if not stored and not now:
        now = {NO_DATE: "0"}  # an empty export gives an empty mart
    pending = {day: digest for day, digest in sorted(now.items()) if stored.get(day) != digest}
    undated = {day: pending.pop(day) for day in [NO_DATE] if day in pending}
    for digests in (pending, undated):
        if digests:
            merger.replace_days(claims.where(_claim_day().isin(list(digests))), digests)
    return merger.current()
