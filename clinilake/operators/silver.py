"""Silver layer: enriched entities, published as views (never stored).

All five relations are single-key left outer equi-joins: NULL keys never
match, unmatched rows keep NULL attributes, and repeated right-side keys
multiply rows, exactly as the joins are declared.  Which side supplies a
key matters and differs between the relations:

* ``silver_providers`` keeps the provider's own region_id;
  ``silver_provider_roster`` takes region_id from the lookup.
* ``silver_patient_visits`` and ``silver_claims`` use the provider's
  current home region; ``silver_visit_claims`` uses the visit's region.

The operators add no join hints: a lookup whose size has been checked
arrives already marked for broadcast (see :func:`bounded_broadcast` and
:class:`~clinilake.plans.model.ClinicModel`); any other side is left to
Catalyst, which broadcasts it only when its estimated size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle
join, where adaptive execution turns small shuffled sides into broadcasts
at run time and splits skewed partitions (one practice holds a large share
of all visits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinilake.functions.metrics import is_denied, money_sum, month_start, net_expected_amount
from clinilake.operators.joins import bounded_broadcast

AMOUNTS = ("billed", "allowed", "paid", "discount")

SILVER_PROVIDERS_COLUMNS = [
    "provider_id", "provider_name", "specialty", "npi_number", "region_id",
    "region_name", "state", "timezone", "network_tier", "hire_date", "active_flag",
]


def silver_providers(providers: DataFrame, regions: DataFrame) -> DataFrame:
    """Providers with their home region's attributes; region_id is the provider's own."""
    p = providers.alias("p")
    r = regions.alias("r")
    return p.join(r, F.col("p.region_id") == F.col("r.region_id"), "left").select(
        "p.provider_id", "p.provider_name", "p.specialty", "p.npi_number", "p.region_id",
        "r.region_name", "r.state", "r.timezone", "r.network_tier", "p.hire_date", "p.active_flag",
    )


def silver_provider_roster(providers: DataFrame, regions: DataFrame) -> DataFrame:
    """Providers with region attributes; region_id is the lookup's (NULL if unmatched)."""
    p = providers.alias("p")
    r = regions.alias("r")
    return p.join(r, F.col("p.region_id") == F.col("r.region_id"), "left").select(
        "p.provider_id", "p.provider_name", "p.specialty", "r.region_id",
        "r.region_name", "r.state", "r.network_tier", "p.npi_number",
    )


def silver_patient_visits(visits: DataFrame, providers_enriched: DataFrame) -> DataFrame:
    """Visits with provider attributes and the provider's current home region.

    ``providers_enriched`` is :func:`silver_providers`.  The visit's own
    region_id is replaced by the provider's.
    """
    v = visits.alias("v")
    p = providers_enriched.alias("p")
    return v.join(p, F.col("v.provider_id") == F.col("p.provider_id"), "left").select(
        "v.visit_id", "v.patient_id", "v.provider_id", "p.provider_name", "p.specialty",
        "p.npi_number", "p.region_id", "p.region_name", "p.state", "p.timezone",
        "p.network_tier", "v.visit_date", "v.visit_type", "v.diagnosis_code",
        "v.visit_status", "v.created_at",
    )


def silver_claims(claims: DataFrame, visits_enriched: DataFrame) -> DataFrame:
    """Claims with visit, provider and provider-region attributes.

    ``visits_enriched`` is :func:`silver_patient_visits`.  Adds ``is_denied``
    (exact, case-sensitive 'Denied') and ``net_expected_amount`` (billed -
    discount, exact to the cent).  An orphan claim keeps its own visit_id.
    """
    c = claims.alias("c")
    v = visits_enriched.alias("v")
    return _claim_columns(c.join(v, F.col("c.visit_id") == F.col("v.visit_id"), "left"), provider="v")


def silver_claims_by_visit(claims: DataFrame, visits: DataFrame, providers_enriched: DataFrame) -> DataFrame:
    """The rows of :func:`silver_claims`, from plain visits and :func:`silver_providers`.

    Claims meet their visits first, so that no shuffle is needed where both are bucketed by
    visit_id, however many providers there are.
    """
    c, v, p = claims.alias("c"), visits.alias("v"), providers_enriched.alias("p")
    visited = c.join(v, F.col("c.visit_id") == F.col("v.visit_id"), "left")
    return _claim_columns(visited.join(p, F.col("v.provider_id") == F.col("p.provider_id"), "left"), provider="p")


def _claim_columns(joined: DataFrame, provider: str) -> DataFrame:
    return joined.select(
        "c.claim_id", "c.visit_id", "v.provider_id",
        *[f"{provider}.{name}" for name in ("provider_name", "specialty", "region_id", "region_name", "network_tier")],
        "v.visit_date", "c.payer_name",
        "c.billed_amount", "c.allowed_amount", "c.paid_amount", "c.discount_amount",
        "c.claim_status", "c.claim_date",
        is_denied("c.claim_status").alias("is_denied"),
        net_expected_amount("c.billed_amount", "c.discount_amount").alias("net_expected_amount"),
    )


def claims_with_visits(claims: DataFrame, visits: DataFrame) -> DataFrame:
    """Claims with their visit, still without provider and region.

    Both claim relations follow from these rows (:func:`claims_at_home`, :func:`claims_at_visit`),
    so the large tables need to be joined only once for all of them.
    """
    c, v = claims.alias("c"), visits.alias("v")
    return c.join(v, F.col("c.visit_id") == F.col("v.visit_id"), "left").select(
        "c.claim_id", "c.visit_id", "c.payer_name", "c.billed_amount", "c.allowed_amount",
        "c.paid_amount", "c.discount_amount", "c.claim_status", "c.claim_date",
        F.col("v.visit_id").isNotNull().alias("has_visit"),
        "v.patient_id", "v.provider_id", F.col("v.region_id").alias("visit_region_id"), "v.visit_date", "v.visit_type",
    )


def claims_at_home(joined: DataFrame, providers_enriched: DataFrame) -> DataFrame:
    """The rows of :func:`silver_claims` from :func:`claims_with_visits` and :func:`silver_providers`."""
    j, p = joined.alias("j"), providers_enriched.alias("p")
    return j.join(p, F.col("j.provider_id") == F.col("p.provider_id"), "left").select(
        "j.claim_id", "j.visit_id", "j.provider_id", "p.provider_name", "p.specialty",
        "p.region_id", "p.region_name", "p.network_tier",
        "j.visit_date", "j.payer_name",
        "j.billed_amount", "j.allowed_amount", "j.paid_amount", "j.discount_amount",
        "j.claim_status", "j.claim_date",
        is_denied("j.claim_status").alias("is_denied"),
        net_expected_amount("j.billed_amount", "j.discount_amount").alias("net_expected_amount"),
    )


def _treated(joined: DataFrame, providers: DataFrame, regions: DataFrame) -> DataFrame:
    """``joined`` (``j``) with the visit's provider (``p``) and the visit's own region (``r``)."""
    j, p, r = joined.alias("j"), providers.alias("p"), regions.alias("r")
    treated = j.join(p, F.col("j.provider_id") == F.col("p.provider_id"), "left")
    return treated.join(r, F.col("j.visit_region_id") == F.col("r.region_id"), "left")


def claims_at_visit(joined: DataFrame, providers: DataFrame, regions: DataFrame) -> DataFrame:
    """The rows of :func:`silver_visit_claims` from :func:`claims_with_visits`."""
    return _treated(joined, providers, regions).select(
        F.when(F.col("j.has_visit"), F.col("j.visit_id")).alias("visit_id"), "j.patient_id",
        "p.provider_id", "p.provider_name", "p.specialty",
        F.col("j.visit_region_id").alias("region_id"), "r.region_name", "r.state", "r.timezone", "r.network_tier",
        "j.visit_date", "j.visit_type", "j.claim_id", "j.payer_name", "j.claim_status",
        "j.paid_amount", "j.billed_amount", "j.discount_amount", "j.claim_date",
    )


def _listed_again(df: DataFrame, key: str, name: str) -> DataFrame:
    """The values of ``key`` found on several rows, as column ``name``."""
    counted = df.groupBy(F.col(key).alias(name)).agg(F.count(F.lit(1)).alias("_n"))
    return bounded_broadcast(counted.where((F.col("_n") > 1) & F.col(name).isNotNull()).select(name))


def claim_totals(joined: DataFrame, providers_enriched: DataFrame, regions: DataFrame) -> DataFrame:
    """Claims of :func:`claims_with_visits` summed up per provider, visit region and month.

    The marts add these up further. Amounts and claims can be added in any grouping, distinct
    visits only if each belongs to one group. So ``n_visits`` counts the visits that have one row
    here and meet one provider and one region at most; any other keeps rows of its own with its
    ``visit_id``. The distinct visits of a group of rows are the sum of ``n_visits`` and the
    distinct ``visit_id``. ``visit_date`` is the first day of the month.

    Rows that lie in buckets by visit are not shuffled until they are summed up.
    """
    place = ["provider_id", "visit_region_id", "has_visit", "visit_date"]
    each = joined.withColumn("visit_date", month_start("visit_date")).groupBy("visit_id", *place).agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(is_denied("claim_status")).alias("n_denied"),
        *[money_sum(f"{amount}_amount").alias(f"{amount}_cents") for amount in AMOUNTS],
    )
    places = F.count(F.lit(1)).over(Window.partitionBy("visit_id"))
    each = each.withColumn("_places", places).join(
        _listed_again(providers_enriched, "provider_id", "_provider"), F.col("provider_id") == F.col("_provider"), "left"
    ).join(_listed_again(regions, "region_id", "_region"), F.col("visit_region_id") == F.col("_region"), "left")
    one = (F.col("_places") == 1) & F.col("_provider").isNull() & F.col("_region").isNull()
    summed = ["n_claims", "n_denied", *[f"{amount}_cents" for amount in AMOUNTS]]
    return each.select(
        *place, F.when(~one, F.col("visit_id")).alias("visit_id"),
        F.when(one & F.col("visit_id").isNotNull(), 1).otherwise(0).alias("n_visits"), *summed,
    ).groupBy(*place, "visit_id").agg(*[F.sum(name).alias(name) for name in ("n_visits", *summed)])


def totals_at_home(totals: DataFrame, providers_enriched: DataFrame) -> DataFrame:
    """:func:`claim_totals` with the provider's home region, as :func:`silver_claims` has it."""
    t, p = totals.alias("t"), providers_enriched.alias("p")
    return t.join(p, F.col("t.provider_id") == F.col("p.provider_id"), "left").select(
        "t.*", "p.region_id", "p.region_name", "p.network_tier"
    )


def totals_at_visit(totals: DataFrame, providers: DataFrame, regions: DataFrame) -> DataFrame:
    """:func:`claim_totals` with the provider and the visit's region, as :func:`silver_visit_claims` has them.

    As there, the visit of a claim counts only if it is known.
    """
    own = ("provider_id", "visit_region_id", "has_visit", "visit_id", "n_visits")
    return _treated(totals, providers, regions).select(
        F.when(F.col("j.has_visit"), F.col("j.visit_id")).alias("visit_id"),
        F.when(F.col("j.has_visit"), F.col("j.n_visits")).otherwise(0).alias("n_visits"),
        "p.provider_id", "p.provider_name", "p.specialty",
        F.col("j.visit_region_id").alias("region_id"), "r.region_name", "r.state", "r.network_tier",
        *[f"j.{name}" for name in totals.columns if name not in own],
    )


def silver_visit_claims(
    claims: DataFrame, visits: DataFrame, providers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Claim-driven wide table: visit, the visit's provider, the visit's region.

    visit_id and patient_id come from the visit (NULL for orphan claims) and
    provider_id from the provider row (NULL when the provider is unknown).
    """
    c = claims.alias("c")
    v = visits.alias("v")
    p = providers.alias("p")
    r = regions.alias("r")
    return (
        c.join(v, F.col("c.visit_id") == F.col("v.visit_id"), "left")
        .join(p, F.col("v.provider_id") == F.col("p.provider_id"), "left")
        .join(r, F.col("v.region_id") == F.col("r.region_id"), "left")
        .select(
            "v.visit_id", "v.patient_id", "p.provider_id", "p.provider_name", "p.specialty",
            "v.region_id", "r.region_name", "r.state", "r.timezone", "r.network_tier",
            "v.visit_date", "v.visit_type", "c.claim_id", "c.payer_name", "c.claim_status",
            "c.paid_amount", "c.billed_amount", "c.discount_amount", "c.claim_date",
        )
    )
