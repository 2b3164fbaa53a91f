"""The layered clinic model: bronze -> silver -> gold, built lazily.

A :class:`ClinicModel` holds the four bronze DataFrames and derives every
silver relation and gold mart from them on first use.  Nothing runs until
a DataFrame is written or collected, so each mart is planned by Catalyst
as one query over the scans it really needs (column pruning and filter
pushdown reach the Parquet readers).
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame

from clinilake.functions.metrics import EXCHANGE_RATE_TO_LOCAL
from clinilake.operators import bronze, gold, silver
from clinilake.operators.joins import bounded_broadcast
from clinilake.sources.tables import ClinicSources


class ClinicModel:
    """Silver relations and gold marts over one set of bronze tables."""

    def __init__(
        self,
        providers: DataFrame,
        patient_visits: DataFrame,
        insurance_claims: DataFrame,
        region_lookup: DataFrame,
        rate: Decimal = EXCHANGE_RATE_TO_LOCAL,
        claims_with_visits: DataFrame | None = None,
        claim_totals: DataFrame | None = None,
    ) -> None:
        self.bronze_providers = bronze.bronze_providers(providers)
        self.bronze_patient_visits = bronze.bronze_patient_visits(patient_visits)
        self.bronze_insurance_claims = bronze.bronze_insurance_claims(insurance_claims)
        self.bronze_region_lookup = bronze.bronze_region_lookup(region_lookup)
        self.rate = rate
        # Rows of silver.claims_with_visits that are stored already: claims are then not joined again.
        self.claims_with_visits = claims_with_visits
        # Rows of silver.claim_totals that are stored already: the marts then start from them.
        self.claim_totals = claim_totals

    @cached_property
    def regions(self) -> DataFrame:
        """The region lookup, marked for broadcast once its row count is checked."""
        return bounded_broadcast(self.bronze_region_lookup)

    @classmethod
    def from_sources(cls, sources: ClinicSources, rate: Decimal = EXCHANGE_RATE_TO_LOCAL) -> "ClinicModel":
        return cls(sources.providers, sources.patient_visits, sources.insurance_claims, sources.region_lookup, rate)

    # -- silver -------------------------------------------------------------
    @cached_property
    def silver_providers(self) -> DataFrame:
        return silver.silver_providers(self.bronze_providers, self.regions)

    @cached_property
    def silver_provider_roster(self) -> DataFrame:
        return silver.silver_provider_roster(self.bronze_providers, self.regions)

    @cached_property
    def silver_patient_visits(self) -> DataFrame:
        return silver.silver_patient_visits(self.bronze_patient_visits, self.silver_providers)

    @cached_property
    def silver_claims(self) -> DataFrame:
        if self.claims_with_visits is not None:
            return silver.claims_at_home(self.claims_with_visits, self.silver_providers)
        return silver.silver_claims_by_visit(self.bronze_insurance_claims, self.bronze_patient_visits, self.silver_providers)

    @cached_property
    def silver_visit_claims(self) -> DataFrame:
        if self.claims_with_visits is not None:
            return silver.claims_at_visit(self.claims_with_visits, self.bronze_providers, self.regions)
        return silver.silver_visit_claims(
            self.bronze_insurance_claims,
            self.bronze_patient_visits,
            self.bronze_providers,
            self.regions,
        )

    def silver_relations(self) -> dict[str, DataFrame]:
        return {
            "silver_providers": self.silver_providers,
            "silver_provider_roster": self.silver_provider_roster,
            "silver_patient_visits": self.silver_patient_visits,
            "silver_claims": self.silver_claims,
            "silver_visit_claims": self.silver_visit_claims,
        }

    # -- gold ---------------------------------------------------------------
    @cached_property
    def _home_claims(self) -> DataFrame:
        if self.claim_totals is not None:
            return silver.totals_at_home(self.claim_totals, self.silver_providers)
        return self.silver_claims

    @cached_property
    def _visit_claims(self) -> DataFrame:
        if self.claim_totals is not None:
            return silver.totals_at_visit(self.claim_totals, self.bronze_providers, self.regions)
        return self.silver_visit_claims

    @cached_property
    def provider_visit_counts(self) -> DataFrame:
        return gold.provider_visit_counts(self.silver_patient_visits)

    @cached_property
    def provider_claim_totals(self) -> DataFrame:
        return gold.provider_claim_totals(self.silver_claims)

    @cached_property
    def gold_provider_performance(self) -> DataFrame:
        return gold.gold_provider_performance(self.bronze_patient_visits, self._home_claims, roster=self.silver_providers)

    @cached_property
    def gold_provider_performance_dedup(self) -> DataFrame:
        return gold.gold_provider_performance(
            self.bronze_patient_visits, self._home_claims, grain="provider", roster=self.silver_providers
        )

    @cached_property
    def gold_provider_revenue(self) -> DataFrame:
        return gold.gold_provider_revenue(self._visit_claims, self.rate)

    @cached_property
    def gold_region_revenue(self) -> DataFrame:
        return gold.gold_region_revenue(self._visit_claims, self.rate)

    @cached_property
    def gold_region_monthly(self) -> DataFrame:
        return gold.gold_region_monthly(self._home_claims)

    def gold_marts(self) -> dict[str, DataFrame]:
        return {
            "gold_provider_performance": self.gold_provider_performance,
            "gold_provider_revenue": self.gold_provider_revenue,
            "gold_region_revenue": self.gold_region_revenue,
            "gold_region_monthly": self.gold_region_monthly,
        }
