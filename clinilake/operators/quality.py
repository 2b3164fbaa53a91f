"""Data-quality checks: violation queries, the declared rule set and the report.

A check returns its violations; an empty result is a pass.  ``unique`` and
``accepted_values`` count offending *values*, the other checks count
offending *rows*.  Matching is exact and case-sensitive throughout.

:func:`quality_report` evaluates many rules at once: all row-level checks
and value checks of one relation are fused into a single aggregation pass
over it (one scan, partial aggregation, a one-row result), and each
uniqueness check is one two-level aggregation.  The report is therefore a
fixed number of passes per relation, whatever the number of rules.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinilake.functions.metrics import as_date, cents
from clinilake.schemas import (
    CLAIM_STATUSES,
    NETWORK_TIERS,
    PAYER_NAMES,
    TIER_PRIORITIES,
    VISIT_STATUSES,
    VISIT_TYPES,
)

CHECK_NAMES = (
    "unique",
    "not_null",
    "accepted_values",
    "non_negative",
    "not_future_date",
    "val_within_range",
    "discount_within_billed",
)


@dataclass(frozen=True)
class Rule:
    """One declared check on one column of one relation."""

    model: str
    column: str
    check: str
    severity: str = "error"
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None

    def __post_init__(self) -> None:
        if self.check not in CHECK_NAMES:
            raise ValueError(f"unknown check {self.check!r}")
        if self.severity not in ("error", "warn"):
            raise ValueError("severity must be 'error' or 'warn'")
        if self.check == "val_within_range" and self.min_value is None and self.max_value is None:
            raise ValueError("val_within_range needs min_value, max_value or both")


def _rules() -> list[Rule]:
    r: list[Rule] = []

    def add(model, column, check, severity="error", **kw):
        r.append(Rule(model, column, check, severity, **kw))

    m = "bronze_patient_visits"
    add(m, "visit_id", "unique")
    for c in ("visit_id", "patient_id", "provider_id"):
        add(m, c, "not_null")
    add(m, "region_id", "not_null", "warn")
    add(m, "visit_date", "not_null")
    add(m, "visit_type", "accepted_values", "warn", values=tuple(VISIT_TYPES))
    add(m, "visit_status", "accepted_values", "warn", values=tuple(VISIT_STATUSES))
    add(m, "visit_date", "not_future_date")

    m = "bronze_insurance_claims"
    add(m, "claim_id", "unique")
    for c in ("claim_id", "visit_id", "billed_amount"):
        add(m, c, "not_null")
    add(m, "payer_name", "accepted_values", "warn", values=tuple(PAYER_NAMES))
    add(m, "claim_status", "accepted_values", "warn", values=tuple(CLAIM_STATUSES))
    for c in ("billed_amount", "allowed_amount", "paid_amount", "discount_amount"):
        add(m, c, "non_negative")
    add(m, "claim_date", "not_future_date")

    m = "bronze_providers"
    add(m, "provider_id", "unique")
    add(m, "provider_id", "not_null")
    add(m, "provider_name", "not_null")
    add(m, "region_id", "not_null", "warn")

    m = "bronze_region_lookup"
    add(m, "region_id", "unique")
    add(m, "region_id", "not_null")
    add(m, "network_tier", "accepted_values", "warn", values=tuple(NETWORK_TIERS))

    for m in ("silver_providers", "silver_provider_roster"):
        add(m, "provider_id", "unique")
        add(m, "provider_id", "not_null")

    m = "silver_patient_visits"
    add(m, "visit_id", "unique")
    add(m, "visit_id", "not_null")
    add(m, "visit_status", "accepted_values", "warn", values=tuple(VISIT_STATUSES))
    add(m, "visit_date", "not_future_date")

    m = "silver_claims"
    add(m, "claim_id", "unique")
    add(m, "claim_id", "not_null")
    for c in ("billed_amount", "discount_amount", "net_expected_amount"):
        add(m, c, "non_negative")
    add(m, "claim_date", "not_future_date")

    m = "silver_visit_claims"
    add(m, "visit_id", "not_null")
    add(m, "claim_id", "not_null", "warn")
    add(m, "billed_amount", "non_negative")
    add(m, "discount_amount", "non_negative")
    add(m, "claim_date", "not_future_date")

    m = "gold_provider_performance"
    add(m, "provider_id", "not_null")
    add(m, "average_rev_per_visit", "non_negative", "warn")
    add(m, "total_billed", "non_negative")
    add(m, "total_paid", "non_negative")
    add(m, "denial_rate", "val_within_range", min_value=0, max_value=1)

    m = "gold_provider_revenue"
    add(m, "provider_id", "not_null")
    add(m, "tier_priority", "accepted_values", "warn", values=tuple(TIER_PRIORITIES))
    add(m, "total_paid", "non_negative")
    add(m, "total_billed", "non_negative")

    m = "gold_region_revenue"
    add(m, "region_id", "not_null")
    add(m, "tier_priority", "accepted_values", "warn", values=tuple(TIER_PRIORITIES))
    add(m, "total_paid", "non_negative")
    add(m, "total_billed", "non_negative")

    m = "gold_region_monthly"
    add(m, "region_id", "not_null")
    add(m, "denied_claims", "non_negative", "warn")
    add(m, "collection_rate", "val_within_range", min_value=0, max_value=1)

    m = "provider_roster"
    add(m, "dbt_scd_id", "unique")
    add(m, "provider_id", "not_null")
    add(m, "dbt_valid_from", "not_null")
    add(m, "dbt_scd_id", "not_null")

    add("silver_claims", "discount_amount", "discount_within_billed")
    return r


# The project's 67 declared checks: 54 with error and 13 with warn severity.
DECLARED_RULES: list[Rule] = _rules()


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


# -- violation queries ------------------------------------------------------
def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value found on two or more rows, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row per non-NULL value outside ``values``, with its row count."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows below zero; zero and NULL pass."""
    return df.where(F.col(column) < 0)


def check_not_future_date(df: DataFrame, column: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows dated after ``as_of`` (default: today); the day itself and NULL pass."""
    return df.where(as_date(column) > _as_of(as_of))


def check_within_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Non-NULL rows outside the inclusive bounds; either bound alone is allowed."""
    cond = _range_violation(F.col(column), min_value, max_value)
    return df.where(cond)


def check_discount_within_billed(claims_enriched: DataFrame) -> DataFrame:
    """Enriched claims whose discount exceeds the billed amount."""
    return claims_enriched.where(cents("billed_amount") < cents("discount_amount")).select(
        "claim_id", "visit_id", "provider_id", "billed_amount", "discount_amount", "net_expected_amount"
    )


def _range_violation(c: Column, min_value, max_value) -> Column:
    if min_value is None and max_value is None:
        raise ValueError("a range check needs min_value, max_value or both")
    parts = []
    if min_value is not None:
        parts.append(c < F.lit(min_value))
    if max_value is not None:
        parts.append(c > F.lit(max_value))
    out = parts[0] if len(parts) == 1 else parts[0] | parts[1]
    return c.isNotNull() & out


def row_violation(rule: Rule, as_of: dt.date | str | None = None) -> Column:
    """Boolean column: does this row violate a row-level rule?"""
    c = F.col(rule.column)
    if rule.check == "not_null":
        return c.isNull()
    if rule.check == "non_negative":
        return c < 0
    if rule.check == "not_future_date":
        return as_date(rule.column) > _as_of(as_of)
    if rule.check == "val_within_range":
        return _range_violation(c, rule.min_value, rule.max_value)
    if rule.check == "discount_within_billed":
        return cents("billed_amount") < cents("discount_amount")
    raise ValueError(f"{rule.check} is not a row-level check")


# -- the report -------------------------------------------------------------
_REPORT_SCHEMA = "model string, column_name string, check_name string, severity string, failures bigint"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _labelled(row: DataFrame, rules: list[Rule], cols: list[str]) -> DataFrame:
    """Turn a one-row frame of failure counts into one report row per rule.

    The labels go into a single ``stack`` expression, which keeps the plan
    small and costs one call into the JVM however many rules there are.
    """
    parts = ", ".join(
        f"{_sql_text(r.model)}, {_sql_text(r.column)}, {_sql_text(r.check)}, {_sql_text(r.severity)}, "
        f"CAST(`{c}` AS BIGINT)"
        for r, c in zip(rules, cols)
    )
    return row.selectExpr(f"stack({len(rules)}, {parts}) AS (model, column_name, check_name, severity, failures)")


def evaluate_rules(relations: dict[str, DataFrame], rules: list[Rule], as_of=None) -> DataFrame:
    """Failure count per rule, as (model, column_name, check_name, severity, failures)."""
    by_model: dict[str, list[Rule]] = defaultdict(list)
    for rule in rules:
        by_model[rule.model].append(rule)
    parts: list[DataFrame] = []
    for model, model_rules in by_model.items():
        if model not in relations:
            raise KeyError(f"no relation named {model}")
        df = relations[model]
        # Both passes over a relation read the same projection, so Spark can
        # reuse the exchanges of the relation's joins between them.
        needed = {r.column for r in model_rules}
        if any(r.check == "discount_within_billed" for r in model_rules):
            needed |= {"billed_amount", "discount_amount"}
        df = df.select(*[c for c in df.columns if c in needed])
        fused = [r for r in model_rules if r.check != "unique"]
        if fused:
            exprs, cols = [], []
            for i, rule in enumerate(fused):
                name = f"_f{i}"
                if rule.check == "accepted_values":
                    c = F.col(rule.column)
                    exprs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(*rule.values), c)).alias(name))
                else:
                    exprs.append(F.count_if(row_violation(rule, as_of)).alias(name))
                cols.append(name)
            parts.append(_labelled(df.agg(*exprs), fused, cols))
        for rule in (r for r in model_rules if r.check == "unique"):
            dup = check_unique(df, rule.column).agg(F.count(F.lit(1)).alias("_f"))
            parts.append(_labelled(dup, [rule], ["_f"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(relations: dict[str, DataFrame], rules: list[Rule] | None = None, as_of=None) -> DataFrame:
    """One row per rule with its failures and status (pass, warn or fail)."""
    counts = evaluate_rules(relations, DECLARED_RULES if rules is None else rules, as_of)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return counts.withColumn("status", status)


def has_failed_checks(report: DataFrame) -> bool:
    """Whether ``report`` is one of :func:`quality_report` in which an error check failed."""
    return {"check_name", "status"} <= set(report.columns) and not report.where(F.col("status") == "fail").isEmpty()


class QualityCheckFailed(RuntimeError):
    """Raised when an error-severity check has failures."""


def raise_on_errors(report_rows) -> None:
    """Raise :class:`QualityCheckFailed` if any collected report row has status 'fail'."""
    failed = [r for r in report_rows if r["status"] == "fail"]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']}:{r['check_name']}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} error checks failed: {names}")


# -- check-specific reports ---------------------------------------------------
def duplicate_ids(df: DataFrame, column: str) -> DataFrame:
    """Uniqueness check: each non-NULL id on two or more rows, with n_rows."""
    return check_unique(df, column)


def duplicate_provider_ids(providers: DataFrame) -> DataFrame:
    """Each provider_id exported more than once: rows, and distinct row versions.

    Rows are first grouped by all their columns (NULLs equal), which gives
    the versions and their multiplicities; a second aggregation per
    provider_id sums them.  Both steps aggregate partially before shuffling.
    """
    versions = providers.where(F.col("provider_id").isNotNull()).groupBy(*providers.columns).agg(
        F.count(F.lit(1)).alias("_n")
    )
    g = versions.groupBy("provider_id").agg(
        F.sum("_n").cast(T.LongType()).alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return g.where(F.col("n_rows") >= 2)


# Accepted-value uses reported by :func:`unaccepted_values`: (model, column, values).
ACCEPTED_VALUE_USES = [
    (r.model, r.column, r.values) for r in DECLARED_RULES if r.check == "accepted_values"
]


def unaccepted_values(relations: dict[str, DataFrame], uses=None) -> DataFrame:
    """Every value outside its column's accepted list, with its row count, across the uses."""
    parts = []
    for model, column, values in uses or ACCEPTED_VALUE_USES:
        bad = check_accepted_values(relations[model].select(column), column, values)
        parts.append(bad.select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col(column).cast(T.StringType()).alias("value"), "n_rows",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing_columns(columns: list[str], test) -> Column:
    return F.array_compact(F.array(*[F.when(test(F.col(c)), F.lit(c)) for c in columns]))


def rows_missing(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``, listing those columns in order as ``missing``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond).select(*keep, _missing_columns(columns, lambda c: c.isNull()).alias("missing"))


def rows_negative(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Rows with any of ``columns`` below zero, listing them in order as ``negative_columns``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | (F.col(c) < 0)
    return df.where(cond).select(*keep, _missing_columns(columns, lambda c: c < 0).alias("negative_columns"))


# Not-future-date uses reported by :func:`future_dated_records`: (model, column, id column).
FUTURE_DATE_USES = [
    ("bronze_patient_visits", "visit_date", "visit_id"),
    ("silver_patient_visits", "visit_date", "visit_id"),
    ("bronze_insurance_claims", "claim_date", "claim_id"),
    ("silver_claims", "claim_date", "claim_id"),
    ("silver_visit_claims", "claim_date", "claim_id"),
]


def future_dated_records(relations: dict[str, DataFrame], as_of=None, uses=None) -> DataFrame:
    """Rows dated after ``as_of`` in each use, with the record id and the date."""
    parts = []
    for model, column, id_column in uses or FUTURE_DATE_USES:
        bad = check_not_future_date(relations[model], column, as_of)
        parts.append(bad.select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col(id_column).alias("record_id"), as_date(column).alias("date_value"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
