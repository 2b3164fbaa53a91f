"""Column expressions shared by the operators (money, rates, tiers, dates)."""

from clinilake.functions.metrics import (
    EXCHANGE_RATE_TO_LOCAL,
    as_date,
    cents,
    dollars,
    from_cents,
    guarded_ratio,
    is_denied,
    money_sum,
    month_start,
    net_expected_amount,
    net_revenue,
    round_decimal,
    rounded_quotient,
    tier_priority,
    to_double,
)

__all__ = [
    "EXCHANGE_RATE_TO_LOCAL",
    "as_date",
    "cents",
    "dollars",
    "from_cents",
    "guarded_ratio",
    "is_denied",
    "money_sum",
    "month_start",
    "net_expected_amount",
    "net_revenue",
    "round_decimal",
    "rounded_quotient",
    "tier_priority",
    "to_double",
]
