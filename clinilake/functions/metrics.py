"""Scalar column expressions: exact money arithmetic, rates, tier priority.

Money arrives as doubles holding whole cents.  Summing doubles gives
results that depend on the order of the additions, and Spark's decimal
sums fall back to arbitrary-precision objects, which are slow.  So every
amount is turned into a whole number of cents (a long), sums run on longs
inside whole-stage codegen, and values become dollars again, as doubles,
only at the end.  Ratios and currency conversion work on the aggregated
cents in decimals, which is exact and costs nothing per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exchange rate from dollars to the local currency (cedis) used by the
# net revenue measures.
EXCHANGE_RATE_TO_LOCAL = Decimal("10.94")

# Network tier labels and their priorities; anything else has priority 0.
TIER_PRIORITY = {"Tier 1": 1, "Tier 2": 2, "Tier 3": 3}

_WHOLE = T.DecimalType(20, 0)
_CENT = Decimal("0.01")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """An amount in dollars as a whole number of cents (long); NULL stays NULL.

    ``floor(x * 100 + 0.5)`` is exact for whole-cent amounts of either sign,
    since ``x * 100`` lies within far less than half a cent of the integer.
    """
    return F.floor(_col(c) * F.lit(100.0) + F.lit(0.5))


def money_sum(c: Column | str) -> Column:
    """Exact sum of the non-NULL amounts, in cents; NULL when there are none."""
    return F.sum(cents(c))


def from_cents(c: Column | str) -> Column:
    """Cents as dollars, the nearest double to the exact value."""
    return _col(c).cast(T.DoubleType()) / F.lit(100.0)


def dollars(c: Column | str) -> Column:
    """Cents as an exact two-place decimal, for arithmetic on aggregates."""
    return _col(c).cast(_WHOLE) * F.lit(_CENT)


def to_double(c: Column | str) -> Column:
    return _col(c).cast(T.DoubleType())


def round_decimal(c: Column | str, scale: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(_col(c), scale).cast(T.DoubleType())


def rounded_quotient(num: Column | str, den: Column | str, scale: int) -> Column:
    """num / den of two integers, rounded half away from zero to ``scale`` places (decimal).

    The quotient is taken between twenty-digit decimals, which keeps
    eighteen decimal places before the single rounding step.
    """
    return F.round(_col(num).cast(_WHOLE) / _col(den).cast(_WHOLE), scale)


def guarded_ratio(
    num: Column | str,
    den: Column | str,
    scale: int,
    *,
    null_den_is_zero: bool = False,
) -> Column:
    """0 when the denominator is 0, else num / den rounded half away from zero.

    Operands are integers: counts, or sums in cents.  With
    ``null_den_is_zero`` a NULL denominator also gives 0; otherwise a NULL
    operand gives NULL.
    """
    d = _col(den)
    zero = d == F.lit(0)
    if null_den_is_zero:
        zero = d.isNull() | zero
    return F.when(zero, F.lit(0.0)).otherwise(rounded_quotient(num, den, scale).cast(T.DoubleType()))


def net_revenue(
    paid_cents: Column | str,
    discount_cents: Column | str,
    rate: Decimal | float | str = EXCHANGE_RATE_TO_LOCAL,
) -> Column:
    """paid x rate - discount, rounded to 2 places, NULL if either is NULL.

    Only the paid amount is converted to local currency; the discount is
    subtracted as it is.  Callers pass unrounded sums in cents.
    """
    rate_lit = F.lit(Decimal(str(rate)))
    return round_decimal(dollars(paid_cents) * rate_lit - dollars(discount_cents), 2)


def tier_priority(tier: Column | str) -> Column:
    """'Tier 1'/'Tier 2'/'Tier 3' -> 1/2/3 (exact match); anything else -> 0."""
    t = _col(tier)
    expr = F.when(t == F.lit("Tier 1"), F.lit(TIER_PRIORITY["Tier 1"]))
    expr = expr.when(t == F.lit("Tier 2"), F.lit(TIER_PRIORITY["Tier 2"]))
    expr = expr.when(t == F.lit("Tier 3"), F.lit(TIER_PRIORITY["Tier 3"]))
    return expr.otherwise(F.lit(0)).cast(T.IntegerType())


def is_denied(status: Column | str) -> Column:
    """Case-sensitive equality with 'Denied'; NULL status gives NULL."""
    return _col(status) == F.lit("Denied")


def net_expected_amount(billed: Column | str, discount: Column | str) -> Column:
    """billed - discount, exact to the cent, neither rounded nor clamped."""
    return from_cents(cents(billed) - cents(discount))


def as_date(c: Column | str) -> Column:
    """ISO date text read as a date (time suffix ignored by the cast)."""
    return _col(c).cast(T.DateType())


def month_start(c: Column | str) -> Column:
    """First day of the month of an ISO date text, as a date."""
    return F.trunc(as_date(c), "month")
