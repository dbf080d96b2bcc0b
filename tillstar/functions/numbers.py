"""Monetary types, range handling and ratios. Money uses exact decimals, so sums do not depend on row order."""

from __future__ import annotations

from tillstar.functions.casts import strict_cast

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def as_price(value: str) -> str:
    """Cast a unit price, fee or discount to ``PRICE_TYPE``, rounding to cents. Fails if it does not fit."""
    return strict_cast(value, PRICE_TYPE)


def as_amount(value: str) -> str:
    """Cast a line, order or budget amount to ``AMOUNT_TYPE``, rounding to cents. Fails if it does not fit."""
    return strict_cast(value, AMOUNT_TYPE)


def as_total(value: str) -> str:
    """Cast a sum of amounts, or a value derived from such sums, to ``TOTAL_TYPE``."""
    return f"CAST({value} AS {TOTAL_TYPE})"


def sum_amounts(amount: str) -> str:
    """Sum prices or amounts exactly, up to 9 * 10^16; return null if there are no values.

    Values are summed as integer cents, which is several times faster than using a decimal of over 18 digits.
    A twelve-digit amount survives the conversion through a double without losing precision.
    """
    return as_total(f"sum(bigint(rint(double({amount}) * 100))) * 0.01")


def sum_totals(total: str) -> str:
    """Sum pre-aggregated totals exactly. These may have too many digits for ``sum_amounts``."""
    return as_total(f"sum({total})")


def or_zero(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


def clamp_min(value: str, minimum: int = 0) -> str:
    """Clamp values to at least ``minimum``. Unlike ``greatest``, this preserves nulls."""
    return f"if({value} < {minimum}, {minimum}, {value})"


def null_out_of_range(value: str, low: int, high: int) -> str:
    """Replace values outside the inclusive range from ``low`` to ``high`` with null."""
    return f"CASE WHEN {value} >= {low} AND {value} <= {high} THEN {value} END"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles; return null if either operand is null or the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def growth(current: str, previous: str) -> str:
    """Compute the relative change. A null ``current`` counts as 0; a null or zero ``previous`` gives null."""
    return ratio(f"{or_zero(current)} - ({previous})", previous)


def exact_mean(value: str) -> str:
    """Compute the mean of the non-null values. ``avg`` would limit a decimal's mean to six decimal places."""
    return ratio(f"sum({value})", f"count({value})")


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or 0 if the total is zero or null."""
    return or_zero(ratio(f"({part}) * 100", total))
