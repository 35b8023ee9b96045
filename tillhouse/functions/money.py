"""Exact sums and ratios of monetary amounts.

Tables expose amounts as DOUBLE, but floating-point sums depend on row order. Totals are
therefore computed in integer cents, which is exact and as fast as any BIGINT sum, and
converted back once at the end. Each function takes and returns Spark SQL expression strings.
"""

from __future__ import annotations

WIDE_INTEGER = "DECIMAL(30, 0)"

# The largest amount that safely fits in a BIGINT when converted to cents.
MAX_TOTAL = 9.2e16


def to_cents(amount: str) -> str:
    """Convert a two-decimal DECIMAL or DOUBLE amount to BIGINT cents. Exact below 2e13."""
    return f"CAST(rint(CAST({amount} AS DOUBLE) * 100) AS BIGINT)"


def from_cents(cents: str) -> str:
    """Convert integer cents to the nearest DOUBLE amount."""
    return f"(CAST({cents} AS DOUBLE) / 100)"


def sum_cents(amount: str, where: str | None = None) -> str:
    """Sum an amount in cents. With ``where``, the result is 0 if no rows match.

    BIGINT sums overflow silently without ANSI mode, so an approximate DOUBLE sum is used to
    detect overflow.
    """
    summand = amount if where is None else f"if({where}, {amount}, NULL)"
    overflows = f"abs(sum(CAST({summand} AS DOUBLE))) > {MAX_TOTAL}"
    total = f"if({overflows}, raise_error('a money total overflows'), sum({to_cents(summand)}))"
    return total if where is None else f"coalesce({total}, 0)"


def total_cents(subtotal: str) -> str:
    """Sum subtotals already in cents, with the same overflow check as :func:`sum_cents`."""
    overflows = f"abs(sum({from_cents(subtotal)})) > {MAX_TOTAL}"
    return f"if({overflows}, raise_error('a money total overflows'), sum({subtotal}))"


def exact_sum(amount: str, where: str | None = None) -> str:
    """Sum an amount, returning a DOUBLE that is independent of row order."""
    return from_cents(sum_cents(amount, where))


def value_cents(quantity: str, unit_price: str) -> str:
    """Multiply quantity by price in cents, as DECIMAL because stock values can overflow BIGINT."""
    return f"(CAST({quantity} AS DECIMAL(19, 0)) * CAST({to_cents(unit_price)} AS DECIMAL(14, 0)))"


def ratio(numerator: str, denominator: str, factor: int = 1) -> str:
    """Compute an unrounded ratio scaled by ``factor``.

    The result is null if the denominator is zero, and is never negative zero.
    """
    return f"(try_divide({factor} * CAST({numerator} AS DOUBLE), {denominator}) + 0D)"


def rounded_ratio(
    numerator: str, denominator: str, factor: int = 1, digits: int = 2
) -> str:
    """Compute the ratio of two integers scaled by ``factor``, rounded half away from zero.

    Integer division keeps one extra digit to decide the rounding, so floating-point error
    cannot affect ties. The result is null if the denominator is zero.
    """
    scale = 10 ** (digits + 1)
    scaled_numerator = f"CAST({numerator} AS {WIDE_INTEGER}) * {factor * scale}"
    return f"(round(({scaled_numerator}) DIV nullif({denominator}, 0), -1) / {scale})"
