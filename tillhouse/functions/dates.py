"""Spark SQL date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

MICROS_PER_DAY = 86_400_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def midnight_utc(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def date_literal(day: date) -> str:
    """Format a date as a DATE literal."""
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(instant: datetime) -> str:
    """Format a datetime as a TIMESTAMP literal. Naive datetimes are treated as UTC."""
    return f"timestamp_micros({_to_epoch_micros(instant)}L)"


def _to_epoch_micros(instant: datetime) -> int:
    aware_instant = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    return (aware_instant - EPOCH) // timedelta(microseconds=1)


def floor_div(dividend: str, divisor: int) -> str:
    """Divide, rounding toward negative infinity so that buckets have equal width across zero."""
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) DIV {divisor}L)"


def utc_day(instant: str) -> str:
    """Convert a TIMESTAMP to its UTC date."""
    epoch_days = floor_div(f"unix_micros({instant})", MICROS_PER_DAY)
    return f"date_from_unix_date(CAST({epoch_days} AS INT))"


def month_number(date_expr: str) -> str:
    """Convert a DATE to a sortable YYYYMM integer, such as 202304."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def month_label(year: str, month: str) -> str:
    """Format a year and month as a sortable YYYY-MM string, such as ``2023-04``."""
    return f"format_string('%d-%02d', {year}, {month})"


def build_period_predicates(instant: str, cutoffs: Sequence[datetime]) -> list[str]:
    """Return one predicate per period delimited by ``cutoffs``, in chronological order.

    Each period includes its start and excludes its end; the first and last are open-ended.
    """
    boundaries = [
        timestamp_literal(cutoff) for cutoff in sorted(cutoffs, key=_to_epoch_micros)
    ]
    lower_bounds = ["true", *(f"{instant} >= {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"{instant} < {boundary}" for boundary in boundaries), "true"]
    return [f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)]
