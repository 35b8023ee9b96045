"""Tests for money and date expressions, checked against exact Python arithmetic."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support.datasets import utc
from tillhouse.functions.dates import (
    timestamp_literal,
    month_label,
    build_period_predicates,
    utc_day,
)
from tillhouse.functions.money import (
    to_cents,
    exact_sum,
    ratio,
    rounded_ratio,
    value_cents,
)

fast_hypothesis_settings = settings(max_examples=12, deadline=None, database=None)
totals_strategy = st.integers(-(10**11), 10**11)


def evaluate_expressions(spark, *expressions: str) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


@fast_hypothesis_settings
@given(
    st.lists(st.tuples(totals_strategy, totals_strategy), min_size=1, max_size=30),
    st.sampled_from([1, 2, 4]),
)
@example(
    [(1005, 100_000), (-1005, 100_000), (1005, -100_000), (1, 0), (0, -3), (-1, 10**9)],
    2,
)
@example([(5 * 10**14 - 1, 10**19 // 2), (2 * 10**14 - 1, 4 * 10**18)], 2)
def test_ratios_are_rounded_half_away_from_zero(spark, pairs, digits):
    def reference_ratio(numerator, denominator):
        quotient = Fraction(100 * numerator, denominator) * 10**digits
        magnitude = floor(abs(quotient) + Fraction(1, 2))
        return (magnitude if quotient > 0 else -magnitude) / 10**digits

    expressions = [
        rounded_ratio(f"{numerator}L", f"{denominator}L", 100, digits)
        for numerator, denominator in pairs
    ]
    expected = [
        reference_ratio(numerator, denominator) if denominator else None
        for numerator, denominator in pairs
    ]
    assert list(map(repr, evaluate_expressions(spark, *expressions))) == list(
        map(repr, expected)
    )


@fast_hypothesis_settings
@given(st.lists(st.integers(-(10**15), 10**15), min_size=1, max_size=30))
@example([1, 29, 57, 101, 999_999_999_999, -999_999_999_999])
def test_to_cents_converts_amounts_exactly(spark, amounts):
    assert (
        evaluate_expressions(
            spark, *(to_cents(f"{Decimal(n).scaleb(-2):f}") for n in amounts)
        )
        == amounts
    )


def test_exact_sum_avoids_floating_point_error(spark):
    amounts_df = spark.range(100_000).selectExpr("id", "0.1D AS amount")
    totals = amounts_df.selectExpr(
        exact_sum("amount"), exact_sum("amount", where="id < 0")
    ).first()
    assert tuple(totals) == (10_000.0, 0.0)


def test_value_cents_supports_results_beyond_bigint_range(spark):
    value = evaluate_expressions(spark, value_cents("2147483647", "9999999999.99"))
    assert value == [2147483647 * 999999999999]


def test_ratio_is_null_for_zero_denominator_and_never_negative_zero(spark):
    results = evaluate_expressions(
        spark, ratio("1", "0"), ratio("0", "-5"), ratio("1", "8", factor=100)
    )
    assert list(map(repr, results)) == ["None", "0.0", "12.5"]


def test_utc_day_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [
        utc(1969, 12, 31, 23, 59, 59, 999_999),
        utc(1970, 1, 1),
        datetime(2024, 3, 1, 0, 5),
    ]
    days = evaluate_expressions(
        spark, *(utc_day(timestamp_literal(timestamp)) for timestamp in timestamps)
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(2024, 3, 1)]


def test_period_start_is_inclusive(spark):
    cutoffs = [utc(2024, 1, 1), datetime(2023, 1, 1)]
    predicates = build_period_predicates(timestamp_literal(utc(2023, 1, 1)), cutoffs)
    assert evaluate_expressions(spark, *predicates) == [False, True, False]
    assert evaluate_expressions(spark, *build_period_predicates("now()", [])) == [True]


def test_month_labels_sort_chronologically(spark):
    assert evaluate_expressions(
        spark, month_label("2023", "4"), month_label("2023", "11")
    ) == [
        "2023-04",
        "2023-11",
    ]


@pytest.mark.parametrize(
    ("ansi", "error"),
    [("true", "ARITHMETIC_OVERFLOW"), ("false", "money total overflows")],
)
def test_exact_sum_raises_on_overflow_regardless_of_ansi_mode(spark, ansi, error):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match=error):
        session.range(10_000).selectExpr(exact_sum("1e13 + id")).collect()
