"""Three-month demand forecast per product, based on its recent level and family seasonality.

Product sales are too sparse to estimate seasonality, while family totals hide per-product trends.
The forecast therefore multiplies the product's level (an exponentially weighted mean of recent
months) by a seasonal lift: the family's sales in the same month of prior years, relative to its
level at the time. The lift also captures growth. The decay factor is selected by backtesting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.features import build_product_features
from tillhouse.models.lineage import Lineage
from tillhouse.models.measures import UNITS
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import aggregate, project
from tillhouse.sources.base import Source
from tillhouse.storage.scratch import materialize

HORIZON = 3
LEVEL_MONTHS = 12 - HORIZON

# Candidate decay factors: the weight of a month relative to the following month.
DECAYS = (0.3, 0.5, 0.7, 0.85, 1.0)

# Pseudo-count, in units sold, that shrinks each family's lift toward 1.
PRIOR_UNITS = 20


@dataclass(frozen=True)
class TrainingMonths:
    """Training data for the lifts and decay: monthly units per product and the start month."""

    monthly: DataFrame
    start: int

    @classmethod
    def of(cls, monthly: DataFrame) -> TrainingMonths:
        return cls(
            monthly, aggregate(monthly, start="coalesce(min(month), 0)").first().start
        )


def demand_forecast(
    spark: SparkSession, source: Source, first_month: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast three months of store units per product, using only sales before ``first_month``.

    Each row also includes the actual units sold and a baseline, the prior twelve-month mean.
    """
    tables = Lineage(spark, source)
    origin = first_month.year * 12 + first_month.month - 1
    month_index = "year(order_date) * 12 + month(order_date) - 1"
    lines = project(tables["sales_facts"], "*", month=month_index)
    units_sold = aggregate(lines, "item_id", "month", units=UNITS)
    products = build_product_features(tables["dim_products"]).drop("unit_price")
    monthly = materialize(units_sold.join(products, "item_id"), "monthly-demand")

    history = TrainingMonths.of(monthly.filter(f"month < {origin}"))
    return project(
        _compute_forecasts(
            monthly, history, origin, [_select_best_decay(history, origin)]
        ),
        "item_id",
        month_start=f"make_date(({origin} + step) DIV 12, ({origin} + step) % 12 + 1, 1)",
        actual_units="actual",
        baseline_units="last_year / 12",
        forecast_units="round(forecast, 4)",
    )


def _select_best_decay(history: TrainingMonths, origin: int) -> float:
    """Return the decay with the lowest absolute error in a backtest on the last quarter."""
    backtest = _compute_forecasts(history.monthly, history, origin - HORIZON, DECAYS)
    errors = dict(
        aggregate(backtest, "decay", error="sum(abs(forecast - actual))").collect()
    )
    return min(DECAYS, key=lambda decay: round(errors.get(decay, 0), 3))


def _compute_forecasts(
    monthly: DataFrame, history: TrainingMonths, origin: int, decays: Sequence[float]
) -> DataFrame:
    """Return forecast and actual per item, decay and ``step``, for items sold before ``origin``."""
    levels = aggregate(
        _add_decay_weights(monthly, origin, decays),
        "item_id",
        "family",
        "decay",
        oldest="max(age)",
        level="sum(if(age BETWEEN 0 AND 11, units * weight, 0))",
        last_year="sum(if(age BETWEEN 0 AND 11, units, 0))",
        actuals=_horizon_array_sql("sum(if(age = -1 - {step}, units, 0))"),
    )
    lifts = materialize(
        _compute_family_lifts(history, origin, decays), "seasonal-lifts"
    )
    with_lifts = lookup(levels.filter("oldest >= 0"), lifts, "family", census=monthly)
    matched = with_lifts.filter("lift_decay = decay")
    return project(
        matched.selectExpr("*", "posexplode(actuals) AS (step, actual)"),
        "*",
        forecast="level * lifts[step]",
    )


def _compute_family_lifts(
    history: TrainingMonths, origin: int, decays: Sequence[float]
) -> DataFrame:
    """Compute lifts per family: each forecast month's past sales divided by the preceding level."""
    years = (origin - history.start - LEVEL_MONTHS) // 12
    level = f"sum(if(age DIV 12 BETWEEN 1 AND {years}, units * weight, 0))"
    actual = f"sum(if(age DIV 12 < {years} AND age % 12 = 11 - {{step}}, units, 0))"
    lift = f"({actual} + {PRIOR_UNITS}) / ({level} + {PRIOR_UNITS})"
    weighted = _add_decay_weights(
        history.monthly.filter(f"month < {origin}"), origin, decays
    )
    lifts = aggregate(weighted, "family", "decay", lifts=_horizon_array_sql(lift))
    return lifts.withColumnRenamed("decay", "lift_decay")


def _add_decay_weights(
    monthly: DataFrame, origin: int, decays: Sequence[float]
) -> DataFrame:
    """Repeat each row per decay, adding its ``age`` and its ``weight`` in that year's level."""
    stack_args = ", ".join(
        f"{d}D, {sum(d**age for age in range(LEVEL_MONTHS))}D" for d in decays
    )
    expanded = monthly.selectExpr(
        "*",
        f"{origin} - 1 - month AS age",
        f"stack({len(decays)}, {stack_args}) AS (decay, mass)",
    )
    weight = f"if(age % 12 < {LEVEL_MONTHS}, pow(decay, age % 12) / mass, 0)"
    return project(expanded, "*", weight=weight)


def _horizon_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(step=step) for step in range(HORIZON))})"
