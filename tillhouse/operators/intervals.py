"""Point-in-time joins between fact rows and versioned records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_literal, floor_div
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import project

DAYS_PER_SLICE = 128


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    date_range: tuple[date, date],
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each fact row to the version of its key where ``valid_from <= date_col < valid_to``.

    Joining on the key alone would compare every row of a hot key with its full history. Dates
    are therefore binned into slices and the slice is added to the join key, so a row is compared
    with at most ``DAYS_PER_SLICE`` versions. Each version is replicated for every slice it
    overlaps within ``date_range``, which must cover all fact dates. ``census`` is an optional
    input for hot key detection, as in :func:`lookup`.
    """

    def slice_expr(date_expr: str) -> str:
        return floor_div(f"unix_date({date_expr})", DAYS_PER_SLICE)

    start_date = f"greatest(valid_from, {date_literal(date_range[0])})"
    end_date = f"least(date_sub(valid_to, 1), {date_literal(date_range[1])})"
    slices = (
        f"explode(sequence({slice_expr(start_date)}, {slice_expr(end_date)})) AS _slice"
    )
    sliced_versions = versions.filter(f"{start_date} <= {end_date}").selectExpr(
        "*", slices
    )
    max_slices = (date_range[1] - date_range[0]).days // DAYS_PER_SLICE + 2
    sliced_facts = project(facts, "*", _slice=slice_expr(date_col))
    hot_key_source = (
        sliced_facts
        if census is None
        else project(census, key, _slice=slice_expr(date_col))
    )
    candidates = lookup(
        sliced_facts,
        sliced_versions,
        [key, "_slice"],
        census=hot_key_source,
        repeats=max_slices,
    )
    return candidates.filter(
        f"valid_from <= {date_col} AND {date_col} < valid_to"
    ).drop("_slice")
