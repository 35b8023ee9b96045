"""Curriculum data mixing with time-varying source weights, using built-in Spark functions.

A source's schedule is a piecewise linear weight, defined at evenly spaced points from the start of
training (0) to the end (1). Its integral up to a point is the cumulative demand for that source.
Each source's documents follow a seeded shuffle order, repeated on every pass. A document's position
is the point at which cumulative demand reaches its token midpoint. The mix is sorted by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.llm.frames import require, stored, as_text_column
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.lookup import lookup
from tillhouse.operators.relational import aggregate, project, quoted

# Each source is split into at least this many hash buckets per shuffle partition.
BUCKETS_PER_PARTITION = 8

PLAN_COLUMNS = ("size", "source_size", "target", "taken", "positions")


class TokenBudget(NamedTuple):
    """Training budget: a ``share`` of all tokens, with at most ``max_passes`` over any source."""

    share: float = 1.0
    max_passes: float = 3
    seed: int = 0


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(
        regexp_count(as_text_column(text_col), lit(WORD_PATTERN)), lit(0)
    ).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    schedule_array = array(*(lit([float(w) for w in weights]) for weights in schedules))
    index = expr(
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(schedules)}"
    )
    sources = docs.select(as_text_column(source_col).alias("source")).distinct()
    return sources.select("source", schedule_array[index].alias("weights"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: TokenBudget = TokenBudget(),
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``PLAN_COLUMNS`` to every row, replacing input columns with the same names.

    ``schedules`` has ``source`` and ``weights`` columns. ``size`` is a row's token count and
    defaults to the word count of ``text``. The budget is allocated in proportion to each schedule's
    integral, and tokens that a source cannot supply within ``max_passes`` are redistributed. A row
    is sampled whole, once per entry in ``positions``, so a source's ``taken`` tokens are within
    half a document of its ``target``.

    Null is treated as its own source. Sources without a schedule and rows of size 0 or null are not
    sampled. Null and negative weights count as 0. Rows with duplicate or null ids are all kept and
    are adjacent in the shuffle order. Results are deterministic regardless of partitioning.
    Texts are never truncated, and empty input produces an empty result.
    """
    plan = _build_plan(docs, schedules, budget, size, id_col, source_col)
    doc_cols = [
        f"doc.{quoted(name)}"
        for name in docs.columns
        if name.lower() not in PLAN_COLUMNS
    ]
    return project(plan, *doc_cols, *PLAN_COLUMNS)


def mix_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: TokenBudget = TokenBudget(),
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row once per position assigned by :func:`plan_curriculum`, in training order.

    The input columns are preserved. Rows are range-partitioned and sorted, so reading the output
    files in filename order reproduces the training order.
    """
    plan = _build_plan(docs, schedules, budget, size, id_col, source_col)
    exploded = plan.selectExpr("doc", "source", "explode(positions) AS position")
    return exploded.orderBy("position", "source").select("doc.*")


def with_training_order(
    docs: DataFrame, output_col: str = "training_order"
) -> DataFrame:
    """Add a 0-based row index to a saved mix, since Spark does not read files in order.

    Input that is not backed by Parquet files is materialized first, preserving its row order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = stored(docs, "mix")
        metadata = docs.metadataColumn("_metadata")
    rows = docs.select(metadata["file_path"], metadata["row_index"], struct("*"))
    indexed = rows.toDF("file", "row", "doc")
    offset = "sum(n_rows) OVER (ORDER BY file) - n_rows"
    files = project(
        aggregate(indexed, "file", n_rows="max(row) + 1"), "file", earlier=offset
    )
    doc_cols = [
        f"doc.{quoted(name)}"
        for name in docs.columns
        if name.lower() != output_col.lower()
    ]
    with_offsets = lookup(indexed, stored(files, "file-sizes"), "file")
    return project(with_offsets, *doc_cols, **{output_col: "earlier + row"})


def _build_plan(
    docs: DataFrame,
    schedules: DataFrame,
    budget: TokenBudget,
    size: Column | None,
    id_col: str,
    source_col: str,
) -> DataFrame:
    """Build the sampling plan, with each input row nested in the ``doc`` struct.

    To avoid processing a whole source in one task, rows are split into buckets (``stretch``) by the
    leading bits of their shuffle key (``lot``). Bucket totals give each bucket's starting offset,
    so running sums can be computed independently within each bucket.
    """
    require(budget.share >= 0 and budget.max_passes >= 0, "a budget cannot be negative")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (num_partitions * BUCKETS_PER_PARTITION).bit_length()
    shuffle_key = xxhash64(lit(budget.seed), col(quoted(id_col)))
    rows = docs.select(
        _source_key(as_text_column(source_col)).alias("source"),
        shiftright(shuffle_key, 64 - bucket_bits).alias("stretch"),
        shuffle_key.alias("lot"),
        greatest(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        struct("*").alias("doc"),
    )
    totals = stored(
        aggregate(rows, "source", "stretch", tokens="sum(size)"), "stretch-totals"
    )
    targets = stored(_compute_source_targets(totals, schedules, budget), "targets")
    offset = "sum(tokens) OVER (PARTITION BY source ORDER BY stretch) - tokens"
    buckets = lookup(
        project(totals, "source", "stretch", earlier=offset), targets, "source"
    )

    bucket_window = (
        "PARTITION BY source, stretch ORDER BY lot, size ROWS UNBOUNDED PRECEDING"
    )
    with_midpoints = project(
        rows.join(buckets.hint("merge"), ["source", "stretch"]),
        "*",
        middle=f"earlier + sum(size) OVER ({bucket_window}) - size / 2",
    )
    passes = "if(size = 0, 0, int(greatest(ceil((target - middle) / source_size), 0)))"
    demand = "(middle + pass * source_size) / target * element_at(demands, -1)"
    demands = f"transform(array_repeat(0, passes), (unused, pass) -> {demand})"
    return project(
        project(with_midpoints, "*", passes=passes),
        "*",
        taken="size * passes",
        positions=_inverse_demand_sql(demands),
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that keeps the null source distinct from all named sources."""
    return coalesce(concat(lit("="), source), lit(""))


def _compute_source_targets(
    totals: DataFrame, schedules: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``weights`` and cumulative ``demands`` per source."""
    keyed_schedules = schedules.select(
        _source_key(as_text_column("source")).alias("source"), "weights"
    )
    clamped = "max(transform(weights, weight -> greatest(double(weight), 0D)))"
    sizes = aggregate(totals, "source", source_size="sum(tokens)")
    sources = sizes.join(
        aggregate(keyed_schedules, "source", listed=clamped), "source", "left"
    )
    step = "(sums, i) -> array_append(sums, sums[i - 1] + (weights[i - 1] + weights[i]) / 2)"
    weighted = project(
        sources,
        "source",
        "source_size",
        weights="if(size(listed) > 1, listed, array_repeat(coalesce(get(listed, 0), 0D), 2))",
        demands=f"aggregate(sequence(1, size(weights) - 1), array(0D), {step})",
        weight="element_at(demands, -1) / (size(weights) - 1)",
        supply=f"source_size * {float(budget.max_passes)}D",
    )
    # Water-filling: the scarcest sources are capped at their supply, and the rest provide `rate`
    # tokens per unit of weight. The final rate is the maximum over every possible cutoff.
    by_scarcity = "ORDER BY try_divide(supply, weight) NULLS LAST, source ROWS BETWEEN"
    total_budget = f"sum(source_size) OVER () * {float(budget.share)}D"
    allocated = (
        f"sum(supply) OVER ({by_scarcity} UNBOUNDED PRECEDING AND CURRENT ROW) - supply"
    )
    remaining_weight = "sum(weight) OVER (ORDER BY try_divide(supply, weight) DESC NULLS FIRST, source DESC)"
    rates = project(
        weighted,
        "*",
        rate=f"try_divide({total_budget} - ({allocated}), {remaining_weight})",
    )
    target = "least(supply, weight * coalesce(max(rate) OVER (), 0))"
    return project(rates, "source", "source_size", "weights", "demands", target=target)


def _inverse_demand_sql(levels: str) -> str:
    """Build SQL that maps a source's cumulative demand ``levels`` to training positions.

    The weight is linear within each schedule segment, so inverting demand solves a quadratic.
    """
    segment = "greatest(least(size(filter(demands, sum -> sum < level)), size(demands) - 1) - 1, 0)"
    segments = f"transform({levels}, level -> named_struct('level', level, 'piece', {segment}))"
    w_start = "weights[at.piece]"
    w_end = "weights[at.piece + 1]"
    residual = "(at.level - demands[at.piece])"
    root = f"sqrt(greatest({w_start} * {w_start} + 2 * ({w_end} - {w_start}) * {residual}, 0))"
    fraction = f"coalesce(try_divide(2 * {residual}, {w_start} + {root}), 0)"
    return f"transform({segments}, at -> (at.piece + {fraction}) / (size(weights) - 1))"
