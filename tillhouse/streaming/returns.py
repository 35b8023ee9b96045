"""Incrementally match store returns to their sales.

A watermarked stream-stream join would send a hot key to one task, drop late rows and withhold
the final unmatched returns. Instead, events are stored in a table partitioned by month, and each
batch recomputes matches only for its own line keys, within the match window of its arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.dates import MICROS_PER_DAY, floor_div, month_number, utc_day
from tillhouse.loading.appends import append_delivery, with_batch_metadata
from tillhouse.models import bronze
from tillhouse.models.lines import STORE_LINE_KEY, with_sales_line_key
from tillhouse.operators.lookup import copies_apart, join_facts, lookup, anti_join
from tillhouse.operators.relational import project, union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.scratch import materialize, temporary_copies
from tillhouse.storage.table import Partitioning, Table
from tillhouse.storage.warehouse import Layer, Warehouse, resolve_warehouse
from tillhouse.streaming.runner import AVAILABLE_NOW, Flow, Pace, run_flows

# How long before and after a return its sale may arrive, in microseconds (inclusive bounds).
SALE_LOOKBACK_MICROS = 90 * MICROS_PER_DAY
SALE_LOOKAHEAD_MICROS = 30 * MICROS_PER_DAY
MATCH_WINDOW_MICROS = SALE_LOOKBACK_MICROS + SALE_LOOKAHEAD_MICROS

MATCH_SCHEMA = """
    order_id BIGINT, item_id BIGINT, return_arrived_at TIMESTAMP_LTZ, return_quantity INT,
    return_amount DECIMAL(12, 2), sale_arrived_at TIMESTAMP_LTZ, sold_quantity INT,
    net_paid DECIMAL(12, 2), matched BOOLEAN"""


def stream_match_returns(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per store return and matching sale, or one row for an unmatched return.

    An unmatched row is replaced by matched rows if a sale later arrives within the match window.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    events_table = warehouse.table(Layer.BRONZE, "till_arrivals")
    matches_table = warehouse.table(Layer.SILVER, "matched_returns")
    events_df = _read_store_events(LandingFolder(spark, source), pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        steps = (
            lambda: append_delivery(events_table, batch_df, batch_id),
            lambda: _rematch_returns(batch_df, batch_id, events_table, matches_table),
        )
        run_concurrently(batch_df.sparkSession, lambda step: step(), steps)

    events_table.create(
        with_batch_metadata(events_df, 0).schema,
        Partitioning.by_month(utc_day("arrived_at")),
    )
    matches_table.create(
        StructType.fromDDL(MATCH_SCHEMA),
        Partitioning.by_month(utc_day("return_arrived_at")),
    )
    run_flows(warehouse, pace, Flow("match_returns", events_df, process_batch))
    return matches_table.read()


def _read_store_events(landing: LandingFolder, pace: Pace) -> DataFrame:
    """Union store sales and store returns into a single event stream."""

    def select_event_columns(df: DataFrame, **measures: str) -> DataFrame:
        return project(df, *STORE_LINE_KEY, "arrived_at", **measures)

    sales_df = bronze.STORE_SALES(landing.stream("store_sales", pace.files_per_batch))
    returns_df = bronze.RETURNS(landing.stream("channel_returns", pace.files_per_batch))
    store_returns_df = with_sales_line_key(returns_df).filter("channel = 'Store'")
    return union_by_name(
        [
            select_event_columns(
                sales_df,
                quantity="raw_quantity",
                amount="raw_net_paid",
                is_return="false",
            ),
            select_event_columns(
                store_returns_df,
                quantity="return_quantity",
                amount="return_amount",
                is_return="true",
            ),
        ]
    )


def _rematch_returns(
    batch_df: DataFrame, batch_id: int, events_table: Table, matches_table: Table
) -> None:
    """Recompute matches for returns that are in the batch or could match one of its sales.

    Only the monthly partitions that contain such returns are rewritten.
    """

    def get_related_events(
        df: DataFrame, predicate: str, lookback_micros: int, lookahead_micros: int
    ) -> DataFrame:
        """Filter batch events, and earlier ones with ``df``'s line keys in nearby months."""
        history_df = events_table.read(
            _get_months_in_window(df, lookback_micros, lookahead_micros)
        )
        # After a restart, the table may already contain the current batch.
        prior_events_df = project(
            history_df.filter(f"{predicate} AND batch_number < {batch_id}"),
            *batch_df.columns,
        )
        line_keys_df = project(df, *STORE_LINE_KEY).distinct()
        return union_by_name(
            [
                batch_df.filter(predicate),
                lookup(prior_events_df, line_keys_df, STORE_LINE_KEY),
            ]
        )

    def upsert_matches(existing_df: DataFrame) -> DataFrame:
        new_matches_df = match_returns_to_sales(
            returns_df,
            get_related_events(
                returns_df, "NOT is_return", SALE_LOOKBACK_MICROS, SALE_LOOKAHEAD_MICROS
            ),
        )
        line_keys_df = project(returns_df, *STORE_LINE_KEY).distinct()
        return union_by_name(
            [new_matches_df, anti_join(existing_df, line_keys_df, STORE_LINE_KEY)]
        )

    with temporary_copies(matches_table.spark), copies_apart():
        batch_df = materialize(batch_df, "batch")
        returns_df = materialize(
            get_related_events(
                batch_df, "is_return", SALE_LOOKAHEAD_MICROS, SALE_LOOKBACK_MICROS
            ),
            "returns",
        )
        matches_table.rewrite(events_table.partitions_of(returns_df), upsert_matches)


def _get_months_in_window(
    events_df: DataFrame, lookback_micros: int, lookahead_micros: int
) -> set[int]:
    """Return the months (YYYYMM) that overlap the window around any event's arrival time."""
    first_month, last_month = (
        month_number(utc_day(f"timestamp_micros(unix_micros(arrived_at) + {offset}L)"))
        for offset in (-lookback_micros, lookahead_micros)
    )
    month_ranges = (
        project(events_df, first=first_month, last=last_month)
        .dropna()
        .distinct()
        .collect()
    )
    return {
        n
        for first, last in month_ranges
        for n in range(first, last + 1)
        if 1 <= n % 100 <= 12
    }


def match_returns_to_sales(returns_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Left join returns to sales on the line key, within the match window.

    The join key includes a time bucket, so returns and sales that are far apart are never
    compared. A return's window is exactly one bucket long, so it always overlaps two buckets.
    """
    window_start = f"unix_micros(return_arrived_at) - {SALE_LOOKBACK_MICROS}L"
    window_end = f"unix_micros(return_arrived_at) + {SALE_LOOKAHEAD_MICROS}L"
    return_events_df = project(
        returns_df,
        *STORE_LINE_KEY,
        return_arrived_at="arrived_at",
        return_quantity="quantity",
        return_amount="amount",
    )
    sale_events_df = project(
        sales_df,
        *STORE_LINE_KEY,
        sale_arrived_at="arrived_at",
        sold_quantity="quantity",
        net_paid="amount",
        _slice=floor_div("unix_micros(arrived_at)", MATCH_WINDOW_MICROS),
    )
    buckets_expr = f"explode(array({floor_div(window_start, MATCH_WINDOW_MICROS)}, {floor_div(window_end, MATCH_WINDOW_MICROS)})) AS _slice"
    candidates_df = join_facts(
        sale_events_df,
        return_events_df.selectExpr("*", buckets_expr),
        [*STORE_LINE_KEY, "_slice"],
    )
    in_window = f"unix_micros(sale_arrived_at) BETWEEN {window_start} AND {window_end}"
    matched_df = materialize(
        candidates_df.filter(in_window).drop("_slice"), "return-pairs"
    )

    return_key = [*STORE_LINE_KEY, "return_arrived_at"]
    unmatched_df = anti_join(
        return_events_df, project(matched_df, *return_key).distinct(), return_key
    )
    result_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return project(result_df, "*", matched="sale_arrived_at IS NOT NULL")
