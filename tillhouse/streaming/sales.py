"""Stream sales into the bronze, silver and daily gold tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import exact_sum
from tillhouse.loading.appends import append_delivery
from tillhouse.models import bronze
from tillhouse.models.lineage import Lineage
from tillhouse.models.lines import (
    MEASURES,
    STORE_LINE_KEY,
    channel_lines,
    get_dated_sales,
    with_default_keys,
    with_store,
)
from tillhouse.operators.relational import aggregate, project, union_by_name
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.table import WHOLE_TABLE_PARTITION, Partitioning
from tillhouse.storage.warehouse import (
    Layer,
    Warehouse,
    resolve_warehouse,
    drop_audit_columns,
)
from tillhouse.streaming.novelty import drain, fingerprint, deduplicate_stream
from tillhouse.streaming.runner import AVAILABLE_NOW, Flow, Pace, run_flows


def stream_sales_to_silver(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest all store sales into bronze and append valid, deduplicated lines to silver.

    Rows that differ only in arrival time are duplicates; corrections differ in other columns and
    are kept. Duplicates can arrive arbitrarily late, so streaming state would grow as large as the
    fact table. Instead, silver stores a fingerprint per line, and each batch is checked against
    the keys and fingerprints in only the monthly partitions of its order dates.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    bronze_table = warehouse.table(Layer.BRONZE, "streamed_store_sales")
    silver_table = warehouse.table(Layer.SILVER, "streamed_sales_lines")
    models = Lineage(spark, source)
    dedup_key = [*STORE_LINE_KEY, "_fingerprint"]

    def with_fingerprint(df: DataFrame) -> DataFrame:
        data_columns = df.drop("arrived_at").columns
        return project(df, *data_columns, _fingerprint=fingerprint(data_columns))

    def build_silver_lines(batch_df: DataFrame) -> DataFrame:
        deduped_df = with_fingerprint(batch_df.drop("arrived_at").distinct())
        enriched_df = with_store(
            get_dated_sales(deduped_df, models["dim_date"]), models["dim_stores"]
        )
        foreign_keys = ("customer_id", "store_id")
        columns = (
            *STORE_LINE_KEY,
            *foreign_keys,
            "store_name",
            "order_date",
            *MEASURES,
            "_fingerprint",
        )
        return Layer.SILVER.stamp(
            project(with_default_keys(enriched_df, *foreign_keys), *columns)
        )

    def append_to_silver(batch_df: DataFrame, batch_id: int) -> None:
        partitions = silver_table.partitions_of(
            get_dated_sales(batch_df, models["dim_date"])
        )
        # The semi-join lets Spark broadcast a small batch and scan silver without shuffling it.
        batch_keys_df = project(with_fingerprint(batch_df), *dedup_key).distinct()
        existing_df = silver_table.read(partitions).join(
            batch_keys_df, dedup_key, "left_semi"
        )
        silver_table.append(
            build_silver_lines(batch_df).join(existing_df, dedup_key, "left_anti"),
            batch_id,
        )

    raw_df = LandingFolder(spark, source).stream("store_sales", pace.files_per_batch)
    sales_df = bronze.STORE_SALES(raw_df)
    silver_table.create(
        build_silver_lines(sales_df).schema, Partitioning.by_month("order_date")
    )
    run_flows(
        warehouse,
        pace,
        Flow("sales_to_silver", sales_df, append_to_silver),
        Flow("sales_to_bronze", sales_df, partial(append_delivery, bronze_table)),
    )
    return drop_audit_columns(silver_table.read()).drop("_fingerprint")


def stream_channel_daily_kpis(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update daily orders, units, revenue and profit per channel.

    Each line contributes its measures, and each order is counted once per channel and day. All
    metrics are therefore additive, so cost scales with batch size and past sales are not rescanned.
    Days unaffected by a batch keep their audit timestamp.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    gold_table = warehouse.table(Layer.GOLD, "channel_daily_kpis")
    landing = LandingFolder(spark, source)
    group_keys = ("channel", "order_date")

    lines_df = channel_lines(
        bronze.STORE_SALES(landing.stream("store_sales", pace.files_per_batch)),
        bronze.DIRECT_SALES(landing.stream("direct_sales", pace.files_per_batch)),
        Lineage(spark, source)["dim_date"],
    )
    orders_df = project(
        deduplicate_stream(project(lines_df, *group_keys, "order_id")),
        *group_keys,
        total_orders="1L",
    )
    measures_df = project(
        lines_df,
        *group_keys,
        total_units_sold="bigint(quantity)",
        total_revenue="net_revenue",
        total_profit="net_profit",
    )
    increments_df = Layer.GOLD.stamp(
        orders_df.unionByName(measures_df, allowMissingColumns=True).fillna(0)
    )

    def aggregate_kpis(df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            *group_keys,
            total_orders="sum(total_orders)",
            total_units_sold="sum(total_units_sold)",
            total_revenue=exact_sum("total_revenue"),
            total_profit=exact_sum("total_profit"),
            _calculated_at="max(_calculated_at)",
        )

    def merge_into_gold(batch_df: DataFrame, batch_id: int) -> None:
        if not gold_table.rewrite(
            {WHOLE_TABLE_PARTITION},
            lambda existing_df: aggregate_kpis(union_by_name([batch_df, existing_df])),
            batch_id,
        ):
            drain(batch_df)

    gold_table.create(increments_df.schema)
    run_flows(
        warehouse, pace, Flow("channel_daily_kpis", increments_df, merge_into_gold)
    )
    return drop_audit_columns(gold_table.read())
