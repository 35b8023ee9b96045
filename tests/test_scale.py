"""Scalability checks on query plans and task distribution."""

import re
from contextlib import nullcontext
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support.compare import collect_row_counts, get_input_files, get_query_plan
from tillhouse.catalog import JOBS, JOBS_BY_TOPIC
from tillhouse.models.lineage import MODELS, Lineage
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import copies_apart, join_facts, lookup
from tillhouse.quality.environments import diff_tables
from tillhouse.sources.schemas import OPTIONAL_SOURCES
from tillhouse.storage.table import Partitioning

NUM_ROWS = 240_000
SKEWED_KEY_TEMPLATE = "if(id % 3 = 0, {}, id)"

FORBIDDEN_PLAN_PATTERNS = {
    "Python on the executors": r"EvalPython|InPandas|InArrow|ExistingRDD",
    "a join without a key": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a window over all rows": r"Window[^\n]*\n[^\n]*Sort[^\n]*\n[^\n]*Exchange SinglePartition",
}
REPORTS = [
    job
    for topic in (
        "Customer history",
        "Metrics and reports",
        "Data quality",
        "Fitted models",
    )
    for job in JOBS_BY_TOPIC[topic]
    if "source" in job.__annotations__
]


def assert_scalable(plan: str) -> None:
    assert not [
        violation
        for violation, pattern in FORBIDDEN_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ], plan


def largest_task_share(df: DataFrame) -> float:
    task_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return max(count for _, count in task_counts) / sum(
        count for _, count in task_counts
    )


@pytest.fixture
def settings(spark):
    overridden_keys = []

    def set_sql_conf(name: str, value: str) -> None:
        overridden_keys.append(f"spark.sql.{name}")
        spark.conf.set(overridden_keys[-1], value)

    yield set_sql_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def all_tables_large(no_broadcast, monkeypatch):
    """Treat every table as too large to broadcast, including the date dimension."""
    monkeypatch.setattr("tillhouse.operators.lookup.FIXED_LIST_BYTES", 0)


def test_forbidden_patterns_match_unscalable_plans(spark):
    df = spark.range(10)
    unscalable_dfs = [
        df.mapInArrow(lambda batches: batches, "id LONG"),
        df.join(df.toDF("other")),
        df.selectExpr("rank() OVER (ORDER BY -id)"),
    ]
    for unscalable_df, pattern in zip(unscalable_dfs, FORBIDDEN_PLAN_PATTERNS.values()):
        assert re.search(pattern, get_query_plan(unscalable_df))


def test_every_model_has_a_scalable_plan(spark, small, all_tables_large):
    tables = Lineage(spark, small)
    for name in (
        name for name in MODELS if MODELS[name].inputs[0] not in OPTIONAL_SOURCES
    ):
        plan = get_query_plan(tables[name])
        assert_scalable(plan)
        assert "BroadcastExchange" not in plan, f"{name} broadcasts whatever the size"


@pytest.mark.slow
@pytest.mark.parametrize("job", REPORTS)
def test_job_writes_and_results_have_scalable_plans(
    spark, small, all_tables_large, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        plans.append(get_query_plan(job(spark, small)))
    for plan in plans:
        assert_scalable(plan)
        assert "BroadcastExchange" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("fct_sales_clean", 0), ("fct_returns_unified", 0), ("mart_store_sales_kpis", 2)],
)
def test_small_dimension_joins_do_not_shuffle_facts(
    spark, small, no_broadcast, name, shuffles
):
    assert (
        get_query_plan(Lineage(spark, small)[name]).count("Exchange hashpartitioning")
        == shuffles
    )


def test_predicate_pushdown_and_column_pruning_apply_across_layers(spark, small):
    plan = get_query_plan(Lineage(spark, small)["mart_store_sales_kpis"], "formatted")
    assert "GreaterThan(ss_quantity,0)" in plan
    read_schema = re.search(r"ReadSchema: struct<(ss_.*)>", plan)[1]
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "ss_ticket_number",
        "ss_store_sk",
        "ss_sold_date_sk",
        "ss_quantity",
        "ss_net_paid",
        "ss_net_profit",
    }


def test_filters_are_pushed_down_through_salted_joins(spark, medium, no_broadcast):
    tables = Lineage(spark, medium)
    ticket_column = "ss_ticket_number"
    warehouse_column = "inv_warehouse_sk"
    for df, column, source_column in [
        (JOBS["semantic_sales_mart"](spark, medium), "order_id", ticket_column),
        (JOBS["scd2_as_of_join"](spark, medium), "order_id", ticket_column),
        (tables["sales_transactions"], "order_id", ticket_column),
        (tables["fct_inventory_balance"], "warehouse_id", warehouse_column),
        (tables["inventory_snapshot"], "warehouse_id", warehouse_column),
    ]:
        plan = get_query_plan(df.where(f"{column} = 5"), "formatted")
        assert "_salt" in plan and f"EqualTo({source_column},5)" in plan


def test_inventory_health_mart_shuffles_inventory_once(spark, medium, no_broadcast):
    plan = get_query_plan(Lineage(spark, medium)["mart_inventory_health"])
    agg_keys, inventory_keys, product_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", plan
    )
    assert (
        "item_id" not in agg_keys
        and "_salt" in inventory_keys
        and "_salt" in product_keys
    )


def test_top_products_applies_group_limit_before_shuffle(spark, small):
    plan = get_query_plan(JOBS["top_products_per_category"](spark, small))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_deduplication_partially_aggregates_before_shuffle(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        f"{SKEWED_KEY_TEMPLATE.format(0)} AS key", "id"
    )
    pre_shuffle_plan = get_query_plan(latest_per_key(df, ["key"], ["id"])).split(
        "Exchange"
    )[1]
    assert "partial_max" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("hot_key", "hot_payload", "inputs"),
    [("7", "id", 1), ("NULL", "id", 1), ("7", "0", 64)],
    ids=["one-key", "null-key", "identical-copies"],
)
def test_lookup_distributes_skewed_key_across_tasks(
    spark, no_broadcast, settings, hot_key, hot_payload, inputs
):
    settings("adaptive.enabled", "false")
    fact_df = spark.range(NUM_ROWS, numPartitions=inputs).selectExpr(
        f"{SKEWED_KEY_TEMPLATE.format(hot_key)} AS key",
        f"{SKEWED_KEY_TEMPLATE.format(hot_payload)} AS payload",
    )
    dimension_df = spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS attribute")
    assert largest_task_share(fact_df.join(dimension_df, "key", "left")) > 1 / 3
    with copies_apart() if hot_payload == "0" else nullcontext():
        assert (
            largest_task_share(lookup(fact_df, dimension_df, "key", "left")) < 1.5 / 8
        )


def test_join_facts_handles_skew_on_either_side(spark, settings):
    settings("adaptive.enabled", "false")
    sales_df = spark.range(NUM_ROWS).selectExpr(
        f"{SKEWED_KEY_TEMPLATE.format(7)} AS key", "id AS sale"
    )
    returns_df = spark.range(NUM_ROWS).selectExpr(
        f"{SKEWED_KEY_TEMPLATE.format(8)} AS key", "id AS back"
    )
    joined_df = join_facts(sales_df, returns_df, ["key"])
    assert largest_task_share(joined_df) < 1.5 / 8
    checksum_exprs = ("count(*)", "sum(hash(key, sale, back))")
    assert collect_row_counts(
        joined_df.selectExpr(*checksum_exprs)
    ) == collect_row_counts(
        sales_df.join(returns_df, "key").selectExpr(*checksum_exprs)
    )


def test_partition_assignment_is_independent_of_input_order(
    spark, no_broadcast, settings
):
    settings("adaptive.enabled", "false")
    dimension_df = spark.range(10).toDF("key")

    def get_partition_assignments(*range_args: int):
        fact_df = spark.range(*range_args, numPartitions=1).selectExpr(
            "7L AS key", "id"
        )
        return collect_row_counts(
            lookup(fact_df, dimension_df, "key").selectExpr(
                "id", "spark_partition_id()"
            )
        )

    assert get_partition_assignments(0, 1000, 1) == get_partition_assignments(
        999, -1, -1
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, settings):
    settings("adaptive.advisoryPartitionSizeInBytes", "64k")
    table = warehouse.table("tests", "skewed")
    skewed_partitioning = Partitioning(
        ["part"], f"{SKEWED_KEY_TEMPLATE.format(0)} % 20"
    )
    table.replace(spark.range(NUM_ROWS, numPartitions=16), skewed_partitioning)
    assert len(get_input_files(table.read({0}))) >= 4
    assert table.read().count() == NUM_ROWS


def count_shuffle_tasks(df: DataFrame, key: str) -> int:
    """Count the tasks of the only shuffle on ``key``; assert no aggregate directly precedes it."""
    shuffle_pattern = (
        rf"Exchange hashpartitioning\([^\n]*\b{key}#[^\n]*, (\d+)\), [^\n]*\n([^\n]*)"
    )
    ((num_tasks, child_node),) = re.findall(shuffle_pattern, get_query_plan(df))
    assert "Aggregate" not in child_node
    return int(num_tasks)


def test_order_count_by_product_bounds_task_size(spark, medium, monkeypatch):
    def count_tasks(task_bytes: int) -> int:
        monkeypatch.setattr("tillhouse.operators.relational.TASK_BYTES", task_bytes)
        return count_shuffle_tasks(
            JOBS["query_metrics"](spark, medium, by=["brand"]), "order_id"
        )

    assert count_tasks(500) >= 2 * count_tasks(1000)


@pytest.mark.parametrize(
    "name", ["omnichannel_sales_transactions", "inventory_snapshot"]
)
def test_full_fact_write_partitions_by_month_without_extra_shuffle(
    spark, small, warehouse, name
):
    tables = Lineage(spark, small)
    original_write = DataFrameWriter.parquet
    expected_count = tables[name].count()
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as mock_write:
        tables.store(name, warehouse)
    assert "Exchange hashpartitioning" not in get_query_plan(
        mock_write.call_args.args[0]._df
    )
    assert tables[name].count() == expected_count
    assert all("_month=" in path for path in get_input_files(tables[name]))


def test_return_rates_mart_shuffles_sales_once(spark, small, no_broadcast):
    plan = get_query_plan(Lineage(spark, small)["mart_product_return_rates"])
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    sales_keys, returns_keys = (
        keys for keys in shuffle_keys if "item_id" in keys and "sales_month" in keys
    )
    assert "order_id" not in sales_keys + returns_keys


def test_stored_inventory_is_aggregated_only_after_shuffle(spark, small, warehouse):
    tables = Lineage(spark, small)
    tables.store("fct_inventory_balance", warehouse)
    assert count_shuffle_tasks(tables["mart_inventory_health"], "item_id")


def test_category_mart_deduplicates_orders_without_aggregating_amounts(
    spark, small, no_broadcast
):
    plan = get_query_plan(Lineage(spark, small)["mart_product_category_kpis"])
    order_aggs = re.findall(
        r"Aggregate\(keys=\[[^\]]*order_id[^\]]*\], functions=\[(.*)\]", plan
    )
    assert order_aggs and not any(order_aggs)


def test_diff_tables_aggregates_only_after_shuffle(spark):
    released_df, candidate_df = (
        spark.range(size).selectExpr("nullif(id % 2, 0) AS order_id", "7 AS item_id")
        for size in (2, 5)
    )
    diff_df = diff_tables(released_df, candidate_df, "")
    assert count_shuffle_tasks(diff_df, "order_id")
    assert collect_row_counts(diff_df) == {(None, 7, 2, False): 1, (1, 7, 1, False): 1}
