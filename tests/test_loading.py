"""Appends, incremental loads, upserts and updates."""

import re
from datetime import date

import pytest

from tests.support.compare import (
    assert_matches_sql,
    collect_row_counts,
    get_input_files,
    get_query_plan,
)
from tests.support.datasets import make_calendar_row, utc, write_tables
from tests.support.faults import stopped_while_writing
from tillhouse.loading import (
    appends,
    corrections,
    expected_sql,
    incremental,
    partitioned,
    store_month_mart,
)
from tillhouse.models import bronze
from tillhouse.models.lineage import Lineage
from tillhouse.storage.table import Partitioning
from tillhouse.storage.warehouse import Layer, drop_audit_columns

JOBS = [
    appends.append_bronze,
    appends.deduplicate_sales_lines,
    incremental.load_incremental,
    corrections.update_where,
    partitioned.write_partitioned_sales,
    store_month_mart.upsert_mart,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_its_sql(spark, source, job):
    assert_matches_sql(
        job(spark, source), getattr(expected_sql, job.__name__.upper()), source
    )


@pytest.mark.parametrize(
    ("job", "table", "write"),
    [
        (appends.append_bronze, "store_sales_deliveries", 2),
        (incremental.load_incremental, "stock_counts", 3),
        (corrections.update_where, "sales_ledger", 2),
        (corrections.update_where, "sales_ledger", 3),
        (store_month_mart.upsert_mart, "mart_store_month", 1),
        (store_month_mart.upsert_mart, "mart_store_month", 2),
        (store_month_mart.upsert_mart, "latest_sales_lines", 2),
    ],
)
def test_a_stopped_load_can_be_repeated_and_then_writes_nothing(
    spark, awkward, warehouse, job, table, write
):
    def pointers():
        return [warehouse.table(*names).pointer() for names in warehouse.table_names()]

    with stopped_while_writing(table, write):
        job(spark, awkward, warehouse)
    for names in warehouse.table_names():
        warehouse.table(*names).read().collect()
    resumed = job(spark, awkward, warehouse)
    assert_matches_sql(resumed, getattr(expected_sql, job.__name__.upper()), awkward)
    finished = pointers()
    job(spark, awkward, warehouse)
    assert pointers() == finished
    for names in warehouse.table_names():
        assert collect_row_counts(spark.table(".".join(names))) == collect_row_counts(
            warehouse.table(*names).read()
        )


def test_each_delivery_has_one_ingestion_time_of_its_own(spark, small, warehouse):
    appends.append_bronze(spark, small, warehouse)
    stored = warehouse.table(Layer.BRONZE, "store_sales_deliveries").read()
    stamps = stored.select("batch_number", "_ingested_at").distinct().collect()
    assert len(stamps) == len({stamp for _, stamp in stamps}) == 3


def test_an_incremental_run_keeps_the_files_of_quiet_periods(
    spark, warehouse, tmp_path
):
    counts = [
        (0, 1, 1, 10, utc(2023, 1, 1)),
        (900, 1, 1, 20, utc(2023, 1, 2)),
        (900, 1, 1, None, utc(2024, 6, 1)),
    ]
    source = write_tables(tmp_path / "raw", inventory=counts)
    first = incremental.load_incremental(
        spark, source, warehouse, [utc(2024, 1, 1)], full_runs=0
    )
    second = incremental.load_incremental(
        spark, source, warehouse, cutoffs=[], first_run=2
    )
    assert set(collect_row_counts(second.drop("arrived_at"))) == {
        (0, 1, 1, 10, 1),
        (900, 1, 1, None, 2),
    }
    assert len(set(first.inputFiles()) & set(second.inputFiles())) == 1


def test_an_update_reads_old_values_and_rewrites_only_where_it_matches(
    spark, warehouse
):
    table = warehouse.table("tests", "pairs")
    rows = spark.createDataFrame(
        [(1, 1, 2), (1, None, 3), (2, 9, 4)], "part INT, a INT, b INT"
    )
    table.replace(rows, Partitioning(["folder"], "part"))
    quiet = get_input_files(table.read({2}))
    assert corrections.update_table(table, "a < b", {"a": "b", "b": "a"})
    assert set(collect_row_counts(table.read())) == {(1, 2, 1), (1, None, 3), (2, 9, 4)}
    assert get_input_files(table.read({2})) == quiet
    assert not corrections.update_table(table, "a < b", {"a": "b", "b": "a"})
    with pytest.raises(ValueError, match="unknown columns: c"):
        corrections.update_table(table, "true", {"c": "1"})


def test_correcting_one_day_of_the_ledger_leaves_the_other_months_alone(
    spark, small, warehouse
):
    before = corrections.update_where(spark, small, warehouse, condition="false")
    day = before.dropna().first().date_id
    after = corrections.update_where(
        spark, small, warehouse, condition=f"date_id = {day}"
    )
    assert (
        len(get_input_files(before) - get_input_files(after))
        == 1
        < len(get_input_files(before))
    )


def test_a_date_range_reads_only_its_months_and_a_rewrite_doubles_nothing(
    spark, small, warehouse
):
    partitioned.write_partitioned_sales(spark, small, warehouse)
    days = partitioned.write_partitioned_sales(spark, small, warehouse)
    june = spark.sql("FROM retail_silver.sales_by_month SELECT * WHERE sales_month = 6")
    assert re.search(
        r"PartitionFilters:.*>= 202306.*<= 202312", get_query_plan(days, "formatted")
    )
    assert re.search(
        r"PartitionFilters:.*sales_month#\d+ = 6", get_query_plan(june, "formatted")
    )
    assert_matches_sql(days, expected_sql.WRITE_PARTITIONED_SALES, small)


def test_an_upsert_restamps_only_the_groups_that_change(spark, warehouse, tmp_path):
    def sale(ticket, store, arrival_day, quantity=1, date_key=1):
        return (
            ticket,
            1,
            1,
            store,
            date_key,
            None,
            quantity,
            5,
            5,
            1,
            utc(2024, 1, arrival_day),
        )

    originals = [sale(ticket, store=ticket, arrival_day=10) for ticket in range(1, 6)]
    later = [
        sale(2, store=2, arrival_day=20),
        sale(3, store=3, arrival_day=20, quantity=0),
        sale(4, store=9, arrival_day=20, date_key=2),
        sale(5, store=8, arrival_day=1),
    ]
    days = [
        make_calendar_row(1, date(2024, 1, 1)),
        make_calendar_row(2, date(2024, 2, 1)),
    ]
    source = write_tables(
        tmp_path / "raw", store_sales=originals + later, date_dim=days
    )
    tables = Lineage(spark, source)
    sales = bronze.STORE_SALES(tables["store_sales"])
    totals = store_month_mart.StoreMonthMart(warehouse, tables["dim_date"])

    def stamps():
        return {
            (r.sales_month, r.store_id): r._calculated_at
            for r in totals.mart.read().collect()
        }

    is_original = sales.arrived_at == utc(2024, 1, 10)
    totals.apply(sales.filter(is_original))
    before = stamps()
    totals.apply(sales.filter(~is_original))
    after = stamps()
    # Ticket 2 is only sent again, 3 is voided, 4 moves, and the row for 5 is out of date.
    assert after.pop((2, 9)) > before[1, 4]
    assert after == {group: before[group] for group in [(1, 1), (1, 2), (1, 5)]}


def test_the_upserted_mart_equals_a_rebuild_for_any_cut(spark, awkward, warehouse):
    tables = Lineage(spark, awkward)
    totals = store_month_mart.StoreMonthMart(warehouse, tables["dim_date"])
    for part in (3, 0, 2, 0, 1):
        totals.apply(
            bronze.STORE_SALES(tables["store_sales"]).filter(
                f"pmod(hash(*), 3) = {part}"
            )
        )
    assert_matches_sql(
        drop_audit_columns(totals.mart.read()), expected_sql.UPSERT_MART, awkward
    )
