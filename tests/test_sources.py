"""Tests for CSV feed, TPC-DS export and stored table sources."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, collect_row_counts, run_sql
from tillhouse.analytics.expected_sql import METRICS_BY_CUSTOMER, SCORECARD_TOP_STORES
from tillhouse.analytics.metrics import metrics_by_customer
from tillhouse.analytics.scorecard import scorecard_top_stores
from tillhouse.loading.feeds import load_csv_feed
from tillhouse.models.expected_sql import MART_OMNICHANNEL_PERFORMANCE
from tillhouse.models.jobs import fct_sales_clean, mart_store_sales_kpis
from tillhouse.plans.rebuild import warehouse_build
from tillhouse.sources.csv_feed import DIALECT, RAW_RECORD_COLUMN, read_csv
from tillhouse.sources.landing import LandingFolder, StoredTables, open_sources
from tillhouse.storage.warehouse import Layer, drop_audit_columns

REASON_HEADER = "r_reason_sk,r_reason_id,r_reason_desc\n"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic, deliberately garbled text.
    fragments = [
        *",\"\\\n\r\t #\0'",
        '""',
        "\r\n",
        "\ufeff",
        "é",
        "🛒",
        "\\N",
        "null",
        "n/a",
        "x",
    ]
    rng = random.Random(5)
    texts = [None, "", "y" * 100_000, *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(3000)]
    rows = [
        (row_id, text, rng.choice(texts[:2] + fragments))
        for row_id, text in enumerate(texts)
    ]
    schema = "id INT, middle STRING, last STRING"
    spark.createDataFrame(rows, schema).write.options(**DIALECT).csv(
        str(tmp_path / "feed")
    )
    loaded_df = read_csv(spark, str(tmp_path / "feed"), schema)
    assert sorted(map(tuple, loaded_df.collect())) == [(*row, None) for row in rows]


def test_malformed_records_are_quarantined_once(spark, warehouse, tmp_path):
    # Synthetic feed with deliberately malformed records.
    feed = tmp_path / "reasons.csv"
    feed.write_text(
        REASON_HEADER + '1,R1,"too\nbig"\ntwo,R2,bad key\n3,R3\n4,R4,a,b\n5,R5,\n'
    )
    for _ in range(2):
        result_df = load_csv_feed(spark, "reason", str(feed), 1, warehouse)
        expected_statuses = [
            (1, "loaded"),
            (None, "rejected"),
            (3, "rejected"),
            (4, "rejected"),
            (5, "loaded"),
        ]
        assert collect_row_counts(
            result_df.select("reason_id", "status")
        ) == dict.fromkeys(expected_statuses, 1)
    valid_df = warehouse.table(Layer.BRONZE, "reason_feed").read()
    assert set(
        collect_row_counts(
            valid_df.filter("_ingested_at IS NOT NULL").drop("_ingested_at")
        )
    ) == {
        (1, "R1", "too\nbig"),
        (5, "R5", None),
    }
    rejected_rows = (
        warehouse.table(Layer.BRONZE, "reason_feed_quarantine").read().collect()
    )
    assert {row[RAW_RECORD_COLUMN] for row in rejected_rows} == {
        "two,R2,bad key",
        "3,R3",
        "4,R4,a,b",
    }
    assert all(row["_file"].endswith("reasons.csv") for row in rejected_rows)


def test_feed_with_mismatched_header_loads_nothing(spark, warehouse, tmp_path):
    feed = tmp_path / "reasons.csv"
    feed.write_text("r_reason_sk,r_reason_desc,r_reason_id\n1,swapped,R1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_csv_feed(spark, "reason", str(feed), 1, warehouse)
    assert warehouse.table_names() == []


def test_csv_dialect_can_be_overridden(spark, tmp_path):
    feed = tmp_path / "days.csv"
    feed.write_bytes(b"id;day\r\n1;2024-02-29\r\n")
    df = read_csv(spark, str(feed), "id INT, day DATE", {"sep": ";", "lineSep": "\r\n"})
    assert collect_row_counts(df) == {(1, date(2024, 2, 29), None): 1}


def _select_with_prefix(old_prefix: str, new_prefix: str, excluded_columns: str) -> str:
    return f"SELECT COLUMNS('{old_prefix}_(.*)') AS '{new_prefix}_\\1' FROM (SELECT * EXCLUDE ({excluded_columns})"


_DIRECT_EXCLUDED_COLUMNS = "ds_channel, ds_arrived_at"
_RETURNS_EXCLUDED_COLUMNS = "rt_channel, rt_arrived_at"
_REFUNDED_CUSTOMER_RENAME = "RENAME (rt_customer_sk AS rt_refunded_customer_sk"
_RETURN_AMOUNT_RENAME = "rt_return_amount AS rt_return_amt"
TPCDS_EXPORT = {
    "store_sales": "SELECT * EXCLUDE (ss_arrived_at) FROM store_sales",
    "inventory": "SELECT * EXCLUDE (inv_arrived_at) FROM inventory",
    "ship_mode": "SELECT 1 sm_ship_mode_sk, 'M1' sm_ship_mode_id, 'AIR ' sm_type, '' sm_carrier",
    "web_sales": f"""{_select_with_prefix("ds", "ws", f"{_DIRECT_EXCLUDED_COLUMNS}, ds_call_center_sk")}
        FROM direct_sales WHERE ds_channel = 'Web')""",
    "catalog_sales": f"""{_select_with_prefix("ds", "cs", f"{_DIRECT_EXCLUDED_COLUMNS}, ds_web_site_sk")}
        FROM direct_sales WHERE ds_channel = 'Catalog')""",
    "store_returns": f"""{_select_with_prefix("rt", "sr", _RETURNS_EXCLUDED_COLUMNS)}
        RENAME (rt_order_number AS rt_ticket_number, {_RETURN_AMOUNT_RENAME})
        FROM channel_returns WHERE rt_channel = 'Store')""",
    "web_returns": f"""{_select_with_prefix("rt", "wr", f"{_RETURNS_EXCLUDED_COLUMNS}, rt_store_sk")}
        {_REFUNDED_CUSTOMER_RENAME}, {_RETURN_AMOUNT_RENAME}) FROM channel_returns WHERE rt_channel = 'Web')""",
    "catalog_returns": f"""{_select_with_prefix("rt", "cr", f"{_RETURNS_EXCLUDED_COLUMNS}, rt_store_sk")}
        {_REFUNDED_CUSTOMER_RENAME}) FROM channel_returns WHERE rt_channel = 'Catalog')""",
    "store": """SELECT f_facility_sk::INT AS s_store_sk, f_facility_id AS s_store_id,
        f_name || '   ' AS s_store_name, f_number_employees AS s_number_employees,
        f_sq_ft AS s_floor_space, f_city AS s_city, f_state AS s_state, f_country AS s_country
        FROM facility WHERE f_kind = 'store'""",
    "warehouse": """SELECT f_facility_sk AS w_warehouse_sk, f_facility_id AS w_warehouse_id,
        f_name AS w_warehouse_name, f_sq_ft AS w_warehouse_sq_ft, f_city AS w_city,
        f_state AS w_state, f_country AS w_country FROM facility WHERE f_kind = 'warehouse'""",
    "customer": "SELECT COLUMNS('^c_'), -c_customer_sk AS c_current_addr_sk FROM customer_master",
    "customer_address": "SELECT -c_customer_sk ca_address_sk, COLUMNS('^ca_') FROM customer_master",
}


@pytest.fixture(scope="module")
def tpcds(small, tmp_path_factory) -> str:
    """Write the small dataset as a TPC-DS export and return its path."""
    export_dir = tmp_path_factory.mktemp("tpcds")
    passthrough_tables = (
        "item",
        "date_dim",
        "customer_demographics",
        "promotion",
        "reason",
    )
    for table, statement in (
        TPCDS_EXPORT | {name: f"FROM {name}" for name in passthrough_tables}
    ).items():
        pq.write_table(run_sql(statement, small), export_dir / f"{table}.parquet")
    return str(export_dir)


def test_warehouse_builds_from_tpcds_export(spark, small, tpcds, warehouse):
    row_counts = dict(
        warehouse_build(spark, tpcds, warehouse).drop("schema_name").collect()
    )
    assert (len(row_counts), row_counts["stg_ship_mode"]) == (29, 1)
    omnichannel_df = drop_audit_columns(
        spark.table("stg_gold.mart_omnichannel_performance")
    )
    assert_matches_sql(omnichannel_df, MART_OMNICHANNEL_PERFORMANCE, small)


@pytest.mark.parametrize(
    "name",
    ["store_sales", "direct_sales", "channel_returns", "facility", "customer_master"],
)
def test_tpcds_export_matches_landing_tables(spark, small, tpcds, name):
    export = open_sources(spark, tpcds)
    assert (export.has(name), export.has("customer_updates")) == (True, False)
    converted_df = export.read(name)
    landing_df = LandingFolder(spark, small).read(name)
    assert converted_df.dtypes == landing_df.dtypes
    compared_columns = {
        column: dtype for column, dtype in landing_df.dtypes if dtype != "timestamp"
    }
    trimmed_exprs = [
        f"rtrim({c})" if dtype == "string" else c
        for c, dtype in compared_columns.items()
    ]
    assert collect_row_counts(
        converted_df.select(*compared_columns)
    ) == collect_row_counts(landing_df.selectExpr(*trimmed_exprs))


def test_reports_read_stored_marts_without_raw_tables(spark, small, warehouse):
    mart_store_sales_kpis(spark, small, warehouse)
    gold = StoredTables(warehouse, ["retail_gold"])
    report_df = scorecard_top_stores(spark, gold)
    assert all("mart_store_sales_kpis" in file for file in report_df.inputFiles())
    assert_matches_sql(report_df, SCORECARD_TOP_STORES, small, ordered=True)
    with pytest.raises(FileNotFoundError, match="store_sales"):
        gold.read("store_sales")


def test_metrics_read_stored_silver_fact(spark, small, warehouse):
    fct_sales_clean(spark, small, warehouse)
    silver = StoredTables(warehouse, ["retail_silver"])
    assert_matches_sql(metrics_by_customer(spark, silver), METRICS_BY_CUSTOMER, small)
