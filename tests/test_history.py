"""Tests for slowly changing dimensions (SCDs)."""

from datetime import date

import pytest

from tests.support.compare import assert_matches_sql, collect_row_counts
from tests.support.datasets import copy_with_overrides, utc, write_tables
from tests.support.faults import stopped_while_writing
from tillhouse.history import expected_sql, jobs, loyalty, reports
from tillhouse.history.snapshots import apply_snapshot
from tillhouse.sources.landing import StoredTables
from tillhouse.storage.warehouse import Layer

OPEN_END_DATE = date(9999, 12, 31)

JOBS = [
    jobs.scd0_retain,
    jobs.scd1_overwrite,
    jobs.scd1_merge,
    jobs.scd2_apply,
    jobs.scd2_snapshot_check,
    jobs.scd3_shift,
    jobs.scd4_split,
    jobs.scd6_hybrid,
    reports.scd2_current,
    reports.scd2_point_in_time,
    reports.scd2_as_of_join,
    reports.revenue_by_historical_city,
    loyalty.customer_history_etl,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_expected_sql(spark, source, job):
    assert_matches_sql(
        job(spark, source), getattr(expected_sql, job.__name__.upper()), source
    )


def make_change_event(update_id, city, tier, changed_at, arrived=None) -> tuple:
    """A message about one customer, who is made up for the tests."""
    record = (1, "Mai", city, None, None, tier, None, None)
    return (update_id, *record, changed_at, arrived or changed_at)


def test_city_change_in_scd_types_1_2_and_3(spark, tmp_path):
    signup_date = date(2023, 1, 1)
    move_date = date(2024, 1, 1)
    source = write_tables(
        tmp_path,
        customer_master=[(1, "C1")],
        customer_updates=[
            make_change_event(1, "Huế", "Silver", utc(2023, 1, 1)),
            make_change_event(2, "Đà Lạt", "Gold", utc(2024, 1, 1, 8)),
        ],
    )
    assert jobs.scd1_overwrite(spark, source).first()[:4] == (1, "C1", "Đà Lạt", "Gold")
    assert set(collect_row_counts(jobs.scd2_apply(spark, source))) == {
        ("SK_1_2023-01-01", 1, "Mai", "Huế", "Silver", signup_date, move_date, False),
        ("SK_1_2024-01-01", 1, "Mai", "Đà Lạt", "Gold", move_date, OPEN_END_DATE, True),
    }
    assert jobs.scd3_shift(spark, source).collect() == [
        (1, "Mai", "Đà Lạt", "Huế", "Gold", "Silver", move_date)
    ]
    cities_by_date = {
        date(2022, 12, 31): [],
        date(2023, 6, 15): ["Huế"],
        move_date: ["Đà Lạt"],
    }
    for day, cities in cities_by_date.items():
        assert [
            r.city for r in reports.scd2_point_in_time(spark, source, day).collect()
        ] == cities


def test_late_arriving_change_turns_noop_update_into_new_version(spark, tmp_path):
    updates = [
        make_change_event(1, "Home", "Gold", utc(2022, 1, 1)),
        make_change_event(2, "Home", "Gold", utc(2022, 9, 1)),
        make_change_event(3, "Away", "Gold", utc(2022, 5, 1), arrived=utc(2024, 6, 1)),
    ]
    versions_df = jobs.scd2_apply(
        spark, write_tables(tmp_path, customer_updates=updates)
    )
    assert sorted(
        collect_row_counts(versions_df.select("valid_from", "valid_to", "city"))
    ) == [
        (date(2022, 1, 1), date(2022, 5, 1), "Home"),
        (date(2022, 5, 1), date(2022, 9, 1), "Away"),
        (date(2022, 9, 1), OPEN_END_DATE, "Home"),
    ]


@pytest.fixture(scope="module")
def scattered_batches(awkward, tmp_path_factory) -> list[str]:
    """Split the change feed into two out-of-order batches, followed by a replay of the first."""
    return [
        copy_with_overrides(
            awkward,
            tmp_path_factory.mktemp("batch"),
            customer_updates=f"FROM customer_updates WHERE hash(update_id) % 2 = {bucket}",
        )
        for bucket in (0, 1, 0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.scd1_overwrite,
        jobs.scd2_apply,
        jobs.scd3_shift,
        jobs.scd4_split,
        jobs.scd6_hybrid,
    ],
)
def test_out_of_order_and_replayed_batches_match_full_load(
    spark, awkward, scattered_batches, warehouse, job
):
    for batch in scattered_batches:
        dimension_df = job(spark, batch, warehouse)
    assert_matches_sql(
        dimension_df, getattr(expected_sql, job.__name__.upper()), awkward
    )


def test_scd1_merge_upserts_latest_contacts_and_preserves_original_name(
    spark, awkward, scattered_batches, warehouse
):
    first_df, _, last_df = (
        jobs.scd1_merge(spark, batch, warehouse) for batch in scattered_batches
    )
    contacts_sql = f"SELECT * EXCLUDE (customer_name) FROM ({expected_sql.SCD1_MERGE})"
    assert_matches_sql(last_df.drop("customer_name"), contacts_sql, awkward)
    columns = ("customer_id", "customer_name")
    assert collect_row_counts(first_df.select(*columns)) <= collect_row_counts(
        last_df.select(*columns)
    )


@pytest.mark.parametrize("job", [jobs.scd0_retain, jobs.scd2_snapshot_check])
def test_job_is_idempotent(spark, awkward, warehouse, job):
    assert collect_row_counts(job(spark, awkward, warehouse)) == collect_row_counts(
        job(spark, awkward, warehouse)
    )


def test_replayed_merge_preserves_original_run_time(spark, awkward, warehouse):
    first_run = collect_row_counts(
        jobs.scd1_merge(spark, awkward, warehouse, run_time=utc(2030, 1, 1))
    )
    assert (
        collect_row_counts(
            jobs.scd1_merge(spark, awkward, warehouse, run_time=utc(2031, 1, 1))
        )
        == first_run
    )


@pytest.mark.parametrize("table", ["customer_scd2", "customer_scd2_changes"])
def test_failed_batch_leaves_dimension_consistent(spark, awkward, warehouse, table):
    with stopped_while_writing(table, write=3):
        jobs.scd2_apply(spark, awkward, warehouse)
    dimension_df = warehouse.table(Layer.SILVER, "customer_scd2").read()
    assert (
        dimension_df.filter("is_current").count()
        == dimension_df.select("customer_id").distinct().count()
        > 0
    )
    assert_matches_sql(
        jobs.scd2_apply(spark, awkward, warehouse), expected_sql.SCD2_APPLY, awkward
    )


def test_apply_snapshot_ignores_untracked_columns_and_stale_snapshots(spark, warehouse):
    table = warehouse.table("tests", "snapshots")

    def apply_rows(year, *rows) -> bool:
        snapshot_df = spark.createDataFrame(
            rows, "code STRING, city STRING, note STRING"
        )
        return apply_snapshot(table, snapshot_df, "code", ["city"], utc(year, 6, 1))

    assert apply_rows(2020, ("a", None, "first"), ("b", "Kept", "first"))
    assert not apply_rows(2021, ("a", None, "only the note differs"))
    assert apply_rows(2022, ("a", "Moved", "second"))
    assert not apply_rows(2021, ("a", "Stale", "from an older snapshot"))
    assert apply_rows(2023, ("a", None, "third"))
    history_df = table.read().selectExpr(
        "code", "note", "year(valid_from)", "year(valid_to)"
    )
    assert set(collect_row_counts(history_df)) == {
        ("a", "first", 2020, 2022),
        ("a", "second", 2022, 2023),
        ("a", "third", 2023, None),
        ("b", "first", 2020, None),
    }


def test_reports_require_only_stored_dimension_and_fact_tables(spark, small, warehouse):
    loyalty.customer_history_etl(spark, small, warehouse)
    silver_tables = StoredTables(warehouse, ["retail_silver"])
    for report in (job for job in JOBS if job.__module__ == reports.__name__):
        sql = getattr(expected_sql, report.__name__.upper())
        assert_matches_sql(report(spark, silver_tables), sql, small)
    assert_matches_sql(
        spark.table("retail_silver.customer_scd2"), expected_sql.SCD2_APPLY, small
    )
    assert spark.table("retail_gold.mart_loyalty_tiers").columns[-1] == "_calculated_at"


@pytest.mark.parametrize(
    ("key", "checked"), [("customer_id", "loyalty_tier"), ("customer_name", "email")]
)
def test_snapshot_key_and_tracked_columns_are_configurable(
    spark, tmp_path, key, checked
):
    source = write_tables(
        tmp_path,
        customer_updates=[make_change_event(1, "Hue", "Gold", utc(2023, 1, 1))],
    )
    history_df = jobs.scd2_snapshot_check(spark, source, checked=[checked], key=key)
    assert (history_df.columns[0], history_df.columns[4], history_df.count()) == (
        key,
        checked,
        1,
    )
