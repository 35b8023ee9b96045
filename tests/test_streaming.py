"""Streams: one batch or many, in any order, with stops in between."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_matches_sql,
    collect_row_counts,
    get_input_files,
    run_sql,
)
from tests.support.datasets import arrow_table, utc
from tests.support.faults import stopped_while_writing
from tillhouse.storage.scratch import scratch_folder
from tillhouse.storage.warehouse import Layer
from tillhouse.streaming import expected_sql, returns, sales, status
from tillhouse.streaming.runner import STATE_STORE_CONFIG, Pace

STREAMED_TABLES = (
    "store_sales",
    "direct_sales",
    "channel_returns",
    "inventory",
    "customer_updates",
)
NUM_PARTS = 4
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
ARRIVAL_ORDER = "COLUMNS('arrived_at$')"
SHUFFLED_ORDER = "hash(row_number() OVER ())"

JOBS = [
    sales.stream_sales_to_silver,
    sales.stream_channel_daily_kpis,
    status.stream_customer_upserts,
    status.stream_stock_alerts,
    returns.stream_match_returns,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_its_sql(spark, source, job):
    assert_matches_sql(
        job(spark, source), getattr(expected_sql, job.__name__.upper()), source
    )


class StreamSourceSimulator:
    """A landing folder that receives the streamed tables of ``source`` part by part."""

    def __init__(self, source: str, folder: Path, order: str):
        self.folder = str(folder)
        self._tables = {
            name: run_sql(f"FROM {name} ORDER BY {order}", source)
            for name in STREAMED_TABLES
        }
        files = [f"{name}.parquet" for name in STREAMED_TABLES]
        shutil.copytree(source, folder, ignore=shutil.ignore_patterns(*files))
        for name in files:
            (folder / name).mkdir()

    def deliver(self, *parts: int, days_old: int = 0) -> None:
        for part in parts:
            for name, rows in self._tables.items():
                start, end = (
                    len(rows) * edge // NUM_PARTS for edge in (part, part + 1)
                )
                hidden = Path(self.folder, f"{name}.parquet", f"_{part}")
                pq.write_table(rows[start:end], hidden)
                os.utime(hidden, (time.time() - days_old * 86_400,) * 2)
                hidden.rename(hidden.with_name(f"{part}.parquet"))


@pytest.mark.parametrize("job", JOBS)
def test_a_restart_reads_year_old_files_publishes_them_and_leaves_no_working_files(
    spark, awkward, warehouse, tmp_path, job
):
    def working_folders() -> set[Path]:
        return set(
            Path(scratch_folder(spark, "any").removeprefix("file:")).parent.glob("*")
        )

    landing = StreamSourceSimulator(awkward, tmp_path / "landing", SHUFFLED_ORDER)
    before = working_folders()
    landing.deliver(0, 1)
    job(spark, landing.folder, warehouse)
    landing.deliver(2, 3, days_old=365)
    table = job(spark, landing.folder, warehouse)
    assert_matches_sql(table, getattr(expected_sql, job.__name__.upper()), awkward)
    assert working_folders() == before
    for names in warehouse.table_names():
        assert collect_row_counts(spark.table(".".join(names))) == collect_row_counts(
            warehouse.table(*names).read()
        )


def append_landing_file(folder: Path, name: str, rows: list[tuple]) -> None:
    table = folder / f"{name}.parquet"
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows), table / f"{len(list(table.iterdir()))}.parquet"
    )


def test_one_message_rewrites_one_bucket(spark, warehouse, tmp_path):
    def files_after(customers: range, day: int) -> set[str]:
        times = (utc(2024, 1, day),) * 2
        messages = [(day * 1000 + key, key, *[None] * 7, *times) for key in customers]
        append_landing_file(tmp_path, "customer_updates", messages)
        return get_input_files(
            status.stream_customer_upserts(spark, str(tmp_path), warehouse, buckets=16)
        )

    before = files_after(range(300), day=1)
    after = files_after(range(1), day=2)
    assert (len(before), len(before - after)) == (16, 1)


def test_a_late_sale_rewrites_only_the_month_of_its_return(spark, warehouse, tmp_path):
    came_back = [
        (month, "Store", 1, *[None] * 6, utc(2024, month, 15)) for month in (1, 2, 3)
    ]
    append_landing_file(tmp_path, "channel_returns", came_back)
    append_landing_file(tmp_path, "store_sales", [])
    before = returns.stream_match_returns(spark, str(tmp_path), warehouse)
    append_landing_file(tmp_path, "store_sales", [(2, 1, *[None] * 8, utc(2024, 2, 1))])
    after = returns.stream_match_returns(spark, str(tmp_path), warehouse)
    assert set(collect_row_counts(after.select("order_id", "matched"))) == {
        (1, False),
        (2, True),
        (3, False),
    }
    assert len(get_input_files(before) - get_input_files(after)) == 1


@pytest.mark.slow
@pytest.mark.parametrize(
    "order", [ARRIVAL_ORDER, SHUFFLED_ORDER], ids=["by-arrival", "shuffled"]
)
@pytest.mark.parametrize("job", JOBS)
def test_the_table_is_current_after_every_restart(
    spark, awkward, warehouse, tmp_path, job, order
):
    landing = StreamSourceSimulator(awkward, tmp_path / "landing", order)
    assert job(spark, landing.folder, warehouse).isEmpty()
    for parts in ((0,), (2, 1), (3,), ()):
        landing.deliver(*parts)
        table = job(spark, landing.folder, warehouse, ONE_FILE_PER_BATCH)
        assert_matches_sql(
            table, getattr(expected_sql, job.__name__.upper()), landing.folder
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (sales.stream_sales_to_silver, "streamed_sales_lines"),
        (sales.stream_channel_daily_kpis, "channel_daily_kpis"),
        (status.stream_customer_upserts, "current_customers"),
        (status.stream_stock_alerts, "stock_status"),
        (returns.stream_match_returns, "till_arrivals"),
        (returns.stream_match_returns, "matched_returns"),
    ],
)
def test_a_crash_before_or_after_a_write_loses_and_doubles_nothing(
    spark, awkward, warehouse, tmp_path, job, table
):
    landing = StreamSourceSimulator(awkward, tmp_path / "landing", SHUFFLED_ORDER)
    landing.deliver(*range(NUM_PARTS))
    with stopped_while_writing(table, write=3):
        job(spark, landing.folder, warehouse, ONE_FILE_PER_BATCH)
    with stopped_while_writing(table, write=2, finished=True):
        job(spark, landing.folder, warehouse, ONE_FILE_PER_BATCH)
    assert spark.streams.active == []
    resumed = job(spark, landing.folder, warehouse, ONE_FILE_PER_BATCH)
    assert_matches_sql(resumed, getattr(expected_sql, job.__name__.upper()), awkward)


def test_bronze_gets_every_row_once_despite_a_crash(
    spark, awkward, warehouse, tmp_path
):
    landing = StreamSourceSimulator(awkward, tmp_path / "landing", SHUFFLED_ORDER)
    landing.deliver(*range(NUM_PARTS))
    with stopped_while_writing("streamed_store_sales", write=2, finished=True):
        sales.stream_sales_to_silver(
            spark, landing.folder, warehouse, ONE_FILE_PER_BATCH
        )
    sales.stream_sales_to_silver(spark, landing.folder, warehouse, ONE_FILE_PER_BATCH)
    landed = warehouse.table(Layer.BRONZE, "streamed_store_sales").read()
    assert landed.select("_ingested_at").distinct().count() == NUM_PARTS
    every_row = "SELECT ss_ticket_number AS order_id, ss_arrived_at AS arrived_at FROM store_sales"
    assert_matches_sql(landed.select("order_id", "arrived_at"), every_row, awkward)


def test_a_running_stream_picks_up_later_files(spark, awkward, warehouse, tmp_path):
    landing = StreamSourceSimulator(awkward, tmp_path / "landing", ARRIVAL_ORDER)
    job = status.stream_customer_upserts
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            job, spark, landing.folder, warehouse, Pace(every="1 second")
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            landing.deliver(*range(NUM_PARTS))
            # The first wait may end on a look at the folder that began before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
            assert not running.done()
        finally:
            query.stop()
    assert_matches_sql(running.result(), expected_sql.STREAM_CUSTOMER_UPSERTS, awkward)


def test_streams_leave_the_session_as_they_found_it(spark, small):
    sales.stream_channel_daily_kpis(spark, small)
    assert [spark.conf.get(name, None) for name in STATE_STORE_CONFIG] == [None] * len(
        STATE_STORE_CONFIG
    )
