"""Tests for required-column validation on multi-file tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillhouse.sources.columns import MissingColumns
from tillhouse.sources.landing import LandingFolder

NUM_FILES = 100


def write_small_files(
    source: str, landing_path: Path, table: str
) -> tuple[pa.Table, Path]:
    """Write a table as many identical two-row files. Return the rows and the second file's path."""
    rows = pq.read_table(f"{source}/{table}.parquet")[:2]
    folder = landing_path / f"{table}.parquet"
    folder.mkdir()
    for i in range(NUM_FILES):
        pq.write_table(rows, folder / f"part {i:03d}.parquet")
    return rows, folder / "part 001.parquet"


@pytest.mark.parametrize(
    ("table", "column", "n_rows"),
    [
        ("store_sales", "ss_net_paid", 2),
        ("store_sales", "ss_net_paid", 0),
        ("store_sales", "ss_item_sk", 2),
        ("store_sales", "ss_quantity", 2),
        ("store_sales", "ss_arrived_at", 2),
        ("date_dim", "d_date", 2),
        ("date_dim", "d_day_name", 2),
    ],
)
def test_detects_renamed_column_in_one_of_many_files(
    spark, small, tmp_path, table, column, n_rows
):
    rows, file = write_small_files(small, tmp_path, table)
    pq.write_table(rows[:n_rows].rename_columns({column: "renamed"}), file)
    with pytest.raises(
        MissingColumns, match=f"001.parquet lacks the columns {column}$"
    ):
        LandingFolder(spark, str(tmp_path)).read(table)


def test_nulls_extreme_values_and_empty_files_pass_validation(spark, small, tmp_path):
    rows, file = write_small_files(small, tmp_path, "store_sales")
    quantities = pa.array([None, -2147483647], pa.int32())
    pq.write_table(
        rows.drop("ss_quantity").append_column("SS_QUANTITY", quantities), file
    )
    pq.write_table(rows[:0], file.with_name("empty.parquet"))
    assert (
        LandingFolder(spark, str(tmp_path)).read("store_sales").count() == 2 * NUM_FILES
    )
