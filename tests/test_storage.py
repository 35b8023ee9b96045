"""Tests for table storage, schemas and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import collect_row_counts, get_input_files
from tests.support.faults import stopped_while_writing
from tillhouse.loading.upkeep import audit_row_counts, compact_tables, retired_folders
from tillhouse.storage.scratch import materialize, shared_folder, temporary_copies
from tillhouse.storage.table import WHOLE_TABLE_PARTITION, Partitioning
from tillhouse.storage.warehouse import Layer, Warehouse, WriteMode

ID_RANGE_PARTITIONING = Partitioning(["tens"], "id DIV 10")


@pytest.fixture
def table(warehouse):
    return warehouse.table("tests", "numbers")


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (collect_ids(snapshot_df), collect_ids(table.read())) == (
        [0, 1, 2],
        [10, 11, 12],
    )


def test_uncommitted_write_does_not_create_table(spark, table):
    with stopped_while_writing("numbers"):
        table.replace(spark.range(3))
    assert not table.exists()
    assert len(table.retired_folders()) == 1
    with pytest.raises(FileNotFoundError):
        table.read()


def test_task_failure_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('broken row'), id) AS id"
    )
    with pytest.raises(Exception, match="broken row"):
        table.replace(failing_df)
    assert collect_ids(table.read()) == [0, 1, 2]


def test_write_conflict_raises_instead_of_losing_update(spark, table):
    def simulate_concurrent_append(existing_df):
        table.append(spark.range(5, 6))
        return existing_df

    table.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        table.rewrite({WHOLE_TABLE_PARTITION}, simulate_concurrent_append)
    assert collect_ids(table.read()) == [0, 1, 5]


def test_batch_append_is_idempotent_and_preserves_existing_files(spark, table):
    assert table.append(spark.range(2), batch=0)
    initial_files = set(table.read().inputFiles())
    assert not table.append(spark.range(2), batch=0)
    assert table.append(spark.range(2), batch=1)
    assert collect_ids(table.read()) == [0, 0, 1, 1]
    assert initial_files < set(table.read().inputFiles())


def test_out_of_order_batch_ids_merge_into_one_range(spark, table):
    for batch_id in (0, 1, 4, 3, 2):
        assert table.append(spark.range(1), batch_id)
    assert (table.pointer().number, table.pointer().batches) == (5, [[0, 4]])


def test_append_matches_columns_by_name_and_rejects_type_changes(spark, table):
    table.append(spark.sql("SELECT 1 AS id, 'a' AS dropped"))
    table.append(spark.sql("SELECT true AS added, 2 AS id"))
    assert set(collect_row_counts(table.read())) == {(1, "a", None), (2, None, True)}
    with pytest.raises(TypeError, match="id is stored as int"):
        table.append(spark.sql("SELECT 'three' AS id"))


def test_rewrite_replaces_only_selected_partitions_and_can_delete_or_move_rows(
    spark, table
):
    table.replace(spark.range(-10, 30, 5), ID_RANGE_PARTITIONING)
    untouched_files = get_input_files(table.read({-1, 2}))
    table.rewrite({0, 1}, lambda df: df.filter("id = 15").selectExpr("id + 11 AS id"))
    assert collect_ids(table.read()) == [-10, 20, 25, 26]
    assert collect_ids(table.read({2})) == [20, 25, 26]
    assert untouched_files < get_input_files(table.read())
    assert [Path(folder).name for folder in table.retired_folders()] == [
        "tens=0",
        "tens=1",
    ]


def test_rewrite_rejects_dropped_columns(spark, table):
    table.replace(spark.sql("SELECT 1 AS id, 'a' AS label"))
    with pytest.raises(ValueError, match="must keep the columns"):
        table.rewrite({WHOLE_TABLE_PARTITION}, lambda df: df.drop("label"))


def test_compaction_preserves_rows_batch_ids_and_retired_folders(
    spark, warehouse, table
):
    table.create(spark.range(0).schema, ID_RANGE_PARTITIONING)
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_row_counts(compact_tables(spark, warehouse, 3)) == {
        ("tests", "numbers", "compacted", 3): 1
    }
    assert len(table.read().inputFiles()) == 1
    assert not table.append(spark.range(1), batch=2)
    assert collect_row_counts(audit_row_counts(spark, warehouse)) == {
        ("tests", "numbers", 3): 1
    }
    retired_paths = [row.folder for row in retired_folders(spark, warehouse).collect()]
    assert [
        Path(folder.removeprefix("file:")).is_dir() for folder in retired_paths
    ] == [True] * 3


def test_catalog_stays_in_sync_with_stored_table(spark, warehouse):
    def store_and_count(num_rows, mode):
        action = warehouse.store(
            "tests", "numbers", lambda: spark.range(num_rows), mode
        )
        return action, spark.table("tests.numbers").count()

    warehouse.create_schema("tests")
    assert store_and_count(2, WriteMode.IF_ABSENT) == ("created", 2)
    assert store_and_count(3, WriteMode.IF_ABSENT) == ("kept", 2)
    assert store_and_count(0, WriteMode.REPLACE) == ("replaced", 0)


def test_catalog_supports_empty_tables_and_schema_evolution(spark, warehouse, table):
    table.create(spark.range(0).schema, ID_RANGE_PARTITIONING)
    assert spark.table("tests.numbers").dtypes == [("id", "bigint")]
    table.append(spark.range(1))
    table.append(spark.sql("SELECT 11L AS id, 'b' AS added"))
    assert collect_row_counts(spark.table("tests.numbers")) == collect_row_counts(
        table.read()
    )


def test_catalog_reflects_last_committed_write_after_crash(spark, table):
    table.replace(spark.range(9, 11), ID_RANGE_PARTITIONING)
    with stopped_while_writing("numbers"):
        table.rewrite({1}, lambda df: df.filter("false"))
    assert collect_ids(spark.table("tests.numbers")) == [9, 10]
    with stopped_while_writing("numbers", finished=True):
        table.append(spark.range(1), batch=1)
    assert not table.append(spark.range(1), batch=1)
    assert collect_ids(spark.table("tests.numbers")) == [0, 9, 10]


@pytest.mark.parametrize("name", ["", "..", "a/b", "a b", "x`; DROP"])
def test_unsafe_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="plain name"):
        warehouse.table("tests", name)


def test_only_dev_target_uses_retail_schemas():
    schemas = [Layer.GOLD.schema(target) for target in ("dev", "stg", "anything")]
    assert schemas == ["retail_gold", "stg_gold", "stg_gold"]


def test_scratch_files_are_written_to_shared_folder(spark):
    shared_path = shared_folder(spark).removeprefix("file:")
    assert all(
        shared_path in file for file in materialize(spark.range(3), "test").inputFiles()
    )
    assert shared_path in Warehouse.scratch(spark).root


def test_context_exit_deletes_temporary_copies_and_keeps_persistent_ones(spark):
    with temporary_copies(spark):
        temp_df = materialize(spark.range(3), "step")
        temp_files = temp_df.inputFiles()
        result_df = materialize(temp_df, "result", lasting=True)
    assert not any(Path(file.removeprefix("file:")).exists() for file in temp_files)
    assert collect_ids(result_df) == [0, 1, 2]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.test:7077", "local-cluster[2,1,512]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
