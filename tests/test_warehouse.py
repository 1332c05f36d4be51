"""Tests that warehouse commits are atomic across tables and committed versions are immutable."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from martwright.operators.frames import run_concurrently
from martwright.sources.filesystem import Location
from martwright.sources.scratch import create_scratch_folder, short_lived_scratch
from martwright.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def warehouse(spark, out):
    return Warehouse(spark, f"{out} [2024]")


def test_writes_are_isolated_until_commit(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("numbers", spark.range(3))
        assert txn.read("numbers").count() == 3
        assert "numbers" not in warehouse.snapshot()
    assert warehouse.snapshot().read("numbers").count() == 3


def test_failed_transaction_preserves_previous_version(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("numbers", spark.range(3))
    with pytest.raises(ZeroDivisionError), warehouse.change() as txn:
        txn.replace("numbers", spark.range(9))
        txn.append("others", spark.range(1 // 0))
    assert warehouse.snapshot().table_names == ["numbers"]
    assert warehouse.snapshot().read("numbers").count() == 3


def test_append_resolves_columns_by_name_and_casts_to_schema(spark, warehouse):
    with warehouse.change() as txn:
        txn.create("prices", "id bigint, price decimal(10,2), note string")
        assert txn.read("prices").isEmpty()
        txn.append("prices", spark.sql("SELECT 1.005 AS price, 7 AS id"))
    assert collect_sorted_rows(warehouse.snapshot().read("prices")) == [
        (7, Decimal("1.01"), None)
    ]


def test_resolves_latest_version_and_retains_history(warehouse):
    for version in range(1, 20):
        with warehouse.change() as txn:
            txn.marks["number"] = version
        assert warehouse.version() == version
    with warehouse.change():
        pass
    assert warehouse.version() == 19
    warehouse.reset()
    assert warehouse.snapshot().marks == {}
    assert warehouse.snapshot(7).marks == {"number": 7}


def test_conflicting_concurrent_commit_is_rejected(warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as slow_txn:
        slow_txn.marks["writer"] = "slow"
        with warehouse.change() as quick_txn:
            quick_txn.marks["writer"] = "quick"
    assert warehouse.snapshot().marks == {"writer": "quick"}


def test_replaces_only_partitions_present_in_input(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace_parts("numbers", spark.range(6), col("id") % 3)
        unchanged_files = txn.read_parts("numbers", ["0", "2"]).inputFiles()
        txn.replace_parts("numbers", spark.range(7, 8), col("id") % 3)
    assert collect_sorted_rows(txn.read("numbers")) == [(0,), (2,), (3,), (5,), (7,)]
    assert set(unchanged_files) < set(txn.read("numbers").inputFiles())


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    scratch_dir = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in scratch_dir


def test_short_lived_scratch_removes_only_its_own_folders(spark, tmp_path):
    existing_dir = create_scratch_folder(spark)
    with short_lived_scratch():
        scoped_dirs = [
            create_scratch_folder(spark),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark)]),
        ]
    Location(spark, str(tmp_path)).remove_temporary_folder()
    assert not any(Location(spark, path).exists() for path in scoped_dirs)
    assert Location(spark, existing_dir).exists() and tmp_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_empty_appends_to_existing_table_do_not_grow_manifest(spark, warehouse):
    for row_count in (0, 3, 0, 0, 2):
        with warehouse.change() as txn:
            assert txn.append("numbers", spark.range(row_count)).count() == row_count
    assert (
        len(txn.manifest()["tables"]["numbers"]["folders"]) == warehouse.version() == 3
    )
    assert warehouse.snapshot().read("numbers").count() == 5


def test_lasting_scratch_folder_survives_scope_cleanup(spark):
    with short_lived_scratch():
        scratch_dirs = create_scratch_folder(spark), create_scratch_folder(
            spark, lasting=True
        )
    assert [Location(spark, path).exists() for path in scratch_dirs] == [False, True]
