from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from cardwarden.sources.warehouse import ConcurrentWriteError, Warehouse


@pytest.fixture
def numbers(spark, warehouse):
    """Return a warehouse whose table `t` has ids 0 and 1 in one part, and 2 and 3 in another."""
    warehouse.ensure_table("t", StructType.fromDDL("id bigint, note string"))
    warehouse.append_table("t", spark.range(2).coalesce(1))
    warehouse.append_table("t", spark.range(2, 4).coalesce(1))
    return warehouse


def ids(warehouse, table="t"):
    return sorted(row.id for row in warehouse.read(table).collect())


def negate(rows):
    return rows.withColumn("id", -col("id"))


def test_ensure_table_creates_empty_table_or_adds_missing_columns(spark, numbers):
    numbers.ensure_table("u", StructType.fromDDL("id bigint"))
    numbers.ensure_table("t", StructType.fromDDL("id string, extra int"))
    assert ids(numbers, "u") == []
    assert numbers.read("t").filter("id = 1").collect() == [(1, None, None)]
    with pytest.raises(LookupError):
        numbers.read("absent")


def test_append_resolves_columns_by_name(spark, numbers):
    appended_df = numbers.append_table(
        "t", spark.createDataFrame([("x", 9)], "note string, id int")
    )
    assert appended_df.collect() == [(9, "x")]
    with pytest.raises(ValueError, match="mistyped"):
        numbers.append_table("t", spark.range(1).toDF("mistyped"))


def test_failed_transaction_rolls_back_all_tables(spark, numbers):
    with pytest.raises(ZeroDivisionError), numbers.transaction() as txn:
        txn.append_all({"t": spark.range(1), "new": spark.range(1)})
        txn.update("t", negate)
        raise ZeroDivisionError
    assert ids(numbers) == [0, 1, 2, 3] and not numbers.has_table("new")


def test_update_rewrites_only_affected_parts_and_preserves_read_snapshots(numbers):
    snapshot_df = numbers.read("t")
    with numbers.transaction() as txn:
        txn.update("t", negate, affected=lambda rows: rows.filter("id = 3"))
    assert ids(numbers) == [-3, -2, 0, 1]
    assert sorted(row.id for row in snapshot_df.collect()) == [0, 1, 2, 3]


def test_updates_do_not_modify_seed_files(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "a folder with spaces")
    spark.range(1, 3, numPartitions=2).write.parquet(source_path)
    warehouse.ensure_table("t", StructType.fromDDL("id bigint"), source_path)
    for expected, condition in (([-1, 2], "id = 1"), ([-2, -1], "id = 2")):
        with warehouse.transaction() as txn:
            txn.update(
                "t",
                negate,
                affected=lambda rows, condition=condition: rows.filter(condition),
            )
        assert ids(warehouse) == expected
    assert sorted(row.id for row in spark.read.parquet(source_path).collect()) == [1, 2]


def test_concurrent_update_and_exclusive_append_do_not_conflict(spark, numbers):
    with numbers.transaction() as update_txn, numbers.transaction() as append_txn:
        update_txn.update("t", negate)
        append_txn.append("t", spark.range(7, 8), exclusive=True)
    with numbers.transaction() as append_txn, numbers.transaction() as update_txn:
        append_txn.append("t", spark.range(8, 9), exclusive=True)
        update_txn.update("t", negate)
    assert ids(numbers) == [-7, 0, 1, 2, 3, 8]


def test_second_commit_fails_for_conflicting_updates_or_exclusive_appends(
    spark, numbers
):
    for apply_change in (
        lambda txn: txn.update("t", negate),
        lambda txn: txn.append("t", spark.range(7, 8), exclusive=True),
    ):
        with pytest.raises(
            ConcurrentWriteError
        ), numbers.transaction() as outer_txn, numbers.transaction() as inner_txn:
            apply_change(outer_txn)
            apply_change(inner_txn)
    assert ids(numbers) == [-3, -2, -1, 0, 7]


def test_concurrent_table_creations_all_commit(spark, warehouse):
    schema = StructType.fromDDL("id bigint")
    table_names = [f"t{i}" for i in range(24)]
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda name: Warehouse(spark, warehouse.root).ensure_table(
                    name, schema
                ),
                table_names,
            )
        )
    assert all(map(warehouse.has_table, table_names))


def test_table_is_readable_after_old_manifest_is_deleted(spark, numbers, tmp_path):
    (tmp_path / "warehouse" / "versions" / "1" / "manifest.json").unlink()
    assert ids(Warehouse(spark, numbers.root)) == [0, 1, 2, 3]


def test_compaction_merges_parts_and_preserves_rows(numbers):
    numbers.compact("t")
    assert ids(numbers) == [0, 1, 2, 3]
    (part_dir,) = {path.rpartition("/")[0] for path in numbers.read("t").inputFiles()}
    unused_parts = numbers.unused_parts("t", older_than=timedelta(0))
    assert (
        len(unused_parts) == 2
        and not part_dir.endswith(tuple(unused_parts))
        and numbers.unused_parts("t") == []
    )
