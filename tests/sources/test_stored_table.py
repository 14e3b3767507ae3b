import pytest

from railgap.sources import stored_table
from railgap.sources.stored_table import (
    VersionedTable,
    upsert_if_greater,
    upsert_by_key,
)
from railgap.workspace import FreshPath
from tests.support import assert_rows_equal

KEEP_LATEST = upsert_if_greater(["key"], ["version"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "month string, key string, version int"
    )


@pytest.fixture
def table(spark, rows, tmp_path):
    initial_df = rows(("01", "a", 5), ("01", "b", 5), ("02", "c", 5))
    versioned_table = VersionedTable(spark, str(tmp_path), initial_df.schema, "month")
    versioned_table.load(initial_df)
    return versioned_table


def files(table: VersionedTable) -> set[str]:
    return set(table.read().inputFiles())


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_merge_is_idempotent_and_preserves_other_partitions(
    table, rows, configure, monkeypatch, broadcast_keys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(stored_table, "BROADCAST_KEYS", broadcast_keys)
    batch_df = rows(
        ("01", "a", 6),
        ("01", "a", None),
        ("01", "b", 4),
        ("03", "d", 1),
        ("03", "d", 1),
    )
    file_sets = [files(table)]
    for _ in range(2):
        table.merge(batch_df, KEEP_LATEST)
        file_sets.append(files(table))
    assert_rows_equal(
        table.read(), [("01", "a", 6), ("01", "b", 5), ("02", "c", 5), ("03", "d", 1)]
    )
    assert file_sets[0] & file_sets[1] == {
        file for file in file_sets[0] if "part=02" in file
    }
    assert file_sets[1] == file_sets[2]
    assert table.obsolete_files() == []


def test_single_row_update_rewrites_one_file_in_partition(
    spark, rows, configure, tmp_path
):
    configure({"spark.sql.files.maxRecordsPerFile": 10})
    month = "2025/01: a+b %"
    initial_df = rows(*((month, str(key), 1) for key in range(100)))
    table = VersionedTable(spark, str(tmp_path), initial_df.schema, "month")
    table.load(initial_df)
    files_before = files(table)
    table.merge(rows((month, "42", 2)), KEEP_LATEST)
    assert len(files_before) == 10 and len(files_before - files(table)) == 1
    assert_rows_equal(
        table.read(), [(month, str(key), 1 + (key == 42)) for key in range(100)]
    )


def test_interrupted_merge_leaves_table_consistent(table, rows, monkeypatch):
    def failing_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FreshPath, "publish", failing_publish)
        table.merge(rows(("01", "a", 6)), KEEP_LATEST)
    assert_rows_equal(table.read(), [("01", "a", 5), ("01", "b", 5), ("02", "c", 5)])

    orphan_files = table.obsolete_files()
    table.merge(rows(("01", "a", 7)), KEEP_LATEST)
    table.merge(rows(("02", "c", 8)), KEEP_LATEST)
    assert_rows_equal(table.read(), [("01", "a", 7), ("01", "b", 5), ("02", "c", 8)])
    assert orphan_files and table.obsolete_files() == orphan_files


def test_obsolete_files_from_previous_run_are_listed_but_not_deleted(
    spark, table, rows
):
    reopened = VersionedTable(spark, table.folder, table.schema, "month")
    reopened.merge(rows(("02", "c", 6)), KEEP_LATEST)
    assert ["part=02" in file for file in reopened.obsolete_files()] == [True]


def test_small_files_are_compacted_without_data_loss(table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "SMALL_FILES", 0)
    files_before = files(table)
    table.merge(rows(("01", "z", 1)), KEEP_LATEST)
    assert ["part=01" in file for file in files_before - files(table)] == [
        True
    ] and table.read().count() == 4


def test_merge_into_unpartitioned_table(spark, rows, tmp_path):
    initial_df = rows(("01", "a", 5), ("01", "b", 5))
    table = VersionedTable(spark, str(tmp_path), initial_df.schema)
    assert table.read().collect() == []
    for batch_df in (initial_df, rows(("01", "a", 1)), initial_df.limit(0)):
        table.merge(batch_df, upsert_by_key(["key"]))
    assert_rows_equal(table.read(), [("01", "a", 1), ("01", "b", 5)])
