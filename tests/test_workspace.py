from unittest.mock import Mock

import pytest

from railgap.workspace import (
    MAX_OPEN_FILES_SETTING,
    ScratchScope,
    SharedPath,
    materialize,
    output_folder,
    shared_folder,
    unsorted_writer,
)
from tests.support import shuffled_columns


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session(master, None))


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        shared_folder(spark).removeprefix("file:") in file for file in df.inputFiles()
    )


def test_scratch_scope_deletes_tables_unless_retained(spark):
    def exists_on_disk(df) -> bool:
        return all(SharedPath(spark, file).exists() for file in df.inputFiles())

    with ScratchScope():
        with ScratchScope() as inner_scope:
            intermediate_df = materialize(spark.range(3))
            result_df = inner_scope.keep(intermediate_df.filter("id > 0"))
        assert not exists_on_disk(intermediate_df) and result_df.count() == 2
    assert not exists_on_disk(result_df)


def test_bucketed_table_avoids_shuffle_and_is_cleaned_up(spark):
    tables_before = spark.catalog.listTables()
    with ScratchScope():
        bucketed_df = materialize(
            spark.range(10).selectExpr("id % 2 AS key"), bucket_by=(4, "key")
        )
        counts_df = bucketed_df.groupBy("key").count()
        assert not shuffled_columns(counts_df) and dict(counts_df.collect()) == {
            0: 5,
            1: 5,
        }
        assert spark.catalog.listTables() == tables_before
    assert not any(
        SharedPath(spark, file).exists() for file in bucketed_df.inputFiles()
    )


def test_failed_write_restores_session_config(spark, configure):
    configure({MAX_OPEN_FILES_SETTING: 3})
    with pytest.raises(OSError), unsorted_writer(spark.range(1)):
        raise OSError
    assert spark.conf.get(MAX_OPEN_FILES_SETTING) == "3"


def test_default_output_folder_is_unique_per_run(spark):
    assert output_folder(spark, None) != output_folder(spark, None)
    assert output_folder(spark, "/reports") == "/reports"
