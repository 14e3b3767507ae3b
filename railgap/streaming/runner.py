"""Helpers for reading a table as a stream and processing all available micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from railgap import schemas
from railgap.sources.tables import read_table
from railgap.workspace import ScratchScope, SharedPath, scratch_table


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's Parquet file or directory as a stream, using its declared schema.

    By default a batch includes all pending files, so a backlog rewrites each target partition only once.
    Ridership's hourly columns are inferred from the files present at startup.
    """
    has_files = SharedPath(spark, f"{data_dir}/{table_name}.parquet").size() > 0
    reader = spark.readStream.schema(
        read_table(spark, data_dir, table_name).schema
        if has_files
        else schemas.TABLES[table_name]
    )
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def process_available_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame], None], job_dir: str
) -> None:
    """Call ``process_batch`` on each available micro-batch of new or updated rows, then return.

    An interrupted batch is replayed on restart, so ``process_batch`` must be idempotent. Its
    scratch tables are deleted after each batch.
    """
    spark = stream.sparkSession

    def materialize_and_process(batch: DataFrame, _batch_id: int) -> None:
        # The streaming session cannot re-plan joins at runtime (AQE), so read the batch in the caller's session.
        with ScratchScope(), scratch_table(batch, reader=spark) as materialized_df:
            process_batch(materialized_df)

    (
        stream.writeStream.outputMode("update")
        .foreachBatch(materialize_and_process)
        .option("checkpointLocation", f"{job_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
