"""Storage for intermediate tables and job outputs.

Everything is written under the shared directory set by ``spark.checkpoint.dir``, so intermediate
tables survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Maximum concurrent output files per task, and the Parquet buffer sizes in bytes split among them.
MAX_OPEN_FILES = 64
PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": 64 << 20,
    "parquet.page.size": 1 << 20,
    "parquet.dictionary.page.size": 256 << 10,
}
# Maximum number of scratch table buckets a task can write without sorting its rows.
OPEN_BUCKETS = 16


class SharedPath:
    """A path on any Hadoop-compatible file system available to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    def size(self) -> int:
        """Return the size of this file or directory in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._handle).getLength()
            if self.exists()
            else 0
        )

    def matches(self) -> dict[str, int]:
        """Expand this path as a glob pattern and return the size of each match, keyed by path."""
        return {
            status.getPath().toString(): status.getLen()
            for status in self._files.globStatus(self._handle) or []
        }

    def read_text(self) -> str:
        with closing(self._files.open(self._handle)) as stream:
            return stream.readAllBytes().decode()


class FreshPath(SharedPath):
    """A new, randomly named path under ``parent``. Only these paths support deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def publish(self, text: str, name: str) -> None:
        """Write ``text`` and atomically rename the file to the sibling ``name``, which must not exist."""
        with closing(self._files.create(self._handle, False)) as stream:
            stream.write(text.encode())
        target = self._handle.getParent().suffix(f"/{name}")
        if self._files.exists(target) or not self._files.rename(self._handle, target):
            raise FileExistsError(f"could not publish {target.toString()}")

    def discard(self, relative_path: str = "") -> None:
        """Recursively delete this path, or only ``relative_path`` under it."""
        self._files.delete(self._handle.suffix(f"/{relative_path}"), True)

    def discard_on_exit(self) -> None:
        self._files.deleteOnExit(self._handle)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railgap-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new path under the shared directory."""
    return out_dir or FreshPath(spark, f"{shared_folder(spark)}/railgap/outputs").path


@contextmanager
def unsorted_writer(
    df: DataFrame, files: int = MAX_OPEN_FILES
) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer whose tasks keep up to ``files`` files open instead of sorting rows by file.

    A task that exceeds the limit falls back to sorting its remaining rows.
    """
    conf = df.sparkSession.conf
    original_limit = conf.get(MAX_OPEN_FILES_SETTING)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    conf.set(MAX_OPEN_FILES_SETTING, files + 1)
    try:
        yield df.write.options(
            **{name: size // files for name, size in PARQUET_BUFFER_OPTIONS.items()}
        )
    finally:
        conf.set(MAX_OPEN_FILES_SETTING, original_limit)


class ScratchScope(ExitStack):
    """A context manager that cleans up its scratch tables and broadcasts on exit. Scopes may be nested."""

    def __enter__(self) -> "ScratchScope":
        self._outer = _current_scope.get()
        self.callback(_current_scope.reset, _current_scope.set(self))
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that outlives this scope."""
        return _materialize_in_scope(self._outer, df)


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def materialize(
    df: DataFrame,
    partition_by: str | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a new scratch table and return a DataFrame that reads it.

    This truncates the lineage and gives the planner accurate size statistics for choosing join strategies.
    The table is deleted when the enclosing :class:`ScratchScope` exits, or on application exit if there is none.

    ``bucket_by`` is ``(num_buckets, column)``. A join on that column alone does not shuffle the table.
    """
    return _materialize_in_scope(_current_scope.get(), df, partition_by, bucket_by)


def _materialize_in_scope(
    scope: ScratchScope | None,
    df: DataFrame,
    partition_by: str | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> DataFrame:
    spark = df.sparkSession
    table_dir = _write_scratch_table(df, partition_by, bucket_by)
    if scope is None:
        table_dir.discard_on_exit()
    else:
        scope.callback(table_dir.discard)
    if bucket_by is None:
        return spark.read.schema(df.schema).parquet(table_dir.path)
    # Bucketing metadata comes only from the catalog. The DataFrame and files stay valid after the drop.
    try:
        return spark.table(_catalog_name(table_dir))
    finally:
        spark.sql(f"DROP TABLE {_catalog_name(table_dir)}")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, destroying it when the enclosing :class:`ScratchScope` exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if scope := _current_scope.get():
        scope.callback(broadcast_var.destroy)
    return broadcast_var


@contextmanager
def scratch_table(df: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the table in the ``reader`` session and delete it on exit."""
    table_dir = _write_scratch_table(df)
    try:
        yield reader.read.schema(df.schema).parquet(table_dir.path)
    finally:
        table_dir.discard()


def _write_scratch_table(
    df: DataFrame,
    partition_by: str | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> FreshPath:
    table_dir = FreshPath(
        df.sparkSession, f"{shared_folder(df.sparkSession)}/railgap/scratch"
    )
    if bucket_by is None:
        df.write.parquet(table_dir.path, mode="errorifexists", partitionBy=partition_by)
    else:
        with unsorted_writer(df, OPEN_BUCKETS) as writer:
            # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
            writer.bucketBy(*bucket_by).saveAsTable(
                _catalog_name(table_dir),
                "parquet",
                "errorifexists",
                partition_by,
                path=table_dir.qualified(),
            )
    return table_dir


def _catalog_name(table_dir: FreshPath) -> str:
    return f"railgap_scratch_{table_dir.name}"
