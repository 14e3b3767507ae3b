"""A versioned, copy-on-write Parquet table that supports batch upserts."""

import json
import urllib.parse
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgap.operators.cleaning import union_batches
from railgap.operators.ranking import first_per_group
from railgap.operators.skew import broadcast_if_small, lookup_join
from railgap.workspace import (
    MAX_OPEN_FILES,
    FreshPath,
    ScratchScope,
    SharedPath,
    unsorted_writer,
)

BROADCAST_KEYS = 500_000
# A merge also compacts a partition's small files when there are too many of them.
SMALL_FILE_BYTES = 4 << 20
SMALL_FILES = 32


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], folders_per_task: int | None = None
) -> None:
    """Overwrite a table partitioned on the ``by`` columns. Large partitions are split across tasks.

    If ``folders_per_task`` is known to be small, tasks write their rows without a shuffle. Otherwise rows
    are rebalanced on the partition columns first, so tasks do not each write many tiny files.
    """
    if folders_per_task and folders_per_task <= MAX_OPEN_FILES:
        with unsorted_writer(df, folders_per_task) as writer:
            writer.partitionBy(*by).parquet(path, mode="overwrite")
    else:
        df.hint("rebalance", *by).write.partitionBy(*by).parquet(path, mode="overwrite")


class MergeRule(NamedTuple):
    """For each ``key``, keep the row that sorts highest on the ``merit`` (precedence) columns, nulls lowest."""

    key: Sequence[str]
    merit: Sequence[str] = ()
    new_wins_ties: bool = False


def upsert_if_greater(key: Sequence[str], precedence: Sequence[str]) -> MergeRule:
    """Return an upsert rule that replaces an existing row only if the new row has higher ``precedence``."""
    return MergeRule(key, precedence)


def upsert_by_key(key: Sequence[str]) -> MergeRule:
    """Return an upsert rule that replaces all existing rows for a key with the new row."""
    return MergeRule(key, new_wins_ties=True)


def insert_if_absent(columns: Sequence[str]) -> MergeRule:
    """Return a rule that inserts a row unless an existing row matches it on ``columns``."""
    return MergeRule(columns)


@dataclass(frozen=True)
class VersionedTable:
    """A table of Parquet files under ``folder/data``, tracked by the latest manifest in ``folder/versions``.

    If ``partition`` is set, each file holds a single value of that column. A commit writes its data files
    once and then publishes a new manifest by atomic rename, so an interruption leaves the table consistent.
    Merge rules are idempotent, so batches can be replayed. Concurrent writers are not supported.

    Replaced files are deleted only if this instance wrote them; :meth:`obsolete_files` lists the rest.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition: str | None = None
    _own_writes: dict[str, FreshPath] = field(
        default_factory=dict, init=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return bool(self._versions())

    def read(self) -> DataFrame:
        return self._scan(self._files()).drop("_file")

    def touched_by(self, batch: DataFrame) -> DataFrame:
        """Return the existing rows in the partitions affected by ``batch``. Other partitions are pruned."""
        return self._scan(self._files_beside(batch)).drop("_file")

    def obsolete_files(self) -> list[str]:
        """List unreferenced files from earlier or interrupted runs, safe to delete when no writer is active."""
        return [
            f"{self.folder}/data/{name}"
            for name in sorted(self._written("*").keys() - self._files().keys())
        ]

    def load(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(self._laid_out(df), self._files())

    def replace_partitions(self, batch: DataFrame, df: DataFrame) -> None:
        """Overwrite the partitions affected by ``batch`` with ``df``."""
        self._commit(self._laid_out(df), self._files_beside(batch))

    def merge(self, batch: DataFrame, rule: MergeRule) -> None:
        """Merge ``batch`` into the table according to ``rule``. The batch is evaluated more than once.

        Conflicts are resolved using only the key and precedence columns, and only files with superseded
        rows need rewriting. Their rows are not shuffled as long as there are few conflicting keys.
        """
        key = F.struct(*rule.key)
        precedence = F.struct(F.lit(0), *rule.merit)
        candidate_files = self._files_beside(batch)
        batch = batch.withColumn("_key", key)
        with ScratchScope():
            resolved_df = _resolve_key_conflicts(
                self._scan(candidate_files).withColumn("_key", key),
                batch,
                precedence,
                rule.new_wins_ties,
            )
            conflicts = broadcast_if_small(resolved_df, BROADCAST_KEYS)
            upsert_keys = conflicts.filter("_won")
            affected_file_rows = (
                upsert_keys.select(F.explode("_files")).distinct().collect()
            )
            files_to_rewrite = {
                urllib.parse.unquote(row[0]) for row in affected_file_rows
            } | _find_files_to_compact(candidate_files)
            unchanged_df = (
                self._scan(files_to_rewrite)
                .withColumn("_key", key)
                .join(upsert_keys, "_key", "left_anti")
            )
            upserts = first_per_group(
                batch.join(upsert_keys, "_key", "left_semi"),
                ["_key"],
                [precedence.desc()],
            )
            new_df = batch.join(conflicts, "_key", "left_anti").unionByName(upserts)
            self._commit(
                unchanged_df.select(*self.schema.names).union(self._laid_out(new_df)),
                files_to_rewrite,
            )

    def _versions(self) -> list[str]:
        return sorted(
            SharedPath(self.spark, f"{self.folder}/versions/*.json").matches()
        )

    def _files(self) -> dict[str, int]:
        """Return the size of each current file, keyed by its relative path ``write_id/part=value/file``."""
        versions = self._versions()
        return (
            json.loads(SharedPath(self.spark, versions[-1]).read_text())
            if versions
            else {}
        )

    def _written(self, write_id: str) -> dict[str, int]:
        file_sizes = SharedPath(
            self.spark, f"{self.folder}/data/{write_id}/part=*/*.parquet"
        ).matches()
        return {
            "/".join(path.split("/")[-3:]): size for path, size in file_sizes.items()
        }

    def _part(self) -> Column:
        if self.partition is None:
            return F.lit("all")
        return F.coalesce(F.col(self.partition).cast("string"), F.lit("null"))

    def _files_beside(self, batch: DataFrame) -> dict[str, int]:
        files = self._files()
        if not (files and self.partition):
            return files
        affected_partitions = {
            row[0] for row in batch.select(self._part()).distinct().collect()
        }
        return {
            name: size
            for name, size in files.items()
            if _parse_partition_value(name) in affected_partitions
        }

    def _scan(self, files: Collection[str]) -> DataFrame:
        if not files:
            return (
                self.spark.createDataFrame([], self.schema)
                .limit(0)
                .withColumn("_file", F.lit(""))
            )
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/data/{name}" for name in files)
        )
        return df.withColumn("_file", F.substring_index("_metadata.file_path", "/", -3))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).hint(
            "rebalance", *filter(None, [self.partition])
        )

    def _commit(self, df: DataFrame, replaced_files: Collection[str]) -> None:
        write_dir = FreshPath(self.spark, f"{self.folder}/data")
        df.withColumn("part", self._part()).write.partitionBy("part").parquet(
            write_dir.path
        )
        self._own_writes[write_dir.name] = write_dir
        retained_files = {
            name: size
            for name, size in self._files().items()
            if name not in replaced_files
        }
        manifest = FreshPath(self.spark, f"{self.folder}/versions")
        manifest.publish(
            json.dumps(retained_files | self._written(write_dir.name)),
            f"{len(self._versions()):010}.json",
        )
        for write_id, _, relative_path in (
            name.partition("/") for name in replaced_files
        ):
            if write_id in self._own_writes:
                self._own_writes[write_id].discard(relative_path)


def _parse_partition_value(name: str) -> str:
    return urllib.parse.unquote(name.split("/")[1].removeprefix("part="))


def _find_files_to_compact(files: dict[str, int]) -> set[str]:
    small_files = [name for name, size in files.items() if size < SMALL_FILE_BYTES]
    counts_by_partition = Counter(map(_parse_partition_value, small_files))
    return {
        name
        for name in small_files
        if counts_by_partition[_parse_partition_value(name)] > SMALL_FILES
    }


def _resolve_key_conflicts(
    target_df: DataFrame, batch: DataFrame, precedence: Column, new_wins_ties: bool
) -> DataFrame:
    """Return the batch keys that match an existing row or are duplicated within the batch.

    ``_won`` is true if the batch takes precedence, and ``_files`` lists the files with matching rows.
    """
    batch_keys = batch.groupBy("_key").agg(
        F.max(precedence).alias("_offer"), F.count("*").alias("_rows")
    )
    should_replace = (
        F.col("_offer") >= precedence if new_wins_ties else F.col("_offer") > precedence
    )
    matched_keys = lookup_join(target_df, batch_keys, ["_key"]).select(
        "_key", should_replace.alias("_won"), "_file"
    )
    duplicate_keys = batch_keys.filter("_rows > 1").select(
        "_key", F.lit(True).alias("_won")
    )
    conflicts_by_key = union_batches([matched_keys, duplicate_keys]).groupBy("_key")
    return conflicts_by_key.agg(
        F.bool_and("_won").alias("_won"), F.collect_set("_file").alias("_files")
    )
