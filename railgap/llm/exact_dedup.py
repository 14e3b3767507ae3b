"""Exact deduplication using a minimal perfect hash index of previously seen digests.

Texts are duplicates if they are identical after removing whitespace. The index is a regular table with
one row per shard, so it can be persisted and applied to later batches without the original texts::

    index = build_index(compute_fingerprints(archive))
    results = deduplicate(compute_fingerprints(new_crawl, batch=1), index)
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.llm.arrays import ArrowColumn, to_contiguous, from_binary, to_lists
from railgap.llm.perfect_hash import PerfectHash
from railgap.llm.tables import content_key, doc_id, get_task_count, text
from railgap.llm.words import WHITE_SPACE
from railgap.operators.skew import Salting, lookup_join
from railgap.workspace import materialize

SHARD_ROWS = 32_768
CANONICAL_FIELDS = ("keep_id", "keep_batch", "keep_row", "group_size")
CANONICAL_TYPE = f"struct<{', '.join(f'{name}: long' for name in CANONICAL_FIELDS)}>"
INDEX_SCHEMA = f"shard long, level_sizes array<long>, bits binary, digests binary, winners array<{CANONICAL_TYPE}>"


def compute_fingerprints(docs: DataFrame, batch: int = 0) -> DataFrame:
    """Materialize each row's SHA-256 ``digest``, text length and location (``batch`` and ``row``)."""
    normalized_text = F.regexp_replace(text(), f"[{WHITE_SPACE}]+", "")
    return materialize(
        docs.select(
            doc_id(),
            content_key(),
            F.lit(batch).cast("long").alias("batch"),
            F.monotonically_increasing_id().alias("row"),
            F.length(text()).alias("n_chars"),
            F.unhex(F.sha2(normalized_text, 256)).alias("digest"),
        )
    )


def build_index(fingerprints: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Build an index that maps each distinct digest in one or more batches to its canonical record.

    The canonical record is chosen by earliest batch, then most code points, then smallest ``doc_id``
    (nulls last). If several rows still tie, exactly one is chosen.
    """
    num_shards = max(
        get_task_count(fingerprints), -(-fingerprints.count() // shard_rows)
    )
    entries = _select_canonical_records(fingerprints).withColumn(
        "shard", _shard_id(num_shards)
    )
    return materialize(
        entries.groupBy("shard")
        .applyInArrow(_build_shard, INDEX_SCHEMA)
        .withColumn("shards", F.lit(num_shards))
    )


def deduplicate(
    fingerprints: DataFrame, index: DataFrame, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Annotate each row of ``fingerprints`` with ``keep_id``, ``group_size``, ``kept`` and ``indexed``.

    A row whose full 32-byte digest matches an index entry gets that entry's canonical record and group
    size. Unmatched rows are deduplicated against each other using the same ranking. Shards skewed by a
    large duplicate group are salted so that several tasks probe them.
    """
    num_shards = index.agg(F.max("shards")).first()[0] or 1
    probes = fingerprints.withColumn("shard", _shard_id(num_shards))
    salting = Salting.by_size(
        probes, ["shard"], 2 * min(shard_rows, fingerprints.count() // num_shards + 64)
    )
    schema = fingerprints.withColumn("winner", F.lit(None).cast(CANONICAL_TYPE)).schema
    probed = materialize(
        salting.to_one_slice(probes, ["batch", "row"])
        .groupBy("shard", "_slice")
        .cogroup(salting.to_every_slice(index).groupBy("shard", "_slice"))
        .applyInArrow(_probe_shard, schema)
        .withColumn("indexed", F.col("winner").isNotNull())
    )
    unmatched = probed.filter("NOT indexed").drop("winner")
    resolved = probed.filter("indexed").unionByName(
        lookup_join(unmatched, _select_canonical_records(unmatched), ["digest"])
    )
    is_canonical = F.expr(
        "batch = winner.keep_batch AND row = winner.keep_row AND doc_id <=> winner.keep_id"
    )
    return resolved.select(
        "doc_id",
        "content",
        "digest",
        "winner.keep_id",
        "winner.group_size",
        is_canonical.alias("kept"),
        "indexed",
    )


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards))


def _select_canonical_records(fingerprints: DataFrame) -> DataFrame:
    sort_key = F.struct("batch", -F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row")
    groups = fingerprints.groupBy("digest").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("size")
    )
    return groups.select(
        "digest",
        F.struct("best.doc_id", "best.batch", "best.row", "size")
        .cast(CANONICAL_TYPE)
        .alias("winner"),
    )


def _keys(digests: ArrowColumn) -> np.ndarray:
    return from_binary(digests, "<u8")[0].reshape(-1, 4)


def _build_shard(entries: pa.Table) -> pa.Table:
    keys = _keys(entries["digest"])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
            "winners": to_lists(
                to_contiguous(entries["winner"]).take(slot_order),
                np.array([0, len(keys)]),
            ),
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    probes = probes.drop_columns(["shard", "_slice"])
    if not len(shard):
        null_records = pa.nulls(
            len(probes), pa.struct(dict.fromkeys(CANONICAL_FIELDS, pa.int64()))
        )
        return probes.append_column("winner", null_records)
    keys = _keys(probes["digest"])
    slots = PerfectHash(
        shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
    ).slots(keys)
    is_missing = (slots < 0) | (_keys(shard["digests"])[slots] != keys).any(axis=1)
    return probes.append_column(
        "winner",
        pc.list_flatten(shard["winners"]).take(pa.array(slots, mask=is_missing)),
    )
