"""Write and read a corpus as Huffman-encoded token ids.

A token store is a directory of three tables. They are written through Spark's output committers, so
failed tasks leave no partial output:

- ``documents``: one file per ``shard``, sorted by ascending ``doc_id`` with nulls last. Each row has the
  encoded ``payload``, its ``checkpoints``, ``n_tokens``, and the ``offset`` of its first token in the shard.
- ``code``: the code length of every token id, which determines the canonical code, and the block size.
- ``shards``: the global token offset of each shard. It is written last, so it acts as a completion marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgap.llm.arrays import (
    split_rows,
    from_binary,
    counts_to_offsets,
    split_batches,
    to_binary,
    to_lists,
)
from railgap.llm.huffman import HuffmanCode, compute_code_lengths
from railgap.llm.tables import doc_id, exclusive_running_sum, get_task_count, text
from railgap.llm.tokenizer import BATCH_BYTES, Encoder
from railgap.workspace import ScratchScope, broadcast, materialize

ENCODE_BYTES = 128 << 10
DECODE_BYTES = 512 << 10
ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, payload binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize each row once, build a Huffman code from global token counts, and write a new store at ``path``.

    Null or empty text is encoded as just the end id. Duplicate rows are preserved; rows with the same
    ``doc_id`` are ordered by a hash of their encoded ids. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    with ScratchScope():
        with ScratchScope() as token_scope:
            tokens_df = materialize(_tokenize(docs, encoder))
            code_lengths = compute_code_lengths(
                _count_ids(tokens_df, encoder.vocabulary, encoder.dtype), max_bits
            )
            encoded_df = token_scope.keep(
                _compress(tokens_df, code_lengths, block_ids, encoder.dtype)
            )
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("payload"), F.col("row")]
        sorted_df = (
            encoded_df.repartitionByRange(get_task_count(docs), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("row")
        )
        sharded_df = sorted_df.mapInArrow(
            _add_offsets, f"{ENCODED_SCHEMA}, offset long"
        ).withColumn("shard", F.spark_partition_id())
        sharded_df.write.parquet(f"{path}/documents", compression="none")

    code_table = pa.table(
        {"lengths": [code_lengths.tobytes()], "block_ids": [block_ids]}
    )
    spark.createDataFrame(code_table).write.parquet(f"{path}/code")
    shard_sizes_df = (
        spark.read.parquet(f"{path}/documents")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("ids"))
    )
    shard_sizes_df.withColumn(
        "first", exclusive_running_sum("ids", Window.orderBy("shard"))
    ).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    code_lengths, block_ids = spark.read.parquet(f"{path}/code").first()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(np.frombuffer(code_lengths, np.uint8), block_ids)
        for batch in split_batches(batches, "payload", DECODE_BYTES):
            (data, byte_offsets), token_counts = (
                from_binary(batch["payload"]),
                batch["n_tokens"].to_numpy(),
            )
            block_rows, _, block_sizes = split_rows(token_counts, block_ids)
            ids = codec.decode(
                data,
                8 * byte_offsets[block_rows]
                + batch["checkpoints"].flatten().to_numpy(),
                block_sizes,
            )
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", to_binary(ids, counts_to_offsets(token_counts))
            )

    # The shards table is small enough to broadcast: one row per task of the job that wrote the store.
    documents_df = spark.read.parquet(f"{path}/documents").join(
        F.broadcast(spark.read.parquet(f"{path}/shards")), "shard"
    )
    encoded_df = documents_df.selectExpr(
        "doc_id", "first + offset AS start", "n_tokens", "checkpoints", "payload"
    )
    return encoded_df.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary(*broadcast_encoder.value.encode(batch["text"])),
                }
            )

    return docs.select(doc_id(), text()).mapInArrow(
        tokenize_batches, "doc_id long, ids binary"
    )


def _count_ids(tokens_df: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids", BATCH_BYTES):
            partial_counts += np.bincount(
                from_binary(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "count": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        tokens_df.select("ids")
        .mapInArrow(count_partition_ids, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compress(
    tokens_df: DataFrame, code_lengths: np.ndarray, block_ids: int, dtype: str
) -> DataFrame:
    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths, block_ids)
        for batch in split_batches(batches, "ids", ENCODE_BYTES):
            ids, offsets = from_binary(batch["ids"], dtype)
            payload, checkpoints = codec.encode(ids, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "checkpoints": to_lists(*checkpoints),
                    "payload": to_binary(*payload),
                }
            )

    return tokens_df.mapInArrow(compress_batches, ENCODED_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for batch in batches:
        offsets = next_offset + counts_to_offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))
