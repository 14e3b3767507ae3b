"""Pack tokenized documents into training sequences with few splits and little padding.

Each document is split into full-length pieces and a shorter remainder. Only the histogram of piece
lengths is collected, and a cutting-stock solver turns it into packing patterns. Pieces are ranked by
length and ``doc_id``. Rank alone determines a piece's position, so tasks place pieces independently.
Token ids are materialized once and never shuffled: only the ranks side of the join is.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.llm.arrays import (
    split_rows,
    from_binary,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
    split_batches,
    to_binary,
)
from railgap.llm.cutting_stock import solve_integer_patterns
from railgap.llm.tables import (
    repartition_and_group,
    doc_id,
    get_task_count,
    text,
    with_rank,
)
from railgap.llm.tokenizer import BATCH_BYTES, Encoder
from railgap.workspace import broadcast, materialize

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Piece ids in a partition start at a multiple of 2 ** 33, so the low bits are the index within a block.
BLOCK_BITS = 15


class _PackingLayout(NamedTuple):
    """Runs of consecutive ranks. Pieces in a run have equal length; ``together`` is the count per sequence."""

    first_rank: np.ndarray
    first_position: np.ndarray
    together: np.ndarray

    def positions(
        self, ranks: np.ndarray, lengths: np.ndarray, capacity: int
    ) -> np.ndarray:
        """Return each piece's start offset in the concatenation of all sequences."""
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        sequence_idx, slot = np.divmod(ranks - self.first_rank[run], self.together[run])
        return self.first_position[run] + sequence_idx * capacity + slot * lengths


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 1024, max_padding: float = 0.02
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, as
    little-endian unsigned 32-bit ``ids``. Sequences are numbered from 0 and have no gaps. Patterns whose
    padding fraction exceeds ``max_padding`` are rejected: their pieces are concatenated and split again
    at sequence boundaries. With ``max_padding=1``, a piece that fits in a sequence is never split.

    A null or empty text yields only the end token. Duplicate rows are each packed, as mixing requires.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    indexed_df = _split_documents(docs, encoder, capacity).withColumn(
        "piece", F.monotonically_increasing_id()
    )
    pieces_df = materialize(
        _with_block_id(indexed_df), bucket_by=(get_task_count(docs), "block")
    )
    histogram = pieces_df.groupBy("length").count().toArrow().sort_by("length")
    layout = _plan_layout(
        histogram["length"].to_numpy(),
        histogram["count"].to_numpy(),
        capacity,
        max_padding,
    )
    sort_cols = ["length", "doc_id", "start", "doc_tokens", "piece"]
    dtype = encoder.dtype
    ranks_df = with_rank(pieces_df.select(*sort_cols), sort_cols, "rank").select(
        "piece", "rank"
    )

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", BATCH_BYTES):
            lengths = batch["length"].to_numpy()
            positions = layout.positions(batch["rank"].to_numpy(), lengths, capacity)
            head_lengths = np.minimum(lengths, capacity - positions % capacity)
            n_parts = 1 + (head_lengths < lengths)
            rows = counts_to_row_indices(n_parts)
            part_offsets = concat_ranges(0, n_parts) * head_lengths[rows]
            sizes = np.where(
                part_offsets, lengths[rows] - part_offsets, head_lengths[rows]
            )
            sequence_ids, offsets = np.divmod(positions[rows] + part_offsets, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + part_offsets,
                    "length": sizes,
                    "doc_tokens": batch["doc_tokens"].take(rows),
                    "ids": to_binary(
                        from_binary(batch["ids"], dtype)[0].astype("<u4"),
                        counts_to_offsets(sizes),
                    ),
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    return _join_ranks(pieces_df, ranks_df).mapInArrow(
        assign_positions, f"{PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``n_tokens``, the start ``offsets`` of its pieces, and ``ids``.

    ``ids`` is padded to ``capacity``, unless the sequence's length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    length = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(length) == 1, length).otherwise(capacity).cast("int")
    )
    ids = F.call_function(
        "rpad", ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _split_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            rows, starts, lengths = split_rows(np.diff(offsets), capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": np.diff(offsets)[rows],
                    "ids": to_binary(ids, counts_to_offsets(lengths)),
                }
            )

    return docs.select(doc_id(), text()).mapInArrow(tokenize_and_split, PIECES_SCHEMA)


def _with_block_id(pieces_df: DataFrame) -> DataFrame:
    """Add ``block``, which identifies a bounded range of consecutive pieces from one partition."""
    return pieces_df.withColumn("block", F.shiftright("piece", BLOCK_BITS))


def _join_ranks(pieces_df: DataFrame, ranks_df: DataFrame) -> DataFrame:
    """Add each piece's ``rank`` without shuffling ``pieces_df``, which is bucketed by block.

    Using ``piece`` as a second join key would force a shuffle, so ranks are joined as one array per block.
    """
    block_ranks = F.sort_array(F.collect_list(F.struct("piece", "rank")))["rank"]
    blocks_df = repartition_and_group(_with_block_id(ranks_df), "block").agg(
        block_ranks.alias("ranks")
    )
    rank = F.get("ranks", (F.col("piece") % 2**BLOCK_BITS).cast("int"))
    return (
        pieces_df.join(blocks_df.hint("shuffle_hash"), "block")
        .withColumn("rank", rank)
        .drop("block", "ranks")
    )


def _plan_layout(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, max_padding: float
) -> _PackingLayout:
    runs, remaining, position = [], counts.copy(), 0
    for pattern, n_sequences in solve_integer_patterns(lengths, counts, capacity):
        if pattern @ lengths >= capacity * (1 - max_padding):
            offset = position
            for length_idx in np.flatnonzero(pattern)[::-1]:
                pieces_per_seq = int(pattern[length_idx])
                runs.append(
                    (length_idx, offset, n_sequences * pieces_per_seq, pieces_per_seq)
                )
                remaining[length_idx] -= n_sequences * pieces_per_seq
                offset += pieces_per_seq * lengths[length_idx]
            position += n_sequences * capacity
    for length_idx in np.flatnonzero(remaining)[::-1]:
        runs.append(
            (length_idx, position, remaining[length_idx], remaining[length_idx])
        )
        position += remaining[length_idx] * lengths[length_idx]
    _, positions, piece_counts, pieces_per_seq = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return _PackingLayout(
        counts_to_offsets(piece_counts)[:-1], positions, pieces_per_seq
    )
