"""Remove every passage that occurred earlier in the corpus, using suffix arrays.

Building a global suffix array would shuffle many times the corpus size, so the suffixes are sharded:

1. Pack the texts into *blocks* of a few megabytes and count the anchors of their windows.
2. Skip windows whose anchor occurs only once, since they cannot repeat. Partition the rest by anchor,
   in *segments* of adjacent windows, so that identical windows land in the same shard.
3. Sort each shard's suffixes blockwise. Among adjacent suffixes that share a full window, mark all but
   the earliest occurrence as duplicates.
4. Cogroup the duplicate spans with their source blocks and remove those bytes.

A hot anchor that is too frequent for one shard is salted across several, and the windows that remain
are then deduplicated across those shards. Hashes are used only for partitioning; duplicates are
confirmed by comparing bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railgap.llm.anchors import find_anchor_runs
from railgap.llm.arrays import (
    PACKED_RECORDS_SCHEMA,
    run_start_mask,
    from_binary,
    counts_to_offsets,
    pack_by_target,
    concat_ranges,
    find_runs,
    mix64,
    split_batches,
    to_binary,
    to_lists,
)
from railgap.llm.suffix_sort import SuffixSorter
from railgap.llm.tables import repartition_and_group, doc_id, get_task_count, text
from railgap.workspace import ScratchScope, materialize

BLOCK_BYTES = 4 << 20
BLOCKS_PER_COUNTER = 4
MAX_DOC_ID = np.iinfo(np.int64).max

OCCURRENCE_DTYPE = np.dtype([("anchor", "<u8"), ("bytes", "<u4"), ("repeats", "?")])
ROUTE_DTYPE = np.dtype([("anchor", "<u8"), ("salts", "<u4")])
SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("salted", "?")]
)

BLOCKS_SCHEMA = "doc_ids array<long>, offsets binary, texts binary"
OCCURRENCES_SCHEMA = f"{PACKED_RECORDS_SCHEMA}, block long"
ROUTES_SCHEMA = "block long, records binary, bytes long"
SEGMENTS_SCHEMA = f"{PACKED_RECORDS_SCHEMA}, texts binary, block long"
# Windows to remove or, if ``content`` is set, a single window that still needs cross-shard deduplication.
REPEAT_SPANS_SCHEMA = (
    "block long, start long, windows long, doc_id long, content binary"
)
RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, window: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte offsets
    with exclusive ends, and the ``kept`` bytes, which may begin or end inside a character. Matches are
    evaluated against the original input, may overlap, and never cross document boundaries.

    *Earlier* means a smaller ``doc_id`` (nulls last), or a smaller offset in the same row. Ties on
    ``doc_id`` are broken by table order, so a duplicate row counts as a later occurrence. Nothing is
    removed from null or empty texts, or from texts shorter than ``window`` bytes.
    """
    if window < 8:
        raise ValueError("window must be at least 8 bytes")
    packed = docs.select(doc_id(), text()).mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes), BLOCKS_SCHEMA
    )
    blocks = materialize(packed.withColumn("block", F.monotonically_increasing_id()))
    with ScratchScope() as scope:
        repeat_spans = scope.keep(_find_repeat_spans(blocks, window, block_bytes))
    cogrouped = repartition_and_group(blocks, "block").cogroup(
        repartition_and_group(repeat_spans, "block")
    )
    return cogrouped.applyInArrow(
        lambda block, spans: _remove_spans(_Block.of(block), spans, window), RESULT
    )


def _find_repeat_spans(blocks: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    num_buckets = max(get_task_count(blocks), blocks.count() // BLOCKS_PER_COUNTER)
    occurrences = blocks.mapInArrow(
        lambda batches: _emit_anchor_occurrences(batches, window, num_buckets),
        OCCURRENCES_SCHEMA,
    )
    routes = materialize(
        repartition_and_group(occurrences, "target").applyInArrow(
            lambda bucket: _route_anchors(bucket, shard_bytes), ROUTES_SCHEMA
        )
    )

    num_shards = max(
        get_task_count(blocks),
        (routes.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes,
    )
    cogrouped = repartition_and_group(blocks, "block").cogroup(
        repartition_and_group(routes, "block")
    )
    segments = cogrouped.applyInArrow(
        lambda block, block_routes: _extract_segments(
            _Block.of(block), block_routes, window, num_shards
        ),
        SEGMENTS_SCHEMA,
    )
    spans = materialize(
        repartition_and_group(segments, "target").applyInArrow(
            lambda shard: _mark_repeats(shard, window), REPEAT_SPANS_SCHEMA
        )
    )

    rank = F.row_number().over(
        Window.partitionBy("content").orderBy("doc_id", "block", "start")
    )
    cross_shard_repeats = (
        spans.filter("content IS NOT NULL")
        .withColumn("place", rank)
        .filter("place > 1")
        .drop("place")
    )
    return (
        spans.filter("content IS NULL")
        .union(cross_shard_repeats)
        .select("block", "start", "windows")
    )


class _Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "_Block":
        return cls(
            row["block"][0].as_py(),
            row["doc_ids"][0].values,
            np.frombuffer(row["offsets"][0].as_py(), np.int64),
            np.frombuffer(zstandard.decompress(row["texts"][0].as_py()), np.uint8),
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", block_bytes):
        data, offsets = from_binary(batch["text"])
        doc_ids = to_lists(batch["doc_id"], np.array([0, len(batch)]))
        yield pa.record_batch(
            {
                "doc_ids": doc_ids,
                "offsets": [offsets.tobytes()],
                "texts": [zstandard.compress(data, 1)],
            }
        )


def _emit_anchor_occurrences(
    batches: Iterator[pa.RecordBatch], window: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one pre-aggregated record per block and anchor, so that a hot anchor does not skew its bucket."""
    for block in (
        _Block.of(batch[row : row + 1])
        for batch in batches
        for row in range(len(batch))
    ):
        runs = find_anchor_runs(block.data, block.offsets, window)
        runs = runs.take(np.argsort(runs.anchor))
        group_starts, counts = find_runs(runs.anchor)
        sizes = np.add.reduceat(runs.windows + window - 1, group_starts)
        records = np.rec.fromarrays(
            [
                runs.anchor[group_starts],
                sizes,
                (counts > 1) | runs.recurring[group_starts],
            ],
            OCCURRENCE_DTYPE,
        )
        packed = pack_by_target(records, mix64(runs.anchor[group_starts]) % num_buckets)
        yield packed.append_column(
            "block", pa.array(np.full(len(packed), block.number))
        )


def _route_anchors(occurrences: pa.Table, shard_bytes: int) -> pa.Table:
    """Return each block's repeated anchors and the number of shards to salt each anchor across."""
    records, offsets = from_binary(occurrences["records"], OCCURRENCE_DTYPE)
    _, anchor_idx, block_counts = np.unique(
        records["anchor"], return_inverse=True, return_counts=True
    )
    salt_counts = np.ceil(np.bincount(anchor_idx, records["bytes"]) / shard_bytes)
    repeated_idx = np.flatnonzero((block_counts[anchor_idx] > 1) | records["repeats"])
    routes = np.rec.fromarrays(
        [records["anchor"][repeated_idx], salt_counts[anchor_idx[repeated_idx]]],
        ROUTE_DTYPE,
    )
    offsets = np.searchsorted(repeated_idx, offsets)
    sizes = np.diff(
        counts_to_offsets(records["bytes"][repeated_idx].astype(np.int64))[offsets]
    )
    block_routes = pa.table(
        {
            "block": occurrences["block"],
            "records": to_binary(routes, offsets),
            "bytes": sizes,
        }
    )
    return block_routes.filter(sizes > 0)


def _extract_segments(
    block: _Block, block_routes: pa.Table, window: int, num_shards: int
) -> pa.Table:
    """Extract the text around each repeated anchor in a block and pack it by target shard."""
    routes = from_binary(block_routes["records"], ROUTE_DTYPE)[0]
    runs = find_anchor_runs(block.data, block.offsets, window)
    route_idx = (
        pc.index_in(runs.anchor, pa.array(routes["anchor"])).fill_null(-1).to_numpy()
    )
    runs = runs.take(route_idx >= 0)
    salt_counts = routes["salts"][route_idx[route_idx >= 0]]
    salt = mix64((runs.start + block.number).view(np.uint64)) % salt_counts
    targets = (mix64(runs.anchor + salt) % num_shards).astype(np.int64)

    order = np.argsort(targets)
    runs, (group_starts, counts) = runs.take(order), find_runs(targets[order])
    rows = np.searchsorted(block.offsets, runs.start, "right") - 1
    doc_ids = block.doc_ids.fill_null(MAX_DOC_ID).to_numpy()[rows]
    records = np.rec.fromarrays(
        [doc_ids, runs.start, runs.windows, salt_counts[order] > 1], SEGMENT_DTYPE
    )
    texts = _slices(block.data, runs.start, runs.windows + window - 1)
    compress = zstandard.ZstdCompressor(1).compress
    compressed = [
        compress(b"".join(texts[start : start + count]))
        for start, count in zip(group_starts, counts)
    ]
    return pa.table(
        {
            "target": targets[order][group_starts],
            "records": to_binary(records, counts_to_offsets(counts)),
            "texts": pa.array(compressed, pa.binary()),
            "block": np.full(len(group_starts), block.number),
        }
    )


def _slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> list[bytes]:
    buffer = data.tobytes()
    return [
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]


def _mark_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Mark the windows that duplicate an earlier window in the same shard."""
    segments, offsets = from_binary(shard["records"], SEGMENT_DTYPE)
    block_ids = np.repeat(shard["block"].to_numpy(), np.diff(offsets))
    decompressed = b"".join(
        map(zstandard.ZstdDecompressor().decompress, shard["texts"].to_pylist())
    )
    texts = to_binary(
        np.frombuffer(decompressed, np.uint8),
        counts_to_offsets(segments["windows"] + window - 1),
    )

    # Use corpus order so that a window's earliest occurrence also comes first in the shard's text.
    # Segments that are exact duplicates are marked directly and skip the suffix sort.
    order = np.lexsort((segments["start"], block_ids, segments["doc_id"]))
    encoded = texts.take(order).dictionary_encode()
    is_first = run_start_mask(np.maximum.accumulate(encoded.indices.to_numpy()))
    unique_idx = order[is_first]
    duplicate_idx = order[~is_first]
    data, bounds = from_binary(encoded.dictionary)
    suffixes = concat_ranges(bounds[:-1], segments["windows"][unique_idx])
    is_repeat = _find_repeated_windows(data, suffixes, window)

    def build_spans(
        segment_idx: np.ndarray,
        relative_starts: np.ndarray,
        window_counts: np.ndarray,
        content: list | None = None,
    ) -> pa.Table:
        int_columns = [
            block_ids[segment_idx],
            segments["start"][segment_idx] + relative_starts,
            window_counts,
            segments["doc_id"][segment_idx],
        ]
        content_column = (
            pa.nulls(len(segment_idx), pa.binary())
            if content is None
            else pa.array(content, pa.binary())
        )
        return pa.table(
            [*(column.astype(np.int64) for column in int_columns), content_column],
            ["block", "start", "windows", "doc_id", "content"],
        )

    def locate_in_segments(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dictionary_idx = np.searchsorted(bounds, positions, "right") - 1
        return unique_idx[dictionary_idx], positions - bounds[dictionary_idx]

    starts, counts = find_runs(is_repeat)
    unresolved = suffixes[
        np.repeat(segments["salted"][unique_idx], segments["windows"][unique_idx])
        & ~is_repeat[suffixes]
    ]
    return pa.concat_tables(
        [
            build_spans(
                duplicate_idx,
                np.zeros_like(duplicate_idx),
                segments["windows"][duplicate_idx],
            ),
            build_spans(
                *locate_in_segments(starts[is_repeat[starts]]),
                counts[is_repeat[starts]],
            ),
            build_spans(
                *locate_in_segments(unresolved),
                np.ones_like(unresolved),
                _slices(data, unresolved, window),
            ),
        ]
    )


def _find_repeated_windows(
    data: np.ndarray, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask over ``data`` of the ``suffixes`` whose first ``window`` bytes match an earlier one's."""
    sorter = SuffixSorter(data)
    is_repeat = np.zeros(len(data), bool)
    for bucket in sorter.buckets(suffixes):
        is_group_start = np.ones(len(bucket), bool)
        is_group_start[1 + sorter.agree(bucket[:-1], bucket[1:], window)] = False
        is_repeat[bucket] = True
        is_repeat[np.minimum.reduceat(bucket, np.flatnonzero(is_group_start))] = False
    return is_repeat


def _remove_spans(block: _Block, repeat_spans: pa.Table, window: int) -> pa.Table:
    """Merge a block's overlapping or adjacent spans and return its documents with those bytes removed."""
    repeat_spans = repeat_spans.sort_by("start")
    starts = repeat_spans["start"].to_numpy()
    ends = starts + repeat_spans["windows"].to_numpy() + window - 1
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(rows, np.arange(len(block.offsets)))
    merged_spans = pa.StructArray.from_arrays(
        [starts - block.offsets[rows], ends - block.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "removed": to_lists(merged_spans, span_offsets),
            "kept": to_binary(
                block.data[keep_mask],
                block.offsets - counts_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
