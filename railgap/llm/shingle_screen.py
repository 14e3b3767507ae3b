"""Shingle a corpus and use prefix filtering to find near-duplicate candidates.

Full shingle sets are twice as large as the stored texts, so they are materialized only for candidates.
The filter has no false negatives: sets that meet the similarity threshold share several tokens within
slightly extended prefixes, so a set can be pruned if too few of its prefix tokens occur in any other
prefix. The same filter then runs on the candidates' full sets, which prunes documents that only quote
a common passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.llm.arrays import (
    PACKED_RECORDS_SCHEMA,
    from_binary,
    counts_to_offsets,
    pack_by_target,
    concat_ranges,
    find_runs,
    split_batches,
    to_binary,
    to_lists,
)
from railgap.llm.shingles import (
    NUM_COUNTERS,
    Threshold,
    quantize_frequencies,
    sort_by_rarity,
    build_shingle_sets,
)
from railgap.llm.tables import (
    content_key,
    repartition_and_group,
    doc_id,
    get_task_count,
    text,
)
from railgap.operators.skew import broadcast_if_small
from railgap.workspace import broadcast, materialize

BATCH_BYTES = 1 << 20
POSTING_BATCH_BYTES = 8 << 20
BUCKET_POSTINGS = 1 << 19
STRIPES = 256
MAX_BROADCAST_CANDIDATES = 500_000
PROFILES_SCHEMA = "doc_id long, content long, size long, digest binary, needed long, postings long, prefix binary"
FULL_SETS_SCHEMA = "digest binary, node long, needed long, postings long, prefix binary"
POSTING_DTYPE = np.dtype([("token", "<i8"), ("owner", "<i8")])
# Sentinel. In the owner field: the token has multiple owners. In the token field: the owner has a shared token.
SHARED_OWNER = -1


def _min_prefix_overlap(size: np.ndarray) -> np.ndarray:
    """Return the overlap guaranteed between the extended prefixes of similar sets of this size."""
    return 1 + size // 20


class ShinglePrefixFilter:
    """Prefix filter that orders shingles by frequency, eagerly counting ``docs`` into a fixed-size sketch."""

    def __init__(self, docs: DataFrame, words: int, threshold: Threshold):
        self._rows = docs.select(doc_id(), content_key(), text())
        self._words, self._threshold = words, threshold
        self._levels = broadcast(
            docs.sparkSession, quantize_frequencies(_count_shingles(self._rows, words))
        )

    def profiles(self) -> DataFrame:
        """Return each row's set ``size``, ``digest``, extended ``prefix`` and minimum overlap (``needed``)."""
        words = self._words
        threshold = self._threshold
        frequency_levels = self._levels

        def build_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", BATCH_BYTES):
                shingles, offsets = build_shingle_sets(batch["text"], words)
                sizes = np.diff(offsets)
                prefix_lengths = np.minimum(
                    threshold.prefix(sizes) + _min_prefix_overlap(sizes) - 1, sizes
                )
                prefixes = sort_by_rarity(shingles, offsets, frequency_levels.value)[
                    concat_ranges(offsets[:-1], prefix_lengths)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "content": batch["content"],
                        "size": sizes,
                        "digest": list(
                            map(
                                xxhash.xxh3_128_digest,
                                to_binary(shingles, offsets).to_pylist(),
                            )
                        ),
                        "needed": _min_prefix_overlap(
                            threshold.smallest_partner(sizes)
                        ),
                        "postings": prefix_lengths,
                        "prefix": to_binary(
                            prefixes, counts_to_offsets(prefix_lengths)
                        ),
                    }
                )

        return self._rows.mapInArrow(build_profiles, PROFILES_SCHEMA)

    def suspects(self, profiles: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the sets that pass both filters: ``node``, ``size``, ``tokens`` and standard ``prefix`` length.

        ``nodes`` holds each distinct ``digest`` in the materialized ``profiles``, with the ``key`` of one
        representative row.
        """
        words = self._words
        threshold = self._threshold
        frequency_levels = self._levels

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", BATCH_BYTES):
                shingles, offsets = build_shingle_sets(batch["text"], words)
                yield pa.record_batch(
                    {
                        "digest": batch["digest"],
                        "node": batch["node"],
                        "needed": threshold.smallest_partner(np.diff(offsets)),
                        "postings": np.diff(offsets),
                        "prefix": to_binary(
                            sort_by_rarity(shingles, offsets, frequency_levels.value),
                            offsets,
                        ),
                    }
                )

        def unpack_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens, offsets = from_binary(batch["prefix"], np.int64)
                sizes = np.diff(offsets)
                columns = [
                    batch["node"],
                    sizes,
                    to_lists(tokens, offsets),
                    threshold.prefix(sizes),
                ]
                yield pa.record_batch(columns, ["node", "size", "tokens", "prefix"])

        candidates = broadcast_if_small(
            nodes.join(_filter_by_prefix_overlap(profiles), "digest"),
            MAX_BROADCAST_CANDIDATES,
        )
        texts = self._rows.select(
            F.struct("doc_id", "content").alias("key"), "text"
        ).join(candidates, "key")
        distinct_texts = texts.select("digest", "node", "text").dropDuplicates(["node"])
        full_sets = materialize(distinct_texts.mapInArrow(tokenize, FULL_SETS_SCHEMA))
        filtered_sets = full_sets.join(
            broadcast_if_small(
                _filter_by_prefix_overlap(full_sets), MAX_BROADCAST_CANDIDATES
            ),
            "digest",
        )
        return filtered_sets.mapInArrow(
            unpack_tokens, "node long, size long, tokens array<long>, prefix long"
        )


def _filter_by_prefix_overlap(sets: DataFrame) -> DataFrame:
    """Return the digests of materialized sets with at least ``needed`` prefix tokens in other sets' prefixes."""
    keyed_sets = sets.withColumn("owner", F.xxhash64("digest"))
    num_buckets = max(
        get_task_count(sets),
        (sets.agg(F.sum("postings")).first()[0] or 0) // BUCKET_POSTINGS,
    )
    postings = keyed_sets.select("owner", "prefix").mapInArrow(
        lambda batches: _emit_postings(batches, num_buckets), PACKED_RECORDS_SCHEMA
    )
    shared_by_owner = (
        repartition_and_group(postings, "target")
        .applyInArrow(_find_shared_postings, "owner long")
        .groupBy("owner")
    )
    overlap_counts = (
        keyed_sets.select("digest", "owner", "needed")
        .distinct()
        .join(shared_by_owner.count(), "owner")
    )
    return overlap_counts.filter("count >= needed").select("digest")


def _count_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Count shingles by hash bucket, merging the per-task counters in parallel by stripe."""

    def pack_stripes(stripe_ids: np.ndarray, counters: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(stripe_ids) + 1) * (NUM_COUNTERS // STRIPES)
        return pa.record_batch(
            {
                "stripe": stripe_ids,
                "counters": to_binary(counters.astype(np.float32).ravel(), offsets),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(NUM_COUNTERS, np.int64)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            np.add.at(
                counters,
                build_shingle_sets(batch["text"], words)[0] & (NUM_COUNTERS - 1),
                1,
            )
        if counters.any():
            yield pack_stripes(np.arange(STRIPES), counters)

    def sum_counters(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((STRIPES, NUM_COUNTERS // STRIPES))
        for batch in batches:
            partial_counts = from_binary(batch["counters"], np.float32)[0].reshape(
                -1, NUM_COUNTERS // STRIPES
            )
            for stripe_id, counts in zip(batch["stripe"].to_pylist(), partial_counts):
                totals[stripe_id] += counts
        return totals

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum_counters(batches)
        nonzero_stripes = np.flatnonzero(totals.any(axis=1))
        yield pack_stripes(nonzero_stripes, totals[nonzero_stripes])

    schema = "stripe long, counters binary"
    merged = (
        docs.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_stripes, schema)
    )
    return sum_counters(merged.toArrow().to_batches()).ravel()


def _flag_shared_tokens(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings sorted by token and a mask of those whose token has multiple owners."""
    postings = postings[np.argsort(postings["token"])]
    group_starts, counts = find_runs(postings["token"])
    min_owner, max_owner = (
        ufunc.reduceat(postings["owner"], group_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    return postings, np.repeat(min_owner != max_owner, counts)


def _emit_postings(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition prefix tokens into buckets. Tokens shared within a batch are emitted once to limit skew."""
    for batch in split_batches(batches, "prefix", POSTING_BATCH_BYTES):
        owners, rows = np.unique(batch["owner"].to_numpy(), return_index=True)
        tokens, offsets = from_binary(batch["prefix"].take(rows), np.int64)
        postings, is_shared = _flag_shared_tokens(
            np.rec.fromarrays(
                [tokens, np.repeat(owners, np.diff(offsets))], POSTING_DTYPE
            )
        )
        shared_tokens = np.unique(postings["token"][is_shared])
        targets = (
            np.concatenate(
                [
                    np.where(is_shared, postings["owner"], postings["token"]),
                    shared_tokens,
                ]
            )
            % num_buckets
        )
        postings["token"][is_shared] = SHARED_OWNER
        sentinel_postings = np.rec.fromarrays(
            [shared_tokens, np.full(len(shared_tokens), SHARED_OWNER)], POSTING_DTYPE
        )
        yield pack_by_target(np.concatenate([postings, sentinel_postings]), targets)


def _find_shared_postings(bucket: pa.Table) -> pa.Table:
    postings, is_shared = _flag_shared_tokens(
        from_binary(bucket["records"], POSTING_DTYPE)[0]
    )
    overlap_mask = (is_shared | (postings["token"] == SHARED_OWNER)) & (
        postings["owner"] != SHARED_OWNER
    )
    return pa.table({"owner": postings["owner"][overlap_mask]})
