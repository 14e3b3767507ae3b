"""Group documents by the Jaccard similarity of their word shingles, with no false negatives.

This is a prefix-filter join using the two skipping techniques of Wang et al., "Leveraging set relations
in exact set similarity join" (2017), applied to the distinct sets that pass ``ShinglePrefixFilter``:

- **Index-level skipping:** each token's posting list is split into blocks by set size, each sorted by
  token position. A probe scans only the blocks that pass the length filter, and stops scanning a block
  at the first position that leaves too few tokens to reach the required overlap.
- **Answer-level skipping:** a set is stored as a delta from a highly similar *leader*. Two leaders are
  intersected once, and their followers' overlaps are derived from that result and the deltas.

A leader and the followers that match it at the similarity threshold form a *cluster* (the ``party``
column), and its remaining followers form a second one. The index stores clusters rather than sets, and
clusters that are already connected are never compared. A large group of near-duplicates therefore takes
linear time, and candidate pairs of sets are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.llm.arrays import (
    run_start_mask,
    slice_by_weight,
    concat_ranges,
    counts_to_row_indices,
    union_edges,
)
from railgap.llm.shingle_screen import ShinglePrefixFilter
from railgap.llm.shingles import Threshold
from railgap.llm.tables import repartition_and_group, get_task_count, with_components
from railgap.operators.graph import connected_components
from railgap.operators.skew import Salting, lookup_join
from railgap.workspace import ScratchScope, materialize

BUCKET_POSTINGS = 200_000
TILE_SETS = 256
CELLS_PER_CHUNK = 1 << 20
# Sentinel group id for followers that are not known to be connected to any other set.
UNCLUSTERED = -1


def jaccard_components(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, tile_sets: int = TILE_SETS
) -> DataFrame:
    """Return ``doc_id``, ``content``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A document's shingles are its distinct n-grams of ``words`` words, after splitting on ASCII whitespace
    and lowercasing A-Z; a shorter text yields one shingle. Shingles are compared by 55-bit hashes. Two
    sets share an edge if their Jaccard similarity is at least ``similarity``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component.

    A null, empty or blank text has an empty set and matches nothing. Duplicate rows get the same result.
    Rows with a null id are included, but ``component_id`` is null only if the component has no other id.
    One text per component is ``kept``: the one whose id is ``component_id``, with ties broken by ``content``.
    """
    if words < 1:
        raise ValueError("a shingle needs at least one word")
    threshold = Threshold.of(similarity)
    prefix_filter = ShinglePrefixFilter(docs, words, threshold)
    with ScratchScope() as scope:
        profiles = materialize(prefix_filter.profiles())
        sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "content")
        distinct_sets = (
            profiles.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min(sort_key).alias("first"),
                F.min(F.struct("doc_id", "content")).alias("key"),
            )
        )
        nodes = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        candidate_sets = materialize(prefix_filter.suspects(profiles, nodes))
        components = with_components(
            nodes, _find_spanning_edges(candidate_sets, threshold, tile_sets), "first"
        )
        resolved = lookup_join(
            profiles, components.select("digest", "component_id"), ["digest"], "left"
        )
        canonical_key = F.coalesce("component_id", sort_key)
        result_cols = [
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == sort_key).alias("kept"),
        ]
        return scope.keep(
            resolved.select(
                "doc_id", "content", F.col("size").alias("n_shingles"), *result_cols
            )
        )


def _find_spanning_edges(
    sets: DataFrame, threshold: Threshold, tile_sets: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full similarity graph."""
    postings = materialize(_postings_with_pivots(sets))
    members = materialize(_assign_leaders(sets, postings, threshold))
    leader_edges = members.filter("linked AND node != leader").selectExpr(
        "node AS a", "leader AS b"
    )
    groups = members.join(
        connected_components(leader_edges), "node", "left"
    ).selectExpr(
        "node",
        "party",
        f"if(linked, coalesce(component, node), {UNCLUSTERED}) AS group",
    )
    candidates = materialize(
        _probe_index(
            materialize(postings.drop("pivot").join(groups, "node")), threshold
        )
    )
    return leader_edges.union(
        _compare_clusters(candidates, members, sets, threshold, tile_sets)
    )


def _postings_with_pivots(sets: DataFrame) -> DataFrame:
    """Return postings of shared prefix tokens, with each token's most representative set as ``pivot``."""
    # Edits create rare tokens, which sort first, so an original's prefix ends later than its near-duplicates'.
    scored_sets = sets.withColumn(
        "reach", F.expr("tokens[prefix - 1] - pmod(xxhash64(node), 1048576)")
    )
    postings = scored_sets.selectExpr(
        "node",
        "size",
        "reach",
        "posexplode(slice(tokens, 1, prefix)) AS (position, token)",
    )
    token_stats = postings.groupBy("token").agg(
        F.max_by("node", "reach").alias("pivot"), F.count("*").alias("owners")
    )
    return lookup_join(postings, token_stats.filter("owners > 1"), ["token"]).drop(
        "reach", "owners"
    )


def _assign_leaders(
    sets: DataFrame, postings: DataFrame, threshold: Threshold
) -> DataFrame:
    """Assign each set its most frequent pivot as leader, or itself if their similarity is below 0.5."""
    pivot_counts = postings.groupBy("node", "size", "pivot").count()
    top_pivots = materialize(
        pivot_counts.groupBy("node", "size").agg(
            F.max_by("pivot", F.struct("count", "pivot")).alias("leader")
        )
    )
    candidates = top_pivots.filter("node != leader").join(
        sets.select("node", "tokens"), "node"
    )
    deltas = lookup_join(
        candidates, sets.selectExpr("node AS leader", "tokens AS base"), ["leader"]
    ).withColumns(
        {
            "added": F.array_except("tokens", "base"),
            "removed": F.array_except("base", "tokens"),
        }
    )
    sizes = (F.col("size") - F.size("added"), F.col("size"), F.size("base"))
    followers = deltas.withColumn("linked", threshold.reached(*sizes)).filter(
        Threshold(1, 2).reached(*sizes)
    )
    members = top_pivots.drop("leader").join(
        followers.select("node", "leader", "added", "removed", "linked"), "node", "left"
    )
    members = members.withColumns(
        {
            "leader": F.coalesce("leader", "node"),
            "linked": F.coalesce("linked", F.lit(True)),
        }
    )
    return members.withColumn("party", F.expr("2 * leader + if(linked, 0, 1)"))


def _probe_index(postings: DataFrame, threshold: Threshold) -> DataFrame:
    """For each ``node`` and its ``party``, find the candidate clusters (``other``) that may add an edge."""
    num_postings = postings.count()
    num_buckets = max(get_task_count(postings), num_postings // BUCKET_POSTINGS)
    postings = postings.withColumn("bucket", F.col("token") % num_buckets)
    index = postings.groupBy("bucket", "token", "size", "party", "group").agg(
        F.min("position").alias("position")
    )
    salting = Salting.by_size(
        postings, ["bucket"], 2 * (num_postings // num_buckets + 64)
    )
    probes = repartition_and_group(
        salting.to_one_slice(postings, ["node"]), "bucket", "_slice"
    )
    cogrouped = probes.cogroup(
        repartition_and_group(salting.to_every_slice(index), "bucket", "_slice")
    )
    candidates = cogrouped.applyInArrow(
        lambda probe_rows, entries: _probe_posting_lists(
            probe_rows, entries, threshold
        ),
        "node long, party long, other long",
    )
    return candidates.distinct()


def _probe_posting_lists(
    probes: pa.Table, index: pa.Table, threshold: Threshold
) -> pa.Table:
    index = index.sort_by(
        [(name, "ascending") for name in ("token", "size", "position")]
    )
    entry, probe = (
        {name: table[name].to_numpy() for name in table.column_names}
        for table in (index, probes)
    )
    is_list_start = run_start_mask(entry["token"])
    is_block_start = run_start_mask(entry["token"], entry["size"])
    block_starts = np.flatnonzero(is_block_start)
    block_keys = ((np.cumsum(is_list_start) - 1) << 32 | entry["size"])[is_block_start]
    entry_keys = (np.cumsum(is_block_start) - 1) << 32 | entry["position"]

    size = probe["size"]
    list_keys = np.searchsorted(entry["token"][is_list_start], probe["token"]) << 32
    max_size = np.minimum(
        threshold.largest_partner(size, size - probe["position"]), (1 << 32) - 1
    )
    first_block = np.searchsorted(
        block_keys, list_keys + threshold.smallest_partner(size)
    )
    block_counts = (
        np.searchsorted(block_keys, list_keys + max_size, "right") - first_block
    )

    columns = ["node", "party", "other"]
    results = [pa.table(dict.fromkeys(columns, np.empty(0, np.int64)))]
    for chunk in slice_by_weight(block_counts, CELLS_PER_CHUNK):
        block_probes = chunk.start + counts_to_row_indices(block_counts[chunk])
        block_idx = concat_ranges(first_block[chunk], block_counts[chunk])
        other_size = entry["size"][block_starts[block_idx]]
        max_position = other_size - threshold.overlap_needed(
            size[block_probes], other_size
        )
        scan_counts = (
            np.searchsorted(entry_keys, (block_idx << 32) + max_position, "right")
            - block_starts[block_idx]
        )
        for batch in slice_by_weight(scan_counts, CELLS_PER_CHUNK):
            probe_idx = np.repeat(block_probes[batch], scan_counts[batch])
            entry_idx = concat_ranges(
                block_starts[block_idx[batch]], scan_counts[batch]
            )
            is_candidate = (probe["group"][probe_idx] != entry["group"][entry_idx]) | (
                entry["group"][entry_idx] == UNCLUSTERED
            )
            probe_idx = probe_idx[is_candidate]
            entry_idx = entry_idx[is_candidate]
            candidates = pa.table(
                [
                    probe["node"][probe_idx],
                    probe["party"][probe_idx],
                    entry["party"][entry_idx],
                ],
                columns,
            )
            results.append(
                candidates.group_by(columns, use_threads=False).aggregate([])
            )
    return pa.concat_tables(results)


def _compare_clusters(
    candidates: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    threshold: Threshold,
    tile_sets: int,
) -> DataFrame:
    """Compare the members of clusters that are mutual candidates, in tiles of bounded size."""
    tile_counts = candidates.groupBy("party", "other").agg(
        F.ceil(F.count("*") / tile_sets).alias("tiles")
    )
    cluster_pairs = materialize(
        tile_counts.join(
            tile_counts.toDF("other", "party", "other_tiles"), ["party", "other"]
        )
    )
    followers = lookup_join(
        candidates.join(members.select("node", "size", "added", "removed"), "node"),
        cluster_pairs,
        ["party", "other"],
    )
    leaders = lookup_join(
        cluster_pairs.withColumn("leader", F.expr("party div 2")),
        sets.selectExpr("node AS leader", "tokens AS added"),
        ["leader"],
    )
    tiled = followers.withColumn(
        "tile", F.pmod(F.xxhash64("node"), "tiles")
    ).unionByName(
        leaders.withColumn("tile", F.expr("explode(sequence(0, tiles - 1))")),
        allowMissingColumns=True,
    )
    tile_key = F.array("party", "tile")
    other_tile_key = F.array("other", "other_tile")
    replicated = tiled.withColumn(
        "other_tile", F.expr("explode(sequence(0, other_tiles - 1))")
    ).select(
        F.concat(
            F.least(tile_key, other_tile_key), F.greatest(tile_key, other_tile_key)
        ).alias("meeting"),
        (tile_key <= other_tile_key).alias("left"),
        (tile_key >= other_tile_key).alias("right"),
        *("node", "size", "added", "removed"),
    )
    return repartition_and_group(replicated, "meeting").applyInArrow(
        lambda tile_pair: _derive_edges(tile_pair, threshold), "a long, b long"
    )


def _derive_edges(tile_pair: pa.Table, threshold: Threshold) -> pa.Table:
    """Return spanning edges for a tile pair. Each overlap is the leaders' overlap plus three delta terms."""
    tile_pair = tile_pair.sort_by("node", null_placement="at_start")
    left = tile_pair.filter(tile_pair["left"])
    right = tile_pair.filter(tile_pair["right"])
    products = _signed_dot_products(left, right)
    overlaps = products[0, 0] + products[1:, :1] + products[:1, 1:] + products[1:, 1:]
    left, right = left[1:], right[1:]
    a, b = np.nonzero(
        threshold.reached(
            overlaps, left["size"].to_numpy()[:, None], right["size"].to_numpy()
        )
    )
    nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
    roots = np.arange(len(nodes))
    union_edges(roots, a, len(left) + b)
    return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])


def _signed_dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise row dot products, encoding ``added`` tokens as 1 and ``removed`` tokens as -1."""

    def to_coo(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens = [
            pc.list_flatten(table[name]).to_numpy() for name in ("added", "removed")
        ]
        rows = [
            counts_to_row_indices(
                pc.list_value_length(table[name]).fill_null(0).to_numpy()
            )
            for name in ("added", "removed")
        ]
        return (
            np.concatenate(tokens),
            np.concatenate(rows),
            np.repeat([1, -1], list(map(len, tokens))),
        )

    def to_dense(
        table: pa.Table,
        tokens: np.ndarray,
        rows: np.ndarray,
        signs: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        column_idx = np.searchsorted(columns[:-1], tokens)
        is_present = columns[column_idx] == tokens
        matrix = np.zeros((len(table), len(columns)), np.float32)
        matrix[rows[is_present], column_idx[is_present]] = signs[is_present]
        return matrix

    left_coo, right_coo = to_coo(left), to_coo(right)
    shared_tokens = np.intersect1d(left_coo[0], right_coo[0])
    chunk_size = CELLS_PER_CHUNK // (len(left) + len(right)) + 1
    products = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_tokens), chunk_size):
        columns = shared_tokens[start : start + chunk_size]
        products += (
            to_dense(left, *left_coo, columns) @ to_dense(right, *right_coo, columns).T
        ).astype(np.int64)
    return products
