"""Mix sources to target sizes, where a document may belong to several sources.

Word counts are aggregated by *pattern* (a document's set of sources), and a min-cost flow allocates each
pattern's words to its sources. A pattern's documents are then hash-partitioned into cells of bounded
size. Each cell fills its quota with whole documents in a seeded order, so a large source is never
globally sorted or collected.
"""

import json
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.llm.arrays import counts_to_offsets, to_lists
from railgap.llm.quota_flow import solve_min_cost_flow
from railgap.llm.tables import (
    content_key,
    repartition_and_group,
    doc_id,
    replicate_selected_rows,
    text,
)
from railgap.llm.words import WHITE_SPACE
from railgap.operators.skew import replicate_rows
from railgap.workspace import broadcast, materialize

MAX_PATTERNS = 100_000
CELL_DOCS = 2048
PLAN_SCHEMA = "doc_id long, content long, sources array<string>, size long, copies long, credited array<string>"

SourceName = str | None


class CorpusMixer:
    """Resamples ``docs`` to per-source target sizes, measured in words.

    Document sizes are computed eagerly on construction; a null text has size 0.

    ``sources`` is an array of the source names a row belongs to, by default just its ``source``. A null
    name is treated as a regular source. Rows with no words or no sources are never selected.
    Duplicate rows count as separate documents. One total per pattern is collected to the driver, so
    more than ``max_patterns`` patterns raises ``ValueError``.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column | None = None,
        max_patterns: int = MAX_PATTERNS,
    ):
        source_names = (F.array("source") if sources is None else sources).cast(
            "array<string>"
        )
        pattern = F.coalesce(
            F.to_json(F.array_sort(F.array_distinct(source_names))), F.lit("[]")
        )
        word_count = F.regexp_count(text(), F.lit(f"[^{WHITE_SPACE}]+")).cast("long")
        self._docs = docs
        self._content = content_key(pattern)
        self._measured = materialize(
            docs.select(
                doc_id(),
                self._content,
                pattern.alias("pattern"),
                word_count.alias("size"),
            )
        )
        totals_df = self._measured.groupBy("pattern").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        self._totals = totals_df.orderBy("pattern").limit(max_patterns + 1).collect()
        if len(self._totals) > max_patterns:
            raise ValueError(
                f"over {max_patterns} combinations of sources; group them or raise max_patterns"
            )

    @property
    def source_sizes(self) -> dict[SourceName, int]:
        """Word count per source, sorted by name in code point order with null last."""
        sizes = Counter()
        for row in self._totals:
            sizes.update(dict.fromkeys(_parse_source_names(row.pattern), row.size))
        return {
            name: sizes[name]
            for name in sorted(sizes, key=lambda name: (name is None, name))
        }

    def plan(
        self, targets: Mapping[SourceName, float], max_repeats: int = 2, seed: int = 0
    ) -> DataFrame:
        """Return each input row's number of ``copies`` and the source each copy is ``credited`` to.

        Within a cell, no document is repeated while another that fits has fewer copies. A source misses
        its target only because documents are selected whole, or because of the ``max_repeats`` limit.
        The result depends on ``seed`` and the input rows, but not on row order.
        """
        sizes = {_parse_source_names(row.pattern): row.size for row in self._totals}
        flow = solve_min_cost_flow(
            sizes,
            {name: round(target) for name, target in targets.items()},
            max_repeats,
        )
        spark = self._docs.sparkSession
        rates = {
            names: [n_words / max(1, sizes[names]) for n_words in flow[names].values()]
            for names in flow
        }
        rates_bc = broadcast(spark, rates)
        cell_counts = [(row.pattern, -(-row.rows // CELL_DOCS)) for row in self._totals]
        cell_counts_df = spark.createDataFrame(
            cell_counts, "pattern string, cells long"
        )
        # Salt duplicate rows with a repeat index so they are also distributed across cells.
        row_counts_df = self._measured.groupBy(*self._measured.columns).count()
        salted_df = replicate_rows(row_counts_df, F.col("count"), "repeat").join(
            F.broadcast(cell_counts_df), "pattern"
        )
        row_hash = F.xxhash64("doc_id", "content", "repeat", F.lit(seed))
        cells_df = salted_df.withColumns(
            {"lot": row_hash, "cell": F.pmod(row_hash, "cells")}
        )
        return repartition_and_group(cells_df, "pattern", "cell").applyInArrow(
            lambda cell: _allocate_copies(cell, rates_bc.value, max_repeats),
            PLAN_SCHEMA,
        )

    def take(self, plan: DataFrame) -> DataFrame:
        """Return the mixed corpus with all input columns, replicating documents according to ``plan``."""
        return replicate_selected_rows(self._docs, plan, self._content)


def _parse_source_names(pattern: str) -> tuple[SourceName, ...]:
    return tuple(json.loads(pattern))


def _allocate_copies(
    cell: pa.Table, rates: Mapping[tuple, list[float]], max_repeats: int
) -> pa.Table:
    cell = cell.sort_by("lot")
    names = _parse_source_names(cell["pattern"][0].as_py())
    sizes = cell["size"].to_numpy()
    allocation = np.zeros((len(sizes), len(names)), np.int64)
    for source_id, rate in enumerate(rates[names]):
        remaining = round(rate * sizes.sum())
        for n_copies in range(max_repeats):
            candidates = np.flatnonzero(
                (allocation.sum(axis=1) == n_copies) & (sizes > 0)
            )
            selected = candidates[_approx_subset_sum(sizes[candidates], remaining)]
            allocation[selected, source_id] += 1
            remaining -= sizes[selected].sum()

    copies = allocation.sum(axis=1)
    labels = pa.array(names, pa.string())
    source_ids = np.tile(np.arange(len(names)), len(sizes))
    return pa.table(
        {
            "doc_id": cell["doc_id"],
            "content": cell["content"],
            "sources": to_lists(
                labels.take(source_ids), np.arange(len(sizes) + 1) * len(names)
            ),
            "size": sizes,
            "copies": copies,
            "credited": to_lists(
                labels.take(np.repeat(source_ids, allocation.ravel())),
                counts_to_offsets(copies),
            ),
        }
    )


def _approx_subset_sum(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Return a mask of sizes that sum to approximately ``budget``.

    Greedily select sizes that fit, in order, then swap the last ones for a larger size if that
    reduces the error.
    """
    selected = np.zeros(len(sizes), bool)
    while len(candidates := np.flatnonzero(~selected & (sizes <= budget))):
        candidates = candidates[np.cumsum(sizes[candidates]) <= budget]
        selected[candidates] = True
        budget -= sizes[candidates].sum()
    if budget > 0 and not selected.all():
        smallest_idx = np.flatnonzero(~selected)[sizes[~selected].argmin()]
        excess = sizes[smallest_idx] - budget
        to_remove = np.zeros(len(sizes), bool)
        for row in np.flatnonzero(selected)[::-1]:
            if sizes[row] <= excess:
                to_remove[row], excess = True, excess - sizes[row]
        if excess < budget:
            selected[to_remove], selected[smallest_idx] = False, True
    return selected
