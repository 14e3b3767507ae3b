import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railgap.llm.mixing import CorpusMixer
from railgap.llm.queries import source_mix
from railgap.llm.quota_flow import (
    STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tests.llm.corpus import (
    create_documents_df,
    assert_same_rows,
    edge_case_rows,
    read_sample_rows,
    split_words,
    write_documents,
)


def redistribute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, itertools.cycle((3, 1, 2)))), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: remaining_budget
            * weights[source]
            / sum(weights[x] for x in sources if x not in capped)
            for source in sources
            if source not in capped
        }
        if not (
            over_cap := {
                source: 2.0 * sizes[source]
                for source in uncapped
                if uncapped[source] > 2 * sizes[source]
            }
        ):
            return capped | uncapped
        capped |= over_cap


def test_targets_do_not_exceed_cap():
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 50}
    assert compute_capped_targets(sizes, {"a": 1, "b": 1, "c": 1}, 300, 2) == {
        "a": 20,
        "b": 280,
        "c": 0,
        "d": 0,
    }


@settings(deadline=None, max_examples=60)
@given(st.tuples(*[st.integers(1, 4)] * 4), st.tuples(*[st.integers(0, 4)] * 3))
def test_solver_finds_min_cost_max_flow(pattern_sizes, source_quotas):
    sizes = dict(zip([("a", "b"), ("b", "c"), ("a",), ("c",)], pattern_sizes))
    quotas = dict(zip("abc", source_quotas))
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = all(outflow[x] <= 2 * sizes[x] for x in sizes) and all(
            inflow[x] <= quotas[x] for x in quotas
        )
        cost = sum(
            -(-word * STEPS_PER_PASS // sizes[x])
            for x in sizes
            for word in range(1, outflow[x] + 1)
        )
        return is_feasible, sum(amounts), -cost

    flow = solve_min_cost_flow(sizes, quotas, 2)
    best_score = max(
        map(
            score_flow,
            itertools.product(*(range(quotas[source] + 1) for _, source in arcs)),
        )
    )
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == best_score


def test_default_mix_meets_source_targets(spark, city, tmp_path):
    hot_key_rows = [
        (10_000 + i, "word " * (1 + i % 50), None, "Z hot") for i in range(5000)
    ]
    rows = (
        hot_key_rows
        + [
            (3000, "", None, "\U0001f600"),
            (3001, "a b c", None, "￮"),
        ]
        + edge_case_rows()[5:]
        + read_sample_rows(city)
    )
    rows = [(*row, None, None)[:4] for row in rows]
    report_df = source_mix(spark, write_documents(tmp_path, rows))
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_targets(sizes)
    assert_same_rows(
        report_df.select("doc_id", "size", "source_size"),
        [(r[0], len(split_words(r[1])), sizes[r[3]]) for r in rows],
    )
    for row in (report_rows := report_df.collect()):
        assert row.target == pytest.approx(targets[row.source]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.005)

    random.Random(0).shuffle(rows)
    assert_same_rows(source_mix(spark, write_documents(tmp_path, rows)), report_rows)


def test_assigns_multi_source_documents_to_minimize_oversampling(spark):
    memberships = ["web"] * 100 + ["web,books"] * 50 + ["books"] * 10 + [None] * 5
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, "ten words " * 5, None, sources)
            for doc_id, sources in enumerate(memberships)
        ],
    )
    mixer = CorpusMixer(docs_df, F.split("source", ","))
    assert mixer.source_sizes == {"books": 600, "web": 1500}
    plan = mixer.plan({"web": 1000, "books": 600})
    assert_same_rows(
        plan.select("doc_id", F.explode("credited")),
        [(n, "web" if n < 100 else "books") for n in range(160)],
    )

    plans = [mixer.plan({"books": 900}, seed=seed) for seed in (1, 2)]
    mixes = [mixer.take(plan) for plan in plans]
    assert mixes[0].dtypes == docs_df.dtypes
    counts_a, counts_b = (Counter(row.doc_id for row in mix.collect()) for mix in mixes)
    assert (
        counts_a != counts_b
        and counts_a.total() == counts_b.total() == 90
        and set(counts_a) == set(range(100, 160))
    )


def test_rejects_too_many_patterns(spark):
    with pytest.raises(ValueError, match="max_patterns"):
        CorpusMixer(
            create_documents_df(spark, [(1, "a", None, "x"), (2, "b", None, "y")]),
            max_patterns=1,
        )
