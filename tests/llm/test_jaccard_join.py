import itertools
import random
import re

import pytest

from railgap.llm.jaccard_join import jaccard_components
from railgap.llm.queries import near_copies
from tests.llm.corpus import (
    create_documents_df,
    assert_same_rows,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    min_component_ids,
    split_words,
    write_documents,
)


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets = []
    for row in rows:
        words = split_words(
            re.sub("[A-Z]", lambda match: match[0].lower(), row[1] or "")
        )
        shingle_sets.append(
            {
                " ".join(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    ids = [row[0] for row in rows]
    return list(zip(ids, map(len, shingle_sets), min_component_ids(ids, edges)))


def test_components_match_brute_force(spark, city, tmp_path):
    words = [f"w{i}" for i in range(100)]
    at_threshold = [(2000, " ".join(words[:20])), (2001, " ".join(words[:23]))]
    below_threshold = [(2002, " ".join(words[50:69])), (2003, " ".join(words[50:72]))]
    short_texts = [
        (2004, "One  two"),
        (2005, "one\ntwo "),
        (2006, "one two three"),
        (2007, "É"),
        (2008, "é"),
        (2009, "onetwo"),
    ]
    long_words = [
        (2010, "a" * 8 + "b" * 8 + "c" * 8),
        (2011, "a" * 8 + "c" * 8 + "b" * 8),
        (2012, "x\0"),
    ]
    rows = (
        at_threshold
        + below_threshold
        + short_texts
        + long_words
        + edge_case_rows()
        + read_sample_rows(city)[:700]
    )
    assert_same_rows(
        near_copies(spark, write_documents(tmp_path, rows)), brute_force(rows, 4, 85)
    )


@pytest.mark.parametrize(("words", "percent"), [(1, 70), (4, 85), (5, 80)])
def test_clusters_near_threshold_match_brute_force(spark, words, percent):
    rng, texts = random.Random(percent), []
    for cluster_id in range(12):
        variants = [generate_text(cluster_id, rng.randint(30, 200))]
        for _ in range(200 if cluster_id == 0 else 25):
            parent_words = rng.choice(variants).split()
            trimmed = " ".join(
                parent_words[rng.randrange(len(parent_words) // 12 + 1) :]
            )
            variants.append(
                apply_random_edits(
                    trimmed,
                    rng.random(),
                    rng.randint(
                        0, 1 + len(parent_words) * (100 - percent) // (170 * words)
                    ),
                )
            )
        texts += rng.sample(variants, len(variants) * 3 // 4)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force(rows, words, percent)
    assert 20 < len({row[2] for row in expected}) < len(rows) * 2 // 3
    components_df = jaccard_components(
        create_documents_df(spark, rows), words, percent / 100, tile_sets=8
    )
    assert_same_rows(
        components_df.drop("content"), [(*row, row[0] == row[2]) for row in expected]
    )


def test_skewed_posting_list_is_probed_in_slices(spark):
    prefix = "a b c d e f g h i j k"
    rows = [(i, f"{prefix} own{i}") for i in range(700)]
    rows += [(1000 + i, f"{prefix} own{i} more{i} most{i}") for i in range(0, 900, 30)]
    components_df = jaccard_components(create_documents_df(spark, rows), 1, 0.8)
    assert_same_rows(components_df.drop("content", "kept"), brute_force(rows, 1, 80))
