import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railgap.llm.queries import repeated_passages
from railgap.llm.repeated_passages import remove_repeats
from railgap.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    create_documents_df,
    assert_same_rows,
    apply_random_edits,
    id_order,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)


def brute_force(rows, window):
    """Yield the document ID, size in bytes, removed spans and remaining bytes for each row."""
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda row: id_order(row[0])):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"\0" * 90, b"ab" * 70, b"a" * 200]),
        min_size=1,
        max_size=12,
    )
)
def test_concatenated_buckets_equal_suffix_array(parts):
    data = b"".join(parts)
    buckets = SuffixSorter(np.frombuffer(data, np.uint8)).buckets(
        np.arange(len(data)), size=50
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_report_matches_brute_force(spark, city, tmp_path):
    passage = generate_text("passage", 100)
    boundary_rows = [
        (2000, passage),
        (2001, f"<{passage[:99]}>"),
        (2002, f"[{passage[:100]}]"),
        (2003, passage[200:250]),
        (2004, passage[250:330]),
    ]
    periodic_rows = [
        (2005, "q" * 100),
        (2006, "r" * 101),
        (2007, "xyz" * 35),
        (2008, generate_text("inner", 30) * 2),
    ]
    rows = (
        boundary_rows + periodic_rows + edge_case_rows() + read_sample_rows(city)[:400]
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force(rows, 100)
    ]
    assert_same_rows(
        repeated_passages(spark, write_documents(tmp_path, rows)), expected
    )


@pytest.mark.parametrize("window", [8, 50, 100])
def test_salting_frequent_passages_preserves_results(spark, window):
    rng = random.Random(window)
    line = generate_text("line", 14)
    page = generate_text("page", 80)
    texts = [page] * 100 + [apply_random_edits(page, seed, 2) for seed in range(100)]
    texts += [
        f"{generate_text(seed % 30, 9)} {line} {generate_text(seed % 7, 9)}"
        for seed in range(100)
    ]
    texts += [
        "".join(rng.choices(["ab", "a", "é"], [30, 1, 1], k=150)) for _ in range(30)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_rows = remove_repeats(
        create_documents_df(spark, rows), window, block_bytes=3000
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result_rows
    ]
    assert sorted(actual) == list(brute_force(rows, window))
