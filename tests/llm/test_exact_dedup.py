import duckdb
import numpy as np
import pytest

from railgap.definitions import build_definition_query
from railgap.llm.exact_dedup import build_index, deduplicate, compute_fingerprints
from railgap.llm.perfect_hash import PerfectHash
from railgap.llm.queries import exact_copies
from tests.llm.corpus import (
    create_documents_df,
    to_arrow_table,
    assert_same_rows,
    edge_case_rows,
    read_sample_rows,
    write_documents,
)


@pytest.mark.parametrize("count", [0, 1, 2, 63, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.zeros((count, 4), np.uint64)
    keys[:, 3] = np.arange(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_duplicate_groups_match_sql_definition(spark, city, tmp_path):
    tiebreak_rows = [
        (2001, "a b"),
        (2000, "ab "),
        (2002, "ab"),
        (2003, "a b"),
        (2004, "\U0001f600"),
        (2005, "\U0001f600\n"),
    ]
    hot_key_rows = [
        (5000 - i, "one  text" if i == 7 else "one text") for i in range(1500)
    ]
    rows = tiebreak_rows + hot_key_rows + edge_case_rows() + read_sample_rows(city)
    with duckdb.connect() as connection:
        connection.register("documents", to_arrow_table(rows))
        expected = connection.sql(build_definition_query("exact_copies")).fetchall()
    assert_same_rows(exact_copies(spark, write_documents(tmp_path, rows)), expected)


def test_deduplicates_against_stored_index_and_within_batch(spark, tmp_path):
    history_df = compute_fingerprints(
        create_documents_df(spark, [(i, f"old {i}") for i in range(500)])
    )
    build_index(history_df, shard_rows=40).write.parquet(str(tmp_path / "index"))
    new_rows = [(1000 + i, f"new {i}") for i in range(500)]
    batch_df = compute_fingerprints(
        create_documents_df(
            spark, [(7, "old   7"), (2000, "old 8"), (2001, "new  0"), *new_rows]
        ),
        batch=1,
    )

    result_df = deduplicate(batch_df, spark.read.parquet(str(tmp_path / "index")))
    expected = [
        (7, 7, 1, False, True),
        (2000, 8, 1, False, True),
        (2001, 2001, 2, True, False),
        (1000, 2001, 2, False, False),
    ]
    expected += [(doc_id, doc_id, 1, True, False) for doc_id, _ in new_rows[1:]]
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept", "indexed"), expected
    )

    merged_result_df = deduplicate(batch_df, build_index(history_df.union(batch_df)))
    assert_same_rows(
        merged_result_df.select("doc_id", "keep_id", "kept"),
        [(row[0], row[1], row[3]) for row in expected],
    )


def test_empty_index_matches_no_documents(spark):
    index_df = build_index(compute_fingerprints(create_documents_df(spark, [])))
    result_df = deduplicate(
        compute_fingerprints(create_documents_df(spark, [(2, "a"), (1, "a")])), index_df
    )
    assert_same_rows(
        result_df.select("doc_id", "kept", "indexed"),
        [(1, True, False), (2, False, False)],
    )
