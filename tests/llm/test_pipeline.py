from collections import Counter

import pytest

import corpus_pipeline
from railgap.llm import queries
from railgap.workspace import materialize
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    write_documents,
)

DOCUMENT_JOBS = [
    queries.secret_spans,
    queries.exact_copies,
    queries.stored_tokens,
    queries.repeated_passages,
    queries.document_licenses,
    queries.source_mix,
    queries.document_languages,
    queries.near_copies,
    queries.packed_pieces,
    corpus_pipeline.run,
]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang, f"s{doc_id % 4}")
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    dirty_rows = [
        (100, clean_rows[0][1].replace(" ", "\t")),
        (101, apply_random_edits(clean_rows[1][1], 0, 1)),
        (102, "1234 !!"),
        clean_rows[2],
    ]
    data_dir = write_documents(
        tmp_path,
        clean_rows
        + dirty_rows
        + [row for row in edge_case_rows() if row[0] not in (903, 905, 907)],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, id_counts, dropped_by_stage = (
        docs_df.dtypes,
        Counter(row.doc_id for row in docs_df.collect()),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        previous_counts, id_counts = id_counts, Counter(
            row.doc_id for row in docs_df.collect()
        )
        dropped_by_stage[name] = previous_counts - id_counts
    assert dropped_by_stage["language_id"] == Counter([900, 901, 902, 906, None, 102])
    assert dropped_by_stage["exact_dedup"] == Counter([100, None, 2**62, 2, 908])
    assert dropped_by_stage["jaccard_dedup"] == Counter([101])
    assert all(id_counts[doc_id] == 2 for doc_id in range(60))

    pieces = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == id_counts
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )


def test_near_dedup_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    ids_by_cluster = {
        "shared": [7, 7, 8],
        "missing": [None, None],
        "mixed": [None, 9, 7],
    }
    rows = [
        (doc_id, f"{generate_text(cluster, 150)} ending{i}", "en", cluster)
        for cluster, doc_ids in ids_by_cluster.items()
        for i, doc_id in enumerate(doc_ids)
    ]
    docs_df = create_documents_df(spark, [*rows, *rows, (7, None, None, "blank")])
    deduplicated_rows = corpus_pipeline.drop_near_copies(spark, docs_df, "").collect()
    assert sorted((row.source, row.doc_id or 0) for row in deduplicated_rows) == [
        ("blank", 7),
        ("missing", 0),
        ("mixed", 7),
        ("shared", 7),
    ]


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_documents(tmp_path, [])).collect() == []
