import heapq
import itertools
import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railgap.llm import packing, tokenizer
from railgap.llm.arrays import split_rows, counts_to_offsets
from railgap.llm.cutting_stock import solve_relaxation, solve_integer_patterns
from railgap.llm.huffman import HuffmanCode, compute_code_lengths
from railgap.llm.packing import assemble_sequences, pack_documents
from railgap.llm.queries import packed_pieces, stored_tokens
from railgap.llm.tokenizer import Encoder
from tests.llm.corpus import (
    create_documents_df,
    id_order,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_rows_equal, executed_plan, shuffled_columns

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    " ",
    "\u0085",
    " ",
    "　",
    "'",
    "'s",
    "'ll",
    "s",
    "the",
    "É",
    "×",
    "÷",
    "í",
    "я",
    "가",
    "7",
    ".",
    "<|endoftext|>",
    "\x00",
]


@cache
def loaded(name: str = "byte_bpe_50k.json") -> tuple[Encoder, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Encoder(path), Tokenizer.from_file(path)


@cache
def plain_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*loaded(name)[1].encode(text or "", add_special_tokens=False).ids, 0]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [
        token_ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(loaded()[0], texts) == list(map(plain_ids, texts))


def test_encoding_matches_reference_across_tokenizers_with_full_cache(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 50)
    for name, seed in itertools.product(
        ("word_bpe_49k.json", "byte_bpe_50k.json"), range(3)
    ):
        assert encode_texts(loaded(name)[0], [generate_text(seed, 200)]) == [
            plain_ids(generate_text(seed, 200), name)
        ]


def test_huffman_code_lengths_are_optimal():
    counts = np.random.default_rng(0).integers(1, 1000, 300)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(counts, 25) @ counts == cost

    skewed = np.array([1, 1, 2, 3, 5, 8, 130])
    valid_lengths = (
        x
        for x in itertools.product(range(1, 5), repeat=7)
        if sum(2.0**-bits for bits in x) <= 1
    )
    limited_lengths = compute_code_lengths(skewed, 4)
    assert limited_lengths.max() == 4 and limited_lengths @ skewed == min(
        skewed @ lengths for lengths in valid_lengths
    )
    with pytest.raises(ValueError, match="max_bits"):
        compute_code_lengths(skewed, 2)


def test_huffman_codes_are_canonical():
    (payload, _), _ = HuffmanCode(np.array([2, 1, 3, 0, 3]), 8).encode(
        np.array([1, 0, 2, 4]), np.array([0, 4])
    )
    assert payload.tolist() == [0b0_10_110_11, 0b1_0000000]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 29), min_size=1, max_size=60), min_size=1, max_size=5
    ),
    st.integers(5, 16),
)
def test_blocks_decode_in_any_order(documents, max_bits):
    codec = HuffmanCode(compute_code_lengths(2 ** np.arange(30), max_bits), block_ids=7)
    counts = np.array(list(map(len, documents)))
    (data, byte_offsets), (checkpoints, _) = codec.encode(
        np.concatenate(documents), counts_to_offsets(counts)
    )
    rows, starts, sizes = split_rows(counts, 7)
    decoded_in_reverse = codec.decode(
        data, (8 * byte_offsets[rows] + checkpoints)[::-1], sizes[::-1]
    )
    assert decoded_in_reverse.tolist() == [
        x
        for row, start in zip(rows[::-1], starts[::-1])
        for x in documents[row][start : start + 7]
    ]


def test_token_files_contain_all_ids_in_order(spark, city, tmp_path):
    rows = edge_case_rows() + read_sample_rows(city)[:300]
    report_rows = sorted(
        stored_tokens(spark, write_documents(tmp_path, rows), str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    sorted_doc_ids = sorted((row[0] for row in rows), key=id_order)
    assert [row.doc_id for row in report_rows] == sorted_doc_ids
    assert [row.start for row in report_rows] == counts_to_offsets(
        [row.n_tokens for row in report_rows]
    )[:-1].tolist()
    expected = [
        (row[0], len(plain_ids(row[1])), checksum(plain_ids(row[1]))) for row in rows
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in report_rows
    ) == Counter(expected)

    token_table = pa.concat_tables(
        map(pq.read_table, sorted((tmp_path / "tokens/documents").glob("part-*")))
    )
    assert token_table["doc_id"].to_pylist() == sorted_doc_ids
    assert sum(map(len, token_table["payload"].to_pylist())) < 1.25 * sum(
        row.n_tokens for row in report_rows
    )


def test_encodes_corpus_with_single_distinct_token(spark, tmp_path):
    report_df = stored_tokens(spark, write_documents(tmp_path, [(1, None), (2, "")]))
    assert sorted(map(tuple, report_df.collect())) == [
        (1, 0, 1, checksum([0])),
        (2, 1, 1, checksum([0])),
    ]


def test_column_generation_outperforms_first_fit():
    # For these lengths, first-fit decreasing uses 11/9 of the optimal number of sequences.
    lengths = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    patterns, counts = solve_relaxation(lengths, demand, 100)
    assert counts.sum() == pytest.approx(
        900, abs=0.01
    ) and counts @ patterns == pytest.approx(demand, abs=0.01)
    assert solve_relaxation(lengths, demand, 100, max_rounds=0)[
        1
    ].sum() == pytest.approx(1100, abs=0.01)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), max_size=12))
def test_integer_patterns_meet_demand_exactly(histogram):
    lengths, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    solution = list(solve_integer_patterns(lengths, demand, 40))
    assert all(pattern @ lengths <= 40 for pattern, _ in solution)
    assert (
        sum(pattern.astype(np.int64) * count for pattern, count in solution) == demand
    ).all()


def test_pieces_cover_all_documents_and_fill_sequences(spark, city, tmp_path):
    texts = dict(
        enumerate(row[1] for row in edge_case_rows() + read_sample_rows(city)[:300])
    )
    pieces = packed_pieces(
        spark, write_documents(tmp_path, list(texts.items()))
    ).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = plain_ids(texts[piece.doc_id])
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        ) and piece.length > 0
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {
        doc_id: len(plain_ids(text)) for doc_id, text in texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 1024
    )
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)


@pytest.mark.parametrize(("max_padding", "lengths"), [(1, [9] * 4), (0.1, [16, 16, 4])])
def test_duplicate_rows_are_split_only_to_reduce_padding(spark, max_padding, lengths):
    docs_df = create_documents_df(
        spark, [(doc_id, " the" * 8) for doc_id in (1, 1, None, None)]
    )
    sequences = sorted(
        assemble_sequences(
            pack_documents(docs_df, loaded()[0], 16, max_padding), 16, pad_id=7
        ).collect()
    )
    assert [sequence.n_tokens for sequence in sequences] == lengths
    token_ids = [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences]
    assert list(map(len, token_ids)) == [4 if length == 4 else 16 for length in lengths]
    assert [x for x in itertools.chain(*token_ids) if x != 7] == plain_ids(
        " the" * 8
    ) * 4


def test_packing_does_not_shuffle_token_ids(spark, configure, shuffled_for_writing):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    )
    pieces_df = pack_documents(docs_df, loaded()[0], 16)
    assert "ids" not in shuffled_for_writing | shuffled_columns(pieces_df)
    assert "SortMergeJoin" not in executed_plan(pieces_df)


@pytest.mark.parametrize("block_bits", [2, 15])
def test_packing_edge_case_rows_matches_reference_join(
    spark, tmp_path, configure, monkeypatch, block_bits
):
    # With tiny blocks, a task writes to more buckets than it can keep open at once.
    configure({"spark.sql.shuffle.partitions": 24})
    monkeypatch.setattr(packing, "BLOCK_BITS", block_bits)
    tiebreak_rows = [
        (doc_id, word * 5) for doc_id in (7, None) for word in (" the", " and", " of")
    ]
    create_documents_df(spark, edge_case_rows() + tiebreak_rows * 3).write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    pieces = pack_documents(docs_df, loaded()[0], 64).collect()
    monkeypatch.setattr(
        packing, "_join_ranks", lambda pieces, ranks: pieces.join(ranks, "piece")
    )
    assert_rows_equal(pieces, pack_documents(docs_df, loaded()[0], 64).collect())
