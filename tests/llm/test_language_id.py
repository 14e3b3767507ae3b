import zlib

import numpy as np
import pytest

from railgap.llm.gru import PAD_BYTE, ByteGRU
from railgap.llm.language_id import identify_languages, train_language_model
from railgap.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    assert_same_rows,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return train_language_model(
        create_documents_df(spark, rows + edge_case_rows()), steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(labels=3, hidden=4, dtype=np.float64)
    windows = rng.integers(5, size=(9, 6)).astype(np.uint8)
    labels = rng.integers(3, size=6)
    windows[5:, :2] = PAD_BYTE

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(6)][windows != PAD_BYTE]
        ).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = 1e-6 * rng.normal(size=weight.shape) * (weight != 0)
        weight += perturbation
        loss_plus = compute_loss()
        weight -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weight += perturbation


def test_padding_does_not_affect_predictions():
    network = ByteGRU(labels=3, hidden=4)
    window = np.arange(20, dtype=np.uint8)[:, None]
    padded = np.concatenate([window, np.full((9, 1), PAD_BYTE, np.uint8)])
    assert network.probabilities(padded)[:20] == pytest.approx(
        network.probabilities(window)
    )


def test_classifies_held_out_documents_without_label_leakage(spark, city, tmp_path):
    rows = read_sample_rows(city)
    masked_rows = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang, _ in rows
    ]
    predictions = {
        row.doc_id: row
        for row in document_languages(
            spark, write_documents(tmp_path, masked_rows)
        ).collect()
    }
    assert all(
        row.held_out == is_held_out(row.doc_id)
        and row.lang_pred != "xx"
        and 0 <= row.score <= 1
        for row in predictions.values()
    )
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == lang
                for doc_id, text, lang, _ in rows
                if is_held_out(doc_id) and text and lang
            ]
        )
        > 0.98
    )


def test_prediction_uses_all_byte_positions(spark, model):
    mixed_text = f"{generate_text(1, 100, 'de')} {generate_text(2, 3000, 'en')}"
    labels = model.label_bytes(mixed_text)
    assert len(labels) == len(mixed_text.encode())
    assert labels[:500].count("de") > 475 and labels[-500:].count("en") > 475
    (row,) = identify_languages(
        create_documents_df(spark, [(1, mixed_text, "de")]), model
    ).collect()
    assert (
        row.lang_pred == "en"
        and 0.85 < row.score < 0.99
        and sum(row.probabilities) == pytest.approx(1)
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 3 = ½ \U0001f600"), (2, "中")]
    result_df = identify_languages(create_documents_df(spark, rows), model)
    expected = [
        (doc_id, *[not any(map(str.isalpha, text or ""))] * 2) for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "lang_pred = 'und'", "score = 0"), expected
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, lang, expected):
    docs_df = create_documents_df(spark, [(1, "some words", lang)])
    assert_same_rows(
        identify_languages(docs_df, train_language_model(docs_df)).select(
            "lang_pred", "score"
        ),
        [expected],
    )
