"""Language identification with a byte-level recurrent network.

The full text is processed in consecutive windows. The model predicts language probabilities for each
byte and mean-pools them over the document, so mixed-language texts get low scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.llm.arrays import (
    ArrowColumn,
    split_rows,
    from_binary,
    slice_by_weight,
    to_lists,
)
from railgap.llm.gru import PAD_BYTE, ByteGRU
from railgap.llm.tables import doc_id, sample_excerpts, text
from railgap.llm.words import lower_ascii

UNDETERMINED = "und"
LETTER_PATTERN = r"\pL"
WINDOW_BYTES = 64
EXCERPT_CHARS = 256
# Inference batch size, chosen so that each time step's arrays fit in the CPU cache.
WINDOWS_PER_BATCH = 1024
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGRU

    def label_bytes(self, document: str) -> list[str]:
        """Return the most likely language of each UTF-8 byte, for locating language switches."""
        windows, _ = _to_padded_windows(pa.array([document], pa.string()))
        predictions = self.network.probabilities(windows).argmax(axis=1)
        return [self.languages[label] for label in predictions.T[windows.T != PAD_BYTE]]

    def pooled(self, texts: ArrowColumn) -> np.ndarray:
        """Return mean-pooled byte probabilities of shape (text, language)."""
        windows, text_idx = _to_padded_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_idx), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            np.add.at(
                totals,
                text_idx[batch],
                self.network.probabilities(np.ascontiguousarray(windows[:, batch]))
                .sum(axis=0)
                .T,
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)


def train_language_model(
    labelled_docs: DataFrame,
    sample_size: int = 20_000,
    hidden: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text`` alone.

    The model is fitted on one excerpt from each of at most ``sample_size`` documents, sampled by hash
    and balanced across languages where possible. Rows with no language label or no letters are
    dropped. If none remain, the model only predicts ``und``. Increase ``hidden`` and ``steps`` for more
    than a handful of languages.
    """
    training_docs = labelled_docs.select(F.col("lang").cast("string"), text()).dropna()
    sample = sample_excerpts(
        training_docs, sample_size, EXCERPT_CHARS, seed, by=["lang"]
    )
    sample = sample.filter(pc.match_substring_regex(sample["text"], LETTER_PATTERN))

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteGRU(max(1, len(languages)), hidden, seed)
    if len(languages) > 1:
        windows, text_idx = _to_padded_windows(sample["text"])
        network.fit(windows, labels[text_idx], steps)
    return LanguageModel(languages.tolist() or [UNDETERMINED], network)


def predict_language(model: LanguageModel) -> Column:
    """Return a struct column of ``lang_pred``, its ``score`` and the per-language ``probabilities``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model had no training data. Ties resolve to the first language in code point order.
    """

    @F.arrow_udf("lang_pred string, score double, probabilities array<double>")
    def identify(texts: pa.Array) -> pa.Array:
        batches = slice_by_weight(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
        probs = np.concatenate([model.pooled(texts[batch]) for batch in batches])
        is_identifiable = pc.and_(
            pc.match_substring_regex(texts, LETTER_PATTERN),
            model.languages != [UNDETERMINED],
        )
        fields = {
            "lang_pred": pc.if_else(
                is_identifiable,
                pc.take(model.languages, probs.argmax(axis=1)),
                UNDETERMINED,
            ),
            "score": pc.if_else(is_identifiable, probs.max(axis=1), 0.0),
            "probabilities": to_lists(
                probs.ravel(), np.arange(len(texts) + 1) * len(model.languages)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return identify(text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`predict_language` for each row, without a shuffle."""
    return docs.select(doc_id(), predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def _to_padded_windows(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows and return them with each window's source text index."""
    data, offsets = from_binary(texts)
    text_idx, _, sizes = split_rows(np.diff(offsets), WINDOW_BYTES)
    windows = np.full((len(text_idx), WINDOW_BYTES), PAD_BYTE, np.uint8)
    windows[
        np.arange(WINDOW_BYTES, dtype=np.uint8) < sizes.astype(np.uint8)[:, None]
    ] = lower_ascii(data)
    return windows.T, text_idx
