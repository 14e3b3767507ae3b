"""Detect licence notices with a paragraph classifier and validate them against templates.

Logistic regressions over a paragraph's word unigrams and bigrams give a calibrated probability for each
licence family, and one for containing any notice. A predicted family is reported only if the paragraph
also contains most bigrams of one of its templates. A likely notice without a confirmed family is
reported as ``unknown`` for manual review; that class is trained on grants with random licence names.
"""

import random
import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from railgap.llm.arrays import run_start_mask, from_binary, find_runs, split_batches
from railgap.llm.learning import Adam, sigmoid
from railgap.llm.license_notices import (
    HARD_NEGATIVES,
    GRANT_PREFIXES,
    NOTICES,
    OTHER_GRANT_TEMPLATES,
)
from railgap.llm.tables import doc_id, sample_excerpts, text
from railgap.llm.words import between, hash_words, lower_ascii

UNKNOWN = "unknown"
BATCH_BYTES = 1 << 20
BACKGROUND_CHARS = 300
NOTICE_TYPE = pa.struct(
    {
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
SCHEMA = from_arrow_schema(
    pa.schema({"doc_id": pa.int64(), "notices": pa.list_(NOTICE_TYPE)})
)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash lowercased alphanumeric tokens, normalizing digits to 0 to ignore version differences."""
    data, is_digit = lower_ascii(data), between(data, "0", "9")
    data[is_digit] = ord("0")
    return hash_words(
        data, offsets, is_digit | between(data, "a", "z") | (data >= 0x80)
    )


def _to_ragged_bytes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return from_binary(pa.array(texts, pa.string()))


def _find_paragraph_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return paragraph offsets, splitting at newlines that follow a sentence end or an empty line."""
    newlines = np.flatnonzero(data == ord("\n"))
    text_start = offsets[np.searchsorted(offsets, newlines, "right") - 1]
    last_char_idx = np.maximum(
        newlines - 1 - (data[newlines - 1] == ord("\r")), text_start
    )
    return np.union1d(
        offsets, newlines[np.isin(data[last_char_idx], list(b".!?\n"))] + 1
    )


class _NgramVectorizer:
    """Maps the unigrams and bigrams of ``texts`` to feature ids. Other n-grams carry no weight."""

    def __init__(self, texts: Sequence[str]):
        ragged = _to_ragged_bytes(texts)
        self._words = pa.array(np.unique(_words(*ragged)[0]))
        self.first_pair = len(self._words)
        _, word_ids, bigram_ends = self._known_words(*ragged)
        bigrams = np.unique(
            word_ids[bigram_ends - 1] * self.first_pair + word_ids[bigram_ends]
        )
        self._pairs, self.count = pa.array(bigrams), self.first_pair + len(bigrams)

    def _known_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, starts = _words(data, offsets)
        word_ids = pc.index_in(hashes, self._words).fill_null(-1).to_numpy()
        known_idx = np.flatnonzero(word_ids >= 0)
        rows = np.searchsorted(offsets, starts[known_idx], "right") - 1
        return (
            rows,
            word_ids[known_idx].astype(np.int64),
            1 + np.flatnonzero((np.diff(known_idx) == 1) & (np.diff(rows) == 0)),
        )

    def sparse(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (paragraph, feature) coordinates of the features present."""
        rows, word_ids, bigram_ends = self._known_words(data, offsets)
        bigram_ids = (
            pc.index_in(
                word_ids[bigram_ends - 1] * self.first_pair + word_ids[bigram_ends],
                self._pairs,
            )
            .fill_null(-1)
            .to_numpy()
        )
        flat_idx = np.concatenate(
            [
                rows * self.count + word_ids,
                (rows[bigram_ends] * self.count + self.first_pair + bigram_ids)[
                    bigram_ids >= 0
                ],
            ]
        )
        flat_idx.sort()
        return np.divmod(flat_idx[run_start_mask(flat_idx)], self.count)

    def dense(self, texts: Sequence[str]) -> np.ndarray:
        matrix = np.zeros((len(texts), self.count), np.float32)
        matrix[self.sparse(*_to_ragged_bytes(texts))] = 1
        return matrix


class LicenseClassifier:
    """Paragraph classifier trained on noisy ``notices``, alone and mixed with ``background`` texts."""

    def __init__(
        self,
        background: Sequence[str] = (),
        notices: Mapping[str, Sequence[str]] = NOTICES,
        n_examples: int = 10_000,
        seed: int = 0,
    ):
        self.families = [*notices, UNKNOWN]
        templates = [template for variants in notices.values() for template in variants]
        prefixes = [f"{prefix} under" for prefix in GRANT_PREFIXES]
        self._features = _NgramVectorizer(
            [
                *templates,
                *(grant.format("x") for grant in OTHER_GRANT_TEMPLATES),
                *prefixes,
                *HARD_NEGATIVES,
            ]
        )
        self._templates = self._features.dense(templates)
        self._templates[:, : self._features.first_pair] = 0
        self._templates /= np.maximum(self._templates.sum(axis=1, keepdims=True), 1)
        self._template_family = np.repeat(
            np.arange(len(notices)), list(map(len, notices.values()))
        )

        # The background is unlabelled, so exclude any text that may contain a notice, known or unknown.
        background = [
            paragraph for paragraph in background if "licen" not in paragraph.lower()
        ]
        overlaps = (self._features.dense(background) @ self._templates.T).max(axis=1)
        negatives = [
            *HARD_NEGATIVES,
            *(
                paragraph
                for paragraph, overlap in zip(background, overlaps)
                if overlap < 0.5
            ),
        ]
        rng = random.Random(seed)
        texts, label_lists = zip(
            *(
                _generate_example(notices, templates, negatives, rng)
                for _ in range(n_examples)
            )
        )
        labels = np.array(
            [[family in names for family in self.families] for names in label_lists],
            np.float32,
        )
        labels[:, -1] = labels.max(axis=1)
        self._weights, self._bias = _fit_calibrated(self._features.dense(texts), labels)

    def notices(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> list[list[tuple]]:
        data, offsets = from_binary(texts)
        paragraph_offsets = _find_paragraph_offsets(data, offsets)
        paragraph_ids, feature_ids = self._features.sparse(data, paragraph_offsets)
        run_starts, counts = find_runs(paragraph_ids)
        probabilities = sigmoid(
            np.add.reduceat(self._weights.take(feature_ids, axis=0), run_starts)
            + self._bias
        )

        detections = [[] for _ in range(len(texts))]
        for hit in np.flatnonzero((probabilities >= min_probability).any(axis=1)):
            similarities = np.zeros(len(self.families))
            overlaps = self._templates[
                :, feature_ids[run_starts[hit] : run_starts[hit] + counts[hit]]
            ].sum(axis=1)
            np.maximum.at(
                similarities, self._template_family, overlaps.astype(float).round(4)
            )
            confirmed = [
                (family, probability, similarity)
                for family, probability, similarity in zip(
                    self.families, probabilities[hit].tolist(), similarities
                )
                if probability >= min_probability and similarity >= min_similarity
            ]
            start, end = paragraph_offsets[paragraph_ids[run_starts[hit]] :][:2]
            row = np.searchsorted(offsets, start, "right") - 1
            for prediction in confirmed or [
                (UNKNOWN, float(probabilities[hit].max()), similarities.max())
            ]:
                detections[row].append(
                    (*prediction, start - offsets[row], end - offsets[row])
                )
        return detections


def _generate_example(
    notices: Mapping[str, Sequence[str]],
    templates: list[str],
    negatives: list[str],
    rng: random.Random,
) -> tuple[str, list[str]]:
    """Return a synthetic paragraph with up to two notices, and their licence families."""
    families = rng.choices(
        [*notices, UNKNOWN, UNKNOWN, UNKNOWN], k=rng.choice((0, 0, 1, 1, 1, 2))
    )
    parts = rng.choices(negatives, k=rng.choice((0, 0, 1, 2)))
    if not families:
        noise_words = (
            rng.choice(rng.choice(templates).split()) for _ in range(rng.randint(1, 12))
        )
        parts.append(
            rng.choice(HARD_NEGATIVES)
            if rng.random() < 0.3
            else " etc ".join(noise_words)
        )
    for family in families:
        name = "".join(rng.choices(string.ascii_lowercase, k=7))
        words = (
            rng.choice(OTHER_GRANT_TEMPLATES).format(name)
            if family == UNKNOWN
            else rng.choice(notices[family])
        ).split()
        if len(words) > 10:
            words = [
                word for word in words if not word.islower() or rng.random() > 0.08
            ]
        parts.append(
            " ".join(
                [rng.choice(GRANT_PREFIXES), *words] if words[0] == "under" else words
            )
        )
    rng.shuffle(parts)
    return ". ".join(parts), families


def _fit_calibrated(
    features: np.ndarray, labels: np.ndarray, steps: int = 800
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on 80% of the rows, then calibrate each class by temperature scaling on the held-out 20%."""
    n_train = len(labels) * 4 // 5
    weights = np.zeros((features.shape[1], labels.shape[1]), np.float32)
    bias = np.full(labels.shape[1], -6, np.float32)
    optimizer = Adam([weights, bias], 0.1, steps)
    for batch_idx in np.random.default_rng(0).integers(n_train, size=(steps, 128)):
        errors = (
            sigmoid(features[batch_idx] @ weights + bias) - labels[batch_idx]
        ) / len(batch_idx)
        optimizer.step(
            [features[batch_idx].T @ errors + 2e-5 * weights, errors.sum(axis=0)]
        )

    logits = features[n_train:] @ weights + bias
    val_labels = labels[n_train:]
    # Platt's smoothed targets keep the scale finite when the held-out rows are perfectly separable.
    n_positive = val_labels.sum(axis=0)
    targets = np.where(
        val_labels,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(val_labels) - n_positive + 2),
    )
    scales = np.geomspace(0.25, 4, 33, dtype=np.float32)
    losses = [
        (np.logaddexp(0, scale * logits) - targets * scale * logits).sum(axis=0)
        for scale in scales
    ]
    best_scales = scales[np.argmin(losses, axis=0)]
    return weights * best_scales, bias * best_scales


def train_license_classifier(
    docs: DataFrame, max_background_docs: int = 2000, seed: int = 0
) -> LicenseClassifier:
    """Train using excerpts of up to ``max_background_docs`` hash-sampled documents as negatives."""
    background = sample_excerpts(
        docs.select(text()), max_background_docs, BACKGROUND_CHARS, seed
    )
    return LicenseClassifier(background["text"].to_pylist(), seed=seed)


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and the detected ``notices`` in paragraph order.

    Each notice has its ``family``, the classifier's ``probability``, the ``similarity`` to the closest
    template, and the ``start`` and exclusive ``end`` of its paragraph in UTF-8 bytes. A paragraph can
    match several families. Null and empty texts have no notices. No shuffle is required.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            notices = classifier.notices(batch["text"], min_probability, min_similarity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "notices": pa.array(notices, pa.list_(NOTICE_TYPE)),
                }
            )

    return docs.select(doc_id(), text()).mapInArrow(scan_batches, SCHEMA)
