"""Corpus preprocessing pipeline, from raw documents to packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the schema of ``docs``,
including extra columns. Duplicate rows are treated like any other duplicate document, null and
duplicate ids are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.llm.exact_dedup import build_index, deduplicate, compute_fingerprints
from railgap.llm.jaccard_join import jaccard_components
from railgap.llm.language_id import predict_language, train_language_model
from railgap.llm.mixing import CorpusMixer
from railgap.llm.packing import pack_documents
from railgap.llm.queries import (
    MAX_REPEATS,
    load_documents,
    build_piece_report,
    compute_default_targets,
)
from railgap.llm.tables import content_key, replicate_selected_rows
from railgap.llm.tokenizer import Encoder
from railgap.workspace import ScratchScope

# Minimum margin by which the predicted language's probability must exceed a uniform random guess.
MIN_ACCURACY_ABOVE_CHANCE = 0.15


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or clearly matches no language in ``lang``.

    The model is trained on the labeled rows. If there are none, the result is empty.
    """
    model = train_language_model(docs)
    prediction = predict_language(model)
    min_score = min(1, 1 / len(model.languages) + MIN_ACCURACY_ABOVE_CHANCE)
    return docs.filter(prediction["score"] >= min_score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest ``doc_id``."""
    fingerprints = compute_fingerprints(docs)
    return _filter_documents(
        docs, deduplicate(fingerprints, build_index(fingerprints)).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ``doc_id`` in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Exactly one
    row per component is kept, even if several share the smallest id or all ids are null.
    """
    components = jaccard_components(docs, words=5, similarity=0.8)
    return _filter_documents(docs, components.filter("kept").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the default mix by ``source``, including null. Upsampling produces duplicate rows."""
    mixer = CorpusMixer(docs)
    return mixer.take(
        mixer.plan(compute_default_targets(mixer.source_sizes), MAX_REPEATS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the pieces with their positions and ids."""
    return build_piece_report(pack_documents(docs, Encoder(), capacity=1024), "ids")


def _filter_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    return replicate_selected_rows(
        docs, selected_df.withColumn("copies", F.lit(1)), content_key()
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        with ScratchScope() as scope:
            docs = scope.keep(stage(spark, docs, sf_dir))
    return docs
