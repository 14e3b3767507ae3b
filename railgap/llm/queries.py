"""Jobs that run the corpus operators on the ``documents`` and ``embeddings`` tables in a data directory.

Each job applies one operator to a full table and reports digests in place of texts and token ids.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.llm.embedding_dedup import deduplicate_embeddings
from railgap.llm.exact_dedup import build_index, deduplicate, compute_fingerprints
from railgap.llm.jaccard_join import jaccard_components
from railgap.llm.language_id import identify_languages, train_language_model
from railgap.llm.license_scan import scan_licenses, train_license_classifier
from railgap.llm.mixing import CorpusMixer, SourceName
from railgap.llm.packing import pack_documents
from railgap.llm.quota_flow import compute_capped_targets
from railgap.llm.repeated_passages import remove_repeats
from railgap.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from railgap.llm.token_files import read_token_files, write_token_files
from railgap.llm.tokenizer import Encoder
from railgap.operators.skew import repartition_if_needed
from railgap.workspace import output_folder

# Default mix: weights assigned to sources round-robin, and the output size relative to the corpus.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE = 1.5
MAX_REPEATS = 2


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(spark.read.parquet(f"{data_dir}/documents.parquet"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credentials in each document and report their spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scan_secrets(load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus and map each document to the copy retained by exact deduplication."""
    fingerprints_df = compute_fingerprints(load_documents(spark, data_dir))
    return deduplicate(fingerprints_df, build_index(fingerprints_df)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9."""
    return deduplicate_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.9
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, then read it back and summarize each document."""
    path = f"{output_folder(spark, out_dir)}/tokens"
    write_token_files(load_documents(spark, data_dir), path, Encoder())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all previously seen 100-byte substrings and report removal statistics per document."""
    return remove_repeats(load_documents(spark, data_dir), window=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licence families, with the minimum probability and similarity of its notices."""
    docs = load_documents(spark, data_dir)
    return scan_licenses(docs, train_license_classifier(docs)).selectExpr(
        "doc_id",
        "array_join(array_sort(array_distinct(notices.family)), ',') AS licenses",
        "bigint(size(notices)) AS n_notices",
        "round(array_min(notices.probability), 4) AS probability",
        "array_min(notices.similarity) AS similarity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the default mix and report each document's sampled word count with its source's target."""
    mixer = CorpusMixer(load_documents(spark, data_dir))
    targets = compute_default_targets(mixer.source_sizes)
    targets_df = spark.createDataFrame(
        [(name, size, targets[name]) for name, size in mixer.source_sizes.items()],
        "source string, source_size long, target double",
    )
    plan_df = mixer.plan(targets, MAX_REPEATS).join(
        F.broadcast(targets_df), F.expr("sources[0] <=> source")
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def compute_default_targets(sizes: dict[SourceName, int]) -> dict[SourceName, float]:
    weights = dict(zip(sizes, itertools.cycle(SOURCE_WEIGHTS)))
    return compute_capped_targets(
        sizes, weights, MIX_SIZE * sum(sizes.values()), MAX_REPEATS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and run it on all of them."""
    docs = load_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates whose four-word shingles have a Jaccard similarity of at least 0.85."""
    components_df = jaccard_components(
        load_documents(spark, data_dir), words=4, similarity=0.85
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 1,024 tokens and report each piece's position."""
    return build_piece_report(
        pack_documents(load_documents(spark, data_dir), Encoder(), capacity=1024)
    )


def build_piece_report(pieces_df: DataFrame, *extra_cols: str) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )
