"""Read CSV exports whose headers differ between files.

Spark's CSV reader binds columns by position and needs one schema for a whole directory. This module
parses records according to RFC 4180 and resolves columns by name from each file's header.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgap.operators.skew import lookup_join, repartition_if_needed
from railgap.sources.csv import BYTE_ORDER_MARK
from railgap.sources.tables import has_single_line_records, read_table
from railgap.workspace import SharedPath, materialize

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def read_records(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Return one row per CSV record, with its ``fields`` and its file's ``header`` (record 0).

    Reads the files in ``csv_files/DATASET/``, falling back to the ``csv_files`` table. Each file is read
    whole because values may contain line breaks. If none do, set ``spark.railgap.singleLineCsv`` to
    split the directory's files across tasks, which supports files of any size.
    """
    exports_dir = f"{data_dir}/csv_files"
    dataset_filter = (
        F.lit(True) if dataset is None else F.col("dataset_name") == dataset
    )
    if not SharedPath(spark, exports_dir).exists():
        records = _split_files(
            read_table(spark, data_dir, "csv_files").filter(dataset_filter)
        )
    elif has_single_line_records(spark):
        records = _number_lines(
            _scan_text(spark, exports_dir, "line", lineSep="\n").filter(dataset_filter)
        )
    else:
        records = _split_files(
            _scan_text(spark, exports_dir, "file_text", wholetext=True).filter(
                dataset_filter
            )
        )
    return records.withColumn("fields", _parse_fields(F.col("record_text")))


def _scan_text(
    spark: SparkSession, path: str, output_col: str, **options: str | bool
) -> DataFrame:
    dataset = F.element_at(F.split("_metadata.file_path", "/"), -2)
    file_name = F.col("_metadata.file_name")
    return spark.read.text(path, recursiveFileLookup=True, **options).select(
        F.xxhash64(dataset, file_name).alias("file_id"),
        dataset.alias("dataset_name"),
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias(output_col),
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)


def _parse_fields(record: Column) -> Column:
    tokens = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.transform(tokens, _unquote)


def _split_files(files: DataFrame) -> DataFrame:
    text = F.regexp_replace("file_text", f"^{BYTE_ORDER_MARK}", "")
    records = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "")
    file_cols = ["file_id", "file_name"]
    # With a non-outer explode, Spark would infer a filter for empty files and parse each file twice.
    return (
        repartition_if_needed(files)
        .select(*file_cols, records.alias("records"))
        .select(
            *file_cols, "records", _parse_fields(F.get("records", 0)).alias("header")
        )
        .select(
            *file_cols,
            "header",
            F.posexplode_outer("records").alias("record_no", "record_text"),
        )
        .filter(F.col("record_no").isNotNull())
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Number each file's non-empty lines using cumulative block offsets, which avoids sorting the file."""
    file_cols = ["file_id", "file_name"]
    text = F.regexp_replace("line", r"\r\z", "").alias("record_text")
    non_empty_lines = lines.select(*file_cols, "block", text).filter(
        "record_text != ''"
    )
    numbered_lines = materialize(
        non_empty_lines.withColumn("line_id", F.monotonically_increasing_id())
    )
    block_stats = numbered_lines.groupBy("file_id", "block").agg(
        F.count("*").alias("lines"),
        F.max("line_id").alias("last_id"),
        F.min_by("record_text", "line_id").alias("opening"),
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("block")
    block_offsets = block_stats.select(
        "file_id",
        "block",
        _parse_fields(F.first("opening").over(cumulative_window)).alias("header"),
        (F.sum("lines").over(cumulative_window) - 1 - F.col("last_id")).alias("shift"),
    )
    return lookup_join(numbered_lines, block_offsets, ["file_id", "block"]).selectExpr(
        *file_cols, "header", "line_id + shift AS record_no", "record_text"
    )


def is_well_formed() -> Column:
    """Check whether a record has the same number of fields as its file's header."""
    return F.size("fields") == F.size("header")


def extract_named_fields(names: Iterable[str]) -> list[Column]:
    """Return a column per name, matched to its upper-case header. Missing or empty fields are null."""
    columns = []
    for name in names:
        position = F.array_position("header", name.upper()).cast("int")
        columns.append(F.nullif(F.get("fields", position - 1), F.lit("")).alias(name))
    return columns
