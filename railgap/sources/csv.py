"""Read and write UTF-8 CSV with headers and RFC 4180 quoting, so that strings round-trip unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railgap.functions import ColumnOrName

BYTE_ORDER_MARK = "\ufeff"

READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With a Unicode noncharacter as nullValue, an empty field is read as null and "" stays an empty string.
_NULL_SENTINEL = "\uffff"


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of part files with the same header.

    With a ``schema``, a mismatched header or value raises an error. Without one, all columns are
    strings unless ``infer`` is set; schema inference turns the code ``01001`` into the number 1001.

    Values may contain line breaks, so each file is read by one task. Set ``single_line`` only if none
    do; it lets Spark split a large file across tasks.
    """
    reader = spark.read.options(**READ_OPTIONS, enforceSchema="false").option(
        "multiLine", not single_line
    )
    if schema is None:
        return reader.csv(path, inferSchema=infer)
    return reader.csv(path, schema=schema, mode="FAILFAST", nullValue=_NULL_SENTINEL)


def sink_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of CSV part files, overwriting any existing output."""
    df.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).csv(
        path, mode="overwrite"
    )


def sink_csv_bom(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV like :func:`sink_csv`, adding a byte order mark so that spreadsheets detect UTF-8."""
    columns = df.columns
    first_data_index = next(
        index for index, name in enumerate(columns) if name not in partition_by
    )
    columns[first_data_index] = BYTE_ORDER_MARK + columns[first_data_index]
    sink_csv(df.toDF(*columns), path, partition_by)


def sink_report(report: DataFrame, path: str, order_by: Sequence[ColumnOrName]) -> None:
    """Write a top-k report as one sorted part file. Its row limit makes a single partition safe."""
    sink_csv(report.coalesce(1).sortWithinPartitions(*order_by), path)


def materialize_stage(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write a pipeline stage to CSV and read it back with ``schema``, as the next stage will."""
    sink_csv(df.select(*schema.names), path)
    return scan_csv(df.sparkSession, path, schema)
