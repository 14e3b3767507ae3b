"""Manage temporary views and external tables in the Spark catalog."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from railgap.sources.csv import READ_OPTIONS


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    spelled_as_reals: Collection[str] = (),
) -> DataFrame:
    """Create or replace the external table ``name`` over CSV files with headers, and read it as ``schema``.

    Spark's CSV reader returns null for an integer formatted as ``512.0``, so the columns in
    ``spelled_as_reals`` are declared as decimals and cast on read.
    """
    table_schema = StructType()
    for field in schema:
        table_schema.add(
            field.name,
            DecimalType(38, 10) if field.name in spelled_as_reals else field.dataType,
        )
    drop_from_catalog(spark, name)
    spark.catalog.createTable(name, path, "csv", table_schema, **READ_OPTIONS)
    return spark.table(name).select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )


def drop_from_catalog(spark: SparkSession, name: str) -> None:
    """Drop every view or table with this name. An external table's data files are not deleted."""
    while spark.catalog.tableExists(name):
        is_view = spark.catalog.getTable(name).tableType in ("VIEW", "TEMPORARY")
        spark.sql(
            f"DROP {'VIEW' if is_view else 'TABLE'} IDENTIFIER(:name)", {"name": name}
        )
