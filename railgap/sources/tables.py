"""Read input tables from a data directory: ``NAME.parquet``, or the raw landing data in ``NAME.csv``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from railgap import schemas
from railgap.functions import quote_identifier
from railgap.functions.counts import get_hour_columns
from railgap.functions.numbers import parse_number
from railgap.sources.csv import scan_csv
from railgap.workspace import SharedPath

# Set to "true" if no CSV value contains a line break. Large files are then read in parallel.
SINGLE_LINE_SETTING = "spark.railgap.singleLineCsv"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, raising an error if a required column is missing."""
    parquet_path = f"{data_dir}/{table_name}.parquet"
    if SharedPath(spark, parquet_path).exists():
        raw_df = spark.read.parquet(parquet_path)
    else:
        raw_df = scan_csv(
            spark,
            get_landing_path(data_dir, table_name),
            single_line=has_single_line_records(spark),
        )
    if table_name == "ridership":
        return conform_to_schema(
            raw_df,
            schemas.build_ridership_schema(
                get_hour_columns(_lowercase_column_names(raw_df))
            ),
        )
    return conform_to_schema(raw_df, schemas.TABLES[table_name])


def has_single_line_records(spark: SparkSession) -> bool:
    return spark.conf.get(SINGLE_LINE_SETTING, "false").lower() == "true"


def get_landing_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.csv"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, ignoring case. Unparsable numbers become null."""
    df = _lowercase_column_names(df)
    source_types = {field.name: field.dataType for field in df.schema}
    missing_columns = set(schema.names) - set(source_types) - schemas.OPTIONAL_COLUMNS
    if missing_columns:
        raise ValueError(
            f"missing columns {sorted(missing_columns)}; found {df.columns}"
        )
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.select(
        *(
            _cast_to_declared_type(field, source_types.get(field.name))
            for field in schema
        )
    )


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def _cast_to_declared_type(
    field: StructField, source_type: DataType | None
) -> Column | str:
    name = quote_identifier(field.name)
    declared_type = field.dataType
    if source_type == declared_type:
        return name
    if source_type is None:
        value = F.lit(None).cast(declared_type)
    elif source_type == schemas.STRING and isinstance(declared_type, IntegralType):
        # Integers are often formatted as '512.0' or '1.25E7', which a direct cast rejects.
        value = parse_number(name, DecimalType(38, 10)).try_cast(declared_type)
    elif source_type == schemas.STRING and isinstance(declared_type, NumericType):
        value = parse_number(name, declared_type)
    else:
        value = F.col(name).cast(declared_type)
    return value.alias(field.name)
