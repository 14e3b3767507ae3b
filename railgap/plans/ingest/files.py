"""Load CSV exports with varying schemas into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from railgap import schemas
from railgap.functions.numbers import NUMBER_PATTERN
from railgap.operators.cleaning import coerce_numeric, drop_header_rows
from railgap.plans.access.totals import ZONE_GRID_COORDS, add_zone_coordinates
from railgap.sources.csv import sink_csv, materialize_stage
from railgap.sources.exports import is_well_formed, extract_named_fields, read_records
from railgap.sources.tables import conform_to_schema, get_landing_path
from railgap.workspace import materialize, output_folder

FILE_ID = StructField("file_id", LongType())
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]{1,18}\z"


def land_exports(
    spark: SparkSession, data_dir: str, dataset: str, out_dir: str
) -> DataFrame:
    """Merge a dataset's exports into one CSV directory with a common schema and read it back as strings.

    Records with the wrong field count are written to ``quarantine/DATASET`` with their source file name.
    """
    column_names = schemas.TABLES[dataset].names
    records = read_records(spark, data_dir, dataset).filter("record_no > 0")
    rejected_text = F.when(~is_well_formed(), F.col("record_text")).alias("record_text")
    lineage_columns = ["file_id", "file_name", "record_no"]
    aligned = materialize(
        records.select(
            *lineage_columns, rejected_text, *extract_named_fields(column_names)
        )
    )
    is_rejected = F.col("record_text").isNotNull()
    sink_csv(
        aligned.filter(is_rejected).drop(*column_names),
        f"{out_dir}/quarantine/{dataset}",
    )
    accepted = aligned.filter(~is_rejected).select("file_id", *column_names)
    return materialize_stage(
        accepted, get_landing_path(f"{out_dir}/exports", dataset), accepted.schema
    )


def read_stop_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the stop register exports into one typed table, matching columns by name.

    Missing columns, empty fields and unparsable coordinates become null. Records with the wrong field
    count are quarantined.
    """
    stops = land_exports(spark, data_dir, "bus_stops", output_folder(spark, out_dir))
    return conform_to_schema(stops, StructType([FILE_ID, *schemas.TABLES["bus_stops"]]))


def convert_zone_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exported zones with their centres converted to longitude and latitude.

    Drops header rows left over from file concatenation and zones without two numeric
    coordinates.
    """
    out_dir = output_folder(spark, out_dir)
    zones = land_exports(spark, data_dir, "zone_areas", out_dir)
    zones = drop_header_rows(zones, "xcnts_value", header="XCNTS_VALUE")
    zones_with_coords = add_zone_coordinates(
        coerce_numeric(zones, [*ZONE_GRID_COORDS, "relm_ar"])
    )
    return materialize_stage(
        zones_with_coords, f"{out_dir}/converted_zones", zones_with_coords.schema
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column from the non-empty values of well-formed records."""
    value = F.col("value")
    cells = records.select(
        "file_id",
        "record_no",
        F.posexplode(F.when(is_well_formed(), F.arrays_zip("header", "fields"))),
    ).select(
        "file_id",
        (F.col("pos") + 1).alias("column_no"),
        F.col("col.header").alias("column_name"),
        F.when(F.col("record_no") > 0, F.nullif("col.fields", F.lit(""))).alias(
            "value"
        ),
    )
    all_integers = F.bool_and(value.rlike(WHOLE_NUMBER_PATTERN))
    all_numeric = F.bool_and(value.rlike(NUMBER_PATTERN))
    inferred_type = (
        F.when(all_integers, "bigint").when(all_numeric, "double").otherwise("string")
    )
    return cells.groupBy("file_id", "column_no", "column_name").agg(
        inferred_type.alias("inferred_type"),
        F.count(value).alias("value_count"),
        F.coalesce(all_integers & F.bool_or(value.like("0_%")), F.lit(False)).alias(
            "loses_zeros"
        ),
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the column types that schema inference would assign to each export.

    ``loses_zeros`` flags codes such as ``01001`` that would lose leading zeros if read as numbers.
    """
    return infer_column_types(read_records(spark, data_dir))
