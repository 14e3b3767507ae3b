"""Raw CSV landing tables for API records, which the analysis reads like any other input table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from railgap import schemas
from railgap.operators.ranking import first_per_group
from railgap.sources.csv import scan_csv, sink_csv_bom
from railgap.sources.pages import kept_records
from railgap.sources.tables import conform_to_schema, get_landing_path

# Lineage columns trace each landed record to its source page and position.
LINEAGE_FIELDS = [
    StructField("page_id", LongType()),
    StructField("record_no", IntegerType()),
]

# Spark's CSV reader defaults to a 20,480-column limit. This many fields implies data is being used as keys.
MAX_FIELDS = 20_000


def land_services(
    request_log: DataFrame, services: Sequence[str], landing_dir: str
) -> None:
    """Write one landing table per service, with its declared fields and any extra fields received."""
    records = kept_records(request_log.filter(F.col("service_name").isin(*services)))
    field_map = F.col("parsed").try_cast("map<string, variant>")
    field_names = records.select(
        "service_name", F.explode(F.map_keys(field_map)).alias("field")
    )
    observed_fields = field_names.distinct().take(MAX_FIELDS + 1)
    if len(observed_fields) > MAX_FIELDS:
        raise ValueError(
            f"the records have more than {MAX_FIELDS} different field names"
        )
    for service in services:
        fields = sorted(
            row.field for row in observed_fields if row.service_name == service
        )
        columns = list(
            dict.fromkeys(
                [*_get_field_names(_resolve_schema(service, fields)), *fields]
            )
        )
        service_records = records.filter(F.col("service_name") == service)
        sink_csv_bom(
            _flatten_records(service_records, columns),
            get_landing_path(landing_dir, service),
        )


def read_landing(spark: SparkSession, landing_dir: str, service: str) -> DataFrame:
    """Read a landing table and conform it to its declared schema plus the lineage columns."""
    raw_df = scan_csv(spark, get_landing_path(landing_dir, service))
    return conform_to_schema(
        raw_df, StructType([*LINEAGE_FIELDS, *_resolve_schema(service, raw_df.columns)])
    )


def get_latest_snapshot(
    request_log: DataFrame,
    service: str,
    key_cols: Sequence[str],
    usable: Column | None = None,
) -> DataFrame:
    """Build a service's table directly from the request log, keeping the latest ``usable`` record per key."""
    schema = schemas.TABLES[service]
    records = kept_records(request_log.filter(F.col("service_name") == service))
    raw_df = _flatten_records(records, _get_field_names(schema))
    typed_df = conform_to_schema(
        raw_df, StructType([*LINEAGE_FIELDS, *schema])
    ).replace("", None)
    typed_df = typed_df.dropna(subset=list(key_cols)).filter(
        F.lit(True) if usable is None else usable
    )
    return first_per_group(
        typed_df, key_cols, [F.desc("page_id"), F.desc("record_no")]
    ).select(*schema.names)


def _resolve_schema(service: str, fields: Iterable[str]) -> StructType:
    """Return a service's declared schema, using the received hourly fields if none has a standard name."""
    hour_cols = [
        field.lower()
        for field in fields
        if field.startswith(schemas.HOUR_PREFIX.upper())
    ]
    if (
        service == "ridership"
        and hour_cols
        and set(hour_cols).isdisjoint(schemas.HOUR_COLUMNS)
    ):
        return schemas.build_ridership_schema(hour_cols)
    return schemas.TABLES[service]


def _get_field_names(schema: StructType) -> list[str]:
    return [name.upper() for name in schema.names]


def _flatten_records(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Flatten parsed records into string columns. One cast is much faster than a map lookup per field."""
    string_schema = StructType([StructField(field, schemas.STRING) for field in fields])
    lineage_cols = [field.name for field in LINEAGE_FIELDS]
    # Wrapping the cast in a generator stops Spark from re-evaluating it for each downstream field filter.
    flattened_df = records.select(
        F.inline_outer(F.array(F.col("parsed").try_cast(string_schema))), *lineage_cols
    )
    return flattened_df.toDF(
        *_disambiguate_headers(fields, taken=lineage_cols), *lineage_cols
    )


def _disambiguate_headers(fields: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Prefix colliding field names with underscores, comparing case-insensitively as Spark does."""
    headers, seen = [], {"", *taken}
    for header in fields:
        while header.lower() in seen:
            header = f"_{header}"
        seen.add(header.lower())
        headers.append(header)
    return headers
