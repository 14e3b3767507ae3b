"""Schemas for the input tables and the persisted stages of the analysis.

Codes are strings to preserve leading zeros. Population is decimal so that its sums do not depend on
row order.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
POPULATION_DECIMAL = DecimalType(18, 4)
POPULATION_SUM_DECIMAL = DecimalType(28, 4)

HOURS = range(24)
HOUR_PREFIX = "hr_"
HOUR_COLUMNS = [
    f"{HOUR_PREFIX}{hour}_{direction}" for hour in HOURS for direction in ("on", "off")
]

AGE_BANDS = ["0t9", *(f"{age}t{age + 4}" for age in range(10, 75, 5))]
AGE_BAND_COLUMNS = {
    f"{sex}_f{band}_lvpop_co": (sex, band)
    for sex in ("male", "female")
    for band in AGE_BANDS
}


def _build_schema(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


def build_ridership_schema(hour_cols: list[str]) -> StructType:
    """Build the ridership schema. Hourly column names vary by publisher and share only their prefix."""
    hour_fields = dict.fromkeys(hour_cols, DOUBLE)
    return _build_schema(
        stops_id=STRING,
        use_ym=STRING,
        rte_no=STRING,
        rte_nm=STRING,
        **hour_fields,
        reg_ymd=STRING,
    )


TABLES = {
    "bus_stops": _build_schema(
        stops_no=STRING,
        stops_nm=STRING,
        xcrd=DOUBLE,
        ycrd=DOUBLE,
        node_id=STRING,
        stops_type=STRING,
    ),
    "subway_stations": _build_schema(
        bldn_id=STRING, bldn_nm=STRING, line_nm=STRING, lat=DOUBLE, lot=DOUBLE
    ),
    "zone_areas": _build_schema(
        adstrd_cd=STRING,
        adstrd_nm=STRING,
        xcnts_value=DOUBLE,
        ydnts_value=DOUBLE,
        relm_ar=DOUBLE,
    ),
    "ridership": build_ridership_schema(HOUR_COLUMNS),
    "living_population": _build_schema(
        stdr_de_id=STRING,
        tmzon_pd_se=STRING,
        adstrd_code_se=STRING,
        tot_lvpop_co=POPULATION_DECIMAL,
        **dict.fromkeys(AGE_BAND_COLUMNS, POPULATION_DECIMAL),
    ),
    "api_pages": _build_schema(
        page_id=LONG,
        pull_id=LONG,
        service_name=STRING,
        period_key=STRING,
        start_idx=LONG,
        end_idx=LONG,
        fetched_at=TimestampType(),
        http_status=IntegerType(),
        body_text=STRING,
    ),
    "csv_files": _build_schema(
        file_id=LONG, dataset_name=STRING, file_name=STRING, file_text=STRING
    ),
    "weight_scenarios": _build_schema(
        scenario_id=LONG,
        scenario_nm=STRING,
        raw_w_pop=DOUBLE,
        raw_w_on=DOUBLE,
        raw_w_dist=DOUBLE,
        selected_zones=ArrayType(STRING),
    ),
}

# Descriptive columns that some publishers omit. They are read as null when absent.
OPTIONAL_COLUMNS = {
    "node_id",
    "stops_type",
    "line_nm",
    "rte_nm",
    "reg_ymd",
    *AGE_BAND_COLUMNS,
}

STOP_DEMAND = _build_schema(
    stops_no=STRING, stops_nm=STRING, xcrd=DOUBLE, ycrd=DOUBLE, total_passengers=LONG
)
ZONE_POPULATION = _build_schema(
    *TABLES["zone_areas"], annual_tot_lvpop_co=POPULATION_SUM_DECIMAL
)
ZONE_POINTS = _build_schema(*ZONE_POPULATION, dong_lon=DOUBLE, dong_lat=DOUBLE)
STOP_ACCESS = _build_schema(
    stops_no=STRING,
    stops_nm=STRING,
    adstrd_cd=STRING,
    adstrd_nm=STRING,
    xcrd=DOUBLE,
    ycrd=DOUBLE,
    total_living_pop=LONG,
    distance_km=DOUBLE,
    daily_total_on=LONG,
)
RANKING = _build_schema(
    *STOP_ACCESS, p_norm=DOUBLE, b_norm=DOUBLE, d_norm=DOUBLE, robust_score=DOUBLE
)
REPORT = _build_schema(StructField("place", IntegerType()), *RANKING)
