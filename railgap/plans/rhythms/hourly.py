"""Hourly profiles of stops and zones. Hourly columns are aggregated in wide format before unpivoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.counts import sum_across
from railgap.functions.numbers import exact_mean, safe_ratio
from railgap.functions.periods import dated_readings, is_weekend, parse_hour
from railgap.plans.access.inputs import load_access
from railgap.plans.access.scoring import filter_underserved
from railgap.plans.access.totals import aggregate_demand_by_stop
from railgap.schemas import HOUR_COLUMNS, HOURS
from railgap.sources.tables import read_table
from railgap.workspace import materialize, output_folder

BOARDINGS = HOUR_COLUMNS[0::2]
ALIGHTINGS = HOUR_COLUMNS[1::2]

RUSH_HOURS = (7, 8, 17, 18)
DAY_HOUR_RANGE = (9, 17)
NIGHT_HOUR_RANGE = (0, 5)


def _build_hourly_aggregates(columns: list[str]) -> list[Column]:
    return [F.expr(f"bigint(coalesce(sum({name}), 0)) AS {name}") for name in columns]


def sum_hourly_columns(
    df: DataFrame, key: str, columns: list[str] = HOUR_COLUMNS
) -> DataFrame:
    """Sum each hourly column per non-null ``key``, treating null counts as 0."""
    return df.dropna(subset=[key]).groupBy(key).agg(*_build_hourly_aggregates(columns))


def unpivot_hours(ridership: DataFrame) -> DataFrame:
    """Unpivot hourly totals to 24 rows per stop code. ``share_of_day`` is null for stops with no passengers."""
    stack_args = ", ".join(
        f"{hour}, {BOARDINGS[hour]}, {ALIGHTINGS[hour]}" for hour in HOURS
    )
    return (
        sum_hourly_columns(ridership, "stops_id")
        .withColumn("day_total", sum_across(HOUR_COLUMNS))
        .selectExpr(
            "stops_id",
            "day_total",
            f"stack(24, {stack_args}) AS (hour_of_day, boardings, alightings)",
        )
        .withColumn(
            "share_of_day",
            safe_ratio(F.col("boardings") + F.col("alightings"), "day_total"),
        )
        .drop("day_total")
    )


def stop_hourly_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write 24 rows per stop with each hour's boardings, alightings and share of the daily total.

    A null hourly count is treated as 0 here and does not affect the other hours.
    """
    path = f"{output_folder(spark, out_dir)}/stop_hourly_profile"
    profile = unpivot_hours(read_table(spark, data_dir, "ridership"))
    profile.write.parquet(path, mode="overwrite")
    return spark.read.schema(profile.schema).parquet(path)


def _build_peak_columns(
    columns: list[str], hour_alias: str, count_alias: str
) -> list[Column]:
    counts = F.array(*columns)
    first_peak_hour = (F.array_position(counts, F.array_max(counts)) - 1).cast("int")
    return [first_peak_hour.alias(hour_alias), F.array_max(counts).alias(count_alias)]


def find_peak_hours(stops: DataFrame, hourly_totals: DataFrame) -> DataFrame:
    """Filter ``hourly_totals`` to ``stops`` and return their peak hours and rush-hour share."""
    rush_total = sum_across(
        columns[hour] for columns in (BOARDINGS, ALIGHTINGS) for hour in RUSH_HOURS
    )
    return hourly_totals.join(stops, "stops_no", "left_semi").select(
        "stops_no",
        *_build_peak_columns(BOARDINGS, "peak_on_hour", "peak_boardings"),
        *_build_peak_columns(ALIGHTINGS, "peak_off_hour", "peak_alightings"),
        safe_ratio(rush_total, sum_across(HOUR_COLUMNS)).alias("rush_share"),
    )


def underserved_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each underserved stop's peak boarding and alighting hours and its rush-hour share.

    Ties go to the earliest hour.
    """
    ridership = read_table(spark, data_dir, "ridership")
    hourly_totals = materialize(
        aggregate_demand_by_stop(ridership, also=_build_hourly_aggregates(HOUR_COLUMNS))
    )
    return find_peak_hours(
        filter_underserved(load_access(spark, data_dir, hourly_totals)), hourly_totals
    )


def boardings_per_person(
    access: DataFrame, hourly_totals: DataFrame, population: DataFrame
) -> DataFrame:
    """Roll up per-stop ``hourly_totals`` by zone and divide by mean population, giving 24 rows per zone."""
    boardings = sum_hourly_columns(
        hourly_totals.join(access, "stops_no"), "adstrd_cd", BOARDINGS
    ).select(
        "adstrd_cd", F.posexplode(F.array(*BOARDINGS)).alias("hour_of_day", "boardings")
    )
    hourly_population = population.groupBy(
        F.col("adstrd_code_se").alias("adstrd_cd"),
        parse_hour("tmzon_pd_se").alias("hour_of_day"),
    ).agg(exact_mean("tot_lvpop_co").alias("mean_population"))
    joined = boardings.join(hourly_population, ["adstrd_cd", "hour_of_day"], "left")
    return joined.withColumn(
        "boardings_per_person", safe_ratio("boardings", "mean_population")
    )


def hourly_boardings_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide boardings by mean population for each zone and hour of the day.

    Boardings cover the whole period, so the ratio compares zones and hours but is not a daily rate.
    """
    ridership = read_table(spark, data_dir, "ridership")
    hourly_totals = materialize(
        aggregate_demand_by_stop(ridership, also=_build_hourly_aggregates(BOARDINGS))
    )
    population = read_table(spark, data_dir, "living_population")
    return boardings_per_person(
        load_access(spark, data_dir, hourly_totals), hourly_totals, population
    )


def zone_day_night_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean population in hours 9-17 and 0-5 to distinguish business from residential zones.

    Weekdays and weekends are aggregated separately.
    """
    day_type = F.when(is_weekend("reading_date"), "weekend").otherwise("weekday")
    day_mean, night_mean = (
        exact_mean(
            F.when(F.col("hour_of_day").between(*hour_range), F.col("tot_lvpop_co"))
        )
        for hour_range in (DAY_HOUR_RANGE, NIGHT_HOUR_RANGE)
    )
    return (
        dated_readings(read_table(spark, data_dir, "living_population"))
        .groupBy("adstrd_code_se", day_type.alias("day_type"))
        .agg(
            F.count("*").alias("readings"),
            day_mean.alias("day_mean"),
            night_mean.alias("night_mean"),
        )
        .withColumn("day_night_ratio", safe_ratio("day_mean", "night_mean"))
    )
