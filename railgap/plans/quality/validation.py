"""Validate the raw fact tables and split their rows into accepted and quarantined partitions.

Each job writes its table once, partitioned by ``standing`` (``accepted`` or ``quarantined``) and
then by period, so a rerun overwrites both together.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.counts import get_hour_columns, row_total, sum_across
from railgap.functions.numbers import sum_or_zero
from railgap.functions.periods import (
    day_partition,
    is_month,
    month_partition,
    parse_day,
    parse_hour,
)
from railgap.operators.skew import broadcast_if_small, lookup_join, replicate_rows
from railgap.schemas import AGE_BAND_COLUMNS
from railgap.sources.stored_table import write_partitioned
from railgap.sources.tables import read_table
from railgap.workspace import materialize, output_folder

# Allowed difference between the age band sum and the total, since each band is rounded independently.
AGE_BAND_TOLERANCE = Decimal("0.01")

BROADCAST_CODES = 1_000_000


def _find_unknown_codes(
    df: DataFrame, code_column: str, reference: DataFrame, key: str
) -> DataFrame:
    known_codes = reference.select(F.col(key).alias(code_column)).distinct()
    unknown_codes = (
        df.select(code_column).distinct().join(known_codes, code_column, "left_anti")
    )
    return broadcast_if_small(
        unknown_codes.withColumn("is_unknown", F.lit(True)), BROADCAST_CODES
    )


def _flag_unknown_codes(
    df: DataFrame,
    code_column: str,
    reference: DataFrame,
    key: str,
    unknown_codes: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_unknown``, which is true where the code is null or missing from the reference table.

    Joins against the unknown codes, which are usually few enough to broadcast, to avoid shuffling
    the wide rows.
    """
    flags = (
        _find_unknown_codes(df, code_column, reference, key)
        if unknown_codes is None
        else unknown_codes
    )
    return lookup_join(df, flags, [code_column], "left", nulls_match=True)


def add_ridership_validation_status(
    ridership: DataFrame, stops: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule each row fails, or ``valid``.

    Among otherwise valid duplicates, one row stays ``valid`` and the rest are marked ``repeat``.
    """
    failure_reason = (
        F.when(F.col("stops_id").isNull() | F.col("rte_no").isNull(), "missing_key")
        .when(~is_month("use_ym"), "bad_month")
        .when(F.col("is_unknown"), "unknown_stop")
        .when(row_total(ridership).isNull(), "missing_count")
        .when(F.least(F.lit(0), *get_hour_columns(ridership)) < 0, "negative_count")
    )
    flagged = _flag_unknown_codes(ridership, "stops_id", stops, "stops_no")
    validated = flagged.select(
        *ridership.columns, failure_reason.otherwise("valid").alias("verdict")
    )
    # Duplicates share a key hash. Finding repeated hashes reads few columns and avoids shuffling other rows.
    key_hash = F.xxhash64("use_ym", "rte_no", "stops_id", "reg_ymd")
    dup_hashes = (
        ridership.groupBy(key_hash.alias("labels"))
        .count()
        .filter("count > 1")
        .select("labels")
    )
    dup_hashes = broadcast_if_small(dup_hashes, BROADCAST_CODES)
    hash_matches = key_hash == F.col("labels")
    # Count duplicates before the shuffle and replicate them afterwards, so they cannot skew a single task.
    row_counts = (
        validated.join(dup_hashes, hash_matches, "left_semi")
        .groupBy(*validated.columns)
        .count()
    )
    status = F.expr("if(verdict = 'valid' AND copy_no > 0, 'repeat', verdict)")
    replicated = replicate_rows(row_counts, F.col("count"), "copy_no").withColumn(
        "verdict", status
    )
    return validated.join(dup_hashes, hash_matches, "left_anti").unionByName(
        replicated.select(*validated.columns)
    )


def add_population_validation_status(
    population: DataFrame, zones: DataFrame, unknown_codes: DataFrame | None = None
) -> DataFrame:
    """Add a ``verdict`` column from the first matching rule. Computes ``unknown_codes`` if not provided."""
    total = F.col("tot_lvpop_co")
    band_sum = F.col("band_sum")
    status = (
        F.when(
            parse_day("stdr_de_id").isNull() | parse_hour("tmzon_pd_se").isNull(),
            "bad_time",
        )
        .when(F.col("is_unknown"), "unknown_zone")
        .when(total.isNull() | (total < 0), "bad_total")
        .when(band_sum.isNull(), "masked")
        .when(F.abs(band_sum - total) > AGE_BAND_TOLERANCE, "band_mismatch")
        .otherwise("valid")
    )
    # Sum each sex separately, since one long chain of additions would exceed the 38-digit decimal precision.
    male_total, female_total = (
        sum_across(
            name for name, (sex, _) in AGE_BAND_COLUMNS.items() if sex == target_sex
        )
        for target_sex in ("male", "female")
    )
    return (
        _flag_unknown_codes(
            population, "adstrd_code_se", zones, "adstrd_cd", unknown_codes
        )
        .withColumn("band_sum", male_total + female_total)
        .select(*population.columns, status.alias("verdict"))
    )


def _profile_codes_and_days(population: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct zone codes and the maximum number of distinct days per task, in one scan.

    All malformed dates count as a single day.
    """
    keys = population.select(
        "adstrd_code_se", F.spark_partition_id().alias("task"), "stdr_de_id"
    )
    profile = materialize(
        keys.groupingSets(
            [["adstrd_code_se"], ["task", "stdr_de_id"]], *keys.columns
        ).count()
    )
    day_count = F.count_distinct(day_partition("stdr_de_id")).alias("days")
    days_per_task = profile.filter("task IS NOT NULL").groupBy("task").agg(day_count)
    return (
        profile.filter("task IS NULL"),
        days_per_task.agg(F.max("days")).first()[0] or 0,
    )


def write_validated_rows(
    validated: DataFrame,
    path: str,
    period_column: str,
    accepted: Sequence[str],
    folders_per_task: int | None = None,
) -> DataFrame:
    """Write all rows partitioned by ``standing`` and ``period_column``, then read them back."""
    acceptance_status = F.when(F.col("verdict").isin(*accepted), "accepted").otherwise(
        "quarantined"
    )
    output = validated.withColumn("standing", acceptance_status)
    write_partitioned(output, path, ["standing", period_column], folders_per_task)
    return output.sparkSession.read.schema(output.schema).parquet(path)


def ridership_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined ridership rows, and return totals by month and ``verdict``.

    Rows are quarantined for a missing key, a malformed month, an unknown stop, a null or negative
    count, or for duplicating another row.
    """
    ridership = read_table(spark, data_dir, "ridership")
    validated = add_ridership_validation_status(
        ridership, read_table(spark, data_dir, "bus_stops")
    ).withColumns(
        {
            "passengers": row_total(ridership, nulls="zero"),
            "month_key": month_partition("use_ym"),
        }
    )
    path = f"{output_folder(spark, out_dir)}/checked_ridership"
    return (
        write_validated_rows(validated, path, "month_key", accepted=["valid"])
        .groupBy("month_key", "verdict")
        .agg(F.count("*").alias("row_count"), F.sum("passengers").alias("passengers"))
    )


def population_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined population readings, and return totals by day and ``verdict``.

    Readings are quarantined for a malformed time, an unknown zone, or a total that is null, negative
    or inconsistent with its age bands. Readings with masked bands are accepted, since their total is
    still known.
    """
    population = read_table(spark, data_dir, "living_population")
    zones = read_table(spark, data_dir, "zone_areas")
    zone_codes, max_days_per_task = _profile_codes_and_days(population)
    unknown_codes = _find_unknown_codes(
        zone_codes, "adstrd_code_se", zones, "adstrd_cd"
    )
    validated = add_population_validation_status(
        population, zones, unknown_codes
    ).withColumn("day_key", day_partition("stdr_de_id"))
    # Each day has one folder per ``standing``. Input partitioning holds only if the unknown codes are broadcast.
    folders_per_task = (
        2 * max_days_per_task if unknown_codes.count() <= BROADCAST_CODES else None
    )
    path = f"{output_folder(spark, out_dir)}/checked_population"
    return (
        write_validated_rows(
            validated,
            path,
            "day_key",
            accepted=["valid", "masked"],
            folders_per_task=folders_per_task,
        )
        .groupBy("day_key", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("tot_lvpop_co").alias("population"),
        )
    )
