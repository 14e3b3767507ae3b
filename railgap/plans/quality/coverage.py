"""Detect gaps in each zone's hourly population readings.

Time is indexed in *slots* (hours since the Unix epoch). An expected interval (``stretch``) is a run
of consecutive days present in the table. A gap is the range between two covered slots of a zone,
clipped to the expected intervals. This avoids a cross join of zones and hours, so the cost scales
with the number of readings and gaps.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgap.functions.periods import parse_day, parse_hour
from railgap.operators.cleaning import union_batches
from railgap.operators.skew import lookup_join
from railgap.sources.tables import read_table
from railgap.workspace import materialize


def _build_daily_bitmasks(population: DataFrame) -> DataFrame:
    """Return the ``midnight`` slot and a bitmask of hours with a non-null total, per zone and day."""
    hour_bit = F.when(F.col("tot_lvpop_co").isNotNull(), F.expr("shiftleft(1, hour)"))
    midnight = F.unix_date(parse_day("stdr_de_id")) * 24
    return (
        population.withColumn("hour", parse_hour("tmzon_pd_se"))
        .groupBy(F.col("adstrd_code_se").alias("adstrd_cd"), "stdr_de_id")
        .agg(F.bit_or(hour_bit).alias("mask"))
        .select("adstrd_cd", midnight.alias("midnight"), "mask")
    )


def _find_expected_intervals(bitmasks: DataFrame) -> DataFrame:
    """Group consecutive days into intervals, numbered from 1 and bounded by ``opens`` and ``closes``.

    The unpartitioned windows process at most one row per calendar day, regardless of table size.
    """
    run_id = F.col("midnight") - 24 * F.row_number().over(Window.orderBy("midnight"))
    days = bitmasks.select("midnight").distinct().withColumn("run", run_id)
    return days.groupBy("run").agg(
        F.row_number().over(Window.orderBy("run")).alias("stretch"),
        F.min("midnight").alias("opens"),
        (F.max("midnight") + 23).alias("closes"),
    )


def _find_covered_intervals(
    bitmasks: DataFrame, expected_intervals: DataFrame
) -> DataFrame:
    """Return each day's runs of covered hours, from ``begins`` to ``ends``, with their expected interval."""

    def bitmask_to_slots(mask_expr: str) -> Column:
        return F.expr(
            f"filter(sequence(midnight, midnight + 23), (slot, hour) -> getbit({mask_expr}, hour) = 1)"
        )

    start_slots = bitmask_to_slots("mask & ~shiftleft(mask, 1)")
    end_slots = bitmask_to_slots("mask & ~shiftright(mask, 1)")
    days = expected_intervals.selectExpr(
        "stretch", "explode(sequence(opens, closes, 24)) AS midnight"
    )
    interval_bounds = F.inline(F.arrays_zip(start_slots, end_slots)).alias(
        "begins", "ends"
    )
    return lookup_join(bitmasks, days, ["midnight"]).select(
        "adstrd_cd", "stretch", interval_bounds
    )


def _format_slot_key(slot: Column) -> Column:
    day = F.date_from_unix_date(F.floor(slot / 24).cast("int"))
    return F.format_string(
        "%s%02d", F.date_format(day, "yyyyMMdd"), F.pmod(slot, F.lit(24))
    )


def find_gaps(population: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per zone and contiguous range of expected hours with no reading."""
    bitmasks = materialize(_build_daily_bitmasks(population)).dropna(
        subset=["midnight"]
    )
    expected_intervals = materialize(_find_expected_intervals(bitmasks))
    covered_intervals = _find_covered_intervals(
        bitmasks.join(zones, "adstrd_cd", "left_semi"), expected_intervals
    )

    # Append a sentinel interval with a null start to each zone to close its trailing gap.
    sentinels = zones.select(
        "adstrd_cd", F.lit(expected_intervals.count()).alias("stretch")
    )
    zone_window = Window.partitionBy("adstrd_cd").orderBy(F.asc_nulls_last("begins"))
    candidate_gaps = (
        union_batches([covered_intervals, sentinels])
        .withColumn("previous_end", F.lag("ends").over(zone_window))
        .withColumn("previous_stretch", F.lag("stretch", default=1).over(zone_window))
        .withColumn("stretch", F.explode(F.sequence("previous_stretch", "stretch")))
    )
    gap_start = F.greatest(F.col("previous_end") + 1, "opens")
    gap_end = F.least(F.col("begins") - 1, "closes")
    return (
        lookup_join(candidate_gaps, expected_intervals, ["stretch"])
        .filter(gap_start <= gap_end)
        .select(
            "adstrd_cd",
            _format_slot_key(gap_start).alias("first_slot"),
            _format_slot_key(gap_end).alias("last_slot"),
            (gap_end - gap_start + 1).alias("hours_missing"),
        )
    )


def population_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each zone's readings, which cause its population to be undercounted.

    Readings are expected for every hour of every day present in the table.
    """
    population = read_table(spark, data_dir, "living_population")
    return find_gaps(population, read_table(spark, data_dir, "zone_areas"))
