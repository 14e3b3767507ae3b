"""Suggest corrections to the raw data and measure their impact on the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.numbers import exact_mean
from railgap.functions.periods import dated_readings, is_month, parse_day
from railgap.operators.ranking import first_per_group
from railgap.operators.skew import lookup_join
from railgap.plans.access.inputs import load_underserved
from railgap.plans.access.scoring import compare_rankings
from railgap.plans.access.totals import aggregate_demand_by_stop
from railgap.plans.updates.facts import (
    RIDERSHIP_KEY,
    get_latest_ridership,
    prepare_keyed_ridership,
)
from railgap.sources.tables import read_table
from railgap.workspace import materialize


def _generate_code_variants(
    df: DataFrame, code_column: str, alternate_column: str
) -> DataFrame:
    """Explode each code into one normalized variant per repair rule, highest confidence first."""
    variants = F.expr(
        f"map('outer_spaces', trim({code_column}), 'leading_zeros', trim(LEADING '0' FROM trim({code_column})),"
        f" 'node_id', {alternate_column})"
    )
    return df.select(
        "*", F.posexplode(variants).alias("doubt", "repair", "spelling")
    ).filter("spelling != ''")


def suggest_codes(ridership: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per unmatched code, with the highest-confidence repair that matches a single stop."""
    registered = stops.select("stops_no").distinct()
    unmatched = aggregate_demand_by_stop(ridership, nulls="zero").join(
        registered, "stops_no", "left_anti"
    )
    unmatched = materialize(unmatched.toDF("stops_id", "passengers").dropna())
    unambiguous = (
        _generate_code_variants(stops, "stops_no", "node_id")
        .groupBy("repair", "spelling")
        .agg(F.min("stops_no").alias("stops_no"), F.max("stops_no").alias("rival"))
        .filter("stops_no = rival")
    )
    matches = lookup_join(
        _generate_code_variants(unmatched, "stops_id", "stops_id"),
        unambiguous,
        ["repair", "spelling"],
    )
    best_matches = first_per_group(matches, ["stops_id"], ["doubt"])
    return unmatched.join(
        best_matches.select("stops_id", "stops_no", "repair"), "stops_id", "left"
    )


def stop_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registered stop for each unmatched ridership code, with the affected passenger count.

    Handles surrounding spaces, missing leading zeros and use of ``node_id`` as the stop code. A repair
    is suggested only if it matches exactly one stop.
    """
    return suggest_codes(
        read_table(spark, data_dir, "ridership"),
        read_table(spark, data_dir, "bus_stops"),
    )


def summarize_revisions(ridership: DataFrame) -> DataFrame:
    """Summarize revisions per valid month. ``figures`` counts the month's distinct (route, stop) pairs."""
    version_stats = (
        prepare_keyed_ridership(ridership.filter(is_month("use_ym")))
        .groupBy(*RIDERSHIP_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.sum("passengers").alias("all_versions"),
            F.max(F.struct("reg_ymd", "passengers")).alias("latest"),
        )
    )
    month_end = F.last_day(parse_day(F.concat("use_ym", F.lit("01"))))
    return version_stats.groupBy("use_ym").agg(
        F.count("*").alias("figures"),
        F.count_if(F.col("versions") > 1).alias("republished"),
        F.sum("latest.passengers").alias("passengers"),
        F.sum(F.col("all_versions") - F.col("latest.passengers")).alias(
            "counted_twice"
        ),
        F.max(F.datediff(parse_day("latest.reg_ymd"), month_end)).alias(
            "days_to_settle"
        ),
    )


def ridership_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's republished record count and the days from month end to its last update.

    ``counted_twice`` totals the passengers in superseded and duplicate rows, which a plain sum includes.
    """
    return summarize_revisions(read_table(spark, data_dir, "ridership"))


def compare_with_cleaned(
    candidates: DataFrame, ridership: DataFrame, population: DataFrame
) -> DataFrame:
    """Compare rankings after cleaning demand and population, keeping candidates, zones and distances fixed."""
    stop_demand = (
        get_latest_ridership(prepare_keyed_ridership(ridership))
        .groupBy(F.col("stops_id").alias("stops_no"))
        .agg(F.sum("passengers").alias("daily_total_on"))
    )
    zone_population = (
        dated_readings(population.filter("tot_lvpop_co >= 0"))
        .groupBy(F.col("adstrd_code_se").alias("adstrd_cd"))
        .agg(F.floor(exact_mean("tot_lvpop_co")).alias("total_living_pop"))
    )
    stops = candidates.select("stops_no", "adstrd_cd", "distance_km")
    cleaned = lookup_join(
        stops.join(stop_demand, "stops_no", "left"),
        zone_population,
        ["adstrd_cd"],
        "left",
    )
    return compare_rankings(candidates, materialize(cleaned))


def report_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report with one built from cleaned data to find ranks affected by data quality issues.

    Cleaned demand uses only the latest version of each record and treats null hourly counts as 0. Cleaned
    population is the mean of a zone's valid readings, so coverage gaps do not lower it.
    """
    return compare_with_cleaned(
        load_underserved(spark, data_dir),
        read_table(spark, data_dir, "ridership"),
        read_table(spark, data_dir, "living_population"),
    )
