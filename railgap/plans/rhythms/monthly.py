"""Demand aggregated by month and by route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgap.functions.counts import row_total
from railgap.functions.numbers import safe_ratio, sum_or_zero
from railgap.functions.periods import is_month, month_number
from railgap.operators.ranking import top_per_group
from railgap.operators.skew import lookup_join
from railgap.plans.access.distances import is_underserved
from railgap.plans.access.inputs import load_access
from railgap.plans.access.scoring import (
    REPORT_SIZE,
    build_ranking_order,
    filter_underserved,
    score_stops,
)
from railgap.plans.access.totals import aggregate_demand_by_stop
from railgap.sources.stored_table import write_partitioned
from railgap.sources.tables import read_table
from railgap.workspace import materialize, output_folder


def compute_demand_trend(ridership: DataFrame) -> DataFrame:
    """Compute demand trends per stop code and valid month, treating null hourly counts as 0."""
    month = month_number("use_ym")
    previous_month_window = (
        Window.partitionBy("stops_id").orderBy(month).rangeBetween(-1, -1)
    )
    year_to_date_window = Window.partitionBy(
        "stops_id", F.substring("use_ym", 1, 4)
    ).orderBy(month)
    return (
        ridership.filter(F.col("stops_id").isNotNull() & is_month("use_ym"))
        .groupBy("stops_id", "use_ym")
        .agg(F.sum(row_total(ridership, nulls="zero")).alias("passengers"))
        .withColumn(
            "previous_passengers", F.sum("passengers").over(previous_month_window)
        )
        .withColumn("growth_factor", safe_ratio("passengers", "previous_passengers"))
        .withColumn("year_to_date", F.sum("passengers").over(year_to_date_window))
    )


def monthly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stop's monthly passengers, month-over-month growth and year-to-date total.

    Growth is null if the stop has no rows for the previous calendar month.
    """
    return compute_demand_trend(read_table(spark, data_dir, "ridership"))


def monthly_reports(underserved: DataFrame, monthly_demand: DataFrame) -> DataFrame:
    """Rank underserved stops for all months in one pass. Zones and distances do not vary by month."""
    demand = monthly_demand.filter(is_month("use_ym")).withColumnRenamed(
        "total_passengers", "daily_total_on"
    )
    stops = underserved.select("stops_no", "total_living_pop", "distance_km")
    scored = score_stops(materialize(demand.join(stops, "stops_no")), by=["use_ym"])
    months_listed = F.count("*").over(Window.partitionBy("stops_no")).cast("int")
    return (
        top_per_group(scored, ["use_ym"], build_ranking_order(), REPORT_SIZE)
        .select("use_ym", "place", "stops_no", "daily_total_on", "robust_score")
        .withColumn("months_listed", months_listed)
    )


def monthly_underserved_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the underserved stop report for each month's ridership, partitioned by month.

    ``months_listed`` distinguishes stops that are listed consistently from seasonal ones.
    """
    path = f"{output_folder(spark, out_dir)}/monthly_reports"
    monthly_demand = materialize(
        aggregate_demand_by_stop(
            read_table(spark, data_dir, "ridership"), by=["use_ym"]
        )
    )
    reports = monthly_reports(
        filter_underserved(load_access(spark, data_dir, monthly_demand)), monthly_demand
    )
    write_partitioned(reports, path, ["use_ym"])
    return spark.read.schema(reports.schema).parquet(path).select(*reports.columns)


def compute_route_shares(access: DataFrame, route_stop_demand: DataFrame) -> DataFrame:
    """Compute each route's underserved share from its ``passengers`` at each stop."""
    underserved_passengers = sum_or_zero("passengers", where=is_underserved())
    return (
        lookup_join(route_stop_demand.dropna(subset=["rte_no"]), access, ["stops_no"])
        .groupBy("rte_no")
        .agg(
            F.count("*").alias("stop_count"),
            F.count_if(is_underserved()).alias("underserved_stops"),
            F.sum("passengers").alias("passengers"),
            underserved_passengers.alias("underserved_passengers"),
            safe_ratio(underserved_passengers, F.sum("passengers")).alias(
                "underserved_share"
            ),
            F.min("distance_km").alias("closest_km"),
        )
    )


def route_underserved_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bus route's share of passengers at underserved stops and its minimum distance to rail."""
    ridership = read_table(spark, data_dir, "ridership")
    passengers = F.sum(row_total(ridership, nulls="zero")).alias("passengers")
    route_stop_demand = materialize(
        aggregate_demand_by_stop(ridership, by=["rte_no"], also=[passengers])
    )
    return compute_route_shares(
        load_access(spark, data_dir, route_stop_demand), route_stop_demand
    )
