"""Audits of data silently dropped from the totals because of unmatched join keys or null counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgap.functions.counts import row_total
from railgap.functions.numbers import sum_or_zero
from railgap.operators.cleaning import union_batches
from railgap.sources.tables import read_table

# Pairs of (fact table, foreign key) and (dimension table, referenced key).
FOREIGN_KEYS = [
    (("ridership", "stops_id"), ("bus_stops", "stops_no")),
    (("living_population", "adstrd_code_se"), ("zone_areas", "adstrd_cd")),
]


def find_unmatched_keys(*named_tables: tuple[str, DataFrame]) -> DataFrame:
    """Return the keys found in only one of the named single-column tables, with their row counts."""
    keys = union_batches(
        table.toDF("code").dropna().withColumn("table_name", F.lit(name))
        for name, table in named_tables
    )
    key_counts = keys.groupBy("code", "table_name").agg(F.count("*").alias("row_count"))
    table_count = F.count("*").over(Window.partitionBy("code"))
    return key_counts.withColumn("sides", table_count).filter("sides = 1").drop("sides")


def unmatched_keys_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stop and zone join keys that have no match on the other side of the join.

    ``is_node_id`` flags ridership keys that match the stop register's alternate key, ``node_id``.
    """
    unmatched = union_batches(
        find_unmatched_keys(
            *(
                (name, read_table(spark, data_dir, name).select(key))
                for name, key in relationship
            )
        )
        for relationship in FOREIGN_KEYS
    )
    node_ids = read_table(spark, data_dir, "bus_stops").select(
        F.lit("ridership").alias("table_name"),
        F.col("node_id").alias("code"),
        "node_id",
    )
    return unmatched.join(node_ids.distinct(), ["table_name", "code"], "left").select(
        "table_name",
        "code",
        "row_count",
        F.col("node_id").isNotNull().alias("is_node_id"),
    )


def demand_null_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stop's demand with its total when null hourly counts are treated as 0.

    The difference is the number of passengers lost by dropping incomplete rows.
    """
    ridership = read_table(spark, data_dir, "ridership").dropna(subset=["stops_id"])
    totals = ridership.select(
        "stops_id",
        row_total(ridership, nulls="discard").alias("strict"),
        row_total(ridership, nulls="zero").alias("lenient"),
    )
    return totals.groupBy("stops_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("strict").isNull()).alias("rows_with_null"),
        F.sum("strict").alias("strict_demand"),
        F.sum("lenient").alias("lenient_demand"),
        (F.sum("lenient") - sum_or_zero("strict")).alias("lost_passengers"),
    )
