"""Spatial clustering of stops into contiguous underserved areas and same-name stop complexes."""

import string

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.numbers import sum_or_zero
from railgap.operators.cleaning import union_batches
from railgap.operators.nearest import SearchParams, nearest_join, nearest_positions
from railgap.operators.proximity import assign_proximity_groups
from railgap.operators.skew import lookup_join
from railgap.plans.access.distances import OTHER_STOP_COORDS, STOP_COORDS, STOP_TO_STOP
from railgap.plans.access.inputs import load_access, load_underserved
from railgap.workspace import materialize

NEIGHBOUR_RADIUS_KM = 0.5
DBSCAN_MIN_STOPS = 4
COMPLEX_RADIUS_KM = 0.1


def flag_core_stops(stops: DataFrame, radius_km: float, min_stops: int) -> DataFrame:
    """Add ``is_core``, which is true where at least ``min_stops`` stops lie within ``radius_km``.

    Only the ``min_stops`` nearest positions need checking, however many are within the radius.
    """
    positions = stops.groupBy(*STOP_COORDS).count()
    other_positions = positions.toDF(*OTHER_STOP_COORDS, "count")
    neighbours = nearest_positions(
        positions.drop("count"),
        other_positions,
        STOP_TO_STOP,
        "km",
        SearchParams(min_stops, radius_km),
    )
    by_position = lookup_join(neighbours, other_positions, OTHER_STOP_COORDS).groupBy(
        *STOP_COORDS
    )
    return lookup_join(
        stops,
        by_position.agg((F.sum("count") >= min_stops).alias("is_core")),
        STOP_COORDS,
    )


def cluster_by_density(
    stops: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_stops: int = DBSCAN_MIN_STOPS,
) -> DataFrame:
    """Run DBSCAN, assigning each border stop to its nearest core stop so the result is deterministic."""
    is_core = F.col("is_core")
    stops = stops.select("stops_no", *STOP_COORDS, "daily_total_on")
    flagged = materialize(flag_core_stops(stops, radius_km, min_stops))
    core_stops = materialize(
        assign_proximity_groups(
            flagged.where(is_core), STOP_COORDS, radius_km, "cluster"
        )
    )
    core_lookup = core_stops.select("stops_no", *STOP_COORDS, "cluster").toDF(
        "core_no", *OTHER_STOP_COORDS, "cluster"
    )
    border_stops = nearest_join(
        flagged.where(~is_core),
        core_lookup,
        STOP_TO_STOP,
        "km",
        "stops_no",
        "core_no",
        radius_km,
    )
    members = core_stops.unionByName(
        materialize(border_stops.select(*core_stops.columns))
    )
    clusters = members.groupBy("cluster").agg(
        F.min(F.when(is_core, F.col("stops_no"))).alias("cluster_id"),
        F.count("*").alias("cluster_stops"),
        sum_or_zero("daily_total_on").alias("cluster_demand"),
    )
    role = F.when(is_core, "core").when(~is_core, "border").otherwise("noise")
    return (
        stops.select("stops_no")
        .join(lookup_join(members, clusters, ["cluster"]), "stops_no", "left")
        .select(
            "stops_no",
            role.alias("stop_role"),
            "cluster_id",
            "cluster_stops",
            "cluster_demand",
        )
    )


def underserved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas without rail access by running DBSCAN on the underserved stops.

    A ``core`` stop has at least four underserved stops within 500 m, including itself. A ``border``
    stop is within 500 m of a core stop, and all others are ``noise``. The cluster ID is the lowest
    core stop code in the cluster.
    """
    return cluster_by_density(load_underserved(spark, data_dir))


def normalize_name(column: str) -> Column:
    """Trim a name, normalize it to Unicode NFC and lowercase ASCII letters. Empty names become null."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.astype(object).str.normalize("NFC")

    normalized = normalize_nfc(F.nullif(F.trim(column), F.lit("")))
    return F.translate(normalized, string.ascii_uppercase, string.ascii_lowercase)


def cluster_same_name_stops(
    stops: DataFrame, radius_km: float = COMPLEX_RADIUS_KM
) -> DataFrame:
    """Assign each stop to a complex, identified by its lowest stop code. Unnamed stops are never grouped."""
    normalized_name = normalize_name("stops_nm").alias("name")
    normalized = materialize(
        stops.select("stops_no", *STOP_COORDS, "daily_total_on", normalized_name)
    )
    aggregates = [
        F.min("stops_no").alias("complex_id"),
        F.count("*").alias("complex_stops"),
        sum_or_zero("daily_total_on").alias("complex_demand"),
    ]
    unnamed_stops = (
        normalized.where(F.col("name").isNull()).groupBy("stops_no").agg(*aggregates)
    )
    clustered = materialize(
        assign_proximity_groups(
            normalized, STOP_COORDS, radius_km, "complex", by=["name"]
        )
    )
    named_stops = lookup_join(
        clustered, clustered.groupBy("complex").agg(*aggregates), ["complex"]
    )
    return union_batches([named_stops.select(*unnamed_stops.columns), unnamed_stops])


def stop_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group same-name stops within 100 m into complexes, and sum the demand per complex.

    A typical complex is a pair of stops on opposite sides of a road. Name matching ignores Unicode
    normalization form, leading and trailing spaces, and ASCII case.
    """
    return cluster_same_name_stops(load_access(spark, data_dir))
