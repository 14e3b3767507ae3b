"""K-means clustering of stops into ridership types and regions of underserved demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.counts import sum_across
from railgap.functions.geo import KM_PER_DEGREE, planar_distance_km
from railgap.operators.kmeans import (
    lookup_centre,
    fit_kmeans,
    nearest_centre,
    squared_distance,
)
from railgap.plans.access.distances import STOP_COORDS
from railgap.plans.access.inputs import load_underserved
from railgap.plans.rhythms.hourly import sum_hourly_columns
from railgap.schemas import HOUR_COLUMNS
from railgap.sources.tables import read_table
from railgap.workspace import materialize

STOP_TYPES = 5
MIN_PASSENGERS = 1000

REGIONS = 20
MAX_STATION_DISTANCE_KM = 100


def cluster_stop_profiles(
    ridership: DataFrame, num_clusters: int = STOP_TYPES
) -> DataFrame:
    """Cluster stops by their 48 normalized hourly counts, excluding low-volume stops as too noisy."""
    profile = F.transform(
        F.array(*HOUR_COLUMNS), lambda count: count / F.col("passengers")
    )
    stops = materialize(
        sum_hourly_columns(ridership, "stops_id")
        .withColumn("passengers", sum_across(HOUR_COLUMNS))
        .filter(F.col("passengers") >= MIN_PASSENGERS)
        .select("stops_id", "passengers", profile.alias("profile"))
    )
    model = fit_kmeans(stops, F.col("profile"), F.lit(1), num_clusters)
    distance = F.sqrt(
        squared_distance("profile", lookup_centre("cluster_no", model.means))
    )
    clustered = stops.withColumn("cluster_no", nearest_centre("profile", model.centres))
    return clustered.withColumn("centre_distance", distance).drop("profile")


def stop_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops into five clusters by hourly boarding and alighting profile, regardless of volume.

    ``centre_distance`` is the distance to the cluster centroid; larger values indicate atypical stops.
    """
    return cluster_stop_profiles(read_table(spark, data_dir, "ridership"))


def find_demand_centres(candidates: DataFrame, num_regions: int = REGIONS) -> DataFrame:
    """Run demand-weighted k-means on stop positions in km and assign each stop to its nearest centroid."""
    stops = candidates.filter(
        (F.col("daily_total_on") > 0)
        & (F.col("distance_km") <= MAX_STATION_DISTANCE_KM)
    )
    position = F.array(
        *(F.col(axis) * km for axis, km in zip(STOP_COORDS, KM_PER_DEGREE))
    )
    centres = fit_kmeans(stops, position, F.col("daily_total_on"), num_regions).centres
    lon, lat = (
        lookup_centre("site_no", centres)[axis] / km
        for axis, km in enumerate(KM_PER_DEGREE)
    )
    return stops.withColumn("site_no", nearest_centre(position, centres)).select(
        "stops_no",
        "daily_total_on",
        "site_no",
        lon.alias("site_lon"),
        lat.alias("site_lat"),
        planar_distance_km(STOP_COORDS, (lon, lat)).alias("site_km"),
    )


def station_site_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster underserved stops into 20 regions, each with a demand-weighted centroid.

    Stops more than 100 km from any station are assumed to have bad coordinates and are excluded.
    """
    return find_demand_centres(load_underserved(spark, data_dir))
