"""Graph analysis of subway connectivity via existing bus routes and potential branch lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions import ColumnOrName, as_column
from railgap.operators.graph import compute_hop_distances, minimum_spanning_forest
from railgap.operators.nearest import SearchParams, nearest_positions
from railgap.operators.skew import lookup_join, repartition_if_needed
from railgap.plans.access.distances import (
    OTHER_STOP_COORDS,
    STOP_COORDS,
    STOP_TO_STOP,
    is_underserved,
    nearest_station_distance,
)
from railgap.plans.access.inputs import load_access, load_underserved
from railgap.sources.tables import read_table
from railgap.workspace import materialize

RAIL_NODE = "rail"


def count_rides(access: DataFrame, ridership: DataFrame) -> DataFrame:
    """Run a breadth-first search from the stops near rail, counting each route as one hop."""
    route_stops = (
        ridership.select("rte_no", F.col("stops_id").alias("stops_no"))
        .dropna()
        .distinct()
    )
    route_stops = materialize(
        lookup_join(route_stops, access, ["stops_no"], "left_semi")
    )
    stops_near_rail = access.filter(~is_underserved()).select("stops_no")
    ride_counts = compute_hop_distances(route_stops, stops_near_rail, "rte_no", "rides")
    return access.select("stops_no", "distance_km").join(
        ride_counts, "stops_no", "left"
    )


def rides_to_rail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bus rides needed from each stop to get within walking distance of a station.

    Transfers are only allowed at the same stop. The count is null if no sequence of routes reaches
    a station.
    """
    return count_rides(
        load_access(spark, data_dir), read_table(spark, data_dir, "ridership")
    )


def _build_edge_columns(
    node_a: ColumnOrName, node_b: ColumnOrName, length_km: ColumnOrName
) -> list[Column]:
    endpoints = F.least(node_a, node_b).alias("from_node"), F.greatest(
        node_a, node_b
    ).alias("to_node")
    return [*endpoints, as_column(length_km).alias("link_km")]


def build_minimum_spanning_tree(
    candidates: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build the exact minimum spanning tree of the candidate stops and the subway from a sparse edge set.

    Co-located stops attach to the one with the lowest code. Between positions, the tree only ever
    connects a position to its nearest neighbour in one of eight octants (Yao, SIAM Journal on
    Computing 11, 1982), and never by an edge longer than both endpoints' distances to the subway.
    """
    positions = candidates.groupBy(*STOP_COORDS).agg(F.min("stops_no").alias("spot"))
    positions = materialize(nearest_station_distance(positions, stations))
    colocated_stops = lookup_join(candidates, positions, STOP_COORDS).filter(
        "stops_no != spot"
    )

    other_positions = positions.select(*STOP_COORDS, "spot").toDF(
        *OTHER_STOP_COORDS, "other"
    )
    search_params = SearchParams(ties=True, per_octant=True)
    neighbours = nearest_positions(
        repartition_if_needed(positions),
        other_positions,
        STOP_TO_STOP,
        "km",
        search_params,
    )
    pairs = lookup_join(
        neighbours.filter("km <= station_km"), other_positions, OTHER_STOP_COORDS
    )
    edges = pairs.select(*_build_edge_columns("spot", "other", "km")).distinct()
    edges = edges.unionByName(
        positions.select(*_build_edge_columns("spot", F.lit(RAIL_NODE), "station_km"))
    )

    endpoints = ("from_node", "to_node")
    tree = minimum_spanning_forest(edges, endpoints, order=["link_km", *endpoints])
    return tree.unionByName(
        colocated_stops.select(*_build_edge_columns("spot", "stops_no", F.lit(0.0)))
    )


def branch_line_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connect all underserved stops to the subway with the minimum total length of straight track.

    The existing subway is modelled as the single node ``rail``, so there is one edge per stop.
    """
    stations = read_table(spark, data_dir, "subway_stations")
    return build_minimum_spanning_tree(load_underserved(spark, data_dir), stations)
