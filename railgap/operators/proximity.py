"""Single-linkage clustering of points within a fixed radius, without enumerating point pairs.

Grid cells are small enough that all points in a cell are within the radius of each other, so each
cell is one graph node. Two nearby cells share an edge if any point in one has its nearest neighbour
in the other within the radius. Dense areas therefore cost an index search per point instead of a
comparison per pair.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.functions import literal_rows
from railgap.functions.geo import KM_PER_DEGREE, grid_cell
from railgap.operators.graph import connected_components
from railgap.operators.nearest import SearchParams, nearest_distance
from railgap.operators.skew import lookup_join
from railgap.workspace import materialize

# Cell side as a fraction of the radius: just under 1/sqrt(2), so the diagonal is within the radius.
CELL_SIDE = 0.7

# Half of the offsets up to two cells away. Edges are undirected, so the other half is redundant.
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=2) if offset > (0, 0)
]


def assign_proximity_groups(
    points: DataFrame,
    coord_cols: tuple[str, str],
    radius_km: float,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cluster ID, ``output_col``, shared by points connected by hops of at most ``radius_km``.

    Only points with equal ``by`` values are connected. ``coord_cols`` names the finite ``(lon, lat)``
    columns. Rows with a null in ``by`` or ``coord_cols`` are dropped. ``points`` is read more than once.
    """
    cell_keys = [*by, "_x", "_y"]
    gridded = points.withColumns(
        dict(zip(("_x", "_y"), grid_cell(coord_cols, CELL_SIDE * radius_km)))
    )
    # Cast the node ID to double so it can be used as a coordinate below.
    node_id = F.monotonically_increasing_id().cast("double")
    cells = materialize(
        gridded.select(*cell_keys).distinct().withColumn("node", node_id)
    )
    points_with_node = materialize(lookup_join(gridded, cells, cell_keys))

    offsets = F.inline(
        literal_rows(_FORWARD_NEIGHBOUR_OFFSETS, {"_east": "int", "_north": "int"})
    )
    expanded = (
        points_with_node.select(*coord_cols, *cell_keys, "node")
        .distinct()
        .select("*", offsets)
    )
    expanded = expanded.withColumns(
        {"_x": F.expr("_x + _east"), "_y": F.expr("_y + _north")}
    )
    probes = lookup_join(
        expanded, cells.withColumnRenamed("node", "_target"), cell_keys
    )

    # Using the node ID as a third axis puts all cells but the probe's target outside the radius.
    on = dict(zip((*coord_cols, "_target"), ("_lon", "_lat", "_cell")))
    sites = points_with_node.select(*coord_cols, "node").toDF(*on.values())
    search = SearchParams(radius=radius_km, scale=(*KM_PER_DEGREE, 2 * radius_km))
    edges = (
        nearest_distance(probes, sites, on, "_km", search)
        .select("node", "_target")
        .distinct()
    )

    labelled = lookup_join(
        points_with_node, connected_components(edges.toDF("a", "b")), ["node"], "left"
    )
    return labelled.select(
        *points.columns, F.coalesce("component", "node").cast("long").alias(output_col)
    )
