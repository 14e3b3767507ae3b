"""Approximate rankings, quantiles, distinct counts and distances, and a sample for plotting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.counts import get_hour_columns, sum_across
from railgap.functions.periods import is_month, parse_hour
from railgap.operators.nearest import nearest_sites
from railgap.operators.ranking import first_per_group, top_per_group
from railgap.operators.sketches import SKETCH_ACCURACY, approx_percentile_normalize
from railgap.plans.access.distances import STATION_COORDS, STOP_COORDS, STOP_TO_STATION
from railgap.plans.access.inputs import load_access, load_underserved
from railgap.plans.access.scoring import PERCENTILES, compute_weighted_score
from railgap.plans.rail.stations import load_stop_positions
from railgap.plans.statistics.distributions import with_distance_band
from railgap.sources.tables import read_table
from railgap.workspace import materialize

OVERALL = "all"
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

HUB_SHARE_DENOMINATOR = 1000
STOPS_PER_BAND = 50


def approx_ranked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates using approximate percentile ranks, each within 0.005 of the exact value."""
    candidates = load_underserved(spark, data_dir).select("stops_no", *PERCENTILES)
    ranked = approx_percentile_normalize(candidates, PERCENTILES)
    return ranked.withColumn("robust_score", compute_weighted_score())


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th population percentiles, per hour and for ``all`` hours.

    Each estimate is an observed reading with a rank error of at most 0.02% of the group size.
    """
    quantiles = F.percentile_approx(
        "tot_lvpop_co", list(QUANTILES.values()), SKETCH_ACCURACY
    )
    return (
        read_table(spark, data_dir, "living_population")
        .filter(
            F.col("tot_lvpop_co").isNotNull() & parse_hour("tmzon_pd_se").isNotNull()
        )
        .rollup(F.col("tmzon_pd_se").alias("hour_key"))
        .agg(
            F.count("*").alias("readings"),
            *(quantiles[i].alias(q) for i, q in enumerate(QUANTILES))
        )
        .fillna({"hour_key": OVERALL})
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Return an aggregate expression that merges HLL sketches and estimates the distinct count.

    The self-union is needed because a sketch's estimate depends on row order until it is merged
    with another.
    """
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def estimate_monthly_coverage(ridership: DataFrame) -> DataFrame:
    """Estimate monthly distinct counts with HLL sketches, merging the sketches for the ``all`` row."""
    stop, route = F.col("stops_id"), F.col("rte_no")
    # Hash the keys because HLL sketches ignore empty strings.
    hashed_keys = {
        "stop_count": F.when(stop.isNotNull(), F.xxhash64(stop)),
        "route_count": F.when(route.isNotNull(), F.xxhash64(route)),
        "pair_count": F.when(
            stop.isNotNull() & route.isNotNull(), F.xxhash64(stop, route)
        ),
    }
    sketches = (
        F.hll_sketch_agg(key, HLL_PRECISION).alias(name)
        for name, key in hashed_keys.items()
    )
    estimates = (_estimate_distinct_count(name).alias(name) for name in hashed_keys)
    return (
        ridership.filter(is_month("use_ym"))
        .groupBy(F.col("use_ym").alias("month_key"))
        .agg(F.count("*").alias("row_count"), *sketches)
        .rollup("month_key")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
        .fillna({"month_key": OVERALL})
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stops, routes and stop-route pairs per month, with about 1% error.

    A month with much lower counts than the others probably has incomplete source data.
    """
    return estimate_monthly_coverage(read_table(spark, data_dir, "ridership"))


def find_busiest_stops(
    ridership: DataFrame, denominator: int = HUB_SHARE_DENOMINATOR
) -> DataFrame:
    """Return the stops that account for at least ``1 / denominator`` of all passengers."""
    hour_cols = get_hour_columns(ridership)
    passengers = F.col("passengers")
    # Sum the clipped columns in chunks: one expression would generate a method too large for the JVM to compile.
    chunk_sums = (
        sum_across(hour_cols[i : i + 12], "greatest({}, 0)")
        for i in range(0, len(hour_cols), 12)
    )
    total = sum(map(F.sum, chunk_sums)).cast("long").alias("passengers")
    stops = materialize(
        ridership.dropna(subset=["stops_id"]).groupBy("stops_id").agg(total)
    )
    return stops.filter(
        (passengers > 0)
        & (passengers * denominator >= stops.agg(F.sum(passengers)).scalar())
    )


def approx_busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops that account for at least 0.1% of all passengers.

    Negative counts are clipped to zero. An estimate would suffice, but the totals are exact because
    partial aggregation within each task is cheaper than maintaining a heavy-hitter sketch in Python.
    """
    return find_busiest_stops(read_table(spark, data_dir, "ridership"))


def approx_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station to each stop position, for screening.

    An approximate nearest neighbour would suffice, but the search is exact and breaks ties by station
    code, so the result does not depend on table size.
    """
    stations = read_table(spark, data_dir, "subway_stations").select(
        "bldn_id", *STATION_COORDS
    )
    matches = nearest_sites(
        load_stop_positions(spark, data_dir),
        stations,
        STOP_TO_STATION,
        "station_km",
        ["bldn_id"],
    )
    nearest = first_per_group(
        matches, ["stops_no", *STOP_COORDS], ["station_km", F.asc_nulls_last("bldn_id")]
    )
    return nearest.select("stops_no", *STOP_COORDS, "bldn_id", "station_km")


def sample_by_distance_band(
    access: DataFrame, stops_per_band: int = STOPS_PER_BAND, seed: int = 0
) -> DataFrame:
    """Return a sample of stops stratified by distance band.

    Stops are selected by a seeded hash of their code, so the sample does not depend on row order.
    """
    stops = with_distance_band(access)
    sample_order = [F.xxhash64("stops_no", F.lit(seed)), "stops_no"]
    weight = F.greatest(F.count("*") / stops_per_band, F.lit(1.0)).alias(
        "sample_weight"
    )
    return (
        top_per_group(stops, ["band_m"], sample_order, stops_per_band)
        .join(stops.groupBy("band_m").agg(weight), "band_m")
        .select(
            "stops_no",
            "band_m",
            "distance_km",
            "total_living_pop",
            "daily_total_on",
            "sample_weight",
        )
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 50 stops per distance band, for plotting.

    ``sample_weight`` is the number of stops that each sampled stop represents.
    """
    return sample_by_distance_band(load_access(spark, data_dir))
