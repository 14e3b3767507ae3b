"""Distributions of population, demand and distance, and the correlations between them.

Quantiles, rank correlations and the Gini coefficient are exact. All are computed from value counts,
which avoids sorting an entire group in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.numbers import correlation
from railgap.operators.cleaning import union_batches
from railgap.operators.ranking import rank_columns, compute_value_ranks
from railgap.plans.access.distances import is_underserved
from railgap.plans.access.inputs import load_access
from railgap.plans.access.scoring import rank_candidates, build_report
from railgap.plans.access.totals import (
    aggregate_demand_by_stop,
    aggregate_population_by_zone,
)
from railgap.sources.tables import read_table

BAND_WIDTH_M = 250
LAST_BAND_START_M = 3000

MEASURE_NAMES = {
    "total_living_pop": "population",
    "daily_total_on": "demand",
    "distance_km": "distance",
}
MEASURE_PAIRS = [
    ("distance", "demand"),
    ("population", "demand"),
    ("distance", "population"),
]
STOP_SETS = ["all", "underserved"]


def with_distance_band(access: DataFrame) -> DataFrame:
    """Drop stops with null demand and add ``band_m``, the lower bound of the distance band."""
    capped_km = F.least("distance_km", F.lit(LAST_BAND_START_M / 1000))
    band = (F.floor(capped_km / (BAND_WIDTH_M / 1000)) * BAND_WIDTH_M).cast("int")
    return access.dropna(subset=["daily_total_on"]).withColumn("band_m", band)


def _interpolate_quantile(value_col: str, quantile: float) -> Column:
    """Return a linearly interpolated quantile aggregate over :func:`compute_value_ranks` output."""
    position = (F.col("total") - 1) * quantile
    low, high = (
        F.max(F.when(F.col("below") <= index, F.col(value_col)))
        for index in (F.floor(position), F.ceil(position))
    )
    return low + (high - low) * F.max(position % 1)


def aggregate_demand_by_band(access: DataFrame) -> DataFrame:
    """Compute demand statistics for each non-empty distance band."""
    stop_count = F.sum("ties")
    demand = F.sum(F.col("ties") * F.col("daily_total_on"))
    return (
        compute_value_ranks(with_distance_band(access), "daily_total_on", by=["band_m"])
        .groupBy("band_m")
        .agg(
            stop_count.alias("stop_count"),
            demand.alias("demand"),
            (demand / stop_count).alias("mean_demand"),
            _interpolate_quantile("daily_total_on", 0.5).alias("median_demand"),
            _interpolate_quantile("daily_total_on", 0.9).alias("p90_demand"),
        )
    )


def distance_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of stop demand per 250 m band of subway distance.

    Includes all stops with non-null demand. The last band starts at 3 km and is open-ended.
    """
    return aggregate_demand_by_band(load_access(spark, data_dir))


def compute_rank_correlations(access: DataFrame) -> DataFrame:
    """Compute Spearman's rho per stop set and measure pair (always six rows), averaging tied ranks."""
    stop_sets = F.when(is_underserved(), F.lit(STOP_SETS)).otherwise(
        F.lit(STOP_SETS[:1])
    )
    stops = access.select(
        "stops_no", *MEASURE_NAMES, F.explode(stop_sets).alias("stop_set")
    ).dropna()
    mean_rank = F.expr("below + (ties + 1) / 2")
    ranked = rank_columns(stops, MEASURE_NAMES, mean_rank, by=["stop_set"])

    def build_result_struct(stop_set: str, pair: tuple[str, str]) -> Column:
        is_member = F.col("stop_set") == stop_set
        return F.struct(
            F.lit(stop_set).alias("stop_set"),
            F.lit("_".join(pair)).alias("measure_pair"),
            F.count_if(is_member).alias("stop_count"),
            correlation(*(F.when(is_member, F.col(name)) for name in pair)).alias(
                "spearman_rho"
            ),
        )

    results = F.array(
        *(
            build_result_struct(stop_set, pair)
            for stop_set in STOP_SETS
            for pair in MEASURE_PAIRS
        )
    )
    return ranked.agg(results.alias("results")).select(F.inline("results"))


def measure_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rho between the three measures, over all stops and over the candidates.

    Ranks are used because one interchange or misplaced stop would dominate a Pearson correlation.
    """
    return compute_rank_correlations(load_access(spark, data_dir))


def build_log2_histograms(access: DataFrame, report: DataFrame) -> DataFrame:
    """Count stops in log2 bins for each measure.

    ``bin_low`` is the value rounded down to a power of two, or 0 if below 1. Distance is in metres.
    """
    measures = F.expr(
        "map('population', total_living_pop, 'demand', daily_total_on,"
        " 'distance_m', floor(1000 * distance_km + 0.5D))"
    )
    bin_low = F.expr("if(number < 1, 0, shiftleft(1L, length(bin(number)) - 1))")
    return (
        access.join(report.select("stops_no", "place"), "stops_no", "left")
        .select(
            "distance_km", "place", F.explode(measures).alias("measure_name", "number")
        )
        .dropna(subset=["number"])
        .groupBy("measure_name", bin_low.alias("bin_low"))
        .agg(
            F.count("*").alias("stop_count"),
            F.count_if(is_underserved()).alias("candidate_stops"),
            F.count("place").alias("report_stops"),
        )
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log2 histogram of each measure, counting all stops, candidate stops and report stops."""
    access = load_access(spark, data_dir)
    return build_log2_histograms(access, build_report(rank_candidates(access)))


def compute_concentration(amounts: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top shares of positive ``amount`` values per ``measure_name``."""
    total_amount = F.expr("sum(ties * amount)")

    def compute_top_share(percent: int) -> Column:
        cutoff_rank = F.col("total") - F.expr(f"(total * {percent} + 99) div 100")
        top_count = F.least(
            "ties", F.greatest(F.col("below") + F.col("ties") - cutoff_rank, F.lit(0))
        )
        return (F.sum(top_count * F.col("amount")) / total_amount).alias(
            f"top_{percent}pct_share"
        )

    # For a group of tied values, the weights 2i - n - 1 sum to ties * (2 * below + ties - n).
    gini = (
        F.expr("sum(amount * ties * (2 * below + ties - total) / total)") / total_amount
    )
    return (
        compute_value_ranks(amounts.filter("amount > 0"), "amount", by=["measure_name"])
        .groupBy("measure_name")
        .agg(
            F.sum("ties").alias("unit_count"),
            gini.alias("gini"),
            compute_top_share(1),
            compute_top_share(10),
        )
    )


def demand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient and the top 1% and 10% shares of stop demand and zone population.

    Higher values indicate more skew, which favours scoring on percentiles rather than raw values.
    """
    totals = {
        "demand": aggregate_demand_by_stop(read_table(spark, data_dir, "ridership")),
        "population": aggregate_population_by_zone(
            read_table(spark, data_dir, "living_population")
        ),
    }
    amounts = union_batches(
        df.toDF("code", "amount")
        .dropna()
        .select(F.lit(name).alias("measure_name"), F.col("amount").cast("double"))
        for name, df in totals.items()
    )
    return compute_concentration(amounts)
