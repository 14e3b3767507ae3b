"""Apply scenarios (saved weights and zone filters) to the stored percentile ranks in one pass.

The jobs that explore a ranking share these options:

- ``report_dir``: a published CSV report, with plain or table-qualified headers. ``ranking_dir``: the
  table written by ``ranked_candidates``. When these are provided, no fact table is read.
- ``weights``: population, demand and distance weights. ``zones``: zone names to filter by. Passing
  either replaces the saved scenarios with a single ad hoc scenario with ID 0.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgap import schemas
from railgap.functions import literal_table
from railgap.functions.numbers import sum_or_zero
from railgap.operators.cleaning import drop_incomplete, normalize_columns, union_batches
from railgap.operators.ranking import top_k, top_per_group
from railgap.operators.skew import lookup_join
from railgap.plans.access.inputs import load_access, load_ranking, load_report
from railgap.plans.access.jobs import publish_report
from railgap.plans.access.scoring import (
    DEFAULT_WEIGHTS,
    REPORT_SIZE,
    build_ranking_order,
    rank_candidates,
    build_report,
    compute_weighted_score,
)
from railgap.sources.csv import scan_csv, sink_csv, sink_csv_bom
from railgap.sources.tables import conform_to_schema, read_table
from railgap.workspace import output_folder

MEASURES = ("pop", "on", "dist")
WEIGHT_COLUMNS = [f"w_{measure}" for measure in MEASURES]

# Fallback for each weight when all three are zero. Note that it is 0.333, not exactly one third.
EQUAL_WEIGHT = 0.333

MAP_COLUMN_RENAMES = {"xcrd": "lon", "ycrd": "lat"}
REQUIRED_VIEW_COLUMNS = ["lat", "lon", "daily_total_on", "distance_km", "robust_score"]
HEADER_QUALIFIER = "rankeddata."
LISTING_LABELS = {
    "stops_nm": "stop_name",
    "adstrd_nm": "zone_name",
    "distance_km": "station_km",
    "total_living_pop": "living_pop",
    "daily_total_on": "passengers",
    "dynamic_score": "vulnerability_score",
}

_ANY_ZONE, _NAMED_ZONE = "*", "="


def normalize_weights(scenarios: DataFrame) -> DataFrame:
    """Add the three weights scaled to sum to 1. A missing raw weight takes its default first."""
    raw = [
        F.coalesce(f"raw_{name}", F.lit(default))
        for name, default in zip(WEIGHT_COLUMNS, DEFAULT_WEIGHTS)
    ]
    total = raw[0] + raw[1] + raw[2]
    normalized = [
        F.when(total > 0, weight / total).otherwise(EQUAL_WEIGHT) for weight in raw
    ]
    return scenarios.withColumns(dict(zip(WEIGHT_COLUMNS, normalized)))


def filter_zones(
    stops: DataFrame, zones: Collection[str], zone_col: str = "adstrd_nm"
) -> DataFrame:
    """Filter stops to the given zones, or return all stops if ``zones`` is empty."""
    return stops.filter(F.col(zone_col).isin(*zones)) if zones else stops


def apply_zone_filters(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Join each row to the scenarios whose zone filter it matches, as in :func:`filter_zones`."""
    zone_keys = F.transform(
        F.array_distinct("selected_zones"), lambda z: F.concat(F.lit(_NAMED_ZONE), z)
    )
    scenario_keys = F.when(F.size("selected_zones") > 0, zone_keys).otherwise(
        F.lit([_ANY_ZONE])
    )
    row_keys = F.array(F.lit(_ANY_ZONE), F.concat(F.lit(_NAMED_ZONE), "adstrd_nm"))
    keyed_scenarios = scenarios.withColumn("choice", F.explode(scenario_keys)).drop(
        "selected_zones"
    )
    keyed_rows = df.withColumn("choice", F.explode(row_keys))
    return lookup_join(keyed_rows, keyed_scenarios, ["choice"]).drop("choice")


def rescore(ranking: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return one row per scenario and matching stop, with ``dynamic_score`` from the scenario's weights."""
    settings = normalize_weights(scenarios).select(
        "scenario_id", "selected_zones", *WEIGHT_COLUMNS
    )
    score = compute_weighted_score([F.col(name) for name in WEIGHT_COLUMNS])
    return (
        apply_zone_filters(ranking, settings)
        .withColumn("dynamic_score", score)
        .drop(*WEIGHT_COLUMNS)
    )


def get_top_stops_per_scenario(
    rescored: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``size`` stops per scenario, with their rank in ``place``."""
    return top_per_group(
        rescored, ["scenario_id"], build_ranking_order("dynamic_score"), size
    )


def filter_plottable_rows(report: DataFrame) -> DataFrame:
    """Rename the coordinates to ``lon`` and ``lat`` and drop rows missing values required for plotting."""
    return drop_incomplete(
        report.withColumnsRenamed(MAP_COLUMN_RENAMES), REQUIRED_VIEW_COLUMNS
    )


def build_map_points(
    report: DataFrame, scenarios: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Rescore and rerank, per scenario, the plottable stops of a report with up to ``size`` rows."""
    stops = filter_plottable_rows(report).drop("place", "adstrd_cd")
    ranked = get_top_stops_per_scenario(rescore(stops, scenarios), size)
    return ranked.select("scenario_id", "place", *stops.columns, "dynamic_score")


def build_ranked_listing(points: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the top ``size`` map points per scenario, with columns renamed for display."""
    top_points = points.filter(F.col("place") <= size).select(
        "scenario_id", "place", *LISTING_LABELS
    )
    return top_points.withColumnsRenamed(LISTING_LABELS)


def get_distinct_zones(report: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the distinct zone names in a report of up to ``size`` rows, numbered in code point order."""
    zone_names = filter_plottable_rows(report).select("adstrd_nm").dropna().distinct()
    return top_k(zone_names, ["adstrd_nm"], size, place="option_no")


def count_candidates(
    report: DataFrame, candidates: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Count each scenario's matching stops with non-null demand, aggregating by zone before the join."""
    count_sources = {"report_stops": report, "candidate_stops": candidates}
    totals = [sum_or_zero(name).alias(name) for name in count_sources]
    stops = union_batches(
        df.dropna(subset=["daily_total_on"]).select("adstrd_nm", F.lit(1).alias(name))
        for name, df in count_sources.items()
    )
    zone_counts = apply_zone_filters(stops.groupBy("adstrd_nm").agg(*totals), scenarios)
    return (
        union_batches(
            [
                zone_counts.select("scenario_id", *count_sources),
                scenarios.select("scenario_id"),
            ]
        )
        .groupBy("scenario_id")
        .agg(*totals)
        .withColumn("show_views", F.col("report_stops") > 0)
    )


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read the plottable rows of a ranking CSV with plain or table-qualified headers.

    The stop and zone code columns are optional.
    """
    raw = normalize_columns(scan_csv(spark, path))
    missing_cols = {"stops_no", "adstrd_cd"}.difference(raw.columns)
    fields = [field for field in schemas.RANKING if field.name not in missing_cols]
    return filter_plottable_rows(conform_to_schema(raw, StructType(fields)))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a report CSV with plain or table-qualified headers.

    Missing stop and zone code columns are filled with null.
    """
    raw = normalize_columns(scan_csv(spark, path, scan_csv(spark, path).schema))
    missing_cols = {"stops_no", "adstrd_cd"}.difference(raw.columns)
    return conform_to_schema(
        raw.withColumns({c: F.lit(None).cast("string") for c in missing_cols}),
        schemas.RANKING,
    )


def load_scenarios(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Load the saved scenarios, or build a single ad hoc one if ``weights`` or ``zones`` is given."""
    if weights is None and zones is None:
        return read_table(spark, data_dir, "weight_scenarios")
    weights = DEFAULT_WEIGHTS if weights is None else weights
    if (
        len(weights) != len(WEIGHT_COLUMNS)
        or min(weights) < 0
        or isinstance(zones, str)
    ):
        raise ValueError(
            "a scenario is three weights of 0 or more, and a list of zone names"
        )
    fields = {
        field.name: field.dataType.simpleString()
        for field in schemas.TABLES["weight_scenarios"]
    }
    return literal_table(spark, [(0, "ad hoc", *weights, zones)], fields)


def _load_report_with_count(
    spark: SparkSession, data_dir: str, report_dir: str | None
) -> tuple[DataFrame, int]:
    if report_dir is None:
        return load_report(spark, data_dir), REPORT_SIZE
    report = read_report(spark, report_dir)
    return report, report.count()


def load_map_points(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    report, size = _load_report_with_count(spark, data_dir, report_dir)
    return build_map_points(
        filter_zones(report, zones or ()),
        load_scenarios(spark, data_dir, weights, zones),
        size,
    )


def report_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip the ranking through CSV with table-qualified headers, as exported by SQL clients.

    Rows that cannot be plotted are dropped on read. Percentile ranks are not recomputed.
    """
    path = f"{output_folder(spark, out_dir)}/qualified_ranking"
    ranking = rank_candidates(load_access(spark, data_dir))
    headers = {
        name: HEADER_QUALIFIER + name
        for name in ranking.columns
        if name != "robust_score"
    }
    sink_csv(ranking.withColumnsRenamed(headers), path)
    return read_ranking(spark, path)


def scenario_weights(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Return each scenario's normalized weights as fractions and percentages."""
    normalized = normalize_weights(load_scenarios(spark, data_dir, weights, zones))
    percentages = [
        F.round(F.col(f"w_{name}") * 100, 1).alias(f"pct_{name}") for name in MEASURES
    ]
    return normalized.select("scenario_id", *WEIGHT_COLUMNS, *percentages)


def scenario_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_dir: str | None = None,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Export each scenario's view of the report as a spreadsheet-ready CSV file, sorted by rank.

    If ``report_dir`` is not provided, a report is published first.
    """
    out_dir = output_folder(spark, out_dir)
    if report_dir is None:
        published = publish_report(load_report(spark, data_dir), out_dir)
        points = build_map_points(
            published, load_scenarios(spark, data_dir, weights, zones)
        )
    else:
        points = load_map_points(spark, data_dir, report_dir, weights, zones)
    sorted_points = points.repartition("scenario_id").sortWithinPartitions(
        "scenario_id", "place"
    )
    sink_csv_bom(
        sorted_points, f"{out_dir}/scenario_export", partition_by=["scenario_id"]
    )
    return points


def scenario_listing(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Return each scenario's ranked stops, with columns renamed for display."""
    return build_ranked_listing(
        load_map_points(spark, data_dir, report_dir, weights, zones)
    )


def scenario_counts(
    spark: SparkSession,
    data_dir: str,
    ranking_dir: str | None = None,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Count the report stops and candidates that match each scenario's zone filter.

    Stops with null demand are excluded. ``show_views`` is false when there are no report stops to plot.
    """
    ranking = load_ranking(spark, data_dir, ranking_dir)
    return count_candidates(
        build_report(ranking), ranking, load_scenarios(spark, data_dir, weights, zones)
    )


def report_zone_options(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return the report's distinct zone names as filter options, numbered in sort order."""
    return get_distinct_zones(*_load_report_with_count(spark, data_dir, report_dir))


def scenario_full_rerank(
    spark: SparkSession,
    data_dir: str,
    ranking_dir: str | None = None,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Rerank all candidates per scenario, since different weights may favour stops outside the report.

    ``report_place`` is null for stops that are not in the baseline report.
    """
    ranking = load_ranking(spark, data_dir, ranking_dir)
    report_ranks = build_report(ranking).select(
        "stops_no", F.col("place").alias("report_place")
    )
    top_stops = get_top_stops_per_scenario(
        rescore(ranking, load_scenarios(spark, data_dir, weights, zones))
    )
    return top_stops.join(report_ranks, "stops_no", "left").select(
        "scenario_id", "place", "stops_no", "adstrd_nm", "dynamic_score", "report_place"
    )
