"""Streaming jobs that update demand, population and the report as ridership and readings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap import schemas
from railgap.functions.counts import row_total
from railgap.functions.periods import dated_readings
from railgap.operators.cleaning import union_batches
from railgap.operators.skew import lookup_join
from railgap.plans.access.distances import (
    STOP_COORDS,
    nearest_station_distance,
    assign_nearest_zone,
    project_stop_access,
)
from railgap.plans.access.jobs import publish_report
from railgap.plans.access.scoring import rank_candidates, build_report
from railgap.plans.access.totals import (
    join_stop_demand,
    join_zone_population,
    add_zone_coordinates,
)
from railgap.plans.updates.facts import (
    RIDERSHIP_KEY,
    prepare_keyed_ridership,
    build_latest_publication_rule,
)
from railgap.sources.csv import scan_csv
from railgap.sources.stored_table import VersionedTable, insert_if_absent, upsert_by_key
from railgap.sources.tables import read_table
from railgap.streaming.runner import process_available_batches, read_stream
from railgap.workspace import materialize, output_folder

# Number of hash buckets for state, keyed by stop or zone code. A batch reads only the buckets it affects.
STATE_BUCKETS = 16


def _with_bucket(df: DataFrame, key_column: str) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(key_column), F.lit(STATE_BUCKETS)))


def _aggregate_stop_totals(ridership: DataFrame) -> DataFrame:
    return ridership.groupBy("stops_id", "bucket").agg(
        F.count("*").alias("route_months"),
        F.sum("passengers").alias("passengers"),
        F.max("reg_ymd").alias("last_reg_ymd"),
    )


def stream_stop_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ridership and maintain each stop's total, counting only the latest version of each record.

    A batch re-aggregates only the affected stops and rewrites only the files with corrected records.
    """
    job_dir = f"{output_folder(spark, out_dir)}/running_demand"
    keyed_df = prepare_keyed_ridership(
        read_stream(spark, data_dir, "ridership", files_per_batch)
    )
    ridership = _with_bucket(
        keyed_df.select(*RIDERSHIP_KEY, "reg_ymd", "passengers"), "stops_id"
    )
    ridership_table = VersionedTable(
        spark, f"{job_dir}/figures", ridership.schema, "bucket"
    )
    totals_table = VersionedTable(
        spark, f"{job_dir}/stops", _aggregate_stop_totals(ridership).schema, "bucket"
    )

    def process_batch(batch: DataFrame) -> None:
        ridership_table.merge(batch, build_latest_publication_rule())
        history = lookup_join(
            ridership_table.touched_by(batch),
            batch.select("stops_id").distinct(),
            ["stops_id"],
            "left_semi",
        )
        totals_table.merge(
            materialize(_aggregate_stop_totals(history)), upsert_by_key(["stops_id"])
        )

    process_available_batches(ridership, process_batch, job_dir)
    return totals_table.read().drop("bucket")


def aggregate_daily_readings(readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings by zone and day."""
    peak = F.max(F.struct("tot_lvpop_co", (-F.col("hour_of_day")).alias("earliness")))
    return readings.groupBy("adstrd_code_se", "reading_date").agg(
        F.count("*").alias("readings"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour_of_day)"))).alias("hours_seen"),
        F.sum("tot_lvpop_co").alias("population"),
        peak["tot_lvpop_co"].alias("peak_population"),
        (-peak["earliness"]).alias("peak_hour"),
    )


def stream_zone_daily_population(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream population readings and maintain each zone's daily sum, coverage and peak.

    Readings are deduplicated, and late-arriving readings are included.
    """
    job_dir = f"{output_folder(spark, out_dir)}/daily_population"
    readings = dated_readings(
        read_stream(spark, data_dir, "living_population", files_per_batch)
    )
    readings_table = VersionedTable(
        spark, f"{job_dir}/readings", readings.schema, "reading_date"
    )
    daily_table = VersionedTable(
        spark,
        f"{job_dir}/days",
        aggregate_daily_readings(readings).schema,
        "reading_date",
    )

    def process_batch(batch: DataFrame) -> None:
        readings_table.merge(batch, insert_if_absent(batch.columns))
        daily_table.replace_partitions(
            batch, aggregate_daily_readings(readings_table.touched_by(batch))
        )

    process_available_batches(readings, process_batch, job_dir)
    return daily_table.read()


def compute_running_totals(ridership: DataFrame, population: DataFrame) -> DataFrame:
    """Compute stop and zone totals in a single aggregation, so both update in the same micro-batch."""
    demand = row_total(ridership).cast("decimal(23, 4)")
    amounts = union_batches(
        df.select(
            F.lit(kind).alias("kind"),
            F.col(key_column).alias("code"),
            amount.alias("amount"),
        )
        for kind, df, key_column, amount in [
            ("stop", ridership, "stops_id", demand),
            ("zone", population, "adstrd_code_se", F.col("tot_lvpop_co")),
        ]
    )
    return (
        amounts.dropna(subset=["code"])
        .groupBy("kind", "code")
        .agg(F.sum("amount").alias("amount"))
    )


def build_report_from_totals(
    totals: DataFrame, distances: DataFrame, data_dir: str
) -> DataFrame:
    """Build the report from running ``totals``, station ``distances`` and the reference tables in ``data_dir``."""
    spark = totals.sparkSession
    demand = totals.filter("kind = 'stop'").selectExpr(
        "code AS stops_no", "bigint(amount) AS total_passengers"
    )
    population = totals.filter("kind = 'zone'").selectExpr(
        "code AS adstrd_cd", "amount AS annual_tot_lvpop_co"
    )
    stops_with_zones = assign_nearest_zone(
        join_stop_demand(read_table(spark, data_dir, "bus_stops"), demand),
        add_zone_coordinates(
            join_zone_population(read_table(spark, data_dir, "zone_areas"), population)
        ),
    )
    access = project_stop_access(lookup_join(stops_with_zones, distances, STOP_COORDS))
    return build_report(rank_candidates(materialize(access)))


def stream_underserved_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ridership and population, and republish the report after every batch.

    Facts are aggregated incrementally, and station distances are computed once per run. Zone assignments
    and percentiles are fully recomputed, because a single row can change all of them.
    """
    job_dir = f"{output_folder(spark, out_dir)}/running_report"
    totals = compute_running_totals(
        read_stream(spark, data_dir, "ridership", files_per_batch),
        read_stream(spark, data_dir, "living_population", files_per_batch),
    )
    totals = _with_bucket(totals, "code")
    totals_table = VersionedTable(spark, f"{job_dir}/totals", totals.schema, "bucket")
    stop_coords = (
        read_table(spark, data_dir, "bus_stops").select(*STOP_COORDS).distinct()
    )
    distances = materialize(
        nearest_station_distance(
            stop_coords, read_table(spark, data_dir, "subway_stations")
        )
    )

    def process_batch(batch: DataFrame) -> None:
        totals_table.merge(batch, upsert_by_key(["kind", "code"]))
        publish_report(
            build_report_from_totals(totals_table.read(), distances, data_dir), job_dir
        )

    process_available_batches(totals, process_batch, job_dir)
    report = scan_csv(spark, f"{job_dir}/report", schemas.REPORT)
    return report.drop(
        "stops_nm", "adstrd_nm", "xcrd", "ycrd", "p_norm", "b_norm", "d_norm"
    )
