"""Tests for fitted models, checked against NumPy or evaluated on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from railgap.operators import kmeans
from railgap.operators.moments import compute_moments
from railgap.plans.models import clustering, forecasts, linear
from railgap.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    data_folder,
    reference_rows,
    km,
    write_tables,
)
from tests.town import ridership_row


def reference_frame(folder: str, name: str) -> pd.DataFrame:
    return pd.DataFrame(reference_rows(folder, name))


def test_regression_matches_numpy(spark, folder):
    stops_pdf = reference_frame(folder, "stop_access").query(
        "daily_total_on >= 0 and total_living_pop >= 0"
    )
    route_counts = stops_pdf.stops_no.map(
        reference_frame(folder, "row_total").groupby("stops_id").rte_no.nunique()
    )
    features = np.log1p(
        [stops_pdf.distance_km, stops_pdf.total_living_pop, route_counts]
    )
    target = np.log1p(stops_pdf.daily_total_on)
    coefficients, (rss,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(stops_pdf)), *features]), target
    )
    r_squared = 1 - rss / (len(stops_pdf) * target.var(ddof=0))
    terms = zip(["intercept", "distance", "population", "routes"], coefficients)
    assert_rows_equal(
        linear.demand_regression(spark, folder),
        [(*t, len(stops_pdf), r_squared) for t in terms],
    )


@pytest.mark.parametrize(
    "second, target", [("id * 0.1D + 3", "id % 3"), ("0.1D", "id"), ("id % 3", "0.1D")]
)
def test_fit_returns_none_for_collinear_features_or_constant_target(
    spark, second, target
):
    df = spark.range(50).selectExpr("id", f"{second} AS second", f"{target} AS target")
    assert linear.fit_least_squares(compute_moments(df, df.columns)) is None


def test_stop_profile_clusters_converge_and_explain_variance(spark, folder, city):
    hourly_pdf = reference_frame(folder, "stop_hourly_profile")
    pivoted_pdf = hourly_pdf.pivot(
        index="stops_id", columns="hour_of_day", values=["boardings", "alightings"]
    )
    passengers = pivoted_pdf.sum(axis=1).loc[lambda total: total >= 1000]
    profiles_pdf = pivoted_pdf.loc[passengers.index].div(passengers, axis=0)
    result_pdf = (
        clustering.stop_profile_clusters(spark, folder)
        .toPandas()
        .set_index("stops_id")
        .sort_index()
    )
    assert result_pdf.passengers.to_dict() == passengers.to_dict()
    assert set(result_pdf.cluster_no) == set(range(5))

    centroids = profiles_pdf.groupby(result_pdf.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles_pdf.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result_pdf)), result_pdf.cluster_no]
    assert result_pdf.centre_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.98
    if folder == city:
        assert (assigned_distances**2).sum() <= 0.35 * (
            (profiles_pdf - profiles_pdf.mean()) ** 2
        ).to_numpy().sum()


@pytest.mark.parametrize("draws", [kmeans.DRAWS_PER_CENTRE, 2])
def test_site_centres_converge_to_weighted_centroids(spark, folder, draws, monkeypatch):
    monkeypatch.setattr(kmeans, "DRAWS_PER_CENTRE", draws)
    stops_pdf = reference_frame(folder, "stop_access").query(
        "daily_total_on > 0 and 1 <= distance_km <= 100"
    )
    result_pdf = clustering.station_site_centres(spark, folder).toPandas()
    joined_pdf = stops_pdf.merge(result_pdf, on=["stops_no", "daily_total_on"])
    sites = set(zip(joined_pdf.site_lon, joined_pdf.site_lat))
    assert len(joined_pdf) == len(stops_pdf) == len(result_pdf)
    assert len(sites) == 20 and set(joined_pdf.site_no) == set(range(20))
    for stop in joined_pdf.itertuples():
        assert stop.site_km == pytest.approx(
            min(km((stop.xcrd, stop.ycrd), s) for s in sites), abs=1e-9
        )
    cost_reduction = 0
    for site, group in joined_pdf.groupby(["site_lon", "site_lat"]):
        centroid = np.average(
            group[["xcrd", "ycrd"]], axis=0, weights=group.daily_total_on
        )
        cost_reduction += group.daily_total_on.sum() * km(site, centroid) ** 2
    assert (
        cost_reduction
        <= 0.01 * (joined_pdf.daily_total_on * joined_pdf.site_km**2).sum() + 0.001
    )


def test_kmeans_isolates_high_weight_point_and_outlier(spark):
    features = F.expr(
        "array(CASE id WHEN 7 THEN 50 WHEN 8 THEN 1e5 ELSE id % 3 * 10 + id / 1e6 END)"
    )
    model = kmeans.fit_kmeans(
        spark.range(100_000), features, F.expr("if(id = 7, 50000, 1)"), k=5
    )
    assert sorted(model.means.ravel()) == pytest.approx(
        [0.05, 10.05, 20.05, 50, 1e5], abs=1e-3
    )


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    model = kmeans.fit_kmeans(
        spark.range(99), F.array(F.col("id") % 3 / 1), F.lit(1), k=5
    )
    assert sorted(model.centres.ravel()) == [0, 1, 2]


def test_kmeans_reseeds_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_seed_centres", lambda *_: np.array([[5.0], [-1000.0]])
    )
    model = kmeans.fit_kmeans(
        spark.range(4), F.expr("array(pow(10, id))"), F.lit(1), k=2
    )
    assert sorted(model.means.ravel()) == [37, 1000]


def test_demand_forecast_reports_previous_and_actual_demand(spark, folder):
    ridership_pdf = reference_frame(folder, "ridership_upsert")
    ridership_pdf = ridership_pdf[
        ridership_pdf.use_ym.map(len).eq(6)
        & ridership_pdf.use_ym.str.match(r"\d{4}(0[1-9]|1[0-2])")
    ]
    demand = ridership_pdf.groupby(["use_ym", "stops_id"]).passengers.sum()
    previous, latest = (
        demand[month].to_dict() for month in sorted(set(ridership_pdf.use_ym))[-2:]
    )
    rows = forecasts.demand_forecast(spark, folder).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(code, n, latest.get(code)) for code, n in previous.items()],
    )
    assert all(0 <= row.predicted_demand < np.inf for row in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_demand_forecast_beats_previous_month_baseline(spark, scale):
    forecast_pdf = (
        forecasts.demand_forecast(spark, data_folder(scale)).toPandas().dropna()
    )
    error, baseline_error = (
        abs(forecast_pdf[c] - forecast_pdf.actual_demand).sum()
        for c in ("predicted_demand", "previous_demand")
    )
    assert error <= min(baseline_error, 0.15 * forecast_pdf.actual_demand.sum())


def test_demand_forecast_falls_back_to_previous_month_without_training_data(
    spark, tmp_path
):
    rows = [
        ridership_row("a", "202412", hr_1_on=40.0),
        ridership_row("b", "202412", hr_1_on=-4.0),
        ridership_row("a", "202501"),
    ]
    result_df = forecasts.demand_forecast(spark, write_tables(tmp_path, ridership=rows))
    assert_rows_equal(result_df, [("a", 40, 0, 40.0), ("b", -4, None, 0.0)])


def test_population_forecast_reports_zone_mean_and_actual_population(spark, folder):
    pdf = reference_frame(folder, "dated_readings")
    pdf = pdf[
        ["adstrd_code_se", "reading_date", "hour_of_day", "tot_lvpop_co"]
    ].dropna()
    pdf = pdf.astype({"tot_lvpop_co": float}).query("tot_lvpop_co >= 0")
    is_latest = pdf.reading_date == pdf.reading_date.max()
    actual = (
        pdf[is_latest]
        .groupby(["adstrd_code_se", "hour_of_day"])
        .tot_lvpop_co.mean()
        .to_dict()
    )
    zone_means = pdf[~is_latest].groupby("adstrd_code_se").tot_lvpop_co.mean()
    expected = [
        (z, hour, mean, actual.get((z, hour)))
        for z, mean in zone_means.items()
        for hour in range(24)
    ]
    rows = forecasts.population_forecast(spark, folder).collect()
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(0 <= row.predicted_population < np.inf for row in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_population_forecast_beats_zone_mean_baseline(spark, scale):
    forecast_pdf = (
        forecasts.population_forecast(spark, data_folder(scale)).toPandas().dropna()
    )
    actual = forecast_pdf.actual_population
    error, baseline_error = (
        abs(predicted - actual).sum()
        for predicted in (forecast_pdf.predicted_population, forecast_pdf.zone_mean)
    )
    assert error <= min(0.9 * baseline_error, 0.05 * actual.sum())


@pytest.mark.parametrize(
    "backtest, table, column, is_latest, actual",
    [
        (
            forecasts.backtest_demand,
            "ridership",
            "hr_8_on",
            "use_ym = '202512'",
            "actual_demand",
        ),
        (
            forecasts.backtest_population,
            "living_population",
            "tot_lvpop_co",
            "stdr_de_id = '20251102'",
            "actual_population",
        ),
    ],
)
def test_holdout_period_does_not_leak_into_predictions(
    spark, city, backtest, table, column, is_latest, actual
):
    df = read_table(spark, city, table)
    perturbed_df = df.withColumn(
        column, F.expr(f"if({is_latest}, {column} * 9, {column})")
    )
    before_df = backtest(df)
    after_df = backtest(perturbed_df)
    assert before_df.agg(F.sum(actual)).first() < after_df.agg(F.sum(actual)).first()
    assert_rows_equal(after_df.drop(actual), before_df.drop(actual).collect())
