"""Tests that approximate results stay within their stated error bounds."""

import bisect
import re
from collections import Counter, defaultdict

import pytest

from railgap.plans.access.inputs import load_access
from railgap.plans.estimates import screening
from tests.support import assert_rows_equal, reference_rows, km


def test_approx_population_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in reference_rows(folder, "dated_readings"):
        if row["hour_of_day"] is not None and row["tot_lvpop_co"] is not None:
            for key in (row["tmzon_pd_se"], "all"):
                bisect.insort(groups[key], row["tot_lvpop_co"])
    estimates = screening.approx_population_quantiles(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in estimates],
        [(key, len(values)) for key, values in groups.items()],
    )
    for row in estimates:
        for name, quantile in screening.QUANTILES.items():
            ranks = [
                n
                for n, value in enumerate(groups[row.hour_key], 1)
                if value == row[name]
            ]
            assert (
                min(abs(n - quantile * row.readings) for n in ranks)
                <= 0.002 * row.readings + 1
            )


def test_approx_distinct_counts(spark, folder):
    groups = defaultdict(list)
    for row in reference_rows(folder, "row_total"):
        if re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", row["use_ym"] or ""):
            for key in (row["use_ym"], "all"):
                groups[key].append((row["stops_id"], row["rte_no"]))
    estimates = screening.approx_distinct_coverage(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in estimates],
        [(key, len(pairs)) for key, pairs in groups.items()],
    )
    for row in estimates:
        pairs = groups[row.month_key]
        stop_count, route_count = (len(set(codes) - {None}) for codes in zip(*pairs))
        expected = (
            stop_count,
            route_count,
            len({pair for pair in pairs if None not in pair}),
        )
        assert row[2:] == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "'202501' AS use_ym", "string(id) AS stops_id", "string(id % 900) AS rte_no"
    )
    variants = (df, df.sortWithinPartitions("rte_no"), df.union(df).repartition(7))
    estimates = {
        row[2:]
        for variant_df in variants
        for row in screening.estimate_monthly_coverage(variant_df).collect()
    }
    assert len(estimates) == 1 and estimates.pop() == pytest.approx(
        (30_000, 900, 30_000), rel=0.05
    )


def test_approx_busiest_stops(spark, folder):
    exact_counts = Counter()
    for row in reference_rows(folder, "ridership_totals"):
        exact_counts[row["stops_id"]] += sum(
            max(count or 0, 0) for count in row["counts"]
        )
    del exact_counts[None]
    total = exact_counts.total()
    estimates = dict(screening.approx_busiest_stops(spark, folder).collect())
    assert {
        code for code, passengers in exact_counts.items() if passengers >= 0.001 * total
    } <= estimates.keys()
    for code, passengers in estimates.items():
        assert (
            exact_counts[code] >= 0.0005 * total >= abs(exact_counts[code] - passengers)
        )


def test_approx_station_distance(spark, folder):
    stations = {
        row["bldn_id"]: (row["lot"], row["lat"])
        for row in reference_rows(folder, "located_stations")
    }
    exact_km = {
        (row["stops_no"], row["xcrd"], row["ycrd"]): row["station_km"]
        for row in reference_rows(folder, "nearest_station_distance")
    }
    estimates = screening.approx_station_distance(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact_km)
    for row in estimates:
        assert (
            row.station_km
            == km(row[1:3], stations[row.bldn_id])
            <= 1.1 * exact_km[row[:3]] + 1e-9
        )


def test_stratified_sample_is_deterministic_and_representative(spark, folder):
    demands_by_band = defaultdict(list)
    for row in reference_rows(folder, "stop_access"):
        if row["daily_total_on"] is not None:
            demands_by_band[min(250 * (row["distance_km"] // 0.25), 3000)].append(
                row["daily_total_on"]
            )
    sample = screening.scatter_sample(spark, folder).collect()
    for band, demands in demands_by_band.items():
        band_sample = [row for row in sample if row.band_m == band]
        assert (
            len({row.stops_no for row in band_sample})
            == len(band_sample)
            == min(len(demands), 50)
        )
        assert {row.sample_weight for row in band_sample} == {
            len(demands) / len(band_sample)
        }
        for threshold in demands:
            sample_cdf = sum(
                row.daily_total_on <= threshold for row in band_sample
            ) / len(band_sample)
            assert (
                abs(
                    sample_cdf
                    - sum(demand <= threshold for demand in demands) / len(demands)
                )
                <= 0.35
            )
    assert_rows_equal(
        screening.sample_by_distance_band(load_access(spark, folder).repartition(5)),
        sample,
    )
