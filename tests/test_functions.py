import datetime
import math

import pytest
from pyspark.sql import functions as F

from railgap.functions import literal_table
from railgap.functions.counts import row_total
from railgap.functions.geo import chord_to_arc_km, planar_distance_km
from railgap.functions.numbers import correlation, is_finite, parse_number, shared_value
from railgap.functions.periods import (
    day_keys,
    month_keys,
    month_number,
    parse_day,
    parse_hour,
)
from railgap.functions.projection import TransverseMercator, reproject_points


def apply(spark, column_func, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(column_func("v")).collect()]


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid = {"1.5": 1.5, " -2. ": -2.0, "+.5": 0.5, "1e3": 1000.0, "007": 7.0}
    invalid = [
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "1\n",
        "\t1",
        ".",
        "e3",
        "",
        "٣",
        None,
    ]
    assert apply(spark, parse_number, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_is_finite_never_returns_null(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert apply(spark, is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_parse_day_returns_null_for_invalid_dates(spark):
    keys = [
        "20240229",
        "20250229",
        "2025-01-01",
        "2025011",
        "20250101\n",
        " 20250101",
        None,
    ]
    assert apply(spark, parse_day, keys) == [datetime.date(2024, 2, 29)] + [None] * 6


def test_parse_hour_requires_valid_two_digit_hour(spark):
    assert (
        apply(spark, parse_hour, ["00", "23", "24", "7", "-1", None])
        == [0, 23] + [None] * 4
    )


def test_month_numbers_are_consecutive_across_year_boundary(spark):
    december, january, *malformed = apply(
        spark, month_number, ["202412", "202501", "202513", "202500"]
    )
    assert january - december == 1 and malformed == [None, None]


def test_period_keys(spark):
    assert [row.period_key for row in month_keys(spark, 2025).collect()][::11] == [
        "202501",
        "202512",
    ]
    days = day_keys(spark, datetime.date(2024, 2, 28), 3).collect()
    assert [row.period_key for row in days] == ["20240228", "20240229", "20240301"]


def test_row_total_propagates_nulls_unless_treated_as_zero(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 9), (5.0, None, 9)], "hr_a double, hr_b double, other int"
    )
    assert df.agg(F.sum(row_total(df)), F.sum(row_total(df, nulls="zero"))).first() == (
        3,
        8,
    )
    with pytest.raises(ValueError, match="no column starts with"):
        row_total(df.select("other"))


def test_reprojection_matches_published_coordinates(spark):
    reference_points = [
        (200000.0, 500000.0, 127.0, 38.0),
        (197736.0, 451636.0, 126.97437453532754, 37.564255512847375),
        (197186.0, 457344.0, 126.96812734517589, 37.61568263364914),
        (197503.0, 446189.0, 126.97175580411621, 37.51517744414727),
        (203587.0, 451987.0, 127.0406017762261, 37.56741380833115),
    ]
    points_df = spark.createDataFrame(
        reference_points, "x double, y double, want_lon double, want_lat double"
    )
    for row in reproject_points(points_df, ("x", "y"), ("lon", "lat")).collect():
        assert (row.lon, row.lat) == pytest.approx(
            (row.want_lon, row.want_lat), abs=1e-9, rel=0
        )


def test_reprojection_supports_custom_projection(spark):
    # On the central meridian, the northing at 45 degrees N is the arc length from the equator times the scale factor.
    utm_31 = TransverseMercator(3.0, 0.0, 500000.0, 0.0, scale=0.9996)
    point_df = spark.createDataFrame(
        [(500000.0, 4984944.378 * 0.9996)], "x double, y double"
    )
    row = reproject_points(point_df, ("x", "y"), ("lon", "lat"), utm_31).first()
    assert (row.lon, row.lat) == pytest.approx((3.0, 45.0), abs=1e-8, rel=0)


def test_planar_and_arc_distances(spark):
    origin = (F.lit(0.0), F.lit(0.0))
    destination = (F.lit(3 / 88), F.lit(4 / 111))
    row = (
        spark.range(1)
        .select(
            planar_distance_km(origin, destination), chord_to_arc_km(F.lit(2.0000001))
        )
        .first()
    )
    assert tuple(row) == pytest.approx((5.0, math.pi * 6371.0088))


def test_aggregates_handle_constant_columns_and_nulls(spark):
    df = spark.createDataFrame(
        [(0.1, 1, 7), (0.1, 2, None), (0.1, 4, 7)], "x double, y int, z int"
    )
    summary = df.agg(correlation("x", "y"), *map(shared_value, "xyz")).first()
    assert summary == (None, 0.1, None, None)


def test_literal_table_preserves_precision_and_special_characters(spark):
    rows = [(0.1 + 0.2, 2**62, 'a"\n강'), (-math.inf, -1, None)]
    assert (
        literal_table(
            spark, rows, {"a": "double", "b": "long", "c": "string"}
        ).collect()
        == rows
    )
