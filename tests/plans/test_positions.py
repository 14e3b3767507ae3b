from railgap.plans.quality.positions import zone_assignment_drift
from tests.support import assert_rows_equal, reference_rows, km


def test_zone_drift_matches_brute_force(spark, folder):
    centres = {
        zone["adstrd_cd"]: (zone["dong_lon"], zone["dong_lat"])
        for zone in reference_rows(folder, "zone_centres")
    }
    expected = []
    for stop in reference_rows(folder, "stop_access"):
        coords, assigned = (stop["xcrd"], stop["ycrd"]), stop["adstrd_cd"]
        distance, nearest = min(
            (km(coords, centre), code) for code, centre in centres.items()
        )
        expected.append(
            (
                stop["stops_no"],
                assigned,
                km(coords, centres[assigned]),
                nearest,
                distance,
                nearest != assigned,
            )
        )
    result_df = zone_assignment_drift(spark, folder)
    assert result_df.columns == [
        "stops_no",
        "adstrd_cd",
        "zone_km",
        "nearest_cd",
        "nearest_km",
        "is_displaced",
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(result_df, expected)
