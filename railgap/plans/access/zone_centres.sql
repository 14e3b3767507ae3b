-- The centres of all located zones, converted from EPSG:5181 to degrees by Krüger's series.
WITH on_grid AS (
    SELECT adstrd_cd,
           1 / (2 * 298.257222101e0 - 1) AS n,
           (ydnts_value - 500000 + 4207498.019043443e0) / 6367449.145771048e0 AS u,
           (xcnts_value - 200000) / 6367449.145771048e0 AS v,
           [n / 2 - 2 * n^2 / 3 + 37 * n^3 / 96 - n^4 / 360,
            n^2 / 48 + n^3 / 15 - 437 * n^4 / 1440,
            17 * n^3 / 480 - 37 * n^4 / 840,
            4397 * n^4 / 161280] AS beta,
           [2 * n - 2 * n^2 / 3 - 2 * n^3 + 116 * n^4 / 45,
            7 * n^2 / 3 - 8 * n^3 / 5 - 227 * n^4 / 45,
            56 * n^3 / 15 - 136 * n^4 / 35,
            4279 * n^4 / 630] AS delta
    FROM zone_areas
    WHERE isfinite(xcnts_value) AND isfinite(ydnts_value)
), on_sphere AS (
    SELECT adstrd_cd, delta,
           u - list_sum([beta[j] * sin(2 * j * u) * cosh(2 * j * v) FOR j IN [1, 2, 3, 4]]) AS xi,
           v - list_sum([beta[j] * cos(2 * j * u) * sinh(2 * j * v) FOR j IN [1, 2, 3, 4]]) AS eta,
           asin(sin(xi) / cosh(eta)) AS chi
    FROM on_grid
)
SELECT adstrd_cd,
       127 + degrees(atan2(sinh(eta), cos(xi))) AS dong_lon,
       degrees(chi + list_sum([delta[j] * sin(2 * j * chi) FOR j IN [1, 2, 3, 4]])) AS dong_lat
FROM on_sphere
