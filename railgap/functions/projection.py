"""Inverse transverse Mercator projection, implemented as Spark expressions.

Uses the fourth-order Krueger series (Karney, "Transverse Mercator with an accuracy of a few
nanometers", Journal of Geodesy 85, 2011), which is accurate to well under a millimetre.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Krueger series. Row j holds the coefficients of n, n^2, n^3 and n^4 in the j-th term.
CONFORMAL_TO_GRID = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
GRID_TO_CONFORMAL = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


@dataclass(frozen=True)
class TransverseMercator:
    """A projected coordinate system in metres. The ellipsoid defaults to GRS80."""

    origin_lon: float
    origin_lat: float
    false_easting: float
    false_northing: float
    scale: float = 1.0
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    @property
    def third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def metres_per_radian(self) -> float:
        n = self.third_flattening
        return self.scale * self.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    @property
    def equator_northing(self) -> float:
        n = self.third_flattening
        lat = math.radians(self.origin_lat)
        eccentricity = 2 * math.sqrt(n) / (1 + n)
        correction = eccentricity * math.atanh(eccentricity * math.sin(lat))
        conformal_lat = math.atan(math.sinh(math.asinh(math.tan(lat)) - correction))
        arc = conformal_lat + sum(
            c * math.sin(k * conformal_lat) for k, c in self.terms(CONFORMAL_TO_GRID)
        )
        return self.false_northing - arc * self.metres_per_radian

    def terms(self, series: tuple[tuple[float, ...], ...]) -> list[tuple[int, float]]:
        """Return the ``(frequency, coefficient)`` of each series term for this ellipsoid."""
        n = self.third_flattening
        return [
            (2 * j, sum(factor * n**power for power, factor in enumerate(row, 1)))
            for j, row in enumerate(series, 1)
        ]


EPSG_5181 = TransverseMercator(
    origin_lon=127.0, origin_lat=38.0, false_easting=200000.0, false_northing=500000.0
)


def reproject_points(
    df: DataFrame,
    input_cols: tuple[str, str],
    output_cols: tuple[str, str],
    crs: TransverseMercator = EPSG_5181,
) -> DataFrame:
    """Add ``(lon, lat)`` as ``output_cols``, computed from ``(easting, northing)`` in ``input_cols``."""
    easting, northing = map(F.col, input_cols)
    xi = F.col("_xi")
    eta = F.col("_eta")
    chi = F.col("_chi")
    conformal_terms = crs.terms(GRID_TO_CONFORMAL)
    geodetic_terms = crs.terms(CONFORMAL_TO_GEODETIC)
    grid_coords = {
        "_xi": (northing - crs.equator_northing) / crs.metres_per_radian,
        "_eta": (easting - crs.false_easting) / crs.metres_per_radian,
    }
    conformal_coords = {
        "_xi": xi
        - sum(c * F.sin(k * xi) * F.cosh(k * eta) for k, c in conformal_terms),
        "_eta": eta
        - sum(c * F.cos(k * xi) * F.sinh(k * eta) for k, c in conformal_terms),
    }
    geodetic_coords = {
        output_cols[0]: crs.origin_lon + F.degrees(F.atan2(F.sinh(eta), F.cos(xi))),
        output_cols[1]: F.degrees(
            chi + sum(c * F.sin(k * chi) for k, c in geodetic_terms)
        ),
    }
    return (
        df.withColumns(grid_coords)
        .withColumns(conformal_coords)
        .withColumn("_chi", F.asin(F.sin(xi) / F.cosh(eta)))
        .withColumns(geodetic_coords)
        .drop("_xi", "_eta", "_chi")
    )
