"""Point parsing and map projection as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from citymesh.constants import LCC_FEET
from citymesh.functions.numeric import WS_CLASS, text_to_double

# WKT point text: POINT, optional white space, "(", two tokens of the
# characters -0123456789. separated by white space, ")".  Case-sensitive
# and unanchored, so MULTIPOINT (...) also yields its first position.
POINT_PATTERN = rf"POINT{WS_CLASS}*\(([-0-9.]+){WS_CLASS}+([-0-9.]+)\)"


def point_lon_lat(c: Column) -> tuple[Column, Column]:
    """(longitude, latitude) of WKT point text; null when absent or not numbers."""
    lon = text_to_double(F.regexp_extract(c, POINT_PATTERN, 1))
    lat = text_to_double(F.regexp_extract(c, POINT_PATTERN, 2))
    return lon, lat


class LambertConformalConic:
    """Ellipsoidal Lambert conformal conic with two standard parallels.

    Formulas follow Snyder, Map Projections: A Working Manual (1987).  The
    constants are computed once on the driver; ``project`` returns column
    expressions, so the projection runs inside whole-stage codegen.
    Output units are metres divided by ``unit_m`` (feet for the zone layer).
    """

    def __init__(self, a, inv_f, lat1, lat2, lat0, lon0, false_easting, false_northing, unit_m):
        f = 1.0 / inv_f
        self.e2 = 2 * f - f * f
        self.e = math.sqrt(self.e2)
        self.a = a
        self.lon0 = math.radians(lon0)
        self.fe = false_easting
        self.fn = false_northing
        self.unit = unit_m
        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        self.n = math.log(m1 / m2) / math.log(t1 / t2)
        self.F = m1 / (self.n * t1**self.n)
        self.rho0 = self.a * self.F * t0**self.n

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - self.e * s) / (1 + self.e * s)) ** (self.e / 2)

    def project_scalar(self, lat: float, lon: float) -> tuple[float, float]:
        """The same projection for one point, in plain Python."""
        phi = math.radians(lat)
        rho = self.a * self.F * self._t(phi) ** self.n
        theta = self.n * (math.radians(lon) - self.lon0)
        return (
            self.fe + rho * math.sin(theta) / self.unit,
            self.fn + (self.rho0 - rho * math.cos(theta)) / self.unit,
        )

    def project(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        """(x, y) columns of latitude and longitude columns in degrees."""
        phi = F.radians(lat)
        s = F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - F.lit(self.e) * s) / (1 + F.lit(self.e) * s), self.e / 2)
        rho = F.lit(self.a * self.F) * F.pow(t, self.n)
        theta = F.lit(self.n) * (F.radians(lon) - F.lit(self.lon0))
        x = F.lit(self.fe) + rho * F.sin(theta) / F.lit(self.unit)
        y = F.lit(self.fn) + (F.lit(self.rho0) - rho * F.cos(theta)) / F.lit(self.unit)
        return x, y


def zone_layer_projection() -> LambertConformalConic:
    """The projection of the taxi zone layer (feet)."""
    return LambertConformalConic(**LCC_FEET)
