"""Conversions between the grid (EPSG:2154), longitude/latitude and northern UTM zones.

All three share one datum. Both projections are conformal, so points are converted between them
via longitude and isometric latitude, in closed form and without iteration. The transverse
Mercator series are Krüger's, as given by Karney (2011), accurate to about 0.1 mm.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtrace.functions.common import sum_columns

# The GRS80 ellipsoid.
SEMI_MAJOR_M = 6_378_137.0
FLATTENING = 1 / 298.257222101

# EPSG:2154: standard parallels and origin in degrees, and the false easting and northing.
PARALLELS = (44.0, 49.0)
ORIGIN_LON, ORIGIN_LAT = 3.0, 46.5
ORIGIN_X, ORIGIN_Y = 700_000.0, 6_600_000.0

# The same definition as well-known text (WKT), for files that embed their CRS.
GRID_WKT = (
    'PROJCS["RGF93 v1 / Lambert-93",GEOGCS["RGF93 v1",DATUM["Reseau_Geodesique_Francais_1993_v1",'
    'SPHEROID["GRS 1980",6378137,298.257222101]],PRIMEM["Greenwich",0],'
    'UNIT["degree",0.0174532925199433]],PROJECTION["Lambert_Conformal_Conic_2SP"],'
    'PARAMETER["latitude_of_origin",46.5],PARAMETER["central_meridian",3],'
    'PARAMETER["standard_parallel_1",49],PARAMETER["standard_parallel_2",44],'
    'PARAMETER["false_easting",700000],PARAMETER["false_northing",6600000],'
    'UNIT["metre",1],AUTHORITY["EPSG","2154"]]'
)

# Northern UTM: base EPSG code (add the zone number), central scale factor and false easting.
UTM_EPSG_BASE = 32600
UTM_SCALE = 0.9996
UTM_EASTING_M = 500_000.0

_E = math.sqrt(FLATTENING * (2 - FLATTENING))
_N = FLATTENING / (2 - FLATTENING)


def _isometric_latitude(lat_deg: float) -> float:
    sin_lat = math.sin(math.radians(lat_deg))
    return math.atanh(sin_lat) - _E * math.atanh(_E * sin_lat)


def _parallel_radius(lat_deg: float) -> float:
    lat_rad = math.radians(lat_deg)
    return (
        SEMI_MAJOR_M * math.cos(lat_rad) / math.sqrt(1 - (_E * math.sin(lat_rad)) ** 2)
    )


_CONE_CONSTANT = math.log(
    _parallel_radius(PARALLELS[0]) / _parallel_radius(PARALLELS[1])
) / (_isometric_latitude(PARALLELS[1]) - _isometric_latitude(PARALLELS[0]))
_EQUATOR_M = (
    _parallel_radius(PARALLELS[0])
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(PARALLELS[0]))
)
_APEX_Y = ORIGIN_Y + _EQUATOR_M * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(ORIGIN_LAT)
)

_UTM_RADIUS_M = UTM_SCALE * SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_SPHERE_TO_UTM = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16,
    13 * _N**2 / 48 - 3 * _N**3 / 5,
    61 * _N**3 / 240,
)
_UTM_TO_SPHERE = (
    -_N / 2 + 2 * _N**2 / 3 - 37 * _N**3 / 96,
    -(_N**2) / 48 - _N**3 / 15,
    -17 * _N**3 / 480,
)
_SPHERE_TO_LATITUDE = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


class Position(NamedTuple):
    """A point on the ellipsoid, in radians. Example: `Position.from_grid(x, y).to_utm(epsg)`."""

    lon: Column
    isometric_lat: Column

    @classmethod
    def from_degrees(cls, lon: Column, lat: Column) -> Position:
        sin_lat = F.sin(F.radians(lat))
        return cls(F.radians(lon), F.atanh(sin_lat) - F.atanh(sin_lat * _E) * _E)

    @classmethod
    def from_grid(cls, x: Column, y: Column) -> Position:
        east, south = x - ORIGIN_X, _APEX_Y - y
        lon = F.atan2(east, south) / _CONE_CONSTANT + math.radians(ORIGIN_LON)
        return cls(lon, F.log(F.hypot(east, south) / _EQUATOR_M) / -_CONE_CONSTANT)

    @classmethod
    def from_utm(cls, easting: Column, northing: Column, epsg: Column) -> Position:
        eta, xi = _transverse_series(
            (easting - UTM_EASTING_M) / _UTM_RADIUS_M,
            northing / _UTM_RADIUS_M,
            _UTM_TO_SPHERE,
        )
        lon = _central_meridian(epsg) + F.atan2(F.sinh(eta), F.cos(xi))
        return cls(lon, F.atanh(F.sin(xi) / F.cosh(eta)))

    def to_degrees(self) -> tuple[Column, Column]:
        """Return (longitude, latitude) in degrees."""
        conformal_lat = F.atan(F.sinh(self.isometric_lat))
        terms = enumerate(_SPHERE_TO_LATITUDE, start=1)
        lat = conformal_lat + sum_columns(
            F.sin(conformal_lat * (2 * k)) * c for k, c in terms
        )
        return F.degrees(self.lon), F.degrees(lat)

    def to_grid(self) -> tuple[Column, Column]:
        """Return (x, y) in the grid CRS."""
        radius = F.exp(self.isometric_lat * -_CONE_CONSTANT) * _EQUATOR_M
        angle = (self.lon - math.radians(ORIGIN_LON)) * _CONE_CONSTANT
        return radius * F.sin(angle) + ORIGIN_X, _APEX_Y - radius * F.cos(angle)

    def to_utm(self, epsg: Column) -> tuple[Column, Column]:
        """Return (easting, northing) in the UTM zone identified by `epsg`."""
        delta_lon = self.lon - _central_meridian(epsg)
        eta, xi = _transverse_series(
            F.atanh(F.sin(delta_lon) / F.cosh(self.isometric_lat)),
            F.atan2(F.sinh(self.isometric_lat), F.cos(delta_lon)),
            _SPHERE_TO_UTM,
        )
        return eta * _UTM_RADIUS_M + UTM_EASTING_M, xi * _UTM_RADIUS_M


def _central_meridian(epsg: Column) -> Column:
    return F.radians((epsg - UTM_EPSG_BASE) * 6 - 183)


def _transverse_series(
    eta: Column, xi: Column, coefficients: tuple[float, ...]
) -> tuple[Column, Column]:
    terms = [
        (eta * (2 * k), xi * (2 * k), c) for k, c in enumerate(coefficients, start=1)
    ]
    return (
        eta + sum_columns(F.sinh(u) * F.cos(v) * c for u, v, c in terms),
        xi + sum_columns(F.cosh(u) * F.sin(v) * c for u, v, c in terms),
    )
