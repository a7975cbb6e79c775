"""Reference map projections from Snyder (1987), independent of the library's series expansions."""

import numpy as np

A, E2 = 6378137.0, 0.00669438002290
CONE = 0.7256077650532670
RADIUS = 11754255.426096
APEX_Y = 12655612.049876


def grid_to_degrees(x, y):
    east = x - 700000.0
    south = APEX_Y - y
    e = np.sqrt(E2)
    t = (np.hypot(east, south) / RADIUS) ** (1 / CONE)
    lat = np.pi / 4
    for _ in range(10):
        ellipsoid_factor = ((1 - e * np.sin(lat)) / (1 + e * np.sin(lat))) ** (e / 2)
        lat = np.pi / 2 - 2 * np.arctan(t * ellipsoid_factor)
    return 3 + np.degrees(np.arctan2(east, south) / CONE), np.degrees(lat)


def grid_to_utm(x, y, epsg):
    lon, lat = np.radians(grid_to_degrees(x, y))
    ep2 = E2 / (1 - E2)
    n = A / np.sqrt(1 - E2 * np.sin(lat) ** 2)
    t = np.tan(lat) ** 2
    c = ep2 * np.cos(lat) ** 2
    a = (lon - np.radians((epsg - 32600) * 6 - 183)) * np.cos(lat)
    meridian_arc = A * (
        (1 - E2 / 4 - 3 * E2**2 / 64 - 5 * E2**3 / 256) * lat
        - (3 * E2 / 8 + 3 * E2**2 / 32 + 45 * E2**3 / 1024) * np.sin(2 * lat)
        + (15 * E2**2 / 256 + 45 * E2**3 / 1024) * np.sin(4 * lat)
        - 35 * E2**3 / 3072 * np.sin(6 * lat)
    )
    x_series = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t**2 + 72 * c - 58 * ep2) * a**5 / 120
    )
    y_series = a**2 / 2 + (5 - t + 9 * c + 4 * c**2) * a**4 / 24
    y_series += (61 - 58 * t + t**2 + 600 * c - 330 * ep2) * a**6 / 720
    return 500000 + 0.9996 * n * x_series, 0.9996 * (
        meridian_arc + n * np.tan(lat) * y_series
    )


def utm_to_grid(easting, northing, epsg):
    """Invert `grid_to_utm` by fixed-point iteration."""
    x, y = 700000.0, 6600000.0
    for _ in range(20):
        projected = grid_to_utm(x, y, epsg)
        x = x + easting - projected[0]
        y = y + northing - projected[1]
    return x, y
