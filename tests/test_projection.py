import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldtrace.functions.projection import Position
from fieldtrace.session import create_local_dataframe
from tests import geodesy

POINTS = [
    (618120.0, 6778307.0, 32631),
    (700000.0, 6600000.0, 32631),
    (150000.0, 6850000.0, 32630),
    (420000.0, 6200000.0, 32630),
    (1050000.0, 6840000.0, 32632),
    (1210000.0, 6060000.0, 32632),
    (650000.0, 7110000.0, 32631),
]


def convert_points(spark, convert) -> np.ndarray:
    points_df = create_local_dataframe(spark, POINTS, "x double, y double, epsg int")
    position = Position.from_grid(F.col("x"), F.col("y"))
    return np.array(points_df.select(*convert(position, F.col("epsg"))).collect())


def test_to_degrees_matches_known_points(spark):
    actual = convert_points(spark, lambda position, _: position.to_degrees())
    assert actual[0] == pytest.approx([1.900001, 48.100004], abs=1e-6)
    assert actual[1] == pytest.approx([3.0, 46.5], abs=1e-10)
    expected = [geodesy.grid_to_degrees(x, y) for x, y, _ in POINTS]
    np.testing.assert_allclose(actual, expected, atol=1e-9, rtol=0)


def test_to_utm_matches_reference_implementation(spark):
    actual = convert_points(spark, Position.to_utm)
    np.testing.assert_allclose(
        actual, [geodesy.grid_to_utm(*p) for p in POINTS], atol=2e-3, rtol=0
    )


@pytest.mark.parametrize(
    "there_and_back",
    [
        lambda position, _: Position.from_degrees(*position.to_degrees()).to_grid(),
        lambda position, epsg: Position.from_utm(
            *position.to_utm(epsg), epsg
        ).to_grid(),
    ],
    ids=["degrees", "utm"],
)
def test_round_trip_preserves_coordinates(spark, there_and_back):
    actual = convert_points(spark, there_and_back)
    np.testing.assert_allclose(
        actual, [point[:2] for point in POINTS], atol=1e-4, rtol=0
    )
