"""Write map layers as newline-delimited GeoJSON for map viewers and tile builders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions import outlines
from fieldtrace.functions.projection import Position

# Roughly centimetre precision.
DEGREE_DECIMALS = 7


def write_features(rows: DataFrame, path: str) -> None:
    """Write `rows` as features to a new directory, with non-geometry columns as properties.

    Multipart parcels become MultiPolygons. Parcels with malformed geometry are still written,
    with a null geometry.
    """

    def build_geometry(geometry_type: str, coordinates: Column) -> Column:
        geometry_struct = F.struct(
            F.lit(geometry_type).alias("type"), coordinates.alias("coordinates")
        )
        return F.to_variant_object(geometry_struct)

    rings = F.col("rings")
    geometry_cols = outlines.geometry_columns(rows)
    polygon = build_geometry("Polygon", _to_geojson_coordinates(rings))
    multipolygon = build_geometry(
        "MultiPolygon", F.transform(outlines.parts(rows), _to_geojson_coordinates)
    )
    geometry = F.when(F.size(outlines.part_starts(rows)) > 1, multipolygon).otherwise(
        polygon
    )
    features = rows.select(
        F.lit("Feature").alias("type"),
        F.when(outlines.is_well_formed(rings), geometry).alias("geometry"),
        F.struct(*(name for name in rows.columns if name not in geometry_cols)).alias(
            "properties"
        ),
    )
    features.write.json(path, ignoreNullFields=False)


def _to_geojson_coordinates(rings: Column) -> Column:
    """Convert rings to lon/lat with RFC 7946 winding: exterior anticlockwise, holes clockwise."""

    def to_lon_lat(point: Column) -> Column:
        lon_lat = Position.from_grid(point.x, point.y).to_degrees()
        return F.array(*(F.round(degrees, DEGREE_DECIMALS) for degrees in lon_lat))

    def convert_ring(ring: Column, ring_index: Column) -> Column:
        has_correct_winding = (outlines.signed_area(ring) > 0) == (ring_index == 0)
        return F.transform(
            F.when(has_correct_winding, ring).otherwise(F.reverse(ring)), to_lon_lat
        )

    return F.transform(rings, convert_ring)
