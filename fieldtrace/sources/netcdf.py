"""Write the cube as dense rasters (time, y, x) in classic NetCDF, following the CF conventions.

Each zone is split into square tiles, one file per tile, so task memory is independent of zone
size. Every tile is written for a zone that has any data, so its raster has no gaps.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions import projection
from fieldtrace.functions.common import explode_range
from fieldtrace.functions.grid import CELL_M
from fieldtrace.functions.periods import period_no
from fieldtrace.operators.composites import zones_with_data
from fieldtrace.operators.zones import GRID_BOX, with_image_position, zone_grids
from fieldtrace.session import repartition_by_keys
from fieldtrace.settings import Season
from fieldtrace.sources.files import create_file

TILE_CELLS = 256
MANIFEST_SCHEMA = (
    "zone_id bigint, tile_col int, tile_row int, west_m bigint, north_m bigint, "
    "n_cols int, n_rows int, n_periods int, n_values bigint, file_name string"
)

GRID_MAPPING = {
    "grid_mapping_name": "lambert_conformal_conic",
    "standard_parallel": projection.PARALLELS,
    "longitude_of_central_meridian": projection.ORIGIN_LON,
    "latitude_of_projection_origin": projection.ORIGIN_LAT,
    "false_easting": projection.ORIGIN_X,
    "false_northing": projection.ORIGIN_Y,
    "semi_major_axis": projection.SEMI_MAJOR_M,
    "inverse_flattening": 1 / projection.FLATTENING,
    "crs_wkt": projection.GRID_WKT,
}
NDVI_ATTRIBUTES = {"_FillValue": np.float32("nan"), "grid_mapping": "crs", "units": "1"}

# NetCDF tags for the three header lists, and type codes for char, int, float and double.
DIMENSIONS, VARIABLES, ATTRIBUTES = 10, 11, 12
TYPE_CODES = {"|S1": 2, ">i4": 4, ">f4": 5, ">f8": 6}


class Variable(NamedTuple):
    name: str
    dimensions: tuple[str, ...]
    values: np.ndarray
    attributes: dict


def write_cube(
    cube: DataFrame,
    zones: DataFrame,
    folder: str,
    season: Season,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return a lazy manifest with one row per file. Evaluating it writes the files to `folder`."""
    day_offsets = np.array(
        [(day - season.start).days for day in season.period_starts], np.int32
    )
    time_units = f"days since {season.start}"

    def write_tile(key: tuple, cells_pdf: pd.DataFrame) -> pd.DataFrame:
        zone_id, tile_col, tile_row, west, north, n_cols, n_rows = key
        cells_pdf = cells_pdf[cells_pdf.ndvi.notna()]
        ndvi = np.full((len(day_offsets), n_rows, n_cols), np.nan, np.float32)
        ndvi[cells_pdf.period_no, cells_pdf.row, cells_pdf.column] = cells_pdf.ndvi
        x = west + (np.arange(n_cols) + 0.5) * CELL_M
        y = north - (np.arange(n_rows) + 0.5) * CELL_M
        variables = [
            Variable(
                "time",
                ("time",),
                day_offsets,
                {"standard_name": "time", "units": time_units},
            ),
            Variable(
                "y",
                ("y",),
                y,
                {"standard_name": "projection_y_coordinate", "units": "m"},
            ),
            Variable(
                "x",
                ("x",),
                x,
                {"standard_name": "projection_x_coordinate", "units": "m"},
            ),
            Variable("crs", (), np.zeros(1, np.int32), GRID_MAPPING),
            Variable("ndvi", ("time", "y", "x"), ndvi, NDVI_ATTRIBUTES),
        ]
        file_name = f"zone-{zone_id}-col-{tile_col}-row-{tile_row}.nc"
        with create_file(f"{folder}/{file_name}") as stream:
            stream.write(_encode_file(variables))
        return pd.DataFrame([(*key, len(day_offsets), len(cells_pdf), file_name)])

    xmin, ymin, xmax, ymax = GRID_BOX.columns()
    column = F.col("image_col")
    row = F.col("image_row")
    west = xmin + (column - column % tile_cells) * CELL_M
    north = ymax - (row - row % tile_cells) * CELL_M
    tile_keys = {
        "tile_col": (column / tile_cells).cast("int"),
        "tile_row": (row / tile_cells).cast("int"),
        "west_m": west,
        "north_m": north,
        "n_cols": F.least((xmax - west) / CELL_M, F.lit(tile_cells)).cast("int"),
        "n_rows": F.least((north - ymin) / CELL_M, F.lit(tile_cells)).cast("int"),
    }
    # Add a null placeholder cell at each tile's corner so that empty tiles are also written.
    n_cols, n_rows = (
        (side / CELL_M).cast("int") for side in (xmax - xmin, ymax - ymin)
    )
    placeholders_df = (
        zone_grids(zones_with_data(cube, zones))
        .withColumn("image_col", explode_range(F.lit(0), n_cols - 1, tile_cells))
        .withColumn("image_row", explode_range(F.lit(0), n_rows - 1, tile_cells))
        .withColumn("period_start", F.lit(season.start))
    )
    positioned_df = with_image_position(cube, zones).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    cells_df = positioned_df.select(
        "zone_id",
        *(expr.alias(name) for name, expr in tile_keys.items()),
        period_no(F.col("period_start"), season).alias("period_no"),
        (row % tile_cells).alias("row"),
        (column % tile_cells).alias("column"),
        "ndvi",
    )
    return (
        repartition_by_keys(cells_df, "zone_id", *tile_keys)
        .groupBy("zone_id", *tile_keys)
        .applyInPandas(write_tile, MANIFEST_SCHEMA)
    )


def _encode_file(variables: list[Variable]) -> bytes:
    """Encode a complete NetCDF file, inferring its dimensions from the coordinate variables."""
    dim_sizes = {v.name: len(v.values) for v in variables if v.dimensions == (v.name,)}
    arrays = [_to_big_endian(variable.values) for variable in variables]

    def encode_header(data_offset: int) -> bytes:
        entries = []
        for variable, array in zip(variables, arrays):
            dimension_ids = [
                list(dim_sizes).index(name) for name in variable.dimensions
            ]
            entries.append(
                _encode_name(variable.name)
                + _encode_ints(len(dimension_ids), *dimension_ids)
                + _encode_attributes(variable.attributes)
                + _encode_ints(TYPE_CODES[array.dtype.str], array.nbytes, data_offset)
            )
            data_offset += array.nbytes
        return (
            b"CDF\x01"
            + _encode_ints(0)
            + _encode_list(
                DIMENSIONS,
                [
                    _encode_name(name) + _encode_ints(size)
                    for name, size in dim_sizes.items()
                ],
            )
            + _encode_attributes({"Conventions": "CF-1.8"})
            + _encode_list(VARIABLES, entries)
        )

    return encode_header(len(encode_header(0))) + b"".join(
        array.tobytes() for array in arrays
    )


def _to_big_endian(value) -> np.ndarray:
    array = (
        np.frombuffer(value.encode(), "S1")
        if isinstance(value, str)
        else np.atleast_1d(value)
    )
    return array.astype(array.dtype.newbyteorder(">"))


def _encode_ints(*values: int) -> bytes:
    return struct.pack(f">{len(values)}i", *values)


def _encode_array(array: np.ndarray) -> bytes:
    return _encode_ints(array.size) + array.tobytes() + bytes(-array.nbytes % 4)


def _encode_name(name: str) -> bytes:
    return _encode_array(_to_big_endian(name))


def _encode_list(tag: int, entries: list[bytes]) -> bytes:
    return _encode_ints(tag, len(entries)) + b"".join(entries)


def _encode_attributes(attributes: dict) -> bytes:
    arrays = {name: _to_big_endian(value) for name, value in attributes.items()}
    return _encode_list(
        ATTRIBUTES,
        [
            _encode_name(name)
            + _encode_ints(TYPE_CODES[a.dtype.str])
            + _encode_array(a)
            for name, a in arrays.items()
        ],
    )
