"""Read windows from scenes whose three bands are stored as separate GeoTIFF files.

A first pass reads only the headers. Spark then splits each requested window into chips and
distributes them across the cluster, and each task fetches only the tiles that its chips intersect.
The output has the schema of the `native_chips` table, ready for regridding.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtrace.functions.common import explode_range
from fieldtrace.operators.box_join import Box
from fieldtrace.operators.catalog import BAND_PATHS
from fieldtrace.operators.pixels import BANDS
from fieldtrace.operators.regrid import CLASS_PIXEL_RATIO, PIXEL_M
from fieldtrace.session import repartition_by_keys
from fieldtrace.sources.files import open_file, with_inspection_results

BAND_PIXEL_M = (PIXEL_M, PIXEL_M, PIXEL_M * CLASS_PIXEL_RATIO)
WINDOW = Box("window_west", "window_south", "window_east", "window_north")
EXTENT = Box("file_west", "file_south", "file_east", "file_north")

CHIP_PIXELS = 512
PIXELS_PER_BATCH = 2**20
# Approximate number of decoded pixels cached per open file, since adjacent windows share tiles.
KEPT_PIXELS = 2**22

# TIFF and GeoTIFF tag IDs, and the GeoKey ID of the projected CRS.
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
STRIP_OFFSETS = 273
SAMPLES = 277
STRIP_ROWS = 278
STRIP_SIZES = 279
PREDICTOR = 317
TILE_WIDTH = 322
TILE_HEIGHT = 323
TILE_OFFSETS = 324
TILE_SIZES = 325
SAMPLE_FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINT = 33922
GEO_KEYS = 34735
PROJECTED_CRS_KEY = 3072

# Numeric TIFF field types and tag values supported by this reader. Missing tags default to 1.
FIELD_TYPES = {3: "u2", 4: "u4", 12: "f8"}
SUPPORTED_TAG_VALUES = {
    BITS: (8, 16),
    SAMPLES: (1,),
    SAMPLE_FORMAT: (1,),
    COMPRESSION: (1, 8, 32946),
    PREDICTOR: (1, 2),
}


def inspect_rasters(rasters: DataFrame) -> DataFrame:
    """Add `epsg` and `EXTENT` from the `BAND_PATHS` file headers, or an error in `problem`.

    Missing or corrupt files are reported per scene, while storage errors fail the task.
    """

    def inspect_headers(row: dict) -> dict:
        try:
            with ExitStack() as stack:
                red_band, *_ = _open_bands(stack, itemgetter(*BAND_PATHS)(row))
        except FileNotFoundError:
            return {"problem": "a band file is missing"}
        except (ValueError, LookupError, struct.error) as error:
            return {"problem": f"a band file is unreadable: {error}"}
        return dict(zip(("epsg", *EXTENT), red_band.ground))

    result_schema = ", ".join(
        [*(f"{name} int" for name in ("epsg", *EXTENT)), "problem string"]
    )
    return with_inspection_results(
        repartition_by_keys(rasters, BAND_PATHS[0]), inspect_headers, result_schema
    )


def read_chips(
    rasters: DataFrame, chip_pixels: int = CHIP_PIXELS, trim: bool = False
) -> DataFrame:
    """Read chips of at most `chip_pixels` per side from the files in the `BAND_PATHS` columns.

    Optional `WINDOW` columns, in metres in the file's CRS, limit the area read and are snapped
    outward to whole scene classification (SCL) pixels. Other columns are passed through. `trim`
    crops each chip to the bounding box of its data and drops empty chips. An invalid scene fails
    the job; to skip it instead, pass only the `inspect_rasters` rows whose `problem` is null.
    """
    if chip_pixels % CLASS_PIXEL_RATIO:
        raise ValueError(
            "a chip holds whole scene-class pixels, so its side must be even"
        )
    reader_cols = (*BAND_PATHS, *WINDOW, "epsg", *EXTENT, "problem")
    passthrough_cols = [name for name in rasters.columns if name not in reader_cols]
    window_defaults = {
        name: F.lit(None).cast("int") for name in WINDOW if name not in rasters.columns
    }
    inspected_df = rasters if "problem" in rasters.columns else inspect_rasters(rasters)
    required_extent = {
        name: F.coalesce(name, F.raise_error(F.col("problem"))) for name in EXTENT
    }
    bounds_df = inspected_df.withColumns(window_defaults | required_extent)

    def to_pixels(metres: Column, round_fn) -> Column:
        return (round_fn(metres / BAND_PIXEL_M[-1]) * CLASS_PIXEL_RATIO).cast("int")

    file_west, _, _, file_north = EXTENT.columns()
    west, south, east, north = WINDOW.shared_with(EXTENT)
    left = to_pixels(west - file_west, F.floor)
    right = to_pixels(east - file_west, F.ceil)
    top = to_pixels(file_north - north, F.floor)
    bottom = to_pixels(file_north - south, F.ceil)
    # Start chips at multiples of the chip size to align them with the file's tile boundaries.
    chip_left = F.greatest(left, "column")
    chip_top = F.greatest(top, "row")
    chip_specs_df = (
        bounds_df.filter((left < right) & (top < bottom))
        .withColumn(
            "column", explode_range(left - left % chip_pixels, right - 1, chip_pixels)
        )
        .withColumn(
            "row", explode_range(top - top % chip_pixels, bottom - 1, chip_pixels)
        )
        .select(
            *passthrough_cols,
            *BAND_PATHS,
            "epsg",
            (file_west + chip_left * PIXEL_M).alias("west_m"),
            (file_north - chip_top * PIXEL_M).alias("north_m"),
            (F.least(right, F.col("column") + chip_pixels) - chip_left).alias("n_cols"),
            (F.least(bottom, F.col("row") + chip_pixels) - chip_top).alias("n_rows"),
        )
    )
    chip_id = F.xxhash64(*BAND_PATHS, "west_m", "north_m", "n_cols", "n_rows").alias(
        "chip_id"
    )
    row_bucket = F.floor(F.col("north_m") / (chip_pixels * PIXEL_M))
    chip_specs_df = repartition_by_keys(
        chip_specs_df.select(chip_id, "*"), BAND_PATHS[0], row_bucket
    )
    chips_df = chip_specs_df.sortWithinPartitions(
        *BAND_PATHS, "north_m", "west_m"
    ).mapInArrow(
        partial(_read_band_batches, trim=trim),
        _extend_schema(chip_specs_df, BANDS, "array<int>"),
    )
    return chips_df.drop(*BAND_PATHS)


class Raster:
    """Reader for a north-up GeoTIFF's first image: one unsigned band, uncompressed or Deflate."""

    def __init__(self, source: pa.NativeFile, path: str):
        self.source, self.path = source, path
        self.order = {b"II*\0": "<", b"MM\0*": ">"}.get(self._read(4, 0))
        if self.order is None:
            raise ValueError(f"{path} is no classic TIFF file")
        self.tags = self._read_tags()
        if not {PIXEL_SCALE, TIE_POINT, GEO_KEYS} <= self.tags.keys():
            raise ValueError(f"{path} does not say where it lies")
        for tag, allowed in SUPPORTED_TAG_VALUES.items():
            if self._value(tag) not in allowed:
                raise ValueError(
                    f"{path}: value {self._value(tag)} of tag {tag} is not supported"
                )

        self.n_cols, self.n_rows = self._value(WIDTH), self._value(HEIGHT)
        self.pixel_m = self._value(PIXEL_SCALE)
        column, row, _, x, y, _ = self.tags[TIE_POINT][:6]
        self.west, self.north = round(x - column * self.pixel_m), round(
            y + row * self.pixel_m
        )
        self.east = self.west + self.n_cols * self.pixel_m
        self.south = self.north - self.n_rows * self.pixel_m
        geo_keys = {
            key: value
            for key, _, _, value in self.tags[GEO_KEYS].reshape(-1, 4).tolist()
        }
        self.ground = (
            geo_keys[PROJECTED_CRS_KEY],
            self.west,
            self.south,
            self.east,
            self.north,
        )
        is_tiled = TILE_OFFSETS in self.tags
        self.offsets = self.tags[TILE_OFFSETS if is_tiled else STRIP_OFFSETS].astype(
            np.int64
        )
        self.sizes = self.tags[TILE_SIZES if is_tiled else STRIP_SIZES]
        self._require_length(int((self.offsets + self.sizes).max()))
        self.blocks: dict[int, np.ndarray] = {}
        self.n_kept = 0

    def window(self, west: int, north: int, width_m: int, height_m: int) -> np.ndarray:
        """Read a window within the image bounds, fetching only the blocks it intersects."""
        left = (west - self.west) // self.pixel_m
        top = (self.north - north) // self.pixel_m
        right = left + width_m // self.pixel_m
        bottom = top + height_m // self.pixel_m
        block_width = self._value(TILE_WIDTH, self.n_cols)
        block_height = self._value(TILE_HEIGHT, self._value(STRIP_ROWS, self.n_rows))
        pixels = np.zeros((bottom - top, right - left), np.int32)
        for y, x in product(
            range(top - top % block_height, bottom, block_height),
            range(left - left % block_width, right, block_width),
        ):
            block = self._block(
                y // block_height * -(-self.n_cols // block_width) + x // block_width,
                block_width,
            )
            overlap = block[max(top - y, 0) : bottom - y, max(left - x, 0) : right - x]
            row_off = max(y - top, 0)
            col_off = max(x - left, 0)
            pixels[
                row_off : row_off + overlap.shape[0],
                col_off : col_off + overlap.shape[1],
            ] = overlap
        return pixels

    def _block(self, block_index: int, width: int) -> np.ndarray:
        if block_index not in self.blocks:
            while self.n_kept > KEPT_PIXELS:
                self.n_kept -= self.blocks.pop(next(iter(self.blocks))).size
            self.blocks[block_index] = self._decoded(block_index, width)
            self.n_kept += self.blocks[block_index].size
        return self.blocks[block_index]

    def _decoded(self, block_index: int, width: int) -> np.ndarray:
        """Decode one tile or strip. An empty block omitted from a sparse file has zero rows."""
        data = self._read(int(self.sizes[block_index]), int(self.offsets[block_index]))
        if data and self._value(COMPRESSION) != 1:
            data = zlib.decompress(data)
        dtype = f"u{self._value(BITS) // 8}"
        block = np.frombuffer(data, self.order + dtype).reshape(-1, width)
        return (
            block.cumsum(axis=1, dtype=dtype) if self._value(PREDICTOR) == 2 else block
        )

    def _read(self, n_bytes: int, offset: int) -> bytes:
        self._require_length(offset + n_bytes)
        return self.source.read_at(n_bytes, offset)

    def _require_length(self, n_bytes: int) -> None:
        if n_bytes > self.source.size():
            raise ValueError(f"{self.path} is cut short")

    def _value(self, tag: int, default: int = 1) -> int:
        return int(self.tags[tag][0]) if tag in self.tags else default

    def _read_tags(self) -> dict[int, np.ndarray]:
        (ifd_offset,) = struct.unpack(f"{self.order}I", self._read(4, 4))
        (n_tags,) = struct.unpack(f"{self.order}H", self._read(2, ifd_offset))
        entry_struct = struct.Struct(f"{self.order}HHI4s")
        ifd_bytes = self._read(n_tags * entry_struct.size, ifd_offset + 2)
        tags = {}
        for tag, field_type, count, data in entry_struct.iter_unpack(ifd_bytes):
            if field_type in FIELD_TYPES:
                dtype = np.dtype(self.order + FIELD_TYPES[field_type])
                if count * dtype.itemsize > len(data):
                    (offset,) = struct.unpack(f"{self.order}I", data)
                    data = self._read(count * dtype.itemsize, offset)
                tags[tag] = np.frombuffer(data, dtype, count)
        return tags


def _extend_schema(
    df: DataFrame, column_names: tuple[str, ...], data_type: str
) -> StructType:
    new_fields = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name in column_names)
    )
    return StructType([*df.schema, *new_fields])


def _open_bands(stack: ExitStack, paths: Sequence[str]) -> list[Raster]:
    bands = [Raster(stack.enter_context(open_file(path)), path) for path in paths]
    if tuple(band.pixel_m for band in bands) != BAND_PIXEL_M:
        raise ValueError(f"the pixels of {paths} are not {BAND_PIXEL_M} m wide")
    if len({band.ground for band in bands}) > 1:
        raise ValueError(f"{paths} do not cover the same ground")
    return bands


def _read_band_batches(
    batches: Iterator[pa.RecordBatch], trim: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = pa.schema(
            [*batch.schema, *((band, pa.list_(pa.int32())) for band in BANDS)]
        )
        chips = _read_chip_bands(batch.to_pylist())
        buffered_rows = []
        n_pixels = 0
        for chip in filter(None, map(_trim_chip, chips)) if trim else chips:
            buffered_rows.append(chip | {band: chip[band].flatten() for band in BANDS})
            n_pixels += chip["n_cols"] * chip["n_rows"]
            if n_pixels >= PIXELS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, n_pixels = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _read_chip_bands(chips: list[dict]) -> Iterator[dict]:
    for paths, scene_chips in groupby(chips, itemgetter(*BAND_PATHS)):
        with ExitStack() as stack:
            bands = dict(zip(BANDS, _open_bands(stack, paths)))
            for chip in scene_chips:
                origin = chip["west_m"], chip["north_m"]
                size_m = chip["n_cols"] * PIXEL_M, chip["n_rows"] * PIXEL_M
                yield chip | {
                    name: band.window(*origin, *size_m) for name, band in bands.items()
                }


def _trim_chip(chip: dict) -> dict | None:
    data_mask = (chip["b04"] | chip["b08"]) != 0
    ratio = CLASS_PIXEL_RATIO
    if not data_mask.any():
        return None
    columns, rows = (np.flatnonzero(data_mask.any(axis)) // ratio for axis in (0, 1))
    left, top, right, bottom = map(
        int, (columns[0], rows[0], columns[-1] + 1, rows[-1] + 1)
    )
    full_res_slice = np.s_[top * ratio : bottom * ratio, left * ratio : right * ratio]
    return chip | {
        "west_m": chip["west_m"] + left * ratio * PIXEL_M,
        "north_m": chip["north_m"] - top * ratio * PIXEL_M,
        "n_cols": (right - left) * ratio,
        "n_rows": (bottom - top) * ratio,
        "b04": chip["b04"][full_res_slice],
        "b08": chip["b08"][full_res_slice],
        "scl": chip["scl"][top:bottom, left:right],
    }
