"""Resample raster chips from their scene's UTM grid to the common 10 m grid.

Each chip emits candidate pixels for the grid cells it overlaps, and one aggregation per cell
collects the four pixels around the cell's centre. This interpolates across chip borders and
resolves overlaps without a self-join. For disjoint chips, only edge cells need the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.common import computed_once, explode_range
from fieldtrace.functions.grid import CELL_M, cell_centre, first_cell_from, last_cell_to
from fieldtrace.functions.projection import Position
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.pixels import BANDS
from fieldtrace.session import checkpoint, repartition_by_keys

PIXEL_M = 10
# The scene classification (SCL) band has one pixel for every 2 x 2 pixels of the other bands.
CLASS_PIXEL_RATIO = 2

# Cells are projected exactly at both ends of a run and linearly interpolated in between. At this
# run length the error is less than a millimetre.
RUN_CELLS = 32

# A chip's CRS, origin and size. Scenes of the same tile share these chip grids across dates.
CHIP_GRID_COLUMNS = ("epsg", "west_m", "north_m", "n_cols", "n_rows")

# The four source pixels around a point, as (column, row) offsets from the upper left one.
CORNERS = tuple(product((0, 1), repeat=2))


def chip_rejection_reason() -> Column:
    """Return the reason a chip fails validation, or null if it is valid."""
    n_pixels = F.col("n_cols").cast("long") * F.col("n_rows")
    n_red, n_nir, n_scl = (F.array_size(band) for band in BANDS)
    sizes_ok = (
        (n_red == n_pixels)
        & (n_nir == n_pixels)
        & (n_scl * CLASS_PIXEL_RATIO**2 == n_pixels)
    )
    return F.when((n_red + n_nir + n_scl).isNull(), "missing_band").when(
        ~sizes_ok, "wrong_length"
    )


def skipped_chips(chips: DataFrame) -> DataFrame:
    validated = chips.select(
        "chip_id", "scene_id", chip_rejection_reason().alias("reason")
    )
    return validated.filter(F.col("reason").isNotNull())


def explode_chip_pixels(chips: DataFrame) -> DataFrame:
    """Explode valid chips to one row per pixel, with the `easting` and `northing` of its centre."""
    extent_cols = ("west_m", "north_m", "n_cols", "n_rows")
    passthrough_cols = [
        name for name in chips.columns if name not in (*extent_cols, *BANDS)
    ]
    column, row = F.col("column"), F.col("row")
    return (
        chips.withColumn("row", explode_range(F.lit(0), F.col("n_rows") - 1))
        .withColumn("column", explode_range(F.lit(0), F.col("n_cols") - 1))
        .select(
            *passthrough_cols,
            (F.col("west_m") + column * PIXEL_M + PIXEL_M // 2).alias("easting"),
            (F.col("north_m") - row * PIXEL_M - PIXEL_M // 2).alias("northing"),
            *(F.expr(_pixel_sql(band, "column", "row")).alias(band) for band in BANDS),
        )
    )


def regrid(
    chips: DataFrame, scene: Sequence[str] = ("scene_id",), disjoint: bool = False
) -> DataFrame:
    """Resample chips to one row per scene and grid cell whose centre lies on the scene's raster.

    A scene's raster consists of its valid chips in its lowest EPSG code. Where chips overlap, the
    lowest `chip_id` takes precedence. `scl` uses nearest-neighbour resampling. Other bands are 0
    where the nearest pixel is nodata, and are otherwise interpolated bilinearly from the four
    surrounding pixels, ignoring nodata.

    Set `disjoint` only if no two chips of a scene overlap. Cells whose four pixels lie on a single
    chip are then computed without a shuffle.
    """
    valid_chips = chips.filter(chip_rejection_reason().isNull())
    lowest_epsg = checkpoint(
        valid_chips.groupBy(*scene).agg(F.min("epsg").alias("epsg"))
    )
    cells = _candidate_cells(LookupTable(lowest_epsg, *scene, "epsg").join(valid_chips))

    # The source pixels for each cell, as (column, row, bands to read).
    source_pixels = {
        "centre": ("left + int(du >= 0.5d)", "top + int(dv >= 0.5d)", ["scl"])
    }
    for dx, dy in CORNERS:
        source_pixels[f"{dx}{dy}"] = (f"left + {dx}", f"top + {dy}", ["b04", "b08"])
    pixel_exprs, pixel_aggs = [], []
    for pixel, (column, row, bands) in source_pixels.items():
        on_chip = (
            f"{column} >= 0 and {column} < n_cols and {row} >= 0 and {row} < n_rows"
        )
        pixel_exprs.append(f"if({on_chip}, chip_id, null) as chip_{pixel}")
        pixel_exprs += [
            f"{_pixel_sql(band, column, row)} as {band}_{pixel}" for band in bands
        ]
        pixel_aggs += [
            f"min_by({band}_{pixel}, chip_{pixel}) as {band}_{pixel}" for band in bands
        ]

    keys = [*scene, "cell_x", "cell_y"]
    aggs = [
        "max(du) as du",
        "max(dv) as dv",
        "count(chip_centre) > 0 as on_raster",
        *pixel_aggs,
    ]

    def select_source_pixels(condition: Column) -> DataFrame:
        return (
            cells.filter(condition)
            .selectExpr("*", "int(floor(u)) as left", "int(floor(v)) as top")
            .selectExpr("*", "u - left as du", "v - top as dv")
            .selectExpr(*keys, "du", "dv", *pixel_exprs)
        )

    overlaps_chip = F.expr("u >= -1 and u < n_cols and v >= -1 and v < n_rows")
    is_interior = F.expr("u >= 0 and u < n_cols - 1 and v >= 0 and v < n_rows - 1")
    candidates = select_source_pixels(
        overlaps_chip & ~is_interior if disjoint else overlaps_chip
    )
    merged = (
        candidates.groupBy(*reversed(keys)).agg(*map(F.expr, aggs)).filter("on_raster")
    )
    if disjoint:
        merged = merged.drop("on_raster")
        merged = merged.union(select_source_pixels(is_interior).select(merged.columns))
    resampled = computed_once(
        merged, b04=_interpolate_bilinear("b04"), b08=_interpolate_bilinear("b08")
    )
    return resampled.selectExpr(*keys, "b04", "b08", "scl_centre as scl")


def _candidate_cells(chips: DataFrame) -> DataFrame:
    """Return the cells around each chip, with centres (u, v) in pixels from its first pixel centre."""
    run_x = F.col("run_x")
    first_x = F.greatest(run_x, "first_x")
    last_x = F.least(run_x + RUN_CELLS - 1, "last_x")
    fraction = (F.col("cell_x") - run_x) / RUN_CELLS
    # Checkpoint because, in one stage with the projection, the generated loop over cells is too
    # large for the JVM to compile.
    runs = checkpoint(
        _projected_runs(
            repartition_by_keys(
                chips.select(*CHIP_GRID_COLUMNS).distinct(), *CHIP_GRID_COLUMNS
            )
        )
    )
    return (
        LookupTable(runs, *CHIP_GRID_COLUMNS)
        .join(chips)
        .select(*chips.columns, "first_x", "last_x", F.inline("runs"))
        .withColumn("cell_x", explode_range(first_x, last_x))
        .withColumns(
            {
                "u": F.col("u_from") + fraction * (F.col("u_to") - F.col("u_from")),
                "v": F.col("v_from") + fraction * (F.col("v_to") - F.col("v_from")),
            }
        )
    )


def _projected_runs(chip_grids: DataFrame) -> DataFrame:
    """Collect the `runs` of cells around each chip grid, with endpoints in pixel coordinates."""
    epsg = F.col("epsg")
    west = F.col("west_m")
    north = F.col("north_m")

    def to_pixel_coords(cell_x: Column) -> tuple[Column, Column]:
        centre = Position.from_grid(cell_centre(cell_x), cell_centre(F.col("cell_y")))
        easting, northing = centre.to_utm(epsg)
        return (easting - west) / PIXEL_M - 0.5, (north - northing) / PIXEL_M - 0.5

    # Align runs to multiples of their length so that every chip computes the same centre for a cell.
    first_x = F.col("first_x")
    last_x = F.col("last_x")
    run_x = F.col("run_x")
    endpoints = (*to_pixel_coords(run_x), *to_pixel_coords(run_x + RUN_CELLS))
    endpoint_cols = ("u_from", "v_from", "u_to", "v_to")
    return (
        _with_cell_range(chip_grids)
        .withColumn("cell_y", explode_range(F.col("first_y"), F.col("last_y")))
        .withColumn(
            "run_x",
            explode_range(first_x - F.pmod(first_x, RUN_CELLS), last_x, RUN_CELLS),
        )
        .withColumns(dict(zip(endpoint_cols, endpoints)))
        .groupBy(*CHIP_GRID_COLUMNS, "first_x", "last_x")
        .agg(F.collect_list(F.struct("cell_y", "run_x", *endpoint_cols)).alias("runs"))
    )


def _with_cell_range(chips: DataFrame) -> DataFrame:
    """Add the first and last cell column and row that a chip's pixels can influence.

    A chip projects to a rotated rectangle on the grid. Two opposite corners give its centre and
    rotation. The margin covers the extra half pixel needed for bilinear interpolation and the
    slight curvature of the projected edges.
    """
    epsg = F.col("epsg")
    west = F.col("west_m")
    north = F.col("north_m")
    width = F.col("n_cols") * float(PIXEL_M)
    height = F.col("n_rows") * float(PIXEL_M)
    lower_left = Position.from_utm(west, north - height, epsg).to_grid()
    upper_right = Position.from_utm(west + width, north, epsg).to_grid()
    corner_cols = ("x1", "y1", "x2", "y2")
    x1, y1, x2, y2 = map(F.col, corner_cols)

    diagonal_squared = width * width + height * height
    cosine = F.abs((x2 - x1) * width + (y2 - y1) * height) / diagonal_squared
    sine = F.abs((y2 - y1) * width - (x2 - x1) * height) / diagonal_squared
    margin = CELL_M + (width + height) / 200
    half_extent_x = (width * cosine + height * sine) / 2 + margin
    half_extent_y = (width * sine + height * cosine) / 2 + margin
    non_empty_chips = chips.filter((F.col("n_cols") > 0) & (F.col("n_rows") > 0))
    return computed_once(
        non_empty_chips.withColumns(
            dict(zip(corner_cols, (*lower_left, *upper_right)))
        ),
        first_x=first_cell_from((x1 + x2) / 2 - half_extent_x),
        last_x=last_cell_to((x1 + x2) / 2 + half_extent_x),
        first_y=first_cell_from((y1 + y2) / 2 - half_extent_y),
        last_y=last_cell_to((y1 + y2) / 2 + half_extent_y),
    )


def _pixel_sql(band: str, column: str, row: str) -> str:
    width = "n_cols"
    if band == "scl":
        column, row, width = (
            f"int(({n}) div {CLASS_PIXEL_RATIO})" for n in (column, row, width)
        )
    return f"get({band}, ({row}) * {width} + ({column}))"


def _interpolate_bilinear(band: str) -> Column:
    weighted_values, weights = [], []
    for dx, dy in CORNERS:
        value = f"{band}_{dx}{dy}"
        weight = f"{'du' if dx else '(1 - du)'} * {'dv' if dy else '(1 - dv)'}"
        weighted_values.append(f"if({value} != 0, {weight} * {value}, 0d)")
        weights.append(f"if({value} != 0, {weight}, 0d)")
    mean = f"({' + '.join(weighted_values)}) / ({' + '.join(weights)})"
    left, right = (f"if(dv < 0.5d, {band}_{side}0, {band}_{side}1)" for side in (0, 1))
    return F.expr(
        f"if(if(du < 0.5d, {left}, {right}) != 0, int(floor({mean} + 0.5d)), 0)"
    )
