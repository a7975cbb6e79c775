"""DuckDB SQL equivalents of the `imagery` queries, using the default settings."""

from fieldtrace.plans.catalog_sql import PERIODS, SEARCHED_SCENES, ZONE_BOXES

NDVI = """
CASE WHEN scl IN (4, 5) AND b04 != 0 AND b08 != 0 AND b04 + b08 > 2000
     THEN greatest(-1, least(1, (b08 - b04) / (b08 + b04 - 2000))) END
"""

LOADED_PIXELS = f"""
SELECT DISTINCT zone_id, scene_id, cell_x, cell_y,
       10 * cell_x::BIGINT + 5 AS x, 10 * cell_y::BIGINT + 5 AS y, solar_day, b04, b08, scl
FROM pixels JOIN ({SEARCHED_SCENES}) USING (zone_id, scene_id) JOIN ({ZONE_BOXES}) USING (zone_id)
WHERE x BETWEEN grid_xmin AND grid_xmax AND y BETWEEN grid_ymin AND grid_ymax
"""

PIXEL_NDVI = (
    f"SELECT DISTINCT zone_id, scene_id, cell_x, cell_y, {NDVI} AS ndvi FROM pixels"
)

MASK_REASONS = """
WITH judged AS (
    SELECT DISTINCT zone_id, scene_id, cell_x, cell_y, b04 < 1000 OR b08 < 1000 AS beyond,
           CASE WHEN coalesce(b04, 0) = 0 OR coalesce(b08, 0) = 0 THEN 'nodata'
                WHEN coalesce(scl, 0) NOT IN (4, 5) THEN 'masked'
                WHEN b04 + b08 <= 2000 THEN 'dark' ELSE 'valid' END AS reason
    FROM pixels)
SELECT zone_id, scene_id, cloud_cover, count(*) AS n_cells,
       count(*) FILTER (reason = 'nodata') AS n_nodata,
       count(*) FILTER (reason = 'masked') AS n_masked,
       count(*) FILTER (reason = 'dark') AS n_dark,
       count(*) FILTER (reason = 'valid') AS n_valid,
       count(*) FILTER (reason = 'valid' AND beyond) AS n_clipped,
       n_valid / n_cells AS valid_share
FROM judged LEFT JOIN scenes USING (scene_id)
GROUP BY zone_id, scene_id, cloud_cover
"""

DAILY_MOSAIC = f"""
SELECT zone_id, cell_x, cell_y, solar_day, scene_id, b04, b08, scl,
       (count(*) OVER same_day)::INT AS n_scenes
FROM ({LOADED_PIXELS}) JOIN scenes USING (scene_id)
WHERE b04 != 0 AND b08 != 0
WINDOW same_day AS (PARTITION BY zone_id, cell_x, cell_y, solar_day)
QUALIFY row_number() OVER (same_day ORDER BY acq_ts, scene_id) = 1
"""

_PERIOD_JOIN = (
    f"JOIN ({PERIODS}) ON period_no = floor((solar_day - DATE '2023-11-01') / 15)"
)

VALID_PIXELS = f"""
SELECT zone_id, scene_id, cell_x, cell_y, period_start, {NDVI} AS ndvi
FROM ({LOADED_PIXELS}) {_PERIOD_JOIN} WHERE ndvi IS NOT NULL
"""

CUBE = f"""
SELECT zone_id, cell_x, cell_y, period_start, median({NDVI}) AS ndvi, count({NDVI})::INT AS n_days
FROM ({DAILY_MOSAIC}) {_PERIOD_JOIN}
GROUP BY ALL HAVING n_days > 0
"""

VALID_FRACTIONS = f"""
SELECT zone_id, period_start, n_cells, count(ndvi) AS n_valid, n_valid / n_cells AS valid_fraction
FROM (FROM ({ZONE_BOXES}), ({PERIODS})) LEFT JOIN ({CUBE}) USING (zone_id, period_start)
WHERE zone_id IN (SELECT zone_id FROM pixels)
GROUP BY zone_id, period_start, n_cells
"""

NEAREST_COMPOSITE = f"""
SELECT zone_id, cell_x, cell_y, (cell_x - grid_xmin // 10)::INT AS image_col,
       (grid_ymax // 10 - 1 - cell_y)::INT AS image_row, period_start, ndvi
FROM ({CUBE}) JOIN ({ZONE_BOXES}) USING (zone_id)
QUALIFY rank() OVER (
    PARTITION BY zone_id ORDER BY abs(period_start - DATE '2024-04-29'), period_start) = 1
"""

RASTER_TILES = f"""
WITH filled AS (
    SELECT zone_id, (cell_x - grid_xmin // 10) // 256 AS tile_col,
           (grid_ymax // 10 - 1 - cell_y) // 256 AS tile_row, count(*) AS n
    FROM ({CUBE}) JOIN ({ZONE_BOXES}) USING (zone_id) GROUP BY ALL),
strips AS (
    SELECT *, unnest(range((grid_xmax - grid_xmin + 2559) // 2560))::INT AS tile_col
    FROM ({ZONE_BOXES}) SEMI JOIN filled USING (zone_id)),
tiles AS (
    SELECT *, coalesce(n, 0) AS n_values FROM (
        SELECT *, unnest(range((grid_ymax - grid_ymin + 2559) // 2560))::INT AS tile_row
        FROM strips)
    LEFT JOIN filled USING (zone_id, tile_col, tile_row))
SELECT zone_id, tile_col, tile_row,
       grid_xmin + 2560 * tile_col AS west_m, grid_ymax - 2560 * tile_row AS north_m,
       least(256, (grid_xmax - west_m) // 10)::INT AS n_cols,
       least(256, (north_m - grid_ymin) // 10)::INT AS n_rows, 21 AS n_periods, n_values,
       printf('zone-%d-col-%d-row-%d.nc', zone_id, tile_col, tile_row) AS file_name
FROM tiles
"""
