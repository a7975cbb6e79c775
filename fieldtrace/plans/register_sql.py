"""DuckDB SQL equivalents of the `register` queries, using the default settings.

Erosion is computed by brute force, checking the distance from every grid point to every edge.
"""

from fieldtrace.plans.catalog_sql import PERIODS, ZONE_BOXES, lon_lat
from fieldtrace.plans.imagery_sql import CUBE
from fieldtrace.plans.series_sql import OBSERVED_PARCELS

_POINTS = """
SELECT id_parcel, ring_no, unnest(range(len(ring)))::INT AS point_no, unnest(ring) AS point
FROM (SELECT id_parcel, unnest(range(len(rings)))::INT AS ring_no, unnest(rings) AS ring
      FROM parcels)
"""

_LON, _LAT = lon_lat("point.x", "point.y")

POINTS_IN_DEGREES = f"""
SELECT id_parcel, ring_no, point_no, {_LON} AS lon, {_LAT} AS lat FROM ({_POINTS})
"""

REGISTER_WITH_BOUNDS = f"""
SELECT id_parcel, fid, code_cultu, surf_parc, coalesce(len(rings), 0)::INT AS n_rings,
       coalesce(n, 0)::INT AS n_points, xmin, ymin, xmax, ymax
FROM parcels LEFT JOIN (
    SELECT id_parcel, count(*) AS n, min(point.x) AS xmin, min(point.y) AS ymin,
           max(point.x) AS xmax, max(point.y) AS ymax
    FROM ({_POINTS}) GROUP BY ALL) USING (id_parcel)
"""

_WELL_FORMED = """
SELECT id_parcel FROM (SELECT id_parcel, unnest(rings) AS ring FROM parcels)
GROUP BY ALL HAVING bool_and(
    (len(ring) >= 4 AND ring[1] = ring[-1]
     AND len([p FOR p IN ring IF p.x IS NULL OR p.y IS NULL]) = 0) IS TRUE)
"""

EXPORTED_WITH_BOUNDS = f"""
SELECT p.id_parcel, p.fid, p.code_cultu, p.surf_parc, coalesce(n_rings, 0) AS n_rings,
       coalesce(n_points, 0) AS n_points, xmin, ymin, xmax, ymax
FROM parcels p LEFT JOIN (
    FROM ({REGISTER_WITH_BOUNDS}) SEMI JOIN ({_WELL_FORMED}) USING (id_parcel)) USING (id_parcel)
"""

OBSERVED_WITH_BOUNDS = f"""
SELECT * FROM ({EXPORTED_WITH_BOUNDS}) SEMI JOIN ({OBSERVED_PARCELS}) USING (id_parcel)
"""

_EDGES = f"""
SELECT id_parcel, ring_no, point.x AS x1, point.y AS y1,
       lead(point.x) OVER along AS x2, lead(point.y) OVER along AS y2
FROM ({_POINTS}) SEMI JOIN ({_WELL_FORMED}) USING (id_parcel)
WINDOW along AS (PARTITION BY id_parcel, ring_no ORDER BY point_no)
QUALIFY x2 IS NOT NULL
"""

OUTLINE_CHECKS = f"""
WITH edges AS MATERIALIZED ({_EDGES}),
crossing AS (
    SELECT id_parcel FROM edges a JOIN edges b USING (id_parcel)
    WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0),
areas AS (
    SELECT id_parcel, sum(if(ring_no = 0, ha, -ha)) AS ha
    FROM (SELECT id_parcel, ring_no, abs(fsum((x1 + x2) * (y2 - y1))) / 20000 AS ha
          FROM edges GROUP BY ALL)
    GROUP BY ALL)
SELECT id_parcel,
       CASE WHEN coalesce(len(rings), 0) = 0 THEN 'missing' WHEN ha IS NULL THEN 'malformed'
            WHEN id_parcel IN (FROM crossing) THEN 'crossing' ELSE 'ok' END AS status,
       if(id_parcel IN (FROM crossing), NULL, ha) AS drawn_ha,
       if(ha > 0 AND id_parcel NOT IN (FROM crossing), surf_parc / ha, NULL) AS declared_ratio
FROM parcels LEFT JOIN areas USING (id_parcel)
"""

CROP_PARCELS = """
SELECT id_parcel, code_cultu, surf_parc FROM parcels
WHERE surf_parc >= 0.5 AND coalesce(code_cultu, '') NOT IN ('SNE', 'BOR', 'JAC')
"""

PARCELS_NEAR_ZONES = f"""
SELECT zone_id, id_parcel, code_cultu, surf_parc,
       xmin >= grid_xmin AND xmax <= grid_xmax AND ymin >= grid_ymin AND ymax <= grid_ymax
       AS wholly_inside
FROM zones JOIN ({ZONE_BOXES}) USING (zone_id) JOIN ({REGISTER_WITH_BOUNDS})
  ON xmin <= center_x + half_width_m + 100 AND xmax >= center_x - half_width_m - 100
 AND ymin <= center_y + half_width_m + 100 AND ymax >= center_y - half_width_m - 100
"""


def _core_points(candidates: str, step: int, offset: int) -> str:
    def grid_axis_sql(low: str, high: str) -> str:
        first = f"ceil(({low} - {offset}) / {step})"
        last = f"floor(({high} - {offset}) / {step})"
        return f"unnest(generate_series({first}::BIGINT, {last}::BIGINT)) * {step} + {offset}"

    return f"""
    SELECT zone_id, id_parcel, x, y
    FROM (SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, (x - x1) * dx + (y - y1) * dy AS along
          FROM (SELECT zone_id, id_parcel, x, {grid_axis_sql("south", "north")} AS y
                FROM (SELECT *, {grid_axis_sql("west", "east")} AS x FROM {candidates}))
          JOIN edges USING (id_parcel))
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + dx * (y - y1) / dy) % 2 = 1
       AND bool_and(CASE WHEN along <= 0 THEN pow(x - x1, 2) + pow(y - y1, 2) >= 225
                         WHEN along >= dx * dx + dy * dy THEN pow(x - x2, 2) + pow(y - y2, 2) >= 225
                         ELSE pow((x - x1) * dy - (y - y1) * dx, 2) >= 225 * (dx * dx + dy * dy)
                    END)
    """


_OWNERSHIP = f"""
WITH edges AS MATERIALIZED ({_EDGES}),
pairs AS MATERIALIZED (
    SELECT zone_id, id_parcel, fid, code_cultu, surf_parc,
           greatest(xmin, grid_xmin) + 15 AS west, least(xmax, grid_xmax) - 15 AS east,
           greatest(ymin, grid_ymin) + 15 AS south, least(ymax, grid_ymax) - 15 AS north
    FROM ({REGISTER_WITH_BOUNDS}) SEMI JOIN ({CROP_PARCELS}) USING (id_parcel) JOIN ({ZONE_BOXES})
      ON xmin <= grid_xmax AND xmax >= grid_xmin AND ymin <= grid_ymax AND ymax >= grid_ymin),
claims AS MATERIALIZED ({_core_points("pairs", 10, 5)}),
slivers AS ({_core_points("pairs ANTI JOIN claims USING (zone_id, id_parcel)", 1, 0)}),
survivors AS MATERIALIZED (
    FROM pairs SEMI JOIN (FROM claims UNION ALL FROM slivers) USING (zone_id, id_parcel)),
classes AS (
    SELECT code_cultu, count(DISTINCT id_parcel) AS n_parcels FROM survivors
    WHERE code_cultu IS NOT NULL GROUP BY ALL HAVING n_parcels >= 50
    ORDER BY n_parcels DESC, code_cultu LIMIT 8),
targets AS (FROM survivors SEMI JOIN classes USING (code_cultu)),
owners AS MATERIALIZED (
    SELECT zone_id, floor(x / 10)::INT AS cell_x, floor(y / 10)::INT AS cell_y,
           last(id_parcel ORDER BY fid, id_parcel) AS id_parcel, count(*)::INT AS n_claims
    FROM claims JOIN targets USING (zone_id, id_parcel) GROUP BY zone_id, x, y)
"""

SURVIVING_PARCELS = f"{_OWNERSHIP} SELECT zone_id, id_parcel, code_cultu FROM survivors"

TARGET_CLASSES = f"""
{_OWNERSHIP}
SELECT code_cultu, (row_number() OVER (ORDER BY n_parcels DESC, code_cultu))::INT AS class_rank,
       n_parcels, coalesce(culture_label, code_cultu) AS label
FROM classes LEFT JOIN crop_codes USING (code_cultu)
"""

CELL_OWNERS = f"{_OWNERSHIP} SELECT * FROM owners"

PARCELS_WITHOUT_CELLS = f"""
{_OWNERSHIP}
SELECT zone_id, id_parcel, code_cultu, surf_parc,
       if(count(x) = 0, 'too_thin', 'covered') AS reason, count(x) AS n_claimed
FROM targets ANTI JOIN owners USING (zone_id, id_parcel)
LEFT JOIN claims USING (zone_id, id_parcel) GROUP BY ALL
"""

ZONAL_STATISTICS = f"""
{_OWNERSHIP}
SELECT zone_id, id_parcel, period_start, n_cells, count(*) AS n_valid, avg(ndvi) AS mean_ndvi,
       min(ndvi) AS min_ndvi, max(ndvi) AS max_ndvi, stddev_samp(ndvi) AS std_ndvi
FROM (SELECT *, count(*) OVER (PARTITION BY zone_id, id_parcel) AS n_cells FROM owners)
JOIN ({CUBE}) USING (zone_id, cell_x, cell_y) GROUP BY ALL
"""

PARCELS_PER_STAGE = f"""
{_OWNERSHIP},
scanned AS MATERIALIZED ({PARCELS_NEAR_ZONES}),
filtered AS (FROM scanned SEMI JOIN ({CROP_PARCELS}) USING (id_parcel)),
valued AS (FROM owners SEMI JOIN ({CUBE}) USING (zone_id, cell_x, cell_y))
SELECT zone_id,
       (SELECT count(*) FROM scanned WHERE zone_id = z.zone_id) AS n_scanned,
       (SELECT count(*) FROM filtered WHERE zone_id = z.zone_id) AS n_filtered,
       (SELECT count(*) FROM survivors WHERE zone_id = z.zone_id) AS n_eroded,
       (SELECT count(*) FROM targets WHERE zone_id = z.zone_id) AS n_target,
       (SELECT count(DISTINCT id_parcel) FROM owners WHERE zone_id = z.zone_id) AS n_with_cells,
       (SELECT count(DISTINCT id_parcel) FROM valued WHERE zone_id = z.zone_id) AS n_with_values
FROM zones z
"""

PARCEL_SIGNATURES = f"""
WITH means AS MATERIALIZED ({ZONAL_STATISTICS}),
dense AS (
    SELECT zone_id, id_parcel, period_no, period_start, mean_ndvi AS ndvi_raw,
           if(mean_ndvi IS NULL, NULL, period_no) AS seen_no
    FROM (FROM (SELECT DISTINCT zone_id, id_parcel FROM means), ({PERIODS}))
    LEFT JOIN means USING (zone_id, id_parcel, period_start)),
flanked AS (
    SELECT *, last_value(ndvi_raw IGNORE NULLS) OVER up_to AS v0, max(seen_no) OVER up_to AS k0,
           last_value(ndvi_raw IGNORE NULLS) OVER down_to AS v1, min(seen_no) OVER down_to AS k1
    FROM dense
    WINDOW up_to AS (PARTITION BY zone_id, id_parcel ORDER BY period_no),
           down_to AS (PARTITION BY zone_id, id_parcel ORDER BY period_no DESC))
SELECT zone_id, id_parcel, period_start, code_cultu, culture_label, surf_parc, ndvi_raw,
       coalesce(ndvi_raw, v0 + (v1 - v0) * (period_no - k0) / (k1 - k0), v0, v1) AS ndvi
FROM flanked JOIN parcels USING (id_parcel) LEFT JOIN crop_codes USING (code_cultu)
"""
