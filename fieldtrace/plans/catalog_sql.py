"""DuckDB SQL reference queries for `catalog`, using the default settings."""


def lon_lat(x: str, y: str) -> tuple[str, str]:
    """Convert EPSG:2154 to degrees in SQL, using published constants and fixed-point iteration."""
    cone_constant = 0.7256077650532670
    radius = 11754255.426096
    apex_y = 12655612.049876
    e = 0.0818191910428158
    dx = f"({x} - 700000e0)"
    dy = f"({apex_y}e0 - ({y}))"
    exp_iso_lat = (
        f"pow(sqrt(pow({dx}, 2) + pow({dy}, 2)) / {radius}e0, -1 / {cone_constant}e0)"
    )
    lat = "0.8e0"
    for _ in range(7):
        lat = f"(2 * atan({exp_iso_lat} * exp({e}e0 * atanh({e}e0 * sin({lat})))) - pi() / 2)"
    return f"3 + degrees(atan2({dx}, {dy}) / {cone_constant}e0)", f"degrees({lat})"


PERIODS = """
SELECT range::INT AS period_no, DATE '2023-11-01' + 15 * range::INT AS period_start FROM range(21)
"""

_WEST, _SOUTH = lon_lat("center_x - half_width_m", "center_y - half_width_m")
_EAST, _NORTH = lon_lat("center_x + half_width_m", "center_y + half_width_m")

ZONE_BOXES = f"""
SELECT zone_id, {_WEST} AS lon_min, {_SOUTH} AS lat_min, {_EAST} AS lon_max, {_NORTH} AS lat_max,
       floor((center_x - half_width_m) / 10)::BIGINT * 10 AS grid_xmin,
       floor((center_y - half_width_m) / 10)::BIGINT * 10 AS grid_ymin,
       ceil((center_x + half_width_m) / 10)::BIGINT * 10 AS grid_xmax,
       ceil((center_y + half_width_m) / 10)::BIGINT * 10 AS grid_ymax,
       (grid_xmax - grid_xmin) * (grid_ymax - grid_ymin) // 100 AS n_cells
FROM zones
"""

IS_USABLE = """
collection_id = 'optical-l2a' AND acq_ts::DATE BETWEEN '2023-11-01' AND '2024-08-31'
AND cloud_cover < 60
"""

SEARCHED_SCENES = f"""
SELECT zone_id, scene_id, acq_ts,
       (acq_ts + to_microseconds(round((s.lon_min + s.lon_max) * 120e6)::BIGINT))::DATE
       AS solar_day, cloud_cover
FROM ({ZONE_BOXES}) z JOIN scenes s
  ON s.lon_min <= z.lon_max AND s.lon_max >= z.lon_min
 AND s.lat_min <= z.lat_max AND s.lat_max >= z.lat_min
WHERE {IS_USABLE}
"""

SCENE_COVERAGE = f"""
SELECT z.zone_id, period_start, count(scene_id) AS n_scenes, count(DISTINCT solar_day) AS n_days,
       first(scene_id ORDER BY cloud_cover, scene_id) AS best_scene_id,
       min(cloud_cover) AS min_cloud_cover
FROM (FROM zones, ({PERIODS})) z LEFT JOIN ({SEARCHED_SCENES}) s
  ON s.zone_id = z.zone_id AND solar_day BETWEEN period_start AND period_start + 14
GROUP BY ALL
"""


def _json_number(path: str) -> str:
    is_number = f"json_type(record, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number}, try_cast(json_extract_string(record, '{path}') AS DOUBLE), NULL)"


def _json_string(path: str) -> str:
    is_string = f"json_type(record, '{path}') = 'VARCHAR'"
    return f"if({is_string}, json_extract_string(record, '{path}'), NULL)"


def _json_utc_timestamp(path: str) -> str:
    text = f"json_extract_string(record, '{path}')"
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    timestamp = f"make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ)))"
    return f"if(regexp_full_match({text}, '{pattern}'), {timestamp}, NULL)"


_SCENE_FIELDS = """
collection_id, acq_ts, published_ts, cloud_cover, lon_min, lat_min, lon_max, lat_max
"""

PARSED_ITEMS = f"""
WITH judged AS (
    SELECT item_id,
           {_json_string("$.id")} AS product_name,
           {_json_string("$.collection")} AS collection_id,
           {_json_utc_timestamp("$.properties.datetime")} AS acq_ts,
           {_json_utc_timestamp("$.properties.updated")} AS published_ts,
           {_json_number('$.properties."eo:cloud_cover"')} AS cloud_cover,
           {_json_number("$.bbox[0]")} AS lon_min, {_json_number("$.bbox[1]")} AS lat_min,
           {_json_number("$.bbox[2]")} AS lon_max, {_json_number("$.bbox[3]")} AS lat_max,
           CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN (product_name != '' AND collection_id != '') IS NOT TRUE THEN 'bad_id'
                WHEN acq_ts IS NULL THEN 'bad_time'
                WHEN (json_array_length(record, '$.bbox') = 4
                      AND lon_min <= lon_max AND lat_min <= lat_max) IS NOT TRUE THEN 'bad_bbox'
                WHEN json_type(record, '$.properties."eo:cloud_cover"') != 'NULL'
                     AND (cloud_cover BETWEEN 0 AND 100) IS NOT TRUE THEN 'bad_cloud'
                WHEN ({_json_string("$.assets.B04.href")} != ''
                      AND {_json_string("$.assets.B08.href")} != ''
                      AND {_json_string("$.assets.SCL.href")} != '') IS NOT TRUE
                THEN 'no_band'
                ELSE 'ok' END AS status
    FROM (SELECT item_id, if(json_valid(item_json), item_json, NULL) AS record FROM scene_items))
SELECT judged.item_id, judged.status, ok.* EXCLUDE (item_id, status)
FROM judged LEFT JOIN (FROM judged WHERE status = 'ok') ok USING (item_id)
"""

_LATEST_ENTRIES = f"""
FROM (SELECT product_name, {_SCENE_FIELDS}, false AS is_item, scene_id AS id FROM scenes
      UNION ALL
      SELECT product_name, {_SCENE_FIELDS}, true, item_id FROM ({PARSED_ITEMS}) WHERE status = 'ok')
QUALIFY row_number() OVER (
    PARTITION BY product_name ORDER BY published_ts DESC NULLS LAST, is_item DESC, id DESC) = 1
"""

MERGED_CATALOGUE = f"""
SELECT product_name,
       CASE WHEN product_name NOT IN (SELECT product_name FROM scenes) THEN 'inserted'
            WHEN is_item THEN 'updated' ELSE 'kept' END AS outcome,
       {_SCENE_FIELDS}
FROM ({_LATEST_ENTRIES})
"""


def _href(band: str) -> str:
    item_href = f"json_extract_string(item_json, '$.assets.{band}.href')"
    return f"if(is_item, {item_href}, 'store/' || product_name || '/{band}.tif') AS {band.lower()}_href"


SEARCHED_PRODUCTS = f"""
WITH winners AS MATERIALIZED (
    SELECT w.*, item_json FROM ({_LATEST_ENTRIES}) w LEFT JOIN scene_items ON is_item AND id = item_id)
SELECT zone_id, product_name, found.* EXCLUDE (zone_id, scene_id),
       {_href("B04")}, {_href("B08")}, {_href("SCL")}
FROM (WITH scenes AS (SELECT *, product_name AS scene_id FROM winners) {SEARCHED_SCENES}) found
JOIN winners ON product_name = scene_id
"""
