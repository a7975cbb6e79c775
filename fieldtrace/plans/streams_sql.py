"""DuckDB SQL for the final results of the `streams` queries after all files are processed."""

from fieldtrace.plans.catalog_sql import IS_USABLE, PARSED_ITEMS
from fieldtrace.plans.imagery_sql import LOADED_PIXELS, NDVI
from fieldtrace.plans.register_sql import CELL_OWNERS
from fieldtrace.plans.series_sql import OBSERVATIONS

LATEST_PRODUCTS = f"""
SELECT product_name, item_id, acq_ts, published_ts, cloud_cover, count(*) OVER product AS n_items,
       ({IS_USABLE}) IS TRUE AS usable
FROM ({PARSED_ITEMS}) WHERE status = 'ok'
WINDOW product AS (PARTITION BY product_name)
QUALIFY row_number() OVER (product ORDER BY published_ts DESC NULLS LAST, item_id DESC) = 1
"""

PARCEL_READINGS = f"""
SELECT zone_id, id_parcel, scene_id, solar_day, count(*) AS n_cells, count({NDVI}) AS n_valid,
       avg({NDVI}) AS mean_ndvi
FROM ({LOADED_PIXELS}) JOIN ({CELL_OWNERS}) USING (zone_id, cell_x, cell_y) GROUP BY ALL
"""

PARCEL_STATES = f"""
SELECT id_parcel, count(*)::INT AS n_observed, max(period_start) AS last_period,
       arg_max(ndvi, period_no) AS last_ndvi, max(ndvi) AS ndvi_max,
       first(period_start ORDER BY ndvi DESC, period_no) AS peak_period,
       coalesce(max(gap), 0) AS longest_gap
FROM (SELECT *, period_no - lag(period_no) OVER in_time - 1 AS gap FROM ({OBSERVATIONS})
      WINDOW in_time AS (PARTITION BY id_parcel ORDER BY period_no))
GROUP BY id_parcel
"""
