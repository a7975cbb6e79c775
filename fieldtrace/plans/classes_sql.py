"""DuckDB SQL equivalents of the `classes` queries, using the default settings."""

from fieldtrace.functions.display import CLASS_COLORS
from fieldtrace.plans.series_sql import DATE_LABEL, FILLED_SERIES, LABELLED_PARCELS

_CLASSES = f"""
SELECT code_cultu, culture_label, count(*) AS n_parcels, sum(surf_parc) AS total_ha,
       (row_number() OVER (ORDER BY count(*) DESC, code_cultu))::INT AS class_rank
FROM ({LABELLED_PARCELS}) LEFT JOIN crop_codes USING (code_cultu)
GROUP BY code_cultu, culture_label
"""

_CLASS_NDVI_STATS = f"""
SELECT code_cultu, period_start, avg(ndvi) AS mean, var_samp(ndvi) AS variance
FROM ({FILLED_SERIES}) JOIN ({LABELLED_PARCELS}) USING (id_parcel) GROUP BY ALL
"""

CLASS_SUMMARY = f"""
SELECT code_cultu, culture_label, n_parcels, total_ha,
       (row_number() OVER (ORDER BY class_rank))::INT AS sort_no
FROM ({_CLASSES}) WHERE culture_label IS NOT NULL
"""

CLASS_LEGEND = f"""
SELECT code_cultu, class_rank, n_parcels, {list(CLASS_COLORS)}[class_rank] AS color,
       code_cultu || ' — ' || coalesce(culture_label, code_cultu) AS legend
FROM ({_CLASSES})
"""

CLASS_PROFILE = f"""
SELECT code_cultu, period_start, class_rank, culture_label, n_parcels, total_ha AS surf_ha,
       mean AS mean_ndvi, sqrt(variance) AS std_ndvi
FROM ({_CLASS_NDVI_STATS}) JOIN ({_CLASSES}) USING (code_cultu)
"""

PROFILE_CHART = f"""
SELECT code_cultu, period_start, {DATE_LABEL} AS date_label,
       legend || ' (n=' || n_parcels || ')' AS legend, color, mean_ndvi,
       mean_ndvi - std_ndvi AS band_low, mean_ndvi + std_ndvi AS band_high
FROM ({CLASS_PROFILE}) JOIN ({CLASS_LEGEND}) USING (code_cultu, n_parcels)
"""

CLASS_SAMPLE = f"""
WITH drawn AS (
    FROM ({LABELLED_PARCELS})
    QUALIFY row_number() OVER (PARTITION BY code_cultu ORDER BY md5('42:' || id_parcel)) <= 15)
SELECT code_cultu,
       (dense_rank() OVER (PARTITION BY code_cultu ORDER BY id_parcel))::INT AS sample_no,
       period_start, id_parcel, ndvi, mean AS class_mean
FROM drawn JOIN ({FILLED_SERIES}) USING (id_parcel)
JOIN ({_CLASS_NDVI_STATS}) USING (code_cultu, period_start)
"""

CLASS_SEPARABILITY = f"""
WITH curves AS MATERIALIZED (FROM ({_CLASS_NDVI_STATS}) WHERE variance IS NOT NULL)
SELECT a.code_cultu AS code_a, b.code_cultu AS code_b, period_start, a.mean - b.mean AS mean_gap,
       abs(mean_gap) / nullif(sqrt((a.variance + b.variance) / 2), 0) AS separation
FROM curves a JOIN curves b USING (period_start) WHERE a.code_cultu < b.code_cultu
"""
