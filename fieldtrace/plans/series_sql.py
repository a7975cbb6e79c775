"""DuckDB SQL equivalents of the `series` queries, using the default settings."""

from fieldtrace.plans.catalog_sql import PERIODS
from fieldtrace.settings import DEFAULTS

BLOCK = (
    "concat(floor(x_centroid / 2000)::BIGINT, '_', floor(y_centroid / 2000)::BIGINT)"
)

DATE_LABEL = """
strftime(period_start, '%d ')
|| split('jan fév mar avr mai jui jul aoû sep oct nov déc', ' ')[month(period_start)]
"""

OBSERVATIONS = f"""
SELECT DISTINCT id_parcel, period_no, period_start, ndvi
FROM archive_series JOIN ({PERIODS}) USING (period_start) WHERE NOT isnan(ndvi)
"""

OBSERVED_PARCELS = (
    f"SELECT * FROM archive_parcels SEMI JOIN ({OBSERVATIONS}) USING (id_parcel)"
)

LABELLED_PARCELS = f"""
SELECT *, {BLOCK} AS block FROM ({OBSERVED_PARCELS}) WHERE code_cultu IS NOT NULL
"""

HOLDOUT_SPLIT = f"""
SELECT id_parcel, block,
       if(dense_rank() OVER (ORDER BY md5('42:' || block))
          <= ceil(count(DISTINCT block) OVER () / 4), 'test', 'train') AS split
FROM ({LABELLED_PARCELS})
"""


def _filled_series_as_of(cutoffs_sql: str) -> str:
    return f"""
    WITH visible AS (
        SELECT id_parcel, cutoff, period_no, period_start, ndvi AS seen,
               if(ndvi IS NULL, NULL, period_no) AS seen_no
        FROM (FROM ({OBSERVED_PARCELS}), ({cutoffs_sql}), ({PERIODS}) WHERE period_start <= cutoff)
        LEFT JOIN ({OBSERVATIONS}) USING (id_parcel, period_no, period_start)),
    flanked AS (
        SELECT *, last_value(seen IGNORE NULLS) OVER up_to AS v0, max(seen_no) OVER up_to AS k0,
               last_value(seen IGNORE NULLS) OVER down_to AS v1, min(seen_no) OVER down_to AS k1
        FROM visible
        WINDOW up_to AS (PARTITION BY id_parcel, cutoff ORDER BY period_no),
               down_to AS (PARTITION BY id_parcel, cutoff ORDER BY period_no DESC))
    SELECT id_parcel, cutoff, period_start, seen IS NULL AS is_filled,
           coalesce(seen, v0 + (v1 - v0) * (period_no - k0) / (k1 - k0), v0, v1) AS ndvi
    FROM flanked
    """


FILLED_SERIES = f"""
SELECT id_parcel, period_start, ndvi, is_filled
FROM ({_filled_series_as_of("SELECT DATE '2024-08-27' AS cutoff")})
"""

SERIES_AT_CUTOFFS = f"""
SELECT id_parcel, cutoff, period_start, ndvi
FROM ({_filled_series_as_of(f"SELECT period_start AS cutoff FROM ({PERIODS})")})
"""

IMPUTED_AT_CUTOFFS = f"""
SELECT id_parcel, cutoff, period_start, split, known IS NULL AS was_missing,
       coalesce(known, median(if(split = 'train', known, NULL))
                       OVER (PARTITION BY cutoff, period_start)) AS ndvi
FROM (SELECT * RENAME (ndvi AS known) FROM ({SERIES_AT_CUTOFFS}))
JOIN ({HOLDOUT_SPLIT}) USING (id_parcel)
"""

SEASON_FEATURES = f"""
SELECT id_parcel, max(ndvi) AS ndvi_max, min(ndvi) AS ndvi_min,
       ndvi_max - ndvi_min AS ndvi_amplitude,
       dayofyear(first(period_start ORDER BY ndvi DESC, period_start))::INT AS doy_pic,
       max(ndvi) FILTER (period_start = '2024-04-14')
       - max(ndvi) FILTER (period_start = '2023-11-01') AS pente_printemps
FROM ({FILLED_SERIES}) GROUP BY id_parcel
"""

_DATE_COLUMNS = ", ".join(
    f"max(ndvi) FILTER (period_start = '{day}') AS ndvi_{day:%Y%m%d}"
    for day in DEFAULTS.season.period_starts
)

WIDE_SIGNATURES = f"""
SELECT id_parcel, code_cultu, culture_label, surf_parc, x_centroid, y_centroid, {_DATE_COLUMNS}
FROM ({FILLED_SERIES}) JOIN archive_parcels USING (id_parcel)
LEFT JOIN crop_codes USING (code_cultu) GROUP BY ALL
"""

PRIOR_SERIES = r"""
SELECT id_parcel, strptime(name, 'ndvi_%Y%m%d')::DATE AS period_start,
       (dense_rank() OVER (ORDER BY name) - 1)::INT AS period_no, code_cultu,
       if(isnan(value), NULL, value) AS ndvi
FROM prior_season UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^ndvi_\d{8}$')))
"""

PERIOD_COVERAGE = f"""
WITH seen AS (
    SELECT period_start, ndvi,
           count(ndvi) OVER (PARTITION BY id_parcel ORDER BY period_no) AS so_far
    FROM (FROM archive_parcels, ({PERIODS}))
    LEFT JOIN ({OBSERVATIONS}) USING (id_parcel, period_no, period_start))
SELECT period_start, {DATE_LABEL} AS date_label,
       count(*) AS n_parcels, count(ndvi) AS n_observed, n_observed / n_parcels AS observed_share,
       count(*) FILTER (so_far = 0) AS n_unseen
FROM seen GROUP BY period_start
"""

HARVEST_DATES = f"""
WITH peaks AS (
    SELECT id_parcel, first(period_start ORDER BY ndvi DESC, period_start) AS peak_period
    FROM ({OBSERVATIONS}) SEMI JOIN archive_parcels USING (id_parcel) GROUP BY ALL),
falls AS (
    SELECT id_parcel, period_start AS last_green_period,
           lead(period_start) OVER in_time AS harvest_period,
           (ndvi - lead(ndvi) OVER in_time) / (harvest_period - period_start) AS fall_per_day
    FROM ({OBSERVATIONS}) JOIN peaks USING (id_parcel) WHERE period_start >= peak_period
    WINDOW in_time AS (PARTITION BY id_parcel ORDER BY period_start)),
steepest AS (
    FROM falls WHERE fall_per_day > 0
    QUALIFY fall_per_day >= max(fall_per_day) OVER (PARTITION BY id_parcel) - 1e-12)
SELECT * FROM peaks LEFT JOIN steepest USING (id_parcel)
QUALIFY row_number() OVER (PARTITION BY id_parcel ORDER BY last_green_period) = 1
"""

CHANGE_BETWEEN_SEASONS = f"""
WITH now AS (
    SELECT {BLOCK} AS block, period_no, count(*) AS n, avg(ndvi) AS mean
    FROM ({OBSERVATIONS}) JOIN archive_parcels USING (id_parcel) GROUP BY ALL),
earlier AS (
    SELECT {BLOCK} AS block, period_no, count(*) AS n, avg(ndvi) AS mean
    FROM ({PRIOR_SERIES}) JOIN prior_season USING (id_parcel) WHERE ndvi IS NOT NULL GROUP BY ALL)
SELECT block, period_no, coalesce(now.n, 0) AS n_current, coalesce(earlier.n, 0) AS n_prior,
       now.mean AS mean_current, earlier.mean AS mean_prior, now.mean - earlier.mean AS ndvi_change
FROM now FULL JOIN earlier USING (block, period_no)
"""
