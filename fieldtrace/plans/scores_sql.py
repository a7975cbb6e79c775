"""DuckDB SQL equivalents of the `scores` queries, using the default settings."""

from fieldtrace.plans.series_sql import BLOCK

SCORABLE_PREDICTIONS = f"""
SELECT DISTINCT * REPLACE (coalesce(surf_parc, 0) AS surf_parc), {BLOCK} AS block
FROM past_predictions WHERE code_cultu IS NOT NULL AND predicted IS NOT NULL
"""


def _aggregate_by_class(keys: str) -> str:
    return f"""
    SELECT {keys}, code, count(*) FILTER (code_cultu = code) AS support,
           count(*) FILTER (predicted = code) AS n_predicted,
           count(*) FILTER (code_cultu = code AND predicted = code) AS hits,
           sum(if(code_cultu = code, surf_parc, 0)) AS reel_ha,
           sum(if(predicted = code, surf_parc, 0)) AS pred_ha,
           sum(if(code_cultu = code, round(surf_parc * 100)::BIGINT, 0)) AS reel_ares,
           sum(if(predicted = code, round(surf_parc * 100)::BIGINT, 0)) AS pred_ares
    FROM ({SCORABLE_PREDICTIONS})
    JOIN (SELECT DISTINCT {keys}, unnest([code_cultu, predicted]) AS code FROM ({SCORABLE_PREDICTIONS}))
    USING ({keys}) GROUP BY ALL
    """


_CLASSES = _aggregate_by_class("model_name")

CONFUSION = f"""
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY support DESC, code))::INT AS rank
    FROM ({_CLASSES})),
cells AS (
    SELECT model_name, t.code AS code_cultu, p.code AS predicted, t.rank AS true_rank,
           p.rank AS predicted_rank, t.support
    FROM ranked t JOIN ranked p USING (model_name))
SELECT model_name, code_cultu, predicted, true_rank, predicted_rank, count(id_parcel) AS n_parcels,
       count(id_parcel) / nullif(max(support), 0) AS row_share
FROM cells LEFT JOIN ({SCORABLE_PREDICTIONS}) USING (model_name, code_cultu, predicted) GROUP BY ALL
"""

CLASS_REPORT = f"""
WITH scored AS (
    SELECT model_name, code, if(n_predicted = 0, 0, hits / n_predicted) AS p,
           if(support = 0, 0, hits / support) AS r, 2 * hits / (n_predicted + support) AS f,
           support AS n, hits
    FROM ({_CLASSES}))
SELECT model_name, 'class' AS row_kind, code AS code_cultu, p AS precision_score,
       r AS recall_score, f AS f1_score, n AS support FROM scored
UNION ALL
SELECT model_name, 'macro', '*', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scored GROUP BY 1
UNION ALL
SELECT model_name, 'weighted', '*', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT FROM scored GROUP BY 1
UNION ALL
SELECT model_name, 'accuracy', '*', sum(hits) / sum(n), sum(hits) / sum(n), sum(hits) / sum(n),
       sum(n)::BIGINT FROM scored GROUP BY 1
"""

_SCORES = """
sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
avg(2 * hits / (n_predicted + support)) AS f1
"""

CROSS_VALIDATION_SUMMARY = f"""
SELECT model_name, count(*) AS n_folds, pool.n AS n_parcels,
       avg(fold.accuracy) AS accuracy_mean, stddev_pop(fold.accuracy) AS accuracy_std,
       avg(fold.f1) AS f1_macro_mean, stddev_pop(fold.f1) AS f1_macro_std,
       pool.accuracy AS accuracy_pooled, pool.f1 AS f1_macro_pooled
FROM (SELECT model_name, fold_no, {_SCORES} FROM ({_aggregate_by_class("model_name, fold_no")})
      GROUP BY ALL) fold
JOIN (SELECT model_name, {_SCORES} FROM ({_CLASSES}) GROUP BY ALL) pool USING (model_name)
GROUP BY ALL
"""

ACREAGE = f"""
SELECT model_name, code AS code_cultu,
       (row_number() OVER (PARTITION BY model_name ORDER BY round(reel_ha, 2) DESC, code))::INT
       AS area_rank,
       reel_ha, pred_ha, 100 * (pred_ha - reel_ha) / nullif(reel_ha, 0) AS ecart_pct,
       avg(abs(ecart_pct)) OVER (PARTITION BY model_name) AS mean_abs_ecart_pct
FROM ({_CLASSES}) WHERE support > 0
"""

ACREAGE_BY_FAMILY = f"""
WITH crops AS (
    SELECT model_name, coalesce(crop_family, 'unknown') AS family, code, reel_ha, pred_ha
    FROM ({_CLASSES}) LEFT JOIN crop_codes ON code = code_cultu)
SELECT *, 100 * (pred_ha - reel_ha) / nullif(reel_ha, 0) AS ecart_pct
FROM (SELECT model_name, 'crop' AS row_kind, family AS crop_family, code AS code_cultu,
             reel_ha, pred_ha FROM crops
      UNION ALL
      SELECT model_name, 'family', family, '*', sum(reel_ha), sum(pred_ha) FROM crops GROUP BY ALL
      UNION ALL
      SELECT model_name, 'total', '*', '*', sum(reel_ha), sum(pred_ha) FROM crops GROUP BY ALL)
"""

ACREAGE_TEXTS = f"""
SELECT model_name, code_cultu, area_rank,
       code_cultu || ' — ' || coalesce(culture_label, code_cultu) AS crop_text,
       replace(format('{{:,}} ha', round_even(reel_ares / 100, 0)::BIGINT), ',', ' ') AS reel_text,
       replace(format('{{:,}} ha', round_even(pred_ares / 100, 0)::BIGINT), ',', ' ') AS pred_text,
       if(pred_ares < reel_ares, '-', '+')
       || round_even(100 * abs(pred_ares - reel_ares) / nullif(reel_ares, 0), 0)::BIGINT || ' %'
       AS ecart_text
FROM ({ACREAGE}) JOIN (SELECT * RENAME (code AS code_cultu) FROM ({_CLASSES}))
USING (model_name, code_cultu) LEFT JOIN crop_codes USING (code_cultu)
"""

BLOCK_ERRORS = f"""
WITH commonest AS (
    FROM (SELECT model_name, block, code_cultu AS top_true, predicted AS top_predicted,
                 count(*) AS n
          FROM ({SCORABLE_PREDICTIONS}) WHERE code_cultu != predicted GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, block ORDER BY n DESC, top_true, top_predicted) = 1)
SELECT model_name, block, count(*) AS n_parcels,
       count(*) FILTER (code_cultu != predicted) AS n_errors,
       avg((code_cultu != predicted)::INT) AS error_rate,
       sum(if(code_cultu != predicted, surf_parc, 0)) AS error_ha, top_true, top_predicted
FROM ({SCORABLE_PREDICTIONS}) LEFT JOIN commonest USING (model_name, block) GROUP BY ALL
"""

ERROR_PATCHES = f"""
WITH RECURSIVE errors AS MATERIALIZED (FROM ({SCORABLE_PREDICTIONS}) WHERE code_cultu != predicted),
links AS MATERIALIZED (
    SELECT model_name, a.id_parcel, b.id_parcel AS other
    FROM errors a JOIN errors b USING (model_name)
    WHERE pow(a.x_centroid - b.x_centroid, 2) + pow(a.y_centroid - b.y_centroid, 2) <= 200 * 200),
reached(model_name, origin, id_parcel) AS (
    SELECT model_name, id_parcel, id_parcel FROM errors
    UNION
    SELECT model_name, origin, other FROM reached JOIN links USING (model_name, id_parcel))
SELECT model_name, id_parcel, cluster_id, count(*) OVER patch AS cluster_size,
       sum(surf_parc) OVER patch AS cluster_ha
FROM (SELECT model_name, id_parcel, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN errors USING (model_name, id_parcel)
WINDOW patch AS (PARTITION BY model_name, cluster_id)
"""
