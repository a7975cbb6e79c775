"""DuckDB SQL reference queries for `blocks`, using the default settings."""

from fieldtrace.plans.series_sql import HOLDOUT_SPLIT, LABELLED_PARCELS

BLOCK_SUMMARY = f"""
SELECT block, count(*) AS n_parcels, count(DISTINCT code_cultu) AS n_classes,
       sum(surf_parc) AS surf_ha
FROM ({LABELLED_PARCELS}) GROUP BY ALL
"""

SPLIT_MAP = f"""
SELECT id_parcel, block, split, if(split = 'train', '#3987e5', '#d95926') AS color
FROM ({HOLDOUT_SPLIT}) SEMI JOIN parcels USING (id_parcel)
"""

_FOLD_CTES = f"""
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT block, n_parcels, row_number() OVER (ORDER BY n_parcels DESC, block) AS turn
    FROM ({BLOCK_SUMMARY})),
dealt(turn, fold_no, loads) AS (
    SELECT 0::BIGINT, NULL::INT, [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT queue.turn, list_position(loads, list_min(loads)) - 1,
           [loads[no] + if(no = list_position(loads, list_min(loads)), n_parcels, 0)
            FOR no IN range(1, 6)]
    FROM dealt JOIN queue ON queue.turn = dealt.turn + 1),
folded AS MATERIALIZED (
    SELECT id_parcel, block, fold_no, code_cultu, x_centroid AS x, y_centroid AS y
    FROM ({LABELLED_PARCELS}) JOIN queue USING (block) JOIN dealt USING (turn))
"""

GROUP_FOLDS = f"{_FOLD_CTES} SELECT id_parcel, block, fold_no FROM folded"

CLASS_WEIGHTS = f"""
{_FOLD_CTES}
SELECT *, sum(n_train) OVER fold / (count(nullif(n_train, 0)) OVER fold * nullif(n_train, 0))
          AS class_weight
FROM (SELECT held.fold_no, code_cultu, count(*) FILTER (folded.fold_no != held.fold_no) AS n_train,
             count(*) FILTER (folded.fold_no = held.fold_no) AS n_test
      FROM folded, (SELECT DISTINCT fold_no FROM folded) held GROUP BY ALL)
WINDOW fold AS (PARTITION BY fold_no)
"""

NEAREST_IN_OTHER_FOLD = f"""
{_FOLD_CTES},
nearest AS (
    SELECT a.id_parcel, b.id_parcel AS neighbour_id,
           sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance_m,
           a.code_cultu = b.code_cultu AS same_crop
    FROM folded a JOIN folded b ON b.x BETWEEN a.x - 2000 AND a.x + 2000
    WHERE a.fold_no != b.fold_no AND distance_m <= 2000
    QUALIFY row_number() OVER (PARTITION BY a.id_parcel ORDER BY distance_m, b.id_parcel) = 1)
SELECT id_parcel, fold_no, neighbour_id, distance_m, same_crop
FROM folded LEFT JOIN nearest USING (id_parcel)
"""
