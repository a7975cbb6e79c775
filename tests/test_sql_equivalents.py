"""Compare each query that has a SQL equivalent against DuckDB on the sample tables."""

import pytest

from fieldtrace.plans import (
    blocks,
    blocks_sql,
    catalog,
    catalog_sql,
    classes,
    classes_sql,
    imagery,
    imagery_sql,
    register,
    register_sql,
    scores,
    scores_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_same_rows, run_duckdb_query

SQL_EQUIVALENTS = {
    catalog.zone_bbox_lonlat: catalog_sql.ZONE_BOXES,
    catalog.scene_search: catalog_sql.SEARCHED_SCENES,
    catalog.zone_scene_coverage: catalog_sql.SCENE_COVERAGE,
    catalog.scene_item_ingest: catalog_sql.PARSED_ITEMS,
    catalog.scene_catalog_merge: catalog_sql.MERGED_CATALOGUE,
    catalog.current_catalog_search: catalog_sql.SEARCHED_PRODUCTS,
    imagery.zone_pixel_load: imagery_sql.LOADED_PIXELS,
    imagery.solar_day_mosaic: imagery_sql.DAILY_MOSAIC,
    imagery.masked_ndvi: imagery_sql.PIXEL_NDVI,
    imagery.mask_reason_counts: imagery_sql.MASK_REASONS,
    imagery.build_ndvi_cube: imagery_sql.CUBE,
    imagery.incremental_cube_upsert: imagery_sql.CUBE,
    imagery.valid_pixel_fraction: imagery_sql.VALID_FRACTIONS,
    imagery.composite_nearest_date: imagery_sql.NEAREST_COMPOSITE,
    imagery.cube_raster_export: imagery_sql.RASTER_TILES,
    register.register_ingest: register_sql.REGISTER_WITH_BOUNDS,
    register.register_geometry_check: register_sql.OUTLINE_CHECKS,
    register.parcel_outlines_lonlat: register_sql.POINTS_IN_DEGREES,
    register.parcel_filter: register_sql.CROP_PARCELS,
    register.zone_parcel_scan: register_sql.PARCELS_NEAR_ZONES,
    register.target_classes: register_sql.TARGET_CLASSES,
    register.parcel_pixels: register_sql.CELL_OWNERS,
    register.parcels_without_pixels: register_sql.PARCELS_WITHOUT_CELLS,
    register.parcel_zonal_stats: register_sql.ZONAL_STATISTICS,
    register.parcel_funnel: register_sql.PARCELS_PER_STAGE,
    register.extract_parcel_signatures: register_sql.PARCEL_SIGNATURES,
    register.kept_outlines_geopackage: register_sql.OBSERVED_WITH_BOUNDS,
    series.gap_fill: series_sql.FILLED_SERIES,
    series.asof_gap_fill: series_sql.SERIES_AT_CUTOFFS,
    series.asof_train_median_impute: series_sql.IMPUTED_AT_CUTOFFS,
    series.season_features: series_sql.SEASON_FEATURES,
    series.signatures_wide_export: series_sql.WIDE_SIGNATURES,
    series.wide_signatures_to_long: series_sql.PRIOR_SERIES,
    series.period_coverage: series_sql.PERIOD_COVERAGE,
    series.harvest_date_detection: series_sql.HARVEST_DATES,
    series.interannual_ndvi_change: series_sql.CHANGE_BETWEEN_SEASONS,
    classes.class_summary: classes_sql.CLASS_SUMMARY,
    classes.class_legend: classes_sql.CLASS_LEGEND,
    classes.class_signature_profile: classes_sql.CLASS_PROFILE,
    classes.class_profile_chart: classes_sql.PROFILE_CHART,
    classes.class_sample: classes_sql.CLASS_SAMPLE,
    classes.class_separability_by_period: classes_sql.CLASS_SEPARABILITY,
    blocks.spatial_blocks: blocks_sql.BLOCK_SUMMARY,
    blocks.spatial_holdout_split: series_sql.HOLDOUT_SPLIT,
    blocks.holdout_split_map: blocks_sql.SPLIT_MAP,
    blocks.spatial_group_folds: blocks_sql.GROUP_FOLDS,
    blocks.fold_class_weights: blocks_sql.CLASS_WEIGHTS,
    blocks.fold_neighbour_leakage: blocks_sql.NEAREST_IN_OTHER_FOLD,
    scores.confusion_matrix: scores_sql.CONFUSION,
    scores.classification_report: scores_sql.CLASS_REPORT,
    scores.cv_score_summary: scores_sql.CROSS_VALIDATION_SUMMARY,
    scores.acreage_comparison: scores_sql.ACREAGE,
    scores.acreage_family_rollup: scores_sql.ACREAGE_BY_FAMILY,
    scores.acreage_report_text: scores_sql.ACREAGE_TEXTS,
    scores.errors_by_block: scores_sql.BLOCK_ERRORS,
    scores.error_clusters: scores_sql.ERROR_PATCHES,
    streams.stream_scene_catalog: streams_sql.LATEST_PRODUCTS,
    streams.stream_ndvi_composites: imagery_sql.CUBE,
    streams.stream_parcel_scene_ndvi: streams_sql.PARCEL_READINGS,
    streams.stream_parcel_season_state: streams_sql.PARCEL_STATES,
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_sql_equivalent(spark, sample_dir, query):
    expected = run_duckdb_query(sample_dir, SQL_EQUIVALENTS[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, sample_dir), expected)
