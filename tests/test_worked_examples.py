"""Test reports on a small synthetic dataset against hand-calculated results."""

import math
from datetime import date

import pandas as pd
import pytest

from fieldtrace.functions.display import CLASS_COLORS
from fieldtrace.plans import blocks, catalog, classes, imagery, register, scores, series
from fieldtrace.settings import Season, Settings
from fieldtrace.sources.tables import table_path
from tests import builders
from tests.builders import (
    DATES,
    X0,
    Y0,
    add_rows,
    make_archive_parcel,
    collect_as_dict,
    make_pixel,
    prediction,
    make_scene,
)

# Use only two periods to keep the expected results short.
SHORT_SEASON_SETTINGS = Settings(
    season=Season(DATES[0], DATES[1]), min_parcels_per_class=1
)
FIRST, SECOND = DATES[:2]
DAY = date(2023, 11, 2)
EXPECTED_STDDEV = math.sqrt(0.02)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("examples"))
    ndvi_by_parcel = {
        1: {0: 0.2, 1: 0.6},
        2: {0: 0.4, 1: 0.8},
        3: {1: 0.1},
        4: {0: 0.3},
        5: {0: 0.9},
    }
    add_rows(
        path,
        zones=[builders.make_zone()],
        scenes=[
            make_scene(1, "2023-11-02T11:00", cloud_cover=5.0),
            make_scene(2, "2023-11-02T10:00"),
            make_scene(3, "2023-11-03T10:00", cloud_cover=60.0),
        ],
        pixels=[
            *[make_pixel(1, 0.9, 2, 2)] * 2,
            make_pixel(2, 0.2, 2, 2),
            make_pixel(1, 0.4, 3, 2),
            make_pixel(3, 0.5, 3, 2),
            make_pixel(1, 0.5, -1, 2),
        ],
        parcels=[
            builders.make_parcel(i, builders.make_rectangle(0, 0, 100, 100))
            for i in (1, 2, 3, 4)
        ],
        crop_codes=[{"code_cultu": "A", "culture_label": "Alfalfa"}],
        archive_parcels=[
            make_archive_parcel(1, "A", 0),
            make_archive_parcel(2, "A", 1999),
            make_archive_parcel(3, "B", 5),
            make_archive_parcel(4, "B", -1),
            make_archive_parcel(5, None, 2000),
            make_archive_parcel(6, "A", 0),
        ],
        archive_series=[
            row
            for i in ndvi_by_parcel
            for row in builders.make_readings(i, ndvi_by_parcel[i]) * 2
        ],
        past_predictions=[
            *[prediction(1, "A", "A")] * 2,
            prediction(2, "A", "B", surf_parc=6.0),
            prediction(3, "B", "B", fold_no=1, x_centroid=2000.0),
            prediction(4, "B", None),
        ],
    )
    prior_rows = [
        {**make_archive_parcel(1), "ndvi_20221101": 0.1, "ndvi_20221116": math.nan}
    ]
    pd.DataFrame(prior_rows).to_parquet(table_path(path, "prior_season"))
    return path


EXAMPLES = {
    imagery.zone_pixel_load: (
        "scene_id x y solar_day b08",
        [
            (1, X0 + 25, Y0 + 25, DAY, 2900),
            (1, X0 + 35, Y0 + 25, DAY, 2400),
            (2, X0 + 25, Y0 + 25, DAY, 2200),
        ],
    ),
    imagery.solar_day_mosaic: ("scene_id b08 n_scenes", [(1, 2400, 1), (2, 2200, 2)]),
    catalog.zone_scene_coverage: (
        "period_start n_scenes n_days best_scene_id min_cloud_cover",
        [(FIRST, 2, 1, 1, 5.0), (SECOND, 0, 0, None, None)],
    ),
    register.parcel_zonal_stats: (
        "id_parcel period_start n_cells n_valid mean_ndvi min_ndvi max_ndvi std_ndvi",
        [(4, FIRST, 64, 2, 0.3, 0.2, 0.4, EXPECTED_STDDEV)],
    ),
    series.period_coverage: (
        "date_label n_parcels n_observed observed_share n_unseen",
        [("01 nov", 6, 4, 4 / 6, 2), ("16 nov", 6, 3, 0.5, 1)],
    ),
    series.interannual_ndvi_change: (
        "block period_no n_current n_prior mean_current ndvi_change",
        [
            ("-1_0", 0, 1, 0, 0.3, None),
            ("0_0", 0, 2, 1, 0.3, 0.2),
            ("0_0", 1, 3, 0, 0.5, None),
            ("1_0", 0, 1, 0, 0.9, None),
        ],
    ),
    classes.class_summary: (
        "culture_label n_parcels total_ha sort_no",
        [("Alfalfa", 2, 4.0, 1)],
    ),
    classes.class_signature_profile: (
        "class_rank period_start culture_label n_parcels surf_ha mean_ndvi std_ndvi",
        [
            (1, FIRST, "Alfalfa", 2, 4.0, 0.3, EXPECTED_STDDEV),
            (1, SECOND, "Alfalfa", 2, 4.0, 0.7, EXPECTED_STDDEV),
            (2, FIRST, None, 2, 4.0, 0.2, EXPECTED_STDDEV),
            (2, SECOND, None, 2, 4.0, 0.2, EXPECTED_STDDEV),
        ],
    ),
    classes.class_profile_chart: (
        "legend date_label color band_low band_high",
        [
            (
                "A — Alfalfa (n=2)",
                "01 nov",
                CLASS_COLORS[0],
                0.3 - EXPECTED_STDDEV,
                0.3 + EXPECTED_STDDEV,
            ),
            (
                "A — Alfalfa (n=2)",
                "16 nov",
                CLASS_COLORS[0],
                0.7 - EXPECTED_STDDEV,
                0.7 + EXPECTED_STDDEV,
            ),
            (
                "B — B (n=2)",
                "01 nov",
                CLASS_COLORS[1],
                0.2 - EXPECTED_STDDEV,
                0.2 + EXPECTED_STDDEV,
            ),
            (
                "B — B (n=2)",
                "16 nov",
                CLASS_COLORS[1],
                0.2 - EXPECTED_STDDEV,
                0.2 + EXPECTED_STDDEV,
            ),
        ],
    ),
    classes.class_separability_by_period: (
        "code_a code_b period_start mean_gap separation",
        [
            ("A", "B", FIRST, 0.1, 0.1 / EXPECTED_STDDEV),
            ("A", "B", SECOND, 0.5, 0.5 / EXPECTED_STDDEV),
        ],
    ),
    blocks.spatial_blocks: (
        "block n_parcels n_classes surf_ha",
        [("-1_0", 1, 1, 2.0), ("0_0", 3, 2, 6.0)],
    ),
}
PREDICTION_LOG_EXAMPLES = {
    scores.confusion_matrix: (
        "code_cultu predicted true_rank predicted_rank n_parcels row_share",
        [
            ("A", "A", 1, 1, 1, 0.5),
            ("A", "B", 1, 2, 1, 0.5),
            ("B", "A", 2, 1, 0, 0.0),
            ("B", "B", 2, 2, 1, 1.0),
        ],
    ),
    scores.cv_score_summary: (
        "n_folds accuracy_mean accuracy_std f1_macro_mean f1_macro_std accuracy_pooled",
        [(2, 0.75, 0.25, 2 / 3, 1 / 3, 2 / 3)],
    ),
    scores.acreage_comparison: (
        "code_cultu area_rank reel_ha pred_ha ecart_pct mean_abs_ecart_pct",
        [("A", 1, 8.0, 2.0, -75.0, 187.5), ("B", 2, 2.0, 8.0, 300.0, 187.5)],
    ),
    scores.errors_by_block: (
        "block n_parcels n_errors error_rate error_ha top_true top_predicted",
        [("0_0", 2, 1, 0.5, 6.0, "A", "B"), ("1_0", 1, 0, 0.0, 0.0, None, None)],
    ),
}


@pytest.mark.parametrize(
    "query", [*EXAMPLES, *PREDICTION_LOG_EXAMPLES], ids=lambda query: query.__name__
)
def test_report_matches_expected_rows(spark, folder, query):
    columns, expected = (EXAMPLES | PREDICTION_LOG_EXAMPLES)[query]
    report_df = (
        query(spark, folder, SHORT_SEASON_SETTINGS)
        if query in EXAMPLES
        else query(spark, folder)
    )
    actual = sorted(map(tuple, report_df.select(columns.split()).collect()))
    assert actual == [pytest.approx(row) for row in expected]


def test_class_sample_includes_full_class_mean(spark, folder):
    sample_df = classes.class_sample(
        spark, folder, SHORT_SEASON_SETTINGS, size=1
    ).where(f"period_start = '{SECOND}'")
    rows = collect_as_dict(sample_df, "code_cultu")
    assert (rows["A"].id_parcel, rows["A"].ndvi) in [(1, 0.6), (2, 0.8)]
    assert (rows["B"].id_parcel, rows["B"].ndvi) in [(3, 0.1), (4, 0.3)]
    assert [rows[code].class_mean for code in "AB"] == pytest.approx([0.7, 0.2])


def test_imputation_uses_only_training_block_in_split_map(spark, data_dir):
    ndvi_by_parcel = {1: {0: 0.1}, 2: {0: 0.2}, 3: {1: 0.5}, 4: {0: 0.7}, 5: {0: 0.9}}
    add_rows(
        data_dir,
        archive_parcels=[make_archive_parcel(i, x=i * 500) for i in ndvi_by_parcel],
        archive_series=[
            row
            for i in ndvi_by_parcel
            for row in builders.make_readings(i, ndvi_by_parcel[i])
        ],
        parcels=[builders.make_parcel(i) for i in ndvi_by_parcel],
    )
    splits = collect_as_dict(
        blocks.holdout_split_map(spark, data_dir, SHORT_SEASON_SETTINGS),
        "id_parcel",
        "split color",
    )
    assert splits[1] == splits[2] == splits[3] and splits[4] == splits[5]
    assert {splits[1], splits[4]} == {
        ("train", CLASS_COLORS[0]),
        ("test", CLASS_COLORS[1]),
    }

    imputed_df = series.asof_train_median_impute(
        spark, data_dir, SHORT_SEASON_SETTINGS
    ).where("was_missing")
    train_median = 0.15 if splits[1][0] == "train" else 0.8
    assert collect_as_dict(imputed_df, "id_parcel cutoff", "ndvi") == {
        (3, FIRST): pytest.approx(train_median)
    }
