import csv
from pathlib import Path

import numpy as np
import pytest
from fieldtrace.operators.nearest import MAX_LEAF_SITES
from fieldtrace.plans import scores, scores_sql
from tests.builders import add_rows, collect_as_dict, prediction
from tests.comparison import assert_same_rows, run_duckdb_query

# C is never predicted, D never declared, and E has no declared area.
EDGE_CASE_PREDICTIONS = [
    *[prediction(1, "A", "A")] * 3,
    prediction(2, "A", "A", fold_no=1),
    prediction(3, "A", "B", fold_no=1, x_centroid=-1.0),
    prediction(4, "B", "D"),
    prediction(5, "C", "A"),
    prediction(6, "E", "E", surf_parc=None, y_centroid=2000.0),
    prediction(7, None, "A"),
    prediction(8, "A", None),
    prediction(1, "A", "A", model_name="always right"),
    prediction(1, None, None, model_name="never judged"),
]
CROP_CODES = [{"code_cultu": code, "crop_family": "cereal"} for code in "AB"] + [
    {"code_cultu": "C"}
]


@pytest.mark.parametrize(
    "query, sql",
    [
        (scores.confusion_matrix, scores_sql.CONFUSION),
        (scores.cv_score_summary, scores_sql.CROSS_VALIDATION_SUMMARY),
        (scores.acreage_comparison, scores_sql.ACREAGE),
        (scores.acreage_family_rollup, scores_sql.ACREAGE_BY_FAMILY),
        (scores.errors_by_block, scores_sql.BLOCK_ERRORS),
    ],
    ids=["confusion", "folds", "acreage", "families", "blocks"],
)
def test_queries_match_reference_sql_on_edge_case_predictions(
    spark, data_dir, query, sql
):
    add_rows(data_dir, past_predictions=EDGE_CASE_PREDICTIONS, crop_codes=CROP_CODES)
    assert_same_rows(query(spark, data_dir), run_duckdb_query(data_dir, sql))


def test_classification_report_matches_hand_computed_metrics(spark, data_dir):
    add_rows(data_dir, past_predictions=EDGE_CASE_PREDICTIONS)
    report_df = scores.classification_report(spark, data_dir).filter("model_name = 'm'")
    metrics = {
        key: row[3:]
        for key, row in collect_as_dict(report_df, "row_kind code_cultu").items()
    }
    assert metrics["class", "A"] == pytest.approx((2 / 3, 2 / 3, 2 / 3, 3))
    assert (metrics["class", "C"], metrics["class", "D"]) == (
        (0, 0, 0, 1),
        (0, 0, 0, 0),
    )
    assert metrics["macro", "*"] == pytest.approx((1 / 3, 1 / 3, 1 / 3, 6))
    assert (
        metrics["weighted", "*"]
        == metrics["accuracy", "*"]
        == pytest.approx((0.5, 0.5, 0.5, 6))
    )


def test_rollup_declared_and_predicted_totals_match_exactly(spark, sample_dir):
    totals = (
        scores.acreage_family_rollup(spark, sample_dir)
        .filter("row_kind = 'total'")
        .collect()
    )
    assert totals and all(
        row.reel_ha == row.pred_ha and row.ecart_pct == 0 for row in totals
    )


def test_acreage_report_rounds_half_to_even(spark, data_dir, workspace):
    cases = [("A", "A", 12344.49), ("A", "Z", 0.01), ("B", "B", 1.95), ("B", "Z", 0.05)]
    cases += [("C", "C", 2.0), ("D", "C", 0.07), ("D", "D", 1.43), ("E", "E", None)]
    add_rows(
        data_dir,
        past_predictions=[
            prediction(i, declared, predicted, surf_parc=area_ha)
            for i, (declared, predicted, area_ha) in enumerate(cases)
        ],
        crop_codes=[{"code_cultu": "A", "culture_label": 'Blé "dur"; hiver '}],
    )
    report_df = scores.acreage_report_text(spark, data_dir, workspace.path)
    assert collect_as_dict(
        report_df, "crop_text", "reel_text pred_text ecart_text"
    ) == {
        'A — Blé "dur"; hiver ': ("12 344 ha", "12 344 ha", "-0 %"),
        "B — B": ("2 ha", "2 ha", "-2 %"),
        "C — C": ("2 ha", "2 ha", "+4 %"),
        "D — D": ("2 ha", "1 ha", "-5 %"),
        "E — E": ("0 ha", "0 ha", None),
    }
    (part_file,) = Path(workspace.path).glob("acreage_report/*/*.csv")
    csv_rows = list(
        csv.DictReader(part_file.read_text("utf-8").splitlines(), delimiter=";")
    )
    assert [row["area_rank"] for row in csv_rows] == list("12345")
    assert csv_rows[0]["crop_text"] == 'A — Blé "dur"; hiver '


def test_error_clusters_handle_long_chains_and_dense_regions(spark, data_dir):
    rng = np.random.default_rng(10)
    points = np.concatenate(
        [
            [(120.0 * i, 160.0 * i) for i in range(-30, 30)],
            [(120.0 * 30, 160.0 * 30 + 0.0625)],
            rng.uniform(10_000, 13_000, (200, 2)),
            rng.normal((-9000, 70), 4, (2 * MAX_LEAF_SITES, 2)),
            rng.normal((-9210, 70), 4, (2 * MAX_LEAF_SITES, 2)),
            rng.normal((-9460, 70), 4, (2 * MAX_LEAF_SITES, 2)),
        ]
    )
    indexed_centroids = enumerate(np.round(rng.permutation(points) * 16) / 16)
    predictions = [
        prediction(i, "A", "B", x_centroid=x, y_centroid=y)
        for i, (x, y) in indexed_centroids
    ]
    predictions += [
        prediction(-1, "A", "A", x_centroid=-9330.0),
        prediction(0, "A", "B", model_name="other"),
    ]
    add_rows(data_dir, past_predictions=predictions)
    clusters_df = scores.error_clusters(spark, data_dir)
    assert_same_rows(clusters_df, run_duckdb_query(data_dir, scores_sql.ERROR_PATCHES))
    assert {60, 2 * MAX_LEAF_SITES, 4 * MAX_LEAF_SITES} <= {
        row.cluster_size for row in clusters_df.collect()
    }
