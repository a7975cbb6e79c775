"""Test the classifiers on synthetic crops with known differences in their NDVI time series."""

import threading
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldtrace.jobs import training
from fieldtrace.learning.estimators import BoostedTrees
from fieldtrace.learning.features import all_features
from fieldtrace.learning.models import (
    LEARNERS,
    FeatureMismatchError,
    fit_forest,
    stratified_sample,
)
from fieldtrace.plans import inputs
from fieldtrace.session import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    create_local_dataframe,
)
from fieldtrace.settings import BoostingSettings, ForestSettings, Season, Settings
from fieldtrace.sources.tables import table_path
from fieldtrace.sources.wide import Signatures
from tests.builders import (
    DATES,
    add_rows,
    make_archive_parcel,
    collect_as_dict,
    make_parcel,
    make_readings,
    make_rectangle,
)

SHORT_SEASON_SETTINGS = Settings(
    season=Season(DATES[0], DATES[3]),
    forest=ForestSettings(n_trees=30),
    boosting=BoostingSettings(n_iterations=2, max_depth=2),
    permutation_repeats=3,
)
FEATURES = all_features(4)

# Period 0 is null (cloudy), period 1 is constant, period 2 separates the crops, period 3 is noise.
NDVI_BY_CROP = {"A": 0.3, "B": 0.5, "C": 0.7}
N_PARCELS = 240
MISDECLARED = 0
UNDECLARED = range(240, 252)
UNSEEN = 252


def true_crop(parcel_id: int) -> str:
    return "AABC"[parcel_id % 4]


def make_ndvi_series(rng: np.random.Generator, parcel_id: int) -> list:
    return [
        None,
        0.1,
        NDVI_BY_CROP[true_crop(parcel_id)] + rng.normal(0, 0.01),
        rng.uniform(0.8, 0.9),
    ]


@pytest.fixture(scope="module")
def farm_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("farm"))
    rng = np.random.default_rng(12)
    declared_crops = {i: true_crop(i) for i in (*range(N_PARCELS), UNSEEN)} | {
        MISDECLARED: "C"
    }
    add_rows(
        data_dir,
        archive_parcels=[
            make_archive_parcel(i, declared_crops.get(i), i * 100.0)
            for i in range(UNSEEN + 1)
        ],
        archive_series=[
            row
            for i in range(UNSEEN)
            for row in make_readings(i, dict(enumerate(make_ndvi_series(rng, i))))
        ],
        parcels=[
            make_parcel(1, rings=None),
            *(make_parcel(i, make_rectangle(0, 0, 9, 9)) for i in range(2, 300)),
        ],
        crop_codes=[{"code_cultu": "A", "culture_label": "Alfalfa"}],
    )
    ndvi_cols = [
        f"ndvi_{day:%Y%m%d}"
        for day in Season(date(2022, 11, 1), date(2022, 12, 16)).period_starts
    ]
    prior_rows = [
        {
            **make_archive_parcel(i, true_crop(i) if i else None),
            **dict(zip(ndvi_cols, make_ndvi_series(rng, i))),
        }
        for i in range(120)
    ]
    prior_pdf = pd.DataFrame(
        [*prior_rows, make_archive_parcel(999, "never seen")]
    ).astype(dict.fromkeys(ndvi_cols, float))
    prior_pdf.to_parquet(table_path(data_dir, "prior_season"))
    return data_dir


def compute_true_accuracy(predictions_df) -> float:
    predicted = collect_as_dict(predictions_df, "id_parcel", "predicted")
    return np.mean(
        [code == true_crop(parcel_id) for parcel_id, code in predicted.items()]
    )


@pytest.mark.parametrize("fit", LEARNERS.values(), ids=list(LEARNERS))
def test_predictions_are_unaffected_by_row_order_partitioning_and_reload(
    spark, farm_dir, workspace, fit
):
    archive = inputs.load_archive_signatures(spark, farm_dir, SHORT_SEASON_SETTINGS)
    train_df = training.build_labelled_features(archive, SHORT_SEASON_SETTINGS)
    training.save_model(
        workspace,
        fit(
            train_df.orderBy(F.rand(1)).repartition(5), FEATURES, SHORT_SEASON_SETTINGS
        ),
    )
    reloaded_model = training.load_model(workspace)
    probabilities = [
        collect_as_dict(model.predict(train_df), "id_parcel", "probabilities")
        for model in (fit(train_df, FEATURES, SHORT_SEASON_SETTINGS), reloaded_model)
    ]
    assert probabilities[0] == probabilities[1]

    with pytest.raises(FeatureMismatchError):
        reloaded_model.predict(train_df.drop("doy_pic"))
    with pytest.raises(FeatureMismatchError):
        training.score_signatures(
            reloaded_model, Signatures(archive.rows, DATES), SHORT_SEASON_SETTINGS
        )


def test_forest_uses_balanced_class_weights(spark):
    # At value 1.0, A outnumbers B two to one, but these rows are all of B and only 10% of A.
    samples = [("A", 0.0)] * 180 + [("A", 1.0)] * 20 + [("B", 1.0)] * 10
    rows = [(i, *sample) for i, sample in enumerate(samples)]
    df = create_local_dataframe(
        spark, rows, "id_parcel bigint, code_cultu string, value double"
    )
    predicted = collect_as_dict(
        fit_forest(df, ["value"], SHORT_SEASON_SETTINGS).predict(df),
        "id_parcel",
        "predicted",
    )
    assert (predicted[0], predicted[180]) == ("A", "B")


def test_forest_is_accurate_with_many_classes(spark):
    rng = np.random.default_rng(3)
    feature_cols = [f"value_{i}" for i in range(12)]
    centres = rng.uniform(0, 1, (110, len(feature_cols)))
    samples = np.repeat(centres, 10, axis=0) + rng.normal(
        0, 0.005, (1100, len(feature_cols))
    )
    schema = ", ".join(
        [
            "id_parcel bigint, code_cultu string",
            *(f"{name} double" for name in feature_cols),
        ]
    )
    rows = [(i, f"crop {i // 10}", *sample) for i, sample in enumerate(samples)]
    df = create_local_dataframe(spark, rows, schema)
    model = fit_forest(df, feature_cols, Settings(forest=ForestSettings(n_trees=10)))
    assert model.predict(df).where("predicted = code_cultu").count() >= 0.95 * len(rows)


def test_max_bins_is_independent_of_training_set_size(spark):
    # Two crops alternate across 128 perfectly separable intervals of ten parcels each.
    df = spark.range(1280).selectExpr(
        "id as id_parcel",
        "if(id % 20 < 10, 'A', 'B') as code_cultu",
        "double(id) as value",
    )
    small_model, large_model = (
        fit_forest(train_df, ["value"], SHORT_SEASON_SETTINGS)
        for train_df in (df.limit(100), df)
    )
    assert large_model.predict(df).where("predicted != code_cultu").count() == 0
    assert (
        small_model.pipeline.stages[-1].getMaxBins()
        == large_model.pipeline.stages[-1].getMaxBins()
    )


def test_stratified_sample_preserves_class_proportions_and_rare_classes(spark):
    class_counts = {"A": 6000, "B": 3965, "C": 30, "D": 5}
    label_expr = "if(id < 6000, 'A', if(id < 9965, 'B', if(id < 9995, 'C', 'D')))"
    df = spark.range(10_000).selectExpr(
        "id as id_parcel", f"{label_expr} as code_cultu"
    )

    def collect_sample(parcels_df, seed: int) -> dict:
        settings = Settings(max_training_rows=500, seed=seed)
        return collect_as_dict(
            stratified_sample(parcels_df, class_counts, settings),
            "id_parcel",
            "code_cultu",
        )

    sample = collect_sample(df, 1)
    assert pd.Series(sample).value_counts().to_dict() == {
        "A": 300,
        "B": 198,
        "C": 20,
        "D": 5,
    }
    assert sample == collect_sample(df.repartition(3), 1) != collect_sample(df, 2)


def test_boosting_stops_early_when_validation_loss_plateaus(spark):
    noise_df = spark.range(200).selectExpr(
        "id as id_parcel",
        "if(id % 2 = 0, 'A', 'B') as code_cultu",
        "double(hash(id)) as value",
    )
    _, *ensembles = LEARNERS["boosting"](
        noise_df, ["value"], Settings()
    ).pipeline.stages
    assert {(model.getMaxIter(), model.getNumTrees < 10) for model in ensembles} == {
        (100, True)
    }


def test_forest_training_is_not_blocked_by_boosting(spark, monkeypatch):
    n_classes = MAX_CONCURRENT_JOBS
    df = spark.range(n_classes).selectExpr(
        "id as id_parcel", "string(id) as code_cultu", "double(id) as value"
    )
    start_barrier = threading.Barrier(n_classes + 1, timeout=120)
    forest_done = threading.Event()
    forest_finished_first = []

    def blocking_fit(*_) -> None:
        start_barrier.wait()
        forest_finished_first.append(forest_done.wait(timeout=30))

    def train_forest() -> None:
        start_barrier.wait()
        fit_forest(df, ["value"], SHORT_SEASON_SETTINGS)
        forest_done.set()

    monkeypatch.setattr(BoostedTrees, "fit", blocking_fit)
    run_concurrently(
        spark,
        [
            lambda: LEARNERS["boosting"](df, ["value"], SHORT_SEASON_SETTINGS),
            train_forest,
        ],
    )
    assert forest_finished_first == [True] * n_classes


def test_forest_on_presampled_input_matches_full_input(spark):
    class_counts = {"A": 400, "B": 200}
    capped_settings = replace(SHORT_SEASON_SETTINGS, max_training_rows=90)
    df = spark.range(600).selectExpr(
        "id as id_parcel",
        "if(id < 400, 'A', 'B') as code_cultu",
        "double(hash(id)) as value",
    )
    full_model = fit_forest(df, ["value"], capped_settings)
    presampled_model = fit_forest(
        stratified_sample(df, class_counts, capped_settings),
        ["value"],
        capped_settings,
        class_counts,
    )
    assert collect_as_dict(
        presampled_model.predict(df), "id_parcel"
    ) == collect_as_dict(full_model.predict(df), "id_parcel")
