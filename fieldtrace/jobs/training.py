"""Training job: fit a classifier on the stored signatures and save it with diagnostic tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.jobs.signatures import read_signatures
from fieldtrace.learning import validation
from fieldtrace.learning.features import all_features, with_features
from fieldtrace.learning.importance import feature_importances
from fieldtrace.learning.models import CropModel, fit_forest
from fieldtrace.operators import metrics, splits
from fieldtrace.operators.signatures import filter_labelled
from fieldtrace.session import checkpoint, run_concurrently
from fieldtrace.settings import Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.wide import Signatures

MODEL = "model"
PREDICTIONS = "predictions"
BATCH_PREDICTIONS = "batch_predictions"
FOLD_SCORES = "fold_scores"
CONFUSION = "confusion"
CLASS_REPORT = "class_report"
IMPORTANCES = "feature_importances"
ACCURACY_BY_DATE = "accuracy_by_date"
N_TOP_FEATURES = 8


def train_classifier(workspace: Workspace, settings: Settings) -> DataFrame:
    """Fit a random forest on the training blocks, save it, and write all diagnostics.

    Diagnostics cover spatial cross-validation of the forest and gradient-boosted trees, plus the
    forest's pooled confusion matrix, classification report, feature importances and accuracy by
    date. Returns every labelled parcel with its `split` and the reloaded model's prediction.
    """
    signatures = read_signatures(workspace, with_raw=True)
    dates = signatures.dates
    feature_cols = all_features(len(signatures.dates))
    parcels = build_labelled_features(signatures, settings)
    splits.require_blocks(parcels, settings.n_folds)
    split_parcels = checkpoint(splits.with_holdout(parcels, settings))
    report_split(workspace, split_parcels)

    def fit_and_explain() -> DataFrame:
        save_model(
            workspace,
            fit_forest(
                splits.side(split_parcels, splits.TRAIN), feature_cols, settings
            ),
        )
        model = load_model(workspace)
        write_importances(
            workspace, model, splits.side(split_parcels, splits.TEST), dates, settings
        )
        predictions = model.predict(split_parcels).select(
            "id_parcel", "code_cultu", "block", "split", "predicted"
        )
        return workspace.table(PREDICTIONS).publish(predictions)

    def cross_validate() -> None:
        parcels_with_folds = splits.with_folds(parcels.drop("raw"), settings)
        predictions = validation.predictions_of_all_learners(
            parcels_with_folds, feature_cols, settings
        )
        forest_predictions = predictions.filter(F.col("model_name") == "forest")
        workspace.publish_all(
            {
                FOLD_SCORES: validation.fold_scores(predictions),
                CONFUSION: metrics.confusion(forest_predictions),
                CLASS_REPORT: metrics.class_report(forest_predictions),
            }
        )

    def evaluate_by_date() -> None:
        write_accuracy_by_date(workspace, split_parcels, dates, settings)

    return run_concurrently(
        workspace.spark, [fit_and_explain, cross_validate, evaluate_by_date]
    )[0]


def build_labelled_features(signatures: Signatures, settings: Settings) -> DataFrame:
    """Return the labelled parcels with their feature columns and spatial block."""
    parcel_features = with_features(
        filter_labelled(signatures.rows), signatures.dates, settings
    )
    return checkpoint(splits.with_block(parcel_features, settings))


def fit_on_all(signatures: Signatures, settings: Settings) -> CropModel:
    """Fit a random forest on all labelled parcels, for inference rather than validation."""
    feature_cols = all_features(len(signatures.dates))
    return fit_forest(
        build_labelled_features(signatures, settings), feature_cols, settings
    )


def fit_on_training_blocks(signatures: Signatures, settings: Settings) -> CropModel:
    """Fit the same random forest as `train_classifier`, without the diagnostics."""
    split_parcels = splits.with_holdout(
        build_labelled_features(signatures, settings), settings
    )
    feature_cols = all_features(len(signatures.dates))
    return fit_forest(
        checkpoint(splits.side(split_parcels, splits.TRAIN)), feature_cols, settings
    )


def save_model(workspace: Workspace, model: CropModel, name: str = MODEL) -> None:
    model.save(workspace.folder(name))


def load_model(workspace: Workspace, name: str = MODEL) -> CropModel:
    return CropModel.load(workspace.folder(name))


def score_stored_signatures(
    workspace: Workspace, model: CropModel, settings: Settings
) -> DataFrame:
    """Write and return the predicted crop for every stored signature, labelled or not."""
    predictions = score_signatures(model, read_signatures(workspace), settings)
    rank = F.array_position(
        F.lit(model.classes).cast("array<string>"), F.col("predicted")
    )
    ranked = predictions.withColumn("predicted_rank", rank.cast("int"))
    columns = ("id_parcel", "code_cultu", "predicted", "predicted_rank", "confidence")
    return workspace.table(BATCH_PREDICTIONS).publish(ranked.select(*columns))


def score_signatures(
    model: CropModel, signatures: Signatures, settings: Settings
) -> DataFrame:
    """Predict from `filled`; raise if the number of periods differs from the model's."""
    model.require_features(all_features(len(signatures.dates)))
    return model.predict(with_features(*signatures, settings))


def report_split(workspace: Workspace, split_parcels: DataFrame) -> None:
    """Check that no block leaks across splits, and report counts per split and overall ('all')."""
    if not splits.find_leaking_blocks(split_parcels, "split").isEmpty():
        raise RuntimeError("a block lies on both sides of the split")
    counts = split_parcels.rollup("split").agg(
        F.count("*").alias("n_parcels"),
        F.count_distinct("code_cultu").alias("n_classes"),
        F.count_distinct("block").alias("n_blocks"),
    )
    workspace.report("split", counts.fillna("all", ["split"]))


def write_importances(
    workspace: Workspace,
    model: CropModel,
    test_parcels: DataFrame,
    dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Write and return the permutation importances; report the top and derived features."""
    importances = workspace.table(IMPORTANCES).publish(
        feature_importances(model, test_parcels, dates, settings)
    )
    rounded = importances.withColumn("importance", F.bround("importance", 4))
    derived = rounded.filter(F.col("feature_kind") == "derived")
    workspace.report(
        "top_features", rounded.orderBy("importance_rank").limit(N_TOP_FEATURES)
    )
    workspace.report("derived_features", derived.orderBy(F.desc("importance_rank")))
    return importances


def write_accuracy_by_date(
    workspace: Workspace,
    split_parcels: DataFrame,
    dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    accuracy_curve = validation.scores_by_cutoff(split_parcels, dates, settings)
    return workspace.table(ACCURACY_BY_DATE).publish(accuracy_curve)
