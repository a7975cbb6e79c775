"""Crop map job: out-of-fold parcel predictions, with folds split by block, and crop acreage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.display import CORRECT_COLOR, ERROR_COLOR, label_or_code
from fieldtrace.functions.grid import GRID_CRS
from fieldtrace.functions.outlines import geometry_columns
from fieldtrace.jobs.signatures import OUTLINES, read_signatures
from fieldtrace.jobs.training import build_labelled_features
from fieldtrace.learning.features import all_features
from fieldtrace.learning.validation import out_of_fold_predictions
from fieldtrace.operators import classes
from fieldtrace.operators.acreage import compare_acreage
from fieldtrace.operators.metrics import is_correct, overall_scores
from fieldtrace.operators.splits import with_folds
from fieldtrace.session import run_concurrently
from fieldtrace.settings import Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.wide import Signatures

CROP_MAP = "crop_map"
MAP_LEGEND = "map_legend"
ACREAGE = "acreage"


def build_crop_map(
    workspace: Workspace, crop_codes: DataFrame, settings: Settings
) -> DataFrame:
    """Build and publish the map, legend and acreage tables from stored signatures and outlines.

    Returns each parcel's geometry plus its true class, prediction and status, each with a colour.
    Classes beyond the palette remain in the map and legend with a null colour.
    """
    signatures, dates = read_signatures(workspace)
    outlines = workspace.table(OUTLINES).read()
    matched_signatures = Signatures(
        signatures.join(outlines, "id_parcel", "left_semi"), dates
    )
    parcels = build_labelled_features(matched_signatures, settings)
    legend = workspace.table(MAP_LEGEND).publish(classes.legend(parcels, crop_codes))
    predictions = out_of_fold_predictions(
        with_folds(parcels, settings), all_features(len(dates)), settings
    )

    correct = F.coalesce(is_correct(), F.lit(False))
    colors = legend.select("code_cultu", "color")
    layers = (
        predictions.join(colors.toDF("code_cultu", "true_color"), "code_cultu", "left")
        .join(colors.toDF("predicted", "predicted_color"), "predicted", "left")
        .join(outlines, "id_parcel")
        .select(
            "id_parcel",
            "code_cultu",
            label_or_code().alias("label"),
            "surf_parc",
            "fold_no",
            "predicted",
            "confidence",
            correct.alias("correct"),
            "true_color",
            "predicted_color",
            F.when(correct, CORRECT_COLOR).otherwise(ERROR_COLOR).alias("status_color"),
            *geometry_columns(outlines),
        )
    )
    writes = [
        partial(workspace.table(CROP_MAP).publish, layers, crs=GRID_CRS),
        partial(workspace.table(ACREAGE).publish, compare_acreage(predictions)),
        partial(workspace.report, "map_accuracy", overall_scores(predictions)),
    ]
    return run_concurrently(workspace.spark, writes)[0]
