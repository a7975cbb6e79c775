"""Per-model evaluation metrics, acreage estimates and error maps for logged predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldtrace.operators import acreage, errors, metrics
from fieldtrace.plans.inputs import load_logged_predictions
from fieldtrace.session import checkpoint
from fieldtrace.settings import DEFAULTS, Settings
from fieldtrace.sources.delimited import write_delimited
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_table

MODEL_KEY = ["model_name"]
SPATIAL_COLUMNS = ("surf_parc", "x_centroid", "y_centroid")
ERROR_LINK_M = 200.0


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.confusion(load_logged_predictions(spark, data_dir), MODEL_KEY).drop(
        "support"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and crop, plus their averages and accuracy."""
    return metrics.class_report(load_logged_predictions(spark, data_dir), MODEL_KEY)


def cv_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's fold scores, plus pooled scores."""
    return metrics.cross_validation_summary(
        load_logged_predictions(spark, data_dir, "fold_no"), MODEL_KEY
    )


def acreage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and declared hectares per model and crop."""
    predictions = load_logged_predictions(spark, data_dir, "surf_parc")
    return acreage.compare_acreage(predictions, MODEL_KEY).drop("agreed_ha")


def acreage_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hectares by crop family, where errors between similar cereals cancel out."""
    predictions = load_logged_predictions(spark, data_dir, "surf_parc")
    return acreage.family_rollup(
        predictions, read_table(spark, data_dir, "crop_codes"), MODEL_KEY
    )


def acreage_report_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the acreage comparison as human-readable delimited text."""
    predictions = load_logged_predictions(spark, data_dir, "surf_parc")
    crop_codes = read_table(spark, data_dir, "crop_codes")
    report = checkpoint(acreage.acreage_texts(predictions, crop_codes, MODEL_KEY))
    writer = partial(write_delimited, report.orderBy(*MODEL_KEY, "area_rank"))
    Workspace(spark, out_dir).folder("acreage_report").commit(writer)
    return report


def acreage_block_bootstrap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate a 95% confidence interval for each crop's acreage deviation by block bootstrap."""
    predictions = load_logged_predictions(spark, data_dir, *SPATIAL_COLUMNS)
    return acreage.bootstrap_deviation(predictions, MODEL_KEY, settings)


def errors_by_block(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the error rate, misclassified hectares and most common error per model and block."""
    return errors.block_errors(
        load_logged_predictions(spark, data_dir, *SPATIAL_COLUMNS), MODEL_KEY, settings
    )


def error_clusters(
    spark: SparkSession, data_dir: str, link_m: float = ERROR_LINK_M
) -> DataFrame:
    """Find connected components of nearby misclassified parcels, which suggest a local cause."""
    return errors.cluster_errors(
        load_logged_predictions(spark, data_dir, *SPATIAL_COLUMNS), MODEL_KEY, link_m
    )
