"""Training, scoring and persistence for crop classifiers.

A model depends only on its training rows and the settings, never on partitioning or row order.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark import Broadcast
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtrace.functions.common import computed_once, sum_columns
from fieldtrace.learning.estimators import BoostedTrees, Forest
from fieldtrace.learning.votes import broadcast_trees, class_chances
from fieldtrace.session import MAX_CONCURRENT_JOBS, checkpoint, run_concurrently
from fieldtrace.settings import Settings
from fieldtrace.sources.store import VersionedDirectory

VECTOR = "feature_vector"
LABEL = "class_no"
WEIGHT = "class_weight"
HELD_BACK = "held_back"

# Weights are integer multiples of this, so their sums are exact regardless of task order.
WEIGHT_STEP = 2.0**-16
MAX_ROWS_PER_TASK = 100_000
MIN_SAMPLES_PER_CLASS = 20
# Boosting holds out every Nth training row of each class for early stopping.
HOLDOUT_INTERVAL = 8

# Concurrent fits hold their trees in one JVM. Validation runs are nested, so they share a limit.
# Boosting has its own: it mostly waits on tiny jobs, so using a forest slot would leave cores idle.
FIT_SEMAPHORES = {
    kind: threading.BoundedSemaphore(MAX_CONCURRENT_JOBS)
    for kind in (BoostedTrees, Forest)
}


class FeatureMismatchError(ValueError):
    """The input features do not match those the model was trained on."""


@dataclass(frozen=True)
class CropModel:
    """A classifier with its feature columns and its classes, in descending order of size.

    `pipeline` ends in either one multiclass model or a one-vs-rest model per class. It is empty
    if the training data had fewer than two classes.
    """

    features: list[str]
    classes: list[str]
    pipeline: PipelineModel

    @cached_property
    def trees(self) -> Broadcast | None:
        """The random forest's trees, broadcast once, or None for other model types."""
        for stage in self.pipeline.stages:
            if isinstance(stage, RandomForestClassificationModel):
                return broadcast_trees(SparkSession.active(), stage)
        return None

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the features with `predicted`, `confidence` and `probabilities` by crop code."""
        input_cols = df.columns
        self.require_features([name for name in self.features if name in input_cols])
        passthrough_cols = [name for name in input_cols if name not in self.features]
        scored_df, probs = self._scored(df)
        codes = F.lit(self.classes).cast("array<string>")
        max_prob = F.array_max("chances")
        return computed_once(scored_df, chances=probs).select(
            *passthrough_cols,
            F.get(codes, F.array_position("chances", max_prob).cast("int") - 1).alias(
                "predicted"
            ),
            max_prob.alias("confidence"),
            F.map_from_arrays(codes, "chances").alias("probabilities"),
        )

    def _scored(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return `df` with intermediate columns, and a class probability expression over them."""
        if self.trees is not None:
            assembler = self.pipeline.stages[0]
            values = vector_to_array(F.col(VECTOR))
            return assembler.transform(df), class_chances(
                self.trees, values, len(self.features)
            )

        scorers = [
            stage for stage in self.pipeline.stages if stage.hasParam("probabilityCol")
        ]
        outputs = [
            vector_to_array(F.col(scorer.getProbabilityCol())) for scorer in scorers
        ]
        if not scorers:
            probs = F.array_repeat(F.lit(1.0), len(self.classes))
        elif len(scorers) == 1:
            probs = outputs[0]
        else:
            positive_probs = [output[1] for output in outputs]
            total = sum_columns(positive_probs)
            probs = F.array(*(prob / total for prob in positive_probs))
        return self.pipeline.transform(df), probs

    def require_features(self, columns: Sequence[str]) -> None:
        if list(columns) != self.features:
            raise FeatureMismatchError(
                f"the model reads {self.features}, not {list(columns)}"
            )

    def save(self, directory: VersionedDirectory) -> None:
        """Commit the model as the next version in `directory`."""
        directory.commit(
            self.pipeline.save, features=self.features, classes=self.classes
        )

    @classmethod
    def load(cls, directory: VersionedDirectory) -> CropModel:
        metadata = directory.properties()
        return cls(
            metadata["features"],
            metadata["classes"],
            PipelineModel.load(directory.location()),
        )


Learner = Callable[
    [DataFrame, Sequence[str], Settings, dict[str, int] | None], CropModel
]


def fit_forest(
    training: DataFrame,
    features: Sequence[str],
    settings: Settings,
    sizes: dict[str, int] | None = None,
) -> CropModel:
    """Fit a random forest with balanced class weights.

    If `sizes` holds the `class_sizes` of the full training set, passing only its
    `stratified_sample` as `training` produces the same model.
    """
    sizes = class_sizes(training) if sizes is None else sizes
    forest = settings.forest
    if len(sizes) < 2:
        return CropModel(list(features), list(sizes), PipelineModel([]))

    assembler = VectorAssembler(inputCols=list(features), outputCol=VECTOR)
    estimator = Forest(
        weightCol=WEIGHT,
        numTrees=forest.n_trees,
        maxDepth=forest.max_depth,
        maxBins=forest.max_bins,
        featureSubsetStrategy=str(math.isqrt(len(features))),
        # Cache each row's node ID to avoid sending the trees to the executors at every level.
        cacheNodeIds=True,
        seed=settings.seed,
    )
    model = _fit(
        estimator,
        _prepare_training_data(training, sizes, assembler, settings),
        "class_chances",
    )
    return CropModel(list(features), list(sizes), PipelineModel([assembler, model]))


def fit_boosting(
    training: DataFrame,
    features: Sequence[str],
    settings: Settings,
    sizes: dict[str, int] | None = None,
) -> CropModel:
    """Fit unweighted gradient-boosted trees, with a one-vs-rest ensemble per class.

    PySpark's `OneVsRest` fits the same ensembles but scores them row by row in Python.
    """
    sizes, boosting = (
        class_sizes(training) if sizes is None else sizes
    ), settings.boosting
    if len(sizes) < 2:
        return CropModel(list(features), list(sizes), PipelineModel([]))

    assembler = VectorAssembler(inputCols=list(features), outputCol=VECTOR)
    prepared_df = _prepare_training_data(training, sizes, assembler, settings)

    def fit_one_vs_rest(class_idx: int) -> Model:
        estimator = BoostedTrees(
            maxIter=boosting.n_iterations,
            maxDepth=boosting.max_depth,
            stepSize=boosting.step_size,
            minInstancesPerNode=boosting.min_leaf_rows,
            seed=settings.seed,
        )
        if max(sizes.values()) >= HOLDOUT_INTERVAL:
            estimator.setValidationIndicatorCol(HELD_BACK)
        binary_df = prepared_df.withColumn(
            LABEL, (F.col(LABEL) == class_idx).cast("double")
        )
        return _fit(estimator, binary_df, f"class_{class_idx}_chances")

    fit_jobs = (partial(fit_one_vs_rest, class_idx) for class_idx in range(len(sizes)))
    scorers = run_concurrently(training.sparkSession, fit_jobs)
    return CropModel(list(features), list(sizes), PipelineModel([assembler, *scorers]))


LEARNERS: dict[str, Learner] = {"forest": fit_forest, "boosting": fit_boosting}


def class_sizes(training: DataFrame) -> dict[str, int]:
    """Count parcels per crop code, ordered by descending count and then by code."""
    return sort_by_count_desc(training.groupBy("code_cultu").count().collect())


def sort_by_count_desc(counts: Iterable[tuple[str, int]]) -> dict[str, int]:
    return dict(sorted(counts, key=lambda pair: (-pair[1], pair[0])))


def class_sample_sizes(sizes: dict[str, int], max_rows: int) -> dict[str, int]:
    """Return each class's sample size: its proportional share of `max_rows`, capped at its size.

    Rare classes are not downsampled below `MIN_SAMPLES_PER_CLASS`, so the total can exceed
    `max_rows` by up to that many rows per class.
    """
    n_rows = sum(sizes.values())
    return {
        code: min(n, max(n * max_rows // n_rows, MIN_SAMPLES_PER_CLASS))
        for code, n in sizes.items()
    }


def stratified_sample(
    df: DataFrame, sizes: dict[str, int], settings: Settings
) -> DataFrame:
    """Sample each class's quota by a seeded parcel ID hash, with a 1-based rank in `draw_no`."""
    quotas = list(class_sample_sizes(sizes, settings.max_training_rows).values())
    quota, size = (
        F.lit(counts)[_class_index(sizes)] for counts in (quotas, list(sizes.values()))
    )
    sample_key = F.xxhash64(F.lit(settings.seed), "id_parcel") / 2.0**64 + 0.5
    # Pre-filter on the hash so that only likely candidates are shuffled, regardless of class size.
    candidates_df = df.filter(
        sample_key * size <= 2.0 * (quota + MIN_SAMPLES_PER_CLASS)
    )
    rank = F.row_number().over(
        Window.partitionBy("code_cultu").orderBy(sample_key, "id_parcel")
    )
    return candidates_df.withColumn("draw_no", rank).filter(F.col("draw_no") <= quota)


def repartition_deterministically(
    df: DataFrame, n_rows: int, *sort_cols: Column
) -> DataFrame:
    """Repartition and sort so that partitioning and row order depend only on the data.

    Estimators sample per partition, so seeded fits need this to be reproducible. Each partition
    also sends its own statistics for every tree node, so small inputs get few partitions.
    """
    n_partitions = max(
        2, math.ceil(math.sqrt(n_rows / 1000)), n_rows // MAX_ROWS_PER_TASK
    )
    return df.repartition(n_partitions, "id_parcel").sortWithinPartitions(
        *sort_cols, "id_parcel"
    )


def _fit(
    estimator: BoostedTrees | Forest, df: DataFrame, probability_col: str
) -> Model:
    """Fit a model that outputs only class probabilities."""
    estimator.setFeaturesCol(VECTOR).setLabelCol(LABEL).setProbabilityCol(
        probability_col
    )
    with FIT_SEMAPHORES[type(estimator)]:
        return estimator.setRawPredictionCol("").setPredictionCol("").fit(df)


def _balanced_class_weights(sizes: dict[str, int]) -> dict[str, float]:
    mean_size = sum(sizes.values()) / len(sizes)
    return {
        code: round(mean_size / n / WEIGHT_STEP) * WEIGHT_STEP
        for code, n in sizes.items()
    }


def _class_index(sizes: dict[str, int]) -> Column:
    return F.array_position(F.lit(list(sizes)), F.col("code_cultu")).cast("int") - 1


def _prepare_training_data(
    df: DataFrame, sizes: dict[str, int], assembler: VectorAssembler, settings: Settings
) -> DataFrame:
    class_idx = _class_index(sizes)
    quotas = class_sample_sizes(sizes, settings.max_training_rows)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(sizes)}}
    assembled_df = assembler.transform(stratified_sample(df, sizes, settings))
    # Sort similar rows together: they reach the same nodes, whose statistics stay in the CPU cache.
    sort_cols = (class_idx, vector_to_array(F.col(VECTOR)))
    prepared_df = repartition_deterministically(
        assembled_df, sum(quotas.values()), *sort_cols
    ).select(
        VECTOR,
        class_idx.cast("double").alias(LABEL, metadata=label_metadata),
        F.lit(list(_balanced_class_weights(quotas).values()))[class_idx].alias(WEIGHT),
        (F.col("draw_no") % HOLDOUT_INTERVAL == 0).alias(HELD_BACK),
    )
    return checkpoint(prepared_df)
