"""Spark tree ensemble estimators that avoid the overhead PySpark 4 adds to every fit.

PySpark discovers a new model's parameters by reading every attribute that is not a plain property.
`trees` is a cached property, so this creates a Python wrapper for every tree: about 20,000 JVM
calls per forest, which take longer than the fit itself and stall concurrent fits. Overriding it as
a plain property skips this. The models are otherwise standard Spark models, and save and load as
such.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)


class _LazyTreesMixin:
    @property
    def trees(self) -> list:
        return super().trees


class _ForestModel(_LazyTreesMixin, RandomForestClassificationModel):
    pass


class _BoostedTreesModel(_LazyTreesMixin, GBTClassificationModel):
    pass


class Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _ForestModel(java_model)


class BoostedTrees(GBTClassifier):
    def _create_model(self, java_model) -> GBTClassificationModel:
        return _BoostedTreesModel(java_model)
