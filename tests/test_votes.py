"""Compare vectorized scoring against Spark ML on synthetic parcels with overlapping crop classes."""

from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fieldtrace.learning import votes
from fieldtrace.learning.importance import feature_importances
from fieldtrace.learning.models import fit_forest
from fieldtrace.session import checkpoint
from fieldtrace.settings import ForestSettings, Settings
from tests.builders import collect_as_dict

FEATURES = ["telling", "stepped", "noise", "constant"]


@pytest.fixture(scope="module")
def parcels(spark):
    df = spark.range(0, 300, numPartitions=2).selectExpr(
        "id as id_parcel",
        "string(id % 3) as code_cultu",
        "id % 3 + pmod(hash(id, 1), 150) / 100 as telling",
        "int(id % 3 + pmod(hash(id, 2), 3)) as stepped",
        "double(hash(id, 3)) as noise",
        "0.5d as constant",
    )
    return checkpoint(df)


@pytest.fixture(scope="module")
def model(parcels):
    # A forest this small often produces tied votes.
    settings = Settings(forest=ForestSettings(n_trees=6))
    return fit_forest(parcels.where("id_parcel < 150"), FEATURES, settings)


def test_probabilities_match_spark_ml_exactly(model, parcels):
    actual_df = model.predict(parcels).withColumn(
        "chances", F.map_values("probabilities")
    )
    spark_ml_df = model.pipeline.transform(parcels)
    expected_df = spark_ml_df.withColumn(
        "chances", vector_to_array(F.col("class_chances"))
    )
    assert collect_as_dict(actual_df, "id_parcel", "chances") == collect_as_dict(
        expected_df, "id_parcel", "chances"
    )


@pytest.mark.parametrize("n_rows", [0, 1, 64, 65, 300])
def test_scores_any_batch_size_without_tree_traversal(
    model, parcels, monkeypatch, n_rows
):
    spark_ml_df = model.pipeline.transform(parcels)
    expected_df = spark_ml_df.select(
        *FEATURES, vector_to_array(F.col("class_chances")).alias("chances")
    )
    batch_pdf = expected_df.toPandas()[:n_rows]
    monkeypatch.delattr(votes, "_leaves")
    actual = votes._chances(model.trees.value, batch_pdf[FEATURES].to_numpy(float))
    assert actual.tolist() == list(map(list, batch_pdf.chances))


@pytest.mark.parametrize("n_values", [1, 1000], ids=["one leaf", "hundreds of leaves"])
def test_probabilities_match_spark_ml_for_any_tree_size(spark, n_values):
    feature_exprs = (f"pmod(hash(id, '{name}'), {n_values}) as {name}" for name in "xy")
    df = spark.range(2000).selectExpr(
        "id as id_parcel", "string(id % 5) as code_cultu", *feature_exprs
    )
    model = fit_forest(df, ["x", "y"], Settings(forest=ForestSettings(n_trees=2)))
    actual_df = model.predict(df).withColumn("chances", F.map_values("probabilities"))
    spark_ml_df = model.pipeline.transform(df)
    expected_df = spark_ml_df.withColumn(
        "chances", vector_to_array(F.col("class_chances"))
    )
    assert collect_as_dict(actual_df, "id_parcel", "chances") == collect_as_dict(
        expected_df, "id_parcel", "chances"
    )


def test_permutation_importances_match_full_rescoring(model, parcels, monkeypatch):
    test_df = parcels.where("id_parcel >= 150").replace("2", "unknown", "code_cultu")
    reference_model = replace(model)
    vars(reference_model)["trees"] = None
    expected = collect_as_dict(
        feature_importances(reference_model, test_df, [], Settings()), "feature"
    )

    monkeypatch.setattr(model.pipeline.stages[-1], "transform", None)
    assert (
        collect_as_dict(feature_importances(model, test_df, [], Settings()), "feature")
        == expected
    )
    assert expected["telling"].importance > expected["constant"].importance == 0
