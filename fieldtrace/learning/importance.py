"""Permutation importance: the drop in model accuracy when one feature is randomly permuted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.learning.features import period_features
from fieldtrace.learning.models import CropModel
from fieldtrace.learning.votes import predict_with_feature_swaps
from fieldtrace.operators.metrics import is_correct
from fieldtrace.operators.ranking import with_random_position
from fieldtrace.session import checkpoint
from fieldtrace.settings import Settings

RECIPIENTS_PER_TASK = 5000


def feature_importances(
    model: CropModel, test_parcels: DataFrame, dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Return each feature's mean accuracy drop over several permutations of all `test_parcels`.

    Each permutation is a self-join: parcels are numbered in two random orders, and each recipient
    gets the value of the donor at the same position. All features and repeats are scored in one
    pass.
    """
    feature_values = F.array(*(F.col(name).cast("double") for name in model.features))
    predictions = model.predict(
        test_parcels.withColumn("own", feature_values)
    ).withColumn("was_correct", is_correct())
    baseline = checkpoint(
        predictions.select("id_parcel", "code_cultu", "own", "was_correct")
    )
    # Repeat 0 orders the recipients; each later repeat orders the donors for one permutation.
    repeat_no = F.explode(F.sequence(F.lit(0), F.lit(settings.permutation_repeats)))
    repeated = baseline.withColumn("repeat_no", repeat_no)
    numbered = checkpoint(
        with_random_position(repeated, settings.seed, "id_parcel", ["repeat_no"])
    )
    donors = numbered.filter("repeat_no > 0").groupBy("position")
    donor_values = donors.agg(F.collect_list("own").alias("donated"))
    recipients = numbered.filter("repeat_no = 0").join(
        donor_values.hint("merge"), "position"
    )

    n_cores = test_parcels.sparkSession.sparkContext.defaultParallelism
    recipients = recipients.repartition(
        max(n_cores, baseline.count() // RECIPIENTS_PER_TASK), "id_parcel"
    )
    permuted_predictions = _predict_permutations(
        model, recipients, settings.permutation_repeats
    )
    accuracy_drop = (F.count_if("was_correct") - F.count_if(is_correct())) / F.count(
        "*"
    )
    importances = permuted_predictions.groupBy("feature_no").agg(
        accuracy_drop.alias("importance")
    )

    date_by_feature = dict(zip(period_features(len(dates)), map(str, dates)))
    display_names = [date_by_feature.get(name, name) for name in model.features]
    feature_kinds = [
        "date" if name in date_by_feature else "derived" for name in model.features
    ]
    named_importances = importances.select(
        F.lit(display_names)[F.col("feature_no")].alias("feature"),
        F.lit(feature_kinds)[F.col("feature_no")].alias("feature_kind"),
        "importance",
    )
    rank_window = Window.orderBy(F.desc("importance"), "feature")
    return named_importances.withColumn(
        "importance_rank", F.row_number().over(rank_window)
    )


def _predict_permutations(
    model: CropModel, recipients: DataFrame, n_donors: int
) -> DataFrame:
    """Return one row per recipient, donor and `feature_no`, with the prediction after that swap."""
    n_features = len(model.features)
    passthrough_cols = ("code_cultu", "was_correct")
    if model.trees is not None:
        original_values = F.col("own")
        donor_values = F.flatten("donated")
        class_indices = predict_with_feature_swaps(
            model.trees, original_values, donor_values, n_features, n_donors
        )
        return recipients.select(
            *passthrough_cols, F.posexplode(class_indices).alias("trial_no", "class_no")
        ).select(
            *passthrough_cols,
            (F.col("trial_no") % n_features).alias("feature_no"),
            F.lit(model.classes)[F.col("class_no")].alias("predicted"),
        )

    swap_exprs = (
        f"if(feature_no = {i}, donated[{i}], own[{i}]) as {name}"
        for i, name in enumerate(model.features)
    )
    return model.predict(
        recipients.withColumn("donated", F.explode("donated"))
        .withColumn(
            "feature_no", F.explode(F.sequence(F.lit(0), F.lit(n_features - 1)))
        )
        .selectExpr("feature_no", *passthrough_cols, *swap_exprs)
    )
