"""Classification metrics for rows with a declared label `code_cultu` and a `predicted` label.

Predictions are first aggregated to one row per pair of classes, so the size of every later step
is bounded by the number of classes. `by` lists the grouping columns that identify a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldtrace.operators.classes import rank_classes

ALL = "*"
SCORES = ("accuracy", "f1_macro")
CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def is_correct() -> Column:
    return F.col("code_cultu") == F.col("predicted")


def filter_scorable(predictions: DataFrame) -> DataFrame:
    """Return the rows where both the declared and predicted labels are non-null."""
    return predictions.filter(
        F.col("code_cultu").isNotNull() & F.col("predicted").isNotNull()
    )


def aggregate_by_class(
    predictions: DataFrame, by: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Total `agg_expr` per class as `declared`, `assigned` (predicted) and `agreed` (both).

    `is_declared` is false for a class that occurs only as a prediction.
    """
    pairs = predictions.groupBy(*by, "code_cultu", "predicted").agg(
        agg_expr.alias("amount")
    )
    unpivoted = pairs.selectExpr(
        *by,
        "amount",
        "code_cultu = predicted as is_right",
        "stack(2, code_cultu, true, predicted, false) as (code, is_truth)",
    )
    is_truth = F.col("is_truth")
    filters = {
        "declared": is_truth,
        "assigned": ~is_truth,
        "agreed": is_truth & F.col("is_right"),
    }
    sums = (
        F.zeroifnull(F.sum(F.when(condition, F.col("amount")))).alias(name)
        for name, condition in filters.items()
    )
    return (
        unpivoted.filter(F.col("code").isNotNull())
        .groupBy(*by, F.col("code").alias("code_cultu"))
        .agg(*sums, F.max(is_truth).alias("is_declared"))
    )


def class_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1, `support` and `hits` for each declared or predicted class."""
    support = F.col("declared")
    n_pred = F.col("assigned")
    tp = F.col("agreed")
    ratios = ((tp, n_pred), (tp, support), (2 * tp, n_pred + support))
    return aggregate_by_class(filter_scorable(predictions), by, F.count("*")).select(
        *by,
        "code_cultu",
        *(
            F.zeroifnull(F.try_divide(*ratio)).alias(n)
            for ratio, n in zip(ratios, CLASS_SCORES)
        ),
        support.alias("support"),
        tp.alias("hits"),
    )


def overall_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_parcels`, `accuracy` and `f1_macro` (unweighted mean F1 of classes present)."""
    return (
        class_scores(predictions, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n_parcels"),
            _accuracy().alias("accuracy"),
            F.avg("f1_score").alias("f1_macro"),
        )
    )


def class_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `class_scores` as 'class' rows, plus 'macro', 'weighted' and 'accuracy' rows."""
    support = F.sum("support")
    summaries = {
        "macro": F.avg,
        "weighted": lambda name: F.sum(F.col(name) * F.col("support")) / support,
        "accuracy": lambda name: _accuracy(),
    }

    def build_row(kind: str, code: Column, score_fn, n_true: Column) -> Column:
        scores = (score_fn(name).alias(name) for name in CLASS_SCORES)
        key_cols = (F.lit(kind).alias("row_kind"), code.alias("code_cultu"))
        return F.struct(*key_cols, *scores, n_true.alias("support"))

    report_rows = F.concat(
        F.collect_list(
            build_row("class", F.col("code_cultu"), F.col, F.col("support"))
        ),
        F.array(
            *(
                build_row(kind, F.lit(ALL), fn, support)
                for kind, fn in summaries.items()
            )
        ),
    )
    reports = class_scores(predictions, by).groupBy(*by).agg(report_rows.alias("lines"))
    return reports.select(*by, F.inline("lines"))


def confusion(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the confusion matrix, including zero counts, with shares normalized by true class."""
    cells = filter_scorable(predictions).groupBy(*by, "code_cultu", "predicted").count()
    # Also emit each predicted class as a true class with a null cell, so it gets a matrix row.
    entries = cells.selectExpr(
        *by,
        "stack(2, code_cultu, struct(predicted, count), predicted, null) as (code_cultu, cell)",
    )
    matrix_rows = entries.groupBy(*by, "code_cultu").agg(
        F.zeroifnull(F.sum("cell.count")).alias("support"),
        F.map_from_entries(F.collect_list("cell")).alias("counts"),
    )
    header = F.collect_list(F.struct("code_cultu", "class_rank")).over(
        Window.partitionBy(*by)
    )
    n_parcels = F.zeroifnull(F.try_element_at("counts", F.col("predicted")))
    return (
        rank_classes(matrix_rows, within=by, by="support")
        .withColumn("header", header)
        .select("*", F.inline("header").alias("predicted", "predicted_rank"))
        .select(
            *by,
            "code_cultu",
            "predicted",
            F.col("class_rank").alias("true_rank"),
            "predicted_rank",
            "support",
            n_parcels.alias("n_parcels"),
            F.try_divide(n_parcels, "support").alias("row_share"),
        )
    )


def fold_score_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregates for the mean and population standard deviation of `SCORES` across folds."""
    statistics = {"mean": F.avg, "std": F.stddev_pop}
    return [
        (statistic(score).over(window) if window else statistic(score)).alias(
            f"{score}_{suffix}"
        )
        for score in SCORES
        for suffix, statistic in statistics.items()
    ]


def cross_validation_summary(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize per-fold scores alongside pooled scores, which can differ from the fold means."""
    fold_no = F.col("fold_no")
    # Duplicate each row so it counts in its own fold and in the pooled group (null `fold_no`).
    expanded = predictions.withColumn(
        "fold_no", F.explode(F.array(fold_no, F.lit(None)))
    )
    scores = overall_scores(expanded, [*by, "fold_no"]).select(
        *by,
        fold_no,
        "n_parcels",
        *(F.when(fold_no.isNotNull(), F.col(score)).alias(score) for score in SCORES),
        *(
            F.when(fold_no.isNull(), F.col(score)).alias(f"{score}_pooled")
            for score in SCORES
        ),
    )
    return scores.groupBy(*by).agg(
        F.count(fold_no).alias("n_folds"),
        F.max("n_parcels").alias("n_parcels"),
        *fold_score_aggregates(),
        *(F.max(f"{score}_pooled").alias(f"{score}_pooled") for score in SCORES),
    )


def _accuracy() -> Column:
    return F.sum("hits") / F.sum("support")
