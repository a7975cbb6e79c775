"""Crop class ranking, labels, NDVI statistics and separability.

Every window here runs over a table with one row per crop code, or per code and period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.functions.display import (
    class_color,
    format_date_label,
    format_legend_label,
)
from fieldtrace.operators.ranking import random_sort_key
from fieldtrace.operators.signatures import explode_periods


def with_label(df: DataFrame, crop_codes: DataFrame) -> DataFrame:
    """Add `culture_label` by exact code match; null if the code is null, unknown or unlabelled."""
    labels = crop_codes.select("code_cultu", "culture_label")
    return df.join(labels, "code_cultu", "left").select(*df.columns, "culture_label")


def rank_classes(
    counts: DataFrame, within: Sequence[str] = (), by: str = "n_parcels"
) -> DataFrame:
    """Add a 1-based `class_rank`, largest class first, breaking ties by code in byte order."""
    window = Window.partitionBy(*within).orderBy(F.desc(by), "code_cultu")
    return counts.withColumn("class_rank", F.row_number().over(window))


def class_totals(parcels: DataFrame) -> DataFrame:
    """Compute `n_parcels` and `total_ha` per crop code."""
    return parcels.groupBy("code_cultu").agg(
        F.count("*").alias("n_parcels"), F.sum("surf_parc").alias("total_ha")
    )


def legend(parcels: DataFrame, crop_codes: DataFrame) -> DataFrame:
    """Return each class's rank, colour and legend label, shared by all charts and maps."""
    return with_label(rank_classes(class_totals(parcels)), crop_codes).select(
        "code_cultu",
        "class_rank",
        "n_parcels",
        class_color(F.col("class_rank")).alias("color"),
        format_legend_label().alias("legend"),
    )


def class_ndvi_stats(signatures: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute parcel count, hectares and gap-filled NDVI mean and sample stddev per code and period."""
    return (
        explode_periods(signatures, dates)
        .groupBy("code_cultu", "period_start")
        .agg(
            F.count("*").alias("n_parcels"),
            F.sum("surf_parc").alias("surf_ha"),
            F.avg("ndvi").alias("mean_ndvi"),
            F.stddev_samp("ndvi").alias("std_ndvi"),
        )
    )


def class_profile(
    signatures: DataFrame, crop_codes: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return `class_ndvi_stats` with each class's rank and label."""
    ranked = rank_classes(class_ndvi_stats(signatures, dates), within=["period_start"])
    return with_label(ranked, crop_codes).select(
        "code_cultu",
        "period_start",
        "class_rank",
        "culture_label",
        "n_parcels",
        "surf_ha",
        "mean_ndvi",
        "std_ndvi",
    )


def profile_chart(profile: DataFrame) -> DataFrame:
    """Format a `class_profile` for plotting: a mean line, stddev band, colour and labels per class."""
    mean = F.col("mean_ndvi")
    stddev = F.col("std_ndvi")
    return profile.select(
        "code_cultu",
        "period_start",
        format_date_label(F.col("period_start")).alias("date_label"),
        F.format_string("%s (n=%d)", format_legend_label(), "n_parcels").alias(
            "legend"
        ),
        class_color(F.col("class_rank")).alias("color"),
        mean,
        (mean - stddev).alias("band_low"),
        (mean + stddev).alias("band_high"),
    )


def stratified_sample(parcels: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` parcels per code uniformly, numbered by parcel id in `sample_no`.

    Spark applies the limit per partition before the shuffle, so large classes add no shuffle cost.
    """
    class_window = Window.partitionBy("code_cultu")
    random_window = class_window.orderBy(
        random_sort_key(seed, "id_parcel"), "id_parcel"
    )
    sampled = parcels.withColumn(
        "sample_no", F.row_number().over(random_window)
    ).filter(f"sample_no <= {size}")
    return sampled.withColumn(
        "sample_no", F.row_number().over(class_window.orderBy("id_parcel"))
    )


def separability(class_stats: DataFrame) -> DataFrame:
    """Compute the mean difference per class pair and period, in pooled standard deviations."""
    entry = F.struct("code_cultu", "mean_ndvi", F.pow("std_ndvi", 2).alias("variance"))
    a = F.col("a")
    b = F.col("b")
    entries = F.col("entries")
    mean_diff = a.mean_ndvi - b.mean_ndvi
    return (
        class_stats.filter(F.col("n_parcels") > 1)
        .groupBy("period_start")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select("*", F.posexplode(entries).alias("no", "a"))
        .withColumn(
            "b", F.explode(F.slice(entries, F.col("no") + 2, F.array_size(entries)))
        )
        .select(
            a.code_cultu.alias("code_a"),
            b.code_cultu.alias("code_b"),
            "period_start",
            mean_diff.alias("mean_gap"),
            F.try_divide(F.abs(mean_diff), F.sqrt((a.variance + b.variance) / 2)).alias(
                "separation"
            ),
        )
    )
