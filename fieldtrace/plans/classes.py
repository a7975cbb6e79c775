"""Crop class summaries, legend and NDVI profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrace.jobs.profile import write_legend, write_profile
from fieldtrace.operators import classes
from fieldtrace.operators.quantiles import quantile_band
from fieldtrace.operators.signatures import explode_periods, filter_labelled
from fieldtrace.plans import inputs
from fieldtrace.session import checkpoint
from fieldtrace.settings import DEFAULTS, Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_table

SAMPLE_SIZE = 15


def class_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parcel count and hectares of each crop with a label, ranked largest first."""
    totals = classes.class_totals(
        filter_labelled(inputs.load_archive_signatures(spark, data_dir, settings).rows)
    )
    labelled_totals = classes.with_label(
        totals, read_table(spark, data_dir, "crop_codes")
    )
    ranked = classes.rank_classes(
        labelled_totals.filter(F.col("culture_label").isNotNull())
    )
    sort_no = F.col("class_rank").alias("sort_no")
    return ranked.select(
        "code_cultu", "culture_label", "n_parcels", "total_ha", sort_no
    )


def class_legend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the crop legend (rank, colour, text); write it only if the palette covers all crops."""
    parcels = filter_labelled(
        inputs.load_archive_signatures(spark, data_dir, settings).rows
    )
    legend = checkpoint(
        classes.legend(parcels, read_table(spark, data_dir, "crop_codes"))
    )
    write_legend(Workspace(spark, out_dir), legend, strict=False)
    return legend


def class_signature_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the mean and standard deviation of NDVI per crop and period."""
    workspace = inputs.build_archive_workspace(spark, data_dir, settings, out_dir)
    return write_profile(workspace, read_table(spark, data_dir, "crop_codes"))


def class_profile_chart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return plot-ready data for each crop: mean NDVI curve, error band, colour and labels."""
    signatures, dates = inputs.load_archive_signatures(spark, data_dir, settings)
    crop_codes = read_table(spark, data_dir, "crop_codes")
    return classes.profile_chart(
        classes.class_profile(filter_labelled(signatures), crop_codes, dates)
    )


def class_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the NDVI series of a random sample of parcels per crop, with the full class mean."""
    signatures, dates = inputs.load_archive_signatures(spark, data_dir, settings)
    parcels = checkpoint(filter_labelled(signatures).drop("raw"))
    sampled = explode_periods(
        classes.stratified_sample(parcels, size, settings.seed), dates
    )
    return sampled.join(
        classes.class_ndvi_stats(parcels, dates), ["code_cultu", "period_start"]
    ).select(
        "code_cultu",
        "sample_no",
        "period_start",
        "id_parcel",
        "ndvi",
        F.col("mean_ndvi").alias("class_mean"),
    )


def class_separability_by_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise crop separability per period, without fitting a model."""
    signatures, dates = inputs.load_archive_signatures(spark, data_dir, settings)
    return classes.separability(
        classes.class_ndvi_stats(filter_labelled(signatures), dates)
    )


def approx_class_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of observed NDVI per crop and period."""
    signatures, dates = inputs.load_archive_signatures(spark, data_dir, settings)
    observations = explode_periods(filter_labelled(signatures), dates).filter(
        F.col("ndvi_raw").isNotNull()
    )
    return quantile_band(observations, ["code_cultu", "period_start"], "ndvi_raw")
