from datetime import date

import numpy as np
import pandas as pd
import pytest

from fieldtrace.jobs.profile import LEGEND, TooManyClassesError, write_legend
from fieldtrace.plans import classes, classes_sql, series, series_sql
from fieldtrace.session import create_local_dataframe
from fieldtrace.sources.wide import from_wide
from tests.builders import (
    DATES,
    add_rows,
    make_archive_parcel,
    collect_as_dict,
    make_readings,
)
from tests.comparison import assert_quantiles_close, assert_same_rows, run_duckdb_query

NAN = float("nan")


def add_series(data_dir: str, *parcel_series: dict, codes: str = "") -> None:
    add_rows(
        data_dir,
        archive_parcels=[
            make_archive_parcel(i, codes[i : i + 1] or None)
            for i in range(len(parcel_series))
        ],
        archive_series=[
            row
            for i, values in enumerate(parcel_series)
            for row in make_readings(i, values) * 2
        ],
    )


@pytest.fixture
def cloudy(data_dir) -> pd.DataFrame:
    """Write random series, from nearly complete to empty, and return those with observations."""
    rng = np.random.default_rng(6)
    values = rng.uniform(-0.2, 1, (40, len(DATES)))
    values[rng.random(values.shape) < np.linspace(0.1, 1, 40)[:, None]] = NAN
    add_series(data_dir, *(dict(enumerate(row)) for row in values))
    misaligned_reading = {
        "id_parcel": 0,
        "period_start": date(2023, 11, 2),
        "ndvi": 9.0,
    }
    add_rows(
        data_dir, archive_series=[misaligned_reading, *make_readings(999, {0: 0.5})]
    )
    return pd.DataFrame(values, columns=DATES).dropna(how="all")


def as_matrix(pdf: pd.DataFrame, value_col: str = "ndvi") -> np.ndarray:
    return pdf.pivot(
        index="id_parcel", columns="period_start", values=value_col
    ).to_numpy()


def test_gap_fill_matches_pandas(spark, data_dir, workspace, cloudy):
    filled_pdf = series.gap_fill(spark, data_dir, out_dir=workspace.path).toPandas()
    expected = cloudy.interpolate(axis=1, limit_direction="both")
    np.testing.assert_allclose(as_matrix(filled_pdf), expected, atol=1e-12)
    np.testing.assert_array_equal(as_matrix(filled_pdf, "is_filled"), cloudy.isna())
    report = workspace.table("reports/unobserved_parcels").read().first()
    assert report.n_dropped == 40 - len(cloudy)


def test_asof_gap_fill_ignores_data_after_cutoff(spark, data_dir, cloudy):
    asof_pdf = series.asof_gap_fill(spark, data_dir).toPandas()
    for i, cutoff in enumerate(DATES):
        expected = cloudy.iloc[:, : i + 1].interpolate(axis=1, limit_direction="both")
        np.testing.assert_allclose(
            as_matrix(asof_pdf[asof_pdf.cutoff == cutoff]), expected, atol=1e-12
        )


def test_season_features_and_harvest_dates_for_simple_series(spark, data_dir):
    add_series(
        data_dir,
        {7: 0.5},
        {0: 0.25, 10: 0.75, 11: 0.75, 12: 0.5, 14: 0.0, 20: None},
        {0: 0.5, 1: 0.0, 20: 1.0},
    )
    features = collect_as_dict(series.season_features(spark, data_dir), "id_parcel")
    assert features[0][1:] == (0.5, 0.5, 0.0, 305, 0.0)
    assert features[1][1:] == (0.75, 0.0, 0.75, 90, 0.5)

    harvests = collect_as_dict(
        series.harvest_date_detection(spark, data_dir), "id_parcel"
    )
    assert harvests[0][1:] == (DATES[7], None, None, None)
    assert harvests[1][1:] == (DATES[10], DATES[11], DATES[12], 0.25 / 15)
    assert harvests[2][1:] == (DATES[20], None, None, None)


def test_from_wide_parses_dates_from_column_names(spark):
    schema = "id int, ndvi_20200316 double, ndvi_max double, ndvi_20200301 double, ndvi_2020 double"
    wide_df = create_local_dataframe(spark, [(1, 0.4, 0.9, NAN, 0.1)], schema)
    series_df, dates = from_wide(wide_df, "raw")
    assert dates == [date(2020, 3, 1), date(2020, 3, 16)]
    assert series_df.first().asDict() == {
        "id": 1,
        "ndvi_max": 0.9,
        "ndvi_2020": 0.1,
        "raw": [None, 0.4],
    }
    with pytest.raises(ValueError, match="ndvi_YYYYMMDD"):
        from_wide(wide_df.select("id", "ndvi_max"), "raw")


def test_singleton_and_zero_variance_classes_match_sql(spark, data_dir):
    add_series(
        data_dir,
        {0: 0.5},
        {3: 0.5},
        {0: 0.25},
        {9: 0.25},
        {0: 0.1, 20: 0.9},
        codes="aaBBc",
    )
    add_rows(
        data_dir,
        crop_codes=[{"code_cultu": "a", "culture_label": "Oats"}, {"code_cultu": "B"}],
    )
    for query, sql in [
        (classes.class_signature_profile, classes_sql.CLASS_PROFILE),
        (classes.class_separability_by_period, classes_sql.CLASS_SEPARABILITY),
        (classes.class_summary, classes_sql.CLASS_SUMMARY),
    ]:
        assert_same_rows(query(spark, data_dir), run_duckdb_query(data_dir, sql))


def test_legend_of_eight_classes_is_returned_but_not_written(
    spark, data_dir, workspace
):
    add_series(data_dir, *[{0: 0.5}] * 8, codes="ABCDEFGH")
    add_rows(data_dir, crop_codes=[])
    legend_df = classes.class_legend(spark, data_dir, out_dir=workspace.path)
    assert collect_as_dict(legend_df, "class_rank", "color legend")[8] == (
        None,
        "H — H",
    )
    assert not workspace.table(LEGEND).exists()
    with pytest.raises(TooManyClassesError):
        write_legend(workspace, legend_df)
    write_legend(workspace, legend_df.where("class_rank < 8"))
    assert workspace.table(LEGEND).read().count() == 7


def test_approx_class_quantiles_are_within_rank_tolerance(spark, sample_dir):
    sql = f"FROM ({series_sql.OBSERVATIONS}) JOIN ({series_sql.LABELLED_PARCELS}) USING (id_parcel)"
    quantiles_df = classes.approx_class_quantiles(spark, sample_dir)
    assert_quantiles_close(
        quantiles_df, run_duckdb_query(sample_dir, sql), ["code_cultu", "period_start"]
    )


def test_clusters_converge_and_explain_most_variance(spark, sample_dir):
    clusters_pdf = (
        series.signature_clusters(spark, sample_dir).toPandas().sort_values("id_parcel")
    )
    points = as_matrix(
        run_duckdb_query(sample_dir, series_sql.FILLED_SERIES).to_pandas()
    )
    cluster_ids, labels = np.unique(clusters_pdf.cluster_id, return_inverse=True)
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert (
        list(clusters_pdf.groupby("cluster_id").id_parcel.min()) == list(cluster_ids)
        and len(cluster_ids) == 7
    )
    np.testing.assert_allclose(
        clusters_pdf.distance, distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (clusters_pdf.distance**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


def test_few_distinct_series_form_separate_clusters(spark, data_dir):
    add_series(data_dir, *[{0: 0.1}] * 30, *[{0: 0.9}] * 30, {0: 0.1000001}, {0: 0.5})
    clusters = collect_as_dict(
        series.signature_clusters(spark, data_dir), "id_parcel", "cluster_id"
    )
    assert [clusters[i] for i in range(62)] == [0] * 30 + [30] * 30 + [60, 61]
