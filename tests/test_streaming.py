"""Test each stream with chunked input, restarting after each chunk and replaying one batch."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from fieldtrace.jobs import training
from fieldtrace.operators.pixels import range_partition_pixels
from fieldtrace.plans import imagery_sql, inputs, streams, streams_sql
from fieldtrace.session import create_local_dataframe
from fieldtrace.settings import DEFAULTS, ForestSettings, Settings
from fieldtrace.sources.tables import table_path
from fieldtrace.streaming.catalog import QUARANTINE
from tests.builders import (
    DATES,
    add_rows,
    collect_as_dict,
    make_parcel,
    make_pixel,
    make_rectangle,
    make_scene,
    make_zone,
)
from tests.comparison import assert_same_rows, run_duckdb_query


def delete_last_commit(workspace) -> None:
    """Delete the last commit file to simulate a crash between writing and committing a batch."""
    commits = Path(workspace.path).glob("streams/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_incrementally(
    query, spark, data_dir, workspace, table: str, chunks: list[list], settings=DEFAULTS
):
    first_chunk, *remaining_chunks = chunks
    add_rows(data_dir, **{table: first_chunk})
    result_df = query(spark, data_dir, settings, workspace.path)
    delete_last_commit(workspace)
    for chunk in remaining_chunks:
        add_rows(data_dir, **{table: chunk})
        result_df = query(spark, data_dir, settings, workspace.path)
    return result_df


def shuffle_and_split(sample_dir: str, table: str) -> list[list]:
    rows = pq.read_table(table_path(sample_dir, table)).to_pylist()
    np.random.default_rng(11).shuffle(rows)
    return [rows[::2], rows[1::2]]


def test_late_pixels_update_and_delete_composites(spark, data_dir, workspace):
    timestamps = [
        "2023-11-02T11:00",
        "2023-11-02T10:00",
        "2023-11-20T10:00",
        "2023-11-22T10:00",
    ]
    add_rows(
        data_dir,
        zones=[make_zone()],
        scenes=[make_scene(i, ts) for i, ts in enumerate(timestamps)],
    )
    chunks = [
        [make_pixel(0), make_pixel(2, 0.2), make_pixel(2, 0.3, x=1)],
        [make_pixel(1, scl=9), make_pixel(2, 0.2), make_pixel(3, 0.6)],
    ]
    cube_df = run_incrementally(
        streams.stream_ndvi_composites, spark, data_dir, workspace, "pixels", chunks
    )
    assert collect_as_dict(cube_df, "ndvi", "period_start n_days") == {
        0.4: (DATES[1], 2),
        0.3: (DATES[1], 1),
    }
    assert_same_rows(cube_df, run_duckdb_query(data_dir, imagery_sql.CUBE))


def test_arrival_log_is_range_partitioned_by_cell_y(
    spark, data_dir, workspace, monkeypatch
):
    monkeypatch.setattr("fieldtrace.jobs.deliveries.PIXELS_PER_TASK", 50)
    rows = [make_pixel(1, x=x, y=y) for x in range(3) for y in range(100)]
    add_rows(
        data_dir,
        zones=[make_zone()],
        scenes=[make_scene(1, "2023-11-02T10:00")],
        pixels=rows * 2,
    )
    cube_df = streams.stream_ndvi_composites(spark, data_dir, out_dir=workspace.path)
    assert_same_rows(cube_df, run_duckdb_query(data_dir, imagery_sql.CUBE))
    files = Path(workspace.path).glob("cube_arrivals/version=1/*/*.parquet")
    cell_y_per_file = [
        sorted(pq.ParquetFile(file).read()["cell_y"].to_pylist()) for file in files
    ]
    assert len(cell_y_per_file) >= 10 and sum(sorted(cell_y_per_file), []) == sorted(
        row["cell_y"] for row in rows
    )


def test_composites_are_written_sorted_without_caching(
    spark, data_dir, workspace, monkeypatch
):
    rows = [make_pixel(1, x=x, y=y) for x in (2, 0, 1) for y in range(100)]
    add_rows(
        data_dir,
        zones=[make_zone()],
        scenes=[make_scene(1, "2023-11-02T10:00")],
        pixels=rows,
    )
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    cube_df = streams.stream_ndvi_composites(spark, data_dir, out_dir=workspace.path)
    assert_same_rows(cube_df, run_duckdb_query(data_dir, imagery_sql.CUBE))
    files = Path(workspace.path).glob("cube/version=1/*/*.parquet")
    cells = (
        pq.ParquetFile(file).read(["cell_y", "cell_x"]).to_pydict() for file in files
    )
    keys_per_file = sorted(list(zip(*columns.values())) for columns in cells)
    assert len(keys_per_file) > 1 and all(
        prev < curr for prev, curr in pairwise(sum(keys_per_file, []))
    )


def test_range_partition_pixels_preserves_schema_and_values(spark):
    numbers = [0, 1, -1, 65_535, 65_536, -65_537, 2**31 - 1, -(2**31), None]
    rows = [
        (i, number, number and number * 2**32 + i) for i, number in enumerate(numbers)
    ]
    df = create_local_dataframe(spark, rows, "line int, narrow int, wide bigint")
    partitioned_df = range_partition_pixels(df, 3, ["line"], {"narrow": 16, "wide": 32})
    assert (
        partitioned_df.dtypes == df.dtypes and sorted(partitioned_df.collect()) == rows
    )


def test_parcel_readings_deduplicate_pixels(spark, data_dir, workspace):
    add_rows(
        data_dir,
        zones=[make_zone()],
        scenes=[make_scene(1, "2024-05-01T10:00"), make_scene(2, "2024-05-01T11:00")],
        parcels=[make_parcel(7, make_rectangle(0, 0, 100, 100))],
    )
    chunks = [
        [
            make_pixel(1, 0.2, 2, 2),
            make_pixel(1, 0.9, 0, 0),
            make_pixel(2, x=2, y=2, scl=9),
        ],
        [
            make_pixel(1, 0.2, 2, 2),
            make_pixel(1, 0.6, 3, 2),
            make_pixel(1, x=4, y=2, b04=0),
        ],
    ]
    query = streams.stream_parcel_scene_ndvi
    settings = Settings(min_parcels_per_class=1)
    readings_df = run_incrementally(
        query, spark, data_dir, workspace, "pixels", chunks, settings
    )
    assert collect_as_dict(readings_df, "scene_id", "n_cells n_valid mean_ndvi") == {
        1: (3, 2, 0.4),
        2: (1, 0, None),
    }


def test_catalog_stream_handles_out_of_order_items(
    spark, sample_dir, data_dir, workspace
):
    chunks = shuffle_and_split(sample_dir, "scene_items")
    products_df = run_incrementally(
        streams.stream_scene_catalog, spark, data_dir, workspace, "scene_items", chunks
    )
    assert_same_rows(
        products_df, run_duckdb_query(sample_dir, streams_sql.LATEST_PRODUCTS)
    )
    n_accepted = sum(row.n_items for row in products_df.collect())
    assert n_accepted + workspace.table(QUARANTINE).read().count() == sum(
        map(len, chunks)
    )


def test_parcel_states_handle_late_and_duplicate_readings(
    spark, sample_dir, data_dir, workspace
):
    first_chunk, second_chunk = shuffle_and_split(sample_dir, "archive_series")
    query = streams.stream_parcel_season_state
    chunks = [first_chunk, second_chunk + first_chunk[:500]]
    states_df = run_incrementally(
        query, spark, data_dir, workspace, "archive_series", chunks
    )
    assert_same_rows(states_df, run_duckdb_query(sample_dir, streams_sql.PARCEL_STATES))


def test_final_streaming_predictions_match_batch_predictions(
    spark, sample_dir, data_dir, workspace
):
    settings = Settings(forest=ForestSettings(n_trees=20))
    add_rows(data_dir, archive_series=[])
    prior_season = pq.read_table(table_path(sample_dir, "prior_season"))
    pq.write_table(prior_season, table_path(data_dir, "prior_season"))
    query = streams.stream_crop_predictions
    chunks = shuffle_and_split(sample_dir, "archive_series")
    streamed_df = run_incrementally(
        query, spark, data_dir, workspace, "archive_series", chunks, settings
    )

    states_sql = (
        f"SELECT id_parcel, n_observed, last_period FROM ({streams_sql.PARCEL_STATES})"
    )
    assert_same_rows(
        streamed_df.drop("predicted"), run_duckdb_query(sample_dir, states_sql)
    )
    signatures = inputs.load_archive_signatures(spark, sample_dir, settings)
    batch_df = training.score_signatures(
        training.load_model(workspace), signatures, settings
    )
    expected = collect_as_dict(batch_df, "id_parcel", "predicted")
    assert (
        expected.items()
        <= collect_as_dict(streamed_df, "id_parcel", "predicted").items()
    )
