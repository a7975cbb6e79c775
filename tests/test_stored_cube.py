"""Test that a stored cube is self-describing (calendar and zones) and sorted on disk."""

from dataclasses import replace
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldtrace.jobs.cube import cube_table
from fieldtrace.plans import imagery, register, stored_cube
from fieldtrace.settings import Season, Settings
from fieldtrace.sources.store import Workspace
from tests.builders import (
    add_rows,
    collect_as_dict,
    make_parcel,
    make_pixel,
    make_rectangle,
    make_scene,
    make_zone,
)

TEN_DAY_SETTINGS = Settings(
    Season(date(2023, 11, 1), date(2023, 12, 10), 10), min_parcels_per_class=1
)
PERIOD_STARTS = TEN_DAY_SETTINGS.season.period_starts


@pytest.fixture(scope="module")
def out_dir(spark, tmp_path_factory) -> str:
    """Create a workspace with a single-cell cube that has values in three of its four periods."""
    imagery_dir, cube_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("imagery", "cube")
    )
    add_rows(
        imagery_dir,
        zones=[make_zone(1), make_zone(2, x=9000)],
        scenes=[make_scene(i, f"2023-11-{i}2T10:00") for i in range(3)],
        pixels=[make_pixel(i, ndvi, 5, 5) for i, ndvi in enumerate((0.1, 0.5, 0.9))],
    )
    imagery.build_ndvi_cube(spark, imagery_dir, TEN_DAY_SETTINGS, cube_dir)
    return cube_dir


@pytest.fixture
def register_dir(data_dir) -> str:
    """Write only the parcel register tables, without zones, scenes or pixels."""
    add_rows(
        data_dir,
        parcels=[make_parcel(7, make_rectangle(0, 0, 100, 100))],
        crop_codes=[],
    )
    return data_dir


def test_cube_views_require_only_workspace_path(spark, out_dir):
    fractions_df = stored_cube.stored_valid_fractions(spark, out_dir)
    assert collect_as_dict(fractions_df, "period_start", "n_valid") == dict(
        zip(PERIOD_STARTS, (1, 1, 1, 0))
    )
    assert (
        stored_cube.stored_nearest_image(spark, out_dir, date(2023, 11, 14))
        .first()
        .ndvi
        == 0.5
    )
    assert collect_as_dict(
        stored_cube.export_stored_cube(spark, out_dir), "zone_id", "n_periods"
    ) == {1: 4}
    assert len(cube_table(Workspace(spark, out_dir)).versions()) == 1


def test_parcel_views_use_stored_calendar(spark, register_dir, out_dir):
    args = (spark, register_dir, out_dir, TEN_DAY_SETTINGS)
    assert sorted(stored_cube.describe_stored_cube(*args).collect()) == [
        (10, 1, PERIOD_STARTS[0], 1, 1e-4, 0.1, 1, False),
        (10, 1, PERIOD_STARTS[1], 1, 1e-4, 0.5, 1, False),
        (10, 1, PERIOD_STARTS[2], 1, 1e-4, 0.9, 1, True),
        (10, 1, PERIOD_STARTS[3], 0, 0.0, None, 0, False),
    ]
    means = collect_as_dict(
        stored_cube.stored_zonal_stats(*args), "period_start", "mean_ndvi"
    )
    assert means == dict(zip(PERIOD_STARTS, (0.1, 0.5, 0.9)))
    assert collect_as_dict(
        stored_cube.stored_funnel(*args), "zone_id", "n_with_values"
    ) == {1: 1, 2: 0}


def assert_files_cover_their_own_places(folder: Path) -> int:
    key_ranges = []
    for file in folder.glob("*.parquet"):
        cells = pq.ParquetFile(file).read(["zone_id", "cell_y", "cell_x"])
        sort_keys = list(zip(*cells.to_pydict().values()))
        assert sort_keys == sorted(sort_keys)
        key_ranges += [(sort_keys[0], sort_keys[-1])] if sort_keys else []
    assert all(
        prev_max < next_min
        for (_, prev_max), (next_min, _) in pairwise(sorted(key_ranges))
    )
    return len(key_ranges)


def test_cube_and_cell_owner_files_have_disjoint_key_ranges(
    spark, sample_dir, workspace
):
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    no_coalesce_spark.conf.set("spark.sql.shuffle.partitions", "60")
    imagery.build_ndvi_cube(no_coalesce_spark, sample_dir, out_dir=workspace.path)
    partition_dirs = Path(workspace.path).glob("cube/version=1/period_start=*")
    assert max(map(assert_files_cover_their_own_places, partition_dirs)) >= 3

    register.parcel_pixels(spark, sample_dir, out_dir=workspace.path)
    assert (
        assert_files_cover_their_own_places(
            Path(workspace.path, "cell_owners/version=1")
        )
        >= 3
    )
