import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldtrace.jobs.cube import cube_table, read_cube
from fieldtrace.jobs.deliveries import CubeUpdater
from fieldtrace.operators.pixels import PixelSelector
from fieldtrace.operators.scenes import NoSceneError
from fieldtrace.plans import imagery, imagery_sql, inputs
from fieldtrace.settings import DEFAULTS, Season, Settings
from fieldtrace.sources.store import StoredTable
from tests.builders import (
    DATES,
    X0,
    add_rows,
    collect_as_dict,
    make_pixel,
    make_scene,
    make_zone,
)
from tests.comparison import assert_quantiles_close, assert_same_rows, run_duckdb_query

FIRST_CELL_X = X0 // 10


def test_ndvi_masking_and_clamping(spark, data_dir):
    cases = [
        ((1500, 3500, 4), 2 / 3),
        ((3500, 1500, 5), -2 / 3),
        ((900, 1500, 4), 1.0),
        ((1500, 900, 4), -1.0),
        ((65535, 65535, 4), 0.0),
        ((1000, 1000, 4), None),
        ((400, 900, 4), None),
        ((0, 3500, 4), None),
        ((1500, None, 4), None),
        ((1500, 3500, 9), None),
        ((1500, 3500, None), None),
    ]
    rows = [
        make_pixel(1, x=i, b04=red, b08=nir, scl=scl)
        for i, ((red, nir, scl), _) in enumerate(cases)
    ]
    add_rows(data_dir, pixels=rows * 2, scenes=[])

    actual = collect_as_dict(imagery.masked_ndvi(spark, data_dir), "cell_x", "ndvi")
    assert actual == {FIRST_CELL_X + i: ndvi for i, (_, ndvi) in enumerate(cases)}
    reason_counts = imagery.mask_reason_counts(spark, data_dir).first()
    assert reason_counts[2:] == (None, 11, 2, 2, 2, 5, 2, 5 / 11)


def add_one_cell_season(data_dir: str) -> None:
    add_rows(
        data_dir,
        zones=[make_zone()],
        scenes=[
            make_scene(1, "2023-11-02T10:00"),
            make_scene(2, "2023-11-05T10:00", cloud_cover=50.0),
            make_scene(3, "2023-11-08T10:00"),
            make_scene(4, "2023-11-08T10:00"),
            make_scene(5, "2023-11-11T11:00"),
            make_scene(6, "2023-11-11T10:00"),
            make_scene(7, "2023-11-15T10:00"),
            make_scene(8, "2023-11-15T23:59"),
        ],
        pixels=[
            *[make_pixel(1, 0.1)] * 5,
            make_pixel(2, 0.9),
            # Nodata at a swath edge falls back to the day's next scene; a cloudy pixel does not.
            make_pixel(3, b04=0),
            make_pixel(4, 0.2),
            make_pixel(5, 0.8),
            make_pixel(6, scl=9),
            make_pixel(7, 0.6),
            make_pixel(8, 0.7),
            make_pixel(1, x=-1),
            make_pixel(1, x=100),
            make_pixel(1, zone_id=77),
            make_pixel(99),
        ],
    )


def test_cube_uses_one_scene_per_day_and_exact_median(spark, data_dir, workspace):
    add_one_cell_season(data_dir)
    cube_df = imagery.build_ndvi_cube(spark, data_dir, out_dir=workspace.path)
    assert collect_as_dict(cube_df, "period_start", "ndvi n_days") == {
        DATES[0]: (0.4, 4),
        DATES[1]: (0.7, 1),
    }
    report = collect_as_dict(
        workspace.table("reports/valid_fraction").read(),
        "period_start",
        "valid_fraction",
    )
    assert report == {day: 1e-4 if day in DATES[:2] else 0.0 for day in DATES}

    monthly_settings = Settings(
        season=Season(date(2023, 11, 1), date(2023, 12, 31), 30), max_cloud_cover=20
    )
    imagery.build_ndvi_cube(spark, data_dir, monthly_settings, workspace.path)
    assert collect_as_dict(read_cube(workspace), "period_start", "ndvi n_days") == {
        DATES[0]: (0.4, 4)
    }
    with pytest.raises(NoSceneError):
        imagery.build_ndvi_cube(
            spark, data_dir, Settings(max_cloud_cover=1), workspace.path
        )
    with pytest.raises(ValueError, match="not made by deliveries"):
        imagery.incremental_cube_upsert(
            spark, data_dir, monthly_settings, workspace.path
        )


def test_cube_accepts_band_values_only_within_uint16_range(spark, data_dir):
    extremes = [(1, 65535), (65535, 1), (65535, 65535), (1000, 1001), (65535, 1001)]
    add_rows(
        data_dir,
        zones=[make_zone()],
        scenes=[make_scene(1, "2023-11-02T10:00")],
        pixels=[
            make_pixel(1, x=i, b04=red, b08=nir)
            for i, (red, nir) in enumerate(extremes)
        ],
    )
    cube_df = imagery.build_ndvi_cube(spark, data_dir)
    assert_same_rows(cube_df, run_duckdb_query(data_dir, imagery_sql.CUBE))
    add_rows(data_dir, pixels=[make_pixel(1, x=9, b08=65536)])
    with pytest.raises(Exception, match="outside 0 to 65535"):
        imagery.build_ndvi_cube(spark, data_dir)


def test_read_cube_rejects_mismatched_crs(spark, workspace):
    cube_table(workspace).commit(crs="EPSG:32631", cell_m=10)
    with pytest.raises(ValueError, match="EPSG:32631"):
        read_cube(workspace)


def test_nearest_composite_prefers_earlier_period_on_tie(spark, data_dir):
    add_rows(
        data_dir,
        zones=[make_zone()],
        scenes=[
            make_scene(1, "2024-04-20T10:00"),
            make_scene(2, "2024-05-01T10:00"),
            make_scene(3, "2024-05-20T10:00"),
        ],
        pixels=[
            make_pixel(1, 0.3, x=2, y=99),
            make_pixel(2, scl=8),
            make_pixel(3, 0.6),
            make_pixel(3, 0.6, x=2, y=99),
        ],
    )
    (cell,) = imagery.composite_nearest_date(spark, data_dir).collect()
    assert cell[3:] == (2, 0, date(2024, 4, 14), 0.3)


def test_incremental_upsert_inserts_updates_and_deletes_composites(
    spark, data_dir, workspace, monkeypatch
):
    late_arrival = {"loaded_ts": datetime(2024, 10, 1)}
    timestamps = [
        "2023-11-02T11:00",
        "2023-11-02T10:00",
        "2023-11-20T10:00",
        "2023-11-22T10:00",
    ]
    add_rows(
        data_dir,
        zones=[make_zone()],
        scenes=[
            make_scene(i, ts) for i, ts in enumerate([*timestamps, "2024-02-01T10:00"])
        ],
        pixels=[
            make_pixel(0),
            make_pixel(2, 0.2),
            make_pixel(4, 0.9),
            make_pixel(1, scl=9, **late_arrival),
            make_pixel(3, 0.6, **late_arrival),
        ],
    )
    original_upsert = StoredTable.upsert

    def interrupt_last_upsert(table, rows, batch, **properties):
        if table.keys and "Q4" in batch:
            raise KeyboardInterrupt
        original_upsert(table, rows, batch, **properties)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "upsert", interrupt_last_upsert)
        imagery.incremental_cube_upsert(spark, data_dir, out_dir=workspace.path)
    before_retry = collect_as_dict(read_cube(workspace), "period_start", "ndvi")
    assert before_retry == {DATES[0]: 0.5, DATES[1]: 0.2, DATES[6]: 0.9}

    cube_df = imagery.incremental_cube_upsert(spark, data_dir, out_dir=workspace.path)
    assert collect_as_dict(cube_df, "period_start", "ndvi n_days") == {
        DATES[1]: (0.4, 2),
        DATES[6]: (0.9, 1),
    }
    table = cube_table(workspace)
    rewritten = collect_as_dict(
        table.read_batches(table.properties()["batch"]), "period_start"
    )
    assert set(rewritten) == set(DATES[:2])

    versions = table.versions()
    rerun_df = imagery.incremental_cube_upsert(spark, data_dir, out_dir=workspace.path)
    assert table.versions() == versions
    assert_same_rows(rerun_df, run_duckdb_query(data_dir, imagery_sql.CUBE))


def test_delivery_reads_only_overlapping_deliveries(spark, data_dir, workspace):
    add_rows(
        data_dir,
        zones=[make_zone(1), make_zone(2)],
        scenes=[make_scene(1, "2023-11-02T10:00"), make_scene(2, "2023-11-04T10:00")],
        pixels=[make_pixel(1, 0.2), make_pixel(1, 0.9, zone_id=2), make_pixel(2, 0.6)],
    )
    zones, scenes, pixels = inputs.load_imagery(spark, data_dir, DEFAULTS)
    updater = CubeUpdater(workspace, lambda: (zones, scenes), DEFAULTS)
    updater.deliver(pixels.where("zone_id = 1 and scene_id = 1"), "first")
    updater.deliver(pixels.where("zone_id = 2"), "elsewhere")
    (unrelated_file,) = Path(workspace.path).glob("cube_arrivals/version=2/*/*.parquet")
    # Corrupt the file so that any attempt to read this delivery fails.
    unrelated_file.write_text("unreadable")
    updater.deliver(pixels.where("scene_id = 2"), "second")
    assert collect_as_dict(read_cube(workspace), "zone_id", "ndvi") == {1: 0.4, 2: 0.9}


def test_partition_count_scales_with_delivery_size(
    spark, data_dir, workspace, monkeypatch
):
    monkeypatch.setattr("fieldtrace.jobs.deliveries.PIXELS_PER_TASK", 5)
    rows = [make_pixel(1, x=x, y=y) for y in range(100) for x in range(2)]
    add_rows(
        data_dir,
        zones=[make_zone()],
        scenes=[make_scene(1, "2023-11-02T10:00")],
        pixels=rows,
    )
    zones, scenes, pixels = inputs.load_imagery(spark, data_dir, DEFAULTS)
    updater = CubeUpdater(workspace, lambda: (zones, scenes), DEFAULTS)
    cells_df = updater.summarise(pixels, PixelSelector(zones, scenes, DEFAULTS))
    partition_sizes = collect_as_dict(
        cells_df.groupBy(F.spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert sum(partition_sizes.values()) == 200 and max(partition_sizes.values()) <= 20


def test_join_to_large_zone_table_does_not_shuffle_pixels(
    spark, data_dir, monkeypatch, capsys
):
    monkeypatch.setattr("fieldtrace.operators.lookup.MAX_BROADCAST_BYTES", 1000)
    zones = [make_zone(i) for i in range(20)]
    add_rows(
        data_dir,
        zones=zones,
        scenes=[make_scene(1, "2023-11-02T10:00")],
        pixels=[make_pixel(1)],
    )
    selected_df = inputs.load_selected_pixels(spark, data_dir, DEFAULTS)
    selected_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out and selected_df.count() == 1


def test_pixels_are_deferred_until_scene_and_zone_arrive(spark, data_dir, workspace):
    add_rows(
        data_dir,
        zones=[make_zone(1)],
        scenes=[make_scene(1, "2023-11-02T10:00")],
        pixels=[
            make_pixel(1, 0.2),
            make_pixel(2, 0.6),
            make_pixel(1, 0.9, zone_id=2),
            make_pixel(3, 0.0),
        ],
    )

    def upsert_and_collect() -> dict:
        cube_df = imagery.incremental_cube_upsert(
            spark, data_dir, out_dir=workspace.path
        )
        return collect_as_dict(cube_df, "zone_id", "ndvi n_days")

    assert upsert_and_collect() == {1: (0.2, 1)}
    add_rows(data_dir, zones=[make_zone(2)], scenes=[make_scene(2, "2023-11-04T10:00")])
    assert upsert_and_collect() == {1: (0.4, 2), 2: (0.9, 1)}
    versions = cube_table(workspace).versions()
    assert (
        len(upsert_and_collect()) == 2 and cube_table(workspace).versions() == versions
    )


def test_each_delivery_reloads_the_catalogue(spark, data_dir, workspace):
    add_rows(data_dir, zones=[make_zone()], scenes=[], pixels=[make_pixel(1, 0.2)])
    updater = CubeUpdater(
        workspace, lambda: inputs.load_imagery(spark, data_dir, DEFAULTS)[:2], DEFAULTS
    )
    add_rows(data_dir, scenes=[make_scene(1, "2023-11-02T10:00")])
    updater.deliver(inputs.load_imagery(spark, data_dir, DEFAULTS)[2], "first")
    assert read_cube(workspace).first().ndvi == 0.2


def test_quantile_estimates_are_close_in_rank(spark, sample_dir):
    valid_pixels = run_duckdb_query(sample_dir, imagery_sql.VALID_PIXELS)
    estimates_df = imagery.approx_zone_ndvi_quantiles(spark, sample_dir)
    assert_quantiles_close(estimates_df, valid_pixels, ["zone_id", "period_start"])


def test_clear_cell_estimates_are_within_five_percent(spark, sample_dir):
    valid_pixels = run_duckdb_query(sample_dir, imagery_sql.VALID_PIXELS).to_pandas()
    estimates = collect_as_dict(
        imagery.approx_clear_cell_counts(spark, sample_dir), "zone_id period_start"
    )
    groups = valid_pixels.groupby(["zone_id", "period_start"])
    assert set(estimates) == set(groups.groups)
    cumulative_cells: dict[int, set] = {}
    for (zone_id, period_start), group in groups:
        estimate = estimates[zone_id, period_start]
        cells = set(zip(group.cell_x, group.cell_y))
        cumulative_cells.setdefault(zone_id, set()).update(cells)
        assert estimate.n_scenes == group.scene_id.nunique()
        assert math.isclose(estimate.clear_cells, len(cells), rel_tol=0.04, abs_tol=2)
        assert math.isclose(
            estimate.clear_cells_so_far,
            len(cumulative_cells[zone_id]),
            rel_tol=0.04,
            abs_tol=2,
        )
