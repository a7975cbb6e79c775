import math
import re
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pyarrow.parquet as pq

from fieldtrace.operators.regrid import regrid
from fieldtrace.plans import imagery
from fieldtrace.sources.tables import read_table, table_path
from tests import geodesy
from tests.builders import DATES, add_rows, collect_as_dict


def make_chip(
    rng, chip_id: int, scene_id: int, column: int, row: int, wide=8, high=6, **overrides
) -> dict:
    def make_band(n: int, low: int, high: int) -> list:
        values = rng.integers(low, high, n).tolist()
        return [
            rng.choice([0, None]) if rng.random() < 0.1 else value for value in values
        ]

    return {
        "chip_id": chip_id,
        "scene_id": scene_id,
        "epsg": 32630,
        "west_m": 640_000 + 10 * column,
        "north_m": 5_300_000 - 10 * row,
        "n_cols": wide,
        "n_rows": high,
        "b04": make_band(wide * high, 1000, 3000),
        "b08": make_band(wide * high, 2000, 5000),
        "scl": make_band(wide * high // 4, 1, 12),
        **overrides,
    }


def brute_force_regrid(chips: list[dict]) -> dict:
    """Mosaic each scene's chips into a pixel dict, then resample every grid cell near a chip."""

    def is_valid(chip: dict) -> bool:
        lengths = [len(chip[band] or []) for band in ("b04", "b08", "scl")]
        return (
            lengths[0]
            == lengths[1]
            == 4 * lengths[2]
            == chip["n_cols"] * chip["n_rows"]
        )

    chips_by_scene = defaultdict(list)
    for chip in sorted(
        filter(is_valid, chips), key=lambda chip: (chip["epsg"], chip["chip_id"])
    ):
        chips_by_scene[chip["scene_id"]].append(chip)
    result = {}
    for scene_id, scene_chips in chips_by_scene.items():
        epsg, pixels, cells = scene_chips[0]["epsg"], {}, set()
        for chip in (
            candidate for candidate in scene_chips if candidate["epsg"] == epsg
        ):
            width, height = chip["n_cols"], chip["n_rows"]
            for row, column in product(range(height), range(width)):
                pixel_idx = row * width + column
                scl_idx = row // 2 * (width // 2) + column // 2
                values = (
                    chip["b04"][pixel_idx] or 0,
                    chip["b08"][pixel_idx] or 0,
                    chip["scl"][scl_idx],
                )
                pixels.setdefault(
                    (chip["west_m"] // 10 + column, row - chip["north_m"] // 10), values
                )
            chip_centre = geodesy.utm_to_grid(
                chip["west_m"] + 5 * width, chip["north_m"] - 5 * height, epsg
            )
            radius = int(math.hypot(width, height) / 2) + 3
            cells |= set(
                product(
                    *(
                        range(int(coord / 10) - radius, int(coord / 10) + radius)
                        for coord in chip_centre
                    )
                )
            )
        cells = sorted(cells)
        eastings, northings = geodesy.grid_to_utm(*(np.array(cells).T * 10.0 + 5), epsg)
        for cell, u, v in zip(cells, eastings / 10, -northings / 10):
            if nearest_pixel := pixels.get((math.floor(u), math.floor(v))):
                neighbours = product(
                    *((math.floor(t - 0.5), math.floor(t + 0.5)) for t in (u, v))
                )
                weights = {
                    pos: (1 - abs(pos[0] + 0.5 - u)) * (1 - abs(pos[1] + 0.5 - v))
                    for pos in neighbours
                }
                bands = []
                for band_idx in (0, 1):
                    valid_samples = [
                        (pixels[pos][band_idx], weight)
                        for pos, weight in weights.items()
                        if pixels.get(pos, (0, 0))[band_idx]
                    ]
                    values, sample_weights = (
                        zip(*valid_samples) if nearest_pixel[band_idx] else ([0], [1])
                    )
                    bands.append(np.average(values, weights=sample_weights))
                result[scene_id, *cell] = (*bands, nearest_pixel[2])
    return result


def assert_regrid_matches(actual: dict, expected: dict) -> None:
    assert set(actual) == set(expected)
    assert [actual[key][2] for key in expected] == [
        values[2] for values in expected.values()
    ]
    bands = [[values[key][:2] for key in expected] for values in (actual, expected)]
    np.testing.assert_allclose(*bands, atol=1)


def test_regrid_handles_borders_overlaps_and_malformed_chips(
    spark, data_dir, workspace
):
    rng = np.random.default_rng(1)
    chips = [
        *(make_chip(rng, 10 + i, 1, 8 * (i % 2), 6 * (i // 2)) for i in range(4)),
        make_chip(rng, 5, 1, 4, 2),
        make_chip(rng, 20, 1, 12, 8),
        make_chip(rng, 1, 1, 0, 0, epsg=32631),
        make_chip(rng, 2, 1, 0, 0, b08=[1500] * 5),
        make_chip(rng, 30, 2, 0, 0, scl=None),
        make_chip(rng, 31, 2, -30_000, 0, wide=90, high=4, epsg=32632),
        make_chip(rng, 32, 2, -30_000, 40, wide=2, high=70, epsg=32632),
    ]
    add_rows(data_dir, native_chips=chips)
    cells_df = imagery.regrid_native_chips(spark, data_dir, workspace.path)
    actual = collect_as_dict(cells_df, "scene_id cell_x cell_y", "b04 b08 scl")
    assert_regrid_matches(actual, brute_force_regrid(chips))
    skipped = collect_as_dict(
        workspace.table("reports/skipped_chips").read(), "chip_id", "reason"
    )
    assert skipped == {2: "wrong_length", 30: "missing_band"}


def test_disjoint_regrid_matches_default_with_and_without_broadcast(
    spark, data_dir, monkeypatch
):
    rng = np.random.default_rng(2)
    chips = [
        make_chip(rng, i, i // 4, 40 * (i % 2), 6 * (i // 2 % 2), 40) for i in range(8)
    ]
    add_rows(data_dir, native_chips=chips)
    chips_df = read_table(spark, data_dir, "native_chips")
    expected = sorted(regrid(chips_df).collect())
    assert_regrid_matches(
        {row[:3]: row[3:] for row in expected}, brute_force_regrid(chips)
    )
    assert sorted(regrid(chips_df, disjoint=True).collect()) == expected
    monkeypatch.setattr("fieldtrace.operators.lookup.MAX_BROADCAST_BYTES", 0)
    assert sorted(regrid(chips_df, disjoint=True).collect()) == expected


def test_regrid_codegen_stays_below_jit_method_size_limit(spark, data_dir, capsys):
    add_rows(data_dir, native_chips=[make_chip(np.random.default_rng(3), 1, 1, 0, 0)])
    spark_no_aqe = spark.newSession()
    spark_no_aqe.conf.set("spark.sql.adaptive.enabled", "false")
    regrid(read_table(spark_no_aqe, data_dir, "native_chips")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_native_cube_matches_brute_force_on_sample_chips(spark, sample_dir):
    chips = pq.read_table(table_path(sample_dir, "native_chips")).to_pylist()
    scenes = {
        s["scene_id"]: s
        for s in pq.read_table(table_path(sample_dir, "scenes")).to_pylist()
    }
    daily_observations = defaultdict(list)
    for (scene_id, *cell), (red, nir, scl) in brute_force_regrid(chips).items():
        scene = scenes[scene_id]
        acq_ts = scene["acq_ts"]
        cloud_cover = scene["cloud_cover"]
        is_usable = (
            scene["collection_id"] == "optical-l2a"
            and cloud_cover is not None
            and cloud_cover < 60
        )
        if is_usable and DATES[0] <= acq_ts.date() <= date(2024, 8, 31) and red and nir:
            solar_day = (
                acq_ts + timedelta(seconds=120 * (scene["lon_min"] + scene["lon_max"]))
            ).date()
            daily_observations[*cell, solar_day].append(
                (acq_ts, scene_id, round(red), round(nir), scl)
            )
    ndvi_values = defaultdict(list)
    for (*cell, solar_day), observations in daily_observations.items():
        *_, red, nir, scl = min(observations)
        if scl in (4, 5) and red + nir > 2000 and solar_day >= DATES[0]:
            ndvi = np.clip((nir - red) / (nir + red - 2000), -1, 1)
            ndvi_values[*cell, DATES[(solar_day - DATES[0]).days // 15]].append(ndvi)

    cube = collect_as_dict(
        imagery.native_ndvi_cube(spark, sample_dir), "cell_x cell_y period_start"
    )
    matching_keys = [
        key
        for key in cube.keys() & ndvi_values.keys()
        if cube[key].n_days == len(ndvi_values[key])
        and abs(cube[key].ndvi - statistics.median(ndvi_values[key])) < 0.005
    ]
    # Allow rare mismatches: a cell centre within 1 mm of a pixel boundary may fall on either side.
    assert len(matching_keys) >= 0.999 * len(cube.keys() | ndvi_values.keys()) > 0
