"""End-to-end job tests on a synthetic district: two overlapping zones, two crops, three scenes."""

from dataclasses import replace
from itertools import product

import pytest

from fieldtrace import cli
from fieldtrace.settings import DEFAULTS, ForestSettings, Season, Settings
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

SMALL_RUN_SETTINGS = Settings(
    season=Season(DATES[0], DATES[3]),
    min_parcels_per_class=3,
    block_m=200,
    forest=ForestSettings(n_trees=10),
)
NDVI_BY_CROP = {"WHT": (0.2, 0.8, 0.6), "MAZ": (0.3, 0.1, 0.1)}
CROPS = dict(enumerate(["WHT", "MAZ"] * 5))
CLOUDED, SLIVER, RARE, FALLOW = 20, 21, 22, 23


@pytest.fixture
def district(data_dir) -> str:
    add_rows(
        data_dir,
        zones=[
            make_zone(1),
            make_zone(2, x=100, y=100, half=100),
            make_zone(3, x=9000),
        ],
        scenes=[
            make_scene(i, f"{DATES[period]}T10:00")
            for i, period in enumerate((0, 2, 3))
        ],
        crop_codes=[{"code_cultu": "WHT", "culture_label": "Wheat"}],
        parcels=[
            *(
                make_parcel(
                    i,
                    make_rectangle(i * 100, 0, i * 100 + 100, 80),
                    code_cultu=CROPS[i],
                )
                for i in CROPS
            ),
            make_parcel(CLOUDED, make_rectangle(0, 500, 100, 600)),
            make_parcel(SLIVER, make_rectangle(2, 700, 33, 900)),
            make_parcel(RARE, make_rectangle(500, 500, 600, 600), code_cultu="PEA"),
            make_parcel(FALLOW, make_rectangle(700, 500, 800, 600), code_cultu="JAC"),
        ],
        pixels=[
            make_pixel(
                scene_id,
                NDVI_BY_CROP[CROPS[i]][scene_id],
                i * 10 + x,
                3,
                zone_id=zone_id,
            )
            for i, scene_id, x, zone_id in product(CROPS, range(3), (3, 4), (1, 2))
        ]
        + [make_pixel(0, x=5, y=55, scl=9), make_pixel(0, 0.99, x=0, y=0)],
    )
    return data_dir


def test_cli_runs_jobs_individually(spark, district, workspace, tmp_path):
    common_args = ["--data", district, "--out", workspace.path]
    overrides = [
        "min_parcels_per_class=3",
        "block_m=200",
        "forest.n_trees=5",
        "zone_ids=1,3",
    ]
    job_args = [*common_args, *(f"--set={override}" for override in overrides)]
    cli.main(["build_ndvi_cube", *job_args])
    cli.main(["signatures_from_stored_cube", *job_args])
    cli.main(["profile_stored_signatures", *common_args])
    cli.main(["map_stored_signatures", *job_args, "--save", str(tmp_path / "map")])
    assert (
        collect_as_dict(
            spark.read.parquet(str(tmp_path / "map")), "id_parcel", "predicted"
        )
        == CROPS
    )
    assert workspace.table("class_profile").read().count() == 2 * len(DATES)
    cli.main(["export_stored_map", "--out", workspace.path])
    assert spark.read.json(
        workspace.folder("crop_map_layer").location()
    ).count() == len(CROPS)


def test_apply_overrides_parses_and_validates_values():
    overrides = [
        "season.start=2025-01-01",
        "season.end=2025-06-30",
        "non_crop_codes=",
        "erosion_m=7.5",
    ]
    settings = cli.apply_overrides(DEFAULTS, overrides)
    assert (settings.season.n_periods, settings.non_crop_codes, settings.erosion_m) == (
        13,
        (),
        7.5,
    )
    for invalid_override in (
        "colour=red",
        "season=2024",
        "seed.value=1",
        "n_folds=1",
        "season.end=2020-01-01",
    ):
        with pytest.raises(ValueError):
            cli.apply_overrides(DEFAULTS, [invalid_override])


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_commands())
