import json
from datetime import date, datetime

import pytest

from fieldtrace.jobs.catalog import ACCEPTED, QUARANTINE
from fieldtrace.operators.scenes import NoSceneError
from fieldtrace.plans import catalog
from fieldtrace.settings import Settings
from tests.builders import (
    ASSETS,
    add_rows,
    items,
    collect_as_dict,
    make_catalog_record,
    make_scene,
    make_zone,
)

# The invalid records below are deliberately malformed test data.
STATUS_CASES = [
    (make_catalog_record(), "ok"),
    ("\n " + json.dumps(json.loads(make_catalog_record()), indent=2) + "\n", "ok"),
    (make_catalog_record(note="x" * 100_000, extra=[{"id": None}]), "ok"),
    (make_catalog_record({"eo:cloud_cover": None}), "ok"),
    (make_catalog_record({"eo:cloud_cover": 0}), "ok"),
    (make_catalog_record({"eo:cloud_cover": 100}), "ok"),
    (make_catalog_record({"eo:cloud_cover": 1e-7}), "ok"),
    (make_catalog_record({"updated": "yesterday"}), "ok"),
    (make_catalog_record(bbox=[1, 2, 1, 2]), "ok"),
    (make_catalog_record()[:-1] + ', "note": 1, "note": {"a": 1, "a": 2}}', "ok"),
    (
        make_catalog_record({"twice": 1}).replace(
            '"twice": 1', '"twice": 1, "twice": 2'
        ),
        "ok",
    ),
    (make_catalog_record({"datetime": "2016-12-31T23:59:60Z"}), "ok"),
    (make_catalog_record({"datetime": "2015-07-01T01:59:60.5+02:00"}), "ok"),
    (make_catalog_record() + ',"end"] junk', "bad_json"),
    (make_catalog_record() + ', "end"', "bad_json"),
    (make_catalog_record().replace("12.34", "NaN"), "bad_json"),
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    ("42", "bad_json"),
    ("try again later", "bad_json"),
    (json.dumps(make_catalog_record()), "bad_json"),
    (make_catalog_record()[:-1], "bad_json"),
    (make_catalog_record() + " and more", "bad_json"),
    (make_catalog_record() + make_catalog_record(), "bad_json"),
    (make_catalog_record() + "]", "bad_json"),
    (f"[{make_catalog_record()}]", "bad_json"),
    (make_catalog_record().replace('"', "'"), "bad_json"),
    ("{}", "bad_id"),
    (make_catalog_record(id=None), "bad_id"),
    (make_catalog_record(id={}), "bad_id"),
    (make_catalog_record(collection=7), "bad_id"),
    (make_catalog_record({"datetime": "2016-12-31T10:59:60Z"}), "bad_time"),
    (make_catalog_record().replace("48.5", "1e999"), "bad_bbox"),
    (make_catalog_record(assets={**ASSETS, "B08": {"href": False}}), "no_band"),
    (make_catalog_record(assets={**ASSETS, "B08": {"href": {}}}), "no_band"),
    (make_catalog_record(collection="", bbox=None), "bad_id"),
    (make_catalog_record({"datetime": None}), "bad_time"),
    (make_catalog_record({"datetime": "2023-02-29T10:00:00Z"}), "bad_time"),
    (make_catalog_record({"datetime": "2024-03-01T24:00:00Z"}), "bad_time"),
    (make_catalog_record({"datetime": "2024-03-01T10:30:00"}), "bad_time"),
    (make_catalog_record({"datetime": "2024-03-01T10:30:001Z"}), "bad_time"),
    (make_catalog_record({"datetime": "2024-03-01T10:30:00Z\n"}), "bad_time"),
    (make_catalog_record({"datetime": "2024-03-01"}), "bad_time"),
    (
        json.dumps({**json.loads(make_catalog_record()), "properties": "none"}),
        "bad_time",
    ),
    (make_catalog_record(bbox=None), "bad_bbox"),
    (make_catalog_record(bbox=[1, 2, 3]), "bad_bbox"),
    (make_catalog_record(bbox=[1, 2, 3, 4, 5]), "bad_bbox"),
    (make_catalog_record(bbox=[1, 2, "3", 4]), "bad_bbox"),
    (make_catalog_record(bbox=[1, None, 3, 4]), "bad_bbox"),
    (make_catalog_record(bbox=[3, 2, 1, 4]), "bad_bbox"),
    (make_catalog_record(bbox="[1,2,3,4]"), "bad_bbox"),
    (make_catalog_record({"eo:cloud_cover": 100.5}), "bad_cloud"),
    (make_catalog_record({"eo:cloud_cover": "12"}), "bad_cloud"),
    (make_catalog_record({"eo:cloud_cover": True}), "bad_cloud"),
    (make_catalog_record(assets=None), "no_band"),
    (make_catalog_record(assets={**ASSETS, "SCL": {"href": None}}), "no_band"),
    (make_catalog_record(assets={**ASSETS, "B04": "store/B04.tif"}), "no_band"),
]


def test_status_reports_first_validation_error(spark, data_dir, workspace):
    add_rows(data_dir, scene_items=items([text for text, _ in STATUS_CASES]))
    parsed = collect_as_dict(
        catalog.scene_item_ingest(spark, data_dir, workspace.path), "item_id"
    )

    assert [
        (text, parsed[i].status) for i, (text, _) in enumerate(STATUS_CASES)
    ] == STATUS_CASES
    assert parsed[0][6:] == (12.34, 1.0, 47.5, 2.5, 48.5)
    assert all(set(row[2:]) == {None} for row in parsed.values() if row.status != "ok")
    rejected = {i: case for i, case in enumerate(STATUS_CASES) if case[1] != "ok"}
    assert (
        collect_as_dict(
            workspace.table(QUARANTINE).read(), "item_id", "item_json reason"
        )
        == rejected
    )
    assert workspace.table(ACCEPTED).read().count() == len(STATUS_CASES) - len(rejected)


def test_timestamps_are_converted_to_utc_in_any_session_time_zone(spark, data_dir):
    timestamps = {
        "2024-03-31T02:30:00Z": datetime(2024, 3, 31, 2, 30),
        "2024-01-01T00:15:00+02:00": datetime(2023, 12, 31, 22, 15),
        "2024-01-01T23:50:00.25-00:30": datetime(2024, 1, 2, 0, 20, 0, 250_000),
        "2024-02-29t10:00:00.123456789z": datetime(2024, 2, 29, 10, 0, 0, 123_456),
    }
    add_rows(
        data_dir,
        scene_items=items(
            [make_catalog_record({"datetime": text}) for text in timestamps]
        ),
    )
    paris_session = spark.newSession()
    paris_session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    parsed = collect_as_dict(
        catalog.scene_item_ingest(paris_session, data_dir), "item_id", "acq_ts"
    )
    assert parsed == dict(enumerate(timestamps.values()))


def test_merge_keeps_latest_version_regardless_of_batching(spark, data_dir, workspace):
    published = datetime(2024, 3, 2)
    existing = [
        make_scene(i, "2024-03-01T10:00", published_ts=published) for i in (1, 2, 3)
    ]
    existing += [
        make_scene(4, "2024-03-01T10:00"),
        make_scene(5, "2024-03-01T10:00", product_name="P3"),
    ]
    first_batch = [
        make_catalog_record({"eo:cloud_cover": 1}, id="P1"),
        make_catalog_record(
            {"eo:cloud_cover": 2, "updated": "2024-03-01T00:00:00Z"}, id="P2"
        ),
        make_catalog_record(
            {"eo:cloud_cover": None, "updated": "2024-05-01T00:00:00Z"}, id="new"
        ),
    ]
    late_batch = [
        make_catalog_record({"eo:cloud_cover": 4, "updated": None}, id="P4"),
        make_catalog_record({"eo:cloud_cover": 5}, id="new"),
    ]
    add_rows(data_dir, scenes=existing, scene_items=items(first_batch))
    catalog.scene_catalog_merge(spark, data_dir, workspace.path)
    add_rows(data_dir, scene_items=items(late_batch, first_id=10))

    merged = catalog.scene_catalog_merge(spark, data_dir, workspace.path)
    assert collect_as_dict(merged, "product_name", "outcome cloud_cover") == {
        "P1": ("updated", 1.0),
        "P2": ("kept", 10.0),
        "P3": ("kept", 10.0),
        "P4": ("updated", 4.0),
        "new": ("inserted", None),
    }


def test_search_filter_boundaries_and_solar_day(spark, data_dir, workspace):
    add_rows(
        data_dir,
        zones=[make_zone(1), make_zone(2, x=900_000)],
        scenes=[
            make_scene(1, "2023-11-01T00:00:00"),
            make_scene(2, "2024-08-31T23:59:59", cloud_cover=59.99),
            make_scene(
                3, "2024-01-10T01:00:00", lon_min=-170.0, lon_max=10.0, lat_min=-80.0
            ),
            make_scene(4, "2023-10-31T23:59:59"),
            make_scene(5, "2024-09-01T00:00:00"),
            make_scene(6, "2024-01-10T10:00:00", cloud_cover=60.0),
            make_scene(7, "2024-01-10T10:00:00", cloud_cover=None),
            make_scene(8, "2024-01-10T10:00:00", collection_id="optical-l1c"),
            make_scene(9, "2024-01-10T10:00:00", lon_min=2.0),
        ],
    )
    matches = catalog.scene_search(spark, data_dir, out_dir=workspace.path)
    assert collect_as_dict(matches, "zone_id scene_id", "solar_day") == {
        (1, 1): date(2023, 11, 1),
        (1, 2): date(2024, 9, 1),
        (1, 3): date(2024, 1, 9),
    }
    assert list(
        collect_as_dict(
            workspace.table("reports/zones_without_scenes").read(), "zone_id"
        )
    ) == [2]
    with pytest.raises(NoSceneError):
        catalog.scene_search(spark, data_dir, Settings(zone_ids=(2,)))


def test_bbox_snaps_outward_to_grid_on_both_sides_of_zero(spark, data_dir):
    add_rows(
        data_dir,
        zones=[{"zone_id": 1, "center_x": -3, "center_y": 20, "half_width_m": 10}],
    )
    bbox = catalog.zone_bbox_lonlat(spark, data_dir).first()
    assert bbox[5:] == (-20, 10, 10, 30, 6)


def test_search_uses_only_the_latest_version_of_each_product(spark, data_dir):
    revisions = [
        make_catalog_record({"eo:cloud_cover": 90}, id="P1"),
        make_catalog_record(id="P2"),
        make_catalog_record(id="new"),
    ]
    scenes = [
        make_scene(i, "2024-01-05T10:00", cloud_cover=c)
        for i, c in enumerate([5.0, 5.0, 80.0])
    ]
    add_rows(
        data_dir, zones=[make_zone()], scenes=scenes, scene_items=items(revisions * 2)
    )
    assert collect_as_dict(
        catalog.current_catalog_search(spark, data_dir), "product_name", "scl_href"
    ) == {
        "P0": "store/P0/SCL.tif",
        "P2": "store/SCL.tif",
        "new": "store/SCL.tif",
    }
