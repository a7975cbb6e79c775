import struct
from itertools import combinations, pairwise, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from fieldtrace.jobs.landing import REGISTER, ingest_register
from fieldtrace.operators.box_join import Box, box_join
from fieldtrace.operators.register import bin_edges
from fieldtrace.plans import register, register_sql
from fieldtrace.session import create_local_dataframe
from fieldtrace.sources.tables import read_table
from tests.builders import (
    X0,
    Y0,
    add_rows,
    make_archive_parcel,
    collect_as_dict,
    make_parcel,
    make_readings,
    make_rectangle,
    make_ring,
    make_star_ring,
    make_zone,
)
from tests.comparison import assert_same_rows, run_duckdb_query

SQUARE = make_rectangle(0, 0, 100, 100)
GEOMETRY_EDGE_CASES = [
    (None, "missing"),
    ([], "missing"),
    ([None], "malformed"),
    ([[]], "malformed"),
    ([SQUARE, None], "malformed"),
    ([SQUARE[:-1]], "malformed"),
    ([make_ring((0, 0), (50, 50))], "malformed"),
    ([[*SQUARE[:2], None, *SQUARE[2:]]], "malformed"),
    ([[*SQUARE[:2], {"x": X0 + 900.0, "y": None}, *SQUARE[2:]]], "malformed"),
    ([make_ring((0, 0), (100, 100), (100, 0), (0, 100))], "crossing"),
    ([SQUARE, make_rectangle(90, 40, 110, 60)], "crossing"),
    ([SQUARE], "ok"),
    ([SQUARE[::-1], make_rectangle(10, 10, 60, 30)], "ok"),
    ([[SQUARE[0], *SQUARE]], "ok"),
    ([SQUARE, make_ring((0, 50), (20, 40), (20, 60))], "ok"),
    ([make_ring((0, 0), (50, 0), (100, 0))], "ok"),
    ([make_ring((0, 0), (100, 0), (-X0, -Y0))], "ok"),
]
EDGE_CASE_PARCELS = [
    make_parcel(no, rings=rings) for no, (rings, _) in enumerate(GEOMETRY_EDGE_CASES)
]


def to_local_coordinates(points: list[dict]) -> list[tuple[float, float]]:
    return [(point["x"] - X0, point["y"] - Y0) for point in points]


def test_outline_statuses_and_areas(spark, data_dir, workspace):
    add_rows(data_dir, parcels=EDGE_CASE_PARCELS)
    checked = collect_as_dict(
        register.register_geometry_check(spark, data_dir, workspace.path), "id_parcel"
    )
    statuses = dict(enumerate(status for _, status in GEOMETRY_EDGE_CASES))
    assert {no: row.status for no, row in checked.items()} == statuses
    assert [checked[no][2:] for no in (9, 11, 12, 15)] == [
        (None, None),
        (1.0, 1.0),
        (0.9, 1 / 0.9),
        (0.0, None),
    ]
    quarantined = collect_as_dict(
        workspace.table("quarantine/parcels").read(), "id_parcel", "status"
    )
    assert quarantined == {
        no: status for no, status in statuses.items() if status != "ok"
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (register.register_ingest, register_sql.REGISTER_WITH_BOUNDS),
        (register.parcel_outlines_lonlat, register_sql.POINTS_IN_DEGREES),
        (register.zone_parcel_scan, register_sql.PARCELS_NEAR_ZONES),
    ],
    ids=["landed", "in degrees", "near zones"],
)
def test_odd_outlines_are_not_lost(spark, data_dir, query, sql):
    zones = [
        make_zone(1),
        make_zone(2, x=300, half=100),
        make_zone(3, x=300, y=50, half=100),
        make_zone(4, -9000, -9000),
    ]
    add_rows(data_dir, parcels=EDGE_CASE_PARCELS, zones=zones)
    assert_same_rows(query(spark, data_dir), run_duckdb_query(data_dir, sql))


def test_crossings_in_large_outlines_match_a_search_of_all_pairs(spark, data_dir):
    def turn(a, b, c) -> float:
        return np.sign((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]))

    def crosses(points: list[dict]) -> bool:
        return any(
            turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0
            for (a, b), (c, d) in combinations(
                pairwise(to_local_coordinates(points)), 2
            )
        )

    random, rings = np.random.default_rng(2), []
    for no in range(40):
        points = make_star_ring(random, 0, 0, 200, 300, int(random.integers(8, 120)))
        if no % 2:
            at = int(random.integers(1, len(points) - 3))
            points[at], points[at + 2] = points[at + 2], points[at + 1]
        rings.append(points)
    comb = [(x, y) for x in range(0, 300, 10) for y in ((0, 90) if x % 20 else (90, 0))]
    rings += [
        make_ring(*comb, (295, 45), (-5, 45)),
        make_ring(*comb, (295, 95), (-5, 95)),
    ]
    add_rows(
        data_dir, parcels=[make_parcel(no, points) for no, points in enumerate(rings)]
    )

    expected = {
        no: "crossing" if crosses(points) else "ok" for no, points in enumerate(rings)
    }
    assert set(expected.values()) == {"crossing", "ok"}
    checked = register.register_geometry_check(spark, data_dir)
    assert collect_as_dict(checked, "id_parcel", "status") == expected


def test_clipped_areas_match_cutting_the_polygon(spark, data_dir):
    def area_in_box(points: list, low: float, high: float) -> float:
        for axis, (limit, sign) in product((0, 1), ((low, 1), (high, -1))):
            kept = []
            for a, b in pairwise(np.array([*points, *points[:1]])):
                depth_a = sign * (a[axis] - limit)
                depth_b = sign * (b[axis] - limit)
                kept += [a] * int(depth_a >= 0)
                if depth_a * depth_b < 0:
                    kept.append(a + (b - a) * depth_a / (depth_a - depth_b))
            points = kept
        return (
            abs(
                sum(
                    a[0] * b[1] - a[1] * b[0]
                    for a, b in pairwise([*points, *points[:1]])
                )
            )
            / 2
        )

    def net_area(rings: list, low: float, high: float) -> float:
        boundary, *holes = (
            area_in_box(to_local_coordinates(points), low, high) for points in rings
        )
        return boundary - sum(holes)

    random = np.random.default_rng(3)
    shapes = [
        [
            make_star_ring(random, x, y, 60, 200, 11),
            make_star_ring(random, x, y, 10, 30, 5),
        ]
        for x, y in random.uniform(-150, 450, (60, 2))
    ]
    shapes += [
        [make_rectangle(-50, -50, 400, 400)],
        [make_rectangle(-90, -90, 400, 400), make_rectangle(-10, -10, 310, 310)],
        [make_rectangle(300, 0, 400, 100)],
        [make_ring((-50, 20), (20, -50), (-50, -50))],
    ]
    parcels = [
        make_parcel(no, *rings, surf_parc=None) for no, rings in enumerate(shapes)
    ]
    add_rows(data_dir, parcels=parcels, zones=[make_zone(x=150, y=150, half=145)])

    clipped = collect_as_dict(register.parcel_clip(spark, data_dir), "id_parcel")
    inside = {no: net_area(rings, 0, 300) for no, rings in enumerate(shapes)}
    assert set(clipped) == {no for no, area in inside.items() if area > 0.01}
    for no, row in clipped.items():
        assert row.clipped_ha == pytest.approx(inside[no] / 10_000, abs=1e-9)
        assert row.inside_share == pytest.approx(
            inside[no] / net_area(shapes[no], -1e4, 1e4)
        )


def test_box_join_finds_each_meeting_pair_once_at_any_size(spark):
    random = np.random.default_rng(4)

    def boxes(n: int, largest: int) -> list[tuple]:
        low = random.integers(-40, 40, (n, 2))
        size = 2 ** random.integers(0, largest, (n, 2)) - 1
        return [(no, *map(float, box)) for no, box in enumerate(np.c_[low, low + size])]

    items, areas = boxes(200, 16), boxes(30, 6)
    joined = box_join(
        create_local_dataframe(
            spark,
            [*items, (-1, None, 0.0, None, 1.0)],
            "i int, a double, b double, c double, d double",
        ),
        Box("a", "b", "c", "d"),
        create_local_dataframe(
            spark, areas, "j int, w double, s double, e double, n double"
        ),
        Box("w", "s", "e", "n"),
        square=4.0,
    )
    assert set(collect_as_dict(joined, "i j")) == {
        (i, j)
        for (i, a, b, c, d), (j, w, s, e, n) in product(items, areas)
        if a <= e and c >= w and b <= n and d >= s
    }


def test_crop_filter_compares_codes_exactly(spark, data_dir, workspace):
    cases = [("WHT", 0.5), (None, 1.0), ("", 1.0), ("jac", 1.0), ("JAC ", 1.0)]
    cases += [("JAC", 1.0), ("SNE", 1.0), ("BOR", 1.0), ("WHT", 0.49), ("WHT", None)]
    rows = [
        make_parcel(no, code_cultu=code, surf_parc=ha)
        for no, (code, ha) in enumerate(cases)
    ]
    add_rows(data_dir, parcels=rows)
    kept = register.parcel_filter(spark, data_dir, out_dir=workspace.path)
    assert set(collect_as_dict(kept, "id_parcel")) == set(range(5))
    assert workspace.table("reports/parcel_filter").read().first() == (10, 5)


def test_landing_survives_a_stop_and_is_not_repeated(spark, data_dir, workspace):
    with pytest.raises(AnalysisException):
        register.register_ingest(spark, data_dir, workspace.path)
    add_rows(data_dir, parcels=EDGE_CASE_PARCELS)
    source = spark.read.parquet(f"{data_dir}/parcels.parquet")
    with pytest.raises(ValueError, match="surf_parc"):
        ingest_register(workspace, lambda: source.drop("surf_parc"))

    # What a stopped run leaves behind: data files without the marker.
    source.limit(3).write.parquet(f"{workspace.path}/{REGISTER}/version=1")
    assert not workspace.table(REGISTER).exists()
    landed = register.register_ingest(spark, data_dir, workspace.path)
    assert landed.count() == len(EDGE_CASE_PARCELS)

    files = set(Path(workspace.path).rglob("*"))
    assert_same_rows(register.register_ingest(spark, data_dir, workspace.path), landed)
    assert set(Path(workspace.path).rglob("*")) == files


def test_outlines_as_well_known_binary(spark, data_dir, workspace):
    def encoded(rings: list) -> bytes:
        return struct.pack("<BII", 1, 3, len(rings)) + b"".join(
            struct.pack("<I", len(points))
            + b"".join(struct.pack("<dd", *p.values()) for p in points)
            for points in rings
        )

    ids = range(len(GEOMETRY_EDGE_CASES))
    add_rows(
        data_dir,
        parcels=[
            *EDGE_CASE_PARCELS,
            make_parcel(100, SQUARE),
            make_parcel(101, SQUARE),
        ],
        archive_parcels=[make_archive_parcel(no, None) for no in (*ids, 100)],
        archive_series=[
            row for no in (*ids, 101) for row in make_readings(no, {0: 0.5, 1: 0.6})
        ]
        + make_readings(100, {0: float("nan")}),
    )
    exported = register.kept_outlines_export(spark, data_dir, out_dir=workspace.path)
    assert collect_as_dict(exported, "id_parcel", "outline_wkb") == {
        no: encoded(rings) if status in ("ok", "crossing") else None
        for no, (rings, status) in enumerate(GEOMETRY_EDGE_CASES)
    }
    assert workspace.table("outlines_wkb").properties()["crs"] == "EPSG:2154"


@pytest.mark.parametrize("stray_at, status", [(0, "ok"), (4000, "crossing")])
def test_stray_point_does_not_crowd_the_squares(spark, data_dir, stray_at, status):
    angles = np.arange(8000) * 2 * np.pi / 8000
    corners = 500 * np.c_[np.cos(angles), np.sin(angles)]
    corners[stray_at] = 3e6, 100
    add_rows(data_dir, parcels=[make_parcel(1, make_ring(*corners))])
    listed = bin_edges(read_table(spark, data_dir, "parcels"))
    per_square = listed.groupBy("column", "row").count().toPandas()["count"]
    assert per_square.max() <= 8 and per_square.sum() < 30_000
    assert register.register_geometry_check(spark, data_dir).first().status == status
