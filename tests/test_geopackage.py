"""Test GeoPackage reads and exports using the SQLite library as the reference implementation."""

import json
import sqlite3
import struct
import zipfile
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pytest
from fieldtrace.operators.register import clip_to_zones, geometry_report
from fieldtrace.operators.zones import ZoneMask
from fieldtrace.plans import imagery
from fieldtrace.session import create_local_dataframe
from fieldtrace.sources import geopackage, geopackage_export
from fieldtrace.sources.geojson import write_features
from fieldtrace.sources.sqlite_pages import SqliteFile
from fieldtrace.sources.tables import SCHEMAS, read_table
from tests.builders import X0, Y0, add_rows, make_parcel, make_rectangle, make_zone

ONE_HA = make_rectangle(0, 0, 100, 100)
TWO_HA = make_rectangle(200, 0, 400, 100)
HOLE = make_rectangle(250, 25, 350, 75)
FAR_AWAY = make_rectangle(50_000, 0, 50_100, 100)


def encode_geometry(parts: list[list[list]], with_envelope: bool) -> bytes:
    """Encode a MultiPolygon as a big-endian GeoPackage geometry blob."""
    xs, ys = ([point[axis] for part in parts for point in part[0]] for axis in "xy")
    envelope = (
        struct.pack(">4d", min(xs), max(xs), min(ys), max(ys)) if with_envelope else b""
    )
    blob = b"GP\0" + bytes([2 * with_envelope]) + bytes(4) + envelope
    blob += struct.pack(">BII", 0, 6, len(parts))
    for rings in parts:
        blob += struct.pack(">BII", 0, 3, len(rings))
        for points in rings:
            coordinates = [value for point in points for value in point.values()]
            blob += struct.pack(f">I{len(coordinates)}d", len(points), *coordinates)
    return blob


def write_archive(
    path: Path,
    features: list[tuple],
    member="2024/parcels.gpkg",
    layer="parcels",
    epsg=2154,
) -> None:
    """Append a GeoPackage to a ZIP archive, using text IDs and MultiPolygons as other tools do."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(f"""
            create table gpkg_spatial_ref_sys as
                select 9 as srs_id, 'epsg' as organization, {epsg} as organization_coordsys_id;
            create table gpkg_geometry_columns as
                select '{layer}' as table_name, 'the shape' as column_name, 9 as srs_id;
            create table {layer} (
                id integer primary key, "the shape" blob, ID_PARCEL text, SURF_PARC, CODE_CULTU);
            """)
        for fid, id_parcel, parts in features:
            blob = (
                None
                if parts is None
                else encode_geometry(parts, bool(parts) and fid % 2 == 0)
            )
            row = (fid, blob, id_parcel)
            connection.execute(f"insert into {layer} values (?, ?, ?, 1, 'WHT')", row)
        connection.commit()
        path.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(path, "a", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(member, connection.serialize())


@pytest.mark.parametrize("page_bytes, encoding", [(512, "UTF-8"), (65536, "UTF-16le")])
def test_page_reader_returns_rows_written_by_sqlite(page_bytes, encoding):
    values = [None, 0, 1, -1, 300, -(2**40), 2**62, 0.1, "é", "", b"\0" * 70_000]
    rows = [(i**3 - 5, "x" * (i % 700), values[i % len(values)]) for i in range(1500)]
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(f"""
            pragma page_size = {page_bytes}; pragma encoding = '{encoding}';
            create table "Odd (one)" (no INTEGER not null primary key, -- a remark, (
                [a, b] varchar(9, 1) default ',', `check`, constraint c check (no != 7));
            """)
        connection.executemany('insert into "Odd (one)" values (?, ?, ?)', rows)
        connection.commit()
        file = SqliteFile(pa.BufferReader(connection.serialize()))
    actual = file.rows(file.table("odd (ONE)"))
    assert [(row["no"], row["a, b"], row["check"]) for row in actual] == rows
    assert file.table("absent") is None


def test_zone_mask_rejects_only_distant_bboxes(spark, data_dir):
    add_rows(data_dir, zones=[make_zone(1), make_zone(2, x=90_000, y=90_000)])
    mask = ZoneMask(read_table(spark, data_dir, "zones"), margin_m=100)
    near = [(1100, 1100, 1200, 1200), (-900, -900, -100, -100), (-1e9, 0, 1e9, 1)]
    distant = [
        (40_000, 40_000, 41_000, 41_000),
        (-900, 0, -101, 1),
        (0, 90_000, 1, 1e9),
    ]
    may_intersect = [
        mask.may_meet(X0 + w, Y0 + s, X0 + e, Y0 + n) for w, s, e, n in near + distant
    ]
    assert may_intersect == [True] * 3 + [False] * 3


def exportable_parcels(spark):
    rows = [
        (make_parcel(1, TWO_HA, HOLE, ONE_HA, code_cultu=" é", fid=5), [0, 2]),
        (make_parcel(2, FAR_AWAY), None),
        (make_parcel(3, rings=None, code_cultu=None, surf_parc=None, fid=5), None),
        (make_parcel(4, make_rectangle(0, 0, 900, 900)[:-1]), None),
    ]
    ddl = f"{SCHEMAS['parcels']}, part_starts array<int>"
    return create_local_dataframe(
        spark, [(*row.values(), starts) for row, starts in rows], ddl
    )


def test_export_is_spatially_partitioned_and_nulls_malformed_polygons(spark, tmp_path):
    files = geopackage_export.write_parcels(exportable_parcels(spark), str(tmp_path))
    features = geopackage.read_features(geopackage.find_layers(files)).drop(
        "path", "id_text"
    )
    assert features.toArrow().sort_by("id_parcel").to_pylist() == [
        make_parcel(
            1, TWO_HA, HOLE, ONE_HA, code_cultu=" é", fid=5, part_starts=[0, 2]
        ),
        make_parcel(2, FAR_AWAY, part_starts=[0]),
        make_parcel(
            3, rings=None, code_cultu=None, surf_parc=None, fid=5, part_starts=[]
        ),
        make_parcel(4, rings=None, part_starts=[]),
    ]
    extents = set()
    for path in tmp_path.glob("*.gpkg"):
        with closing(sqlite3.connect(path)) as connection:
            extents.update(
                connection.execute(
                    f"select min_x - {X0}, max_x - {X0} from gpkg_contents"
                )
            )
    assert extents == {(0, 400), (50_000, 50_100), (None, None)}


def test_geojson_preserves_multipolygon_parts(spark, tmp_path):
    write_features(exportable_parcels(spark).limit(1), str(tmp_path / "layer"))
    (part_file,) = (tmp_path / "layer").glob("*.json")
    geometry = json.loads(part_file.read_text())["geometry"]
    assert geometry["type"] == "MultiPolygon" and list(
        map(len, geometry["coordinates"])
    ) == [2, 1]
