"""Write parcels as GeoPackage layers for GIS tools, partitioned into files by spatial tile."""

from __future__ import annotations

import sqlite3
import struct
from contextlib import closing

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.grid import GRID_CRS, GRID_EPSG, square_index
from fieldtrace.functions.projection import GRID_WKT
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.register import BOUNDS, with_bounds
from fieldtrace.session import checkpoint, checkpoint_to_parquet, repartition_by_keys
from fieldtrace.sources.files import create_file
from fieldtrace.sources.geopackage import LAYER
from fieldtrace.sources.wkb import outline_wkb

TILE_SIZE_M = 20_000
ROWS_PER_FILE = 50_000
ATTRIBUTES = ("id_parcel", "fid", "code_cultu", "surf_parc")

# Magic bytes, version, flags (little-endian, with envelope) and SRS ID.
GEOMETRY_HEADER = struct.pack("<2sBBi", b"GP", 0, 3, GRID_EPSG)

# The minimal set of tables the GeoPackage standard requires for one polygon layer.
CREATE_LAYER = """
pragma application_id = 1196444487;
pragma user_version = 10300;
create table gpkg_spatial_ref_sys (
    srs_name text not null, srs_id integer primary key, organization text not null,
    organization_coordsys_id integer not null, definition text not null, description text);
create table gpkg_contents (
    table_name text not null primary key, data_type text not null, identifier text unique,
    description text default '',
    last_change datetime not null default (strftime('%Y-%m-%dT%H:%M:%fZ','now')),
    min_x double, min_y double, max_x double, max_y double, srs_id integer);
create table gpkg_geometry_columns (
    table_name text not null, column_name text not null, geometry_type_name text not null,
    srs_id integer not null, z tinyint not null, m tinyint not null,
    primary key (table_name, column_name));
create table {layer} (
    row_no INTEGER primary key, id_parcel INTEGER, fid INTEGER, code_cultu TEXT, surf_parc REAL,
    geom GEOMETRY);
insert into gpkg_spatial_ref_sys values
    ('Undefined cartesian', -1, 'NONE', -1, 'undefined', null),
    ('Undefined geographic', 0, 'NONE', 0, 'undefined', null);
"""


def write_parcels(parcels: DataFrame, folder: str, layer: str = LAYER) -> DataFrame:
    """Return each output file's `path` and `n_parcels`; files are written lazily on evaluation.

    Each parcel is assigned to the tile containing its south-west corner, and dense tiles are
    hash-partitioned into multiple files. Malformed geometries are written as null.
    """
    x, y = (
        square_index(F.zeroifnull(bound), TILE_SIZE_M) for bound in ("xmin", "ymin")
    )
    tile = F.concat_ws("_", x, y).alias("square")
    wkb = outline_wkb(parcels).alias("shape")
    encoded = checkpoint_to_parquet(
        with_bounds(parcels).select(*ATTRIBUTES, *BOUNDS, tile, wkb)
    )
    file_counts = encoded.groupBy("square").agg(
        F.ceil(F.count("*") / ROWS_PER_FILE).alias("n_files")
    )
    file_name = F.concat_ws(
        "-", F.lit(layer), "square", F.pmod(F.xxhash64("id_parcel"), "n_files")
    )
    bucketed = (
        LookupTable(checkpoint(file_counts), "square")
        .join(encoded)
        .withColumn("name", file_name)
    )

    def write_group(group: pa.Table) -> pa.Table:
        path = f"{folder}/{group['name'][0].as_py()}.gpkg"
        with create_file(path) as stream:
            stream.write(_build_geopackage(group.sort_by("id_parcel"), layer))
        return pa.table({"path": [path], "n_parcels": [len(group)]})

    groups = repartition_by_keys(bucketed, "name").groupBy("name")
    return groups.applyInArrow(write_group, "path string, n_parcels bigint")


def _encode_geometry(row: dict) -> bytes | None:
    if row["shape"] is None:
        return None
    envelope = struct.pack("<4d", row["xmin"], row["xmax"], row["ymin"], row["ymax"])
    return GEOMETRY_HEADER + envelope + row["shape"]


def _build_geopackage(parcels: pa.Table, layer: str) -> bytes:
    quoted_table = '"' + layer.replace('"', '""') + '"'
    parcels_with_geometry = parcels.filter(parcels["shape"].is_valid())
    bound_aggs = zip((pc.min, pc.min, pc.max, pc.max), BOUNDS)
    extent = [agg(parcels_with_geometry[bound]).as_py() for agg, bound in bound_aggs]
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(CREATE_LAYER.format(layer=quoted_table))
        conn.execute(
            "insert into gpkg_spatial_ref_sys values (?, ?, 'EPSG', ?, ?, null)",
            (GRID_CRS, GRID_EPSG, GRID_EPSG, GRID_WKT),
        )
        conn.execute(
            "insert into gpkg_contents (table_name, data_type, srs_id, min_x, min_y, max_x, max_y) "
            "values (?, 'features', ?, ?, ?, ?, ?)",
            (layer, GRID_EPSG, *extent),
        )
        conn.execute(
            "insert into gpkg_geometry_columns values (?, 'geom', 'GEOMETRY', ?, 0, 0)",
            (layer, GRID_EPSG),
        )
        conn.executemany(
            f"insert into {quoted_table} values (null, ?, ?, ?, ?, ?)",
            (
                (*map(row.get, ATTRIBUTES), _encode_geometry(row))
                for row in parcels.to_pylist()
            ),
        )
        conn.commit()
        return conn.serialize()
