"""Read parcel layers from GeoPackage files, the format in which regions publish their registers.

Each layer is split into chunks of SQLite pages, so reads are parallel both across and within
files, and no task holds more than one batch of rows. Unusable files are flagged in a `problem`
column, which the caller can report or raise on.
"""

from __future__ import annotations

import hashlib
import re
import shutil
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtrace.functions.grid import GRID_CRS
from fieldtrace.functions.outlines import PART_STARTS
from fieldtrace.session import repartition_by_keys
from fieldtrace.sources.files import create_file, open_file, with_inspection_results
from fieldtrace.sources.sqlite_pages import SqliteFile
from fieldtrace.sources.tables import SCHEMAS
from fieldtrace.sources.wkb import decode_parts, build_geometry_arrays

LAYER = "parcels"
FIELDS = ("id_parcel", "code_cultu", "surf_parc")
FEATURE_SCHEMA = (
    f"path string, id_text string, {SCHEMAS['parcels']}, {PART_STARTS} array<int>"
)
BYTES_PER_TASK = 16 << 20
ROWS_PER_BATCH = 5000
# Publishers keep superseded versions of a file in a directory with this name.
OUTDATED_FOLDER = "superseded"

# A geometry blob starts with an 8-byte header, optionally followed by an envelope (west, east,
# south, north). The envelope code in the header flags determines its size in bytes.
GEOMETRY_HEADER_BYTES = 8
ENVELOPE_BYTES = (0, 32, 48, 48, 64)

# Spatial filter on a (west, south, east, north) bounding box.
BoxPredicate = Callable[[float, float, float, float], bool]


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the `path` of each file matching `pattern`, without reading its content."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(directory)
        .select("path")
    )


def unpack_archives(
    archives: DataFrame, out_dir: str, member: str = f"{LAYER}.gpkg"
) -> DataFrame:
    """Extract `member` from each zip `archive` into `out_dir`, returning its `path` or a `problem`.

    If several entries match, the first by path is extracted, preferring those that are not
    superseded. The rest are listed in `ignored`.
    """

    def extract_member(row: dict) -> dict:
        target_path = (
            f"{out_dir}/{hashlib.sha256(row['archive'].encode()).hexdigest()[:20]}.gpkg"
        )
        try:
            with open_file(row["archive"]) as source, zipfile.ZipFile(
                source
            ) as archive:
                names = [
                    name
                    for name in archive.namelist()
                    if name.rpartition("/")[2] == member
                ]
                if not names:
                    return {"problem": f"holds no {member}"}
                names.sort(key=lambda name: (OUTDATED_FOLDER in name.split("/"), name))
                with archive.open(names[0]) as member_file, create_file(
                    target_path
                ) as target_file:
                    shutil.copyfileobj(member_file, target_file)
        except (zipfile.BadZipFile, zlib.error, EOFError):
            return {"problem": "is no whole zip archive"}
        return {"path": target_path, "ignored": names[1:]}

    archive_paths = repartition_by_keys(archives.select(F.col("path").alias("archive")))
    return with_inspection_results(
        archive_paths,
        extract_member,
        "path string, ignored array<string>, problem string",
    )


def find_layers(files: DataFrame, layer: str = LAYER) -> DataFrame:
    """Add the layer's `geometry` column name and page chunks (`runs`), or a `problem`, per file."""

    def inspect_file(row: dict) -> dict:
        if row.get("problem"):
            return {"problem": row["problem"]}
        try:
            with open_file(row["path"]) as source:
                return _describe_layer(SqliteFile(source), layer)
        except (ValueError, LookupError, struct.error) as error:
            return {"problem": f"is no readable GeoPackage: {error}"}

    result_ddl = "problem string, geometry string, runs array<array<long>>"
    return with_inspection_results(repartition_by_keys(files), inspect_file, result_ddl)


def read_features(
    layers: DataFrame, layer: str = LAYER, bbox_filter: BoxPredicate | None = None
) -> DataFrame:
    """Read the valid files from `find_layers` as parcel register rows with their source `path`.

    `id_parcel` is null where `id_text` does not parse as a non-negative integer. If `bbox_filter`
    is given, only features whose bounding box satisfies it are decoded.
    """
    schema = StructType.fromDDL(FEATURE_SCHEMA)
    attribute_schema = to_arrow_schema(schema[:-2])

    def iter_features(
        chunk: dict, gpkg: SqliteFile
    ) -> Iterator[tuple[dict, list | None]]:
        for row in gpkg.rows(gpkg.table(layer), chunk["pages"]):
            blob = row[chunk["geometry"]]
            id_text = _as_text(row["id_parcel"])
            if bbox_filter and not (
                blob and (bbox := _geometry_bounds(blob)) and bbox_filter(*bbox)
            ):
                continue
            is_numeric = re.fullmatch("0*[0-9]{1,18}", id_text or "")
            attributes = {
                "path": chunk["path"],
                "id_text": id_text,
                "id_parcel": int(id_text) if is_numeric else None,
                "fid": row["rowid"] if row.get("fid") is None else row["fid"],
                "code_cultu": _as_text(row["code_cultu"]),
                "surf_parc": row["surf_parc"],
            }
            yield attributes, decode_parts(_extract_wkb(blob)) if blob else None

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            with open_file(chunk["path"]) as source:
                features = iter_features(chunk, SqliteFile(source))
                while feature_batch := list(islice(features, ROWS_PER_BATCH)):
                    attributes, geometries = zip(*feature_batch)
                    rings, part_starts = build_geometry_arrays(geometries)
                    rows = pa.RecordBatch.from_pylist(attributes, attribute_schema)
                    yield rows.append_column("rings", rings).append_column(
                        PART_STARTS, part_starts
                    )

    chunks = repartition_by_keys(
        layers.select("path", "geometry", F.explode("runs").alias("pages"))
    )
    return chunks.mapInArrow(read_chunks, schema)


def _describe_layer(gpkg: SqliteFile, layer: str) -> dict:
    def read_metadata(name: str) -> list[dict]:
        table = gpkg.table(name)
        return list(gpkg.rows(table)) if table else []

    layers = {
        row["table_name"].lower(): row for row in read_metadata("gpkg_geometry_columns")
    }
    table = gpkg.table(layer)
    layer_info = layers.get(layer.lower())
    if table is None or layer_info is None:
        return {"problem": f"has no layer {layer}"}
    srs = {row["srs_id"]: row for row in read_metadata("gpkg_spatial_ref_sys")}[
        layer_info["srs_id"]
    ]
    crs = f"{srs['organization'].upper()}:{srs['organization_coordsys_id']}"
    if crs != GRID_CRS:
        return {"problem": f"is in {crs}, not {GRID_CRS}"}
    if missing := [name for name in FIELDS if name not in table.columns]:
        return {"problem": f"lacks the field(s) {', '.join(missing)}"}
    leaf_pages = gpkg.leaves(table)
    chunk_size = max(BYTES_PER_TASK // gpkg.page_bytes, 1)
    chunks = [
        leaf_pages[i : i + chunk_size] for i in range(0, len(leaf_pages), chunk_size)
    ]
    return {"geometry": layer_info["column_name"].lower(), "runs": chunks}


def _as_text(value: object) -> str | None:
    return None if value is None else str(value)


def _envelope_bytes(blob: bytes) -> int:
    return ENVELOPE_BYTES[blob[3] >> 1 & 7]


def _extract_wkb(blob: bytes) -> bytes:
    return blob[GEOMETRY_HEADER_BYTES + _envelope_bytes(blob) :]


def _geometry_bounds(blob: bytes) -> tuple[float, ...] | None:
    """Return (west, south, east, north) from the envelope, else the points; None if neither exists."""
    if _envelope_bytes(blob):
        byte_order = "<" if blob[3] & 1 else ">"
        west, east, south, north = struct.unpack_from(
            f"{byte_order}4d", blob, GEOMETRY_HEADER_BYTES
        )
        return west, south, east, north
    rings = [ring for part in decode_parts(_extract_wkb(blob)) for ring in part]
    points = np.concatenate([np.empty((0, 2)), *rings])
    return (*np.fmin.reduce(points), *np.fmax.reduce(points)) if len(points) else None
