"""Encode and decode polygons as well-known binary (WKB), the GIS geometry interchange format."""

import struct
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.outlines import is_well_formed, parts

LITTLE_ENDIAN = 1
POLYGON, MULTI_POLYGON = 3, 6
POLYGON_HEADER = np.dtype([("byte_order", "u1"), ("kind", "<u4"), ("n_rings", "<u4")])
COUNT_BYTES, POINT_BYTES = 4, 16


def outline_wkb(parcels: DataFrame) -> Column:
    """Encode geometries as little-endian 2D WKB, preserving all vertices; null if malformed.

    Single-part parcels are encoded as a Polygon and multipart parcels as a MultiPolygon.
    """
    # A UDF is needed because Spark has no built-in function to get the raw bytes of a double.
    encode_udf = F.arrow_udf(encode_shapes, "binary")
    return encode_udf(F.when(is_well_formed(F.col("rings")), parts(parcels)))


def encode_shapes(shapes: pa.Array) -> pa.Array:
    """Encode a batch of geometries, each a list of polygon parts, as WKB."""
    polygons = iter(encode_polygons(shapes.flatten()).to_pylist())

    def concat_parts(n_parts: int) -> bytes:
        header = (
            struct.pack("<BII", LITTLE_ENDIAN, MULTI_POLYGON, n_parts)
            if n_parts > 1
            else b""
        )
        return header + b"".join(islice(polygons, n_parts))

    part_counts = shapes.value_lengths().to_pylist()
    return pa.array(
        [concat_parts(n_parts) if n_parts else None for n_parts in part_counts],
        pa.binary(),
    )


def encode_polygons(polygons: pa.Array) -> pa.Array:
    """Encode an Arrow batch of polygons as WKB using vectorized operations."""
    rings = polygons.flatten()
    x, y = (axis.to_numpy(zero_copy_only=False) for axis in rings.flatten().flatten())
    n_rings = polygons.value_lengths().fill_null(0).to_numpy()
    n_points = rings.value_lengths().fill_null(0).to_numpy()
    headers = np.empty(len(polygons), POLYGON_HEADER)
    headers["byte_order"], headers["kind"], headers["n_rings"] = (
        LITTLE_ENDIAN,
        POLYGON,
        n_rings,
    )

    # Pack the coordinates, then prefix each ring with its point count and each polygon with a header.
    data = np.column_stack([x, y]).astype("<f8").ravel().view(np.uint8)
    data, ring_offsets = _insert_prefixes(
        data, _lengths_to_offsets(n_points) * POINT_BYTES, n_points.astype("<u4")
    )
    data, polygon_offsets = _insert_prefixes(
        data, ring_offsets[_lengths_to_offsets(n_rings)], headers
    )
    buffers = [None, pa.py_buffer(polygon_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(polygons), buffers).cast(
        pa.binary()
    )


def decode_parts(wkb: bytes) -> list[list[np.ndarray]]:
    """Decode a 2D Polygon or MultiPolygon into the rings of each non-empty part."""
    return [rings for rings in _read_parts(wkb, 0)[0] if rings]


def build_geometry_arrays(shapes: Sequence[list | None]) -> tuple[pa.Array, pa.Array]:
    """Build the `rings` and `part_starts` Arrow arrays from decoded geometries."""
    rings_by_shape = [
        [ring for part in shape or [] for ring in part] for shape in shapes
    ]
    rings = [ring for shape_rings in rings_by_shape for ring in shape_rings]
    x, y = np.concatenate([np.empty((0, 2)), *rings]).T
    points = pa.StructArray.from_arrays(
        [pa.array(v, from_pandas=True) for v in (x, y)], ["x", "y"]
    )
    ring_lists = pa.ListArray.from_arrays(
        _lengths_to_offsets([len(ring) for ring in rings]), points
    )
    null_mask = pa.array([shape is None for shape in shapes], pa.bool_())
    part_starts = [
        _lengths_to_offsets([len(part) for part in shape or []])[:-1].tolist()
        for shape in shapes
    ]
    return (
        pa.ListArray.from_arrays(
            _lengths_to_offsets([len(r) for r in rings_by_shape]),
            ring_lists,
            mask=null_mask,
        ),
        pa.array(part_starts, pa.list_(pa.int32())),
    )


def _lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _insert_prefixes(
    data: np.ndarray, offsets: np.ndarray, prefixes: np.ndarray
) -> tuple:
    prefix_size = prefixes.dtype.itemsize
    prefixed_data = np.insert(
        data, np.repeat(offsets[:-1], prefix_size), prefixes.view(np.uint8)
    )
    return prefixed_data, offsets + prefix_size * np.arange(len(offsets))


def _read_parts(wkb: bytes, offset: int) -> tuple[list[list[np.ndarray]], int]:
    byte_order = "<" if wkb[offset] == LITTLE_ENDIAN else ">"
    geometry_type, n_members = struct.unpack_from(f"{byte_order}II", wkb, offset + 1)
    if geometry_type not in (POLYGON, MULTI_POLYGON):
        raise ValueError(f"geometry type {geometry_type} is no two-dimensional polygon")
    offset += POLYGON_HEADER.itemsize
    members = []
    for _ in range(n_members):
        if geometry_type == MULTI_POLYGON:
            polygons, offset = _read_parts(wkb, offset)
            members += polygons
        else:
            (n_points,) = struct.unpack_from(f"{byte_order}I", wkb, offset)
            coordinates = np.frombuffer(
                wkb, f"{byte_order}f8", 2 * n_points, offset + COUNT_BYTES
            )
            members.append(coordinates.reshape(-1, 2))
            offset += COUNT_BYTES + POINT_BYTES * n_points
    return (members if geometry_type == MULTI_POLYGON else [members]), offset
