"""Row builders for small input tables. All values are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtrace.settings import DEFAULTS
from fieldtrace.sources.tables import SCHEMAS, table_path

# The south-west corner of the default zone; polygon and cell coordinates are relative to it.
X0, Y0 = 618_000, 6_778_000
DATES = DEFAULTS.season.period_starts
ASSETS = {name: {"href": f"store/{name}.tif"} for name in ("B04", "B08", "SCL")}


def add_rows(data_dir: str, **tables: list[dict]) -> None:
    """Append one Parquet file to each named table; omitted columns are null."""
    for name, rows in tables.items():
        table_dir = Path(table_path(data_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )


def collect_as_dict(
    df: DataFrame, key_cols: str, value_cols: str | None = None
) -> dict:
    """Collect `df` into a dict; `key_cols` and `value_cols` are space-separated column names."""

    def get_values(row, columns: str):
        values = tuple(row[name] for name in columns.split())
        return values if len(values) > 1 else values[0]

    rows = df.collect()
    result = {
        get_values(row, key_cols): get_values(row, value_cols) if value_cols else row
        for row in rows
    }
    assert len(result) == len(rows), f"{key_cols} is not unique"
    return result


def make_zone(zone_id: int = 1, x: int = 500, y: int = 500, half: int = 500) -> dict:
    return {
        "zone_id": zone_id,
        "center_x": X0 + x,
        "center_y": Y0 + y,
        "half_width_m": half,
    }


def make_scene(scene_id: int, acquired_at: str, **overrides) -> dict:
    return {
        "scene_id": scene_id,
        "product_name": f"P{scene_id}",
        "collection_id": "optical-l2a",
        "acq_ts": datetime.fromisoformat(acquired_at),
        "cloud_cover": 10.0,
        "lon_min": 1.0,
        "lat_min": 47.5,
        "lon_max": 2.5,
        "lat_max": 48.5,
        **overrides,
    }


def make_catalog_record(properties: dict | None = None, **overrides) -> str:
    """Return a catalogue record as a JSON string."""
    timestamps = {"datetime": "2024-03-01T10:30:00Z", "updated": "2024-03-02T00:00:00Z"}
    return json.dumps(
        {
            "id": "P",
            "collection": "optical-l2a",
            "bbox": [1, 47.5, 2.5, 4.85e1],
            "properties": {**timestamps, "eo:cloud_cover": 12.34, **(properties or {})},
            "assets": ASSETS,
            **overrides,
        }
    )


def items(records: list[str | None], first_id: int = 0) -> list[dict]:
    numbered = enumerate(records, first_id)
    return [
        {"item_id": i, "fetched_ts": datetime(2024, 9, 1), "item_json": text}
        for i, text in numbered
    ]


def make_pixel(
    scene_id: int, ndvi: float = 0.5, x: int = 0, y: int = 0, **overrides
) -> dict:
    return {
        "zone_id": 1,
        "scene_id": scene_id,
        "cell_x": X0 // 10 + x,
        "cell_y": Y0 // 10 + y,
        "b04": 1000 + round(1000 * (1 - ndvi)),
        "b08": 1000 + round(1000 * (1 + ndvi)),
        "scl": 4,
        "loaded_ts": datetime(2024, 1, 1),
        **overrides,
    }


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    """Return a closed ring through `vertices`."""
    return [
        {"x": X0 + float(x), "y": Y0 + float(y)} for x, y in (*vertices, vertices[0])
    ]


def make_rectangle(west: float, south: float, east: float, north: float) -> list[dict]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_star_ring(
    rng: np.random.Generator, x: float, y: float, r_min: float, r_max: float, n: int
) -> list:
    """Return a simple, usually concave ring of `n` vertices `r_min` to `r_max` metres from (x, y)."""
    angles = (np.arange(n) + rng.uniform(0.2, 0.8, n)) * 2 * math.pi / n
    radii = rng.uniform(r_min, r_max, n)
    vertices = (
        np.round(np.c_[x + radii * np.cos(angles), y + radii * np.sin(angles)] * 16)
        / 16
    )
    return make_ring(*vertices[:: rng.choice([-1, 1])])


def make_parcel(id_parcel: int, *rings: list | None, **overrides) -> dict:
    row = {
        "id_parcel": id_parcel,
        "fid": id_parcel,
        "code_cultu": "WHT",
        "surf_parc": 1.0,
    }
    return {**row, "rings": list(rings), **overrides}


def make_archive_parcel(
    id_parcel: int, crop_code: str | None = "WHT", x: float = 0.0, y: float = 0.0
) -> dict:
    centroid = {"x_centroid": float(x), "y_centroid": float(y)}
    return {
        "id_parcel": id_parcel,
        "code_cultu": crop_code,
        "surf_parc": 2.0,
        **centroid,
    }


def make_readings(
    id_parcel: int, ndvi_by_period: dict[int, float | None]
) -> list[dict]:
    """Build a parcel's time series rows from NDVI values keyed by period index."""
    return [
        {"id_parcel": id_parcel, "period_start": DATES[i], "ndvi": v}
        for i, v in ndvi_by_period.items()
    ]


def prediction(
    id_parcel: int, declared: str | None, predicted: str | None, **overrides
) -> dict:
    row = {
        **make_archive_parcel(id_parcel, declared),
        "model_name": "m",
        "fold_no": 0,
        "predicted": predicted,
    }
    return {**row, **overrides}
