"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtrace.functions.outlines import RINGS_TYPE
from fieldtrace.settings import Settings

SCHEMAS = {
    "zones": "zone_id bigint, center_x int, center_y int, half_width_m int",
    "scenes": (
        "scene_id bigint, product_name string, collection_id string, acq_ts timestamp_ntz, "
        "published_ts timestamp_ntz, cloud_cover double, "
        "lon_min double, lat_min double, lon_max double, lat_max double"
    ),
    "scene_items": "item_id bigint, fetched_ts timestamp_ntz, item_json string",
    "pixels": (
        "zone_id bigint, scene_id bigint, cell_x int, cell_y int, b04 int, b08 int, scl int, "
        "loaded_ts timestamp_ntz"
    ),
    "native_chips": (
        "chip_id bigint, scene_id bigint, epsg int, west_m int, north_m int, n_cols int, "
        "n_rows int, b04 array<int>, b08 array<int>, scl array<int>"
    ),
    "parcels": (
        f"id_parcel bigint, fid bigint, code_cultu string, surf_parc double, rings {RINGS_TYPE}"
    ),
    "crop_codes": "code_cultu string, culture_label string, crop_family string",
    "archive_parcels": (
        "id_parcel bigint, code_cultu string, surf_parc double, "
        "x_centroid double, y_centroid double"
    ),
    "archive_series": "id_parcel bigint, period_start date, ndvi double",
    "prior_season": (
        "id_parcel bigint, code_cultu string, surf_parc double, "
        "x_centroid double, y_centroid double"
    ),
    "past_predictions": (
        "id_parcel bigint, model_name string, fold_no int, code_cultu string, predicted string, "
        "surf_parc double, x_centroid double, y_centroid double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{source_name} lacks the column(s) {', '.join(missing_cols)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate that its declared columns exist; extra columns are allowed.

    The schema is inferred from the files, as an explicit one would read missing columns as nulls.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    require_columns(df, StructType.fromDDL(SCHEMAS[name]).names, path)
    return df


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with exactly its declared schema, regardless of the file schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_zones(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the zones table, filtered to `settings.zone_ids` if any are set."""
    zones = read_table(spark, data_dir, "zones")
    return (
        zones.filter(F.col("zone_id").isin(*settings.zone_ids))
        if settings.zone_ids
        else zones
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    # A streaming source needs a directory or glob; the braces make a single file path a glob too.
    glob_pattern = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern)
