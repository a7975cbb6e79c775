"""Ingest the annual inputs: the parcel register and the crop code list."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.functions.grid import GRID_CRS, square_index
from fieldtrace.functions.outlines import PART_STARTS, part_starts
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.register import BOUNDS, with_bounds
from fieldtrace.operators.zones import ZoneMask, zone_bounds
from fieldtrace.session import checkpoint, checkpoint_to_parquet
from fieldtrace.sources import geopackage
from fieldtrace.sources.store import LOGGED_ROWS, Workspace
from fieldtrace.sources.tables import require_columns

log = logging.getLogger(__name__)

REGISTER = "register"
CROP_CODES = "crop_codes"
UNPACKED = "unpacked_layers"
REGISTER_COLUMNS = ("id_parcel", "fid", "code_cultu", "surf_parc", "rings")
STRIP_M = 10_000
ID_QUARANTINE_TABLE = "quarantine/parcel_ids"
# Low bits of `position` reserved for the feature ID; the high bits hold the archive number.
FID_BITS = 44


class InvalidArchiveError(RuntimeError):
    """Raised when an archive yields no parcels, which would leave the register incomplete."""


def read_regional_archives(
    workspace: Workspace,
    folder: str,
    layer: str = geopackage.LAYER,
    zone_mask: ZoneMask | None = None,
    skip_invalid: bool = False,
) -> DataFrame:
    """Read parcels from all zip archives under `folder`, each containing a `<layer>.gpkg`.

    Rows include their source `archive` and a `position` ordered by archive path, then `fid`. With
    `zone_mask`, parcels far from all zones are skipped before decoding. Features without a numeric
    ID are quarantined. Invalid archives and ignored files are reported; invalid archives also fail
    the job unless `skip_invalid` is set.
    """
    archives = geopackage.list_files(workspace.spark, folder, "*.zip")
    if archives.isEmpty():
        raise FileNotFoundError(f"{folder} holds no zip archive")
    unpacked = workspace.export(
        UNPACKED,
        lambda target: geopackage.unpack_archives(archives, target, f"{layer}.gpkg"),
    )
    layers = checkpoint_to_parquet(geopackage.find_layers(unpacked, layer))
    issues = layers.filter("problem is not null or size(ignored) > 0")
    issues = workspace.report(
        "archives", issues.select("archive", "problem", "ignored")
    )
    for archive, problem, ignored in issues.orderBy(F.desc("problem")).take(
        LOGGED_ROWS
    ):
        if problem and not skip_invalid:
            raise InvalidArchiveError(f"{archive} {problem}")
        log.warning(
            "%s %s", archive, problem or f"also holds {ignored}, which is ignored"
        )

    features = checkpoint_to_parquet(
        geopackage.read_features(layers, layer, zone_mask and zone_mask.may_meet)
    )
    archive_no = (
        F.row_number().over(Window.orderBy("archive")).cast("long").alias("archive_no")
    )
    archive_lookup = LookupTable(
        checkpoint(layers.select("path", "archive", archive_no)), "path"
    )
    position = F.shiftleft("archive_no", FID_BITS) + F.col("fid")
    features = (
        archive_lookup.join(features)
        .withColumn("position", position)
        .drop("path", "archive_no")
    )
    n_quarantined = (
        workspace.table(ID_QUARANTINE_TABLE)
        .publish(features.filter("id_parcel is null"))
        .count()
    )
    if n_quarantined:
        log.warning(
            "%d features have no numeric id, and are in %s",
            n_quarantined,
            ID_QUARANTINE_TABLE,
        )
    return features.filter("id_parcel is not null").drop("id_text")


def deduplicate_parcels(features: DataFrame) -> DataFrame:
    """Keep the last row per parcel from `read_regional_archives`, using `position` as `fid`."""
    row_number = F.row_number().over(
        Window.partitionBy("id_parcel").orderBy(F.desc("position"))
    )
    deduplicated = features.withColumn("from_last", row_number).filter("from_last = 1")
    return deduplicated.withColumn("fid", F.col("position")).select(
        *REGISTER_COLUMNS, PART_STARTS
    )


def ingest_register(
    workspace: Workspace, read_source: Callable[[], DataFrame]
) -> DataFrame:
    """Write the register with parcel bounding boxes if it does not exist yet, and return it.

    Parcels are sorted west to east within horizontal strips. Each file and row group therefore
    covers a small area, which enables data skipping for bounding box filters.
    """

    def build_sorted_register() -> DataFrame:
        parcels = read_source()
        require_columns(parcels, REGISTER_COLUMNS, "the parcel source")
        sort_keys = (
            square_index(F.col("ymin"), STRIP_M),
            F.col("xmin"),
            F.col("id_parcel"),
        )
        part_starts_col = part_starts(parcels).alias(PART_STARTS)
        parcels_with_bounds = with_bounds(
            parcels.select(*REGISTER_COLUMNS, part_starts_col)
        )
        return parcels_with_bounds.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )

    return workspace.table(REGISTER).publish_once(build_sorted_register, crs=GRID_CRS)


def read_register_near_zones(
    workspace: Workspace, zones: DataFrame, margin_m: int
) -> DataFrame:
    """Read only parcels whose bounds intersect the bounding box of all `zones` plus a margin."""
    bound_aggs = zip((F.min, F.min, F.max, F.max), zone_bounds(margin_m))
    west, south, east, north = zones.agg(
        *(agg_fn(bound) for agg_fn, bound in bound_aggs)
    ).first()
    xmin, ymin, xmax, ymax = BOUNDS.columns()
    intersects_bbox = (
        (xmin <= east) & (xmax >= west) & (ymin <= north) & (ymax >= south)
    )
    return workspace.table(REGISTER).read().filter(intersects_bbox)


def ingest_code_list(
    workspace: Workspace, read_source: Callable[[], DataFrame]
) -> DataFrame:
    """Write the crop code list if it does not exist yet, and return it."""
    return workspace.table(CROP_CODES).publish_once(read_source)
