"""Pixel streams. Each micro-batch is one delivery, so state is stored in Parquet, not in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldtrace.jobs.cube import CUBE
from fieldtrace.jobs.deliveries import (
    PARCEL_READINGS,
    CatalogueLoader,
    CubeUpdater,
    ReadingsUpdater,
)
from fieldtrace.settings import Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.streaming.sink import start_stream


def start_composites_stream(
    workspace: Workspace,
    pixels: DataFrame,
    catalogue_loader: CatalogueLoader,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the workspace's cube to reflect all pixels received so far."""
    updater = CubeUpdater(workspace, catalogue_loader, settings)
    updater.catch_up()
    return start_stream(workspace, CUBE, pixels, updater.deliver, trigger_interval)


def start_parcel_readings_stream(
    workspace: Workspace,
    pixels: DataFrame,
    catalogue_loader: CatalogueLoader,
    parcel_cells: DataFrame,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish each parcel's mean NDVI per scene as soon as pixels of that scene arrive."""
    updater = ReadingsUpdater(workspace, catalogue_loader, parcel_cells, settings)
    updater.catch_up()
    return start_stream(
        workspace, PARCEL_READINGS, pixels, updater.deliver, trigger_interval
    )
