"""Incrementally update results from pixel deliveries, which may be out of order or duplicated.

A median cannot be updated from its previous value, and a late row can even remove one. Relevant
rows are therefore stored in an arrival log partitioned by period, and each delivery recomputes only
the slices it affects. An index of the slices in each delivery determines which parts of the log to
read. No state is held in memory between deliveries, and there is no cutoff for late data.

Early rows are also supported: a row whose scene or zone is not yet in the catalogue stays pending
and is processed with the first delivery after both are available.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions import periods, radiometry
from fieldtrace.jobs.cube import (
    BY_PERIOD,
    GRID_PROPERTIES,
    cube_table,
    read_cube,
    prepare_cube_metadata,
)
from fieldtrace.operators.composites import median_composites
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.ownership import filter_to_cell_zones, with_owner
from fieldtrace.operators.pixels import (
    BANDS,
    PIXEL_KEY,
    PixelSelector,
    range_partition_pixels,
    deduplicate_pixels,
)
from fieldtrace.session import checkpoint
from fieldtrace.settings import IMAGERY_SETTINGS, Settings
from fieldtrace.sources.store import StoredTable, Workspace

PARCEL_READINGS = "parcel_readings"
ZONE_SCENE_KEY = ("zone_id", "scene_id")
# Size tasks by row count: pixels compress too well for byte size to bound memory usage.
PIXELS_PER_TASK = 500_000

# Returns the current zones and scenes; called again for every delivery.
CatalogueLoader = Callable[[], tuple[DataFrame, DataFrame]]


class PendingPixelStore:
    """Stores rows with an unknown zone or scene and tracks which deliveries claimed them."""

    def __init__(self, result: StoredTable):
        self.result = result
        self.rows, self.pairs, self.claims = (
            StoredTable(result.spark, f"{result.path}_waiting_{suffix}")
            for suffix in ("rows", "pairs", "claims")
        )

    def park(
        self, pixels: DataFrame, zones: DataFrame, scenes: DataFrame, batch_id: str
    ) -> None:
        pairs = checkpoint(pixels.select(*ZONE_SCENE_KEY).distinct())
        unknown_pairs = checkpoint(
            pairs.subtract(
                _filter_known_pairs(pairs, zones, scenes).select(*ZONE_SCENE_KEY)
            )
        )
        if not unknown_pairs.isEmpty():
            self.pairs.upsert(
                unknown_pairs.withColumn("delivery", F.lit(batch_id)), batch_id
            )
        if self.pairs.has_batch(batch_id):
            pending_pairs = LookupTable(
                self.pairs.read_batches(batch_id).drop("delivery"), *ZONE_SCENE_KEY
            )
            self.rows.upsert(
                deduplicate_pixels(pending_pairs.join(pixels, "left_semi")), batch_id
            )

    def ready(self, zones: DataFrame, scenes: DataFrame) -> DataFrame | None:
        """Return pairs now in the catalogue that no completed delivery has claimed, or None."""
        if not self.rows.exists():
            return None
        pairs = self.pairs.read_batches(*self.rows.batches())
        if completed_ids := self.claims.batches() & self.result.batches():
            pairs = pairs.subtract(
                self.claims.read_batches(*completed_ids).select(pairs.columns)
            )
        pairs = checkpoint(_filter_known_pairs(pairs, zones, scenes))
        return None if pairs.isEmpty() else pairs

    def claim(
        self, zones: DataFrame, scenes: DataFrame, batch_id: str
    ) -> DataFrame | None:
        """Claim and return the ready rows for `batch_id`; a resumed run gets the same rows."""
        if (ready_pairs := self.ready(zones, scenes)) is not None:
            self.claims.upsert(ready_pairs, batch_id)
        if not self.claims.has_batch(batch_id):
            return None
        claimed_pairs = self.claims.read_batches(batch_id)
        (source_batch_ids,) = claimed_pairs.agg(F.collect_set("delivery")).first()
        pair_lookup = LookupTable(
            claimed_pairs.select(*ZONE_SCENE_KEY), *ZONE_SCENE_KEY
        )
        return pair_lookup.join(self.rows.read_batches(*source_batch_ids), "left_semi")


def _filter_known_pairs(
    pairs: DataFrame, zones: DataFrame, scenes: DataFrame
) -> DataFrame:
    return pairs.join(zones, "zone_id", "left_semi").join(
        scenes, "scene_id", "left_semi"
    )


def _num_partitions(pixels: DataFrame, n_rows: int) -> int:
    return max(
        pixels.sparkSession.sparkContext.defaultParallelism,
        n_rows // PIXELS_PER_TASK + 1,
    )


def _partition_for_log(pixels: DataFrame, n_rows: int) -> DataFrame:
    """Range-partition pixels by period, zone and grid row to keep the log and later shuffles small.

    Deduplication is per input partition, so a heavily duplicated pixel is spread over many tasks.
    The few remaining duplicates, and those across deliveries, are removed when aggregating the log.
    """
    range_cols = (*BY_PERIOD, "zone_id", "cell_y", "source")
    tagged_pixels = pixels.withColumn("source", F.spark_partition_id())
    varying_bits = {
        name: 16 for name in ("b04", "b08", "cell_x") if name in pixels.columns
    }
    partitioned = range_partition_pixels(
        tagged_pixels, _num_partitions(pixels, n_rows), range_cols, varying_bits
    )
    return deduplicate_pixels(partitioned).drop("source")


class IncrementalUpdater(ABC):
    """Base class for updating a table from pixel deliveries, in slices identified by its keys."""

    def __init__(
        self, result: StoredTable, catalogue: CatalogueLoader, settings: Settings
    ):
        self.result = result
        self.catalogue = catalogue
        self.settings = settings
        self.rules = settings.describe(IMAGERY_SETTINGS)
        if result.exists() and result.properties().get("delivery_rules") != self.rules:
            raise ValueError(
                f"{result.path} was not made by deliveries with these settings, so the arrival log "
                "does not hold the rows behind it; use another workspace"
            )
        self.log = StoredTable(
            result.spark, f"{result.path}_arrivals", partition_by=BY_PERIOD
        )
        self.index = StoredTable(result.spark, f"{result.path}_arrival_index")
        self.waiting = PendingPixelStore(result)

    @abstractmethod
    def worth_keeping(self, selected_pixels: DataFrame) -> DataFrame:
        """Return the rows and columns to write to the arrival log, including `period_start`."""

    @abstractmethod
    def summarise(self, log_rows: DataFrame, selector: PixelSelector) -> DataFrame:
        """Compute complete result slices from all logged rows for those slices.

        If the result table is sorted, the output must be range-partitioned by its sort order.
        """

    def describe(self, zones: DataFrame) -> dict:
        """Return the table properties for a new version of the result."""
        return GRID_PROPERTIES

    def deliver(self, pixels: DataFrame, batch_id: str | int) -> None:
        """Write a delivery to the arrival log, then recompute and upsert the affected slices.

        Every write is recorded under `batch_id`, so the call is idempotent and an interrupted run
        resumes with the missing writes.
        """
        batch_id, keys = str(batch_id), self.result.keys
        if self.result.has_batch(batch_id):
            return
        zones, scenes = self.catalogue()
        selector = PixelSelector(zones, scenes, self.settings, reused=True)
        if not self.log.has_batch(batch_id):
            pixels = pixels.select(*PIXEL_KEY, *BANDS)
            if self.settings.zone_ids:
                pixels = pixels.filter(F.col("zone_id").isin(*self.settings.zone_ids))
            self.waiting.park(pixels, zones, scenes, batch_id)
            if (
                claimed_pixels := self.waiting.claim(zones, scenes, batch_id)
            ) is not None:
                pixels = pixels.unionByName(claimed_pixels)
            period_start = periods.period_start(
                F.col("solar_day"), self.settings.season
            )
            selected_pixels = selector.select(pixels).withColumn(
                "period_start", period_start
            )
            self.log.upsert(
                _partition_for_log(self.worth_keeping(selected_pixels), pixels.count()),
                batch_id,
            )
        slices = self.log.read_batches(batch_id).select(
            *dict.fromkeys([*keys, "period_start"])
        )
        self.index.upsert(
            slices.distinct().withColumn("delivery", F.lit(batch_id)), batch_id
        )

        affected_keys = LookupTable(
            self.index.read_batches(batch_id).select(keys), *keys
        )
        index_entries = affected_keys.join(self.index.read(), "left_semi")
        batch_ids, period_starts = index_entries.agg(
            *map(F.collect_set, ("delivery", "period_start"))
        ).first()
        log_rows = self.log.read_batches(batch_id, *batch_ids).filter(
            F.col("period_start").isin(period_starts)
        )
        updates = self.summarise(affected_keys.join(log_rows, "left_semi"), selector)
        properties = self.describe(zones)
        self.result.upsert(
            updates, batch_id, ranged=True, delivery_rules=self.rules, **properties
        )

    def catch_up(self) -> None:
        """Process pending rows whose zone and scene are now known, without requiring new pixels."""
        while self.waiting.ready(*self.catalogue()) is not None:
            self.deliver(
                self.waiting.rows.read().limit(0),
                f"waiting/{len(self.result.batches())}",
            )


class CubeUpdater(IncrementalUpdater):
    """Incrementally updates the workspace's cube to match a full build of all delivered pixels."""

    def __init__(
        self, workspace: Workspace, catalogue: CatalogueLoader, settings: Settings
    ):
        super().__init__(cube_table(workspace), catalogue, settings)
        self.workspace = workspace

    def describe(self, zones: DataFrame) -> dict:
        return prepare_cube_metadata(self.workspace, zones, self.settings)

    def worth_keeping(self, selected_pixels: DataFrame) -> DataFrame:
        in_season = periods.is_in_any_period(F.col("solar_day"), self.settings.season)
        filtered_pixels = selected_pixels.filter(radiometry.has_band_data() & in_season)
        return filtered_pixels.select(*PIXEL_KEY, *BANDS, "period_start")

    def summarise(self, log_rows: DataFrame, selector: PixelSelector) -> DataFrame:
        # Look up scene precedence again, as the catalogue may have grown. Keep overcast cells so
        # that a slice with no remaining values still has rows to overwrite the old ones.
        enriched_pixels = selector.scenes.join(log_rows)
        n_partitions = _num_partitions(log_rows, log_rows.count())
        return median_composites(
            enriched_pixels,
            self.settings,
            keep_overcast=True,
            n_partitions=n_partitions,
        )


class ReadingsUpdater(IncrementalUpdater):
    """Incrementally updates mean NDVI per parcel and scene, given a cell-to-parcel mapping."""

    def __init__(
        self,
        workspace: Workspace,
        catalogue: CatalogueLoader,
        owners: DataFrame,
        settings: Settings,
    ):
        super().__init__(
            workspace.table(PARCEL_READINGS, keys=ZONE_SCENE_KEY), catalogue, settings
        )
        self.owners = owners

    def worth_keeping(self, selected_pixels: DataFrame) -> DataFrame:
        ndvi = radiometry.masked_ndvi(self.settings).alias("ndvi")
        return selected_pixels.select(*PIXEL_KEY, "solar_day", ndvi, "period_start")

    def summarise(self, log_rows: DataFrame, selector: PixelSelector) -> DataFrame:
        # Owners are sorted by zone, so the range predicate prunes files before the zone filter.
        min_zone_id, max_zone_id, n_rows = log_rows.agg(
            F.min("zone_id"), F.max("zone_id"), F.count("*")
        ).first()
        owners = filter_to_cell_zones(
            log_rows,
            self.owners.filter(F.col("zone_id").between(min_zone_id, max_zone_id)),
        )
        return (
            deduplicate_pixels(
                with_owner(log_rows, owners, _num_partitions(log_rows, n_rows))
            )
            .groupBy("zone_id", "id_parcel", "scene_id", "solar_day")
            .agg(
                F.count("*").alias("n_cells"),
                F.count("ndvi").alias("n_valid"),
                F.avg("ndvi").alias("mean_ndvi"),
            )
        )


def apply_quarterly_deliveries(
    workspace: Workspace,
    zones: DataFrame,
    scenes: DataFrame,
    pixels: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Apply `pixels` to the cube as one delivery per quarter of `loaded_ts`, and return the cube.

    The batch ID includes the row count, so a quarter that has gained rows is reprocessed.
    """
    updater = CubeUpdater(workspace, lambda: (zones, scenes), settings)
    loaded_ts = F.col("loaded_ts")
    load_date = loaded_ts.cast("date")
    quarter_counts = (
        pixels.groupBy(F.year(load_date), F.quarter(load_date)).count().collect()
    )
    for year, quarter, n_rows in sorted(quarter_counts):
        start = periods.midnight(date(year, 3 * quarter - 2, 1))
        end = periods.midnight(date(year + quarter // 4, 3 * quarter % 12 + 1, 1))
        quarter_pixels = pixels.filter((loaded_ts >= start) & (loaded_ts < end))
        updater.deliver(quarter_pixels, f"{year}-Q{quarter}/{n_rows}")
    if not quarter_counts:
        updater.deliver(pixels, "nothing")
    updater.catch_up()
    return read_cube(workspace)
