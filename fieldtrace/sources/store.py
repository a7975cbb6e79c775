"""Versioned storage with atomic commits.

Each write goes to a new `version=N` directory and becomes visible only once its commit marker
exists. Readers therefore never see partial output from an interrupted run, a rerun replaces a
dataset atomically, and nothing is overwritten or deleted. Each dataset allows one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import count, takewhile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtrace.operators.lookup import LookupTable
from fieldtrace.session import checkpoint, run_concurrently, new_scratch_path

log = logging.getLogger(__name__)

VERSION = "version"
COMMIT_MARKER = "_published.json"
MANIFEST = "manifest"
MAX_PENDING_UPSERTS = 16
LOGGED_ROWS = 25


class VersionedDirectory:
    """The committed versions of one dataset, on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()
        self._markers: dict[int, dict] = {}
        self._last_number = 0

    def versions(self) -> list[dict]:
        """Return the commit markers of all published versions, oldest first."""
        self._catch_up()
        return list(self._markers.values())

    def exists(self) -> bool:
        return bool(self.versions())

    def properties(self) -> dict:
        """Return the commit metadata of the latest version."""
        markers = self.versions()
        if not markers:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return markers[-1]

    def location(self) -> str:
        """Return the directory of the latest version."""
        return self._folder(self.properties()[VERSION])

    def commit(
        self, write_fn: Callable[[str], object] | None = None, **properties
    ) -> str:
        """Call `write_fn` on a new version directory, then commit it with `properties`."""
        self._catch_up()
        version = self._last_number + 1
        version_dir = self._folder(version)
        if write_fn:
            write_fn(version_dir)
            summary = self._files.getContentSummary(self._hadoop_path(version_dir))
            properties["n_bytes"] = summary.getLength()
        temp_marker = self._hadoop_path(f"{version_dir}/{COMMIT_MARKER}.draft")
        stream = self._files.create(temp_marker, False)
        try:
            stream.write(json.dumps({**properties, VERSION: version}).encode())
        finally:
            stream.close()
        if not self._files.rename(
            temp_marker, self._hadoop_path(f"{version_dir}/{COMMIT_MARKER}")
        ):
            raise OSError(f"could not publish {version_dir}")
        return version_dir

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION}={version}"

    def _catch_up(self) -> None:
        """Refresh cached markers: list the directory once, then probe from the last version on."""
        if self._last_number:
            versions = takewhile(
                lambda v: self._has(self._folder(v)), count(self._last_number)
            )
        else:
            statuses = (
                self._files.globStatus(self._hadoop_path(f"{self.path}/{VERSION}=*"))
                or []
            )
            versions = sorted(
                int(status.getPath().getName().partition("=")[2]) for status in statuses
            )
        for version in versions:
            self._last_number, marker_path = (
                version,
                f"{self._folder(version)}/{COMMIT_MARKER}",
            )
            if version not in self._markers and self._has(marker_path):
                self._markers[version] = self._read_marker(
                    self._hadoop_path(marker_path)
                )

    def _has(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))

    def _read_marker(self, marker_path) -> dict:
        stream = self._files.open(marker_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class StoredTable(VersionedDirectory):
    """A Parquet table that is fully replaced by `publish` or updated incrementally by `upsert`.

    A batch replaces all existing rows with matching `keys`, which must be non-null. A key may
    identify one row or a group of rows; without keys, batches are append-only. With `sort_by`,
    files are range-partitioned and sorted by those columns, at the cost of a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    def publish(self, df: DataFrame, **properties) -> DataFrame:
        """Replace the table's contents with `df` and return them read back from storage."""
        self._write(df, whole=True, **properties)
        return self.read()

    def publish_once(
        self, build_fn: Callable[[], DataFrame], **properties
    ) -> DataFrame:
        """Like `publish`, but skip `build_fn` if the table already has a committed version."""
        if self.exists():
            log.info("%s is complete; nothing to do", self.path)
            return self.read()
        return self.publish(build_fn(), **properties)

    def batches(self) -> set[str | int]:
        return {marker.get("batch") for marker in self.versions()} - {None}

    def has_batch(self, batch: str | int) -> bool:
        return batch in self.batches()

    def upsert(
        self,
        df: DataFrame,
        batch: str | int | None = None,
        ranged: bool = False,
        **properties,
    ) -> None:
        """Upsert a batch, skipping it if its `batch` ID has already been committed.

        Only the batch is written, as a delta. A keyed table is compacted into a full snapshot once
        at least `MAX_PENDING_UPSERTS` deltas total half the size of the base snapshot. This keeps
        reads cheap and bounds write amplification. Set `ranged` to skip the shuffle if `df` is
        already range-partitioned in the table's sort order.
        """
        if batch is not None and self.has_batch(batch):
            return
        self._write(df, ranged, whole=not self.exists(), batch=batch, **properties)
        if self.keys and self._is_worth_compacting():
            self._write(self.read(), whole=True, **properties)

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later writes."""
        metadata = self.properties()
        live_versions = self._live_versions()
        schema = StructType.fromJson(metadata["schema"])
        keys = metadata["keys"]
        df = self._scan(live_versions, schema)
        if keys and len(live_versions) > 1:
            latest_versions_df = (
                self._scan(live_versions[1:], schema)
                .groupBy(*keys)
                .agg(F.max(VERSION).alias("newest"))
            )
            df = LookupTable(checkpoint(latest_versions_df), *keys).join(df, "left")
            df = df.where(
                F.col("newest").isNull() | (F.col("newest") == F.col(VERSION))
            )
        return df.select(*schema.names)

    def read_batches(self, *batch_ids: str | int) -> DataFrame:
        """Return the rows written by the given batches."""
        batch_markers = (
            marker for marker in self.versions() if marker.get("batch") in batch_ids
        )
        return self.read_versions(*(marker[VERSION] for marker in batch_markers))

    def read_versions(self, *versions: int) -> DataFrame:
        """Return the rows written in the given versions, even if they were later superseded."""
        schema = StructType.fromJson(self.properties()["schema"])
        return self._scan(versions, schema).select(*schema.names)

    def _is_worth_compacting(self) -> bool:
        base_size, *delta_sizes = (
            self._markers[v]["n_bytes"] for v in self._live_versions()
        )
        return (
            len(delta_sizes) >= MAX_PENDING_UPSERTS
            and 2 * sum(delta_sizes) >= base_size
        )

    def _live_versions(self) -> list[int]:
        markers = self.versions()
        base_version = max(marker[VERSION] for marker in markers if marker["whole"])
        return [
            marker[VERSION] for marker in markers if marker[VERSION] >= base_version
        ]

    def _scan(self, versions: Sequence[int], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema]).add(VERSION, "integer"))
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )

    def _write(self, df: DataFrame, ranged: bool = False, **properties) -> None:
        schema = df.schema.jsonValue()
        sort_cols = (*self.partition_by, *self.sort_by)
        with ExitStack() as stack:
            if self.sort_by and not ranged:
                # Range partitioning samples the input first, so persist it to avoid recomputation.
                if not df.is_cached:
                    stack.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)
                df = df.repartitionByRange(*sort_cols)
            if self.sort_by:
                df = df.sortWithinPartitions(*sort_cols)
            writer = df.write.partitionBy(*self.partition_by)
            self.commit(writer.parquet, schema=schema, keys=self.keys, **properties)


class Workspace:
    """Root directory for datasets shared between jobs; defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_scratch_path(spark)).rstrip("/")

    def folder(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.path}/{name}")

    def table(self, name: str, **table_options: Sequence[str]) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", **table_options)

    def publish_all(
        self, tables: Mapping[str, DataFrame], **properties
    ) -> list[DataFrame]:
        """Publish tables concurrently and return them read back from storage, in input order."""
        write_tasks = (
            partial(self.table(name).publish, df, **properties)
            for name, df in tables.items()
        )
        return run_concurrently(self.spark, write_tasks)

    def export(
        self, name: str, write_fn: Callable[[str], DataFrame], **properties
    ) -> DataFrame:
        """Publish non-Parquet files together with their manifest, and return the manifest.

        `write_fn` takes a new directory and returns a manifest whose evaluation writes the files.
        """
        version_dir = self.folder(name).commit(
            lambda path: write_fn(path).write.parquet(f"{path}/{MANIFEST}"),
            **properties,
        )
        return self.spark.read.parquet(f"{version_dir}/{MANIFEST}")

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a report under `reports/` and log its first rows."""
        table = self.table(f"reports/{name}")
        published_df = table.publish(df)
        if log.isEnabledFor(logging.INFO):
            preview = published_df.limit(LOGGED_ROWS).toPandas().to_string(index=False)
            log.info("%s (in full at %s)\n%s", name, table.location(), preview)
        return published_df
