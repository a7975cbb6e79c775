"""Streaming ingestion of the catalogue feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldtrace.operators import catalog
from fieldtrace.operators.scenes import is_usable
from fieldtrace.session import checkpoint
from fieldtrace.settings import Settings
from fieldtrace.sources.store import StoredTable, Workspace
from fieldtrace.streaming.sink import start_stream

PRODUCTS = "products"
QUARANTINE = "quarantine/feed_items"
# Products are hash-partitioned by name so that a small batch reads only a few partitions.
N_BUCKETS = 64


def products_table(workspace: Workspace) -> StoredTable:
    key_cols = ["product_name"]
    return workspace.table(
        PRODUCTS, keys=key_cols, partition_by=["shelf"], sort_by=key_cols
    )


def start_catalog_stream(
    workspace: Workspace,
    items: DataFrame,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each product's latest version with a `usable` flag and quarantine invalid records."""
    products = products_table(workspace)
    quarantine = workspace.table(QUARANTINE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(batch_df)
        quarantine.upsert(catalog.rejected_items(parsed), batch_id)
        versions = catalog.accepted_items(parsed).withColumn("n_items", F.lit(1))
        bucket = F.pmod(F.hash("product_name"), F.lit(N_BUCKETS))
        if products.exists():
            (bucket_ids,) = versions.agg(F.collect_set(bucket)).first()
            existing = (
                products.read()
                .filter(F.col("shelf").isin(bucket_ids))
                .drop("usable", "shelf")
            )
            versions = versions.unionByName(
                catalog.filter_products_in_items(versions, existing)
            )
        derived_cols = {
            "usable": F.coalesce(is_usable(settings), F.lit(False)),
            "shelf": bucket,
        }
        products.upsert(
            catalog.latest_items(versions).withColumns(derived_cols), batch_id
        )

    return start_stream(
        workspace, PRODUCTS, catalog.parse_items(items), process_batch, trigger_interval
    )
