"""Validate raw catalogue records and keep the latest version of each product."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.functions.common import computed_once
from fieldtrace.functions.periods import rfc3339_to_utc
from fieldtrace.operators.scenes import FOOTPRINT

OK = "ok"
REQUIRED_ASSETS = ("B04", "B08", "SCL")
SCENE_FIELDS = ("collection_id", "acq_ts", "published_ts", "cloud_cover", *FOOTPRINT)
BAND_PATHS = tuple(f"{asset.lower()}_path" for asset in REQUIRED_ASSETS)
ITEM_FIELDS = ("product_name", *SCENE_FIELDS, *BAND_PATHS)
# Band file path template for products that have no item in the feed.
DEFAULT_HREF = "store/%s/%s.tif"

# Schemas for the required sections of a record. Variants preserve each value's JSON type.
SECTIONS = {
    "head": "id variant, collection variant, bbox variant",
    "body": "properties struct<datetime: variant, updated: variant, `eo:cloud_cover`: variant>",
    "files": f"assets struct<{', '.join(f'{a}: struct<href: variant>' for a in REQUIRED_ASSETS)}>",
}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_items(items: DataFrame) -> DataFrame:
    """Parse raw records, adding a validation `status` and, where it is 'ok', the `ITEM_FIELDS`.

    The status names the first failed check: 'bad_json', 'bad_id', 'bad_time', 'bad_bbox',
    'bad_cloud' or 'no_band'. JSON nulls and values of the wrong type are treated as missing.
    For duplicate keys, the last value is used.
    """
    # Parse sections separately so that a schema mismatch in one does not affect the others.
    sections = {
        name: F.from_json("item_json", ddl, STRICT_JSON)
        for name, ddl in SECTIONS.items()
    }
    head = F.col("head")
    properties = F.col("body.properties")
    cloud = properties["eo:cloud_cover"]
    bounds = (
        F.try_variant_get(head.bbox, f"$[{i}]", "variant")
        for i in range(len(FOOTPRINT))
    )
    hrefs = (
        _variant_to_string(F.col(f"files.assets.{asset}.href"))
        for asset in REQUIRED_ASSETS
    )
    extracted = computed_once(
        computed_once(items, **sections),
        is_object=_is_single_json_object(F.col("item_json")),
        product_name=_variant_to_string(head.id),
        collection_id=_variant_to_string(head.collection),
        acq_text=_variant_to_string(properties.datetime),
        published_text=_variant_to_string(properties.updated),
        has_cloud_cover=cloud.isNotNull() & ~F.is_variant_null(cloud),
        cloud_cover=_variant_to_number(cloud),
        n_bounds=F.array_size(F.try_variant_get(head.bbox, "$", "array<variant>")),
        **dict(zip(FOOTPRINT, map(_variant_to_number, bounds))),
        **dict(zip(BAND_PATHS, hrefs)),
    )
    with_timestamps = computed_once(
        extracted,
        acq_ts=rfc3339_to_utc(F.col("acq_text")),
        published_ts=rfc3339_to_utc(F.col("published_text")),
    )

    west, south, east, north = FOOTPRINT.columns()
    checks = {
        "bad_json": F.col("is_object"),
        "bad_id": (F.col("product_name") != "") & (F.col("collection_id") != ""),
        "bad_time": F.col("acq_ts").isNotNull(),
        "bad_bbox": (F.col("n_bounds") == len(FOOTPRINT))
        & (west <= east)
        & (south <= north),
        "bad_cloud": ~F.col("has_cloud_cover") | F.col("cloud_cover").between(0, 100),
        "no_band": F.forall(F.array(*BAND_PATHS), lambda href: href != ""),
    }
    failures = (
        F.when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    )
    is_ok = F.col("status") == OK
    return with_timestamps.withColumn(
        "status", F.coalesce(*failures, F.lit(OK))
    ).select(
        *items.columns,
        "status",
        *(F.when(is_ok, F.col(name)).alias(name) for name in ITEM_FIELDS),
    )


def accepted_items(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == OK).select("item_id", *ITEM_FIELDS)


def rejected_items(parsed: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their raw JSON and rejection `reason`."""
    rejected = parsed.filter(F.col("status") != OK)
    return rejected.select(
        "item_id", "fetched_ts", "item_json", F.col("status").alias("reason")
    )


def to_catalogue_entries(scenes: DataFrame) -> DataFrame:
    """Convert a scene table to the schema `catalogue_changes` expects, with one row per product."""
    entries = scenes.withColumns(
        {"from_item": F.lit(False), "source_id": F.col("scene_id")}
    )
    hrefs = (
        F.format_string(DEFAULT_HREF, "product_name", F.lit(a)) for a in REQUIRED_ASSETS
    )
    with_paths = entries.withColumns(dict(zip(BAND_PATHS, hrefs)))
    return _latest_entries(with_paths.withColumn("catalogued", F.lit(True)))


def catalogue_changes(entries: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert `accepted` into `entries` and return the entries for the products in `accepted`.

    The latest `published_ts` wins, with nulls treated as oldest. Ties prefer an item over a
    catalogue row, then the higher id. The merge is a max aggregation, so it is idempotent and
    independent of order and batching.
    """
    incoming = accepted.select(
        *ITEM_FIELDS,
        F.lit(True).alias("from_item"),
        F.col("item_id").alias("source_id"),
        F.lit(False).alias("catalogued"),
    )
    return _latest_entries(
        incoming.unionByName(filter_products_in_items(accepted, entries))
    )


def filter_products_in_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows of `products` whose `product_name` appears in `items`."""
    return products.join(
        items.select("product_name").distinct(), "product_name", "left_semi"
    )


def entries_to_scenes(entries: DataFrame) -> DataFrame:
    """Convert catalogue entries to a scene table, with ids ordered by day, then product name."""
    day = F.unix_date(F.col("acq_ts").cast("date")).cast("long")
    rank_in_day = F.row_number().over(Window.partitionBy(day).orderBy("product_name"))
    return entries.select(
        (F.shiftleft(day, 32) + rank_in_day).alias("scene_id"), *ITEM_FIELDS
    )


def merge_outcome() -> Column:
    """Return an entry's merge outcome: 'inserted', 'updated' or 'kept'."""
    inserted = F.when(~F.col("catalogued"), "inserted")
    return inserted.when(F.col("from_item"), "updated").otherwise("kept")


def latest_items(items: DataFrame) -> DataFrame:
    """Return each product's latest item and total `n_items`. The result can be re-aggregated."""
    latest = _latest_version("item_id")
    products = items.groupBy("product_name").agg(
        latest, F.sum("n_items").alias("n_items")
    )
    return products.select("product_name", "latest.*", "n_items")


def _is_single_json_object(text: Column) -> Column:
    """Check that `text` is exactly one JSON object with no trailing content.

    The parser stops after the first value, so the text is wrapped in an array with a sentinel after
    it. The sentinel is the text's own hash, so the text cannot embed it to spoof the array's end.
    """
    sentinel = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    values = F.from_json(wrapped, "array<string>", STRICT_JSON)
    return text.rlike(r"\A\s*\{") & (F.get(values, 1) == sentinel)


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _variant_to_number(value: Column) -> Column:
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    number = value.try_cast("double")
    return F.when(is_number & (F.abs(number) < math.inf), number)


def _latest_entries(entries: DataFrame) -> DataFrame:
    latest = _latest_version("from_item", "source_id")
    products = entries.groupBy("product_name").agg(
        latest, F.max("catalogued").alias("catalogued")
    )
    return products.select("product_name", "latest.*", "catalogued")


def _latest_version(*tie_breakers: str) -> Column:
    other_fields = (
        name for name in ITEM_FIELDS if name not in ("product_name", "published_ts")
    )
    return F.max(F.struct("published_ts", *tie_breakers, *other_fields)).alias("latest")
