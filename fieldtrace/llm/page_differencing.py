"""Extract the main text of web pages by diffing each page against the one with the nearest URL.

Pages with adjacent paths on a host usually share a template. Their text lines are aligned by
longest common subsequence (LCS), and the shared lines are removed.

A neighbouring page cannot reveal an advert that changes from page to page, and it may quote the
article. Explicit markup therefore overrides the diff: lines marked as boilerplate are always
removed, and lines marked as <article> content are always kept.

Pairing and alignment use line hashes. Pages of a host with identical lines (the same `outline`) are
deduplicated, numbered in URL order and split into small overlapping buckets (`run`), so large hosts
cause no skew. For a page surrounded by near-duplicates, the search expands bucket by bucket, across
the whole host if necessary.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtrace.llm.html_lines import ARTICLE, FURNITURE, UNMARKED, extract_text_lines
from fieldtrace.llm.numbering import with_global_row_number
from fieldtrace.llm.rows import filter_by_keys, row_key
from fieldtrace.llm.url_filter import url_host, url_path
from fieldtrace.llm.words import split_batches
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.session import checkpoint_to_parquet, repartition_by_keys

PAGES_PER_RUN = 64
# If a diff leaves less than this fraction of a page's text, the neighbour is a near-duplicate.
MIN_OWN_SHARE = 0.02
PAGE_KEY_DDL = "page struct<id: long, content: long>"
# Deduplication key for pages with the same host and identical lines.
OUTLINE_KEY = ["host", "outline"]
# Unit of work in the distant search: one bucket compared with a candidate bucket in one direction.
TILE_KEY = ["host", "run", "side", "other_run"]


def extract_main_text(pages: DataFrame, reach: int = 3) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text`, `partner_id` and line count `n_shared`.

    The partner is the page on the same host with the longest common path prefix, skipping all
    near-duplicates. Ties go to the closer page in path order, then to the earlier one. Pages of a
    host with identical lines are deduplicated to the first by path and id, and get the same
    partner. Different pages with the same path are ordered by row hash. The `reach` pages on each
    side are tried first, which saves work and does not affect the result.

    A page with no host or partner has a null `partner_id` and is filtered by its markup alone. Null
    HTML gives an empty text. Pages are not truncated, and alignment uses linear memory. Duplicate
    rows each get the same result.
    """
    if not 0 < reach <= PAGES_PER_RUN:
        raise ValueError(f"reach lies in 1 to {PAGES_PER_RUN}")
    page_key = row_key("page_id", F.struct("url", "html")).alias("page")
    html_bytes = F.coalesce("html", F.lit("")).cast("binary").alias("html")
    keyed_pages = pages.select(
        page_key, url_host().alias("host"), url_path().alias("path"), html_bytes
    )
    schema = f"{PAGE_KEY_DDL}, host string, path string, hashes array<long>, weights array<int>"
    outline_hash = F.xxhash64("hashes", "weights")
    outlines = checkpoint_to_parquet(
        keyed_pages.mapInArrow(_build_outlines, schema).withColumn(
            "outline", outline_hash
        )
    )

    schema = f"{PAGE_KEY_DDL}, url string, lines binary, roles binary"
    lines = pages.select(page_key, "url", html_bytes).mapInArrow(
        _compress_lines, schema
    )
    # Force a sort-merge join: the diffs compress so well that Spark might otherwise broadcast them.
    diffs = checkpoint_to_parquet(_find_shared_lines(outlines, reach)).hint("merge")
    joined = lines.join(diffs, "page", "left")
    return joined.select(
        F.col("page.id").alias("page_id"),
        "url",
        F.arrow_udf(_build_main_texts, "string")("lines", "roles", "shared").alias(
            "text"
        ),
        "partner_id",
        F.size(F.filter("shared", lambda shared: shared)).alias("n_shared"),
    )


def longest_common_subsequence(lines: Sequence[int], other: Sequence[int]) -> list[int]:
    """Return the indices in `lines` of an LCS with `other` (Hirschberg, 1975)."""
    common_lines = set(lines).intersection(other)
    indices = [i for i, line in enumerate(lines) if line in common_lines]
    lines, other = [lines[i] for i in indices], [
        line for line in other if line in common_lines
    ]
    if len(lines) <= 1 or lines == other:
        return indices
    middle = len(lines) // 2
    prefix_lengths = _lcs_lengths(lines[:middle], other)
    suffix_lengths = _lcs_lengths(lines[middle:][::-1], other[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    head = longest_common_subsequence(lines[:middle], other[:split])
    tail = longest_common_subsequence(lines[middle:], other[split:])
    return [indices[i] for i in head] + [indices[middle + i] for i in tail]


def _lcs_lengths(lines: Sequence[int], other: Sequence[int]) -> np.ndarray:
    """Return the LCS length between `lines` and each prefix of `other`."""
    other_lines = np.array(other)
    lengths = np.zeros(len(other) + 1, np.int32)
    for line in lines:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (other_lines == line))
        )
    return lengths


def _parse_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list]]:
    for chunk in split_batches(batches, "html"):
        parsed = [
            extract_text_lines(page.decode(errors="replace"))
            for page in chunk["html"].to_pylist()
        ]
        yield chunk.drop_columns("html"), parsed


def _line_hash(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each line's hash and weight (its character count, or 0 for boilerplate)."""
    for batch, parsed in _parse_pages(batches):
        hashes = [[_line_hash(text) for text, _ in lines] for lines in parsed]
        weights = [
            [len(text) * (role != FURNITURE) for text, role in lines]
            for lines in parsed
        ]
        batch = batch.append_column("hashes", pa.array(hashes, pa.list_(pa.int64())))
        yield batch.append_column("weights", pa.array(weights, pa.list_(pa.int32())))


def _compress_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit roles and lines (boilerplate blanked), compressing lines as they dominate the shuffle."""
    for batch, parsed in _parse_pages(batches):
        texts = (
            "\n".join(text * (role != FURNITURE) for text, role in lines)
            for lines in parsed
        )
        compressed = [zlib.compress(text.encode(), level=1) for text in texts]
        roles = [bytes(role for _, role in lines) for lines in parsed]
        yield batch.append_column("lines", pa.array(compressed)).append_column(
            "roles", pa.array(roles)
        )


def _build_main_texts(packed: pa.Array, roles: pa.Array, shared: pa.Array) -> pa.Array:
    def build_main_text(*page: pa.Scalar) -> str:
        compressed_lines, *line_metadata = (value.as_py() for value in page)
        lines = zip(
            zlib.decompress(compressed_lines).decode().split("\n"), *line_metadata
        )
        return "\n".join(
            text
            for text, role, is_shared in lines
            if role == ARTICLE or (role == UNMARKED and not is_shared)
        )

    return pa.array(map(build_main_text, packed, roles, shared), pa.string())


def _find_shared_lines(outlines: DataFrame, reach: int) -> DataFrame:
    """Return each `page` with its `partner_id` and a mask of the lines `shared` with it."""
    first = F.min(F.struct("path", "page", "hashes", "weights")).alias("first")
    deduplicated = checkpoint_to_parquet(
        outlines.groupBy(OUTLINE_KEY).agg(first).select(*OUTLINE_KEY, "first.*")
    )
    # Hosts never contain '#', so sorting by this key keeps each host's pages contiguous.
    with_sort_key = deduplicated.withColumn("address", F.concat_ws("#", "host", "path"))
    numbered, _ = with_global_row_number(
        with_sort_key, "address", F.xxhash64("page"), "number"
    )
    numbered = numbered.drop("address").withColumn(
        "run", F.floor(F.col("number") / PAGES_PER_RUN)
    )

    diffs = checkpoint_to_parquet(_find_nearby_partners(numbered, reach))
    unresolved = diffs.where("unsettled")
    if not unresolved.isEmpty():
        distant_diffs = _find_distant_partners(unresolved.drop("unsettled"), numbered)
        diffs = (
            diffs.where("not unsettled").drop("unsettled").unionByName(distant_diffs)
        )
    page_keys = outlines.select("page", *OUTLINE_KEY).distinct()
    return (
        LookupTable(diffs, *OUTLINE_KEY)
        .join(page_keys)
        .select("page", "partner_id", "shared")
    )


def _find_nearby_partners(numbered: DataFrame, reach: int) -> DataFrame:
    """Diff each outline within `reach`; flag it `unsettled` if the best partner may lie beyond."""
    first_bucket, last_bucket = (
        F.floor((F.col("number") + offset) / PAGES_PER_RUN)
        for offset in (-reach, reach)
    )
    bucketed = numbered.withColumn(
        "run", F.explode(F.sequence(first_bucket, last_bucket))
    )
    schema = "host string, outline long, partner_id long, shared array<boolean>, unsettled boolean"
    arrow_schema = _arrow_schema(schema)

    def diff_page(page: dict, by_number: dict[int, dict]) -> dict:
        window = (
            by_number.get(page["number"] + offset)
            for offset in range(-reach, reach + 1)
            if offset
        )
        neighbours = [
            other for other in window if other and other["host"] == page["host"] != ""
        ]
        boundary_pages = [
            other
            for other in neighbours
            if abs(other["number"] - page["number"]) == reach
        ]
        diff = _diff_against_nearest(page, neighbours)
        if not diff:
            return page | {
                "shared": [False] * len(page["hashes"]),
                "unsettled": bool(boundary_pages),
            }
        # A better partner may lie past a near-duplicate with a longer common prefix than this one.
        may_improve = any(
            _partner_sort_key(page, other)[0] < diff["remoteness"][0]
            for other in boundary_pages
        )
        return diff | {"unsettled": may_improve}

    def diff_bucket(bucket: pa.Table) -> pa.Table:
        by_number = {page["number"]: page for page in bucket.to_pylist()}
        owned_pages = (
            page
            for number, page in by_number.items()
            if number // PAGES_PER_RUN == page["run"]
        )
        return pa.Table.from_pylist(
            [diff_page(page, by_number) for page in owned_pages], arrow_schema
        )

    return bucketed.groupBy("run").applyInArrow(diff_bucket, schema)


def _find_distant_partners(unresolved: DataFrame, numbered: DataFrame) -> DataFrame:
    """Update each `unresolved` diff with the best partner on its whole host, if there is one.

    Common path prefixes only shrink with distance, so each direction stops at its first match.
    The number of buckets searched grows exponentially with each pass, until none remain.
    """
    pages = checkpoint_to_parquet(
        filter_by_keys(numbered, F.col("host"), unresolved.select("host").distinct())
    )
    unresolved_pages = LookupTable(unresolved.select(OUTLINE_KEY), *OUTLINE_KEY).join(
        pages, "left_semi"
    )
    tiles = checkpoint_to_parquet(_find_candidate_tiles(unresolved_pages, pages))
    candidates = pages.drop("weights").withColumnRenamed("run", "other_run")
    schema = (
        "host string, outline long, side int, partner_id long, shared array<boolean>, "
        "remoteness array<long>"
    )
    arrow_schema = _arrow_schema(schema)

    def diff_tile(page_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        bucket, diffs = candidate_table.to_pylist(), []
        for page in page_table.to_pylist():
            eligible = [
                other
                for other in bucket
                if (other["number"] - page["number"]) * page["side"] > 0
            ]
            diffs.append(_diff_against_nearest(page, eligible))
        return pa.Table.from_pylist(list(filter(None, diffs)), arrow_schema)

    pending = unresolved_pages.withColumn("side", F.explode(F.lit([-1, 1])))
    all_matches = unresolved.withColumn("remoteness", F.lit(None).cast("array<long>"))
    min_rank = 0
    max_rank = 1
    while True:
        tile_pages = checkpoint_to_parquet(
            pending.join(
                tiles.where(F.col("turn").between(min_rank, max_rank)), TILE_KEY[:-1]
            )
        )
        if tile_pages.isEmpty():
            break
        tile_candidates = (
            tile_pages.select(TILE_KEY)
            .distinct()
            .join(candidates, ["host", "other_run"])
        )
        matches = checkpoint_to_parquet(
            _cogroup(tile_pages, tile_candidates, TILE_KEY).applyInArrow(
                diff_tile, schema
            )
        )
        all_matches = all_matches.unionByName(matches.drop("side"))
        pending = pending.join(matches, [*OUTLINE_KEY, "side"], "left_anti")
        min_rank = max_rank + 1
        max_rank = 4 * (max_rank + 1)

    sort_key = F.struct(F.col("remoteness").isNull(), "remoteness")
    best = F.min_by(F.struct("partner_id", "shared"), sort_key).alias("best")
    return checkpoint_to_parquet(
        all_matches.groupBy(OUTLINE_KEY).agg(best).select(*OUTLINE_KEY, "best.*")
    )


def _find_candidate_tiles(unresolved_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Find candidate buckets for each bucket of `unresolved_pages`, ranked by distance in `turn`.

    A bucket's `core` is a subsequence of lines common to all its pages. If the core alone is a
    near-duplicate of a page, so is every page in that bucket, and the bucket can be pruned.
    """
    bucket_key = ["host", "run"]
    core_schema = "host string, other_run long, core array<long>"
    tile_schema = "host string, run long, side int, other_run long, turn long"
    core_arrow_schema = _arrow_schema(core_schema)
    tile_arrow_schema = _arrow_schema(tile_schema)

    def find_common_lines(lines: list[int], other: list[int]) -> list[int]:
        return [lines[i] for i in longest_common_subsequence(lines, other)]

    def compute_core(bucket: pa.Table) -> pa.Table:
        core = reduce(find_common_lines, bucket.sort_by("number")["hashes"].to_pylist())
        return pa.table(
            [bucket["host"][:1], bucket["run"][:1], [core]], schema=core_arrow_schema
        )

    def plan_tiles(page_table: pa.Table, cores: pa.Table) -> pa.Table:
        query_pages = page_table.to_pylist()
        host = query_pages[0]["host"]
        bucket_id = query_pages[0]["run"]

        @cache
        def may_contain_partner(core: tuple[int, ...]) -> bool:
            return any(_template_lines(page, core) is not None for page in query_pages)

        bucket_cores = zip(cores["other_run"].to_pylist(), cores["core"])
        candidate_ids = sorted(
            other
            for other, core in bucket_cores
            if may_contain_partner(tuple(core.as_py()))
        )
        tiles = [
            {
                "host": host,
                "run": bucket_id,
                "side": side,
                "other_run": other,
                "turn": rank,
            }
            for side in (-1, 1)
            for rank, other in enumerate(
                i for i in candidate_ids[::side] if (i - bucket_id) * side >= 0
            )
        ]
        return pa.Table.from_pylist(tiles, tile_arrow_schema)

    cores = (
        repartition_by_keys(pages, *bucket_key)
        .groupBy(bucket_key)
        .applyInArrow(compute_core, core_schema)
    )
    candidate_cores = LookupTable(
        unresolved_pages.select(bucket_key).distinct(), "host"
    ).join(cores)
    return _cogroup(unresolved_pages, candidate_cores, bucket_key).applyInArrow(
        plan_tiles, tile_schema
    )


def _diff_against_nearest(page: dict, candidates: list[dict]) -> dict | None:
    """Return `page` with its diff against the nearest non-duplicate candidate, or None."""
    for other in sorted(candidates, key=partial(_partner_sort_key, page)):
        if (shared := _template_lines(page, other["hashes"])) is not None:
            partner = {
                "partner_id": other["page"]["id"],
                "remoteness": _partner_sort_key(page, other),
            }
            return page | partner | {"shared": shared}
    return None


def _partner_sort_key(page: dict, other: dict) -> list[int]:
    """Rank partners by longest common path prefix, then by distance, then by position."""
    offset = other["number"] - page["number"]
    return [-len(commonprefix([page["path"], other["path"]])), abs(offset), offset]


def _template_lines(page: dict, other: Sequence[int]) -> list[bool] | None:
    """Return a mask of the page's lines shared with `other`, or None for a near-duplicate."""
    shared = set(longest_common_subsequence(page["hashes"], other))
    weights = page["weights"]
    if sum(weights[i] for i in shared) > (1 - MIN_OWN_SHARE) * sum(weights):
        return None
    return [i in shared for i in range(len(weights))]


def _cogroup(left: DataFrame, right: DataFrame, key: list[str]) -> PandasCogroupedOps:
    """Cogroup by `key` with fresh column ids, as shared lineage makes columns ambiguous to Spark."""
    left_grouped, right_grouped = (
        repartition_by_keys(df.toDF(*df.columns), *key).groupBy(key)
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
