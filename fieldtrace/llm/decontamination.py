"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles with their offsets in the window. A
document span that contains enough of them must include one of the window's rarest few, its prefix,
so only prefix shingles are joined to the corpus. A prefix match determines the window's alignment.
If the window fits in the document at that position, the candidate span is compared in full.

The benchmark is indexed in blocks of bounded size, and each block's index is broadcast for a
map-side join with all documents. The join does not shuffle any documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.llm.rows import broadcast, filter_by_keys, row_key, text_bytes
from fieldtrace.llm.words import (
    ASCII_NON_WORD,
    ROW_BYTES,
    TokenizedTexts,
    chunk_slices,
    split_batches,
    build_lowercase_table,
    positions_within_groups,
    hash_shingles,
)
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.session import checkpoint_to_parquet

BYTE_TABLE = build_lowercase_table(ASCII_NON_WORD)
HITS_SCHEMA = "row struct<id: long, content: long>, n_words long, hits array<int>, item_ids array<string>"
HIT_ARRAY_COLUMNS = ("hits", "item_ids")


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark passages against documents.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches where a document has at least `min_containment` of its shingles at the same offsets, so
    1 requires every word to match. A block's index uses about six times `block_bytes` of memory.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and containment lies in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return `doc_id`, `n_words`, matched word `spans` and matching `item_ids` for each row.

    Words are runs of digits, a-z and non-ASCII characters after lowercasing A-Z. A span has
    zero-based word positions `start` (inclusive) and `end` (exclusive); adjacent spans are merged.
    `item_ids` are distinct strings in ascending order.

    Texts are searched in full. A null or empty text has no words, and such an item has no windows.
    An item with a null ID still matches but is not listed. Duplicate rows are each reported.
    """
    hits_df = _find_hits(docs, benchmark, settings)
    spans = _positions_to_spans(F.col("hits")).alias("spans")
    return hits_df.select(F.col("row.id").alias("doc_id"), "n_words", spans, "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows, unchanged, for which `find_contamination` finds no match.

    A single-block benchmark is applied as a map-side filter, however many rows it drops. Only
    hits from additional blocks require an anti join.
    """
    first_block, *other_blocks = _split_benchmark(benchmark, settings)
    index = _broadcast_index(_select_keyed_texts(docs), first_block, settings)

    def is_clean(texts: pa.Array) -> pa.Array:
        window_indexes, _ = index.value
        clean_mask = np.ones(len(texts), bool)
        for chunk in chunk_slices(texts):
            words = TokenizedTexts(texts[chunk].to_pylist(), BYTE_TABLE)
            for window_index in window_indexes:
                for starts, _ in window_index.occurrences(words):
                    clean_mask[chunk.start + words.text_of(starts)] = False
        return pa.array(clean_mask)

    filtered_df = docs.filter(F.arrow_udf(is_clean, "boolean")(text_bytes()))
    if not other_blocks:
        return filtered_df
    contaminated_keys = _aggregate_hits(
        _select_keyed_texts(docs), other_blocks, settings
    ).select("row")
    return filter_by_keys(filtered_df, row_key(), contaminated_keys, "left_anti")


def _positions_to_spans(positions: Column) -> Column:
    shifted = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, shifted)
    ends = F.array_except(shifted, positions)
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return each row's sorted `hits` (word positions) and `item_ids` across all blocks."""
    first_block, *other_blocks = _split_benchmark(benchmark, settings)
    hits_df = _join_block(_select_keyed_texts(docs), first_block, settings)
    if not other_blocks:
        return hits_df
    other_hits = LookupTable(
        _aggregate_hits(_select_keyed_texts(docs), other_blocks, settings), "row"
    )
    merged_cols = (
        F.coalesce(F.array_sort(F.array_union(name, f"more_{name}")), name).alias(name)
        for name in HIT_ARRAY_COLUMNS
    )
    return other_hits.join(checkpoint_to_parquet(hits_df), "left").select(
        "row", "n_words", *merged_cols
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("row"), text_bytes().alias("text"))


def _split_benchmark(benchmark: DataFrame, settings: MatchSettings) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more blocks of up to about `block_bytes`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.length("text") + ROW_BYTES)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _aggregate_hits(
    texts: DataFrame, blocks: Sequence[DataFrame], settings: MatchSettings
) -> DataFrame:
    """Aggregate the blocks' hits into `more_hits` and `more_item_ids` per matched `row` key."""
    block_hits = (
        _join_block(texts, block, settings).filter(F.size("hits") > 0)
        for block in blocks
    )
    checkpointed = (
        checkpoint_to_parquet(df.dropDuplicates(["row"])) for df in block_hits
    )
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(f"more_{name}")
        for name in HIT_ARRAY_COLUMNS
    )
    return checkpoint_to_parquet(
        reduce(DataFrame.unionByName, checkpointed).groupBy("row").agg(*agg_exprs)
    )


def _join_block(
    texts: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    index = _broadcast_index(texts, items, settings)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_chunk(chunk, *index.value) for chunk in split_batches(batches))

    return texts.mapInArrow(search_partition, HITS_SCHEMA)


def _broadcast_index(
    texts: DataFrame, items: DataFrame, settings: MatchSettings
) -> Broadcast:
    """Build and broadcast a block's window indexes (one per window length) and its item IDs."""
    block = items.toArrow()
    words = TokenizedTexts(block["text"].to_pylist(), BYTE_TABLE)
    lengths = np.unique(
        np.minimum(words.counts[words.counts > 0], settings.window_words)
    )
    widths = {min(length, settings.shingle_words) for length in lengths.tolist()}
    shingles = {width: hash_shingles(words.codes, width) for width in widths}
    frequencies = _corpus_frequencies(texts, shingles)
    window_indexes = [
        _WindowIndex(words, length, shingles, frequencies, settings)
        for length in lengths
    ]
    return broadcast(texts.sparkSession, (window_indexes, block["item_id"].to_pylist()))


def _corpus_frequencies(
    texts: DataFrame, shingles: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Return the corpus frequency of each benchmark shingle, keyed by shingle width."""
    if not shingles:
        return {}
    widths = list(shingles)
    vocab = _CodeSet(np.concatenate(list(shingles.values())))
    vocab_bc = broadcast(texts.sparkSession, vocab)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocab_bc.value.codes), np.int64)
        for chunk in split_batches(batches):
            words = TokenizedTexts(chunk["text"].to_pylist(), BYTE_TABLE)
            for width in widths:
                np.add.at(
                    counts, vocab_bc.value.find(hash_shingles(words.codes, width))[1], 1
                )
        present = np.flatnonzero(counts)
        yield pa.record_batch([present, counts[present]], ["entry", "n"])

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "entry long, n long"
    )
    totals = partial_counts.groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocab.codes), np.int64)
    counts[totals["entry"].to_numpy()] = totals["n"].to_numpy()
    return {width: counts[vocab.find(codes)[1]] for width, codes in shingles.items()}


class _CodeSet:
    """A sorted set of hash codes with a bitmap pre-filter that rejects most non-members."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes)
        n_bits = len(self.codes).bit_length() + 3
        self.shift = 64 - n_bits
        self.bitmap = np.zeros(1 << n_bits, bool)
        self.bitmap[self.codes >> self.shift] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of set members in `codes`, and their indices in the set."""
        positions = np.flatnonzero(self.bitmap[codes >> self.shift])
        entries = np.minimum(
            np.searchsorted(self.codes, codes[positions]), len(self.codes) - 1
        )
        is_member = self.codes[entries] == codes[positions]
        return positions[is_member], entries[is_member]


class _WindowIndex:
    """An inverted index from prefix shingles to the distinct benchmark windows of one length."""

    def __init__(
        self,
        items: TokenizedTexts,
        length: int,
        shingles: dict[int, np.ndarray],
        frequencies: dict[int, np.ndarray],
        settings: MatchSettings,
    ):
        self.length = length
        self.width = min(length, settings.shingle_words)
        self.shingles = shingles[self.width]
        self.places = np.arange(length - self.width + 1)
        self.min_overlap = max(
            1, math.ceil(settings.min_containment * len(self.places) - 1e-9)
        )

        has_length = np.minimum(items.counts, settings.window_words) == length
        item, offset = positions_within_groups(
            np.where(has_length, items.counts - length + 1, 0)
        )
        starts = items.bounds[item] + offset
        order, self.item_bounds = _sort_and_group(
            hash_shingles(items.codes, length)[starts]
        )
        self.items = item[order].astype(np.int32)
        self.starts = starts[order][self.item_bounds[:-1]].astype(np.int32)

        shingle_freqs = frequencies[self.width][self.starts[:, None] + self.places]
        prefix_length = len(self.places) - self.min_overlap + 1
        prefix_offsets = np.argsort(shingle_freqs, axis=1, kind="stable")[
            :, :prefix_length
        ]
        prefixes = self.shingles[self.starts[:, None] + prefix_offsets].ravel()
        order, self.posting_bounds = _sort_and_group(prefixes)
        self.prefixes = _CodeSet(prefixes)
        self.posted_windows = (order // prefix_length).astype(np.int32)
        self.posted_places = prefix_offsets.ravel()[order].astype(np.int32)

    def occurrences(
        self, docs: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starting word positions and window indices of matches.

        Each iteration processes one posting per matched shingle, so the candidates in memory never
        outnumber the words, however many windows share a prefix.
        """
        shingles = hash_shingles(docs.codes, self.width)
        positions, entries = self.prefixes.find(shingles)
        posting, end = self.posting_bounds[entries], self.posting_bounds[entries + 1]
        doc = docs.text_of(positions)
        is_active = docs.counts[doc] >= self.length
        while is_active.any():
            positions, posting, end, doc = (
                x[is_active] for x in (positions, posting, end, doc)
            )
            starts = positions - self.posted_places[posting]
            in_bounds = (starts >= docs.bounds[doc]) & (
                starts + self.length <= docs.bounds[doc + 1]
            )
            starts = starts[in_bounds]
            windows = self.posted_windows[posting[in_bounds]]
            expected = self.shingles[self.starts[windows][:, None] + self.places]
            overlap = (shingles[starts[:, None] + self.places] == expected).sum(axis=1)
            yield starts[overlap >= self.min_overlap], windows[
                overlap >= self.min_overlap
            ]
            posting = posting + 1
            is_active = posting < end

    def items_of(self, window: int) -> list[int]:
        return self.items[
            self.item_bounds[window] : self.item_bounds[window + 1]
        ].tolist()


def _sort_and_group(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `codes` and the bounds of each sorted run of equal codes."""
    order = np.argsort(codes, kind="stable")
    _, group_starts = np.unique(codes[order], return_index=True)
    return order, np.append(group_starts, len(codes)).astype(np.int32)


def _search_chunk(
    chunk: pa.RecordBatch,
    window_indexes: Sequence[_WindowIndex],
    item_ids: Sequence[str | None],
) -> pa.RecordBatch:
    docs = TokenizedTexts(chunk["text"].to_pylist(), BYTE_TABLE)
    is_hit = np.zeros(len(docs.codes), bool)
    item_ids_by_doc: dict[int, set[str | None]] = defaultdict(set)
    for window_index in window_indexes:
        for starts, windows in window_index.occurrences(docs):
            is_hit[starts[:, None] + np.arange(window_index.length)] = True
            for doc, window in set(
                zip(docs.text_of(starts).tolist(), windows.tolist())
            ):
                item_ids_by_doc[doc].update(
                    item_ids[item] for item in window_index.items_of(window)
                )

    hits = np.flatnonzero(is_hit)
    hit_bounds = np.searchsorted(hits, docs.bounds).astype(np.int32)
    hits_in_doc = (hits - docs.bounds[docs.text_of(hits)]).astype(np.int32)
    sorted_item_ids = [
        sorted(item_ids_by_doc[doc] - {None}) for doc in range(len(chunk))
    ]
    columns = {
        "row": chunk["row"],
        "n_words": docs.counts,
        "hits": pa.ListArray.from_arrays(hit_bounds, hits_in_doc),
        "item_ids": pa.array(sorted_item_ids, pa.list_(pa.string())),
    }
    return pa.record_batch(columns)
