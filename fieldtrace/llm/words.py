"""Vectorized tokenization and 64-bit hashing of words and word shingles within a task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20x the size of the input text, so tasks process it in chunks.
CHUNK_BYTES = 1 << 19
ROW_BYTES = 256

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_WORD = bytes(code for code in range(128) if not chr(code).isalnum())

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_lowercase_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    uppercase = string.ascii_uppercase.encode()
    return bytes.maketrans(
        uppercase + separators, uppercase.lower() + b" " * len(separators)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per shingle of `width` consecutive words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + n_shingles]
    return mix64(hashes)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about `CHUNK_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `CHUNK_BYTES` of `column`."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch[column]))


class TokenizedTexts:
    """Word hashes for a batch of UTF-8 texts. Text i maps to `codes[bounds[i]:bounds[i + 1]]`.

    Texts are translated with `byte_table` and then split on spaces.
    """

    def __init__(self, texts: Sequence[bytes], byte_table: bytes):
        padding = b" " * 8
        data = b" ".join([b"", *texts, padding]).translate(byte_table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        self.codes = _hash_ranges(data, starts, ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def positions_within_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset, given the sizes of consecutive groups."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte blocks. `data` needs 8 bytes of padding after the last range."""
    lengths = ends - starts
    word_idx, block_idx = positions_within_groups((lengths + 7) >> 3)
    offsets = starts[word_idx] + 8 * block_idx
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blocks = (
        uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(ends[word_idx] - offsets, 8)]
    )
    blocks = mix64(mix64(blocks) + block_idx.view(np.uint64))
    return np.add.reduceat(blocks, np.flatnonzero(block_idx == 0)) + lengths.view(
        np.uint64
    )
