"""Score document quality by k-nearest-neighbour voting in a latent semantic (LSA) space.

A text's terms are its words, its word shapes ("Aaaa," for "Then,") and a marker for each word that
repeats the previous one. Their TF-IDF vector is projected onto the top singular vectors of the
labelled sample. Every document is then compared with every labelled one, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.llm.rows import broadcast, text_bytes
from fieldtrace.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    chunk_slices,
    split_batches,
    build_lowercase_table,
)
from fieldtrace.session import checkpoint_to_parquet

# Feature vector layout: the repetition marker, then hashed word shapes, then hashed words.
SHAPE_SLOTS = 511
WORD_SLOTS = 1024
N_SLOTS = 1 + SHAPE_SLOTS + WORD_SLOTS

WORD_TABLE = build_lowercase_table(WHITE_SPACE)
SHAPE_CLASSES = {
    b"a": ascii_lowercase.encode() + bytes(range(128, 256)),
    b"A": ascii_uppercase.encode(),
    b"0": digits.encode(),
    b" ": WHITE_SPACE,
}
SHAPE_TABLE = bytes.maketrans(
    b"".join(SHAPE_CLASSES.values()),
    b"".join(shape * len(members) for shape, members in SHAPE_CLASSES.items()),
)

# Number of cosine similarities held in memory at a time.
BLOCK_PRODUCTS = 1 << 19
# Similarities within this tolerance count as tied, to allow for rounding error.
TIE_TOLERANCE = 1e-9
NEUTRAL_SCORE = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Unit `vectors` of the labelled documents and the `projection` from terms to latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, terms: np.ndarray, n_neighbours: int) -> np.ndarray:
        scores = np.where(terms.any(axis=1), NEUTRAL_SCORE, 0.0)
        n_labelled = len(self.labels)
        if not n_labelled:
            return scores
        vectors = _l2_normalize(terms @ self.projection)
        kth_index = max(n_labelled - n_neighbours, 0)
        block_rows = max(BLOCK_PRODUCTS // n_labelled, 1)
        for start in range(0, len(vectors), block_rows):
            block_scores = scores[start : start + block_rows]
            similarities = vectors[start : start + block_rows] @ self.vectors.T
            cutoff = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
            doc_idx, neighbour_idx = np.nonzero(
                similarities > np.maximum(cutoff - TIE_TOLERANCE, TIE_TOLERANCE)
            )
            weights = similarities[doc_idx, neighbour_idx]
            total_weight = np.bincount(doc_idx, weights, len(block_scores))
            positive_weight = np.bincount(
                doc_idx, weights * self.labels[neighbour_idx], len(block_scores)
            )
            np.divide(
                positive_weight, total_weight, out=block_scores, where=total_weight > 0
            )
        return scores


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, n_dimensions: int = 48
) -> QualityModel:
    """Fit the latent space on the documents listed in `labels` (`doc_id`, `label` 0 or 1).

    At most `max_labelled` documents are sampled by id hash, which bounds the data that is
    collected, decomposed and broadcast. Null ids and labels are dropped. For duplicate ids, the
    labels are averaged and the first text in byte order is used.
    """
    mean_labels = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").avg("label")
    )
    sample = (
        mean_labels.toDF("doc_id", "label")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    training_data = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(checkpoint_to_parquet(sample)), "doc_id")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"), "label")
        .agg(F.min("text").alias("text"))
        .mapInArrow(_serialize_term_weights, "doc_id long, label double, terms binary")
        .toArrow()
        .sort_by("doc_id")
    )
    terms = np.frombuffer(
        b"".join(training_data["terms"].to_pylist()), np.float32
    ).reshape(-1, N_SLOTS)

    idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
    tfidf = _l2_normalize(terms * idf.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    top_components = np.flatnonzero(eigenvalues > 1e-4)[-n_dimensions:]
    projection = idf[:, None] * eigenvectors[:, top_components]
    return QualityModel(
        projection, _l2_normalize(terms @ projection), training_data["label"].to_numpy()
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 7
) -> DataFrame:
    """Add `score`: the mean label of the nearest neighbours, weighted by cosine similarity.

    The score depends only on the full text. Neighbours tied with the last of the `n_neighbours`
    are included, and those without a positive similarity are excluded. Null or blank text scores 0,
    and any other text with no neighbours scores 0.5. No shuffle is needed.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk in chunk_slices(texts):
            scores[chunk] = broadcast_model.value.scores(
                term_weights(texts[chunk].to_pylist()), n_neighbours
            )
        return pa.array(scores)

    return docs.withColumn("score", F.arrow_udf(score_texts, "double")(text_bytes()))


def term_weights(texts: Sequence[bytes]) -> np.ndarray:
    """Return the square roots of the hashed term counts, with one row per text."""
    words = TokenizedTexts(texts, WORD_TABLE)
    shapes = TokenizedTexts(texts, SHAPE_TABLE)
    row_offsets = np.repeat(np.arange(len(texts)) * N_SLOTS, words.counts)
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (
        row_offsets[1:] == row_offsets[:-1]
    )
    flat_indices = np.concatenate(
        [
            row_offsets[1:][is_repeat],
            row_offsets + 1 + (shapes.codes % SHAPE_SLOTS).view(np.int64),
            row_offsets + 1 + SHAPE_SLOTS + (words.codes % WORD_SLOTS).view(np.int64),
        ]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * N_SLOTS).reshape(
        -1, N_SLOTS
    )
    return np.sqrt(counts, dtype=np.float32)


def _serialize_term_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        serialized = [row.tobytes() for row in term_weights(chunk["text"].to_pylist())]
        yield chunk.drop_columns("text").append_column(
            "terms", pa.array(serialized, pa.binary())
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
