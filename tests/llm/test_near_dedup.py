import random
from itertools import combinations

import numpy as np
import pytest

from fieldtrace.llm.hyperminhash import HyperMinHash
from fieldtrace.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from fieldtrace.operators import lookup
from tests.llm.corpus import (
    sort_rows,
    assert_clashing_columns_preserved,
    make_documents,
    generate_words,
    with_clashing_columns,
)


def replace_random_words(words: list[str], seed: int, n_edits: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}" if pos in positions else word for pos, word in enumerate(words)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    base = generate_words(1, 200)
    chain_words = generate_words(2, 400)
    passage = generate_words(3, 80)
    long_doc = generate_words(4, 60_000)
    texts = [
        # Near duplicates on both sides of the threshold, and a transitive chain with dissimilar ends.
        *(replace_random_words(base, i, i % 6) for i in range(60)),
        *(chain_words[start : start + 104] for start in range(0, 240, 8)),
        # Texts that share a passage; only those with little other content are near duplicates.
        *(passage + generate_words(100 + i, 2 + i) for i in range(40)),
        # A text with 100 shingles, a prefix with 85 of them and a suffix with 84.
        generate_words(5, 104),
        generate_words(5, 104)[:89],
        generate_words(5, 104)[16:],
        long_doc,
        long_doc[:50_000] + generate_words(6, 10_000),
        replace_random_words(long_doc, 7, 20),
    ]
    ids = random.Random(0).sample(range(1000), len(texts))
    return [
        (doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)
    ] + EDGE_CASE_ROWS


EDGE_CASE_ROWS = [
    (-1, "Two words"),
    (-2, "two\tWORDS "),
    (None, "two words"),
    (-3, "words two"),
    (-4, "É"),
    (-5, "é"),
    (-5, "é"),
    (-6, None),
    (-7, ""),
    (-8, " \n"),
    (None, "nameless and alone"),
]


def brute_force_near_dedup(rows: list[tuple], min_percent: int) -> list[tuple]:
    def make_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets, components = [make_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        ):
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]
    expected = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, components):
        ids = [
            row[0]
            for row, other in zip(rows, components)
            if other == label and row[0] is not None
        ]
        canonical_id = min(ids, default=None)
        expected.append((doc_id, len(shingles), canonical_id, doc_id == canonical_id))
    return sort_rows(expected)


def test_adversarial_corpus_matches_brute_force(spark):
    rows = make_near_duplicate_corpus()
    actual = near_duplicate_groups(
        make_documents(spark, rows), SimilaritySettings(min_percent=85)
    )
    assert sort_rows(actual.collect()) == brute_force_near_dedup(rows, 85)


def test_dedup_with_small_blocks_and_no_broadcast_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    rows = make_near_duplicate_corpus()
    docs = with_clashing_columns(make_documents(spark, rows))
    deduped = drop_near_duplicates(docs, SimilaritySettings(block_shingles=5000))
    actual = deduped.collect()
    assert deduped.columns == docs.columns
    expected = {
        (doc_id,)
        for doc_id, _, _, is_kept in brute_force_near_dedup(rows, 80)
        if is_kept
    }
    assert sort_rows(row[:1] for row in actual) == sort_rows(expected)
    assert_clashing_columns_preserved(actual)


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [20, 200, 5000])
def test_sketches_estimate_jaccard_and_similar_pairs_share_lsh_band(size):
    sketcher = HyperMinHash(0.8, 5, 1e-6)
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(200):
        union = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(union[size // 10 :])
        right = np.sort(union[: -size // 10])
        matches = sketcher.sketch(left) == sketcher.sketch(right)
        assert matches.reshape(sketcher.n_bands, -1).all(axis=1).any()
        estimates.append(sketcher.jaccard(matches.sum(), len(left), len(right)))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert min(estimates) >= sketcher.min_estimate


@pytest.mark.parametrize("size", [1, 200, 5000])
def test_jaccard_estimate_corrects_for_random_collisions(size):
    sketcher = HyperMinHash(0.8, 5, 1e-6)
    rng = np.random.default_rng(size)
    sets = np.sort(rng.integers(0, 2**64, (300, size), np.uint64))
    registers = np.array([sketcher.sketch(hashes) for hashes in sets])
    matches = (
        (registers[:, None] == registers)
        .sum(axis=2)[np.triu_indices(len(sets), 1)]
        .mean()
    )
    assert (
        abs(sketcher.jaccard(matches, size, size))
        < 0.1 * matches / sketcher.n_registers
    )
