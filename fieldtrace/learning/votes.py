"""Vectorized batch scoring for a fitted random forest.

Spark's built-in scoring deserializes the whole model in every task and scores one row at a time.
Here the trees are broadcast once as arrays, and each scores a whole batch using one bit per row.
Votes are summed in the same order as in Spark, so the probabilities are bit-identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fieldtrace.session import new_scratch_path

# Per-node arrays: feature, threshold, two children and class probabilities. The root is node 0,
# and a leaf is its own child.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Levels to traverse before dropping rows that have reached a leaf from the active set.
LEVELS_PER_SWEEP = 4
# Maximum number of values a task holds in memory while evaluating feature swaps.
MAX_TRIAL_VALUES = 2**23
# A smaller vote margin could be an artifact of floating-point summation order.
TIE_TOLERANCE = 1e-6
# Rows per batch, chosen so that the bitsets for all nodes of a tree fit in the CPU cache.
TRAVERSAL_BATCH_SIZE = 10_240


class LevelOrderTree(NamedTuple):
    """A tree in level order: the root is slot 0; split `n` has child slots 2n + 1 and 2n + 2."""

    fork_slots: np.ndarray
    fork_cuts: np.ndarray
    level_bounds: list[int]
    leaf_slots: np.ndarray
    leaf_nodes: np.ndarray


class TreeEnsemble(NamedTuple):
    """A forest's `trees`, per-feature split thresholds (`cuts`) and level-order trees (`sieves`).

    The level-order trees index into the thresholds as concatenated in feature order.
    """

    trees: list[Tree]
    cuts: list[np.ndarray]
    sieves: list[LevelOrderTree]


def broadcast_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Broadcast:
    """Build a `TreeEnsemble` from the forest's saved node table and broadcast it."""
    path = new_scratch_path(spark)
    forest.save(path)
    columns = (
        "treeID as tree_no",
        "nodeData.id as node_no",
        "bigint(greatest(nodeData.split.featureIndex, 0))",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0d)",
        "bigint(greatest(nodeData.leftChild, nodeData.id))",
        "bigint(greatest(nodeData.rightChild, nodeData.id))",
        "nodeData.impurityStats as weights",
    )
    nodes = spark.read.parquet(f"{path}/data").selectExpr(*columns).toArrow()
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    node_id, feature, threshold, left, right = (
        values.to_numpy() for values in nodes.columns[1:-1]
    )
    weights = _to_matrix(nodes["weights"].combine_chunks(), forest.numClasses)
    totals = weights.sum(axis=1, keepdims=True)
    probs = weights / np.where(totals > 0, totals, 1)
    roots = np.flatnonzero(node_id == 0)
    fields = (feature, threshold, np.column_stack([left, right]), probs)
    trees = list(zip(*(np.split(field, roots[1:]) for field in fields)))

    cuts, cut_no = [], np.zeros_like(feature)
    for feature_idx in range(forest.numFeatures):
        distinct, inverse = np.unique(
            threshold[feature == feature_idx], return_inverse=True
        )
        cut_no[feature == feature_idx] = sum(map(len, cuts)) + inverse
        cuts.append(distinct)
    level_order_trees = list(map(_to_level_order, trees, np.split(cut_no, roots[1:])))
    return spark.sparkContext.broadcast(TreeEnsemble(trees, cuts, level_order_trees))


def class_chances(trees: Broadcast, values: Column, n_features: int) -> Column:
    """Return the forest's class probabilities for an array column of feature values."""

    @F.arrow_udf("array<double>")
    def predict_probabilities(rows: pa.Array) -> pa.Array:
        batch = _to_matrix(rows, n_features)
        chunks = np.split(
            batch, range(TRAVERSAL_BATCH_SIZE, len(batch), TRAVERSAL_BATCH_SIZE)
        )
        return _to_list_array(
            np.concatenate([_chances(trees.value, chunk) for chunk in chunks])
        )

    return predict_probabilities(values)


def predict_with_feature_swaps(
    trees: Broadcast,
    base_values: Column,
    donor_values: Column,
    n_features: int,
    n_donors: int,
) -> Column:
    """Predict a class index for each donor value, swapped into `base_values` one at a time.

    `donor_values` holds the concatenated feature values of `n_donors` donor rows.
    """

    @F.arrow_udf("array<int>")
    def predict_classes(base_rows: pa.Array, donor_rows: pa.Array) -> pa.Array:
        values = _to_matrix(base_rows, n_features)
        donors = _to_matrix(donor_rows, n_donors * n_features).reshape(
            -1, n_donors, n_features
        )
        *_, probs = trees.value.trees[0]
        step = max(
            1,
            MAX_TRIAL_VALUES // (n_donors * n_features * (n_features + probs.shape[1])),
        )
        predictions = np.empty(donors.shape, np.int32)
        for start in range(0, len(values), step):
            chunk = slice(start, start + step)
            by_donor = np.ascontiguousarray(donors[chunk].swapaxes(0, 1))
            predictions[chunk] = _predict_swapped_classes(
                trees.value, values[chunk], by_donor
            ).swapaxes(0, 1)
        return _to_list_array(predictions.reshape(-1, n_donors * n_features))

    return predict_classes(base_values, donor_values)


def _chances(ensemble: TreeEnsemble, values: np.ndarray) -> np.ndarray:
    votes = _sum_votes(ensemble.trees, _find_leaves(ensemble, values))
    totals = votes.cumsum(axis=1)[:, -1:]
    return votes / totals


def _sum_votes(trees: Sequence[Tree], leaves: Iterable[np.ndarray]) -> np.ndarray:
    return sum(probs.take(leaf, axis=0) for (*_, probs), leaf in zip(trees, leaves))


def _split_nodes_by_level(children: np.ndarray) -> Iterator[np.ndarray]:
    level = np.zeros(1, int)
    while len(level := level[children[level, 0] != level]):
        yield level
        level = children[level].ravel()


def _to_level_order(tree: Tree, cut_no: np.ndarray) -> LevelOrderTree:
    _, _, children, _ = tree
    levels = list(_split_nodes_by_level(children))
    nodes = np.concatenate([[0], *(children[level].ravel() for level in levels)])
    is_leaf = children[nodes, 0] == nodes
    splits = np.flatnonzero(~is_leaf)
    leaves = np.flatnonzero(is_leaf)
    bounds = list(accumulate(map(len, levels), initial=0))
    return LevelOrderTree(splits, cut_no[nodes[splits]], bounds, leaves, nodes[leaves])


def _find_leaves(ensemble: TreeEnsemble, values: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, yield the leaf ID of every row in `values`.

    Each distinct split condition is evaluated once, however many nodes use it. The rows at a node
    are stored as a bitset, so a split routes 64 rows at a time.
    """
    columns = np.zeros((values.shape[1], len(values) + -len(values) % 64))
    columns[:, : len(values)] = values.T
    right_masks = (
        column > cuts[:, None] for column, cuts in zip(columns, ensemble.cuts)
    )
    right_bits = np.concatenate(
        [np.packbits(mask, axis=1) for mask in right_masks]
    ).view(np.uint64)
    n_slots = max(2 * len(tree.fork_slots) + 1 for tree in ensemble.sieves)
    slots = np.full((n_slots, right_bits.shape[1]), ~np.uint64(0))
    for tree in ensemble.sieves:
        for start, end in pairwise(tree.level_bounds):
            left = slots.take(tree.fork_slots[start:end], axis=0)
            right = right_bits.take(tree.fork_cuts[start:end], axis=0)
            right &= left
            left ^= right
            slots[2 * start + 1 : 2 * end + 1 : 2] = left
            slots[2 * start + 2 : 2 * end + 2 : 2] = right
        leaf_indices = _decode_bitset_indices(
            slots.take(tree.leaf_slots, axis=0), len(values)
        )
        yield tree.leaf_nodes.take(leaf_indices)


def _decode_bitset_indices(bitsets: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the index of the single bitset that contains each row.

    Modifies `bitsets` in place by repeatedly ORing the upper half into the lower half.
    """
    indices = np.zeros(n_rows, np.min_scalar_type(len(bitsets)))
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper = bitsets[: 2**bit], bitsets[2**bit :]
        indices += indices + np.unpackbits(
            np.bitwise_or.reduce(upper).view(np.uint8), count=n_rows
        )
        bitsets[: len(upper)] |= upper
    return indices


def _leaves(tree: Tree, values: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the leaf ID for each of the selected rows of `values`."""
    feature, threshold, children, _ = tree
    leaves = np.zeros_like(row_indices)
    positions = np.arange(len(row_indices))
    node = np.zeros_like(row_indices)
    offsets = row_indices * values.shape[1]
    while len(positions):
        for _ in range(LEVELS_PER_SWEEP):
            goes_right = values.take(offsets + feature.take(node)) > threshold.take(
                node
            )
            node = children.take(2 * node + goes_right)
        leaves[positions] = node
        active = np.flatnonzero(children.take(2 * node) != node)
        positions = positions.take(active)
        node = node.take(active)
        offsets = offsets.take(active)
    return leaves


def _predict_swapped_classes(
    ensemble: TreeEnsemble, values: np.ndarray, donors: np.ndarray
) -> np.ndarray:
    """Return the predicted class, indexed by donor, row and swapped feature.

    A tree's vote can change only if the donor value falls outside the range of the row's leaf.
    If too few trees are affected to overcome the vote margin, the prediction is unchanged.
    Otherwise only the affected trees are re-evaluated.
    """
    trees = ensemble.trees
    leaves = list(_find_leaves(ensemble, values))
    affected_masks = []
    n_affected = np.zeros(donors.shape, np.min_scalar_type(len(trees)))
    for tree, leaf in zip(trees, leaves):
        lower, upper = _node_ranges(tree, values.shape[1]).take(leaf, axis=1)
        out_of_range = (donors <= lower) | (donors > upper)
        n_affected += out_of_range
        affected_masks.append(np.packbits(out_of_range))

    votes = _sum_votes(trees, leaves)
    trials = np.flatnonzero(
        2.0 * n_affected + TIE_TOLERANCE >= _vote_margin(votes)[:, None]
    )
    _, row, feature = np.unravel_index(trials, donors.shape)
    swapped, new_votes = values[row], votes[row]
    swapped[np.arange(len(trials)), feature] = donors.take(trials)
    for tree, leaf, out_of_range in zip(trees, leaves, affected_masks):
        affected = np.flatnonzero(np.unpackbits(out_of_range).view(bool).take(trials))
        probs = tree[-1]
        other_votes = new_votes.take(affected, axis=0) - probs.take(
            leaf.take(row.take(affected)), axis=0
        )
        new_votes[affected] = other_votes + probs.take(
            _leaves(tree, swapped, affected), axis=0
        )
    near_tie = _vote_margin(new_votes) < TIE_TOLERANCE
    new_votes[near_tie] = _chances(ensemble, swapped[near_tie])

    predictions = np.broadcast_to(votes.argmax(axis=1)[:, None], donors.shape).copy()
    predictions.put(trials, new_votes.argmax(axis=1))
    return predictions


def _node_ranges(tree: Tree, n_features: int) -> np.ndarray:
    """Return the (lower, upper] bounds, per feature, of the values that reach each node."""
    feature, threshold, children, _ = tree
    ranges = np.empty((2, len(feature), n_features))
    ranges[0, 0], ranges[1, 0] = -np.inf, np.inf
    for level in _split_nodes_by_level(children):
        left, right = children[level].T
        ranges[:, left] = ranges[:, right] = ranges[:, level]
        ranges[1, left, feature[level]] = ranges[0, right, feature[level]] = threshold[
            level
        ]
    return ranges


def _vote_margin(votes: np.ndarray) -> np.ndarray:
    sorted_votes = np.sort(votes, axis=1)
    return sorted_votes[:, -1] - sorted_votes[:, -2]


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
