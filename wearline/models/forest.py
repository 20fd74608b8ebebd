"""Random forests (Breiman, 2001) for training sets too large to cache as objects in executor memory.

The algorithm and its settings follow MLlib: 32 quantile bins per feature, a Poisson bootstrap of all rows per tree, and
at each node the split that most reduces squared error. MLlib caches several hundred bytes per row, and slows sharply
once they spill. Here each row is stored once, with one byte per feature. Each tree level is one Spark job that streams
those rows and aggregates histograms whose size is independent of the row count.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from wearline.functions.numbers import SEED, deterministic_uniform
from wearline.models.cases import store_blocks
from wearline.models.descent import TreeTraversal
from wearline.models.summation import sum_over_partitions
from wearline.operators.windows import (
    arrays_to_matrix,
    columns_to_matrix,
    to_double_array,
)
from wearline.schema import KEY, to_ddl

# Trees are stored as complete binary trees, so their size doubles with each level.
DEPTHS = range(1, 17)

_NUM_BINS = 32
# Sample size for estimating the bin edges. The histograms still use every row.
_BIN_SAMPLE_ROWS = 10_000
# Trees are grown in several groups if their combined histograms exceed this size.
_HISTOGRAM_BYTES = 64 << 20
_BLOCK_COLUMNS = {
    "n": "bigint",
    "least": "double",
    "greatest": "double",
    "cell": "binary",
}
_BLOCKS_PER_BATCH = 6
_CODEC = "zstd"
# Poisson(1) CDF scaled to 2**16: the probability that a bootstrap samples a row at most 0, 1, 2, ... times.
_POISSON_THRESHOLDS = np.rint(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(9)])
).astype(np.uint32)


@dataclass(frozen=True, eq=False)
class BinnedForest:
    """A fitted forest: trees in `TreeTraversal` layout, mean labels per leaf and gain-based feature importances."""

    features: Sequence[str]
    column: np.ndarray
    threshold: np.ndarray
    leaf_mean: np.ndarray
    label_range: tuple[float, float]
    importances: np.ndarray

    def prediction(self) -> Column:
        """Return a column that averages the trees' predictions for each row."""

        @arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            traversal = TreeTraversal(
                self.column, self.threshold, self.column.shape[1].bit_length() - 1
            )
            for batch in batches:
                values = arrays_to_matrix(batch, len(self.features))
                # Clip because rounding error could push a mean outside the label range.
                yield pa.array(
                    traversal.mean(values, self.leaf_mean).clip(*self.label_range)
                )

        return predict(to_double_array(self.features))


def fit_forest(
    rows: DataFrame,
    n: int,
    features: Sequence[str],
    label: str,
    trees: int,
    depth: int,
    *,
    features_per_node: int | None = None,
    class_weights: tuple[float, float] | None = None,
    seed: int = SEED,
) -> BinnedForest:
    """Fit a forest on `n` readings (at least one, with no nulls). Sampling is independent of partitioning.

    With `class_weights` the label must be 0 or 1. Squared error then ranks splits as Gini impurity does, and
    predictions are probabilities of class 1. A single tree uses every row once instead of a bootstrap sample.
    """
    # Offset the seed, since `seed` itself may have been used to select the training rows.
    sample = (
        rows.where(deterministic_uniform(KEY, seed + 1) < _BIN_SAMPLE_ROWS / n)
        .select(*features, label)
        .toArrow()
    )
    weights, _ = _weight_and_mean(1 + 1j * sample[label].to_numpy(), class_weights)
    edges = np.array(
        [
            _compute_bin_edges(values, weights)
            for values in columns_to_matrix(sample, features).T
        ]
    )
    blocks = _build_binned_blocks(rows, features, label, edges, seed + 2)
    label_range = tuple(blocks.agg(F.min("least"), F.max("greatest")).first())

    rng = np.random.default_rng(seed)
    tree_seeds = (
        rng.integers(2**32, size=trees, dtype=np.uint32) | 1 if trees > 1 else [None]
    )
    trees_per_group = max(
        _HISTOGRAM_BYTES
        // (2 ** (depth - 1) * edges.size * np.dtype(complex).itemsize),
        1,
    )
    tree_params = (
        len(features),
        depth,
        features_per_node or len(features),
        class_weights,
        rng,
    )
    fitted_groups = [
        _grow_trees(blocks, group, *tree_params)
        for group in batched(tree_seeds, trees_per_group)
    ]
    column, split_bin, leaf_stats, gains = map(
        np.concatenate, zip(*fitted_groups, strict=True)
    )
    leaf_mean = (
        _leaf_probabilities(leaf_stats, class_weights)
        if class_weights
        else _weight_and_mean(leaf_stats, None)[1]
    )
    importances = _normalise(_normalise(gains).sum(axis=0))
    return BinnedForest(
        features, column, edges[column, split_bin], leaf_mean, label_range, importances
    )


def _compute_bin_edges(sample: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge: the midpoint of the two values nearest a quantile, or infinity for the last."""
    values, inverse = np.unique(sample, return_inverse=True)
    edges = values[:-1] / 2 + values[1:] / 2
    if len(values) > _NUM_BINS:
        cdf = _normalise(np.bincount(inverse, weights)).cumsum()[:-1, None]
        edges = edges[
            np.unique(np.abs(cdf - np.arange(1, _NUM_BINS) / _NUM_BINS).argmin(axis=0))
        ]
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _build_binned_blocks(
    rows: DataFrame, features: Sequence[str], label: str, edges: np.ndarray, seed: int
) -> DataFrame:
    """Pack and store blocks of `n` rows, holding their labels, bootstrap hashes and per-feature bin indices."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.array(
                list(
                    map(
                        np.searchsorted,
                        edges,
                        arrays_to_matrix(batch["values"], len(edges)).T,
                    )
                ),
                np.uint8,
            )
            labels = batch["label"].to_numpy()
            hashes = batch["hash"].to_numpy().astype(np.uint32)
            blob = pa.compress(
                labels.tobytes() + hashes.tobytes() + bins.tobytes(),
                _CODEC,
                asbytes=True,
            )
            yield pa.record_batch(
                [[len(batch)], [labels.min()], [labels.max()], [blob]],
                list(_BLOCK_COLUMNS),
            )

    extra_cols = (
        col(label).cast("double").alias("label"),
        xxhash64(lit(seed), *KEY).alias("hash"),
    )
    return store_blocks(
        rows.select(to_double_array(features).alias("values"), *extra_cols).mapInArrow(
            pack, to_ddl(_BLOCK_COLUMNS)
        )
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[list[np.ndarray]]:
    """Yield the labels, hashes and bin indices of up to `_BLOCKS_PER_BATCH` blocks at a time."""

    def unpack(n: int, blob: pa.Scalar) -> tuple[np.ndarray, ...]:
        content = np.frombuffer(
            pa.decompress(blob.as_buffer(), n * (12 + width), _CODEC), np.uint8
        )
        labels, hashes, bins = np.split(content, [8 * n, 12 * n])
        return labels.view(np.float64), hashes.view(np.uint32), bins.reshape(width, n)

    blocks = (
        block
        for batch in batches
        for block in map(unpack, batch["n"].to_pylist(), batch["cell"])
    )
    for group in batched(blocks, _BLOCKS_PER_BATCH):
        yield [np.concatenate(parts, axis=-1) for parts in zip(*group, strict=True)]


def _compute_histograms(
    blocks: DataFrame,
    tree_seeds: Sequence,
    width: int,
    traversal: TreeTraversal,
    node_masks: np.ndarray,
) -> np.ndarray:
    """Aggregate bootstrap rows by tree, feature, sibling pair and bin, for the siblings selected by `node_masks`.

    Each entry holds the row count in its real part and the label sum in its imaginary part, so one addition updates
    both. A tree's seed is an odd multiplier that maps a row's hash to the draw that sets its bootstrap count.
    """
    shape = (len(tree_seeds), width, math.ceil(node_masks.shape[1] / 2) * _NUM_BINS)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        histograms = np.zeros(shape, complex)
        poisson_counts = np.searchsorted(
            _POISSON_THRESHOLDS, np.arange(2**16), "right"
        ).astype(np.uint8)
        for labels, hashes, bins in _unpack_blocks(batches, width):
            row_stats = 1 + 1j * labels
            nodes = np.concatenate(
                [chunk.astype(np.uint16) for chunk in traversal.nodes(bins.T)]
            ).T.copy()
            for tree_seed, node, node_mask, tree_histograms in zip(
                tree_seeds, nodes, node_masks, histograms, strict=True
            ):
                draws = (
                    (hashes * tree_seed) >> 16
                    if tree_seed
                    else np.full(len(hashes), _POISSON_THRESHOLDS[0])
                )
                row_indices = np.flatnonzero(
                    node_mask.take(node) & (draws >= _POISSON_THRESHOLDS[0])
                )
                weighted_stats = row_stats.take(row_indices) * poisson_counts.take(
                    draws.take(row_indices)
                )
                offsets = (node.take(row_indices) >> 1) * np.intp(_NUM_BINS)
                for histogram, feature_bins in zip(tree_histograms, bins, strict=True):
                    np.add.at(
                        histogram,
                        offsets + feature_bins.take(row_indices),
                        weighted_stats,
                    )
        return histograms.ravel().view(np.float64)

    return (
        sum_over_partitions(blocks, aggregate_partition)
        .view(complex)
        .reshape(len(tree_seeds), width, -1, _NUM_BINS)
    )


def _grow_trees(
    blocks: DataFrame,
    tree_seeds: Sequence,
    width: int,
    depth: int,
    features_per_node: int,
    class_weights: tuple[float, float] | None,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Grow one tree per seed. Return each node's split column and last left bin, leaf statistics and feature gains.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the other is derived from their parent.
    A node that is not split sends all its rows left, down to the last level.
    """
    trees = len(tree_seeds)
    column = np.zeros((trees, 2**depth), np.intp)
    split_bin = np.full((trees, 2**depth), _NUM_BINS - 1, np.uint8)
    node_masks = is_active = np.ones((trees, 1), bool)
    gains = np.zeros((trees, width))
    parent_histograms = [None] * trees
    for level in range(depth):
        level_histograms = _compute_histograms(
            blocks,
            tree_seeds,
            width,
            TreeTraversal(column, split_bin, level, _NUM_BINS),
            node_masks,
        )
        nodes = slice(2**level, 2 ** (level + 1))
        child_stats = np.zeros((trees, 2**level, 2), complex)
        for tree, histograms in enumerate(level_histograms):
            if level:
                sibling_histograms = parent_histograms[tree] - histograms
                histograms = np.where(
                    node_masks[tree, :, None],
                    histograms.repeat(2, axis=1),
                    sibling_histograms.repeat(2, axis=1),
                )
            feature_mask = is_active[tree] & (
                rng.random((width, 2**level)).argsort(axis=0) < features_per_node
            )
            column[tree, nodes], split_bin[tree, nodes], gain, child_stats[tree] = (
                _find_best_splits(histograms, feature_mask, class_weights)
            )
            gains[tree] += np.bincount(column[tree, nodes], gain, width)
            parent_histograms[tree] = histograms
        is_active = (split_bin[:, nodes] < _NUM_BINS - 1).repeat(2, axis=1)
        node_masks = (child_stats.real.argmin(axis=2, keepdims=True) == [0, 1]).reshape(
            trees, -1
        )
    return column, split_bin, child_stats.reshape(trees, -1), gains


def _find_best_splits(
    histograms: np.ndarray,
    feature_mask: np.ndarray,
    class_weights: tuple[float, float] | None,
) -> tuple:
    """Return the column, bin, gain and child statistics of the best split for each node in one level of a tree."""
    left_stats = histograms.cumsum(axis=2)
    child_stats = np.stack([left_stats, left_stats[:, :, -1:] - left_stats])
    weight, mean = _weight_and_mean(child_stats, class_weights)
    is_valid = feature_mask[:, :, None] & ~np.isclose(*mean, rtol=1e-9, atol=0)
    gain = (
        is_valid
        * _divide_or_zero(weight.prod(axis=0), weight.sum(axis=0))
        * (mean[0] - mean[1]) ** 2
    )
    node = np.arange(gain.shape[1])
    column = gain.max(axis=2).argmax(axis=0)
    bin_gains = gain[column, node]
    split_bin = np.where(bin_gains.any(axis=1), bin_gains.argmax(axis=1), _NUM_BINS - 1)
    return (
        column,
        split_bin,
        bin_gains.max(axis=1),
        child_stats[:, column, node, split_bin].T,
    )


def _leaf_probabilities(
    leaf_stats: np.ndarray, class_weights: tuple[float, float]
) -> np.ndarray:
    """Return each leaf's class 1 probability. As in MLlib, a subtree predicting only one class is pruned to a leaf."""
    weight, probability = _weight_and_mean(leaf_stats, class_weights)
    votes = np.stack([probability <= 0.5, probability > 0.5]) & (weight > 0)
    for subtree_size in 2 ** np.arange(1, leaf_stats.shape[1].bit_length()):
        subtree_shape = (len(leaf_stats), -1, subtree_size)
        has_mixed_votes = votes.reshape(2, *subtree_shape).any(axis=3).all(axis=0)
        _, merged = _weight_and_mean(
            leaf_stats.reshape(subtree_shape).sum(axis=2), class_weights
        )
        probability = np.where(
            has_mixed_votes.repeat(subtree_size, axis=1),
            probability,
            merged.repeat(subtree_size, axis=1),
        )
    return probability


def _weight_and_mean(
    stats: np.ndarray, class_weights: tuple[float, float] | None
) -> tuple[np.ndarray, np.ndarray]:
    negative_weight, positive_weight = class_weights or (1, 1)
    weight = (
        negative_weight * stats.real + (positive_weight - negative_weight) * stats.imag
    )
    return weight, _divide_or_zero(positive_weight * stats.imag, weight)


def _normalise(values: np.ndarray) -> np.ndarray:
    return _divide_or_zero(values, values.sum(axis=-1, keepdims=True))


def _divide_or_zero(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(numerator.shape), where=denominator > 0
    )
