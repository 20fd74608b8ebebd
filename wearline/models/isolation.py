"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are rows that take few random splits to isolate.

Spark samples each tree's training data from the full table and builds the trees in parallel. The fitted model is under
a megabyte regardless of table size, and scores rows without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, floor, lit, sequence

from wearline.functions.numbers import SEED, all_not_null, deterministic_uniform
from wearline.models.descent import TreeTraversal
from wearline.operators.windows import (
    arrays_to_matrix,
    columns_to_matrix,
    to_double_array,
)
from wearline.schema import KEY

# Oversample by this many standard deviations so that every tree gets a full sample.
_MARGIN_STDDEVS = 10


def _average_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_rows` rows."""
    if num_rows <= 2:
        return max(num_rows - 1, 0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """A forest of complete binary trees, one per array row, with the children of node i at 2i and 2i + 1.

    A branch that ends early is padded with infinite thresholds, which route its rows to its leftmost leaf.
    """

    features: Sequence[str]
    sample_size: int
    column: np.ndarray
    threshold: np.ndarray
    leaf_depth: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        num_trees: int = 100,
        sample_size: int = 256,
        seed: int = SEED,
    ) -> "IsolationForest":
        """Fit a forest deterministically on deduplicated readings, skipping rows with a null feature."""
        complete_df = df.where(all_not_null(features))
        row_count = complete_df.count()
        sample_size = min(sample_size, row_count)
        oversample_size = sample_size + _MARGIN_STDDEVS * math.sqrt(sample_size)
        trees_per_row = floor(
            num_trees * min(oversample_size / max(row_count, 1), 1)
            + deterministic_uniform(KEY, seed)
        )
        candidates_df = (
            complete_df.where(trees_per_row > 0)
            .withColumn("offer", explode(sequence(lit(1), trees_per_row)))
            .withColumn(
                "tree",
                (floor(deterministic_uniform(KEY, seed + 1) * num_trees) + col("offer"))
                % num_trees,
            )
            .select(
                "tree",
                deterministic_uniform([*KEY, "tree"], seed).alias("draw"),
                *features
            )
            .repartition(
                min(num_trees, df.sparkSession.sparkContext.defaultParallelism), "tree"
            )
        )

        def fit_tree(key: tuple, candidates: pa.Table) -> pa.Table:
            tree_id = key[0].as_py()
            sample = columns_to_matrix(
                candidates.sort_by("draw").slice(0, sample_size), features
            )
            return pa.table(
                {
                    "tree": [tree_id],
                    "nodes": [
                        _grow_tree(
                            sample, np.random.default_rng([seed, tree_id])
                        ).ravel()
                    ],
                }
            )

        trees = sorted(
            candidates_df.groupBy("tree")
            .applyInArrow(fit_tree, "tree bigint, nodes array<double>")
            .collect()
        )
        nodes = np.array([tree.nodes for tree in trees] or [[0, np.inf, 0]])
        column, threshold, leaf_depth = np.split(nodes, 3, axis=1)
        return cls(
            features,
            sample_size,
            column.astype(np.intp),
            threshold.copy(),
            leaf_depth.copy(),
        )

    def score(self, values: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 per feature row; above 0.5 means easier to isolate than average."""
        if self.sample_size < 2:
            return np.full(len(values), 0.5)
        return 0.5 ** (
            self._descent.mean(values, self.leaf_depth)
            / _average_path_length(self.sample_size)
        )

    @cached_property
    def _descent(self) -> TreeTraversal:
        return TreeTraversal(
            self.column, self.threshold, self.leaf_depth.shape[1].bit_length() - 1
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `score` column, which is null for rows with a null feature."""

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                values = arrays_to_matrix(batch, len(self.features))
                yield pa.array(self.score(values), mask=np.isnan(values).any(axis=1))

        return df.withColumn("score", score(to_double_array(self.features)))


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Build one tree as a three-row array: split column per node, threshold per node and depth per leaf."""
    max_depth = (len(sample) - 1).bit_length()
    num_leaves = 2**max_depth
    column, threshold, leaf_depth = tree = np.zeros((3, num_leaves))
    threshold[:] = np.inf
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        splittable_cols = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == max_depth or not splittable_cols.size:
            leaf_depth[(node << (max_depth - depth)) - num_leaves] = (
                depth + _average_path_length(len(rows))
            )
            continue
        split_col = splittable_cols[rng.integers(splittable_cols.size)]
        values = rows[:, split_col]
        column[node], threshold[node] = split_col, rng.uniform(
            values.min(), values.max()
        )
        right_mask = values > threshold[node]
        stack += [
            (2 * node, depth + 1, rows[~right_mask]),
            (2 * node + 1, depth + 1, rows[right_mask]),
        ]
    return tree
