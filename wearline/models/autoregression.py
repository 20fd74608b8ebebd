"""Linear autoregressive models that forecast the next reading from a window of readings, fitted by least squares.

A single pass aggregates the cross products of each split. Every candidate, and the refit on train and validation
combined, is then solved from those aggregates without rescanning the windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.models.summation import sum_over_batches
from wearline.operators.splits import SPLIT, in_split
from wearline.operators.windows import FEATURES, batch_to_windows

# Each candidate is a predicate that selects the inputs for a sensor's forecast by their source sensor and lag.
CANDIDATES = {
    "own last value": lambda sensor, input_sensor, lag: (input_sensor == sensor)
    & (lag == 1),
    "own history": lambda sensor, input_sensor, lag: input_sensor == sensor,
    "history of all sensors": lambda sensor, input_sensor, lag: lag >= 1,
}
# Relative singular value cutoff for least squares. Anything smaller is rounding error rather than signal.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Autoregression:
    """A fitted model. `weights` has a row for the intercept and each flattened input, and a column per sensor."""

    candidate: str
    weights: list[list[float]]

    def predict(self, windows: np.ndarray) -> np.ndarray:
        weights = np.array(self.weights)
        return weights[0] + windows.reshape(len(windows), -1) @ weights[1:]


def compute_cross_products(
    windows: DataFrame, target: str, splits: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute each split's Gram matrix over the intercept, the flattened window and the target values."""

    def compute_batch_products(batch: pa.RecordBatch) -> np.ndarray:
        parts = [
            np.ones(len(batch)),
            batch_to_windows(batch),
            batch[target].flatten().to_numpy(),
        ]
        values = np.hstack([part.reshape(len(batch), -1) for part in parts])
        split = batch[SPLIT].to_numpy(zero_copy_only=False)
        return np.concatenate(
            [
                subset.T @ subset
                for subset in (values[split == name] for name in splits)
            ],
            axis=None,
        )

    totals = sum_over_batches(
        windows.where(in_split(*splits)).select(SPLIT, FEATURES, target),
        compute_batch_products,
    )
    num_columns = round((len(totals) / len(splits)) ** 0.5)
    return dict(
        zip(splits, totals.reshape(len(splits), num_columns, num_columns), strict=True)
    )


def fit_autoregression(
    candidate: str, cross_products: np.ndarray, num_sensors: int
) -> Autoregression:
    """Fit one of the `CANDIDATES` by solving the normal equations from precomputed cross products."""
    num_inputs = len(cross_products) - 1 - num_sensors
    step, input_sensor = np.divmod(np.arange(num_inputs), num_sensors)
    norms = np.sqrt(np.diag(cross_products))
    norms[norms == 0] = 1
    normalised = cross_products / np.outer(norms, norms)
    weights = np.zeros((1 + num_inputs, num_sensors))
    for sensor in range(num_sensors):
        selected = np.flatnonzero(
            [
                True,
                *CANDIDATES[candidate](
                    sensor, input_sensor, num_inputs // num_sensors - step
                ),
            ]
        )
        target_index = 1 + num_inputs + sensor
        solution = np.linalg.lstsq(
            normalised[np.ix_(selected, selected)],
            normalised[selected, target_index],
            _EPSILON,
        )[0]
        weights[selected, sensor] = solution * norms[target_index] / norms[selected]
    return Autoregression(candidate, weights.tolist())
