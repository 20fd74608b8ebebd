"""Pretrained networks loaded from the `networks` table: one LSTM layer, one dense layer and an output layer."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearline.models.lstm import lstm
from wearline.schema import SENSORS


@dataclass(frozen=True, eq=False)
class StoredNetwork:
    """A pretrained network whose input is a window of `steps` readings from the four sensors."""

    steps: int
    weights: Mapping[str, np.ndarray]

    @classmethod
    def load(cls, networks_df: DataFrame, name: str, outputs: int) -> "StoredNetwork":
        """Load a network by name, validating its row-major weight arrays against the expected shapes."""
        matches = networks_df.where(col("network") == name).take(2)
        if len(matches) != 1 or matches[0].steps < 1:
            raise ValueError(
                f"Expected exactly one network named {name}, with at least one step"
            )
        row = matches[0]
        num_inputs = len(SENSORS)
        lstm_units = len(row.lstm_bias) // 4
        dense_units = len(row.dense_bias)
        shapes = {
            "input_mean": (num_inputs,),
            "input_scale": (num_inputs,),
            "lstm_kernel": (num_inputs, 4 * lstm_units),
            "lstm_recurrent": (lstm_units, 4 * lstm_units),
            "lstm_bias": (4 * lstm_units,),
            "dense_kernel": (lstm_units, dense_units),
            "dense_bias": (dense_units,),
            "output_kernel": (dense_units, outputs),
            "output_bias": (outputs,),
        }
        for field, shape in shapes.items():
            if len(row[field]) != np.prod(shape):
                raise ValueError(
                    f"{field} of the network {name} has {len(row[field])} values, not the shape {shape}"
                )
        return cls(
            row.steps,
            {field: np.reshape(row[field], shape) for field, shape in shapes.items()},
        )

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Run a forward pass on windows of unscaled readings."""
        w = self.weights
        sequences = (windows.transpose(1, 0, 2) - w["input_mean"]) / w["input_scale"]
        states = lstm(
            sequences,
            np.vstack([w["lstm_recurrent"], w["lstm_kernel"], w["lstm_bias"]]),
        )
        return (
            np.maximum(states[-1] @ w["dense_kernel"] + w["dense_bias"], 0)
            @ w["output_kernel"]
            + w["output_bias"]
        )
